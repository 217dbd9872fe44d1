"""Predefined jobs over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations`` as
``<name>.parquet``. See each job's underlying operator for how edge-case rows are handled. The ``_SQL`` constants
are brute-force DuckDB reference queries, suitable for small corpora only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    nvl,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    xxhash64,
    zip_with,
)

from candlemill.llm import (
    chat,
    collocations,
    contamination,
    language,
    lines,
    maxscore,
    minhash,
    packing,
    phrases,
    pii,
    range_join,
    shards,
    toxicity,
    whitening,
)
from candlemill.llm.frames import store, text_column
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.pii_spans import BASE_KINDS
from candlemill.llm.vectors import is_complete, quantised

N_SHARDS = 40


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter, selected by id checksum, is ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = read_corpus(spark, data_dir).select("doc_id", held_out, "text", "lang")
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers and names."""
    return contamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    detections = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )

    def format_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        expr(f"bigint(size(filter(base_spans, it -> it.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *counts,
        digest,
        format_spans("spans").alias("spans"),
        size("spans").alias("n_spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose word-bigram Jaccard similarity is at least 0.8."""
    return minhash.near_duplicate_groups(
        read_corpus(spark, data_dir), minhash.LSHForestConfig(shingle_words=2)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
               AS shingles
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)
), members AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.node, other.node AS neighbour
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(node, id) AS (
    SELECT node, doc_id FROM sets UNION SELECT neighbour, id FROM reached JOIN links USING (node)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT node, min(id) AS component_id FROM reached GROUP BY node) USING (node)
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    return packing.pack_chunks(
        with_ids_checksum(packing.chunk_documents(read_corpus(spark, data_dir))).drop(
            "ids"
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size.

    Documents are ordered by text hash. This mixes the sources and keeps identical texts adjacent, so
    duplicates are split only at a shard boundary.
    """
    text = coalesce(text_column(), lit(""))
    manifest = read_corpus(spark, data_dir).select(
        "doc_id",
        shards.record_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("group"),
    )
    # Materialise the manifest so that sampling the range partition bounds doesn't read and hash every text again.
    return shards.assign_shards(
        store(manifest, "manifest"), N_SHARDS, ["group", "doc_id"], "size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.98."""
    return range_join.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT one.node, other.node AS neighbour
    FROM usable one JOIN usable other ON one.label = other.label AND one.node != other.node
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector) >= 0.98, false)
), reached(node, id) AS (
    SELECT node, vec_id FROM vectors UNION SELECT neighbour, id FROM reached JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vectors.node) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT node, min(id) AS component_id FROM reached GROUP BY node) USING (node)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from 0 (harmless) through 1 to 2 (dense abuse)."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_corpus_severity_model(docs, data_dir))
    return scored.select("doc_id", "toxic", "severity", "grade", "p_toxic")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line passages and return each document's text and removed line ranges."""
    return lines.remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


# Assumes unique document ids: the operator breaks ties with a hash function that DuckDB lacks.
DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number,
           trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS opening, max(number) OVER three AS closing, list(content) OVER three AS passage
    FROM lines WHERE content != ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows WHERE len(passage) = 3
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, opening) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(opening, closing)) AS number FROM later
), ranges AS (
    SELECT doc_id, {'start': min(number)::INT, 'end': (max(number) + 1)::INT} AS span, count(*) AS size
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM removed)
    GROUP BY doc_id, run
), losses AS (
    SELECT doc_id, sum(size)::BIGINT AS total, list(span ORDER BY span) AS spans FROM ranges GROUP BY doc_id
), remains AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, if(total IS NULL, text, coalesce(rest, '')) AS text,
       coalesce(total, 0) AS n_removed, coalesce(spans, []) AS removed_lines
FROM documents LEFT JOIN losses USING (doc_id) LEFT JOIN remains USING (doc_id)
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each complete vector, quantised to 1/256, using the distinct vectors' top four principal components.

    ``n`` is the number of distinct vectors, ``explained`` is a component's explained variance ratio, and
    ``identity_error`` measures how far their whitened covariance is from the identity. ``deviation`` is n^2 times
    the squared distance from their mean, as an exact integer, or null on 64-bit overflow.
    """
    vectors = _read_quantised_embeddings(spark, data_dir, 256)
    distinct_vectors = store(vectors.select("embedding").distinct(), "distinct-vectors")
    model = whitening.fit_whitening(distinct_vectors, components=4)
    sums_by_dimension = (
        distinct_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(sums_by_dimension.collect())]).cast(
        "array<bigint>"
    )
    n = lit(model.count).cast("long")
    diffs = zip_with(
        "embedding",
        sums,
        lambda x, total: try_subtract(try_multiply(n, nvl(x, lit(0))), total),
    )
    deviation = aggregate(
        diffs, expr("0L"), lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    whitened = whitening.whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words, among those occurring at least 30 times."""
    counts = phrases.count_phrases(
        read_corpus(spark, data_dir), min_count=30, longest=4
    )
    return collocations.top_collocations(
        collocations.score_collocations(counts), top=2000
    )


LEADING_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE f >= 30 AND len(words) > 1
), scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND 100 * longer.a >= 80 * scored.a
      AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100.

    Values are quantised to steps of 1/1024, so scores are exact integers. Incomplete vectors are excluded.
    """
    vectors = _read_quantised_embeddings(spark, data_dir, 1024)
    term_vectors = vectors.select(
        col("vec_id").alias("id"), *maxscore.dense_terms(col("embedding"))
    )
    return maxscore.search(
        term_vectors.filter("id % 100 = 0"), term_vectors, k=10
    ).withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(vector) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return sizes and digests of the results."""
    return chat.read_conversations(chat.build_prefix_trees(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def fit_corpus_severity_model(docs: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the corpus labels. They are binary, so toxic examples are split into two grades."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_severity_model(docs, labels, grade="toxic", top_levels=2)


def with_ids_checksum(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _read_quantised_embeddings(
    spark: SparkSession, data_dir: str, scale: int
) -> DataFrame:
    complete_vectors = read_corpus(spark, data_dir, "embeddings").filter(
        is_complete("embedding")
    )
    return complete_vectors.select(
        "vec_id", quantised("embedding", scale).alias("embedding")
    )
