"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet. All but the last return the columns of
``documents`` and pass extra columns through. Empty input produces empty output. A document with null or empty
text is retained through every stage and packed as just the end-of-document token id. A null document id is
treated like any other id, and rows that share only their id are distinct documents.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm import contamination, lines, minhash, packing, toxicity
from candlemill.llm.frames import store
from candlemill.llm.queries import (
    fit_corpus_severity_model,
    read_corpus,
    with_ids_checksum,
)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop documents with a toxicity probability of at least 0.5.

    Long texts are scored in full and by their worst passage. Rows are scored independently, so duplicates get the same result.
    """
    return toxicity.drop_toxic(docs, fit_corpus_severity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, update ``n_chars``, and drop documents that become empty.

    All lines are checked, regardless of text length. The document with the lowest id keeps a passage, with ties
    broken by text hash. Duplicate rows count as one document and are not deduplicated against each other.
    """
    return lines.strip_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest id in each cluster of documents whose full-text shingle sets meet a 0.8 similarity threshold.

    Five-word shingles match copies with up to about one word in 45 changed; two-word shingles, one in
    18. One copy of any duplicate rows is kept, and ties between equal ids are broken by text hash.
    """
    return minhash.drop_near_duplicates(docs, minhash.LSHForestConfig(shingle_words))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units.

    Items are detected at any position in a text of any length. Duplicate rows are all kept or all dropped.
    """
    return contamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a sequence; ``packing.assemble_sequences`` concatenates them.

    Texts longer than a sequence are split into chunks without truncation. Every row is packed, including duplicates,
    and the order of equal-length chunks is unspecified.
    """
    packed = packing.pack_chunks(with_ids_checksum(packing.chunk_documents(docs)))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the corpus's documents, writing each result to the shared checkpoint folder."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
