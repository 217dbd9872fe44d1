"""Fuzzy name matching by edit distance, using blocking to avoid comparing all pairs.

An edit changes at most two of a name's character bigrams. With all bigrams ordered by frequency, two names within
d edits therefore share two of their 2d + 2 rarest bigrams (prefix filtering). Each such pair of bigrams is a
blocking key, and only names in the same block are compared. This keeps common substrings, such as a company's
legal form, out of the blocking keys without missing any matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    struct,
)

from candlemill.operators.components import connected_components
from candlemill.operators.skew import skew_join
from candlemill.sources.files import materialize

TILE_SIDE = 256


def link_issuers(
    listing: DataFrame, max_edits: int = 2, chars_per_edit: int = 5
) -> DataFrame:
    """Return each distinct, non-empty ``issuer`` with its first and last edition, number of ``links`` and group.

    A group is a connected component of :func:`find_similar_names` matches. ``group_name`` is its earliest listed name,
    with ties broken lexicographically, and ``group_codes`` counts the distinct codes across the group.
    """
    issuer_rows = listing.filter("issuer != ''")
    names = issuer_rows.groupBy("issuer").agg(
        F.min("edition").alias("first_edition"), F.max("edition").alias("last_edition")
    )
    names = materialize(
        names.withColumn("node", monotonically_increasing_id()), "names"
    )
    edges = materialize(
        find_similar_names(
            names.selectExpr("node", "issuer AS name"), max_edits, chars_per_edit
        ),
        "links",
    )
    degrees = (
        edges.selectExpr("explode(array(node, other)) AS node")
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    members = names.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "node")).fillna({"links": 0}),
        "groups",
    )

    member_codes = skew_join(
        issuer_rows.select("issuer", "code").distinct(), members, ["issuer"]
    )
    groups = member_codes.groupBy("root").agg(
        expr("min(struct(first_edition, issuer)).issuer AS group_name"),
        count_distinct("code").alias("group_codes"),
    )
    grouped = skew_join(members, groups, ["root"])
    return grouped.select(
        "issuer", "first_edition", "last_edition", "links", "group_name", "group_codes"
    )


def trace_issuers(
    listing: DataFrame, max_edits: int = 2, chars_per_edit: int = 5
) -> DataFrame:
    """Match each distinct, non-empty ``issuer`` in the latest edition to its nearest name in earlier editions.

    ``status`` is ``known`` for an exact match, ``respelled`` for a fuzzy match, and ``new`` for no match.
    ``candidates`` counts the earlier names tied at that distance, so that ambiguous matches can be reviewed.
    """
    latest_edition = listing.agg(F.max("edition")).first()[0]
    names = listing.selectExpr("edition", "issuer AS name")
    is_latest = col("edition") == lit(latest_edition).cast("date")
    matches = find_nearest_names(
        names.filter(is_latest), names.filter(~is_latest), max_edits, chars_per_edit
    )
    status = "CASE WHEN edits = 0 THEN 'known' WHEN edits > 0 THEN 'respelled' ELSE 'new' END AS status"
    return matches.selectExpr(
        "name AS issuer", status, "nearest AS earlier_name", "edits", "candidates"
    )


def find_nearest_names(
    queries: DataFrame,
    known: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 5,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find the ``nearest`` exact or fuzzy match in ``known`` for each distinct, non-empty ``name`` in ``queries``.

    ``edits`` is the edit distance and ``candidates`` counts the known names at that distance; ties are broken
    lexicographically. Unmatched names get null and 0 respectively. Exact matches skip the fuzzy search, and names
    from the same input are never compared with each other.
    """
    combined = (
        queries.selectExpr("name", "true AS sought")
        .union(known.selectExpr("name", "false"))
        .filter("name != ''")
    )
    names = combined.groupBy("name").agg(
        F.max("sought").alias("sought"), (~F.min("sought")).alias("known")
    )
    names = materialize(
        names.withColumn("node", monotonically_increasing_id()), "names"
    )
    pairs = generate_cross_candidates(names, max_edits, chars_per_edit, tile_side)
    scored = pairs.withColumn("edits", levenshtein("name", "other_name", max_edits))
    matches = scored.filter(
        f"edits BETWEEN 0 AND greatest(length(name), length(other_name)) DIV {chars_per_edit}"
    )
    ties = (
        matches.distinct()
        .groupBy("name", "edits")
        .agg(F.min("other_name").alias("nearest"), count("*").alias("n"))
    )
    best_matches = ties.groupBy("name").agg(
        F.min(struct("edits", "nearest", "n")).alias("best")
    )
    results = names.filter("sought").join(best_matches, "name", "left")
    return results.selectExpr(
        "name",
        "if(known, name, best.nearest) AS nearest",
        "if(known, 0, best.edits) AS edits",
        "if(known, 1, coalesce(best.n, 0)) AS candidates",
    )


def find_similar_names(
    names: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 5,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return an edge ``(node, other)``, with ``node < other``, for each pair of similar ``(node, name)`` rows.

    Similar names differ by at most ``max_edits``, and by at most one edit per ``chars_per_edit`` characters of the
    longer name. An edit inserts, deletes or replaces one code point; case, whitespace and character width all matter.
    """
    pairs = generate_candidate_pairs(names, max_edits, chars_per_edit, tile_side)
    allowed_edits = expr(f"greatest(length, other_length) DIV {chars_per_edit}")
    matches = pairs.filter(
        levenshtein("name", "other_name", max_edits).between(0, allowed_edits)
    )
    return matches.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def generate_candidate_pairs(
    names: DataFrame, max_edits: int, chars_per_edit: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Generate pairs of names of similar length, once per shared block.

    To limit skew, large blocks are salted into buckets of about ``tile_side`` names, with one join key per bucket pair.
    """
    blocks = materialize(_blocks(names, max_edits, chars_per_edit), "blocks")
    block_sizes = blocks.groupBy("block").count().filter("count > 1")
    salted = skew_join(
        blocks,
        block_sizes.selectExpr("block", f"ceil(count / {tile_side}) AS parts"),
        ["block"],
    )
    salted = salted.join(names, "node").withColumn(
        "part", expr("pmod(xxhash64(node), parts)")
    )
    left = salted.selectExpr(
        "block",
        "part AS low",
        "explode(sequence(part, parts - 1)) AS high",
        "node",
        "name",
        "length(name) AS length",
    )
    right = salted.selectExpr(
        "block",
        "explode(sequence(0, part)) AS low",
        "part AS high",
        "node AS other",
        "name AS other_name",
        "length(name) AS other_length",
    )
    pairs = left.join(right, ["block", "low", "high"])
    return pairs.filter(
        f"(low < high OR node < other) AND abs(length - other_length) <= {max_edits}"
    )


def generate_cross_candidates(
    names: DataFrame, max_edits: int, chars_per_edit: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Pair each ``name`` that is not ``known`` with every known ``other_name``, once per shared block.

    To limit skew, each side of a large block is salted into buckets of about ``tile_side`` names, with one join key
    per bucket pair.
    """
    blocks = materialize(
        _blocks(names, max_edits, chars_per_edit).join(names, "node"), "blocks"
    )
    bucket_counts = blocks.groupBy("block").agg(
        ceil(count_if(~col("known")) / tile_side).alias("across"),
        ceil(count_if("known") / tile_side).alias("down"),
    )
    shared_blocks = skew_join(
        blocks, bucket_counts.filter("across > 0 AND down > 0"), ["block"]
    )
    left = shared_blocks.filter("NOT known").selectExpr(
        "block",
        "pmod(xxhash64(node), across) AS x",
        "explode(sequence(0, down - 1)) AS y",
        "name",
    )
    right = shared_blocks.filter("known").selectExpr(
        "block",
        "explode(sequence(0, across - 1)) AS x",
        "pmod(xxhash64(node), down) AS y",
        "name AS other_name",
    )
    return left.join(right, ["block", "x", "y"]).select("name", "other_name")


def _blocks(names: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """Generate blocking keys as ``(node, block)`` rows for each name that could match another, even a longer one."""
    if chars_per_edit < 4:
        raise ValueError(
            "with fewer than four characters per edit, close names need not share two grams"
        )
    edits_expr = (
        f"least({max_edits}, int(length(name) DIV {chars_per_edit - 1})) AS edits"
    )
    tokenized = names.selectExpr(
        "node", edits_expr, "regexp_extract_all(' ' || name, '(?s).', 0) AS letters"
    )
    bigrams_expr = "transform(letters, (letter, place) -> xxhash64(letter, get(letters, place + 1)))"
    bigrams = tokenized.filter("edits > 0").selectExpr(
        "node", "edits", f"explode({bigrams_expr}) AS gram"
    )
    bigrams_by_node = skew_join(
        bigrams, bigrams.groupBy("gram").count(), ["gram"]
    ).groupBy("node", "edits")
    rarest_bigrams = bigrams_by_node.agg(
        expr(
            "slice(sort_array(collect_list(struct(count, gram))).gram, 1, 2 * edits + 2) AS grams"
        )
    )
    keys_expr = "transform(grams, (gram, place) -> transform(slice(grams, 1, place), rarer -> xxhash64(rarer, gram)))"
    return rarest_bigrams.selectExpr(
        "node", f"explode(array_distinct(flatten({keys_expr}))) AS block"
    )
