"""Near-duplicate text detection using an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Documents with identical shingle sets are collapsed into one node. Each tree of the forest is the list of all
nodes, sorted by a different rotation of their MinHash signatures. A *region* is an LSH bucket: a run of nodes
that share a signature prefix. A small region is a single leaf; an oversized one is split on longer prefixes
until its leaves are small. Nodes in a leaf are compared with each other and with the preceding node, the leaf's
neighbour by longest common prefix, so a large cluster of near duplicates is connected in linear time.

Splitting must not lose any edges. If a split region still contains several connected components, an exact
prefix filter finds the nodes that could still be connected. Each is first compared with its most likely
matches, and the remaining candidates are compared in tiles of bounded size. Only this last step is superlinear,
and only for nodes that almost match a large cluster even on their rarest shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from candlemill.llm.batches import (
    Batches,
    lists,
    map_batches,
    numbers,
    apply_text_udf,
    iter_text_slices,
    to_batches,
)
from candlemill.llm.bloom import bloom_might_contain
from candlemill.llm.frames import identity, wrap_with_key, store, text_column, unwrap
from candlemill.llm.graph import (
    EDGE_SCHEMA,
    replicate_to_tiles,
    find_connected_components,
    find_local_components,
    with_representatives,
    merge_components,
    with_roots,
)
from candlemill.llm.prefixes import (
    assign_cells_by_largest_component,
    around_hubs,
    prefix_entries,
)
from candlemill.llm.words import hash_spans, hash_windows, mix64, raw_bytes
from candlemill.operators.skew import skew_join

_SKETCH = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)
_SETS = pa.schema({"shingles": pa.list_(pa.int64())})
_LEAVES = pa.schema(
    {
        "tree": pa.int32(),
        "region": pa.int64(),
        "node": pa.int64(),
        "anchor": pa.int64(),
        "whole": pa.bool_(),
    }
)
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LABEL_BITS = 60
_SHINGLES_AT_ONCE = 1024
_BLOCK_SHINGLES = 1 << 19


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. The number of trees is chosen so that a pair exactly at the threshold shares no region
    with probability at most ``miss_rate``; more similar pairs are missed far less often. The other settings
    affect performance only: regions share a prefix of ``min_depth`` values, leaves hold ``leaf_size`` nodes,
    a node is compared with its neighbour in up to ``chained_trees`` trees where its region was split, and each
    block of a tile holds ``block_size`` nodes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    min_depth: int = 5
    leaf_size: int = 16
    chained_trees: int = 3
    block_size: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie between 0 and 1, and a shingle needs a word"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @property
    def trees(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.min_depth))
        )

    @property
    def shifts(self) -> np.ndarray:
        """Bit offsets of the ``min_depth`` MinHash values within a packed integer."""
        return np.arange(self.min_depth)[::-1] * (_LABEL_BITS // self.min_depth)


def near_duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with too few words produces a
    single shingle; a null or blank text produces none and matches nothing. Every match is verified on the
    complete sets of 64-bit shingle hashes of the full texts. Duplicate rows get the same result.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    ``kept`` is true where ``doc_id`` equals ``component_id``.
    """
    groups = _assign_components(docs, forest).selectExpr(
        "key.id AS doc_id", "n_shingles", "leader.id AS component_id"
    )
    return groups.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated. Other ties on the id are broken by a hash of the text.
    """
    key_counts = (
        _assign_components(docs, forest)
        .groupBy("key", expr("key = leader AS leads"))
        .count()
    )
    duplicate_keys = store(key_counts.filter("count > 1 OR NOT leads"), "duplicates")
    keyed_df = wrap_with_key(docs)
    maybe_duplicate = bloom_might_contain(duplicate_keys, "key")
    deduped_df = (
        keyed_df.filter(maybe_duplicate)
        .dropDuplicates(["key"])
        .join(duplicate_keys.filter("NOT leads"), "key", "left_anti")
    )
    return unwrap(keyed_df.filter(~maybe_duplicate).union(deduped_df))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    data, offsets = raw_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    word_hashes = hash_spans(
        _ASCII_LOWER.take(data), word_bounds[::2], word_bounds[1::2]
    )
    shingles = hash_windows(word_hashes, width)
    for start, end in pairwise(np.searchsorted(word_bounds[::2], offsets).tolist()):
        if end - start < width:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def _assign_components(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its component as ``leader``."""
    sketch = apply_text_udf(
        docs.sparkSession, partial(_compute_signatures, forest=forest), _SKETCH
    )
    sketches = store(
        docs.select(identity().alias("key"), sketch.alias("s")).select("key", "s.*"),
        "sketches",
    )
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    nodes = by_fingerprint.agg(
        F.min("key").alias("key"), first("signature").alias("signature")
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()), "nodes")

    leaves = store(_find_candidate_leaves(nodes, forest), "leaves")
    candidates = store(_get_candidate_texts(docs, nodes, leaves, forest), "suspects")
    roots = find_connected_components(
        _confirm(
            candidates.select(explode("cells").alias("tile"), "node", "text"), forest
        )
    )
    roots = _resolve_split_regions(leaves, roots, candidates.drop("cells"), forest)

    representatives = with_representatives(nodes, roots, "key").select(
        "fingerprint", "leader"
    )
    joined_df = skew_join(sketches, representatives, ["fingerprint"], "left")
    return joined_df.select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def _compute_signatures(texts: pa.Array, forest: LSHForestConfig) -> list:
    """Compute each text's shingle count, fingerprint and MinHash signature (one packed integer per tree)."""
    multipliers = (
        mix64(
            np.arange(1, forest.trees * forest.min_depth + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.full(
        (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    sets = list(shingle_sets(texts, forest.shingle_words))
    for row, shingles in zip(min_hashes, sets):
        keys = shingles.astype(np.uint32) | 1
        for start in range(0, len(keys), _SHINGLES_AT_ONCE):
            np.minimum(
                row,
                (multipliers[:, None] * keys[start : start + _SHINGLES_AT_ONCE]).min(
                    axis=1
                ),
                out=row,
            )
    values = (
        mix64(min_hashes.astype(np.uint64)) >> (64 - _LABEL_BITS // forest.min_depth)
    ).astype(np.int64)
    packed = (values.reshape(-1, forest.min_depth) << forest.shifts).sum(axis=1)
    fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        [len(shingles) for shingles in sets],
        fingerprints,
        lists(packed, np.full(len(texts), forest.trees)),
    ]


def _find_candidate_leaves(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return the leaf assignments of nodes that may share a region with another node."""
    labels = nodes.selectExpr(
        "node", "signature", "posexplode(signature) AS (tree, region)"
    ).selectExpr(
        "tree", "region", f"signature[(tree + 1) % {forest.trees}] AS deeper", "node"
    )
    sorted_labels = labels.repartitionByRange("region", "tree", "deeper", "node")
    sorted_labels = sorted_labels.sortWithinPartitions(
        "region", "tree", "deeper", "node"
    )
    return map_batches(
        sorted_labels, partial(map, partial(cut_leaves, forest=forest)), _LEAVES
    )


def cut_leaves(labels: pa.RecordBatch, forest: LSHForestConfig) -> pa.RecordBatch:
    """Split a batch of sorted labels into leaves.

    A leaf's ``anchor`` is the preceding node in the region, or the leaf's smallest node if there is none.
    ``whole`` is true if the leaf covers its entire region. It is always false for the first and last regions,
    which may continue in adjacent batches.
    """
    tree, region, next_label, node = map(numbers, labels.columns)
    extra_prefix_len = (
        (next_label[1:] ^ next_label[:-1])[:, None] >> forest.shifts == 0
    ).sum(axis=1)
    same_region = (tree[1:] == tree[:-1]) & (region[1:] == region[:-1])
    common_prefix = np.append(
        0, np.where(same_region, forest.min_depth + extra_prefix_len, 0)
    )

    depth = np.full(len(node), forest.min_depth)
    for level in range(forest.min_depth, 2 * forest.min_depth + 1):
        branch_ids = np.cumsum(common_prefix < level)
        depth += np.bincount(branch_ids)[branch_ids] > forest.leaf_size
    is_leaf_start = common_prefix < depth
    leaf_starts = np.flatnonzero(is_leaf_start)
    anchors = np.where(
        common_prefix[leaf_starts] > 0,
        node[leaf_starts - 1],
        np.minimum.reduceat(node, leaf_starts),
    )

    region_ids = np.cumsum(common_prefix == 0)
    covers_region = (
        (depth == forest.min_depth)
        & (region_ids != region_ids[0])
        & (region_ids != region_ids[-1])
    )
    leaves = pa.record_batch(
        [tree, region, node, anchors[np.cumsum(is_leaf_start) - 1], covers_region],
        schema=_LEAVES,
    )
    return leaves.filter(~covers_region | (np.bincount(region_ids)[region_ids] > 1))


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, leaves: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the text of each node in ``leaves`` and the comparison groups (``cells``) it belongs to.

    Leaves with the same anchor form one cell, so texts that collide in many trees are shuffled only once.
    """
    anchors = leaves.groupBy("node").agg(
        expr("collect_set(anchor) FILTER (WHERE whole) AS sparse"),
        expr(
            "sort_array(collect_list(struct(tree, anchor)) FILTER (WHERE NOT whole)).anchor AS crowded"
        ),
    )
    chained_anchors = F.slice("crowded", 1, forest.chained_trees)
    assignments = anchors.select(
        "node", explode(array_union("sparse", chained_anchors)).alias("cell")
    )
    # Add an anchor to its cell only if another node is assigned to it. A null cell just fetches the node's text.
    members = assignments.selectExpr(
        "explode(array(node, cell)) AS member", "nullif(cell, node) AS shared"
    )
    cells = members.groupBy(col("member").alias("node")).agg(
        collect_set("shared").alias("cells")
    )
    candidates = store(
        cells.join(nodes.select("node", "key", "n_shingles"), "node"), "wanted"
    )
    texts = docs.select(identity().alias("key"), text_column().alias("text")).filter(
        bloom_might_contain(candidates, "key")
    )
    return texts.join(candidates, "key").drop("key").dropDuplicates(["node"])


def _resolve_split_regions(
    leaves: DataFrame, roots: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return ``roots`` updated with all remaining edges between nodes that share a split region."""

    def compute_shingles(text_batch: pa.Array) -> list:
        sets = list(shingle_sets(text_batch, forest.shingle_words))
        return [
            lists(
                np.concatenate(sets).view(np.int64),
                np.array([len(shingles) for shingles in sets]),
            )
        ]

    split_regions = with_roots(
        leaves.filter("NOT whole").select("tree", "region", "node"), roots
    )
    unresolved = store(
        assign_cells_by_largest_component(split_regions, "tree", "region")
        .select("node", "root")
        .distinct(),
        "unsettled",
    )
    if unresolved.isEmpty():
        return roots
    shingles = apply_text_udf(texts.sparkSession, compute_shingles, _SETS)[
        "shingles"
    ].alias("shingles")
    sets = store(
        texts.join(unresolved, "node").select("node", "root", shingles), "sets"
    )
    entries = store(prefix_entries(sets, forest.exact_threshold), "entries")

    block_fraction = greatest(
        lit(1 / forest.block_size), least(col("n_shingles") / _BLOCK_SHINGLES, lit(1.0))
    )
    for assign_cells in (
        around_hubs,
        lambda df: assign_cells_by_largest_component(df, "shingle"),
    ):
        members = store(
            assign_cells(with_roots(entries, roots)).select("cell", "node", "host"),
            "members",
        )
        if members.isEmpty():
            continue
        tiles = replicate_to_tiles(members.join(texts, "node"), block_fraction)
        edges = store(
            _confirm(
                tiles.selectExpr("xxhash64(cell, low, high) AS tile", "node", "text"),
                forest,
            ),
            "links",
        )
        roots = merge_components(roots, edges)
    return roots


def _confirm(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return edges spanning each component within a ``tile``."""

    def iter_shingle_sets(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            sets = (
                hashes
                for _, chunk in iter_text_slices(batch["text"])
                for hashes in shingle_sets(chunk, forest.shingle_words)
            )
            yield from zip(batch["tile"].to_pylist(), batch["node"].to_pylist(), sets)

    def iter_edges(batches: Batches) -> Iterator[tuple]:
        for _, members in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, nodes, sets = zip(*members)
            left, right = np.nonzero(
                np.triu(_jaccard_adjacency(sets, forest.exact_threshold), 1)
            )
            matched_nodes, roots = find_local_components(
                np.take(nodes, left), np.take(nodes, right)
            )
            yield from (
                edge
                for edge in zip(matched_nodes.tolist(), roots.tolist())
                if edge[0] != edge[1]
            )

    # Tiles hold from two to hundreds of texts. Range partitioning balances texts across tasks; hashing would not.
    tiles = texts.repartitionByRange("tile").sortWithinPartitions("tile")
    return map_batches(
        tiles, lambda batches: to_batches(iter_edges(batches), EDGE_SCHEMA), EDGE_SCHEMA
    )


def _jaccard_adjacency(sets: tuple[np.ndarray, ...], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose Jaccard similarity is at least ``threshold``.

    Intersection sizes come from a matrix product over the shingles that occur in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    chunk_starts = np.flatnonzero(np.diff(columns // _SHINGLES_AT_ONCE, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros((len(sets), _SHINGLES_AT_ONCE), np.float32)
        incidence[rows[start:end], columns[start:end] % _SHINGLES_AT_ONCE] = 1
        intersections += incidence @ incidence.T
    return threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
