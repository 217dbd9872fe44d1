"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Queries and candidates are sparse vectors of signed integer weights. Candidates are partitioned into shards and
queries into blocks, and a task indexes one shard for one block. The shard is scanned in segments, so that the
k-th best score from earlier segments sets the score threshold for the next.

A term's *upper bound* is its maximum contribution to any candidate's score. The lowest-bound terms whose bounds
sum to less than the threshold are *non-essential*: their posting lists are never traversed, only probed for
candidates that can still reach the threshold after the essential terms are scored. Spark then merges the top-k
results of all shards.

When there are many shards, they are searched in batches of increasing size (*waves*). A query's k-th best score
from earlier batches is its minimum score (``floor``) in the next, so pruning starts at a shard's first candidate
and only the few matches that could still enter the top k are sent to the merge.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from candlemill.llm.batches import numbers
from candlemill.llm.frames import store
from candlemill.session import ship_library

_MATCH_SCHEMA = "query bigint, query_id bigint, id bigint, score bigint"
_NO_SCORE_THRESHOLD = -(1 << 63)


@dataclass(frozen=True)
class SearchConfig:
    """Partition sizes for the search. They affect performance only, not results.

    A shard holds about ``shard_postings`` postings and a query block about ``block_postings``. A shard's first
    segment has ``first_segment`` candidates, and each later segment's end offset is ``growth`` times the previous
    one. Shard batches grow by the same factor.
    """

    shard_postings: int = 1 << 19
    block_postings: int = 1 << 18
    first_segment: int = 1024
    growth: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.shard_postings, self.block_postings, self.first_segment) < 1
            or self.growth < 2
        ):
            raise ValueError(
                f"sizes must be positive and the growth at least 2: {self}"
            )

    def waves(self, num_shards: int) -> list[range]:
        start = num_shards // self.growth
        return [*(self.waves(start) if start else []), range(start, num_shards)]


def dense_terms(vector: Column) -> list[Column]:
    """Convert a dense integer array to ``terms`` (its indices) and ``weights`` (its values) columns."""
    return [
        F.slice(sequence(lit(0), size(vector)), 1, size(vector)).alias("terms"),
        vector.alias("weights"),
    ]


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs have an integer ``id`` and equal-length integer arrays ``terms`` and ``weights``. The score is the
    inner product over shared terms, so a candidate that is empty or shares no terms scores 0. Ties are broken by
    the smaller id, and candidates with the same id as the query are excluded.

    Rows with a null in these columns or arrays, or with mismatched array lengths, are dropped. Duplicate rows are
    retained on both sides, and the weights of a term repeated within a row are summed. An error is raised if the
    weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_library(queries.sparkSession)
    query_df, num_blocks = _assign_partitions(queries, "block", config.block_postings)
    candidate_df, num_shards = _assign_partitions(
        candidates, "shard", config.shard_postings
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    top_k = None
    queries_with_threshold = query_df.withColumn("floor", lit(None).cast("long"))
    for shard_batch in config.waves(num_shards):
        matches = _search_shard_batch(
            queries_with_threshold, candidate_df, num_blocks, shard_batch, k, config
        )
        merged = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = merged.withColumn("rank", rank).filter(col("rank") <= k)
        if shard_batch.stop < num_shards:
            top_k = store(top_k, "matches")
            thresholds = top_k.filter(col("rank") == k).selectExpr(
                "query AS serial", "score AS floor"
            )
            queries_with_threshold = query_df.join(thresholds, "serial", "left")
    return top_k.select("query_id", "rank", "id", "score")


class Segment:
    """Inverted index over a slice of candidates. ``traversed`` and ``probed`` count work across all searches."""

    def __init__(self, candidates: pa.Table):
        self.ids = numbers(candidates["id"])
        terms, rows, weights = _build_postings(candidates)
        term_starts = np.flatnonzero(
            np.append(True, terms[1:] != terms[:-1])[: len(terms)]
        )
        self.terms = terms[term_starts]
        self.postings = list(
            zip(np.split(rows, term_starts[1:]), np.split(weights, term_starts[1:]))
        )
        self.highest = np.maximum(np.maximum.reduceat(weights, term_starts), 0)
        self.lowest = np.minimum(np.minimum.reduceat(weights, term_starts), 0)
        self.longest_square = ceil(
            np.bincount(rows, np.square(weights, dtype=float)).max(initial=0)
            * (1 + 1e-6)
        )
        self.traversed = self.probed = 0

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of exactly those candidates that score at least ``min_score``."""
        term_indices, found = _look_up(self.terms, terms)
        term_indices, weights = term_indices[found], weights[found]
        upper_bounds = np.maximum(
            weights * self.highest[term_indices], weights * self.lowest[term_indices]
        )
        order = np.argsort(upper_bounds)
        term_indices, weights = term_indices[order].tolist(), weights[order].tolist()
        cumulative_bounds = [0, *accumulate(upper_bounds[order].tolist())]
        squared_norms = [0, *accumulate(weight * weight for weight in weights)]
        if isqrt(squared_norms[-1] * self.longest_square) >= 1 << 63:
            raise OverflowError("the weights are too large for scores of 64 bits")
        num_non_essential = max(bisect_left(cumulative_bounds, min_score) - 1, 0)

        def max_contribution(num_terms: int) -> int:
            """Bound the score from the first ``num_terms`` terms, using Cauchy-Schwarz where it is tighter."""
            return min(
                cumulative_bounds[num_terms],
                isqrt(squared_norms[num_terms] * self.longest_square),
            )

        scores = np.zeros(len(self.ids), np.int64)
        for i in range(num_non_essential, len(term_indices)):
            rows, values = self.postings[term_indices[i]]
            np.add.at(scores, rows, weights[i] * values)
            self.traversed += len(rows)
        candidate_rows = np.flatnonzero(
            scores >= min_score - max_contribution(num_non_essential)
        )
        scores = scores[candidate_rows]
        for i in reversed(range(num_non_essential)):
            if not len(candidate_rows):
                break
            rows, values = self.postings[term_indices[i]]
            positions, found = _look_up(rows, candidate_rows)
            scores += weights[i] * values[positions] * found
            self.probed += len(candidate_rows)
            competitive = scores >= min_score - max_contribution(i)
            candidate_rows = candidate_rows[competitive]
            scores = scores[competitive]
        return self.ids[candidate_rows], scores


def search_shard(
    queries: pa.Table, shard: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    """Return each query's top ``k`` matches in one shard, excluding scores below its ``floor`` if one is set."""
    shard, offsets = shard.sort_by("id"), [0, config.first_segment]
    while offsets[-1] < len(shard):
        offsets.append(offsets[-1] * config.growth)
    find_top_k = partial(
        best_matches, [Segment(shard[start:end]) for start, end in pairwise(offsets)], k
    )
    terms, rows, weights = _build_postings(queries)
    by_query = np.split(
        np.argsort(rows), np.cumsum(np.bincount(rows, minlength=len(queries)))
    )
    query_args = zip(
        numbers(queries["id"]),
        by_query,
        queries["floor"].fill_null(_NO_SCORE_THRESHOLD).to_pylist(),
    )
    hits = [
        find_top_k(query_id, terms[indices], weights[indices], floor)
        for query_id, indices, floor in query_args
    ]
    query_keys = queries.select(["serial", "id"]).take(
        np.repeat(np.arange(len(hits)), [len(ids) for ids, _ in hits])
    )
    ids, scores = np.hstack([np.zeros((2, 0), np.int64), *hits])
    return pa.table(
        {
            "query": query_keys["serial"],
            "query_id": query_keys["id"],
            "id": ids,
            "score": scores,
        }
    )


def best_matches(
    segments: list[Segment],
    k: int,
    own_id: int,
    terms: np.ndarray,
    weights: np.ndarray,
    floor: int = _NO_SCORE_THRESHOLD,
) -> np.ndarray:
    """Return one query's top ``k`` matches as an array with ids in row 0 and scores in row 1.

    Segments are in ascending id order, so a candidate from a later segment loses a tie. A candidate that ties with
    ``floor`` may still win, because that threshold comes from other shards.
    """
    top_k = np.zeros((2, 0), np.int64)
    for segment in segments:
        min_score = int(top_k[1, -1]) + 1 if top_k.shape[1] == k else floor
        top_k = np.hstack([top_k, segment.reaching(terms, weights, min_score)])
        top_k = top_k[:, top_k[0] != own_id]
        top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
    return top_k


def _search_shard_batch(
    queries: DataFrame,
    candidates: DataFrame,
    num_blocks: int,
    shards: range,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Search a batch of shards and return the matches for each ``tile``, a (query block, shard) pair."""
    num_tiles = num_blocks * len(shards)
    shard_offset = col("shard") - shards.start
    block_tiles = sequence(
        col("block") * len(shards), (col("block") + 1) * len(shards) - 1
    )
    shard_tiles = sequence(shard_offset, lit(num_tiles - 1), lit(len(shards)))
    # A tile's cost is the product of its two input sizes, so Spark must not coalesce partitions by byte size. Hash
    # partitioning would give some tasks several tiles and others none, so assign the tiles round-robin.
    num_partitions = min(
        num_tiles, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    queries, candidates = (
        df.withColumn("tile", explode(tiles))
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        for df, tiles in (
            (queries, block_tiles),
            (candidates.filter(shard_offset.between(0, len(shards) - 1)), shard_tiles),
        )
    )
    return queries.cogroup(candidates).applyInArrow(
        lambda block, shard: search_shard(block, shard, k, config), _MATCH_SCHEMA
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, target_postings: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a ``serial`` row id and ``partition_col`` added, and the number of partitions.

    Partitioning by a hash of ``serial`` spreads out duplicate rows and ids. The column is materialized so that it
    stays stable across task retries.
    """
    typed_df = df.select(
        col("id").cast("long"),
        *(col(name).cast("array<long>") for name in ("terms", "weights")),
    )
    valid_df = typed_df.dropna().filter(
        "size(terms) = size(weights) AND NOT exists(terms || weights, it -> it IS NULL)"
    )
    stored_df = store(
        valid_df.withColumn("serial", monotonically_increasing_id()),
        f"{partition_col}s",
    )
    num_partitions = ceil(
        (stored_df.agg(F.sum(size("terms") + 1)).first()[0] or 1) / target_postings
    )
    return (
        stored_df.withColumn(
            partition_col, pmod(xxhash64("serial"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _build_postings(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term, row index and summed weight arrays for each distinct (term, row), sorted by term and row."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    rows = np.repeat(np.arange(len(terms)), numbers(terms.value_lengths()))
    terms = numbers(terms.flatten())
    weights = numbers(weights.flatten())
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], rows[order]
    group_starts = np.flatnonzero(
        np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[
            : len(terms)
        ]
    )
    return (
        terms[group_starts],
        rows[group_starts],
        np.add.reduceat(weights[order], group_starts),
    )


def _look_up(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``targets``, returning their positions and a mask of which were found."""
    if not len(sorted_values):
        return np.zeros(len(targets), int), np.zeros(len(targets), bool)
    positions = sorted_values[:-1].searchsorted(targets)
    return positions, sorted_values[positions] == targets
