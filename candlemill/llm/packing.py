"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing plan is built from a histogram of chunk lengths. The
histogram and plan scale with the sequence capacity, not the corpus size. Spark then ranks the chunks of each
length and looks up each rank's placement in the plan. Only counts are shuffled, never the chunks themselves.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from candlemill.llm.batches import Batches, map_batches, iter_text_slices, to_batches
from candlemill.llm.frames import materialize_bucketed, text_column, unwrap
from candlemill.llm.tokens import to_binary_array, create_encoder, broadcast_vocabulary

SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "length",
            "first_rank",
            "end_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ],
        pa.int64(),
    )
)


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
    eos_id: int = 0,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 token ids). Only documents longer than ``capacity`` are split,
    with the remainder first and full chunks after it. A null or empty text produces just ``eos_id``, and duplicate
    rows are treated as separate documents. With ``specials_as_text``, special tokens that appear in a text are
    encoded as ordinary text.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        # Create the encoder per task, so that idle workers don't keep its word table in memory during later stages.
        encoder = create_encoder(vocabulary.value, specials_as_text)
        for batch in batches:
            for first_row, texts in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                doc_lengths = np.diff(offsets) + 1
                chunk_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
                chunk_indices = (
                    np.arange(len(doc_indices))
                    - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
                )
                ends = doc_lengths[doc_indices] - capacity * (
                    chunk_counts[doc_indices] - 1 - chunk_indices
                )
                lengths = np.minimum(ends, capacity)
                chunks = to_binary_array(
                    np.insert(token_ids, offsets[1:], eos_id),
                    np.append(0, np.cumsum(lengths)),
                )
                columns = [
                    batch["doc_id"].take(first_row + doc_indices),
                    chunk_indices,
                    ends - lengths,
                    lengths,
                    chunks,
                ]
                yield pa.record_batch(columns, schema=_CHUNK_SCHEMA)

    return map_batches(
        docs.select(col("doc_id").cast("long"), text_column().alias("text")),
        tokenize_and_chunk,
        _CHUNK_SCHEMA,
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both 0-based and without gaps.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Every row gets a distinct position. The
    assignment among chunks of equal length depends on how the input is partitioned.
    """
    spark = chunks.sparkSession
    valid_length = when(
        col("length").cast("long").between(1, capacity), col("length").cast("int")
    )
    sorted_df = chunks.select(
        struct("*").alias("row"), valid_length.alias("length")
    ).sortWithinPartitions("length")
    indexed_df = sorted_df.withColumns(
        {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    bucketed_df = materialize_bucketed(indexed_df, "part", "pieces")
    histogram = dict(bucketed_df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = pa.Table.from_batches(
        to_batches(
            _iter_placements(plan_sequences(histogram, capacity)), _PLACEMENT_SCHEMA
        ),
        _PLACEMENT_SCHEMA,
    )
    joined_df = _rank_by_length(bucketed_df).join(
        broadcast(spark.createDataFrame(placements)), "length"
    )
    return unwrap(
        joined_df.filter("rank >= first_rank AND rank < end_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids"
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (chunk counts by length), each with the number of sequences that use it.

    A pattern combines the longest remaining chunk with the chunks that best fill the remaining capacity. It stays
    optimal while those chunks are available, so it is repeated until they run out. Each pattern therefore nearly
    exhausts one length, and there are fewer than ``3 * capacity`` patterns.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        pattern = solve_subset_sum(
            (
                (length, available[length] - (length == longest))
                for length in candidates
            ),
            slack,
        )
        pattern[longest] += 1
        num_sequences = min(
            available[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            available[length] -= count * num_sequences
            if not available[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_sequences


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_total: int
) -> Counter:
    """Solve bounded subset sum, returning the counts by length with the largest total up to ``max_total``.

    Lengths earlier in ``length_counts`` are preferred. Bit t of ``reachable`` is set if some combination sums to t.
    Equal-length chunks are added in groups of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable = 1
    mask = (2 << max_total) - 1
    history = []
    for length, count in length_counts:
        remaining = min(count, max_total // length)
        group_size = 1
        while remaining:
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> max_total:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _iter_placements(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield the rank range, chunks per sequence and starting position for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def _rank_by_length(chunks: DataFrame) -> DataFrame:
    """Assign a 0-based rank to the chunks of each length without shuffling them.

    Within a ``part``, equal-length chunks have consecutive ``serial`` values, so adding one offset converts them
    to ranks. Each partition's offsets are shuffled to its bucket as a single row.
    """
    runs = chunks.groupBy("part", "length").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("size")
    entries = runs.select(
        "part", struct("length", preceding_count - col("first")).alias("entry")
    )
    rank_offsets = entries.groupBy("part").agg(
        map_from_entries(collect_list("entry")).alias("shifts")
    )
    joined_df = chunks.join(rank_offsets.hint("shuffle_hash"), "part")
    return joined_df.selectExpr("row", "length", "serial + shifts[length] AS rank")
