"""Exact counts of all frequent phrases (n-grams).

Texts are tokenized once, in *blocks* of a few megabytes. Words are counted across all blocks, and each block is
re-encoded as a sequence of frequent-word ranks. Adjacent pairs are then counted in tiles, and the block is re-encoded
as a sequence of frequent-pair ranks. Two adjacent pairs overlap to form a trigram, so repeating this step yields each
longer n-gram, and a phrase is counted only if both of its shorter subphrases are frequent.

No vocabulary is collected or broadcast. Words and pairs are hash-partitioned into *buckets*. Each block sends one row
of partial counts to each bucket, so even the most frequent phrase shuffles only one count per block. A block receives
global counts only for its own entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.batches import (
    Batches,
    lists,
    map_batches,
    numbers,
    iter_text_slices,
)
from candlemill.llm.frames import RollingCheckpoint, store, text_column
from candlemill.llm.pair_tiles import (
    SEPARATOR,
    count_pairs,
    encode,
    rank_pairs,
    pack_int32_pair,
    drop_unpaired_ranks,
)
from candlemill.llm.words import hash_spans, mix64, raw_bytes
from candlemill.operators.skew import skew_join

UNDETERMINED_LANGUAGE = "und"
# Phrases never cross a phrase delimiter. Blanks only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
BLOCK_BYTES = 1 << 23

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + BLANKS))
_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_BYTES_PER_WORD = 8
_BLOCK_SCHEMA = pa.schema(
    {"size": pa.int64(), "sequence": pa.binary(), "entries": pa.binary()}
)
_WORD_BLOCK_SCHEMA = _BLOCK_SCHEMA.append(
    pa.field("totals", pa.list_(pa.struct({"lang": pa.string(), "n": pa.int64()})))
)


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` has ``lang``, a ``words`` array and ``count``; ``totals`` has the word count ``n`` per ``lang``.

    For each split point of a phrase, left to right, ``heads`` holds the prefix count and ``tails`` the suffix count.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> PhraseCounts:
    """Count, per ``lang``, all phrases of one to ``longest`` words that occur at least ``min_count`` times.

    A-Z are lowercased. Text is split into segments on ``PHRASE_DELIMITERS`` and into words on ``BLANKS``. Null text is
    treated as empty and a null language as ``und``. Overlapping occurrences and duplicate rows are all counted. A text
    longer than ``block_bytes`` produces an oversized block and is never split. Empty input yields no phrases.
    """

    def estimate_num_buckets(blocks: DataFrame) -> int:
        return ceil(
            (blocks.agg(F.sum("size")).first()[0] or 0) * _BYTES_PER_WORD / block_bytes
        )

    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        text_column(),
    )
    tokenized = map_batches(
        texts, partial(_split_into_blocks, block_bytes), _WORD_BLOCK_SCHEMA
    )
    with RollingCheckpoint() as block_checkpoint, RollingCheckpoint() as count_checkpoint:
        blocks = block_checkpoint.advance(
            tokenized.withColumn("block", monotonically_increasing_id())
        )
        totals = store(
            blocks.select(inline("totals")).groupBy("lang").agg(F.sum("n").alias("n")),
            "totals",
        )
        counts = count_checkpoint.advance(
            _aggregate_counts(
                blocks, _WORD_UNIT, min_count, estimate_num_buckets(blocks)
            )
        )
        words = counts.select(inline("found")).selectExpr(
            "id", "lang", "array(string(word)) AS words", "count"
        )
        empty_counts = array().cast("array<bigint>")
        levels, unit = [
            store(
                words.withColumns({"heads": empty_counts, "tails": empty_counts}),
                "phrases",
            )
        ], _WORD_UNIT
        while len(levels) < longest:
            blocks, unit = (
                block_checkpoint.advance(_rank_blocks(blocks, unit, counts)),
                _PAIR_UNIT,
            )
            if not (num_buckets := estimate_num_buckets(blocks)):
                break
            counts = count_checkpoint.advance(
                _aggregate_counts(blocks, unit, min_count, num_buckets)
            )
            levels.append(
                store(
                    _expand_pairs_to_phrases(
                        counts.select(inline("found")), levels[-1]
                    ),
                    "phrases",
                )
            )
    return PhraseCounts(reduce(DataFrame.union, levels).drop("id"), totals)


@dataclass(frozen=True)
class _Block:
    """A sequence of separators and 1-based indices into ``entries``: initially words, later phrases in rank order."""

    sequence: np.ndarray
    entries: pa.Table

    @classmethod
    def unpack(cls, row: pa.Table | pa.RecordBatch) -> _Block:
        planes, entries = (
            pa.ipc.open_stream(row[name][0].as_buffer()).read_all()
            for name in ("sequence", "entries")
        )
        return cls(
            np.column_stack([numbers(plane) for plane in planes.columns])
            .view("<i4")
            .ravel(),
            entries,
        )

    def pack(self) -> dict[str, list]:
        """Serialize to one row. The sequence is split into byte planes, which compress much better separately."""
        planes = pa.table(
            list(self.sequence.astype("<i4").view(np.uint8).reshape(-1, 4).T),
            list("0123"),
        )
        row = {"size": [len(self.sequence)]}
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for name, table in (("sequence", planes), ("entries", self.entries)):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), table.schema, options=options
            ) as writer:
                writer.write_table(table)
            row[name] = [sink.getvalue().to_pybytes()]
        return row

    def count_words(self) -> tuple[np.ndarray, list]:
        lang, word = (column.combine_chunks() for column in self.entries.columns)
        data, offsets = raw_bytes(word)
        columns = [
            lang,
            word,
            np.bincount(self.sequence)[1:],
            np.arange(1, len(word) + 1),
        ]
        return hash_spans(data, offsets[:-1], offsets[1:]), columns

    def rank_words(self, frequent: pa.Table) -> np.ndarray:
        rank_by_index = np.full(len(self.entries) + 1, SEPARATOR, np.int32)
        rank_by_index[numbers(frequent["number"])] = np.arange(1, len(frequent) + 1)
        return rank_by_index[self.sequence]

    def count_pairs(self) -> tuple[np.ndarray, list]:
        *ranks, counts = count_pairs(self.sequence)
        left, right = (numbers(self.entries["id"])[side - 1] for side in ranks)
        return mix64(mix64(left.view(np.uint64)) + right.view(np.uint64)), [
            left,
            right,
            counts,
        ]

    def rank_pairs(self, frequent: pa.Table) -> np.ndarray:
        sides = (
            numbers(pc.index_in(frequent[side], self.entries["id"])) + 1
            for side in ("left", "right")
        )
        return rank_pairs(self.sequence, *sides)


@dataclass(frozen=True)
class _CountingUnit:
    """The unit being counted, either a (language, word) or a pair of phrases, keyed by its first two ``fields``.

    ``count`` returns the hash and field values of each entry in a block. The ``echoed`` fields are passed through the
    aggregation, and ``rank`` builds the block's next sequence from the frequent entries in rank order.
    """

    fields: pa.Schema
    echoed: tuple[str, ...]
    count: Callable[[_Block], tuple[np.ndarray, list]]
    rank: Callable[[_Block, pa.Table], np.ndarray]


_WORD_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "word": pa.binary(),
        "count": pa.int64(),
        "number": pa.int32(),
    }
)
_PAIR_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64(), "count": pa.int64()})
_WORD_UNIT = _CountingUnit(
    _WORD_SCHEMA, ("number",), _Block.count_words, _Block.rank_words
)
_PAIR_UNIT = _CountingUnit(
    _PAIR_SCHEMA, ("left", "right"), _Block.count_pairs, _Block.rank_pairs
)


def _split_into_blocks(block_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        for start, texts in iter_text_slices(batch["text"], block_bytes, block_bytes):
            block, totals = _split_words(
                texts, batch["lang"][start : start + len(texts)]
            )
            if totals:
                yield pa.record_batch(
                    block.pack() | {"totals": [totals]}, schema=_WORD_BLOCK_SCHEMA
                )


def _split_words(
    texts: pa.Array, languages: pa.Array
) -> tuple[_Block, list[tuple[str, int]]]:
    """Tokenize texts into a block and return it with the nonzero word counts per language."""
    data, text_offsets = raw_bytes(
        pc.ascii_lower(pc.binary_replace_slice(texts, 0, 0, "."))
    )
    in_word = _IS_WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = edges[::2].copy()
    word_offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])]
    vocabulary, word_codes = encode(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    )

    lang_names, lang_codes = encode(languages)
    lang_codes = lang_codes.repeat(np.diff(np.searchsorted(starts, text_offsets)))
    unique_keys, key_indices = encode(pack_int32_pair(lang_codes, word_codes))
    lang_indices, word_indices = np.divmod(numbers(unique_keys), 1 << 32)
    sequence = np.insert(
        key_indices + 1,
        np.unique(np.searchsorted(starts, np.flatnonzero(_IS_DELIMITER_BYTE[data]))),
        SEPARATOR,
    )
    block = _Block(
        sequence,
        pa.table(
            {
                "lang": lang_names.take(lang_indices),
                "word": vocabulary.take(word_indices),
            }
        ),
    )
    return block, [
        total
        for total in zip(lang_names.to_pylist(), np.bincount(lang_codes).tolist())
        if total[1]
    ]


def _aggregate_counts(
    blocks: DataFrame, unit: _CountingUnit, min_count: int, num_buckets: int
) -> DataFrame:
    """Sum partial counts by hash bucket and return the frequent entries per bucket and ``block``.

    Each row holds lists of the entries' pass-through fields, new ``id`` and global ``count``. Every frequent entry
    also appears in the ``found`` list of exactly one row.
    """
    field_types = {field.name: field.type for field in unit.fields} | {"id": pa.int64()}
    partial_cols = unit.fields.names
    result_cols = [*unit.echoed, "id", "count"]
    found_cols = [*unit.fields.names[:3], "id"]
    partial_schema = pa.schema(
        {"lot": pa.int64(), "block": pa.int64()}
        | {name: pa.list_(field_types[name]) for name in partial_cols}
    )
    found_type = pa.list_(pa.struct({name: field_types[name] for name in found_cols}))
    result_schema = pa.schema(
        {"block": pa.int64(), "found": found_type}
        | {name: pa.list_(field_types[name]) for name in result_cols}
    )

    def emit_partial_counts(batches: Batches) -> Batches:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            hashes, columns = unit.count(_Block.unpack(row))
            bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
            entries = pa.record_batch(columns, schema=unit.fields).take(
                np.argsort(bucket_ids, kind="stable")
            )
            buckets, sizes = np.unique(bucket_ids, return_counts=True)
            list_columns = [lists(column, sizes) for column in entries.columns]
            yield pa.record_batch(
                [buckets, pa.repeat(row["block"][0], len(sizes)), *list_columns],
                schema=partial_schema,
            )

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        entries = {
            name: partials[name].combine_chunks().flatten() for name in partial_cols
        }
        source_rows = np.repeat(
            np.arange(len(partials)), numbers(pc.list_value_length(partials["count"]))
        )
        unique_keys, key_indices = encode(
            pack_int32_pair(*(encode(entries[name])[1] for name in partial_cols[:2]))
        )
        totals = np.zeros(len(unique_keys), np.int64)
        np.add.at(totals, key_indices, numbers(entries["count"]))
        ids = np.cumsum(totals >= min_count) * num_buckets + partials["lot"][0].as_py()
        merged = pa.record_batch(
            entries | {"count": totals[key_indices], "id": ids[key_indices]}
        )

        def group_by_block(values: pa.Array, indices: np.ndarray) -> pa.ListArray:
            return lists(
                values.take(indices),
                np.bincount(source_rows[indices], minlength=len(partials)),
            )

        frequent = np.flatnonzero(totals[key_indices] >= min_count)
        first_occurrences = frequent[
            np.diff(np.maximum.accumulate(key_indices[frequent]), prepend=-1) > 0
        ]
        found = group_by_block(
            merged.select(found_cols).to_struct_array(), first_occurrences
        )
        columns = [
            partials["block"],
            found,
            *(group_by_block(merged[name], frequent) for name in result_cols),
        ]
        return pa.table(columns, schema=result_schema).take(
            np.unique(source_rows[frequent])
        )

    partials = map_batches(
        blocks.select("block", "sequence", "entries"),
        emit_partial_counts,
        partial_schema,
    )
    return partials.groupBy("lot").applyInArrow(
        merge_partial_counts, from_arrow_schema(result_schema)
    )


def _rank_blocks(
    blocks: DataFrame, unit: _CountingUnit, counts: DataFrame
) -> DataFrame:
    """Re-encode each block as a sequence of its frequent entries, ranked by corpus-wide count."""
    schema = _BLOCK_SCHEMA.append(pa.field("block", pa.int64()))
    counts = counts.drop("found")

    def rank_block(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        frequent = pa.table(
            {
                name: block_counts[name].combine_chunks().flatten()
                for name in (*unit.echoed, "id", "count")
            }
        )
        frequent = frequent.take(np.argsort(-numbers(frequent["count"])))
        sequence = drop_unpaired_ranks(unit.rank(_Block.unpack(row), frequent))
        if not len(sequence):
            return schema.empty_table()
        return pa.table(
            _Block(sequence, frequent.select(["id"])).pack() | {"block": row["block"]},
            schema=schema,
        )

    cogrouped = (
        blocks.select("block", "sequence", "entries")
        .groupBy("block")
        .cogroup(counts.groupBy("block"))
    )
    return cogrouped.applyInArrow(rank_block, from_arrow_schema(schema))


def _expand_pairs_to_phrases(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Join each pair to its two overlapping ``subphrases`` and merge them into a phrase one word longer."""
    for side in ("left", "right"):
        parts = subphrases.select(
            col("id").alias(side), struct("*").alias(f"{side}_part")
        )
        pairs = skew_join(pairs, parts, [side])
    return pairs.selectExpr(
        "id",
        "left_part.lang",
        "array_append(left_part.words, element_at(right_part.words, -1)) AS words",
        "count",
        "array_append(left_part.heads, left_part.count) AS heads",
        "array_prepend(right_part.tails, right_part.count) AS tails",
    )
