"""A Bloom filter over 64-bit hashes, used to drop most non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from candlemill.llm.batches import numbers
from candlemill.session import ship_library

_MAX_BITS = 1 << 28
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB for broadcasting. Exceeding its capacity only raises the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, bits_per_hash: int = 64) -> BloomFilter:
        """Build a filter from a single-column DataFrame of hashes. The bits are computed on the executors."""
        n_bits = min(1 << (bits_per_hash * hashes.count() + 64).bit_length(), _MAX_BITS)
        probe_exprs = ", ".join(
            f"shiftright(hash, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
        )
        bits = hashes.toDF("hash").selectExpr(f"explode(array({probe_exprs})) AS place")
        nonzero_words = (
            bits.groupBy(expr("place DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[numbers(nonzero_words[0])] = numbers(nonzero_words[1])
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_positions = (hashes >> shift) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                (
                    self.words.take(bit_positions >> 6) >> (bit_positions & 63) & 1
                ).astype(bool)
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices


def bloom_might_contain(listed: DataFrame, key: str) -> Column:
    """Check whether a row's ``key`` is in ``listed``, allowing false positives. Only key hashes are sent to Python.

    Rows that fail this check can bypass a join with ``listed``, which avoids shuffling their text.
    """
    ship_library(listed.sparkSession)
    broadcast_filter = listed.sparkSession.sparkContext.broadcast(
        BloomFilter.of(listed.select(xxhash64(key)), 12)
    )

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(
                broadcast_filter.value.passing(numbers(hashes)), minlength=len(hashes)
            )
            > 0
        )

    return arrow_udf(might_contain, "boolean").asNondeterministic()(xxhash64(key))
