"""Tests for the mechanisms that bound executor memory in long-running jobs."""

import pyarrow as pa

from candlemill.llm import tokens
from candlemill.llm.batches import map_batches
from candlemill.llm.frames import RollingCheckpoint, store
from tests.llm.test_packing import read_vocabulary

MEGABYTE = 1 << 20


def measure_batch_sizes(spark):
    """Send 8 MB of text to Python and return each Arrow batch's row count (``rows``) and bytes (``size``)."""
    schema = pa.schema({"rows": pa.int64(), "size": pa.int64()})

    def measure(batches):
        return (
            pa.record_batch([[len(batch)], [batch.nbytes]], schema=schema)
            for batch in batches
        )

    return map_batches(
        spark.range(2048, numPartitions=1).selectExpr("repeat('a', 4096) AS text"),
        measure,
        schema,
    )


def test_store_processes_all_rows_in_small_batches_and_restores_session_config(spark):
    batches = store(measure_batch_sizes(spark), "sizes").collect()
    assert sum(batch.rows for batch in batches) == 2048
    assert max(batch.size for batch in batches) < 2.1 * MEGABYTE
    assert measure_batch_sizes(spark).count() == 1


def test_rolling_checkpoint_uses_full_size_batches(spark):
    with RollingCheckpoint() as checkpoint:
        assert (
            checkpoint.advance(measure_batch_sizes(spark)).first().size >= 8 * MEGABYTE
        )


def test_encoders_share_tokenizer_but_not_word_cache():
    first, second = (tokens.create_encoder(read_vocabulary(), False) for _ in range(2))
    first.encode(pa.array(["some words to remember"]))
    assert first._tokenizer is second._tokenizer
    assert first._used > 0 == second._used
