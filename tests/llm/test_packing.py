import math
import os
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries, tokens
from candlemill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    solve_subset_sum,
    pack_chunks,
    plan_sequences,
)
from tests.llm.corpus import (
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    read_records,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!:'<|7",
    "  ",
    "the",
    "A",
    "s",
    "'ll",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
]


def read_vocabulary(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def tokenizer_and_encoder(
    plain_specials: bool = False,
) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer, tokens.WordEncoder(read_vocabulary(), plain_specials)


def reference_chunks(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    token_ids = np.array(
        [
            *tokenizer_and_encoder()[0]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ],
        "<u4",
    )
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, chunk_index, start, end - start, token_ids[start:end].tobytes())
        for chunk_index, (start, end) in enumerate(spans)
    ]


def collect_sequences(packed_rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    sorted_rows = sorted(packed_rows, key=itemgetter("sequence_id", "offset"))
    sequences = {
        sequence_id: list(group)
        for sequence_id, group in groupby(sorted_rows, itemgetter("sequence_id"))
    }
    for chunks in sequences.values():
        ends = np.cumsum([chunk["length"] for chunk in chunks]).tolist()
        assert [chunk["offset"] for chunk in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    ),
    st.booleans(),
)
@example(["\n\n", ".", "", "end\n\n", "", "next"], False)
def test_word_encoder_matches_tokenizer(texts, plain_specials):
    tokenizer, encoder = tokenizer_and_encoder(plain_specials)
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 900)
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    encoder = tokens.WordEncoder(read_vocabulary(), False)
    for text in [random_text(seed % 3, 20 * seed) for seed in range(12)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer_and_encoder()[0].encode(text).ids
        )


def test_word_encoder_detects_unsupported_tokenizers():
    assert tokens.WordEncoder.suits(read_vocabulary()) and not tokens.WordEncoder.suits(
        read_vocabulary("word_bpe_49k.json")
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    totals = (
        np.dot(counts, list(length_counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_packing_plan_beats_best_fit_decreasing_and_does_not_grow_with_corpus():
    assert [repeats for _, repeats in plan_sequences({3: 2, 2: 4}, 7)] == [2]
    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_sequences(histogram, 256))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 256


def test_sample_corpus_packing_is_near_optimal(spark, sample):
    packed_rows = collect_dicts(queries.packed_documents(spark, sample))
    chunks = [
        chunk
        for row in read_records(sample, "documents")
        for chunk in reference_chunks(row["doc_id"], row["text"], 2048)
    ]
    actual = map(
        itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), packed_rows
    )
    assert_same_rows(actual, [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks])
    assert (
        len(collect_sequences(packed_rows, 2048))
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " the" * 31),
        (4, " the" * 32),
        (5, " the" * 63),
    ]
    rows += [(6, random_text(0, 50_000)), *[(7, "again and again")] * 50]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows), "ids", "length"), capacity=32
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df, "offset"), capacity=32)
    packed_rows = collect_dicts(packed_df)
    assert preserves_conflicting_columns(packed_rows)
    expected = [chunk for row in rows for chunk in reference_chunks(*row, 32)]
    assert_same_rows(
        map(itemgetter("doc_id", "piece", "start", "length", "ids"), packed_rows),
        expected,
    )
    expected_sequences = {
        sequence_id: b"".join(chunk["ids"] for chunk in chunks)
        for sequence_id, chunks in collect_sequences(packed_rows, 32).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == expected_sequences


@pytest.mark.parametrize("parts", [1, 23])
def test_chunks_are_packed_without_being_shuffled(spark, parts):
    """Every other chunk fills a whole sequence, and the input has either fewer or far more partitions than buckets."""
    chunks_df = spark.range(0, 5000, 1, parts).selectExpr(
        "id", "if(id % 2 = 0, 32, 1 + id * id % 31) AS length"
    )
    tables_before = spark.catalog.listTables()
    packed_df = pack_chunks(chunks_df, capacity=32)
    packed_rows = collect_dicts(packed_df)
    assert sorted(chunk["id"] for chunk in packed_rows) == list(range(5000))
    packing_plan = plan_sequences(Counter(chunk["length"] for chunk in packed_rows), 32)
    assert len(collect_sequences(packed_rows, 32)) == sum(
        repeats for _, repeats in packing_plan
    )
    plan_above_scan, scans = get_executed_plan(packed_df).split("FileScan", 1)
    assert "Exchange" not in plan_above_scan and "row#" in scans.splitlines()[0]
    assert spark.catalog.listTables() == tables_before


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_dataframe(spark, [(5,), (9,), (None,)], "length int"), capacity=8
        )


def test_empty_table(spark):
    assert pack_chunks(chunk_documents(documents(spark, []))).collect() == []
