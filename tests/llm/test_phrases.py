import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.collocations import score_collocations, top_collocations
from candlemill.llm.pair_tiles import count_pairs, drop_unpaired_ranks
from candlemill.llm.phrases import PhraseCounts, count_phrases
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, settings as spark_settings

TEXT_SCHEMA = "lang string, text string"


def reference_phrase_counts(
    rows: list[tuple], min_count: int, longest: int = 4
) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, longest + 1):
                phrases = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return [
        (
            lang,
            list(words),
            count,
            [counts[lang, words[:k]] for k in splits],
            [counts[lang, words[k:]] for k in splits],
        )
        for (lang, words), count in counts.items()
        for splits in [range(1, len(words))]
        if count >= min_count
    ]


def make_phrase_counts(spark, counts: dict[str, int]) -> PhraseCounts:
    def make_row(words: list[str]) -> tuple:
        split_counts = [
            (counts[" ".join(words[:k])], counts[" ".join(words[k:])])
            for k in range(1, len(words))
        ]
        return "en", words, counts[" ".join(words)], *map(list, zip(*split_counts))

    schema = "lang string, words array<string>, count bigint, heads array<bigint>, tails array<bigint>"
    phrases_df = make_dataframe(
        spark, [make_row(phrase.split()) for phrase in counts if " " in phrase], schema
    )
    return PhraseCounts(
        phrases_df, make_dataframe(spark, [("en", 1)], "lang string, n bigint")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 1, 1, 2, 2, *range(3, 40), 2**20, 2**31 - 1]),
        max_size=200,
    ),
    st.integers(0, 4),
)
def test_dense_and_sparse_tiles_count_each_pair_once(ids, tile_bits):
    expected = sorted(
        (*pair, count) for pair, count in Counter(pairwise(ids)).items() if all(pair)
    )
    for sequence in (
        np.array(ids, np.int32),
        drop_unpaired_ranks(np.array(ids, np.int32)),
    ):
        assert sorted(zip(*count_pairs(sequence, tile_bits))) == expected


def test_locally_rare_phrases_are_aggregated_across_blocks(spark):
    rng = random.Random(0)
    words = [f"w{rank}" for rank in range(400)] + ["."]
    weights = [1 / (rank + 1) ** 1.3 for rank in range(400)] + [0.2]
    rows = [
        (rng.choice("aab"), " ".join(rng.choices(words, weights, k=100)))
        for _ in range(300)
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            counts = count_phrases(
                make_dataframe(spark, rows, TEXT_SCHEMA).repartition(3),
                3,
                longest=5,
                block_bytes=4096,
            )
    expected = reference_phrase_counts(rows, 3, longest=5)
    assert {len(phrase) for _, phrase, *_ in expected} == {1, 2, 3, 4, 5}
    assert_same_rows(counts.phrases, expected)


def test_edge_case_rows(spark):
    rows = [
        ("en", None),
        ("en", ""),
        ("blank", " .,\t\n"),
        (None, "A  b\tÉ é"),
        ("und", "a B É\xa0é"),
        ("", "a b"),
    ]
    rows += [
        ("en", "x y\x0bz\x0cx\ry;z:x!y?z"),
        ("en", "x"),
        ("en", "y"),
        ("en", "la " * 300_000 + "the end"),
    ] * 2
    counts = count_phrases(
        with_conflicting_columns(
            make_dataframe(spark, rows, TEXT_SCHEMA), "block", "count", "words"
        ).coalesce(1),
        2,
    )
    assert_same_rows(counts.phrases, reference_phrase_counts(rows, 2))
    assert_same_rows(counts.totals, [("en", 600_026), ("und", 7), ("", 2)])


def test_score_uses_weakest_split_and_breaks_rounding_ties_by_position(spark):
    counts = {
        "a": 9_000_000,
        "b": 9_000_000,
        "c": 9_000_001,
        "a b": 500,
        "b c": 500,
        "a b c": 30,
    }
    counts |= {"x": 2**62, "y": 2**62 + 5, "x y": 2**62}
    scored_df = score_collocations(make_phrase_counts(spark, counts)).filter(
        "phrase IN ('a b c', 'x y')"
    )
    assert_same_rows(
        scored_df.select("l", "r", "score"),
        [(9_000_000, 500, 6), (2**62, 2**62 + 5, 999_999)],
    )


def test_longer_phrase_subsumes_subphrases_even_if_itself_subsumed(spark):
    counts = dict.fromkeys("abcd", 500) | {
        "a b": 125,
        "b c": 127,
        "c d": 200,
        "a b c": 100,
        "b c d": 101,
    }
    scored_df = score_collocations(make_phrase_counts(spark, counts | {"a b c d": 80}))
    assert {row.phrase for row in scored_df.collect()} == {
        "b c",
        "c d",
        "b c d",
        "a b c d",
    }


def test_ties_are_broken_by_count_then_byte_order(spark):
    counts = {"z": 20, "z z": 20} | {
        key: 10 for word in "ｚ😀abcdefg" for key in (word, f"{word} {word}")
    }
    counts |= {f"{word} {word}": 9 for word in "bcdefg"}
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_df = top_collocations(
            score_collocations(make_phrase_counts(spark, counts)), top=5
        )
    assert_same_rows(
        top_df.select("rank", "phrase"),
        enumerate(["z z", "a a", "ｚ ｚ", "😀 😀", "b b"], start=1),
    )


def test_returns_no_collocations_without_frequent_phrases(spark):
    for rows in ([], [("en", None)], [("en", "a. a. b c")]):
        assert (
            top_collocations(
                score_collocations(
                    count_phrases(make_dataframe(spark, rows, TEXT_SCHEMA), 2)
                ),
                5,
            ).collect()
            == []
        )
