"""The benchmark items in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from candlemill.llm import bloom, queries
from candlemill.llm.contamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
    find_matching_windows,
)
from candlemill.llm.templates import canonicalise
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {4} to school while {1} rides {5} to work. How much farther than {2} does {3} travel "
    "on the way there and back?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", "3 miles", "12 miles")
SHORT_ITEM = "which planet has the most moons"
ITEMS = [
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "why not"),
    (4, "10 + 20 + 30 + 40 + 50 + 60 + 70 + 80"),
]
INSTRUCTION = "read the following question with care and then choose the only answer that fits it best"


def reference_contamination_flags(items: list[str], texts: list[str]) -> list[bool]:
    """Apply the default rules by brute force over all items and offsets. Assumes no adjacent numbers or names."""

    def to_template(text: str, slots: dict) -> tuple:
        candidates = (
            [kind for kind in slots if re.fullmatch(slots[kind], word)] + [word.lower()]
            for word in text.split()
        )
        return tuple(first for first, *_ in candidates)

    def extract_windows(tokens: tuple) -> dict[int, tuple]:
        windows = {start: tokens[start : start + 8] for start in range(len(tokens) - 7)}
        return {
            start: window
            for start, window in windows.items()
            if sum(map(str.isupper, window)) <= 4
        }

    def contains_item(
        text: str, item: str, slots: dict, window_counts: Counter
    ) -> bool:
        text_tokens = to_template(text, slots)
        item_tokens = to_template(item, slots)
        item_length = len(item.split())

        def has_consistent_slots(positions, offset: int) -> bool:
            aligned_words = list(
                zip(
                    item.lower().split(),
                    ([""] * -offset + text.lower().split())[max(offset, 0) :],
                )
            )
            pairs = [
                aligned_words[position]
                for position in positions
                if item_tokens[position].isupper()
            ]
            return len(set(pairs)) - min(
                map(len, map(set, zip(*pairs))), default=0
            ) <= 0.2 * len(pairs)

        def expand_windows(starts) -> set[int]:
            return {start + step for start in starts for step in range(8)}

        item_windows = extract_windows(item_tokens)
        starts_by_offset = defaultdict(list)
        for position, window in extract_windows(text_tokens).items():
            for start in (
                start
                for start, item_window in item_windows.items()
                if item_window == window
            ):
                starts_by_offset[position - start].append(start)
        candidate_offsets = [
            offset
            for offset, starts in starts_by_offset.items()
            if min(window_counts[item_windows[i]] for i in starts) <= 4
        ]
        consistent_offsets = [
            offset
            for offset in candidate_offsets
            if has_consistent_slots(expand_windows(starts_by_offset[offset]), offset)
        ]
        covered = expand_windows(
            start for offset in consistent_offsets for start in starts_by_offset[offset]
        )
        for max_frequency in (1, 4):
            distinctive = set(range(item_length)) - expand_windows(
                i
                for i, item_window in item_windows.items()
                if window_counts[item_window] > max_frequency
            )
            n_matched = len(covered & distinctive)
            meets_coverage = (
                n_matched
                and n_matched / len(distinctive) >= 0.7
                and (n_matched >= 8 or len(covered) / item_length >= 0.7)
            )
            if meets_coverage or (n_matched >= 13 and max_frequency == 1):
                return True
        n_literals = item_length - sum(map(str.isupper, item_tokens))
        offsets = [
            offset
            for offset in range(len(text_tokens))
            if text_tokens[offset : offset + item_length] == item_tokens and n_literals
        ]
        return any(
            has_consistent_slots(range(item_length), offset)
            and (item_length >= 4 and n_literals >= 3 or text_tokens == item_tokens)
            for offset in offsets
        )

    quantity_slots = {"NUMBER": r"\d+", "UNIT": "k[gm]"}
    views = [{}, quantity_slots, quantity_slots | {"NAME": "[A-Z][a-z]+"}]
    distinct_templates = [
        {to_template(item, slots) for item in items} for slots in views
    ]
    window_counts = [
        Counter(
            window
            for tokens in templates
            for window in set(extract_windows(tokens).values())
        )
        for templates in distinct_templates
    ]
    window_counts = [counts | window_counts[0] for counts in window_counts]
    return [
        any(
            contains_item(text, item, *view)
            for item in items
            for view in zip(views, window_counts)
        )
        for text in texts
    ]


def test_numbers_names_and_units_become_placeholders():
    def to_template(text: str) -> list[int]:
        return canonicalise(pa.array([text]))[1].tokens.tolist()

    assert to_template("The dog of Mary Ann ate 1,250.5kg.") == to_template(
        "the DOG of Émile ate seven pounds"
    )
    assert to_template("Tom ate 7") != to_template("7 ate Tom")
    assert to_template("miles ahead") != to_template("hours ahead")


def test_sample_corpus_flags_match_substring_search(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_records(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_records(sample, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample).select("doc_id", "contaminated"),
        expected,
    )


def test_detects_copies_and_consistent_variants_even_with_saturated_bloom_filter(
    spark, monkeypatch
):
    passages = {
        1: ITEM,
        2: ITEM.upper().replace(" ", " | "),
        3: QUESTION_TEMPLATE.format(
            "Mary Jo", "Özlem", "Mary Jo", "Özlem", "2.5 km", "forty km"
        ),
        4: QUESTION_TEMPLATE.format("Bob", "Sue", "Jim", "Kim", "4 km", "9 hours"),
        5: " ".join(ITEM.split()[:9]),
        6: " ".join(ITEM.split()[5:]),
        7: f"{SHORT_ITEM}? {ITEM.lower()}",
        8: "why not 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8",
    }
    docs_df = documents(
        spark,
        [
            (doc_id, f"{random_text(doc_id)} {passage} {random_text(-doc_id)}")
            for doc_id, passage in passages.items()
        ],
    )
    actual = collect_by_id(
        find_contamination(docs_df, make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA))
    )
    flagged = {
        doc_id: (row["n_items"], row["reparameterised"])
        for doc_id, row in actual.items()
        if row["contaminated"]
    }
    assert flagged == {
        1: (1, False),
        2: (1, False),
        3: (1, True),
        6: (1, False),
        7: (2, False),
    }
    assert (actual[3]["item_id"], actual[3]["coverage"], actual[6]["coverage"]) == (
        1,
        1,
        22 / 27,
    )
    monkeypatch.setattr(bloom, "_MAX_BITS", 64)
    assert (
        collect_by_id(
            find_contamination(docs_df, make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA))
        )
        == actual
    )


def test_flags_for_random_variants_match_reference(spark):
    rng = random.Random(0)
    slots = ["{0}", "{1}", "{2} {4}", "{3}", "{0}", "{2}"]

    def make_template(length: int, slot_probability: float) -> str:
        words = random_text(rng.random(), length, "bcdfg").split()
        return " ".join(
            f"{word} {rng.choice(slots)}" if rng.random() < slot_probability else word
            for word in words
        )

    def fill_template(template: str) -> str:
        names = rng.choices(["Ann", "Bob", "Eve"], k=2)
        amounts = rng.choices(range(1, 4), k=2)
        return template.format(*names, *amounts, rng.choice(["kg", "km"]))

    def make_variant(template: str) -> str:
        words = fill_template(template).split()
        words = rng.choice(
            [
                words,
                words[: rng.randrange(len(words)) + 1],
                words[rng.randrange(len(words)) :],
            ]
        )
        text = " ".join(words[words[0] in ("kg", "km") :])
        return rng.choice([text, f"xx {text} yy", f"xx {text.lower()}"])

    prefixes = (
        [""] * 25
        + [f"{make_template(12, 0.2)} "] * 12
        + [f"{make_template(25, 0.2)} "] * 3
    )
    templates = [
        prefix + make_template(rng.choice([1, 2, 3, 6, 9, 20]), rng.choice([0, 0.3, 1]))
        for prefix in prefixes
    ]
    items = [fill_template(template) for template in templates + templates[::3]]
    texts = [make_variant(template) for template in templates * 6]
    expected = reference_contamination_flags(items, texts)
    assert 0.3 < sum(expected) / len(expected) < 0.7
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df.select("doc_id", "contaminated"), enumerate(expected))


def test_full_match_is_used_for_items_that_are_short_slot_heavy_or_lack_rare_windows(
    spark,
):
    prefixes = [random_text(seed, 10) for seed in range(5)]
    suffixes = [random_text(seed, 10) for seed in range(5, 10)]
    items = [
        "Who wrote Quiet Harbours?",
        "Convert 8 km 120 m to 3 decimals.",
        "why not",
        ITEM,
    ]
    items += [
        f"{prefix} {INSTRUCTION} {suffix}" for prefix in prefixes for suffix in suffixes
    ]
    item_id_by_text = {
        "so who wrote quiet harbours, I wonder": 0,
        "now: Convert 5 km 300 m to 2 decimals. Done": 1,
        "Why not?": 2,
        QUESTION_TEMPLATE.format("tom", "ann", "tom", "ann", "9 km", "2 km"): 3,
        f"see {prefixes[1]} {INSTRUCTION} {suffixes[2]}": 11,
    }
    clean_texts = [
        "who wrote quiet songs",
        "Convert 5 km 5 m to 5 decimals.",
        "oh why not",
        f"{prefixes[1]} {INSTRUCTION} it",
    ]
    docs_df = documents(spark, enumerate([*item_id_by_text, *clean_texts]))
    benchmark_df = make_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    assert_same_rows(
        result_df, enumerate([*item_id_by_text.values(), *[None] * len(clean_texts)])
    )


def test_shared_numbered_instruction_causes_no_false_positives_or_join_explosion(spark):
    """A pairwise join of these rows would produce 40 million matching windows."""
    questions = [random_text(seed, 10, "abcdefghijklm") for seed in range(1000)]
    items = [
        (item_id, f"question {item_id} {INSTRUCTION} {question}")
        for item_id, question in enumerate(questions)
    ]
    rows = [
        (
            doc_id,
            f"question {doc_id % 1000} {INSTRUCTION} {random_text(doc_id, 9, 'pqrsvwxyz')}",
        )
        for doc_id in range(1000, 3000)
    ]
    rows += [
        items[0],
        (1, f"question 77 {INSTRUCTION} {questions[1]}"),
        (2, f"answer this: {questions[2]}"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_dataframe(spark, items, BENCHMARK_SCHEMA)
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .drop("contaminated")
    )
    assert_same_rows(
        contaminated_df,
        [(0, 1, 0, 1.0, False), (1, 1, 1, 1.0, True), (2, 1, 2, 10 / 28, False)],
    )
    assert find_matching_windows(
        docs_df, index_benchmark(benchmark_df)
    ).count() < 12 * len(rows)


def test_instruction_alone_is_not_flagged_when_all_items_share_a_template(spark):
    items = [
        (item_id, f"{INSTRUCTION}: what is {item_id} times {item_id + 1}?")
        for item_id in range(20)
    ]
    docs_df = documents(
        spark,
        [
            (1, f"{INSTRUCTION}: what is love?"),
            (2, f"{INSTRUCTION}: what is 70 times 90?"),
        ],
    )
    assert_same_rows(
        drop_contaminated(
            docs_df, make_dataframe(spark, items, BENCHMARK_SCHEMA)
        ).select("doc_id"),
        [(1,)],
    )


def test_edge_case_rows(spark):
    prefix, suffix = SHORT_ITEM.split(" the ")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{random_text(0, 200_000)} {ITEM}"),
        (4, ITEM),
        (4, ITEM),
        (4, "clean"),
        (None, ITEM),
    ]
    rows += [(None, "clean"), (5, prefix), (6, f"the {suffix}")]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(1),
        "item_id",
        "contaminated",
    )
    items = [*ITEMS, (1, ITEM), (None, ITEM), (5, None), (6, "")]
    benchmark_df = with_conflicting_columns(
        make_dataframe(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    clean_ids = [1, 2, 4, None, 5, 6]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select(
            "doc_id", "n_items", "item_id"
        ),
        [(doc_id, 0, None) for doc_id in clean_ids]
        + [(doc_id, 2, 1) for doc_id in (3, 4, 4, None)],
    )
    clean_rows = collect_dicts(drop_contaminated(docs_df, benchmark_df))
    assert preserves_conflicting_columns(clean_rows)
    assert_same_rows(
        [(row["doc_id"],) for row in clean_rows], [(doc_id,) for doc_id in clean_ids]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_dataframe(spark, ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            documents(spark, [(1, ITEM)]), make_dataframe(spark, [], BENCHMARK_SCHEMA)
        ),
        [(1, ITEM)],
    )
