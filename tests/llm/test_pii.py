"""All addresses, numbers and credentials in this module are synthetic test data."""

import re
import time
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.boosting import fit_boosted_trees, fit_calibration
from candlemill.llm.pii import (
    find_personal_data,
    fit_span_model,
    threshold_for_precision,
)
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.llm.pii_spans import base_spans, candidate_spans
from tests.llm.corpus import (
    collect_by_id,
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.llm.hand_written import ANNOTATED_PII_TEXT
from tests.support import assert_same_rows, read_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@._-+ ()a\n😀٣", "b.c", "x@y.z", "1", "0255", "256", "1.2", "1.2.3.4"]
FRAGMENTS += ["4111", "4111111111111111", "+1234567"]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            (2 * digit - 9 * (digit > 4)) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, random_text(doc_id)) for doc_id in range(30)),
        (40, None),
        (41, ""),
    ]
    return fit_span_model(generate_synthetic_examples(documents(spark, rows)))


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert base_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "a.", "+1", "ab:", "a at "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 200_000 + " @ . + 1 dot "
    start_time = time.process_time()
    base_spans(text), list(candidate_spans(text))
    assert time.process_time() - start_time < 10


def test_trees_learn_interaction_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 3)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    assert (
        np.mean(
            (
                fit_boosted_trees(features[:4000], labels[:4000]).margins(
                    features[4000:]
                )
                > 0
            )
            == labels[4000:]
        )
        > 0.97
    )
    margins = 4 * features[:, 2].astype(float)
    assert fit_calibration(
        margins, 0.5 * margins - 1 > rng.logistic(size=6000)
    ) == pytest.approx((0.5, -1), abs=0.1)


def test_threshold_increases_only_enough_to_meet_target_precision():
    probabilities = np.array([0.1, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([False, False, True, False, True])
    assert [
        threshold_for_precision(probabilities, labels, target)
        for target in (0.5, 0.6, 0.9)
    ] == pytest.approx([0.5, 0.6, 0.8])


def test_sample_corpus_matches_reference(spark, sample):
    results_by_id = collect_by_id(queries.personal_data(spark, sample))
    for row in read_records(sample, "documents"):
        actual, expected = results_by_id.pop(row["doc_id"]), reference_pii_spans(
            row["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            actual["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            actual[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(actual["spans"].split(","))
        assert bool(actual["spans"]) == bool(
            expected or re.search("(?![0-9]{16})[0-9a-fA-F]{16}", row["text"])
        )
    assert not results_by_id


def test_redaction_depends_on_format_and_context(spark, model):
    digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected_redactions = {
        "please call 4155550123 after noon": "please call [TELEPHONE] after noon",
        "it was (415) 555-0123, I think": "it was [TELEPHONE], I think",
        "ask jane [at] example [dot] com about it": "ask [MAILBOX] about it",
        "she typed 4111 1111 1111 1112 by mistake": "she typed [ACCOUNT] by mistake",
        "his ssn is 078-05-1120.": "his ssn is [IDENTITY].",
        f'set token = "{digest}" first': 'set token = "[SECRET]" first',
        "mail a@example.com or +1 (415) 555-0123": "mail [EMAIL] or [PHONE]",
    }
    non_pii_texts = [f"see commit {digest} there", "your order 4155550123 has left"]
    non_pii_texts += ["on 2024-03-15 at 10:30:00 it cost 1 250 000"]
    results = collect_dicts(
        find_personal_data(
            documents(spark, enumerate([*expected_redactions, *non_pii_texts])), model
        )
    )
    assert {row["text"]: row["redacted"] for row in results} == expected_redactions | {
        text: text for text in non_pii_texts
    }


def test_precision_and_recall_on_hand_annotated_sentences(spark, model):
    texts = [
        sentence.replace("«", "").replace("»", "") for sentence in ANNOTATED_PII_TEXT
    ]
    results_by_id = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts)), model)
    )
    predicted = {
        (doc_id, row["text"][span["start"] : span["end"]])
        for doc_id, row in results_by_id.items()
        for span in row["spans"]
    }
    expected = {
        (doc_id, value)
        for doc_id, sentence in enumerate(ANNOTATED_PII_TEXT)
        for value in re.findall("«(.*?)»", sentence)
    }
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.9 * len(expected)


def test_tied_candidates_prefer_longest_then_earliest_span(spark, model):
    constant_model = replace(model, slope=0.0, intercept=50.0)
    docs = documents(
        spark,
        enumerate(
            ["at DE44 5001 0517 5407 3249 31", "12 34 5678 1234 5678 9012", "123456789"]
        ),
    )
    expected = enumerate(["at [ACCOUNT]", "[TELEPHONE]", "[TELEPHONE]"])
    assert_same_rows(
        find_personal_data(docs, constant_model).select("doc_id", "redacted"), expected
    )


def test_recall_and_false_positive_rate_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(
        documents(spark, [(doc_id, random_text(doc_id)) for doc_id in range(100, 110)]),
        2000,
    )
    results = collect_dicts(
        find_personal_data(examples_df.withColumnRenamed("spans", "true"), model)
    )
    true_positives = [bool(row["spans"]) for row in results if row["true"]]
    false_positives = [
        row["spans"] != row["base_spans"] for row in results if not row["true"]
    ]
    assert np.mean(true_positives) >= 0.97 and np.mean(false_positives) <= 0.02


def test_edge_case_rows(spark, model):
    long_text = "😀 " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + "10.0.0.1"),
        *[(None, "1.2.3.4@example.com")] * 2,
    ]
    results = collect_dicts(
        find_personal_data(
            with_conflicting_columns(documents(spark, rows), "spans"), model
        )
    )
    assert preserves_conflicting_columns(results)
    assert_same_rows(
        [
            (
                row["doc_id"],
                [tuple(span.values()) for span in row["spans"]],
                row["redacted"],
            )
            for row in results
        ],
        [
            (1, [], None),
            (2, [], ""),
            (3, [("ip", 2_000_000, 2_000_008)], long_text + "[IP]"),
        ]
        + [(None, [("email", 0, 19), ("ip", 0, 7)], "[EMAIL]")] * 2,
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert fit_span_model(generate_synthetic_examples(empty_df)) is None
    assert find_personal_data(empty_df, None).collect() == []
