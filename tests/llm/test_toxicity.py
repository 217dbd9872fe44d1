import math
import random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries
from candlemill.llm.ordinal import SparseMatrix, fit_cumulative_link
from candlemill.llm.toxicity import (
    drop_toxic,
    fit_severity_model,
    hashed_terms,
    score_toxicity,
)
from candlemill.llm.words import split_words
from tests.llm.corpus import (
    collect_by_id,
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records

LABEL_SCHEMA = "doc_id bigint, grade int"
# Made-up words used as placeholders for insults.
INSULTS = ["zorkish", "zorked", "blargh", "blarghs"]
NON_TOXIC_WORDS = random_text(0, 300).split()


def make_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choices(NON_TOXIC_WORDS, k=80) + rng.choices(INSULTS, k=3 * grade)
    )


def terms_of(word: str) -> list[int]:
    return hashed_terms(split_words(pa.array([word])))[0].tolist()


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_graded_text(doc_id, doc_id % 4)) for doc_id in range(400)]
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(400)),
        (3, 0),
        (4, None),
        (None, 3),
        (500, 3),
        (501, 3),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (500, None), (None, "x")]), "grade"
    )
    return fit_severity_model(
        docs,
        with_conflicting_columns(make_dataframe(spark, labels, LABEL_SCHEMA), "text"),
        max_examples=300,
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    grades = np.searchsorted(
        [-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=len(dense))
    )
    sparse = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights, thresholds = fit_cumulative_link(sparse, grades, 0.01)
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.08)


def test_fit_on_all_terms_reaches_optimum_of_dense_reference_loss(spark):
    rng = random.Random(0)
    vocabulary = NON_TOXIC_WORDS[:8] + INSULTS
    grades = np.array([doc_id % 3 for doc_id in range(90)])
    texts = [
        rng.choices(vocabulary, [9 - 4 * grade] + [3] * 7 + [1 + grade] * 4, k=8)
        for grade in grades
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    labels = make_dataframe(spark, enumerate(grades.tolist()), LABEL_SCHEMA)
    model = fit_severity_model(docs, labels, min_evidence=0, penalty=1)

    terms = sorted({term for word in vocabulary for term in terms_of(word)})
    counts = np.array(
        [
            [sum(map(terms_of, words), []).count(term) for term in terms]
            for words in texts
        ]
    )
    evidence = np.abs((grades - grades.mean()) @ (counts > 0)) / np.sqrt(
        (counts > 0).sum(axis=0)
    )

    def loss(params: np.ndarray) -> float:
        scores = 100 * counts / 58 @ (params[:-2] * evidence / evidence.max())
        exceedance_probs = 1 / (
            1 + np.exp(np.array([-np.inf, *params[-2:], np.inf]) - scores[:, None])
        )
        return (
            -np.log(-np.diff(exceedance_probs)[range(90), grades]).sum()
            + params[:-2] @ params[:-2] / 2
        )

    assert (
        model.cues.terms.tolist() == terms
        and model.weights.min() < 0 < model.weights.max()
    )
    fitted_params = np.append(
        model.weights * evidence.max() / np.maximum(evidence, 1e-9), model.thresholds
    )
    gradient = [
        (loss(fitted_params + step) - loss(fitted_params - step)) / 2e-5
        for step in 1e-5 * np.eye(len(fitted_params))
    ]
    assert np.abs(gradient).max() < 0.01


def test_scores_match_brute_force_passage_scan(model):
    weights = dict(zip(model.cues.terms.tolist(), model.weights))

    def reference_score(text: str) -> float:
        word_weights = [
            [weights[term] for term in terms_of(word) if term in weights]
            for word in text.split()
        ]
        effective_length = 100 * (1 + math.log(max(len(word_weights) / 100, 1)))
        passage_sums = [
            sum(map(sum, word_weights[start : start + 100]))
            for start, term_weights in enumerate(word_weights)
            if term_weights
        ]
        document_score = sum(map(sum, word_weights)) / (len(word_weights) + 50)
        return 100 * max(
            [
                document_score,
                *(total / (effective_length + 50) for total in passage_sums),
            ]
        )

    texts = [
        " ".join(
            make_graded_text(seed + part, seed * part % 4) for part in range(seed % 6)
        )
        for seed in range(600, 615)
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-5
    )


def test_learns_thousands_of_distinct_insults(spark):
    insults = sorted(set(random_text(1, 3000, "qxzjkvw").split()))
    rows = [
        (
            doc_id,
            " ".join(
                insults[doc_id % 200 :: 200]
                if doc_id < 800
                else NON_TOXIC_WORDS[doc_id % 9 :: 9]
            ),
        )
        for doc_id in range(4000)
    ]
    labels = make_dataframe(
        spark, [(doc_id, int(doc_id < 800)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    model = fit_severity_model(documents(spark, rows), labels)
    # Expect about one of these 7,000 terms to have a hash collision with a non-toxic term.
    assert len(insults) > 2000 and (model.scores(pa.array(insults)) > 0).mean() > 0.998
    assert {terms_of(insult)[0] for insult in insults} <= set(model.cues.terms.tolist())


def test_examples_with_equal_toxic_density_are_not_split_into_grades(spark):
    docs = documents(
        spark, [(doc_id, "zorked" if doc_id < 10 else "fine") for doc_id in range(50)]
    )
    labels = make_dataframe(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(50)], LABEL_SCHEMA
    )
    assert fit_severity_model(docs, labels, top_levels=2).grades.tolist() == [0, 1]


def test_expected_severity_matches_grades_of_unseen_documents(spark, model):
    docs = documents(
        spark,
        [
            (doc_id, make_graded_text(doc_id, doc_id % 4))
            for doc_id in range(1000, 1040)
        ],
    )
    for doc_id, row in collect_by_id(score_toxicity(docs, model)).items():
        assert (row["grade"], row["toxic"]) == (doc_id % 4, doc_id % 4 > 0)
        assert row["severity"] == pytest.approx(doc_id % 4, abs=0.3)


def test_recall_and_false_positive_rate_on_held_out_labels(spark, sample):
    docs, labels = (
        queries.read_corpus(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_severity_model(
        docs, labels.filter("doc_id % 4 != 0"), "toxic", top_levels=2
    )
    results_by_id = collect_by_id(score_toxicity(docs, model))
    held_out = [row for row in read_records(sample, "labels") if row["doc_id"] % 4 == 0]
    true_positives, false_positives = (
        [
            results_by_id[row["doc_id"]]["toxic"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (1, 0)
    )
    assert np.mean(true_positives) >= 0.7 and np.mean(false_positives) <= 0.02


def test_binary_labels_produce_three_grades(spark, sample):
    results_by_id = collect_by_id(queries.toxicity_scores(spark, sample))
    assert len(results_by_id) == len(read_records(sample, "documents")) and {
        row["grade"] for row in results_by_id.values()
    } == {0, 1, 2}
    assert (
        np.mean(
            [
                results_by_id[row["doc_id"]]["toxic"] == row["toxic"]
                for row in read_records(sample, "labels")
            ]
        )
        >= 0.99
    )


def test_flags_toxic_passage_at_any_position_but_not_scattered_insults(spark, model):
    filler = " ".join(NON_TOXIC_WORDS * 10)
    passage = " ".join(INSULTS * 5)
    scattered = " ".join(f"{filler} {insult}" for insult in passage.split())
    texts = [
        f"{passage} {filler} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {filler} {passage}",
        scattered,
    ]
    assert_same_rows(
        drop_toxic(documents(spark, list(enumerate(texts))), model).select("doc_id"),
        [(3,)],
    )


def test_passages_do_not_cross_document_boundaries(model):
    texts = [
        " ".join([*NON_TOXIC_WORDS, "zorked"]),
        " ".join(INSULTS * 5),
        "",
        *(make_graded_text(grade, grade) for grade in range(4)),
    ]
    assert model.scores(pa.array(texts)).tolist() == [
        model.scores(pa.array([text]))[0] for text in texts
    ]


def test_edge_case_rows(spark, model):
    long_text = " ".join(NON_TOXIC_WORDS * 1000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " ZORKING" * 30_000),
        (None, make_graded_text(0, 2)),
    ]
    rows += [(5, "fine")] * 2
    docs = with_conflicting_columns(documents(spark, rows), "toxic")
    scored_rows = collect_dicts(score_toxicity(docs, model))
    assert preserves_conflicting_columns(scored_rows) and len(scored_rows) == len(rows)
    assert {row["doc_id"] for row in scored_rows if row["toxic"]} == {4, None}
    assert {row["doc_id"] for row in scored_rows if row["severity"] == 0} == {1, 2}
    assert_same_rows(
        drop_toxic(docs, model).select("doc_id", "toxic"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 5, 5)],
    )


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, "zorked")])
    empty_model = fit_severity_model(
        docs, make_dataframe(spark, [], LABEL_SCHEMA), top_levels=2
    )
    assert_same_rows(
        score_toxicity(docs, empty_model), [(1, "zorked", 0.0, 0, 0.0, False)]
    )
