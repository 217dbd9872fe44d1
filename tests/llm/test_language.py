import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries
from candlemill.llm.language import fit_language_model, gram_presence, identify_language
from tests.llm.corpus import (
    collect_by_id,
    collect_dicts,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records

LABELLED_SCHEMA = "text string, lang string"
# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдеёж"}
EXAMPLES = [
    (random_text(seed, 20, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, "aa"),
        ("123", "digits"),
        (random_text(0), None),
        *EXAMPLES[:3],
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_dataframe(spark, EXAMPLES + ignored_rows, LABELLED_SCHEMA)
        ),
        ridge=0.1,
    )


def build_normalized_features(texts: list[str]) -> np.ndarray:
    features = gram_presence(pa.array(texts), 4).astype(float)
    return features / np.linalg.norm(features, axis=1, keepdims=True)


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        return {
            text[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) - size + 1)
        }

    left, right = gram_presence(pa.array(["Banana-BAND", "bandana"]), 4)
    assert left.sum() == len(extract_ngrams(" banana band "))
    assert (left & right).sum() == len(
        extract_ngrams(" banana band ") & extract_ngrams(" bandana ")
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    x_train = build_normalized_features([text for text, _ in EXAMPLES])
    x_test = build_normalized_features([random_text(99, 30, "abcdijklаб")])
    targets = np.array(
        [[lang == name for name in ALPHABETS] for _, lang in EXAMPLES], float
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(len(x_train)), targets)
    )
    assert model.languages == tuple(ALPHABETS)
    assert x_test @ model.weights == pytest.approx(expected, abs=1e-4)


def test_matches_ridge_regression_on_nystroem_features_with_fewer_landmarks(spark):
    model = fit_language_model(
        make_dataframe(spark, EXAMPLES, LABELLED_SCHEMA).repartition(3),
        landmarks=9,
        ridge=0.1,
    )
    texts = [random_text(seed, 30, "abcdijklаб") for seed in range(90, 95)]
    x_train = build_normalized_features([text for text, _ in EXAMPLES])
    landmarks = model.landmarks.rows(np.arange(len(model.weights)))
    assert (x_train @ landmarks > 0.999).reshape(3, -1).sum(axis=1).tolist() == [
        3,
        3,
        3,
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.T.astype(float) @ landmarks)
    train_features, test_features = (
        rows @ landmarks @ eigenvectors / np.sqrt(eigenvalues)
        for rows in (x_train, build_normalized_features(texts))
    )
    expected = test_features @ np.linalg.solve(
        train_features.T @ train_features + 0.1 * np.eye(9),
        train_features.T @ np.eye(3).repeat(10, axis=0),
    )
    for model_variant in (model, replace(model, weights=None)):
        assert model_variant.outputs(pa.array(texts)) == pytest.approx(
            expected, abs=1e-4
        )


def test_supports_over_500_languages(spark):
    alphabets = {
        f"l{lang_index}": "".join(
            chr(0x4E00 + 4 * lang_index + offset) for offset in range(4)
        )
        for lang_index in range(501)
    }
    examples = [
        (random_text(seed, 8, letters), lang)
        for lang, letters in alphabets.items()
        for seed in range(3)
    ]
    test_df = make_dataframe(
        spark,
        [(random_text(9, 8, letters), lang) for lang, letters in alphabets.items()],
        LABELLED_SCHEMA,
    )
    predictions_df = identify_language(
        test_df, fit_language_model(make_dataframe(spark, examples, LABELLED_SCHEMA))
    )
    assert_same_rows(
        predictions_df.select("lang", "lang_pred"), zip(alphabets, alphabets)
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_examples = [
        (text, lang) for text, _ in EXAMPLES[:5] for lang in ("zz", "mm", "qq")
    ]
    predictions_df = identify_language(
        make_dataframe(spark, EXAMPLES[:10], LABELLED_SCHEMA),
        fit_language_model(make_dataframe(spark, tied_examples, LABELLED_SCHEMA)),
    )
    assert_same_rows(
        predictions_df.select("lang_pred", "score"),
        [("mm", 1 / 3)] * 10,
        tolerance=1e-5,
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    predictions = collect_by_id(queries.document_languages(spark, sample))
    ground_truth = read_records(sample, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(0 < row["score"] <= 1 for row in predictions.values())
    correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in ground_truth
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(ground_truth) and np.mean(correct) >= 0.99


def test_edge_case_rows(spark, model):
    digit_prefixed_text = "1 " * 1_000_000 + random_text(1, 50, ALPHABETS["cc"]).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, digit_prefixed_text),
        (None, random_text(2, 9, ALPHABETS["bb"])),
        *[(5, "abba cab")] * 2,
    ]
    actual = collect_dicts(
        identify_language(
            with_conflicting_columns(documents(spark, rows), "score", "lang"), model
        )
    )
    assert preserves_conflicting_columns(actual)
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"], row["score"] > 0) for row in actual],
        [
            *((doc_id, "und", False) for doc_id in (1, 2, 3)),
            (4, "cc", True),
            (None, "bb", True),
            *[(5, "aa", True)] * 2,
        ],
    )


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        identify_language(documents(spark, [(1, "word")]), empty_model),
        [(1, "word", "und", 0.0)],
    )
