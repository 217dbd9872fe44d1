"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

The terms of a text are its words and their prefixes, which generalise to word forms not seen in training.
All terms are hashed into a fixed-width vector. Spark selects the *cues*, the terms whose presence correlates
with higher or lower grades, with no cap on their number, and counts them in each example. Each cue has one
weight shared by all grades, which differ only in their thresholds.

A text's score is the maximum of its whole-text score and its highest passage score, so that an abusive
paragraph is not diluted by the harmless text around it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode_outer, sqrt, var_pop

from candlemill.llm.batches import lists, numbers, apply_text_udf
from candlemill.llm.frames import sample_documents, store, with_struct_fields
from candlemill.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid
from candlemill.llm.words import Words, mix64, split_words

STEM_LENGTHS = (4, 5)
PASSAGE_WORDS = 100
# Number of feature hashing buckets, which bounds the model size.
TERM_HASH_BUCKETS = 1 << 22

# Smoothing term added to the word count, so that a single word cannot dominate the score of a very short text.
_PRIOR_WORDS = 50
# Weights are summed as integer multiples of this step, so a score doesn't depend on the other texts in a batch.
_WEIGHT_STEP = 2.0**-24
_TERM_SCHEMA = pa.schema({"terms": pa.list_(pa.int64())})
_CUE_RATE_SCHEMA = pa.schema(
    {"cues": pa.list_(pa.int32()), "rates": pa.list_(pa.float32())}
)
_SCORE_SCHEMA = pa.schema(
    {
        "severity": pa.float64(),
        "grade": pa.int32(),
        "p_toxic": pa.float64(),
        "toxic": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Cues:
    """The hashed terms selected as features, in the same order as the model weights."""

    terms: np.ndarray

    def find(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the cue, word and text indices of every match, in word order, and the word count of each text."""
        words = split_words(texts)
        terms, positions = hashed_terms(words)
        cue_idx = self._by_term[terms]
        hits = np.flatnonzero(cue_idx >= 0)
        hits = hits[np.argsort(positions[hits], kind="stable")]
        return (
            cue_idx[hits],
            positions[hits],
            words.owners[positions[hits]],
            np.bincount(words.owners, minlength=len(texts)),
        )

    def rates(self, texts: pa.Array) -> SparseMatrix:
        """Return a sparse text-by-cue matrix of occurrences per hundred words."""
        cue_idx, _, text_idx, n_words = self.find(texts)
        flat_idx, counts = np.unique(
            text_idx * len(self.terms) + cue_idx, return_counts=True
        )
        rows, columns = np.divmod(flat_idx, max(len(self.terms), 1))
        return SparseMatrix(
            rows,
            columns,
            _rate_per_hundred_words(counts, n_words[rows]),
            (len(texts), len(self.terms)),
        )

    @cached_property
    def _by_term(self) -> np.ndarray:
        lookup = np.full(TERM_HASH_BUCKETS, -1, np.int32)
        lookup[self.terms] = np.arange(len(self.terms))
        return lookup


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: cues, their weights, the grades in ascending order and the thresholds between them."""

    cues: Cues
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the cue weight per hundred words of each whole text or its top passage, whichever is higher.

        By chance alone, the maximum over many harmless passages grows with the logarithm of their number, so the
        effective passage length is scaled up to compensate.
        """
        cue_idx, positions, text_idx, n_words = self.cues.find(texts)
        quantised_weights = np.rint(self.weights / _WEIGHT_STEP).astype(np.int64)[
            cue_idx
        ]
        prefix_sums = np.append(0, np.cumsum(quantised_weights))
        ends = np.searchsorted(
            positions,
            np.minimum(positions + PASSAGE_WORDS, np.cumsum(n_words)[text_idx]),
        )
        passage_max = np.full(len(texts), -np.inf)
        np.maximum.at(
            passage_max,
            text_idx,
            prefix_sums[ends] - prefix_sums[np.searchsorted(positions, positions)],
        )
        passage_words = PASSAGE_WORDS * (
            1 + np.log(np.maximum(n_words / PASSAGE_WORDS, 1))
        )
        totals = np.bincount(text_idx, quantised_weights, len(texts))
        return _WEIGHT_STEP * np.maximum(
            _rate_per_hundred_words(totals, n_words),
            _rate_per_hundred_words(passage_max, passage_words),
        )

    def predict(self, texts: pa.Array, cutoff: float) -> list:
        p_at_least = sigmoid(
            self.scores(texts)[:, None] - np.append(-np.inf, self.thresholds)
        )
        p_grade = -np.diff(p_at_least, axis=1, append=0)
        median = self.grades[(p_at_least >= 0.5).sum(axis=1) - 1]
        p_toxic = p_at_least[:, self.grades > 0].max(axis=1, initial=0)
        has_text = numbers(pc.binary_length(texts)) > 0
        return [
            p_grade @ self.grades * has_text,
            median * has_text,
            p_toxic * has_text,
            (p_toxic >= cutoff) & has_text,
        ]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    top_levels: int = 1,
    max_examples: int = 20_000,
    min_evidence: float = 3.0,
    penalty: float = 0.01,
) -> SeverityModel:
    """Fit a model on up to ``max_examples`` documents graded in ``labels``, from 0 (harmless) upwards.

    A term is selected as a cue if the mean grade of its texts is at least ``min_evidence`` standard errors from the
    overall mean; 0 selects every term in the examples. Cues with weaker evidence are regularised more strongly.

    Binary labels do not rank toxic texts by severity. With ``top_levels`` above 1, the examples with the
    highest grade are split into that many grades by quantiles of their weighted cue rate from an initial
    fit, and the model is refitted. Examples exactly on a quantile boundary take the lower grade.

    Labels with a null id or grade, and documents without text, are ignored. An id with several labels takes
    the highest. With fewer than two distinct grades, the model always predicts the only grade seen, or 0.
    """
    max_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade).cast("int")).alias("grade"))
        .dropna()
    )
    matched_labels = max_grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = store(sample_documents(docs, matched_labels, max_examples), "examples")
    cues, z_scores = _select_cues(sample, min_evidence)
    rates, grades = _collect_examples(sample, cues)

    def fit(grades: np.ndarray) -> SeverityModel:
        # Scale each feature by its z-score so that cues with weak evidence are penalised more.
        scales = z_scores / z_scores.max(initial=1)
        scaled_rates = SparseMatrix(
            rates.rows, rates.columns, rates.values * scales[rates.columns], rates.shape
        )
        levels, ranks = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_cumulative_link(scaled_rates, ranks, penalty)
        return SeverityModel(
            cues,
            weights * scales,
            levels if len(levels) else np.zeros(1, int),
            thresholds,
        )

    model = fit(grades)
    if top_levels == 1 or len(model.grades) == 1:
        return model
    scores = rates.times(model.weights)
    is_top_grade = grades == grades.max()
    quantiles = np.quantile(scores[is_top_grade], np.arange(1, top_levels) / top_levels)
    return fit(grades + is_top_grade * np.searchsorted(quantiles, scores))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``p_toxic`` (probability of a grade above 0).

    Also adds ``toxic``, which is true when ``p_toxic`` is at least ``cutoff``. Each row is scored independently
    on its full text. A null or empty text scores 0 and is not toxic.
    """
    return with_struct_fields(docs, _predict_scores(docs, model, cutoff))


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.filter(~_predict_scores(docs, model, cutoff)["toxic"])


def _predict_scores(docs: DataFrame, model: SeverityModel, cutoff: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts, cutoff),
        _SCORE_SCHEMA,
    )


def hashed_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every term and the index of its source word."""
    hashes = [words.hashes()]
    positions = [np.arange(len(words.starts))]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(words.ends - words.starts >= length)
        hashes.append(mix64(words.hashes(length)[word_idx]))
        positions.append(word_idx)
    return np.concatenate(hashes).view(np.int64) & (
        TERM_HASH_BUCKETS - 1
    ), np.concatenate(positions)


def _rate_per_hundred_words(totals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return 100 * totals / (n_words + _PRIOR_WORDS)


def _select_cues(sample: DataFrame, min_evidence: float) -> tuple[Cues, np.ndarray]:
    """Select terms by the Cochran-Armitage trend test across grades and return them with their absolute z-scores."""

    def extract_distinct_terms(texts: pa.Array) -> list:
        words = split_words(texts)
        terms, positions = hashed_terms(words)
        flat_idx, _ = np.unique(
            words.owners[positions] * TERM_HASH_BUCKETS + terms, return_counts=True
        )
        return [
            lists(
                flat_idx % TERM_HASH_BUCKETS,
                np.bincount(flat_idx // TERM_HASH_BUCKETS, minlength=len(texts)),
            )
        ]

    mean, variance = sample.agg(avg("grade"), var_pop("grade")).first()
    if not variance:
        return Cues(np.zeros(0, np.int64)), np.zeros(0)
    terms = sample.select(
        "grade",
        apply_text_udf(sample.sparkSession, extract_distinct_terms, _TERM_SCHEMA)[
            "terms"
        ].alias("terms"),
    )
    z_score = F.abs(avg("grade") - mean) * sqrt(count("*") / variance)
    trends = (
        terms.select("grade", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(z_score.alias("trend"))
    )
    selected = (
        trends.filter(col("term").isNotNull() & (col("trend") >= min_evidence))
        .toArrow()
        .sort_by("term")
    )
    return Cues(numbers(selected["term"])), numbers(selected["trend"])


def _collect_examples(sample: DataFrame, cues: Cues) -> tuple[SparseMatrix, np.ndarray]:
    """Collect cue rates and grades to the driver: at most one value per example and cue, regardless of text length."""

    def compute_cue_rates(texts: pa.Array) -> list:
        rates = cues.rates(texts)
        sizes = np.bincount(rates.rows, minlength=len(texts))
        return [
            lists(rates.columns.astype(np.int32), sizes),
            lists(rates.values.astype(np.float32), sizes),
        ]

    features = sample.select(
        "doc_id",
        "grade",
        apply_text_udf(sample.sparkSession, compute_cue_rates, _CUE_RATE_SCHEMA).alias(
            "found"
        ),
    )
    table = features.select("doc_id", "grade", "found.*").toArrow().sort_by("doc_id")
    rows = np.repeat(
        np.arange(len(table)), numbers(pc.list_value_length(table["cues"]))
    )
    columns, values = (
        numbers(pc.list_flatten(table[name])) for name in ("cues", "rates")
    )
    return SparseMatrix(rows, columns, values, (len(table), len(cues.terms))), numbers(
        table["grade"]
    )
