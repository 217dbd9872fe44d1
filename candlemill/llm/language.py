"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams, of all lengths up to ``longest``, that are
present in both, divided by the geometric mean of their n-gram counts: the normalised presence form of
the blended spectrum kernel. A one-vs-rest ridge regression per language is solved in the span of a few
landmark texts (the Nystroem method). Executors sum the normal equations, which have one row per landmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    broadcast,
    col,
    greatest,
    lit,
)

from candlemill.llm.batches import (
    Batches,
    map_batches,
    numbers,
    apply_text_udf,
    iter_text_slices,
)
from candlemill.llm.frames import lot, store, text_column, with_struct_fields
from candlemill.llm.words import (
    IDEOGRAPH,
    LETTER,
    character_kinds,
    code_points,
    lower_case,
)

UNDETERMINED = "und"

_GRAM_BITS = 17
_TEXTS_PER_BATCH = 64
_GRAMS_PER_BATCH = 1 << 12
_MIN_LANDMARKS = 2
# Maximum number of languages for precomputing the weight matrix, which takes half a megabyte per language.
_LANGUAGES_PER_MATMUL = 64
# Outputs closer than this are treated as tied, since they differ only by float32 rounding error.
_TIE_TOLERANCE = 1e-6
# Knuth's multiplier for hashing 32-bit numbers.
_GRAM_HASH_MULTIPLIER = np.uint32(2654435761)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
_PARTIAL_SUM_SCHEMA = pa.schema({"place": pa.int64(), "value": pa.float64()})


@dataclass(frozen=True)
class Landmarks:
    """A presence bit per hashed n-gram and landmark, and the factors that scale each landmark to unit norm."""

    bits: np.ndarray
    scales: np.ndarray

    def rows(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(self.bits[ngrams], axis=1, count=len(self.scales))
            * self.scales
        )

    def blocks(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and feature rows of the ``ngrams`` present in any landmark, in bounded-size chunks."""
        present_indices = np.flatnonzero(self.bits[ngrams].any(axis=1))
        for indices in np.split(
            present_indices,
            range(_GRAMS_PER_BATCH, len(present_indices), _GRAMS_PER_BATCH),
        ):
            yield indices, self.rows(ngrams[indices])

    def kernel(self, features: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        return sum(features[:, indices] @ rows for indices, rows in self.blocks(ngrams))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: its languages, landmarks, and one coefficient per landmark and language.

    The outputs for a batch are ``(presence @ landmarks.T) @ coefficients``. With few languages it is cheaper to
    precompute the product of the last two factors, stored in ``weights``. Model size is independent of corpus size.
    """

    languages: tuple[str, ...]
    longest: int
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None
    weights: np.ndarray | None = None

    def outputs(self, texts: pa.Array) -> np.ndarray:
        features, ngrams = _extract_features(texts, self.longest)
        if self.weights is None:
            return self.landmarks.kernel(features, ngrams) @ self.coefficients
        return features @ self.weights[ngrams]

    def predict(self, texts: pa.Array) -> list:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = numbers(pc.match_substring_regex(texts, r"\pL"))
        if self.languages:
            outputs = self.outputs(texts)[has_letter].astype(np.float64)
            clipped_outputs = np.maximum(outputs, np.finfo(np.float32).tiny)
            is_best = outputs >= outputs.max(axis=1, keepdims=True) - _TIE_TOLERANCE
            labels[has_letter] = np.array(self.languages, object)[
                is_best.argmax(axis=1)
            ]
            scores[has_letter] = clipped_outputs.max(axis=1) / clipped_outputs.sum(
                axis=1
            )
        return [labels, scores]


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    landmarks: int = 512,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Up to about ``max_examples`` distinct texts per language are sampled by hash. The ``landmarks`` are split evenly
    across languages with a minimum of two each, so any number of languages is supported. Duplicate texts count
    once. If there are no training examples, the model has no languages.
    """
    examples = labelled.select(text_column().alias("text"), col("lang").cast("string"))
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = examples.groupBy("lang").agg(
        greatest(approx_count_distinct("text"), lit(1))
    )
    counts_by_language = dict(counts_df.collect())
    languages = tuple(sorted(counts_by_language))
    if not languages:
        return LanguageModel(languages, max_ngram_length)

    label = array_position(lit(list(languages)), col("lang")) - 1
    sample_rank = (
        lot("text")
        * array(*(lit(float(counts_by_language[language])) for language in languages))[
            label
        ]
    )
    sampled_examples = examples.select(
        "text", label.alias("label"), sample_rank.alias("turn")
    ).filter(col("turn") < max_examples)
    training_df = store(sampled_examples.distinct(), "examples")
    landmark_set = _select_landmarks(
        training_df, max(landmarks // len(languages), _MIN_LANDMARKS), max_ngram_length
    )
    normal_matrix, rhs, landmark_kernel = _build_normal_equations(
        training_df, landmark_set, len(languages), max_ngram_length
    )
    coefficients = np.linalg.lstsq(
        normal_matrix + ridge * landmark_kernel, rhs, rcond=1e-12
    )[0].astype(np.float32)
    if len(languages) > _LANGUAGES_PER_MATMUL:
        return LanguageModel(languages, max_ngram_length, landmark_set, coefficients)
    weights = np.zeros((len(landmark_set.bits), len(languages)), np.float32)
    for ngrams, rows in landmark_set.blocks(np.arange(len(weights))):
        weights[ngrams] = rows @ coefficients
    return LanguageModel(
        languages, max_ngram_length, landmark_set, coefficients, weights
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text, and ``score``, that language's share of the positive outputs.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. Each row is scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        _TEXTS_PER_BATCH,
    )
    return with_struct_fields(docs, prediction)


def gram_presence(texts: pa.Array, max_ngram_length: int) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams in each text, lowercased and with non-letters treated as spaces."""
    codes, offsets = code_points(texts)
    kinds = character_kinds().take(codes)
    codes = np.where(
        (kinds == LETTER) | (kinds == IDEOGRAPH),
        lower_case().take(codes),
        np.uint32(ord(" ")),
    )
    presence = np.zeros((len(texts), 1 << _GRAM_BITS), bool)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for shift in range(max_ngram_length):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + codes[shift:]
        ) * _GRAM_HASH_MULTIPLIER
        buckets = (hashes >> (32 - _GRAM_BITS)).astype(np.intp)
        for row, start, end in zip(presence, offsets, offsets[1:]):
            row[buckets[start : max(end - shift, start)]] = True
    return presence


def _extract_features(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised presence vectors, restricted to the n-grams in the batch, and those n-grams' indices."""
    presence = gram_presence(texts, max_ngram_length)
    ngrams = np.flatnonzero(presence.any(axis=0))
    features = presence.take(ngrams, axis=1).astype(np.float32)
    return features / np.sqrt(features.sum(axis=1, keepdims=True)), ngrams


def _select_landmarks(
    training_df: DataFrame, n_per_language: int, max_ngram_length: int
) -> Landmarks:
    """Select each language's first ``n_per_language`` examples by sample rank, collected as fixed-size bitmaps."""

    def encode_bitmaps(texts: pa.Array) -> list:
        return [
            [
                row.tobytes()
                for row in np.packbits(gram_presence(texts, max_ngram_length), axis=1)
            ]
        ]

    row_number = F.row_number().over(Window.partitionBy("label").orderBy("turn"))
    landmark_keys = training_df.select(
        "label", "turn", row_number.alias("place")
    ).filter(col("place") <= n_per_language)
    landmark_examples = training_df.join(
        broadcast(landmark_keys), ["label", "turn"], "left_semi"
    )
    bitmap_col = apply_text_udf(
        training_df.sparkSession,
        encode_bitmaps,
        pa.schema({"bits": pa.binary()}),
        _TEXTS_PER_BATCH,
    )["bits"]
    bitmaps = sorted(
        bytes(row[0]) for row in landmark_examples.select(bitmap_col).collect()
    )
    rows = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    row_chunks = np.split(rows, range(8, len(rows), 8))
    columns = [
        np.packbits(np.unpackbits(chunk, axis=1), axis=0)[0] for chunk in row_chunks
    ]
    return Landmarks(
        np.column_stack(columns),
        np.bitwise_count(rows).sum(axis=1).astype(np.float32) ** -0.5,
    )


def _build_normal_equations(
    training_df: DataFrame,
    landmark_set: Landmarks,
    n_languages: int,
    max_ngram_length: int,
) -> tuple[np.ndarray, ...]:
    """Return ``K.T @ K`` and ``K.T @ Y`` for the example-landmark kernel ``K``, and the landmark-landmark kernel."""
    broadcast_landmarks = training_df.sparkSession.sparkContext.broadcast(landmark_set)
    n_landmarks = len(landmark_set.scales)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((n_landmarks, n_landmarks + n_languages))
        for batch in batches:
            for offset, texts in iter_text_slices(
                batch["text"], max_rows=_TEXTS_PER_BATCH
            ):
                kernel = broadcast_landmarks.value.kernel(
                    *_extract_features(texts, max_ngram_length)
                ).astype(np.float64)
                targets = numbers(batch["label"][offset : offset + len(texts)])[
                    :, None
                ] == np.arange(n_languages)
                sums += kernel.T @ np.hstack([kernel, targets])
        indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            [indices, sums.ravel()[indices]], schema=_PARTIAL_SUM_SCHEMA
        )

    totals = (
        map_batches(training_df, compute_partial_sums, _PARTIAL_SUM_SCHEMA)
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((n_landmarks, n_landmarks + n_languages))
    sums.ravel()[numbers(totals["place"])] = numbers(totals["value"])
    upper_triangle = sums[:, :n_landmarks]
    landmark_kernel = sum(
        (rows.T @ rows).astype(np.float64)
        for _, rows in landmark_set.blocks(np.arange(len(landmark_set.bits)))
    )
    return (
        upper_triangle + np.triu(upper_triangle, 1).T,
        sums[:, n_landmarks:],
        landmark_kernel,
    )
