"""Document quality grading with ordinal cumulative-link regression (McCullagh, 1980) on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades:
``P(grade >= g) = logistic(score - threshold[g])``.

A null or empty text has no features and scores 0. Texts are never truncated. Ratings that are null
or have no matching document are ignored, and a document that is rated twice counts twice.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.llm.arrays import (
    ASCII_LOWER,
    Ragged,
    find_class_runs,
    span_hashes,
    encode_utf8,
)
from billweave.llm.batches import make_text_udf
from billweave.llm.minimize import minimize

_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_MAX_SHAPE_LENGTH = 15
_SHAPE_BUCKETS = 1 << 9
_STEM_BYTES = 4
_PRESENCE_WEIGHT = 0.2
_SHORT_TEXT_TOKENS = 100

_ITERATIONS = 60
_ASSOCIATION_THRESHOLD = 20
_BLOCK_ENTRIES = 1 << 18


def _byte_class(byte: int) -> int:
    character = bytes([byte])
    if byte >= 0x80 or character.isalpha():
        return _LETTER
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SYMBOL


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending ``grades``, thresholds between them, and one weight per feature bucket."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the linear score of each text."""
        buckets, values = extract_text_features(texts)
        return pa.array(
            np.bincount(
                buckets.owners, self.weights[buckets.values] * values, len(texts)
            ),
            pa.float64(),
        )

    def tail_probability(self, score: Column, at_least: float) -> Column:
        """Return ``P(grade >= at_least)``, or 1 if the model was trained without ratings."""
        num_below = sum(grade < at_least for grade in self.grades)
        if num_below in (0, len(self.grades)):
            return F.lit(float(num_below == 0))
        return 1 / (1 + F.exp(self.thresholds[num_below - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade, or null if the model was trained without ratings."""
        min_grade = F.lit(self.grades[0] if self.grades else None).cast("double")
        pairs = zip(self.grades, self.grades[1:])
        return sum(
            (
                (upper - lower) * self.tail_probability(score, upper)
                for lower, upper in pairs
            ),
            min_grade,
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 6_000,
    penalty: float = 0.001,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``ratings`` (``doc_id``, numeric ``grade``).

    Uses a seeded sample of at most ``max_examples`` ratings, whose features are collected to the driver.
    """
    valid_ratings = ratings.selectExpr("doc_id", "double(grade) AS grade").dropna()
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sample = F.broadcast(
        matched_ratings.orderBy(sample_key, "doc_id", "grade").limit(max_examples)
    )
    features = make_text_udf(_feature_rows, "buckets array<int>, values array<float>")(
        "text"
    )
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    features_df = examples.select(
        "grade",
        F.xxhash64(sample_key, "text").alias("draw"),
        features.alias("features"),
    )
    table = (
        features_df.orderBy("draw", "grade")
        .limit(max_examples)
        .select("grade", "features.*")
        .toArrow()
    )
    buckets = table["buckets"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = Ragged(buckets.values.to_numpy(), buckets.offsets.to_numpy())
    return fit_ordinal(
        rows, values.values.to_numpy(), table["grade"].to_numpy(), penalty
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, at_least: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (``P(grade >= at_least)``) and ``keep``."""
    score = make_text_udf(model.scores, "double")("text")
    prob = model.tail_probability(score, at_least)
    return docs.withColumns(
        {
            "expected_grade": model.expected_grade(score),
            "tail_probability": prob,
            "keep": prob >= min_probability,
        }
    )


def select_documents(
    docs: DataFrame, model: QualityModel, at_least: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` would keep, without adding columns or shuffling."""
    score = make_text_udf(model.scores, "double")("text")
    return docs.filter(model.tail_probability(score, at_least) >= min_probability)


def extract_text_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature buckets and values. A token is a run of letters, of digits or of symbols.

    A token's shape encodes its character class, length, capitalisation, and whether it repeats one of the
    previous two tokens. Shapes describe the whole text, so their value is the square root of their relative
    frequency. Tokens and stems are presence features whose value decays slowly with text length, so that a
    few words can still affect the score of a long text.
    """
    text = encode_utf8(texts)
    classes = _BYTE_CLASSES[text.values]
    lowered = ASCII_LOWER[text.values]
    starts, ends, token_offsets = find_class_runs(classes, text.offsets)
    tokens = Ragged(span_hashes(lowered, starts, ends), token_offsets)
    hashes, text_ids = tokens.values, tokens.owners
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    shapes = np.minimum(ends - starts, _MAX_SHAPE_LENGTH) << 2 | classes[starts]
    for flag in (
        text.values[starts] != lowered[starts],
        text.values[ends - 1] != lowered[ends - 1],
        is_repeat,
    ):
        shapes = shapes << 1 | flag
    stems = span_hashes(lowered, starts, np.minimum(ends, starts + _STEM_BYTES))
    terms = _SHAPE_BUCKETS + (
        np.stack((hashes, stems)) % np.uint64(_NUM_BUCKETS - _SHAPE_BUCKETS)
    ).astype(np.int64)
    keys, counts = np.unique(
        text_ids << _BUCKET_BITS | np.vstack((terms, shapes)), return_counts=True
    )
    rows = keys >> _BUCKET_BITS
    buckets = Ragged(
        (keys & (_NUM_BUCKETS - 1)).astype(np.int32),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )
    presence = (
        _PRESENCE_WEIGHT * np.maximum(tokens.sizes / _SHORT_TEXT_TOKENS, 1) ** -0.25
    )
    values = np.where(
        buckets.values < _SHAPE_BUCKETS,
        np.sqrt(counts / tokens.sizes[rows]),
        presence[rows],
    )
    return buckets, values.astype(np.float32)


def fit_ordinal(
    buckets: Ragged, values: np.ndarray, grades: np.ndarray, penalty: float
) -> QualityModel:
    """Fit an ordinal model to the output of ``extract_text_features`` by penalised maximum likelihood.

    Features more strongly associated with the grade are regularised less. A second fit divides each penalty
    by the weight's magnitude, so that a few predictive words outweigh thousands of noisy ones.
    """
    levels, ranks = np.unique(grades, return_inverse=True)
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    if len(levels) < 2:
        return QualityModel(levels.tolist(), [], weights)
    strengths = _association_strengths(buckets, ranks)
    active = np.flatnonzero(strengths > 0.01)
    scales = strengths[active]
    for _ in range(2):
        loss_fn = _OrdinalLoss(
            _BlockedSparseMatrix(buckets, values, active), scales, ranks, penalty
        )
        parameters = minimize(
            loss_fn, np.zeros(len(active) + len(levels) - 1), _ITERATIONS
        )
        scaled_weights, threshold_params = np.split(parameters, [len(active)])
        weights[:] = 0
        weights[active] = scaled_weights * scales
        relative_weights = np.abs(weights[active]) / max(np.abs(weights).max(), 1e-30)
        active = active[relative_weights > 0.01]
        scales = np.sqrt(relative_weights[relative_weights > 0.01])
    return QualityModel(
        levels.tolist(), _thresholds(threshold_params).tolist(), weights
    )


def _association_strengths(buckets: Ragged, ranks: np.ndarray) -> np.ndarray:
    """Score each bucket's association with the grade from 0 to 1, or 0 if it occurs in under three examples.

    The score is the scaled log-likelihood ratio for dependence between presence and grade. It is floored at
    the relative document frequency, since a feature present in every text can still have a predictive value.
    """
    totals = np.zeros(_NUM_BUCKETS, np.int64)
    log_ratios = np.zeros(_NUM_BUCKETS)
    for rank in range(ranks.max() + 1):
        bucket_ids, counts = np.unique(
            buckets.values[np.repeat(ranks == rank, buckets.sizes)], return_counts=True
        )
        totals[bucket_ids] += counts
        log_ratios[bucket_ids] += counts * np.log(
            counts * len(buckets.values) / counts.sum()
        )
    log_ratios -= totals * np.log(np.maximum(totals, 1))
    return np.clip(log_ratios / _ASSOCIATION_THRESHOLD, totals / len(ranks), 1) * (
        totals > 2
    )


class _BlockedSparseMatrix:
    """Sparse feature matrix over ``active_buckets``, stored in blocks to limit memory use in multiplication."""

    def __init__(
        self, buckets: Ragged, values: np.ndarray, active_buckets: np.ndarray
    ) -> None:
        self._height = len(buckets)
        self._width = len(active_buckets)
        self._blocks = []
        columns = np.full(_NUM_BUCKETS, -1, np.int32)
        columns[active_buckets] = np.arange(len(active_buckets))
        for start in range(0, len(values) + 1, _BLOCK_ENTRIES):
            entries = start + np.flatnonzero(
                columns[buckets.values[start : start + _BLOCK_ENTRIES]] >= 0
            )
            rows = (
                np.searchsorted(buckets.offsets, entries, side="right").astype(np.int32)
                - 1
            )
            self._blocks.append(
                (rows, columns[buckets.values[entries]], values[entries])
            )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(rows, vector[columns] * values, self._height)
            for rows, columns, values in self._blocks
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(columns, vector[rows] * values, self._width)
            for rows, columns, values in self._blocks
        )


@dataclass(frozen=True)
class _OrdinalLoss:
    """Penalised negative log-likelihood and gradient. Takes scaled weights followed by threshold parameters."""

    examples: _BlockedSparseMatrix
    scales: np.ndarray
    ranks: np.ndarray
    penalty: float

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, threshold_params = np.split(parameters, [len(self.scales)])
        cuts = np.concatenate(([-np.inf], _thresholds(threshold_params), [np.inf]))
        scores = self.examples.times(weights * self.scales)
        lo_margin = scores - cuts[self.ranks]
        hi_margin = cuts[self.ranks + 1] - scores
        # Factor P(grade) as logistic(lo_margin) * logistic(hi_margin) * gap_factor to avoid catastrophic cancellation.
        gap_factor = np.maximum(-np.expm1(-np.diff(cuts)), 1e-300)[self.ranks]
        loss = np.sum(
            np.logaddexp(0, -lo_margin)
            + np.logaddexp(0, -hi_margin)
            - np.log(gap_factor)
        )
        d_lo = _sigmoid(-lo_margin)
        d_hi = _sigmoid(-hi_margin)
        d_gap = 1 / gap_factor - 1
        d_weights = self.examples.transposed_times(d_hi - d_lo) * self.scales
        d_cuts = np.bincount(self.ranks, d_lo + d_gap, len(cuts)) - np.bincount(
            self.ranks + 1, d_hi + d_gap, len(cuts)
        )
        d_threshold_params = np.cumsum(d_cuts[-2:0:-1])[::-1] * np.concatenate(
            ([1], _sigmoid(threshold_params[1:]))
        )
        gradient = np.concatenate(
            (d_weights + self.penalty * weights, d_threshold_params)
        )
        return loss + self.penalty * (weights @ weights) / 2, gradient


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert parameters to ascending thresholds. The first is the lowest threshold; the rest map to positive gaps."""
    return np.cumsum(
        np.concatenate((threshold_params[:1], np.logaddexp(0, threshold_params[1:])))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _feature_rows(texts: pa.Array) -> pa.Array:
    buckets, values = extract_text_features(texts)
    fields = [buckets.to_arrow(), Ragged(values, buckets.offsets).to_arrow()]
    return pa.StructArray.from_arrays(fields, ["buckets", "values"])
