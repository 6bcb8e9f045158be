"""Language identification by selecting the character model with the lowest cross-entropy per symbol.

Confidence scores and rejection thresholds are calibrated on a 10% holdout, scored by models trained on
the remaining texts. The final models are trained on all texts.

Training rows with a null label or no letters are ignored. A text that is null or has no letters is
labelled ``und`` with score 0 and rejected, as is every text if no models were trained. Ties go to the
language that sorts first. Texts are never truncated.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns
from billweave.llm.arrays import Ragged
from billweave.llm.batches import make_text_udf
from billweave.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from billweave.llm.tables import checkpoint_table, unpack_rows

UNDETERMINED = "und"

_CALIBRATION_MODULUS = 10
_INVERSE_TEMPERATURES = [2.0**-exponent for exponent in range(13)]
# The nonconformity score is cross-entropy minus a margin for sampling noise that scales as 1 / sqrt(length).
_ENTROPY_MARGIN_BITS = 4.0
_BINS_PER_BIT = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their calibration parameters.

    Attributes:
        models: The character model for each language.
        misfit_limits: The maximum accepted nonconformity score for each language.
        sharpness: The inverse temperature of the softmax.
    """

    models: dict[str, CharacterModel]
    misfit_limits: dict[str, float]
    sharpness: float


def fit_language_identifier(
    docs: DataFrame, rejection_rate: float = 0.002, max_ngrams: int = 1_000_000
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``. ``max_ngrams`` caps model size; all n-grams are still counted.

    About ``rejection_rate`` of a language's own texts exceed its nonconformity threshold. A language with
    too few calibration texts to estimate that quantile gets no threshold.
    """
    examples = docs.filter("lang IS NOT NULL").select(
        "lang",
        "text",
        *aliased_columns(
            calibrates=f"pmod(xxhash64(text), {_CALIBRATION_MODULUS}) = 0"
        ),
    )
    counts = checkpoint_table(count_ngrams(examples, ["lang", "calibrates"]))
    calibration_models = estimate_models(counts.filter("NOT calibrates"), max_ngrams)
    thresholds, inverse_temperature = _calibrate(
        examples.filter("calibrates"), calibration_models, rejection_rate
    )
    return LanguageIdentifier(
        estimate_models(counts, max_ngrams), thresholds, inverse_temperature
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add or replace ``lang_pred``, its probability ``score``, ``cross_entropy`` in bits, and ``rejected``.

    A text is rejected if it exceeds the predicted language's nonconformity threshold or scores below
    ``min_score``. Rejected texts keep their prediction.
    """
    scored = docs.select(
        F.struct("*").alias("row"), _entropy_column(identifier.models).alias("measured")
    )
    entropies = F.col("measured.entropies")
    num_symbols = F.expr("nullif(measured.symbols, 0)")
    min_entropy = F.when(num_symbols.isNotNull(), F.array_min(entropies))
    best_index = F.array_position(entropies, min_entropy).cast("int")
    languages = list(identifier.models)
    thresholds = F.lit(
        [identifier.misfit_limits.get(language, inf) for language in languages]
    ).cast("array<double>")
    score = F.when(
        min_entropy.isNotNull(),
        1 / _softmax_denominator(entropies, num_symbols * identifier.sharpness),
    )
    is_accepted = (
        _nonconformity_score(min_entropy, num_symbols)
        <= F.element_at(thresholds, best_index)
    ) & (score >= min_score)
    return unpack_rows(
        scored,
        lang_pred=F.coalesce(
            F.element_at(F.lit(languages).cast("array<string>"), best_index),
            F.lit(UNDETERMINED),
        ),
        score=F.coalesce(score, F.lit(0.0)),
        cross_entropy=min_entropy,
        rejected=~F.coalesce(is_accepted, F.lit(False)),
    )


def _calibrate(
    examples: DataFrame, models: dict[str, CharacterModel], rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Fit conformal thresholds and the inverse temperature minimising log loss, using a histogram of all examples."""
    if not models:
        return {}, 1.0
    supported = examples.filter(F.col("lang").isin(list(models)))
    scored = checkpoint_table(
        supported.select("lang", _entropy_column(models).alias("measured")).select(
            "lang", "measured.*"
        )
    )
    entropies = F.col("entropies")
    num_symbols = F.col("symbols")
    label_entropy = F.element_at(
        entropies, F.array_position(F.lit(list(models)), F.col("lang")).cast("int")
    )
    losses = [
        F.sum(
            F.log2(_softmax_denominator(entropies, num_symbols * beta))
            + (label_entropy - F.array_min(entropies)) * num_symbols * beta
        )
        for beta in _INVERSE_TEMPERATURES
    ]
    binned = scored.filter("symbols > 0").groupBy(
        "lang",
        F.ceil(_nonconformity_score(label_entropy, num_symbols) * _BINS_PER_BIT).alias(
            "step"
        ),
    )
    histogram = sorted(
        binned.agg(
            F.count("*").alias("texts"), F.array(losses).alias("losses")
        ).collect()
    )
    thresholds = {}
    for language in models:
        bins = [row for row in histogram if row.lang == language]
        cumulative_counts = np.cumsum([0, *(row.texts for row in bins)])
        bin_index = np.searchsorted(
            cumulative_counts[1:],
            ceil((cumulative_counts[-1] + 1) * (1 - rejection_rate)),
        )
        if bin_index < len(bins):
            thresholds[language] = bins[bin_index].step / _BINS_PER_BIT
    return (
        thresholds,
        _INVERSE_TEMPERATURES[
            np.argmin(np.sum([row.losses for row in histogram], axis=0))
        ],
    )


def _nonconformity_score(entropy: Column, num_symbols: Column) -> Column:
    return entropy - _ENTROPY_MARGIN_BITS / F.sqrt(num_symbols)


def _softmax_denominator(entropies: Column, scale: Column) -> Column:
    """Sum the temperature-scaled likelihoods of all languages, relative to the most likely one."""
    min_entropy = F.array_min(entropies)
    return F.aggregate(
        entropies,
        F.lit(0.0),
        lambda acc, entropy: acc + F.pow(2.0, (min_entropy - entropy) * scale),
    )


def _entropy_column(models: dict[str, CharacterModel]) -> Column:
    return make_text_udf(
        partial(_entropy_rows, list(models.values())),
        "entropies array<double>, symbols long",
    )("text")


def _entropy_rows(models: list[CharacterModel], texts: pa.Array) -> pa.Array:
    entropies, num_symbols = cross_entropies(models, texts)
    entropies_per_text = Ragged(
        entropies.ravel(), np.arange(len(texts) + 1) * len(models)
    )
    return pa.StructArray.from_arrays(
        [entropies_per_text.to_arrow(), pa.array(num_symbols)], ["entropies", "symbols"]
    )
