"""Character 4-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Letters and marks are lowercased, and each run of other characters collapses to one space. Symbols are
16 bits wide, so an n-gram packs into one integer with its last symbol in the low bits. Texts are
left-padded with zeros. Spark counts the n-grams and derives the lower orders; model lookups use
sorted hash arrays.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns
from billweave.llm.arrays import Ragged, sizes_to_offsets, mix64
from billweave.llm.batches import flat_map_texts
from billweave.llm.tables import checkpoint_table, checkpoint_lookup

ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")
# The UTF-16 surrogate range contains no letters, so letters above U+FFFF are mapped into it.
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


@dataclass(frozen=True)
class SortedTable:
    """A lookup table for integer keys, sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedTable":
        """Build a table from distinct keys and their values."""
        hashes = mix64(keys)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, using ``default`` for missing entries."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), from order 1 up."""

    shares: list[SortedTable]
    leftovers: list[SortedTable]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each 4-gram's last symbol given the preceding three."""
        probs = np.full(len(grams), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            suffixes = grams & np.uint64((1 << _SYMBOL_BITS * order) - 1)
            contexts = suffixes >> np.uint64(_SYMBOL_BITS)
            probs = (
                discounted_probs.get(mix64(suffixes), 0)
                + backoff_weights.get(mix64(contexts), 1) * probs
            )
        return probs


def count_ngrams(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count 4-grams over the full ``text`` of all rows, returning ``gram`` and ``count`` per group.

    The ``group_cols`` columns must be non-null.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        groups: dict[tuple, list[int]] = {}
        for row_index, group_key in enumerate(
            zip(*(batch[name].to_pylist() for name in group_cols))
        ):
            groups.setdefault(group_key, []).append(row_index)
        for group_key, row_indices in groups.items():
            grams, counts = np.unique(
                ngrams(batch["text"].take(row_indices)).values, return_counts=True
            )
            key_columns = {
                name: pa.repeat(value, len(grams))
                for name, value in zip(group_cols, group_key)
            }
            yield {**key_columns, "gram": grams.view(np.int64), "count": counts}

    schema = f"{texts.select(*group_cols).schema.toDDL()}, gram long, count long"
    return (
        flat_map_texts(texts.select(*group_cols, "text"), count_batch, schema)
        .groupBy(*group_cols, "gram")
        .agg(*aliased_columns(count="sum(count)"))
    )


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per ``lang`` from its n-gram counts.

    Discounts and totals are computed before pruning to the top ``max_ngrams`` n-grams by relative
    frequency across all models. Pruned probability mass backs off to the lower order, so probabilities
    still sum to 1.
    """
    highest_order = counts.groupBy("lang", "gram").agg(
        *aliased_columns(count="sum(count)")
    )
    exploded = highest_order.selectExpr(
        "lang", "gram", f"explode(sequence(1, {ORDER - 1})) AS n"
    )
    extensions = exploded.selectExpr(
        "lang", "n", f"{_suffix_expr('n + 1')} AS gram"
    ).distinct()
    continuation_counts = extensions.groupBy(
        "lang", "n", *aliased_columns(gram=_suffix_expr("n"))
    ).count()
    context_window = f"PARTITION BY lang, n, shiftrightunsigned(gram, {_SYMBOL_BITS})"
    all_counts = continuation_counts.unionByName(
        highest_order.withColumn("n", F.lit(ORDER))
    )
    all_counts = checkpoint_table(
        all_counts.selectExpr(
            "*", f"sum(count) OVER ({context_window}) AS context_total"
        )
    )
    n1 = "count_if(count = 1)"
    n2 = "count_if(count = 2)"
    discount = f"({n1} + 1) / ({n1} + 2 * {n2} + 2)"
    order_stats = all_counts.groupBy("lang", "n").agg(
        *aliased_columns(total="sum(count)", discount=discount)
    )
    ranked = all_counts.join(checkpoint_lookup(order_stats), ["lang", "n"]).orderBy(
        F.expr("-count / total"), "lang", "n", "gram"
    )
    top_ngrams = ranked.limit(max_ngrams).selectExpr(
        "lang", "n", "gram", "(count - discount) / context_total AS share"
    )
    ngrams_pdf = top_ngrams.toArrow().to_pandas(strings_to_categorical=True)
    return {
        lang: _build_model(rows)
        for lang, rows in sorted(
            ngrams_pdf.groupby("lang", observed=True), key=lambda pair: pair[0]
        )
    }


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy per model in bits per symbol, and its symbol count (0 if it has no letters)."""
    grams = ngrams(texts)
    codes, unique_grams = pd.factorize(grams.values)
    nonempty = np.flatnonzero(grams.sizes)
    entropies = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        bits = -np.log2(model.probabilities(unique_grams))
        entropies[nonempty, model_index] = (
            np.add.reduceat(bits[codes], grams.offsets[nonempty])
            / grams.sizes[nonempty]
        )
    return entropies, grams.sizes


def ngrams(texts: pa.Array) -> Ragged:
    """Extract the 4-gram ending at each symbol, including a trailing space. Texts without letters yield none."""
    padded_texts = [
        f"{text} " if text and any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.int32)
    occurrences = np.bincount(code_points)
    symbol_lookup = np.zeros(len(occurrences), np.uint16)
    symbol_lookup[occurrences > 0] = [
        _symbol(chr(code_point)) for code_point in np.flatnonzero(occurrences)
    ]
    symbols = symbol_lookup[code_points]
    is_extra_space = symbols == _SPACE
    is_extra_space[1:] &= symbols[:-1] == _SPACE
    offsets = sizes_to_offsets([len(text) for text in padded_texts])
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    symbols = symbols[~is_extra_space]
    windows = np.zeros((len(symbols) + ORDER, ORDER), "<u2")
    for lag in range(ORDER):
        windows[lag : lag + len(symbols), lag] = symbols
    for position in range(ORDER - 1):
        windows[offsets[:-1] + position, position + 1 :] = 0
    return Ragged(windows.view("<u8")[: len(symbols), 0], offsets)


def _symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << _SYMBOL_BITS
        else _FIRST_SURROGATE + code_point % _SURROGATES
    )


def _suffix_expr(length: str) -> str:
    return f"gram & shiftrightunsigned(-1L, 64 - {_SYMBOL_BITS} * ({length}))"


def _build_model(rows: pd.DataFrame) -> CharacterModel:
    model = CharacterModel([], [])
    for order in range(1, ORDER + 1):
        order_rows = rows[rows["n"] == order]
        grams = order_rows["gram"].to_numpy().view(np.uint64)
        probs = order_rows["share"].to_numpy()
        contexts, context_indices = np.unique(
            grams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        model.shares.append(SortedTable.of(grams, probs))
        model.leftovers.append(
            SortedTable.of(
                contexts, np.maximum(1 - np.bincount(context_indices, probs), 1e-15)
            )
        )
    return model
