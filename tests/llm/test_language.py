"""Tests for language identification against a reference Kneser-Ney model and held-out documents."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from billweave.llm import queries
from billweave.llm.kneser_ney import (
    count_ngrams,
    cross_entropies,
    estimate_models,
    ngrams,
)
from billweave.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import documents, random_words, table

LABELLED_TEXT_SCHEMA = "lang string, text string"


def compute_reference_entropy(training_texts: list[str], text: str) -> float:
    def extract_ngrams(words: str) -> list[str]:
        padded = f"\0\0\0{words} "
        return [padded[start : start + 4] for start in range(len(words) + 1)]

    counts = {
        4: Counter(gram for words in training_texts for gram in extract_ngrams(words))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not successor_counts:
            return probability(gram[1:])
        count_of_counts = Counter(order_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(order_counts[gram] - discount, 0)
            + discount * len(successor_counts) * probability(gram[1:])
        ) / sum(successor_counts)

    return -sum(log2(probability(gram)) for gram in extract_ngrams(text)) / (
        len(text) + 1
    )


def test_models_match_reference_and_stay_normalised_when_pruned(spark):
    rng = Random(0)
    training_texts = [" ".join(random_words(rng, 15, "abcde")) for _ in range(10)]
    counts = count_ngrams(
        table(spark, LABELLED_TEXT_SCHEMA, [("xx", text) for text in training_texts]),
        ["lang"],
    )
    texts = [training_texts[0], "a", "edcba zebra"]
    entropies, _ = cross_entropies(
        [estimate_models(counts, 10_000)["xx"]],
        pa.array([*texts, "  EDCBA,\n12 Zebra!"]),
    )
    expected = [
        compute_reference_entropy(training_texts, text) for text in [*texts, texts[-1]]
    ]
    assert entropies[:, 0] == pytest.approx(expected, rel=1e-5)

    pruned = estimate_models(counts, 100)["xx"]
    assert sum(len(shares.hashes) for shares in pruned.shares) == 100
    for gram in ngrams(pa.array(["abc z"])).values:
        continuations = gram >> np.uint64(16) << np.uint64(16) | np.arange(
            1 << 16, dtype=np.uint64
        )
        assert pruned.probabilities(continuations).sum() == pytest.approx(1, abs=1e-4)


def test_identifies_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read(spark, data_dir, "documents").select("doc_id", "lang"), "doc_id"
    ).collect()
    assert len(rows) > 100
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.97
    )


def test_unknown_language_is_rejected_and_text_without_letters_is_undetermined(spark):
    rng = Random(1)

    def generate_text(alphabet: str, num_words: int = 60) -> str:
        return " ".join(random_words(rng, num_words, alphabet))

    training_rows = [
        (lang, generate_text(alphabet))
        for lang, alphabet in (("aa", "abcde"), ("bb", "vwx𐐨я"))
        for _ in range(300)
    ]
    identifier = fit_language_identifier(
        table(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*training_rows, (None, "abc"), ("cc", None), ("cc", "123")],
        ),
        rejection_rate=0.1,
    )
    edge_cases = [
        generate_text("klmno"),
        None,
        "",
        "12 + 3",
        f"{generate_text('abcde')} {generate_text('vwx𐐨я', 50_000)}",
    ]
    docs = documents(
        spark,
        [
            (None, text)
            for text in [*edge_cases, *(generate_text("abcde") for _ in range(200))]
        ],
    )
    rows = identify_languages(docs.selectExpr("*", "1 AS score"), identifier).collect()
    unknown_language_row, *letterless_rows, mixed_language_row = rows[:5]
    assert unknown_language_row.rejected and unknown_language_row.lang_pred in (
        "aa",
        "bb",
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in letterless_rows} == {
        ("und", 0.0, True)
    }
    assert mixed_language_row.lang_pred == "bb"
    assert {row.lang_pred for row in rows[5:]} == {"aa"} and np.mean(
        [row.rejected for row in rows[5:]]
    ) < 0.2


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(table(spark, LABELLED_TEXT_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), identifier)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), identifier).count() == 0
