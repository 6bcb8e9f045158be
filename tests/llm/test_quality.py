"""Tests for the ordinal regression quality model: accuracy on held-out ratings and numerical correctness."""

from random import Random

import numpy as np
import pytest

from billweave.llm import queries
from billweave.llm.arrays import Ragged
from billweave.llm.minimize import minimize
from billweave.llm.quality import (
    fit_ordinal,
    fit_quality_model,
    grade_documents,
    select_documents,
)
from tests.llm.corpus import documents, random_words, table

RATINGS_SCHEMA = "doc_id long, grade int"


def test_drops_low_quality_and_toxic_held_out_documents_and_keeps_clean_ones(
    spark, data_root
):
    docs, labels_df = (
        queries.read(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr("doc_id", "quality * (2 - toxic) AS grade")
    model = fit_quality_model(docs, ratings_df.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(
        docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"),
        model,
        at_least=queries.CLEAN,
    )
    means_df = (
        graded_df.selectExpr("*", "int(keep) AS kept")
        .groupBy("grade")
        .avg("kept", "expected_grade")
    )
    (
        (_, low_quality_keep_rate, low_quality_grade),
        (_, toxic_keep_rate, toxic_grade),
        (_, clean_keep_rate, clean_grade),
    ) = sorted(means_df.collect())
    assert (
        low_quality_keep_rate < 0.01
        and toxic_keep_rate < 0.2
        and clean_keep_rate > 0.98
    )
    assert low_quality_grade < 0.2 and 0.8 < toxic_grade < 1.3 and clean_grade > 1.9


def test_fit_ordinal_recovers_true_weight_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.uniform(-2, 2, 20_000)
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], 1.5 * values + rng.logistic(size=len(values))
    )
    feature_indices = Ragged(np.full(len(values), 7), np.arange(len(values) + 1))
    model = fit_ordinal(feature_indices, values, 10.0 * grades, penalty=0.01)
    assert model.grades == [0, 10, 20, 30]
    assert [model.weights[7], *model.thresholds] == pytest.approx(
        [1.5, -1.0, 0.5, 2.0], abs=0.08
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    solution = minimize(
        lambda point: (scales @ (point - 3) ** 2, 2 * scales * (point - 3)),
        np.zeros(3),
        iterations=200,
    )
    assert solution == pytest.approx([3, 3, 3], abs=1e-3)


def test_grades_edge_case_rows_and_preserves_columns(spark):
    rng = Random(0)
    good_text = " ".join(random_words(rng, 50))
    bad_text = "BUY!!! " * 50
    training_rows = [
        (doc_id, " ".join(random_words(rng, 50)) if doc_id % 2 else bad_text)
        for doc_id in range(40)
    ]
    ratings = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, [*training_rows, (3, None)]),
        table(spark, RATINGS_SCHEMA, ratings),
        max_examples=30,
    )
    docs = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, None),
            (3, ""),
            (4, f"{good_text} {bad_text * 5000}"),
        ],
    )
    graded_rows = grade_documents(
        docs.selectExpr("*", "'old' AS keep"), model, at_least=1
    ).collect()
    assert [row.keep for row in graded_rows if row.text] == [True, True, True, False]
    assert 0 <= graded_rows[3].tail_probability == graded_rows[4].tail_probability <= 1
    selected_df = select_documents(docs, model, at_least=1)
    assert selected_df.columns == docs.columns and selected_df.count() == sum(
        row.keep for row in graded_rows
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, 1.0, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_fewer_than_two_grades_produce_constant_model(spark, ratings, expected):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, table(spark, RATINGS_SCHEMA, ratings))
    assert grade_documents(docs, model, at_least=1).first()[-3:] == expected
    assert grade_documents(documents(spark, []), model, at_least=1).count() == 0
