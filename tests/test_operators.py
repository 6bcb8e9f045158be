"""Tests for the generic operators against brute-force results, covering hot keys, ties and long graph paths."""

from datetime import date
from random import Random

import pytest

from billweave.operators.graphs import connected_components, find_roots
from billweave.operators.ordered import add_row_numbers, running_totals
from billweave.operators.reshape import (
    fill_missing_months,
    repeat_rows,
    create_literal_table,
)
from billweave.operators.sieve import definite_non_matches, possible_matches
from billweave.operators.skew import HotKeys, salted_join, adaptive_skew_join
from tests.rows import LARGE_TABLE_SPARK_CONF, texts


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS k"
    return spark.range(24_000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, facts, how):
    configure(LARGE_TABLE_SPARK_CONF)
    dim_df = create_literal_table(
        spark,
        "k bigint, label string",
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
    )
    salted_df = salted_join(facts, dim_df, ["k"], how)
    plain_df = facts.join(dim_df, "k", how)
    assert salted_df.columns == plain_df.columns
    assert texts(salted_df) == texts(plain_df)


def test_salted_join_distributes_hot_and_null_keys_evenly(spark, configure, facts):
    configure(LARGE_TABLE_SPARK_CONF)
    joined_df = salted_join(facts, spark.range(24_000).toDF("k"), ["k"], "left")
    partition_sizes = texts(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes)[0] < 1.1 * 24_000 / 8


def test_salted_join_distributes_hot_key_from_single_partition(spark, configure):
    configure(LARGE_TABLE_SPARK_CONF)
    single_partition_df = spark.range(24_000, numPartitions=1).selectExpr(
        "0L AS k", "id"
    )
    joined_df = salted_join(single_partition_df, spark.range(10).toDF("k"), ["k"])
    partition_sizes = texts(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes)[0] < 1.1 * 24_000 / 8


@pytest.mark.parametrize(
    ("threshold", "keys", "samples"),
    [
        ("10m", 1000, 0),
        ("8KB", 1000, 0),
        ("7k", 1000, 1),
        ("7000", 1000, 1),
        ("1g", 2**62, 1),
        ("-1", 1, 1),
    ],
)
def test_hot_keys_are_sampled_only_above_broadcast_threshold(
    spark, configure, facts, threshold, keys, samples
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    calls = []
    salted_join(
        facts,
        spark.range(keys).toDF("k"),
        ["k"],
        hot_keys=HotKeys(lambda: calls.append(1) or facts, ["k"]),
    )
    assert len(calls) == samples


def test_salted_join_does_not_unpersist_cached_input(spark, facts):
    dim_df = spark.range(5).toDF("k").cache()
    salted_join(facts, dim_df, ["k"])
    assert dim_df.storageLevel.useMemory
    dim_df.unpersist()


def test_prefilter_matches_batch_keys_without_shuffling_table(
    spark, configure, facts, capsys
):
    configure(LARGE_TABLE_SPARK_CONF)
    batch_df = create_literal_table(spark, "k bigint", [[2], [None], [-1]])
    candidates_df = possible_matches(facts, batch_df, ["k"])
    assert texts(candidates_df.groupBy("k").count()) == [(None, 4000), (2, 1)]
    assert definite_non_matches(facts, batch_df, ["k"]).count() == 24_000 - 4001
    candidates_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_salted_join_handles_varying_key_frequencies(spark, configure):
    configure({**LARGE_TABLE_SPARK_CONF, "spark.sql.shuffle.partitions": "23"})
    skewed_df = spark.range(1, 2**16, numPartitions=11).selectExpr(
        "bigint(log2(id)) AS k"
    )
    joined_df = salted_join(skewed_df, spark.range(16).toDF("k"), ["k"])
    assert texts(joined_df.groupBy("k").count()) == [
        (power, 2**power) for power in range(16)
    ]


def test_mismatched_join_key_types_are_rejected(spark, facts):
    with pytest.raises(TypeError, match="same type"):
        adaptive_skew_join(facts, create_literal_table(spark, "k int", [[0]]), ["k"])


def test_adaptive_skew_join_lets_aqe_split_skewed_partition(configure, facts, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    wide_df = facts.selectExpr("k", "uuid() AS payload")
    joined_df = adaptive_skew_join(wide_df, facts.groupBy("k").count(), ["k"])
    aggregated_df = joined_df.groupBy("k").agg({"payload": "max", "count": "max"})
    aggregated_df.collect()
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_running_totals_match_window_function_when_ties_span_partitions(
    spark, configure
):
    configure(LARGE_TABLE_SPARK_CONF)
    df = spark.range(4000, numPartitions=8).selectExpr(
        "CASE WHEN id % 4 > 0 THEN 'hot' WHEN id % 12 > 0 THEN string(id % 100) END AS owner",
        "CASE WHEN id % 5 > 1 THEN 50 WHEN id % 7 > 0 THEN id % 97 END AS day",
        "id % 11 - 3 AS amount",
    )
    over_clause = "OVER (PARTITION BY owner ORDER BY day)"
    expected_df = df.selectExpr(
        "*", f"sum(amount) {over_clause}", f"count(*) {over_clause}"
    )
    assert texts(
        running_totals(df, ["owner"], ["day"], total="amount", rows="1")
    ) == texts(expected_df)


def test_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure(LARGE_TABLE_SPARK_CONF)
    df = spark.range(3000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, id % 50) AS value"
    )
    values = sorted((row.value for row in df.collect()), reverse=True)
    assert texts(add_row_numbers(df, ["-value"])) == list(enumerate(values, 1))


def test_connected_components_of_long_paths_a_star_and_a_cycle(spark):
    shuffled = Random(0).sample(range(100, 200), 100)
    paths = [list(range(70)), shuffled, [300, 301, 302, 300]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(299, leaf) for leaf in range(200, 299)] + [(400, 400), (1, 0), (None, 5)]
    components = [range(70), range(100, 200), range(200, 300), range(300, 303)]
    result_df = connected_components(
        create_literal_table(spark, "node int, other int", edges)
    )
    assert texts(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_roots_and_depths_of_a_deep_tree(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [
        (100, 5),
        (101, 5),
        (201, 200),
    ]
    expected = [(node, 0, node) for node in range(1, 70)] + [
        (100, 0, 6),
        (101, 0, 6),
        (201, 200, 1),
    ]
    assert (
        texts(find_roots(create_literal_table(spark, "node int, parent int", parents)))
        == expected
    )


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(
            create_literal_table(
                spark, "node int, parent int", [(1, 2), (2, 3), (3, 1)]
            )
        )


def test_rows_are_repeated_across_blocks(spark):
    counts = [(1, 1), (2, 100_000), (3, 100_001), (4, 250_000)]
    repeated_df = repeat_rows(
        create_literal_table(spark, "key int, times bigint", counts), "times"
    )
    assert texts(repeated_df.groupBy("key").count()) == counts


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        create_literal_table(spark, "key int, times bigint", [(1, 1_700_000)]), "times"
    )
    partition_sizes = texts(
        repeated_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes) == (200_000,)


def test_missing_months_are_filled_from_earliest_month_across_groups(spark):
    totals = [
        ("2025-12-01", "a", 5),
        ("2026-02-01", "a", 6),
        ("2026-09-01", "a", 7),
        ("2026-04-01", "b", 8),
    ]
    df = create_literal_table(spark, "month date, kind string, n int", totals)
    filled_df = fill_missing_months(df, "month", date(2026, 2, 1), ["kind"])
    assert texts(filled_df, "kind", "month", "n") == [
        *[("a", "2025-12-01", 5), ("a", "2026-01-01", 0), ("a", "2026-02-01", 6)],
        *[("b", "2025-12-01", 0), ("b", "2026-01-01", 0), ("b", "2026-02-01", 0)],
    ]
