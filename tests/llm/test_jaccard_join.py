"""Tests that the partition filter retains every similar pair found by an all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave import plain_sql
from billweave.llm import queries, tables
from billweave.llm.jaccard_join import JaccardJoin
from billweave.llm.pigeonhole import PartitionFilter
from billweave.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, sort_rows, random_words, add_suffix_at_positions
from tests.rows import LARGE_TABLE_SPARK_CONF


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def build_edge_case_corpus() -> list[str]:
    """Build near-threshold clusters and chains across size bands, plus texts dominated by a shared passage."""
    rng = Random(0)
    base = random_words(rng, 135)
    passage = random_words(rng, 60)
    chain = random_words(rng, 400)
    texts = [
        add_suffix_at_positions(
            base, rng.sample(range(135), rng.randint(1, 5)), rng.choice("xy")
        )
        for _ in range(90)
    ]
    texts += [passage + random_words(rng, rng.randint(4, 25)) for _ in range(60)]
    texts += [chain[start : start + 64] for start in range(0, 300, 6)]
    for length in (8, 9, 12, 18, 33, 66, 130, 260):
        words = random_words(rng, 2 * length)
        texts += [
            words[: length + extra]
            for extra in {0, 1, (length - 4) // 4, (length - 4) // 4 + 1}
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\xa0\0", max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_hashed_and_exact_shingle_sets_match_reference_overlaps(texts, width):
    expected = [shingles(text, width) for text in texts]
    for sets in (
        hashed_shingle_sets(pa.array(texts, pa.string()), width),
        exact_shingle_sets(pa.array(texts, pa.string()), width),
    ):
        assert sets.sizes.tolist() == list(map(len, expected))
        for left, right in combinations(range(len(texts)), 2):
            assert len(np.intersect1d(sets[left], sets[right])) == len(
                expected[left] & expected[right]
            )


def test_allocation_prefers_cheap_deletions_over_high_frequency_segments():
    partition_filter = PartitionFilter(Fraction(4, 5))
    assert (
        partition_filter.segment_count(4),
        partition_filter.most_differences(15, 15),
    ) == (5, 3)
    allocation = partition_filter.allocate(
        15, np.array([900, 1, 800, 0, 700]), np.array([0, 2, 0, 3, 0])
    )
    assert allocation.tolist() == [0, 2, 0, 2, 0]


def test_pairs_and_components_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, configure, monkeypatch
):
    configure({**LARGE_TABLE_SPARK_CONF, "spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    texts = build_edge_case_corpus()
    sets = list(map(shingles, texts))
    set_ids = [sets.index(shingle_set) for shingle_set in sets]
    edges = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted(set(set_ids)), 2)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    ]
    components = list(set_ids)
    for left, right, _ in edges:
        low, high = sorted((components[left], components[right]))
        components = [
            low if component == high else component for component in components
        ]

    join = JaccardJoin(documents(spark, enumerate(texts)), block_bytes=10_000)
    assert any(similarity == 0.8 for *_, similarity in edges)
    assert sort_rows(join.pairs().collect()) == edges
    assert sort_rows(join.membership().collect()) == list(enumerate(set_ids))
    assert sort_rows(join.components().collect()) == list(
        zip(range(len(sets)), map(len, sets), components)
    )


def test_low_threshold_finds_pairs_across_multiple_size_bands(spark):
    rng = Random(1)
    vocabulary = random_words(rng, 40)
    sets = list(
        {frozenset(rng.sample(vocabulary, rng.randint(1, 30))): None for _ in range(60)}
    )
    join = JaccardJoin(
        documents(spark, enumerate(map(" ".join, sets))), threshold=0.3, width=1
    )
    expected = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if 10 * len(sets[left] & sets[right]) >= 3 * len(sets[left] | sets[right])
    ]
    assert sort_rows(join.pairs().drop("similarity").collect()) == expected


def test_deduplicates_edge_case_rows(spark):
    long_text = " ".join(random_words(Random(2), 40_004))
    rows_and_results = [
        ((1, None), 0, 1),
        ((2, " \n"), 0, 2),
        ((3, "Two words"), 1, 3),
        ((3, "Two words"), 1, 3),
        ((4, "two\tWORDS "), 1, 3),
        ((4, "other words"), 1, 4),
        ((None, "two words"), 1, 3),
        ((None, "nameless"), 1, None),
        ((5, long_text), 40_000, 5),
        ((6, f"{long_text} more"), 40_001, 5),
    ]
    docs = documents(spark, [row for row, *_ in rows_and_results])
    join = JaccardJoin(docs)
    assert sort_rows(join.components().collect()) == sort_rows(
        (row[0], *result) for row, *result in rows_and_results
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)


def test_near_duplicate_components_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reference_sql = plain_sql.build_statement("near_duplicate_components")
    assert_matches_sql(
        queries.near_duplicate_components(spark, data_dir), reference_sql, data_dir
    )
