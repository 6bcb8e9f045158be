"""Tests that apportionment matches its definition and that data mixtures meet their targets."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm import queries
from billweave.llm.apportionment import capped_shares, sainte_lague
from billweave.llm.mixing import Mixture
from tests.llm.corpus import sort_rows, table, with_conflicting_columns
from tests.rows import LARGE_TABLE_SPARK_CONF


def create_documents_with_source(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), max_size=7),
    st.integers(0, 150),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat in range(cap if votes else 0)
    )
    expected = Counter(party for _, party in quotients[:seats])
    votes, max_seats = np.array(parties, np.int64).reshape(-1, 2).T
    allocation = sainte_lague(votes.astype(float), seats, max_seats)
    assert allocation.tolist() == [expected[party] for party in range(len(parties))]


def test_capped_shares_redistributes_excess():
    caps = list(map(Fraction, [10, 30, 99, 99, 99]))
    assert capped_shares(Fraction(100), [5, 2, 1, 1, 0], caps) == [10, 30, 30, 30, 0]
    assert capped_shares(Fraction(100), [1, 1], [Fraction(0), Fraction(7)]) == [0, 7]


def test_shards_contain_full_blocks_in_target_proportions(spark, configure):
    configure(LARGE_TABLE_SPARK_CONF)
    rng = Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), "abcd"[doc_id % 4]) for doc_id in range(400)
    ]
    options = dict(
        weights={"a": 5, "b": 2, "c": 1},
        scale=0.6,
        max_epochs=2,
        block_tokens=50,
        blocks_per_shard=16,
    )
    spans = (
        Mixture(create_documents_with_source(spark, rows), **options).spans().collect()
    )

    position_counts = Counter(
        (span.source, span.block, span.block_offset + offset)
        for span in spans
        for offset in range(span.tokens)
    )
    blocks = {(span.shard, span.source, span.block) for span in spans}
    assert set(position_counts.values()) == {1} and len(position_counts) == 50 * len(
        blocks
    )
    for shard in range(len(blocks) // 16):
        assert Counter(
            source for shard_id, source, _ in blocks if shard_id == shard
        ) == {"a": 10, "b": 4, "c": 2}
    token_usage = Counter(
        (span.source, span.doc_id, span.first_token + offset)
        for span in spans
        for offset in range(span.tokens)
    )
    assert {(source, count) for (source, *_), count in token_usage.items()} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    }

    assert sorted(
        Mixture(
            create_documents_with_source(spark, rows[::-1]).repartition(5), **options
        )
        .spans()
        .collect()
    ) == sorted(spans)
    assert sorted(
        Mixture(create_documents_with_source(spark, rows), **options, seed=1)
        .spans()
        .collect()
    ) != sorted(spans)


def test_mixture_handles_edge_case_rows(spark):
    rows = [(1, "a b", "Z"), (1, "a b", "Z"), (2, None, "Z"), (None, "c\xa0d e", "Z")]
    rows += [(3, "", "a"), (4, "w " * 100_000, None)]
    docs = create_documents_with_source(spark, rows)
    mixture = queries.production_mixture(docs)
    assert sort_rows(mixture.taken().drop("source").collect()) == [
        (1, 2, 6, 12.0, 4),
        (1, 2, 6, 12.0, 4),
        (2, 0, 6, 12.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 100_000, 100_000, 149_997.0, 149_997),
        (None, 2, 6, 12.0, 4),
    ]
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 4: 1}
    assert (
        queries.production_mixture(create_documents_with_source(spark, []))
        .documents()
        .count()
        == 0
    )


def test_source_mix_meets_per_source_targets(spark, data_root):
    mix_pdf = queries.source_mix(spark, str(data_root / "sf0.01")).toPandas()
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert source_totals["taken"].tolist() == pytest.approx(
        source_totals["target"].tolist(), rel=0.005
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
