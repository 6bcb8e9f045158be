"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of all alignments."""

from itertools import combinations
from random import Random

import pytest

from billweave.llm import decontamination, tables
from billweave.llm.decontamination import (
    SeedScheme,
    decontaminate,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_words,
    add_suffix_at_positions,
    table,
)
from tests.rows import LARGE_TABLE_SPARK_CONF

BENCHMARK_ITEM = random_words(Random(0), 30)


def benchmark(spark, *texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def has_overlap(words: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(words)):
        matches = [
            0 <= shift + pos < len(words) and words[shift + pos] == word
            for pos, word in enumerate(item)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(item))):
            return True
    return False


def test_flags_any_two_substitutions_but_not_three(spark):
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (doc_id, " ".join(add_suffix_at_positions(BENCHMARK_ITEM[5:18], positions)))
        for doc_id, positions in enumerate(patterns)
    ]
    flagged_df = flag_contamination(
        documents(spark, rows), benchmark(spark, " ".join(BENCHMARK_ITEM))
    )
    assert [row.contaminated for row in sorted(flagged_df.collect())] == [
        len(positions) == 2 for positions in patterns
    ]


def test_multiple_passes_without_broadcast_match_brute_force(
    spark, configure, monkeypatch
):
    configure(LARGE_TABLE_SPARK_CONF)
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    rng = Random(1)
    items = [rng.choices("abc", k=20) for _ in range(5)]
    texts = [rng.choices("abc", k=rng.randrange(120)) for _ in range(150)]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, *map(" ".join, items)),
        seeds_per_pass=60,
    )
    expected = [
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap(words, item)
    ]
    assert 10 < len(expected) < 200
    assert sort_rows(overlaps_df.select("key.doc_id", "item_id").collect()) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_edge_case_rows_are_filtered_by_their_own_text(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    leaked_text = ",\n".join(BENCHMARK_ITEM).upper()
    short_item = "one two three four five six seven eight"
    clean = [
        (1, "fine"),
        (2, None),
        (3, ""),
        (4, "same"),
        (4, "same"),
        (None, "fine"),
        (5, "yes"),
        (6, short_item[4:]),
    ]
    contaminated = [
        (1, leaked_text),
        (None, leaked_text),
        (7, "filler " * 100_000 + leaked_text),
        (8, f"say {short_item}!"),
    ]
    docs = documents(spark, clean + contaminated)
    decontaminated_df = decontaminate(
        docs, benchmark(spark, " ".join(BENCHMARK_ITEM), None, "", "yes", short_item)
    )
    assert decontaminated_df.columns == docs.columns
    assert sort_rows(decontaminated_df.select("doc_id", "text").collect()) == sort_rows(
        clean
    )


def test_reports_longest_overlap(spark):
    docs = documents(spark, [(1, " ".join(["lead", "in", *BENCHMARK_ITEM]))])
    flagged_df = flag_contamination(
        docs, benchmark(spark, " ".join(BENCHMARK_ITEM[:15]), " ".join(BENCHMARK_ITEM))
    )
    assert flagged_df.collect() == [(1, True, 2, 1, 3, 26, 13)]


def test_empty_tables(spark):
    assert decontaminate(documents(spark, [(1, "text")]), benchmark(spark)).count() == 1
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, " ".join(BENCHMARK_ITEM))
        ).count()
        == 0
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("111111",))
