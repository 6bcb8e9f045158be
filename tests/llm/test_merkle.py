"""Tests for Merkle tree fingerprints: comparing root hashes for equality and diffing trees to locate edits."""

from random import Random

import pytest

from billweave.llm.merkle import merkle_tree, diff_trees
from tests.llm.corpus import random_words, table, with_conflicting_columns


def compute_tree_differences(spark, pairs):
    texts_df = with_conflicting_columns(table(spark, "old string, new string", pairs))
    trees_df = texts_df.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    return [row[0] for row in trees_df.select(diff_trees("old", "new")).collect()]


def test_root_hashes_match_iff_texts_are_equal(spark):
    rng = Random(0)
    texts = [
        None,
        *("".join(rng.choices("a. \n😀", k=rng.randrange(7))) for _ in range(2000)),
    ]
    rows = (
        table(spark, "text string", [(text,) for text in texts])
        .select("text", merkle_tree("text").root)
        .collect()
    )
    pairs = {(text or "", root) for text, root in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_diff_locates_edited_sentences_in_long_text(spark):
    rng = Random(1)
    sentences = [
        " ".join(random_words(rng, 6)) + rng.choice([". ", "! ", ".\n", "\n\n"])
        for _ in range(20_000)
    ]
    edited = [
        *sentences[:10],
        "Put in 😀.\n",
        *sentences[10:15_000],
        "Changed. ",
        *sentences[15_002:],
    ]
    old, new = "".join(sentences), "".join(edited)
    (diff,) = compute_tree_differences(spark, [(old, new)])
    assert [old[start:end] for start, end in diff.removed] == [
        removed := "".join(sentences[15_000:15_002])
    ]
    assert [new[start:end] for start, end in diff.added] == [
        "Put in 😀.\n",
        "Changed. ",
    ]
    assert diff.likeness == pytest.approx(
        2 * (len(old) - len(removed)) / (len(old) + len(new))
    )


def test_empty_moved_and_repeated_passages(spark):
    pairs = [
        (None, ""),
        ("", "New"),
        ("One.\nTwo.\n", "Two.\nOne.\n"),
        ("Ha. Ha. Ha. ", "Ha. "),
    ]
    assert compute_tree_differences(spark, pairs) == [
        (True, 1.0, [], []),
        (False, 0.0, [], [(0, 3)]),
        (False, 1.0, [], []),
        (False, 0.5, [(4, 12)], []),
    ]
    assert compute_tree_differences(spark, []) == []
