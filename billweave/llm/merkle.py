"""Document fingerprints as Merkle trees with four levels: root, sections, paragraphs and sentences.

Root hashes match only for identical texts. Trees are compared top-down, descending only into unmatched
subtrees, so edits can be located without either text.

A paragraph is a line plus its trailing newlines. A section ends at a blank line or at a content-defined
boundary, chosen by paragraph hash about once every eight paragraphs, so an insertion leaves other
sections unchanged. Every character belongs to exactly one sentence. Null text is treated as empty.
"""

import re
from array import array
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate, pairwise

from pyspark.sql import Column

from billweave.llm.batches import make_row_udf

_TREE_SCHEMA = "root string, levels array<struct<digests: binary, bounds: binary>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_DIFF_SCHEMA = (
    f"equal boolean, likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"
)

_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_SENTENCE_PATTERN = re.compile(r"(?=.)[^.!?。\n]*[.!?。]*\s*", re.DOTALL)


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of its hex ``root`` digest and its ``levels``, leaves first.

    Each level packs its nodes' digests and their offsets into the level below (code point offsets for sentences).
    """
    return make_row_udf(_build_tree, _TREE_SCHEMA)(text)


def diff_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, returning ``equal``, ``likeness``, and the ``removed`` and ``added`` spans.

    Spans are code point offsets into the old and new text respectively. ``likeness`` is the unchanged
    fraction of both texts, or 1 if both are empty. Moved passages do not count as edits. Returns null if
    either tree is null.
    """
    return make_row_udf(_compare_trees, _DIFF_SCHEMA)(old, new)


def _build_tree(text: str | None) -> tuple:
    sentences = _SENTENCE_PATTERN.findall(text or "")
    leaves = [
        blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest()
        for sentence in sentences
    ]
    paragraph_bounds = _group_bounds(["\n" in sentence for sentence in sentences])
    paragraphs = _parent_digests(leaves, paragraph_bounds, b"paragraph")
    section_bounds = _group_bounds(
        [
            digest[0] % _PARAGRAPHS_PER_SECTION == 0
            or sentences[end - 1].count("\n") > 1
            for digest, end in zip(paragraphs, paragraph_bounds[1:])
        ]
    )
    sections = _parent_digests(paragraphs, section_bounds, b"section")
    root = _parent_digests(sections, [0, len(sections)], b"root")
    levels = (
        (leaves, accumulate(map(len, sentences), initial=0)),
        (paragraphs, paragraph_bounds),
        (sections, section_bounds),
        (root, [0, len(sections)]),
    )
    return root[0].hex(), [
        (b"".join(digests), array("I", bounds).tobytes()) for digests, bounds in levels
    ]


def _group_bounds(end_flags: Sequence[bool]) -> list[int]:
    """Return group boundary offsets, ending a group after each flagged node and after the last node."""
    return [
        0,
        *(
            end
            for end, is_end in enumerate(end_flags, start=1)
            if is_end or end == len(end_flags)
        ),
    ]


def _parent_digests(
    children: list[bytes], bounds: list[int], level: bytes
) -> list[bytes]:
    return [
        blake2b(
            b"".join(children[start:end]), digest_size=_DIGEST_BYTES, person=level
        ).digest()
        for start, end in pairwise(bounds)
    ]


def _compare_trees(old: dict | None, new: dict | None) -> tuple | None:
    if old is None or new is None:
        return None
    removed, added, total_chars = [(0, 1)], [(0, 1)], 0
    for old_level, new_level in zip(reversed(old["levels"]), reversed(new["levels"])):
        old_nodes = _nodes_in_spans(old_level["digests"], removed)
        new_nodes = _nodes_in_spans(new_level["digests"], added)
        old_bounds = array("I", old_level["bounds"])
        new_bounds = array("I", new_level["bounds"])
        removed, added = _unmatched_spans(
            old_nodes, new_nodes, old_bounds
        ), _unmatched_spans(new_nodes, old_nodes, new_bounds)
        total_chars = old_bounds[-1] + new_bounds[-1]
    edited_chars = sum(end - start for start, end in removed + added)
    return (
        old["root"] == new["root"],
        1 - edited_chars / max(total_chars, 1),
        removed,
        added,
    )


def _nodes_in_spans(digests: bytes, spans: list[tuple[int, int]]) -> dict[int, bytes]:
    return {
        index: digests[index * _DIGEST_BYTES : (index + 1) * _DIGEST_BYTES]
        for start, end in spans
        for index in range(start, end)
    }


def _unmatched_spans(
    nodes: dict[int, bytes], other_nodes: dict[int, bytes], bounds: array
) -> list[tuple[int, int]]:
    """Return the merged child spans of nodes that have no one-to-one digest match in ``other_nodes``."""
    remaining_counts = Counter(other_nodes.values())
    spans: list[tuple[int, int]] = []
    for index, digest in nodes.items():
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == bounds[index]:
            spans[-1] = spans[-1][0], bounds[index + 1]
        else:
            spans.append((bounds[index], bounds[index + 1]))
    return spans
