"""Word shingle sets: hashed for candidate filtering and exact for verification.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text with fewer words than
the shingle width produces one shingle, and a text without words produces none.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from billweave.llm.arrays import (
    ASCII_LOWER,
    GOLDEN_GAMMA,
    Ragged,
    find_class_runs,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    span_hashes,
    encode_utf8,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def hashed_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as 64-bit hashes in ascending order."""
    text = encode_utf8(texts)
    starts, ends, word_offsets = find_class_runs(
        _IS_WORD_BYTE[text.values], text.offsets
    )
    words = Ragged(span_hashes(ASCII_LOWER[text.values], starts, ends), word_offsets)
    columns, offsets = _shingle_words(words, width)
    hashes = next(columns)
    for column in columns:
        hashes = hashes * GOLDEN_GAMMA + column
    return _deduplicate_sequences(Ragged(mix64(hashes), offsets))


def exact_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as zero-based, collision-free ids, comparable only within this batch."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word).dictionary_encode()
    word_offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    columns, offsets = _shingle_words(
        Ragged(words.indices.to_numpy().astype(np.int64) + 1, word_offsets), width
    )
    shingle_ids = next(columns)
    for column in columns:
        shingle_ids = pd.factorize(shingle_ids * (len(words.dictionary) + 1) + column)[
            0
        ]
    return _deduplicate_sequences(Ragged(shingle_ids, offsets))


def find_similar_texts(
    left: pa.Array, right: pa.Array, width: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (left index, matching right indices, Jaccard similarities) for each left text with a match."""
    sets = exact_shingle_sets(pa.concat_arrays([left, right]), width)
    right_sets = sets.take(np.arange(len(left), len(sets)))
    right_sizes = right_sets.sizes
    in_left_set = np.zeros(sets.values.max() + 1, bool)
    for left_index in range(len(left)):
        left_set = sets[left_index]
        in_left_set[left_set] = True
        intersection_sizes = np.add.reduceat(
            in_left_set[right_sets.values], right_sets.offsets[:-1], dtype=np.int64
        )
        in_left_set[left_set] = False
        union_sizes = right_sizes + len(left_set) - intersection_sizes
        matches = np.flatnonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        if len(matches):
            yield left_index, matches, intersection_sizes[matches] / union_sizes[
                matches
            ]


def _shingle_words(
    words: Ragged, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one word array per shingle position, and each text's shingle offset. Short texts are zero-padded."""
    sizes = words.sizes
    padded_sizes = np.where(sizes > 0, np.maximum(sizes, width), 0)
    padded_offsets = sizes_to_offsets(padded_sizes)
    padded = np.zeros(padded_offsets[-1], words.values.dtype)
    padded[concat_ranges(padded_offsets[:-1], sizes)] = words.values
    counts = np.maximum(padded_sizes - width + 1, 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    return (padded[starts + position] for position in range(width)), sizes_to_offsets(
        counts
    )


def _deduplicate_sequences(sequences: Ragged) -> Ragged:
    for index in range(len(sequences)):
        sequences[index].sort()
    values = sequences.values
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[sequences.offsets] = True
    return Ragged(
        values[is_first[:-1]], sizes_to_offsets(is_first[:-1])[sequences.offsets]
    )
