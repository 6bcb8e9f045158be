"""Partition filter from Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015).

Similar sets have a small symmetric difference. Elements are hash-partitioned into segments. A segment
in which two sets differ contributes at least one difference, or at least two if deleting one element
from either side does not make it match. By the pigeonhole principle, a set finds every similar set if
it probes enough segments, or their one-deletion neighbourhoods, to exceed the allowed difference by one.

The number of segments depends on the size band, which is the bit length of the set size. Pairs are
matched in the band of the larger set, so each set is also indexed in the higher bands that could
contain a match (``is_guest``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from billweave.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, mix64

# Allocate more segments than required, so that a set can skip its high-frequency signatures.
_SLACK = 1.15


@dataclass(frozen=True)
class Placements:
    """Assignments of sets to size bands: set index, band, and maximum symmetric difference in that band."""

    sets: np.ndarray
    bands: np.ndarray
    tolerances: np.ndarray
    is_guest: bool


@dataclass(frozen=True)
class Segments:
    """Segment signatures for each set, plus each element's segment index and one-deletion signature."""

    signatures: Ragged
    numbers: np.ndarray
    segment_of_element: np.ndarray
    deletions: np.ndarray


@dataclass(frozen=True)
class PartitionFilter:
    """Generates signatures and allocates probes for a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def most_differences(self, size, other_size):
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def segment_count(self, band):
        """Return the number of segments for a size band."""
        max_size = (1 << band) - 1
        return np.ceil(_SLACK * (self.most_differences(max_size, max_size) + 1)).astype(
            np.int64
        )

    def placements(self, sizes: np.ndarray) -> Iterator[Placements]:
        """Assign non-empty sets to their own band, then to each higher band that could contain a match."""
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        min_bands = _size_bands(sizes)
        max_bands = _size_bands(max_match_sizes)
        for offset in range(int((max_bands - min_bands).max(initial=0)) + 1):
            set_indices = np.flatnonzero(
                (sizes > 0) & (min_bands + offset <= max_bands)
            )
            bands = min_bands[set_indices] + offset
            match_sizes = np.minimum(max_match_sizes[set_indices], (1 << bands) - 1)
            yield Placements(
                set_indices,
                bands,
                self.most_differences(sizes[set_indices], match_sizes),
                offset > 0,
            )

    def segments(self, sets: Ragged, placements: Placements) -> Segments:
        """Compute segment signatures and their one-deletion variants.

        A signature is a (band, segment) salt plus the sum of the element hashes, so a deletion is a subtraction.
        """
        elements = sets.take(placements.sets)
        counts = self.segment_count(placements.bands)
        offsets = sizes_to_offsets(counts)
        segment_ids = concat_ranges(np.zeros_like(counts), counts)
        set_ids = elements.owners
        indices = offsets[set_ids] + (
            (elements.values >> np.uint64(33)).astype(np.int64) * counts[set_ids] >> 31
        )
        signatures = mix64(
            (np.repeat(placements.bands, counts) << 40 | segment_ids).astype(np.uint64)
        )
        np.add.at(signatures, indices, elements.values)
        return Segments(
            Ragged(signatures, offsets),
            segment_ids,
            indices,
            signatures[indices] - elements.values,
        )

    def allocate(
        self, size: int, exact_costs: np.ndarray, deletion_costs: np.ndarray
    ) -> np.ndarray:
        """Return the number of differences (0, 1 or 2) to cover with each segment that has a probe cost.

        A segment's first probe costs the number of sets that match it exactly, and its second the number
        one deletion away. Unlisted segments have zero cost. The most expensive probes are skipped.
        """
        spare_probes = (
            2 * int(self.segment_count(size.bit_length()))
            - self.most_differences(size, size)
            - 1
        )
        costs = np.concatenate((exact_costs, np.maximum(exact_costs, deletion_costs)))
        probes = np.argsort(costs, kind="stable")[: max(len(costs) - spare_probes, 0)]
        return np.bincount(probes % len(exact_costs), minlength=len(exact_costs))


def _size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
