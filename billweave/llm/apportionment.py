"""Apportionment over a small number of groups: capped proportional allocation and integer seat allocation."""

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the other groups."""
    shares = [Fraction(0)] * len(weights)
    positive_indices = [index for index, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[index] for index in positive_indices)
    for index in sorted(
        positive_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(caps[index], total * weights[index] / remaining_weight)
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def sainte_lague(votes: np.ndarray, seats: int, max_seats: np.ndarray) -> np.ndarray:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated + 1)``, breaking ties by lowest index.

    No party exceeds its ``max_seats``, and increasing ``seats`` never reduces a party's allocation. Each
    party's guaranteed minimum is allocated up front, so the runtime does not grow with that minimum.
    """
    lower_bounds = np.floor(
        votes * max(seats - len(votes), 0) / (votes.sum() or 1)
    ).astype(np.int64)
    allocated = np.minimum(lower_bounds, max_seats)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = sorted(
        map(make_heap_entry, np.flatnonzero((votes > 0) & (allocated < max_seats)))
    )
    for _ in range(seats - allocated.sum()):
        if not heap:
            break
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < max_seats[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
