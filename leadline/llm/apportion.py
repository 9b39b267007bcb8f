"""Proportional allocation by weight, as fractional shares or as integer seats (Sainte-Lague)."""

import heapq

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Split ``total`` by weight, redistributing any excess over a cap among the remaining shares.

    A weight of 0 gets a share of 0. If the caps sum to less than the total, each cap is reached.
    """
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        remaining = total - shares[~uncapped].sum()
        shares[uncapped] = remaining * weights[uncapped] / weights[uncapped].sum()
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, limits: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index. Parties with no votes or at their limit are skipped, so seats may
    remain unallocated. All but about one seat per party are guaranteed and are allocated up front.
    """
    if not votes.any():
        return np.zeros(len(votes), dtype=np.int64)
    lower_bounds = votes / votes.sum() * max(seats - len(votes), 0)
    allocated = np.minimum(np.floor(lower_bounds).astype(np.int64), limits)
    quotient_heap = [
        (-votes[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero((votes > 0) & (allocated < limits))
    ]
    heapq.heapify(quotient_heap)
    remaining = seats - allocated.sum()
    while remaining and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        allocated[party] += 1
        remaining -= 1
        if allocated[party] < limits[party]:
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * allocated[party] + 1), party)
            )
    return allocated
