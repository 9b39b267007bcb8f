"""A grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin id, with ids contiguous from 0. Genes are whole bins rather than
items, so well-filled bins are inherited intact.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
INJECTED_BINS = 12
DISSOLVED_BINS = 4
SWAPS_PER_ITEM = 8
SEED_NOISE = 0.05


@dataclass(frozen=True)
class BinPacking:
    """A bin packing problem. Item ``lengths`` must not exceed the bin ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fewest_possible(self) -> int:
        """Return a lower bound on the number of bins."""
        n_large_items = (2 * self.lengths > self.capacity).sum()
        return max(-(-self.lengths.sum() // self.capacity), n_large_items)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then favour uneven loads, which are closer to emptying a bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def first_population(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and perturbations of its order."""
        noise = self.random.normal(1, SEED_NOISE, (size, len(self.lengths)))
        noise[0] = 1
        orders = np.argsort(-self.lengths * noise, kind="stable")
        return [
            self._best_fit(np.full(len(order), UNPLACED), order) for order in orders
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to ``n_offspring`` packings in turn and return the top ``size``, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_possible()
        for _ in range(n_offspring):
            costs = sorted(by_cost)[:size]
            if costs[0][0] <= lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            parent_ranks = self.random.integers(len(costs), size=(2, 2)).min(axis=1)
            child = self.mutate(
                self.cross(*(by_cost[costs[rank]] for rank in parent_ranks))
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over by injecting some donor bins that are fuller than their items' receiver bins.

        Receiver bins that contain an injected item are removed, and their other items reinserted.
        """
        loads = self._loads(donor)
        max_receiver_loads = np.zeros_like(loads)
        np.maximum.at(max_receiver_loads, donor, self._loads(receiver)[receiver])
        candidate_bins = self.random.permutation(
            np.flatnonzero(loads > max_receiver_loads)
        )
        is_injected = np.isin(donor, candidate_bins[:INJECTED_BINS])
        child = np.where(np.isin(receiver, receiver[is_injected]), UNPLACED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._place_rest(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random underfilled bins, and reinsert their items."""
        slack = self.capacity - self._loads(packing)
        priority = slack * self.random.exponential(size=len(slack))
        removed_bins = [
            slack.argmax(),
            *np.argsort(-priority)[: self.random.integers(DISSOLVED_BINS)],
        ]
        mutant = np.where(np.isin(packing, removed_bins), UNPLACED, packing)
        self._trade_down(mutant, slack)
        return self._place_rest(mutant)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _trade_down(self, packing: np.ndarray, slack: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones, to fill bins and ease reinsertion."""
        is_unplaced = packing == UNPLACED
        items = np.flatnonzero(is_unplaced | (slack[packing] > 0))
        bins = packing[items]
        lengths = self.lengths[items]
        slack = np.append(slack, 0)
        for item in self.random.permutation(np.flatnonzero(is_unplaced[items])):
            for _ in range(SWAPS_PER_ITEM):
                gains = lengths[item] - lengths
                gains[gains > slack[bins]] = 0
                swap_item = gains.argmax()
                if gains[swap_item] == 0:
                    break
                slack[bins[swap_item]] -= gains[swap_item]
                bins[item], bins[swap_item] = bins[swap_item], UNPLACED
                item = swap_item
        packing[items] = bins

    def _place_rest(self, packing: np.ndarray) -> np.ndarray:
        """Renumber the bins contiguously and insert the unplaced items by best-fit decreasing."""
        new_bin_ids = np.append(np.cumsum(self._loads(packing) > 0) - 1, UNPLACED)
        unplaced = np.flatnonzero(packing == UNPLACED)
        longest_first = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        return self._best_fit(new_bin_ids[packing], longest_first)

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the bin where it leaves the least slack, opening one if none fits."""
        slack = self.capacity - self._loads(packing)
        open_bins = np.flatnonzero(
            slack >= self.lengths[items].min(initial=self.capacity)
        )
        gaps = sorted(zip(slack[open_bins].tolist(), open_bins.tolist()))
        n_bins = len(slack)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_idx = bisect_left(gaps, (length,))
            if best_idx < len(gaps):
                gap, bin_id = gaps.pop(best_idx)
            else:
                gap = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if gap > length:
                insort(gaps, (gap - length, bin_id))
        return packing
