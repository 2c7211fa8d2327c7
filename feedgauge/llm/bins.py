"""Bin packing for a bounded pool of items, using best-fit decreasing followed by local search.

A bin is represented as a list of item lengths, since items of equal length are interchangeable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space: defaultdict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set when some bin has exactly r units of free space.
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each sum of one or two items to a subset with that sum, preferring single items."""
    lengths = sorted(set(items))
    subsets = {a + b: (a, b) for i, b in enumerate(lengths) for a in lengths[:i]}
    subsets.update((2 * a, (a, a)) for a in lengths if items.count(a) > 1)
    subsets.update((a, (a,)) for a in lengths)
    return subsets


class _SwapCandidates:
    """Index of the single items and pairs available to swap, keyed by count and total length."""

    def __init__(self) -> None:
        self._givers: defaultdict[tuple[int, int], dict] = defaultdict(dict)
        self._totals = {1: 0, 2: 0}

    def add(self, source_bin: Bin) -> None:
        for total, subset in _subsets_by_total(source_bin).items():
            self._givers[len(subset), total][id(source_bin)] = source_bin, subset
            self._totals[len(subset)] |= 1 << total

    def withdraw(self, source_bin: Bin) -> None:
        for total, subset in _subsets_by_total(source_bin).items():
            candidates = self._givers[len(subset), total]
            del candidates[id(source_bin)]
            if not candidates:
                self._totals[len(subset)] ^= 1 << total

    def best_exchange(
        self, target_bin: Bin, free_space: int
    ) -> tuple[Bin, tuple, tuple] | None:
        """Find the exchange that fills the most of ``free_space`` in ``target_bin``.

        Return (source bin, incoming items, outgoing items), or None if no exchange adds to it.
        """
        best, best_gain = None, 0
        for outgoing_total, outgoing in [
            (0, ()),
            *_subsets_by_total(target_bin).items(),
        ]:
            for count in (1,) if len(outgoing) == 2 else (1, 2):
                fit_mask = self._totals[count] & (
                    (2 << (outgoing_total + free_space)) - 1
                )
                incoming_total = fit_mask.bit_length() - 1
                if incoming_total - outgoing_total > best_gain:
                    source_bin, incoming = next(
                        reversed(self._givers[count, incoming_total].values())
                    )
                    best = (source_bin, incoming, outgoing)
                    best_gain = incoming_total - outgoing_total
        return best


def _move_items(items: tuple[int, ...], source_bin: Bin, target_bin: Bin) -> None:
    for item in items:
        source_bin.remove(item)
        target_bin.append(item)


def _run_exchange_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from emptier bins. Return whether any exchange was made."""
    underfull_bins = sorted(underfull_bins, key=sum, reverse=True)
    candidates, changed = _SwapCandidates(), False
    for source_bin in underfull_bins:
        candidates.add(source_bin)
    for target_bin in underfull_bins:
        candidates.withdraw(target_bin)
        while target_bin and (
            exchange := candidates.best_exchange(target_bin, capacity - sum(target_bin))
        ):
            source_bin, incoming, outgoing = exchange
            if sum(target_bin) + sum(incoming) - sum(outgoing) <= sum(source_bin):
                break  # This exchange would not increase the sum of squared bin loads.
            candidates.withdraw(source_bin)
            _move_items(outgoing, target_bin, source_bin)
            _move_items(incoming, source_bin, target_bin)
            candidates.add(source_bin)
            changed = True
    return changed


def local_search(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until the bin count is minimal or no exchange helps.

    An exchange is a move, a one-for-one swap or a two-for-one swap, and is applied only if it
    increases the sum of squared bin loads. This concentrates free space in the least-loaded bins,
    which are removed once empty.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins
