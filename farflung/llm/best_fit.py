"""Best-fit-decreasing bin packing with a segment tree over free capacities (Ding et al., 2024)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin id of each item. Sizes must be between 1 and ``capacity``.

    Items are placed largest first, with ties in input order, into the fullest bin they fit in.
    """
    open_bins, n_bins = _OpenBins(capacity), 0
    bins = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_capacity = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins[item] = bin_id
        if free_capacity > size:
            open_bins.put(bin_id, free_capacity - size)
    return bins


class _OpenBins:
    """Bins indexed by free capacity. Operations are O(log capacity) regardless of the bin count.

    Leaf r of the segment tree holds r if some bin has exactly that free capacity, and 0 otherwise.
    Each internal node holds the maximum of its two children.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_capacity: int) -> None:
        """Register ``bin_id`` as an open bin with the given ``free_capacity``."""
        self._bins[free_capacity].append(bin_id)
        self._set_leaf(free_capacity, free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (bin id, free capacity), or return None if none fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < size)
        free_capacity = self._tree[node]
        bin_id = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            self._set_leaf(free_capacity, 0)
        return bin_id, free_capacity

    def _set_leaf(self, free_capacity: int, value: int) -> None:
        node = self._first_leaf + free_capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2
