"""Best-fit-decreasing bin packing for the items within a single task."""

import random
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass
class _Bin:
    """A treap node for an open bin, keyed by (remaining capacity, bin number) and balanced by random priority."""

    room: int
    number: int
    priority: float
    tighter: "_Bin | None" = None
    roomier: "_Bin | None" = None


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the zero-based bin index of each item. ``sizes`` must be sorted in descending order.

    Each item goes to the fullest bin that can hold it, with ties going to the oldest bin.
    An item larger than the capacity gets its own bin.
    """
    rng = random.Random(0)
    tree, num_bins, assignments = None, 0, []
    for size in sizes:
        too_full, candidates = _split(tree, (size, 0))
        if candidates:
            target, candidates = _pop_min(candidates)
        else:
            target = _Bin(capacity, num_bins, rng.random())
            num_bins = num_bins + 1
        tree = _merge(too_full, candidates)
        assignments.append(target.number)
        if target.room - size >= sizes[-1]:
            left, right = _split(tree, (target.room - size, target.number))
            tree = _merge(
                _merge(left, _Bin(target.room - size, target.number, target.priority)),
                right,
            )
    return assignments


def best_fit_into_bins(sizes: Sequence[int], num_bins: int) -> list[int]:
    """Balance items across bins by binary searching for a `best_fit` capacity that just fits them in ``num_bins``.

    The search starts from the mean load per bin, excluding oversized items because they get their own bins.
    """
    remaining_size = sum(sizes)
    remaining_bins = num_bins
    for size in sizes[: num_bins - 1]:
        if size * remaining_bins > remaining_size:
            remaining_size = remaining_size - size
            remaining_bins = remaining_bins - 1
    lower_bound = -(-remaining_size // remaining_bins) - 1
    step = precision = max(lower_bound // 10_000, 1)
    while (
        max(assignments := best_fit(sizes, lower_bound + step), default=0) >= num_bins
    ):
        lower_bound, step = lower_bound + step, step * 2
    while step > precision:
        step //= 2
        if max(candidate := best_fit(sizes, lower_bound + step)) < num_bins:
            assignments = candidate
        else:
            lower_bound += step
    return assignments


def _split(tree: _Bin | None, key: tuple[int, int]) -> tuple[_Bin | None, _Bin | None]:
    """Split the treap into bins with ``(room, number) < key`` and the rest."""
    if tree is None:
        return None, None
    if (tree.room, tree.number) < key:
        tree.roomier, right = _split(tree.roomier, key)
        return tree, right
    left, tree.tighter = _split(tree.tighter, key)
    return left, tree


def _merge(left: _Bin | None, right: _Bin | None) -> _Bin | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.roomier = _merge(left.roomier, right)
        return left
    right.tighter = _merge(left, right.tighter)
    return right


def _pop_min(tree: _Bin) -> tuple[_Bin, _Bin | None]:
    if tree.tighter is None:
        return tree, tree.roomier
    min_node, tree.tighter = _pop_min(tree.tighter)
    return min_node, tree
