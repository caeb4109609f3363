"""Branch-and-bound bin packing for a bounded list of lengths.

Implements bin completion (Korf, "An improved algorithm for optimal bin packing", IJCAI 2003). Each branch
completes one bin containing the longest remaining item. Best-fit decreasing provides the initial incumbent,
and a branch is pruned as soon as its wasted capacity rules out a packing with fewer bins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, islice

# Completions are sorted fullest first in batches of this size, since enumerating all of them can be very slow.
_COMPLETION_BATCH_SIZE = 8


def pack_bins(
    lengths: Sequence[int], capacity: int, max_steps: int | None
) -> list[list[int]]:
    """Pack lengths between 1 and `capacity` into bins.

    The packing is optimal if the search finishes within `max_steps` or `max_steps` is None. Otherwise it is
    the best one found, which contains every item and is never worse than best-fit decreasing.
    """
    remaining = sorted(lengths)
    total_length = sum(lengths)
    incumbent = best_fit_decreasing(remaining, capacity)
    min_bins = lower_bound(remaining, capacity)
    steps = islice(count(), max_steps)
    bins: list[list[int]] = []
    branches: list[Iterator[list[int]]] = []
    total_waste = 0
    while len(incumbent) > min_bins:
        max_waste = (len(incumbent) - 1) * capacity - total_length - total_waste
        if len(branches) == len(bins):
            branches.append(
                _sort_batches_by_fill(
                    iter_undominated_completions(remaining, capacity, max_waste, steps)
                )
            )
        completion = next(branches[-1], None) if max_waste >= 0 else None
        if next(steps, None) is None:
            return min(
                incumbent, bins + best_fit_decreasing(remaining, capacity), key=len
            )
        if completion is None:
            if not bins:
                break
            branches.pop()
            total_waste -= capacity - sum(bins[-1])
            for length in bins.pop():
                insort(remaining, length)
        elif capacity - sum(completion) > max_waste:
            continue
        elif len(completion) == len(remaining):
            incumbent = [*bins, completion]
        else:
            bins.append(completion)
            total_waste += capacity - sum(completion)
            for length in completion:
                del remaining[bisect_left(remaining, length)]
    return incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the fullest bin it fits. `lengths` must be sorted ascending."""
    bins: list[list[int]] = []
    free_capacities: list[tuple[int, int]] = []
    for length in reversed(lengths):
        best_fit = bisect_left(free_capacities, (length, 0))
        if best_fit == len(free_capacities):
            free_capacities.append((capacity, len(bins)))
            bins.append([])
        free_capacity, bin_index = free_capacities.pop(best_fit)
        bins[bin_index].append(length)
        insort(free_capacities, (free_capacity - length, bin_index))
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count for ascending `lengths`, accounting for space short items can't fill."""
    prefix_sums = [0, *accumulate(lengths)]
    num_short = bisect_right(lengths, capacity // 2)
    bound = len(lengths) - num_short
    for min_length in set(lengths[:num_short]):
        low = bisect_left(lengths, min_length)
        high = bisect_right(lengths, capacity - min_length)
        bound = max(
            bound,
            len(lengths) - high - (prefix_sums[low] - prefix_sums[high]) // capacity,
        )
    return bound


def iter_undominated_completions(
    lengths: list[int], capacity: int, max_waste: int, steps: Iterator[int]
) -> Iterator[list[int]]:
    """Yield the bins containing the longest item that can't be improved by swapping in a single other item.

    Equal lengths are interchangeable, so each combination of lengths is yielded once. Iteration stops
    when `steps` is exhausted. The caller may mutate `lengths` but must restore it before resuming.
    """
    selected = [len(lengths) - 1]
    free_capacity = capacity - lengths[-1]
    search_end = selected[0]
    for _ in steps:
        num_candidates = bisect_right(lengths, free_capacity, hi=search_end)
        if (
            num_candidates
            and free_capacity - num_candidates * lengths[num_candidates - 1]
            <= max_waste
        ):
            search_end = num_candidates - 1
            selected.append(search_end)
            free_capacity -= lengths[search_end]
            continue
        if (
            search_end == selected[-1]
            and free_capacity <= max_waste
            and not _is_dominated(lengths, selected, free_capacity)
        ):
            yield [lengths[index] for index in selected]
        if len(selected) == 1:
            return
        removed_length = lengths[selected.pop()]
        search_end = bisect_left(lengths, removed_length)
        free_capacity = free_capacity + removed_length


def _is_dominated(
    lengths: Sequence[int], selected: Sequence[int], free_capacity: int
) -> bool:
    """Return whether an excluded item could be added, or replace selected items of no greater total length."""
    selected_set = set(selected)
    item_lengths: set[int] = set()
    subset_sums: set[int] = set()
    for index in selected[1:]:
        subset_sums |= {lengths[index] + other for other in item_lengths | subset_sums}
        item_lengths.add(lengths[index])
    ranges = [(length + 1, length + free_capacity) for length in item_lengths | {0}] + [
        (total, total + free_capacity) for total in subset_sums
    ]
    candidates = (
        index
        for low, high in ranges
        for index in range(bisect_left(lengths, low), bisect_right(lengths, high))
    )
    return any(index not in selected_set for index in candidates)


def _sort_batches_by_fill(completions: Iterator[list[int]]) -> Iterator[list[int]]:
    while batch := list(islice(completions, _COMPLETION_BATCH_SIZE)):
        yield from sorted(batch, key=sum, reverse=True)
