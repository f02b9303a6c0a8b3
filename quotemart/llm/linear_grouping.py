"""Bin packing from a length histogram using linear grouping (de la Vega and Lueker, 1981).

1. Sort the large items, split them into groups of equal cardinality and round each up to its group's maximum length.
2. Solve a linear program over the few rounded sizes to choose how many bins use each configuration.
3. Replace the rounded items with actual items. The last slot of each bin is filled by best fit from any group,
   which recovers most of the capacity lost to rounding.
4. Pack the small items using best-fit decreasing.

Identical bins are stored as counts rather than listed, so the running time and plan size are bounded by the capacity,
regardless of the number of items.
"""

import bisect
import itertools
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# The contents of a bin, as ordered (length, item count) pairs.
Pattern = tuple[tuple[int, int], ...]

# An item is large if fewer than this many items of its length fit in a bin.
_MAX_LARGE_ITEMS_PER_BIN = 8
# The LP solver stops at this relative optimality gap, or after this many rounds. The plan is feasible either way.
_TOLERANCE, _MAX_ROUNDS = 1e-4, 400


def plan_bins(
    counts: Mapping[int, int], capacity: int, num_groups: int
) -> dict[Pattern, int]:
    """Return the number of bins per pattern needed to pack exactly ``counts`` items of each length."""
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    large_counts = {
        length: count
        for length, count in counts.items()
        if capacity / _MAX_LARGE_ITEMS_PER_BIN < length < capacity
    }
    bins = (
        _pack_large_items(large_counts, capacity, num_groups)
        if large_counts
        else Counter()
    )
    remaining_counts = Counter(counts)
    for pattern, num_bins in bins.items():
        for length, num_items in pattern:
            remaining_counts[length] -= num_items * num_bins
    return _pack_best_fit(bins, remaining_counts, capacity)


def _pack_large_items(
    counts: Mapping[int, int], capacity: int, num_groups: int
) -> Counter[Pattern]:
    """Pack large items, ranking them by descending length so that each group and slot maps to a range of ranks."""
    lengths = sorted(counts, reverse=True)
    cumulative_counts = list(itertools.accumulate(counts[length] for length in lengths))
    num_groups = min(num_groups, cumulative_counts[-1])
    group_bounds = [
        cumulative_counts[-1] * group // num_groups for group in range(num_groups + 1)
    ]
    next_rank = group_bounds[:-1]

    def length_at(rank: int) -> int:
        return lengths[bisect.bisect_right(cumulative_counts, rank)]

    bins = Counter()
    rounded_sizes = np.array([length_at(rank) for rank in next_rank])
    for configuration, num_bins in _select_configurations(
        rounded_sizes, np.diff(group_bounds), capacity
    ):
        slots, first_ranks = np.repeat(np.arange(num_groups), configuration), []
        for group in slots[: max(len(slots) - 1, 1)]:
            first_ranks.append(next_rank[group])
            next_rank[group] += num_bins
        breakpoints = {
            end - rank
            for rank in first_ranks
            for end in cumulative_counts
            if 0 < end - rank < num_bins
        }
        for start, end in itertools.pairwise(sorted(breakpoints | {0, num_bins})):
            bins[
                tuple(Counter(length_at(rank + start) for rank in first_ranks).items())
            ] += (end - start)
    return bins


def _select_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (item counts per size) with integer bin counts that cover nearly all of the demand."""
    basis, usage = _solve_relaxation(sizes, demands, capacity)
    selected, unmet_demands = [], demands.copy()
    rounded_down = [(column, int(usage[column])) for column in range(len(sizes))]
    round_up_candidates = [
        (column, 1) for column in np.argsort(-(usage % 1), kind="stable")
    ]
    for column, requested_bins in rounded_down + round_up_candidates:
        configuration = basis[:, column]
        is_used = configuration > 0
        num_bins = min(
            requested_bins,
            int((unmet_demands[is_used] // configuration[is_used]).min()),
        )
        if num_bins > 0:
            selected.append((configuration, num_bins))
            unmet_demands -= num_bins * configuration
    return selected


def _solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by column generation (Gilmore and Gomory, 1961). Return the columns and their usage."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands to avoid ties in the ratio test, which can stall the simplex method.
    usage = inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_MAX_ROUNDS):
        candidates = _solve_pricing_problem(sizes, inverse.sum(axis=0), capacity)
        if (inverse.sum(axis=0) @ candidates).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            candidate_values = inverse.sum(axis=0) @ candidates
            if candidate_values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[:, candidate_values.argmax()]
            direction = inverse @ entering
            ratios = np.divide(
                usage,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            usage = np.maximum(usage - ratios[leaving] * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[:, leaving], usage[leaving], inverse[leaving] = (
                entering,
                ratios[leaving],
                pivot_row,
            )
    return basis, usage


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one column per size: the highest-value configuration that contains it, found by unbounded knapsack."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1 - sizes.min(), sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_values[residuals] + prices, 0)
        best_values[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_values[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_columns := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active_columns]]
        configurations[items, active_columns] += 1
        capacities[active_columns] -= sizes[items]
    return configurations


def _pack_best_fit(
    bins: Mapping[Pattern, int], counts: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    has_bins = bytearray(capacity + 1)

    def add_bins(free_space: int, pattern: Pattern, num_bins: int) -> None:
        if num_bins:
            bins_by_free_space[free_space].append((pattern, num_bins))
        has_bins[free_space] = bool(bins_by_free_space[free_space])

    for pattern, num_bins in bins.items():
        add_bins(
            capacity - sum(length * num_items for length, num_items in pattern),
            pattern,
            num_bins,
        )
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            free_space = has_bins.find(True, length)
            if free_space < 0:
                free_space = capacity
                add_bins(free_space, (), remaining)
            pattern, num_bins = bins_by_free_space[free_space].pop()
            # A bin remains the best fit after an item is added, so add as many items as fit at once.
            num_items = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // num_items)
            add_bins(free_space, pattern, num_bins - num_filled)
            add_bins(
                free_space - num_items * length,
                (*pattern, (length, num_items)),
                num_filled,
            )
            remaining -= num_filled * num_items

    plan = Counter()
    for pattern, num_bins in itertools.chain.from_iterable(bins_by_free_space.values()):
        plan[pattern] += num_bins
    del plan[()]
    return dict(plan)
