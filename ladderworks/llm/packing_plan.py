"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981), on a histogram.

1. Sort the large lengths, split them into groups of equal cardinality and round up within each group.
2. Solve a linear program over the few configurations that the rounded sizes allow.
3. Replace the rounded lengths with the actual ones, which frees some capacity.
4. Place the small lengths using best-fit decreasing.

Sequences with the same layout are handled as a single run, so planning time and plan size depend on the
capacity rather than on the number of pieces.
"""

import bisect
import math
from collections import Counter, deque
from collections.abc import Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

GROUPS = 48
LARGE_PER_SEQUENCE = 3

# Packing large pieces too tightly leaves gaps that few small pieces fit into. Try reserving each of these
# fractions of a sequence for small pieces, and pick the plan with the fewest sequences.
_RESERVE_FRACTIONS = (0, 1 / 16, 1 / 8, 1 / 4)
_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


class Placement(NamedTuple):
    """A range of `sequences` sequences starting at id `first`, with `each` pieces of `length` apiece from `offset`."""

    length: int
    first: int
    sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    first: int
    sequences: int
    used: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int = GROUPS
) -> list[Placement]:
    """Return placements for all pieces in a histogram of lengths from 1 to `capacity`. Sequence ids start at 0."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    plans = [
        _build_plan(Counter(histogram), capacity, groups, int(capacity * fraction))
        for fraction in _RESERVE_FRACTIONS
    ]
    return min(plans, key=lambda plan: plan.sequences).placements


def _build_plan(
    histogram: Counter, capacity: int, groups: int, reserved_capacity: int
) -> "_Plan":
    large_lengths = range(capacity // (LARGE_PER_SEQUENCE + 1) + 1, capacity)
    queues = linear_groups(
        {
            length: count
            for length, count in histogram.items()
            if length in large_lengths
        },
        groups,
    )
    sizes = [queue[0][0] for queue in queues]
    demands = [sum(count for _, count in queue) for queue in queues]
    plan = _Plan(capacity)
    for configuration, sequences in solve_configurations(
        sizes, demands, capacity - reserved_capacity
    ):
        runs = [plan.open(sequences)]
        for group in configuration:
            runs = [
                subrun for run in runs for subrun in plan.substitute(run, queues[group])
            ]
        for run in runs:
            plan.offer(run)
    for placement in plan.placements:
        histogram[placement.length] -= placement.sequences
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def linear_groups(
    histogram: Mapping[int, int], groups: int
) -> list[deque[tuple[int, int]]]:
    """Split (length, count) pairs, longest first, into at most `groups` groups of equal cardinality."""
    cardinality = math.ceil(sum(histogram.values()) / groups)
    queues, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queues.append(deque())
                free_slots = cardinality
            queues[-1].append((length, assigned := min(count, free_slots)))
            count = count - assigned
            free_slots = free_slots - assigned
    return queues


def solve_configurations(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Solve the configuration LP with the simplex method and return (configuration, count) pairs, rounded down.

    Single-piece configurations are always allowed. The caller must place any demand left over after rounding.
    """
    if not sizes:
        return []
    num_sizes = len(sizes)
    # Index `num_sizes` stands for an empty slot.
    candidates = np.array(
        list(combinations_with_replacement(range(num_sizes + 1), LARGE_PER_SEQUENCE))
    )
    candidates = candidates[np.append(sizes, 0)[candidates].sum(axis=1) <= capacity]
    basis = [(size_index,) for size_index in range(num_sizes)]
    inverse = np.eye(num_sizes)
    basic_values = np.array(demands, float)
    for _ in range(_PIVOTS_PER_SIZE * num_sizes):
        dual_sums = np.append(inverse.sum(axis=0), 0)[candidates].sum(axis=1)
        if dual_sums.max() <= 1 + _TOLERANCE:
            break
        entering = tuple(
            int(size_index)
            for size_index in candidates[dual_sums.argmax()]
            if size_index != num_sizes
        )
        direction = inverse[:, entering].sum(axis=1)
        leaving = np.divide(
            basic_values,
            direction,
            out=np.full(num_sizes, np.inf),
            where=direction > _TOLERANCE,
        ).argmin()
        step = basic_values[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        basic_values = basic_values - step * direction
        inverse = inverse - np.outer(direction, pivot_row)
        basis[leaving], basic_values[leaving], inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )

    solution, remaining = [], list(demands)
    for configuration, value in zip(basis, basic_values):
        count = min(
            int(value + 1e-6),
            *(
                remaining[size_index] // configuration.count(size_index)
                for size_index in configuration
            ),
        )
        if count > 0:
            solution.append((configuration, count))
            for size_index in configuration:
                remaining[size_index] -= count
    return solution


class _Plan:
    """A plan under construction: the placements so far and the runs with spare capacity, sorted fullest last."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placements: list[Placement] = []
        self._open: list[_SequenceRun] = []

    def open(self, sequences: int) -> _SequenceRun:
        self.sequences += sequences
        return _SequenceRun(self.sequences - sequences, sequences, 0)

    def offer(self, run: _SequenceRun) -> None:
        if run.sequences and run.used < self.capacity:
            bisect.insort(self._open, run, key=lambda other: other.used)

    def substitute(
        self, run: _SequenceRun, queue: deque[tuple[int, int]]
    ) -> list[_SequenceRun]:
        """Assign the next piece in `queue` to each sequence in `run`, splitting the run where the length changes."""
        subruns = []
        while run.sequences:
            length, count = queue.popleft()
            if count > run.sequences:
                queue.appendleft((length, count - run.sequences))
            filled, run = self._place(run, min(count, run.sequences), length, 1)
            subruns.append(filled)
        return subruns

    def best_fit(self, length: int, count: int) -> None:
        """Place equal-length pieces in bulk. Like one-at-a-time best fit, this fills a sequence before moving on."""
        while count:
            num_fitting = bisect.bisect_right(
                self._open, self.capacity - length, key=lambda run: run.used
            )
            run = (
                self._open.pop(num_fitting - 1)
                if num_fitting
                else self.open(-(-count // (self.capacity // length)))
            )
            per_sequence = min(count, (self.capacity - run.used) // length)
            filled, remainder = self._place(
                run, min(run.sequences, count // per_sequence), length, per_sequence
            )
            count -= filled.sequences * per_sequence
            self.offer(filled)
            self.offer(remainder)

    def _place(
        self, run: _SequenceRun, sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        self.placements.append(
            Placement(length, run.first, sequences, per_sequence, run.used)
        )
        filled = _SequenceRun(run.first, sequences, run.used + length * per_sequence)
        return filled, _SequenceRun(
            run.first + sequences, run.sequences - sequences, run.used
        )
