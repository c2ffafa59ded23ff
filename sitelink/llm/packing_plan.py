"""Plan sequence packing from a histogram of piece lengths using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The size of a plan
depends only on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes to keep the NNLS problem small.
LENGTH_CLASSES = 256


class PlacementRun(NamedTuple):
    """A run of `count` equal-length pieces, starting at `first_rank`, placed at `position`, `position + stride`, ...

    Positions are token offsets into the concatenation of all sequences.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int


def plan_runs(histogram: np.ndarray, window: int, max_depth: int) -> list[PlacementRun]:
    """Assign a position to every piece, given `histogram[length]` for lengths 0 to `window`.

    Each combination of up to `max_depth` lengths that fills a window is repeated according to the rounded NNLS
    solution, or until its pieces run out. Remaining pieces are packed greedily, longest first, and overflow
    into the next window when necessary.
    """
    class_width = -(-window // LENGTH_CLASSES)
    n_classes = window // class_width
    class_lengths = [
        list(range(max(class_width * (i - 1) + 1, 1), class_width * i + 1))
        for i in range(n_classes + 1)
    ]
    combinations = np.array(list(_integer_partitions(n_classes, max_depth, n_classes)))
    repeats = solve_repeat_counts(
        combinations,
        np.array([histogram[lengths].sum() for lengths in class_lengths], float),
    )

    runs = []
    remaining = histogram.copy()
    position = 0

    def add_run(length: int, count: int, start: int, stride: int) -> None:
        runs.append(
            PlacementRun(
                length, int(histogram[length] - remaining[length]), count, start, stride
            )
        )
        remaining[length] -= count

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        repeats_left = round(repeats[index])
        while repeats_left and (
            lengths := _select_piece_lengths(
                combinations[index], class_lengths, remaining
            )
        ):
            count = min(
                repeats_left,
                *(
                    int(remaining[length]) // n
                    for length, n in Counter(lengths).items()
                ),
            )
            for slot, length in enumerate(lengths):
                add_run(length, count, position + sum(lengths[:slot]), window)
            position = position + count * window
            repeats_left = repeats_left - count

    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = int(remaining[length])
        add_run(length, count, position, length)
        position += count * length
    return runs


def solve_repeat_counts(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises ||A x - demand|| using the Lawson-Hanson active set method.

    Each row of `combinations` lists the length classes in one column of A. Class 0 marks an unused slot.
    """
    slots = np.ascontiguousarray(combinations.T)
    active = np.empty(0, int)
    weights = np.empty(0)
    columns = np.empty((len(demand), 0))
    for _ in range(10 * len(demand)):
        gradient = (demand - columns @ weights)[slots].sum(axis=0)
        gradient[active] = 0
        best = gradient.argmax()
        if gradient[best] <= 1e-7 * demand.max():
            break
        column = np.bincount(combinations[best], combinations[best] > 0, len(demand))
        active = np.append(active, best)
        weights = np.append(weights, 0)
        columns = np.column_stack([columns, column])
        while (
            solution := np.linalg.solve(columns.T @ columns, columns.T @ demand)
        ).min() < 0:
            step_sizes = np.divide(
                weights,
                weights - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = np.arange(len(solution)) != step_sizes.argmin()
            weights = np.maximum(weights + step_sizes.min() * (solution - weights), 0)[
                keep_mask
            ]
            active = active[keep_mask]
            columns = columns[:, keep_mask]
        weights = solution
    return np.bincount(active, weights, len(combinations))


def _integer_partitions(
    total: int, n_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of `n_parts` integers from 0 to `max_part` that sum to `total`."""
    if n_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // n_parts) - 1, -1):
        for rest in _integer_partitions(total - first, n_parts - 1, first):
            yield first, *rest


def _select_piece_lengths(
    combination: np.ndarray, class_lengths: list[list[int]], remaining: np.ndarray
) -> list[int]:
    """Return the longest available length for each class in a combination, or [] if any class is exhausted."""
    selected: list[int] = []
    for length_class in filter(None, combination):
        available = [
            length
            for length in class_lengths[length_class]
            if remaining[length] > selected.count(length)
        ]
        if not available:
            return []
        selected.append(available[-1])
    return selected
