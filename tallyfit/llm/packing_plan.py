"""Bin packing of pieces into windows, planned from the length histogram alone.

The histogram has one entry per length up to the window, so planning takes the same time and memory
for any corpus. The method follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021).
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Pattern = tuple[tuple[int, ...], int]


class Slot(NamedTuple):
    """Placement of equal-length pieces in the concatenated stream of all windows.

    Covers ``pieces`` consecutive ranks from ``first_rank``. The first piece starts at ``position``,
    and each subsequent piece starts ``stride`` tokens later.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    stride: int


def plan_slots(
    histogram: np.ndarray,
    depth: int = 3,
    length_classes: int = 256,
    max_gap: float = 0.01,
) -> list[Slot]:
    """Assign all pieces to slots; ``histogram[n]`` counts those of length n, from 0 to the window.

    Least squares determines the repeat counts for patterns of up to ``depth`` lengths. The remainder
    is packed greedily into windows whose unused fraction is at most ``max_gap``. Pieces that fit no
    such window are concatenated, to be split at window boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    patterns = _take_pattern(remaining, (window,), remaining[window])
    patterns += take_least_squares_patterns(remaining, depth, length_classes)
    patterns += take_greedy_patterns(remaining, int(max_gap * window))

    slots, placed_counts, position = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = position
        for length in lengths:
            slots.append(Slot(length, placed_counts[length], repeats, offset, window))
            placed_counts[length] += repeats
            offset += length
        position += repeats * window
    for length in np.flatnonzero(remaining)[::-1].tolist():
        slots.append(
            Slot(
                length, placed_counts[length], int(remaining[length]), position, length
            )
        )
        position += int(remaining[length]) * length
    return slots


def take_least_squares_patterns(
    remaining: np.ndarray, depth: int, length_classes: int
) -> list[Pattern]:
    """Fit patterns of up to ``depth`` pieces to ``remaining`` and subtract them in place.

    Lengths are rounded up into ``length_classes`` bins to keep the linear system small. Rounded
    repeat counts are capped by the number of available pieces.
    """
    window = len(remaining) - 1
    step = -(-window // length_classes)
    num_classes = window // step
    counts_by_class = remaining[1 : num_classes * step + 1].reshape(num_classes, step)
    demand = counts_by_class.sum(axis=1)
    candidates = [
        c
        for c in integer_partitions(num_classes, depth)
        if all(demand[size - 1] for size in c)
    ]
    packing_matrix = np.zeros((num_classes, len(candidates)))
    for index, sizes in enumerate(candidates):
        for size in sizes:
            packing_matrix[size - 1, index] += 1

    def get_max_length_in_class(size: int) -> int:
        return (
            (size - 1) * step
            + 1
            + int(np.flatnonzero(counts_by_class[size - 1]).max(initial=0))
        )

    repeats = np.rint(nonnegative_least_squares(packing_matrix, demand)).astype(
        np.int64
    )
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pending_repeats = repeats[index]
        while allocated := _take_pattern(
            remaining,
            tuple(map(get_max_length_in_class, candidates[index])),
            pending_repeats,
        ):
            patterns += allocated
            pending_repeats -= allocated[0][1]
    return patterns


def take_greedy_patterns(remaining: np.ndarray, max_gap: int) -> list[Pattern]:
    """Pack windows longest piece first, leaving at most ``max_gap`` unused tokens in each.

    Packed pieces are subtracted from ``remaining`` in place.
    """
    window = len(remaining) - 1
    patterns = []
    for longest in range(window, 0, -1):
        while (
            remaining[longest]
            and window - sum(lengths := _fill_window(remaining, longest)) <= max_gap
        ):
            patterns += _take_pattern(remaining, lengths, remaining[longest])
    return patterns


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` descending positive integers."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part or total), (total - 1) // depth, -1):
            for rest in integer_partitions(total - first, depth - 1, first):
                yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 minimising ``|matrix @ x - target|`` by the Lawson-Hanson active-set method.

    The solution has at most one nonzero entry per matrix row, so rounding it adds little error.
    """
    x = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(10 * len(target)):
        dual = (target - matrix[:, passive_set] @ x[passive_set]) @ matrix
        dual[passive_set] = 0
        if dual.max(initial=0) <= tolerance:
            break
        passive_set = np.append(
            passive_set, np.argmax(dual >= dual.max() - tolerance / 2)
        )
        while True:
            columns = matrix[:, passive_set]
            solution = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (solution >= 0).all():
                break
            current = x[passive_set]
            blocking = np.flatnonzero(solution < 0)
            step_sizes = current[blocking] / (current[blocking] - solution[blocking])
            x[passive_set] = np.maximum(
                current + step_sizes.min() * (solution - current), 0
            )
            x[passive_set[blocking[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, blocking[step_sizes.argmin()])
        x[passive_set] = solution
    return x


def _fill_window(remaining: np.ndarray, first_length: int) -> tuple[int, ...]:
    """Greedily choose piece lengths for one window, starting with ``first_length``.

    Adds the longest piece that leaves space for another, until one or two can complete the window.
    """
    available = remaining.copy()
    lengths = []
    capacity = len(remaining) - 1
    length = first_length
    while length:
        lengths.append(length)
        available[length] -= 1
        capacity -= length
        candidates = np.flatnonzero(available[: capacity + 1])
        gaps = capacity - candidates
        exact_fits = candidates[(gaps == 0) | (available[gaps] > (gaps == candidates))]
        partial_fits = candidates[gaps >= candidates.min(initial=capacity)]
        length = int(
            next((c[-1] for c in (exact_fits, partial_fits, candidates) if len(c)), 0)
        )
    return tuple(lengths)


def _take_pattern(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> list[Pattern]:
    """Subtract a pattern from ``remaining`` up to ``max_repeats`` times.

    Returns a list holding the pattern and its repeat count, or an empty list if that count is zero.
    """
    required_counts = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // n for length, n in required_counts.items()),
        )
    )
    for length, n in required_counts.items():
        remaining[length] -= n * repeats
    return [(lengths, repeats)] if repeats else []
