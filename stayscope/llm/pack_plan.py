"""Plan sequence packing using only a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. Runtime and
plan size depend on the window size, not on the number of pieces.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from stayscope.llm.batches import counts_to_offsets, concat_ranges

# The least-squares stage rounds lengths up into this many buckets and packs at most DEPTH pieces per sequence.
LENGTH_CLASSES = 256
DEPTH = 4


def integer_partitions(total: int, max_parts: int) -> np.ndarray:
    """Return all partitions of ``total`` into at most ``max_parts`` parts, as descending, zero-padded rows."""
    parts = np.zeros((1, 0), np.int64)
    limit = np.array([total])
    remaining = np.array([total])
    for parts_left in range(max_parts, 0, -1):
        min_part = -(-remaining // parts_left)
        num_choices = np.minimum(limit, remaining) - min_part + 1
        limit = concat_ranges(min_part, num_choices)
        parts = np.column_stack([np.repeat(parts, num_choices, axis=0), limit])
        remaining = np.repeat(remaining, num_choices) - limit
    return parts


def solve_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram with weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are
    length buckets, which keeps the rounding error small.
    """
    target = weights * histogram
    transposed_patterns = patterns.T.copy()
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(target)))
    residual, error = target, np.inf
    while 1e-12 * (target @ target) < residual @ residual < error * (1 - 1e-9):
        error = residual @ residual
        gains = (weights * residual).take(transposed_patterns).sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-6 * np.sqrt(error):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack(
            [columns, weights * np.bincount(patterns[best], minlength=len(target))]
        )
        while (
            unconstrained := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            keep = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep]
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[keep]
            columns = columns[keep]
        repeats = unconstrained
        residual = target - repeats @ columns
    return np.bincount(selected, repeats, len(patterns))


def _greedy_pattern(counts: np.ndarray) -> list[int]:
    """Choose one sequence's piece lengths, taking the longest that fits until one or two more fill it exactly."""
    available = counts.copy()
    capacity = len(counts) - 1
    pattern = []
    while len(candidates := np.flatnonzero(available[: capacity + 1])):
        exact_fits = (
            candidates[
                (candidates == capacity)
                | (available[capacity - candidates] > (2 * candidates == capacity))
            ]
            if pattern
            else []
        )
        length = int(exact_fits[-1] if len(exact_fits) else candidates[-1])
        pattern.append(length)
        available[length] -= 1
        capacity -= length
    return pattern


@dataclass(frozen=True)
class PackPlan:
    """A run-length encoded packing plan. Pieces are sorted by length, and each run maps to consecutive sequences."""

    length_starts: np.ndarray
    run_starts: np.ndarray
    run_sequences: np.ndarray
    sequence_count: int
    solved_count: int

    def sequence_of(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each piece's sequence id, given its length and its rank among pieces of that length."""
        positions = self.length_starts[lengths] + ranks
        run_indices = np.searchsorted(self.run_starts, positions, side="right") - 1
        return (
            self.run_sequences[run_indices] + positions - self.run_starts[run_indices]
        )


def plan_sequences(histogram: np.ndarray) -> PackPlan:
    """Build a packing plan for ``histogram[n]`` pieces of each length n, from 1 to the window size (the last index).

    NNLS chooses a repeat count for each combination of length buckets that fills the window. The counts
    are rounded and capped by the available pieces. Remaining pieces are packed greedily by exact length.
    """
    window = len(histogram) - 1
    bucket_width = -(-window // LENGTH_CLASSES)
    num_buckets = window // bucket_width
    length_starts = counts_to_offsets(histogram)
    bucket_ends = length_starts[np.arange(num_buckets + 1) * bucket_width + 1]
    bucket_counts = np.diff(bucket_ends, prepend=0)
    runs, sequence_count = [], 0

    def apply_pattern(
        pattern: list[int], counts: np.ndarray, starts: np.ndarray, max_repeats: int
    ) -> None:
        nonlocal sequence_count
        num_repeats = min(
            max_repeats,
            *(counts[size] // required for size, required in Counter(pattern).items()),
        )
        for size in pattern if num_repeats else []:
            counts[size] -= num_repeats
            runs.append((starts[size] + counts[size], sequence_count))
        sequence_count += num_repeats

    patterns, bucket_starts = (
        integer_partitions(num_buckets, DEPTH),
        bucket_ends - bucket_counts,
    )
    patterns = patterns[((bucket_counts[patterns] > 0) | (patterns == 0)).all(axis=1)]
    # Weight residuals by token count, since short pieces are easy to pack afterwards.
    repeats = (
        solve_pattern_counts(
            patterns, bucket_counts, np.arange(num_buckets + 1) / num_buckets
        )
        if len(patterns)
        else np.zeros(0)
    )
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        apply_pattern(
            [size for size in patterns[index].tolist() if size],
            bucket_counts,
            bucket_starts,
            round(repeats[index]),
        )
    solved_count = sequence_count

    residual, bucketed_lengths = histogram.copy(), np.arange(
        num_buckets * bucket_width + 1
    )
    unassigned_ends = (bucket_starts + bucket_counts)[
        -(-bucketed_lengths // bucket_width)
    ]
    residual[bucketed_lengths] = np.clip(
        unassigned_ends - length_starts[bucketed_lengths],
        0,
        histogram[bucketed_lengths],
    )
    while residual.any():
        apply_pattern(
            _greedy_pattern(residual), residual, length_starts, length_starts[-1]
        )

    run_starts, run_sequences = np.array(sorted(runs), np.int64).reshape(-1, 2).T
    return PackPlan(
        length_starts,
        run_starts.copy(),
        run_sequences.copy(),
        int(sequence_count),
        int(solved_count),
    )
