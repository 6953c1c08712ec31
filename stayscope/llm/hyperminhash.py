"""HyperMinHash sketches: MinHash minima stored as 16-bit floating-point numbers.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017. A register holds the number of
leading zeros of its bucket's minimum in 5 bits and the 10 bits after the leading one. Its top bit
flags an empty bucket, whose densified register is used for LSH banding but not for estimates.
"""

import numpy as np

from stayscope.llm.minhash import OnePermutationHasher
from stayscope.llm.words import ShingleSets, mix64

REGISTERS = 256
REGISTER_BYTES = 2
MANTISSA_BITS = 10

_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15
_PERMUTATION = OnePermutationHasher(REGISTERS)


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute HyperMinHash sketches, with one row of registers per set."""
    minima, is_filled = _PERMUTATION.minima(sets)
    normalized_minima = ((minima * np.uint64(REGISTERS)) >> np.uint64(11)).view(
        np.int64
    ) * 2.0**-53
    fraction, exponent = np.frexp(
        np.maximum(normalized_minima, 2.0 ** -(_MAX_ZEROS + 1))
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    densified = (
        mix64(minima + np.arange(REGISTERS, dtype=np.uint64)).astype(np.uint16)
        | _DENSIFIED_FLAG
    )
    return np.where(
        is_filled, (-exponent).astype(np.uint16) << MANTISSA_BITS | mantissa, densified
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by rounding, for disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed, with rate set size / bucket count.
    Between 2^-i and twice that, values less than 2^-i / 2^10 apart can round to the same register value.
    """
    rate = size / REGISTERS
    other_rates = other_sizes[:, None] / REGISTERS
    scales = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    tail_probs = np.exp(-(rate + other_rates) * scales)
    collision_probs = (
        rate
        * other_rates
        / (rate + other_rates)
        * (tail_probs - tail_probs**2)
        * scales
        / (1 << MANTISSA_BITS)
    )
    return REGISTERS * collision_probs.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty set to each of several others, correcting for chance collisions."""
    is_filled = registers < _DENSIFIED_FLAG
    match_counts = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    union_counts = np.count_nonzero(
        (other_registers < _DENSIFIED_FLAG) | is_filled, axis=1
    )
    return (
        np.maximum(match_counts - expected_collisions(size, other_sizes), 0)
        / union_counts
    )
