"""One-permutation MinHash signatures and LSH band tuning."""

import math
from dataclasses import dataclass

import numpy as np

from stayscope.llm.batches import offsets_to_parent_indices
from stayscope.llm.words import ShingleSets, mix64


@dataclass(frozen=True)
class Banding:
    """LSH parameters: signatures split into ``bands`` of ``rows`` values. Sets matching on any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, max_miss_rate: float, max_values: int
    ) -> "Banding":
        """Return the most selective banding within ``max_values`` that meets ``max_miss_rate`` at the threshold."""
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        for rows in range(max_values, 0, -1):
            for bands in range(1, max_values // rows + 1):
                if cls(bands, rows).miss_rate(threshold) <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_values} values cannot find pairs of similarity {threshold} that reliably"
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return math.pow(1 - similarity**self.rows, self.bands)


class OnePermutationHasher:
    """Buckets each set's hashes and keeps the minimum per bucket, in one pass over the shingles.

    An empty bucket copies the first non-empty bucket in its own fixed, random probe sequence
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). The probability
    that two sets match in a given bucket then equals their Jaccard similarity.
    """

    def __init__(self, buckets: int):
        self.buckets = buckets
        sort_keys = mix64(np.arange(1, buckets * buckets + 1, dtype=np.uint64))
        self._lenders = np.argsort(sort_keys.reshape(buckets, buckets), axis=0).astype(
            np.int16
        )

    def minima(self, shingle_sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature (all 0 if empty) and a mask of the buckets occupied before densification."""
        bucket_ids = (
            (shingle_sets.values >> np.uint64(32)).view(np.int64) * self.buckets
        ) >> 32
        flat_indices = (
            offsets_to_parent_indices(shingle_sets.bounds) * self.buckets + bucket_ids
        )
        is_min = np.diff(flat_indices, prepend=-1) != 0
        signatures = np.zeros(len(shingle_sets.sizes) * self.buckets, np.uint64)
        is_occupied = np.zeros(len(signatures), bool)
        signatures[flat_indices[is_min]], is_occupied[flat_indices[is_min]] = (
            shingle_sets.values[is_min],
            True,
        )

        empty_indices = np.flatnonzero(
            ~is_occupied & np.repeat(shingle_sets.sizes > 0, self.buckets)
        )
        empty_buckets = empty_indices % self.buckets
        for probe_buckets in self._lenders:
            if not len(empty_indices):
                break
            probe_indices = empty_indices - empty_buckets + probe_buckets[empty_buckets]
            signatures[empty_indices] = signatures[probe_indices]
            still_empty = np.flatnonzero(~is_occupied[probe_indices])
            empty_indices = empty_indices[still_empty]
            empty_buckets = empty_buckets[still_empty]
        return signatures.reshape(-1, self.buckets), is_occupied.reshape(
            -1, self.buckets
        )
