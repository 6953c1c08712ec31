"""A static membership filter for 64-bit keys: about 18 bits per key, no false negatives, 1 false positive in 65,536.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters", 2022. A key maps to one
cell in each of three consecutive segments, and the three cells XOR to the key's fingerprint.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from stayscope.llm.words import mix64


def _compute_segment_layout(key_count: int) -> tuple[int, int]:
    """Return the segment length and segment count that the paper recommends for a 3-wise filter."""
    log_key_count = math.log(max(key_count, 2))
    segment_length = 1 << min(18, int(log_key_count / math.log(3.33) + 2.25))
    capacity = key_count * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_key_count)
    return segment_length, max(3, math.ceil(capacity / segment_length))


def _peel(
    cell_indices: np.ndarray, cell_count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a singleton cell. Return the key indices and their cells for each round."""
    degrees = np.bincount(cell_indices.ravel(), minlength=cell_count)
    key_index_sums = np.zeros(cell_count, np.int64)
    np.add.at(
        key_index_sums,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), 3),
    )
    rounds = []
    singleton_cells = np.flatnonzero(degrees == 1)
    while len(singleton_cells):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        rounds.append((key_indices, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, key_indices].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(key_indices, 3))
        singleton_cells = affected_cells[degrees[affected_cells] == 1]
    return rounds


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter with 16-bit cells."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from the keys. If peeling fails, retry with a new seed, gradually increasing capacity."""
        keys = np.unique(keys)
        segment_length, segment_count = _compute_segment_layout(len(keys))
        for seed in itertools.count():
            fuse_filter = cls(
                seed,
                segment_length,
                np.zeros((segment_count + seed // 4) * segment_length, np.uint16),
            )
            cell_indices, fingerprints = fuse_filter._locate(keys)
            rounds = _peel(cell_indices, len(fuse_filter.cells))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                for peeled, singleton_cells in reversed(rounds):
                    fuse_filter.cells[singleton_cells] = fingerprints[
                        peeled
                    ] ^ fuse_filter._read(cell_indices[:, peeled])
                return fuse_filter

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_hash = mix64(mix64(keys.view(np.uint64)) + np.uint64(self.seed + 1))
        offset_hash = mix64(key_hash).view(np.int64)
        first_segment = (key_hash >> np.uint64(16)).view(np.int64) % (
            len(self.cells) // self.segment_length - 2
        )
        steps = np.arange(3)[:, None]
        cell_indices = (first_segment + steps) * self.segment_length + (
            (offset_hash >> 18 * steps) & (self.segment_length - 1)
        )
        return cell_indices, key_hash.astype(np.uint16)

    def _read(self, cell_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=0)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership: false means definitely absent, true means possibly present."""
        cell_indices, fingerprints = self._locate(keys)
        return self._read(cell_indices) == fingerprints
