"""Vectorized tokenization and 64-bit hashing of words and word shingles for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from stayscope.llm.batches import counts_to_offsets, concat_ranges

# The fractional part of the golden ratio. It is odd, and therefore invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def normalize_text(text: bytes) -> bytes:
    """Lowercase a text and replace ASCII digits, punctuation and control characters with spaces."""
    lowercased = (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )
    return lowercased.translate(_LETTERS_ONLY)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the concatenated, newline-terminated texts. Text i starts at ``offsets[i]`` and
    contains the words ``bounds[i]:bounds[i + 1]``. Word j is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Split texts into words, lowercasing ASCII letters only."""
        data = np.frombuffer(b"\n".join([*texts, b" " * 8]).lower(), np.uint8)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        return cls(data, offsets, np.searchsorted(starts, offsets), starts, ends)

    def packed(self, starts: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
        """Pack ``byte_counts`` bytes (at most eight) from each offset in ``starts`` into a uint64."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.packed(self.starts, lengths)) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        tail_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) * 8
        tail_blocks = self.packed(
            self.starts[word_ids] + tail_offsets, lengths[word_ids] - tail_offsets
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(tail_blocks + tail_offsets.view(np.uint64) * np.uint64(_HASH_BASE)),
        )
        return mix64(hashes)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash each window ``hashes[start:start + width]`` independently of its position, using polynomial prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), _HASH_BASE_INVERSE, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of shingle hashes. Set i is ``values[bounds[i]:bounds[i + 1]]``, with frequencies in ``counts``."""

    values: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_runs(
        cls, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> "ShingleSets":
        """Build one set per word range. A range shorter than ``width`` yields one shingle, or none if empty."""
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        values = rolling_hashes(
            hashes,
            concat_ranges(starts, counts),
            np.repeat(np.minimum(lengths, width), counts),
        )
        bounds = counts_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[bounds] = True
        unique_indices = np.flatnonzero(is_first_occurrence)
        return cls(
            values[unique_indices[:-1]],
            np.diff(unique_indices),
            np.searchsorted(unique_indices, bounds),
        )

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "ShingleSets":
        """Build one shingle set per text."""
        words = Words.of(texts)
        return cls.of_runs(
            words.hashes(), words.bounds[:-1], np.diff(words.bounds), width
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        bounds = self.bounds.tolist()
        sets = (self.values[start:end] for start, end in zip(bounds, bounds[1:]))
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
