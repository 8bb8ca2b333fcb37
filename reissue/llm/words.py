"""Vectorised word tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from reissue.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on whitespace. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenizedTexts:
        is_space = is_whitespace(texts.values)
        after_boundary = np.append(True, is_space)
        before_boundary = np.append(is_space, True)
        after_boundary[texts.bounds] = before_boundary[texts.bounds] = True
        starts = np.flatnonzero(after_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(before_boundary[1:] & ~is_space) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.bounds))

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets of non-blank lines, in the same format as ``bounds``."""
        return np.union1d(
            self.bounds,
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n"))),
        )

    def hashes(self) -> RaggedArray:
        """Return each text's 64-bit word hashes, ignoring ASCII case. Words are read in eight-byte lanes."""
        data = np.append(self.data, np.zeros(8, np.uint8))
        data |= is_between(data, "A", "Z").view(np.uint8) << 5
        uint64_windows = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        n_lanes = (lengths + 7) >> 3
        bounds = sizes_to_bounds(n_lanes)
        lane_indices = concat_ranges(np.zeros_like(n_lanes), n_lanes)
        lanes = uint64_windows[np.repeat(self.starts, n_lanes) + 8 * lane_indices]
        lanes[bounds[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(mix64(lanes) + (lane_indices.view(np.uint64) + 1) * _GOLDEN_GAMMA)
        )[bounds[1:] - 1]
        return RaggedArray(
            mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64)),
            self.bounds,
        )


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(
    word_hashes: RaggedArray, n: int, short_as_one: bool = False
) -> RaggedArray:
    """Compute a rolling hash of every n-gram in each list of word hashes, in time independent of ``n``.

    Lists shorter than ``n`` have no n-grams. With ``short_as_one``, a short non-empty list is hashed as one n-gram.
    """
    n_words = word_hashes.sizes
    sizes = np.maximum(n_words - n + 1, np.minimum(n_words, short_as_one))
    starts = concat_ranges(word_hashes.bounds[:-1], sizes)
    ends = starts + np.repeat(np.minimum(n_words, n), sizes)
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes.values), base, np.uint64))
        for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes.values * powers))
    return RaggedArray(
        mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        sizes_to_bounds(sizes),
    )


def distinct(hashes: RaggedArray) -> RaggedArray:
    """Deduplicate the hashes within each list."""
    return hashes.keep(
        ~pd.Index(
            hashes.values + hashes.owners.view(np.uint64) * _GOLDEN_GAMMA
        ).duplicated()
    )


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a collision-free, zero-based id to each distinct pair of codes. Codes must be below 2**31."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]
