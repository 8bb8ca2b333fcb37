"""Shingle sets, set fingerprints and MinHash signatures (Broder, 1997)."""

from __future__ import annotations

from math import ceil, log

import numpy as np

from reissue.llm.ragged import RaggedArray
from reissue.llm.words import distinct, mix64, ngram_hashes

# The two halves of a 128-bit fingerprint. Identical sets have the same fingerprint.
FINGERPRINT_COLUMNS = ["set_high", "set_low"]


def build_shingle_sets(word_hashes: RaggedArray, shingle_words: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each word list. A list shorter than ``shingle_words`` is one shingle."""
    return distinct(ngram_hashes(word_hashes, shingle_words, short_as_one=True))


def compute_fingerprints(shingle_sets: RaggedArray) -> dict[str, np.ndarray]:
    halves = (
        shingle_sets.sums(),
        RaggedArray(mix64(shingle_sets.values), shingle_sets.bounds).sums(),
    )
    return {
        name: half.view(np.int64)
        for name, half in zip(FINGERPRINT_COLUMNS, halves, strict=True)
    }


def compute_signatures(
    shingle_sets: RaggedArray, n_bands: int, n_rows: int
) -> np.ndarray:
    """Compute MinHash signatures from independent permutations, indexed by (row, set, band). Empty sets get zeros."""
    multipliers = (
        mix64(np.arange(1, n_rows * n_bands + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    shingles = shingle_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(shingle_sets.sizes)
    permuted = np.empty_like(shingles)
    starts = shingle_sets.bounds[non_empty]
    signatures = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
    for row, multiplier in zip(signatures, multipliers, strict=True):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return signatures.reshape(n_rows, n_bands, len(shingle_sets)).swapaxes(1, 2)


def compute_band_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash each band's index and rows into an LSH bucket key. The result is indexed by (set, band)."""
    keys = mix64(np.arange(signatures.shape[2], dtype=np.uint64))
    for row in signatures:
        keys = mix64(keys + row)
    return keys.view(np.int64)


def bands_needed(similarity: float, n_rows: int, false_negative_rate: float) -> int:
    """Return the minimum number of ``n_rows``-row bands that meets ``false_negative_rate`` at the given similarity."""
    return (
        ceil(log(false_negative_rate) / log(1 - similarity**n_rows))
        if similarity < 1
        else 1
    )
