"""Byte-level BPE encoding and decoding. Both run row by row in the scan stage and require no shuffle."""

from __future__ import annotations

import heapq
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import apply_text_udf
from reissue.llm.pretokenize import Pretokenizer
from reissue.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    make_struct_array,
)
from reissue.llm.vocabulary import Vocabulary

MAX_CACHED_PIECES = 400_000

# Pieces are padded to these widths for vectorised merging. Longer pieces are rare and are merged one at a time.
_WIDTHS = (8, 14, 30, 126)
_NO_TOKEN = -1
_NO_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding the token ``ids`` and their start ``offsets`` in UTF-8 bytes.

    All rows are preserved, including duplicates. Null or empty texts produce no tokens, and long texts are never
    truncated. Existing ``ids`` and ``offsets`` columns are overwritten.
    """
    encoder = Encoder(vocabulary)
    token_lengths = np.array([len(token_bytes) for token_bytes in vocabulary.spellings])

    def encode_batch(texts: pa.Array) -> pa.Array:
        data = RaggedArray.from_binary(texts)
        ids = encoder.encode(data)
        offsets = sizes_to_bounds(token_lengths[ids.values])[:-1] - np.repeat(
            data.bounds[:-1], ids.sizes
        )
        return make_struct_array(
            ids=ids.to_lists(),
            offsets=RaggedArray(offsets.astype(np.int32), ids.bounds).to_lists(),
        )

    encoded = docs.withColumn(
        "ids", apply_text_udf(encode_batch, "ids array<int>, offsets array<int>")
    )
    return encoded.withColumns(
        {"ids": F.col("ids.ids"), "offsets": F.col("ids.offsets")}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null decodes to empty bytes; an unknown id fails the job.

    The result is binary because a slice of a token sequence may end in the middle of a character.
    """
    token_bytes = RaggedArray.from_binary(pa.array(vocabulary.spellings))

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.from_lists(id_lists)
        tokens = RaggedArray.from_binary(token_bytes.to_binary().take(ids.values))
        return RaggedArray(tokens.values, tokens.bounds[ids.bounds]).to_binary()

    return df.withColumn("decoded", decode_batch("ids"))


class Encoder:
    """Encodes texts as token ids. BPE merges run only on distinct pieces that are not already cached."""

    def __init__(self, vocabulary: Vocabulary, max_cached: int = MAX_CACHED_PIECES):
        self._splitter = Pretokenizer()
        self._special = vocabulary.special
        self._byte_ids = np.array(
            [vocabulary.spellings.index(bytes([byte])) for byte in range(256)]
        )
        self._pairs = pd.Index(
            self._pair_keys(*np.array(list(vocabulary.pair_ranks)).T)
        )
        self._pair_ranks = np.array(
            [*vocabulary.pair_ranks.values(), _NO_RANK], np.int32
        )
        self._merged = np.array(vocabulary.merged)
        self._whole = {
            piece: np.int32(token).tobytes()
            for piece, token in vocabulary.whole.items()
        }
        self._max_cached = max_cached
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text as 32-bit integers."""
        piece_bounds = np.append(self._piece_starts(texts), len(texts.values))
        pieces = RaggedArray(texts.values, piece_bounds).to_binary().dictionary_encode()
        tokens = self._tokens_of(_to_bytes_list(pieces.dictionary)).take(
            pieces.indices.to_numpy()
        )
        return RaggedArray(
            tokens.values, tokens.bounds[np.searchsorted(piece_bounds, texts.bounds)]
        )

    def _piece_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offset of each piece. Special tokens act as text boundaries and are never split."""
        data, special_spans = texts.values.tobytes(), []
        for special in self._special:
            start = -1
            while (start := data.find(special, start + 1)) >= 0:
                if (
                    start + len(special)
                    <= texts.bounds[np.searchsorted(texts.bounds, start, "right")]
                ):
                    special_spans.append((start, start + len(special)))
        if not special_spans:
            return self._splitter.piece_starts(texts)
        starts, ends = np.array(special_spans).T
        piece_starts = self._splitter.piece_starts(
            RaggedArray(texts.values, np.union1d(texts.bounds, special_spans))
        )
        return np.setdiff1d(piece_starts, concat_ranges(starts + 1, ends - starts - 1))

    def _tokens_of(self, pieces: list[bytes]) -> RaggedArray:
        if not 0 < len(self._cache) <= self._max_cached:
            self._cache = dict(self._whole)
        cache = self._cache
        uncached = [piece for piece in pieces if piece not in cache]
        length_buckets = np.searchsorted(
            _WIDTHS, np.fromiter(map(len, uncached), int, len(uncached))
        )
        for bucket, width in enumerate(_WIDTHS):
            if batch := list(compress(uncached, (length_buckets == bucket).tolist())):
                cache.update(
                    zip(
                        batch,
                        _to_bytes_list(
                            self._merge_side_by_side(batch, width).to_binary()
                        ),
                        strict=True,
                    )
                )
        oversized = {
            piece: self._merge_by_heap(piece)
            for piece in compress(uncached, length_buckets == len(_WIDTHS))
        }
        tokens = [cache.get(piece) or oversized[piece] for piece in pieces]
        return RaggedArray.from_binary(pa.array(tokens, pa.binary()), np.int32)

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> RaggedArray:
        """Run vectorised BPE, merging each piece's leftmost lowest-ranked pair per step. Rows are padded at both ends."""
        data = RaggedArray.from_binary(pa.array(pieces, pa.binary()))
        stride = width + 2
        active_rows = np.arange(len(pieces))
        n_cells = len(pieces) * stride
        positions = concat_ranges(active_rows * stride + 1, data.sizes)
        tokens = np.full(n_cells, _NO_TOKEN)
        ranks = np.full(n_cells, _NO_RANK, np.int32)
        prev_pos = np.arange(-1, n_cells - 1)
        next_pos = np.arange(1, n_cells + 1)
        tokens[positions] = self._byte_ids[data.values]
        ranks[positions] = self._rank(tokens[positions], tokens[positions + 1])
        while len(active_rows):
            best = active_rows * stride + ranks.reshape(-1, stride).take(
                active_rows, axis=0
            ).argmin(axis=1)
            mergeable = np.flatnonzero(ranks[best] != _NO_RANK)
            active_rows = active_rows[mergeable]
            best = best[mergeable]
            left, removed = prev_pos[best], next_pos[best]
            right = next_pos[removed]
            tokens[best], tokens[removed], ranks[removed] = (
                self._merged[ranks[best]],
                _NO_TOKEN,
                _NO_RANK,
            )
            next_pos[best], prev_pos[right] = right, best
            ranks[left], ranks[best] = self._rank(
                tokens[left], tokens[best]
            ), self._rank(tokens[best], tokens[right])
        return RaggedArray(
            tokens.astype(np.int32), np.arange(0, n_cells + 1, stride)
        ).keep(tokens != _NO_TOKEN)

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Apply the same BPE merges to a single piece in O(n log n) time using a min-heap."""
        padded = np.pad(
            self._byte_ids[np.frombuffer(piece, np.uint8)], 1, constant_values=_NO_TOKEN
        )
        tokens = padded.tolist()
        ranks = self._rank(padded[:-1], padded[1:]).tolist()
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, best = heapq.heappop(heap)
            if ranks[best] != rank:
                continue
            removed = next_pos[best]
            tokens[best], tokens[removed], ranks[removed] = (
                int(self._merged[rank]),
                _NO_TOKEN,
                _NO_RANK,
            )
            next_pos[best], prev_pos[next_pos[removed]] = next_pos[removed], best
            for pos in (prev_pos[best], best):
                key, ranks[pos] = (
                    self._pair_keys(tokens[pos], tokens[next_pos[pos]]),
                    _NO_RANK,
                )
                if key in self._pairs:
                    ranks[pos] = int(self._pair_ranks[self._pairs.get_loc(key)])
                    heapq.heappush(heap, (ranks[pos], pos))
        return np.array(
            [token for token in tokens if token != _NO_TOKEN], np.int32
        ).tobytes()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(self._pair_keys(left, right))]

    @staticmethod
    def _pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (2**31 - 1) + right


def _to_bytes_list(array: pa.Array) -> list[bytes]:
    return array.to_numpy(zero_copy_only=False).tolist()
