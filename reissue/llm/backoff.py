"""Compute Stupid Backoff scores (Brants et al., EMNLP 2007) from distributed n-gram count tables.

The plan is relational: explode the documents into n-grams, aggregate them into a hash-partitioned count table, join
the exploded n-grams to that table, and sum the scores per document.

One Spark row per n-gram would make the shuffle many times larger than the corpus. Instead, documents are batched into
*chunks*, n-grams are pre-aggregated per chunk, and those in the same *shard* of the table are shuffled as one row of
sorted, delta-encoded hashes. The join returns only the counts, in the same order. An n-gram's key is its shard plus
``_KEY_BITS`` more bits of its hash, so about one lookup in a million returns a wrong count due to a hash collision.

Frequent words occur in every chunk and cause skew, so chunks are salted into buckets called *lanes*. Each lane
pre-aggregates its n-grams, in shards widened by a factor of the lane count, and receives only the table entries it
needs. This bounds task size and keeps rows densely packed regardless of the shard count. A single-lane corpus skips
this extra stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import slice_batches
from reissue.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges, run_bounds
from reissue.llm.varints import pack_sparse, pack_varints, unpack_sparse, unpack_varints
from reissue.llm.words import TokenizedTexts, ngram_hashes, factorize_pairs
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

_KEY_BITS = 40
# The low bytes of the delta between consecutive keys are effectively random, so they are stored uncompressed.
_RAW_BYTES = 3
_COUNTS_SCHEMA = (
    "shard long, lane long, step_heads binary, step_tails binary, repeats binary"
)
_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, n_matched array<long>"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the amount of data per task. They do not affect the scores."""

    chunk_bytes: int = 2**22
    grams_per_shard: int = 2**21
    chunks_per_lane: int = 2**14


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams up to ``order`` in a corpus of ``n_words`` words. ``table`` has one row per shard."""

    table: DataFrame
    order: int
    shard_bits: int
    n_words: int


def count_ngrams(
    corpus: DataFrame, order: int = NGRAM_ORDER, layout: TaskLimits = TaskLimits()
) -> NgramCounts:
    """Count the n-grams in a corpus after lowercasing A-Z. N-grams never cross document boundaries."""
    chunks = _ChunkedCorpus(corpus, layout)
    shard_bits = chunks.shard_bits(order)
    counts_df = chunks.summed(chunks.exploded(order, shard_bits), min_count=1)
    return NgramCounts(checkpoint_frame(counts_df), order, shard_bits, chunks.n_words)


def score_documents(
    docs: DataFrame, counts: NgramCounts, layout: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, total ``log10_score``, ``n_matched`` and ``perplexity`` for each row of ``docs``.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
    ``BACKOFF_FACTOR`` for each dropped context word. Out-of-vocabulary words get a pseudocount of ``BACKOFF_FACTOR``.
    ``n_matched[n]`` is the number of words whose longest match has length ``n``.

    Null or blank text gets a score of 0 and a null perplexity. Duplicate rows and rows with a null ``doc_id`` are
    scored normally, texts are never truncated, and empty input produces empty output.
    """
    chunks = _ChunkedCorpus(docs, layout)
    return chunks.scored(
        chunks.exploded(counts.order, counts.shard_bits), counts, leave_own_out=False
    )


def score_leave_one_out(
    docs: DataFrame, order: int = NGRAM_ORDER, layout: TaskLimits = TaskLimits()
) -> DataFrame:
    """Score each row as in ``score_documents``, using counts from all other rows, including its duplicates."""
    chunks = _ChunkedCorpus(docs, layout)
    shard_bits = chunks.shard_bits(order)
    ngrams_df = chunks.exploded(order, shard_bits)
    # Singleton n-grams can be pruned: their leave-one-out count is zero for the only document that looks them up.
    counts = NgramCounts(
        chunks.summed(ngrams_df, min_count=2), order, shard_bits, chunks.n_words
    )
    return chunks.scored(ngrams_df, counts, leave_own_out=True)


class _ChunkedCorpus:
    """A corpus split into numbered, compressed chunks, checkpointed so that task retries see the same chunks."""

    def __init__(self, docs: DataFrame, layout: TaskLimits):
        def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(_pack_chunk, slice_batches(batches, layout.chunk_bytes))

        texts_df = docs.select(F.col("doc_id").cast("long"), "text").toDF(
            "doc_id", "text"
        )
        chunks_df = texts_df.mapInArrow(
            pack_chunks,
            "doc_ids array<long>, sizes array<long>, texts binary, n_words long",
        )
        self._rows = checkpoint_frame(
            chunks_df.withColumn("chunk", F.monotonically_increasing_id())
        )
        n_chunks, self.n_words = self._rows.agg(
            F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))
        ).first()
        self._lane_bits = (n_chunks // layout.chunks_per_lane).bit_length()
        self._layout = layout

    def shard_bits(self, order: int) -> int:
        return min(
            (order * self.n_words // self._layout.grams_per_shard).bit_length(),
            63 - _KEY_BITS,
        )

    def exploded(self, order: int, shard_bits: int) -> DataFrame:
        """Return each chunk's distinct n-grams and their counts, partitioned by lane and widened shard."""
        lane_bits = self._lane_bits

        def count_chunk_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (row for batch in batches for row in batch.to_struct_array()):
                keys = np.concatenate(
                    [ngrams.values for ngrams in _hash_ngrams(chunk, order, shard_bits)]
                )
                rows = _pack_counts(
                    *np.unique(keys, return_counts=True),
                    chunk["lane"].as_py(),
                    lane_bits,
                )
                yield rows.append_column("chunk", pa.repeat(chunk["chunk"], len(rows)))

        salted_df = self._rows.withColumn(
            "lane", F.pmod(F.xxhash64("chunk"), 2**lane_bits)
        )
        return salted_df.mapInArrow(
            count_chunk_ngrams, f"{_COUNTS_SCHEMA}, chunk long"
        ).repartition("shard", "lane")

    def summed(self, ngrams_df: DataFrame, min_count: int) -> DataFrame:
        """Aggregate exploded n-grams into a global count table, with all rows in lane 0."""
        if self._lane_bits:
            ngrams_df = _sum_counts_by_lane(ngrams_df).withColumn(
                "lane", F.lit(0).cast("long")
            )
        return _sum_counts_by_lane(ngrams_df, min_count)

    def scored(
        self, ngrams_df: DataFrame, counts: NgramCounts, leave_own_out: bool
    ) -> DataFrame:
        order = counts.order
        shard_bits = counts.shard_bits
        n_words = counts.n_words

        def score_group(chunk_rows: pa.Table, lookups: pa.Table) -> pa.Table:
            chunk = chunk_rows.to_struct_array()[0]
            corpus_counts = unpack_sparse(lookups.sort_by("shard")["counts"]).values
            scores = _score_chunk(
                _hash_ngrams(chunk, order, shard_bits),
                corpus_counts,
                n_words,
                leave_own_out,
            )
            return pa.table({"doc_id": chunk["doc_ids"].values, **scores})

        cogrouped = ngrams_df.groupBy("shard", "lane").cogroup(
            self._per_lane(counts.table, ngrams_df).groupBy("shard", "lane")
        )
        lookups_df = checkpoint_and_free_shuffles(
            cogrouped.applyInArrow(
                _look_up_shard_counts, "asker long, shard long, counts binary"
            )
        )
        scores_df = (
            self._rows.groupBy("chunk")
            .cogroup(lookups_df.groupBy("asker"))
            .applyInArrow(score_group, _SCORES_SCHEMA)
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
        )

    def _per_lane(self, counts_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
        """Return, for each lane, the count table entries for the n-grams in that lane."""
        lane_bits = self._lane_bits
        if not lane_bits:
            return counts_df

        def look_up_lane_counts(requests: pa.Table, count_table: pa.Table) -> pa.Table:
            keys = _unpack_keys(requests)
            counts = _get_key_counts(keys.values, count_table)
            lanes = requests["lane"].to_numpy()[keys.owners]
            is_known = counts > 0
            return pa.Table.from_batches(
                [
                    _pack_counts(
                        keys.values[is_known],
                        counts[is_known],
                        lanes[is_known],
                        lane_bits,
                    )
                ]
            )

        return (
            _sum_counts_by_lane(ngrams_df)
            .groupBy("shard")
            .cogroup(counts_df.groupBy("shard"))
            .applyInArrow(look_up_lane_counts, _COUNTS_SCHEMA)
        )


def _sum_counts_by_lane(ngrams_df: DataFrame, min_count: int = 1) -> DataFrame:
    def sum_counts(rows: pa.Table) -> pa.Table:
        keys, counts = _unpack_sorted_counts(rows)
        key_bounds = run_bounds(keys)
        totals = RaggedArray(counts, key_bounds).sums()
        frequent = np.flatnonzero(totals >= min_count)
        return pa.Table.from_batches(
            [
                _pack_counts(
                    keys[key_bounds[frequent]],
                    totals[frequent],
                    rows["lane"][0].as_py(),
                )
            ]
        )

    return ngrams_df.groupBy("shard", "lane").applyInArrow(sum_counts, _COUNTS_SCHEMA)


def _pack_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = RaggedArray.from_binary(docs["text"])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "sizes": [texts.sizes],
            "texts": [pa.Codec("zstd", 3).compress(texts.values, asbytes=True)],
            "n_words": [len(TokenizedTexts.of(texts).starts)],
        }
    )


def _hash_ngrams(
    chunk: pa.StructScalar, order: int, shard_bits: int
) -> list[RaggedArray]:
    """Return each document's n-gram keys for every n from 1 to ``order``. A key's high bits identify its shard."""
    bounds = sizes_to_bounds(chunk["sizes"].values.to_numpy())
    text_bytes = pa.decompress(chunk["texts"].as_buffer(), bounds[-1], "zstd")
    word_hashes = TokenizedTexts.of(
        RaggedArray(np.frombuffer(text_bytes, np.uint8), bounds)
    ).hashes()
    hashes_by_order = (ngram_hashes(word_hashes, n) for n in range(1, order + 1))
    return [
        RaggedArray(
            (hashes.values >> 64 - shard_bits - _KEY_BITS).view(np.int64), hashes.bounds
        )
        for hashes in hashes_by_order
    ]


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, lanes: np.ndarray | int, shard_shift: int = 0
) -> pa.RecordBatch:
    """Pack delta-encoded keys and their counts into one row per lane and shard.

    Keys must be sorted within each lane. ``shard_shift`` widens each shard's key range by that many bits.
    """
    shards = keys >> _KEY_BITS >> shard_shift
    lanes = np.broadcast_to(lanes, keys.shape)
    bounds = run_bounds(lanes, shards)
    starts = bounds[:-1]
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    low_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_RAW_BYTES]
    return pa.record_batch(
        {
            "shard": shards[starts],
            "lane": lanes[starts],
            "step_heads": pack_varints(RaggedArray(deltas >> 8 * _RAW_BYTES, bounds)),
            "step_tails": RaggedArray(
                low_bytes.ravel(), bounds * _RAW_BYTES
            ).to_binary(),
            "repeats": pack_sparse(RaggedArray(counts - 1, bounds)),
        }
    )


def _unpack_keys(rows: pa.Table) -> RaggedArray:
    high_bits = unpack_varints(rows["step_heads"])
    low_bytes = RaggedArray.from_binary(rows["step_tails"]).values
    deltas = RaggedArray(
        (high_bits.values << 8 * _RAW_BYTES).astype("<i8"), high_bits.bounds
    )
    deltas.values.view(np.uint8).reshape(-1, 8)[:, :_RAW_BYTES] = low_bytes.reshape(
        -1, _RAW_BYTES
    )
    # Each row's first delta is relative to zero. Rebase it on the last key of the previous row.
    deltas.values[deltas.bounds[1:-1]] -= deltas.sums()[:-1]
    return RaggedArray(np.cumsum(deltas.values), deltas.bounds)


def _unpack_sorted_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode all rows into sorted keys and their corresponding counts."""
    keys = _unpack_keys(rows).values
    sort_indices = np.argsort(keys)
    return keys[sort_indices], unpack_sparse(rows["repeats"]).values[sort_indices] + 1


def _get_key_counts(keys: np.ndarray, count_table: pa.Table) -> np.ndarray:
    table_keys, counts = _unpack_sorted_counts(count_table)
    indices = np.searchsorted(table_keys, keys)
    return np.append(counts, 0)[indices] * (np.append(table_keys, -1)[indices] == keys)


def _look_up_shard_counts(requests: pa.Table, count_table: pa.Table) -> pa.Table:
    keys = _unpack_keys(requests)
    counts = pack_sparse(
        RaggedArray(_get_key_counts(keys.values, count_table), keys.bounds)
    )
    return pa.table(
        {"asker": requests["chunk"], "shard": requests["shard"], "counts": counts}
    )


def _score_chunk(
    ngrams: list[RaggedArray],
    corpus_counts: np.ndarray,
    n_corpus_words: int,
    leave_own_out: bool,
) -> dict:
    """Score a chunk's documents. ``corpus_counts`` holds the count for each of its distinct keys, in key order."""
    words, order = ngrams[0], len(ngrams)
    doc_indices = words.owners
    positions = concat_ranges(np.zeros(len(words), np.int64), words.sizes)
    codes = np.unique(
        np.concatenate([keys.values for keys in ngrams]), return_inverse=True
    )[1]
    codes_by_order = RaggedArray(
        codes, sizes_to_bounds([len(keys.values) for keys in ngrams])
    )

    context_counts = np.maximum(n_corpus_words - leave_own_out * words.sizes, 1)[
        doc_indices
    ]
    frequencies = BACKOFF_FACTOR / context_counts
    match_lengths = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        end_indices = np.flatnonzero(positions >= n - 1)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[end_indices] = corpus_counts[codes_by_order[n - 1]]
        if leave_own_out:
            doc_ngram_codes = factorize_pairs(
                doc_indices[end_indices], codes_by_order[n - 1]
            )
            counts[end_indices] -= np.bincount(doc_ngram_codes)[doc_ngram_codes]
        matches = np.flatnonzero((counts > 0) & (context_counts >= counts))
        frequencies[matches], match_lengths[matches] = (
            counts[matches] / context_counts[matches],
            n,
        )
        context_counts = np.roll(counts, 1)

    n_backoffs = np.minimum(positions + 1, order) - np.maximum(match_lengths, 1)
    n_matched = np.bincount(
        doc_indices * (order + 1) + match_lengths, minlength=len(words) * (order + 1)
    )
    return {
        "n_words": words.sizes,
        "log10_score": RaggedArray(
            np.log10(frequencies) + n_backoffs * log10(BACKOFF_FACTOR), words.bounds
        ).sums(),
        "n_matched": RaggedArray(
            n_matched, np.arange(len(words) + 1) * (order + 1)
        ).to_lists(),
    }
