"""Exact top-k inner-product search using block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each vector component is the weight of one term. The index splits the vectors into blocks in id order, and stores each
term's minimum and maximum per block. For a given query, these yield an upper bound on any score in the block. Blocks
are scored in descending order of upper bound, until the bound falls below the k-th best score.

Both sides are split into partitions of bounded size, and each task searches one index segment for one query batch.
Neither side is broadcast, and a task emits at most k rows per query. Each query first searches its *home* segment, the
one with its highest upper bound. The k-th score there becomes the pruning threshold (``floor``) for all other segments,
most of which contain no relevant vectors and could not establish a useful threshold on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reissue.llm.ragged import RaggedArray, concat_ranges
from reissue.operators.combine import broadcast_if_small
from reissue.session import checkpoint_frame

BLOCK_SIZE = 256
VECTORS_PER_SEGMENT = 32_768
QUERIES_PER_BATCH = 4_096

_BLOCKS_SCHEMA = (
    "vec_ids array<long>, weights array<long>, maxima array<long>, minima array<long>"
)
_BOUNDS_SCHEMA = "serial long, segment int, bound long"
_HITS_SCHEMA = "serial long, query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to integer ``weights`` as ``floor(scale * x)``.

    Drops rows with a null id, a null embedding, or any null or non-finite component.
    """
    components = F.col("embedding").cast("array<double>")
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & F.forall(components, lambda x: F.abs(x) < float("inf"))
    )
    weights = F.transform(components, lambda x: F.floor(x * scale))
    return valid_df.select(F.col("vec_id").cast("long"), weights).toDF(
        "vec_id", "weights"
    )


def build_index(vectors: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per block, with ``vec_ids``, row-major ``weights``, and per-term ``maxima`` and ``minima``."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = _to_padded_matrix(RaggedArray.from_lists(batch["weights"]))
            row_offsets = np.append(np.arange(0, len(batch), block_size), len(batch))
            stats_offsets = np.arange(len(row_offsets)) * matrix.shape[1]
            columns = {
                "vec_ids": RaggedArray(batch["vec_id"].to_numpy(), row_offsets),
                "weights": RaggedArray(matrix.ravel(), row_offsets * matrix.shape[1]),
                "maxima": RaggedArray(
                    np.maximum.reduceat(matrix, row_offsets[:-1]).ravel(), stats_offsets
                ),
                "minima": RaggedArray(
                    np.minimum.reduceat(matrix, row_offsets[:-1]).ravel(), stats_offsets
                ),
            }
            yield pa.record_batch(
                {name: array.to_lists() for name, array in columns.items()}
            )

    sort_keys = "vec_id", F.xxhash64("weights")
    partitioned_df = vectors.select("vec_id", "weights").repartitionByRange(*sort_keys)
    return partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        build_blocks, _BLOCKS_SCHEMA
    )


def search(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    skip_own_id: bool = False,
    vectors_per_segment: int = VECTORS_PER_SEGMENT,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the indexed vectors. Ties are broken by ascending ``vec_id``, and a query with
    fewer than ``k`` candidates returns all of them. Queries are deduplicated, but indexed vectors are not. The shorter
    of two vectors is zero-padded, and scores are clamped to 64 bits. If either input is empty, the result is empty.
    """
    blocks_df = checkpoint_frame(
        index.withColumn("serial", F.monotonically_increasing_id())
    )
    unique_queries_df = checkpoint_frame(
        queries.select("vec_id", "weights")
        .distinct()
        .withColumn("serial", F.monotonically_increasing_id())
    )
    n_segments = ceil(
        (blocks_df.agg(F.sum(F.size("vec_ids"))).first()[0] or 1) / vectors_per_segment
    )
    n_batches = F.lit(ceil((unique_queries_df.count() or 1) / queries_per_batch))
    blocks_df = blocks_df.withColumn("segment", F.pmod(F.hash("serial"), n_segments))
    all_segments = F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1)))

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        return SegmentSearch(batch, segment, k, skip_own_id).run()

    block_stats_df = blocks_df.drop("vec_ids", "weights")
    bounds_df = _apply_per_segment(
        unique_queries_df.withColumn("segment", all_segments),
        block_stats_df,
        n_batches,
        _max_upper_bounds,
        _BOUNDS_SCHEMA,
    )
    home_segments_df = bounds_df.groupBy("serial").agg(
        F.max(F.struct("bound", "segment"))["segment"].alias("segment")
    )
    unique_queries_df = checkpoint_frame(
        unique_queries_df.join(home_segments_df, "serial")
    )

    batch_counts_df = broadcast_if_small(
        unique_queries_df.groupBy("segment").agg(
            F.ceil(F.count("*") / queries_per_batch).alias("n_batches")
        )
    )
    first_pass_df = unique_queries_df.join(batch_counts_df, "segment").withColumn(
        "floor", F.lit(None).cast("long")
    )
    first_hits_df = checkpoint_frame(
        _apply_per_segment(
            first_pass_df,
            blocks_df.join(batch_counts_df, "segment"),
            F.col("n_batches"),
            search_segment,
            _HITS_SCHEMA,
        )
    )

    thresholds_df = first_hits_df.groupBy("serial").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    with_thresholds_df = unique_queries_df.withColumnRenamed("segment", "home").join(
        thresholds_df, "serial", "left"
    )
    second_pass_df = with_thresholds_df.withColumn("segment", all_segments).filter(
        "segment <> home"
    )
    return (
        first_hits_df.union(
            _apply_per_segment(
                second_pass_df, blocks_df, n_batches, search_segment, _HITS_SCHEMA
            )
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class SegmentSearch:
    """Top-k search of one segment for scores at or above each query's threshold (``floor``, null if unknown).

    ``n_scored`` counts the (query, block) pairs that were not pruned.
    """

    def __init__(self, queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool):
        self._queries, self._bounds = _weights_and_bounds(queries, blocks)
        self._serials = queries["serial"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._floors = queries["floor"].fill_null(_INT64_INFO.min + 1).to_numpy().copy()
        self._vec_ids = RaggedArray.from_lists(blocks["vec_ids"])
        self._forward = RaggedArray.from_lists(blocks["weights"])
        self._best_scores, self._best_ids = np.full(
            (2, len(queries), k), _INT64_INFO.min
        )
        self._skip_own_id = skip_own_id
        self.n_scored = 0

    def run(self) -> pa.Table:
        """Score each query's blocks in descending order of upper bound, and return its top-k hits.

        The number of blocks doubles at each step, so that many queries can be scored against a block at once.
        """
        block_ranks = np.argsort(np.argsort(-self._bounds, axis=1), axis=1)
        for step in range(len(self._vec_ids).bit_length()):
            is_candidate = (block_ranks + 1 >> step == 1) & (
                self._bounds >= self._floors[:, None]
            )
            if not is_candidate.any():
                break
            for block in np.flatnonzero(is_candidate.any(axis=0)):
                self._score(
                    np.flatnonzero(
                        is_candidate[:, block]
                        & (self._bounds[:, block] >= self._floors)
                    ),
                    block,
                )
        rows, _ = hit_indices = np.nonzero(self._best_scores >= self._floors[:, None])
        columns = (
            self._serials[rows],
            self._query_ids[rows],
            self._best_ids[hit_indices],
            self._best_scores[hit_indices],
        )
        return pa.table(list(columns), ["serial", "query_id", "vec_id", "score"])

    def _score(self, rows: np.ndarray, block: int) -> None:
        ids = self._vec_ids[block]
        vectors = self._forward[block].reshape(len(ids), -1)
        scores = _inner_products(self._queries[rows, : vectors.shape[1]], vectors)
        self.n_scored += len(rows)
        if self._skip_own_id:
            scores[self._query_ids[rows, None] == ids] = _INT64_INFO.min
        meets_threshold = scores.max(axis=1) >= self._floors[rows]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
        all_ids = np.hstack([self._best_ids[rows], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self._best_scores[rows], scores])
        top_k_indices = np.lexsort((all_ids, ~all_scores))[:, : self._best_ids.shape[1]]
        self._best_ids[rows] = np.take_along_axis(all_ids, top_k_indices, axis=1)
        self._best_scores[rows] = np.take_along_axis(all_scores, top_k_indices, axis=1)
        self._floors[rows] = np.maximum(self._floors[rows], self._best_scores[rows, -1])


def _apply_per_segment(
    queries: DataFrame,
    blocks: DataFrame,
    n_batches: Column,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Split each ``segment``'s queries into ``n_batches``, and apply ``func`` to each batch and a copy of the blocks."""
    n_batches = n_batches.cast("int")
    group_keys = ("segment", "batch")
    batched_df = queries.withColumn("batch", F.pmod(F.hash("serial"), n_batches))
    replicated_df = blocks.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), n_batches - 1))
    )
    return (
        batched_df.groupBy(*group_keys)
        .cogroup(replicated_df.groupBy(*group_keys))
        .applyInArrow(func, schema)
    )


def _max_upper_bounds(queries: pa.Table, blocks: pa.Table) -> pa.Table:
    max_bounds = _weights_and_bounds(queries, blocks)[1].max(
        axis=1, initial=_INT64_INFO.min
    )
    return queries.select(["serial", "segment"]).append_column(
        "bound", pa.array(max_bounds)
    )


def _weights_and_bounds(
    queries: pa.Table, blocks: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query weight matrix and the score upper bound per (query, block), from block minima and maxima."""
    arrays = [
        RaggedArray.from_lists(column)
        for column in (queries["weights"], blocks["maxima"], blocks["minima"])
    ]
    n_terms = max(array.sizes.max(initial=0) for array in arrays)
    weights, maxima, minima = (_to_padded_matrix(array, n_terms) for array in arrays)
    weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
    return weights, _inner_products(weights_by_sign, np.hstack([maxima, minima]))


def _to_padded_matrix(array: RaggedArray, min_width: int = 0) -> np.ndarray:
    matrix = np.zeros((len(array), array.sizes.max(initial=min_width)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(array)) * matrix.shape[1], array.sizes)
    ] = array.values
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows, clamped to 64 bits.

    Uses doubles when no partial sum can exceed 53 bits, and arbitrary-precision integers otherwise.
    """
    doubles = left.astype(float), right.astype(float)
    if (
        np.abs(doubles[0]).max(initial=0)
        * np.abs(doubles[1]).max(initial=0)
        * left.shape[1]
        < 2**53
    ):
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_INT64_INFO.max, _INT64_INFO.max
    ).astype(np.int64)
