"""Compute exact connected components of similar sets from candidate buckets, without materialising all pairs.

Two sets in the same bucket must end up in the same component if they meet the similarity threshold. This doesn't
require a row per pair, because pairs that are already connected can be skipped:

1. Sets that share buckets are partitioned into *blocks* of bounded size. Each block compares all its sets with one
   matrix product and emits only edges that connect separate components.
2. Each set also *probes* the blocks of two candidate neighbours, which connects the blocks of a large cluster.
3. If a bucket still spans several components, sets in the smaller components probe every block that contains a
   larger one. This resolves all remaining pairs.

The cost is therefore linear for a near-duplicate cluster of any size. A set has to probe all of a cluster's blocks
only if it shares a bucket with the cluster but falls below the threshold. Each comparison is limited to one block
(the build side) and a block-sized batch of probes (the probe side).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import DOC_KEY
from reissue.llm.minhash import FINGERPRINT_COLUMNS
from reissue.llm.ragged import RaggedArray, run_bounds
from reissue.operators.combine import broadcast_if_small, look_up
from reissue.operators.components import connected_components
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles

SETS_PER_BLOCK = 512

# A set uses one slot of its block's capacity per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024
_COLUMNS_AT_ONCE = 2048
_GROUP_KEYS = ("block", "sitting", "visiting")


def deduplicate_sets(profiles: DataFrame, *order_by: str) -> DataFrame:
    """Return one ``item`` per fingerprint, with the row count in ``copies`` and the columns of the first row.

    Duplicates are ordered by the ``order_by`` columns.
    """
    other_columns = [
        name
        for name in profiles.columns
        if name not in (*FINGERPRINT_COLUMNS, *order_by)
    ]
    first_row = F.min(
        F.struct(F.isnull(order_by[0]).alias("unnamed"), *order_by, *other_columns)
    ).alias("first")
    distinct_sets = profiles.groupBy(*FINGERPRINT_COLUMNS).agg(
        first_row, F.count("*").alias("copies")
    )
    item_id = F.monotonically_increasing_id().alias("item")
    return checkpoint_and_free_shuffles(
        distinct_sets.select(item_id, *FINGERPRINT_COLUMNS, "copies", "first.*")
    )


def find_similarity_components(
    members: DataFrame,
    with_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``component`` of each ``item`` whose Jaccard similarity with another is at least ``threshold``.

    ``members`` has one row per ``item`` and ``bucket``, with the item's ``n_shingles``, the bucket's ``anchor`` item,
    a ``partner`` from the same bucket and their ``closeness``. Only the buckets determine what is compared; the other
    columns are optimisation hints. ``with_shingles`` maps a DataFrame of items to one of ``item`` and ``shingles``.
    """
    assignments = checkpoint_frame(_assign_blocks(members, sets_per_block))
    blocks = assignments.select("item", "block")
    sets = checkpoint_and_free_shuffles(
        with_shingles(assignments.select("item")).join(blocks, "item")
    )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def find_edges(probes: DataFrame, among_hosts: bool) -> DataFrame:
        rows = _build_comparison_batches(sets, probes, sets_per_block, among_hosts)
        sorted_rows = rows.repartition("block", "sitting").sortWithinPartitions(
            *_GROUP_KEYS, "item"
        )
        return checkpoint_and_free_shuffles(
            sorted_rows.mapInArrow(
                partial(_compare_blocks, threshold_ratio, among_hosts),
                "item long, other long",
            )
        )

    neighbours = assignments.withColumnRenamed("block", "own_block").withColumn(
        "partner", F.explode("partners")
    )
    cross_block = neighbours.join(blocks.toDF("partner", "block"), "partner").filter(
        "block <> own_block"
    )
    initial_probes = checkpoint_frame(
        cross_block.select("item", "n_shingles", "block").distinct()
    )
    components = connected_components(
        find_edges(initial_probes, among_hosts=True)
    ).toDF("item", "component")

    remaining_probes = checkpoint_frame(
        _find_unresolved_probes(members, blocks, components)
    )
    return (
        components
        if remaining_probes.isEmpty()
        else _merged(components, find_edges(remaining_probes, among_hosts=False))
    )


def get_canonical_documents(items: DataFrame, components: DataFrame) -> DataFrame:
    """Map each fingerprint with exact or near duplicates to the ``DOC_KEY`` of its component's ``first`` document."""
    duplicates = items.join(components, "item", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    sort_key = F.struct("unnamed", *DOC_KEY).alias("origin")
    duplicates = checkpoint_frame(
        duplicates.select(
            *FINGERPRINT_COLUMNS,
            F.coalesce("component", "item").alias("component"),
            sort_key,
        )
    )
    canonical_docs = duplicates.groupBy("component").agg(
        F.min("origin").dropFields("unnamed").alias("first")
    )
    return look_up(duplicates, canonical_docs, ["component"]).select(
        *FINGERPRINT_COLUMNS, "first"
    )


def _assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Group items by their minimum bucket anchor (``home``) and hash-partition each group into blocks by size."""
    closeness = F.when(F.col("partner") != F.col("item"), F.col("closeness"))
    items = members.groupBy("item", "n_shingles").agg(
        F.min("anchor").alias("home"),
        # The nearest neighbour is the most likely match; the farthest helps connect beyond a dense clique.
        F.array(F.max_by("partner", closeness), F.min_by("partner", closeness)).alias(
            "partners"
        ),
    )
    items = checkpoint_frame(items)
    block_counts = items.groupBy("home").agg(_n_parts(sets_per_block).alias("n_blocks"))
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("item"), "n_blocks"))
    return look_up(items, block_counts, ["home"]).select(
        "item", "n_shingles", block_id.alias("block"), "partners"
    )


def _n_parts(sets_per_block: int) -> Column:
    return F.ceil(
        F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)) / sets_per_block
    )


def _build_comparison_batches(
    sets: DataFrame, probes: DataFrame, sets_per_block: int, include_all_blocks: bool
) -> DataFrame:
    """Split each block's probes into bounded batches (``sitting``) and replicate the block's own sets to each batch."""
    batch_counts = broadcast_if_small(
        probes.groupBy("block").agg(_n_parts(sets_per_block).alias("n_sittings"))
    )
    batch_index = F.explode(
        F.sequence(F.lit(0), F.coalesce("n_sittings", F.lit(1)) - 1)
    )
    build_side = sets.join(
        batch_counts, "block", "left" if include_all_blocks else "inner"
    )
    probe_side = probes.join(batch_counts, "block").join(sets.drop("block"), "item")
    return (
        build_side.select("block", batch_index, F.lit(0), "item", "shingles")
        .union(
            probe_side.select(
                "block",
                F.pmod(F.hash("item"), "n_sittings"),
                F.lit(1),
                "item",
                "shingles",
            )
        )
        .toDF(*_GROUP_KEYS, "item", "shingles")
    )


def _find_unresolved_probes(
    members: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    sizes = components.groupBy("component").count()
    component_rank = F.struct(
        F.coalesce("count", F.lit(1)), F.coalesce("component", "item")
    ).alias("standing")
    items = blocks.join(
        look_up(components, sizes, ["component"]), "item", "left"
    ).select("item", "block", component_rank)
    ranked_members = checkpoint_and_free_shuffles(
        members.select("bucket", "item", "n_shingles").join(items, "item")
    )
    block_ranks = ranked_members.groupBy("bucket", "block").agg(
        F.max("standing").alias("host_standing")
    )
    bucket_stats = block_ranks.groupBy("bucket").agg(
        F.max("host_standing").alias("highest"), F.count("*").alias("n_blocks")
    )
    return (
        look_up(
            ranked_members.withColumnRenamed("block", "own_block"),
            bucket_stats.filter("n_blocks > 1"),
            ["bucket"],
        )
        .filter("standing < highest")
        .join(block_ranks, "bucket")
        .filter("standing < host_standing AND block <> own_block")
        .select("item", "n_shingles", "block")
        .distinct()
    )


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by new ``edges``. Items without a component are treated as singletons."""
    for endpoint in ("item", "other"):
        joined = edges.join(components.toDF(endpoint, "component"), endpoint, "left")
        edges = joined.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    label_mapping = connected_components(edges).toDF("component", "later")
    relabelled = components.join(label_mapping, "component", "left").select(
        "item", F.coalesce("later", "component")
    )
    return checkpoint_frame(
        relabelled.union(label_mapping.join(components, "component", "left_anti")).toDF(
            "item", "component"
        )
    )


def _compare_blocks(
    threshold: Fraction, among_hosts: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between similar sets. Input must be sorted by block and comparison batch, build side first."""
    for (_, batch_index, is_probe), group in groupby(
        _iter_groups(batches), itemgetter(0)
    ):
        sets = _ShingleSets(pa.concat_batches([chunk for _, chunk in group]))
        if not is_probe:
            block = _ComparisonBlock(sets, threshold)
        if (is_probe or (among_hosts and batch_index == 0)) and (
            edges := list(block.new_links(sets))
        ):
            yield pa.record_batch(list(np.array(edges).T), ["item", "other"])


def _iter_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _GROUP_KEYS]
        for start, end in pairwise(run_bounds(*keys)):
            yield [key[start] for key in keys], batch[start:end]


class _ShingleSets:
    """The sorted shingles of a batch, each paired with the index of its source row."""

    def __init__(self, rows: pa.RecordBatch):
        sets = RaggedArray.from_binary(rows["shingles"], np.uint64)
        order = np.argsort(sets.values)
        self.items = rows["item"].to_numpy()
        self.sizes = sets.sizes
        self.shingles = sets.values[order]
        self.owners = sets.owners[order]

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the set-by-shingle incidence matrix for the sorted shingles in ``columns``."""
        in_range = slice(
            np.searchsorted(self.shingles, columns[0]),
            np.searchsorted(self.shingles, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, self.shingles[in_range])
        is_present = columns[column_indices] == self.shingles[in_range]
        matrix = np.zeros((len(self.items), len(columns)), np.float32)
        matrix[self.owners[in_range][is_present], column_indices[is_present]] = 1
        return matrix


class _ComparisonBlock:
    def __init__(self, build_sets: _ShingleSets, threshold: Fraction):
        self._hosts = build_sets
        self._threshold = threshold
        self._roots = build_sets.items.copy()

    def new_links(self, probe_sets: _ShingleSets) -> Iterator[tuple[int, int]]:
        """Yield one edge from each probe set to each build-side component that contains a similar set."""
        intersection_sizes = self._intersections(probe_sets)
        union_sizes = probe_sets.sizes[:, None] + self._hosts.sizes - intersection_sizes
        is_similar = (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        for probe_index in np.flatnonzero(is_similar.any(axis=1)):
            roots = np.unique(self._roots[is_similar[probe_index]])
            if len(roots) > 1:
                self._roots[np.isin(self._roots, roots)] = roots[0]
            yield from (
                (probe_sets.items[probe_index], root)
                for root in roots
                if root != probe_sets.items[probe_index]
            )

    def _intersections(self, probe_sets: _ShingleSets) -> np.ndarray:
        build_sets = self._hosts
        if probe_sets is build_sets:
            shared = build_sets.shingles[1:][
                build_sets.shingles[1:] == build_sets.shingles[:-1]
            ]
        else:
            nearest = build_sets.shingles.take(
                np.searchsorted(build_sets.shingles, probe_sets.shingles), mode="clip"
            )
            shared = nearest[nearest == probe_sets.shingles]
        shared = shared[run_bounds(shared)[:-1]]
        intersection_sizes = np.zeros(
            (len(probe_sets.items), len(build_sets.items)), np.int64
        )
        for start in range(0, len(shared), _COLUMNS_AT_ONCE):
            columns = shared[start : start + _COLUMNS_AT_ONCE]
            intersection_sizes += (
                probe_sets.incidence(columns) @ build_sets.incidence(columns).T
            ).astype(np.int64)
        if probe_sets is build_sets:
            np.fill_diagonal(intersection_sizes, build_sets.sizes)
        return intersection_sizes
