"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is stored as a sorted list of the documents' MinHash signatures. A *region* is an LSH bucket: a range of
leaves that share their first ``MIN_DEPTH`` hash values. Large regions are split on longer prefixes until their subtrees
are small. A document is first compared with the candidates that share its longest prefixes: the members of its subtrees
and its neighbours in sort order. The search falls back to the whole region only if that leaves the region disconnected.
Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import (
    DOC_KEY,
    select_with_doc_key,
    apply_text_udf,
    with_findings,
    join_texts,
)
from reissue.llm.linking import (
    SETS_PER_BLOCK,
    deduplicate_sets,
    get_canonical_documents,
    find_similarity_components,
)
from reissue.llm.minhash import (
    FINGERPRINT_COLUMNS,
    compute_band_keys,
    bands_needed,
    compute_fingerprints,
    build_shingle_sets,
    compute_signatures,
)
from reissue.llm.ragged import RaggedArray, run_bounds, make_struct_array
from reissue.llm.words import TokenizedTexts, mix64
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles

MIN_DEPTH, MAX_DEPTH = 5, 8

# Determines the number of trees: a pair exactly at the threshold shares no region with at most this probability.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_PROFILE_SCHEMA = "n_shingles long, set_high long, set_low long, regions array<long>, branches array<int>"
_MEMBERS_SCHEMA = (
    "bucket long, item long, n_shingles long, anchor long, partner long, closeness long"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity, ignoring ASCII case.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``)
    and ``kept`` (whether the two IDs are equal). ``threshold`` is inclusive. A text with fewer than ``shingle_words``
    words yields a single shingle, and a text that is null or has no words forms a singleton component.
    Rows with the same ``doc_id`` are each clustered by their own text. A null ``doc_id`` sorts last.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, threshold, sets_per_block)
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.equal_null("doc_id", "first.doc_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` component, even if that row has exact duplicates."""
    is_first = F.equal_null(F.struct(*DOC_KEY), "first").alias("is_first")
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, threshold, sets_per_block)
        .groupBy(*DOC_KEY, is_first)
        .count()
    )
    duplicate_keys = checkpoint_frame(
        key_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    deduplicated = with_findings(docs, duplicate_keys, "left_anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            with_findings(docs, repeated_canonical_keys, "left_semi").dropDuplicates(
                DOC_KEY
            )
        )
    return deduplicated.select("row.*")


def subtree_bounds(
    regions: np.ndarray, branches: np.ndarray, max_leaves: int
) -> np.ndarray:
    """Return subtree boundaries, splitting sorted leaves until each subtree fits ``max_leaves`` or reaches ``MAX_DEPTH``."""
    bounds = run_bounds(regions)
    for height in reversed(range(MAX_DEPTH - MIN_DEPTH)):
        sizes = np.diff(bounds)
        child_starts = run_bounds(regions, branches >> 8 * height)[:-1]
        bounds = np.union1d(
            bounds, child_starts[np.repeat(sizes > max_leaves, sizes)[child_starts]]
        )
    return bounds


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, sets_per_block: int
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and ``n_shingles``, with the key of its canonical document in ``first``."""
    n_trees = bands_needed(threshold, MIN_DEPTH, MAX_FALSE_NEGATIVE_RATE)

    def shingle_texts(texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(
            TokenizedTexts.of(RaggedArray.from_binary(texts)).hashes(), shingle_words
        )

    def load_shingles(item_ids: DataFrame) -> DataFrame:
        doc_keys = checkpoint_frame(
            items.join(item_ids, "item").select("item", *DOC_KEY)
        )
        shingles = apply_text_udf(
            lambda texts: shingle_texts(texts).to_binary(), "binary"
        )
        return (
            join_texts(doc_keys, docs)
            .dropDuplicates(["item"])
            .select("item", shingles.alias("shingles"))
        )

    profile = apply_text_udf(
        lambda texts: _build_lsh_profile(shingle_texts(texts), n_trees), _PROFILE_SCHEMA
    )
    profiles = checkpoint_frame(
        select_with_doc_key(docs, profile.alias("profile")).select(
            *DOC_KEY, "profile.*"
        )
    )
    items = deduplicate_sets(profiles.filter("n_shingles > 0"), *DOC_KEY)
    members = checkpoint_and_free_shuffles(
        _build_region_members(items, max_leaves=sets_per_block)
    )
    components = find_similarity_components(
        members, load_shingles, threshold, sets_per_block
    )
    grouped = profiles.join(
        get_canonical_documents(items, components), FINGERPRINT_COLUMNS, "left"
    )
    return grouped.select(
        *DOC_KEY, "n_shingles", F.coalesce("first", F.struct(*DOC_KEY)).alias("first")
    )


def _build_lsh_profile(shingle_sets: RaggedArray, n_trees: int) -> pa.Array:
    """Build each set's LSH profile. Per tree, the region hashes the signature prefix and the branch packs a byte per remaining value."""
    signatures = compute_signatures(shingle_sets, n_trees, MAX_DEPTH)
    branches = sum(
        (mix64(row) & 0xFF) << 8 * height
        for height, row in enumerate(signatures[MIN_DEPTH:])
    )
    set_bounds = np.arange(len(shingle_sets) + 1) * n_trees
    return make_struct_array(
        n_shingles=shingle_sets.sizes,
        **compute_fingerprints(shingle_sets),
        regions=RaggedArray(
            compute_band_keys(signatures[:MIN_DEPTH]).ravel(), set_bounds
        ).to_lists(),
        branches=RaggedArray(branches.astype(np.int32).ravel(), set_bounds).to_lists(),
    )


def _build_region_members(items: DataFrame, max_leaves: int) -> DataFrame:
    """Build region membership rows with one sort over all trees. Range partitioning spreads large regions across partitions."""
    leaves = items.select(
        F.inline(F.arrays_zip("regions", "branches")), "item", "n_shingles"
    )
    sort_keys = "regions", "branches", "item"
    sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_leaves.mapInArrow(
        partial(_find_leaf_neighbours, max_leaves), _MEMBERS_SCHEMA
    )


def _find_leaf_neighbours(
    max_leaves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves of non-singleton regions, each with its predecessor and their common prefix length.

    A leaf's anchor is the smallest item ID in its subtree. The first and last regions of a batch may continue in
    other batches, so their leaves are always emitted.
    """
    for batch in filter(len, batches):
        regions, branches, items, sizes = (
            column.to_numpy() for column in batch.columns
        )
        bounds = run_bounds(regions)
        subtrees = subtree_bounds(regions, branches, max_leaves)
        starts, counts = bounds[:-1], np.diff(bounds)
        previous = np.arange(len(batch)) - 1
        previous[starts] = bounds[1:] - 1
        branch_diff = branches ^ branches[previous]
        is_shared = counts > 1
        is_shared[[0, -1]] = True
        yield pa.record_batch(
            {
                "bucket": regions,
                "item": items,
                "n_shingles": sizes,
                "anchor": np.repeat(
                    np.minimum.reduceat(items, subtrees[:-1]), np.diff(subtrees)
                ),
                "partner": items[previous],
                "closeness": MIN_DEPTH
                + sum(
                    branch_diff >> 8 * height == 0
                    for height in range(MAX_DEPTH - MIN_DEPTH)
                ),
            }
        ).filter(np.repeat(is_shared, counts))
