"""Near-duplicate paragraph detection across documents using MinHash LSH banding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import (
    DOC_KEY,
    select_with_doc_key,
    apply_text_udf,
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
from reissue.llm.ragged import RaggedArray, make_struct_list_array
from reissue.llm.words import TokenizedTexts
from reissue.operators.combine import broadcast_if_small
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles

MAX_FALSE_NEGATIVE_RATE = 1e-3
MAX_HASHES = 64

_PROFILES_SCHEMA = "array<struct<start: int, end: int, n_shingles: long, set_high: long, set_low: long, buckets: array<long>>>"


def tune_bands(
    threshold: float,
    false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
    max_hashes: int = MAX_HASHES,
) -> tuple[int, int]:
    """Return the band count and rows per band that meet ``false_negative_rate`` for pairs at the threshold.

    More rows per band mean fewer false positives, so this uses as many as ``max_hashes`` allows, and at least one.
    """
    n_rows = 1
    while (n_rows + 1) * bands_needed(
        threshold, n_rows + 1, false_negative_rate
    ) <= max_hashes:
        n_rows += 1
    return bands_needed(threshold, n_rows, false_negative_rate), n_rows


def find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int,
    shingle_words: int,
    threshold: float,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``DOC_KEY`` and word range ``[start, end)`` of each duplicate paragraph to remove.

    A paragraph is a line of at least ``min_words`` words. Paragraphs that share an LSH bucket are compared by the exact
    Jaccard similarity of their shingles. In each connected component, only the first document's paragraphs are kept.
    """
    n_bands, n_rows = tune_bands(threshold)

    def build_profiles(texts: pa.Array) -> pa.Array:
        paragraphs = _Paragraphs(texts, min_words)
        shingle_sets = build_shingle_sets(paragraphs.words, shingle_words)
        buckets = RaggedArray(
            compute_band_keys(
                compute_signatures(shingle_sets, n_bands, n_rows)
            ).ravel(),
            np.arange(len(shingle_sets) + 1) * n_bands,
        )
        return make_struct_list_array(
            paragraphs.starts.bounds,
            start=paragraphs.starts.values,
            end=paragraphs.starts.values + paragraphs.words.sizes.astype(np.int32),
            n_shingles=shingle_sets.sizes,
            **compute_fingerprints(shingle_sets),
            buckets=buckets.to_lists(),
        )

    def shingle_paragraphs(texts: pa.Array, starts: pa.Array) -> pa.Array:
        paragraph_starts = RaggedArray.from_lists(starts)
        shingle_sets = build_shingle_sets(
            _Paragraphs(texts, min_words).words_from(paragraph_starts), shingle_words
        )
        return pa.ListArray.from_arrays(
            paragraph_starts.bounds.astype(np.int32), shingle_sets.to_binary()
        )

    def load_shingles(item_ids: DataFrame) -> DataFrame:
        item_starts = F.collect_list(F.struct("item", "start")).alias("wanted")
        items_by_doc = checkpoint_frame(
            items.join(item_ids, "item").groupBy(*DOC_KEY).agg(item_starts)
        )
        shingles = apply_text_udf(
            shingle_paragraphs, "array<binary>", starts=F.col("wanted.start")
        )
        texts = join_texts(items_by_doc, docs, weight=F.size("wanted"))
        shingles_by_doc = texts.select(
            F.col("wanted.item").alias("item"), shingles.alias("shingles")
        )
        return shingles_by_doc.select(
            F.inline(F.arrays_zip("item", "shingles"))
        ).dropDuplicates(["item"])

    profiles_by_doc = select_with_doc_key(
        docs, apply_text_udf(build_profiles, _PROFILES_SCHEMA).alias("profiles")
    )
    profiles = checkpoint_frame(profiles_by_doc.select(*DOC_KEY, F.inline("profiles")))
    items = deduplicate_sets(profiles, *DOC_KEY, "start")
    components = find_similarity_components(
        checkpoint_and_free_shuffles(_find_bucket_collisions(items)),
        load_shingles,
        threshold,
        sets_per_block,
    )
    grouped = profiles.join(
        get_canonical_documents(items, components), FINGERPRINT_COLUMNS
    )
    return grouped.filter(~F.equal_null(F.struct(*DOC_KEY), "first")).select(
        *DOC_KEY, "start", "end"
    )


def _find_bucket_collisions(items: DataFrame) -> DataFrame:
    """Pair each paragraph with the smallest item ID in each of its shared buckets, forming a star graph per bucket."""
    bands = items.select("item", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("item").alias("anchor"), F.count("*").alias("n_members")
    )
    return bands.join(
        broadcast_if_small(buckets.filter("n_members > 1")), "bucket"
    ).select(
        "bucket",
        "item",
        "n_shingles",
        "anchor",
        F.col("anchor").alias("partner"),
        F.expr("-n_members AS closeness"),
    )


class _Paragraphs:
    """Paragraphs of a text batch: ``words`` holds each paragraph's word hashes, ``starts`` their word offsets per text."""

    def __init__(self, texts: pa.Array, min_words: int):
        words = TokenizedTexts.of(RaggedArray.from_binary(texts))
        lines = RaggedArray(words.hashes().values, words.line_bounds())
        paragraph_lines = np.flatnonzero(lines.sizes >= min_words)
        self._origins = words.bounds
        self._firsts = lines.bounds[paragraph_lines]
        starts_by_text = RaggedArray(
            self._firsts, np.searchsorted(self._firsts, words.bounds)
        )
        self.words = lines.take(paragraph_lines)
        self.starts = RaggedArray(
            (self._firsts - self._origins[starts_by_text.owners]).astype(np.int32),
            starts_by_text.bounds,
        )

    def words_from(self, starts: RaggedArray) -> RaggedArray:
        return self.words.take(
            np.searchsorted(self._firsts, self._origins[starts.owners] + starts.values)
        )
