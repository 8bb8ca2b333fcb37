"""Exact duplicate passage detection across documents, at arbitrary word offsets.

Paragraph similarity misses passages that are quoted inside a longer paragraph or split across short lines. Instead,
each sliding window of ``min_words`` words gets its own MinHash band key: its minimum shingle hash. As in winnowing
(Schleimer, Wilkerson and Aiken, SIGMOD 2003), adjacent windows usually share that key and collapse into one row, a
*span* (``stretch`` in column names). Identical windows always collide, and only colliding windows are compared in full.
Identical spans are first deduplicated to the earliest document, so comparison cost is independent of the number of copies.
"""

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
from reissue.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    make_struct_list_array,
    concat_ranges,
    run_bounds,
    make_struct_array,
)
from reissue.llm.words import TokenizedTexts, ngram_hashes
from reissue.operators.combine import broadcast_if_small, look_up
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles


def find_duplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the ``DOC_KEY`` and word range ``[start, end)`` of each duplicate passage to remove.

    The ranges cover exactly the ``min_words``-word windows that also occur in an earlier document, matched by 64-bit hash.
    """
    candidate_spans = checkpoint_and_free_shuffles(
        _find_candidate_spans(docs, min_words)
    )
    canonical_spans = checkpoint_frame(
        _merge_adjacent_spans(_deduplicate_spans(candidate_spans))
    )

    def hash_windows(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        hashes = ngram_hashes(
            TokenizedTexts.of(RaggedArray.from_binary(texts)).hashes(), min_words
        )
        span_starts = RaggedArray.from_lists(starts)
        sizes = RaggedArray.from_lists(ends).values - span_starts.values
        positions = RaggedArray(
            concat_ranges(span_starts.values, sizes),
            sizes_to_bounds(sizes)[span_starts.bounds],
        )
        text_indices = positions.owners
        window_hashes = hashes.values[
            hashes.bounds[text_indices] + positions.values
        ].view(np.int64)
        order = np.lexsort((window_hashes, text_indices))
        runs = run_bounds(text_indices, window_hashes[order])
        return make_struct_list_array(
            np.searchsorted(runs, positions.bounds),
            window=window_hashes[order[runs[:-1]]],
            places=RaggedArray(
                positions.values[order].astype(np.int32), runs
            ).to_lists(),
        )

    windows_schema = "array<struct<window: long, places: array<int>>>"
    windows = apply_text_udf(
        hash_windows, windows_schema, starts=F.col("starts"), ends=F.col("ends")
    )
    windows_by_doc = join_texts(canonical_spans, docs, weight=F.size("starts")).select(
        *DOC_KEY, windows.alias("windows")
    )
    canonical_windows = _keep_first_occurrences(
        windows_by_doc.select(*DOC_KEY, F.inline("windows")), "window", "places"
    )
    candidate_positions = F.flatten(
        F.zip_with("starts", "ends", lambda start, end: F.sequence(start, end - 1))
    )
    duplicate_positions = F.array_except(
        candidate_positions, F.coalesce("places", F.array())
    )
    first_positions = F.filter(
        "borrowed",
        lambda pos, index: ~F.equal_null(F.get("borrowed", index - 1), pos - 1),
    )
    last_positions = F.filter(
        "borrowed",
        lambda pos, index: ~F.equal_null(F.get("borrowed", index + 1), pos + 1),
    )
    return (
        look_up(
            _merge_adjacent_spans(candidate_spans), canonical_windows, DOC_KEY, "left"
        )
        .select(*DOC_KEY, duplicate_positions.alias("borrowed"))
        .select(
            *DOC_KEY,
            F.inline(
                F.arrays_zip(
                    first_positions.alias("start"), last_positions.alias("last")
                )
            ),
        )
        .select(*DOC_KEY, "start", (F.col("last") + min_words).alias("end"))
    )


def _find_candidate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's spans whose band key occurs in another document. ``content`` hashes all windows in a span."""
    shingle_words = max(2 * min_words // 5, 1)

    def compute_spans(texts: pa.Array) -> pa.Array:
        word_hashes = TokenizedTexts.of(RaggedArray.from_binary(texts)).hashes()
        min_hashes = _sliding_minima(
            ngram_hashes(word_hashes, shingle_words), min_words - shingle_words + 1
        )
        text_indices = min_hashes.owners
        runs = run_bounds(text_indices, min_hashes.values)
        bounds = np.searchsorted(runs, min_hashes.bounds)
        text_offsets = min_hashes.bounds[text_indices[runs[:-1]]]
        content_hashes = RaggedArray(
            ngram_hashes(word_hashes, min_words).values, runs
        ).sums()
        return make_struct_array(
            bands=RaggedArray(
                min_hashes.values[runs[:-1]].view(np.int64), bounds
            ).to_lists(),
            ends=RaggedArray(
                (runs[1:] - text_offsets).astype(np.int32), bounds
            ).to_lists(),
            contents=RaggedArray(content_hashes.view(np.int64), bounds).to_lists(),
        )

    spans = apply_text_udf(
        compute_spans, "bands array<long>, ends array<int>, contents array<long>"
    )
    spans_by_doc = checkpoint_frame(
        select_with_doc_key(docs, spans.alias("found")).select(*DOC_KEY, "found.*")
    )
    span = F.struct(
        F.coalesce(F.get("ends", F.col("number") - 1), F.lit(0)).alias("start"),
        F.get("ends", "number").alias("end"),
        F.get("contents", "number").alias("content"),
    )
    exploded_bands = spans_by_doc.select(
        *DOC_KEY, "ends", "contents", F.posexplode("bands").alias("number", "band")
    )
    doc_frequencies = (
        spans_by_doc.select(F.explode(F.array_distinct("bands")).alias("band"))
        .groupBy("band")
        .count()
    )
    return (
        exploded_bands.select(*DOC_KEY, "band", span.alias("stretch"))
        .join(
            broadcast_if_small(doc_frequencies.filter("count > 1").select("band")),
            "band",
            "left_semi",
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("stretch").alias("stretches"))
    )


def _deduplicate_spans(spans_by_doc: DataFrame) -> DataFrame:
    """Drop spans whose content hash occurs in an earlier document."""
    spans = F.collect_list(F.struct("start", "end")).alias("stretches")
    spans_by_content = (
        spans_by_doc.select(*DOC_KEY, F.inline("stretches"))
        .groupBy(*DOC_KEY, "content")
        .agg(spans)
    )
    return _keep_first_occurrences(spans_by_content, "content", "stretches")


def _keep_first_occurrences(
    df: DataFrame, key_column: str, array_column: str
) -> DataFrame:
    """Keep the earliest document's row for each ``key_column`` value, then concatenate ``array_column`` per document.

    Aggregating to the first document avoids a skewed join back to every copy of a common passage.
    """
    first_occurrences = df.groupBy(key_column).agg(
        F.min(F.struct(F.isnull("doc_id"), *DOC_KEY, array_column)).alias("first")
    )
    return (
        first_occurrences.select("first.*")
        .groupBy(*DOC_KEY)
        .agg(F.flatten(F.collect_list(array_column)).alias(array_column))
    )


def _merge_adjacent_spans(spans_by_doc: DataFrame) -> DataFrame:
    """Merge each document's adjacent spans and return the sorted ``starts`` and ``ends``."""
    return spans_by_doc.select(
        *DOC_KEY,
        F.sort_array(F.array_except("stretches.start", "stretches.end")).alias(
            "starts"
        ),
        F.sort_array(F.array_except("stretches.end", "stretches.start")).alias("ends"),
    )


def _sliding_minima(lists: RaggedArray, width: int) -> RaggedArray:
    """Return the minimum of each sliding window of ``width`` values in each list."""
    minima, current_width = lists.values, 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    sizes = np.maximum(lists.sizes - width + 1, 0)
    return RaggedArray(
        minima[concat_ranges(lists.bounds[:-1], sizes)], sizes_to_bounds(sizes)
    )
