"""Substring deduplication: remove paragraphs and passages that already appear in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.llm.documents import DOC_KEY, apply_text_udf, with_findings
from reissue.llm.paragraphs import find_duplicate_paragraphs
from reissue.llm.passages import find_duplicate_passages
from reissue.llm.ragged import RaggedArray, make_struct_array
from reissue.llm.words import TokenizedTexts
from reissue.session import checkpoint_frame, checkpoint_and_free_shuffles

MIN_WORDS = 50

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_size: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_spans`` and ``n_removed_words``, keeping every row.

    A line of at least ``min_words`` words is removed if it is linked, directly or transitively, to such a line in an
    earlier document by Jaccard similarity of at least ``threshold``. Any sequence of ``min_words`` words that appears
    in an earlier document is also removed. Both checks ignore whitespace and ASCII case. Shorter duplicates and
    duplicates within a single document are kept.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Duplicate rows count as one
    document and get the same result. Null and empty texts are unchanged. Spans are ``[start, end)`` word offsets into
    the original text. Existing columns with either of the two new names are overwritten.
    """
    cleaned = _clean_documents(docs, min_words, shingle_size, threshold)
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    row = (
        F.col("row")
        .withField("removed_spans", F.col("spans"))
        .withField("n_removed_words", n_removed)
    )
    return cleaned.select(row.alias("row")).select("row.*")


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_size: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep the input schema and drop documents whose words are all removed."""
    cleaned = _clean_documents(docs, min_words, shingle_size, threshold)
    return cleaned.filter("size(spans) = 0 OR row.text <> ''").select("row.*")


def _clean_documents(
    docs: DataFrame, min_words: int, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, along with the removed ``spans``."""
    paragraphs = checkpoint_and_free_shuffles(
        find_duplicate_paragraphs(docs, min_words, shingle_size, threshold)
    )
    passages = checkpoint_and_free_shuffles(find_duplicate_passages(docs, min_words))
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    duplicate_spans = (
        paragraphs.union(passages).groupBy(*DOC_KEY).agg(sorted_spans.alias("repeats"))
    )
    # Send only the texts with duplicate spans to the Python UDF.
    text = F.when(F.col("repeats").isNotNull(), F.col("row.text"))
    cleaned = apply_text_udf(
        _remove_spans,
        "text string, spans array<struct<start: int, end: int>>",
        text,
        repeats=F.col("repeats"),
    )
    return (
        with_findings(
            docs, checkpoint_frame(duplicate_spans), "left", weight=F.size("repeats")
        )
        .select("row", cleaned.alias("cut"))
        .select(
            F.col("row")
            .withField("text", F.coalesce("cut.text", "row.text"))
            .alias("row"),
            "cut.spans",
        )
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove word spans from each text. Around an interior span, keep whichever whitespace has more line breaks."""
    data = RaggedArray.from_binary(texts)
    words = TokenizedTexts.of(data)
    raw = data.values.tobytes()
    cleaned_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for doc_index in np.flatnonzero(data.sizes).tolist():
        word_slice = slice(*words.bounds[doc_index : doc_index + 2])
        gap_starts = np.append(data.bounds[doc_index], words.ends[word_slice])
        gap_ends = np.append(words.starts[word_slice], data.bounds[doc_index + 1])
        spans = removed_spans[doc_index] = _merge_spans(repeats[doc_index].as_py())
        parts, position = [], gap_starts[0]
        for start, end in spans:
            gaps = (
                raw[gap_starts[start] : gap_ends[start]],
                raw[gap_starts[end] : gap_ends[end]],
            )
            parts.append(raw[position : gap_starts[start]])
            if start > 0 and end < len(gap_starts) - 1:
                parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
            position = gap_ends[end]
        cleaned_texts[doc_index] = b"".join([*parts, raw[position : gap_ends[-1]]])
    return make_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        spans=pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
    )


def _merge_spans(sorted_spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
