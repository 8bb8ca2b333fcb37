"""Helpers for applying UDFs to document text and joining operator findings back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.llm.ragged import run_bounds
from reissue.llm.sieve import join_findings

# Composite document key. It includes a hash of the text because doc_id may be duplicated or null.
DOC_KEY = ["doc_id", "text_hash"]

# Vectorised code makes many passes over each slice, so it is fastest when the slice fits in the CPU cache.
SLICE_BYTES = 2**19


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. Each slice holds one text of any length plus at most ``max_bytes`` more."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(end_offsets // max_bytes)):
            yield batch[start:end]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str = "text",
    **extra_columns: Column,
) -> Column:
    """Apply ``func`` to slices of ``text`` and any ``extra_columns``, returning a column of ``return_type``.

    Each task gets its own copy of ``func``, so it can safely keep a cache.
    """

    def apply_to_slices(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield func(*batch.columns)

    inputs = {"text": F.col(text) if isinstance(text, str) else text} | extra_columns
    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    udf = F.arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return udf(F.struct(*(column.alias(name) for name, column in inputs.items())))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns followed by ``columns``."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def with_findings(
    docs: DataFrame, findings: DataFrame, how: str, weight: Column | int = 1
) -> DataFrame:
    """Join checkpointed ``findings`` on ``DOC_KEY``, nesting document columns in ``row`` to avoid name collisions."""
    return join_findings(
        select_with_doc_key(docs, F.struct("*").alias("row")),
        findings,
        DOC_KEY,
        how,
        weight,
    )


def join_texts(
    findings: DataFrame, docs: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Join checkpointed ``findings`` to their document's ``text``. Duplicate documents produce duplicate rows."""
    return join_findings(
        select_with_doc_key(docs, "text"), findings, DOC_KEY, weight=weight
    )
