"""Best-fit packing of documents into training sequences (Ding et al., ICML 2024), planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts. The plan therefore
matches a single-node run over the whole corpus, and its size depends only on the sequence length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.llm.bpe import Encoder
from reissue.llm.documents import apply_text_udf
from reissue.llm.ragged import (
    RaggedArray,
    sizes_to_bounds,
    make_struct_list_array,
    concat_ranges,
)
from reissue.llm.vocabulary import Vocabulary
from reissue.operators.combine import broadcast_if_small
from reissue.session import create_local_frame, checkpoint_frame

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 1_000

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


class SlotRange(NamedTuple):
    """Assignment of equal-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, the ``piece`` index, the ``start`` and ``length`` in tokens, and the token
    ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter than ``capacity``. A null or
    empty text yields one piece containing only the EOS token. Duplicate rows and null ``doc_id`` values are processed normally.
    """
    encoder = Encoder(vocabulary)

    def encode_pieces(texts: pa.Array) -> pa.Array:
        tokens = encoder.encode(RaggedArray.from_binary(texts))
        ids = np.insert(tokens.values, tokens.bounds[1:], eos_token_id).astype("<u4")
        n_pieces = tokens.sizes // capacity + 1
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            np.repeat(tokens.sizes % capacity + 1, n_pieces) + piece_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        return make_struct_list_array(
            sizes_to_bounds(n_pieces),
            piece=piece_indices.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=RaggedArray(ids, sizes_to_bounds(lengths)).to_binary(),
        )

    return docs.select(
        "doc_id", apply_text_udf(encode_pieces, _PIECES_SCHEMA).alias("pieces")
    ).select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` that leaves no gaps, overwriting those columns if present.

    Each ``length`` must be between 1 and ``capacity``. Duplicate rows get separate slots, and empty input yields no
    sequences. To avoid skew on common lengths, pieces of the same length are ranked in salted groups of about
    ``group_size`` rows or the square root of their count, whichever is larger.
    """
    spark = pieces.sparkSession
    payloads = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("row")
    )
    indexed_pieces = checkpoint_frame(
        payloads.withColumn("serial", F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the capacity bounds the size of both DataFrames, regardless of corpus size.
    groups_per_length = [
        (length, ceil(count / max(group_size, isqrt(count))))
        for length, count in histogram.items()
    ]
    group_counts = F.broadcast(
        create_local_frame(spark, groups_per_length, "length long, n_groups long")
    )
    slots = F.broadcast(
        create_local_frame(spark, plan_slots(histogram, capacity), _SLOTS_SCHEMA)
    )
    return (
        _rank_within_length(indexed_pieces.join(group_counts, "length"))
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids``, total ``length`` and sorted ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces.alias("pieces"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, processing runs of identically filled sequences together."""
    plan: list[SlotRange] = []
    runs_by_free_space: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            best_fit_index = bisect_left(runs_by_free_space, (length,))
            if best_fit_index < len(runs_by_free_space):
                free_space, first_sequence, n_available = runs_by_free_space.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = n_sequences
                n_available = -(-n_remaining // (capacity // length))
                n_sequences += n_available
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(
                runs_by_free_space,
                (free_space - per_sequence * length, first_sequence, n_used),
            )
            if n_used < n_available:
                insort(
                    runs_by_free_space,
                    (free_space, first_sequence + n_used, n_available - n_used),
                )
    return plan


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    salted = pieces.withColumn("group", F.pmod(F.xxhash64("serial"), "n_groups"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("earlier"))
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("serial")
    )
    return (
        salted.withColumn("place", rank_in_group)
        .join(broadcast_if_small(group_offsets), ["length", "group"])
        .select("length", "row", (F.col("earlier") + F.col("place") - 1).alias("rank"))
    )
