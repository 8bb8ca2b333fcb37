"""Join wide rows, such as texts, to a narrow table of findings that matches only some of them.

A small findings table is broadcast to avoid a shuffle. A larger one needs a shuffle join, so rows are pre-filtered with
a size-capped split-block Bloom filter (Putze, Sanders and Singler, 2007) built from the findings' join keys. The filter
has no false negatives, so saturating it increases shuffle volume but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.operators.combine import MAX_BROADCAST_KEYS, look_up
from reissue.session import checkpoint_and_free_shuffles

# At its maximum size the filter holds 32 MiB. Its false positive rate is then 0.1% with 16 million keys, 13% with
# 50 million, and nearly 100% with 200 million.
MAX_BLOCKS = 2**19
KEYS_PER_BLOCK = 32

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_MATCH_ONLY_JOIN_TYPES = ("inner", "left_semi")


def join_findings(
    rows: DataFrame,
    findings: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    weight: Column | int = 1,
) -> DataFrame:
    """Join ``rows`` to ``findings`` with an inner, left, left_semi or left_anti join.

    ``join_keys`` must have the same types on both sides and may be null. ``findings`` is read several times, so it
    should be checkpointed. Each finding counts as ``weight`` rows towards the broadcast threshold, to account for
    findings that contain arrays.
    """
    n_keys, total_weight = findings.agg(F.count("*"), F.sum(F.lit(weight))).first()
    if (total_weight or 0) <= MAX_BROADCAST_KEYS:
        return look_up(rows, findings.hint("broadcast"), join_keys, how)
    candidates, unmatched = split_by_bloom_filter(
        rows,
        findings.select(*join_keys),
        min(ceil(n_keys / KEYS_PER_BLOCK), MAX_BLOCKS),
    )
    joined = look_up(candidates, findings.hint("merge"), join_keys, how)
    return (
        joined
        if how in _MATCH_ONLY_JOIN_TYPES
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    Each key hashes to one of ``n_blocks`` blocks and sets one bit in each of that block's 64-bit words.
    """
    block_index = F.pmod(F.xxhash64(F.lit(0), *keys.columns), n_blocks)
    bit_hash = F.xxhash64(F.lit(1), *keys.columns)
    hashes = {"_block": block_index, "_draw": bit_hash}
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(_draw, {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    blocks = (
        keys.withColumns(hashes)
        .groupBy("_block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed = rows.withColumns(hashes).join(
        F.broadcast(checkpoint_and_free_shuffles(blocks)), "_block", "left"
    )
    might_contain = reduce(
        and_,
        (
            F.equal_null(F.col(word).bitwiseAND(mask), mask)
            for word, mask in masks.items()
        ),
    )
    return probed.filter(might_contain).drop(*hashes, *_WORD_COLUMNS), probed.filter(
        ~might_contain
    ).drop(*hashes, *_WORD_COLUMNS)
