"""Unions, joins and comparisons that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.functions.hashes import fingerprint, row_hash
from reissue.functions.sql import build_key_predicate
from reissue.session import checkpoint_frame

MAX_INLINED_KEYS = 100
MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a ``label`` column holding each source DataFrame's key in ``dfs``."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def look_up(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the per-key ``lookup_df`` using null-safe equality.

    Use this instead of a window partitioned by the key. A window sends all rows for a hot key to one task, whereas
    adaptive query execution (AQE) splits skewed join partitions.
    """
    key_aliases = {key: f"_key_{key}" for key in join_keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, max_inlined: int = MAX_INLINED_KEYS
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns.

    Up to ``max_inlined`` keys are inlined for predicate pushdown and file skipping. Larger sets use a semi join.
    """
    collected_keys = keys.select(
        *(F.col(name).cast("string") for name in keys.columns)
    ).take(max_inlined + 1)
    if len(collected_keys) <= max_inlined:
        return rows.filter(build_key_predicate(key.asDict() for key in collected_keys))
    return look_up(rows, keys, keys.columns, "left_semi")


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS, weight: Column | int = 1
) -> DataFrame:
    """Checkpoint and count ``keys``, then hint a broadcast join if it is small or a sort-merge join otherwise.

    AQE would only make this choice after shuffling the large side of the join. Each row counts ``weight`` times
    towards ``max_rows``, to account for rows that contain arrays.
    """
    checkpointed = checkpoint_frame(keys)
    weighted_count = checkpointed.agg(F.sum(F.lit(weight))).first()[0] or 0
    return checkpointed.hint("broadcast" if weighted_count <= max_rows else "merge")


def filter_by_hashes(
    rows: DataFrame,
    columns: Sequence[str],
    hashes: DataFrame,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose ``row_hash(columns)`` is in the single-column DataFrame ``hashes``.

    This prefilters a large table before an expensive exact check, so hash collisions don't affect the final result.
    """
    candidate_hashes = broadcast_if_small(hashes.toDF("_hash"), max_broadcast)
    return rows.join(candidate_hashes, row_hash(columns) == F.col("_hash"), "left_semi")


def compare_multisets(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the total and unmatched rows on each side, grouped by ``group_cols``.

    The counts are ``left_rows``, ``right_rows``, ``only_left`` and ``only_right``. Duplicates are counted before the
    shuffle rather than joined, so heavily duplicated rows cause no skew or fan-out.
    """
    is_left = F.col("_side") == "left"
    left_count = F.col("_left")
    right_count = F.col("_right")
    return (
        union_labelled("_side", {"left": left, "right": right})
        .groupBy(
            *group_cols,
            *fingerprint([name for name in left.columns if name not in group_cols]),
        )
        .agg(F.count_if(is_left).alias("_left"), F.count_if(~is_left).alias("_right"))
        .groupBy(*group_cols)
        .agg(
            F.sum(left_count).alias("left_rows"),
            F.sum(right_count).alias("right_rows"),
            F.sum(left_count - F.least(left_count, right_count)).alias("only_left"),
            F.sum(right_count - F.least(left_count, right_count)).alias("only_right"),
        )
    )
