"""Decompose daily views into per-video effects and channel-wide day effects.

The model is ``ln(1 + views) = mean + a[video] + b[day]`` with a ridge penalty on all effects. Given ``b``, each
``a`` has a closed form, so eliminating the video effects leaves a linear system with one unknown per calendar day.
Only a few vectors of that length are held in memory; the per-video data stays distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.models.video import filter_valid_video_days
from reissue.session import create_local_frame, checkpoint_frame

TOLERANCE = 1e-4

_EFFECT_DDL = "kind string, member string, observations bigint, factor double"


def estimate_video_day_effects(daily_df: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return one row per video and one per day, with its ``observations`` count and multiplicative effect ``factor``.

    The system is solved with the conjugate gradient method, using one pass over the videos per iteration.
    """
    observations_df = checkpoint_frame(
        filter_valid_video_days(daily_df)
        .filter("views >= 0")
        .select(
            "video_id",
            F.unix_date("activity_date").alias("day"),
            F.log1p("views").alias("y"),
        )
    )
    day_stats = (
        observations_df.groupBy("day")
        .agg(F.count("*"), F.sum("y"))
        .toArrow()
        .sort_by("day")
    )
    days, day_counts, day_sums = (column.to_numpy() for column in day_stats.columns)
    if not len(days):
        return create_local_frame(daily_df.sparkSession, [], _EFFECT_DDL)
    mean = float(day_sums.sum() / day_counts.sum())
    # Each video has at most one row per calendar day, which bounds the collect_list size.
    videos = checkpoint_frame(
        observations_df.groupBy("video_id").agg(
            F.collect_list("day").alias("days"),
            F.sum(F.col("y") - mean).alias("excess"),
            (1 / (F.count("*") + penalty)).alias("weight"),
        )
    )

    diagonal = day_counts + penalty
    rhs = (
        day_sums
        - mean * day_counts
        - _sum_over_batches(videos, partial(_sum_video_effects_by_day, days), len(days))
    )
    day_effects = _solve_conjugate_gradient(
        lambda vector: diagonal * vector
        - _sum_over_batches(videos, partial(_coupling_matvec, days, vector), len(days)),
        rhs,
        diagonal,
        max_residual=TOLERANCE * penalty,
    )

    day_factor_rows = zip(
        days.astype("datetime64[D]").astype(str),
        day_counts,
        np.exp(day_effects),
        strict=True,
    )
    return videos.mapInArrow(
        partial(_compute_video_factors, days, day_effects), _EFFECT_DDL
    ).union(
        create_local_frame(
            daily_df.sparkSession,
            (("day", *row) for row in day_factor_rows),
            _EFFECT_DDL,
        )
    )


def _sum_over_batches(
    videos: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all video batches, pre-aggregating in each task before the shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(batch_fn, batches), np.zeros(size))
        (nonzero_idx,) = np.nonzero(values)
        yield pa.record_batch({"position": nonzero_idx, "value": values[nonzero_idx]})

    totals = (
        videos.mapInArrow(sum_partition, "position bigint, value double")
        .groupBy("position")
        .sum("value")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _observation_indices(
    days: np.ndarray, videos: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each observation's video index within the batch and day index within ``days``."""
    video_idx = np.repeat(
        np.arange(videos.num_rows), videos["days"].value_lengths().to_numpy()
    )
    return video_idx, np.searchsorted(days, videos["days"].flatten().to_numpy())


def _sum_video_effects_by_day(days: np.ndarray, videos: pa.RecordBatch) -> np.ndarray:
    """Sum the effects of the videos observed on each day, assuming all day effects are zero."""
    video_idx, day_idx = _observation_indices(days, videos)
    return np.bincount(
        day_idx,
        (videos["weight"].to_numpy() * videos["excess"].to_numpy())[video_idx],
        len(days),
    )


def _coupling_matvec(
    days: np.ndarray, vector: np.ndarray, videos: pa.RecordBatch
) -> np.ndarray:
    """Multiply ``vector`` by the matrix whose (i, j) entry is the total weight of videos observed on days i and j."""
    video_idx, day_idx = _observation_indices(days, videos)
    return np.bincount(
        day_idx,
        (videos["weight"].to_numpy() * np.bincount(video_idx, vector[day_idx]))[
            video_idx
        ],
        len(days),
    )


def _compute_video_factors(
    days: np.ndarray, day_effects: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each video's factor in closed form, given the day effects."""
    for batch in batches:
        video_idx, day_idx = _observation_indices(days, batch)
        effects = batch["weight"].to_numpy() * (
            batch["excess"].to_numpy() - np.bincount(video_idx, day_effects[day_idx])
        )
        yield pa.record_batch(
            {
                "kind": pa.repeat("video", batch.num_rows),
                "member": batch["video_id"],
                "observations": np.bincount(video_idx),
                "factor": np.exp(effects),
            }
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, using its ``diagonal`` as the preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    while np.linalg.norm(residual) > max_residual:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = residual / diagonal
        rho, rho_prev = residual @ preconditioned_residual, rho
        direction = preconditioned_residual + rho / rho_prev * direction
    return solution
