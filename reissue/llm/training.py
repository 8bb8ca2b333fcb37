"""Training utilities shared by both classifiers: deterministic stratified sampling and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reissue.operators.combine import broadcast_if_small


def sample_per_label(df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample at most ``max_per_label`` distinct rows per ``label``.

    Adds ``draw`` (the row hash scaled to [0, 1)) and ``n_labelled`` (the label's input row count). Rows with the
    lowest hashes are selected, so the sample doesn't depend on partitioning or row order. Pre-filtering on the hash
    leaves only about ``2 * max_per_label`` rows per label to shuffle and rank.
    """
    label_counts = broadcast_if_small(
        df.groupBy("label").agg(F.count("*").alias("n_labelled"))
    )
    return (
        df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2**53)
        .join(label_counts, "label")
        .filter(F.col("draw") * F.col("n_labelled") < 2 * max_per_label)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("place") <= max_per_label)
        .drop("place")
    )


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015). The learning ``rate`` decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
