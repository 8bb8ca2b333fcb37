"""Predict the number of shipped items that will be returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reissue.functions.measures import truncate_to_month, safe_divide, total
from reissue.session import checkpoint_frame

# Prior strength: at this many shipped items, a category's return rate and the overall rate have equal weight.
PRIOR_ITEMS = 50


def expected_returns(commissions_df: DataFrame, first_month: date) -> DataFrame:
    """Predict monthly returns per category from ``first_month`` onward, training on earlier months.

    Each category has its own return rate, shrunk towards the overall rate. Returns lag shipments, so a fitted share
    of the rate applies to the previous month's shipments. ``baseline_returns`` applies the overall rate with no
    category or lag adjustment.
    """
    month = F.col("event_month")
    shipped = F.col("items_shipped")
    returned = F.col("items_returned")
    is_train = month < first_month.replace(day=1)
    monthly_df = checkpoint_frame(
        commissions_df.filter("date_shipped IS NOT NULL")
        .groupBy(
            truncate_to_month("date_shipped").alias("event_month"), "category_name"
        )
        .agg(
            total("qty_shipped").alias("items_shipped"),
            total("is_return").alias("items_returned"),
        )
    )
    overall_rate = _ratio_of_sums(monthly_df.filter(is_train), returned, shipped)

    category_window = Window.partitionBy("category_name")
    train_returned, train_shipped = (
        F.greatest(F.sum(F.when(is_train, items)).over(category_window), F.lit(0))
        for items in (returned, shipped)
    )
    rate = (train_returned + PRIOR_ITEMS * overall_rate) / (train_shipped + PRIOR_ITEMS)
    prev_month_window = category_window.orderBy(
        12 * F.year(month) + F.month(month)
    ).rangeBetween(-1, -1)
    prev_shipped = F.coalesce(F.sum(shipped).over(prev_month_window), F.lit(0))
    features_df = monthly_df.withColumns(
        {"if_prompt": rate * shipped, "shift": rate * (prev_shipped - shipped)}
    )

    # Least-squares estimate of the share of returns delayed to the next month.
    no_lag_returns = F.col("if_prompt")
    lag_adjustment = F.col("shift")
    delayed_share = _ratio_of_sums(
        features_df.filter(is_train),
        (returned - no_lag_returns) * lag_adjustment,
        lag_adjustment * lag_adjustment,
    )
    prediction = no_lag_returns + min(max(delayed_share, 0.0), 1.0) * lag_adjustment
    return features_df.filter(~is_train).select(
        *monthly_df.columns,
        (shipped * overall_rate).alias("baseline_returns"),
        F.greatest(prediction, F.lit(0.0)).alias("predicted_returns"),
    )


def _ratio_of_sums(df: DataFrame, numerator: Column, denominator: Column) -> float:
    return df.agg(safe_divide(F.sum(numerator), F.sum(denominator))).first()[0] or 0.0
