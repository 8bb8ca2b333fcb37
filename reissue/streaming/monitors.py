"""Per-run counters for monitoring data quality and completeness while a pull is still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reissue.functions.hashes import row_hash
from reissue.functions.measures import total
from reissue.operators.combine import filter_by_hashes, union_all
from reissue.quality.checks import (
    ACCEPTED_DEVICE_CHECK,
    fails_any,
    not_null,
    status_from_failures,
)
from reissue.streaming.running import MicroBatch, StreamRun
from reissue.warehouse import DEV, Table, Warehouse

COUNTED_CHECKS = {
    "null_day": not_null("day"),
    "null_video_id": not_null("video_id"),
    "null_device_type": not_null("device_type"),
    "unaccepted_device": ACCEPTED_DEVICE_CHECK,
}

_PAIR_KEY_TYPES = {"s3_run_ts": "timestamp", "video_id": "string", "day": "string"}
# Bitmasks indicating which reports contain a (video, day) pair.
_SEEN_IN_BITMASKS = {"in_both": 0b11, "only_daily": 0b01, "only_device": 0b10}


def quality_counters_table(warehouse: Warehouse) -> Table:
    """Return the table that ``stream_quality_counters`` publishes after each batch."""
    count_columns = dict.fromkeys(
        ["row_count", *COUNTED_CHECKS, "failing_rows"], "bigint"
    )
    return warehouse.table(
        DEV,
        "device_quality_counters",
        {"s3_run_ts": "timestamp", **count_columns, "status": "string"},
    )


def pairing_table(warehouse: Warehouse) -> Table:
    """Return the table that ``stream_report_pairing`` publishes after each batch."""
    return warehouse.table(
        DEV,
        "report_pairing",
        {"s3_run_ts": "timestamp"} | dict.fromkeys(_SEEN_IN_BITMASKS, "bigint"),
    )


def pairing_state_table(warehouse: Warehouse) -> Table:
    """Return the state table of ``stream_report_pairing``, with one row per change to a pair's report bitmask."""
    bitmask_columns = {"seen_in": "int", "seen_before": "int"}
    return warehouse.table(
        DEV,
        "report_sightings",
        _PAIR_KEY_TYPES | bitmask_columns,
        ["s3_run_ts", *bitmask_columns],
    )


def stream_quality_counters(
    device_df: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Count the rows in each run that fail the device history's quality checks. The state is one row per run."""
    counters_df = (
        device_df.groupBy("s3_run_ts")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(check.fails).alias(name)
                for name, check in COUNTED_CHECKS.items()
            ),
            F.count_if(fails_any(list(COUNTED_CHECKS.values()))).alias("failing_rows"),
        )
        .withColumn("status", status_from_failures(F.col("failing_rows")))
    )
    table = warehouse.register(quality_counters_table(warehouse))

    def publish_counters(batch: MicroBatch) -> None:
        table.overwrite(batch.rows.hint("rebalance"))

    return run.for_each_batch(
        counters_df, "quality_counters", publish_counters, output_mode="complete"
    )


def stream_report_pairing(
    daily_df: DataFrame, device_df: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Count, per run, the (video, day) pairs that have arrived in both reports or in only one.

    Either side can be arbitrarily late, so pairs are stored in a table rather than in stream-stream join state.
    Each batch appends only the pairs that appear in a report for the first time. The table is partitioned by run and
    by each pair's previous and new bitmask, so the counts can be derived from partition row counts.
    """
    state_table = pairing_state_table(warehouse)
    pairs_df = union_all(
        df.select(
            *_PAIR_KEY_TYPES, F.lit(_SEEN_IN_BITMASKS[side]).alias("seen_in")
        ).dropna()
        for side, df in {"only_daily": daily_df, "only_device": device_df}.items()
    )
    output_table = warehouse.register(pairing_table(warehouse))
    count_exprs = [
        total(
            F.expr(
                f"row_count * (int(seen_in = {bitmask}) - int(seen_before = {bitmask}))"
            )
        ).alias(name)
        for name, bitmask in _SEEN_IN_BITMASKS.items()
    ]

    def process_batch(batch: MicroBatch) -> None:
        _append_pairing_state(batch, state_table)
        output_table.overwrite(
            state_table.sizes().groupBy("s3_run_ts").agg(*count_exprs)
        )

    return run.for_each_batch(pairs_df, "report_pairing", process_batch)


def _append_pairing_state(batch: MicroBatch, state_table: Table) -> None:
    version = state_table.version()
    if not batch.is_new_to(version):
        return
    pairs_df = batch.rows.withColumn("seen_before", F.lit(0))
    runs = (
        batch.rows.select("s3_run_ts")
        .distinct()
        .select(F.col("s3_run_ts").cast("string"))
    )
    run_timestamps = (
        {run_ts for (run_ts,) in runs.collect()} if version.partitions else ()
    )
    if affected_partitions := [
        partition
        for partition in version.partitions
        if partition.key["s3_run_ts"] in run_timestamps
    ]:
        existing_df = filter_by_hashes(
            state_table.read(affected_partitions),
            list(_PAIR_KEY_TYPES),
            batch.rows.select(row_hash(list(_PAIR_KEY_TYPES))).distinct(),
        )
        pairs_df = pairs_df.unionByName(
            existing_df.withColumn("seen_before", F.col("seen_in"))
        )
    merged_df = pairs_df.groupBy(*_PAIR_KEY_TYPES).agg(
        *(F.bit_or(name).alias(name) for name in ("seen_in", "seen_before"))
    )
    state_table.publish(
        version,
        add=state_table.write(merged_df.filter("seen_in <> seen_before")),
        progress=batch.receipt,
    )
