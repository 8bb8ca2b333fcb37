"""Current-state tables maintained from streams of history rows, which may arrive out of order.

Any key can be restated at any time, so state can never expire. It is therefore kept in warehouse tables, where
SQL can query it, rather than in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reissue.functions.measures import total
from reissue.jobs import upsert
from reissue.models import staging
from reissue.operators.casting import cast_valid_rows
from reissue.operators.combine import filter_by_keys, union_all
from reissue.operators.versions import get_latest_export_files, get_latest_rows
from reissue.registry import VIDEO_DEVICE, ReferralReport, VideoReport
from reissue.session import materialize
from reissue.streaming.running import MicroBatch, StreamRun
from reissue.warehouse import DEV, Table, Version, Warehouse, retry_on_conflict

_TOTAL_COLUMNS = ("staged_rows", "views", "minutes_watched")


def live_model_name(warehouse: Warehouse, report: VideoReport) -> str:
    """Return the name of the typed view maintained by ``stream_staged``.

    Its quarantine view has the same name with a ``_quarantine`` suffix.
    """
    return f"{warehouse.namespace(DEV)}.{report.model}_live"


def live_winners_table(warehouse: Warehouse, report: VideoReport) -> Table:
    """Return the table that ``stream_staged`` appends to. It can be compacted while the stream runs."""
    return upsert.winners_table(warehouse, report, "live_winners")


def device_totals_state_table(warehouse: Warehouse) -> Table:
    """Return the state table of ``stream_device_totals``. It can be compacted while the stream runs."""
    return upsert.winners_table(warehouse, VIDEO_DEVICE, "totalled_winners")


def current_rows_table(warehouse: Warehouse, report: ReferralReport) -> Table:
    """Return the output table of ``stream_current_rows``."""
    return warehouse.table(
        DEV, f"{report.table}_current", report.columns, report.batch_columns
    )


def device_totals_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``stream_device_totals``."""
    columns = {"activity_date": "date", "device_type": "string"} | dict.fromkeys(
        _TOTAL_COLUMNS, "bigint"
    )
    return warehouse.table(DEV, "device_daily_totals", columns)


def stream_staged(
    stream_df: DataFrame, warehouse: Warehouse, report: VideoReport, run: StreamRun
) -> StreamingQuery:
    """Append each batch's latest row per key to a table, and publish typed and quarantine views of its current rows."""
    table = live_winners_table(warehouse, report)
    current_sql = staging.current_records_sql(report, warehouse.register(table).view)
    staging.publish_typed_views(
        warehouse.spark, report, f"({current_sql})", live_model_name(warehouse, report)
    )
    return run.for_each_batch(
        stream_df,
        report.model,
        lambda batch: batch.append(table, get_latest_rows(batch.rows, report)),
    )


def stream_current_rows(
    stream_df: DataFrame, warehouse: Warehouse, report: ReferralReport, run: StreamRun
) -> StreamingQuery:
    """Keep only the latest export per data year. Superseded files are dropped as whole partitions, with no rewrite."""
    table = warehouse.register(current_rows_table(warehouse, report))

    def publish_latest_exports(batch: MicroBatch) -> None:
        version = table.version()
        if not batch.is_new_to(version):
            return
        latest_files = materialize(
            get_latest_export_files(
                union_all([batch.rows, table.sizes(version.partitions)])
            )
        )
        latest_keys = [
            {"source_csv": name, "refresh_date": refresh_date.isoformat()}
            for name, refresh_date in latest_files.collect()
        ]
        table.publish(
            version,
            add=table.write(filter_by_keys(batch.rows, latest_files)),
            drop=(
                partition
                for partition in version.partitions
                if partition.key not in latest_keys
            ),
            progress=batch.receipt,
        )

    return run.for_each_batch(
        stream_df, f"{report.table}_current", publish_latest_exports
    )


def stream_device_totals(
    stream_df: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain totals of staged device rows per day and device. A restated row replaces its previous contribution."""
    state_table = device_totals_state_table(warehouse)
    totals_table = warehouse.register(device_totals_table(warehouse))

    @retry_on_conflict
    def process_batch(batch: MicroBatch) -> None:
        old_version = new_version = state_table.version()
        if batch.is_new_to(old_version):
            new_version = upsert.upsert(
                state_table, old_version, batch.rows, VIDEO_DEVICE, batch.receipt
            )
        _update_totals(totals_table, state_table, old_version, new_version)

    return run.for_each_batch(stream_df, "device_daily_totals", process_batch)


def _update_totals(
    totals_table: Table, state_table: Table, old_version: Version, new_version: Version
) -> None:
    """Incrementally update the totals by adding the upserted rows and subtracting the rows they replaced.

    If an interruption or compaction left the totals out of sync with ``old_version``, they are fully recomputed.
    """
    totals_version = totals_table.version()
    applied_version_number = totals_version.progress.get("reflects", 0)
    if applied_version_number == new_version.number:
        return
    base_partitions, applied_partitions = (
        (totals_version.partitions, old_version.partitions)
        if applied_version_number == old_version.number
        else ([], [])
    )
    changelog_df = upsert.build_changelog(
        state_table.read(set(new_version.partitions) - set(applied_partitions))
    )
    updated_df = (
        union_all(
            [
                totals_table.read(base_partitions),
                *(_compute_signed_amounts(changelog_df, sign) for sign in (1, -1)),
            ]
        )
        .groupBy("activity_date", "device_type")
        .agg(*(total(name).alias(name) for name in _TOTAL_COLUMNS))
        .filter("staged_rows > 0")
    )
    totals_table.publish(
        totals_version,
        add=totals_table.write(updated_df),
        drop=totals_version.partitions,
        progress={"reflects": new_version.number},
    )


def _compute_signed_amounts(changelog_df: DataFrame, sign: int) -> DataFrame:
    staged_df = cast_valid_rows(
        changelog_df.filter(F.col("sign") == sign), VIDEO_DEVICE
    ).withColumn("staged_rows", F.lit(1))
    amounts = (
        (sign * F.col(name).cast("bigint")).alias(name) for name in _TOTAL_COLUMNS
    )
    return staged_df.select("activity_date", "device_type", *amounts)
