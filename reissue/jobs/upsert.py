"""Maintain a merge-on-read table of the latest record per key, with writes proportional to the batch size.

A merge only appends new and updated records. The table's view deduplicates to the latest record per key, and a
separate compaction step removes superseded records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reissue.functions.formats import as_integer
from reissue.functions.hashes import row_hash
from reissue.functions.measures import total
from reissue.functions.sql import to_ddl
from reissue.models.staging import current_records_sql
from reissue.operators.combine import filter_by_hashes, union_labelled
from reissue.operators.versions import latest_row_order_sql, get_latest_rows
from reissue.registry import VideoReport
from reissue.session import create_local_frame
from reissue.warehouse import (
    DEV,
    Partition,
    Table,
    Version,
    Warehouse,
    retry_on_conflict,
)

_MERGE_SCHEMA = (
    "wh_loaded_at string, keys_inserted bigint, keys_updated bigint, keys_ignored bigint, "
    "table_keys bigint, table_views bigint"
)


def winners_table(
    warehouse: Warehouse, report: VideoReport, suffix: str = "winners"
) -> Table:
    """Return the upsert target: untyped rows that were the latest for their key when merged.

    Each row carries the row it ``replaced``. Malformed rows are retained because they still supersede older ones.
    """
    columns = report.columns | {"replaced": f"struct<{to_ddl(report.columns)}>"}
    return warehouse.table(DEV, f"{report.table}_{suffix}", columns)


def publish_latest_view(warehouse: Warehouse, table: Table, report: VideoReport) -> str:
    """Create or replace a view of the latest record per key in an upsert target, and return its name."""
    view_name = f"{warehouse.namespace(DEV)}.{report.table}_newest"
    latest_sql = current_records_sql(report, warehouse.register(table).view)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(report.columns)} FROM ({latest_sql})"
    )
    return view_name


def read_latest_records(table: Table, report: VideoReport) -> DataFrame:
    """Return the latest record for each key in an upsert target."""
    return get_latest_rows(table.read().drop("replaced"), report)


def upsert(
    table: Table,
    version: Version,
    rows: DataFrame,
    report: VideoReport,
    progress: Mapping | None = None,
) -> Version:
    """Append the ``rows`` that have a new key or supersede a stored row, and commit them with ``progress``.

    Only stored rows that the batch might replace are ranked. The merge is idempotent: replaying it writes no rows.
    """
    rows = rows.select(*report.columns)
    upserts_df = get_latest_rows(rows, report)
    if version.partitions:
        candidates_df = _read_match_candidates(table, version.partitions, rows, report)
        window = f"OVER (PARTITION BY {', '.join(report.key)} ORDER BY {latest_row_order_sql(report)}, is_new)"
        # A struct inside ``lead`` would be built before the shuffle, so every value would be shuffled twice.
        previous_row_sql = ", ".join(
            f"lead({name}) {window}" for name in report.columns
        )
        upserts_df = (
            union_labelled("is_new", {False: candidates_df, True: upserts_df})
            .selectExpr(
                "*",
                f"row_number() {window} AS place",
                f"if(lead(is_new) {window} IS NULL, NULL, struct({previous_row_sql})) AS replaced",
            )
            .filter("place = 1 AND is_new")
        )
    return table.publish(version, add=table.write(upserts_df), progress=progress)


def build_changelog(stored: DataFrame) -> DataFrame:
    """Return the rows of an upsert target with ``sign`` 1, and retractions of the rows they replaced with -1.

    A signed sum over a set of batches gives their net change. Over the whole table, it gives the sum of current rows.
    """
    after_image = F.struct(*stored.drop("replaced").columns, F.lit(1).alias("sign"))
    before_image = F.col("replaced").withField("sign", F.lit(-1))
    return stored.select(F.inline(F.array(after_image, before_image))).filter(
        "sign IS NOT NULL"
    )


@retry_on_conflict
def compact(table: Table, report: VideoReport) -> None:
    """Rewrite an upsert target with only its latest records, making reads cheaper without changing results."""
    version = table.version()
    if len(version.partitions) > 1:
        latest_df = get_latest_rows(
            table.read(version.partitions).drop("replaced"), report
        )
        table.publish(version, add=table.write(latest_df), drop=version.partitions)


def merge_loads(history: DataFrame, table: Table, report: VideoReport) -> DataFrame:
    """Upsert each load in ``history`` that has not been merged yet, oldest first.

    A load is the set of rows sharing a load timestamp. Returns each load's inserted, updated and ignored key counts,
    and the table's resulting key and view totals. Merging never rolls back a row, so clear the table after a run has
    been withdrawn or repaired.
    """
    version = table.version()
    load_id_col = F.col("wh_loaded_at").cast("string")
    merged_loads = version.progress.get("loads", [])
    pending_df = history.filter(
        ~F.col("wh_loaded_at").isin(
            *(F.lit(load_id).cast("timestamp") for load_id in merged_loads)
        )
    )
    key_counts = dict(
        pending_df.select("wh_loaded_at", *report.key)
        .distinct()
        .groupBy(load_id_col)
        .count()
        .collect()
    )
    for load_id in sorted(key_counts):
        merged_loads = [*merged_loads, load_id]
        version = upsert(
            table,
            version,
            history.filter(F.col("wh_loaded_at") == load_id),
            report,
            {"loads": merged_loads},
        )
    table.refresh_view()

    metrics = _compute_merge_metrics(table.read(version.partitions), list(key_counts))
    log_entries = []
    table_keys, _, table_views = metrics.get(None, (0, 0, 0))
    for load_id in sorted(key_counts):
        inserted, updated, views_delta = metrics.get(load_id, (0, 0, 0))
        table_keys = table_keys + inserted
        table_views = table_views + views_delta
        log_entries.append(
            (
                load_id,
                inserted,
                updated,
                key_counts[load_id] - inserted - updated,
                table_keys,
                table_views,
            )
        )
    return create_local_frame(table.spark, log_entries, _MERGE_SCHEMA).withColumn(
        "wh_loaded_at", load_id_col.cast("timestamp")
    )


def _read_match_candidates(
    table: Table, partitions: Sequence[Partition], rows: DataFrame, report: VideoReport
) -> DataFrame:
    """Read a superset of the latest stored records for the keys in ``rows``, with few superseded records.

    A stored row supersedes its key's rows in all earlier partitions, and an extract restates nearly every key. So
    partitions before the last large one are searched only for keys missing from that partition and later ones.
    """
    row_counts = [partition.rows for partition in partitions]
    size_threshold = max(row_counts) / 2
    last_large_index = max(
        index
        for index, row_count in enumerate(row_counts)
        if row_count >= size_threshold
    )
    recent_df = table.read(partitions[last_large_index:]).drop("replaced")
    # Filtering to the batch's keys costs an extra shuffle, which is only worthwhile if it eliminates most rows.
    if rows.count() < sum(row_counts[last_large_index:]) / 2:
        recent_df = filter_by_hashes(
            recent_df, report.key, rows.select(row_hash(report.key)).distinct()
        )
    if last_large_index == 0:
        return recent_df
    unmatched_df = (
        union_labelled("is_new", {False: recent_df, True: rows})
        .groupBy(*report.key)
        .agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
    )
    older_df = table.read(partitions[:last_large_index]).drop("replaced")
    return recent_df.unionByName(
        filter_by_hashes(
            older_df, report.key, unmatched_df.select(row_hash(report.key))
        )
    )


def _compute_merge_metrics(
    stored: DataFrame, loads: Sequence[str]
) -> dict[str | None, tuple[int, int, int]]:
    """Return (keys inserted, keys updated, views delta) for each of ``loads``, with all others totalled under None."""
    load_id_col = F.col("wh_loaded_at").cast("string")
    metrics_df = (
        stored.select(
            F.when(load_id_col.isin(*loads), load_id_col),
            "views",
            "replaced.views",
            F.isnotnull("replaced"),
        )
        .toDF("load", "views", "views_before", "is_update")
        .groupBy("load")
        .agg(
            F.count_if(~F.col("is_update")),
            F.count_if("is_update"),
            total(as_integer("views")) - total(as_integer("views_before")),
        )
    )
    return {load_id: tuple(metrics) for load_id, *metrics in metrics_df.collect()}
