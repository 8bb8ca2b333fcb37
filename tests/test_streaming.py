"""Streaming tests covering multi-batch input and recovery from a crash between publishing and checkpointing a batch."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from reissue.jobs import upsert
from reissue.plans import sql
from reissue.registry import COMMISSIONS, DAILY_VIDEO, VIDEO_DEVICE
from reissue.sources.snapshot import SCHEMAS
from reissue.streaming import models, monitors
from reissue.streaming.running import StreamRun
from reissue.warehouse import Table
from tests.builders import history, collect_sorted, values, make_video_row
from tests.comparing import assert_same_table, run_duckdb_query
from tests.faults import crash_at
from tests.snapshots import generate_edge_case_tables, write_snapshot

NUM_BATCHES = 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write an edge-case snapshot, plus the same rows shuffled into per-batch subdirectories."""
    tables = generate_edge_case_tables(seed=1)
    root = write_snapshot(tmp_path_factory.mktemp("streams"), tables)
    shuffled = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
    for batch_id in range(NUM_BATCHES):
        (root / f"batch-{batch_id}").mkdir()
        write_snapshot(
            root / f"batch-{batch_id}",
            {name: rows[batch_id::NUM_BATCHES] for name, rows in shuffled.items()},
        )
    return root


@pytest.fixture
def stream(spark, folder):
    def read_stream(table_name):
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(f"{folder}/batch-*/{table_name}.parquet")

    return read_stream


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoints"))


def run_with_restart(start_query):
    with crash_at(Table, "publish", after=True), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def append_and_read_stream(spark, base_dir, report, rows):
    """Append rows to the report's history directory and return a streaming DataFrame over it."""
    history(spark, report, rows).write.parquet(
        str(base_dir / report.history), mode="append"
    )
    return spark.readStream.schema(SCHEMAS[report.history]).parquet(
        str(base_dir / report.history)
    )


def assert_matches_expected(actual_df, query_name, snapshot_dir):
    expected = run_duckdb_query(sql.statement(query_name), snapshot_dir)
    assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)


def test_current_commissions(stream, warehouse, run, folder):
    run_with_restart(
        lambda: models.stream_current_rows(
            stream(COMMISSIONS.history), warehouse, COMMISSIONS, run
        )
    )
    assert_matches_expected(
        models.current_rows_table(warehouse, COMMISSIONS).read(),
        "stream_current_commissions",
        folder,
    )


def test_device_totals(stream, warehouse, run, folder):
    run_with_restart(
        lambda: models.stream_device_totals(
            stream(VIDEO_DEVICE.history), warehouse, run
        )
    )
    assert_matches_expected(
        models.device_totals_table(warehouse).read(),
        "stream_device_daily_totals",
        folder,
    )


def test_device_totals_reflect_restatements_across_compaction(
    spark, warehouse, run, tmp_path
):
    def ingest_and_collect_totals(rows):
        models.stream_device_totals(
            append_and_read_stream(spark, tmp_path, VIDEO_DEVICE, rows), warehouse, run
        ).awaitTermination()
        return collect_sorted(
            spark.table(models.device_totals_table(warehouse).view),
            "staged_rows",
            "views",
        )

    state_table = models.device_totals_state_table(warehouse)
    assert ingest_and_collect_totals(
        [make_video_row(1, video_id=video_id) for video_id in "abcdefghijklmnopqrst"]
    ) == [(20, 20)]
    restated_rows = [
        make_video_row(2, video_id="a", views="100"),
        make_video_row(2, video_id="b", views="malformed"),
    ]
    assert ingest_and_collect_totals(
        [*restated_rows, make_video_row(1, video_id="c")]
    ) == [(19, 118)]
    assert [partition.rows for partition in state_table.version().partitions] == [20, 2]
    upsert.compact(state_table, VIDEO_DEVICE)
    assert ingest_and_collect_totals([make_video_row(3, video_id="b", views="7")]) == [
        (20, 125)
    ]


def test_pairing_appends_only_new_or_changed_keys(spark, warehouse, run, tmp_path):
    for daily_ids, device_ids in (("abcde", "a"), ("a", "abz")):
        ids_by_report = {DAILY_VIDEO: daily_ids, VIDEO_DEVICE: device_ids}
        rows = {
            report: [make_video_row(1, video_id=video_id) for video_id in ids]
            for report, ids in ids_by_report.items()
        }
        streams = [
            append_and_read_stream(spark, tmp_path, report, rows[report])
            for report in ids_by_report
        ]
        monitors.stream_report_pairing(*streams, warehouse, run).awaitTermination()
    assert collect_sorted(
        monitors.pairing_table(warehouse).read().drop("s3_run_ts")
    ) == [(2, 3, 1)]
    assert monitors.pairing_state_table(warehouse).read().count() == 5 + 2


def test_quality_counters(stream, warehouse, run, folder):
    run_with_restart(
        lambda: monitors.stream_quality_counters(
            stream(VIDEO_DEVICE.history), warehouse, run
        )
    )
    assert_matches_expected(
        monitors.quality_counters_table(warehouse).read(),
        "stream_quality_counters",
        folder,
    )


def test_report_pairing(stream, warehouse, run, folder):
    daily_df = stream(DAILY_VIDEO.history)
    device_df = stream(VIDEO_DEVICE.history)
    run_with_restart(
        lambda: monitors.stream_report_pairing(daily_df, device_df, warehouse, run)
    )
    assert_matches_expected(
        monitors.pairing_table(warehouse).read(), "stream_report_pairing", folder
    )
