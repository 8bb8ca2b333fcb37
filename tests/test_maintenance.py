from unittest.mock import patch

import pytest

from reissue.jobs import maintenance, upsert
from reissue.jobs.refresh import rebuild_from_lake
from reissue.models.staging import staged
from reissue.operators.versions import get_latest_rows
from reissue.registry import DAILY_VIDEO
from reissue.sources.lake import ParquetLake
from reissue.warehouse.table import Table
from tests.builders import (
    NOW,
    august_timestamp,
    history,
    collect_sorted,
    values,
    make_video_row,
    write_object,
)
from tests.faults import SimulatedCrash, crash_at


@pytest.fixture
def table(warehouse):
    return warehouse.history(DAILY_VIDEO)


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake with a single run, dated 1 August, holding two days of data for one video."""
    columns = {
        "video_id": ["v1", "v1"],
        "day": ["2025-07-01", "2025-07-02"],
        "views": [1, 1],
    }
    write_object(tmp_path / "lake", DAILY_VIDEO, "20250801060000", columns)
    return ParquetLake(spark, str(tmp_path / "lake"))


def test_repair_is_idempotent_and_leaves_other_runs_unchanged(
    spark, warehouse, table, lake
):
    table.append(
        history(spark, DAILY_VIDEO, [make_video_row(1)] * 3 + [make_video_row(2)])
    )
    first_repair_df = maintenance.repair_runs(lake, warehouse, NOW, [DAILY_VIDEO])
    actual = collect_sorted(first_repair_df, "action", "missing_rows", "surplus_rows")
    assert actual == [("repaired", 1, 2), ("unverifiable", None, None)]
    expected = [
        (august_timestamp(1), "2025-07-01"),
        (august_timestamp(1), "2025-07-02"),
        (august_timestamp(2), "2025-07-01"),
    ]
    assert collect_sorted(table.read(), "s3_run_ts", "day") == expected
    assert values(
        maintenance.repair_runs(lake, warehouse, NOW, [DAILY_VIDEO]), "action"
    ) == ["intact", "unverifiable"]


def test_rebuild_keeps_only_rows_from_lake(spark, warehouse, table, lake):
    table.append(
        history(
            spark,
            DAILY_VIDEO,
            [make_video_row(1, views="8"), make_video_row(2, views="9")],
        )
    )
    assert values(
        rebuild_from_lake(lake, warehouse, DAILY_VIDEO, NOW).models[DAILY_VIDEO],
        "views",
    ) == [1, 1]


def test_rebuild_preserves_history_on_failure_or_missing_lake(
    spark, warehouse, table, lake, tmp_path
):
    table.append(history(spark, DAILY_VIDEO, [make_video_row(2, views="9")]))
    for invalid_root in (tmp_path / "mistyped", tmp_path):
        with pytest.raises(FileNotFoundError):
            rebuild_from_lake(
                ParquetLake(spark, str(invalid_root)), warehouse, DAILY_VIDEO, NOW
            )
    with crash_at(Table, "write", after=True), pytest.raises(SimulatedCrash):
        rebuild_from_lake(lake, warehouse, DAILY_VIDEO, NOW)
    assert values(table.read(), "views") == ["9"]


def test_merge_resumes_from_first_unmerged_load(spark, warehouse):
    late_arriving_rows = [
        make_video_row(
            2, video_id=video_id, views="2", wh_loaded_at=august_timestamp(9)
        )
        for video_id in ("v1", "v2")
    ]
    history_df = history(
        spark,
        DAILY_VIDEO,
        [make_video_row(1), make_video_row(3, views="3"), *late_arriving_rows],
    )
    target_table = upsert.winners_table(warehouse, DAILY_VIDEO)
    with crash_at(Table, "publish", after=True), pytest.raises(SimulatedCrash):
        upsert.merge_loads(history_df, target_table, DAILY_VIDEO)
    merge_stats_df = upsert.merge_loads(history_df, target_table, DAILY_VIDEO)
    assert collect_sorted(merge_stats_df) == [
        (august_timestamp(3, 7), 0, 1, 0, 1, 3),
        (august_timestamp(9), 1, 0, 1, 2, 5),
    ]
    assert upsert.merge_loads(history_df, target_table, DAILY_VIDEO).isEmpty()
    assert collect_sorted(
        upsert.read_latest_records(target_table, DAILY_VIDEO)
    ) == collect_sorted(get_latest_rows(history_df, DAILY_VIDEO))


def test_upsert_writes_only_newer_records_and_compaction_preserves_results(
    spark, warehouse
):
    table = upsert.winners_table(warehouse, DAILY_VIDEO)
    view = upsert.publish_latest_view(warehouse, table, DAILY_VIDEO)
    video_ids = [None, *map(str, range(999))]
    full_load_df = history(
        spark,
        DAILY_VIDEO,
        [make_video_row(2, video_id=video_id) for video_id in video_ids],
    )
    restated_rows = [
        make_video_row(3, video_id=video_id, views="2") for video_id in video_ids[:18]
    ]
    incremental_df = history(
        spark,
        DAILY_VIDEO,
        [
            *restated_rows,
            *restated_rows,
            make_video_row(1, video_id="500", views="stale"),
        ],
    )
    for batch_df in (full_load_df, incremental_df, incremental_df):
        version = upsert.upsert(table, table.version(), batch_df, DAILY_VIDEO)
    assert [partition.rows for partition in version.partitions] == [1000, 18]

    expected = collect_sorted(
        get_latest_rows(full_load_df.union(incremental_df), DAILY_VIDEO)
    )
    assert collect_sorted(spark.table(view)) == expected
    upsert.compact(table, DAILY_VIDEO)
    assert [partition.rows for partition in table.version().partitions] == [1000]
    assert collect_sorted(spark.table(view)) == expected


def test_stored_rows_ranked_by_upsert_do_not_grow_with_run_count(spark, warehouse):
    table = upsert.winners_table(warehouse, DAILY_VIDEO)
    with patch.object(
        upsert, "union_labelled", wraps=upsert.union_labelled
    ) as union_spy:
        for run in range(1, 6):
            batch_df = history(
                spark,
                DAILY_VIDEO,
                [make_video_row(run, video_id=str(i)) for i in range(20)],
            )
            upsert.upsert(table, table.version(), batch_df, DAILY_VIDEO)
    _, dfs_by_label = union_spy.call_args.args
    assert values(dfs_by_label[False], "s3_run_ts") == [august_timestamp(4)] * 20


def test_upsert_builds_replaced_struct_after_shuffle(spark, warehouse, capsys):
    table = upsert.winners_table(warehouse, DAILY_VIDEO)
    version = upsert.upsert(
        table,
        table.version(),
        history(spark, DAILY_VIDEO, [make_video_row(1)]),
        DAILY_VIDEO,
    )
    with patch.object(table, "write", return_value=[]) as mock_write:
        upsert.upsert(
            table,
            version,
            history(spark, DAILY_VIDEO, [make_video_row(2)]),
            DAILY_VIDEO,
        )
    mock_write.call_args.args[0].explain()
    _, exchange, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert exchange
    assert "struct(" not in pre_shuffle_plan


def test_upsert_matches_edge_case_keys_across_partitions(spark, warehouse):
    def make_baseline_rows(run):
        return [make_video_row(run, video_id=f"steady {i}") for i in range(20)]

    null_key = {"video_id": None, "day": None}
    loads = [
        [
            *make_baseline_rows(2),
            make_video_row(2, **null_key),
            make_video_row(2, video_id=""),
            make_video_row(None, video_id="untimed"),
        ],
        [
            make_video_row(3, views=views, **null_key)
            for views in ("3", "3", "10", None)
        ],
        make_baseline_rows(4),
        [],
        [
            *make_baseline_rows(5),
            make_video_row(5, views="5", **null_key),
            make_video_row(1, video_id=""),
            make_video_row(5, video_id="untimed"),
        ],
        [
            make_video_row(6, video_id="", views=None),
            make_video_row(6, video_id=None),
            make_video_row(5, views="5", **null_key),
        ],
    ]
    table = upsert.winners_table(warehouse, DAILY_VIDEO)
    for rows in loads:
        upsert.upsert(
            table, table.version(), history(spark, DAILY_VIDEO, rows), DAILY_VIDEO
        )

    edge_cases_df = table.read().filter(
        "video_id IS NULL OR video_id NOT LIKE 'steady%'"
    )
    assert collect_sorted(
        edge_cases_df, "video_id", "day", "views", "replaced.s3_run_ts"
    ) == [
        (None, None, "1", None),
        (None, None, "3", august_timestamp(2)),
        (None, None, "5", august_timestamp(3)),
        (None, "2025-07-01", "1", None),
        ("", "2025-07-01", None, august_timestamp(2)),
        ("", "2025-07-01", "1", None),
        ("untimed", "2025-07-01", "1", None),
    ]
    assert edge_cases_df.filter("replaced IS NULL").count() == 4
    history_df = history(spark, DAILY_VIDEO, [row for rows in loads for row in rows])
    assert collect_sorted(
        upsert.read_latest_records(table, DAILY_VIDEO)
    ) == collect_sorted(get_latest_rows(history_df, DAILY_VIDEO))
