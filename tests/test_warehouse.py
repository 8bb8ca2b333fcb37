from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from reissue.jobs.refresh import publish_models
from reissue.registry import COMMISSIONS, DAILY_VIDEO
from reissue.session import map_concurrently
from reissue.warehouse import DEV, MARTS, Table, Warehouse, WriteConflict
from tests.builders import (
    history,
    collect_sorted,
    make_referral_row,
    values,
    make_video_row,
)


@pytest.fixture
def table(warehouse):
    return warehouse.history(DAILY_VIDEO)


def runs(spark, *days):
    return history(
        spark, DAILY_VIDEO, [make_video_row(day, views=str(day)) for day in days]
    )


def test_written_rows_are_invisible_until_published(spark, table):
    written_partitions = table.write(runs(spark, 1, 1, 2, None))
    assert sorted(partition.rows for partition in written_partitions) == [1, 1, 2]
    assert table.read().isEmpty()
    table.publish(table.version(), add=written_partitions)
    assert values(table.read(), "views") == ["1", "1", "2", "None"]


def test_reads_have_snapshot_isolation(spark, table):
    table.append(runs(spark, 1))
    snapshot_df = table.read()
    table.overwrite(runs(spark, 2))
    assert (values(snapshot_df, "views"), values(table.read(), "views")) == (
        ["1"],
        ["2"],
    )


def test_publish_from_stale_version_raises_write_conflict(table):
    base_version = table.version()
    table.publish(base_version, progress={"writer": 1})
    with pytest.raises(WriteConflict):
        table.publish(base_version, progress={"writer": 2})
    assert table.version().progress == {"writer": 1}


def test_concurrent_appends_are_all_visible_in_table_and_view(spark, warehouse, table):
    warehouse.register(table)
    map_concurrently(lambda day: table.append(runs(spark, day)), range(1, 7))
    assert (
        values(table.read(), "views")
        == values(spark.table(table.view), "views")
        == list("123456")
    )


def test_null_empty_and_special_partition_keys_remain_distinct(spark, warehouse):
    partition_values = [None, "", "a/b=c", "x" * 400]
    commissions = warehouse.history(COMMISSIONS)
    commissions.append(
        history(
            spark,
            COMMISSIONS,
            [make_referral_row(source_csv=value) for value in partition_values],
        )
    )
    assert (
        values(commissions.read(), "source_csv")
        == values(commissions.sizes(), "source_csv")
        == partition_values
    )


def test_dropping_adopted_partition_preserves_source_data(
    spark, warehouse, table, tmp_path
):
    runs(spark, 1, 2, None).write.parquet(str(tmp_path / "dump"))
    table.adopt(str(tmp_path / "dump"))
    table.adopt(str(tmp_path / "dump"))
    version = warehouse.register(table).version()
    table.publish(
        version,
        drop=[
            part
            for part in version.partitions
            if part.key["s3_run_ts"] == "2025-08-01 06:00:00"
        ],
    )
    assert (
        values(table.read(), "views")
        == values(spark.table(table.view), "views")
        == ["2", "None"]
    )
    assert spark.read.parquet(str(tmp_path / "dump")).count() == 3


def test_append_resolves_columns_by_name_and_fills_missing_load_timestamp(spark, table):
    started_at = datetime.now(timezone.utc)
    table.append(
        spark.range(1).select(F.lit("7").alias("views"), F.lit("v").alias("video_id"))
    )
    ((video_id, views, likes, loaded_at),) = collect_sorted(
        table.read(), "video_id", "views", "likes", "wh_loaded_at"
    )
    assert (video_id, views, likes) == ("v", "7", None)
    assert started_at <= loaded_at <= datetime.now(timezone.utc)


def test_provision_registers_existing_data_in_empty_catalog(spark, warehouse, table):
    table.append(runs(spark, 1, 2))
    reopened = Warehouse(
        spark.newSession(), warehouse.root.uri, prefix=f"again_{warehouse.prefix}"
    )
    reopened.provision()
    assert reopened.spark.table(f"{reopened.prefix}raw_video.daily_video").count() == 2
    inventory = collect_sorted(
        reopened.inventory(), "namespace_name", "table_name", "row_count"
    )
    assert len(inventory) == 10
    assert {
        ("raw_video", "daily_video", 2),
        ("raw_referral", "orders", 0),
        ("dev", None, None),
    } <= set(inventory)


def test_reset_drops_all_tables_and_marks_their_folders_unused(spark, warehouse, table):
    table.append(runs(spark, 1))
    warehouse.save(MARTS, "totals", spark.range(3))
    assert warehouse.unused_folders() == []
    warehouse.provision(reset=True)
    assert spark.table(table.view).isEmpty()
    assert not spark.catalog.tableExists(f"{warehouse.prefix}{MARTS}.totals")
    assert sum("/data/" in folder for folder in warehouse.unused_folders()) == 2


def test_reset_drops_managed_tables_and_namespaces_without_deleting_files(
    spark, warehouse, tmp_path
):
    dev_namespace = warehouse.namespace(DEV)
    spark.sql(
        f"ALTER DATABASE {dev_namespace} SET PROPERTIES ('note' = 'before the reset')"
    )
    spark.range(3).write.saveAsTable(f"{dev_namespace}.plain")
    kinds_df = spark.sql("SELECT 1 AS n, explode(array('a=b/c', NULL)) AS kind")
    kinds_df.write.saveAsTable(f"{dev_namespace}.parted", partitionBy="kind")
    files = sorted(tmp_path.rglob("*.parquet"))
    warehouse.provision(reset=True)
    assert [
        table
        for table in spark.catalog.listTables(dev_namespace)
        if not table.isTemporary
    ] == []
    assert "before the reset" not in str(
        spark.sql(f"DESCRIBE DATABASE EXTENDED {dev_namespace}").collect()
    )
    assert files and sorted(tmp_path.rglob("*.parquet")) == files
    (unused_folder,) = warehouse.unused_folders()
    assert all(f"file:{file}".startswith(unused_folder) for file in files)
    spark.range(1).write.saveAsTable(f"{dev_namespace}.plain")


def test_only_dropped_partitions_and_older_versions_are_unused(spark, table):
    table.append(runs(spark, 1, 2))
    version = table.version()
    table.publish(version, drop=version.partitions[:1])
    assert table.unused_folders() == [
        version.partitions[0].folder,
        f"{table.folder.uri}/version-000000000001",
    ]
