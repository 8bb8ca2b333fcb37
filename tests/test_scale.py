"""Test the physical plan properties that the jobs rely on to scale on a large cluster."""

import re
from contextlib import ExitStack
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reissue.operators.combine import look_up
from reissue.plans import audits, reports, staged
from reissue.session import (
    _SHUFFLE_CLEANUP_KEY,
    configure,
    materialize,
    checkpoint_and_free_shuffles,
    scratch_folder,
)
from tests.faults import session_setting


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def snapshot(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "model", [staged.stg_daily_video, staged.stg_daily_video_devicetype]
)
def test_video_staging_shuffles_once_after_partial_window_group_limit(
    spark, snapshot, plan_of, model
):
    plan = plan_of(model(spark, snapshot).filter("video_id = 'v1'"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "EqualTo(video_id,v1)" in plan
    assert "RLIKE" not in plan.partition("Exchange")[2]


def test_video_staging_sorts_by_series_and_projects_repeated_columns_first_before_shuffle(
    spark, snapshot, plan_of
):
    plan = re.sub(
        r"#\d+| ASC NULLS FIRST",
        "",
        plan_of(staged.stg_daily_video_devicetype(spark, snapshot)),
    )
    pre_shuffle_plan = plan.partition("Exchange")[2]
    assert "Sort [video_id, device_type, day," in pre_shuffle_plan
    assert (
        "Project [s3_run_ts, wh_loaded_at, video_id, device_type, day,"
        in pre_shuffle_plan
    )


def test_predicate_pushdown_skips_superseded_exports(spark, snapshot, plan_of):
    plan = plan_of(reports.commission_rollup(spark, snapshot))
    assert "EqualNullSafe(source_csv," in plan
    assert "Join" not in plan
    assert "product_name" not in plan


def test_freshness_check_reads_one_column_per_history_table(spark, snapshot, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(audits.check_source_freshness(spark, snapshot)),
    )
    assert sorted(schemas) == [
        "refresh_date:date",
        "s3_run_ts:timestamp",
        "s3_run_ts:timestamp",
    ]


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, NULL, id) AS key", "sha(string(id))"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for name, value in skew_join_settings.items():
            stack.enter_context(session_setting(spark, name, value))
        joined_df = look_up(
            skewed_df, skewed_df.groupBy("key").agg(F.max("id")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("max_rows", "is_local"), [(5, True), (4, False)])
def test_materialize_returns_local_dataframe_only_within_row_limit(
    spark, max_rows, is_local
):
    materialized_df = materialize(spark.range(5), max_rows)
    assert (materialized_df.count(), materialized_df.isLocal()) == (5, is_local)


def test_shuffle_cleanup_preserves_rows_and_session_config(spark):
    original_settings = spark.conf.getAll
    checkpointed_df = checkpoint_and_free_shuffles(
        spark.range(100).groupBy(F.col("id") % 2).count()
    )
    assert (
        sorted(checkpointed_df.collect())
        == sorted(checkpointed_df.collect())
        == [(0, 50), (1, 50)]
    )
    assert spark.conf.getAll.items() - original_settings.items() <= {
        (_SHUFFLE_CLEANUP_KEY, "false")
    }


def cluster(conf):
    """Return a mock SparkSession for a YARN cluster."""
    return Mock(
        conf=conf,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_cluster_uses_configured_dir_for_checkpoints_and_scratch_data():
    session = cluster({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "sandbox").startswith("hdfs:///shared/sandbox-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_initial_shuffle_partitions_scale_with_default_parallelism():
    settings = {}
    session = cluster(Mock(get=settings.get, set=settings.__setitem__))
    session.sparkContext.defaultParallelism = 4_000
    configure(session)
    assert (
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
        == "128000"
    )


def test_cluster_without_checkpoint_dir_raises_error():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_folder(cluster({}), "sandbox")
