"""Spark session configuration, checkpointing and other helpers shared by all jobs."""

from __future__ import annotations

import atexit
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_LOCAL_ROWS = 50_000

# Tuning defaults, applied only if not already set on the session.
TUNING_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw rows compress to a few bytes each, so default-sized splits would contain too many rows.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Let splits grow for multi-terabyte inputs to keep the task count manageable.
    "spark.sql.files.maxPartitionNum": "400000",
    # Each task writes to only a few partitions, so concurrent writers are faster than sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The default timestamp encoding has no statistics, which prevents data skipping on run or load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Several copies of each Arrow batch are held off-heap, so batches of long strings must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Static configuration that can only be set at application startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_FILE_SINK_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reissue").config(
        map=_STARTUP_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # This logger prints a harmless stack trace for glob paths, which every table's view uses.
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(_FILE_SINK_LOGGER, log4j.Level.ERROR)
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults to an existing session and set its time zone to UTC to match run and load times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (TUNING_CONF | _get_parallelism_conf(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be accessible to all executors and survive executor loss. Clusters configure it with
    ``spark.checkpoint.dir``; only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_folder()
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is not recomputed on reuse or after executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_frame``, but remove shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    # A DataFrame captures this setting when it is created, so enable it only for that step.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return checkpoint_frame(cleanup_enabled_df)


def create_local_frame(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from file-level metadata records.

    Its size is known to the optimizer, so Spark broadcasts it only if it is below the session's broadcast threshold.
    """
    spark_schema = _parse_schema(schema)
    named_records = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(named_records, to_arrow_schema(spark_schema)), spark_schema
    )


def materialize(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize a DataFrame with one row per file for reuse: locally up to ``max_rows``, or else as a checkpoint."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return checkpoint_frame(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items, running their Spark jobs concurrently. Results keep the input order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(func), item) for item in items]
        return [future.result() for future in futures]


def _get_parallelism_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for two tasks per core, since scans that skip superseded files are skewed.

    Clusters get a minimum task count because they may still be scaling up. Their shuffles also start with many more
    partitions, which adaptive query execution coalesces to fit the data. That keeps partitions at a few hundred
    megabytes for 100 TB on a thousand executors.
    """
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism, 0 if _is_local(spark) else 200
    )
    conf = dict.fromkeys(
        ["spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"],
        str(num_tasks),
    )
    if (
        not _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            min(16 * num_tasks, 200_000)
        )
    return conf


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _create_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reissue-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


@cache
def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
