import os
import uuid
from pathlib import Path

import pytest

from reissue.session import build_session
from reissue.warehouse import Warehouse
from tests.snapshots import write_snapshot

# The tests run thousands of tiny jobs, which are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def on_rows(spark, tmp_path):
    """Return a function that runs a plan on a snapshot containing only the given rows for each named table."""
    return lambda plan, **tables: plan(spark, str(write_snapshot(tmp_path, tables)))
