import os
from pathlib import Path

import pytest

from feedtrace.session import build_session
from feedtrace.sources.tables import SCHEMAS
from tests.odd_tables import EdgeCaseTables
from tests.support import write_rows

# The tests run thousands of tiny queries, so the optimizing JIT compiler (C2) is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedtrace-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    temp_dir = str(tmp_path_factory.mktemp("odd"))
    EdgeCaseTables(seed=1).write(temp_dir, SCHEMAS)
    return temp_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    temp_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        write_rows(f"{temp_dir}/{table_name}.parquet", table_name, [])
    return temp_dir


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
