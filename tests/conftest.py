import os
from pathlib import Path

import pytest

from epistrata.countries import default_rules
from epistrata.session import build_session
from epistrata.sources.store import Store
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so allocation, compilation and plan string generation dominate.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxPlanStringLength": "64",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), partition_days=7)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="session")
def rules(spark):
    return default_rules(spark)
