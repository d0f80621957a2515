import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from homeledger.session import build_session
from tests.support import odd_tables
from tests.support.frames import settings, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            # Use a time zone with DST to catch code that treats local timestamps as instants.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: provided samples and generated edge-case and empty tables."""
    test_data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{test_data_dir}/sf0.01",
        "large": f"{test_data_dir}/sf0.1",
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd")),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the join plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
