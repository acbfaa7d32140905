from __future__ import annotations

import os
from pathlib import Path

import pytest

from marginmill import schemas, start_session
from marginmill.queries.inputs import Inputs
from marginmill.storage.scratch import stage
from tests.support import example as example_rows
from tests.support.rows import write_table
from tests.support.sessions import large_scale_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    return large_scale_session(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Inputs:
    """Write the hand-calculated example month to a data folder and return its ``Inputs``."""
    folder = tmp_path_factory.mktemp("example")
    write_table(folder, schemas.DELIVERIES, example_rows.DELIVERIES)
    write_table(folder, schemas.INVENTORY_LEDGER, example_rows.LEDGER)
    write_table(folder, schemas.COST_OVERRIDES, example_rows.OVERRIDES)
    inputs = Inputs(spark, folder)
    inputs.costs = stage(inputs.costs)
    return inputs
