import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from duewatch.operators.ordering import BLOCK_ROWS_CONFIG_KEY
from duewatch.session import build_session
from tests import made_up
from tests.support import create_data_dir, read_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def portfolio(tmp_path_factory) -> str:
    """Create a data directory of synthetic tables with edge-case rows and a known predictive signal."""
    loans = made_up.make_loan_features(3_000)
    return create_data_dir(
        tmp_path_factory.mktemp("portfolio"),
        loan_features=loans,
        loans_raw=made_up.make_raw_loans(3_000),
        new_loans=made_up.new_loans(1_500),
        score_log=made_up.score_log(3_000),
        model_packages=made_up.make_package_table(made_up.package(loans)),
    )


@pytest.fixture(scope="session")
def loans(portfolio) -> pd.DataFrame:
    return read_frame(portfolio, "loan_features").set_index("row_id").sort_index()


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Split small inputs into many blocks and partitions to exercise the large-input code paths."""
    conf = {
        BLOCK_ROWS_CONFIG_KEY: "17",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
