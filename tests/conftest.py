import os
from pathlib import Path

import pytest

from comptoir.session import build_session
from comptoir.storage.raw_zone import RawZone
from comptoir.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Allow two attempts per task so that tests can inject a failure and verify the retry.
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep the working directory, and therefore this package, off the workers' sys.path, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("comptoir tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extracts(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def extracts(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
