import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("footfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # The tests keep stored tables and checkpoints in a fresh folder of their
    # own unless the session already names a shared one.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="footfall-ckpt-"))
    session.conf.set("footfall.store.dir", tempfile.mkdtemp(prefix="footfall-store-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
