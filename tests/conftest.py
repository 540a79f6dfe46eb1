import os

import pytest
from pyspark.sql import SparkSession

from marketstar.schemas import RAW_SCHEMAS
from marketstar.sources.raw import RawTables


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make_raw(spark):
    """Build the nine raw tables from Python rows; tables not given are empty."""

    def build(**rows) -> RawTables:
        frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}
        return RawTables(**frames)

    return build
