import os

import pytest
from pyspark.sql import SparkSession

from bizhours.operators.skew import ROWS_PER_SALT_SETTING
from bizhours.sources.tables import Tables
from tests import awkward_tables
from tests.helpers import override_spark_conf


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST, because results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    awkward_tables.write(folder, awkward_tables.generate_tables(seed=1))
    return folder


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def salting(spark):
    """Lower the salting threshold so that keys with few rows are treated as hot keys."""
    with override_spark_conf(spark, {ROWS_PER_SALT_SETTING: "10"}):
        yield
