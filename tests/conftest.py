import os
from contextlib import ExitStack

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.streams import FileStreamSource
from truestars.operators.skew import HOT_KEY_ROWS_SETTING
from truestars.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC that observes DST to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("truestars-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables_of_two_sizes(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def configure(spark):
    """Set Spark session config values for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(key, value):
            cleanup.callback(spark.conf.unset, key)
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def as_if_large(configure):
    """Force large-input code paths on small inputs: salting, shuffle joins and multiple tasks."""
    configure(HOT_KEY_ROWS_SETTING, "20")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")
