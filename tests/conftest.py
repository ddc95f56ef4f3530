"""Fixtures: a shared local SparkSession, an empty lakehouse, landing zone and inbox per test, and edge-case extracts."""

import pyarrow.parquet as pq
import pytest

from haulhouse.session import build_session
from haulhouse.sources.extracts import EXTRACT_SCHEMAS
from haulhouse.sources.feeds import read_file_stream
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.landing import Landing
from tests.awkward import generate_edge_case_tables
from tests.samples import make_arrow_table, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lake")


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new Parquet file and returns a new stream over its directory."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_stream(extract_name, rows):
        pq.write_table(
            make_arrow_table(extract_name, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        return read_file_stream(spark, str(inbox), EXTRACT_SCHEMAS[extract_name])

    return write_and_stream


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
