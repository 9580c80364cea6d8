"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from clickfold.operators import joins, ordering
from clickfold.runtime import build_session
from tests import sites


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Click timestamps are timezone-naive, so a session time zone with DST must give the same results as UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    return sites.write_site(
        tmp_path_factory.mktemp("awkward"), **sites.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return sites.write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-table code paths on small data: no broadcast joins, salted keys and many partitions."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
