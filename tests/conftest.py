"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from ownershift import build_session
from ownershift.distributed import skew
from ownershift.session import scoped_settings
from tests import messy_catalog, small_catalog
from tests.support import FORCE_SKEW_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths: disable auto-broadcast and treat nearly every key as hot."""
    with scoped_settings(spark, FORCE_SKEW_SETTINGS):
        yield


@pytest.fixture
def sampled(monkeypatch):
    """Record the join keys and input files of every ``skew.hot_keys`` call."""
    calls, original_hot_keys = [], skew.hot_keys

    def hot_keys_spy(rows, keys):
        calls.append((list(keys), " ".join(rows.inputFiles())))
        return original_hot_keys(rows, keys)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    return calls


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), messy_catalog.tables(seed=1))


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Provide the sample tables with default settings, and the messy tables with ``as_if_huge``."""
    if request.param == "messy":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), small_catalog.TABLES)
