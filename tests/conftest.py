import os
from pathlib import Path

import pytest

from eigenlens.session import build_local_session

pytest.register_assert_rewrite("tests.tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session whose workers cannot import the package, as on a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        patch.delenv("PYTHONPATH", raising=False)
        session = build_local_session(
            8, "6g", {"spark.sql.session.timeZone": "America/Los_Angeles"}
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir):
    """Provide a small data directory made up almost entirely of edge-case rows."""
    from tests.odd_rows import write_edge_case_tables

    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), data_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
