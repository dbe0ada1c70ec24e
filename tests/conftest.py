import os
from contextlib import contextmanager

import pytest

from curbflow.session import build_session
from curbflow.sources import workspace
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Yield a local SparkSession in a non-UTC time zone, since results must not depend on it."""
    session = build_session(
        "curbflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        previous = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def intermediates(tmp_path_factory, monkeypatch):
    """Return a function listing the name prefixes of the test's intermediate tables on disk."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    return lambda: sorted(
        path.name.rsplit("-", 1)[0] for path in shared_dir.glob("curbflow/*")
    )


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table except zones is empty."""
    tables = {
        name: rows if name == "zones" else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
