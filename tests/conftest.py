import os
from contextlib import contextmanager
from itertools import count

import pytest

from tests import awkward
from wordloom.session import build_session
from wordloom.sources.storage import HadoopPath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Stored timestamps are timezone-naive. A zone with DST exposes code that assumes UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, awkward.tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    """Return a data directory where all tables are empty except those of the saved model."""
    data_dir = tmp_path_factory.mktemp("empty")
    tables = awkward.tables()
    awkward.write_tables(
        data_dir,
        {
            name: rows if name.startswith("model") else []
            for name, rows in tables.items()
        },
    )
    return str(data_dir)


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that allows ``n_successful`` commits and fails the next one.

    The failure occurs after that commit's data has been written.
    """

    @contextmanager
    def inject_commit_failure(n_successful: int = 0):
        original_write_text = HadoopPath.write_text
        commit_counter = count()

        def write_or_fail(path: HadoopPath, text: str) -> None:
            if text == "" and next(commit_counter) >= n_successful:
                raise OSError("stopped for the test")
            original_write_text(path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(HadoopPath, "write_text", write_or_fail)
            yield

    return inject_commit_failure
