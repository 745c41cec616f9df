import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from feedsync.session import build_session
from feedsync.sinks.versioned import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.compare import override_settings
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task, so failed tasks are retried as they would be on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables' sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def many_small_tasks(spark):
    """Disable AQE partition coalescing, so small datasets are distributed like large ones."""
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each write in the test, in order, with untruncated scan metadata."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        # Writes run in multiple threads, so the output of ``explain`` would be interleaved.
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans


@pytest.fixture
def failing_writes(monkeypatch):
    """Return a context manager in which every write to the named table raises ``OSError``."""
    original_write = VersionedTable.write

    @contextmanager
    def inject_write_failures(table_name):
        def write_or_fail(table, *args):
            if table.location.endswith(table_name):
                raise OSError("no space left")
            return original_write(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "write", write_or_fail)
            yield

    return inject_write_failures


@pytest.fixture
def lost_tasks(spark, monkeypatch, tmp_path):
    """Return a context manager that clears caches before each write and fails each write task once."""
    original_init = DataFrameWriter.__init__
    failure_marker = tmp_path / "a task has failed"

    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("the executor is gone")

    def init_failing_writer(writer, df):
        spark.catalog.clearCache()
        original_init(writer, df.mapInArrow(fail_at_end_of_first_attempt, df.schema))

    @contextmanager
    def inject_task_failures():
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "__init__", init_failing_writer)
            yield
        assert failure_marker.exists()

    return inject_task_failures
