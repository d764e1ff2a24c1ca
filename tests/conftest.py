import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from spinney import scratch
from spinney.limits import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from spinney.operators import grouping
from spinney.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["given", "odd", "empty"])
def tables(request):
    """Return a table directory, parametrized over the provided, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limit_rows(configure):
    """Lower the task and broadcast row limits so small inputs exercise the large-input code paths."""
    return lambda max_rows: configure(
        {TASK_ROWS_KEY: max_rows, BROADCAST_ROWS_KEY: max_rows}
    )


@pytest.fixture
def limit(limit_rows, monkeypatch):
    """Apply ``limit_rows`` and fail the test if a kernel receives more than twice the limit."""
    original_to_numpy = grouping._to_numpy

    def set_limit(max_rows):
        def checked_to_numpy(table):
            assert len(table) <= 2 * max_rows, "a task was handed too many rows"
            return original_to_numpy(table)

        limit_rows(max_rows)
        monkeypatch.setattr(grouping, "_to_numpy", checked_to_numpy)

    return set_limit


@pytest.fixture
def stored(monkeypatch):
    """Record each scratch write: its ``columns``, its ``rows`` count and the number of ``live`` tables after it."""
    writes = []
    paths = []
    original_store = scratch._store

    def store_spy(df, path):
        table = original_store(df, path)
        paths.append(Path(path))
        row_count = sum(
            pq.read_metadata(file).num_rows for file in paths[-1].glob("part-*")
        )
        writes.append(
            SimpleNamespace(
                columns=df.columns, rows=row_count, live=sum(map(Path.exists, paths))
            )
        )
        return table

    monkeypatch.setattr(scratch, "_store", store_spy)
    return writes


@pytest.fixture
def tally(spark, monkeypatch):
    """Patch a module's function to sum ``metric_fn(*args)`` over its calls in all tasks, using an accumulator."""

    def instrument(module, name, metric_fn):
        accumulator = spark.sparkContext.accumulator(0)
        original_fn = getattr(module, name)

        def wrapper(*args, **kwargs):
            accumulator.add(int(metric_fn(*args)))
            return original_fn(*args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return accumulator

    return instrument
