"""Test helpers for reading tables and files without Spark and for comparing results."""

import json
import math
import uuid
from collections import defaultdict, namedtuple
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinney.sources.tables import SCHEMAS

Stage = namedtuple("Stage", "tasks shuffled read")


def to_records(table):
    record_type = namedtuple("Record", table.column_names)
    return [record_type(*values) for values in zip(*table.to_pydict().values())]


def collect(df):
    return to_records(df.toArrow())


def create_df(spark, rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def load(folder, table_name):
    return to_records(pq.read_table(f"{folder}/{table_name}.parquet"))


def group_rows(rows, key=lambda row: row.dataset):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def load_points_by_dataset(folder, table_name="point_sets"):
    """Return each dataset's finite points as {id: (x, y)}, in ascending ID order."""
    rows = sorted(row for row in load(folder, table_name) if all_finite(row.x, row.y))
    return {
        dataset: {row[0]: (row.x, row.y) for row in group}
        for dataset, group in group_rows(rows).items()
    }


def load_edges_by_dataset(folder, table_name):
    """Return each dataset's finite edges as (w, p1, p2, edge_id), or an empty list if none are finite."""
    return {
        dataset: [
            (row.w, (row.p1x, row.p1y), (row.p2x, row.p2y), getattr(row, "edge_id", 0))
            for row in group
            if all_finite(*row[-5:])
        ]
        for dataset, group in group_rows(load(folder, table_name)).items()
    }


def load_housing_positions(folder):
    rows = sorted(load(folder, "housing_blocks"))
    return {
        r.block_id: (r.latitude, r.longitude)
        for r in rows
        if all_finite(r.latitude, r.longitude)
    }


def load_stores_by_region(folder):
    regions = defaultdict(dict)
    for row in sorted(load(folder, "store_locations")):
        try:
            lon, lat = json.loads(row.geometry_coordinates, parse_int=float)
            if all_finite(lon, lat):
                regions[row.properties_subdivision][row.row_id] = (lat, lon)
        except (TypeError, ValueError):
            continue
    return regions


def vectors(folder):
    rows = [
        row
        for row in sorted(load(folder, "embeddings"))
        if len(row.embedding or []) == 64
    ]
    return {
        row.vec_id: tuple(row.embedding) for row in rows if all_finite(*row.embedding)
    }


def min_id_by_position(points):
    """Invert {id: position} to {position: minimum id}."""
    return {
        position: point_id
        for point_id, position in sorted(points.items(), reverse=True)
    }


def read_saved_lines(root, folder):
    """Return the lines of each dataset partition, reading its part files in filename order."""
    lines = defaultdict(list)
    for file in sorted(Path(root, folder).glob("dataset=*/part-*")):
        name = unquote(file.parent.name.removeprefix("dataset=")).replace(
            "__HIVE_DEFAULT_PARTITION__", ""
        )
        lines[name] += file.read_text().splitlines()
    return lines


def read_saved_numbers(root, folder):
    return {
        name: [
            tuple(float(field.strip('"')) for field in line.split(","))
            for line in lines
        ]
        for name, lines in read_saved_lines(root, folder).items()
    }


def read_saved_rows(root, folder):
    return [
        (name, *row)
        for name, rows in read_saved_numbers(root, folder).items()
        for row in rows
    ]


def read_saved_table(*path_parts):
    return to_records(pq.read_table(Path(*path_parts)))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-14)
    return actual == expected


def assert_rows_equal(result, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding in sums."""
    actual = result if isinstance(result, list) else collect(result)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def assert_matches_sql(df, folder, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(df, cursor.fetchall())


@contextmanager
def stage_figures(spark):
    """Yield a list populated on exit with each stage's completed tasks, shuffle write bytes and input rows."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In long sessions, the status store evicts skipped stages first, even the most recent ones.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        stages.append(
            Stage(
                stage.numCompleteTasks(),
                stage.shuffleWriteBytes(),
                stage.inputRecords(),
            )
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
