"""Small tables of edge-case rows. All data, including names and malformed text, is synthetic."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinney.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
INVALID_POINTS = [(None, 1.0), (1.0, NAN), (INF, 0.0), (0.0, -INF)]
EDGE_CASE_NAMES = ["", " padded ", "a/b=c%20d", "Ünï*[x]{y}", "007", "_hidden", "null"]


def write_tables(folder, rows_by_table):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _numbered(rows, rng):
    """Shuffle the rows and prepend non-consecutive IDs too large for double precision."""
    rows = list(rows)
    rng.shuffle(rows)
    return [(2**60 + 3 * index, *row) for index, row in enumerate(rows)]


def _make_gaussian_points(rng, size, x=0.0, y=0.0, spread=1.0):
    return [(rng.gauss(x, spread), rng.gauss(y, spread)) for _ in range(size)]


def _make_point_sets(rng):
    lattice = [(float(x), float(y)) for x in range(-3, 4) for y in range(-3, 4)]
    return {
        "blobs-9-low": _make_gaussian_points(rng, 60)
        + _make_gaussian_points(rng, 60, 9.0)
        + [(0.0, 0.0)] * 60
        + [(-0.0, 0.0)],
        "blobs-2-high": _make_gaussian_points(rng, 20, spread=0.04)
        + [(4e3, -7e3)]
        + INVALID_POINTS,
        "Blobs-1-medium": lattice * 2,
        "far-away": _make_gaussian_points(rng, 30, 5e5, 4e6),
        "speck": _make_gaussian_points(rng, 30, 1e-3, 1e-3, 1e-7),
        "flat": [(1.5, -2.25)] * 5,
        "void": INVALID_POINTS,
        **{name: _make_gaussian_points(rng, 3) for name in EDGE_CASE_NAMES},
    }


def _make_centers(rng):
    return {
        "blobs-9-low": [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (5e3, 5e3)]
        + INVALID_POINTS,
        "Blobs-1-medium": [(-1.0, 0.0), (1.0, 0.0), (0.0, 2.0)],
        "far-away": _make_gaussian_points(rng, 3, 5e5, 4e6),
        "speck": [(900.0, 900.0)],
        "flat": [(1.5, -2.25)] * 2,
        "void": [(0.0, 0.0)],
        "unused": [(1.0, 2.0)],
        "": _make_gaussian_points(rng, 2),
    }


def _make_graphs(rng):
    vertices = [("no edges", 1.0, 1.0, None)]
    edges = []
    forests = []
    for name in ["web-high", "blobs-low", "mesh-medium", *EDGE_CASE_NAMES]:
        grid = [
            (float(x), float(y)) for x in range(rng.randint(2, 6)) for y in range(4)
        ]
        positions = grid + grid[:3] + [(-0.0, 0.0), (50.0, 50.0), (NAN, 1.0)]
        vertices += [
            (name, *position, rng.choice([None, rng.random()]))
            for position in positions
        ]
        endpoints = (
            grid
            + [grid[0]] * 6
            + [(-0.0, 1.0), (77.0, 0.0), rng.choice(INVALID_POINTS)]
        )
        weights = [
            -2.0,
            -0.0,
            0.0,
            1.0,
            1.0,
            1.0,
            2.5,
            2.5,
            7.0,
            7.0,
            rng.choice([None, NAN, INF]),
        ]
        for rows, size in ((edges, 2 * len(grid)), (forests, len(grid))):
            rows += [
                (
                    name,
                    *rng.choice(endpoints),
                    *rng.choice(endpoints),
                    rng.choice(weights),
                )
                for _ in range(size)
            ]
            rows.append(rows[-1])
    vertices.append(("only a loop", 1.0, 1.0, 0.0))
    invalid_edges = [
        ("only a loop", 1.0, 1.0, 1.0, 1.0, 3.0),
        ("no vertices", 0.0, 0.0, 1.0, 1.0, 1.0),
    ]
    return (
        vertices,
        edges + invalid_edges,
        forests + invalid_edges + [("all bad", None, 0.0, 1.0, 1.0, 1.0)],
    )


def _make_stores(rng):
    valid = [
        "[-118.25, 34.05]",
        "[-118.25, 34.05]",
        "[ -1.1821e2 ,\n34 ]",
        "[-118.2,34.01] ",
        "[0, -0.0]",
    ]
    invalid = [
        None,
        "",
        " ",
        "[1]",
        "[1, 2, 3]",
        "[null, 2]",
        "[NaN, 2]",
        '["1", "2"]',
        "[1e999, 2]",
    ]
    invalid += ["[1, 2", "[01, 2]", "[+1, 2]", "[1., 2]", "[1, 2]x", "[１, 2]"]
    texts = [
        None,
        "",
        "NULL",
        " x ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ]
    texts += ["back\\", '\\"', "#hash", "🍔", "\t", "long " * 6000]
    return [
        (rng.choice(texts), coordinates, region, *rng.choices(texts, k=3))
        for region in ["CA", "ca", " CA", "NV", "", None]
        for coordinates in (valid if region != "NV" else valid[:2]) + invalid
    ]


def _lines():
    texts = [
        "1,2",
        '"1.5","-2","3"\r',
        " +.5 , 3. ",
        "2E-3,1,2,3,4",
        '"1","2","3","4","-0.0"',
        "",
        " \r",
    ]
    texts += [
        "x,y",
        "1;2",
        "1,2,",
        "nan,1",
        "1e999,1",
        "1.5d,1",
        "\ufeff1,2",
        "0x1p3,1",
        '"1,2',
        '" 1",2',
    ]
    texts += [
        "1,\t2",
        "1,2\u2028",
        ".,1",
        "1,2,3,4,5,6,7",
        "9" * 30000 + ",1",
        "dataset,n,runtime,k\r",
    ]
    texts += [
        '"moons", 500 ,007,50',
        ",1,2,3",
        "a,-1,2,3",
        "a,1,2,2147483648",
        "a,1,99999999999999999999,3",
    ]
    files = ["v.csv", "centers.csv", "e.csv", "mst.csv", "stats.csv", "V.csv"]
    return [
        (name, file, text)
        for name in ["up\tload\n+", ""]
        for file in files
        for text in texts
    ]


def _make_runs(rng):
    dates = [None, datetime(2025, 3, 1), datetime(2025, 3, 2), datetime(2025, 3, 2)]
    names = [None, "", "moons", "Moons", " moons", 'a,"b"\nc']
    runtimes = [None, 0, -5, 6 * 10**10, 2**62, 2**62]
    return [
        tuple(
            map(
                rng.choice,
                (
                    names,
                    [None, 0, 500, 1000, 5000],
                    runtimes,
                    [None, 50, 50, 100],
                    dates,
                ),
            )
        )
        for _ in range(300)
    ]


def _make_embeddings(rng):
    binary_vectors = [
        [float(rng.random() < 0.05) for _ in range(64)] for _ in range(40)
    ]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
        [NAN] * 64,
        [INF] + [0.0] * 63,
    ]
    return [
        (vector,)
        for vector in binary_vectors
        + binary_vectors[:5]
        + [[-0.0] * 64, [0.0] * 64]
        + invalid
    ]


def make_edge_case_rows():
    rng = random.Random(7)
    points = [
        (name, *point)
        for name, members in _make_point_sets(rng).items()
        for point in members
    ]
    centers = [
        (name, *center)
        for name, members in _make_centers(rng).items()
        for center in members
    ]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 23, 59, 59),
        datetime(2025, 3, 10),
    ]
    housing_positions = [
        (rng.randint(3395, 3410) / 100, rng.randint(-11830, -11815) / 100)
        for _ in range(200)
    ]
    housing_positions += [(34.05, -118.25)] * 100 + INVALID_POINTS
    vertices, edges, forests = _make_graphs(rng)
    request_params = [
        (None, None),
        (0, False),
        (-1, True),
        (1, False),
        (1, True),
        (3, None),
        (8, True),
    ]
    requests = [
        (shape, *params)
        for shape in ["blobs", "circles", "moons", "Moons", None]
        for params in request_params
    ]
    tables = {
        "store_locations": _make_stores(rng),
        "housing_blocks": [
            (rng.choice([None, 0, 900]), *position) for position in housing_positions
        ],
        "point_sets": [(*point, rng.choice(timestamps)) for point in points],
        "start_centers": centers,
        "small_sets": [(*point, rng.choice([None, NAN, 0.5])) for point in points],
        "graph_vertices": vertices,
        "forest_edges": forests,
        "csv_lines": _lines(),
        "dataset_requests": requests
        + [("spirals", 500, False), ("blobs", 5000, False)],
        "embeddings": _make_embeddings(rng),
    }
    tables_with_ids = {name: _numbered(rows, rng) for name, rows in tables.items()}
    return tables_with_ids | {"graph_edges": edges, "run_log": _make_runs(rng)}
