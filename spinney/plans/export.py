"""Export datasets as plain ``<dataset>/{v,centers,e,mst}.csv`` files, the layout that ``ingest`` reads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from spinney.functions.geometry import is_finite
from spinney.operators.grouping import DATASET, union_all
from spinney.operators.lookup import Lookup
from spinney.plans.ingest import DESTINATIONS_BY_FILE
from spinney.plans.inputs import FINITE_EDGE_SQL, FINITE_POINT_SQL
from spinney.scratch import drop_materialized, materialize_with_aggregate
from spinney.sources.plain_files import write_plain_files
from spinney.sources.tables import read_table
from spinney.sources.uploads import EDGE_FILES, FILE_KEYS, read_upload_folders
from spinney.sources.workspace import Workspace


def export_folders(
    workspace: Workspace, target: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Export the selected workspace datasets (all by default) line by line and return the lines read back."""
    files = {
        file_name: workspace.read_lines(layout, datasets, number="place").withColumn(
            "part", lit(0.0)
        )
        for file_name, layout in DESTINATIONS_BY_FILE.items()
    }
    input_datasets = union_all(
        workspace.inputs(layout, datasets) for layout in DESTINATIONS_BY_FILE.values()
    )
    return export_rows(workspace, files, input_datasets, target)


def export_rows(
    workspace: Workspace, files: Mapping[str, DataFrame], inputs: DataFrame, target: str
) -> DataFrame:
    """Write each file's rows ordered by ``part`` and ``place``, and return the lines read back.

    Datasets in ``inputs`` are fully overwritten; other datasets are left unchanged. Rows with non-finite
    values go to the ``export`` quarantine, except that a non-finite radius is just omitted from its line.
    """

    def format_lines(file_name: str, df: DataFrame) -> DataFrame:
        layout = DESTINATIONS_BY_FILE[file_name]
        fields = [
            coalesce(col(name).cast("string"), lit("")) for name in layout.numbers
        ]
        radius = (
            [when(is_finite("radius"), col("radius"))] if layout.allows_radius else []
        )
        text = coalesce(
            *({"bad_line"} & set(df.columns)), concat_ws(",", *fields, *radius)
        )
        line_cols = {
            "file_name": lit(file_name),
            "line_text": text,
            "usable": is_finite(*layout.numbers),
        }
        return df.withColumns(line_cols).select("dataset", "part", "place", *line_cols)

    lines, line_count = materialize_with_aggregate(
        union_all(map(format_lines, files, files.values())), "count(*)"
    )
    exported = Lookup.of(inputs.select("dataset").distinct(), DATASET)
    workspace.quarantine(
        "export", lines.filter("NOT usable").select(*FILE_KEYS, "line_text")
    )
    valid_lines = lines.filter("usable")
    sort_cols = ["part", "place"]
    write_plain_files(
        valid_lines,
        sort_cols,
        target,
        exported.table,
        list(DESTINATIONS_BY_FILE),
        line_count,
    )
    drop_materialized(lines)

    _, written = read_upload_folders(workspace.spark, target)
    values_expr = "cast(split(line_text, ',') AS array<double>) AS v"
    parsed = exported.join(
        written.filter(col("file_name").isin(*DESTINATIONS_BY_FILE))
    ).selectExpr("*", values_expr)
    is_edge = f"file_name IN {EDGE_FILES}"
    return parsed.selectExpr(
        *FILE_KEYS,
        "if(file_name = 'e.csv', NULL, line_id) AS line_no",
        "v[0] AS x",
        "v[1] AS y",
        f"if({is_edge}, NULL, get(v, 2)) AS radius",
        *(
            f"if({is_edge}, v[{index}], NULL) AS {name}"
            for index, name in enumerate(("p2x", "p2y", "w"), 2)
        ),
    )


def export_dataset_folders(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    target: str | None = None,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Export the point, centre, graph and forest tables as CSV files, one folder per dataset.

    ``target`` defaults to the workspace's ``export`` folder.
    """

    def read_with_sort_keys(
        table: str, primary_sort: str, secondary_sort: str
    ) -> DataFrame:
        sort_cols = {
            "part": expr(primary_sort).cast("double"),
            "place": expr(secondary_sort),
        }
        df = read_table(spark, sf_dir, table).withColumns(sort_cols)
        return (
            df if datasets is None else df.filter(col("dataset").isin(list(datasets)))
        )

    vertices = read_with_sort_keys("graph_vertices", "1", "vertex_id")
    points = read_with_sort_keys("point_sets", "2", "point_id")
    files = {
        "v.csv": vertices.unionByName(points, allowMissingColumns=True),
        "centers.csv": read_with_sort_keys("start_centers", "0", "center_id"),
        "e.csv": read_with_sort_keys("graph_edges", "0", "0L"),
        "mst.csv": read_with_sort_keys("forest_edges", "w + 0D", "edge_id"),
    }
    workspace = Workspace(spark, output)
    all_datasets = union_all(file_df.select("dataset") for file_df in files.values())
    inputs = all_datasets if datasets is None else workspace.named(*datasets)
    return export_rows(
        workspace, files, inputs, str(target or workspace.path("export"))
    )


EXPORT_DATASET_FOLDERS_SQL = f"""
WITH listed AS (
    SELECT 1 AS part, vertex_id AS id, dataset, x, y, radius FROM graph_vertices
    UNION ALL SELECT 2, point_id, dataset, x, y, NULL FROM point_sets)
SELECT dataset, 'v.csv' AS file_name,
       row_number() OVER (PARTITION BY dataset ORDER BY part, id) AS line_no, x, y,
       CASE WHEN isfinite(radius) THEN radius END AS radius, NULL AS p2x, NULL AS p2y, NULL AS w
FROM listed WHERE {FINITE_POINT_SQL}
UNION ALL
SELECT dataset, 'centers.csv', row_number() OVER (PARTITION BY dataset ORDER BY center_id), x, y,
       NULL, NULL, NULL, NULL
FROM start_centers WHERE {FINITE_POINT_SQL}
UNION ALL
SELECT dataset, 'e.csv', NULL, p1x, p1y, NULL, p2x, p2y, w FROM graph_edges WHERE {FINITE_EDGE_SQL}
UNION ALL
SELECT dataset, 'mst.csv', row_number() OVER (PARTITION BY dataset ORDER BY w, edge_id), p1x, p1y,
       NULL, p2x, p2y, w
FROM forest_edges WHERE {FINITE_EDGE_SQL}"""
