"""Streaming assignment of points to centres: labels, daily statistics and online k-means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from spinney.functions.geometry import POINT_COLUMNS, POINT_SCHEMA, is_finite
from spinney.operators.centers import assigned_points
from spinney.operators.nearest import prepare_nearest_join
from spinney.operators.points import filter_valid_points
from spinney.sources.batches import BatchTable, KeyedTable
from spinney.sources.workspace import Workspace
from spinney.streaming.batches import build_foreach_batch_writer

CENTER_KEY_COLUMNS = ["center_id", "dataset"]


def labelled_points(workspace: Workspace) -> BatchTable:
    """Return the table with one row per ingested point and its ``status``: assigned, no_centers or invalid."""
    schema = (
        "point_id bigint, dataset string, status string, center_id bigint, cost double"
    )
    return workspace.batch_table("labelled_points", schema)


def label_points(
    workspace: Workspace, points: DataFrame, centers: DataFrame
) -> DataStreamWriter:
    """Append each incoming point to ``labelled_points`` with its nearest fixed centre."""
    join_nearest = prepare_nearest_join(
        filter_valid_points(centers), "center_id", squared=True
    )
    status = when(~is_finite(*POINT_COLUMNS), "invalid").otherwise(
        expr("nvl2(center_id, 'assigned', 'no_centers')")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_points(workspace).append(
            join_nearest(batch_df).withColumn("status", status), batch_id
        )

    return build_foreach_batch_writer(
        workspace, "labelled_points", points, process_batch
    )


def _daily_sums(workspace: Workspace) -> KeyedTable:
    schema = """center_id bigint, recorded_day date, dataset string,
        points bigint, sum_x double, sum_y double, cost double"""
    return workspace.keyed_table(
        "daily_sums", schema, ["center_id", "recorded_day", "dataset"]
    )


def daily_stats(workspace: Workspace) -> DataFrame:
    """Return the point count, mean and cost per centre and day. Drift in the mean indicates a refit is needed."""
    table = _daily_sums(workspace)
    mean_exprs = (f"sum_{axis} / points AS mean_{axis}" for axis in POINT_COLUMNS)
    return table.read().selectExpr(*table.keys, "points", *mean_exprs, "cost")


def track_daily_stats(
    workspace: Workspace, points: DataFrame, centers: DataFrame
) -> DataStreamWriter:
    """Aggregate incoming points into ``daily_stats``. Late-arriving points update the day they were recorded."""
    table = _daily_sums(workspace)
    join_nearest = prepare_nearest_join(
        filter_valid_points(centers), "center_id", squared=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = (
            join_nearest(batch_df).filter("center_id IS NOT NULL").groupBy(*table.keys)
        )
        sums_df = grouped.agg(
            expr("count(*) AS points"),
            expr("sum(x) AS sum_x"),
            expr("sum(y) AS sum_y"),
            expr("sum(cost) AS cost"),
        )
        table.accumulate(
            sums_df, batch_id, points="sum", sum_x="sum", sum_y="sum", cost="sum"
        )

    dated_df = filter_valid_points(points).withColumn(
        "recorded_day", to_date("recorded_at")
    )
    return build_foreach_batch_writer(
        workspace,
        "daily_sums",
        dated_df.filter("recorded_day IS NOT NULL"),
        process_batch,
    )


def online_labels(workspace: Workspace) -> BatchTable:
    """Return the table of points processed by online k-means, with their centre and cost at assignment time."""
    schema = f"point_id bigint, dataset string, {POINT_SCHEMA}, center_id bigint, cost double"
    return workspace.batch_table("online_labels", schema)


def online_centers(workspace: Workspace) -> BatchTable:
    """Return the table of all centres after each batch, with cumulative point counts and coordinate sums."""
    schema = f"center_id bigint, dataset string, {POINT_SCHEMA}, points bigint, sum_x double, sum_y double"
    return workspace.batch_table("online_centers", schema)


def learn_centers(
    workspace: Workspace, points: DataFrame, start: DataFrame
) -> DataStreamWriter:
    """Run online k-means: label each batch with the current centres, then update them to their running means."""
    labels_table = online_labels(workspace)
    centers_table = online_centers(workspace)
    initial_centers_df = filter_valid_points(start).selectExpr(
        "*", "0L AS points", "0D AS sum_x", "0D AS sum_y"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        centers = centers_table.read([batch_id - 1]) if batch_id else initial_centers_df
        labels_table.append(assigned_points(batch_df, centers), batch_id)
        increments_df = labels_table.read([batch_id]).selectExpr(
            *CENTER_KEY_COLUMNS, "1L AS points", "x AS sum_x", "y AS sum_y"
        )
        combined_df = centers.unionByName(increments_df, allowMissingColumns=True)
        updated_centers_df = combined_df.groupBy(*CENTER_KEY_COLUMNS).agg(
            *(expr(f"sum({name}) AS {name}") for name in ("points", "sum_x", "sum_y")),
            *(
                expr(
                    f"coalesce(try_divide(sum(sum_{axis}), sum(points)), max({axis})) AS {axis}"
                )
                for axis in POINT_COLUMNS
            ),
        )
        centers_table.append(updated_centers_df, batch_id)

    return build_foreach_batch_writer(
        workspace, "online_centers", filter_valid_points(points), process_batch
    )
