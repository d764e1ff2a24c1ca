"""Run a job on a workspace from the command line, and print the first rows of its result."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spinney.operators.linkage import compute_cluster_centers
from spinney.operators.shapes import SHAPES
from spinney.plans import (
    centers,
    density,
    export,
    forests,
    generate,
    graphs,
    ingest,
    kmeans,
    linkage,
    point_sets,
    prepare,
    publish,
    runs,
    sites,
)
from spinney.plans.inputs import REGION
from spinney.scratch import scratch_scope
from spinney.sources.runs import read_run_file, run_log
from spinney.sources.workspace import (
    CENTERS,
    DEFAULT_BUCKETS,
    DATASET_FORMATS,
    POINTS,
    Workspace,
)
from spinney.streaming.batches import (
    run_available_now,
    read_line_stream,
    read_table_stream,
)
from spinney.streaming.centers import label_points, learn_centers, track_daily_stats
from spinney.streaming.graphs import maintain_forests, maintain_housing_vertices
from spinney.streaming.lines import ingest_lines
from spinney.streaming.runs import track_runtimes

# Each streaming job, and the table whose rows it takes.
STREAMS = {
    "lines": (ingest_lines, "csv_lines"),
    "forests": (maintain_forests, "graph_edges"),
    "vertices": (maintain_housing_vertices, "housing_blocks"),
    "labels": (label_points, "point_sets"),
    "daily": (track_daily_stats, "point_sets"),
    "kmeans": (learn_centers, "point_sets"),
    "runtimes": (track_runtimes, "run_log"),
}


def _import(workspace: Workspace, args: Namespace) -> DataFrame:
    """Copy plain <dataset>/{v,centers,e,mst}.csv files into the workspace."""
    return (
        ingest.import_folders(workspace, args.folder)
        .groupBy("dataset", "file_name", "status")
        .count()
    )


def _export(workspace: Workspace, args: Namespace) -> DataFrame:
    """Write datasets as plain <dataset>/{v,centers,e,mst}.csv files."""
    lines = export.export_folders(workspace, args.folder, args.datasets or None)
    return lines.groupBy("dataset", "file_name").count()


def _stores(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save one region of a CSV store list as a point set."""
    points = prepare.prepare_stores(workspace, args.source, args.region, args.dataset)
    return (
        prepare.save_complete_graph(workspace, points, args.dataset)
        if args.graph
        else points
    )


def _housing(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save the distinct positions of a Parquet table of housing blocks as a point set."""
    points = prepare.prepare_housing(
        workspace, workspace.spark.read.parquet(args.source), args.dataset
    )
    return (
        prepare.save_complete_graph(workspace, points, args.dataset)
        if args.graph
        else points
    )


def _generate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Make synthetic point sets named <shape>-<size>."""
    return generate.generate(
        workspace, args.shapes, args.sizes, args.seed, args.noise, args.radius
    )


def _forest(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save minimum spanning forests from edge files."""
    return forests.save_graph_forests(workspace, args.datasets or None)


def _verify(workspace: Workspace, args: Namespace) -> DataFrame:
    """Check saved forests against their graphs, and show the pairs that disprove one."""
    judged = workspace.save_table(
        "forest_checks", forests.verify_forests(workspace, args.datasets or None)
    )
    return judged.filter("verdict != 'ok'")


def _tree(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save Euclidean spanning trees from point files alone."""
    points = workspace.read_usable(POINTS, args.datasets or None)
    return forests.save_point_trees(
        workspace, points, workspace.inputs(POINTS, args.datasets or None)
    )


def _neighbors(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save sparse edge files that link every position to its nearest ones."""
    return point_sets.save_neighbor_graphs(workspace, args.datasets or None, args.k)


def _linkage(workspace: Workspace, args: Namespace) -> DataFrame:
    """Cut saved forests into single-linkage clusters."""
    members = linkage.cut_saved_forests(workspace, args.datasets or None, args.k)
    members = workspace.save_table("linkage_members", members)
    return workspace.report("linkage_centers", compute_cluster_centers(members))


def _density(workspace: Workspace, args: Namespace) -> DataFrame:
    """Find the most stable clusters of point sets by their density, and mark the rest as noise."""
    members = density.save_density_clusters(
        workspace, args.datasets or None, args.neighbors, args.min_size
    )
    return members.groupBy("dataset", "cluster").count()


def _kmeans(workspace: Workspace, args: Namespace) -> DataFrame:
    """Fit one point set, save its centres and log the run."""
    return kmeans.fit_dataset(
        workspace, args.dataset, args.k, args.oversampling, args.seed, args.rounds
    )


def _sweep(workspace: Workspace, args: Namespace) -> DataFrame:
    """Fit many point sets at several k and log every run."""
    settings = args.oversampling, args.seed, args.rounds, args.repeats
    fitted = kmeans.sweep_datasets(workspace, args.datasets or None, args.k, *settings)
    return workspace.save_table("sweep_centers", fitted)


def _compare(workspace: Workspace, args: Namespace) -> DataFrame:
    """Cluster one point set by both methods and score the centres against another."""
    points = workspace.read_usable(POINTS, [args.demand, args.sites])
    demand, real = (
        points.filter(col("dataset") == name) for name in (args.demand, args.sites)
    )
    return workspace.report(
        "site_scores", sites.score_site_proposals(demand, real, args.seed)
    )


def _score(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score saved centre files against a point set, without fitting anything."""
    real = workspace.read_usable(POINTS, [args.sites], number="row_id")
    scores = sites.score_saved_centers(workspace, real, args.datasets or None)
    return workspace.report("center_scores", scores)


def _runtimes(workspace: Workspace, args: Namespace) -> DataFrame:
    """Summarise the workspace's run log, or one in CSV."""
    records = (
        read_run_file(workspace.spark, args.csv)
        if args.csv
        else run_log(workspace).read()
    )
    return workspace.report("runtimes", runs.report_runtimes(records))


def _stream(workspace: Workspace, args: Namespace) -> None:
    """Process the files in a landing folder, once or continually."""
    spark, (job, table) = workspace.spark, STREAMS[args.job]
    if table == "csv_lines":
        inputs = [read_line_stream(spark, args.landing, args.files_per_batch)]
    else:
        inputs = [read_table_stream(spark, args.landing, table, args.files_per_batch)]
    if table == "point_sets":
        numbered = workspace.read_usable(CENTERS, number="line_no")
        inputs.append(numbered.withColumn("center_id", expr("line_no - 1")))
    if args.every:
        job(workspace, *inputs).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        run_available_now(job(workspace, *inputs))


def _query(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables, and save its result as a report."""
    query = _discover_queries()[args.name]
    output = (
        {"output": workspace.root}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return workspace.report(args.name, query(workspace.spark, args.tables, **output))


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (prepare, generate, publish, export, point_sets, graphs, forests, linkage)
    modules += (density, centers, kmeans, sites, runs)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "sf_dir" in inspect.signature(function).parameters
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spinney", description=__doc__)
    parser.add_argument(
        "workspace", help="folder that holds the datasets and receives the results"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    parser.add_argument(
        "--format",
        choices=DATASET_FORMATS,
        help="how a new workspace keeps its datasets",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="of a new Parquet workspace",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, oversampling: float | None = None, seeded: bool = False
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        if oversampling:
            hint = "candidates per round, as a multiple of k"
            options.add_argument(
                "-l", "--oversampling", type=float, default=oversampling, help=hint
            )
            options.add_argument(
                "--rounds", type=int, help="by default, the log2 of the first cost"
            )
        if seeded:
            options.add_argument("-s", "--seed", type=int, default=0)
        return options

    def on_datasets(options: ArgumentParser) -> ArgumentParser:
        options.add_argument("datasets", nargs="*", help="all of them if none is named")
        return options

    command(_import).add_argument("folder")
    options = command(_export)
    options.add_argument("folder")
    on_datasets(options)
    stores = command(_stores)
    housing = command(_housing)
    stores.add_argument("--region", default=REGION)
    for options, dataset in ((stores, "stores"), (housing, "housing")):
        options.add_argument("source")
        options.add_argument("--dataset", default=dataset)
        options.add_argument(
            "--graph", action="store_true", help="also save the complete graph"
        )

    options = command(_generate, seeded=True)
    options.add_argument("shapes", nargs="+", choices=SHAPES)
    options.add_argument(
        "-n", "--sizes", nargs="+", type=int, default=[generate.DEFAULT_SIZE]
    )
    options.add_argument("--noise", type=float, default=0.0)
    options.add_argument(
        "--radius",
        action="store_true",
        help="three radius levels, with complete graphs",
    )

    on_datasets(command(_forest))
    on_datasets(command(_verify))
    on_datasets(command(_tree))
    on_datasets(command(_neighbors)).add_argument(
        "-k", type=int, default=point_sets.NEIGHBORS
    )
    on_datasets(command(_linkage)).add_argument(
        "-k", type=int, help="by default, what each name calls for"
    )
    options = on_datasets(command(_density))
    options.add_argument("--neighbors", type=int, default=density.NEIGHBORS)
    options.add_argument("--min-size", type=int, default=density.MIN_SIZE)

    options = command(_kmeans, oversampling=0.5, seeded=True)
    options.add_argument("dataset")
    options.add_argument("k", type=int)
    options = on_datasets(command(_sweep, oversampling=2.0, seeded=True))
    options.add_argument("-k", nargs="+", type=int, default=kmeans.BENCHMARK_KS)
    options.add_argument("--repeats", type=int, default=1)

    options = command(_compare, seeded=True)
    options.add_argument("demand")
    options.add_argument("sites")
    options = command(_score)
    options.add_argument("sites")
    on_datasets(options)
    command(_runtimes).add_argument("--csv")

    options = command(_stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("landing")
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--every", help="an interval such as '1 minute'; without it, catch up and stop"
    )

    options, queries = command(_query), _discover_queries()
    options.add_argument("name", choices=queries, metavar="name")
    options.add_argument("tables")
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    return parser


def _create_spark_session(ui: bool) -> SparkSession:
    return (
        SparkSession.builder.appName("spinney")
        .config("spark.ui.enabled", ui)
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and remove its intermediate tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("spinney").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_spark_session(args.ui)
    workspace = Workspace(spark, args.workspace, args.format, args.buckets)
    with scratch_scope(spark):
        if (result := args.run(workspace, args)) is not None:
            result.show(truncate=False)
