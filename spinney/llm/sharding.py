"""Shuffling a corpus into shards in two passes (Sanders, 1998), with DataFrame functions alone.

Seeded hashes scatter the records over buckets that fit in memory, and each bucket gets a Fisher-Yates
shuffle. The buckets in a row are then a uniformly random order, which is cut into equal shards.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    xxhash64,
)

from spinney.limits import require_positive
from spinney.operators.lookup import Lookup
from spinney.scratch import materialize, materialize_with_aggregate

BUCKET_BYTES = 16 << 20
# What a record is taken to need in memory besides its text.
RECORD_BYTES = 200
# Chance alone doesn't fill a bucket to this many times its size, but a much-repeated row does.
BUCKET_OVERFLOW_FACTOR = 2
# Beyond so many waves of tasks, a task takes more buckets, up to so many.
WAVES, BUCKETS_PER_TASK = 8, 16


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, from 0; row counts are at most one apart.

    The order depends on the rows, ``seed`` and ``bucket_bytes`` alone: not on partitioning, retries, the
    number of shards or that of the ``tasks`` among which the buckets are dealt. Rows are scattered by all
    their columns, so equal texts or ids part like any others. Copies of a whole row share a bucket, and
    are scattered one by one if they overfill it. Every row stays, null or repeated, with all its columns
    but those named ``shard`` or ``slot``. A text of any length stays whole, and an empty table gives no rows.
    """
    require_positive("shards", shards)
    require_positive("bucket_bytes", bucket_bytes)
    docs = docs.drop("shard", "slot")
    rows, size = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    buckets = max(1, math.ceil((size + RECORD_BYTES * rows) / bucket_bytes))

    records = docs.selectExpr(
        "struct(xxhash64(string(struct(*))) AS key, struct(*) AS row) AS record"
    )
    records = _assign_random_buckets(records.withColumn("copy", lit(0)), buckets, seed)
    overfull = f"bytes > {BUCKET_OVERFLOW_FACTOR * bucket_bytes}"
    loads, crowded = materialize_with_aggregate(
        _compute_bucket_sizes(records), f"count_if({overfull})"
    )
    if crowded:
        full = Lookup(loads.filter(overfull).select("bucket"), ["bucket"], crowded)
        copies = _enumerate_duplicates(full.join(records, "left_semi"), buckets)
        records = full.join(records, "left_anti").union(
            _assign_random_buckets(copies, buckets, seed)
        )
        loads = _compute_bucket_sizes(records)

    if tasks is None:
        cores = docs.sparkSession.sparkContext.defaultParallelism
        tasks = min(buckets, max(WAVES * cores, math.ceil(buckets / BUCKETS_PER_TASK)))
    require_positive("tasks", tasks)
    task = expr(f"int(bigint(bucket) * {tasks} DIV {buckets})")
    tickets = _fisher_yates(_with_offsets(loads.withColumn("task", task), tasks), seed)
    placed = _assign_shuffle_positions(tickets, records.withColumn("task", task), tasks)
    shard = f"place * {shards} DIV {max(rows, 1)}"
    slot = f"place - (({shard}) * {rows} + {shards - 1}) DIV {shards}"
    return placed.selectExpr(
        "record.row.*", f"int({shard}) AS shard", f"{slot} AS slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Write ``shuffle_into_shards`` as Parquet to the new folder ``path``, and return it as read back.

    Each shard is a folder ``shard=<number>`` whose files, in the order of their names, hold its slots
    in order.
    """
    placed = shuffle_into_shards(docs, shards, seed, bucket_bytes, tasks)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def _with_offsets(loads: DataFrame, tasks: int) -> DataFrame:
    """Tell each bucket how many records lie ``before`` it. Only the tasks' totals meet in one place."""
    loads = materialize(loads.select("task", "bucket", "count"))
    earlier = (Window.unboundedPreceding, -1)
    carry = F.sum(F.sum("count")).over(Window.orderBy("task").rowsBetween(*earlier))
    carried = loads.groupBy("task").agg(lit(-1).alias("bucket"), carry)
    before = F.sum("count").over(
        Window.partitionBy("task").orderBy("bucket").rowsBetween(*earlier)
    )
    dealt = loads.union(carried).repartitionById(tasks, "task")
    return dealt.withColumn("before", coalesce(before, lit(0))).filter("bucket >= 0")


def _fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """A ticket for every ``turn`` of each bucket's shuffle, with the ``place`` where its record ends up.

    At turn t a record draws a place up to t, and the one that held it moves to place t. Arrays can't be
    changed in place, so the moves are traced instead. Visit 2t is that of the displaced record and 2t + 1
    that of the new one. The next visitor of a place sends its holder on, and doubling finds the last stop.
    """
    place = f"if(visit % 2 = 0, visit DIV 2, pmod(xxhash64({seed}, bucket, visit DIV 2), visit DIV 2 + 1))"
    visits = f"transform(sequence(0, int(2 * count - 1)), visit -> struct({place} AS place, visit AS id))"
    onward = "if(get(visits, at + 1).place = visit.place, get(visits, at + 1).id - 1, visit.id) AS onward"
    moves = f"transform(visits, (visit, at) -> struct(visit.id AS id, visit.place AS place, {onward}))"
    places = """aggregate(
        sequence(0, int(log2(count))),
        moves.onward,
        (stops, doubling) -> transform(stops, stop -> stops[stop]),
        stops -> transform(sequence(1, size(stops), 2), visit -> before + moves[stops[visit]].place))"""
    traced = buckets.withColumn("visits", sort_array(expr(visits)))
    traced = traced.withColumn("moves", sort_array(expr(moves)))
    return traced.selectExpr("task", "bucket", f"posexplode({places}) AS (turn, place)")


def _assign_shuffle_positions(
    tickets: DataFrame, records: DataFrame, tasks: int
) -> DataFrame:
    """Give a bucket's records their turns by ``key``, and each the ``place`` on the ticket of its turn.

    Both are sorted side by side, so a task may spill, and never has to hold all its buckets at once.
    """
    both = records.unionByName(tickets, allowMissingColumns=True).repartitionById(
        tasks, "task"
    )
    bucket = Window.partitionBy("task", "bucket")
    turn = row_number().over(bucket.orderBy(asc_nulls_last("record.key"))) - 1
    place = lead("place").over(bucket.orderBy("turn", "place"))
    paired = both.withColumn("turn", coalesce("turn", turn)).withColumn("place", place)
    return paired.filter("record IS NOT NULL")


def _assign_random_buckets(records: DataFrame, buckets: int, seed: int) -> DataFrame:
    draw = xxhash64(lit(seed), "record.key", col("copy").cast("bigint"))
    return records.select(
        pmod(draw, lit(buckets)).cast("int").alias("bucket"), "record"
    )


def _compute_bucket_sizes(records: DataFrame) -> DataFrame:
    size = f"sum(coalesce(octet_length(record.row.text), 0) + {RECORD_BYTES}L) AS bytes"
    return records.groupBy("bucket").agg(expr("count(*) AS count"), expr(size))


def _enumerate_duplicates(records: DataFrame, tasks: int) -> DataFrame:
    """Count equal records before the shuffle, and unfold them again in stretches, each with its ``copy``."""
    counted = materialize(records.groupBy("record").count()).withColumn(
        "step", ceil(sqrt("count"))
    )
    stretches = counted.selectExpr(
        "*", "explode(sequence(0L, count - 1, step)) AS first"
    )
    spread = stretches.repartition(tasks, "record.key", "first")
    return spread.selectExpr(
        "record", "explode(sequence(first, least(first + step, count) - 1)) AS copy"
    )
