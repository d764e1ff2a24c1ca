import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from xxhash import xxh64_intdigest

from spinney.llm.queries import shuffled_shards
from spinney.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    load_document_texts,
    prose,
    create_dirty_documents_df,
)
from tests.support import (
    assert_rows_equal,
    collect,
    create_df,
    group_rows,
    get_executed_plan,
)


def check_and_sort_shards(rows, num_shards):
    """Return rows sorted by shard and slot, asserting that slots are contiguous and shards are balanced."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = [
        group_rows(rows, lambda row: row.shard)[shard_id]
        for shard_id in range(num_shards)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert (
        sum(map(len, shards)) == len(rows)
        and max(map(len, shards)) - min(map(len, shards)) <= 1
    )
    return rows


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = create_dirty_documents_df(
        spark, dict(enumerate([None, "", prose(0, 10_000), *map(prose, range(50))]))
    )
    rows = check_and_sort_shards(
        collect(write_shards(docs, f"{tmp_path}/shards", 5, bucket_bytes=20_000)), 5
    )
    assert Counter(row[:2] for row in rows) == Counter(row[:2] for row in collect(docs))
    assert {row.bucket for row in rows} == {"extra"}
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in rows]


def test_shuffle_order_is_random_and_reproducible_by_seed(spark):
    duplicates_df = documents(spark, dict.fromkeys(range(2000), "one text"))

    def get_shuffled_ids(docs, num_shards, seed):
        sharded_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes=60_000)
        return [
            row.doc_id for row in check_and_sort_shards(collect(sharded_df), num_shards)
        ]

    ids = get_shuffled_ids(duplicates_df, 4, 1)
    assert (
        ids
        == get_shuffled_ids(duplicates_df.repartition(7), 9, 1)
        != get_shuffled_ids(duplicates_df, 4, 2)
    )
    assert (
        abs(np.corrcoef(ids, range(2000))[0, 1])
        < 0.08
        > abs(np.corrcoef(ids[1:], ids[:-1])[0, 1])
    )


def test_identical_texts_spread_across_partitions_without_python_udfs(spark):
    sharded_df = shuffle_into_shards(
        documents(spark, dict.fromkeys(range(2000), "one text")), 2, 0, 60_000
    )
    assert (
        max(
            Counter(
                collect(sharded_df.select(spark_partition_id().alias("task")))
            ).values()
        )
        < 400
    )
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "Join")
    )


SKEWED_ROWS = {
    "one id": [(-1, f"text {i}") for i in range(1000)],
    "one row": [(-1, "one text")] * 1000,
    "only nulls": [(None, None)] * 1000,
}


@pytest.mark.parametrize("hot", SKEWED_ROWS.values(), ids=SKEWED_ROWS)
def test_hot_key_does_not_skew_partitions(spark, hot):
    rows = [*hot, *((doc_id, "another") for doc_id in range(2000))]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "notes", expr("map('length', length(text))")
    )
    partition_id = spark_partition_id()
    result, repartitioned_result = (
        check_and_sort_shards(
            collect(
                shuffle_into_shards(input_df, 3, 0, 60_000).withColumn(
                    "task", partition_id
                )
            ),
            3,
        )
        for input_df in (docs, docs.repartition(7))
    )
    assert (
        Counter(row[:2] for row in result) == Counter(rows)
        and result == repartitioned_result
    )
    assert max(Counter(row.task for row in result).values()) < 400


def test_fewer_rows_than_shards(spark, tmp_path):
    assert (
        len(
            check_and_sort_shards(
                collect(shuffle_into_shards(documents(spark, {1: "a", 2: "b"}), 16)), 16
            )
        )
        == 2
    )
    assert not collect(write_shards(documents(spark, {}), f"{tmp_path}/none", 16))


def test_shuffled_shards_query_preserves_all_documents(spark, given_tables):
    rows = check_and_sort_shards(collect(shuffled_shards(spark, given_tables)), 16)
    texts = load_document_texts(given_tables)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows")
        for doc_id, raw in encoded.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)


@pytest.mark.parametrize("tasks", [None, 1, 2, 9])
def test_order_matches_reference_two_pass_shuffle(spark, tasks):
    def spark_xxhash64(*values):
        state = 42
        for value in values:
            state = xxh64_intdigest(value, state)
        return (state + 2**63) % 2**64 - 2**63

    seed = 7
    num_buckets = 5
    texts = {doc_id: f"text {doc_id % 9}" for doc_id in range(200)}
    row_hashes = {
        doc_id: spark_xxhash64(f"{{{doc_id}, {text}}}".encode())
        for doc_id, text in texts.items()
    }
    bucket_hashes = {
        doc_id: spark_xxhash64(
            struct.pack("<i", seed), struct.pack("<q", row_hashes[doc_id]), bytes(8)
        )
        for doc_id in texts
    }
    expected_order = []
    for bucket in range(num_buckets):
        shuffled = []
        doc_ids = [
            doc_id for doc_id in texts if bucket_hashes[doc_id] % num_buckets == bucket
        ]
        for i, doc_id in enumerate(sorted(doc_ids, key=row_hashes.get)):
            swap_index = spark_xxhash64(
                *map(struct.pack, ("<i", "<i", "<q"), (seed, bucket, i))
            ) % (i + 1)
            shuffled.append(doc_id)
            shuffled[swap_index], shuffled[-1] = doc_id, shuffled[swap_index]
        expected_order += shuffled
    sharded_df = shuffle_into_shards(
        create_df(spark, texts.items(), DOCUMENT_SCHEMA),
        4,
        seed,
        bucket_bytes=9000,
        tasks=tasks,
    )
    assert_rows_equal(
        sharded_df.drop("text"),
        [(doc_id, *divmod(pos, 50)) for pos, doc_id in enumerate(expected_order)],
    )


def test_each_task_writes_multiple_buckets_in_order(spark, tmp_path):
    docs = documents(spark, dict.fromkeys(range(3000), "one text"))
    rows = check_and_sort_shards(
        collect(
            write_shards(docs, f"{tmp_path}/shards", 1, bucket_bytes=2000, tasks=3)
        ),
        1,
    )
    files = sorted(tmp_path.glob("shards/shard=0/part-*"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        len(files) == 3
        and written_ids == [row.doc_id for row in rows]
        and sorted(written_ids) == list(range(3000))
    )
