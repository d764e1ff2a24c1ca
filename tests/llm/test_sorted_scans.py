import random
from collections import Counter

import pytest
from pyspark import TaskContext

from spinney.llm.sorted_scans import scan_adjacent_rows, with_rank
from tests.support import assert_rows_equal, collect, create_df

pytestmark = pytest.mark.usefixtures("many_seams")

# Most rows share one hot key, so it fills entire partitions.
KEYS = [50] * 300 + random.Random(0).choices(range(100), k=100)
ROWS = sorted(zip(KEYS, range(len(KEYS))))


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, "key bigint, id bigint")


def test_ranks_are_contiguous_across_partitions(rows):
    assert_rows_equal(
        with_rank(rows, ["key", "id"], "rank"),
        [(*row, rank) for rank, row in enumerate(ROWS)],
    )


def test_adjacent_row_scan_crosses_batch_and_partition_boundaries(rows):
    def get_window_endpoints(batch):
        return {"first": batch["id"][:-2], "last": batch["id"][2:]}

    pairs = collect(
        scan_adjacent_rows(
            rows,
            ["key", "id"],
            get_window_endpoints,
            "first bigint, last bigint",
            reach=2,
        )
    )
    assert {(first[1], last[1]) for first, last in zip(ROWS, ROWS[2:])} <= set(pairs)


def test_hot_key_is_distributed_and_failed_tasks_are_retried(rows):
    def fail_first_attempt(batch):
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return {"id": batch["id"], "task": [context.taskAttemptId()] * len(batch)}

    scanned_rows = set(
        collect(
            scan_adjacent_rows(
                rows, ["key", "id"], fail_first_attempt, "id bigint, task bigint"
            )
        )
    )
    assert {row.id for row in scanned_rows} == set(range(len(ROWS)))
    assert max(Counter(row.task for row in scanned_rows).values()) < len(ROWS) / 3
