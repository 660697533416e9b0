"""Streaming jobs: restarts from the checkpoint lose and repeat nothing, and the
snapshot merge gives one result for every order and grouping of batches."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from stackmine.streaming import jobs
from stackmine.streaming.keyed_table import KeyedTable
from tests.conftest import assert_same, data_dir, duck, norm_rows


def split_table(src: str, folder: str, name: str, parts: int, order: str) -> list:
    """The table in ``order``, cut into ``parts`` slices; creates folder/name.parquet/."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def publish(part, i: int, folder: str, name: str) -> None:
    """A new file arrives in the watched folder."""
    pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))


@pytest.mark.parametrize("job,name,order", [
    (jobs.source_file_stream_ingest, "source_files", "crawled_at"),
    (jobs.change_stream_quarterly, "program_changes", "received_at"),
    (jobs.upsert_repository_snapshot, "repositories", "ID"),
])
def test_restart_continues_without_loss_or_repeats(spark, scratch, job, name, order):
    src = os.path.join(data_dir("odd"), f"{name}.parquet")
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    parts = split_table(src, folder, name, 3, order)
    out = os.path.join(scratch, "out")
    publish(parts[0], 0, folder, name)
    job(spark, folder, out=out, files_per_batch=1).collect()
    for i, p in enumerate(parts[1:], start=1):
        publish(p, i, folder, name)
    resumed = job(spark, folder, out=out, files_per_batch=1)
    again = job(spark, folder, out=out, files_per_batch=1)
    sql = {"source_files": jobs.SOURCE_FILE_STREAM_INGEST_SQL,
           "program_changes": jobs.CHANGE_STREAM_QUARTERLY_SQL,
           "repositories": jobs.UPSERT_REPOSITORY_SNAPSHOT_SQL}[name]
    assert_same(resumed, duck(data_dir("odd")), sql)
    assert norm_rows(again.collect()) == norm_rows(resumed.collect())


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "repositories.parquet")).collect()
    schema = spark.read.parquet(os.path.join(data_dir("odd"), "repositories.parquet")).schema
    results = []
    for seed in range(3):
        rnd = random.Random(seed)
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        cuts = sorted(rnd.sample(range(1, len(shuffled)), 3))
        batches = [shuffled[a:b] for a, b in zip([0, *cuts], [*cuts, len(shuffled)])]
        current = None
        for b in batches + [batches[0]]:
            current = jobs.merge_snapshot(current, spark.createDataFrame(b, schema)).checkpoint()
        results.append(norm_rows(current.collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == len({r.ID for r in rows})


def test_a_batch_rewrites_only_the_partitions_of_its_keys(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], parts=8)
    upsert = jobs.upsert(table, ["k"])
    assert table.read() is None
    upsert(spark.createDataFrame([(f"k{i}", 0) for i in range(100)], "k string, v int"), 0)
    before = table.written_by()
    for _ in range(2):  # the batch runs again, as after a failure
        upsert(spark.createDataFrame([("k5", 1)], "k string, v int"), 1)
    after = table.written_by()
    assert len(before) == 8 and sorted(after.values()) == [0] * 7 + [1]
    assert {(r.k, r.v) for r in table.read().collect()} == {(f"k{i}", int(i == 5)) for i in range(100)}
    upsert(spark.createDataFrame([], "k string, v int"), 2)
    assert table.written_by() == after and table.read().count() == 100
