"""Stream tables whose files are merged while they are read and written."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.plans import topic
from tickwise.sources import topic as tp
from tickwise.streaming import jobs
from tickwise.streaming.segments import SegmentTable


@pytest.fixture
def table(spark):
    return SegmentTable(spark, tempfile.mkdtemp(prefix="run-segments-"), spark.range(0).schema, keep_seconds=0)


def _ids(table):
    return sorted(r.id for r in table.read().collect())


def test_files_read_stay_level_over_many_batches(spark, table):
    opened = []
    for i in range(30):
        table.append(spark.range(i * 5, i * 5 + 5, 1, 1), i)
        table.merge(4)
        opened.append(len(table.read().inputFiles()))
    assert _ids(table) == list(range(150))
    assert max(opened) <= 8
    # Replaced files are gone.
    assert len(glob.glob(f"{table.path}/segment=*")) == len(table.segments())


def test_a_repeated_batch_is_added_once(spark, table):
    for i in (0, 1, 1):
        table.append(spark.range(i, i + 1), i)
    table.merge()
    again = SegmentTable(spark, table.path, table.schema)
    again.append(spark.range(1, 2), 1)
    assert _ids(again) == [0, 1]


def test_unfinished_and_replaced_segments_are_not_read(spark, table):
    table.keep_seconds = 3600
    for i in range(3):
        table.append(spark.range(i, i + 1), i)
    before = table.read()
    # A merge that was cut short: files without Spark's mark that they are all there.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/segment=0-2-cut")
    assert _ids(table) == [0, 1, 2]
    table.merge()
    assert len(table.segments()) == 1 and _ids(table) == [0, 1, 2]
    # A reader that began before the merge still finds its files.
    assert before.count() == 3


def test_partitions_survive_merging(spark):
    rows = spark.range(20).select("id", F.when(F.col("id") > 3, F.col("id") % 3).alias("day"))
    table = SegmentTable(spark, tempfile.mkdtemp(prefix="run-segments-"), rows.schema, ("day",))
    for i in range(4):
        table.append(rows.where(F.col("id") % 4 == i), i)
    table.append(rows.limit(0), 4)
    table.merge()
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rows.collect()))
    assert len(table.read().inputFiles()) == 4
    assert "PartitionFilters: [isnotnull(day" in table.read().where("day = 1")._jdf.queryExecution().toString()


def test_index_is_merged_while_records_arrive(spark, odd):
    records = spark.read.parquet(f"{odd}/topic_messages.parquet")
    landed = tempfile.mkdtemp(prefix="run-landed-")
    records.repartition(9).write.mode("append").parquet(landed)
    out = tempfile.mkdtemp(prefix="run-merged-")
    stream = lambda: spark.readStream.schema(tp.RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
    got = jobs.compact_index(spark, odd, out, stream(), keep_seconds=0)
    want = topic.decode_records(spark, odd)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(got) == rows(want.select(*got.columns))
    assert len(got.inputFiles()) < 9
    # A restart goes on where the consumer stopped.
    records.limit(5).coalesce(1).write.mode("append").parquet(landed)
    assert jobs.compact_index(spark, odd, out, stream()).count() == want.count() + 5
