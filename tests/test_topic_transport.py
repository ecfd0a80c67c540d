from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tickwise.sources import topic as tp


def test_file_topic_appends_with_increasing_offsets(spark):
    # Made-up messages: a keyed plain-text pair and unkeyed JSON payloads.
    location = tempfile.mkdtemp(prefix="run-topic-")
    first = spark.createDataFrame([("VEN:SYM", "hello"), ("VEN:SYM", "world")], "key string, value string")
    second = spark.createDataFrame([(None, '{"time":%d}' % i) for i in range(50)], "key string, value string")
    tp.write_messages(first, "t", location)
    tp.write_messages(second, "t", location)
    records = tp.read_messages(spark, "t", location)
    assert records.count() == 52
    assert records.select("topic", "partition", "offset").distinct().count() == 52
    keyed = records.where(F.col("key").isNotNull()).select("partition").distinct().count()
    assert keyed == 1
    first_max = records.where(F.col("value").cast("string").isin("hello", "world")).agg(F.max("offset")).first()[0]
    second_min = records.where(F.col("key").isNull()).agg(F.min("offset")).first()[0]
    assert second_min > first_max
    texts = sorted(r.value for r in records.select(F.col("value").cast("string").alias("value")).collect())
    assert texts == sorted(["hello", "world"] + ['{"time":%d}' % i for i in range(50)])


def test_topic_stream_reads_what_was_written(spark):
    location = tempfile.mkdtemp(prefix="run-topic-")
    msgs = spark.createDataFrame([(None, "a"), (None, "b")], "key string, value string")
    tp.write_messages(msgs, "s", location)
    out = tempfile.mkdtemp(prefix="run-topic-out-")
    stream = tp.stream_messages(spark, "s", location).select(F.col("value").cast("string").alias("value"))
    from tickwise.streaming.runner import run_available

    run_available(stream, f"{out}/_checkpoint", sink_path=f"{out}/rows")
    assert sorted(r.value for r in spark.read.parquet(f"{out}/rows").collect()) == ["a", "b"]


def test_a_repeated_batch_replaces_its_records(spark):
    location = tempfile.mkdtemp(prefix="run-topic-")
    msgs = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    for batch_id in (0, 1, 1):
        tp.write_messages(msgs, "r", location, batch_id=batch_id)
    got = tp.read_messages(spark, "r", location)
    assert got.schema.names == tp.RECORD_SCHEMA.names
    assert (got.count(), got.select("partition", "offset").distinct().count()) == (4, 4)
