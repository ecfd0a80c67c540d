from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators import messages as msg
from tickwise.plans import features, history, models, publish, series, topic
from tickwise.sources import topic as tp


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_rerun_leaves_tables_unchanged(spark, odd):
    out = tempfile.mkdtemp(prefix="run-hist-")
    history.candle_history(spark, odd, out)
    first = (_rows(spark.read.parquet(f"{out}/history")), _rows(spark.read.parquet(f"{out}/quarantine")))
    history.candle_history(spark, odd, out)
    second = (_rows(spark.read.parquet(f"{out}/history")), _rows(spark.read.parquet(f"{out}/quarantine")))
    assert first == second
    assert len(first[0]) == history.candle_history(spark, odd).count()
    reasons = {r[-1] for r in first[1]}
    assert reasons <= {"bad_time", "conflict"}


def test_merge_index_is_idempotent_and_order_free(spark, odd):
    recs = topic.records(spark, odd)
    path = f"{tempfile.mkdtemp(prefix='run-index-')}/index"
    halves = [recs.where(F.pmod("offset", F.lit(2)) == i) for i in (1, 0)]
    for part in halves + halves:
        topic.merge_index(spark, part, path)
    got = spark.read.parquet(path).select(
        "venue", "symbol", "time", "price", "avg_of_last_100_price", "avg_of_last_1000_price",
        "avg_of_last_10000_price", "partition", "offset",
    )
    assert _rows(got) == _rows(topic.index_upsert(spark, odd))


def test_resumed_ingest_commits_what_it_read(spark, odd):
    out = tempfile.mkdtemp(prefix="run-resume-")
    first = topic.ingest_resume(spark, odd, out).count()
    assert first > 0
    last = topic.records(spark, odd).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    commits = spark.read.parquet(f"{out}/offset_commits")
    assert {r.group_id for r in commits.collect()} == {"index-writer"}
    assert set(_rows(commits.select("topic", "partition", "committed_offset"))) <= set(_rows(last))
    # Everything is committed, so a second run adds nothing.
    assert topic.ingest_resume(spark, odd, out).count() == first


def test_published_features_decode_to_the_feature_rows(spark, odd):
    location = tempfile.mkdtemp(prefix="run-topic-")
    sent = publish.publish_features(spark, odd, location)
    want = features.price_features(spark, odd)
    assert sent.count() == want.count()
    decoded = msg.decode_records(tp.read_messages(spark, publish.FORECAST_TOPIC, location))
    assert _rows(decoded.select(*want.columns)) == _rows(want)


def test_forecast_job_sends_one_message_per_step(spark, sf001):
    location = tempfile.mkdtemp(prefix="run-topic-")
    steps = models.forecast_and_publish(spark, sf001, location)
    sent = tp.read_messages(spark, publish.FORECAST_TOPIC, location)
    assert _rows(sent.select(F.col("value").cast("string"))) == _rows(steps.select("value"))
    assert {r["count"] for r in steps.groupBy("venue", "symbol").count().collect()} == {20}
    # Times follow the newest candle, and the first step's means are the series' tail means.
    tails = {(r.venue, r.symbol): r for r in series.tail_means(spark, sf001).collect()}
    newest = {(r.venue, r.symbol): r.time for r in series.latest_row(spark, sf001).collect()}
    for r in steps.collect():
        assert r.time == newest[r.venue, r.symbol] + 60 * r.step
        if r.step == 1:
            assert r.avg_of_last_100_price == pytest.approx(tails[r.venue, r.symbol].tail_100_mean, rel=1e-9)


def test_the_index_keeps_empty_names(spark):
    # A made-up forecast of a series whose venue is an empty text.
    payload = '{"venue":"","symbol":"X","time":60,"price":1.5,"avg_of_last_100_price":1,"avg_of_last_1000_price":1,"avg_of_last_10000_price":1}'
    record = spark.sql("select cast(null as binary) as key, 't' as topic, 0 as partition, 0L as offset, timestamp'2024-01-01' as timestamp, 0 as timestampType")
    path = tempfile.mkdtemp(prefix="run-names-") + "/index"
    for _ in range(2):
        topic.merge_index(spark, record.withColumn("value", F.lit(payload).cast("binary")), path)
    assert [(r.venue, r.symbol, r.price) for r in spark.read.parquet(path).collect()] == [("", "X", 1.5)]


def test_groups_start_at_the_earliest_offset_of_every_partition(spark, odd):
    # Made-up records on a second topic, and a group that never committed.
    more = spark.createDataFrame([("new", 0, 5), ("new", 0, 6)], "topic string, partition int, offset long")
    recs = topic.records(spark, odd).select("topic", "partition", "offset").unionByName(more)
    commits = spark.read.parquet(f"{odd}/offset_commits.parquet")
    for positions, groups in ((msg.resume_positions(recs, commits), {r.group_id for r in commits.collect()}), (msg.resume_positions(recs, commits.limit(0), "fresh"), {"fresh"})):
        found = {r.group_id: (r.position, r.reset, r.pending) for r in positions.where("topic = 'new'").collect()}
        assert found == {g: (5, True, 2) for g in groups}
    assert topic.ingest_resume(spark, odd, group="fresh").count() == topic.records(spark, odd).count()


def test_quarantine_and_index_are_written(spark, odd):
    out = tempfile.mkdtemp(prefix="run-index-")
    bad, docs = topic.message_quarantine(spark, odd, out), topic.index_upsert(spark, odd, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == bad.count() > 0
    assert spark.read.parquet(f"{out}/index").count() == docs.count() > 0
