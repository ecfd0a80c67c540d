"""Streams against their batch counterparts, across several input files, late
rows and restarts. Input files are written by the test from slices of the
odd tables, so a stream sees several batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.plans import features, history, topic
from tickwise.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _approx_equal(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12)
            else:
                assert a == b


@pytest.fixture(scope="module")
def landing(spark, odd):
    """A folder where candles and topic records land in three files each; the
    last candle file holds rows of early minutes (late arrivals)."""
    folder = tempfile.mkdtemp(prefix="run-landing-")
    candles = spark.read.parquet(f"{odd}/candles.parquet").withColumn("_r", F.rand(5))
    cut = F.when(F.col("_r") < 0.6, 0).when(F.col("_r") < 0.8, 1).otherwise(2)
    for i in range(3):
        part = candles.where(cut == i).drop("_r")
        part.coalesce(1).write.parquet(f"{folder}/tmp-candles-{i}")
    records = spark.read.parquet(f"{odd}/topic_messages.parquet")
    for i in range(3):
        records.where(F.pmod(F.col("offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{folder}/tmp-topic-{i}")
    return folder


def test_stream_features_match_batch_with_late_rows(spark, landing, odd):
    out = tempfile.mkdtemp(prefix="run-stream-")
    base = tempfile.mkdtemp(prefix="run-src-")
    import glob
    import shutil

    for i in range(3):
        src = glob.glob(f"{landing}/tmp-candles-{i}/*.parquet")[0]
        shutil.copy(src, f"{base}/candles.parquet" if i == 0 else f"{base}/candles-{i}.parquet")
        got = jobs.stream_price_features(spark, base, out)
    want = features.price_features(spark, odd)
    _approx_equal(_rows(got), _rows(want))
    # A restart with nothing new changes nothing.
    again = jobs.stream_price_features(spark, base, out)
    assert again.count() == want.count()
    hist = jobs.stream_history_upsert(spark, base, tempfile.mkdtemp(prefix="run-hist-"))
    _approx_equal(_rows(hist), _rows(history.candle_history(spark, odd)))


def test_ingest_restarts_without_duplicates(spark, landing, odd):
    import glob
    import shutil

    base = tempfile.mkdtemp(prefix="run-src-")
    out = tempfile.mkdtemp(prefix="run-ingest-")
    for i in range(3):
        src = glob.glob(f"{landing}/tmp-topic-{i}/*.parquet")[0]
        shutil.copy(src, f"{base}/topic_messages.parquet" if i == 0 else f"{base}/topic_messages-{i}.parquet")
        got = jobs.ingest_predictions(spark, base, out)
    got = jobs.ingest_predictions(spark, base, out)
    want = topic.decode_records(spark, odd)
    assert got.count() == want.count()
    assert got.select("topic", "partition", "offset").distinct().count() == want.count()
    upsert = jobs.stream_index_upsert(spark, base, tempfile.mkdtemp(prefix="run-upsert-"))
    _approx_equal(_rows(upsert), _rows(topic.index_upsert(spark, odd)))


def test_refresh_rewrites_only_changed_days(spark):
    # Made-up candles: three weeks of a series at 1.5-day steps, then a batch with a
    # late candle in week 2 and a new one in week 3.
    day = 7 * 86_400

    def candle(t, high, low):
        from datetime import datetime, timezone

        text = datetime.fromtimestamp(t, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        return ("SYM", "v1", text, high, low)

    old = [candle(day * d + 129_600 * k, 10.0 + d + k, 8.0 + d) for d in range(3) for k in range(4)]
    new = [candle(day * 1 + 3_600, 50.0, 40.0), candle(day * 2 + 7_200, 30.0, 20.0)]
    schema = "symbol string, venue string, open_time string, high_price double, low_price double"
    log = spark.createDataFrame(old + new, schema)
    batch = spark.createDataFrame(new, schema)
    widths = (2, 3)
    from tickwise.operators import features as feat

    got = jobs.refresh_features(feat.parsed_prices(log), feat.parsed_prices(batch), widths)
    full = feat.price_features(log, widths=widths)
    want = full.where(F.col("time") >= day)
    assert {r.period for r in got.collect()} == {day, 2 * day}
    _approx_equal(_rows(got.drop("period")), _rows(want))


def test_stream_history_quarantine_matches_batch(spark, odd):
    from tickwise.operators import history as hist_ops

    out = tempfile.mkdtemp(prefix="run-hist-")
    got = jobs.stream_history_upsert(spark, odd, out)
    _approx_equal(_rows(got), _rows(history.candle_history(spark, odd)))
    candles = spark.read.parquet(f"{odd}/candles.parquet")
    q = jobs.history_quarantine(spark, out, candles.schema)
    _approx_equal(_rows(q), _rows(hist_ops.quarantine(candles)))


def test_stream_tails_and_latest_match_batch(spark, landing, odd):
    import glob
    import shutil

    from tickwise.plans import series

    base = tempfile.mkdtemp(prefix="run-src-")
    out_tails = tempfile.mkdtemp(prefix="run-tails-")
    out_latest = tempfile.mkdtemp(prefix="run-latest-")
    for i in range(3):
        src = glob.glob(f"{landing}/tmp-candles-{i}/*.parquet")[0]
        shutil.copy(src, f"{base}/candles.parquet" if i == 0 else f"{base}/candles-{i}.parquet")
        got_tails = jobs.stream_tail_means(spark, base, out_tails)
        got_latest = jobs.stream_latest_row(spark, base, out_latest)
    _approx_equal(_rows(got_tails), _rows(series.tail_means(spark, odd)))
    _approx_equal(_rows(got_latest), _rows(series.latest_row(spark, odd)))


def test_stream_publish_sends_the_moving_average_forecast(spark, odd):
    from tickwise.plans import series

    got = jobs.stream_forecast_publish(spark, odd, tempfile.mkdtemp(prefix="run-pub-"))
    cols = ["venue", "symbol", "time", "price", "avg_of_last_100_price", "avg_of_last_1000_price", "avg_of_last_10000_price"]
    want = series.naive_recursive_forecast(spark, odd).select(*cols)
    _approx_equal(_rows(got.select(*cols)), _rows(want))


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    base = str(tmp_path)
    for name in ("candles", "topic_messages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    assert jobs.ingest_predictions(spark, base).count() == spark.read.parquet(f"{base}/topic_messages.parquet").count() > 0
    want = sorted(map(tuple, history.candle_history(spark, base).collect()), key=repr)
    got = jobs.stream_history_upsert(spark, base)
    assert sorted(map(tuple, got.select(history.candle_history(spark, base).columns).collect()), key=repr) == want


def test_a_conflict_removes_the_only_minute_of_a_day(spark, odd, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    candles = spark.read.parquet(f"{odd}/candles.parquet")
    one = candles.where("open_time like '2025-03-1_ __:__:__' and high_price > low_price and close_price > 0 and volume > 0").orderBy("open_time", "venue", "symbol", "high_price").limit(1)
    one.write.parquet(f"{base}/candles.parquet")
    one = spark.read.parquet(f"{base}/candles.parquet")
    assert one.count() == 1
    assert jobs.stream_history_upsert(spark, base, out).count() == 1
    one.withColumn("high_price", F.col("high_price") + 1).coalesce(1).write.parquet(f"{base}/candles-2.parquet")
    assert jobs.stream_history_upsert(spark, base, out).count() == 0


def test_live_forecast_errors_match_batch_however_late_candles_are(spark, landing, odd):
    import glob
    import shutil

    base, out = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-live-")
    # All forecasts come first; candles of any minute follow over three runs.
    shutil.copy(f"{odd}/topic_messages.parquet", f"{base}/topic_messages.parquet")
    for i in (2, 0, 1):
        src = glob.glob(f"{landing}/tmp-candles-{i}/*.parquet")[0]
        shutil.copy(src, f"{base}/candles.parquet" if i == 2 else f"{base}/candles-{i}.parquet")
        got = jobs.stream_forecast_vs_actual(spark, base, out)
    want = topic.forecast_vs_actual(spark, odd)
    assert want.count() > 0
    _approx_equal(_rows(got.select(*want.columns)), _rows(want))
    live = {(r.venue, r.symbol): r for r in jobs.stream_forecast_accuracy(spark, base, out).collect()}
    batch = {(r.venue, r.symbol): r for r in topic.forecast_accuracy(spark, odd).collect()}
    assert set(live) == set(batch)
    for key, r in batch.items():
        assert live[key].matched == r.matched
        assert (live[key].rmse, live[key].mae, live[key].bias) == pytest.approx((r.rmse, r.mae, r.bias), rel=1e-9, abs=1e-9)


def test_streamed_model_forecasts_match_the_batch_and_are_sent_once(spark, landing, odd, monkeypatch):
    import glob
    import shutil

    from tickwise.operators import boosting, forecast
    from tickwise.operators import features as feat
    from tickwise.plans import models
    from tickwise.sources import topic as tp

    base, out, store = (tempfile.mkdtemp(prefix=f"run-{n}-") for n in ("src", "models", "store"))
    models.save_models(spark, odd, store)
    replace = jobs._replace_series

    def stopped(*args):
        monkeypatch.setattr(jobs, "_replace_series", replace)
        raise RuntimeError("stopped after sending")

    monkeypatch.setattr(jobs, "_replace_series", stopped)
    for i in range(3):
        src = glob.glob(f"{landing}/tmp-candles-{i}/*.parquet")[0]
        shutil.copy(src, f"{base}/candles.parquet" if i == 0 else f"{base}/candles-{i}.parquet")
        if i == 0:
            with pytest.raises(Exception, match="stopped after sending"):
                jobs.stream_model_forecast(spark, base, out, store)
        got = jobs.stream_model_forecast(spark, base, out, store)
    packed = boosting.packed_model(models.newest_models(spark, store), models.KEY)
    want = forecast.model_forecast(feat.parsed_prices(spark.read.parquet(f"{odd}/candles.parquet")), packed, models.KEY, 20)
    _approx_equal(_rows(got), _rows(want))
    sent = spark.read.parquet(f"{out}/topics/price_forecasts")
    assert sent.groupBy("batch", "value").count().where("count > 1").count() == 0
    jobs.stream_model_forecast(spark, base, out, store)
    assert tp.read_messages(spark, "price_forecasts", f"{out}/topics").count() == sent.count()


def test_streams_keep_series_with_odd_names(spark, odd, tmp_path):
    candles = spark.read.parquet(f"{odd}/candles.parquet")
    named = candles.withColumn("venue", F.when(F.col("venue") > "u", "").otherwise("a/b=c %41"))
    named.write.parquet(f"{tmp_path}/in/candles.parquet")
    base = f"{tmp_path}/in"
    got = jobs.stream_price_features(spark, base, f"{tmp_path}/out")
    _approx_equal(_rows(got), _rows(features.price_features(spark, base)))
    assert got.where("venue = ''").count() > 0
