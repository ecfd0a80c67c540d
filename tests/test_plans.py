from __future__ import annotations

import dataclasses
import re

import pytest
from pyspark.sql import functions as F

from tickwise.operators import boosting, forecast
from tickwise.operators import features as feat
from tickwise.operators.tails import tail_means
from tickwise.plans import features, models, series


def _physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_features_never_use_one_partition(spark, sf001):
    plan = _physical(features.price_features(spark, sf001))
    assert "SinglePartition" not in plan
    assert plan.count("FileScan parquet") >= 1
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    for cols in scans:
        assert set(c.split("#")[0] for c in cols.split(",")) <= {"symbol", "venue", "open_time", "high_price", "low_price"}


def test_unkeyed_features_single_partition_only_for_counts(spark, sf001):
    plan = _physical(features.trailing_mean_global(spark, sf001))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "HashAggregate(keys=[_bucket" in below


def test_append_forecast_keeps_columns_in_place(spark, sf001):
    out = series.append_forecast(spark, sf001).where("is_forecast")
    rows = out.collect()
    assert rows
    for r in rows:
        assert r.price == r.avg_of_last_100_price


def test_first_model_step_scores_tail_means(spark, sf001):
    f = models._features(spark, sf001).persist()
    params = dataclasses.replace(boosting.SHALLOW, rounds=10)
    model, _ = boosting.fit(models.training_rows(f), models.KEY, params)
    packed = boosting.packed_model(model, models.KEY)
    prices = f.select(*models.KEY, "time", "price")
    step1 = forecast.model_forecast(prices, packed, models.KEY, steps=1)
    last = prices.groupBy(*models.KEY).agg(F.max("time").alias("t"))
    tails = tail_means(prices, models.KEY).join(last, models.KEY)
    x = F.array((F.col("t") + 60).cast("double"), "tail_100_mean", "tail_1000_mean", "tail_10000_mean")
    scored = boosting.score(tails.withColumn("x", x), model, models.KEY)
    want = {(r.venue, r.symbol): r.prediction for r in scored.collect()}
    got = {(r.venue, r.symbol): r.price for r in step1.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
