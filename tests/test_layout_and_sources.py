from __future__ import annotations

import tempfile

import pytest

from tickwise.operators.boosting import rmse
from tickwise.operators.layout import repartition_by_time
from tickwise.operators.trailing import trailing_means


def test_repartition_by_time_keeps_rows(spark):
    df = spark.createDataFrame([(t, float(t)) for t in range(50)], "time long, price double")
    out = repartition_by_time(df, 4)
    assert out.rdd.getNumPartitions() == 4
    assert sorted(out.collect()) == sorted(df.collect())


def test_time_as_key_gives_price_back(spark):
    # Partitioning the frames by time itself leaves one row per frame.
    df = spark.createDataFrame([(60 * i, float(i), "s") for i in range(20)], "time long, price double, k string")
    out = trailing_means(df, ["time"], (2, 5))
    for r in out.collect():
        assert r.avg_of_last_2_price == r.price and r.avg_of_last_5_price == r.price


def test_rmse(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (None, 1.0)], "y double, prediction double")
    assert rmse(df).first().rmse == pytest.approx((1 / 2) ** 0.5)
