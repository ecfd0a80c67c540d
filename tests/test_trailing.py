"""Blocked prefix-sum means against Spark's own sliding window, on made-up series
with nulls, ties, gaps and several keys, cut into blocks small enough to copy
rows across block boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.trailing import trailing_means
from tickwise.plans import features


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for key in ("a", "b"):
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 60, 60, 60, 600])
            price = None if rnd.random() < 0.15 else round(rnd.uniform(1, 100), rnd.choice([2, 8]))
            out.append((key, t, price))
    return out


def _brute(df, widths, exclusive):
    w = Window.partitionBy("k").orderBy("time", F.col("price").asc_nulls_first())
    cols = []
    for n in widths:
        frame = w.rowsBetween(-n, -1) if exclusive else w.rowsBetween(1 - n, 0)
        name = f"avg_of_prior_{n}_price" if exclusive else f"avg_of_last_{n}_price"
        cols.append(F.avg("price").over(frame).alias(name))
    return df.select("k", "time", "price", *cols)


def _multiset(df):
    """Rows sorted by their key columns, means kept for approximate comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[:-3]) + repr([v is None for v in r]))


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:-3] == w[:-3]
        for a, b in zip(g[-3:], w[-3:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_blocked_equals_sliding_window(spark, seed, exclusive):
    df = spark.createDataFrame(_rows(seed, 120), "k string, time long, price double")
    widths = (3, 7, 20)
    got = trailing_means(df, ["k"], widths, exclusive=exclusive, block_rows=21, bucket_seconds=900)
    want = _brute(df, widths, exclusive)
    _same(_multiset(got.select(*want.columns)), _multiset(want))


def test_unkeyed_series(spark):
    df = spark.createDataFrame(_rows(3, 80), "k string, time long, price double").drop("k")
    got = trailing_means(df, [], (2, 5), block_rows=5, bucket_seconds=300)
    w = Window.orderBy("time", F.col("price").asc_nulls_first())
    want = df.select(
        "time", "price",
        F.avg("price").over(w.rowsBetween(-1, 0)).alias("avg_of_last_2_price"),
        F.avg("price").over(w.rowsBetween(-4, 0)).alias("avg_of_last_5_price"),
    )
    got_rows = sorted((tuple(r) for r in got.select(*want.columns).collect()), key=repr)
    want_rows = sorted((tuple(r) for r in want.collect()), key=repr)
    assert [r[:2] for r in got_rows] == [r[:2] for r in want_rows]
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g[2:], w[2:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)


def test_worked_example(spark):
    # The five made-up candles of the feature definition, widths 1, 2 and 4.
    rows = [("s", 0, 10.0), ("s", 60, 20.0), ("s", 120, None), ("s", 600, 40.0), ("s", 660, 50.0)]
    df = spark.createDataFrame(rows, "k string, time long, price double")
    got = {r.time: r for r in trailing_means(df, ["k"], (1, 2, 4)).collect()}
    assert got[0].avg_of_last_4_price == 10
    assert got[60].avg_of_last_2_price == 15
    assert got[120].avg_of_last_1_price is None and got[120].avg_of_last_4_price == 15
    assert got[600].avg_of_last_4_price == pytest.approx(70 / 3)
    assert got[660].avg_of_last_4_price == pytest.approx(110 / 3)


def test_approximate_means_within_bound(spark, sf01):
    def ordered(df):
        rows = [tuple(r) for r in df.collect()]
        return sorted(rows, key=lambda r: (r[:3], r[3] is None, r[3] or 0, [(v is None, round(v or 0, 4)) for v in r[4:]]))

    exact = ordered(features.price_features(spark, sf01))
    approx = ordered(features.approx_trailing_mean(spark, sf01))
    assert len(approx) == len(exact)
    for a, e in zip(approx, exact):
        assert a[:4] == e[:4]
        for x, y in zip(a[4:], e[4:]):
            assert (x is None) == (y is None)
            if y is not None:
                assert abs(x - y) <= 1e-6 * abs(y)


def test_partitioning_changes_no_exact_result(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in features.price_features(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_huge_prices_enter_only_the_means_of_their_frames(spark):
    prices = [5.0, 1e19, 5.0, 5.0, 1e30, 4.0, 6.0, 1e-12, float("inf")]
    df = spark.createDataFrame([("a", 60 * i, p) for i, p in enumerate(prices)], "k string, time long, price double")
    got = [r.avg_of_last_2_price for r in trailing_means(df, ["k"], (2, 3)).orderBy("time").collect()]
    assert got == pytest.approx([5.0, 5e18, 5e18, 5.0, 5e29, 5e29, 5.0, 3.0, 1e-12])
