from __future__ import annotations

import random
from decimal import Decimal

import pytest

from tickwise.operators.forecast import Frame, naive_forecast, roll_forward
from tickwise.operators.tails import tail_means


def test_worked_recursion():
    # History 10..50 at times 0..240, widths 2, 4, 8, a made-up model "mean 2 + 10".
    frames = [Frame.of(n, [10.0, 20.0, 30.0, 40.0, 50.0]) for n in (2, 4, 8)]
    out = roll_forward(frames, 240, 3, 60, lambda t, m: m[0] + 10)
    assert [r[1] for r in out] == [300, 360, 420]
    assert out[0][2:] == pytest.approx((55, 45, 35, 30))
    assert out[1][2:] == pytest.approx((62.5, 52.5, 43.75, 205 / 6))
    assert out[2][2:] == pytest.approx((68.75, 58.75, 51.875, 267.5 / 7))


def _made_up_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for key in ("a", "b", "c"):
        t = 1_000_000
        for _ in range(rnd.randint(1, 260)):
            t += rnd.choice([0, 60, 60, 120])
            rows.append((key, t, None if rnd.random() < 0.1 else round(rnd.uniform(5, 9), 4)))
    rows += [("nulls", 5, None), ("nulls", 65, None)]
    return rows


def _brute(rows, widths, steps):
    out = {}
    for key in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2] is not None, r[2] or 0))
        prices = [r[2] for r in series]
        last = series[-1][1]
        for k in range(1, steps + 1):
            means = []
            for n in widths:
                vals = [p for p in prices[-n:] if p is not None]
                means.append(sum(Decimal(repr(v)) for v in vals) / len(vals) if vals else None)
            price = means[0]
            out[(key, k)] = (last + 60 * k, None if price is None else float(price), *[None if m is None else float(m) for m in means])
            # Prices enter later sums at nine decimals, like every price in the feature table.
            prices.append(None if price is None else float(round(Decimal(repr(float(price))), 9)))
    return out


def test_naive_forecast_matches_brute_force(spark):
    rows = _made_up_rows(7)
    df = spark.createDataFrame(rows, "k string, time long, price double")
    widths, steps = (3, 10, 50), 6
    got = {(r.k, r.step): r for r in naive_forecast(df, ["k"], steps, 60, widths).collect()}
    want = _brute(rows, widths, steps)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.time == w[0]
        for a, b in zip((g.price, g.avg_of_last_3_price, g.avg_of_last_10_price, g.avg_of_last_50_price), w[1:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_first_step_equals_tail_means(spark):
    rows = _made_up_rows(11)
    df = spark.createDataFrame(rows, "k string, time long, price double")
    widths = (3, 10, 50)
    first = {r.k: r for r in naive_forecast(df, ["k"], 1, 60, widths).collect()}
    tails = {r.k: r for r in tail_means(df, ["k"], widths).collect()}
    for k, t in tails.items():
        assert first[k].avg_of_last_3_price == t.tail_3_mean
        assert first[k].avg_of_last_50_price == t.tail_50_mean


def test_frames_of_predictions_only_and_huge_prices(spark):
    rows = [("a", 0, 1e19), ("a", 60, 3.0), ("a", 120, 1e300), ("a", 180, 5.0), ("a", 240, 7.0), ("a", 300, float("nan"))]
    df = spark.createDataFrame(rows, "k string, time long, price double")
    got = naive_forecast(df, ["k"], 6, 60, (2, 3, 5)).orderBy("step").collect()
    assert [r.price for r in got] == [7.0] * 6
    assert [r.avg_of_last_3_price for r in got] == [6.0, 7.0, 7.0, 7.0, 7.0, 7.0]
    assert got[0].avg_of_last_5_price == pytest.approx(1e300 / 4) and got[5].avg_of_last_5_price == 7.0
