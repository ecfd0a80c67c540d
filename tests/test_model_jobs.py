from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.plans import features, models, series


def test_training_reports_respect_bounds(spark, sf001):
    report = models.train_shallow(spark, sf001).collect()
    train = models.assemble_features(spark, sf001)
    sizes = {(r.venue, r.symbol): r["count"] for r in train.groupBy("venue", "symbol").count().collect()}
    assert {(r.venue, r.symbol) for r in report} == set(sizes)
    for r in report:
        assert r.n_train == sizes[(r.venue, r.symbol)]
        assert r.rmse <= r.baseline_rmse + 1e-12


def test_holdout_split_sizes(spark, sf001):
    report = models.holdout_rmse(spark, sf001).collect()
    train = models.assemble_features(spark, sf001)
    sizes = {(r.venue, r.symbol): r["count"] for r in train.groupBy("venue", "symbol").count().collect()}
    assert {(r.venue, r.symbol) for r in report} == {k for k, n in sizes.items() if n >= 20}
    for r in report:
        n = sizes[(r.venue, r.symbol)]
        assert r.n_test == math.ceil(n / 10) and r.n_train == n - r.n_test
        assert math.isfinite(r.rmse)


def _series_prices(spark, base):
    """Each series' prices in order, from the job that gives means over prior rows."""
    rows = features.trailing_mean_exclusive(spark, base).select("venue", "symbol", "time", "price", "avg_of_prior_100_price").collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.time, r.price is not None, r.price or 0)):
        found.setdefault((r.venue, r.symbol), []).append(r)
    return found


def test_holdout_baseline_uses_prior_means(spark, sf001):
    report = {(r.venue, r.symbol): r for r in models.holdout_rmse(spark, sf001).collect()}
    for key, rows in _series_prices(spark, sf001).items():
        rows = [r for r in rows if r.price is not None]
        if key in report:
            errors = [(r.price - r.avg_of_prior_100_price) ** 2 for r in rows[-report[key].n_test :] if r.avg_of_prior_100_price is not None]
            assert report[key].baseline_rmse == pytest.approx(math.sqrt(sum(errors) / len(errors)), rel=1e-9)


def test_training_on_prior_means(spark, sf001):
    report = {(r.venue, r.symbol): r for r in models.train_on_exclusive_features(spark, sf001).collect()}
    for key, rows in _series_prices(spark, sf001).items():
        usable = [r for r in rows if r.price is not None and r.avg_of_prior_100_price is not None]
        if not usable:
            assert key not in report
            continue
        n_test = math.ceil(len(usable) / 10) if len(usable) >= 20 else 0
        r = report[key]
        assert (r.n_test, r.n_train) == (n_test, len(usable) - n_test) and r.train_rmse <= r.train_baseline_rmse
        assert (r.rmse is None) == (n_test == 0)


def _candles(spark, folder, rows):
    """Write a made-up candle table of (venue, symbol, minute, price)."""
    columns = "venue string, symbol string, minute long, high_price double"
    made = spark.createDataFrame(rows, columns)
    typed = {f.name: f.dataType for f in spark.read.parquet(f"{folder}/candles.parquet").schema}
    out = tempfile.mkdtemp(prefix="run-candles-")
    start = F.date_format(F.timestamp_seconds(F.lit(1_741_000_000 // 60 * 60) + F.col("minute") * 60), "yyyy-MM-dd HH:mm:ss")
    known = {"venue": F.col("venue"), "symbol": F.col("symbol"), "open_time": start, "high_price": F.col("high_price"), "low_price": F.col("high_price")}
    made.select(*[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in typed.items()]).write.parquet(f"{out}/candles.parquet")
    return out


def test_forecasts_are_finite_when_the_newest_prices_are_missing(spark, sf001):
    rows = [("v", "gone", i, 5.0 + i % 3 if i < 100 else None) for i in range(210)] + [("v", "huge", i, 1e19 if i == 30 else 7.0) for i in range(60)]
    out = _candles(spark, sf001, rows)
    for job, steps in ((models.forecast_and_publish, 20), (models.forecast_prices, 4)):
        got = job(spark, out).collect()
        assert len(got) == 2 * steps and all(r.price is not None and math.isfinite(r.price) for r in got)
    assert {r.symbol: r.avg_of_last_100_price for r in got if r.step == 1} == {"gone": None, "huge": pytest.approx((1e19 + 59 * 7) / 60)}


def test_backtest_equals_replaying_each_fold(spark, sf001):
    # Made-up series with gaps and missing prices; the last one has too few rows for most folds.
    rows = [("v", "a", i + i // 40, None if i % 11 == 0 else 10.0 + (i * 7) % 13) for i in range(230)]
    rows += [("v", "b", i, None if 100 < i < 290 else 3.0) for i in range(300)] + [("v", "c", i, float(i)) for i in range(4)]
    got = {(r.symbol, r.step): r for r in models.backtest_forecast(spark, _candles(spark, sf001, rows)).collect()}
    want = {}
    for symbol in "abc":
        series = [(r[2], r[3]) for r in rows if r[1] == symbol]
        actual = dict(series)
        for fold in range(1, 10):
            known = series[: fold * len(series) // 10]
            prices = [p for _, p in known]
            if not any(p is not None for p in prices[-100:]):
                continue
            for step in range(1, 21):
                window = [p for p in prices[-100:] if p is not None]
                prices.append(sum(window) / len(window))
                if (seen := actual.get(known[-1][0] + step)) is not None:
                    want.setdefault((symbol, step), []).append((prices[-1] - seen) ** 2)
    assert set(got) == set(want)
    for key, errors in want.items():
        assert got[key].folds == len(errors) and math.isfinite(got[key].rmse)
        assert got[key].baseline_rmse == pytest.approx(math.sqrt(sum(errors) / len(errors)), abs=1e-9)


def test_predictions_cover_complete_rows(spark, sf001):
    pred = models.predict_price(spark, sf001)
    feats = features.price_features(spark, sf001).where(
        F.col("avg_of_last_100_price").isNotNull()
        & F.col("avg_of_last_1000_price").isNotNull()
        & F.col("avg_of_last_10000_price").isNotNull()
    )
    assert pred.count() == feats.count()
    assert pred.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_each_series_is_forecast_by_its_best_method(spark, sf001):
    # Made-up series: a flat one, a daily pattern that trees learn, and one too short for scores.
    rows = [("v", "flat", i, 5.0) for i in range(60)] + [("v", "short", i, float(i)) for i in range(5)]
    rows += [("v", "steps", i, 10.0 if i < 300 else 90.0) for i in range(420)]
    out = _candles(spark, sf001, rows)
    got = {(r.symbol, r.step): r for r in models.best_model_forecast(spark, out).collect()}
    naive = {(r.symbol, r.step): r for r in series.naive_recursive_forecast(spark, out).collect()}
    assert set(got) == set(naive)
    assert {s: got[s, 1].method for s in ("flat", "short")} == {"flat": "moving_average", "short": "moving_average"}
    for key, r in got.items():
        scores = {"moving_average": r.baseline_rmse, "shallow": r.shallow_rmse, "subsampled": r.subsampled_rmse}
        assert (None in scores.values()) == (key[0] == "short")
        if key[0] != "short":
            assert r.method == min(scores, key=scores.get)
        assert (r.method != "moving_average") or r.price == naive[key].price
        assert math.isfinite(r.price)
