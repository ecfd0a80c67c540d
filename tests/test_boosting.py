from __future__ import annotations

import dataclasses
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import boosting


def _step_rows(spark, seed=3):
    # Made-up training rows: two series following noisy step functions of x0.
    rnd = random.Random(seed)
    rows = []
    for key, level in (("a", 10.0), ("b", 500.0)):
        for i in range(300):
            x = [float(i), rnd.uniform(0, 1), rnd.uniform(0, 1), rnd.uniform(0, 1)]
            y = level + (5.0 if i > 150 else 0.0) + (2.0 if x[1] > 0.5 else 0.0) + rnd.gauss(0, 0.1)
            rows.append((key, i, x, y))
    return spark.createDataFrame(rows, "k string, rid long, x array<double>, y double")


def _by_key(report):
    return {r.k: r for r in report.collect()}


def test_fit_beats_mean_and_reports_the_error_of_its_scores(spark):
    rows = _step_rows(spark)
    model, report = boosting.fit(rows, ["k"], dataclasses.replace(boosting.SHALLOW, rounds=30))
    scored = _by_key(boosting.rmse(boosting.score(rows, model, ["k"]), ["k"]))
    base = _by_key(rows.groupBy("k").agg(F.stddev_pop("y").alias("sd")))
    for k, r in _by_key(report).items():
        assert r.n_train == 300
        assert r.baseline_rmse == pytest.approx(base[k].sd, rel=1e-12)
        assert r.rmse < 0.5 * r.baseline_rmse
        assert r.rmse == pytest.approx(scored[k].rmse, rel=1e-9)


def test_subsampled_fit_is_repeatable(spark):
    params = dataclasses.replace(boosting.SUBSAMPLED, rounds=15, depth=3)
    fits = [boosting.fit(_step_rows(spark).repartition(n), ["k"], params)[1] for n in (1, 7)]
    assert _by_key(fits[0]) == _by_key(fits[1])


def _boost_rows(x, y, edges, p):
    """Plain boosting over single rows, one node at a time: the result that cells must equal."""
    fit = np.zeros(len(y))
    for _ in range(p.rounds):
        rest, step = y - fit, np.zeros(len(y))

        def grow(rows, depth):
            best = (0.0, None)
            if depth < p.depth:
                for f, cuts in enumerate(edges):
                    for cut in cuts:
                        left = x[rows, f] <= cut
                        if 0 < left.sum() < len(rows):
                            sums = rest[rows][left].sum(), rest[rows][~left].sum()
                            gain = sums[0] ** 2 / left.sum() + sums[1] ** 2 / (~left).sum() - sum(sums) ** 2 / len(rows)
                            if gain > best[0] + 1e-12:
                                best = (gain, left)
            if best[1] is None:
                step[rows] = p.learning_rate * rest[rows].mean()
            else:
                grow(rows[best[1]], depth + 1), grow(rows[~best[1]], depth + 1)

        grow(np.arange(len(y)), 0)
        fit += step
    return fit


def test_trees_over_cells_equal_trees_over_rows(spark):
    rows = _step_rows(spark).where("k = 'a'")
    params = dataclasses.replace(boosting.SHALLOW, rounds=4, bins=8)
    model, _ = boosting.fit(rows, ["k"], params)
    stats = boosting.label_stats(rows, ["k"], params, 4).first()
    data = sorted(boosting.score(rows, model, ["k"]).collect(), key=lambda r: r.rid)
    labels = (np.array([r.y for r in data]) - stats["mean"]) / stats["scale"]
    want = _boost_rows(np.array([r.x for r in data]), labels, stats["edges"], params) * stats["scale"] + stats["mean"]
    assert [r.prediction for r in data] == pytest.approx(list(want), rel=1e-9)


@pytest.mark.parametrize("params", [boosting.SHALLOW, boosting.SUBSAMPLED])
def test_rows_are_binned_by_compiled_code(spark, capsys, params):
    rows = _step_rows(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else only the first run has code to show
    try:
        boosting.cells(rows, boosting.label_stats(rows, ["k"], params, 4), ["k"], params, 4).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plan = capsys.readouterr().out
    # The JVM leaves methods of over 8,000 bytes uncompiled, and Spark interprets lambda functions.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000 and "lambda" not in plan


def test_a_long_series_fits_and_a_constant_one_has_no_error(spark):
    # Made-up series: 300,000 rows following a step, and three equal labels.
    i = F.col("id").cast("double")
    long = spark.range(300_000).select(
        F.lit("long").alias("k"), F.col("id").alias("rid"), F.array(i, i % 7, i % 11, F.lit(1.0)).alias("x"),
        F.when(i > 150_000, 9.0).otherwise(1.0).alias("y"),
    )
    flat = spark.range(3).select(F.lit("flat").alias("k"), F.col("id").alias("rid"), F.array(*[F.col("id").cast("double")] * 4).alias("x"), F.lit(0.1).alias("y"))
    report = _by_key(boosting.fit(long.unionByName(flat), ["k"], boosting.SUBSAMPLED)[1])
    assert report["long"].n_train == 300_000 and report["long"].rmse < 0.2 * report["long"].baseline_rmse
    assert report["flat"].rmse == report["flat"].baseline_rmse == 0


def test_splits_learn_where_missing_inputs_go(spark):
    # Made-up rows: the second input is missing exactly where the label is high.
    rows = [("a", i, [float(i % 7), None if i % 3 == 0 else float(i % 5)], 9.0 if i % 3 == 0 else 1.0) for i in range(90)]
    df = spark.createDataFrame(rows, "k string, rid long, x array<double>, y double")
    model, report = boosting.fit(df, ["k"], boosting.SHALLOW, n_features=2)
    assert report.first().rmse < 1e-3
    new = spark.createDataFrame([("a", [3.0, None], 9.0), ("a", [3.0, 2.0], 1.0), ("a", [None, 2.0], 1.0)], "k string, x array<double>, y double")
    for r in boosting.score(new, model, ["k"]).collect():
        assert r.prediction == pytest.approx(r.y, abs=1e-2)


def test_an_oversized_label_does_not_end_a_fit(spark):
    df = spark.createDataFrame([("a", i, [float(i)], 1e19 if i == 5 else float(i)) for i in range(40)], "k string, rid long, x array<double>, y double")
    report = boosting.fit(df, ["k"], boosting.SHALLOW, n_features=1)[1].first()
    assert report.n_train == 40 and report.rmse <= report.baseline_rmse
