"""Jobs about series structure: tails, latest rows, forecast grids and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import forecast, gaps, tails
from tickwise.plans.features import candles


def _prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.parsed_prices(candles(spark, base_dir))


def latest_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' newest feature row: the forecast origin and its three means."""
    return tails.latest_rows(_prices(spark, base_dir), feat.SERIES_KEY).select(
        *feat.SERIES_KEY, *feat.feature_columns()
    )


def latest_n(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The newest 100 rows of each series, ranked from the end (1 = last)."""
    return tails.newest_rows(_prices(spark, base_dir), feat.SERIES_KEY, n).select(
        *feat.SERIES_KEY, "rank", "time", "price"
    )


def tail_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: row count and mean price over its newest 100, 1,000 and 10,000 rows."""
    return tails.tail_means(_prices(spark, base_dir), feat.SERIES_KEY)


def future_times(spark: SparkSession, base_dir: str, steps: int = 20, interval: int = 60) -> DataFrame:
    """The forecast grid: the next 20 times, 60 s apart, after each series' last candle."""
    last = _prices(spark, base_dir).groupBy(*feat.SERIES_KEY).agg(F.max("time").alias("_t"))
    return last.select(
        *feat.SERIES_KEY, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "_t"
    ).select(
        *feat.SERIES_KEY,
        F.col("step").cast("int").alias("step"),
        (F.col("_t") + F.col("step") * F.lit(interval)).cast("long").alias("time"),
    )


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing minutes inside each series, which row frames step over."""
    return gaps.minute_gaps(_prices(spark, base_dir), feat.SERIES_KEY)


def naive_recursive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """20 steps of 60 s per series, each step's price being its 100-row mean so far."""
    return forecast.naive_forecast(_prices(spark, base_dir), feat.SERIES_KEY)


def append_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature history and moving-average forecast rows in one table, matched by
    column name and flagged by ``is_forecast``; duplicates are kept."""
    history = feat.price_features(candles(spark, base_dir)).withColumn("is_forecast", F.lit(False))
    ahead = naive_recursive_forecast(spark, base_dir).drop("step").withColumn("is_forecast", F.lit(True))
    return history.unionByName(ahead)
