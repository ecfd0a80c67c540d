"""Validation jobs over the raw candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars
from tickwise.operators import features as feat
from tickwise.operators import history as hist
from tickwise.plans.features import candles
from tickwise.session import scratch_folder


def candle_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed history, one row per (venue, symbol, time), and the quarantine of
    rejected rows with their reason; returns the history.

    Both tables go under ``out_dir`` (``history`` and ``quarantine``), by default a new
    folder under the checkpoint directory, and are replaced as a whole, so a rerun on
    the same input leaves them unchanged.
    """
    out_dir = out_dir or scratch_folder(spark, "history")
    hist.quarantine(candles(spark, base_dir)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return _written_history(spark, base_dir, out_dir)


def _written_history(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    hist.history(candles(spark, base_dir)).select(*hist.HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def candle_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw rows that history building rejects, with reason and copy count."""
    return hist.rejects(candles(spark, base_dir))


def candle_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute, hourly and daily bars of each series, from validated candles."""
    return bars.roll_up(hist.history(candles(spark, base_dir)))


def clean_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table over validated history: repeats count once, conflicts are left out."""
    # Features read their rows twice; a written history is built once.
    history = _written_history(spark, base_dir, scratch_folder(spark, "clean-history"))
    return feat.features_of_prices(history, feat.SERIES_KEY)


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: rows, unusable rows, repeats, conflicting minutes, span, missing prices."""
    return hist.series_profile(candles(spark, base_dir))
