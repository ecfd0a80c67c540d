"""Feature jobs over the candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.prices import mid_price
from tickwise.functions.timeparse import epoch_seconds
from tickwise.operators import features as feat
from tickwise.operators.positions import GLOBAL_BUCKET_SECONDS
from tickwise.operators.trailing import trailing_means
from tickwise.session import use_utc
from tickwise.sources.tables import CANDLES, read_table


def candles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, CANDLES)


def price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series (venue, symbol): time, mid price and exact trailing means
    over 100, 1,000 and 10,000 rows, one row per candle whose time parses."""
    return feat.price_features(candles(spark, base_dir))


def epoch_seconds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candle with its open time text and the parsed whole epoch seconds."""
    return candles(spark, base_dir).select(
        "venue", "symbol", "open_time", epoch_seconds(F.col("open_time")).alias("time")
    )


def mid_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candle with its high, low and mid price; the exporter's price is ignored."""
    return candles(spark, base_dir).select(
        "venue", "symbol", "open_time", "high_price", "low_price", mid_price().alias("price")
    )


def trailing_mean_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """All candles as one time-ordered series, whatever their venue and symbol,
    with trailing means over 100, 1,000 and 10,000 rows.

    One-minute buckets keep each position-numbering task to one minute of
    candles, so the single series still spreads over the cluster.
    """
    rows = feat.parsed_prices(candles(spark, base_dir), by=[])
    return trailing_means(rows, [], bucket_seconds=GLOBAL_BUCKET_SECONDS).select(
        *feat.feature_columns()
    )


def trailing_mean_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, means over the 100, 1,000 and 10,000 rows before each row,
    leaving the row's own price out, for honest model evaluation."""
    rows = feat.parsed_prices(candles(spark, base_dir))
    return trailing_means(rows, feat.SERIES_KEY, exclusive=True).select(
        *feat.SERIES_KEY, *feat.feature_columns(exclusive=True)
    )


def approx_trailing_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with floating-point running sums instead of exact decimal
    ones: same rows, means within 1e-6 of the frame's largest price."""
    return feat.price_features(candles(spark, base_dir), exact=False)
