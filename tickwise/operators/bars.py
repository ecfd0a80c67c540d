"""Wider bars from one-minute candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Five minutes, an hour and a day, in seconds; each is a multiple of the one before.
BAR_WIDTHS = (300, 3_600, 86_400)


def roll_up(history: DataFrame, widths: tuple[int, ...] = BAR_WIDTHS) -> DataFrame:
    """One bar per (venue, symbol, width, start) with a candle, from validated history.

    Candles are first combined to the narrowest bars, of which the wider ones are
    made, so every row is grouped once. A bar opens and closes with its first and
    last known prices; nulls are left out, and a column of nulls gives null.
    """
    minutes = history.select(
        "venue", "symbol", "time", "open_price", F.greatest("high_price", "low_price").alias("high_price"),
        F.least("high_price", "low_price").alias("low_price"), "close_price", "volume", "quote_asset_volume",
        F.col("taker_buy_asset_volume").cast("long").alias("trades"), F.lit(1).cast("long").alias("candles"),
        F.lit(widths[0]).alias("width"),
    )
    narrow = _combined(minutes)
    return _combined(narrow.drop("width").withColumnRenamed("start", "time").withColumn("width", F.explode(F.array(*map(F.lit, widths)))))


def _combined(rows: DataFrame) -> DataFrame:
    start = (F.floor(F.col("time") / F.col("width")) * F.col("width")).cast("long")

    def known(price: str):
        return F.when(F.col(price).isNotNull(), F.col("time"))

    return rows.groupBy("venue", "symbol", "width", start.alias("start")).agg(
        F.min_by("open_price", known("open_price")).alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("close_price", known("close_price")).alias("close_price"),
        *[F.sum(c).alias(c) for c in ("volume", "quote_asset_volume", "trades", "candles")],
    )
