"""Validated candle history: typed rows, one per series minute.

Rules:
* a row whose open time does not parse is rejected as ``bad_time``;
* rows agreeing in every column (open time compared by its parsed instant,
  nulls equal to nulls) count once;
* a (venue, symbol, time) that still has two or more differing versions is a
  ``conflict``: every version is rejected and the minute is left out;
* nothing else is judged (null prices, zero volume, swapped high and low pass).

The conflict test is one grouped aggregation: a minute has a single version
exactly when the least and greatest of its rows, as structs, are equal. Both
are partial aggregates, so even a hot minute is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.prices import mid_price
from tickwise.functions.timeparse import epoch_seconds, parse_timestamp

KEY = ["venue", "symbol", "time"]

# Columns of the raw candle table, in table order.
SOURCE_COLUMNS = [
    "symbol", "venue", "open_time", "open_price", "high_price", "low_price",
    "close_price", "volume", "close_time", "quote_asset_volume",
    "taker_buy_asset_volume", "taker_buy_quote_volume", "number_of_trades",
    "privious_close_price", "privious_open_price", "price", "price_change",
]
# Column order of the history table.
HISTORY_COLUMNS = [
    "venue", "symbol", "time", "open_time", "open_price", "high_price", "low_price",
    "close_price", "volume", "close_time", "quote_asset_volume", "taker_buy_asset_volume",
    "taker_buy_quote_volume", "number_of_trades", "privious_close_price",
    "privious_open_price", "price", "price_change",
]


def with_parsed_time(candles: DataFrame) -> DataFrame:
    """Add ``time`` (epoch seconds) and ``_open_ts`` (parsed open time, fraction kept)."""
    return candles.withColumn("time", epoch_seconds(F.col("open_time"))).withColumn(
        "_open_ts", parse_timestamp(F.col("open_time"))
    )


def _version(df: DataFrame):
    """A row's identity for deduplication: every column, open time by its instant."""
    cols = [F.col("_open_ts")] + [F.col(c) for c in SOURCE_COLUMNS if c != "open_time"]
    return F.struct(*cols)


def minute_versions(candles: DataFrame) -> DataFrame:
    """Per parsed (venue, symbol, time): whether it has one version, and that version."""
    parsed = with_parsed_time(candles).where(F.col("time").isNotNull())
    v = _version(parsed)
    return parsed.groupBy(*KEY).agg(
        F.min(v).alias("_lo"), F.max(v).alias("_hi")
    ).withColumn("single", F.col("_lo").eqNullSafe(F.col("_hi")))


def history(candles: DataFrame) -> DataFrame:
    """History table: one typed row per kept (venue, symbol, time)."""
    kept = minute_versions(candles).where("single")
    row = F.col("_lo")
    return kept.select(
        "venue",
        "symbol",
        "time",
        row["_open_ts"].alias("open_time"),
        *[row[c].alias(c) for c in ["open_price", "high_price", "low_price", "close_price", "volume"]],
        parse_timestamp(row["close_time"]).alias("close_time"),
        *[
            row[c].alias(c)
            for c in [
                "quote_asset_volume", "taker_buy_asset_volume", "taker_buy_quote_volume",
                "number_of_trades", "privious_close_price", "privious_open_price",
            ]
        ],
        mid_price(row["high_price"], row["low_price"]).alias("price"),
        row["price_change"].alias("price_change"),
    )


def rejects(candles: DataFrame) -> DataFrame:
    """Distinct rejected source rows with ``reason`` and ``copies``.

    ``bad_time`` when the open time does not parse; otherwise ``conflict`` when
    the row's minute has differing versions, every stored variant listed.
    """
    stored = candles.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    stored = stored.withColumn("time", epoch_seconds(F.col("open_time")))
    bad = stored.where(F.col("time").isNull()).withColumn("reason", F.lit("bad_time"))
    conflicts = minute_versions(candles).where(~F.col("single")).select(*KEY)
    conflicted = stored.join(conflicts, KEY, "left_semi").withColumn("reason", F.lit("conflict"))
    cols = [*SOURCE_COLUMNS, "reason", "copies"]
    return bad.select(*cols).unionByName(conflicted.select(*cols))


def quarantine(candles: DataFrame) -> DataFrame:
    """Rejected source rows, one per arrival (copies expanded), with their reason."""
    r = rejects(candles)
    return r.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *SOURCE_COLUMNS, "reason"
    )


def series_profile(candles: DataFrame) -> DataFrame:
    """Per series: row counts, unusable rows, repeats, conflicts, span and price gaps.

    One partial aggregation over the raw rows groups identical versions with
    their counts; every measure then comes from that much smaller table.
    """
    parsed = with_parsed_time(candles)
    v = _version(parsed)
    groups = parsed.groupBy("venue", "symbol", v.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("time").alias("time")
    )
    ok = F.col("time").isNotNull()
    high, low = F.col("_v.high_price"), F.col("_v.low_price")
    n = F.col("_n")
    base = groups.groupBy("venue", "symbol").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(~ok, n).otherwise(0)).cast("long").alias("bad_time"),
        F.sum(n - F.lit(1)).cast("long").alias("repeats"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum(F.when(ok & (high.isNull() | low.isNull()), n).otherwise(0)).cast("long").alias("null_price"),
        F.sum(F.when(ok & (high < low), n).otherwise(0)).cast("long").alias("swapped"),
    )
    conflicts = (
        groups.where(ok)
        .groupBy("venue", "symbol", "time")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy("venue", "symbol")
        .agg(F.sum(F.when(F.col("_versions") > 1, 1).otherwise(0)).cast("long").alias("conflict_minutes"))
    )
    return base.join(conflicts, ["venue", "symbol"], "left").select(
        "venue",
        "symbol",
        "rows",
        "bad_time",
        "repeats",
        F.coalesce("conflict_minutes", F.lit(0)).cast("long").alias("conflict_minutes"),
        "first_time",
        "last_time",
        "null_price",
        "swapped",
    )
