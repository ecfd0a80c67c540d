"""Row positions inside ordered series without a single-partition sort.

A plain ``row_number()`` over ``Window.partitionBy(*by).orderBy(...)`` sorts a
whole series in one task, and an unkeyed window pulls the whole table into
one partition. Here each series is cut into time buckets: the small table of
bucket counts gives every bucket its starting offset, and rows are numbered
inside their bucket only. A task then holds one bucket of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width in seconds for per-series positions: one day of minutes.
SERIES_BUCKET_SECONDS = 86_400
# Bucket width for one series made of every candle: one minute of all series.
GLOBAL_BUCKET_SECONDS = 60


def series_order(time_col: str = "time", price_col: str = "price") -> list[Column]:
    """Order of rows inside a series: time, then price with nulls first."""
    return [F.col(time_col).asc(), F.col(price_col).asc_nulls_first()]


def with_positions(
    df: DataFrame,
    by: Sequence[str],
    time_col: str = "time",
    price_col: str = "price",
    bucket_seconds: int = SERIES_BUCKET_SECONDS,
    pos_col: str = "pos",
) -> DataFrame:
    """Add ``pos``, the 0-based position of each row in its series.

    Rows are ordered by time, then price with nulls first. Rows equal in both
    are interchangeable: they get consecutive positions in either order.
    """
    by = list(by)
    keyed = df.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_seconds)))
    # Bucket sizes: a partial count over the key and time columns only, no sort.
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(*series_order(time_col, price_col))
    return (
        keyed.join(offsets, [*by, "_bucket"])
        .withColumn(pos_col, F.col("_start") + F.row_number().over(inside) - F.lit(1))
        .drop("_bucket", "_start")
    )
