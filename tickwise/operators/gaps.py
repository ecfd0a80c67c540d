"""Runs of missing minutes inside each series.

The next minute after each present minute is found inside day buckets; the
last minute of a bucket takes the first minute of the next non-empty bucket
from a small per-bucket summary. No task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def next_minute(minutes: DataFrame, by: Sequence[str], col: str = "minute") -> DataFrame:
    """Add ``next`` to a table of distinct (by, minute): the series' following minute."""
    by = list(by)
    b = minutes.withColumn("_bucket", F.floor(F.col(col) / F.lit(DAY)))
    summary = b.groupBy(*by, "_bucket").agg(F.min(col).alias("_first"))
    following = Window.partitionBy(*by).orderBy("_bucket")
    summary = summary.select(*by, "_bucket", F.lead("_first").over(following).alias("_next_bucket_first"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(col)
    return (
        b.join(summary, [*by, "_bucket"])
        .withColumn("next", F.coalesce(F.lead(col).over(inside), F.col("_next_bucket_first")))
        .drop("_bucket", "_next_bucket_first")
    )


def minute_gaps(rows: DataFrame, by: Sequence[str], time_col: str = "time") -> DataFrame:
    """One row per maximal run of missing minutes between a series' first and last minute."""
    by = list(by)
    minutes = (
        rows.where(F.col(time_col).isNotNull())
        .select(*by, (F.floor(F.col(time_col) / F.lit(60)) * F.lit(60)).cast("long").alias("minute"))
        .distinct()
    )
    return (
        next_minute(minutes, by)
        .where(F.col("next") - F.col("minute") > F.lit(60))
        .select(
            *by,
            (F.col("minute") + F.lit(60)).cast("long").alias("gap_start"),
            ((F.col("next") - F.col("minute")) / F.lit(60) - F.lit(1)).cast("long").alias("missing_minutes"),
        )
    )
