"""The newest rows of each series, and means over them.

Ranking a whole series to take its tail would sort it in one task. Instead
rows are ranked inside time buckets, and a small table of per-bucket row
counts tells, for every bucket, how many rows lie in later buckets; only
buckets that can still hold one of the newest ``n`` rows are kept. Work and
memory per task are bounded by one bucket, not by the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.positions import SERIES_BUCKET_SECONDS
from tickwise.operators.trailing import FEATURE_WIDTHS, exact_part, huge_part


def newest_rows(
    rows: DataFrame,
    by: Sequence[str],
    n: int,
    time_col: str = "time",
    price_col: str = "price",
    bucket_seconds: int = SERIES_BUCKET_SECONDS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked from the end of their series (rank 1 = last), ranks 1..n only.

    Series order is time, then price with nulls first, so the last row has the
    greatest time and, among rows at that time, the greatest price.
    """
    by = list(by)
    keyed = rows.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_seconds)))
    # Bucket sizes: a partial count over the key and time columns only, no sort.
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = counts.select(
        *by, "_bucket", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_later")
    ).where(F.col("_later") < F.lit(n))
    inside = Window.partitionBy(*by, "_bucket").orderBy(
        F.col(time_col).desc(), F.col(price_col).desc_nulls_last()
    )
    # Only buckets that can hold one of the newest n rows are joined and ranked.
    return (
        keyed.join(reach, [*by, "_bucket"])
        .withColumn(rank_col, (F.col("_later") + F.row_number().over(inside)).cast("int"))
        .where(F.col(rank_col) <= F.lit(n))
        .drop("_bucket", "_later")
    )


def exact_mean(price: str, keep) -> F.Column:
    """Mean of the non-null prices where ``keep`` holds, summed exactly in decimal."""
    value = F.col(price).cast("double")
    exact = F.when(keep, exact_part(value))
    huge = F.coalesce(F.sum(F.when(keep, huge_part(value))), F.lit(0.0))
    c = F.count(exact)
    return F.when(c > 0, (F.sum(exact).cast("double") + huge) / c.cast("double"))


def tail_means(
    rows: DataFrame,
    by: Sequence[str],
    widths: Sequence[int] = FEATURE_WIDTHS,
    time_col: str = "time",
    price_col: str = "price",
) -> DataFrame:
    """Per series: row count and the mean of the non-null prices among its newest
    ``n`` rows for each width (all rows when the series is shorter)."""
    by = list(by)
    tail = newest_rows(rows, by, max(widths), time_col, price_col)
    means = tail.groupBy(*by).agg(
        *[exact_mean(price_col, F.col("rank") <= F.lit(n)).alias(f"tail_{n}_mean") for n in widths]
    )
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(means, by).select(*by, "n_rows", *[f"tail_{n}_mean" for n in widths])


def latest_rows(
    rows: DataFrame,
    by: Sequence[str],
    widths: Sequence[int] = FEATURE_WIDTHS,
    time_col: str = "time",
    price_col: str = "price",
) -> DataFrame:
    """Each series' last row, with trailing means equal to its tail means."""
    by = list(by)
    tail = newest_rows(rows, by, max(widths), time_col, price_col)
    return tail.groupBy(*by).agg(
        F.max_by(F.col(time_col), F.col("rank") == 1).alias(time_col),
        F.max_by(F.col(price_col), F.col("rank") == 1).alias(price_col),
        *[
            exact_mean(price_col, F.col("rank") <= F.lit(n)).alias(f"avg_of_last_{n}_price")
            for n in widths
        ],
    )
