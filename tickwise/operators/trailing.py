"""Exact trailing means over row frames, computed with blocked prefix sums.

``avg(price).over(Window.partitionBy(*by).orderBy("time").rowsBetween(1 - n, 0))``
defines the feature, but Spark re-aggregates every sliding frame (work grows
with rows x width) and runs each series, or the whole table when there is no
key, in one task. This operator gives the same values:

1. number the rows of each series (``positions.with_positions``);
2. cut each series into blocks of ``block_rows`` positions and copy the last
   rows of a block into the next block, as many as the widest frame reaches
   back, so every frame lies inside one block;
3. inside each (series, block), take a running decimal sum and a running
   count of non-null prices;
4. a frame's mean is the difference of two running sums over the difference
   of two running counts, taken with ``lag``.

Sums run in decimals, so they do not depend on block boundaries and
partitioning. Prices enter them with nine places, which the mean of two
eight-decimal prices needs, or 14 if they are below 1; that also drops the
noise of binary fractions. Prices of 2e19 and more do not fit; they are summed apart, as
doubles, and only enter the frames that hold one. NaN and infinities count as
missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickwise.operators.positions import SERIES_BUCKET_SECONDS, with_positions

# Frame widths, in rows, of the three price features.
FEATURE_WIDTHS = (100, 1000, 10000)

EXACT_SUM_TYPE = DecimalType(34, 14)
# Places taken of prices from 1 up; smaller ones are taken with all the places of the sum.
PRICE_PLACES = 9
# Prices from here on are summed as doubles: 50,000 smaller ones, more than a block holds, fit an exact sum.
HUGE_PRICE = 2e19


def is_price(price: Column) -> Column:
    """Whether a price is a finite number."""
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))


def exact_part(price: Column) -> Column:
    """The price as a decimal for exact sums; zero for a huge one, null for none."""
    rounded = price.try_cast(DecimalType(20 + PRICE_PLACES, PRICE_PLACES)).cast(EXACT_SUM_TYPE)
    exact = F.when(F.abs(price) < 1, price.try_cast(EXACT_SUM_TYPE)).when(F.abs(price) < HUGE_PRICE, rounded).otherwise(F.lit(0).cast(EXACT_SUM_TYPE))
    return F.when(is_price(price), exact)


def huge_part(price: Column) -> Column:
    """The price if it is too large for exact sums, else null."""
    return F.when(is_price(price) & (F.abs(price) >= HUGE_PRICE), price)


def mean_column(n: int, exclusive: bool = False) -> str:
    """Output name of a trailing mean over ``n`` rows."""
    return f"avg_of_prior_{n}_price" if exclusive else f"avg_of_last_{n}_price"


def trailing_means(
    df: DataFrame,
    by: Sequence[str],
    widths: Sequence[int] = FEATURE_WIDTHS,
    time_col: str = "time",
    price_col: str = "price",
    exclusive: bool = False,
    block_rows: int | None = None,
    bucket_seconds: int = SERIES_BUCKET_SECONDS,
    keep_position: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Add one trailing-mean column per width.

    Inclusive frames (the default) hold the row and the ``n - 1`` rows before
    it in its series; ``exclusive=True`` holds the ``n`` rows before it, so a
    row's own price never enters its inputs. Nulls take a slot in the frame
    but are left out of the mean; an all-null frame gives null. Frames count
    rows, so gaps in time do not shorten them.

    ``exact=False`` runs the sums in double instead of decimal: faster, and
    within about ``block_rows * 1e-16`` of the largest price in the block.
    """
    by = list(by)
    # A frame [pos - a, pos - b] needs running sums at pos - b and pos - a - 1.
    frames = [((n, n - 1, 0) if not exclusive else (n, n, 1)) for n in widths]
    reach = max(a + 1 for _, a, _ in frames)
    block = block_rows or 4 * reach
    if block < reach:
        raise ValueError("block_rows must be at least the widest frame")

    positioned = with_positions(
        df, by, time_col=time_col, price_col=price_col, bucket_seconds=bucket_seconds
    )
    own_block = F.floor(F.col("pos") / F.lit(block))
    copied = (F.col("pos") % F.lit(block)) >= F.lit(block - reach)
    blocked = positioned.withColumn("_own", own_block).withColumn(
        "_block",
        F.explode(
            F.when(copied, F.array(own_block, own_block + F.lit(1))).otherwise(
                F.array(own_block)
            )
        ),
    )

    ordered = Window.partitionBy(*by, "_block").orderBy("pos")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sum_type = EXACT_SUM_TYPE if exact else "double"
    price = F.col(price_col).cast("double")
    value = exact_part(price) if exact else F.when(is_price(price), price)
    huge = huge_part(price) if exact else F.lit(None).cast("double")
    summed = blocked.select(
        "*",
        F.sum(F.coalesce(value, F.lit(0).cast(sum_type))).over(running).alias("_s"),
        F.count(value).over(running).alias("_c"),
        F.coalesce(F.sum(huge).over(running), F.lit(0.0)).alias("_h"),
        F.count(huge).over(running).alias("_hc"),
    )

    def at(col: str, lag: int):
        return F.col(col) if lag == 0 else F.lag(col, lag, 0).over(ordered)

    means = []
    for n, a, b in frames:
        s = at("_s", b) - at("_s", a + 1)
        c = at("_c", b) - at("_c", a + 1)
        # Rounding left by huge prices before the frame must not reach it.
        huge_sum = F.when(at("_hc", b) > at("_hc", a + 1), at("_h", b) - at("_h", a + 1)).otherwise(0.0)
        means.append(
            F.when(c > 0, (s.cast("double") + huge_sum) / c.cast("double")).alias(mean_column(n, exclusive))
        )
    out = summed.select("*", *means).where(F.col("_block") == F.col("_own"))
    drop = ["_own", "_block", "_s", "_c", "_h", "_hc"] + ([] if keep_position else ["pos"])
    return out.drop(*drop)
