"""From candles to the five-column price feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.prices import mid_price
from tickwise.functions.timeparse import epoch_seconds
from tickwise.operators.trailing import FEATURE_WIDTHS, mean_column, trailing_means

SERIES_KEY = ("venue", "symbol")


def parsed_prices(candles: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Series key, epoch ``time`` and mid ``price`` of every candle whose time parses.

    Repeated candles stay repeated; only rows without a usable time go.
    """
    return candles.select(
        *by,
        epoch_seconds(F.col("open_time")).alias("time"),
        mid_price().alias("price"),
    ).where(F.col("time").isNotNull())


def feature_columns(widths: Sequence[int] = FEATURE_WIDTHS, exclusive: bool = False) -> list[str]:
    return ["time", "price", *[mean_column(n, exclusive) for n in widths]]


def price_features(
    candles: DataFrame,
    by: Sequence[str] = SERIES_KEY,
    widths: Sequence[int] = FEATURE_WIDTHS,
    with_position: bool = False,
    **kwargs,
) -> DataFrame:
    """Feature table: series key, time, mid price and trailing means per series.

    ``with_position`` keeps ``pos``, each row's 0-based place in its series.
    """
    rows = parsed_prices(candles, by)
    extra = ["pos"] if with_position else []
    return trailing_means(rows, by, widths, keep_position=with_position, **kwargs).select(
        *by, *feature_columns(widths), *extra
    )


def features_of_prices(
    rows: DataFrame,
    by: Sequence[str] = SERIES_KEY,
    widths: Sequence[int] = FEATURE_WIDTHS,
    **kwargs,
) -> DataFrame:
    """Feature table over rows that already carry ``time`` and ``price``."""
    return trailing_means(rows.select(*by, "time", "price"), by, widths, **kwargs).select(
        *by, *feature_columns(widths)
    )
