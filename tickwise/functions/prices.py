"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mid_price(high: Column | str = "high_price", low: Column | str = "low_price") -> Column:
    """Mean of the candle's high and low; null when either is null.

    Swapped high and low give the same value, so no row is judged here.
    """
    h = F.col(high) if isinstance(high, str) else high
    lo = F.col(low) if isinstance(low, str) else low
    return (h + lo) / F.lit(2.0)
