"""Physical layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_by_time(df: DataFrame, partitions: int = 4, time_col: str = "time") -> DataFrame:
    """Hash-distribute rows into ``partitions`` partitions on ``time``; contents unchanged.

    Useful before a fit or a write that benefits from a fixed parallelism;
    the series' order is not preserved and is never relied upon downstream.
    """
    return df.repartition(partitions, time_col)
