"""Running a stream to the end of its available input, with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

DAY = 86_400


def start_available(
    stream: DataFrame,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Start processing everything available now; the returned query then stops by itself.

    With ``batch`` each micro-batch goes to that function (``foreachBatch``);
    otherwise rows are appended to ``sink_path`` (or printed, for the console
    sink). The checkpoint makes a restart resume where the last run stopped:
    files already read are not read again.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format(sink_format).outputMode("append")
        if sink_path:
            writer = writer.option("path", sink_path)
    return writer.start()


def run_available(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None] | None = None, **sink: str | None) -> None:
    """Process everything available now, then stop (see ``start_available``)."""
    start_available(stream, checkpoint, batch, **sink).awaitTermination()


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by a stream, or an empty frame if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def day_of(time: str = "time") -> Column:
    """First second of the calendar day of a time, as ``day``."""
    return (F.floor(F.col(time) / F.lit(DAY)) * F.lit(DAY)).cast("long").alias("day")


def days_in(df: DataFrame) -> list[int]:
    """The calendar days among the rows' ``day``; as literals they let scans skip all others."""
    return [r.day for r in df.where("day is not null").select("day").distinct().collect()]


def read_days(spark: SparkSession, path: str, schema, days: list[int]) -> DataFrame:
    """Rows of the given days in a table partitioned by day, without the marks of emptied days."""
    return read_or_empty(spark, path, schema).where(F.col("day").isin(days) & F.col("time").isNotNull())


def replace_days(spark: SparkSession, rows: DataFrame, days: list[int], path: str) -> None:
    """Make ``rows`` the content of the given days.

    Only partitions that get rows are replaced, so each day also gets one row
    without a time, which readers leave out.
    """
    marks = spark.createDataFrame([(d,) for d in days], "day bigint")
    # A day's rows go to a few tasks, hence a few files, however many series it has.
    spread = rows.unionByName(marks, allowMissingColumns=True).repartition("day", F.pmod(F.hash("venue", "symbol"), F.lit(8)))
    replace_partitions(spread, path, ["day"])
