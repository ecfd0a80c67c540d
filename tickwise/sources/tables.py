"""Readers for the Parquet tables a job is pointed at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CANDLES = "candles"
CANDLE_LINES = "candle_lines"
TOPIC_MESSAGES = "topic_messages"
OFFSET_COMMITS = "offset_commits"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of files landing in ``base_dir``.

    The table is ``<name>.parquet``, a file or a folder of files, and whatever
    lands later as ``<name>-*.parquet``. The schema is fixed up front, as a
    stream requires.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")
