"""Forecast topic transport: write messages, read them back in batch or as a stream.

Two transports share one record layout (key, value, topic, partition, offset,
timestamp, timestampType):

* ``kafka`` passes the standard options to Spark's Kafka source and sink
  (``kafka.bootstrap.servers`` and so on). It needs the spark-sql-kafka
  package on the classpath.
* ``file`` keeps each topic as a folder of Parquet files of records. Appends
  are exactly-once per write job and readers stream the folder with a
  checkpoint. It gives per-partition offsets that increase (with holes, as
  after compaction) but no broker guarantees.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

DEFAULT_PARTITIONS = 4


def topic_folder(location: str, topic: str) -> str:
    return f"{location.rstrip('/')}/{topic}"


def write_messages(
    messages: DataFrame,
    topic: str,
    location: str | None = None,
    transport: str = "file",
    partitions: int = DEFAULT_PARTITIONS,
    options: dict | None = None,
    batch_id: int | None = None,
) -> None:
    """Append (key, value) rows to a topic, both cast to string first.

    With the file transport a record goes to partition ``hash(key)`` (the
    value's hash when the key is null) and gets an offset above every offset
    already in the topic. With ``batch_id`` the records of an earlier try of
    that batch are replaced; a topic is written either with or without one.
    """
    kv = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if transport == "kafka":
        kv.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    if transport != "file" or not location:
        raise ValueError("file transport needs a location; otherwise use transport='kafka'")
    spark = messages.sparkSession
    folder = topic_folder(location, topic)
    try:
        base = spark.read.schema(RECORD_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException:  # the topic has no records yet
        base = None
    start = 0 if base is None else int(base) + 1
    records = kv.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(start) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if batch_id is None:
        records.write.mode("append").parquet(folder)
    else:
        records.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_messages(
    spark: SparkSession,
    topic: str,
    location: str | None = None,
    transport: str = "file",
    options: dict | None = None,
) -> DataFrame:
    """All records of a topic as a batch DataFrame."""
    if transport == "kafka":
        return (
            spark.read.format("kafka").options(**(options or {})).option("subscribe", topic)
            .option("startingOffsets", "earliest").load()
        )
    return spark.read.schema(RECORD_SCHEMA).parquet(topic_folder(location, topic)).select(*RECORD_SCHEMA.names)


def stream_messages(
    spark: SparkSession,
    topic: str,
    location: str | None = None,
    transport: str = "file",
    options: dict | None = None,
) -> DataFrame:
    """The topic as an unbounded table, from the earliest offset."""
    if transport == "kafka":
        return (
            spark.readStream.format("kafka").options(**(options or {})).option("subscribe", topic)
            .option("startingOffsets", "earliest").load()
        )
    return spark.readStream.schema(RECORD_SCHEMA).parquet(topic_folder(location, topic)).select(*RECORD_SCHEMA.names)
