"""Jobs over the forecast topic and its consumer groups' commit log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import history as hist
from tickwise.operators import messages as msg
from tickwise.plans.features import candles
from tickwise.session import scratch_folder, use_utc
from tickwise.sources import topic as tp
from tickwise.streaming.runner import read_or_empty, replace_partitions
from tickwise.sources.tables import OFFSET_COMMITS, TOPIC_MESSAGES, read_table

INDEX_WRITER = "index-writer"


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, TOPIC_MESSAGES)


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record decoded into the payload fields, floats coerced, raw kept."""
    return msg.decode_records(records(spark, base_dir))


def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record's payload fields as text, numbers exactly as written."""
    return msg.json_text(records(spark, base_dir))


def message_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that cannot become a complete forecast document, with the reason,
    to ``quarantine`` beside the index table under ``out_dir``, by default a new folder
    under the checkpoint directory; returns them."""
    out_dir = out_dir or scratch_folder(spark, "index")
    msg.quarantine_reasons(records(spark, base_dir)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once, with copy counts and first/last timestamps."""
    return msg.duplicate_deliveries(records(spark, base_dir))


def resume_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart position and pending records of every consumer group on every partition."""
    commits = read_table(spark, base_dir, OFFSET_COMMITS)
    return msg.resume_positions(records(spark, base_dir), commits)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition: position, pending records and the age span
    (oldest and newest producer timestamps) of what is still to be read."""
    commits = read_table(spark, base_dir, OFFSET_COMMITS)
    return msg.consumer_lag(records(spark, base_dir), commits)


def ingest_resume(spark: SparkSession, base_dir: str, out_dir: str | None = None, group: str = INDEX_WRITER) -> DataFrame:
    """Restart the index consumer: append the records at or after the group's committed
    positions to the index table, then commit the new positions; returns the index.

    Index and commits are kept under ``out_dir``, by default a new folder under the
    checkpoint directory. Commits made there count in the next run, which then adds
    only newer records.
    """
    out_dir = out_dir or scratch_folder(spark, "resume")
    recs = records(spark, base_dir)
    commits = read_table(spark, base_dir, OFFSET_COMMITS)
    known = commits.unionByName(read_or_empty(spark, f"{out_dir}/offset_commits", commits.schema))
    positions = msg.resume_positions(recs, known.where(F.col("group_id") == group), group)
    # One row per topic partition; written, so that its size is known and payloads need no shuffle.
    run = f"{out_dir}/positions/{uuid.uuid4().hex[:12]}"
    positions.select("topic", "partition", "position").write.parquet(run)
    fresh = msg.records_from_positions(recs, spark.read.parquet(run))
    msg.decode_records(fresh).write.mode("append").parquet(f"{out_dir}/index")
    read_to = fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    read_to = read_to.withColumns({"group_id": F.lit(group), "committed_at": F.current_timestamp()})
    made = [F.col(f.name).cast(f.dataType) if f.name in read_to.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in commits.schema]
    read_to.select(*made).write.mode("append").parquet(f"{out_dir}/offset_commits")
    return spark.read.parquet(f"{out_dir}/index")


def index_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the topic into the index table, one document per (venue, symbol, time), the most
    recently produced forecast winning; returns the index. It is kept in ``index`` under
    ``out_dir``, by default a new folder under the checkpoint directory."""
    out_dir = out_dir or scratch_folder(spark, "index")
    merge_index(spark, records(spark, base_dir), f"{out_dir}/index")
    return read_index(spark, f"{out_dir}/index")


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The documents of an index table that ``merge_index`` keeps; none if it does not exist yet."""
    empty = msg.winning_documents(msg.decode_records(spark.createDataFrame([], tp.RECORD_SCHEMA), keep=["timestamp"]))
    return read_or_empty(spark, index_path, empty.schema).select(*msg.DOC_ID, "price", *msg.MEANS, "partition", "offset")


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded forecasts matched to the realised mid price of their series minute."""
    decoded = msg.decode_records(records(spark, base_dir))
    return msg.forecast_vs_actual(decoded, hist.history(candles(spark, base_dir)))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: matched forecasts, RMSE, MAE and bias against realised mid prices."""
    return msg.forecast_accuracy(forecast_vs_actual(spark, base_dir))


# Partition period of the index table: one week of forecast minutes.
INDEX_PERIOD = 7 * 86_400
# Series of a week are spread over so many folders by a hash of their names.
INDEX_BUCKETS = 16


def merge_index(spark: SparkSession, records_df: DataFrame, index_path: str) -> None:
    """Merge records into the index table at ``index_path`` by (venue, symbol, time):
    the greatest timestamp wins, then partition, then offset. The table is
    partitioned by week of the forecast time and a hash of the series, so names
    stay as they are, empty ones too. Only the weeks and hashes the records touch
    are read and rewritten; merging the same records again changes nothing."""
    period = (F.floor(F.col("time") / F.lit(INDEX_PERIOD)) * F.lit(INDEX_PERIOD)).cast("long")
    fresh = msg.winning_documents(msg.decode_records(records_df, keep=["timestamp"]))
    bucket = F.pmod(F.hash("venue", "symbol"), F.lit(INDEX_BUCKETS))
    fresh = fresh.withColumns({"period": period, "bucket": bucket}).persist()
    schema = fresh.schema
    key = ["period", "bucket"]
    touched = fresh.select(*key).distinct()
    # As literals, the weeks let the scan skip all others.
    weeks = [r.period for r in touched.select("period").distinct().collect()]
    current = read_or_empty(spark, index_path, schema).where(F.col("period").isin(weeks)).join(touched, key, "left_semi")
    merged = msg.winning_documents(
        current.select(*schema.fieldNames()).drop(*key).unionByName(fresh.drop(*key))
        .withColumn("topic", F.lit(None).cast("string"))
    ).withColumns({"period": period, "bucket": bucket})
    # Materialise before replacing the partitions this plan reads from.
    merged = merged.checkpoint(eager=True)
    replace_partitions(merged.select(*schema.fieldNames()), index_path, key)
    fresh.unpersist()
