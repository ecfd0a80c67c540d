"""Operators over forecast topic records.

A record is (key, value, topic, partition, offset, timestamp, timestampType),
as a broker hands it to a reader; (topic, partition, offset) identifies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import payload as pl
from tickwise.functions.frames import computed_once

RECORD_ID = ["topic", "partition", "offset"]
DOC_ID = ["venue", "symbol", "time"]
MEANS = ["avg_of_last_100_price", "avg_of_last_1000_price", "avg_of_last_10000_price"]
DECODED_COLUMNS = [*RECORD_ID, *pl.PAYLOAD_FIELDS, "raw"]

# Width of the offset ranges used to count pending records without a
# per-partition sort.
OFFSET_BUCKET = 1 << 16


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every record into the payload fields, keeping ``raw`` text.

    Records that do not decode stay, with null fields; redeliveries stay separate.
    """
    keep = keep or []
    staged = pl.stage_fields(
        records.select(*RECORD_ID, *keep, pl.raw_text(F.col("value")).alias("raw"))
    )
    return computed_once(staged, [*RECORD_ID, *keep, *pl.decoded_fields(), "raw"])


def old_forecasts(records: DataFrame) -> DataFrame:
    """Records of the older shape, ``{time, prediction}``, as current forecast rows with their record id.

    Old payloads have no venue, symbol or price. The series is named by a key
    ``VENUE:SYMBOL`` with text on both sides of its first colon; other keys name none.
    """
    fields = (*pl.PAYLOAD_FIELDS[:2], "time", "price", "prediction")
    text = records.select(*RECORD_ID, pl.raw_text(F.col("key")).alias("_key"), pl.raw_text(F.col("value")).alias("raw"))
    old = ~(pl.field_present("venue") | pl.field_present("symbol") | pl.field_present("price"))
    venue, symbol = (F.regexp_extract("_key", r"(?s)^([^:]+):(.+)$", i) for i in (1, 2))
    staged = computed_once(pl.stage_fields(text, fields=fields), [
        *RECORD_ID, F.nullif(venue, F.lit("")).alias("venue"), F.nullif(symbol, F.lit("")).alias("symbol"),
        F.when(old, pl.decoded_whole("time")).alias("time"), pl.decoded_number("prediction").alias("price"),
    ])
    return staged.where(F.col("time").isNotNull() & F.col("price").isNotNull())


def json_text(records: DataFrame) -> DataFrame:
    """Each record's payload fields as text, before any type conversion."""
    fields = pl.json_text_fields(pl.raw_text(F.col("value")))
    return records.select(*RECORD_ID, fields.alias("_f")).select(*RECORD_ID, "_f.*")


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot become a complete document, with the first failing reason:
    ``null_value``, ``not_object``, ``missing_field`` or ``bad_value``."""
    staged = pl.stage_fields(records.select(*RECORD_ID, pl.raw_text(F.col("value")).alias("raw")))
    v = F.col("_v")
    decoded = pl.decoded_fields()
    present = [pl.field_present(n) for n in pl.PAYLOAD_FIELDS]
    all_present = present[0]
    for p in present[1:]:
        all_present = all_present & p
    all_decode = decoded[0].isNotNull()
    for d in decoded[1:]:
        all_decode = all_decode & d.isNotNull()
    reason = (
        F.when(F.col("raw").isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("not_object"))
        .when(~all_present, F.lit("missing_field"))
        .when(~all_decode, F.lit("bad_value"))
    )
    judged = computed_once(staged, [*RECORD_ID, reason.alias("reason"), "raw"])
    return judged.where(F.col("reason").isNotNull())


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Payloads delivered more than once (same key and value bytes, nulls equal)."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
        .select(
            pl.raw_text(F.col("key")).alias("key_text"),
            pl.raw_text(F.col("value")).alias("value_text"),
            "copies",
            "first_timestamp",
            "last_timestamp",
        )
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per (topic, partition): greatest commit time,
    ties to the greatest offset."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")
    )


def resume_positions(records: DataFrame, commits: DataFrame, group: str | None = None) -> DataFrame:
    """Where each group restarts on each partition, and how many records are pending.

    Groups are those that ever committed, or just ``group``, with or without
    commits. Each gets every partition of the records.

    A commit below the partition's earliest kept offset, or no commit, resets to
    the earliest offset. Pending records are counted from per-range counts plus
    one range of records per position, so no partition is sorted as a whole.
    """
    rec = records.select("topic", "partition", "offset").withColumn(
        "_range", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    )
    ranges = rec.groupBy("topic", "partition", "_range").agg(F.count(F.lit(1)).alias("_n"))
    earliest = rec.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
    groups = F.array(F.lit(group)) if group is not None else commits.agg(F.collect_set("group_id")).scalar()
    grid = earliest.select("*", F.explode(groups).alias("group_id")).join(
        latest_commits(commits), ["group_id", "topic", "partition"], "left"
    )
    reset = F.col("committed").isNull() | (F.col("committed") < F.col("earliest"))
    pos = grid.select(
        "group_id",
        "topic",
        "partition",
        F.when(reset, F.col("earliest")).otherwise(F.col("committed")).alias("position"),
        reset.alias("reset"),
    ).withColumn("_range", F.floor(F.col("position") / F.lit(OFFSET_BUCKET)))
    later_ranges = (
        pos.alias("p")
        .join(
            ranges.alias("r"),
            (F.col("p.topic") == F.col("r.topic"))
            & (F.col("p.partition") == F.col("r.partition"))
            & (F.col("r._range") > F.col("p._range")),
        )
        .groupBy("p.group_id", "p.topic", "p.partition")
        .agg(F.sum("r._n").alias("_later"))
    )
    same_range = (
        pos.join(rec, ["topic", "partition", "_range"])
        .where(F.col("offset") >= F.col("position"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return (
        pos.join(later_ranges, ["group_id", "topic", "partition"], "left")
        .join(same_range, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "position",
            "reset",
            (F.coalesce("_later", F.lit(0)) + F.coalesce("_same", F.lit(0))).cast("long").alias("pending"),
        )
    )


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's position (positions: topic, partition, position)."""
    return records.join(positions.select("topic", "partition", "position"), ["topic", "partition"]).where(
        F.col("offset") >= F.col("position")
    ).drop("position")


def winning_documents(decoded: DataFrame) -> DataFrame:
    """One document per (venue, symbol, time): the record with the greatest timestamp,
    ties to the greater partition, then the greater offset. Decoded rows must carry
    ``timestamp``. Applying the same records again, in any order, gives the same rows."""
    docs = decoded.where(
        F.col("venue").isNotNull() & F.col("symbol").isNotNull() & F.col("time").isNotNull()
    )
    order = F.struct("timestamp", "partition", "offset")
    win = F.max_by(F.struct("price", *MEANS, "partition", "offset", "timestamp"), order)
    return docs.groupBy(*DOC_ID).agg(win.alias("_w")).select(
        *DOC_ID, "_w.price", *[f"_w.{m}" for m in MEANS], "_w.partition", "_w.offset", "_w.timestamp"
    )


def forecast_vs_actual(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Forecast records matched to the realised mid price of their series minute."""
    fc = decoded.where(
        F.col("venue").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("time").isNotNull()
        & F.col("price").isNotNull()
    )
    actual = history.where(F.col("price").isNotNull()).select(*DOC_ID, F.col("price").alias("actual"))
    return fc.join(actual, DOC_ID).select(
        *RECORD_ID, *DOC_ID, "price", "actual", (F.col("price") - F.col("actual")).alias("error")
    )


def forecast_accuracy(matched: DataFrame) -> DataFrame:
    """Per series: matched count, RMSE, MAE and bias of forecast errors."""
    e = F.col("error")
    return matched.groupBy("venue", "symbol").agg(
        F.count(F.lit(1)).alias("matched"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and partition: restart position, pending records, and the
    oldest and newest producer timestamps among them.

    Like the pending count, the timestamps come from per-range summaries of
    offsets above the position's range plus the records of that one range, so
    no partition is scanned once per group.
    """
    pos = resume_positions(records, commits).withColumn(
        "_range", F.floor(F.col("position") / F.lit(OFFSET_BUCKET))
    )
    rec = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "_range", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    )
    ranges = rec.groupBy("topic", "partition", "_range").agg(
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi")
    )
    later = (
        pos.alias("p")
        .join(
            ranges.alias("r"),
            (F.col("p.topic") == F.col("r.topic"))
            & (F.col("p.partition") == F.col("r.partition"))
            & (F.col("r._range") > F.col("p._range")),
        )
        .groupBy("p.group_id", "p.topic", "p.partition")
        .agg(F.min("r._lo").alias("_lo1"), F.max("r._hi").alias("_hi1"))
    )
    same = (
        pos.join(rec, ["topic", "partition", "_range"])
        .where(F.col("offset") >= F.col("position"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.min("timestamp").alias("_lo2"), F.max("timestamp").alias("_hi2"))
    )
    key = ["group_id", "topic", "partition"]
    return (
        pos.join(later, key, "left")
        .join(same, key, "left")
        .select(
            *key,
            "position",
            "pending",
            F.least("_lo1", "_lo2").alias("oldest_pending_timestamp"),
            F.greatest("_hi1", "_hi2").alias("newest_pending_timestamp"),
        )
    )
