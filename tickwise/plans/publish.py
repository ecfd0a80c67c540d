"""Publishing features and forecasts as JSON messages, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import payload as pl
from tickwise.operators import features as feat
from tickwise.operators import messages as msg
from tickwise.plans import series
from tickwise.plans.features import candles
from tickwise.session import scratch_folder
from tickwise.sources import topic as tp
from tickwise.sources.tables import TOPIC_MESSAGES, read_table

FORECAST_TOPIC = "price_forecasts"


def as_messages(rows: DataFrame) -> DataFrame:
    """(key, value) messages: a null key and the shared JSON payload."""
    return rows.select(
        F.lit(None).cast("string").alias("key"),
        pl.encode_payload(*pl.PAYLOAD_FIELDS).alias("value"),
    )


def publish_features(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Append one JSON message per feature row to the forecast topic and return the topic's messages.

    The topic is kept at ``location``, by default a new folder under the checkpoint directory.
    """
    location = location or scratch_folder(spark, "feature-topic")
    tp.write_messages(as_messages(feat.price_features(candles(spark, base_dir))), FORECAST_TOPIC, location)
    sent = tp.read_messages(spark, FORECAST_TOPIC, location)
    return sent.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def recover_old_forecasts(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Forecasts published in the older shape, which the index consumer cannot use, one row per record.

    Those whose key names a series are sent again as current messages, without means, to the
    forecast topic at ``location``, by default a new folder under the checkpoint directory.
    """
    location = location or scratch_folder(spark, "recovered-topic")
    found = msg.old_forecasts(read_table(spark, base_dir, TOPIC_MESSAGES))
    named = found.where(F.col("venue").isNotNull())
    missing = {c: F.lit(None).cast("double") for c in msg.MEANS}
    tp.write_messages(as_messages(named.withColumns(missing)), FORECAST_TOPIC, location)
    return found


def forecast_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the moving-average forecast to a fresh topic folder and decode it back.

    The decoded rows equal the forecast rows value for value; nothing is lost
    or doubled on the way through the topic.
    """
    location = scratch_folder(spark, "roundtrip-topic")
    forecast = series.naive_recursive_forecast(spark, base_dir)
    tp.write_messages(as_messages(forecast), FORECAST_TOPIC, location)
    decoded = msg.decode_records(tp.read_messages(spark, FORECAST_TOPIC, location))
    return decoded.select(*feat.SERIES_KEY, *feat.feature_columns())
