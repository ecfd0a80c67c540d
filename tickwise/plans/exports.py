"""Jobs that start from folders of CSV export files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.prices import mid_price
from tickwise.functions.timeparse import epoch_seconds
from tickwise.operators import boosting
from tickwise.operators import features as feat
from tickwise.operators import history as hist
from tickwise.operators import messages as msg
from tickwise.operators.trailing import trailing_means
from tickwise.plans import models
from tickwise.plans.publish import FORECAST_TOPIC
from tickwise.session import checkpoint_root, scratch_folder, use_utc
from tickwise.sources import candle_csv
from tickwise.sources import topic as tp
from tickwise.streaming.jobs import stream_index_upsert
from tickwise.streaming.runner import day_of, days_in, read_or_empty, replace_days

KEY = list(feat.SERIES_KEY)
# What tells a changed file from the one loaded before.
VERSION = ["modified", "size"]


def exports_to_index(spark: SparkSession, exports_dir: str, out_dir: str | None = None, steps: int = 20) -> DataFrame:
    """The whole dataflow: export files to features, a model per series, published forecasts and the index.

    Everything is kept under ``out_dir``, by default a new folder under the
    checkpoint directory: ``candles``, the ``quarantine`` of rejected lines, the
    forecast topic and the index. Another run publishes anew; the index consumer
    resumes where it stopped and merges by document id, so the same files add no document.
    """
    use_utc(spark)
    checkpoint_root(spark)
    out_dir = out_dir or scratch_folder(spark, "exports-to-index")
    parsed = candle_csv.parse_lines(candle_csv.read_export_lines(spark, exports_dir)).persist()
    candle_csv.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    candle_csv.typed_candles(parsed).write.mode("overwrite").parquet(f"{out_dir}/candles")
    parsed.unpersist()
    candles = spark.read.parquet(f"{out_dir}/candles").where(F.col("open_time").isNotNull())
    prices = candles.select(*KEY, F.unix_seconds("open_time").alias("time"), mid_price().alias("price"))
    features = trailing_means(prices, KEY, keep_position=True).checkpoint(eager=True)
    topics = f"{out_dir}/topics"
    models.publish_forecast(models.fitted_forecast(features, boosting.SHALLOW, steps), topics)
    index = stream_index_upsert(spark, topics, f"{out_dir}/index", source=tp.stream_messages(spark, FORECAST_TOPIC, topics))
    return index.select(*msg.DOC_ID, "price", *msg.MEANS)


def _as_source(typed: DataFrame) -> DataFrame:
    """Typed rows in the layout of the raw candle table, whose times are text."""
    text = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in candle_csv.TIME_COLUMNS}
    return typed.withColumns(text).select(*hist.SOURCE_COLUMNS)


def load_history(spark: SparkSession, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load export files into the validated history, one row per (venue, symbol, time); returns the history.

    Tables are kept under ``out_dir``, by default a new folder under the checkpoint
    directory. ``files`` lists what is loaded: a call reads only files that are new or
    have changed, and a changed file replaces its earlier rows. Days whose rows changed
    are judged anew from all their rows, so neither loading files again nor the order of
    loads matters. ``rejected_lines`` holds lines that do not parse, ``bad_time`` rows
    without a time and ``conflicts`` those of minutes with differing versions. A load that
    was cut short is not listed, so its rows do not count and the next call repeats it.
    """
    use_utc(spark)
    checkpoint_root(spark)
    out_dir = out_dir or scratch_folder(spark, "csv-history")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(exports_dir)
    found = files.select(
        candle_csv.exported_name(F.col("_metadata.file_path")).alias("file_name"), "path",
        F.col("modificationTime").alias("modified"), F.col("length").alias("size"),
    )
    listed = found.withColumns({"load": F.lit(""), "loaded_at": F.current_timestamp()}).schema
    loaded = read_or_empty(spark, f"{out_dir}/files", listed)
    fresh = found.join(_newest(loaded), ["file_name", *VERSION], "left_anti").checkpoint(eager=True)
    # Names only, of files not loaded yet; Spark itself lists the files it reads in the same place.
    if paths := [r.path for r in fresh.select("path").collect()]:
        _load(spark, paths, fresh, loaded, out_dir)
    no_lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    empty = hist.history(_as_source(candle_csv.typed_candles(candle_csv.parse_lines(no_lines)))).select(*hist.HISTORY_COLUMNS, day_of())
    return read_or_empty(spark, f"{out_dir}/history", empty.schema).where("time is not null").select(*hist.HISTORY_COLUMNS)


def _newest(loaded: DataFrame) -> DataFrame:
    """The newest load of each file."""
    newest = F.max_by(F.struct(*VERSION, "load"), F.struct("loaded_at", "load")).alias("_f")
    return loaded.groupBy("file_name").agg(newest).select("file_name", "_f.*")


def _load(spark: SparkSession, paths: list[str], fresh: DataFrame, loaded: DataFrame, out_dir: str) -> None:
    """Store the rows of new files, judge the days they touch, and list the files last."""
    load, key = uuid.uuid4().hex[:12], ["file_name", "load"]
    parsed = candle_csv.parse_lines(candle_csv.read_export_lines(spark, paths)).persist()
    candle_csv.rejected_lines(parsed).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{out_dir}/all_rejected_lines")
    rows = candle_csv.typed_candles(parsed).withColumn("time", F.unix_seconds("open_time")).select("*", F.lit(load).alias("load"), day_of())
    rows.repartition("day").write.mode("append").partitionBy("day").parquet(f"{out_dir}/rows")
    parsed.unpersist()
    listed = fresh.withColumns({"load": F.lit(load), "loaded_at": F.current_timestamp()}).checkpoint(eager=True)
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/rows")
    current = _newest(loaded.unionByName(listed)).select(*key).checkpoint(eager=True)
    # A changed file also touches the days that it had before.
    changed = _newest(loaded).join(fresh.select("file_name"), "file_name", "left_semi").select(*key).unionByName(listed.select(*key))
    days = days_in(stored.join(changed, key, "left_semi"))
    counted = stored.join(current, key, "left_semi").where(F.col("day").isin(days) | F.col("day").isNull())
    source = _as_source(counted).persist()
    replace_days(spark, hist.history(source).select(*hist.HISTORY_COLUMNS, day_of()), days, f"{out_dir}/history")
    rejects = hist.quarantine(source).withColumn("time", epoch_seconds(F.col("open_time"))).withColumn("day", day_of())
    replace_days(spark, rejects.where("time is not null"), days, f"{out_dir}/conflicts")
    rejects.where("time is null").select(*hist.SOURCE_COLUMNS, "reason").write.mode("overwrite").parquet(f"{out_dir}/bad_time")
    source.unpersist()
    lines = spark.read.parquet(f"{out_dir}/all_rejected_lines").join(current, key, "left_semi").drop("load")
    lines.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines")
    listed.write.mode("append").parquet(f"{out_dir}/files")
