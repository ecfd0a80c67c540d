"""Continuous versions of the batch jobs, on Structured Streaming.

Every job reads its source as a stream, keeps a checkpoint under its output
folder and runs with ``trigger(availableNow=True)``: it catches up with the
available input and stops, and a restart resumes without loss or
duplicates. Writes are keyed by batch id or by series, so a replayed batch
rewrites the same files.

Jobs whose result depends on earlier rows keep an append-only log of
arrived candles partitioned by time and, per batch, rewrite only the
partitions the batch can change: feature weeks from the earliest new row on
(recomputed with the rows before them as context), the touched minutes of
the validated history, the touched weeks of the upserted index. Tails,
latest rows and forecasts read only the newest feature weeks. Late rows
therefore land in their place by time, and values they supersede disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timeparse import epoch_seconds
from tickwise.operators import boosting
from tickwise.operators import features as feat
from tickwise.operators import forecast as fc
from tickwise.operators import history as hist
from tickwise.operators import messages as msg
from tickwise.operators import tails
from tickwise.plans import models
from tickwise.plans.publish import FORECAST_TOPIC, as_messages
from tickwise.plans.topic import merge_index
from tickwise.session import scratch_folder, use_utc
from tickwise.sources import candle_csv
from tickwise.sources import topic as tp
from tickwise.sources.tables import CANDLE_LINES, CANDLES, TOPIC_MESSAGES, read_table, stream_table
from tickwise.streaming.runner import day_of, days_in, read_days, read_or_empty, replace_days, replace_partitions, run_available, start_available
from tickwise.streaming.segments import SegmentTable

KEY = list(feat.SERIES_KEY)
# Appended tables have their small files merged once they consist of so many segments.
MERGE_FROM = 16


def _folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    use_utc(spark)
    return out_dir or scratch_folder(spark, purpose)


def _schema_of(df: DataFrame, drop: tuple = ()):
    from pyspark.sql.types import StructType

    return StructType([f for f in df.schema.fields if f.name not in drop])


# ---------------------------------------------------------------- topic consumers


def _records(spark: SparkSession, base_dir: str, source: DataFrame | None) -> DataFrame:
    """The topic as a stream: ``source`` when given (for example
    ``topic.stream_messages(spark, "price_forecasts", transport="kafka", options=...)``),
    else the records table landing in ``base_dir``."""
    return source if source is not None else stream_table(spark, base_dir, TOPIC_MESSAGES)


def console_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    sink: str = "parquet",
    source: DataFrame | None = None,
) -> DataFrame:
    """Stateless debug consumer: every record's key and value as text, in append mode.

    ``sink="console"`` prints batches; the default appends to a table under
    ``out_dir``, which is returned.
    """
    out = _folder(spark, out_dir, "console-stream")
    records = _records(spark, base_dir, source)
    text = records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )
    run_available(text, f"{out}/_checkpoint", sink_path=f"{out}/records", sink_format=sink)
    if sink != "parquet":
        return spark.createDataFrame([], _schema_of(text))
    return spark.read.schema(_schema_of(text)).parquet(f"{out}/records")


def ingest_predictions(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """The index consumer: decode every record from the earliest offset and append it
    to the index table; undecodable records are rows too (raw kept). Beside it, the
    records that cannot become complete documents go to a quarantine table."""
    out = _folder(spark, out_dir, "ingest")
    index, quarantine = _index_table(spark, out), _quarantine_table(spark, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        _ingest(df, batch_id, index, quarantine)
        index.merge(MERGE_FROM)

    run_available(_records(spark, base_dir, source), f"{out}/_checkpoint", batch)
    return index.read()


def _ingest(df: DataFrame, batch_id: int, index: SegmentTable, quarantine: SegmentTable) -> None:
    df = df.persist()
    index.append(msg.decode_records(df), batch_id)
    quarantine.append(msg.quarantine_reasons(df), batch_id)
    quarantine.merge(MERGE_FROM)
    df.unpersist()


def _index_table(spark: SparkSession, out: str, keep_seconds: float = 3600) -> SegmentTable:
    decoded = msg.decode_records(spark.createDataFrame([], tp.RECORD_SCHEMA)).select(*msg.DECODED_COLUMNS)
    return SegmentTable(spark, f"{out}/index", decoded.schema, keep_seconds=keep_seconds)


def _quarantine_table(spark: SparkSession, out: str) -> SegmentTable:
    return SegmentTable(spark, f"{out}/quarantine", msg.quarantine_reasons(spark.createDataFrame([], tp.RECORD_SCHEMA)).schema)


def compact_index(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None, keep_seconds: float = 3600
) -> DataFrame:
    """The index consumer with its table's small files merged beside it, again and again until
    the stream has caught up. Neither the consumer nor readers wait for a merge; files that a
    merge replaced go after ``keep_seconds``, the longest that a reader may take. Returns the
    index, with the rows of ``ingest_predictions``."""
    out = _folder(spark, out_dir, "ingest")
    index, quarantine = _index_table(spark, out, keep_seconds), _quarantine_table(spark, out)
    consumer = start_available(
        _records(spark, base_dir, source), f"{out}/_checkpoint", lambda df, batch_id: _ingest(df, batch_id, index, quarantine)
    )
    while not consumer.awaitTermination(1):
        index.merge()
    index.merge()
    return index.read()


def stream_message_quarantine(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Quarantine table written beside the index append: one row per failing record."""
    out = _folder(spark, out_dir, "ingest")
    ingest_predictions(spark, base_dir, out, source)
    return _quarantine_table(spark, out).read()


def stream_index_upsert(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Upserting consumer: per batch, merge the batch's documents into the index by
    (venue, symbol, time); the record with the greatest timestamp (then partition,
    then offset) wins, so late, older records never replace newer ones."""
    out = _folder(spark, out_dir, "index-upsert")
    records = _records(spark, base_dir, source)
    empty = msg.winning_documents(msg.decode_records(spark.createDataFrame([], tp.RECORD_SCHEMA), keep=["timestamp"]))
    schema = _schema_of(empty)

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_index(spark, df, f"{out}/index")

    run_available(records, f"{out}/_checkpoint", batch)
    return read_or_empty(spark, f"{out}/index", schema).select(
        *msg.DOC_ID, "price", *msg.MEANS, "partition", "offset"
    )


# ---------------------------------------------------------------- CSV exports


def stream_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed candles from export lines as they land; rejected lines go to quarantine.

    Each line is judged on its own text (a header is recognised by its text,
    not its position), so batch boundaries cannot change the result.
    """
    out = _folder(spark, out_dir, "csv-ingest")
    lines = stream_table(spark, base_dir, CANDLE_LINES)
    example = candle_csv.parse_lines(read_table(spark, base_dir, CANDLE_LINES))
    candles = SegmentTable(spark, f"{out}/candles", candle_csv.typed_candles(example).schema)
    quarantine = SegmentTable(spark, f"{out}/quarantine", candle_csv.rejected_lines(example).schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = candle_csv.parse_lines(df).persist()
        for table, rows in ((candles, candle_csv.typed_candles(parsed)), (quarantine, candle_csv.rejected_lines(parsed))):
            table.append(rows, batch_id)
            table.merge(MERGE_FROM)
        parsed.unpersist()

    run_available(lines, f"{out}/_checkpoint", batch)
    return candles.read().select(*candle_csv.TYPED_COLUMNS)


# ---------------------------------------------------------------- per-series state


def _read_series_table(spark: SparkSession, out: str, name: str, example: DataFrame) -> DataFrame:
    schema = _schema_of(example)
    return read_or_empty(spark, f"{out}/{name}", schema).select(*schema.fieldNames())


# Partition period of the streamed feature table: a week of minutes per series.
FEATURE_PERIOD = 7 * 86_400
# Buckets that the series of a streamed table are spread over.
SERIES_BUCKETS = 16


def refresh_features(
    log_prices: DataFrame, new_prices: DataFrame, widths: tuple = feat.FEATURE_WIDTHS
) -> DataFrame:
    """Feature rows to rewrite after ``new_prices`` arrived, with their ``period``.

    Inputs are parsed rows (series key, ``time``, ``price``); ``log_prices``
    covers every row of the touched series, new ones included. A row's trailing
    means depend only on earlier rows, so for each touched series only the
    periods (weeks) from that of its earliest new row change. Those periods are
    recomputed over a slice that starts at the widest frame's reach before the
    first of them, so every recomputed frame is complete; earlier periods are
    left as they are. Work per batch grows with the new periods and the context,
    not with the series' history.
    """
    cut = new_prices.groupBy(*KEY).agg(
        (F.floor(F.min("time") / F.lit(FEATURE_PERIOD)) * F.lit(FEATURE_PERIOD)).alias("_cut")
    )
    rows = log_prices.join(cut, KEY)
    before = rows.where(F.col("time") < F.col("_cut"))
    context = tails.newest_rows(before.drop("_cut"), KEY, max(widths)).groupBy(*KEY).agg(
        F.min("time").alias("_from")
    )
    window = rows.join(context, KEY, "left").where(
        F.col("_from").isNull() | (F.col("time") >= F.col("_from"))
    )
    fresh = feat.features_of_prices(window.select(*KEY, "time", "price"), KEY, widths)
    cuts = cut.select(*[F.col(k).alias(k) for k in KEY], "_cut")
    return (
        fresh.join(cuts, KEY)
        .where(F.col("time") >= F.col("_cut"))
        .withColumn(
            "period", (F.floor(F.col("time") / F.lit(FEATURE_PERIOD)) * F.lit(FEATURE_PERIOD)).cast("long")
        )
        .drop("_cut")
    )


def _period_of(time: str = "time"):
    return (F.floor(F.col(time) / F.lit(FEATURE_PERIOD)) * F.lit(FEATURE_PERIOD)).cast("long")


def _bucket():
    """Folder of a series in streamed tables: a hash of its names, so that names stay as they are and few files are written."""
    return F.pmod(F.hash(*KEY), F.lit(SERIES_BUCKETS)).cast("int").alias("bucket")


def _with_places(schema, *places: str):
    from pyspark.sql.types import StructType

    return StructType(schema.fields + [f for f in StructType.fromDDL("bucket int, period bigint").fields if f.name in places])


def _feature_stream(spark: SparkSession, base_dir: str, out: str, after=()) -> None:
    """Log arriving candles, refresh the feature periods they change, then run each
    ``after(spark, out, touched, batch_id)`` for the touched series.

    Log and features are partitioned by series bucket and week. A batch reads only the
    log weeks from its cut on, and takes the rows before the cut that the widest frame
    reaches from the feature table's newest earlier weeks, so its reads are
    bounded like its compute.
    """
    from pyspark.sql import Window

    candles = stream_table(spark, base_dir, CANDLES)
    arrived = SegmentTable(spark, f"{out}/log", _with_places(candles.schema, "bucket", "period"), ("bucket", "period"))
    reach = max(feat.FEATURE_WIDTHS)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        logged = df.withColumn("period", _period_of_text()).select("*", _bucket()).repartition("bucket", "period")
        arrived.append(logged, batch_id)
        arrived.merge(MERGE_FROM)
        touched = df.select(*KEY).distinct()
        new_prices = feat.parsed_prices(df)
        cut = new_prices.groupBy(*KEY).agg(F.min(_period_of()).alias("_cut")).persist()
        # The batch's earliest week, one value, lets the scan skip older log weeks.
        earliest = cut.agg(F.min("_cut")).first()[0]
        if earliest is None:
            cut.unpersist()
            df.unpersist()
            return
        places = cut.select(_bucket()).distinct()
        log = arrived.read().where(F.col("period") >= F.lit(earliest)).join(places, "bucket", "left_semi")
        recent = log.join(cut, KEY).where(F.col("period") >= F.col("_cut"))
        recent = feat.parsed_prices(recent.drop("_cut"))
        stored = _feature_table(spark, out).join(places, "bucket", "left_semi")
        earlier = stored.join(cut, KEY).where(F.col("period") < F.col("_cut"))
        sizes = earlier.groupBy(*KEY, "period").agg(F.count(F.lit(1)).alias("_n"))
        newer = Window.partitionBy(*KEY).orderBy(F.col("period").desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        needed = sizes.select(
            *KEY, "period", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_later")
        ).where(F.col("_later") < F.lit(reach))
        context = earlier.join(needed.select(*KEY, "period"), [*KEY, "period"], "left_semi")
        prices = recent.unionByName(context.select(*KEY, "time", "price")).persist()
        fresh = refresh_features(prices, new_prices).select("*", _bucket()).persist()
        # Other series of the same buckets and weeks keep their rows.
        weeks = fresh.select("bucket", "period").distinct()
        others = stored.join(weeks, ["bucket", "period"], "left_semi").join(cut, KEY, "left")
        kept = others.where(F.col("_cut").isNull() | (F.col("period") < F.col("_cut"))).drop("_cut")
        _replace(kept.unionByName(fresh), f"{out}/features", ["bucket", "period"])
        for held in (fresh, prices, cut):
            held.unpersist()
        for step in after:
            step(spark, out, touched, batch_id)
        df.unpersist()

    run_available(candles, f"{out}/_checkpoint", batch)


def _replace(rows: DataFrame, path: str, places: list[str]) -> None:
    """Replace the partitions that ``rows`` lie in, one file each; the rows may come from the same table."""
    replace_partitions(rows.checkpoint(eager=True).repartition(*places), path, places)


def _period_of_text():
    """Feature week of a raw candle (null when its time does not parse)."""
    return (F.floor(epoch_seconds(F.col("open_time")) / F.lit(FEATURE_PERIOD)) * F.lit(FEATURE_PERIOD)).cast("long")


def _feature_table(spark: SparkSession, out: str) -> DataFrame:
    example = feat.price_features(spark.createDataFrame([], _candle_schema()))
    return read_or_empty(spark, f"{out}/features", _with_places(example.schema, "bucket", "period"))


def _candle_schema():
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    return StructType(
        [StructField(c, StringType()) for c in ("symbol", "venue", "open_time")]
        + [StructField(c, DoubleType()) for c in ("high_price", "low_price")]
    )


def _replace_series(spark: SparkSession, fresh: DataFrame, touched: DataFrame, path: str) -> None:
    """Make ``fresh`` the rows of the touched series in a table that holds a few rows per series."""
    stored = read_or_empty(spark, path, _with_places(fresh.schema, "bucket"))
    places = touched.select(_bucket()).distinct()
    kept = stored.join(places, "bucket", "left_semi").join(touched, KEY, "left_anti")
    _replace(kept.unionByName(fresh.select("*", _bucket())), path, ["bucket"])


def _write_summaries(spark: SparkSession, out: str, touched: DataFrame, batch_id: int) -> None:
    """Latest row and tail means of the touched series from their newest feature period.

    A series' last row always lies in its newest period, and its trailing means
    are the series' tail means. Only the counts look at earlier periods, and
    read no values there.
    """
    feats = _feature_table(spark, out).join(touched.select(_bucket()).distinct(), "bucket", "left_semi").join(touched, KEY, "left_semi")
    newest = feats.groupBy(*KEY).agg(F.max("period").alias("period"), F.count(F.lit(1)).alias("n_rows"))
    last = feats.join(newest.select(*KEY, "period"), [*KEY, "period"], "left_semi")
    order = F.struct("time", F.col("price").isNotNull(), "price")
    means = feat.feature_columns()[2:]
    latest = last.groupBy(*KEY).agg(
        F.max_by(F.struct(*feat.feature_columns()), order).alias("_row")
    ).select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in feat.feature_columns()]).persist()
    _replace_series(spark, latest, touched, f"{out}/latest")
    widths = [c.split("_")[3] for c in means]
    tails_now = latest.join(newest.select(*KEY, "n_rows"), KEY).select(
        *KEY, "n_rows", *[F.col(m).alias(f"tail_{w}_mean") for m, w in zip(means, widths)]
    )
    _replace_series(spark, tails_now, touched, f"{out}/tails")
    latest.unpersist()


def stream_price_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table kept current as candles arrive, late candles taking their place by
    time. The table is partitioned by series bucket and week; a batch rewrites only the weeks
    its rows can change (see ``refresh_features``)."""
    out = _folder(spark, out_dir, "stream-features")
    _feature_stream(spark, base_dir, out)
    return _feature_table(spark, out).select(*KEY, *feat.feature_columns())


def stream_tail_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each series' current tail means (newest 100, 1,000, 10,000 rows by time) and row
    count, refreshed per batch from the streamed feature table's newest period."""
    out = _folder(spark, out_dir, "stream-tails")
    _feature_stream(spark, base_dir, out, after=[_write_summaries])
    example = tails.tail_means(feat.parsed_prices(spark.createDataFrame([], _candle_schema())), KEY)
    return _read_series_table(spark, out, "tails", example)


def stream_latest_row(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each series' newest feature row, the current forecast origin; late rows with an
    older time never replace it."""
    out = _folder(spark, out_dir, "stream-latest")
    _feature_stream(spark, base_dir, out, after=[_write_summaries])
    example = feat.price_features(spark.createDataFrame([], _candle_schema()))
    return _read_series_table(spark, out, "latest", example)


def _merge_days(spark: SparkSession, fresh: DataFrame, minutes: DataFrame, days: list[int], path: str, schema) -> None:
    """Replace the touched minutes' rows in a table partitioned by day.

    Rows of the affected days whose minute was not touched are kept; the
    touched minutes get ``fresh`` (possibly none, when a minute became a conflict).
    """
    kept = read_days(spark, path, schema, days).join(minutes.select(*KEY, "time"), [*KEY, "time"], "left_anti")
    merged = kept.select(*schema.fieldNames()).unionByName(fresh.select(*schema.fieldNames()))
    # Materialise before replacing the partitions this plan reads from.
    replace_days(spark, merged.checkpoint(eager=True), days, path)


def _history_schema(spark: SparkSession, base_dir: str):
    empty = read_table(spark, base_dir, CANDLES).limit(0)
    return _schema_of(hist.history(empty).select(*hist.HISTORY_COLUMNS, day_of()))


def _history_stream(spark: SparkSession, base_dir: str, out: str, after=()) -> None:
    """Keep the validated history under ``out`` current with arriving candles, then run
    each ``after(spark, out, days)`` for the days a batch touched. All tables are
    partitioned by day and a batch reads only the days it touches."""
    from pyspark.sql.types import LongType, StructField, StructType

    candles = stream_table(spark, base_dir, CANDLES)
    arrived = SegmentTable(spark, f"{out}/log", StructType([*candles.schema.fields, StructField("day", LongType())]), ("day",))
    unplaced = _bad_time_table(spark, out, candles.schema)
    hist_schema = _history_schema(spark, base_dir)

    def with_day(rejected: DataFrame) -> DataFrame:
        timed = rejected.withColumn("time", epoch_seconds(F.col("open_time")))
        return timed.select(*hist.SOURCE_COLUMNS, "reason", "copies", "time", day_of())

    conflict_schema = _schema_of(with_day(hist.rejects(read_table(spark, base_dir, CANDLES).limit(0))))

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        parsed = hist.with_parsed_time(df).withColumn("day", day_of()).persist()
        arrived.append(parsed, batch_id)
        unplaced.append(parsed.where(F.col("time").isNull()).withColumn("reason", F.lit("bad_time")), batch_id)
        for table in (arrived, unplaced):
            table.merge(MERGE_FROM)
        days = days_in(parsed)
        if days:
            minutes = parsed.where(F.col("time").isNotNull()).select(*KEY, "time").distinct()
            rows = hist.with_parsed_time(arrived.read().where(F.col("day").isin(days))).join(minutes, [*KEY, "time"], "left_semi")
            rows = rows.select(*candles.columns).persist()
            fresh = hist.history(rows).select(*hist.HISTORY_COLUMNS, day_of())
            _merge_days(spark, fresh, minutes, days, f"{out}/history", hist_schema)
            conflicts = with_day(hist.rejects(rows).where(F.col("reason") == "conflict"))
            _merge_days(spark, conflicts, minutes, days, f"{out}/quarantine_conflict", conflict_schema)
            rows.unpersist()
            for step in after:
                step(spark, out, days)
        parsed.unpersist()

    run_available(candles, f"{out}/_checkpoint", batch)


def stream_history_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated history merged as candles stream in, by (venue, symbol, time): repeats
    collapse, a differing version (however late) removes its minute and sends every
    version to quarantine as ``conflict``, and unparseable times go to quarantine as
    ``bad_time``. A batch re-judges only the minutes it touches."""
    out = _folder(spark, out_dir, "stream-history")
    _history_stream(spark, base_dir, out)
    kept = read_or_empty(spark, f"{out}/history", _history_schema(spark, base_dir))
    return kept.where("time is not null").select(*hist.HISTORY_COLUMNS)


def _bad_time_table(spark: SparkSession, out: str, candles_schema) -> SegmentTable:
    from pyspark.sql.types import StringType, StructField, StructType

    fields = [*[candles_schema[c] for c in hist.SOURCE_COLUMNS], StructField("reason", StringType())]
    return SegmentTable(spark, f"{out}/quarantine_bad_time", StructType(fields))


def history_quarantine(spark: SparkSession, out_dir: str, candles_schema) -> DataFrame:
    """The stream's quarantine: bad-time rows as they arrived, and every stored
    version of each conflicting minute once per copy."""
    bad = _bad_time_table(spark, out_dir, candles_schema).read()
    conflict = spark.read.parquet(f"{out_dir}/quarantine_conflict")
    copies = conflict.withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return bad.unionByName(copies.select(*hist.SOURCE_COLUMNS, "reason"))


def _newest_feature_rows(spark: SparkSession, out: str, touched: DataFrame, n: int) -> DataFrame:
    """Rows of the touched series' newest feature periods that together hold at
    least ``n`` rows (or all of them); period sizes come from file metadata."""
    from pyspark.sql import Window

    feats = _feature_table(spark, out).join(touched, KEY, "left_semi")
    sizes = feats.groupBy(*KEY, "period").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*KEY).orderBy(F.col("period").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    needed = sizes.select(
        *KEY, "period", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_later")
    ).where(F.col("_later") < F.lit(n))
    return feats.join(needed.select(*KEY, "period"), [*KEY, "period"], "left_semi").select(*KEY, "time", "price")


def stream_forecast_publish(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, steps: int = 20, interval: int = 60
) -> DataFrame:
    """Refresh the moving-average forecast of every series a batch touches and
    publish it to the forecast topic; returns the published records decoded.

    The forecast needs each series' newest 10,000 rows, which are read from the
    newest weeks of the streamed feature table only."""
    out = _folder(spark, out_dir, "stream-publish")
    topic_dir = f"{out}/topics"

    def publish(spark: SparkSession, out: str, touched: DataFrame, batch_id: int) -> None:
        rows = _newest_feature_rows(spark, out, touched, max(feat.FEATURE_WIDTHS))
        ahead = fc.naive_forecast(rows, KEY, steps, interval)
        tp.write_messages(as_messages(ahead), FORECAST_TOPIC, topic_dir, batch_id=batch_id)

    _feature_stream(spark, base_dir, out, after=[publish])
    published = read_or_empty(spark, tp.topic_folder(topic_dir, FORECAST_TOPIC), tp.RECORD_SCHEMA)
    return msg.decode_records(published)


def stream_model_forecast(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, store: str | None = None, steps: int = 20, interval: int = 60
) -> DataFrame:
    """Republish the model forecast of every series that a batch touches, and return each series' current one.

    Models come from ``store`` (see ``models.save_models``) and are never refitted here;
    a newer version saved there is picked up by the next batch. Without a store, models are
    fitted on the whole table first and kept under ``out_dir``. A repeated batch replaces the
    messages of its first try, so a restart publishes none twice.
    """
    out = _folder(spark, out_dir, "stream-models")
    if store is None:
        store = f"{out}/models"
        if models.newest_models(spark, store) is None:
            models.save_models(spark, base_dir, store)

    def publish(spark: SparkSession, out: str, touched: DataFrame, batch_id: int) -> None:
        rows = _newest_feature_rows(spark, out, touched, max(feat.FEATURE_WIDTHS))
        packed = boosting.packed_model(models.newest_models(spark, store), KEY)
        ahead = fc.model_forecast(rows, packed, KEY, steps, interval).checkpoint(eager=True)
        tp.write_messages(as_messages(ahead), FORECAST_TOPIC, f"{out}/topics", batch_id=batch_id)
        _replace_series(spark, ahead, touched, f"{out}/forecasts")

    _feature_stream(spark, base_dir, out, after=[publish])
    return _read_series_table(spark, out, "forecasts", spark.createDataFrame([], fc.output_schema(KEY, feat.FEATURE_WIDTHS)))


def stream_forecast_vs_actual(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Forecast records matched to the realised mid price of their series minute, kept
    current while forecasts and candles both arrive.

    Candles go into the validated history, so repeats change nothing and a
    differing version withdraws its minute's matches. Whichever side arrives, the
    matches of the days it touches are made anew; there is no limit on how late
    the other side may follow.
    """
    out = _folder(spark, out_dir, "stream-matches")
    decoded_schema = _schema_of(msg.decode_records(spark.createDataFrame([], tp.RECORD_SCHEMA)).withColumn("day", day_of()))
    hist_schema = _history_schema(spark, base_dir)
    columns = [*msg.RECORD_ID, *msg.DOC_ID, "price", "actual", "error"]
    published = SegmentTable(spark, f"{out}/forecasts", decoded_schema, ("day",))

    def match(spark: SparkSession, out: str, days: list[int]) -> None:
        forecasts = published.read().where(F.col("day").isin(days))
        actual = read_days(spark, f"{out}/history", hist_schema, days)
        matched = msg.forecast_vs_actual(forecasts, actual).select(*columns, day_of())
        replace_days(spark, matched, days, f"{out}/matches")

    def forecasts(df: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_records(df).withColumn("day", day_of()).where("day is not null").persist()
        published.append(decoded, batch_id)
        published.merge(MERGE_FROM)
        if days := days_in(decoded):
            match(df.sparkSession, out, days)
        decoded.unpersist()

    run_available(_records(spark, base_dir, source), f"{out}/_forecast_checkpoint", forecasts)
    _history_stream(spark, base_dir, out, after=[match])
    no_rows = spark.createDataFrame([], decoded_schema), spark.createDataFrame([], hist_schema)
    schema = _schema_of(msg.forecast_vs_actual(*no_rows).select(*columns))
    return read_or_empty(spark, f"{out}/matches", schema).where("time is not null").select(*columns)


def stream_forecast_accuracy(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Each series' matched forecasts, RMSE, mean absolute error and bias, kept current
    while forecasts and candles both arrive (see ``stream_forecast_vs_actual``)."""
    return msg.forecast_accuracy(stream_forecast_vs_actual(spark, base_dir, out_dir, source))
