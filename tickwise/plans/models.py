"""Model jobs: training sets, per-series boosted-tree fits, scoring and forecasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.functions import payload as pl
from tickwise.operators import boosting
from tickwise.operators import features as feat
from tickwise.operators import forecast
from tickwise.operators import history as hist
from tickwise.operators.positions import with_positions
from tickwise.operators.trailing import is_price, mean_column, trailing_means
from tickwise.plans.features import candles
from tickwise.plans.publish import FORECAST_TOPIC
from tickwise.session import checkpoint_root, scratch_folder
from tickwise.sources import topic as tp
from tickwise.streaming.runner import read_or_empty

KEY = list(feat.SERIES_KEY)
INPUTS = ["time", mean_column(100), mean_column(1000), mean_column(10000)]


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return feat.price_features(candles(spark, base_dir), with_position=True)


def training_rows(features: DataFrame, inputs: list[str] = INPUTS, by: list[str] = KEY) -> DataFrame:
    """Feature rows with a finite price as (series, rid, x, y): inputs in fixed order, label price."""
    return features.where(is_price(F.col("price"))).select(
        *by,
        F.col("pos").alias("rid"),
        F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"),
        F.col("price").alias("y"),
    )


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's training set: [time, 100-, 1,000-, 10,000-row means] beside the label."""
    return training_rows(_features(spark, base_dir)).select(*KEY, F.col("x").alias("features"), F.col("y").alias("label"))


def train_shallow(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the shallow preset (depth 2, rate 0.1, 100 rounds) per series and report
    training RMSE beside the RMSE of predicting the series' mean label. The models
    are kept under ``model_dir`` (in ``model/``), by default a new folder
    under the checkpoint directory, for ``boosting.score`` and forecasting."""
    return boosting.fit(training_rows(_features(spark, base_dir)), KEY, boosting.SHALLOW, model_dir)[1]


def save_models(spark: SparkSession, base_dir: str, store: str) -> None:
    """Fit the shallow preset per series and add the models to ``store`` as its newest version.

    A version counts once it is listed in ``versions``, after all its models are written.
    """
    folder = f"{store}/{uuid.uuid4().hex[:12]}"
    train_shallow(spark, base_dir, folder)
    listed = spark.createDataFrame([(folder,)], "folder string").withColumn("saved_at", F.current_timestamp())
    listed.write.mode("append").parquet(f"{store}/versions")


def newest_models(spark: SparkSession, store: str) -> DataFrame | None:
    """The model table of a store's newest version; None if it has none yet."""
    listed = read_or_empty(spark, f"{store}/versions", StructType.fromDDL("folder string, saved_at timestamp"))
    newest = listed.agg(F.max_by("folder", F.struct("saved_at", "folder"))).first()[0]
    return spark.read.parquet(f"{newest}/model") if newest else None


def train_subsampled(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the subsampled preset (depth 6, 80% of rows and inputs per tree) per series,
    keeping the models as ``train_shallow`` does."""
    return boosting.fit(training_rows(_features(spark, base_dir)), KEY, boosting.SUBSAMPLED, model_dir)[1]


def predict_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row with complete means, scored by its series' shallow model."""
    # Written once to the checkpoint folder: read by the fit and by the scoring.
    f = _features(spark, base_dir).checkpoint(eager=True)
    model, _ = boosting.fit(training_rows(f), KEY, boosting.SHALLOW)
    rows = f.where(F.col(INPUTS[1]).isNotNull() & F.col(INPUTS[2]).isNotNull() & F.col(INPUTS[3]).isNotNull())
    rows = rows.withColumn("x", F.array(*[F.col(c).cast("double") for c in INPUTS]))
    return boosting.score(rows, model, KEY).select(*KEY, "time", "price", "prediction")


def _newest_tenth(rows: DataFrame) -> DataFrame:
    """Training rows with ``n``, their series' number, and ``test``: whether they are among its newest tenth.

    Rows are taken by time, then label. Series of under 20 rows have no test rows.
    """
    ordered = with_positions(rows.select("*", F.col("x")[0].cast("long").alias("time"), F.col("y").alias("price")), KEY, pos_col="k").drop("time", "price")
    sizes = ordered.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    newest = (F.col("n") >= 20) & (F.col("k") >= F.col("n") - F.ceil(F.col("n") / F.lit(10)))
    return ordered.join(sizes, KEY).withColumn("test", newest).checkpoint(eager=True)


def _errors(scored: DataFrame) -> DataFrame:
    """Per series, ``rmse`` of the predictions and ``baseline_rmse`` of the shortest mean, over the rows that have that mean."""
    known = F.col("x")[1].isNotNull()
    e, b = (F.when(known, F.col("y") - c) for c in (F.col("prediction"), F.col("x")[1]))
    return scored.groupBy(*KEY).agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.sqrt(F.avg(b * b)).alias("baseline_rmse"))


def _holdout(features: DataFrame, params: boosting.BoostParams) -> DataFrame:
    split = _newest_tenth(training_rows(features)).where("n >= 20")
    model, _ = boosting.fit(split.where(~F.col("test")).select(*KEY, "rid", "x", "y"), KEY, params)
    # A row's means over the rows before it are the trailing means of the row before it.
    means = F.array(*[F.col(c) for c in INPUTS[1:]])
    prior = features.select(*KEY, (F.col("pos") + 1).alias("rid"), means.alias("means"))
    tested = split.where("test").join(prior, [*KEY, "rid"], "left")
    inputs = F.array(F.col("x")[0], *[F.get("means", F.lit(i)) for i in range(3)])
    sizes = split.groupBy(*KEY).agg(F.count_if(~F.col("test")).alias("n_train"), F.count_if("test").alias("n_test"))
    return sizes.join(_errors(boosting.score(tested.withColumn("x", inputs), model, KEY)), KEY).select(*KEY, "n_train", "n_test", "rmse", "baseline_rmse")


def train_on_exclusive_features(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the shallow preset on means over prior rows only, so that inputs never hold their own
    label, and score it on each series' newest tenth; reports errors on both parts beside those
    of the mean price and of the 100-row mean. Models are kept as ``train_shallow`` does."""
    checkpoint_root(spark)
    prices = feat.parsed_prices(candles(spark, base_dir))
    means = [mean_column(n, exclusive=True) for n in feat.FEATURE_WIDTHS]
    rows = trailing_means(prices, KEY, exclusive=True, keep_position=True).dropna(subset=means)
    split = _newest_tenth(training_rows(rows, ["time", *means]))
    model, report = boosting.fit(split.where(~F.col("test")).select(*KEY, "rid", "x", "y"), KEY, boosting.SHALLOW, model_dir)
    tested = split.where("test")
    sizes = tested.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_test"))
    fitted = report.withColumnsRenamed({"rmse": "train_rmse", "baseline_rmse": "train_baseline_rmse"})
    return fitted.join(sizes, KEY, "left").join(_errors(boosting.score(tested, model, KEY)), KEY, "left").select(
        *KEY, "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "train_rmse", "train_baseline_rmse", "rmse", "baseline_rmse"
    )


def holdout_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shallow model per series trained on older rows, RMSE on the newest tenth, beside
    that of the moving average. Test rows are predicted as forecast steps are, from the
    means over the rows before them, which leave out their own price."""
    return _holdout(_features(spark, base_dir).checkpoint(eager=True), boosting.SHALLOW)


def holdout_rmse_subsampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``holdout_rmse`` with the deeper subsampled preset."""
    return _holdout(_features(spark, base_dir).checkpoint(eager=True), boosting.SUBSAMPLED)


def fitted_forecast(features: DataFrame, params: boosting.BoostParams, steps: int, by: list[str] = KEY) -> DataFrame:
    """Fit one model per series on its feature rows and roll it forward ``steps`` steps of 60 s."""
    model, _ = boosting.fit(training_rows(features, by=by), by, params)
    return forecast.model_forecast(features.select(*by, "time", "price"), boosting.packed_model(model, by), by, steps)


def _model_forecast(spark: SparkSession, base_dir: str, params: boosting.BoostParams, steps: int) -> DataFrame:
    return fitted_forecast(_features(spark, base_dir).checkpoint(eager=True), params, steps)


def backtest_forecast(spark: SparkSession, base_dir: str, folds: int = 9, steps: int = 20) -> DataFrame:
    """Replay the deployed forecast from ``folds`` past points of every series and measure its
    error at each step ahead, beside that of the moving-average forecast.

    Fold i knows the first i tenths of a series' validated rows. Every fold is a series of its
    own to the fit and the forecasts, so none sees a later row, not even through bin edges.
    """
    checkpoint_root(spark)
    history = hist.history(candles(spark, base_dir)).select(*KEY, "time", "price").checkpoint(eager=True)
    sizes = history.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    # Rows are kept once and copied to their folds as they are read.
    features = trailing_means(history, KEY, keep_position=True).join(sizes, KEY).checkpoint(eager=True)
    fold = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")
    end = F.floor(F.col("fold") * F.col("n") / F.lit(folds + 1))
    known = features.select("*", fold).where(F.col("pos") < end)
    by = [*KEY, "fold"]
    # A forecast starts from no more rows than its widest mean takes.
    newest = known.where(F.col("pos") >= end - max(feat.FEATURE_WIDTHS)).select(*by, "time", "price")
    # The moving average has no price exactly when the newest 100 known rows have none.
    naive = forecast.naive_forecast(newest, by, steps).where(F.col("price").isNotNull())
    model, _ = boosting.fit(training_rows(known, by=by), by, boosting.SHALLOW)
    modelled = forecast.model_forecast(newest, boosting.packed_model(model, by), by, steps).select(*by, "step", F.col("price").alias("modelled"))
    actual = history.where(is_price(F.col("price"))).select(*KEY, "time", F.col("price").alias("actual"))
    scored = naive.join(modelled, [*by, "step"]).join(actual, [*KEY, "time"])
    e, b = (F.col(c) - F.col("actual") for c in ("modelled", "price"))
    return scored.groupBy(*KEY, "step").agg(
        F.count(F.lit(1)).alias("folds"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sqrt(F.avg(b * b)).alias("baseline_rmse")
    )


def best_model_forecast(spark: SparkSession, base_dir: str, steps: int = 20) -> DataFrame:
    """Forecast each series with whichever method did best on its newest tenth: the shallow model,
    the subsampled model or the moving average, which also wins ties and takes series without scores.

    Only the chosen method is fitted on all rows of a series.
    """
    features = _features(spark, base_dir).checkpoint(eager=True)
    shallow = _holdout(features, boosting.SHALLOW).select(*KEY, F.col("rmse").alias("shallow_rmse"), "baseline_rmse")
    subsampled = _holdout(features, boosting.SUBSAMPLED).select(*KEY, F.col("rmse").alias("subsampled_rmse"))
    least = F.least("baseline_rmse", "shallow_rmse", "subsampled_rmse")
    method = (
        F.when(least.isNull() | (F.col("baseline_rmse") == least), "moving_average")
        .when(F.col("shallow_rmse") == least, "shallow").otherwise("subsampled")
    )
    scores = features.select(*KEY).distinct().join(shallow, KEY, "left").join(subsampled, KEY, "left")
    scores = scores.select(*KEY, method.alias("method"), "shallow_rmse", "subsampled_rmse", "baseline_rmse").checkpoint(eager=True)

    def rows_of(name: str) -> DataFrame:
        return features.join(scores.where(F.col("method") == name).select(*KEY), KEY, "left_semi")

    made = forecast.naive_forecast(rows_of("moving_average"), KEY, steps)
    for name, params in (("shallow", boosting.SHALLOW), ("subsampled", boosting.SUBSAMPLED)):
        made = made.unionByName(fitted_forecast(rows_of(name), params, steps))
    columns = ["step", "method", "shallow_rmse", "subsampled_rmse", "baseline_rmse", "time", "price", *INPUTS[1:]]
    return made.join(scores, KEY).select(*KEY, *columns)


def forecast_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-6 subsampled model per series, rolled forward 4 steps of 60 s."""
    return _model_forecast(spark, base_dir, boosting.SUBSAMPLED, steps=4)


def publish_forecast(steps: DataFrame, location: str | None, transport: str = "file", options: dict | None = None) -> DataFrame:
    """Append one JSON message (null key) per forecast step to the forecast topic; returns the steps with their messages."""
    sent = steps.select("*", F.lit(None).cast("string").alias("key"), pl.encode_payload(*pl.PAYLOAD_FIELDS).alias("value"))
    # Kept, so that the messages sent and the rows returned come from one fit.
    sent = sent.checkpoint(eager=True)
    tp.write_messages(sent.select("key", "value"), FORECAST_TOPIC, location, transport, options=options)
    return sent


def forecast_and_publish(
    spark: SparkSession, base_dir: str, location: str | None = None, transport: str = "file", options: dict | None = None
) -> DataFrame:
    """The deployed job: a shallow model per series, 20 recursive steps of 60 s, and
    one JSON message (null key) per step appended to the forecast topic.

    Returns the steps with their messages. The topic is kept at ``location``, by
    default a new folder under the checkpoint directory, or goes to Kafka.
    """
    if transport == "file":
        location = location or scratch_folder(spark, "forecast-topic")
    return publish_forecast(_model_forecast(spark, base_dir, boosting.SHALLOW, steps=20), location, transport, options)
