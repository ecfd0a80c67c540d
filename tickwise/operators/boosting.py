"""Gradient-boosted regression trees for many series at once, on DataFrames.

Every series gets its own ensemble (squared error, shrinkage, fixed depth).
Inputs are cut into at most ``bins`` quantile bins per series, and a tree can
only tell rows apart by their bins. So Spark first groups the rows of a series
into cells, one per combination of bins, with their number and label sums; a
series of any length is combined map-side. The trees are then grown over the
cells, one series per task, and equal those grown over the rows.

Per tree, the residuals of the sampled cells are summed by node and bin, and
running sums over the bins give the gain ``GL^2/NL + GR^2/NR - G^2/N`` of every
split. Rows without the input go to the side where they fit better, or to the
larger one if the node had none. Leaves hold ``rate * mean residual``. For row sampling, cells are also
split into ``ROW_GROUPS`` hash groups of rows, of which each tree sees a share.

Labels are centred and scaled per series and summed as decimals, so results do
not depend on partitioning and reruns are identical under a fixed seed.

The fitted model is a table with one row per (series, tree): heap-ordered
arrays of split inputs, thresholds and leaf values. ``score`` evaluates it
with Spark higher-order functions, inside the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.session import checkpoint_root

# Labels lie between -1 and 1 once scaled; their sums stay exact.
SCALED_LABEL_TYPE = "decimal(20,18)"
EXACT_LABEL_TYPE = "decimal(27,9)"
LARGEST_EXACT_LABEL = 1e17
# Bin of rows that lack an input.
NO_VALUE = -1
# Hash groups of rows that a tree's row sample is drawn from.
ROW_GROUPS = 20


@dataclass(frozen=True)
class BoostParams:
    """Ensemble settings: rounds, depth, learning rate and per-tree sampling."""

    rounds: int = 100
    depth: int = 2
    learning_rate: float = 0.1
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    bins: int = 64
    seed: int = 42


# The deployed job's preset: shallow trees, every row and input.
SHALLOW = BoostParams(rounds=100, depth=2, learning_rate=0.1)
# The split variant's preset: deeper trees, 80% of rows and of inputs per tree.
SUBSAMPLED = BoostParams(rounds=100, depth=6, learning_rate=0.1, row_fraction=0.8, feature_fraction=0.8)


def _with_bins(rows: DataFrame, bins: int, n_features: int) -> DataFrame:
    """Add ``b0``, ``b1``, ...: for inputs ``x0``, ... the number of edges (``edges0``, ...) strictly below, so "x <= edges[k]" holds exactly for bins <= k.

    A binary search with one projection a step, which Spark compiles; there is no edge past the last one.
    """
    found = rows.withColumns({f"b{i}": F.lit(0) for i in range(n_features)})
    for step in (1 << i for i in reversed(range((bins - 1).bit_length()))):
        beyond = [F.get(f"edges{i}", F.col(f"b{i}") + (step - 1)) < F.col(f"x{i}") for i in range(n_features)]
        found = found.withColumns({f"b{i}": F.col(f"b{i}") + F.when(b, step).otherwise(0) for i, b in enumerate(beyond)})
    return found.withColumns({f"b{i}": F.when(F.col(f"x{i}").isNull(), NO_VALUE).otherwise(F.col(f"b{i}")) for i in range(n_features)})


def label_stats(rows: DataFrame, by: Sequence[str], p: BoostParams, n_features: int) -> DataFrame:
    """Per series: row count, label centre and scale, and the bin edges of each input."""
    quantiles = [j / p.bins for j in range(1, p.bins)]
    edges = [F.array_distinct(F.array_sort(F.percentile_approx(F.col("x")[i], quantiles, 10_000))) for i in range(n_features)]
    span = F.max("y") - F.min("y")
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_train"),
        # A constant series is centred on its very label, so that its errors are exactly zero.
        F.when(span <= 0, F.min("y")).when(F.max(F.abs("y")) < LARGEST_EXACT_LABEL, F.avg(F.col("y").try_cast(EXACT_LABEL_TYPE)).cast("double"))
        .otherwise(F.avg("y")).alias("mean"),
        F.when(span > 0, span).otherwise(F.lit(1.0)).alias("scale"),
        F.array(*edges).alias("edges"),
    )


def cells(rows: DataFrame, stats: DataFrame, by: Sequence[str], p: BoostParams, n_features: int) -> DataFrame:
    """Rows grouped by series, input bins and sample group: ``n`` rows, sums of scaled labels and their squares."""
    binned = [f"b{i}" for i in range(n_features)]
    group = F.pmod(F.xxhash64(F.lit(p.seed), *by, "rid"), F.lit(ROW_GROUPS)) if p.row_fraction < 1 else F.lit(0)
    label = ((F.col("y") - F.col("mean")) / F.col("scale")).cast(SCALED_LABEL_TYPE)
    # Inputs and edges are taken out of their arrays before the join: the search stays short enough for the JVM to compile.
    inputs, edges = ([F.col(c)[i].alias(f"{c}{i}") for i in range(n_features)] for c in ("x", "edges"))
    joined = rows.select(*by, "rid", "y", *inputs).join(stats.select(*by, "mean", "scale", *edges), list(by))
    placed = _with_bins(joined, p.bins, n_features).select(*by, *binned, group.cast("int").alias("part"), label.alias("t"))
    return placed.groupBy(*by, *binned, "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").cast("double").alias("total"),
        F.sum((F.col("t") * F.col("t")).cast(SCALED_LABEL_TYPE)).cast("double").alias("squares"),
    )


def fit(
    rows: DataFrame,
    by: Sequence[str],
    params: BoostParams = SHALLOW,
    out_dir: str | None = None,
    n_features: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Fit one ensemble per series.

    ``rows``: series key columns, ``rid`` (a row id unique within its series,
    stable across reruns), ``x`` (array of ``n_features`` doubles) and ``y``
    (label). Returns ``(model, report)``: the model table and, per series,
    ``n_train``, ``rmse`` over its training rows and ``baseline_rmse``, that of
    predicting the mean label. Both are kept under ``out_dir``, by default a
    new folder under the session's checkpoint directory.
    """
    by = list(by)
    spark: SparkSession = rows.sparkSession
    out_dir = out_dir or f"{checkpoint_root(spark)}/gbt-{uuid.uuid4().hex[:12]}"
    # Training rows feed the statistics and the cells; keep them for both.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    # Read back from files, the table's size is known and joins broadcast it only when it is small.
    label_stats(rows, by, params, n_features).write.mode("overwrite").parquet(f"{out_dir}/series")
    stats = spark.read.parquet(f"{out_dir}/series")
    grouped = cells(rows, stats, by, params, n_features)
    keys = StructType([f for f in rows.schema.fields if f.name in by])
    trees = StructType.fromDDL("tree int, feature array<int>, bin array<int>, nulls_left array<boolean>, value array<double>, error double, spread double")

    def per_series(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([*(f"b{i}" for i in range(n_features)), "part"])
        grown = grow_trees(
            part[[f"b{i}" for i in range(n_features)]].to_numpy(), part["part"].to_numpy(),
            *(part[c].to_numpy(np.float64) for c in ("n", "total", "squares")), params,
        )
        for b in reversed(by):
            grown.insert(0, b, part[b].iloc[0])
        return grown

    # Cells are few bytes for much work; with a stated number, adaptive execution leaves the tasks apart.
    spread = grouped.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *by)
    spread.groupBy(*by).applyInPandas(per_series, StructType(keys.fields + trees.fields)).write.mode("overwrite").parquet(f"{out_dir}/trees")
    rows.unpersist()
    fitted = spark.read.parquet(f"{out_dir}/trees").join(stats, by)
    threshold = F.transform(
        F.arrays_zip("feature", "bin"),
        lambda s: F.when(s["feature"] >= 0, F.get(F.get("edges", s["feature"]), s["bin"])),
    )
    fitted.select(
        *by, "tree", "feature", threshold.alias("threshold"), "nulls_left", "value", "mean", "scale", F.lit(params.depth).alias("depth")
    ).write.mode("overwrite").parquet(f"{out_dir}/model")
    rmse, baseline = ((F.sqrt(F.col(c) / F.col("n_train")) * F.col("scale")) for c in ("error", "spread"))
    report = fitted.where(F.col("tree") == params.rounds - 1).select(*by, "n_train", rmse.alias("rmse"), baseline.alias("baseline_rmse"))
    return spark.read.parquet(f"{out_dir}/model"), report


def grow_trees(bins: np.ndarray, part: np.ndarray, n: np.ndarray, total: np.ndarray, squares: np.ndarray, p: BoostParams) -> pd.DataFrame:
    """One series' ensemble over its cells, a row per tree with heap-ordered arrays.

    The best gain wins a node, ties go to the lower input, then the lower bin; a
    node without a useful split sends everything left. ``error`` is the sum of
    squared errors over all rows after the tree, ``spread`` that around the mean label.
    """
    # The last bin of each input, which no split is made at, takes the rows that lack it.
    n_features, none = bins.shape[1], int(bins.max()) + 1
    width_bins = none + 1
    bins = np.where(bins == NO_VALUE, none, bins)
    kept_inputs = max(1, round(n_features * p.feature_fraction))
    kept_groups = round(ROW_GROUPS * p.row_fraction)
    fitted = np.zeros(len(n))
    spread = max(0.0, squares.sum() - total.sum() ** 2 / n.sum())
    out = []
    for tree in range(p.rounds):
        draw = np.random.default_rng([p.seed, tree])
        inputs = np.sort(draw.permutation(n_features)[:kept_inputs])
        seen = np.isin(part, draw.permutation(ROW_GROUPS)[:kept_groups]) if p.row_fraction < 1 else np.ones(len(n), bool)
        rest, weight = np.where(seen, total - n * fitted, 0), np.where(seen, n, 0)
        feature, split_bin = np.full(2**p.depth - 1, -1), np.full(2**p.depth - 1, -1)
        nulls_left = np.zeros(2**p.depth - 1, bool)
        node = np.zeros(len(n), np.int64)
        places = np.arange(len(inputs))[:, None] * width_bins + bins.T[inputs]
        for depth in range(p.depth):
            width = 2**depth
            # Sums by node, input and bin, of all inputs at once.
            at = (node * (len(inputs) * width_bins) + places).ravel()
            shape = (width, len(inputs), width_bins)
            left, n_left = (np.cumsum(np.bincount(at, np.tile(w, len(inputs)), width * len(inputs) * width_bins).reshape(shape), axis=2) for w in (rest, weight))
            whole, n_whole = left[..., -1:], n_left[..., -1:]
            missing, n_missing = whole - left[..., -2:-1], n_whole - n_left[..., -2:-1]
            left, n_left = left[..., :-1], n_left[..., :-1]
            none_gained = whole**2 / np.maximum(n_whole, 1)
            gains = np.empty((width, len(inputs), 2, none))
            for side in (0, 1):  # rows without the input go right, then left
                a, n_a = left + side * missing, n_left + side * n_missing
                b, n_b = whole - a, n_whole - n_a
                gain = a**2 / np.maximum(n_a, 1) + b**2 / np.maximum(n_b, 1) - none_gained
                gains[:, :, side] = np.where((n_a > 0) & (n_b > 0), gain, -np.inf)
            larger_left = (n_missing == 0) & (2 * n_left >= n_whole)
            flat = gains.reshape(width, -1)
            best = flat.argmax(axis=1)
            splits = flat[np.arange(width), best] > 0
            at_input, side, at_bin = np.unravel_index(best, gains.shape[1:])
            chosen = slice(width - 1, 2 * width - 1)
            feature[chosen] = np.where(splits, inputs[at_input], -1)
            split_bin[chosen] = np.where(splits, at_bin, -1)
            nulls_left[chosen] = (side == 1) | larger_left[np.arange(width), at_input, at_bin]
            f_cell = feature[chosen][node]
            in_bin = bins[np.arange(len(n)), f_cell]
            right = np.where(in_bin == none, ~nulls_left[chosen][node], in_bin > split_bin[chosen][node])
            node = 2 * node + ((f_cell >= 0) & right)
        sums, sizes = (np.bincount(node, w, 2**p.depth) for w in (rest, weight))
        value = p.learning_rate * sums / np.maximum(sizes, 1)
        fitted = fitted + value[node]
        error = max(0.0, float(np.sum(squares - 2 * fitted * total + n * fitted**2)))
        out.append((tree, feature, split_bin, nulls_left, value, error, spread))
    return pd.DataFrame(out, columns=["tree", "feature", "bin", "nulls_left", "value", "error", "spread"])


def packed_model(model: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per series: its trees as an array of structs, in tree order."""
    return model.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("tree", "feature", "threshold", "nulls_left", "value"))).alias("trees"),
        F.first("mean").alias("mean"),
        F.first("scale").alias("scale"),
        F.first("depth").alias("depth"),
    )


def tree_sum(x: Column, trees: Column, depth: Column) -> Column:
    """Sum of leaf values of every tree for feature array ``x`` (JVM-side)."""

    def leaf_of(t: Column) -> Column:
        def step(node, _):
            f = F.element_at(t["feature"], node + 1)
            # Comparing a missing input gives null.
            beyond = F.coalesce(F.get(x, f) > F.element_at(t["threshold"], node + 1), ~F.element_at(t["nulls_left"], node + 1))
            right = (f >= 0) & beyond
            return node * 2 + 1 + F.when(right, 1).otherwise(0)

        return F.aggregate(F.sequence(F.lit(1), depth), F.lit(0), step)

    n_internal = F.pow(F.lit(2), depth).cast("int") - 1
    return F.aggregate(
        trees,
        F.lit(0.0),
        lambda acc, t: acc + F.element_at(t["value"], leaf_of(t) - n_internal + 1),
    )


def score(rows: DataFrame, model: DataFrame, by: Sequence[str], x_col: str = "x", out: str = "prediction") -> DataFrame:
    """Add the series model's prediction for feature array ``x_col`` to every row.

    Rows of series without a model are dropped. The packed model is joined by
    series key; adaptive execution broadcasts it when small and splits skewed
    series otherwise.
    """
    by = list(by)
    packed = packed_model(model, by)
    pred = F.col("mean") + F.col("scale") * tree_sum(F.col(x_col), F.col("trees"), F.col("depth"))
    return rows.join(packed, by).withColumn(out, pred).drop("trees", "mean", "scale", "depth")


def rmse(predictions: DataFrame, by: Sequence[str] = (), label: str = "y", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error of ``prediction`` against ``label``, per ``by`` group
    (one row overall when ``by`` is empty); rows with a null in either are skipped."""
    e = F.col(label) - F.col(prediction)
    return predictions.groupBy(*by).agg(F.sqrt(F.avg(e * e)).alias("rmse"))
