"""Recursive multi-step forecasts.

Step k of a series with last time T is at ``T + k * interval``. Its inputs are
the trailing means over the series' rows followed by the already forecast
steps 1..k-1 (each a row whose price is its prediction); its price is the
predictor's output.

From one step to the next, a frame only loses its oldest row and gains the last
prediction. So Spark sums each series' newest rows once per width, and keeps
just the few rows that leave the frames while the steps are made. That one
short row per series is all that the recursion needs. Sums are exact, as in
the feature table, so step 1 equals the series' tail means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickwise.operators.tails import newest_rows
from tickwise.operators.trailing import EXACT_SUM_TYPE, FEATURE_WIDTHS, HUGE_PRICE, PRICE_PLACES, exact_part, huge_part, mean_column

_PLACES, _SMALL_PLACES = (Decimal(1).scaleb(-n) for n in (PRICE_PLACES, EXACT_SUM_TYPE.scale))

Predictor = Callable[[int, list], "float | None"]


@dataclass
class Frame:
    """The newest ``width`` prices of a series: their sums and number, and the rows that leave next, by rank from the end."""

    width: int
    exact: Decimal = Decimal(0)
    huge: float = 0.0
    count: int = 0
    leaving: dict[int, float | None] = field(default_factory=dict)

    @classmethod
    def of(cls, width: int, prices: Sequence[float | None]) -> Frame:
        """The frame at the end of ``prices``, oldest first."""
        frame = cls(width, leaving={i: p for i, p in enumerate(reversed(prices), 1) if i <= width})
        for price in frame.leaving.values():
            frame.change(price, 1)
        return frame

    def change(self, price: float | None, sign: int) -> None:
        """Add a price to the sums, or take it away."""
        if price is None or not np.isfinite(price):
            return
        self.count += sign
        if abs(price) < HUGE_PRICE:
            self.exact += sign * Decimal(repr(float(price))).quantize(_SMALL_PLACES if abs(price) < 1 else _PLACES, rounding=ROUND_HALF_UP)
        else:
            self.huge += sign * price

    @property
    def mean(self) -> float | None:
        return (float(self.exact) + self.huge) / self.count if self.count else None


def roll_forward(frames: Sequence[Frame], last_time: int, steps: int, interval: int, predict: Predictor) -> list[tuple]:
    """Run the recursion from the ``frames`` at a series' end; they are used up.

    Returns (step, time, price, mean_1, ..., mean_w) tuples.
    """
    out: list[tuple] = []
    for k in range(1, steps + 1):
        if out:
            for frame in frames:
                # Once the frame holds predictions only, the oldest of those leaves.
                rank = frame.width - k + 2
                frame.change(frame.leaving.get(rank) if rank > 0 else out[-rank][2], -1)
                frame.change(out[-1][2], 1)
        means = [frame.mean for frame in frames]
        time = last_time + k * interval
        out.append((k, time, predict(time, means), *means))
    return out


def output_schema(by: Sequence[str], widths: Sequence[int], key_types: dict | None = None) -> StructType:
    key_types = key_types or {}
    return StructType(
        [StructField(b, key_types.get(b, StringType())) for b in by]
        + [
            StructField("step", IntegerType()),
            StructField("time", LongType()),
            StructField("price", DoubleType()),
        ]
        + [StructField(mean_column(n), DoubleType()) for n in widths]
    )


def forecast_tails(rows: DataFrame, by: Sequence[str], widths: Sequence[int], steps: int) -> DataFrame:
    """One row per series: its last time and the frame of each width at its end, with the rows that ``steps`` steps push out."""
    rank, price = F.col("rank"), F.col("price").cast("double")
    frames = []
    for n in widths:
        inside = rank <= n
        leaves = F.collect_list(F.when(inside & (rank > n - steps), F.struct("rank", price.alias("price"))))
        exact = F.when(inside, exact_part(price))
        frames.append(F.struct(
            F.coalesce(F.sum(exact), F.lit(0)).cast("string").alias("exact"), F.coalesce(F.sum(F.when(inside, huge_part(price))), F.lit(0.0)).alias("huge"),
            F.count(exact).alias("count"), leaves.alias("leaving"),
        ))
    return newest_rows(rows, by, max(widths)).groupBy(*by).agg(F.max("time").alias("last_time"), F.array(*frames).alias("frames"))


def _series_frames(row: dict, widths: Sequence[int]) -> list[Frame]:
    return [
        Frame(n, Decimal(f["exact"]), f["huge"], f["count"], {r["rank"]: r["price"] for r in f["leaving"]})
        for n, f in zip(widths, row["frames"])
    ]


def _rolled(tails: DataFrame, by: list[str], widths: Sequence[int], steps: int, interval: int, predictor: Callable[[dict], Predictor]) -> DataFrame:
    """The steps of every series in ``tails``; ``predictor`` makes a series' predictor from its row."""
    schema = output_schema(by, widths, {f.name: f.dataType for f in tails.schema.fields if f.name in by})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            made = [
                (*(row[b] for b in by), *step)
                for row in part.to_dict("records")
                for step in roll_forward(_series_frames(row, widths), int(row["last_time"]), steps, interval, predictor(row))
            ]
            yield pd.DataFrame(made, columns=schema.fieldNames())

    return tails.mapInPandas(run, schema)


def naive_forecast(
    rows: DataFrame,
    by: Sequence[str],
    steps: int = 20,
    interval: int = 60,
    widths: Sequence[int] = FEATURE_WIDTHS,
) -> DataFrame:
    """Moving-average forecast: each step's price is its shortest-width mean so far."""
    return _rolled(forecast_tails(rows, by, widths, steps), list(by), widths, steps, interval, lambda row: lambda time, means: means[0])


def _tree_predictor(trees: list, mean: float, scale: float, depth: int) -> Predictor:
    """Predict with one series' packed ensemble (same rule as ``boosting.tree_sum``)."""
    feat = np.array([t["feature"] for t in trees], dtype=np.int64)
    thr = np.array(
        [[np.nan if v is None else v for v in t["threshold"]] for t in trees], dtype=np.float64
    )
    val = np.array([t["value"] for t in trees], dtype=np.float64)
    nulls_left = np.array([t["nulls_left"] for t in trees], dtype=bool)
    n_internal = 2**depth - 1
    rows = np.arange(len(trees))

    def predict(time: int, means: list) -> float | None:
        x = np.array([time, *means], dtype=np.float64)
        node = np.zeros(len(trees), dtype=np.int64)
        for _ in range(depth):
            f = feat[rows, node]
            seen = x[np.maximum(f, 0)]
            right = (f >= 0) & np.where(np.isnan(seen), ~nulls_left[rows, node], seen > thr[rows, node])
            node = node * 2 + 1 + right.astype(np.int64)
        return float(mean + scale * val[rows, node - n_internal].sum())

    return predict


def model_forecast(
    rows: DataFrame,
    packed: DataFrame,
    by: Sequence[str],
    steps: int,
    interval: int = 60,
    widths: Sequence[int] = FEATURE_WIDTHS,
) -> DataFrame:
    """Recursive forecast with each series' boosted-tree model.

    ``packed`` has one row per series (``boosting.packed_model``). Series
    without a model give no rows. Means that are null count as missing inputs,
    so every price is finite.
    """
    by = list(by)

    def predictor(row: dict) -> Predictor:
        return _tree_predictor(list(row["trees"]), float(row["mean"]), float(row["scale"]), int(row["depth"]))

    return _rolled(forecast_tails(rows, by, widths, steps).join(packed, by), by, widths, steps, interval, predictor)
