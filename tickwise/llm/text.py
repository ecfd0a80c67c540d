"""Small helpers shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root


def per_text(function: Callable[[str], object], returns: str, arrow_type: pa.DataType) -> Callable[[Column | str], Column]:
    """Column expression applying ``function`` to each text in Arrow batches; null counts as empty."""

    def batches(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array([function(t or "") for t in texts.to_pylist()], arrow_type)

    return F.arrow_udf(batches, returns)


def once_per_worker(name: str, key: object, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept for later tasks of this Python worker that ask with an equal ``key``.

    Functions are sent to workers by value, with fresh globals for each task, so
    the object is kept in the list of loaded modules, which outlives tasks. One
    object is kept for each ``name``.
    """
    held = sys.modules.setdefault("tickwise_worker_objects", ModuleType("tickwise_worker_objects"))
    if getattr(held, name, (None,))[0] != key:
        setattr(held, name, (key, make()))
    return getattr(held, name)[1]


def cut_lineage(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
