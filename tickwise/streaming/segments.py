"""Append-only tables of streams, whose small files are merged while they are read and written.

A table is a folder of segments, one for each micro-batch at first. A segment's
folder name tells which batches it covers, and it counts once Spark has marked
it as finished. Merging writes one segment over the batches of several; from the
moment it is finished, readers take it in place of those, so every row is seen
exactly once at any time, also after a merge that was cut short.

Segments are merged from the newest back, as long as the next older one is less
than twice as large as those behind it, or under ``SMALL_BYTES``. Their number therefore grows with the
logarithm of the table's size, and so does the number of times a row is rewritten.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Segments smaller than this are always merged.
SMALL_BYTES = 1 << 20


class Segment(NamedTuple):
    """A folder that holds the rows of the batches from ``first`` to ``last``."""

    first: int
    last: int
    folder: str


class SegmentTable:
    """A table at ``path`` with one writing stream and at most one merging process.

    ``schema`` includes the columns of ``partition_by``. A replaced segment is
    removed by the first merge more than ``keep_seconds`` later, which is how long
    a reader may take. Only segments written through this object are removed; those
    that a stopped run left behind are never read and may be deleted by hand.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = (), keep_seconds: float = 3600):
        self.spark, self.path, self.schema = spark, path, schema
        self.partition_by, self.keep_seconds = partition_by, keep_seconds
        self._written: set[str] = set()
        self._replaced: dict[str, float] = {}

    def _path(self, name: str):
        """Hadoop path of ``name`` in the table and the file system it is on."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def segments(self) -> list[Segment]:
        """Finished segments that together hold each batch once, oldest first."""
        marks, store = self._path("segment=*/_SUCCESS")
        found = []
        for status in store.globStatus(marks) or ():
            folder = status.getPath().getParent().getName()
            first, last, _ = folder.removeprefix("segment=").split("-")
            found.append(Segment(int(first), int(last), folder))
        current: list[Segment] = []
        for s in sorted(found, key=lambda s: (s.first, -s.last, s.folder)):
            if not current or s.last > current[-1].last:
                current.append(s)
        return current

    def read(self, segments: list[Segment] | None = None) -> DataFrame:
        """Rows of the given segments, by default of all finished batches."""
        chosen = self.segments() if segments is None else segments
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{s.folder}" for s in chosen]).select(*self.schema.names)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = f"segment={first}-{last}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        self._written.add(folder)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; one that was already added, before a restart, is not added again."""
        if not any(s.first <= batch_id <= s.last for s in self.segments()):
            self._write(rows, batch_id, batch_id)

    def merge(self, least: int = 2) -> None:
        """Merge the newest segments if the table has at least ``least``, then remove replaced ones that readers are done with."""
        current = self.segments()
        if len(current) >= least:
            sizes = [self._size(s) for s in current]
            start, size = len(current) - 1, sizes[-1]
            while start and sizes[start - 1] < max(2 * size, SMALL_BYTES):
                start -= 1
                size += sizes[start]
            merged = current[start:]
            if len(merged) > 1:
                # Files get the session's advisory partition size, however many batches they come from.
                self._write(self.read(merged).hint("rebalance", *self.partition_by), merged[0].first, merged[-1].last)
                self._replaced.update({s.folder: time.monotonic() for s in merged if s.folder in self._written})
        for folder, since in list(self._replaced.items()):
            if time.monotonic() - since >= self.keep_seconds:
                path, store = self._path(folder)
                store.delete(path, True)
                del self._replaced[folder]

    def _size(self, segment: Segment) -> int:
        path, store = self._path(segment.folder)
        return store.getContentSummary(path).getLength()
