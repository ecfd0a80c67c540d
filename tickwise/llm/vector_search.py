"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks of int8 codes. A tile multiplies a block of
queries with a block of candidates; the product gives each pair's distance up
to the rounding errors, whose norms are stored with the codes. Pairs that may
still be among the nearest are measured again on the original vectors in
double precision, and each query's heap keeps the best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage

BLOCK_ROWS = 1024
# Most candidates and queries, about, that one join key brings together.
SHARE_ROWS, GROUP_ROWS = 65_536, 16_384
TILE_SCHEMA = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``dims`` of vectors that are not null, zero, or holding null or non-finite parts."""
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0)).select(
        "vec_id", parts.cast("array<double>").alias("vector"), F.size(parts).alias("dims")
    )


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: ``dims``, ``ids`` and ``vectors`` as binary."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            ids = batch.column("vec_id").to_numpy()
            lists = batch.column("vector")
            starts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for d in np.unique(dims):
                chosen = np.flatnonzero(dims == d)
                for i in range(0, len(chosen), rows):
                    part = chosen[i : i + rows]
                    block = values[starts[part][:, None] + np.arange(d)]
                    yield pa.RecordBatch.from_pydict({"dims": [int(d)], "ids": [ids[part].tobytes()], "vectors": [block.tobytes()]}, schema=packed)

    packed = pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    return vectors.mapInArrow(pack, "dims int, ids binary, vectors binary")


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each row and the norm of its rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((x - codes * scale[:, None]) ** 2).sum(axis=1))


def tile(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate distances of all pairs and the most each can be wrong."""
    a, a_scale, a_error = quantise(queries)
    b, b_scale, b_error = quantise(candidates)
    # Products of int8 codes stay under 2**24 for up to 1,040 dimensions, where float32 is exact; longer ones use double.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    dots = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * a_scale[:, None] * b_scale
    a_norm = ((a * a_scale[:, None]) ** 2).sum(axis=1)
    b_norm = ((b * b_scale[:, None]) ** 2).sum(axis=1)
    between = np.sqrt(np.maximum(a_norm[:, None] + b_norm - 2 * dots, 0))
    # A little more than the rounding of the sums themselves.
    slack = 1e-6 * (np.sqrt(a_norm)[:, None] + np.sqrt(b_norm)) + 1e-12
    return between, a_error[:, None] + b_error + slack


def _tiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, c_ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, candidates = (np.frombuffer(row[c]).reshape(-1, row["dims"]) for c in ("queries", "vectors"))
                between, wrong = tile(queries, candidates)
                low = between - wrong
                high = between + wrong
                kth = min(k + 1, len(c_ids)) - 1  # one more, as a query may meet itself
                limit = np.partition(high, kth, axis=1)[:, kth]
                for i, q in enumerate(q_ids.tolist()):
                    heap = heaps.setdefault(q, [])
                    bound = min(limit[i] if len(c_ids) > k else np.inf, -heap[0][0] if len(heap) == k else np.inf)
                    near = np.flatnonzero(low[i] <= bound)
                    scores = np.sqrt(((candidates[near] - queries[i]) ** 2).sum(axis=1))
                    for score, c in zip(scores.tolist(), c_ids[near].tolist()):
                        if c == q:
                            continue
                        entry = (-score, -c)
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
        found = [(q, -c, -s) for q, heap in heaps.items() for s, c in heap]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, other than itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite parts take no
    part; only vectors of equal length are compared. Repeated rows of a vec_id count once.
    """
    query_blocks = cut_lineage(
        _packed(usable(queries).dropDuplicates(["vec_id"]), BLOCK_ROWS).select(
            "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
        )
    )
    # Every candidate block meets every query block. Candidates are dealt into shares and queries into
    # groups, each copied to all of the other side, so that a join key holds as much at any size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(tasks, -(-vectors.count() // SHARE_ROWS))
    groups = max(1, -(-(query_blocks.agg(F.sum(F.octet_length("query_ids"))).first()[0] or 0) // (8 * GROUP_ROWS)))
    dealt = lambda ids, parts: F.pmod(F.xxhash64(ids), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    candidates = _packed(usable(vectors).dropDuplicates(["vec_id"]), BLOCK_ROWS)
    candidates = candidates.withColumn("share", dealt("ids", shares)).withColumn("group", each(groups))
    copied = query_blocks.withColumn("group", dealt("query_ids", groups)).withColumn("share", each(shares))
    tiles = candidates.join(copied, ["dims", "share", "group"]).select("dims", "query_ids", "queries", "ids", "vectors")
    found = tiles.mapInArrow(_tiles(k), TILE_SCHEMA)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
