"""Best-fit packing of token pieces into sequences of fixed capacity, without looking at all pieces in one place.

Documents are cut into pieces that fit a sequence. Pieces are dealt evenly
into groups, and each group is packed best-fit, largest first. Nearly all of
its sequences come out full. What is left is merged in a tree: groups pass on
a few of their emptiest sequences, which are packed again as items, until one
group remains.

A group passes on at most as many sequences as groups are merged, plus the one
that may be half empty. Nothing is lost by this: two sequences over half full
never fit together, so each merged group brings at most one that needs a
partner, and the emptiest ones are the partners that any piece fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.piece_ids import PieceEncoder, cuts_byte_level, library_encoder
from tickwise.llm.text import cut_lineage, free_name, once_per_worker

# Pieces packed by one task, and groups merged into one in each round.
GROUP_ITEMS = 10_000
MERGED_GROUPS = 16


def cut_documents(documents: DataFrame, model: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of ``documents`` (doc_id, text), cut into pieces of at most ``capacity``.

    ``model`` is the JSON text of a byte-level model. Every document ends with
    ``end_id``; null texts count as empty. Only longer documents are cut, into
    full pieces after a first one that takes the remainder. Returns ``doc_id``,
    ``piece`` from 0, ``start`` (the document's ids before it), ``length`` and
    ``ids`` (binary, little-endian unsigned 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker("byte_level", model, lambda: PieceEncoder(library_encoder(model), cuts_byte_level))
        for batch in batches:
            at = 0
            for ids, sizes in encoder.encode(batch.column("text")):
                names = batch.column("doc_id").slice(at, len(sizes))
                at += len(sizes)
                yield _pieces(names, np.insert(ids, np.cumsum(sizes), end_id), sizes + 1, capacity)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _pieces(names: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The first piece is shorter by what is missing to a whole number of pieces.
    missing = (counts * capacity - sizes)[document]
    start = np.maximum(piece * capacity - missing, 0)
    length = np.where(piece == 0, capacity - missing, capacity)
    borders = np.append((np.cumsum(sizes) - sizes)[document] + start, len(ids)) * 4
    held = pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
    columns = [names.take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and how full each bin is; items go from the largest down to the fullest bin that takes them."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(used)
            used.append(0)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += size
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets, np.array(used, np.int64)


def _passed_on(used: np.ndarray, capacity: int) -> np.ndarray:
    """The bins that the next round may still fill: not full, and among the emptiest."""
    emptiest = np.argsort(used, kind="stable")[: MERGED_GROUPS + 1]
    return emptiest[used[emptiest] < capacity]


def pack(pieces: DataFrame, capacity: int, size: str = "length") -> DataFrame:
    """``pieces`` with a ``sequence_id`` and their ``offset`` in it; sequences hold at most ``capacity``, without gaps.

    ``size`` names a column of whole numbers from 1 to ``capacity``. Other
    columns stay as they are; if some have the names of the new ones, the new
    ones get an underscore. An empty table gives an empty table.
    """
    row, group, bin_id = (free_name(pieces, c) for c in ("row", "group", "bin"))
    sequence, offset = free_name(pieces, "sequence_id"), free_name(pieces, "offset")
    # Kept, so that the numbers of its rows stay the same in every later pass.
    numbered = cut_lineage(pieces.withColumn(row, F.monotonically_increasing_id()))
    groups = max(1, math.ceil(numbered.count() / GROUP_ITEMS))
    items = numbered.select(F.col(row).alias("row"), F.col(size).cast("long").alias("size"), F.pmod(F.xxhash64(row), F.lit(groups)).alias("group"))

    def first(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        bins, offsets, used = best_fit(table["size"].to_numpy(), capacity)
        is_open = np.zeros(len(used), bool)
        is_open[_passed_on(used, capacity)] = True
        number = table["group"][0].as_py() << 32
        return pa.table({"row": table["row"], "group": table["group"], "bin": number + bins, "offset": offsets, "used": used[bins], "open": is_open[bins]})

    placed = cut_lineage(items.groupBy("group").applyInArrow(first, "row bigint, group bigint, bin bigint, offset bigint, used bigint, open boolean"))
    moved = _merge(placed.where(F.col("open") & (F.col("offset") == 0)).select("group", "bin", "used"), groups, capacity)
    found = placed.select(F.col("row").alias(row), F.col("bin").alias(bin_id), F.col("offset").alias("_at")).join(
        moved.select(F.col("bin").alias(bin_id), "into", "shift"), bin_id, "left"
    ).select(row, F.coalesce("into", bin_id).alias(sequence), (F.col("_at") + F.coalesce("shift", F.lit(0))).alias(offset))
    return numbered.join(found, row).drop(row)


def _merge(bins: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Pack open ``bins`` (group, bin, used) into each other, round by round; returns ``bin``, ``into`` and ``shift``."""
    kinds = "group bigint, used bigint, parts array<struct<bin: bigint, shift: bigint>>, open boolean"
    part = pa.list_(pa.struct([("bin", pa.int64()), ("shift", pa.int64())]))

    def again(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["parts"][0]["bin"])
        places, offsets, used = best_fit(np.array([r["used"] for r in rows]), capacity)
        parts: list[list[dict]] = [[] for _ in used]
        for r, place, at in zip(rows, places.tolist(), offsets.tolist()):
            parts[place] += [{"bin": p["bin"], "shift": p["shift"] + at} for p in r["parts"]]
        is_open = np.zeros(len(used), bool)
        is_open[_passed_on(used, capacity)] = True
        return pa.table({"group": pa.array([rows[0]["group"]] * len(used), pa.int64()), "used": used, "parts": pa.array(parts, part), "open": is_open})

    left = bins.select("group", "used", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("parts"), F.lit(True).alias("open"))
    done = []
    while groups > 1:
        groups = math.ceil(groups / MERGED_GROUPS)
        merged = left.withColumn("group", F.floor(F.col("group") / MERGED_GROUPS)).groupBy("group").applyInArrow(again, kinds)
        merged = cut_lineage(merged)
        done.append(merged.where(~F.col("open")))
        left = merged.where("open")
    for earlier in done:
        left = left.unionAll(earlier)
    return left.select(F.explode("parts").alias("part"), F.col("parts")[0]["bin"].alias("into")).select("part.bin", "into", "part.shift")


def sequences(packed: DataFrame, sequence: str = "sequence_id", offset: str = "offset") -> DataFrame:
    """The ids of whole sequences, as binary like those of ``cut_documents``, from packed pieces with their ``ids``."""
    inside = F.array_sort(F.collect_list(F.struct(offset, "ids")))
    joined = F.aggregate(inside, F.lit("").cast("binary"), lambda held, piece: F.concat(held, piece["ids"]))
    return packed.groupBy(sequence).agg(joined.alias("ids"))
