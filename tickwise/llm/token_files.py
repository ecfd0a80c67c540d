"""Token id files: documents tokenised in id order and packed with Simple-8b.

A file holds whole documents. Its ids are cut into blocks of 1,024; a block is
a run of 64-bit words, each with a 4-bit selector and as many ids of one width
as fit 60 bits. An id too wide for its neighbours escapes to a word of fewer,
wider ids, at most 60 bits for one alone. Blocks start at word borders listed
in the header, so any block decodes alone and all of them side by side.

Layout (little endian): magic, document count, id count, block count; then per
document its id, a null flag and its number of ids; the first word of each
block; the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.piece_ids import PieceEncoder, cuts_words, library_encoder
from tickwise.llm.text import cut_lineage, once_per_worker

MAGIC = 0x3130423853  # "S8B01"
BLOCK = 1024
# Ids per word and bits per id for selectors 0 to 13.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# A file is closed once it holds so many ids; the last texts encoded together may take it to about three times that.
FILE_IDS = 2_000_000
# Ids packed side by side, a whole number of blocks.
PACKED_IDS = 512 * BLOCK
READ_DOCUMENTS = 500


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words holding non-negative ``ids`` below 2**60, and the first word of each block."""
    n = len(ids)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    left = BLOCK - np.arange(n) % BLOCK
    left = np.minimum(left, n - np.arange(n))
    widest = {1: np.concatenate([bits, np.zeros(64, np.uint8)])}
    for size in (1, 2, 4, 8, 16):
        known = widest[size]
        widest[2 * size] = np.maximum(known, np.concatenate([known[size:], np.zeros(size, np.uint8)]))
    selector = np.full(n, len(COUNTS) - 1, np.uint8)
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        half = widest[1 << (count.bit_length() - 1)]
        shift = count - (1 << (count.bit_length() - 1))
        fits = (np.maximum(half[:n], half[shift : shift + n]) <= WIDTHS[s]) & (left >= count)
        selector[fits] = s
    starts = np.zeros(n, bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        starts[at] = True
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    values = ids.astype(np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            words[rows] |= values[first[rows] + i] << np.uint64(i * WIDTHS[s])
    return words, np.searchsorted(first, np.arange(0, n, BLOCK)).astype(np.int64)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids held by whole blocks of ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.int64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s]):
            ids[starts[rows] + i] = ((words[rows] >> np.uint64(i * WIDTHS[s])) & mask).astype(np.int64)
    return ids


def to_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file's content."""
    packed = [pack(ids[i : i + PACKED_IDS]) for i in range(0, max(1, len(ids)), PACKED_IDS)]
    before = np.cumsum([0, *(len(w) for w, _ in packed)])
    words = np.concatenate([w for w, _ in packed])
    blocks = np.concatenate([b + n for (_, b), n in zip(packed, before)])
    header = np.array([MAGIC, len(doc_ids), len(ids), len(blocks)], "<i8")
    names = np.array([d or 0 for d in doc_ids], "<i8")
    nulls = np.array([d is None for d in doc_ids], "<i8")
    return b"".join(a.astype("<u8" if a is words else "<i8").tobytes() for a in (header, names, nulls, np.array(lengths, "<i8"), blocks, words))


def from_bytes(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, numbers of ids and all ids of a file."""
    whole = np.frombuffer(content, "<i8")
    magic, n_docs, n_ids, n_blocks = whole[:4].tolist()
    if magic != MAGIC:
        raise ValueError("not a token id file")
    names, nulls, lengths = whole[4 : 4 + 3 * n_docs].reshape(3, n_docs)
    ids = unpack(whole[4 + 3 * n_docs + n_blocks :].view("<u8"))
    if len(ids) != n_ids:
        raise ValueError("a token id file is cut short")
    return [None if gone else d for d, gone in zip(names.tolist(), nulls.tolist())], lengths, ids


def write_token_files(documents: DataFrame, model: str, folder: str, end_id: int = 1) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) in ascending doc_id order into files under ``folder``.

    ``folder`` is a URI every executor can write to, ``model`` the JSON text of a
    tokenizer that drops white space and takes lower case. Each document ends with ``end_id``. Returns one row per file:
    ``name``, ``start`` (ids in earlier files) and ``n_ids``. A task that runs
    again writes the same files under the same names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker("words", model, lambda: PieceEncoder(library_encoder(model, words_only=True), cuts_words, lower_ascii=True))
        context = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        names: list[int | None] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        files = 0

        def flush() -> pa.RecordBatch:
            nonlocal files
            ids = np.concatenate(held)
            name = f"ids-{context.partitionId():06d}-{files:05d}.s8b"
            attempt = f"{root}/_{name}.{context.taskAttemptId()}"
            with store.open_output_stream(attempt) as out:
                out.write(to_bytes(names, lengths, ids))
            store.move(attempt, f"{root}/{name}")
            files += 1
            names.clear(), lengths.clear(), held.clear()
            return pa.RecordBatch.from_pydict({"name": [name], "n_ids": [len(ids)]})

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            at = 0
            for ids, sizes in encoder.encode(batch.column("text")):
                names += doc_ids[at : at + len(sizes)]
                at += len(sizes)
                lengths += (sizes + 1).tolist()
                held.append(np.insert(ids, np.cumsum(sizes), end_id))
                if sum(map(len, held)) >= FILE_IDS:
                    yield flush()
        if names:
            yield flush()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = cut_lineage(ordered.mapInArrow(write, "name string, n_ids bigint"))
    # One row per file, so running totals over all of them stay small.
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids of all documents before) and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers, which other
    Spark functions take as it is and numpy reads with ``frombuffer``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as content:
                    names, lengths, ids = from_bytes(content.read())
                ends = np.cumsum(lengths)
                borders = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
                held = pa.Array.from_buffers(pa.binary(), len(names), [None, borders, pa.py_buffer(ids.astype("<u4"))])
                documents = pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + ends - lengths), held], ["doc_id", "start", "ids"]
                )
                for i in range(0, len(names), READ_DOCUMENTS):
                    yield documents.slice(i, READ_DOCUMENTS)

    # Names are few bytes for much work; with a stated number, adaptive execution leaves them apart.
    spread = files.repartition(max(1, files.count()), "name")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
