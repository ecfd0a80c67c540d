"""Benchmark passages found in documents with winnowed fingerprints.

A window is 13 consecutive words of a benchmark item. Every 7-word gram is
hashed, and of each 7 neighbouring grams the least hash is kept as a
fingerprint; both sides keep the same one inside a shared window, so every
window that occurs is met by a common fingerprint. Around each met fingerprint
the windows are compared word for word. Items shorter than a window are one
window each, met by the hash of all their words.

Documents are read once per block of benchmark items and never shuffled; a
block's fingerprints travel to the tasks and are bounded by ``block_words``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage, free_name

WINDOW = 13
GRAM = 7
# Letters, digits and everything outside ASCII, in UTF-8 bytes after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FINDINGS = "struct<n_words: bigint, n_hit: bigint, hits: binary, items: array<string>>"
FINDINGS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.binary()), ("items", pa.list_(pa.string()))])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` word codes."""
    count = max(len(codes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _BASE + codes[i : i + count]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the least hash (the rightmost on ties) in each run of ``width`` hashes."""
    runs = len(hashes) - width + 1
    if runs < 1:
        return np.empty(0, np.int64)
    least = hashes[width - 1 : width - 1 + runs].copy()
    at = np.arange(width - 1, width - 1 + runs)
    for back in range(1, width):
        other = hashes[width - 1 - back : width - 1 - back + runs]
        lower = other < least
        least[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + width - 1 - back
    return np.unique(at)


@dataclass(frozen=True)
class ItemBlock:
    """Windows of some benchmark items: ``items[n]`` maps each window of n words to the items holding it."""

    codes: dict[bytes, int]
    prints: np.ndarray
    short: dict[int, np.ndarray]
    items: dict[int, dict[bytes, frozenset[str]]]

    @staticmethod
    def of(rows: list[tuple[str, str | None]]) -> ItemBlock:
        texts = [(item, words_of(text)) for item, text in rows]
        codes = {w: xxhash.xxh64_intdigest(w) | 1 for _, words in texts for w in words}
        prints, short, items = [], {}, {}
        for item, words in texts:
            n = min(len(words), WINDOW)
            if not n:
                continue
            coded = np.array([codes[w] for w in words], np.uint64)
            if n == WINDOW:
                hashes = gram_hashes(coded, GRAM)
                prints.append(hashes[winnow(hashes, WINDOW - GRAM + 1)])
            else:
                short.setdefault(n, []).append(gram_hashes(coded, n))
            holders = items.setdefault(n, {})
            for i in range(len(words) - n + 1):
                holders.setdefault(b" ".join(words[i : i + n]), set()).add(item)
        return ItemBlock(
            codes, np.unique(np.concatenate(prints or [np.empty(0, np.uint64)])),
            {n: np.unique(np.concatenate(h)) for n, h in short.items()},
            {n: {w: frozenset(i) for w, i in held.items()} for n, held in items.items()},
        )

    def search(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Items with a window among ``words``; marks the words inside those windows in ``hit``."""
        found: set[str] = set()
        code = self.codes.get
        coded = np.fromiter((code(w, 0) for w in words), np.uint64, len(words))
        starts: dict[int, np.ndarray] = {}
        if len(self.prints) and len(words) >= WINDOW:
            hashes = gram_hashes(coded, GRAM)
            kept = winnow(hashes, WINDOW - GRAM + 1)
            met = kept[_among(hashes[kept], self.prints)]
            around = (met[:, None] - np.arange(WINDOW - GRAM + 1)).ravel()
            starts[WINDOW] = np.unique(around[(around >= 0) & (around <= len(words) - WINDOW)])
        for n, hashes in self.short.items():
            starts[n] = np.flatnonzero(_among(gram_hashes(coded, n), hashes))
        for n, places in starts.items():
            holders = self.items[n]
            for i in places.tolist():
                items = holders.get(b" ".join(words[i : i + n]))
                if items:
                    hit[i : i + n] = True
                    found |= items
        return found


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of about ``block_words`` words, read one partition at a time; an empty table is one empty block."""
    block, size, any_block = [], 0, False
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null").toLocalIterator():
        block.append((item, text))
        size += len(text or "") // 5 + 1
        if size >= block_words:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def _search(block: Broadcast) -> Callable[[Column, Column], Column]:
    """Column expression adding one block's findings to those of earlier blocks."""

    def batches(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in columns:
            yield pa.array([_found(block.value, t, e) for t, e in zip(texts.to_pylist(), earlier.to_pylist())], FINDINGS_ARROW)

    return F.arrow_udf(batches, FINDINGS)


def _found(block: ItemBlock, text: str | None, earlier: dict | None) -> dict:
    words = words_of(text)
    hit = np.zeros(len(words), bool)
    if earlier and earlier["hits"]:
        hit |= np.unpackbits(np.frombuffer(earlier["hits"], np.uint8), count=len(words)).astype(bool)
    items = block.search(words, hit) | set(earlier["items"] if earlier else ())
    n_hit = int(hit.sum())
    return {"n_words": len(words), "n_hit": n_hit, "hits": np.packbits(hit).tobytes() if n_hit else None, "items": sorted(items)}


def find_contamination(documents: DataFrame, benchmark: DataFrame, into: str = "shared", block_words: int = 250_000) -> DataFrame:
    """``documents`` with a struct column ``into`` telling what they share with the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words inside an occurring window),
    ``hits`` (those words as packed bits, null if none) and ``items`` (ids as
    text, sorted as text). Null and empty texts have no words; benchmark items
    without an id or words take no part. A task holds the windows of one block
    of ``block_words`` benchmark words, about 100 MB; each further block costs
    one more pass over the documents.
    """
    context = documents.sparkSession.sparkContext
    found = documents.withColumn(into, F.lit(None).cast(FINDINGS))
    for i, block in enumerate(item_blocks(benchmark, block_words)):
        found = cut_lineage(found) if i else found
        found = found.withColumn(into, _search(context.broadcast(ItemBlock.of(block)))(found["text"], found[f"`{into}`"]))
    return found


def is_contaminated(shared: str, one_in: int = 20) -> Column:
    """Whether some word is hit and at least one word in ``one_in`` is."""
    return (F.col(f"{shared}.n_hit") > 0) & (F.col(f"{shared}.n_hit") * one_in >= F.col(f"{shared}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with all their columns."""
    shared = free_name(documents, "shared")
    return find_contamination(documents, benchmark, shared).where(~is_contaminated(shared)).drop(shared)
