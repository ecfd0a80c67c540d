"""Fill-in-the-middle: texts cut into prefix, middle and suffix and rearranged, so that a model learns to fill gaps.

A text is laid out in fixed blocks. A Fenwick tree over them holds how many
units (characters, or matches of a pattern) and code points each has, so the
block of any cut is found by descending the tree, and only that block is
searched for the exact place.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1024
# Marks before prefix, suffix and middle. Texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = "struct<units: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


class BlockCounts:
    """Units and code points of a UTF-8 text by block, as Fenwick trees."""

    def __init__(self, content: bytes, unit: re.Pattern | None = None):
        held = np.frombuffer(content, np.uint8)
        self.points = (held & 0xC0) != 0x80
        self.starts = self.points
        if unit:
            self.starts = np.zeros(len(held), bool)
            self.starts[np.flatnonzero(self.points)[[m.start() for m in unit.finditer(content.decode()) if m.end() > m.start()]]] = True
        self.size = len(held)
        self.units, self.chars = self._tree(self.starts), self._tree(self.points)
        self.total = int(np.count_nonzero(self.starts))

    def _tree(self, marks: np.ndarray) -> list[int]:
        """Node i holds the marks of the ``i & -i`` blocks up to block i, counted from 1."""
        if not len(marks):
            return [0]
        upto = np.append(0, np.cumsum(np.add.reduceat(marks, np.arange(0, len(marks), BLOCK_BYTES), dtype=np.int64)))
        node = np.arange(len(upto))
        return (upto - upto[node - (node & -node)]).tolist()

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``unit``, from 0; at or past the last unit's end, those of the whole text."""
        block = chars = 0
        step = 1 << (len(self.units).bit_length() - 1)
        while step:
            if block + step < len(self.units) and self.units[block + step] <= unit:
                block += step
                unit -= self.units[block]
                chars += self.chars[block]
            step >>= 1
        first = block * BLOCK_BYTES
        if first >= self.size:
            return self.size, chars
        at = int(np.flatnonzero(self.starts[first : first + BLOCK_BYTES])[unit])
        return first + at, chars + int(np.count_nonzero(self.points[first : first + at]))


def draws(key: Column | str, seed: int) -> Column:
    """Four whole numbers below 2**32 for each key: the first 32 hex digits of the SHA-256 of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def rearranged(text: str | None, drawn: list[int], changed: int, suffix_first: int, unit: re.Pattern | None = None) -> tuple:
    """Units, form, code points of prefix and middle, and output of one text (see ``fill_in_middle``)."""
    text = text or ""
    content = text.encode()
    counts = BlockCounts(content, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or drawn[2] % 100 >= changed:
        return counts.total, "plain", None, None, text
    first, second = sorted(d % (counts.total + 1) for d in drawn[:2])
    (a, a_chars), (b, b_chars) = counts.cut(first), counts.cut(second)
    prefix, middle, suffix = (part.decode() for part in (content[:a], content[a:b], content[b:]))
    if drawn[3] % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return counts.total, form, a_chars, b_chars - a_chars, output


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, changed: int = 90, suffix_first: int = 20, unit: str | None = None) -> DataFrame:
    """Rearrange ``changed`` percent of the texts, ``suffix_first`` percent of those with the suffix in front.

    Both cuts fall between units: characters, or matches of the pattern
    ``unit``; what follows a match up to the next belongs to it, and what
    precedes the first belongs to the prefix unless both cuts are at 0. The
    same key and seed always cut alike. Empty and null texts and texts that
    hold a mark stay plain. Returns ``key``, ``units``, ``form`` (plain, psm
    or spm), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    """
    pattern = re.compile(unit) if unit else None
    kinds = pa.struct([("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
    names = [f.name for f in kinds]

    def batch(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        made = (rearranged(t.as_py(), d, changed, suffix_first, pattern) for t, d in zip(texts, drawn.to_pylist()))
        return pa.array([dict(zip(names, row)) for row in made], kinds)

    # A null key draws like the text "null".
    drawn = draws(F.coalesce(F.col(key).cast("string"), F.lit("null")), seed)
    return documents.select(key, F.arrow_udf(batch, FORMS)(F.col(text), drawn).alias("made")).select(key, "made.*")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an ``output`` of this ``form`` was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, F.lit(len(first) + 1), F.char_length(output))
        head = F.substring_index(body, second, 1)
        rest = F.substring(body, F.char_length(head) + len(second) + 1, F.char_length(body))
        tail = F.substring_index(rest, MIDDLE, 1)
        return head, tail, F.substring(rest, F.char_length(tail) + len(MIDDLE) + 1, F.char_length(rest))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix_2, prefix_2, middle_2 = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(prefix_2, middle_2, suffix_2)).otherwise(output)
