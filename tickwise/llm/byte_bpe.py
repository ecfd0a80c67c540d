"""Byte-level BPE encoding and decoding from a file of token ranks.

A text is cut by a split pattern; in each piece, the leftmost neighbouring
pair of least rank is merged until no pair has a rank. A segment tree over the
piece's byte positions keeps that pair at its root, and a merge updates only
the leaves of its live neighbours. Pieces of similar length are merged side by
side, one numpy step for all of them, and each distinct piece only once per
task as long as it stays in a bounded cache.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern the rank files were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces remembered by a task, and pieces of text cut before they are encoded.
CACHED_PIECES = 500_000
PIECES_AT_ONCE = 200_000
# Texts whose ids, or whose decoded bytes, a task holds at once.
TEXTS_AT_ONCE = 250
_NONE = np.int64(1) << 62


class ByteBPE:
    """Encoder and decoder over a mapping of token bytes to ranks; the rank is the token id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.find = regex.compile(split).findall
        self.tokens = {i: t for t, i in ranks.items()}
        self.cache: dict[str, bytes] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank)
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        pairs.sort()
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token made of each pair, or ``_NONE``."""
        if not len(self.pairs):
            return np.full(len(left), _NONE)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pieces of 2 or more bytes, all merged side by side; ids take 4 bytes each."""
        rows, sizes = len(pieces), np.array([len(p) for p in pieces])
        width = 1 << int(sizes.max() - 1).bit_length()
        spots = np.arange(width)
        filled = spots < sizes[:, None]
        ids = np.full((rows, width), -1, np.int64)
        ids[filled] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(spots + 1 < sizes[:, None], spots + 1, -1)
        before = np.broadcast_to(spots - 1, ids.shape).copy()
        # Leaves hold rank and position in one number, so the least one is the leftmost pair of least rank.
        bits = width.bit_length()
        tree = np.full((rows, 2 * width), _NONE)
        pair = np.full(ids.shape, _NONE)
        both = np.zeros(ids.shape, bool)
        both[:, :-1] = filled[:, 1:]
        pair[both] = self._rank(ids[both], ids[:, 1:][both[:, :-1]])
        tree[:, width:] = np.where(pair < _NONE, pair << bits | spots, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            top = tree[live, 1]
            at = top & ((1 << bits) - 1)
            gone = after[live, at]
            follower = after[live, gone]
            ids[live, at] = top >> bits
            ids[live, gone] = -1
            after[live, at] = follower
            has = follower >= 0
            before[live[has], follower[has]] = at[has]
            self._update(tree, live, gone, np.full(len(live), _NONE), width)
            right = np.where(has, self._rank(ids[live, at], np.where(has, ids[live, follower], -1)), _NONE)
            self._update(tree, live, at, np.where(right < _NONE, right << bits | at, _NONE), width)
            left = before[live, at]
            has = left >= 0
            some, spot = live[has], left[has]
            rank = self._rank(ids[some, spot], ids[some, at[has]])
            self._update(tree, some, spot, np.where(rank < _NONE, rank << bits | spot, _NONE), width)
            live = live[tree[live, 1] < _NONE]
        kept = ids >= 0
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        flat = ids[kept].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaves: np.ndarray, values: np.ndarray, width: int) -> None:
        """Set one leaf in each row's tree and its ancestors."""
        node = leaves + width
        tree[rows, node] = values
        while width > 1:
            values = np.minimum(values, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = values
            width //= 2

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces into the cache, in groups of like length and bounded size."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(raw)
            if whole is None:
                groups.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
            else:
                self.cache[piece] = np.int32(whole).tobytes()
        for bits, group in groups.items():
            step = max(1, (1 << 17) >> bits)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.cache.update(zip((p for p, _ in part), self.merge([raw for _, raw in part])))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of whole texts, 4 bytes each; null counts as empty. Special tokens are ordinary text."""
        start = 0
        while start < len(texts):
            pieces, held = [], 0
            while start < len(texts) and held < PIECES_AT_ONCE:
                pieces.append(self.find(texts[start] or ""))
                held += len(pieces[-1])
                start += 1
            new = set().union(*pieces).difference(self.cache)
            if len(self.cache) + len(new) > CACHED_PIECES:
                self.cache.clear()
                new = set().union(*pieces)
            self._learn(new)
            for found in pieces:
                yield b"".join(map(self.cache.__getitem__, found))


def _parts(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow batches in parts of a few texts, so that memory does not grow with Spark's batches."""
    for batch in column:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encoder(ranks: dict[bytes, int], split: str = SPLIT) -> Callable[[Column | str], Column]:
    """Column expression giving the token ids of whole texts as array<int>."""

    def batches(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBPE(ranks, split)
        for texts in _parts(column):
            ids = list(bpe.encode(texts.to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(batches, "array<int>")


def decoder(ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """Column expression giving the bytes that token ids stand for; null ids give null, unknown ids an error."""

    def batches(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = max(ranks.values(), default=-1) + 1
        tokens = [None] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for ids in _parts(column):
            # Only this part's ids are looked up; ``values`` would be those of the whole batch.
            starts = pc.subtract(ids.offsets, ids.offsets[0])
            spelled = pa.ListArray.from_arrays(starts, tokens.take(ids.flatten()), mask=ids.is_null())
            yield pc.binary_join(spelled, b"")

    return F.arrow_udf(batches, "binary")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file, as the driver sees it, with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
