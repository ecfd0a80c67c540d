"""Bigram language model kept in a log-frequency Bloom filter.

Word and bigram counts come from all training texts, and every one of them is
kept. Counts are rounded down to a scale that is exact up to 11 and then grows
by a twelfth per level; an n-gram is stored once for each level up to its own,
so a binary search of membership probes reads its count back.

The filter is split into segments by the n-grams' hashes. Their number grows
with the texts and each is as large as its n-grams need, so a task holds one
segment of bounded size whatever the corpus. Texts are scored in runs: a run
sends its distinct n-grams to their segments and gets their levels back. The
most frequent words also travel as an exact table.

A word's probability after another mixes its share of the bigrams that start
with the other word with its overall probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage
from tickwise.session import scratch_folder

END = 0x9E3779B97F4A7C15
# Least number of filter segments.
SEGMENTS = 256
PROBES = 4
# Inserted levels per filter bit at the wanted error rate (about one in a hundred).
LOAD = 0.1
WORD, BIGRAM = 1, 2
# Tokens counted or scored side by side in a task.
TOKENS_AT_ONCE = 2_000_000
# What is kept of a run: its documents and their numbers of tokens, its distinct words, and each token's place among them.
RUN_TOKENS = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("places", pa.binary())])
_KINDS = np.arange(4, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _scale() -> np.ndarray:
    values = [1]
    while values[-1] < 1 << 62:
        values.append(max(values[-1] + 1, values[-1] * 13 // 12))
    return np.array(values, np.int64)


SCALE = _scale()


def level_of(counts: np.ndarray) -> np.ndarray:
    """Level of each positive count, from 1."""
    return np.searchsorted(SCALE, counts, side="right")


def codes_of(text: str | None) -> np.ndarray:
    """XXH64 of each word (no ASCII white space, A-Z in lower case), then the end code."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(out, np.uint64(END))


def bigram_keys(codes: np.ndarray) -> np.ndarray:
    """Upper halves of the codes of each word and the one before it; a text starts after an end."""
    short = codes >> np.uint64(32)
    return np.concatenate([short[-1:], short[:-1]]) << np.uint64(32) | short


def _mixed(keys: np.ndarray, kind: int, level: np.ndarray | int) -> np.ndarray:
    x = keys + np.atleast_1d(level).astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + _KINDS[kind]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _placed(keys: np.ndarray, kind: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each n-gram and the 32 bits that stand for it there."""
    hashed = _mixed(keys, kind, 0)
    return ((hashed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), hashed.astype(np.uint32)


def _bits(grams: np.ndarray, level: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Bit positions of one membership inside a segment of ``size`` bits, a power of two."""
    hashed = _mixed(grams.astype(np.uint64), 0, level)
    step = hashed >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((hashed + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


def _filled(grams: np.ndarray, levels: np.ndarray) -> bytes:
    """A segment that holds each of ``grams`` at all levels up to its own."""
    size = 1 << max(6, math.ceil(math.log2(max(levels.sum(), 1) / LOAD)))
    held = np.zeros(size, bool)
    level = 1
    while len(grams):
        for bit in _bits(grams, np.array(level), size):
            held[bit] = True
        stay = levels > level
        grams, levels, level = grams[stay], levels[stay], level + 1
    return np.packbits(held, bitorder="little").tobytes()


def _levels(segment: bytes, grams: np.ndarray) -> np.ndarray:
    """Levels read back from a segment; 0 for n-grams that are not in it."""
    bits = np.frombuffer(segment, np.uint8)

    def has(rows: np.ndarray, level: np.ndarray) -> np.ndarray:
        found = np.ones(len(rows), bool)
        for bit in _bits(grams[rows], level, len(bits) * 8):
            found &= bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
        return found

    low = np.zeros(len(grams), np.int64)
    high = np.zeros(len(grams), np.int64)
    rows = np.arange(len(grams))
    rows = rows[has(rows, np.ones(len(rows), np.int64))]
    low[rows] = 1
    # Double the step while the next level is a member, then halve it.
    rising, jump = rows, 1
    while len(rising):
        ahead = np.minimum(low[rising] + jump, len(SCALE))
        there = has(rising, ahead) & (ahead > low[rising])
        low[rising[there]] = ahead[there]
        high[rising[~there]] = np.maximum(ahead[~there], low[rising[~there]] + 1)
        rising, jump = rising[there], jump * 2
    open_rows = rows[high[rows] - low[rows] > 1]
    while len(open_rows):
        middle = (low[open_rows] + high[open_rows]) // 2
        there = has(open_rows, middle)
        low[open_rows[there]] = middle[there]
        high[open_rows[~there]] = middle[~there]
        open_rows = open_rows[high[open_rows] - low[open_rows] > 1]
    return low


def _counts(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, SCALE[np.maximum(levels, 1) - 1], 0)


@dataclass(frozen=True)
class WordTable:
    """Exact counts of the most frequent words, and what turns counts into probabilities."""

    codes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    trust: float

    def frequent(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which codes are in the exact table, and their counts there."""
        if not len(self.codes):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return known, np.where(known, self.counts[at], 0)

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, whatever comes before."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def log10(self, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """log10 probability of each token, given its count and that of its bigram; the last one comes before the first."""
        earlier = np.concatenate([counts[-1:], counts[:-1]])
        share = np.minimum(pairs, earlier) / np.maximum(earlier, 1)
        trust = np.where(earlier > 0, self.trust, 0)
        return np.log10(trust * share + (1 - trust) * self.alone(counts))


@dataclass(frozen=True)
class BigramModel:
    """Filter segments (``segment``, ``bits``), their number, and the table of frequent words."""

    segments: DataFrame
    parts: int
    table: WordTable

    @property
    def tokens(self) -> int:
        return self.table.tokens

    @property
    def distinct(self) -> int:
        return self.table.distinct

    def stored(self, keys: np.ndarray, kind: int) -> np.ndarray:
        """Counts of a few n-grams read back from their segments, rounded down; 0 for those not in the filter."""
        places, grams = _placed(keys, kind, self.parts)
        levels = np.zeros(len(keys), np.int64)
        for row in self.segments.where(F.col("segment").isin(np.unique(places).tolist())).toLocalIterator():
            levels[places == row.segment] = _levels(row.bits, grams[places == row.segment])
        return _counts(levels)

    def log10(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before; which are in the exact table, and their counts."""
        known, counts = self.table.frequent(codes)
        counts = np.where(known, counts, self.stored(codes, WORD))
        return self.table.log10(counts, self.stored(bigram_keys(codes), BIGRAM)), known, counts


def _runs(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word codes of texts side by side, about ``TOKENS_AT_ONCE`` at a time, with the first text's position."""
    codes, held, start = [], 0, 0
    for i, text in enumerate(texts):
        codes.append(codes_of(text))
        held += len(codes[-1])
        if held >= TOKENS_AT_ONCE:
            yield start, codes
            codes, held, start = [], 0, i + 1
    if codes:
        yield start, codes


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for the part of ``values`` between each two neighbouring ``ends``."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _squeezed(places: np.ndarray) -> bytes:
    """Small whole numbers, compressed byte by byte: the first bytes of all, then the second ones, and so on."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unsqueezed(content: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(content, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _by_frequency(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, the most frequent first, and the place of each token's code among them."""
    words, at, counts = np.unique(codes, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return words[order], rank[at]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts)


def counted_run(codes: np.ndarray, parts: int) -> pa.RecordBatch:
    """N-grams of a run of tokens with their counts, one row for each segment that gets any."""
    found = []
    for kind, keys in ((WORD, codes), (BIGRAM, bigram_keys(codes))):
        keys, n = np.unique(keys, return_counts=True)
        places, grams = _placed(keys, kind, parts)
        order = np.argsort(places, kind="stable")
        found.append((places[order], (keys if kind == WORD else grams)[order], n[order].astype(np.uint32)))
    hit = np.union1d(found[0][0], found[1][0])
    columns = [pa.array(hit)]
    for places, grams, n in found:
        ends = np.append(np.searchsorted(places, hit), len(places))
        columns += [_packed(grams, ends), _packed(n, ends)]
    return pa.RecordBatch.from_arrays(columns, ["segment", "words", "word_n", "pairs", "pair_n"])


def count_ngrams(texts: DataFrame, parts: int) -> DataFrame:
    """Filter segments of the column ``text``, each with the exact counts of its words (``codes``, ``counts``)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _runs(batch.column("text").to_pylist()):
                yield counted_run(np.concatenate(codes), parts)

    def build(group: pa.Table) -> pa.Table:
        words, counts = _summed(_joined(group["words"], np.uint64), _joined(group["word_n"], np.uint32))
        pairs, pair_counts = _summed(_joined(group["pairs"], np.uint32), _joined(group["pair_n"], np.uint32))
        grams = np.concatenate([_placed(words, WORD, parts)[1], pairs])
        bits = _filled(grams, level_of(np.concatenate([counts, pair_counts])))
        return pa.table({
            "segment": group["segment"][:1], "bits": pa.array([bits], pa.binary()),
            "codes": pa.array([words.view(np.int64)], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64())),
        })

    counted = texts.select("text").mapInArrow(partial, "segment int, words binary, word_n binary, pairs binary, pair_n binary")
    return counted.groupBy("segment").applyInArrow(build, "segment int, bits binary, codes array<bigint>, counts array<bigint>")


def fit_bigrams(texts: DataFrame, filter_bytes: int = 1 << 22, frequent_words: int = 200_000, trust: float = 0.6) -> tuple[BigramModel, DataFrame]:
    """The model of all ``texts`` (column ``text``) and the exact word counts (``code``, ``n``).

    ``filter_bytes`` is about the most that one segment of the filter takes; more
    texts get more segments. ``frequent_words`` bounds what is sent to the driver
    and all workers. ``trust`` is the weight of bigrams.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A bigram takes about four bytes of text or more.
    parts = max(SEGMENTS, math.ceil(size / 4 / (filter_bytes * 8 * LOAD)))
    segments = cut_lineage(count_ngrams(texts, parts))
    words = segments.select(F.explode(F.arrays_zip("codes", "counts")).alias("word")).select(F.col("word.codes").alias("code"), F.col("word.counts").alias("n"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "code").limit(frequent_words).toArrow()
    codes, counts = top["code"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(codes)
    return BigramModel(segments.select("segment", "bits"), parts, WordTable(codes[order], counts[order], tokens, distinct, trust)), words


def _asked(words: np.ndarray, at: np.ndarray, known: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a run of tokens ``words[at]`` asks the filter: segments, n-grams, their order by segment, and each token's bigram.

    The distinct bigrams come first, then the words that are not ``known``.
    """
    pairs, places = np.unique(bigram_keys(words[at]), return_inverse=True)
    segments, grams = map(np.concatenate, zip(_placed(pairs, BIGRAM, parts), _placed(words[~known], WORD, parts)))
    return segments, grams, np.argsort(segments, kind="stable"), places


def score_texts(documents: DataFrame, model: BigramModel, words: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with token counts, exact unigram and model log10 probabilities.

    Tokens outside the model's exact table are looked up in ``words`` by a
    join; frequent words never take part in it, so no key is hot. Null and
    empty texts hold one token, the end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model.table))
    parts, total = model.parts, model.tokens + 0.5 * (model.distinct + 1)
    # A run's tokens wait in the shared folder, one file per task; only n-grams and their levels are shuffled.
    folder = scratch_folder(documents.sparkSession, "tokens")
    asks = "segment int, run bigint, grams binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm = WordTable(**shared.value)
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        attempt, run = f"{root}/_{task.taskAttemptId()}", task.partitionId() << 32
        with store.open_output_stream(attempt) as out, pa.ipc.new_file(out, RUN_TOKENS) as tokens:
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for start, codes in _runs(batch.column("text").to_pylist()):
                    words, at = _by_frequency(np.concatenate(codes))
                    own = [[doc_ids[start : start + len(codes)].to_pylist()], [list(map(len, codes))], [words.tobytes()], [_squeezed(at)]]
                    tokens.write_batch(pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(own, RUN_TOKENS)], schema=RUN_TOKENS))
                    segments, grams, order, _ = _asked(words, at, lm.frequent(words)[0], parts)
                    asked, starts = np.unique(segments[order], return_index=True)
                    sent = [pa.array(asked), pa.array(np.full(len(asked), run)), _packed(grams[order], np.append(starts, len(grams)))]
                    yield pa.RecordBatch.from_arrays(sent, ["segment", "run", "grams"])
                    run += 1
        store.move(attempt, f"{root}/{task.partitionId()}")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bits = -1, b""
        for batch in batches:
            levels = []
            for segment, run, grams in zip(*(batch.column(c).to_pylist() for c in ("segment", "run", "grams"))):
                if run < 0:
                    held, bits = segment, grams
                    levels.append(b"")
                    continue
                # A segment without any n-gram has no row.
                found = _levels(bits, np.frombuffer(grams, np.uint32)) if held == segment else np.zeros(len(grams) // 4)
                levels.append(found.astype(np.uint16).tobytes())
            answered = batch.set_column(2, "grams", pa.array(levels, pa.binary()))
            yield answered.filter(pa.array(batch.column("run").to_numpy() >= 0))

    def score(group: pa.Table) -> pa.Table:
        lm = WordTable(**shared.value)
        run = group["run"][0].as_py()
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/{run >> 32}") as content:
            own = pa.ipc.open_file(content).get_batch(run & 0xFFFFFFFF).to_pylist()[0]
        words, at = np.frombuffer(own["words"], np.uint64), _unsqueezed(own["places"], sum(own["sizes"]))
        known, exact = lm.frequent(words)
        _, grams, order, places = _asked(words, at, known, parts)
        stored = np.zeros(len(grams), np.int64)
        stored[order] = _counts(_joined(group.sort_by("segment")["grams"], np.uint16).astype(np.int64))
        counts = exact.copy()
        counts[~known] = stored[len(grams) - (~known).sum() :]
        logs = lm.log10(counts[at], stored[places])
        ends = np.cumsum([0, *own["sizes"]])
        base = np.where(known, np.log10(lm.alone(exact)), 0)[at]
        rare = ~known[at]
        rest = np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)
        sums = [np.add.reduceat(x, ends[:-1]) for x in ((~rare).astype(np.int64), base, logs)]
        return pa.Table.from_arrays(
            [pa.array(own["doc_ids"], pa.int64()), pa.array(np.diff(ends)), *map(pa.array, sums), pa.ListArray.from_arrays(rest, pa.array(words[at][rare].view(np.int64)))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"],
        )

    # A segment's own row has run -1, so it comes before those that ask it.
    filters = model.segments.select("segment", F.lit(-1).cast("bigint").alias("run"), F.col("bits").alias("grams"))
    asked = documents.select("doc_id", "text").mapInArrow(ask, asks).unionAll(filters)
    answered = asked.repartition("segment").sortWithinPartitions("segment", "run").mapInArrow(answer, asks)
    scored = cut_lineage(
        answered.groupBy("run").applyInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rest array<bigint>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rest = (
        scored.select("row", F.explode("rest").alias("code")).join(words, "code", "left").groupBy("row")
        .agg(F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total))).alias("more_base"))
    )
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
    )
