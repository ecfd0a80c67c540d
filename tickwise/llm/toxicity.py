"""Toxicity scores from a weighted lexicon learned from labelled texts.

Texts are folded (case, accents, look-alike letters, digit substitutions) and
searched once with an Aho-Corasick automaton holding every lexicon entry. An
entry is a whole word or the beginning of one; hits inside an exception phrase
do not count. The summed weights, less what a clean text of that length holds
by chance and divided by the logarithm of the length, give the score through
a logistic curve.

The lexicon, its exceptions and the curve are fitted on a bounded sample of
labelled texts; scoring covers every whole text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage, per_text

# Characters read as the Latin letter they imitate; i, l and 1 share one letter.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "i", "l": "i",
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
INVISIBLE = "­​‌‍⁠﻿"
PREFIX_LENGTHS = range(3, 9)
# Greatest probability that a lexicon entry looks toxic by chance alone.
CHANCE = 1e-7
# Least weight of an entry whose phrases can be exceptions; weaker entries need company to matter.
STRONG = 4.0
WORDS = re.compile(r"[^\W_]+")


def _folding() -> dict[int, str | None]:
    """Translation table: accented and full-width letters to their base, look-alikes to Latin, invisible marks away."""
    table: dict[int, str | None] = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base != chr(code):
            table[code] = LOOKALIKES.get(base, base)
    table.update({ord(a): b for a, b in LOOKALIKES.items()})
    table.update(dict.fromkeys(map(ord, INVISIBLE)))
    return table


FOLDING = _folding()


def fold(text: str) -> str:
    """Lower-case ``text`` and undo accents, look-alike letters and digit substitutions."""
    return text.lower().translate(FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon.

    ``words`` and ``beginnings`` map folded entries to weights, ``exceptions``
    are folded phrases in which hits do not count. ``by_chance`` is the weight
    a clean text holds per word; ``slope`` and ``offset`` shape the logistic
    curve. A model without entries scores every text 0.
    """

    words: dict[str, float]
    beginnings: dict[str, float]
    exceptions: tuple[str, ...] = ()
    by_chance: float = 0.0
    slope: float = 4.0
    offset: float = -3.0

    def finder(self) -> Callable[[str], list[tuple[int, int, float]]]:
        """Function giving (start, end, weight) of each counted hit in a folded text."""
        entries: dict[str, list[tuple[str, float]]] = {}
        for kind, table in (("word", self.words), ("beginning", self.beginnings), ("exception", dict.fromkeys(self.exceptions, 0.0))):
            for entry, weight in table.items():
                entries.setdefault(entry, []).append((kind, weight))
        if not entries:
            return lambda folded: []
        automaton = ahocorasick.Automaton()
        for entry, kinds in entries.items():
            automaton.add_word(entry, (len(entry), kinds))
        automaton.make_automaton()

        def find(folded: str) -> list[tuple[int, int, float]]:
            hits, spared = [], []
            for last, (length, kinds) in automaton.iter(folded):
                start, end = last + 1 - length, last + 1
                if start and folded[start - 1].isalnum():
                    continue
                closed = end == len(folded) or not folded[end].isalnum()
                for kind, weight in kinds:
                    if kind == "beginning" or closed:
                        (spared if kind == "exception" else hits).append((start, end, weight))
            return [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in spared)] if spared else hits

        return find

    def scorer(self) -> Callable[[Column | str], Column]:
        """Column expression scoring whole texts from 0 to 1; null and empty texts have no hits."""
        model = self

        find: list = []

        def score(text: str) -> float:
            if not find:
                find.append(model.finder())
            if not (model.words or model.beginnings):
                return 0.0
            folded = fold(text)
            weight, words = weigh(find[0](folded), folded)
            return _curve(model.slope * density(weight, words, model.by_chance) + model.offset)

        return per_text(score, "double", pa.float64())


def weigh(hits: Iterable[tuple[int, int, float]], folded: str) -> tuple[float, int]:
    """Summed hit weights and the number of words."""
    return sum(h[2] for h in hits), 1 + folded.count(" ") + folded.count("\n")


def density(weight, words, by_chance: float):
    """Weight beyond chance over the logarithm of the word count."""
    return np.maximum(weight - by_chance * words, 0) / np.log(np.e + words)


def _curve(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def training_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` toxic and three times as many clean labelled texts, near copies once.

    Rows are chosen by a hash of their id. Two texts count as near copies here
    when their least three-word shingle hash agrees.
    """
    known = labels.select("doc_id", labels["toxic"].cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    order = F.xxhash64("doc_id")
    chosen = (
        known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class)
        .unionAll(known.where("toxic = 0").orderBy(order, "doc_id").limit(3 * per_class))
    )
    words = F.split("text", r"\s+")
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, 3)),
    )
    return (
        documents.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("words", words)
        .groupBy(F.array_min(shingles).alias("family"))
        .agg(F.min_by(F.struct("text", "toxic"), F.struct("doc_id", "text")).alias("row"))
        .select("row.text", "row.toxic")
    )


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words ("w...") and word beginnings ("b...") of each text, with the number of its distinct words they match."""
    for batch in batches:
        for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
            words = set(WORDS.findall(fold(text)))
            found = Counter(f"b{w[:n]}" for w in words for n in PREFIX_LENGTHS if len(w) > n)
            found.update(f"w{w}" for w in words if len(w) > 2)
            columns = [list(found), list(found.values()), [toxic] * len(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32()))], ["entry", "words", "toxic"])


def _pick(rows: list, share: float, word_ratio: float, least_odds: float) -> dict[str, float]:
    """Log-odds weights of the entries that mark toxic texts beyond chance.

    ``share`` is the toxic part of the texts, ``word_ratio`` the distinct words
    of toxic texts over those of clean ones. The Chernoff bound on an entry's toxic share arising by chance stays under
    ``CHANCE``. Entries are taken by count times weight; one that begins
    another taken before, or begins with it, is left out.
    """
    found = []
    for r in rows:
        seen = r.in_toxic + r.in_clean
        part = r.in_toxic / seen
        if part <= share:
            continue
        surprise = part * math.log(part / share) + ((1 - part) * math.log((1 - part) / (1 - share)) if part < 1 else 0)
        odds = math.log((r.toxic_words + 0.5) / (r.clean_words + 0.5)) - math.log(word_ratio)
        if seen * surprise > -math.log(CHANCE) and odds > least_odds:
            found.append((r.toxic_words * odds, len(r.entry), r.entry, odds))
    weights: dict[str, float] = {}
    taken, begun = set(), set()
    for _, _, entry, odds in sorted(found, reverse=True):
        word = entry[1:]
        beginnings = {word[:n] for n in PREFIX_LENGTHS if n <= len(word)}
        if not beginnings & taken and not (entry[0] == "b" and word in begun):
            weights[entry] = odds
            begun |= beginnings
            if entry[0] == "b":
                taken.add(word)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 4000, least_odds: float = 2.0) -> ToxicityModel:
    """Learn lexicon, exception phrases and curve from labelled documents.

    ``per_class`` bounds the toxic texts read for training (clean ones: three
    times that), which also bounds what reaches the driver: the entries that
    pass the chance test and one number per sampled text. ``least_odds`` is
    the least log-odds weight of an entry. Without labels of both kinds the
    model is empty.
    """
    sample = training_sample(documents, labels, per_class).persist()
    try:
        counts = dict(sample.groupBy("toxic").count().collect())
        toxic_texts, texts = counts.get(1, 0), sum(counts.values())
        if not toxic_texts or toxic_texts == texts:
            return ToxicityModel({}, {})
        share = toxic_texts / texts
        entries = cut_lineage(
            sample.mapInArrow(_entries, "entry string, words int, toxic int").groupBy("entry")
            .agg(
                F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"),
                F.sum(F.col("toxic") * F.col("words")).alias("toxic_words"),
                F.sum((1 - F.col("toxic")) * F.col("words")).alias("clean_words"),
            )
        )
        totals = entries.where("entry like 'w%'").agg(F.sum("toxic_words"), F.sum("clean_words")).first()
        ratio = (totals[0] + 1) / (totals[1] + 1)
        # Only entries that can pass the chance test reach the driver.
        likely = entries.where(F.col("in_toxic") * -math.log(share) > -math.log(CHANCE)).where(
            F.col("toxic_words") > F.col("clean_words") * ratio * math.exp(least_odds - 1)
        )
        weights = _pick(likely.collect(), share, ratio, least_odds)
        model = ToxicityModel(
            {e[1:]: w for e, w in weights.items() if e[0] == "w"}, {e[1:]: w for e, w in weights.items() if e[0] == "b"}
        )
        model = replace(model, exceptions=_exceptions(sample, model))
        return _calibrate(sample, model)
    finally:
        sample.unpersist()


def _exceptions(sample: DataFrame, model: ToxicityModel, least_texts: int = 3) -> tuple[str, ...]:
    """Two-word phrases around hits seen in ``least_texts`` clean texts and in no toxic one."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.finder()
        for batch in batches:
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                folded, near = fold(text), set()
                for start, end, weight in find(folded):
                    if weight < STRONG:
                        continue
                    before = re.search(r"[^\W_]+ $", folded[max(0, start - 40) : start])
                    after = re.match(r"([^\W_]*) [^\W_]+", folded[end : end + 80])
                    word = folded[start:end] + re.match(r"[^\W_]*", folded[end : end + 80])[0]
                    near |= {before[0] + word} if before else set()
                    near |= {folded[start:end] + after[0]} if after else set()
                yield pa.RecordBatch.from_arrays([pa.array(list(near), pa.string()), pa.array([toxic] * len(near), pa.int32())], ["phrase", "toxic"])

    rows = (
        sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("texts"))
        .where((F.col("in_toxic") == 0) & (F.col("texts") >= least_texts))
    )
    return tuple(sorted(r.phrase for r in rows.collect()))


def _calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """``model`` with its chance weight and logistic curve, fitted by Newton steps with a weak ridge."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.finder()
        for batch in batches:
            found = [weigh(find(f), f) for f in map(fold, batch.column("text").to_pylist())]
            columns = [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("toxic")], ["weight", "words", "toxic"])

    rows = np.array(sample.mapInArrow(weights, "weight double, words double, toxic int").collect(), dtype=float)
    weight, words, y = rows.T
    by_chance = float(weight[y == 0].sum() / words[y == 0].sum())
    x = np.column_stack([np.minimum(density(weight, words, by_chance), 5.0), np.ones(len(rows))])
    # Both classes weigh the same, so the curve does not depend on how many of each were sampled.
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    fit, ridge = np.zeros(2), 1e-4
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        gradient = x.T @ (weight * (p - y)) + ridge * fit
        curvature = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return replace(model, by_chance=by_chance, slope=float(fit[0]), offset=float(fit[1]))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Documents scoring under ``threshold``, with all their columns; null and empty texts stay."""
    return documents.where(model.scorer()(documents["text"]) < threshold)
