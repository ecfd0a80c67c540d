"""Packing, fill-in-the-middle and whitening on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import infill, packing, queries, whitening


def byte_level_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as model:
        return model.read()


def test_documents_are_cut_into_full_pieces_after_the_first(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(byte_level_model())
    texts = {1: "one two three four five six seven", 2: None, 3: "", 4: "a b c d e f g", None: "no id"}
    rows = spark.createDataFrame([(*r, "x") for r in texts.items()], "doc_id long, text string, piece string")
    found = {}
    for r in packing.cut_documents(rows, byte_level_model(), capacity=4, end_id=9).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        held = found.setdefault(r.doc_id, [])
        assert (r.piece, r.start, r.length) == (len(held), sum(map(len, held)), len(ids))
        held.append(ids)
    for name, text in texts.items():
        assert sum(found[name], []) == [*known.encode(text or "").ids, 9]
        assert all(len(p) == 4 for p in found[name][1:]) and 1 <= len(found[name][0]) <= 4


@pytest.mark.parametrize("group_items", [7, 100_000])
def test_packing_fills_sequences_without_gaps(spark, monkeypatch, group_items):
    monkeypatch.setattr(packing, "GROUP_ITEMS", group_items)
    monkeypatch.setattr(packing, "MERGED_GROUPS", 3)
    rng = random.Random(2)
    sizes = [rng.choice([rng.randint(1, 20), rng.randint(1, 100), 100]) for _ in range(400)]
    rows = spark.createDataFrame([(i, s, "kept", 5) for i, s in enumerate(sizes)], "id int, length long, offset string, row int")
    packed = packing.pack(rows, capacity=100).collect()
    assert sorted((r.id, r.length, r.offset, r.row) for r in packed) == [(i, s, "kept", 5) for i, s in enumerate(sizes)]
    bins = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset_, r.length))
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 100
    # Sequences that could still be joined would be a waste.
    fill = sorted(sum(length for _, length in held) for held in bins.values())
    assert fill[0] + fill[1] > 100
    assert len(bins) <= 1.1 * sum(sizes) / 100


def test_small_items_of_one_group_fill_large_ones_of_another():
    _, _, used = packing.best_fit(np.array([60] * 5 + [40] * 5), 100)
    assert used.tolist() == [100] * 5
    assert packing._passed_on(np.array([100, 60, 10, 100]), 100).tolist() == [2, 1]


def test_packing_an_empty_table_and_joining_sequences(spark):
    empty = spark.createDataFrame([], "id int, length long")
    assert packing.pack(empty, capacity=10).count() == 0
    rows = spark.createDataFrame([(1, 2, b"ab"), (2, 3, b"cde"), (3, 3, b"fgh")], "id int, length long, ids binary")
    packed = packing.pack(rows, capacity=8)
    assert [len(r.ids) for r in packing.sequences(packed).collect()] == [8]


ODD_TEXTS = [None, "", "x", "<P> in the text", "ünï 日本語 🙂 " * 300, "a" * 5000, "\n\n", "< P><", "<S", "P>"]


@pytest.mark.parametrize("unit", [None, r"\w+\s*"])
def test_rearranged_texts_are_restored_and_cut_between_units(spark, unit):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS * 20)], "doc_id long, text string, form string")
    made = infill.fill_in_middle(rows, unit=unit)
    forms = set()
    for r in made.withColumn("back", infill.restored("output", "form")).collect():
        text = ODD_TEXTS[r.doc_id % len(ODD_TEXTS)] or ""
        assert r.back == text
        forms.add(r.form)
        starts = [m.start() for m in re.finditer(unit or "(?s).", text)]
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        assert r.units == len(starts)
        if not text or "<P>" in text or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
            continue
        a, b = sorted(([*starts, len(text)])[x % (len(starts) + 1)] for x in h[:2])
        assert (r.prefix_chars, r.middle_chars) == (a, b - a)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert r.output == want
    assert forms == {"plain", "psm", "spm"}


def test_infilling_an_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, x int")


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    table = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0] * 5]
    rows = whitening.fixed_point(_vectors(spark, [*table.tolist(), *odd]), 1024, 100_000)
    x = np.floor(table.astype(np.float64) * 1024).astype(np.int64) + 100_000
    model = whitening.fit_whitening(rows, components=4)
    assert (model.n, model.sums) == (500, x.sum(axis=0).tolist())
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9) and np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.directions * vectors[:, ::-1][:, :4], axis=0)), 1, atol=1e-9)
    assert whitening.identity_error(rows, model) < 1e-9
    found = {r.vec_id: r for r in whitening.whitened(rows, model).collect()}
    assert set(found) == set(range(500))
    exact = ((500 * x.astype(object) - x.sum(axis=0).astype(object)) ** 2).sum(axis=1)
    assert [found[i].deviation for i in range(500)] == exact.tolist()
    assert np.allclose([found[i].whitened for i in range(500)], (x - x.mean(axis=0)) @ model.directions / np.sqrt(model.variances))


@pytest.mark.parametrize("rows, components", [([], None), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]], 1), ([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], 1)])
def test_directions_without_variance_are_left_out(spark, rows, components):
    table = whitening.fixed_point(_vectors(spark, rows), 1024, 0)
    model = whitening.fit_whitening(table)
    if components is None:
        assert model is None
        return
    assert len(model.variances) == components and whitening.identity_error(table, model) < 1e-6
    assert whitening.whitened(table, model).where(F.size("whitened") == components).count() == len(rows)


def test_conversations_are_formatted_and_read_back(spark):
    # Made-up turns, one text holding a control string and one missing.
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "yes"), (1, 2, "assistant", "more"), (2, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in queries.formatted_conversations(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\nhi </s>\nassistant\nyes\nassistant\nmore\n") and got[1].n_turns == 3
    assert (got[1].loss_chars, got[1].loss_sha256) == (7, digest("yesmore"))
    assert (got[2].turns_sha256, got[2].loss_chars) == (digest("user\n\n"), 0)
