"""Tokenising, packed files, language model, chat formatting, search and page text on small rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import byte_bpe, chat, ngram_lm, page_text, piece_ids, token_files, vector_search
from tickwise.session import scratch_folder

ODD_TEXTS = ["", None, "Hello  there, I'll  go\n\n", "a" * 3000, " " * 50 + "x", "ünï\x1c \x85 日本語 🙂", "ab" * 999, "<|endoftext|> </s>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    ids = table.select("text", byte_bpe.encoder(ranks)("text").alias("ids"))
    for r in ids.select("text", "ids", byte_bpe.decoder(ranks)("ids").alias("back")).collect():
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")


def test_byte_bpe_holds_a_few_texts_at_once(monkeypatch):
    monkeypatch.setattr(byte_bpe.F, "arrow_udf", lambda function, returns: function)
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    texts = pa.array(["ab a", "", "b"] * 400)
    ids = list(byte_bpe.encoder(ranks)(iter([texts])))
    back = list(byte_bpe.decoder(ranks)(iter([pa.concat_arrays(ids)])))
    for parts in (ids, back):
        assert max(map(len, parts)) <= byte_bpe.TEXTS_AT_ONCE and sum(map(len, parts)) == len(texts)
    assert ids[0][:2].to_pylist() == [[256, 32, 97], []] and pa.concat_arrays(back).cast("string").equals(texts)


@pytest.mark.parametrize("high", [2, 300, 50_000, 1 << 32, 1 << 59])
def test_packing_is_exact(high):
    rng = np.random.default_rng(high % 97)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        ids = rng.integers(0, high, n) >> rng.integers(0, 12, n)
        words, blocks = token_files.pack(ids)
        assert (token_files.unpack(words) == ids).all() and len(blocks) == -(-n // token_files.BLOCK)
        if n > token_files.BLOCK:
            assert (token_files.unpack(words[blocks[1] :]) == ids[token_files.BLOCK :]).all()


def test_token_files_hold_documents_in_id_order(spark):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    rows = list(enumerate(ODD_TEXTS))[::-1]
    folder = scratch_folder(spark, "ids")
    with open(path, encoding="utf-8") as model:
        files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), model.read(), folder)
    start = 0
    for r in token_files.read_token_files(files, folder).orderBy("doc_id").collect():
        ids = [*known.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


# Made-up texts where a cut in the wrong place would change the ids.
TRICKY_TEXTS = [
    "don'time ('s it's 'S", "x1y22 3.14e-10 (a)b) --A--", "a<\u0338b 1\u0301 e\u0301e Stra\u00dfe9", "<|endoftext|>a \x1c\x00b\x7f a\u00a0b",
    "ends in blanks  ", " next", "a\n\nb \n c\t d\n", "\u3000 x \u00c9t\u00e9\u00d7 \u00a0y",
]


@pytest.mark.parametrize("name, words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_texts_encoded_in_pieces_equal_whole_texts(name, words, monkeypatch):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(vocabulary(name))
    known.encode_special_tokens = True
    with open(vocabulary(name), encoding="utf-8") as model:
        encoder = piece_ids.PieceEncoder(piece_ids.library_encoder(model.read(), words), piece_ids.cuts_words if words else piece_ids.cuts_byte_level, words)
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *TRICKY_TEXTS, *("".join(rng.choices("".join(TRICKY_TEXTS), k=40)) for _ in range(2000))]
    want = [known.encode(t or "", add_special_tokens=False).ids for t in texts]
    # A small memory is emptied again and again, and texts are taken a few at a time.
    monkeypatch.setattr(piece_ids, "KNOWN_PIECES", 500)
    monkeypatch.setattr(piece_ids, "TEXT_BYTES", 1000)
    for _ in range(2):
        got = []
        for ids, sizes in encoder.encode(pa.array(texts)):
            got += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert got == want


def test_language_model_counts_and_probabilities(spark):
    texts = ["the cat sat", "the cat ran", "The dog", "", None] * 20
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = ngram_lm.fit_bigrams(table, filter_bytes=1 << 20, frequent_words=3)
    assert (model.tokens, model.distinct) == (260, 6)
    codes = ngram_lm.codes_of("the cat")
    assert model.stored(ngram_lm.bigram_keys(codes), ngram_lm.BIGRAM)[1] in (38, 39, 40)
    vocabulary_words = ["the", "cat", "sat", "ran", "dog"]
    after = [10 ** model.log10(ngram_lm.codes_of(f"the {w}"))[0][1] for w in vocabulary_words]
    assert sum(after) <= 1.001 and after[1] == max(after)
    scored = {r.doc_id: r for r in ngram_lm.score_texts(spark.createDataFrame([(1, "cat zzz"), (2, None)], "doc_id long, text string"), model, words).collect()}
    total = 260 + 0.5 * 7
    assert scored[1].n_known == 2 and math.isclose(scored[1].base_score, math.log10(40.5 / total) + math.log10(0.5 / total) + math.log10(100.5 / total))
    assert scored[2].n_tokens == 1


def test_counting_sends_nothing_to_segments_without_ngrams():
    counted = ngram_lm.counted_run(ngram_lm.codes_of("one two"), parts=1000)
    # Three words and three bigrams, counting the end of the text.
    assert 1 < counted.num_rows <= 6
    assert all(w or p for w, p in zip(counted["words"].to_pylist(), counted["pairs"].to_pylist()))


def test_language_model_keeps_every_bigram_however_small_a_segment(spark):
    texts = [" ".join(f"w{(i * k) % 997}" for i in range(300)) for k in range(1, 61)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = ngram_lm.fit_bigrams(table, filter_bytes=1 << 8, frequent_words=10)
    codes = np.concatenate([ngram_lm.codes_of(t) for t in texts])
    keys, counts = np.unique(ngram_lm.bigram_keys(codes), return_counts=True)
    found = model.stored(keys, ngram_lm.BIGRAM)
    assert (found >= ngram_lm.SCALE[ngram_lm.level_of(counts) - 1]).all() and (found == counts).mean() > 0.95
    assert (model.stored(keys + np.uint64(1), ngram_lm.BIGRAM) == 0).mean() > 0.95
    scored = {r.doc_id: r.score for r in ngram_lm.score_texts(table, model, words).collect()}
    assert all(math.isclose(scored[i], model.log10(ngram_lm.codes_of(texts[i]))[0].sum()) for i in (0, 7, 59))


def test_chat_branches_and_escapes(spark):
    # Made-up chat turns, some holding control strings.
    rows = [(1, 1, None, "user", "hi <|end|>", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "</s><\\|end|>[INST]", 2.0), (1, 4, 3, "user", None, 0.0),
            (2, 5, 9, None, "orphan", None), (3, 1, 2, "u", "x", 0.0), (3, 2, 1, "u", "y", 0.0), (3, 3, 1, "u", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    made = chat.format_branches(messages, best=2)
    got = made.select("tree", "leaf", "rank", chat.parse_turns("formatted").alias("turns"), chat.masked_text("formatted", chat.loss_spans("formatted")).alias("learned")).collect()
    read = {(r.tree, r.rank): (r.leaf, [tuple(t) for t in r.turns], r.learned) for r in got}
    assert read == {
        (1, 1): (4, [("user", "hi <|end|>"), ("assistant", "</s><\\|end|>[INST]"), ("user", "")], "</s><\\|end|>[INST]"),
        (1, 2): (2, [("user", "hi <|end|>"), ("assistant", "a")], "a"),
        (2, 1): (5, [("", "orphan")], ""),
    }


@pytest.mark.parametrize("rows_a_key", [100_000, 2])
def test_nearest_equals_brute_force(spark, monkeypatch, rows_a_key):
    for bound in ("SHARE_ROWS", "GROUP_ROWS"):
        monkeypatch.setattr(vector_search, bound, rows_a_key)
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.nearest(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want += [(q, k, int(i), float(far[i])) for k, i in enumerate(np.lexsort((range(300), far))[:5], 1)]
    assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want])


def test_blocks_of_broken_pages():
    page = '<p title="a > b">One &amp; <b>two</b><br>three<p>Four<script>var x="</p>";</script><!-- no --> five<div>six</div><a hre'
    assert [b.text for b in page_text.blocks_of(page)] == ["One & two three", "Four five", "six"]
    assert page_text.blocks_of(None) == page_text.blocks_of("") == []


def test_gradients_match_differences():
    rng = np.random.default_rng(8)
    pages = [rng.normal(size=(n, page_text.INPUTS)).astype(np.float32) for n in (3, 5)]
    labels = [np.array([1, 0, 1], np.float32), np.array([0, 0, 1, 1, 0], np.float32)]
    model = page_text.BlockLabeller(hidden=4)

    def loss():
        p, y = np.concatenate(model.chances(pages)), np.concatenate(labels)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in model.gradients(pages, labels).items():
        w = model.weights[name]
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, step = w[at], 1e-2
        w[at] = old + step
        high = loss()
        w[at] = old - step
        low = loss()
        w[at] = old
        assert math.isclose((high - low) / (2 * step), grad[at], rel_tol=0.02)


def test_labeller_separates_held_out_layouts(spark):
    model = page_text.fit_labeller(spark.createDataFrame([], "url string, html string"), composed=300)
    rng, right, blocks = random.Random(12), 0, 0
    for _ in range(100):
        page, ranges = page_text.compose("made up words for one more page".split(), rng)
        found = page_text.blocks_of(page)
        truth = [any(a <= b.start < z for a, z in ranges) for b in found]
        right += int(((model.chances([page_text.features(found)])[0] >= 0.5) == truth).sum())
        blocks += len(found)
    assert right / blocks > 0.97
    empty = spark.createDataFrame([(None,), ("",)], "html string").select(model.extractor()("html").alias("text"))
    assert [r.text for r in empty.collect()] == ["", ""]
