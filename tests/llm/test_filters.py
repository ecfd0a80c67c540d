"""Toxicity, decontamination, near duplicates and line dedup on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tickwise.llm import contamination, line_dedup, simhash, toxicity
from tickwise.llm.components import connected_components

DOCS = "doc_id long, text string, n_chars int, shared string, row string, score string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, len(t or ""), "s", "r", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_folding_undoes_disguises():
    assert toxicity.fold("1D10T") == toxicity.fold("idiot") == toxicity.fold("іdіоt") == toxicity.fold("Ïdi​ot")


def test_hits_respect_word_borders_and_exceptions():
    fold = toxicity.fold
    model = toxicity.ToxicityModel({fold("troll"): 5.0}, {fold("grumb"): 5.0}, (fold("troll doll"),))
    found = lambda text: len(model.finder()(fold(text)))
    assert [found(t) for t in ("a troll!", "trolls", "grumbling", "a troll doll", "xgrumb", "")] == [1, 0, 1, 0, 0, 0]


def test_lexicon_is_learned_and_filters(spark):
    # Made-up training texts: "zorgle" marks the toxic ones.
    rng = random.Random(1)
    plain = [f"w{i}" for i in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [" ".join(rng.choices(plain, k=30) + ["zorgle"] * t) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    table = docs(spark, texts)
    model = toxicity.fit_toxicity(table, labels)
    assert list({**model.words, **model.beginnings}) and all("z" in w for w in {**model.words, **model.beginnings})
    new = docs(spark, ["you z0rgle", "fine words", "", None])
    assert [r.doc_id for r in toxicity.drop_toxic(new, model).orderBy("doc_id").collect()] == [1, 2, 3]
    assert toxicity.drop_toxic(new, model).columns == new.columns


def test_no_labels_reject_nothing(spark):
    table = docs(spark, ["a", None])
    model = toxicity.fit_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(table, model).count() == 2


def _windows(words):
    n = min(13, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


@pytest.mark.parametrize("block_words", [250_000, 20])
def test_contamination_equals_brute_force(spark, block_words):
    rng = random.Random(2)
    say = lambda n: [rng.choice("a b c d é f".split()) for _ in range(n)]
    items = [say(n) for n in (30, 20, 13, 5, 2)] + [[]]
    texts = [" ".join(say(40)) for _ in range(20)] + [" ".join(say(9) + items[k][:n] + say(9)) for k in (0, 1, 2) for n in (12, 13, 20)] + ["", None, "a a"]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(None, "a"), (9, None)], "item_id long, text string")
    got = contamination.find_contamination(docs(spark, texts), bench, "found", block_words).select("doc_id", "found.*").collect()
    for r in got:
        words = (texts[r.doc_id] or "").split()
        hit, met = set(), set()
        for i, item in enumerate(items):
            for w in _windows(item):
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at : at + len(w)]) == w:
                        hit |= set(range(at, at + len(w)))
                        met.add(str(i))
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(met))


def test_decontamination_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    table = docs(spark, [passage, "clean words", "", None])
    kept = contamination.drop_contaminated(table, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert contamination.drop_contaminated(table, spark.createDataFrame([], "item_id long, text string")).count() == 4


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_fingerprints_connect_all_near_pairs(spark, max_bits):
    rng = random.Random(3)
    prints = {0, 1, -1}
    for _ in range(20):
        x = rng.getrandbits(64)
        for _ in range(30):
            prints.add(x - (1 << 64) if x >> 63 else x)
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits)
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(apart(a, b) <= max_bits for a, b in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    for a in prints:
        for b in prints:
            assert apart(a, b) > max_bits or roots.get(a, a) == roots.get(b, b)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links).collect()
    assert len(got) == 201 and {r.root for r in got} == {0}
    assert connected_components(links.where("a < 0")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    table = docs(spark, [text, text, text + "!", "other words here", "", None])
    table = table.unionAll(table.where("doc_id = 3"))
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_texts_that_share_an_id_are_judged_each_for_itself(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(0, a), (1, a), (1, b), (2, c), (2, d), (2, d), (3, b)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(0, a), (1, b), (2, c), (2, d)])


def test_fingerprint_of_few_words():
    import xxhash

    one = xxhash.xxh64_intdigest(b"hello there", 42)
    assert simhash.fingerprint("Hello\tTHERE ") == (one - (1 << 64) if one >> 63 else one)
    assert simhash.fingerprint(" \n") == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") for _ in range(n)] for n in (3, 5, 10, 11, 14, 25)]
    lines = []
    for _ in range(150):
        line = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(line))
            line[at : at + rng.choice([0, 1])] = rng.choice([[], ["x"], [rng.choice("xyz")]])
        lines.append(line)
    texts = ["\n".join(" ".join(w) for w in lines[i : i + 3]) for i in range(0, 150, 3)] + ["", None, "tail"]
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            near = len(words) >= 5 and any(words == w or min(len(words), len(w)) >= 10 and _one_edit(words, w) for w in seen)
            seen += [words] if len(words) >= 5 else []
            kept += [] if near else [line]
        if kept and (text is None or not text or "\n".join(kept).strip()):
            want[i] = None if text is None else "\n".join(kept)
    table = docs(spark, texts)
    got = line_dedup.drop_repeated_lines(table)
    assert got.columns == table.columns
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert all(r.n_chars == len(r.text or "") for r in rows)
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0
    assert re.search("Python|Arrow|Pandas", got._jdf.queryExecution().toString()) is None


def test_line_dedup_of_few_spaces(spark):
    chinese = "春天的早晨河边的柳树刚刚发芽孩子们在草地上放风筝"
    japanese = "昨日は友達と一緒に海まで歩いて行きました。"
    link = "https://example.org/some/long/path/to/page/"
    texts = [
        f"{chinese}\n{japanese}\nTable of contents\n{link}1\n1.", f"{chinese}\nfirst", f"{chinese.replace('河', '湖')}\nsecond",
        f"{japanese[:9]}{japanese[10:]}\nthird", f"table of contents\n{link}2\n1.", f"{chinese[:12]}\nfourth",
    ]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "first", 2: "second", 3: "third", 4: f"{link}2\n1.", 5: texts[5]}
