"""SimHash near-duplicate groups found with a covering code.

A fingerprint has 64 bits. The anchors are the words of the [63, 57] Hamming
code over its upper 63 bits: every bit string lies within one bit of exactly
one anchor. Two fingerprints at most two bits apart have a string between
them that is within one bit of both, so both lie within two bits of that
string's anchor. Each distinct fingerprint is copied to its (at most 32)
anchors within two bits and compared only with others there.

An anchor has at most 2 x 2,017 fingerprints within two bits, whatever the
number of documents, so no group is unbounded; texts with equal fingerprints
are joined before and never compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.text import cut_lineage, free_name, per_text

_SHIFTS = np.arange(64, dtype=np.uint64)


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of ``text`` as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z in lower case. A bit is 1
    when set in over half of the XXH64 hashes of all word shingles, repeats
    included. A text with fewer words is one shingle; one without words is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype="<u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * set_in > len(hashes)).astype(np.uint64)
    return int((bits << _SHIFTS).sum(dtype=np.uint64).astype(np.int64))


def fingerprints(shingle_words: int = 3) -> Callable[[Column | str], Column]:
    """Column expression of ``fingerprint`` for whole texts; null counts as empty."""
    return per_text(lambda text: fingerprint(text, shingle_words), "bigint", pa.int64())


def _flip(value: Column, bit: Column) -> Column:
    """``value`` with the given bit (0-63) flipped."""
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def anchors(value: Column) -> Column:
    """All anchors within two bits of the upper 63 bits of ``value``, bit 0 cleared.

    Bit p (1-63) adds p to a running XOR, the syndrome; anchors are the
    strings with syndrome 0. A string with syndrome s is one bit from one
    anchor and two bits (i and i XOR s) from 31 others.
    """
    # Bit j of the syndrome is the parity of the bits whose position has bit j set.
    masks = [sum(1 << p for p in range(1, 64) if p >> j & 1) for j in range(6)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parity = [F.bit_count(value.bitwiseAND(F.lit(m).cast("long"))) % 2 for m in signed]
    syndrome = sum((p * (1 << j) for j, p in enumerate(parity[1:], 1)), parity[0]).cast("int")
    upper = value.bitwiseAND(F.lit(-2).cast("long"))
    # Two flips: i below its partner i XOR s, so each pair comes once; both must be real positions.
    firsts = F.filter(
        F.sequence(F.lit(1), F.lit(63)), lambda i: (i < i.bitwiseXOR(syndrome)) & (i != syndrome)
    )
    near = F.transform(firsts, lambda i: _flip(_flip(upper, i), i.bitwiseXOR(syndrome)))
    return F.when(syndrome == 0, F.array(upper)).otherwise(F.concat(F.array(_flip(upper, syndrome)), near))


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) joining distinct fingerprints (column ``fp``) at most ``max_bits`` apart.

    Not every near pair is returned, but every near pair is connected through
    returned links, and every link joins a near pair. ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("the covering code handles distances of 1 or 2 bits")
    at_anchor = Window.partitionBy("anchor")
    # Fingerprints are short, so Spark would put many into one task, and each becomes 32 rows there.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        prints.repartition(tasks, "fp").select("fp", F.explode(anchors(F.col("fp"))).alias("anchor"))
        .withColumns({"low": F.min("fp").over(at_anchor), "high": F.max("fp").over(at_anchor)})
        .where("low != high")
    )
    # At an anchor, fingerprints are compared through the strings between them: those within one bit of
    # both the anchor and the fingerprint. All fingerprints sharing such a string are at most two bits apart.
    fp = F.col("fp")
    apart = fp.bitwiseXOR(F.col("anchor")).bitwiseAND(F.lit(-2).cast("long"))
    lowest = apart.bitwiseAND(-apart)
    between = (
        F.when(F.bit_count(apart) == 2, F.array(fp.bitwiseXOR(lowest), fp.bitwiseXOR(apart.bitwiseXOR(lowest))))
        .when(F.bit_count(apart) == 1, F.array(fp, fp.bitwiseXOR(apart), fp.bitwiseXOR(F.lit(1))))
        .otherwise(F.concat(F.array(fp), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: _flip(fp, i))))
    )
    shared = Window.partitionBy("anchor", "middle")
    hub = F.min("fp") if max_bits == 2 else F.max(F.expr("if(fp = middle, fp, null)"))
    return (
        met.select("anchor", "fp", F.explode(between).alias("middle"))
        .withColumn("hub", hub.over(shared)).where("fp != hub")
        .select(F.least("hub", "fp").alias("a"), F.greatest("hub", "fp").alias("b")).distinct()
    )


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fp`` with its ``component_id``, and whether it is the ``first``: the one its group is kept by."""
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(near_fingerprints(least.select("fp"), max_bits))
    named = least.join(joined, least["fp"] == joined["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    known = F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fp"))
    roots = named.groupBy("root").agg(F.min(known).alias("least"))
    return named.join(roots, "root").select("fp", F.col("least.first_id").alias("component_id"), (F.col("fp") == F.col("least.fp")).alias("first"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns ``doc_id``, ``fp`` and ``component_id`` for every document.

    ``component_id`` is the least doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without
    words (null, empty) share fingerprint 0 and so one component. Documents
    without a doc_id keep a row but give no component its name.
    """
    prints = cut_lineage(documents.select("doc_id", fingerprints(shingle_words)(documents["text"]).alias("fp")))
    return prints.join(_groups(prints, max_bits), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each near-duplicate group's document with the least doc_id, with all its columns.

    Different texts under one doc_id are judged each for itself; repeated rows
    are reduced to one. Documents without a doc_id stay.
    """
    key = free_name(documents, "text_key")
    prints = cut_lineage(documents.select(
        "doc_id", fingerprints(shingle_words)(documents["text"]).alias("fp"), F.xxhash64(documents["text"]).alias(key)
    ))
    first = _groups(prints, max_bits).where("first").select("fp", F.col("component_id").alias("doc_id"))
    kept = prints.join(first, ["doc_id", "fp"]).groupBy("doc_id", "fp").agg(F.min(key).alias(key)).select("doc_id", key)
    known = documents.where("doc_id is not null").withColumn(key, F.xxhash64("text"))
    known = known.join(kept, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return known.select(documents.columns).unionAll(documents.where("doc_id is null"))
