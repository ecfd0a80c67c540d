"""Lines repeated across documents, exactly or up to one word.

A line is dropped when an earlier one, by document id and position, is equal
to it or one word edit away (a word changed, added or left out). Near lines
are found by their deletion neighbourhoods: a line is hashed once without each
of its words, and lines one edit apart share such a hash at the same gap, or
the hash of the shorter line itself. Only lines that share their first or last
half with another one can be that close, so only they are expanded. In scripts
written without spaces a character takes the place of a word.

Nothing pairs up lines within a group: each group of equal hashes is reduced
to its earliest line. Texts are not shuffled while the lists of near and
repeated lines are under ``SENT_ROWS`` rows; longer lists are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage

SENT_ROWS = 1_000_000
KEY = ["h", "g"]


def _sent(frame: DataFrame) -> DataFrame:
    """``frame`` computed, and broadcast in joins if it has at most ``SENT_ROWS`` rows."""
    frame = cut_lineage(frame)
    return F.broadcast(frame) if frame.count() <= SENT_ROWS else frame


def _row(documents: DataFrame) -> Column:
    """What identifies a row of ``documents`` across reads."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def _line_texts(documents: DataFrame) -> DataFrame:
    """Each line of each text with its place: document id, then position; a missing id comes first."""
    lines = documents.where("text is not null").select(
        _row(documents).alias("row"), F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")).alias("id"),
        F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "content"),
    )
    place = F.col("id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("line").cast("decimal(11,0)")
    content = F.trim("content")
    return lines.select("row", "line", place.cast("decimal(38,0)").alias("place"), content.alias("content")).withColumns(
        {"h": F.xxhash64("content"), "g": F.xxhash64(F.lit(1), "content")}
    )


def _unspaced() -> Column:
    """Whether ``content`` is in a script without spaces: mostly characters of three bytes, in long runs."""
    size = F.char_length("content")
    return (F.octet_length("content") > 2 * size) & (size > 12 * F.size(F.split("content", " ")))


def _words() -> Column:
    """What an edit changes in ``content``: its words, or its characters where they are not spaced."""
    return F.when(_unspaced(), F.split("content", "")).otherwise(F.split("content", " "))


def _ends(words: Column) -> Column:
    """Hashes of the first and last halves by which a line meets others one edit away.

    Of two lines one edit apart, the longer with n words, one shares its first
    or last ceil((n - 1) / 2) words; a line can be the longer or the shorter one.
    """
    size = F.size(words)
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size + 1) / 2)).cast("array<int>"))
    return F.flatten(F.transform(halves, lambda n: F.array(
        F.xxhash64(n, F.lit(0), F.slice(words, 1, n)), F.xxhash64(n, F.lit(1), F.slice(words, -n, n))
    )))


def repeated_lines(documents: DataFrame, least_chars: int, near_words: int) -> DataFrame:
    """Columns ``row`` and ``line`` of each line with an earlier equal or near one."""
    words = _line_texts(documents).where(F.char_length("content") >= least_chars).withColumn("words", _words())
    long = F.size("words") >= F.when(_unspaced(), 2 * near_words).otherwise(near_words)
    lines = cut_lineage(words.select("row", "line", "place", *KEY, F.when(long, _ends(F.col("words"))).alias("ends")))
    first = cut_lineage(lines.groupBy(KEY).agg(F.min("place").alias("first"), F.count("*").alias("times")))
    halves = lines.select(*KEY, F.explode("ends").alias("end"))
    common = halves.groupBy("end").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low != high").select("end")
    close = halves.join(_sent(common), "end").select(KEY).distinct().join(first, KEY).select(*KEY, F.col("first").alias("place"))
    near = _near_lines(_line_texts(documents).join(_sent(close), [*KEY, "place"]).dropDuplicates(KEY))
    judged = first.join(near, KEY, "left").where("times > 1 or near").select(*KEY, "first", "near")
    return lines.select("row", "line", "place", *KEY).join(_sent(judged), KEY).where("near or place > first").select("row", "line")


def _near_lines(lines: DataFrame) -> DataFrame:
    """Keys of distinct lines (``content``, ``place``) that have an earlier one a word edit away; ``near`` is true."""
    # Gap 0 is the whole line, gap i the line without its i-th word.
    variant = F.transform(F.sequence(F.lit(0), F.size("words")), lambda i: F.xxhash64(F.when(i == 0, F.col("words")).otherwise(
        F.concat(F.slice("words", 1, F.greatest(i - 1, F.lit(0))), F.slice("words", i + 1, F.size("words")))
    )))
    variants = cut_lineage(
        lines.withColumn("words", _words()).select(*KEY, "place", F.posexplode(variant).alias("gap", "variant"))
    )
    groups = cut_lineage(variants.groupBy("variant", "gap").agg(F.min("place").alias("earliest")))
    whole = groups.where("gap = 0").select("variant", "earliest")
    without = groups.where("gap > 0").groupBy("variant").agg(F.min("earliest").alias("earliest"))
    gaps = variants.where("gap > 0")
    changed = gaps.join(groups, ["variant", "gap"])
    added = gaps.join(whole, "variant")
    left_out = variants.where("gap = 0").join(without, "variant")
    return (
        changed.select(*KEY, "place", "earliest").unionAll(added.select(*KEY, "place", "earliest"))
        .unionAll(left_out.select(*KEY, "place", "earliest"))
        .where("earliest < place").select(KEY).distinct().withColumn("near", F.lit(True))
    )


def drop_repeated_lines(documents: DataFrame, least_chars: int = 9, near_words: int = 10) -> DataFrame:
    """``documents`` without lines that an earlier document or line already has, all columns kept.

    Lines under ``least_chars`` characters (numbers, brackets, list marks) stay;
    lines of ``near_words`` or more also count as repeated when one word differs,
    and lines without spaces, of twice as many characters, when one character
    does. Case and outer spaces do not matter. A document left without any text is
    dropped; null and empty texts stay as they are. ``n_chars``, where it is a
    column, follows the text. Documents without a doc_id count as the
    earliest; repeated rows are one document and stay alike.
    """
    found = _sent(repeated_lines(documents, least_chars, near_words).groupBy("row").agg(F.collect_set("line").alias("gone")))
    # The whole row travels as one column, so no name can clash.
    whole = documents.select(F.struct("*").alias("document"), _row(documents).alias("row")).join(found, "row", "left")
    lines = F.split("document.text", "\n")
    kept = F.filter(F.transform(lines, lambda line, i: F.when(~F.array_contains("gone", i), line)), lambda line: line.isNotNull())
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    result = whole.withColumn("text", text).where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
    columns = []
    for c in documents.columns:
        value = F.col(f"document.`{c}`")
        if c == "text":
            value = F.col("text")
        elif c == "n_chars":
            value = F.when(F.col("gone").isNull(), value).otherwise(F.char_length("text")).cast(documents.schema[c].dataType)
        columns.append(value.alias(c))
    return result.select(columns)
