"""The forecast message payload: encoding rows as JSON and decoding them back.

Producer and consumer share one payload: a JSON object with ``venue``,
``symbol``, ``time``, ``price`` and the three trailing means. Decoding is
forgiving and never fails a job: a record that is not one JSON object, or a
field of the wrong kind, decodes to null and keeps its raw text.

Decoding runs on Spark's variant type (``try_parse_json``), so it stays in
the JVM; only ``json_text_fields``, which must return number literals exactly
as written, uses Python's ``json`` module in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.functions.timeparse import trim_space

TEXT_FIELDS = ("venue", "symbol")
NUMBER_FIELDS = (
    "time", "price", "avg_of_last_100_price", "avg_of_last_1000_price", "avg_of_last_10000_price",
)
PAYLOAD_FIELDS = TEXT_FIELDS + NUMBER_FIELDS

# A decimal number held in a JSON string, optional exponent and surrounding space.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def raw_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    return value.cast("string")


def payload_variant(raw: Column) -> Column:
    """The payload as a variant when the trimmed text is one JSON object, else null."""
    t = trim_space(raw)
    # The parser stops after the first value, so the text is parsed as the one item of a list, which
    # must end where the text does. Only a text with a bracket of its own could end that list early;
    # it must then also parse as a field followed by another one, which no such text can.
    item = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    v = F.try_variant_get(item, "$[0]", "variant")
    alone = F.try_variant_get(item, "$[1]", "variant").isNull()
    followed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit(',"end":0}'))), "$.end", "int").isNotNull()
    whole = t.startswith("{") & t.endswith("}") & alone & (~t.contains("]") | followed)
    return F.when(whole & F.schema_of_variant(v).startswith("OBJECT"), v)


def _k(name: str) -> str:
    return f"_kind_{name}"


def _s(name: str) -> str:
    return f"_text_{name}"


def stage_fields(df: DataFrame, raw: str = "raw", fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Add, per payload field, its JSON kind and its text, from one parse of ``raw``.

    Kinds are Spark's variant type names: STRING, BOOLEAN, VOID (JSON null),
    OBJECT<..>, ARRAY<..> or a numeric type; null when the field is absent or
    the payload is not one JSON object. Staging these once keeps the decoding
    expressions small enough for whole-stage code generation.
    """
    # A name repeated anywhere, even inside a field that is ignored, must not spoil the payload.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = payload_variant(F.col(raw))
    staged = df.withColumn("_v", v)
    cols = []
    for name in fields:
        sub = F.try_variant_get(F.col("_v"), f"$.{name}", "variant")
        cols.append(F.schema_of_variant(sub).alias(_k(name)))
        cols.append(F.try_variant_get(F.col("_v"), f"$.{name}", "string").alias(_s(name)))
    return staged.select("*", *cols)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def decoded_text(name: str) -> Column:
    """A text field of a staged frame, taken only when it is a JSON string."""
    return F.when(F.col(_k(name)) == "STRING", F.col(_s(name)))


def decoded_number(name: str) -> Column:
    """A number field as double: a JSON number, or a JSON string holding a decimal number."""
    kind, text = F.col(_k(name)), F.col(_s(name))
    return F.when(_is_number_kind(kind), text.try_cast("double")).when(
        (kind == "STRING") & text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double")
    )


def decoded_whole(name: str) -> Column:
    """A number field that must be a whole number, as bigint; plain digits are read exactly."""
    kind, text = F.col(_k(name)), F.col(_s(name))
    digits = (_is_number_kind(kind) | (kind == "STRING")) & text.rlike(r"^\s*[+-]?\d+\s*$")
    d = decoded_number(name)
    ok = (F.floor(d) == d) & (F.abs(d) < F.lit(9.2e18))
    return F.coalesce(F.when(digits, text.try_cast("long")), F.when(ok, d.cast("long")))


def decoded_fields() -> list[Column]:
    """The seven payload fields of a staged frame, typed, in payload order."""
    cols = [decoded_text(n).alias(n) for n in TEXT_FIELDS]
    cols.append(decoded_whole("time").alias("time"))
    cols += [decoded_number(n).alias(n) for n in NUMBER_FIELDS[1:]]
    return cols


def field_present(name: str) -> Column:
    """True when the field exists and is not JSON null."""
    kind = F.col(_k(name))
    return kind.isNotNull() & (kind != "VOID")


def encode_payload(*cols: str) -> Column:
    """JSON object text of the given columns; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _literal_fields(text: str | None) -> list:
    if text is None:
        return [None] * len(PAYLOAD_FIELDS)
    try:
        obj = json.loads(
            text.strip(),
            parse_float=str,
            parse_int=str,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):  # not JSON, or nested beyond what can be read
        return [None] * len(PAYLOAD_FIELDS)
    if not isinstance(obj, dict):
        return [None] * len(PAYLOAD_FIELDS)
    out = []
    for name in PAYLOAD_FIELDS:
        v = obj.get(name)
        if isinstance(v, bool):
            out.append("true" if v else "false")
        elif isinstance(v, str) and not any("\ud800" <= c <= "\udfff" for c in v):
            out.append(v)
        else:
            out.append(None)
    return out


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


LITERAL_SCHEMA = StructType([StructField(n, StringType()) for n in PAYLOAD_FIELDS])


@F.pandas_udf(LITERAL_SCHEMA)
def json_text_fields(raw: pd.Series) -> pd.DataFrame:
    """Top-level payload fields as text: strings unescaped, numbers exactly as written,
    booleans as words; null, objects, arrays, missing fields and text with half a
    surrogate pair give null."""
    rows = [_literal_fields(t) for t in raw.where(raw.notna(), None)]
    return pd.DataFrame(rows, columns=list(PAYLOAD_FIELDS))
