from __future__ import annotations

import pytest

from tickwise.functions.payload import PAYLOAD_FIELDS
from tickwise.operators import messages as msg
from tickwise.plans import publish, series
from tickwise.sources import topic as tp

# Made-up payloads for the test, covering each decoding rule.
PAYLOADS = [
    '{"venue":"v1","symbol":"AB-CD","time":1,"price":2.50,"avg_of_last_100_price":"2.5e0"}',
    ' {"venue":"v1","symbol":"AB","time":"60","price":" 3 ","avg_of_last_1000_price":true} ',
    '{"venue":"v1","symbol":"AB","time":1.5,"price":"abc","avg_of_last_10000_price":null}',
    '{"time":1,"prediction":2.5}',
    '{"venue":{"a":1},"symbol":["x"],"time":1e2}',
    '{"venue":"v1"} trailing',
    "junk",
    None,
    '{"venue":"a"} {"venue":"b"}',
    '{"venue":"a"} junk}',
    '{"venue":"a"},{"venue":"b"}',
    '{"venue":"a"}] [{}',
    '{"venue":"a"}} {"b":{}',
    '{"venue":"[a]","symbol":"]"}',
]


def _records(spark):
    rows = [
        (None if p is None else bytearray(p.encode()), "t", 0, i, None, 0) for i, p in enumerate(PAYLOADS)
    ]
    return spark.createDataFrame(
        rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_decode_rules(spark):
    got = {r.offset: r for r in msg.decode_records(_records(spark)).collect()}
    assert got[0].price == 2.5 and got[0].avg_of_last_100_price == 2.5 and got[0].time == 1
    assert got[1].time == 60 and got[1].price == 3.0 and got[1].avg_of_last_1000_price is None
    assert got[2].time is None and got[2].price is None
    assert got[3].time == 1 and got[3].price is None
    assert got[4].venue is None and got[4].symbol is None and got[4].time == 100
    assert got[5].venue is None and got[6].venue is None
    assert got[7].raw is None
    assert all(got[i].venue is None for i in range(8, 13)) and (got[13].venue, got[13].symbol) == ("[a]", "]")


def test_literal_text(spark):
    got = {r.offset: r for r in msg.json_text(_records(spark)).collect()}
    assert got[0].price == "2.50" and got[0].avg_of_last_100_price == "2.5e0"
    assert got[1].avg_of_last_1000_price == "true" and got[1].price == " 3 "
    assert got[4].venue is None and got[4].time == "1e2"
    assert all(getattr(got[5], f) is None for f in PAYLOAD_FIELDS)


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in msg.quarantine_reasons(_records(spark)).collect()}
    assert got == {
        0: "missing_field", 1: "missing_field", 2: "missing_field", 3: "missing_field",
        4: "missing_field", 5: "not_object", 6: "not_object", 7: "null_value",
        **{i: "not_object" for i in range(8, 13)}, 13: "missing_field",
    }


def test_forecast_roundtrip_is_exact(spark, sf001):
    back = publish.forecast_roundtrip(spark, sf001).collect()
    want = series.naive_recursive_forecast(spark, sf001).drop("step").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, want), key=repr)


def test_unreadable_payloads_give_nulls(spark):
    # Made-up payloads: nested too deeply, and half a surrogate pair.
    rows = [(bytearray(p.encode()), "t", 0, i, None, 0) for i, p in enumerate(["[" * 200_000, '{"venue":"\\ud800","symbol":"AB"}'])]
    table = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = {r.offset: r for r in msg.json_text(table).collect()}
    assert all(got[0][f] is None for f in PAYLOAD_FIELDS)
    assert got[1].venue is None and got[1].symbol == "AB"


def test_repeated_names_and_large_whole_times_decode(spark):
    # Payloads made up for the test.
    payloads = [
        '{"venue":"a","time":1,"notes":{"k":1,"k":2}}',
        '{"venue":"a","time":9007199254740993}',
        '{"venue":"a","time":" 9007199254740993 "}',
        '{"venue":"a","time":1e2}',
        '{"venue":"a","time":99999999999999999999}',
    ]
    rows = [(bytearray(p.encode()), "t", 0, i) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    got = {r.offset: (r.venue, r.time) for r in msg.decode_records(records).collect()}
    assert got == {0: ("a", 1), 1: ("a", 9007199254740993), 2: ("a", 9007199254740993), 3: ("a", 100), 4: ("a", None)}


def test_old_forecasts_are_recovered_and_sent_again(spark, tmp_path):
    # Keys and payloads made up for the test.
    old = '{"time":60,"prediction":"2.5"}'
    rows = [("v:A:B", old), (None, old), (":A", old), ("v:", old), ("v", old), ("v:C", '{"time":60,"prediction":1,"price":null,"x":[1]}'),
            ("v:D", '{"time":60,"prediction":1,"venue":"v"}'), ("v:E", '{"time":1.5,"prediction":1}'), ("v:F", '{"time":60}'), ("v:G", old + " x}"), ("v:H", None)]
    records = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", 0, i) for i, (k, v) in enumerate(rows)]
    spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset long").write.parquet(f"{tmp_path}/topic_messages.parquet")
    got = {r.offset: (r.venue, r.symbol, r.time, r.price) for r in publish.recover_old_forecasts(spark, str(tmp_path), f"{tmp_path}/topics").collect()}
    nameless = (None, None, 60, 2.5)
    assert got == {0: ("v", "A:B", 60, 2.5), 1: nameless, 2: nameless, 3: nameless, 4: nameless, 5: ("v", "C", 60, 1.0)}
    again = msg.decode_records(tp.read_messages(spark, "price_forecasts", f"{tmp_path}/topics")).collect()
    assert {(r.venue, r.symbol, r.time, r.price, r.avg_of_last_100_price) for r in again} == {("v", "A:B", 60, 2.5, None), ("v", "C", 60, 1.0, None)}
