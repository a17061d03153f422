"""Column helpers on small, hand-made rows, odd values included."""

import datetime as dt

import pytest

from chainops.functions import json as J
from chainops.functions.text import has_outer_ws, trim_ws, valid_item_name
from chainops.functions.time import bucket_of, utc
from chainops.operators.sales import trailing_range


def test_json_types_tell_absent_null_number_and_string(spark):
    bodies = ['{"qty": 5}', '{"qty": "5"}', '{"qty": 1.5}', '{"qty": 2.0}', '{"qty": null}', "{}", "null",
              "not json", '{"qty": 1e2}', '{"qty": true}', "[1]", '{"qty": -3}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    df, v = J.with_parsed(df)
    out = df.select("body", J.whole_number(v, "qty").alias("n"), J.present(v, "qty").alias("p"),
                    J.is_null_value(v, "qty").alias("z")).collect()
    got = {r.body: (r.n, r.p, r.z) for r in out}
    assert got['{"qty": 5}'] == (5, True, False)
    assert got['{"qty": "5"}'] == (None, True, False)
    assert got['{"qty": 1.5}'] == (None, True, False)
    assert got['{"qty": 2.0}'] == (2, True, False)
    assert got['{"qty": null}'] == (None, True, True)
    assert got["{}"] == (None, False, False)
    assert got["not json"] == (None, False, False)
    assert got['{"qty": 1e2}'] == (100, True, False)
    assert got['{"qty": true}'] == (None, True, False)
    assert got['{"qty": -3}'] == (-3, True, False)


def test_trim_and_name_rules(spark):
    names = ["Nori Crisps", "  Tea  ", "Café Latte", "-Tea", "", "X" * 60, "X" * 61, "tab\t", "ok\n", None, "a.b_c-d"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select("name", trim_ws("name").alias("t"), valid_item_name("name").alias("ok"),
                     has_outer_ws("name").alias("ws")).collect()
    got = {r.name: (r.t, r.ok, r.ws) for r in rows}
    assert got["  Tea  "] == ("Tea", True, True)
    assert got["Café Latte"][1] is False
    assert got["-Tea"][1] is False
    assert got[""][1] is False
    assert got["X" * 60][1] is True
    assert got["X" * 61][1] is False
    assert got["tab\t"] == ("tab", True, True)
    assert got["ok\n"] == ("ok", True, True)
    assert got[None][1] is False
    assert got["a.b_c-d"][1] is True


def test_buckets_are_utc_and_weeks_start_monday(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(utc(2025, 6, 1, 3),), (utc(2025, 5, 28, 23, 59),)], "ts timestamp")
        got = df.select(bucket_of("ts", "day").alias("d"), bucket_of("ts", "week").alias("w"),
                        bucket_of("ts", "month").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].d == dt.date(2025, 6, 1) and got[0].w == dt.date(2025, 5, 26) and got[0].m == dt.date(2025, 6, 1)
    assert got[1].d == dt.date(2025, 5, 28) and got[1].w == dt.date(2025, 5, 26)


def test_trailing_range_rules():
    start, end = trailing_range("day", 21, utc(2025, 5, 31, 18, 30))
    assert start == utc(2025, 5, 11) and end == utc(2025, 5, 31)
    start, end = trailing_range("week", 3, utc(2025, 5, 28, 12), include_current=True)
    assert start == utc(2025, 5, 12) and end == utc(2025, 5, 28, 12)
    start, _ = trailing_range("month", 3, utc(2025, 1, 15))
    assert start == utc(2024, 11, 1)
    # Out of range falls back to the default instead of being clamped.
    assert trailing_range("day", None, utc(2025, 5, 31))[0] == utc(2025, 5, 11)
    assert trailing_range("day", 181, utc(2025, 5, 31))[0] == utc(2024, 12, 2)
    for wrong in (2.5, 0, True):
        with pytest.raises(ValueError):
            trailing_range("day", wrong, utc(2025, 5, 31))
    with pytest.raises(ValueError):
        trailing_range("year", 2, utc(2025, 5, 31))
