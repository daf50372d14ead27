"""The strict record rule and the numeric and time parsers."""

import datetime

from pyspark.sql import functions as F

from shoptrail.functions.parsing import is_blank, iso_instant, numeric_double, strict_record, truncated_int

from shoptrail.operators.cleaning import raw_event_parse

from tests.conftest import lines_frame

# Made-up raw lines covering every malformed shape the producer is known to emit.
GOOD = [
    '{"timestamp": "2026-02-05T10:00:00+00:00", "user_id": "u_1"}',
    '  {"timestamp": "x"}  ',
    '{"timestamp": "x", "client": {"os": "a", "b": [1, {"c": 2}]}}',
    '{}',
    '{"timestamp": "caf\\u00e9"}',
]
BAD = [
    '{"timestamp": "x"}}',
    "{'timestamp': 'x'}",
    '{broken',
    '{"timestamp": "x", "event_typ',
    '{"timestamp": "x"} trailing',
    '{"timestamp": "x"}, {"timestamp": "y"}',
    '{"timestamp": "x"}]',
    '{"timestamp": "x"}]}',
    '{"timestamp": "x"}] junk}',
    '{"timestamp": "x"},{"timestamp": "x"}]',
    '{"timestamp": NaN}',
    '{"quantity": 01}',
    '[{"timestamp": "x"}]',
    '"just text"',
    'null',
    '\t',
    '{"timestamp": "tab\there"}',
]
BLANK = ["", "   "]


def test_strict_record_accepts_only_single_objects(spark):
    df = lines_frame(spark, GOOD + BAD + BLANK).select(
        "line", strict_record(F.col("line")).isNotNull().alias("ok"), is_blank(F.col("line")).alias("blank")
    )
    got = {r.line: (r.ok, r.blank) for r in df.collect()}
    for line in GOOD:
        assert got[line] == (True, False), line
    for line in BAD:
        assert got[line] == (False, False), line
    for line in BLANK:
        assert got[line][1] is True


def test_values_keep_json_text_and_exact_keys(spark):
    line = '{"Timestamp": "A", "user_id": 5, "price": 2.5, "category": "caf\\u00e9", "session_id": null}'
    rec = lines_frame(spark, [line]).select(strict_record(F.col("line")).alias("r")).first().r
    assert rec["timestamp"] is None
    assert rec["user_id"] == "5"
    assert rec["price"] == "2.5"
    assert rec["category"] == "café"
    assert rec["session_id"] is None


def test_numeric_text(spark):
    cases = {
        "3": 3.0, " 4 ": 4.0, "2.5": 2.5, "-1.5": -1.5, "1e2": 100.0, ".5": 0.5,
        "n/a": None, "12,99": None, "NaN": None, "Infinity": None, "": None, "1_000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", numeric_double(F.col("t")).alias("d")
    )
    assert {r.t: r.d for r in df.collect()} == cases


def test_truncated_int(spark):
    cases = {2.7: 2, -0.5: 0, 2147483647.9: 2147483647, 2147483648.0: None, 99999999999.0: None, -3.0: -3}
    df = spark.createDataFrame([(k,) for k in cases], "v double").select(
        "v", truncated_int(F.col("v")).alias("i")
    )
    got = {r.v: r.i for r in df.collect()}
    assert got[2.7] == 2 and got[-0.5] == 0 and got[2147483647.9] == 2147483647
    assert got[2147483648.0] is None and got[99999999999.0] is None


def test_iso_instant_needs_a_zone(spark):
    cases = {
        "2026-02-05T10:00:00.123456+00:00": datetime.datetime(2026, 2, 5, 10, 0, 0, 123456),
        "2026-02-05T10:00:00Z": datetime.datetime(2026, 2, 5, 10, 0),
        "2026-02-05T10:00:00+05:30": datetime.datetime(2026, 2, 5, 4, 30),
        "2026-02-05T23:30:00-02:00": datetime.datetime(2026, 2, 6, 1, 30),
        "2026-02-31T10:00:00+00:00": None,
        "2026-02-05T10:00:00": None,
        "2026-02-05 10:00:00+00:00": None,
        "1770000000": None,
        "yesterday": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", F.date_format(iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s")
    )
    got = {r.t: r.s for r in df.collect()}
    for text, want in cases.items():
        expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert got[text] == expect, text


def test_raw_parse_keeps_number_spelling(spark):
    # made-up numbers in spellings that the JSON reader would shorten
    line = '{"timestamp": 1e2, "price": 2.50, "quantity": "3.0", "user_id": 12.10}'
    row = raw_event_parse(lines_frame(spark, [line])).first()
    assert (row["timestamp"], row["price"], row["quantity"], row["user_id"]) == ("1e2", "2.50", "3.0", "12.10")
