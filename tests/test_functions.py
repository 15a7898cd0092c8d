"""Scalar parsing and file-name rules on small, hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from campaign_warehouse.functions import is_dated_csv, is_month_file, name_date, parse_integer, parse_log_date


def test_parse_integer(spark):
    cases = [(" 007", 7), ("+17", 17), ("-5", -5), ("12.0", None), ("1e3", None), ("1,204", None),
             ("n/a", None), ("-", None), (" 88", 88), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("00000000000000000000042", 42), ("", None), (None, None),
             ("12\n", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert got == [v for _, v in cases]


def test_parse_log_date(spark):
    cases = [("2016-05-01", 1462060800), (" 2016-05-01 ", 1462060800), ("2016-05-01 04:00:00", 1462075200),
             ("7/4/2016", 1467590400), ("07/04/2016", 1467590400), ("2016-06-31", None), ("2015-02-29", None),
             ("2016-05-01 24:00:00", None), ("n/a", None), ("TOTAL", None), (None, None),
             ("2016-5-1", None), ("13/1/2016", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_log_date("s")).collect()]
    assert got == [v for _, v in cases]


def test_parse_log_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2016-05-01",)], "s string")
        assert df.select(parse_log_date("s")).first()[0] == 1462060800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_file_name_rules(spark):
    names = {
        "Feed_2016-05-01.csv": (True, True, dt.date(2016, 5, 1)),
        "Feed_2016-05-31_v2.csv": (True, True, dt.date(2016, 5, 31)),
        "Feed_2016-05-99.csv": (True, True, None),
        "Feed_2016-06-01.csv": (False, True, dt.date(2016, 6, 1)),
        "Feed_2016-5-1.csv": (False, False, None),
        "Feed_2016-05-01.CSV": (False, False, dt.date(2016, 5, 1)),
        "Feed_2016-05-01.csv.gz": (False, False, dt.date(2016, 5, 1)),
        "Advertisers.csv": (False, False, None),
        "_Feed_2016-05-02.csv": (True, True, dt.date(2016, 5, 2)),
    }
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r[0]: (r[1], r[2], r[3]) for r in df.select(
        "file_name", is_month_file("file_name", 2016, 5), is_dated_csv("file_name"), name_date("file_name")).collect()}
    assert got == names


def _integer_or_none(text):
    """Plain-Python statement of the integer rule: spaces trimmed, optional sign, digits,
    within the signed 64-bit range."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(1 << 63) <= v < (1 << 63) else None


def test_parse_integer_matches_plain_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["0", "7", "9", "+", "-", " ", "\t", "\n", "\x00", "\x1f", ".", "e", "x",
                              "\u00a0", "\u3000", "\u0663", "\uff17", "9223372036854775807",
                              "9223372036854775808", "00"])
    texts = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join)), min_size=50, max_size=50)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(parse_integer("s")).collect()]
        assert got == [_integer_or_none(v) for v in values]

    check()
