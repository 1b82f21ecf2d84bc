"""Column expressions on hand-made edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from rateline.functions import columns as C


def test_round_to_week_nearest_sunday_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(947073599,), (947073600,), (946771200,), (0,), (-43201,)], "x long")
        got = [r[0] for r in df.select(F.unix_seconds(C.round_to_week("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    days = [dt.datetime.fromtimestamp(s, dt.timezone.utc).date().isoformat() for s in got]
    assert days == ["2000-01-02", "2000-01-09", "2000-01-02", "1970-01-04", "1969-12-28"]


def test_release_year_by_position(spark):
    titles = ["X (1995)", "X (1999-2001)", "X (1995) ", "X (95)", "No Year", "", None,
              "2001: Beta (Le Beta) (1968)", "Été (2003)", "1995"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(C.release_year("t")).collect()]
    assert got == [1995, 2001, None, None, None, None, None, 1968, 2003, None]


def test_split_fixed_keeps_tail_and_pads(spark):
    lines = ["3::X (2001)::A::B", "4::Short (2002)", "", ":::", '1::"Quoted" Tale (1999)::A']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [tuple(r) for r in df.select(*C.split_fixed("l")).collect()]
    assert got == [("3", "X (2001)", "A::B"), ("4", "Short (2002)", ""), ("", "", ""), ("", ":", ""),
                   ("1", '"Quoted" Tale (1999)', "A")]


def test_replace_delimiter_left_to_right(spark):
    df = spark.createDataFrame([("1::2:::3",), ("a:b\tc",)], "l string")
    got = [r[0] for r in df.select(C.replace_delimiter("l")).collect()]
    assert got == ["1\t2\t:3", "a:b\tc"]


def test_number_parsing_is_strict(spark):
    texts = [" 12 ", "+3", "-4", "abcd", "1.5", "﻿1", "", "99999999999999999999", ".5", "4,5", "NA"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(C.parse_long(C.trim_chars("s")), C.parse_decimal(C.trim_chars("s"))).collect()
    assert [r[0] for r in rows] == [12, 3, -4, None, None, None, None, None, None, None, None]
    assert [r[1] for r in rows] == [12.0, 3.0, -4.0, None, 1.5, None, None, 1e20, 0.5, None, None]


def test_genre_tags_keep_empty_and_repeated(spark):
    df = spark.createDataFrame([(None,), ("",), ("A||B",), ("A|A",)], "g string")
    got = [r[0] for r in df.select(C.genre_tags("g")).collect()]
    assert got == [None, [""], ["A", "", "B"], ["A", "A"]]


def test_utc_day_and_delay(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 1, 4, 23, 59, 59, 500000), 946684800)], "ts timestamp, t long")
    row = df.select(C.utc_day("ts"), C.whole_seconds_between("ts", "t"),
                    C.later_than("ts", "t", 3 * 86400)).first()
    assert row[0] == dt.date(2000, 1, 4)
    assert row[1] == 3 * 86400 + 86399
    assert row[2] is True


def test_utc_weekday_and_hour_match_python_in_any_session_zone(spark):
    times = [0, 86399, 86400, -1, 946684799, 946684800, 1230940800, 1230940799, None]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(t,) for t in times], "x long")
        got = [(r[0], r[1]) for r in df.select(C.utc_weekday("x"), C.utc_hour("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = []
    for t in times:
        if t is None:
            want.append((None, None))
            continue
        d = dt.datetime.fromtimestamp(t, dt.timezone.utc)
        want.append((d.isoweekday() % 7 + 1, d.hour))
    assert got == want
