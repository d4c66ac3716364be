"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fuelscope.functions import (
    haul_class,
    haul_order,
    iso_weekday,
    lane_parts,
    lane_region,
    padd_class,
    per_mile,
    per_mile_cents,
    schedule_surcharge,
    utc_date,
    week_first_day,
    week_index,
    zip1_text,
    zip3_code,
    zip_region,
)
from fuelscope.sources.payloads import calendar_date, numeric_value


def _col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_week_index_sunday_boundaries(spark):
    days = [dt.date(2018, 10, 27), dt.date(2018, 10, 28), dt.date(2018, 11, 3), dt.date(2018, 11, 4), dt.date(2022, 11, 14)]
    got = [r[0] for r in _col(spark, days, "date").select(week_index(F.col("x"))).collect()]
    assert got == [0, 1, 1, 2, 212]
    first = spark.range(1).select(week_first_day(F.lit(1))).first()[0]
    assert first == dt.date(2018, 10, 28)


def test_iso_weekday_and_utc_date(spark):
    df = _col(spark, [dt.date(2018, 11, 5), dt.date(2018, 11, 4)], "date")
    assert [r[0] for r in df.select(iso_weekday(F.col("x"))).collect()] == [1, 7]
    ts = spark.sql("select timestamp'2020-01-05 23:30:00' as t")
    assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2020, 1, 5)


def test_zip_parsing_keeps_leading_zero_and_rejects_malformed(spark):
    vals = ["070", "K1A", "7", " 070", "0700", "N/A", None, "070\n"]
    rows = _col(spark, vals, "string").select(zip3_code(F.col("x")), zip1_text(F.col("x"))).collect()
    assert rows[0] == (70, "0")
    assert all(r == (None, None) for r in rows[1:])


def test_lane_parts(spark):
    df = _col(spark, ["070-900", "070_900", "070900", " 70-900", "07A-900", None], "string")
    parts = lane_parts(F.col("x"))
    rows = df.select(parts["origin_zip3"], parts["dest_zip3"], parts["origin_zip1"], parts["dest_zip1"]).collect()
    assert rows[0] == (70, 900, "0", "9")
    assert rows[1] == (70, 900, "0", "9")
    assert all(r == (None, None, None, None) for r in rows[2:])


def test_padd_class_first_match_and_nulls(spark):
    pairs = [(889, 889), (889, 888), (888, 888), (None, 900), (None, 100), (100, None)]
    df = spark.createDataFrame(pairs, "o long, d long")
    got = [r[0] for r in df.select(padd_class(F.col("o"), F.col("d"))).collect()]
    assert got == ["full PADD5", "half PADD5", "not PADD5", "half PADD5", None, None]
    swapped = [r[0] for r in df.select(padd_class(F.col("d"), F.col("o"))).collect()]
    assert swapped == got


def test_regions_and_lane_region(spark):
    df = spark.createDataFrame([("0", "9"), ("9", "0"), ("8", None), ("3", "7"), ("x", "1")], "a string, b string")
    got = [r[0] for r in df.select(lane_region(zip_region(F.col("a")), zip_region(F.col("b")))).collect()]
    assert got == ["west-atlantic", "west-atlantic", None, "south-south", None]


def test_haul_class_and_order(spark):
    miles = [0.0, 99.9, 100.0, 250.0, 500.0, 750.0, 1000.0, None, float("nan"), -5.0]
    got = [r[0] for r in _col(spark, miles, "double").select(haul_class(F.col("x"))).collect()]
    assert got == ["city", "city", "short", "mid", "tweener", "long", "extra-long", "extra-long", "extra-long", "city"]
    order = [r[0] for r in _col(spark, ["city", "extra-long", "other", None], "string").select(haul_order(F.col("x"))).collect()]
    assert order == [1, 6, None, None]


def test_per_mile_and_cents(spark):
    df = spark.createDataFrame(
        [(50.0, 100.0), (50.0, 0.0), (None, 100.0), (float("nan"), 1.0), (1e308, 1e-10), (57.0, 200.0), (-0.125, 1.0)],
        "c double, m double",
    )
    got = df.select(per_mile(F.col("c"), F.col("m")), per_mile_cents(F.col("c"), F.col("m"))).collect()
    assert got[0] == (0.5, 0.5)
    assert got[1] == (None, None) and got[2] == (None, None) and got[3] == (None, None) and got[4] == (None, None)
    # 100 * 57 / 200 is exactly 28.5, rounded away from zero.
    assert got[5][1] == 0.29
    assert got[6][1] == -0.13


def test_schedule_surcharge_rounds_up_on_doubles(spark):
    df = _col(spark, [4.0, 2.06, 1.0], "double")
    got = [r[0] for r in df.select(schedule_surcharge(F.col("x"), 1.22, 6.0, True)).collect()]
    assert got == [0.47, 0.15, -0.03]
    lin = df.select(schedule_surcharge(F.col("x"), 1.2, 6.0, False)).first()[0]
    assert abs(lin - (4.0 - 1.2) / 6.0) < 1e-15


def test_calendar_date_and_numeric_value(spark):
    df = spark.createDataFrame(
        [("2020-01-06T23:30:00-05:00", "2.5"), ("2020-01-06", " 3.1 "), ("x", None), ("2020-13-01", "abc"), ("2020-1-6T00", "1")],
        "t string, v string",
    )
    got = df.select(calendar_date(F.col("t")), numeric_value(F.col("v"))).collect()
    assert got[0] == (dt.date(2020, 1, 6), 2.5)
    assert got[1] == (dt.date(2020, 1, 6), 3.1)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4][0] is None
