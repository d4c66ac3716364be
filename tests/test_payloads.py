"""Price payload parsing: odd payloads built here, and a round trip through JSON."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fuelscope.sources import payloads
from fuelscope.sources.payloads import invalid_payloads, price_json_records, price_series, select_series
from fuelscope.sources.tables import read_payloads

FETCH_1 = dt.datetime(2021, 3, 1, 14, 0)
FETCH_2 = dt.datetime(2022, 11, 20, 14, 0)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, ticker string, geography string, fetched_at timestamp, payload string")


def test_odd_payloads(spark):
    # Made-up responses covering the formats a price feed sends.
    rows = [
        (1, "DOE", "USA", FETCH_1, '[{"data_Timestamp": "2020-01-06T00:00:00", "data_Value": 3.0},'
         ' {"data_Timestamp": "2020-01-06T00:00:00", "data_Value": 3.0},'
         ' {"data_Timestamp": "2020-01-12T23:30:00-05:00", "data_Value": "3.1", "meta": {"src": "x"}},'
         ' {"data_Timestamp": "2020-01-20T00:00:00", "data_Value": null},'
         ' {"data_Timestamp": "garbage", "data_Value": 9.9}]'),
        (2, "DOE", "USA", FETCH_2, '[{"data_Timestamp": "2020-01-27T00:00:00", "data_Value": 3.3},'
         ' {"data_Timestamp": "2020-01-06T00:00:00", "data_Value": 2.9}]'),
        (3, "DOE", "USA", FETCH_2, '[{"data_Timestamp": "2020-02-03T00:00:00", "data_Val'),
        (4, "DOE", "usa", FETCH_1, "[]"),
        (5, "DOE", "PADD1", FETCH_1, '{"data_Timestamp": "2020-01-06", "data_Value": 1.0}'),
    ]
    payloads = _payloads(spark, rows)
    got = {(r["geography"], r["ds"]): (r["y"], r["fetched_at"]) for r in price_series(payloads).collect()}
    assert got == {
        ("USA", dt.date(2020, 1, 6)): (2.9, FETCH_2),
        ("USA", dt.date(2020, 1, 12)): (3.1, FETCH_1),
        ("USA", dt.date(2020, 1, 27)): (3.3, FETCH_2),
    }
    assert sorted(r["payload_id"] for r in invalid_payloads(payloads).collect()) == [3, 5]


def test_round_trip_through_json(spark, sf0001):
    series = price_series(read_payloads(spark, sf0001))
    rebuilt = series.groupBy("ticker", "geography", "fetched_at").agg(
        F.to_json(
            F.sort_array(F.collect_list(F.struct(F.col("ds").cast("string").alias("data_Timestamp"), F.col("y").alias("data_Value"))))
        ).alias("payload")
    ).withColumn("payload_id", F.monotonically_increasing_id())
    again = price_series(rebuilt.select("payload_id", "ticker", "geography", "fetched_at", "payload"))
    assert sorted(series.collect()) == sorted(again.collect())


def test_series_selection_is_exact_and_inclusive(spark, sf0001):
    series = price_series(read_payloads(spark, sf0001))
    got = select_series(series, "DOE", "USA", "2019-01-07", "2019-01-28").orderBy("ds").collect()
    days = [r["ds"] for r in got]
    assert days[0] == dt.date(2019, 1, 7) and days[-1] == dt.date(2019, 1, 28)
    everything = series.where((F.col("ticker") == "DOE") & (F.col("geography") == "USA")).collect()
    assert sorted(days) == sorted(r["ds"] for r in everything if dt.date(2019, 1, 7) <= r["ds"] <= dt.date(2019, 1, 28))
    assert select_series(series, "DOE", "Usa", None, None).count() == 0


def test_stray_elements_and_trailing_text(spark):
    # Payloads made up for the test: a stray element loses only itself; text after the array makes it invalid.
    record = '{"data_Timestamp": "2020-01-06", "data_Value": %s}'
    rows = [(1, "[1, " + record % 3 + "]"), (2, "[" + record % 3 + "] trailing"), (3, "[" + record % '"3.5d"' + ", " + record % '"3.5"' + "]")]
    df = spark.createDataFrame([(n, "DOE", "USA", None, text) for n, text in rows], "payload_id long, ticker string, geography string, fetched_at timestamp, payload string")
    found = [(r["payload_id"], r["data_Value"]) for r in payloads.price_json_records(df).collect()]
    assert sorted(found) == [(1, "3"), (3, "3.5"), (3, "3.5d")]
    assert [r["payload_id"] for r in payloads.invalid_payloads(df).collect()] == [2]
    numbers = spark.createDataFrame([("3.5d",), ("3.5",), ("-1e3",), ("NaN",)], "t string").select(payloads.numeric_value(F.col("t")).alias("v"))
    assert [r["v"] for r in numbers.collect()] == [None, 3.5, -1000.0, None]


def test_a_string_that_spells_a_record_is_not_one(spark):
    record = '{"data_Timestamp": "2021-01-04", "data_Value": 2.5}'
    payload = "[" + record + ", " + json.dumps(record.replace("2.5", "9.5")) + ', 7, null]'
    repeated = '[{"data_Timestamp": "2021-01-11", "data_Value": 1, "data_Value": 3.5}]'
    df = spark.createDataFrame([(1, payload), (2, repeated)], "payload_id long, payload string")
    assert {(r["payload_id"], r["data_Timestamp"]) for r in price_json_records(df).collect()} == {(1, "2021-01-04"), (2, "2021-01-11")}
    assert price_json_records(df).count() == 2
