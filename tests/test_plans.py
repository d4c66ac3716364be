"""Plan shape: built-in expressions only, filters at the scan, balanced exact operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from fuelscope.operators.quantiles import group_quantiles
from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_functions(spark, sf0001):
    for df in (reports.load_fuel_study(spark, sf0001), reports.rate_fuel_study(spark, sf0001)):
        text = _plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rate_date_filter_reaches_the_scan(spark, sf0001):
    text = _plan(R.rate_prepare(spark, sf0001))
    assert "PushedFilters: [IsNotNull(data_timestamp), GreaterThan(data_timestamp,2018-10-27)]" in text


def test_quantiles_never_use_a_single_partition_window(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") / 7).alias("v"))
    text = _plan(group_quantiles(df, ["g"], "v", {"m": 0.5}))
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]


def test_week_labels_join_is_broadcast(spark, sf0001):
    text = _plan(L.load_prepare(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_bounded_weekly_tables_are_broadcast_by_the_reports_themselves(spark, sf0001):
    from fuelscope.plans import benefit

    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        # With automatic broadcasts off, only the reports' own bounded broadcasts remain.
        for k in keys:
            spark.conf.set(k, "-1")
        # Week labels, segment medians and national medians.
        assert _plan(benefit.national_rate_benefit(spark, sf0001)).count("BroadcastHashJoin") >= 3
        # Week labels and national medians.
        assert _plan(benefit.segment_spread_by_week(spark, sf0001)).count("BroadcastHashJoin") >= 2
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_superseded_rows_with_a_hot_load_match_brute_force(spark):
    import datetime as dt

    from fuelscope.plans.quality import superseded_rows

    base = dt.datetime(2021, 3, 1)
    rows = []
    # Load 1 holds most rows: many versions, repeated copies and two distinct rows at its latest time.
    for i in range(300):
        rows.append((1, base + dt.timedelta(hours=i % 40), float(i % 7)))
    rows.append((1, base + dt.timedelta(hours=39), 99.0))
    for load in range(2, 20):
        for v in range(load % 4 + 1):
            rows.append((load, base + dt.timedelta(days=v), 1.0))
            rows.append((load, base + dt.timedelta(days=v), 1.0))
    df = spark.createDataFrame(rows, "load_id long, recorded_at timestamp, fuel_charge_amount double")
    distinct = df.groupBy(*df.columns).count()
    got = superseded_rows(distinct).first()["superseded"]
    unique = set(rows)
    latest = {}
    for load, at, _ in unique:
        latest[load] = max(latest.get(load, at), at)
    expected = sum(1 for load, at, _ in unique if at < latest[load])
    assert got == expected
