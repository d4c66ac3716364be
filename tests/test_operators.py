"""Operators against brute-force answers on rows built here (ties, nulls, skew)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelscope.operators import (
    box_stats,
    compare_to_band,
    forward_mean,
    percent_ranks,
    projection_band,
    trend_points,
    trim,
    trim_cutoffs,
)
from fuelscope.operators import quantiles
from fuelscope.operators.quantiles import group_quantiles
from fuelscope.plans.approx import log_histogram_quantiles
from fuelscope.sources.versions import latest_rows


def _quantile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = (len(xs) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def _skewed_rows(seed=7, n=4000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; values repeat often.
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 200)) / 7.0
        rows.append((g, v))
    rows.append(("only_null", None))
    rows.append(("single", 3.5))
    return rows


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_group_quantiles_match_brute_force(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", probs).collect()}
    spark.conf.unset("spark.sql.exchange.reuse")
    groups = {g for g, _ in rows}
    assert set(got) == groups
    for g in groups:
        vals = [v for gg, v in rows if gg == g]
        for name, p in probs.items():
            exp = _quantile(vals, p)
            if exp is None:
                assert got[g][name] is None
            else:
                assert math.isclose(got[g][name], exp, rel_tol=1e-12)


def test_percent_ranks_match_brute_force(spark):
    rnd = random.Random(11)
    vals = [float(rnd.randint(0, 50)) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["v"]: r["rank"] for r in percent_ranks(df, "v").collect()}
    xs = [v for v in vals if v is not None]
    n = len(xs)
    for v, rank in got.items():
        assert rank == sum(1 for x in xs if x < v) / (n - 1)


@pytest.mark.parametrize(
    "values, kept",
    [
        (list(range(1, 22)), list(range(3, 20))),
        ([1, 1, 1, 1, 1, 2, 3, 4, 9, 9, 9], [2, 3, 4, 9, 9, 9]),
        ([5], []),
        ([5, 6], []),
        ([7, 7, 7, 7], []),
    ],
)
def test_trim_keeps_strict_rank_band(spark, values, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    cut = trim_cutoffs(df, "v")
    got = sorted(r[0] for r in trim(df, "v", cut).collect())
    assert got == [float(v) for v in kept]
    assert cut.n_kept == len(kept)
    if not kept:
        assert cut.low_cut is None and cut.high_cut is None


def test_trim_matches_brute_force_percent_rank(spark):
    rnd = random.Random(5)
    vals = [float(rnd.randint(0, 300)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    n = len(vals)
    expect = sorted(v for v in vals if 0.05 < sum(1 for x in vals if x < v) / (n - 1) < 0.95)
    got = sorted(r[0] for r in trim(df, "v", trim_cutoffs(df, "v")).collect())
    assert got == expect


def test_forward_mean_counts_rows(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 13)], "ds int, y double")
    got = [r["avg10"] for r in forward_mean(df, "y", "ds").orderBy("ds").collect()]
    assert got[:3] == [5.5, 6.5, 7.5]
    assert got[3:] == [None] * 9


def test_projection_band_rows_and_values(spark):
    import datetime as dt

    days = [dt.date(2020, 1, 6) + dt.timedelta(weeks=i) for i in range(12)]
    series = spark.createDataFrame([(d, 3.0) for d in days], "ds date, y double")
    rows = [("low_fsc", 2.0, 7.0), ("mid_fsc", 1.5, 6.0), ("high_fsc", 1.0, 5.0)]
    scen = spark.createDataFrame(rows, "scenario string, base_price double, mpg double")
    band = projection_band(series, scen).collect()
    assert len(band) == 3 * (12 - 9)
    vals = {r["rate"]: r["value"] for r in band if r["ds"] == days[0]}
    assert math.isclose(vals["low_fsc"], 1 / 7) and math.isclose(vals["mid_fsc"], 0.25) and math.isclose(vals["high_fsc"], 0.4)
    assert all(math.isclose(r["doe_rpm"], 0.5) for r in band)
    many = spark.range(1001).select(F.col("id").cast("string").alias("scenario"), F.lit(1.0).alias("base_price"), F.lit(5.0).alias("mpg"))
    assert projection_band(series, many).count() == 1001 * (12 - 9)


def test_box_stats_quartiles_whiskers_and_tripling(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (2, 3, 4, 1, 4, 1)
    base = [1, 2, 3, 4, 5, 9]
    once = box_stats(spark.createDataFrame([("a", float(v)) for v in base], "g string, v double"), ["g"], "v").first()
    thrice = box_stats(spark.createDataFrame([("a", float(v)) for v in base * 3], "g string, v double"), ["g"], "v").first()
    assert (once["q1"], once["median"], once["q3"]) == (2.25, 3.5, 4.75)
    assert (thrice["q1"], thrice["median"], thrice["q3"]) == (2.0, 3.5, 5.0)
    assert thrice["n"] == 18


def test_compare_keeps_unmatched_band_dates(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2020, 1, 6), dt.date(2020, 1, 13), dt.date(2020, 1, 20)
    band = spark.createDataFrame(
        [(d, 3.0, 3.0, 0.5, r, 0.1) for d in (d1, d2) for r in ("low_fsc", "mid_fsc", "high_fsc")],
        "ds date, y double, doe_avg double, doe_rpm double, rate string, value double",
    )
    meds = spark.createDataFrame([(d1, "a", 0.2), (d1, "b", 0.3), (d3, "a", 0.4)], "data_timestamp date, seg string, fuel_rpm double")
    out = compare_to_band(band, meds, "seg").collect()
    assert len(out) == 6 + 3
    assert sum(1 for r in out if r["ds"] == d2 and r["seg"] is None and r["fuel_rpm"] is None) == 3
    points = trend_points(compare_to_band(band, meds, "seg"), "seg").collect()
    assert {(p["kind"], p["series"]) for p in points if p["ds"] == d1} == {
        ("projected", "low_fsc"), ("projected", "mid_fsc"), ("projected", "high_fsc"), ("observed", "a"), ("observed", "b")
    }


def test_latest_rows_null_keys_and_ties(spark):
    rows = [
        (1, "a", None, 10, 5, 1.0),
        (2, "a", None, 10, 6, 2.0),  # same publication time: larger id wins
        (3, None, "x", 1, 1, 3.0),
        (4, None, "x", 2, 0, 4.0),
        (5, None, "x", 2, 0, 4.0),  # a plain repeat of id 4 apart from its id
    ]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string, t long, tie long, v double")
    got = {(r["k1"], r["k2"]): r["v"] for r in latest_rows(df, ["k1", "k2"], ["t", "tie"]).collect()}
    assert got == {("a", None): 2.0, (None, "x"): 4.0}


def test_log_histogram_median_within_one_percent(spark):
    rnd = np.random.default_rng(3)
    vals = rnd.lognormal(mean=-1.5, sigma=0.6, size=5000)
    df = spark.createDataFrame([("g" if i % 4 else "h", float(v)) for i, v in enumerate(vals)], "g string, v double")
    got = {r["g"]: r["m"] for r in log_histogram_quantiles(df, ["g"], "v", {"m": 0.5}).collect()}
    for g in ("g", "h"):
        xs = [float(v) for i, v in enumerate(vals) if (g == "g") == bool(i % 4)]
        exact = _quantile(xs, 0.5)
        assert abs(got[g] - exact) <= 0.01 * exact


def test_values_are_found_in_ever_finer_buckets(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 3)
    rnd = random.Random(13)
    vals = [rnd.choice([-1.0, 0.0, 1e-9, 0.31, 0.31 + rnd.random() * 1e-7, 0.31 + rnd.random() * 1e-14, 4e9]) for _ in range(800)] + [math.nan]
    df = spark.createDataFrame([(v,) for v in [*vals, None]], "v double")
    places = [0, 150, 400, 500, 799, 800]
    total, found = quantiles.values_at(df, "v", lambda rows: places)
    ordered = sorted(vals, key=lambda v: (math.isnan(v), v))
    assert total == 801
    for place, got in zip(places, found):
        same = [at for at, v in enumerate(ordered) if v == ordered[place] or at == place]
        assert (got.below, got.equal) == (same[0], len(same)) and str(got.value) == str(ordered[place])


def test_common_values_are_ranked_without_a_shuffle(spark):
    vals = [1.5] * 700 + [float(v) for v in range(300)]
    df = spark.createDataFrame([(n, v) for n, v in enumerate([*vals, None])], "id long, v double")
    got = {r["id"]: r["rank"] for r in quantiles.with_percent_rank(df, "v", "rank", common=10).collect()}
    assert got == {n: sum(x < v for x in vals) / 999 for n, v in enumerate(vals)}
