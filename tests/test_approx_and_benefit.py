"""Reports without reference SQL, checked against exact answers computed another way.

The approximate reports are compared with the exact reports within the error
each one states; the national rate benefit with a brute-force pandas version
over the prepared loads.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fuelscope.plans import approx, benefit, loads


def test_approximate_medians_keep_every_group_within_one_percent(spark, sf001):
    exact = {
        (r["data_timestamp"], r["mode_type"]): r["fuel_rpm"] for r in loads.load_median_by_mode(spark, sf001).collect()
    }
    got = {
        (r["data_timestamp"], r["mode_type"]): r["fuel_rpm"]
        for r in approx.load_median_by_mode_approx(spark, sf001).collect()
    }
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.01 * abs(value), key


def test_approximate_cutoffs_lie_within_the_stated_rank_error(spark, sf001):
    study = loads.LoadStudy.from_path(spark, sf001)
    values = sorted(
        r["fuel_rpm"] for r in loads.valid_loads(study.current, study.window).select("fuel_rpm").collect()
    )
    row = approx.load_trim_cutoffs_approx(spark, sf001).first()
    n = len(values)
    assert row["n_valid"] == n

    def smaller_share(cut: float) -> float:
        return sum(1 for v in values if v < cut) / n

    assert row["low_cut"] in set(values) and row["high_cut"] in set(values)
    assert abs(smaller_share(row["low_cut"]) - 0.05) <= 0.005
    assert abs(smaller_share(row["high_cut"]) - 0.95) <= 0.005


def test_approximate_lane_counts_within_five_percent(spark, sf001):
    prepared = loads.load_prepare(spark, sf001).where(
        F.col("origin_zip3").isNotNull() & F.col("dest_zip3").isNotNull()
    )
    exact = {
        (r["data_timestamp"], r["mode_type"]): (r["lanes"], r["loads"])
        for r in prepared.groupBy("data_timestamp", "mode_type")
        .agg(F.countDistinct("origin_zip3", "dest_zip3").alias("lanes"), F.count(F.lit(1)).alias("loads"))
        .collect()
    }
    got = {
        (r["data_timestamp"], r["mode_type"]): (r["lanes"], r["loads"])
        for r in approx.lanes_per_week_approx(spark, sf001).collect()
    }
    assert set(got) == set(exact)
    for key, (lanes, count) in exact.items():
        assert got[key][1] == count
        assert abs(got[key][0] - lanes) <= 0.05 * lanes, key


def _brute_force_benefit(rows: pd.DataFrame) -> pd.DataFrame:
    national = rows.groupby("data_timestamp")["fuel_rpm"].median().rename("national_rpm")
    kinds = {"mode": "mode_short", "padd": "PADD_type", "region": "lane_region", "haul": "LOH_type"}
    parts = []
    for kind, col in kinds.items():
        part = rows[["data_timestamp", "fuel_rpm", "effective_miles"]].copy()
        part["segment_kind"] = kind
        part["segment"] = rows[col].astype(object).where(rows[col].notna(), None)
        parts.append(part)
    long_form = pd.concat(parts, ignore_index=True)
    keys = ["segment_kind", "data_timestamp", "segment"]
    seg = long_form.groupby(keys, dropna=False)["fuel_rpm"].median().rename("segment_rpm").reset_index()
    joined = long_form.merge(seg, on=keys, how="inner").merge(national.reset_index(), on="data_timestamp")
    joined["seg_charge"] = joined["segment_rpm"] * joined["effective_miles"]
    joined["nat_charge"] = joined["national_rpm"] * joined["effective_miles"]
    joined["err_seg"] = (joined["fuel_rpm"] - joined["segment_rpm"]).abs()
    joined["err_nat"] = (joined["fuel_rpm"] - joined["national_rpm"]).abs()
    out = joined.groupby(["segment_kind", "segment"], dropna=False).agg(
        weeks=("data_timestamp", "nunique"),
        loads=("fuel_rpm", "size"),
        miles=("effective_miles", "sum"),
        charge_at_segment_rate=("seg_charge", "sum"),
        charge_at_national_rate=("nat_charge", "sum"),
        mean_abs_error_segment=("err_seg", "mean"),
        mean_abs_error_national=("err_nat", "mean"),
    )
    out["benefit"] = out["charge_at_segment_rate"] - out["charge_at_national_rate"]
    return out.reset_index()


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_national_rate_benefit_matches_brute_force(spark, request, tables):
    base = request.getfixturevalue(tables)
    segmented = loads.LoadStudy.from_path(spark, base).segmented
    rows = segmented.select(
        "data_timestamp", "mode_short", "PADD_type", "lane_region", "LOH_type", "fuel_rpm", "effective_miles"
    ).toPandas()
    expected = {
        (r.segment_kind, None if r.segment is None or (isinstance(r.segment, float) and math.isnan(r.segment)) else r.segment): r
        for r in _brute_force_benefit(rows).itertuples()
    }
    got = benefit.national_rate_benefit(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["segment_kind"], r["segment"])]
        assert r["weeks"] == e.weeks and r["loads"] == e.loads
        for name in [
            "miles",
            "charge_at_segment_rate",
            "charge_at_national_rate",
            "benefit",
            "mean_abs_error_segment",
            "mean_abs_error_national",
        ]:
            assert math.isclose(r[name], getattr(e, name), rel_tol=1e-9, abs_tol=1e-6), (r["segment_kind"], name)
