"""Jobs that store their results: the studies, quarantines and enriched loads."""

from __future__ import annotations

import os

from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.plans import reports
from fuelscope.plans.studies import run_load_study, run_rate_study

from .oracle import _close


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_run_load_study_writes_every_step(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "load_study")
    stored = run_load_study(spark, sf0001, out)
    names = set(os.listdir(out))
    expected = {"prepared_loads", "load_fuel_study", "load_trends", "load_distributions"}
    expected |= {f"load_median_{k}" for k in reports.KINDS} | {f"load_compare_{k}" for k in reports.KINDS}
    assert expected <= names
    a, b = _rows(stored), _rows(reports.load_fuel_study(spark, sf0001))
    assert len(a) == len(b) and all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_stored_comparisons_equal_their_reports(spark, sf0001, scratch_dir):
    run_load_study(spark, sf0001, os.path.join(scratch_dir, "loads"))
    run_rate_study(spark, sf0001, os.path.join(scratch_dir, "rates"))
    for name in ("load_compare_mode", "load_compare_haul", "load_distributions", "rate_compare_mode"):
        stored = spark.read.parquet(os.path.join(scratch_dir, name.split("_")[0] + "s", name))
        report = getattr(reports, name)(spark, sf0001)
        assert stored.columns == report.columns
        a, b = _rows(stored), _rows(report)
        assert len(a) == len(b) and all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_run_rate_study_writes_every_step(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "rate_study")
    stored = run_rate_study(spark, sf0001, out)
    assert {"rate_fuel_study", "rate_trends", "rate_median_mode", "rate_compare_haul"} <= set(os.listdir(out))
    assert stored.count() == reports.rate_fuel_study(spark, sf0001).count()


def test_quarantine_tables_and_counts(spark, sf0001, scratch_dir):
    q = L.load_quarantine(spark, sf0001)
    L.write_quarantine(q, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "qc"))
    counts = {r["reason"]: r["rows"] for r in spark.read.parquet(os.path.join(scratch_dir, "qc")).collect()}
    assert sum(counts.values()) == q.count()
    rq = R.rate_quarantine(spark, sf0001)
    L.write_quarantine(rq, os.path.join(scratch_dir, "rq"), os.path.join(scratch_dir, "rqc"))
    assert spark.read.parquet(os.path.join(scratch_dir, "rq")).count() == rq.count()


def test_load_segments_partitioned_by_week(spark, sf0001, scratch_dir):
    seg = L.load_segments(spark, sf0001)
    path = os.path.join(scratch_dir, "segments")
    L.write_load_segments(seg, path)
    assert any(d.startswith("data_timestamp=") for d in os.listdir(path))
    assert spark.read.parquet(path).count() == seg.count()
