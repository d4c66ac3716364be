"""Tables merged by key: any split into batches, late versions and stops give the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import DataFrame

from fuelscope.sources.versions import current_load_versions, current_rate_publications
from fuelscope.streaming import keyed

LOADS = "load_id long, ship_date date, fuel_charge_amount double, recorded_at timestamp"
RATES = "rate_id long, data_timestamp date, mode string, od_pair string, miles double, published_at timestamp"
START = dt.datetime(2021, 5, 1)


def _rows(df: DataFrame | None) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def versions():
    """Versions of 50 loads, some recorded at the same time as others, some sent twice."""
    rnd = random.Random(3)
    rows = {(n % 50, START + dt.timedelta(hours=rnd.randint(0, 30))) for n in range(300)}
    made = [(load, rnd.choice([None, START.date()]), rnd.choice([None, float("nan"), 1.0, 2.0]), at) for load, at in rows]
    return made + rnd.sample(made, 40)


def _merge_all(table, spark, rows, schema, seed):
    rnd = random.Random(seed)
    left = rnd.sample(rows, len(rows))
    while left:
        size = rnd.choice([2, 120, 200])
        table.merge(spark.createDataFrame(left[:size], schema))
        left = left[size:]
    return table.read()


def test_loads_are_the_same_in_any_split(spark, versions, scratch_dir):
    table = keyed.current_loads(spark, f"{scratch_dir}/loads", buckets=4)
    found = _merge_all(table, spark, versions, LOADS, 1).select("load_id", "recorded_at")
    latest = {}
    for load, _, _, at in versions:
        latest[load] = max(at, latest.get(load, at))
    assert _rows(found) == sorted(latest.items(), key=str)


def test_rates_are_the_same_in_any_split(spark, scratch_dir):
    rnd = random.Random(4)
    rows = [
        (n, START.date(), rnd.choice(["VAN", "van", None]), rnd.choice(["606-370", None]), 1.0 * n, START + dt.timedelta(days=rnd.randint(0, 2)))
        for n in range(60)
    ]
    found = _merge_all(keyed.current_rates(spark, f"{scratch_dir}/rates", buckets=3), spark, rows, RATES, 2)
    best = {}
    for row in rows:
        best[row[1:4]] = max(best.get(row[1:4], row), row, key=lambda r: (r[5], r[0]))
    assert _rows(found) == sorted(best.values(), key=str)


def test_history_is_repaired_by_late_versions(spark, versions, scratch_dir):
    table = keyed.load_history(spark, f"{scratch_dir}/history", buckets=4)
    found = _merge_all(table, spark, versions, LOADS, 5)
    by_load: dict[int, list] = {}
    for load, _, _, at in versions:
        by_load.setdefault(load, []).append(at)
    expected = []
    for load, times in by_load.items():
        times = sorted(set(times))
        expected += [(load, at, following) for at, following in zip(times, [*times[1:], None])]
    assert _rows(found.select("load_id", "recorded_at", "valid_to")) == sorted(expected, key=str)
    moment = START + dt.timedelta(hours=12)
    known = {load: max(at for at in times if at <= moment) for load, times in by_load.items() if min(times) <= moment}
    assert _rows(keyed.versions_at(found, moment).select("load_id", "recorded_at")) == sorted(known.items(), key=str)


def test_a_merge_rewrites_only_its_buckets_and_survives_a_stop(spark, versions, scratch_dir, monkeypatch):
    table = keyed.current_loads(spark, f"{scratch_dir}/loads", buckets=8)
    table.merge(spark.createDataFrame(versions, LOADS))
    before, rows = table.paths(), str(_rows(table.read()))
    late = spark.createDataFrame([(7, None, 9.0, START + dt.timedelta(days=9))], LOADS)

    def stop(*_):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            table.merge(late)
    assert str(_rows(table.read())) == rows and os.path.isdir(f"{scratch_dir}/loads/merge={2:012d}")
    assert table.merge(late) == 2 and table.merge(late, 2) == 2
    after = table.paths()
    assert len(set(before) - set(after)) == 1 == len(table.unread_paths())
    assert [row[2] for row in _rows(table.read()) if row[0] == 7] == [9.0]
    old, new = table.changes(2)
    assert old.count() == new.count() < 50


def test_stored_tables_equal_one_reduction(spark, odd_dir):
    from fuelscope.sources.tables import read_loads, read_rates

    assert keyed.load_current_versions(spark, odd_dir).count() == current_load_versions(read_loads(spark, odd_dir)).count()
    assert str(_rows(keyed.rate_current_publications(spark, odd_dir))) == str(_rows(current_rate_publications(read_rates(spark, odd_dir))))
    history = keyed.load_version_history(spark, odd_dir)
    latest = history.where("valid_to is null").select("load_id", "recorded_at")
    assert _rows(latest) == _rows(keyed.load_current_versions(spark, odd_dir).select("load_id", "recorded_at"))
    assert history.count() == read_loads(spark, odd_dir).select("load_id", "recorded_at").distinct().count()
