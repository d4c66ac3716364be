"""Load and rate reports over a few made-up rows whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fuelscope.plans import loads, rates

LOADS = (
    "load_id long, ship_date date, transportation_mode_description string, origin_zip3 string, dest_zip3 string, "
    "distance_imp double, fuel_charge_amount double, recorded_at timestamp"
)
RATES = (
    "rate_id long, data_timestamp date, mode string, od_pair string, miles double, effective_fuel_charge double, published_at timestamp"
)
DAY, NOW = dt.date(2020, 1, 7), dt.datetime(2020, 1, 9)


@pytest.fixture()
def tables(spark, scratch_dir):
    """Seven loads of one week at 10 to 70 cents a mile; the first was once recorded at 9 dollars a mile."""
    rows = [(0, DAY, "TRUCKLOAD (DRY VAN)", "606", "900", 100.0, 900.0, dt.datetime(2020, 1, 8))]
    rows += [
        (n, DAY, "TRUCKLOAD (DRY VAN)" if n % 2 else "TRUCKLOAD (TEMP-CONTROLLED)", "606", "900" if n < 4 else "100", 100.0, 10.0 * (n + 1), NOW)
        for n in range(7)
    ]
    spark.createDataFrame(rows, LOADS).write.parquet(f"{scratch_dir}/freight_loads.parquet")
    published = [(n, dt.date(2020, 1, 5), "VAN", "606-900", 200.0, 40.0 + 20 * n, NOW) for n in range(3)]
    published += [(9, dt.date(2020, 1, 5), "VAN", "606-100", 200.0, 20.0, NOW), (10, dt.date(2020, 1, 5), "VAN", "606-100", 0.0, 20.0, dt.datetime(2020, 1, 8))]
    spark.createDataFrame(published, RATES).write.parquet(f"{scratch_dir}/lane_rates.parquet")
    return scratch_dir


def test_trim_drops_the_lowest_and_highest_load(spark, tables):
    # Ranks are 0, 1/6, ... 1; only those strictly between 0.05 and 0.95 stay.
    kept = {r["load_id"]: round(r["fuel_rpm"], 6) for r in loads.load_prepare(spark, tables).collect()}
    assert kept == {1: 0.2, 2: 0.3, 3: 0.4, 4: 0.5, 5: 0.6}


def test_weekly_medians_by_segment(spark, tables):
    # Dry van: 20, 40 and 60 cents.  Temperature-controlled: 30 and 50 cents.
    by_mode = sorted(round(r["fuel_rpm"], 6) for r in loads.load_median_by_mode(spark, tables).collect())
    assert by_mode == [0.4, 0.4]
    # To ZIP3 900, in PADD 5: 20, 30 and 40 cents.  To 100: 50 and 60 cents.
    by_padd = {r["PADD_type"]: round(r["fuel_rpm"], 6) for r in loads.load_median_by_padd(spark, tables).collect()}
    assert by_padd == {"half PADD5": 0.3, "not PADD5": 0.55}


def test_rate_median_takes_the_last_publication_of_each_lane(spark, tables):
    # Lane 606-900 was last published with 80 dollars for 200 miles, 606-100 with 20 dollars.
    found = [round(r["fuel_rpm"], 6) for r in rates.rate_median_by_mode(spark, tables).collect()]
    assert found == [0.25]
