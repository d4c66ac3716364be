"""Every report with reference SQL against DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from fuelscope.plans import prices, prices_sql, quality, quality_sql
from fuelscope.streaming import streams

from .oracle import assert_same_rows

CASES = {
    "price_series_ingest": (prices.price_series_ingest, prices_sql.PRICE_SERIES_INGEST_SQL),
    "ticker_series": (prices.ticker_series, prices_sql.TICKER_SERIES_SQL),
    "custom_series": (prices.custom_series, prices_sql.CUSTOM_SERIES_SQL),
    "projection_band": (prices.projection_band, prices_sql.PROJECTION_BAND_SQL),
    "projection_band_all_series": (prices.projection_band_all_series, prices_sql.PROJECTION_BAND_ALL_SERIES_SQL),
    "band_averages": (prices.band_averages, prices_sql.BAND_AVERAGES_SQL),
    "price_rolling_means": (prices.price_rolling_means, prices_sql.PRICE_ROLLING_MEANS_SQL),
    "price_revisions": (prices.price_revisions, prices_sql.PRICE_REVISIONS_SQL),
    "price_series_gaps": (prices.price_series_gaps, prices_sql.PRICE_SERIES_GAPS_SQL),
    "surcharge_schedules": (prices.surcharge_schedules, prices_sql.SURCHARGE_SCHEDULES_SQL),
    "data_quality_report": (quality.data_quality_report, quality_sql.DATA_QUALITY_REPORT_SQL),
    "price_payload_stream": (streams.price_payload_stream, prices_sql.PRICE_SERIES_INGEST_SQL),
}

# Reports checked again on the copy of the tables with nulls, repeats and repeated keys.
ODD_CASES = ["price_series_ingest", "data_quality_report"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)
