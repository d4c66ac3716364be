"""The whole load and rate studies as one job each, writing every intermediate table.

Each step is written and read back before the next one uses it, so the
stored tables are what the later steps and any reader see, and a lost
executor never forces earlier steps to be recomputed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.operators.boxstats import box_stats
from fuelscope.operators.checkpointing import materialize, shared_folder
from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.plans.prices import LOAD_END, LOAD_START, RATE_START, band_for, schedules_from, with_schedule_columns
from fuelscope.plans.reports import KINDS, Comparisons, band_average_columns, load_comparisons, study_by_mode
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_loads, read_payloads, read_rates, read_scenarios, read_schedules
from fuelscope.sources.versions import current_load_versions, current_rate_publications

# A sink stores a DataFrame under a name and returns the stored copy.
Sink = Callable[[str, DataFrame], DataFrame]


def folder_sink(spark: SparkSession, out_dir: str) -> Sink:
    """Store each table as Parquet under ``out_dir/<name>``."""

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return store


class _StoredStudy:
    """Adapter giving Comparisons the stored medians instead of recomputing them."""

    def __init__(self, medians: dict[str, DataFrame]):
        self._medians = medians

    def medians(self, kind: str, ordered: bool = True) -> DataFrame:
        return self._medians[kind]


def _compared(cmp: Comparisons, kind: str, schedules: DataFrame | None) -> DataFrame:
    """One comparison; that by mode also has the shippers' schedules, if there are any."""
    rows = cmp.comparison(kind)
    return with_schedule_columns(rows, schedules_from(schedules)) if kind == "mode" and schedules is not None else rows


def write_load_study(
    current_loads: DataFrame,
    series: DataFrame,
    scenarios: DataFrame,
    sink: Sink,
    window: L.LoadWindow = L.LoadWindow(),
    start: str | None = LOAD_START,
    end: str | None = LOAD_END,
    schedules: DataFrame | None = None,
) -> DataFrame:
    """Run the load study from current load versions and parsed price series.

    Writes prepared_loads, load_median_<kind> and load_compare_<kind> for the four
    segment kinds, load_trends, load_distributions and load_fuel_study, and
    returns the stored load_fuel_study.
    """
    study = L.LoadStudy(current_loads, window, current=current_loads)
    prepared = sink("prepared_loads", study.prepared)
    segmented = L.with_segments(prepared)
    medians = {
        k: sink(
            f"load_median_{k}",
            L.segment_medians(segmented, [L.SEGMENT_COLUMNS[k]], ordered=False),
        )
        for k in KINDS
    }
    band = materialize(band_for(series, scenarios, start, end))
    cmp = Comparisons(_StoredStudy(medians), band, relabel_modes=True)
    for k in KINDS:
        sink(f"load_compare_{k}", _compared(cmp, k, schedules))
    study_rows = sink("load_fuel_study", cmp.long_form())
    sink("load_trends", cmp.trends())
    stats = box_stats(study_rows, ["segment_kind", "segment"], "fuel_rpm")
    sink("load_distributions", stats.select("*", *band_average_columns(cmp.band)))
    return study_rows


def write_rate_study(
    current_rates: DataFrame,
    series: DataFrame,
    scenarios: DataFrame,
    sink: Sink,
    after: str = R.RATE_AFTER,
    start: str | None = RATE_START,
    end: str | None = None,
    schedules: DataFrame | None = None,
) -> DataFrame:
    """Run the rate study; writes the four median and comparison tables, trends and rate_fuel_study."""
    segmented = R.with_segments(materialize(R.prepare_rates(current_rates, after)))
    medians = {
        k: sink(f"rate_median_{k}", R.segment_medians(segmented, [R.SEGMENT_COLUMNS[k]], ordered=False)) for k in KINDS
    }
    band = materialize(band_for(series, scenarios, start, end))
    cmp = Comparisons(_StoredStudy(medians), band, relabel_modes=False)
    for k in KINDS:
        sink(f"rate_compare_{k}", _compared(cmp, k, schedules))
    sink("rate_trends", cmp.trends())
    return sink("rate_fuel_study", cmp.long_form())


def run_load_study(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    window: L.LoadWindow = L.LoadWindow(),
    start: str | None = LOAD_START,
    end: str | None = LOAD_END,
) -> DataFrame:
    """The load study over the stored tables of ``base_dir``, written to ``out_dir``."""
    current = materialize(current_load_versions(read_loads(spark, base_dir)))
    series = materialize(price_series(read_payloads(spark, base_dir)))
    return write_load_study(current, series, read_scenarios(spark, base_dir), folder_sink(spark, out_dir), window, start, end, read_schedules(spark, base_dir))


def run_rate_study(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    after: str = R.RATE_AFTER,
    start: str | None = RATE_START,
    end: str | None = None,
) -> DataFrame:
    """The rate study over the stored tables of ``base_dir``, written to ``out_dir``."""
    current = current_rate_publications(read_rates(spark, base_dir))
    series = materialize(price_series(read_payloads(spark, base_dir)))
    return write_rate_study(current, series, read_scenarios(spark, base_dir), folder_sink(spark, out_dir), after, start, end, read_schedules(spark, base_dir))


def write_study_by_mode(comparisons: Comparisons, sink: Sink) -> DataFrame:
    """Write load_compare_<kind>_by_mode for fuel district, region and haul, and return all their rows."""
    rows = materialize(study_by_mode(comparisons))
    tables = [sink(f"load_compare_{kind}_by_mode", rows.where(F.col("segment_kind") == kind)) for kind in ("padd", "region", "haul")]
    return reduce(DataFrame.unionByName, tables)


def load_fuel_study_by_mode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly load medians by mode within each segment class, against the band.

    One comparison table per segment kind is written to ``out_dir``, by default a new
    folder named after the study in the shared folder.
    """
    out_dir = out_dir or f"{shared_folder(spark)}/load_fuel_study_by_mode/{uuid.uuid4().hex}"
    return write_study_by_mode(load_comparisons(spark, base_dir), folder_sink(spark, out_dir))
