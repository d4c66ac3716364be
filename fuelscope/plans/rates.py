"""The rate study: published lane rates to median fuel cost per mile by segment.

Unlike loads, rates are not trimmed or filtered beyond the start date: every
mode, lane and null ratio stays, and groups whose ratios are all null report a
null median.  Ratios are rounded to cents before the median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.dates import shift_days
from fuelscope.functions.money import per_mile_cents
from fuelscope.functions.segments import haul_class, lane_region, padd_class, zip_region
from fuelscope.functions.zips import lane_parts
from fuelscope.operators.checkpointing import materialize
from fuelscope.operators.quantiles import group_median
from fuelscope.sources.tables import read_rates
from fuelscope.sources.versions import current_rate_publications as _current_publications

# Publications dated after this day enter the study; there is no end date.
RATE_AFTER = "2018-10-27"
# Rates are dated on Sundays; one day later lines them up with Monday prices.
RATE_SHIFT_DAYS = 1

PREPARED_COLUMNS = [
    "rate_id",
    "data_timestamp",
    "mode_type",
    "origin_zip3",
    "dest_zip3",
    "origin_zip1",
    "dest_zip1",
    "effective_miles",
    "fuel_rpm",
]
SEGMENT_COLUMNS = {"mode": "mode_type", "padd": "PADD_type", "region": "lane_region", "haul": "LOH_type"}


def prepare_rates(current: DataFrame, after: str = RATE_AFTER, shift: int = RATE_SHIFT_DAYS) -> DataFrame:
    """Current publications after ``after`` with shifted date, lane ZIPs and cents per mile.

    Keeps od_pair for lane reports.  The date filter is on a column of the
    publication key, so it reaches the Parquet scan.
    """
    lane = lane_parts(F.col("od_pair"))
    return current.where(F.col("data_timestamp") > F.lit(after).cast("date")).select(
        "rate_id",
        shift_days(F.col("data_timestamp"), shift).alias("data_timestamp"),
        F.col("mode").alias("mode_type"),
        "od_pair",
        lane["origin_zip3"].alias("origin_zip3"),
        lane["dest_zip3"].alias("dest_zip3"),
        lane["origin_zip1"].alias("origin_zip1"),
        lane["dest_zip1"].alias("dest_zip1"),
        F.col("miles").alias("effective_miles"),
        per_mile_cents(F.col("effective_fuel_charge"), F.col("miles")).alias("fuel_rpm"),
    )


def with_segments(prepared: DataFrame) -> DataFrame:
    """Prepared rates with PADD_type, lane_region and LOH_type."""
    return prepared.select(
        "*",
        padd_class(F.col("origin_zip3"), F.col("dest_zip3")).alias("PADD_type"),
        lane_region(zip_region(F.col("origin_zip1")), zip_region(F.col("dest_zip1"))).alias("lane_region"),
        haul_class(F.col("effective_miles")).alias("LOH_type"),
    )


def segment_medians(segmented: DataFrame, segments: Sequence[str], ordered: bool = True) -> DataFrame:
    """Exact median of the rounded ratios per date and segment columns, not rounded again."""
    med = group_median(segmented, ["data_timestamp", *segments], "fuel_rpm").select(
        "data_timestamp", *segments, "fuel_rpm"
    )
    return med.orderBy("data_timestamp", *segments) if ordered else med


class RateStudy:
    """The rate study over one source table, computing each shared step once."""

    def __init__(self, rates: DataFrame, after: str = RATE_AFTER, current: DataFrame | None = None):
        self.rates = rates
        self.after = after
        self._current = current
        self._prepared: DataFrame | None = None
        self._segmented: DataFrame | None = None

    @classmethod
    def from_path(cls, spark: SparkSession, base_dir: str, after: str = RATE_AFTER) -> RateStudy:
        return cls(read_rates(spark, base_dir), after)

    @property
    def current(self) -> DataFrame:
        if self._current is None:
            self._current = _current_publications(self.rates)
        return self._current

    @property
    def prepared(self) -> DataFrame:
        if self._prepared is None:
            self._prepared = prepare_rates(self.current, self.after)
        return self._prepared

    @property
    def segmented(self) -> DataFrame:
        if self._segmented is None:
            # Stored, since medians read their rows twice.
            self._segmented = with_segments(materialize(self.prepared))
        return self._segmented

    def medians(self, kind: str, ordered: bool = True) -> DataFrame:
        return segment_medians(self.segmented, [SEGMENT_COLUMNS[kind]], ordered)


def rate_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current publications with shifted date, lane ZIPs and fuel cost per mile in cents."""
    return RateStudy.from_path(spark, base_dir).prepared.select(*PREPARED_COLUMNS)


def rate_median_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date and mode as stored."""
    return RateStudy.from_path(spark, base_dir).medians("mode")


def rate_median_by_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date and fuel district class."""
    return RateStudy.from_path(spark, base_dir).medians("padd")


def rate_median_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date and direction-free region pair."""
    return RateStudy.from_path(spark, base_dir).medians("region")


def rate_median_by_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date and length-of-haul class."""
    return RateStudy.from_path(spark, base_dir).medians("haul")


def rate_median_by_mode_and_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date, mode as stored and fuel district class."""
    return segment_medians(RateStudy.from_path(spark, base_dir).segmented, ["mode_type", "PADD_type"])


def rate_median_by_mode_and_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date, mode as stored and direction-free lane region."""
    return segment_medians(RateStudy.from_path(spark, base_dir).segmented, ["mode_type", "lane_region"])


def rate_median_by_mode_and_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median published fuel cost per mile per date, mode as stored and length-of-haul class."""
    return segment_medians(RateStudy.from_path(spark, base_dir).segmented, ["mode_type", "LOH_type"])


def lane_latest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest published fuel cost per mile of every lane and mode, with its publication count."""
    prepared = RateStudy.from_path(spark, base_dir).prepared
    best = prepared.groupBy("mode_type", "od_pair").agg(
        F.max(F.struct("data_timestamp", "rate_id", "fuel_rpm")).alias("_last"),
        F.count(F.lit(1)).cast("long").alias("publications"),
    )
    return best.select(
        "mode_type",
        "od_pair",
        F.col("_last.data_timestamp").alias("data_timestamp"),
        F.col("_last.rate_id").alias("rate_id"),
        F.col("_last.fuel_rpm").alias("fuel_rpm"),
        "publications",
    )


# Rate validation.

LANE_PATTERN = r"(?s)\A[0-9]{3}.[0-9]{3}\z"
RATE_CHECKS = ["bad_miles", "bad_charge", "bad_od_pair", "mode_null", "not_sunday"]


def rate_check_flags(rates: DataFrame) -> dict[str, F.Column]:
    """One boolean column per rate validation check, true when the row fails it."""
    miles, charge, lane = F.col("miles"), F.col("effective_fuel_charge"), F.col("od_pair")
    return {
        "bad_miles": miles.isNull() | F.isnan(miles) | (miles <= 0),
        "bad_charge": charge.isNull() | F.isnan(charge),
        "bad_od_pair": lane.isNull() | ~lane.rlike(LANE_PATTERN),
        "mode_null": F.col("mode").isNull(),
        "not_sunday": F.dayofweek(F.col("data_timestamp")) != 1,
    }


def quarantine_rates(current: DataFrame, after: str = RATE_AFTER) -> DataFrame:
    """Current publications in the study whose ratio or lane cannot be used, with the first reason."""
    rows = current.where(F.col("data_timestamp") > F.lit(after).cast("date"))
    flags = rate_check_flags(rows)
    reason = None
    for name in RATE_CHECKS:
        reason = F.when(flags[name], name) if reason is None else reason.when(flags[name], name)
    return rows.select("rate_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def rate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rate publications set aside by validation, with the first failing reason."""
    return quarantine_rates(_current_publications(read_rates(spark, base_dir)))
