"""What one nationwide fuel rate would change for a shipper, segment by segment.

For every trimmed load, the weekly national median fuel cost per mile (all
loads of the week) stands beside the weekly median of the load's own segment
(mode, fuel district, lane region, length of haul).  Per segment the report
sums the fuel charge each rate implies over the segment's miles and measures
how closely each rate tracks the loads' actual cost per mile.  A positive
benefit means the segment's own rates would have charged more than the
national rate.

The spread reports look at the same question week by week: how far apart the
segment medians of each kind lie, and how far the furthest one sits from the
national median, for loads and for published rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.operators.quantiles import group_median
from fuelscope.plans.loads import SEGMENT_COLUMNS, LoadStudy
from fuelscope.plans.rates import SEGMENT_COLUMNS as RATE_SEGMENT_COLUMNS
from fuelscope.plans.rates import RateStudy
from fuelscope.plans.reports import long_segment_medians


def segment_long_form(segmented: DataFrame, columns: list[str]) -> DataFrame:
    """One row per load and segment kind: (segment_kind, segment, ...columns)."""
    kinds = F.array(
        *[F.struct(F.lit(k).alias("segment_kind"), F.col(c).cast("string").alias("segment")) for k, c in SEGMENT_COLUMNS.items()]
    )
    return segmented.select(*columns, F.inline(kinds))


def national_rate_benefit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: charge at the segment's weekly rate versus at one national weekly rate."""
    study = LoadStudy.from_path(spark, base_dir)
    segmented = study.segmented.withColumn("mode_type", F.col("mode_short"))
    national = group_median(segmented, ["data_timestamp"], "fuel_rpm", "national_rpm")
    long_form = segment_long_form(segmented, ["data_timestamp", "fuel_rpm", "effective_miles"])
    seg_rates = group_median(
        long_form, ["segment_kind", "data_timestamp", "segment"], "fuel_rpm", "segment_rpm"
    )
    keys = ["segment_kind", "data_timestamp", "segment"]
    seg_side = seg_rates.select([F.col(k).alias(f"_{k}") for k in keys] + ["segment_rpm"])
    # Both rate tables hold at most one row per study week and segment class (a
    # few dozen classes), a bound set by the window, so they go to every task
    # instead of shuffling the loads by week, where one busy week or class would
    # land in a single task.
    seg_side, national = F.broadcast(seg_side), F.broadcast(national)
    with_seg = long_form.join(
        seg_side,
        F.col("segment_kind").eqNullSafe(F.col("_segment_kind"))
        & (F.col("data_timestamp") == F.col("_data_timestamp"))
        & F.col("segment").eqNullSafe(F.col("_segment")),
    )
    rows = with_seg.join(national, "data_timestamp")
    miles = F.col("effective_miles")
    seg_charge = F.sum(F.col("segment_rpm") * miles)
    nat_charge = F.sum(F.col("national_rpm") * miles)
    out = rows.groupBy("segment_kind", "segment").agg(
        F.countDistinct("data_timestamp").cast("long").alias("weeks"),
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.sum(miles).alias("miles"),
        seg_charge.alias("charge_at_segment_rate"),
        nat_charge.alias("charge_at_national_rate"),
        (seg_charge - nat_charge).alias("benefit"),
        F.avg(F.abs(F.col("fuel_rpm") - F.col("segment_rpm"))).alias("mean_abs_error_segment"),
        F.avg(F.abs(F.col("fuel_rpm") - F.col("national_rpm"))).alias("mean_abs_error_national"),
    )
    return out.orderBy("segment_kind", "segment")


def spread_around_national(medians: DataFrame, national: DataFrame) -> DataFrame:
    """Per segment kind and date: how far apart the segment medians lie, and from the national median.

    ``medians`` holds (segment_kind, data_timestamp, segment, fuel_rpm) and
    ``national`` (data_timestamp, national_rpm).  Only known classes with a
    median count (an unknown class is no segment a rate would be set for).
    Columns: segment_kind, data_timestamp, segments, min_rpm, max_rpm, spread,
    national_rpm, max_gap_to_national.
    """
    known = medians.where(F.col("segment").isNotNull() & F.col("fuel_rpm").isNotNull())
    rpm = F.col("fuel_rpm")
    return (
        known.join(national, "data_timestamp")
        .groupBy("segment_kind", "data_timestamp")
        .agg(
            F.count(F.lit(1)).cast("long").alias("segments"),
            F.min(rpm).alias("min_rpm"),
            F.max(rpm).alias("max_rpm"),
            (F.max(rpm) - F.min(rpm)).alias("spread"),
            F.max("national_rpm").alias("national_rpm"),
            F.max(F.abs(rpm - F.col("national_rpm"))).alias("max_gap_to_national"),
        )
    )


def segment_spread(study: LoadStudy) -> DataFrame:
    """Weekly spread of the load segment medians of each kind around the national weekly median."""
    segmented = study.segmented
    medians = long_segment_medians(segmented, SEGMENT_COLUMNS)
    national = group_median(segmented, ["data_timestamp"], "fuel_rpm", "national_rpm")
    # One row per study week, a bound set by the window.
    national = F.broadcast(national)
    return spread_around_national(medians, national)


def rate_segment_spread(study: RateStudy) -> DataFrame:
    """Spread of the published-rate segment medians of each kind around the national median of each date.

    Publication dates have no end, so the per-date national table is left to
    the planner's runtime size check rather than broadcast by hint.
    """
    segmented = study.segmented
    medians = long_segment_medians(segmented, RATE_SEGMENT_COLUMNS)
    national = group_median(segmented, ["data_timestamp"], "fuel_rpm", "national_rpm")
    return spread_around_national(medians, national)


def segment_spread_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly spread of the segment medians of each kind beside the national weekly median."""
    return segment_spread(LoadStudy.from_path(spark, base_dir)).orderBy("segment_kind", "data_timestamp")


def rate_segment_spread_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publication date, the spread of published-rate segment medians around the national median."""
    return rate_segment_spread(RateStudy.from_path(spark, base_dir)).orderBy("segment_kind", "data_timestamp")
