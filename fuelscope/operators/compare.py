"""Setting observed medians against the projected band, and chart points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_COLUMNS = ["ds", "y", "doe_avg", "doe_rpm", "rate", "value"]


def compare_to_band(band: DataFrame, medians: DataFrame, segment: str) -> DataFrame:
    """Left join of the band to (data_timestamp, segment, fuel_rpm) medians on the date.

    A band row repeats once per median of its date; a band date without medians
    stays once per scenario with null segment and fuel_rpm; medians whose date is
    not in the band vanish.  Both sides are aggregates, so the planner's runtime
    size check decides whether one is broadcast.
    """
    m = medians.select(F.col("data_timestamp").alias("_date"), segment, "fuel_rpm")
    joined = band.select(*BAND_COLUMNS).join(m, F.col("ds") == F.col("_date"), "left")
    return joined.select(*BAND_COLUMNS, segment, "fuel_rpm")


def trend_points(comparison: DataFrame, segment: str, *keys: str) -> DataFrame:
    """Line-chart points of a comparison: (``keys``..., ds, kind, series, value).

    Each row gives a `projected` point (series = scenario, value) and an
    `observed` point (series = segment value, value = fuel_rpm).  Points without
    a value are dropped and repeated points count once.
    """
    points = F.array(
        F.struct(F.lit("projected").alias("kind"), F.col("rate").alias("series"), F.col("value").alias("value")),
        F.struct(F.lit("observed").alias("kind"), F.col(segment).cast("string").alias("series"), F.col("fuel_rpm").alias("value")),
    )
    return comparison.select(*keys, "ds", F.inline(points)).where(F.col("value").isNotNull()).distinct()
