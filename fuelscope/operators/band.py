"""The projected fuel surcharge band and its averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelscope.functions.money import scenario_surcharge
from fuelscope.operators.series import forward_mean

# Miles per gallon that turns the mean diesel price into a fuel cost per mile.
FUEL_COST_MPG = 6.0
# Number of weekly prices in the forward mean.
MEAN_WEEKS = 10


def projection_band(
    series: DataFrame,
    scenarios: DataFrame,
    partition: Sequence[str] = (),
    fuel_cost_mpg: float = FUEL_COST_MPG,
    mean_weeks: int = MEAN_WEEKS,
) -> DataFrame:
    """Low, mid and high projected surcharge per mile for each date of a price series.

    ``series`` holds (``partition``..., ds, y).  doe_avg is the mean of y on the
    row and the next ``mean_weeks - 1`` rows in date order; dates without enough
    following rows are dropped.  doe_rpm = doe_avg / ``fuel_cost_mpg``.  Each
    remaining date gives one row per row of ``scenarios`` (scenario, base_price,
    mpg: the fuel price built into the base rate and miles per gallon) with
    rate = scenario name and value = (doe_avg - base_price) / mpg, not floored at zero.
    """
    with_avg = forward_mean(series, "y", "ds", partition, mean_weeks, "doe_avg").where(
        F.col("doe_avg").isNotNull()
    )
    parameters = scenarios.select(
        F.col("scenario").alias("rate"), F.col("base_price").cast("double").alias("_base"), F.col("mpg").cast("double").alias("_mpg")
    )
    return with_avg.crossJoin(parameters).select(
        *partition,
        "ds",
        "y",
        "doe_avg",
        (F.col("doe_avg") / F.lit(float(fuel_cost_mpg))).alias("doe_rpm"),
        "rate",
        scenario_surcharge(F.col("doe_avg"), F.col("_base"), F.col("_mpg")).alias("value"),
    )


def band_averages(band: DataFrame) -> DataFrame:
    """Mean projected surcharge of each scenario over all band dates, with the date count."""
    return band.groupBy("rate").agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).cast("long").alias("dates")
    )


def band_average_values(band: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """The band averages of the named scenarios as numbers (one small aggregate)."""
    rows = band_averages(band).where(F.col("rate").isin(list(names))).collect()
    found = {r["rate"]: r["avg_value"] for r in rows}
    return {name: found.get(name) for name in names}
