"""What single loads should have cost: contract rates and surcharge schedules applied to shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.segments import mode_label
from fuelscope.operators.asof import as_of_join
from fuelscope.operators.checkpointing import materialize
from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.plans.prices import diesel_series, schedule_charges
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_payloads, read_rates, read_schedules


def audit_rates(valid: DataFrame, rates: DataFrame) -> DataFrame:
    """Each valid load beside the charge that the published rate of its lane and mode gives.

    ``rates`` are prepared publications.  A load takes the latest one of exactly its mode,
    origin and destination that is dated on or before the ship date, ties to the larger
    rate_id; a load without one stays, with nulls.
    """
    loads = valid.select(
        "load_id",
        "ship_date",
        mode_label(F.col("mode_type")).alias("mode_type"),
        "origin_zip3",
        "dest_zip3",
        "effective_miles",
        F.col("effective_fuel_charge").alias("charge"),
    )
    usable = rates.where(F.col("fuel_rpm") > 0).select(
        "mode_type", "origin_zip3", "dest_zip3", F.col("data_timestamp").alias("rate_date"), "rate_id", "fuel_rpm"
    )
    matched = as_of_join(loads, "ship_date", usable, ["mode_type", "origin_zip3", "dest_zip3"], "rate_date", ["rate_id"])
    expected = F.col("fuel_rpm") * F.col("effective_miles")
    return matched.select(
        "load_id",
        "ship_date",
        "mode_type",
        "charge",
        "rate_id",
        "rate_date",
        expected.alias("expected_charge"),
        (F.col("charge") - expected).alias("overcharge"),
    )


def load_rate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fuel charge of every valid load, outliers included, against the rate published for its lane and mode."""
    valid = materialize(L.valid_loads(L.LoadStudy.from_path(spark, base_dir).current))
    return audit_rates(valid, R.prepare_rates(R.RateStudy(read_rates(spark, base_dir)).current))


def priced_loads(prepared: DataFrame, prices: DataFrame) -> DataFrame:
    """``prepared`` loads with ``y``, the latest price on or before the ship date; those before the first price go."""
    return as_of_join(prepared, "ship_date", prices.select("ds", "y"), [], "ds", how="inner")


def schedule_costs(prepared: DataFrame, prices: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per schedule, month and mode: loads, what they were charged and what the schedule would have charged.

    Loads are first summed by price, of which there is one a week, so the schedules meet
    only those sums.
    """
    priced = priced_loads(prepared, prices).groupBy(F.trunc("ship_date", "month").alias("month"), mode_label(F.col("mode_type")).alias("mode_type"), "y")
    sums = priced.agg(
        F.count("*").alias("_loads"), F.sum("effective_fuel_charge").alias("_charge"), F.sum("effective_miles").alias("_miles")
    )
    costs = schedule_charges(sums, schedules).groupBy("schedule_name", "month", "mode_type").agg(
        F.sum("_loads").alias("loads"),
        F.sum("_charge").alias("actual_charge"),
        F.sum(F.col("fsc") * F.col("_miles")).alias("schedule_charge"),
    )
    return costs.withColumn("saving", F.col("actual_charge") - F.col("schedule_charge"))


def schedule_cost_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the trimmed loads would have cost in fuel under each shipper schedule, by month and mode."""
    prices = diesel_series(price_series(read_payloads(spark, base_dir)), None, None)
    return schedule_costs(L.LoadStudy.from_path(spark, base_dir).prepared, prices, read_schedules(spark, base_dir))
