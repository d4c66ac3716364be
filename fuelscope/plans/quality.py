"""Feed monitoring: how many raw rows of each source fail each validation check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.plans.loads import LOAD_CHECKS, LoadWindow, load_check_flags
from fuelscope.plans.rates import LANE_PATTERN
from fuelscope.sources.payloads import is_json_array
from fuelscope.sources.tables import read_loads, read_payloads, read_rates
from fuelscope.sources.versions import RATE_KEY

LOAD_TABLE_CHECKS = ["exact_repeat", "superseded", *LOAD_CHECKS]
RATE_TABLE_CHECKS = ["republished", "not_sunday", "bad_od_pair", "bad_miles"]
PAYLOAD_TABLE_CHECKS = ["invalid_json"]


def _as_rows(table: str, totals: DataFrame, checks: list[str]) -> DataFrame:
    """Turn one row of per-check totals into (table_name, check_name, failing_rows) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing_rows")) for c in checks])
    return totals.select(F.lit(table).alias("table_name"), F.inline(pairs)).select(
        "table_name", "check_name", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows")
    )


def superseded_rows(distinct: DataFrame) -> DataFrame:
    """One row: distinct shipment rows that are not at the latest recorded_at of their load.

    Distinct rows are counted per (load_id, recorded_at), then per load the count
    at the latest time is taken from a maximum over (recorded_at, rows).  Both
    steps are aggregations that combine on the map side, so a load with a great
    many versions never sits whole in one task.
    """
    per_time = distinct.groupBy("load_id", "recorded_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_load = per_time.groupBy("load_id").agg(
        F.sum("_rows").alias("_rows"), F.max(F.struct("recorded_at", "_rows")).alias("_latest")
    )
    return per_load.agg(F.sum(F.col("_rows") - F.col("_latest._rows")).alias("superseded"))


def load_quality(loads: DataFrame, window: LoadWindow = LoadWindow()) -> DataFrame:
    """Check totals of raw shipment rows.

    Identical rows are first counted together (map-side combined), so the
    remaining work runs on distinct rows weighted by their copies.
    """
    distinct = loads.groupBy(*loads.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flags = load_check_flags(distinct, window)
    weighted = [F.sum(F.when(flag, F.col("_copies"))).alias(name) for name, flag in flags.items()]
    totals = distinct.agg(F.sum(F.col("_copies") - 1).alias("exact_repeat"), *weighted)
    row_checks = [c for c in LOAD_TABLE_CHECKS if c != "superseded"]
    return _as_rows("freight_loads", totals, row_checks).unionByName(
        _as_rows("freight_loads", superseded_rows(distinct), ["superseded"])
    )


def rate_quality(rates: DataFrame) -> DataFrame:
    """Check totals of raw lane rate rows."""
    miles, lane = F.col("miles"), F.col("od_pair")
    per_key = rates.groupBy(*RATE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.dayofweek(F.col("data_timestamp")) != 1, F.lit(1))).alias("_not_sunday"),
        F.count(F.when(lane.isNotNull() & ~lane.rlike(LANE_PATTERN), F.lit(1))).alias("_bad_od_pair"),
        F.count(F.when(miles.isNull() | F.isnan(miles) | (miles <= 0), F.lit(1))).alias("_bad_miles"),
    )
    totals = per_key.agg(
        F.sum(F.col("_rows") - 1).alias("republished"),
        F.sum("_not_sunday").alias("not_sunday"),
        F.sum("_bad_od_pair").alias("bad_od_pair"),
        F.sum("_bad_miles").alias("bad_miles"),
    )
    return _as_rows("lane_rates", totals, RATE_TABLE_CHECKS)


def payload_quality(payloads: DataFrame) -> DataFrame:
    """Check totals of raw price payloads."""
    bad = F.col("payload").isNull() | ~is_json_array(F.col("payload"))
    totals = payloads.agg(F.count(F.when(bad, F.lit(1))).alias("invalid_json"))
    return _as_rows("price_payloads", totals, PAYLOAD_TABLE_CHECKS)


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows failing each validation check, per source table; every check has a row."""
    return (
        load_quality(read_loads(spark, base_dir))
        .unionByName(rate_quality(read_rates(spark, base_dir)))
        .unionByName(payload_quality(read_payloads(spark, base_dir)))
    )
