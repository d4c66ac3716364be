"""Readers for the stored tables.

Each table is one Parquet dataset named after it inside a base folder, e.g.
``<base>/freight_loads.parquet``.  Readers select the columns the library uses
so that Parquet column pruning applies from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAD_COLUMNS = [
    "load_id",
    "ship_date",
    "transportation_mode_description",
    "origin_zip3",
    "dest_zip3",
    "distance_imp",
    "fuel_charge_amount",
    "recorded_at",
]
RATE_COLUMNS = ["rate_id", "data_timestamp", "mode", "od_pair", "miles", "effective_fuel_charge", "published_at"]
PAYLOAD_COLUMNS = ["payload_id", "ticker", "geography", "fetched_at", "payload"]
SCENARIO_COLUMNS = ["scenario", "base_price", "mpg"]
DISTRICT_COLUMNS = ["zip3", "geography"]
SCHEDULE_COLUMNS = ["schedule_name", "base_price", "mpg", "round_up_cents"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipment record versions (``freight_loads``)."""
    return read_table(spark, base_dir, "freight_loads").select(*LOAD_COLUMNS)


def read_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published lane rates (``lane_rates``)."""
    return read_table(spark, base_dir, "lane_rates").select(*RATE_COLUMNS)


def read_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw price service responses (``price_payloads``)."""
    return read_table(spark, base_dir, "price_payloads").select(*PAYLOAD_COLUMNS)


def read_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surcharge scenarios (``fsc_scenarios``)."""
    return read_table(spark, base_dir, "fsc_scenarios").select(*SCENARIO_COLUMNS)


def read_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipper surcharge schedules (``fsc_schedules``)."""
    return read_table(spark, base_dir, "fsc_schedules").select(*SCHEDULE_COLUMNS)


def read_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fuel district of each ZIP3 (``fuel_districts``)."""
    return read_table(spark, base_dir, "fuel_districts").select(*DISTRICT_COLUMNS)
