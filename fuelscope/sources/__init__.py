"""Stored tables, price payload parsing and latest-version reductions."""

from fuelscope.sources.payloads import (
    invalid_payloads,
    price_json_records,
    price_series,
    select_series,
    usable_records,
)
from fuelscope.sources.tables import (
    read_loads,
    read_payloads,
    read_rates,
    read_scenarios,
    read_schedules,
    read_table,
    table_path,
)
from fuelscope.sources.versions import current_load_versions, current_rate_publications, latest_rows

__all__ = [
    "current_load_versions",
    "current_rate_publications",
    "invalid_payloads",
    "latest_rows",
    "price_json_records",
    "price_series",
    "read_loads",
    "read_payloads",
    "read_rates",
    "read_scenarios",
    "read_schedules",
    "read_table",
    "select_series",
    "table_path",
    "usable_records",
]
