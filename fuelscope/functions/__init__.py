"""Column expressions shared by the reports: dates, ZIP codes, segments and money."""

from fuelscope.functions.dates import (
    iso_weekday,
    shift_days,
    utc_date,
    week_first_day,
    week_index,
)
from fuelscope.functions.money import (
    finite_or_null,
    per_mile,
    per_mile_cents,
    scenario_surcharge,
    schedule_surcharge,
)
from fuelscope.functions.segments import (
    HAUL_LEVELS,
    haul_class,
    haul_order,
    lane_region,
    mode_label,
    padd_class,
    zip_region,
)
from fuelscope.functions.zips import lane_parts, zip1_text, zip3_code

__all__ = [
    "HAUL_LEVELS",
    "finite_or_null",
    "haul_class",
    "haul_order",
    "iso_weekday",
    "lane_parts",
    "lane_region",
    "mode_label",
    "padd_class",
    "per_mile",
    "per_mile_cents",
    "scenario_surcharge",
    "schedule_surcharge",
    "shift_days",
    "utc_date",
    "week_first_day",
    "week_index",
    "zip1_text",
    "zip3_code",
    "zip_region",
]
