"""Postal code parsing for shipment ZIP3 columns and lane strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable ZIP3 is exactly three ASCII digits; anything else (`K1A`, `7`, ` 070`,
# `0700`, `N/A`) is unknown rather than an error.
_ZIP3 = r"\A[0-9]{3}\z"
# A usable lane is origin ZIP3, any one separator character, destination ZIP3.
_LANE = r"(?s)\A[0-9]{3}.[0-9]{3}\z"


def zip3_code(text: Column) -> Column:
    """Integer ZIP3 of a three-digit text, else null (``070`` gives 70)."""
    return F.when(text.rlike(_ZIP3), text.cast("long"))


def zip1_text(text: Column) -> Column:
    """First digit of a three-digit ZIP3 text, kept as text (``070`` gives ``0``)."""
    return F.when(text.rlike(_ZIP3), F.substring(text, 1, 1))


def lane_parts(od_pair: Column) -> dict[str, Column]:
    """Origin and destination ZIP3 (integers) and ZIP1 (text) of a lane string.

    All four are null unless the lane is three digits, one separator and three
    digits.
    """
    ok = od_pair.rlike(_LANE)
    return {
        "origin_zip3": F.when(ok, F.substring(od_pair, 1, 3).cast("long")),
        "dest_zip3": F.when(ok, F.substring(od_pair, 5, 3).cast("long")),
        "origin_zip1": F.when(ok, F.substring(od_pair, 1, 1)),
        "dest_zip1": F.when(ok, F.substring(od_pair, 5, 1)),
    }
