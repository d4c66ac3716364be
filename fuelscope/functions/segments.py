"""Segment classifiers: fuel district, lane region, length of haul and mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ZIP3 values above this lie in the West Coast petroleum district (PADD 5).
PADD5_ZIP3_THRESHOLD = 888

# Region of the first ZIP digit.
ZIP1_REGIONS = {
    "atlantic": ["0", "1", "2"],
    "south": ["3", "7"],
    "midwest": ["4", "5", "6"],
    "west": ["8", "9"],
}

# Length-of-haul classes: upper mile bound (exclusive) and label, then the open class.
HAUL_BOUNDS = [(100, "city"), (250, "short"), (500, "mid"), (750, "tweener"), (1000, "long")]
HAUL_OPEN = "extra-long"
HAUL_LEVELS = [label for _, label in HAUL_BOUNDS] + [HAUL_OPEN]

# Long shipment mode names and the short names used in comparisons.
MODE_LABELS = {"TRUCKLOAD (DRY VAN)": "VAN", "TRUCKLOAD (TEMP-CONTROLLED)": "REEFER"}


def padd_class(origin_zip3: Column, dest_zip3: Column, threshold: int = PADD5_ZIP3_THRESHOLD) -> Column:
    """`full PADD5`, `half PADD5` or `not PADD5`; null when it cannot be told.

    First match wins, so one unknown end beside a West Coast end is `half PADD5`.
    """
    o_in, d_in = origin_zip3 > threshold, dest_zip3 > threshold
    return (
        F.when(o_in & d_in, "full PADD5")
        .when(o_in | d_in, "half PADD5")
        .when((origin_zip3 <= threshold) & (dest_zip3 <= threshold), "not PADD5")
    )


def zip_region(zip1: Column) -> Column:
    """Region of a ZIP1 character; null for anything else."""
    expr = None
    for region, digits in ZIP1_REGIONS.items():
        cond = zip1.isin(digits)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr


def lane_region(origin_region: Column, dest_region: Column) -> Column:
    """Direction-free region pair such as `west-atlantic`: greater, hyphen, lesser.

    Null when either end is unknown (Spark's greatest/least would skip the null).
    """
    both = origin_region.isNotNull() & dest_region.isNotNull()
    return F.when(
        both,
        F.concat(F.greatest(origin_region, dest_region), F.lit("-"), F.least(origin_region, dest_region)),
    )


def haul_class(miles: Column) -> Column:
    """Length-of-haul class; null or NaN miles fall into the open class."""
    expr = None
    for bound, label in HAUL_BOUNDS:
        cond = miles < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(HAUL_OPEN)


def haul_order(loh_type: Column) -> Column:
    """Sort position of a haul class, 1 for `city` to 6 for `extra-long`, else null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in HAUL_LEVELS]), loh_type).cast("int")
    return F.when(pos > 0, pos)


def mode_label(mode: Column) -> Column:
    """Short mode name, `VAN` or `REEFER`, of an exact long mode name; else null."""
    expr = None
    for long_name, short in MODE_LABELS.items():
        cond = mode == long_name
        expr = F.when(cond, short) if expr is None else expr.when(cond, short)
    return expr
