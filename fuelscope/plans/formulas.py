"""How fuel cost per mile follows the diesel price: lags, formulas tested on later loads, and other drivers.

A straight line needs only a few sums, so loads are summed by day or month and segment
before any line is fitted, and each load still counts once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelscope.operators.asof import as_of_join
from fuelscope.operators.checkpointing import materialize
from fuelscope.plans.costs import priced_loads
from fuelscope.plans.loads import SEGMENT_COLUMNS, LoadStudy
from fuelscope.plans.prices import diesel_series
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_payloads

LAGS = range(-9, 10)  # weeks from the price to the load
LEAST_LOADS = 3
MODE_COLUMNS = {**SEGMENT_COLUMNS, "mode": "mode_short"}
NATIONAL = "national"

# What a line of y on x needs to know of its points; the first six are added up, the rest are extremes.
TOTALS = ["n", "x", "y", "xx", "xy", "yy"]
EXTREMES = {"x_least": F.min, "x_most": F.max, "y_least": F.min, "y_most": F.max}


def point_sums(x: Column, y: Column) -> list[Column]:
    """Aggregates of single points, named as in ``TOTALS`` and ``EXTREMES``."""
    values = dict(zip(TOTALS, (F.lit(1), x, y, x * x, x * y, y * y)))
    return [F.sum(v).alias(name) for name, v in values.items()] + [
        F.min(x).alias("x_least"), F.max(x).alias("x_most"), F.min(y).alias("y_least"), F.max(y).alias("y_most")
    ]


def line() -> dict[str, Column]:
    """Slope, intercept and r2 of the least-squares line, from columns of sums.

    All are null with fewer than ``LEAST_LOADS`` points or one distinct x, and r2 also
    if all y are equal.
    """
    n, x, y, xx, xy, yy = (F.col(name) for name in TOTALS)
    known = (n >= LEAST_LOADS) & (F.col("x_least") < F.col("x_most"))
    spread_x, spread_y, both = xx - x * x / n, yy - y * y / n, xy - x * y / n
    slope = F.when(known, both / spread_x)
    r2 = F.when(known & (F.col("y_least") < F.col("y_most")), both * both / (spread_x * spread_y))
    return {"slope": slope, "intercept": (y - slope * x) / n, "r2": r2}


def by_segment(segmented: DataFrame, *columns: str, national: bool = False) -> DataFrame:
    """Each load once per segment kind, with its class as ``segment``; with ``national`` also once for all."""
    kinds = [F.struct(F.lit(k).alias("segment_kind"), F.col(c).cast("string").alias("segment")) for k, c in MODE_COLUMNS.items()]
    if national:
        kinds.append(F.struct(F.lit(NATIONAL).alias("segment_kind"), F.lit(None).cast("string").alias("segment")))
    return segmented.select(*columns, F.inline(F.array(*kinds)))


def lag_lines(segmented: DataFrame, prices: DataFrame) -> DataFrame:
    """Per segment and lag: the line of fuel cost per mile on the price that many weeks before shipping."""
    keys = ["segment_kind", "segment"]
    daily = by_segment(segmented, "ship_date", "fuel_rpm").groupBy("ship_date", *keys).agg(
        F.count("*").alias("_n"), F.sum("fuel_rpm").alias("_y"), F.sum(F.col("fuel_rpm") ** 2).alias("_yy"),
        F.min("fuel_rpm").alias("y_least"), F.max("fuel_rpm").alias("y_most"),
    )
    lagged = materialize(daily).withColumn("lag", F.explode(F.array(*[F.lit(lag) for lag in LAGS])))
    days = lagged.withColumn("_day", F.date_sub("ship_date", F.col("lag") * 7))
    priced = as_of_join(days, "_day", prices.select("ds", F.col("y").alias("price")), [], "ds", how="inner")
    x, n = F.col("price"), F.col("_n")
    values = dict(zip(TOTALS, (n, n * x, F.col("_y"), n * x * x, x * F.col("_y"), F.col("_yy"))))
    sums = priced.withColumns({"x_least": x, "x_most": x}).groupBy(*keys, "lag").agg(
        *[F.sum(v).alias(name) for name, v in values.items()], *[extreme(name).alias(name) for name, extreme in EXTREMES.items()]
    )
    return sums.select(*keys, "lag", F.col("n").alias("loads"), *[value.alias(name) for name, value in line().items()])


def backtest(segmented: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month and segment: what formulas set from earlier months alone would have charged, and how far they were off.

    The formulas are one per month and segment, a number that the calendar bounds, so
    they are sent to all tasks.
    """
    keys = ["segment_kind", "segment"]
    priced = materialize(priced_loads(segmented, prices).withColumn("month", F.trunc("ship_date", "month")))
    monthly = by_segment(priced, "month", "y", "fuel_rpm", national=True).groupBy("month", *keys).agg(*point_sums(F.col("y"), F.col("fuel_rpm")))
    earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = monthly.select(
        "month", *keys, *[F.sum(c).over(earlier).alias(c) for c in TOTALS], *[extreme(c).over(earlier).alias(c) for c, extreme in EXTREMES.items()]
    )
    fitted = line()
    formulas = materialize(known.select("month", *keys, fitted["slope"].alias("slope"), fitted["intercept"].alias("intercept")))
    national = formulas.where(F.col("segment_kind") == NATIONAL).select("month", F.col("slope").alias("_slope"), F.col("intercept").alias("_intercept"))
    own = formulas.select(*[F.col(c).alias(f"_{c}") for c in ("month", *keys)], "slope", "intercept")
    loads = by_segment(priced.join(F.broadcast(national), "month"), "month", "y", "fuel_rpm", "effective_miles", "effective_fuel_charge", "_slope", "_intercept")
    same = (F.col("month") == F.col("_month")) & (F.col("segment_kind") == F.col("_segment_kind")) & F.col("segment").eqNullSafe(F.col("_segment"))
    everywhere, here = F.col("_intercept") + F.col("_slope") * F.col("y"), F.col("intercept") + F.col("slope") * F.col("y")
    return loads.join(F.broadcast(own), same).groupBy("month", *keys).agg(
        F.count("*").alias("loads"),
        F.sum("effective_fuel_charge").alias("actual_charge"),
        F.sum(everywhere * F.col("effective_miles")).alias("national_charge"),
        F.sum(here * F.col("effective_miles")).alias("segment_charge"),
        F.avg(F.abs(everywhere - F.col("fuel_rpm"))).alias("national_error"),
        F.avg(F.abs(here - F.col("fuel_rpm"))).alias("segment_error"),
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return LoadStudy.from_path(spark, base_dir).segmented, diesel_series(price_series(read_payloads(spark, base_dir)), None, None)


def price_lag_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which week's diesel price the fuel charges of each segment follow, nine weeks either way."""
    return lag_lines(*_inputs(spark, base_dir))


def surcharge_formula_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one national surcharge formula would have met later fuel charges as well as segment formulas."""
    return backtest(*_inputs(spark, base_dir))


def separate_effects(prices: np.ndarray, classes: list[np.ndarray], loads: np.ndarray, mean_cost: np.ndarray) -> tuple[float, float, list[np.ndarray]] | None:
    """Constant, slope on the price and the effects of each kind's classes; None if they are not unique.

    Rows are groups of ``loads`` loads that share a price and, for each kind, a class
    number.  Of each kind, the effects weighted by loads sum to zero.
    """
    levels = [int(c.max()) + 1 for c in classes]
    design = np.column_stack([np.ones(len(loads)), prices - np.average(prices, weights=loads), *[np.eye(n)[c][:, 1:] for c, n in zip(classes, levels)]])
    weighted = design * np.sqrt(loads)[:, None]
    if np.linalg.matrix_rank(weighted / np.maximum(np.linalg.norm(weighted, axis=0), 1e-300)) < design.shape[1]:
        return None
    found = np.linalg.lstsq(weighted, mean_cost * np.sqrt(loads), rcond=None)[0]
    constant, slope, effects = found[0] - found[1] * np.average(prices, weights=loads), found[1], []
    for own, part in zip(classes, np.split(found[2:], np.cumsum([n - 1 for n in levels])[:-1])):
        effect = np.append(0.0, part)
        middle = np.average(effect[own], weights=loads)
        effects.append(effect - middle)
        constant += middle
    return float(constant), float(slope), effects


def rate_drivers(segmented: DataFrame, prices: DataFrame) -> DataFrame:
    """What price, mode, fuel district, region and length of haul each add to fuel cost per mile, the others held equal.

    Loads are summed by price and classes.  The calendar and the classes bound the number
    of these sums, so the small system of equations is solved on the driver.
    """
    known = segmented.where(F.col("origin_zip3").isNotNull() & F.col("dest_zip3").isNotNull())
    names = list(MODE_COLUMNS.values())
    sums = priced_loads(known, prices).groupBy("y", *names).agg(F.count("*").alias("loads"), F.avg("fuel_rpm").alias("cost")).toArrow()
    loads = sums["loads"].to_numpy()
    total = int(loads.sum())
    coded = [np.unique(np.array(sums[name].to_pylist(), dtype=str), return_inverse=True) for name in names]
    found = separate_effects(sums["y"].to_numpy(), [codes for _, codes in coded], loads, sums["cost"].to_numpy()) if total else None
    constant, slope, effects = found or (None, None, None)
    rows = [("constant", None, total, constant), ("price", None, total, slope)]
    for at, (kind, (classes, codes)) in enumerate(zip(MODE_COLUMNS, coded)):
        held = np.bincount(codes, loads, len(classes)) if total else []
        rows += [(kind, str(c), int(n), float(effects[at][i]) if effects else None) for i, (c, n) in enumerate(zip(classes, held))]
    return segmented.sparkSession.createDataFrame(rows, "factor string, level string, loads long, effect double")


def fuel_rate_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each driver adds to the fuel cost per mile of the trimmed loads."""
    return rate_drivers(*_inputs(spark, base_dir))
