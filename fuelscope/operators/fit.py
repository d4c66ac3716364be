"""Least-squares fit of observed cost per mile against the mean diesel price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def implied_surcharge_fit(df: DataFrame, keys: Sequence[str], x: str, y: str, min_points: int = 3) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group.

    The slope of a surcharge formula (price - base) / mpg is 1 / mpg and its
    intercept -base / mpg, so implied_mpg = 1 / slope and implied_base_price =
    -intercept / slope.  Groups with fewer than ``min_points`` points or a
    constant x get n and nulls.  Built on Spark's regression aggregates, which
    merge partial sums across partitions.
    """
    agg = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
        F.var_pop(F.col(x)).alias("_varx"),
    )
    ok = (F.col("n") >= min_points) & (F.col("_varx") > 0)
    slope = F.when(ok, F.col("_slope"))
    intercept = F.when(ok, F.col("_intercept"))
    nonzero = slope != 0
    return agg.select(
        *keys,
        "n",
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.when(ok, F.col("_r2")).alias("r2"),
        F.when(nonzero, F.lit(1.0) / slope).alias("implied_mpg"),
        F.when(nonzero, -intercept / slope).alias("implied_base_price"),
    )
