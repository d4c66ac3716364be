"""Box-plot statistics as a table: counts, quartiles, whiskers and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def box_stats(df: DataFrame, keys: Sequence[str], value: str, coef: float = 1.5) -> DataFrame:
    """Tukey box statistics of the non-null ``value`` per group of ``keys``.

    q1, median and q3 are linearly interpolated quantiles at positions
    (n - 1) x 0.25, 0.5, 0.75 of the sorted values.  The whiskers reach the most
    extreme values within ``coef`` interquartile ranges of the box; outliers counts
    the values strictly beyond.  Null keys form groups.

    Meant for summary tables such as weekly medians, whose groups are bounded by
    the calendar; quantiles of raw rows go through
    :func:`fuelscope.operators.quantiles.group_quantiles`.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(Window.partitionBy(*keys))
    with_q = rows.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    iqr = q3 - q1
    lo_lim, hi_lim = q1 - F.lit(coef) * iqr, q3 + F.lit(coef) * iqr
    v = F.col(value)
    return with_q.groupBy(*keys).agg(
        F.count(v).cast("long").alias("n"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(v >= lo_lim, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_lim, v)).alias("upper_whisker"),
        F.count(F.when((v < lo_lim) | (v > hi_lim), v)).cast("long").alias("outliers"),
    )
