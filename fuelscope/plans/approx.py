"""Approximate reports for very large volumes, each with a stated error bound.

All of them aggregate mergeable summaries (log-scale histograms, quantile and
distinct-count sketches), so their memory per group is bounded however many
rows a group holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelscope.operators.checkpointing import materialize
from fuelscope.plans.loads import LoadStudy, valid_loads
from fuelscope.plans.loads import TRIM_HIGH, TRIM_LOW

# Relative error of the log-histogram median; below the promised 1 %.
MEDIAN_RELATIVE_ERROR = 0.005
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of n.
CUTOFF_ACCURACY = 10_000
# Relative standard deviation of the distinct lane counter.
LANES_RSD = 0.01


def log_histogram_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float], alpha: float = MEDIAN_RELATIVE_ERROR
) -> DataFrame:
    """Quantiles of positive ``value`` per group within relative error ``alpha``.

    Each value falls in the bucket k = ceil(log_g(v)) with g = (1 + alpha) / (1 - alpha);
    every value of a bucket lies within ``alpha`` of the bucket's representative
    2 g^k / (g + 1).  Counting rows per (group, bucket) combines on the map side,
    and a group never has more buckets than its log value range / log g.
    Quantiles interpolate between the representatives of the two neighbouring
    positions, as the exact median averages the two middle values.
    """
    keys = list(keys)
    g = (1 + alpha) / (1 - alpha)
    log_g = math.log(g)
    v = F.col(value)
    positive = df.where(v.isNotNull() & (v > 0))
    buckets = positive.groupBy(*keys, F.ceil(F.log(v) / F.lit(log_g)).alias("_k")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    order = Window.partitionBy(*keys).orderBy("_k")
    cum = buckets.select(
        *keys,
        "_k",
        "_c",
        F.coalesce(F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lo"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    rep = F.lit(2.0) * F.exp(F.col("_k") * F.lit(log_g)) / F.lit(g + 1)
    lo, c, n = F.col("_lo"), F.col("_c"), F.col("_n")
    picks = []
    for name, p in probabilities.items():
        at = (n - 1).cast("double") * F.lit(float(p))
        below, above = F.floor(at), F.ceil(at)
        picks += [
            F.max(F.when((lo <= below) & (below < lo + c), rep)).alias(f"_a_{name}"),
            F.max(F.when((lo <= above) & (above < lo + c), rep)).alias(f"_b_{name}"),
            F.max(at - below).alias(f"_f_{name}"),
        ]
    agg = cum.groupBy(*keys).agg(*picks)
    out = [F.col(k) for k in keys]
    for name in probabilities:
        a, b, fr = F.col(f"_a_{name}"), F.col(f"_b_{name}"), F.col(f"_f_{name}")
        out.append((a + (b - a) * fr).alias(name))
    return agg.select(*out)


def load_median_by_mode_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median fuel cost per mile by mode within 1 % of the exact median; no group dropped."""
    prepared = LoadStudy.from_path(spark, base_dir).prepared
    med = log_histogram_quantiles(prepared, ["data_timestamp", "mode_type"], "fuel_rpm", {"fuel_rpm": 0.5})
    return med.orderBy("data_timestamp", "mode_type")


def load_trim_cutoffs_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim cut-offs from a quantile sketch: rank error at most 1 / 10,000 of the valid loads."""
    study = LoadStudy.from_path(spark, base_dir)
    valid = materialize(valid_loads(study.current, study.window))
    agg = valid.agg(
        F.count(F.lit(1)).cast("long").alias("n_valid"),
        F.percentile_approx("fuel_rpm", [TRIM_LOW, TRIM_HIGH], CUTOFF_ACCURACY).alias("_q"),
    )
    enough = F.col("n_valid") >= 2
    return agg.select(
        "n_valid",
        F.when(enough, F.col("_q")[0]).alias("low_cut"),
        F.when(enough, F.col("_q")[1]).alias("high_cut"),
    )


def lanes_per_week_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct directed lanes (HyperLogLog) and exact loads per week and mode."""
    prepared = LoadStudy.from_path(spark, base_dir).prepared.where(
        F.col("origin_zip3").isNotNull() & F.col("dest_zip3").isNotNull()
    )
    return prepared.groupBy("data_timestamp", "mode_type").agg(
        F.approx_count_distinct(F.struct("origin_zip3", "dest_zip3"), LANES_RSD).cast("double").alias("lanes"),
        F.count(F.lit(1)).cast("long").alias("loads"),
    )
