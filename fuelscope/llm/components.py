"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelscope.operators.checkpointing import materialize


def _to_smallest(pairs: DataFrame, keep: F.Column) -> DataFrame:
    """Link every chosen neighbour ``v`` of each ``u`` to the smallest of ``u`` and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("_least")).select(F.col("u").alias("_u"), F.least("u", "_least").alias("_least"))
    return pairs.join(smallest, F.col("u") == F.col("_u")).where(keep)


def components(links: DataFrame) -> DataFrame:
    """``u`` and its ``root``, the smallest member of its component, for every member but the roots.

    ``links`` holds pairs (u, v) in any direction.  Two steps take turns until
    nothing changes: larger neighbours are linked to the smallest neighbour, then
    smaller ones are.  The number of turns grows with the logarithm of the
    longest chain, and no step gathers a component in one task.
    """
    edges = materialize(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both, F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_least").alias("v")).distinct()
        kept = _to_smallest(larger, F.lit(True))
        smaller = kept.select(F.explode(F.array("u", "v")).alias("u"), F.col("_least").alias("v")).where("u != v").distinct()
        edges = materialize(smaller)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.withColumnRenamed("v", "root")
        before = state
