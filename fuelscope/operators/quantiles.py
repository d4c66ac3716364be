"""Exact ranks and quantiles by selection, balanced however skewed the data is.

Each value belongs to a bucket that is a fixed, order-keeping function of the value.
First only the rows per group and bucket are counted, which is combined before any row
moves.  Running totals over that small table tell which buckets hold a wanted position,
and only the rows of those buckets are then counted by value and sorted.  No task holds a
whole large group, and the answer is the same at every size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.operators.checkpointing import materialize

# Buckets for each step of e in the value; double precision bounds their number to under a million.
BUCKETS_PER_STEP = 512
# Rows of one bucket whose values may be counted one by one on the driver.
SORTED_VALUES = 200_000


def value_bucket(value: Column, per_step: int = BUCKETS_PER_STEP) -> Column:
    """The bucket of a number: never smaller for a larger value; NaN comes last, as in sorting."""
    number = value.cast("double")
    scaled = F.floor(F.signum(number) * F.log1p(F.abs(number)) * per_step)
    return F.when(F.isnan(number), F.lit(2**62)).otherwise(scaled)


def _bucket_starts(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and bucket of (``keys``, _bucket, _held): rows of the group before it and in all."""
    order = Window.partitionBy(*keys).orderBy("_bucket")
    return totals.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_at"),
        "_held",
        F.coalesce(F.sum("_held").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy(*keys)).alias("_all"),
    )


def _in_buckets(rows: DataFrame, starts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (with a _bucket) beside the entry of ``starts`` for their group and bucket."""
    same = F.col("_bucket").eqNullSafe(F.col("_at"))
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_key_{i}"))
    return rows.join(starts, same)


def _below(keys: list[str], value: str) -> Column:
    """Rows of the group with a smaller value, for rows counted by value within buckets."""
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return F.col("_before") + F.coalesce(F.sum("_rows").over(within), F.lit(0))


def bucket_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(``keys``..., _bucket, _held): the rows with a ``value`` in each bucket of each group."""
    rows = df.select(*keys, value, value_bucket(F.col(value)).alias("_bucket"))
    return rows.groupBy(*keys, "_bucket").agg(F.count(value).alias("_held"))


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float], totals: DataFrame | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``keys``.

    For each name and probability p the result holds the value at position
    (n - 1) * p of the group's sorted non-null values, interpolating between
    neighbours, as ``percentile_cont`` does.  Nulls are ignored; a group whose
    values are all null is kept with null quantiles.  Null keys form groups.

    ``totals`` may give the :func:`bucket_counts` of ``df`` where they are kept already.
    Otherwise ``df`` is read twice, so store it first if it is costly.  The wanted buckets are
    stored, so that the planner knows their size: it sends them to all tasks if they
    are few and shuffles them otherwise.
    """
    keys = list(keys)
    rows = df.select(*keys, value, value_bucket(F.col(value)).alias("_bucket"))
    places = {name: (F.col("_all") - 1).cast("double") * F.lit(float(p)) for name, p in probabilities.items()}
    wanted = F.col("_all") == 0
    for at in places.values():
        wanted = wanted | ((F.ceil(at) >= F.col("_before")) & (F.floor(at) < F.col("_before") + F.col("_held")))
    totals = bucket_counts(df, keys, value) if totals is None else totals
    starts = materialize(_bucket_starts(totals, keys).where(wanted))
    counted = _in_buckets(rows, starts, keys).groupBy(*keys, "_bucket", "_before", "_all", value).agg(F.count(value).alias("_rows"))
    found = counted.withColumn("_below", _below(keys, value))
    picks = []
    for name, at in places.items():
        for side, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            holds = (F.col("_below") <= place) & (place < F.col("_below") + F.col("_rows"))
            picks.append(F.max(F.when(holds, F.col(value))).alias(f"_{side}_{name}"))
        picks.append(F.max(at - F.floor(at)).alias(f"_part_{name}"))
    picked = found.groupBy(*keys).agg(*picks)
    out = [F.col(k) for k in keys]
    for name in probabilities:
        low, high, part = (F.col(f"_{side}_{name}") for side in ("low", "high", "part"))
        out.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(name))
    return picked.select(*out)


def group_median(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the middle value or the mean of the two."""
    return group_quantiles(df, keys, value, {alias or value: 0.5})


def percent_ranks(df: DataFrame, value: str) -> DataFrame:
    """Distinct values of ``value`` with their ascending percent rank over all rows.

    rank = (rows with a strictly smaller value) / (n - 1), 0 when n is 1; ties share
    the rank.  Columns: ``value``, ``rows``, ``rank``, ``n``.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(value).alias("_rows")).withColumn("_bucket", value_bucket(F.col(value)))
    starts = _bucket_starts(counted.groupBy("_bucket").agg(F.sum("_rows").alias("_held")), [])
    found = _in_buckets(counted, starts, []).withColumn("_below", _below([], value))
    n = F.col("_all")
    rank = F.when(n > 1, F.col("_below").cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return found.select(value, F.col("_rows").alias("rows"), rank.alias("rank"), n.alias("n"))


def with_percent_rank(df: DataFrame, value: str, alias: str, common: int = 1000) -> DataFrame:
    """Rows of ``df`` with a non-null ``value`` and their percent rank as ``alias``.

    A value that more than one row in ``common`` has would crowd one task of a join.
    There are fewer than ``common`` such values, so they are sent to all tasks, and
    only rows with other values are shuffled.
    """
    ranks = materialize(percent_ranks(df, value))
    often = F.col("rows") * common > F.col("n")
    entry = [F.col(value).alias("_value"), F.col("rank").alias(alias)]
    marked = df.where(F.col(value).isNotNull()).join(F.broadcast(ranks.where(often).select(*entry)), F.col(value) == F.col("_value"), "left")
    rare = marked.where(F.col("_value").isNull()).drop("_value", alias).join(ranks.where(~often).select(*entry), F.col(value) == F.col("_value"))
    return marked.where(F.col("_value").isNotNull()).drop("_value").unionByName(rare.drop("_value"))


@dataclass(frozen=True)
class PlacedValue:
    """The value at one place of the ascending order, with the rows below it and equal to it."""

    value: float
    below: int
    equal: int


def values_at(
    df: DataFrame, value: str, places: Callable[[int], Sequence[int]], totals: DataFrame | None = None
) -> tuple[int, list[PlacedValue]]:
    """The number of non-null values and those at the ``places`` chosen for that number, from 0.

    Each turn counts the rows of every bucket, then looks only at the buckets that hold a
    wanted place, divided more finely, until they hold at most ``SORTED_VALUES`` rows.
    Only such counts reach the driver.  ``totals`` may give the :func:`bucket_counts` of
    ``df`` where they are kept already.
    """
    held = df.where(F.col(value).isNotNull())
    first = _counted(bucket_counts(held, [], value) if totals is None else totals)
    total = sum(first.values())
    found = []
    for place in places(total):
        rows, counts, per_step, below = held, first, BUCKETS_PER_STEP, 0
        while True:
            bucket, before = _holding(counts, place - below)
            below += before
            rows = rows.where(value_bucket(F.col(value), per_step) == bucket)
            if counts[bucket] <= SORTED_VALUES or per_step >= 2**50:
                break
            per_step <<= 16
            counts = _histogram(rows, value_bucket(F.col(value), per_step))
        exact = _histogram(rows, F.col(value))
        number, before = _holding(exact, place - below)
        found.append(PlacedValue(number, below + before, exact[number]))
    return total, found


def _histogram(rows: DataFrame, by: Column) -> dict:
    return _counted(rows.groupBy(by.alias("_bucket")).agg(F.count("*").alias("_held")))


def _counted(totals: DataFrame) -> dict:
    """Ascending entries with their rows."""
    found = totals.select("_bucket", "_held").orderBy("_bucket").toArrow()
    return dict(zip(found["_bucket"].to_pylist(), found["_held"].to_pylist()))


def _holding(counts: dict, place: int) -> tuple[float, int]:
    """The entry of ascending ``counts`` that holds ``place``, and the rows before it."""
    before = 0
    for at, rows in counts.items():
        if place < before + rows:
            return at, before
        before += rows
    raise IndexError(place)
