"""Joining each row to the fact that was in force on its day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.sources.versions import latest_rows

PERIOD_DAYS = 7


def _period(day: Column, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def spans(facts: DataFrame, keys: Sequence[str], since: str, order: Sequence[str], last_day: Column) -> DataFrame:
    """One row per key and ``since`` date with the last day it holds, as ``_until``.

    Of facts with the same key and date the one with the greatest ``order`` values counts.
    A key has at most one span for each day of the calendar, however many facts it has.
    """
    known = facts.dropna(subset=[*keys, since]).where(F.col(since) <= last_day)
    single = latest_rows(known, [*keys, since], list(order))
    following = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    return single.withColumn("_until", F.coalesce(F.date_sub(following, 1), last_day))


def as_of_join(
    rows: DataFrame,
    day: str,
    facts: DataFrame,
    keys: Sequence[str],
    since: str,
    order: Sequence[str] = (),
    how: str = "left",
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """``rows`` with the columns of the latest fact of their ``keys`` dated on or before ``day``.

    Spans are repeated for every period they touch, and the join is on keys and period,
    so a key that many rows share is spread over as many tasks as there are periods.
    Null keys and days match nothing.  ``rows`` is read twice, so store it first if
    it is costly; with ``how`` "inner" rows without a fact are left out.
    """
    last_day = rows.agg(F.max(day)).first()[0]
    held = spans(facts, keys, since, order, F.lit(last_day).cast("date"))
    periods = F.sequence(_period(F.col(since), period_days), _period(F.col("_until"), period_days))
    right = held.withColumn("_period", F.explode(periods)).select(
        "_period", "_until", since, *[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in facts.columns if c not in (*keys, since)]
    )
    on = (_period(F.col(day), period_days) == F.col("_period")) & (F.col(day) >= F.col(since)) & (F.col(day) <= F.col("_until"))
    for key in keys:
        on = on & (F.col(key) == F.col(f"_key_{key}"))
    return rows.join(right, on, how).drop("_period", "_until", *[f"_key_{k}" for k in keys])
