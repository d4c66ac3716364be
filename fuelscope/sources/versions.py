"""Reducing received versions to the current version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_KEY = ["load_id"]
LOAD_ORDER = ["recorded_at"]
RATE_KEY = ["data_timestamp", "mode", "od_pair"]
RATE_ORDER = ["published_at", "rate_id"]


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``keys`` (nulls are equal keys).

    Written as a max over a struct whose leading fields are ``order``, so the
    reduction combines on the map side before the shuffle: a key resent many
    times costs one row per task, not one row per copy.  Exact copies are
    indistinguishable, so which one survives does not matter.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def current_load_versions(loads: DataFrame) -> DataFrame:
    """One row per load_id: the version with the latest recorded_at, values as received."""
    return latest_rows(loads, LOAD_KEY, LOAD_ORDER)


def current_rate_publications(rates: DataFrame) -> DataFrame:
    """One row per (data_timestamp, mode, od_pair): latest published_at, ties to the larger rate_id."""
    return latest_rows(rates, RATE_KEY, RATE_ORDER)
