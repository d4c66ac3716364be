"""Operators on weekly price series: forward rolling means and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.functions.dates import iso_weekday


def forward_mean(
    df: DataFrame,
    value: str,
    order: str,
    partition: Sequence[str] = (),
    rows: int = 10,
    alias: str = "avg10",
) -> DataFrame:
    """Mean of ``value`` on each row and the next ``rows - 1`` rows of its series.

    Rows are counted, not days.  Null where fewer than ``rows - 1`` rows follow.
    A series is one calendar of weekly prices, so each window partition is small;
    ``partition`` lets many series run side by side.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(0, rows - 1)
    return df.withColumn(alias, F.when(F.count(value).over(w) == rows, F.avg(value).over(w)))


def series_gaps(df: DataFrame, order: str = "ds", partition: Sequence[str] = (), step_days: int = 7) -> DataFrame:
    """Rows whose distance from the previous date of their series is not ``step_days``.

    Columns: ``partition``, prev_ds, ds, gap_days and weekday (1 Monday to 7 Sunday).
    """
    w = Window.partitionBy(*partition).orderBy(order)
    prev = F.lag(order).over(w)
    with_prev = df.select(*partition, prev.alias("prev_ds"), F.col(order).alias("ds"))
    gap = F.datediff(F.col("ds"), F.col("prev_ds"))
    return with_prev.where(F.col("prev_ds").isNotNull() & (gap != step_days)).select(
        *partition, "prev_ds", "ds", gap.cast("int").alias("gap_days"), iso_weekday(F.col("ds")).alias("weekday")
    )
