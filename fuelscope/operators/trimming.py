"""The global outlier trim: keep values whose percent rank lies strictly inside a band."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelscope.operators.quantiles import values_at


@dataclass(frozen=True)
class TrimCutoffs:
    """Exact bounds of a percent-rank trim: a row is kept when low_cut < value <= high_cut."""

    n_valid: int
    low_cut: float | None
    high_cut: float | None
    n_kept: int

    def keep(self, value: str) -> F.Column:
        if self.high_cut is None or self.low_cut is None:
            return F.lit(False)
        v = F.col(value)
        return (v > F.lit(self.low_cut)) & (v <= F.lit(self.high_cut))


def _last_place(rows: int, rank: float, reached: bool) -> int:
    """The last place, from 0, whose percent rank is below ``rank``, or equal to it if ``reached``; -1 if none is."""
    place = min(rows - 1, int(rank * (rows - 1)) + 1)
    while place >= 0 and not (place / (rows - 1) < rank or (reached and place / (rows - 1) == rank)):
        place -= 1
    return place


def trim_cutoffs(df: DataFrame, value: str, low: float = 0.05, high: float = 0.95, totals: DataFrame | None = None) -> TrimCutoffs:
    """The bounds of the percent-rank trim of ``value``, for 0 <= low < high.

    Ranks are global, ascending and shared by ties; a row is kept when
    low < rank < high.  low_cut is the largest value ranked at or below ``low``
    and high_cut the largest kept value.  With fewer than two rows, or nothing
    kept, both cuts are null and n_kept is 0.  The two values are found by
    selection; no other value leaves its task.  ``totals`` may give the bucket counts of
    ``df`` where they are kept already.
    """

    def places(rows: int) -> list[int]:
        return [_last_place(rows, low, True), _last_place(rows, high, False)] if rows > 1 else []

    rows, found = values_at(df, value, places, totals)
    if not found or found[0].value == found[1].value:
        return TrimCutoffs(rows, None, None, 0)
    lowest, highest = found
    return TrimCutoffs(rows, lowest.value, highest.value, highest.below + highest.equal - lowest.below - lowest.equal)


def trim_cutoffs_frame(df: DataFrame, value: str, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """One row: n_valid, low_cut, high_cut, n_kept as :func:`trim_cutoffs` finds them."""
    cut = trim_cutoffs(df, value, low, high)
    return df.sparkSession.range(1).select(
        F.lit(cut.n_valid).cast("long").alias("n_valid"),
        F.lit(cut.low_cut).cast("double").alias("low_cut"),
        F.lit(cut.high_cut).cast("double").alias("high_cut"),
        F.lit(cut.n_kept).cast("long").alias("n_kept"),
    )


def trim(df: DataFrame, value: str, cutoffs: TrimCutoffs) -> DataFrame:
    """Rows of ``df`` kept by the trim; a plain filter on two numbers, no shuffle."""
    return df.where(cutoffs.keep(value))
