"""The load study: shipment records to weekly fuel cost per mile by segment.

Steps, each a DataFrame function:

1. ``current_load_versions``: the latest received version of every load.
2. :func:`valid_loads`: the study window, the two truckload modes, positive
   miles and charge and a finite cost per mile.
3. :func:`week_labels`: each Sunday-to-Saturday week is dated by its latest
   valid ship date plus two days, which lines it up with Monday diesel prices.
4. The global 5-95 % percent-rank trim of cost per mile over all valid loads.
5. :func:`with_segments` and :func:`segment_medians`: exact weekly medians by
   mode, fuel district, lane region and length of haul.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelscope.functions.dates import iso_weekday, shift_days, utc_date, week_first_day, week_index
from fuelscope.functions.money import per_mile
from fuelscope.functions.segments import haul_class, lane_region, mode_label, padd_class, zip_region
from fuelscope.functions.zips import zip1_text, zip3_code
from fuelscope.operators.checkpointing import materialize
from fuelscope.operators.quantiles import group_median, with_percent_rank
from fuelscope.operators.trimming import TrimCutoffs, trim, trim_cutoffs, trim_cutoffs_frame
from fuelscope.sources.tables import read_loads
from fuelscope.sources.versions import current_load_versions as _current_versions

# Study window: ship dates after the first date, through the second.
STUDY_AFTER = "2018-10-27"
STUDY_THROUGH = "2022-11-14"
# The two truckload modes of the study, matched exactly (case and spaces count).
STUDY_MODES = ("TRUCKLOAD (DRY VAN)", "TRUCKLOAD (TEMP-CONTROLLED)")
# Percent-rank band of the outlier trim, both ends exclusive.
TRIM_LOW, TRIM_HIGH = 0.05, 0.95
# Days from the latest ship date of a week to its report date (a Monday price date).
LABEL_SHIFT_DAYS = 2

PREPARED_COLUMNS = [
    "load_id",
    "ship_date",
    "data_timestamp",
    "mode_type",
    "origin_zip3",
    "dest_zip3",
    "origin_zip1",
    "dest_zip1",
    "effective_miles",
    "effective_fuel_charge",
    "fuel_rpm",
]

# Segment kinds of the study and the column holding each one's class.
SEGMENT_COLUMNS = {"mode": "mode_type", "padd": "PADD_type", "region": "lane_region", "haul": "LOH_type"}


@dataclass(frozen=True)
class LoadWindow:
    """Which loads the study covers."""

    after: str = STUDY_AFTER
    through: str = STUDY_THROUGH
    modes: tuple[str, ...] = STUDY_MODES


def _positive(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def valid_loads(current: DataFrame, window: LoadWindow = LoadWindow()) -> DataFrame:
    """Current loads the study can use, with week number, parsed ZIPs and fuel_rpm."""
    ship, mode = F.col("ship_date"), F.col("transportation_mode_description")
    miles, charge = F.col("distance_imp"), F.col("fuel_charge_amount")
    kept = current.where(
        (ship > F.lit(window.after).cast("date"))
        & (ship <= F.lit(window.through).cast("date"))
        & mode.isin(list(window.modes))
        & _positive(miles)
        & _positive(charge)
    )
    return kept.select(
        "load_id",
        "ship_date",
        week_index(ship, window.after).alias("week"),
        mode.alias("mode_type"),
        zip3_code(F.col("origin_zip3")).alias("origin_zip3"),
        zip3_code(F.col("dest_zip3")).alias("dest_zip3"),
        zip1_text(F.col("origin_zip3")).alias("origin_zip1"),
        zip1_text(F.col("dest_zip3")).alias("dest_zip1"),
        miles.alias("effective_miles"),
        charge.alias("effective_fuel_charge"),
        per_mile(charge, miles).alias("fuel_rpm"),
        "recorded_at",
    ).where(F.col("fuel_rpm").isNotNull())


def week_labels(valid: DataFrame, shift: int = LABEL_SHIFT_DAYS) -> DataFrame:
    """(week, latest_ship_date, data_timestamp, loads) for every week holding a valid load."""
    weeks = valid.groupBy("week").agg(
        F.max("ship_date").alias("latest_ship_date"), F.count(F.lit(1)).cast("long").alias("loads")
    )
    return weeks.withColumn("data_timestamp", shift_days(F.col("latest_ship_date"), shift))


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add data_timestamp by week.  The label table has one row per week of the window."""
    return rows.join(F.broadcast(labels.select("week", "data_timestamp")), "week")


@dataclass
class PreparedLoads:
    """Valid loads (stored once), their week labels, the trim bounds and the kept loads."""

    valid: DataFrame
    labels: DataFrame
    cutoffs: TrimCutoffs
    prepared: DataFrame


def prepare(
    current: DataFrame,
    window: LoadWindow = LoadWindow(),
    low: float = TRIM_LOW,
    high: float = TRIM_HIGH,
) -> PreparedLoads:
    """Valid, week-labelled, trimmed loads: the shared start of every load report.

    Valid loads are written once to the checkpoint folder, since both the trim
    bounds and the reports read them.  The bounds are exact and computed by one
    distributed job; applying them is a filter.
    """
    valid = materialize(valid_loads(current, window))
    labels = week_labels(valid)
    cutoffs = trim_cutoffs(valid, "fuel_rpm", low, high)
    kept = attach_labels(trim(valid, "fuel_rpm", cutoffs), labels)
    return PreparedLoads(valid, labels, cutoffs, kept.select(*PREPARED_COLUMNS))


def with_segments(prepared: DataFrame) -> DataFrame:
    """Prepared loads with PADD_type, lane_region, LOH_type and the short mode name."""
    return prepared.select(
        "*",
        padd_class(F.col("origin_zip3"), F.col("dest_zip3")).alias("PADD_type"),
        lane_region(zip_region(F.col("origin_zip1")), zip_region(F.col("dest_zip1"))).alias("lane_region"),
        haul_class(F.col("effective_miles")).alias("LOH_type"),
        mode_label(F.col("mode_type")).alias("mode_short"),
    )


def segment_medians(segmented: DataFrame, segments: Sequence[str], ordered: bool = True) -> DataFrame:
    """Exact median fuel_rpm per data_timestamp and the given segment columns."""
    med = group_median(segmented, ["data_timestamp", *segments], "fuel_rpm")
    out = med.select("data_timestamp", *segments, "fuel_rpm")
    return out.orderBy("data_timestamp", *segments) if ordered else out


def mode_and_segment_medians(segmented: DataFrame, segment: str) -> DataFrame:
    """Weekly medians per short mode name (VAN, REEFER) within each class of ``segment``."""
    relabelled = segmented.withColumn("mode_type", F.col("mode_short"))
    return segment_medians(relabelled, ["mode_type", segment])


class LoadStudy:
    """The load study over one source table, computing each shared step once."""

    def __init__(self, loads: DataFrame, window: LoadWindow = LoadWindow(), current: DataFrame | None = None):
        self.loads = loads
        self.window = window
        self._current = current
        self._prep: PreparedLoads | None = None
        self._segmented: DataFrame | None = None

    @classmethod
    def from_path(cls, spark: SparkSession, base_dir: str, window: LoadWindow = LoadWindow()) -> LoadStudy:
        return cls(read_loads(spark, base_dir), window)

    @property
    def current(self) -> DataFrame:
        if self._current is None:
            self._current = _current_versions(self.loads)
        return self._current

    @property
    def prep(self) -> PreparedLoads:
        if self._prep is None:
            self._prep = prepare(self.current, self.window)
        return self._prep

    @property
    def prepared(self) -> DataFrame:
        return self.prep.prepared

    @property
    def segmented(self) -> DataFrame:
        if self._segmented is None:
            self._segmented = with_segments(self.prepared)
        return self._segmented

    def medians(self, kind: str, ordered: bool = True) -> DataFrame:
        """Weekly medians of one segment kind: mode, padd, region or haul."""
        return segment_medians(self.segmented, [SEGMENT_COLUMNS[kind]], ordered)

    def mode_and_medians(self, segment: str) -> DataFrame:
        """Weekly medians per short mode name within each class of the ``segment`` column."""
        return mode_and_segment_medians(self.segmented, segment)


# Queries over a folder of stored tables.


def load_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, week-labelled, trimmed current loads with fuel cost per mile."""
    return LoadStudy.from_path(spark, base_dir).prepared


def load_median_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median fuel cost per mile of trimmed loads per mode (long mode names)."""
    return LoadStudy.from_path(spark, base_dir).medians("mode")


def load_median_by_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median fuel cost per mile of trimmed loads per West Coast fuel district class."""
    return LoadStudy.from_path(spark, base_dir).medians("padd")


def load_median_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median fuel cost per mile of trimmed loads per direction-free region pair."""
    return LoadStudy.from_path(spark, base_dir).medians("region")


def load_median_by_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median fuel cost per mile of trimmed loads per length-of-haul class."""
    return LoadStudy.from_path(spark, base_dir).medians("haul")


def load_median_by_mode_and_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly medians per short mode name within each fuel district class."""
    return LoadStudy.from_path(spark, base_dir).mode_and_medians("PADD_type")


def load_median_by_mode_and_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly medians per short mode name within each lane region."""
    return LoadStudy.from_path(spark, base_dir).mode_and_medians("lane_region")


def load_median_by_mode_and_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly medians per short mode name within each length-of-haul class."""
    return LoadStudy.from_path(spark, base_dir).mode_and_medians("LOH_type")


def load_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trimmed load with all four segment classes, the mode in its short name."""
    seg = LoadStudy.from_path(spark, base_dir).segmented
    return seg.select(
        "load_id",
        "data_timestamp",
        F.col("mode_short").alias("mode_type"),
        "PADD_type",
        "lane_region",
        "LOH_type",
        "fuel_rpm",
    )


def write_load_segments(segments: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the enriched loads as Parquet partitioned by data_timestamp."""
    segments.write.mode(mode).partitionBy("data_timestamp").parquet(path)


def load_week_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date label of each shipping week from its latest valid load, before the trim."""
    window = LoadWindow()
    study = LoadStudy.from_path(spark, base_dir, window)
    valid = materialize(valid_loads(study.current, window))
    labels = week_labels(valid)
    first = week_first_day(F.col("week"), window.after)
    lower = F.lit(_dt.date.fromisoformat(window.after) + _dt.timedelta(days=1))
    upper = F.lit(_dt.date.fromisoformat(window.through))
    return labels.select(
        "week",
        F.greatest(first, lower).alias("first_day"),
        F.least(F.date_add(first, 6), upper).alias("last_day"),
        "latest_ship_date",
        "data_timestamp",
        (iso_weekday(F.col("data_timestamp")) == 1).alias("monday_label"),
        "loads",
    ).orderBy("week")


def load_percent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global ascending percent rank of fuel_rpm over every valid load, and whether the trim keeps it."""
    study = LoadStudy.from_path(spark, base_dir)
    valid = materialize(valid_loads(study.current, study.window).select("load_id", "fuel_rpm"))
    ranked = with_percent_rank(valid, "fuel_rpm", "rpm_rank")
    rank = F.col("rpm_rank")
    return ranked.select("load_id", "fuel_rpm", "rpm_rank", ((rank > F.lit(TRIM_LOW)) & (rank < F.lit(TRIM_HIGH))).alias("kept"))


def load_trim_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two fuel_rpm values bounding the global 5-95 % trim, with valid and kept counts."""
    study = LoadStudy.from_path(spark, base_dir)
    valid = materialize(valid_loads(study.current, study.window).select("fuel_rpm"))
    return trim_cutoffs_frame(valid, "fuel_rpm", TRIM_LOW, TRIM_HIGH)


# Load validation.

ZIP3_PATTERN = r"\A[0-9]{3}\z"
LOAD_CHECKS = ["ship_date_null", "outside_window", "other_mode", "bad_miles", "bad_charge", "bad_ratio", "bad_zip3"]


def load_check_flags(loads: DataFrame, window: LoadWindow = LoadWindow()) -> dict[str, F.Column]:
    """One boolean column per validation check, each true when the row fails it.

    A null ship date fails only `ship_date_null`; `bad_ratio` is judged only
    when miles and charge pass.
    """
    ship, mode = F.col("ship_date"), F.col("transportation_mode_description")
    miles, charge = F.col("distance_imp"), F.col("fuel_charge_amount")
    bad_miles = ~_positive(miles)
    bad_charge = ~_positive(charge)

    def bad_zip(c: F.Column) -> F.Column:
        return c.isNotNull() & ~c.rlike(ZIP3_PATTERN)

    return {
        "ship_date_null": ship.isNull(),
        "outside_window": ship.isNotNull()
        & ((ship <= F.lit(window.after).cast("date")) | (ship > F.lit(window.through).cast("date"))),
        "other_mode": mode.isNull() | ~mode.isin(list(window.modes)),
        "bad_miles": bad_miles,
        "bad_charge": bad_charge,
        "bad_ratio": ~bad_miles & ~bad_charge & per_mile(charge, miles).isNull(),
        "bad_zip3": bad_zip(F.col("origin_zip3")) | bad_zip(F.col("dest_zip3")),
    }


def quarantine_loads(current: DataFrame, window: LoadWindow = LoadWindow()) -> DataFrame:
    """Current loads the study cannot use, with the first check each one fails.

    A load failing only `bad_zip3` still enters the study, with unknown ZIPs.
    """
    flags = load_check_flags(current, window)
    reason = None
    for name in LOAD_CHECKS:
        reason = F.when(flags[name], name) if reason is None else reason.when(flags[name], name)
    return current.select("load_id", reason.alias("reason"), "recorded_at").where(F.col("reason").isNotNull())


def load_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current loads set aside by validation, with the first failing reason."""
    return quarantine_loads(_current_versions(read_loads(spark, base_dir)))


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def write_quarantine(quarantine: DataFrame, table_path: str, counts_path: str) -> None:
    """Store a quarantine table and its counts per reason."""
    quarantine.write.mode("overwrite").parquet(table_path)
    stored = quarantine.sparkSession.read.parquet(table_path)
    reason_counts(stored).write.mode("overwrite").parquet(counts_path)


# Reports over the prepared loads.


def weekly_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed loads behind each weekly median of every segment kind, and their share of the week."""
    seg = LoadStudy.from_path(spark, base_dir).segmented
    long_form = seg.select(
        "data_timestamp",
        F.inline(
            F.array(*[F.struct(F.lit(k).alias("segment_kind"), F.col(c).alias("segment")) for k, c in SEGMENT_COLUMNS.items()])
        ),
    )
    counts = long_form.groupBy("segment_kind", "data_timestamp", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("loads")
    )
    week_total = F.sum("loads").over(Window.partitionBy("segment_kind", "data_timestamp"))
    return counts.select(
        "segment_kind", "data_timestamp", "segment", "loads", (F.col("loads") / week_total).alias("share")
    )


def origin_volume_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed loads and exact median fuel_rpm per origin ZIP3 and week, ranked by volume."""
    study = LoadStudy.from_path(spark, base_dir)
    prepared = study.prepared
    counts = prepared.groupBy("data_timestamp", "origin_zip3").agg(F.count(F.lit(1)).cast("long").alias("loads"))
    med = group_median(prepared, ["data_timestamp", "origin_zip3"], "fuel_rpm")
    joined = counts.join(
        med, counts["data_timestamp"].eqNullSafe(med["data_timestamp"]) & counts["origin_zip3"].eqNullSafe(med["origin_zip3"])
    ).select(counts["data_timestamp"], counts["origin_zip3"], "loads", "fuel_rpm")
    rank = F.rank().over(Window.partitionBy("data_timestamp").orderBy(F.col("loads").desc()))
    return joined.withColumn("rank_in_week", rank.cast("int"))


def late_loads_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: valid loads, those first received after the week's label date, corrections, and the largest lag."""
    window = LoadWindow()
    raw = read_loads(spark, base_dir)
    history = raw.groupBy("load_id").agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.countDistinct("recorded_at").alias("versions"),
    )
    study = LoadStudy(raw, window)
    valid = materialize(valid_loads(study.current, window))
    labels = week_labels(valid)
    rows = attach_labels(valid.join(history, "load_id"), labels)
    return rows.groupBy("week", "data_timestamp").agg(
        F.count(F.lit(1)).cast("long").alias("valid_loads"),
        F.count(F.when(utc_date(F.col("first_recorded_at")) > F.col("data_timestamp"), F.lit(1))).cast("long").alias("late_loads"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).cast("long").alias("corrected_loads"),
        F.max(F.datediff(utc_date(F.col("recorded_at")), F.col("ship_date"))).cast("int").alias("max_lag_days"),
    ).orderBy("week")


# Default moment of the as-of report: two days after the study window closes.
DEFAULT_AS_OF = "2022-11-16 00:00:00"


def load_median_by_mode_as_of(
    spark: SparkSession, base_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Weekly median by mode from only the versions received by ``as_of`` (UTC)."""
    moment = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(as_of)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    raw = read_loads(spark, base_dir).where(F.col("recorded_at") <= F.lit(moment))
    return LoadStudy(raw).medians("mode")
