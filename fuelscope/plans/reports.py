"""Comparisons of observed medians with the projected band, and the reports built on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.dates import iso_weekday
from fuelscope.functions.segments import haul_order, mode_label
from fuelscope.operators.band import band_average_values
from fuelscope.operators.boxstats import box_stats
from fuelscope.operators.checkpointing import materialize
from fuelscope.operators.compare import BAND_COLUMNS, compare_to_band, trend_points
from fuelscope.operators.fit import implied_surcharge_fit
from fuelscope.operators.quantiles import group_median
from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.plans.prices import (
    LOAD_END,
    LOAD_START,
    NATIONAL,
    RATE_START,
    band_for,
    projection_band_all_series,
    schedule_charges,
    schedules_from,
    with_schedule_columns,
)
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_districts, read_payloads, read_scenarios, read_schedules

KINDS = ["mode", "padd", "region", "haul"]
SCENARIO_NAMES = ["low_fsc", "mid_fsc", "high_fsc"]
STUDY_COLUMNS = ["segment_kind", "ds", "y", "doe_avg", "doe_rpm", "rate", "value", "segment", "fuel_rpm"]


class Comparisons:
    """Band-versus-median comparisons of one study (loads or rates), built once per kind."""

    def __init__(self, study, band: DataFrame, relabel_modes: bool):
        self.study = study
        self.band = band
        self.relabel_modes = relabel_modes
        self._cache: dict[str, DataFrame] = {}

    def segment_column(self, kind: str) -> str:
        return L.SEGMENT_COLUMNS[kind]

    def comparison(self, kind: str) -> DataFrame:
        """The band left-joined to the medians of one kind; load modes get short names."""
        if kind not in self._cache:
            col = self.segment_column(kind)
            cmp = compare_to_band(self.band, self.study.medians(kind, ordered=False), col)
            if kind == "mode" and self.relabel_modes:
                cmp = cmp.withColumn("mode_type", mode_label(F.col("mode_type")))
            if kind == "haul":
                cmp = cmp.withColumn("LOH_order", haul_order(F.col("LOH_type")))
            self._cache[kind] = cmp
        return self._cache[kind]

    def long_medians(self, kinds=KINDS) -> DataFrame:
        """Medians of all segment kinds in one exact pass: (segment_kind, data_timestamp, segment, fuel_rpm)."""
        if hasattr(self.study, "segmented"):
            return long_segment_medians(
                self.study.segmented,
                {k: self.segment_column(k) for k in kinds},
            )
        parts = [
            self.study.medians(k, ordered=False).select(
                F.lit(k).alias("segment_kind"),
                "data_timestamp",
                F.col(self.segment_column(k)).cast("string").alias("segment"),
                "fuel_rpm",
            )
            for k in kinds
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def long_form(self, kinds=KINDS) -> DataFrame:
        """All comparisons in one table with segment_kind and segment columns.

        The band is repeated once per segment kind (a literal array, no join) and
        left-joined to the medians of all kinds on kind and date.
        """
        band_k = self.band.select(*BAND_COLUMNS, F.explode(F.array(*[F.lit(k) for k in kinds])).alias("segment_kind"))
        meds = self.long_medians(kinds).select(
            F.col("segment_kind").alias("_kind"), F.col("data_timestamp").alias("_date"), "segment", "fuel_rpm"
        )
        on = (F.col("segment_kind") == F.col("_kind")) & (F.col("ds") == F.col("_date"))
        joined = band_k.join(meds, on, "left")
        segment = F.col("segment")
        if self.relabel_modes:
            segment = F.when(F.col("segment_kind") == "mode", mode_label(segment)).otherwise(segment)
        return joined.select(
            "segment_kind", *BAND_COLUMNS, segment.alias("segment"), "fuel_rpm"
        ).select(*STUDY_COLUMNS)

    def trends(self) -> DataFrame:
        """Chart points of all kinds from the long-form comparison."""
        return trend_points(self.long_form(), "segment", "segment_kind")


def long_segment_medians(segmented: DataFrame, columns: dict[str, str], within: Sequence[str] = ()) -> DataFrame:
    """Exact weekly medians of several segment kinds at once, in long form.

    Each row is repeated once per kind with its class as ``segment``, and one
    exact median runs over (``within``..., segment_kind, data_timestamp, segment).
    """
    kinds = F.array(
        *[F.struct(F.lit(k).alias("segment_kind"), F.col(c).cast("string").alias("segment")) for k, c in columns.items()]
    )
    rows = segmented.select(*within, "data_timestamp", "fuel_rpm", F.inline(kinds))
    return group_median(rows, [*within, "segment_kind", "data_timestamp", "segment"], "fuel_rpm")


def load_comparisons(spark: SparkSession, base_dir: str, study: L.LoadStudy | None = None) -> Comparisons:
    study = study or L.LoadStudy.from_path(spark, base_dir)
    band = band_for(price_series(read_payloads(spark, base_dir)), read_scenarios(spark, base_dir), LOAD_START, LOAD_END)
    return Comparisons(study, band, relabel_modes=True)


def rate_comparisons(spark: SparkSession, base_dir: str, study: R.RateStudy | None = None) -> Comparisons:
    study = study or R.RateStudy.from_path(spark, base_dir)
    band = band_for(price_series(read_payloads(spark, base_dir)), read_scenarios(spark, base_dir), RATE_START, None)
    return Comparisons(study, band, relabel_modes=False)


def _with_schedules(spark: SparkSession, base_dir: str, df: DataFrame) -> DataFrame:
    return with_schedule_columns(df, schedules_from(read_schedules(spark, base_dir)))


def load_compare_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians by mode (VAN, REEFER) against the band, with shipper schedules."""
    return _with_schedules(spark, base_dir, load_comparisons(spark, base_dir).comparison("mode"))


def load_compare_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians by fuel district class against the band."""
    return load_comparisons(spark, base_dir).comparison("padd")


def load_compare_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians by lane region against the band."""
    return load_comparisons(spark, base_dir).comparison("region")


def load_compare_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians by length of haul against the band, with the class order."""
    return load_comparisons(spark, base_dir).comparison("haul")


def rate_compare_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate medians by mode as stored against the band, with shipper schedules."""
    return _with_schedules(spark, base_dir, rate_comparisons(spark, base_dir).comparison("mode"))


def rate_compare_padd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate medians by fuel district class against the band."""
    return rate_comparisons(spark, base_dir).comparison("padd")


def rate_compare_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate medians by lane region against the band."""
    return rate_comparisons(spark, base_dir).comparison("region")


def rate_compare_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate medians by length of haul against the band, with the class order."""
    return rate_comparisons(spark, base_dir).comparison("haul")


def load_fuel_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load study in long form: four segment kinds against the band."""
    return load_comparisons(spark, base_dir).long_form()


def rate_fuel_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole rate study in long form: four segment kinds against the band."""
    return rate_comparisons(spark, base_dir).long_form()


def load_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the four load line charts: projected band lines and observed weekly medians."""
    return load_comparisons(spark, base_dir).trends()


def rate_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the four rate line charts: projected band lines and observed rate medians."""
    return rate_comparisons(spark, base_dir).trends()


def band_average_columns(band: DataFrame) -> list[F.Column]:
    avgs = band_average_values(band, SCENARIO_NAMES)
    return [
        F.lit(avgs["low_fsc"]).cast("double").alias("low_avg"),
        F.lit(avgs["mid_fsc"]).cast("double").alias("mid_avg"),
        F.lit(avgs["high_fsc"]).cast("double").alias("high_avg"),
    ]


def load_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of weekly load medians per segment, beside the three band averages.

    Each weekly median enters once per scenario, as in the comparison rows.
    """
    cmp = load_comparisons(spark, base_dir)
    stats = box_stats(cmp.long_form(), ["segment_kind", "segment"], "fuel_rpm")
    return stats.select("*", *band_average_columns(cmp.band))


def study_by_mode(comparisons: Comparisons) -> DataFrame:
    """The band of ``comparisons`` set against medians by mode within each segment class."""
    columns = {kind: L.SEGMENT_COLUMNS[kind] for kind in ("padd", "region", "haul")}
    relabelled = comparisons.study.segmented.withColumn("mode_type", F.col("mode_short"))
    rows = band_beside(comparisons.band, long_segment_medians(relabelled, columns, ["mode_type"]), columns)
    return rows.select("segment_kind", *BAND_COLUMNS, "mode_type", "segment", "fuel_rpm")


def band_beside(band: DataFrame, medians: DataFrame, kinds: Iterable[str], on: Sequence[str] = ()) -> DataFrame:
    """Every row of ``band`` once per kind, with each median of its kind, date and ``on`` columns, or with none."""
    repeated = band.withColumn("segment_kind", F.explode(F.array(*[F.lit(kind) for kind in kinds])))
    return repeated.join(medians.withColumnRenamed("data_timestamp", "ds"), [*on, "segment_kind", "ds"], "left")


def with_geography(segmented: DataFrame, districts: DataFrame) -> DataFrame:
    """Loads with the fuel district both of their ends share; ``USA`` if they differ or one has none."""
    out = segmented
    for end in ("origin", "dest"):
        out = out.join(districts.select(F.col("zip3").alias(f"{end}_zip3"), F.col("geography").alias(f"_{end}")), f"{end}_zip3", "left")
    shared = F.when(F.col("_origin") == F.col("_dest"), F.col("_origin")).otherwise(NATIONAL)
    return out.withColumn("geography", shared).drop("_origin", "_dest")


def load_study_by_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load study with each load set against the diesel price band of its own fuel district."""
    segmented = with_geography(L.LoadStudy.from_path(spark, base_dir).segmented, read_districts(spark, base_dir))
    columns = {**L.SEGMENT_COLUMNS, "mode": "mode_short"}
    medians = long_segment_medians(segmented, columns, ["geography"])
    rows = band_beside(projection_band_all_series(spark, base_dir), medians, columns, ["geography"])
    return rows.select("geography", "segment_kind", *BAND_COLUMNS, "segment", "fuel_rpm")


def load_distributions_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of weekly load medians per short mode name within each segment class."""
    return box_stats(study_by_mode(load_comparisons(spark, base_dir)), ["segment_kind", "segment", "mode_type"], "fuel_rpm")


def rate_distributions_within(spark: SparkSession, base_dir: str, segment: str) -> DataFrame:
    """Box statistics of published-rate medians per mode within each class of the ``segment`` column.

    Medians per date, class and mode as stored enter once per scenario of the
    rate band they match; the load band averages stand beside them as the
    reference lines.
    """
    study = R.RateStudy.from_path(spark, base_dir)
    rcmp = rate_comparisons(spark, base_dir, study)
    med = R.segment_medians(study.segmented, [segment, "mode_type"], ordered=False)
    joined = rcmp.band.select(*BAND_COLUMNS).join(
        med.select(F.col("data_timestamp").alias("_date"), segment, "mode_type", "fuel_rpm"),
        F.col("ds") == F.col("_date"),
        "left",
    )
    stats = box_stats(joined, [segment, "mode_type"], "fuel_rpm")
    load_band = band_for(
        price_series(read_payloads(spark, base_dir)), read_scenarios(spark, base_dir), LOAD_START, LOAD_END
    )
    return stats.select("*", *band_average_columns(load_band))


def rate_distributions_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of published-rate medians per mode within each fuel district class."""
    return rate_distributions_within(spark, base_dir, "PADD_type")


def rate_distributions_by_mode_and_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of published-rate medians per mode within each direction-free lane region."""
    return rate_distributions_within(spark, base_dir, "lane_region")


def rate_distributions_by_mode_and_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of published-rate medians per mode within each length-of-haul class."""
    return rate_distributions_within(spark, base_dir, "LOH_type")


def load_vs_rate_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians (short mode names) beside published-rate medians of the same date and mode."""
    load_med = L.LoadStudy.from_path(spark, base_dir).medians("mode", ordered=False)
    load_side = load_med.select(
        "data_timestamp", mode_label(F.col("mode_type")).alias("mode_type"), F.col("fuel_rpm").alias("load_rpm")
    )
    rate_side = R.RateStudy.from_path(spark, base_dir).medians("mode", ordered=False).select(
        "data_timestamp", "mode_type", F.col("fuel_rpm").alias("rate_rpm")
    )
    on = load_side["data_timestamp"].eqNullSafe(rate_side["data_timestamp"]) & load_side["mode_type"].eqNullSafe(
        rate_side["mode_type"]
    )
    joined = load_side.join(rate_side, on, "full")
    return joined.select(
        F.coalesce(load_side["data_timestamp"], rate_side["data_timestamp"]).alias("data_timestamp"),
        F.when(load_side["data_timestamp"].isNotNull(), load_side["mode_type"])
        .otherwise(rate_side["mode_type"])
        .alias("mode_type"),
        "load_rpm",
        "rate_rpm",
        (F.col("load_rpm") - F.col("rate_rpm")).alias("gap"),
    )


def _positions(study_rows: DataFrame, source: str) -> DataFrame:
    rows = study_rows.where(F.col("fuel_rpm").isNotNull())
    per_date = rows.groupBy("segment_kind", "segment", "ds").agg(
        F.first("fuel_rpm").alias("fuel_rpm"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    pos = (
        F.when(F.col("fuel_rpm") < F.col("low"), "below")
        .when(F.col("fuel_rpm") > F.col("high"), "above")
        .otherwise("inside")
    )
    counted = per_date.withColumn("_pos", pos).groupBy("segment_kind", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("dates"),
        F.count(F.when(F.col("_pos") == "below", F.lit(1))).cast("long").alias("below"),
        F.count(F.when(F.col("_pos") == "inside", F.lit(1))).cast("long").alias("inside"),
        F.count(F.when(F.col("_pos") == "above", F.lit(1))).cast("long").alias("above"),
    )
    return counted.select(
        F.lit(source).alias("source"),
        "segment_kind",
        "segment",
        "dates",
        "below",
        "inside",
        "above",
        (F.col("inside") / F.col("dates")).alias("inside_share"),
    )


def band_position_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each segment's median falls below, inside or above the band, for loads and rates."""
    loads = _positions(load_comparisons(spark, base_dir).long_form(), "load")
    rates = _positions(rate_comparisons(spark, base_dir).long_form(), "rate")
    return loads.unionByName(rates)


def schedule_gap_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed weekly load fuel cost per mile minus each shipper schedule, per date and mode."""
    cmp = load_comparisons(spark, base_dir).comparison("mode").where(F.col("mode_type").isNotNull())
    per_date = cmp.groupBy("ds", "mode_type").agg(F.first("fuel_rpm").alias("fuel_rpm"), F.first("y").alias("y"))
    rows = schedule_charges(per_date, read_schedules(spark, base_dir))
    return rows.select("ds", "mode_type", "schedule_name", "fuel_rpm", "fsc", (F.col("fuel_rpm") - F.col("fsc")).alias("gap"))


def unmatched_load_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load medians whose date matches no band date, so they vanish from the comparisons."""
    study = L.LoadStudy.from_path(spark, base_dir)
    band = band_for(price_series(read_payloads(spark, base_dir)), read_scenarios(spark, base_dir), LOAD_START, LOAD_END)
    dates = band.select(F.col("ds").alias("data_timestamp")).distinct()
    meds = long_segment_medians(study.segmented, L.SEGMENT_COLUMNS)
    return meds.join(dates, "data_timestamp", "left_anti").select(
        "segment_kind", "data_timestamp", "segment", "fuel_rpm", iso_weekday(F.col("data_timestamp")).alias("weekday")
    )


def implied_fsc_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of observed fuel_rpm on the ten-week mean diesel price per segment."""
    def points(rows: DataFrame, source: str) -> DataFrame:
        return (
            rows.where(F.col("fuel_rpm").isNotNull())
            .select(F.lit(source).alias("source"), "segment_kind", "segment", "ds", "doe_avg", "fuel_rpm")
            .distinct()
        )

    pts = points(load_comparisons(spark, base_dir).long_form(), "load").unionByName(
        points(rate_comparisons(spark, base_dir).long_form(), "rate")
    )
    return implied_surcharge_fit(pts, ["source", "segment_kind", "segment"], "doe_avg", "fuel_rpm")


def lane_load_vs_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median fuel cost per mile of loads and of published rates on the same directed lane and mode."""
    load_study = L.LoadStudy.from_path(spark, base_dir)
    prepared = load_study.segmented
    load_rows = prepared.where(F.col("origin_zip3").isNotNull() & F.col("dest_zip3").isNotNull()).select(
        F.col("mode_short").alias("mode_type"), "origin_zip3", "dest_zip3", "fuel_rpm"
    )
    rate_rows = materialize(R.RateStudy.from_path(spark, base_dir).prepared).where(
        F.col("origin_zip3").isNotNull()
        & F.col("dest_zip3").isNotNull()
        & F.col("mode_type").isin("VAN", "REEFER")
        & (F.col("data_timestamp") <= F.lit(L.STUDY_THROUGH).cast("date"))
    ).select("mode_type", "origin_zip3", "dest_zip3", "fuel_rpm")
    keys = ["mode_type", "origin_zip3", "dest_zip3"]

    def side(rows: DataFrame, count_name: str, median_name: str) -> DataFrame:
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(count_name))
        med = group_median(rows, keys, "fuel_rpm", median_name)
        return counts.join(med, keys)

    loads_side = side(load_rows, "loads", "load_rpm")
    joined = loads_side.join(side(rate_rows, "rates", "rate_rpm"), keys)
    return joined.select(*keys, "loads", "rates", "load_rpm", "rate_rpm", (F.col("load_rpm") - F.col("rate_rpm")).alias("gap"))
