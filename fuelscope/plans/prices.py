"""Diesel price series: ingestion, selection, rolling means, revisions, gaps and bands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.money import schedule_surcharge
from fuelscope.operators.band import (
    band_averages as _band_averages,
    projection_band as _projection_band,
)
from fuelscope.operators.series import forward_mean, series_gaps
from fuelscope.sources.payloads import (
    DATE_FIELD,
    SERIES_KEY,
    VALUE_FIELD,
    invalid_payloads,
    price_series,
    select_series,
    usable_records,
)
from fuelscope.sources.tables import read_payloads, read_scenarios, read_schedules

# The national diesel retail price series.
DIESEL_TICKER = "DOE"
NATIONAL = "USA"
# Price bounds of the load study (inclusive) and the start of the rate study.
LOAD_START, LOAD_END = "2018-10-27", "2022-11-14"
RATE_START = "2018-10-27"


def diesel_series(series: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """The national diesel series within inclusive bounds, as (ds, y)."""
    return select_series(series, DIESEL_TICKER, NATIONAL, start, end)


def band_for(series: DataFrame, scenarios: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Projected surcharge band of the national diesel series cut to the bounds first.

    The forward mean is partitioned by series, so each series is one window
    partition of at most one row per week.
    """
    cond = (F.col("ticker") == DIESEL_TICKER) & (F.col("geography") == NATIONAL)
    if start is not None:
        cond = cond & (F.col("ds") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("ds") <= F.lit(end).cast("date"))
    one = series.where(cond).select(*SERIES_KEY, "ds", "y")
    band = _projection_band(one, scenarios, partition=SERIES_KEY)
    return band.drop(*SERIES_KEY)


class Schedule:
    """A shipper surcharge schedule."""

    def __init__(self, name: str, base_price: float, mpg: float, round_up_cents: bool):
        self.name, self.base_price, self.mpg, self.round_up_cents = name, base_price, mpg, round_up_cents

    def surcharge(self, price: F.Column) -> F.Column:
        return schedule_surcharge(price, self.base_price, self.mpg, self.round_up_cents)


def schedules_from(table: DataFrame) -> list[Schedule]:
    """Read the schedule parameter table; each schedule becomes a column."""
    rows = table.select(*["schedule_name", "base_price", "mpg", "round_up_cents"]).collect()
    return [Schedule(r[0], float(r[1]), float(r[2]), bool(r[3])) for r in rows]


def with_schedule_columns(df: DataFrame, schedules: list[Schedule], price: str = "y") -> DataFrame:
    """One column per schedule, named by it, holding its surcharge on the spot price."""
    return df.select("*", *[s.surcharge(F.col(price)).alias(s.name) for s in schedules])


def schedule_charges(df: DataFrame, schedules: DataFrame, price: str = "y") -> DataFrame:
    """Each row of ``df`` once per schedule, with schedule_name and fsc, the surcharge per mile on its ``price``.

    ``schedules`` is a short parameter table; without schedules there are no rows.
    """
    terms = schedules.select(
        "schedule_name", F.col("base_price").cast("double").alias("_base"), F.col("mpg").cast("double").alias("_mpg"), "round_up_cents"
    )
    plain, rounded = (schedule_surcharge(F.col(price), F.col("_base"), F.col("_mpg"), up) for up in (False, True))
    fsc = F.when(F.col("round_up_cents"), rounded).otherwise(plain)
    return df.crossJoin(terms).withColumn("fsc", fsc).drop("_base", "_mpg", "round_up_cents")


def price_series_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean value per ticker, geography and date; the latest fetch holding a usable record wins."""
    return price_series(read_payloads(spark, base_dir))


def price_payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored payloads that are not valid JSON arrays."""
    return invalid_payloads(read_payloads(spark, base_dir)).select("payload_id", "ticker", "geography", "fetched_at")


def ticker_series(
    spark: SparkSession,
    base_dir: str,
    ticker: str = DIESEL_TICKER,
    geography: str = NATIONAL,
    start: str | _dt.date | None = LOAD_START,
    end: str | _dt.date | None = LOAD_END,
) -> DataFrame:
    """One price series as (ds, y) in inclusive bounds, ascending."""
    return select_series(price_series(read_payloads(spark, base_dir)), ticker, geography, start, end).orderBy("ds")


def custom_series(
    spark: SparkSession,
    base_dir: str,
    ticker: str = "DOEG",
    geography: str = NATIONAL,
    date_field: str = DATE_FIELD,
    value_field: str = VALUE_FIELD,
) -> DataFrame:
    """A series from caller-named date and value fields of the stored records, as (ds, y)."""
    payloads = read_payloads(spark, base_dir).where(
        (F.col("ticker") == ticker) & (F.col("geography") == geography)
    )
    return price_series(payloads, date_field, value_field).select("ds", "y").orderBy("ds")


def projection_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low, mid and high projected surcharge per mile from the ten-week forward mean diesel price."""
    series = price_series(read_payloads(spark, base_dir))
    return band_for(series, read_scenarios(spark, base_dir), LOAD_START, LOAD_END).orderBy("ds", "rate")


def projection_band_all_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The projected band of every stored diesel series, each geography separately."""
    series = price_series(read_payloads(spark, base_dir)).where(
        (F.col("ticker") == DIESEL_TICKER)
        & (F.col("ds") >= F.lit(LOAD_START).cast("date"))
        & (F.col("ds") <= F.lit(LOAD_END).cast("date"))
    )
    scenarios = read_scenarios(spark, base_dir)
    return _projection_band(series.select("geography", "ds", "y"), scenarios, partition=["geography"])


def band_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean projected surcharge of each scenario over the load-study band, with its date count."""
    series = price_series(read_payloads(spark, base_dir))
    return _band_averages(band_for(series, read_scenarios(spark, base_dir), LOAD_START, LOAD_END))


def price_rolling_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-row forward mean of every stored series, each series separately."""
    series = price_series(read_payloads(spark, base_dir)).select(*SERIES_KEY, "ds", "y")
    return forward_mean(series, "y", "ds", SERIES_KEY, 10, "avg10")


def price_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates whose usable value changed between fetches of a series: first and final value."""
    recs = usable_records(read_payloads(spark, base_dir))
    per = recs.groupBy(*SERIES_KEY, "ds").agg(
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.countDistinct("y").alias("_values"),
        F.min(F.struct("fetched_at", "payload_id", "y")).alias("_first"),
        F.max(F.struct("fetched_at", "payload_id", "y")).alias("_final"),
    )
    return per.where(F.col("_values") > 1).select(
        *SERIES_KEY,
        "ds",
        "fetches",
        F.col("_first.y").alias("first_value"),
        F.col("_final.y").alias("final_value"),
        (F.col("_final.y") - F.col("_first.y")).alias("change"),
    )


def price_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaks in every weekly series: dates not seven days after the previous one."""
    series = price_series(read_payloads(spark, base_dir))
    return series_gaps(series, "ds", SERIES_KEY, 7)


def surcharge_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surcharge per mile of each shipper schedule on each weekly national diesel price."""
    prices = diesel_series(price_series(read_payloads(spark, base_dir)), LOAD_START, LOAD_END)
    return schedule_charges(prices, read_schedules(spark, base_dir)).select("ds", "schedule_name", "y", "fsc")
