"""Parsing stored price service responses into clean weekly series.

A payload is the text of one response: a JSON array of records holding
``data_Timestamp`` and ``data_Value``.  Parsing happens row by row inside the
executors with Spark's JSON functions; the series are then reduced with
ordinary aggregations, later fetches overriding earlier ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FIELD = "data_Timestamp"
VALUE_FIELD = "data_Value"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SERIES_KEY = ["ticker", "geography"]


def _elements(text: Column) -> Column:
    """The elements of a JSON array, each as its own JSON text; a string has lost its quotes."""
    return F.from_json(text, T.ArrayType(T.StringType()))


def _is_string(text: Column) -> Column:
    """Of each element of a JSON array, whether it is a string; null if the array repeats a field name."""
    return F.transform(F.try_parse_json(text).cast("array<variant>"), lambda element: F.schema_of_variant(element) == "STRING")


def is_json_array(payload: Column) -> Column:
    """True when the whole text is one well-formed JSON array, with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_array_length(payload).isNotNull(), F.lit(False))


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not valid JSON arrays (truncated, an object, not JSON at all)."""
    return payloads.where(~is_json_array(F.col("payload")) | F.col("payload").isNull())


def price_json_records(
    payloads: DataFrame, fields: tuple[str, ...] = (DATE_FIELD, VALUE_FIELD)
) -> DataFrame:
    """One row per record of every valid payload, with the payload's identifying columns.

    Fields are returned as text under their own names; fields a record lacks are
    null and extra fields are ignored.
    """
    keep = [c for c in ("payload_id", "ticker", "geography", "fetched_at") if c in payloads.columns]
    # Each element is parsed by itself, so one that is not an object loses only itself.
    record = T.StructType([T.StructField(field, T.StringType()) for field in fields])
    pairs = F.arrays_zip(_elements(F.col("payload")).alias("_element"), _is_string(F.col("payload")).alias("_string"))
    elements = payloads.where(is_json_array(F.col("payload"))).select(
        *keep,
        F.inline(F.coalesce(pairs, F.transform(_elements(F.col("payload")), lambda e: F.struct(e.alias("_element"), F.lit(False).alias("_string"))))),
    )
    objects = F.ltrim("_element").startswith("{") & ~F.coalesce("_string", F.lit(False))
    parsed = elements.where(objects).select(*keep, F.from_json("_element", record).alias("_record"))
    return parsed.select(*keep, *[F.col("_record").getField(field).alias(field) for field in fields])


def calendar_date(text: Column) -> Column:
    """The date written in the first ten characters, with no time-zone conversion."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def numeric_value(text: Column) -> Column:
    """A finite number from a JSON number or numeric text; null otherwise."""
    written = F.trim(text)
    parsed = F.when(written.rlike(NUMBER), written.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def _usable(payloads: DataFrame, date_field: str, value_field: str) -> DataFrame:
    recs = price_json_records(payloads, (date_field, value_field))
    return recs.select(
        "payload_id",
        "ticker",
        "geography",
        "fetched_at",
        calendar_date(F.col(date_field)).alias("ds"),
        numeric_value(F.col(value_field)).alias("y"),
    ).where(F.col("ds").isNotNull() & F.col("y").isNotNull())


def usable_records(
    payloads: DataFrame, date_field: str = DATE_FIELD, value_field: str = VALUE_FIELD
) -> DataFrame:
    """Records with a usable date and value, one per fetch and date.

    Columns: payload_id, ticker, geography, fetched_at, ds, y.  A record repeated
    inside one payload counts once.
    """
    clean = _usable(payloads, date_field, value_field)
    return clean.groupBy("payload_id", "ticker", "geography", "fetched_at", "ds").agg(F.max("y").alias("y"))


def latest_values(records: DataFrame) -> DataFrame:
    """Per ticker, geography and ds, the value of the latest fetch that holds one."""
    best = records.groupBy(*SERIES_KEY, "ds").agg(
        F.max(F.struct("fetched_at", "payload_id", "y")).alias("_w")
    )
    return best.select(*SERIES_KEY, "ds", F.col("_w.y").alias("y"), F.col("_w.fetched_at").alias("fetched_at"))


def price_series(
    payloads: DataFrame, date_field: str = DATE_FIELD, value_field: str = VALUE_FIELD
) -> DataFrame:
    """Clean weekly series of every ticker and geography: (ticker, geography, ds, y, fetched_at).

    One aggregation per (ticker, geography, ds) keeps the value of the latest
    fetch; repeats of a record inside one fetch fold into the same maximum.
    """
    return latest_values(_usable(payloads, date_field, value_field))


def select_series(
    series: DataFrame,
    ticker: str = "DOE",
    geography: str = "USA",
    start: str | _dt.date | None = "2018-10-27",
    end: str | _dt.date | None = "2022-11-14",
) -> DataFrame:
    """One series as (ds, y) within inclusive date bounds.

    Ticker and geography match exactly, so `usa` is not `USA`.
    """
    cond = (F.col("ticker") == ticker) & (F.col("geography") == geography)
    if start is not None:
        cond = cond & (F.col("ds") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("ds") <= F.lit(end).cast("date"))
    return series.where(cond).select("ds", "y")
