"""Shared helpers of the corpus operators: reading tables and applying a function to every text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DDL = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean", pa.string(): "string"}


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def per_text(fn: Callable[[str], tuple], fields: dict[str, pa.DataType]) -> Callable[..., Column]:
    """A column function: ``fn`` of each text (null as the empty text), as a struct of ``fields``.

    Texts travel in Arrow batches and no row depends on another, so a lost
    executor costs only the batches it had not finished.
    """
    kind = pa.struct(list(fields.items()))
    names = list(fields)

    def run(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(names, fn(text or ""))) for text in texts.to_pylist()]
        return pa.array(rows, type=kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, ", ".join(f"{name} {_DDL[t]}" for name, t in fields.items()))


def with_result(df: DataFrame, key: str, text: str, function: Callable[..., Column]) -> DataFrame:
    """``key`` and the fields that ``function`` (from :func:`per_text`) finds in ``text``."""
    return df.select(F.col(key), function(F.col(text)).alias("_found")).select(key, "_found.*")
