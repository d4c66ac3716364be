"""A folder of tables that are replaced together, atomically for readers.

Each table is stored as immutable numbered versions (``<root>/<table>/v=<n>``).
A version becomes visible only when one row naming it is appended to the
commit log (``<root>/commits``); readers take the highest committed version.
A run that stops half-way leaves an uncommitted version that readers never
see and the next run overwrites.  Everything goes through Spark's own readers
and writers, so the folder can live on any shared storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.operators.checkpointing import shared_folder

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("watermark", T.TimestampType(), True),
    ]
)


def new_state_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's state inside the session's shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/fuelscope-state/{name}-{uuid.uuid4().hex}"


class VersionedState:
    """Tables under one root, published together by an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self) -> str:
        return f"{self.root}/commits"

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:012d}"

    def last_commit(self) -> Row | None:
        """The newest commit (version, committed_at, watermark), or None before the first."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def stage(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` of ``table`` (replacing a leftover attempt) and read it back."""
        target = self.path(table, version)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def commit(self, version: int, watermark: _dt.datetime | None = None) -> None:
        """Publish every table staged for ``version``."""
        now = _dt.datetime.now(_dt.timezone.utc)
        row = self.spark.createDataFrame([(int(version), now, watermark)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._log_path())

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """The committed ``table`` (latest version unless one is named); None before any commit."""
        if version is None:
            last = self.last_commit()
            if last is None:
                return None
            version = int(last["version"])
        return self.spark.read.parquet(self.path(table, version))
