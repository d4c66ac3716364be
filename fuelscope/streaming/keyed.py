"""Tables kept current by key: a merge rewrites only the parts that its rows belong to.

Rows are dealt to buckets by a hash of their key.  A merge reads the buckets its batch
touches, combines old and new rows, and writes these buckets under the number of the merge.
One row appended to the log then names them, which publishes them all at once.  A merge
that stops before that leaves files that no reader sees and that its next try replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.sources.tables import read_loads, read_rates
from fuelscope.sources.versions import LOAD_KEY, LOAD_ORDER, RATE_KEY, RATE_ORDER, latest_rows
from fuelscope.streaming.state import new_state_root

# Buckets of a new table.  Each should fit the work of one task, so large tables need more.
BUCKETS = 64
LOG_SCHEMA = T.StructType([T.StructField("merge", T.LongType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))])


class KeyedTable:
    """A table under ``root`` whose rows ``combine`` merges: old and new rows of some keys to their current ones.

    ``combine`` must give the same rows however its input is split into batches and
    whichever part of it is merged twice.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.combine, self.buckets = spark, root.rstrip("/"), list(keys), combine, buckets

    def merges(self) -> dict[int, list[int]]:
        """The buckets that each finished merge wrote."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {row["merge"]: row["buckets"] for row in log.collect()}

    def _path(self, merge: int, bucket: int) -> str:
        return f"{self.root}/merge={merge:012d}/_bucket={bucket}"

    def paths(self, until: int | None = None, buckets: Iterable[int] | None = None) -> list[str]:
        """The folders that hold the table as it was after merge ``until``, or its ``buckets`` alone."""
        latest: dict[int, int] = {}
        for merge, written in sorted(self.merges().items()):
            if until is None or merge <= until:
                latest.update(dict.fromkeys(written, merge))
        wanted = latest if buckets is None else latest.keys() & set(buckets)
        return [self._path(latest[bucket], bucket) for bucket in sorted(wanted)]

    def unread_paths(self) -> list[str]:
        """Folders that no reader of the current table needs; a storage rule may remove them."""
        current = set(self.paths())
        return [path for merge, written in self.merges().items() for b in written if (path := self._path(merge, b)) not in current]

    def read(self, until: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The current table, or that after an earlier merge; None if it has no rows."""
        paths = self.paths(until, buckets)
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, number: int | None = None) -> int:
        """Merge ``batch`` and return the merge's number.  A ``number`` that is finished is not repeated."""
        done = self.merges()
        number = max(done, default=0) + 1 if number is None else number
        if number in done:
            return number
        bucket = F.pmod(F.xxhash64(*self.keys), self.buckets).cast("int")
        touched = sorted(row[0] for row in batch.select(bucket).distinct().collect())
        if touched:
            previous = self.read(number - 1, touched)
            rows = batch if previous is None else previous.unionByName(batch, allowMissingColumns=True)
            merged = self.combine(rows).withColumn("_bucket", bucket).hint("rebalance", "_bucket")
            merged.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/merge={number:012d}")
        self.spark.createDataFrame([(number, touched)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return number

    def changes(self, number: int) -> tuple[DataFrame | None, DataFrame | None]:
        """The buckets that a merge wrote, as they were before and after it."""
        buckets = self.merges()[number]
        return self.read(number - 1, buckets), self.read(number, buckets)


def current_loads(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """The current version of every load: that with the latest recorded_at."""
    return KeyedTable(spark, root, LOAD_KEY, lambda rows: latest_rows(rows, LOAD_KEY, LOAD_ORDER), buckets)


def current_rates(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """The current publication of every date, mode and lane: the latest one, then the larger rate_id."""
    return KeyedTable(spark, root, RATE_KEY, lambda rows: latest_rows(rows, RATE_KEY, RATE_ORDER), buckets)


def version_spans(versions: DataFrame) -> DataFrame:
    """Every version of each load once, with ``valid_to``, when the next one was recorded; null for the latest."""
    single = latest_rows(versions.drop("valid_to"), [*LOAD_KEY, *LOAD_ORDER], [])
    return single.withColumn("valid_to", F.lead("recorded_at").over(Window.partitionBy(*LOAD_KEY).orderBy(*LOAD_ORDER)))


def load_history(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    """Every version of each load with the span in which it was current, whatever order they arrive in."""
    return KeyedTable(spark, root, LOAD_KEY, version_spans, buckets)


def versions_at(history: DataFrame, moment) -> DataFrame:
    """The loads as they were known at ``moment``: one version of each that had been recorded by then."""
    at = F.lit(moment)
    return history.where((F.col("recorded_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_to")


def _merged(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """``table`` after merging ``rows``; without any row it has no files, only columns."""
    table.merge(rows)
    found = table.read()
    return table.combine(rows) if found is None else found


def load_current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every load, written as a table that later batches can be merged into."""
    return _merged(current_loads(spark, new_state_root(spark, "current-loads")), read_loads(spark, base_dir))


def rate_current_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current publication of every date, mode and lane, as a table that later batches can be merged into."""
    return _merged(current_rates(spark, new_state_root(spark, "current-rates")), read_rates(spark, base_dir))


def load_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every received version of each load with the time span in which it was current."""
    return _merged(load_history(spark, new_state_root(spark, "load-history")), read_loads(spark, base_dir))
