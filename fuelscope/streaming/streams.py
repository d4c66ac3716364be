"""Structured Streaming jobs that keep current tables and medians up to date.

Every job reads its source as a file stream and handles each micro-batch in
``foreachBatch``: merge the batch into the current table, recompute what the
batch can change and publish the result in a :class:`VersionedState` under
version ``batch_id + 1``.  Spark's checkpoint replays an unfinished batch after
a restart; a batch whose version is already committed is skipped, so every
batch counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelscope.operators.checkpointing import materialize
from fuelscope.operators.quantiles import bucket_counts, group_quantiles, value_bucket
from fuelscope.operators.trimming import TrimCutoffs, trim, trim_cutoffs
from fuelscope.plans import loads as L
from fuelscope.plans import rates as R
from fuelscope.sources.payloads import invalid_payloads, usable_records
from fuelscope.sources.tables import read_table
from fuelscope.sources.versions import RATE_KEY, RATE_ORDER, latest_rows
from fuelscope.streaming.keyed import current_loads
from fuelscope.streaming.state import VersionedState, new_state_root


def stream_table(
    spark: SparkSession, folder: str, file_glob: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A file stream of the table ``name``, stored as one Parquet file or as a folder of them."""
    schema = read_table(spark, base_dir, name).schema
    # Spark streams a single file only if a pattern names it; this pattern matches nothing else.
    return spark.readStream.schema(schema).parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")


def _run_batches(
    spark: SparkSession,
    source: DataFrame,
    state_root: str,
    handle: Callable[[VersionedState, DataFrame, int], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    state = VersionedState(spark, state_root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        last = state.last_commit()
        if last is not None and int(last["version"]) >= version:
            return
        handle(state, batch, version)
        state.commit(version)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_root}/stream")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _previous(state: VersionedState, table: str, version: int) -> DataFrame | None:
    return state.read(table, version - 1) if version > 1 else None


# Loads: the trim spans all loads, so any batch may move any week's median.


# Loads and counts of their values, by day so that the date of a week can be told from what is left.
CURRENT_LOADS = "current_loads"
VALUE_COUNTS = "value_counts"
COUNT_KEYS = ["week", "ship_date", "mode_type"]


def _value_counts(loads: DataFrame | None, window: L.LoadWindow, sign: int) -> list[DataFrame]:
    if loads is None:
        return []
    counts = bucket_counts(L.valid_loads(loads, window), COUNT_KEYS, "fuel_rpm")
    return [counts.withColumn("_held", F.col("_held") * sign)]


def _trimmed_counts(counts: DataFrame, valid: DataFrame, cutoffs: TrimCutoffs) -> DataFrame:
    """Counts of the loads that the trim keeps; only the buckets of the two cut-offs are counted anew."""
    ends = [value_bucket(F.lit(cut).cast("double")) for cut in (cutoffs.low_cut, cutoffs.high_cut)]
    at_ends = value_bucket(F.col("fuel_rpm")).isin(ends)
    inner = counts.where((F.col("_bucket") > ends[0]) & (F.col("_bucket") < ends[1]))
    recounted = bucket_counts(trim(valid.where(at_ends), "fuel_rpm", cutoffs), COUNT_KEYS, "fuel_rpm")
    return inner.unionByName(recounted)


def medians_from_counts(current: DataFrame, counts: DataFrame, window: L.LoadWindow) -> DataFrame:
    """Weekly medians by mode of the trimmed loads, given the counts of all valid loads' values.

    The counts tell which buckets hold the cut-offs and medians, and only loads in these
    buckets are looked at one by one.
    """
    valid = L.valid_loads(current, window)
    labels = L.week_labels(counts.select("week", "ship_date"))
    cutoffs = trim_cutoffs(valid, "fuel_rpm", L.TRIM_LOW, L.TRIM_HIGH, counts.groupBy("_bucket").agg(F.sum("_held").alias("_held")))
    keys = ["data_timestamp", "mode_type"]
    totals = L.attach_labels(_trimmed_counts(counts, valid, cutoffs), labels).groupBy(*keys, "_bucket").agg(F.sum("_held").alias("_held"))
    kept = L.attach_labels(trim(valid, "fuel_rpm", cutoffs), labels)
    return group_quantiles(kept, keys, "fuel_rpm", {"fuel_rpm": 0.5}, totals)


def maintain_load_medians(
    spark: SparkSession, source: DataFrame, state_root: str, window: L.LoadWindow = L.LoadWindow(), trigger=None
) -> StreamingQuery:
    """Keep the current loads, the counts of their values and ``weekly_median_by_mode`` from a stream of load versions.

    A batch is merged into the buckets of the loads it touches.  What these held
    before is taken from the counts, and what they hold now is added.
    """
    current = current_loads(spark, f"{state_root.rstrip('/')}/{CURRENT_LOADS}")

    def handle(state: VersionedState, batch: DataFrame, version: int) -> None:
        current.merge(batch, version)
        before, after = current.changes(version)
        kept = _previous(state, VALUE_COUNTS, version)
        parts = [*([kept] if kept is not None else []), *_value_counts(before, window, -1), *_value_counts(after, window, 1)]
        if not parts:
            parts = _value_counts(batch, window, 1)
        summed = reduce(DataFrame.unionByName, parts).groupBy(*COUNT_KEYS, "_bucket").agg(F.sum("_held").alias("_held"))
        counts = state.stage(VALUE_COUNTS, summed.where("_held > 0"), version)
        loads = current.read(version)
        state.stage("weekly_median_by_mode", medians_from_counts(batch if loads is None else loads, counts, window), version)

    return _run_batches(spark, source, state_root, handle, trigger)


def load_weekly_median_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median by mode maintained by a stream over every shipment version."""
    root = new_state_root(spark, "load-median-stream")
    maintain_load_medians(spark, stream_stored_table(spark, base_dir, "freight_loads"), root).awaitTermination()
    return VersionedState(spark, root).read("weekly_median_by_mode").orderBy("data_timestamp", "mode_type")


# Rates: a median depends only on its own date and mode, so only touched groups are recomputed.

RATE_LOG = "rate_log"


def maintain_rate_medians(
    spark: SparkSession, source: DataFrame, state_root: str, after: str = R.RATE_AFTER, trigger=None
) -> StreamingQuery:
    """Keep ``median_by_mode`` current from a stream of rate publications.

    Each batch's publications are appended to a log partitioned by publication
    date and batch (a replayed batch overwrites only its own folders).  The
    (date, mode) groups a batch touches are recomputed by joining the log to
    them; Spark prunes the log's folders to their dates where the join allows it.
    """
    log_root = f"{state_root.rstrip('/')}/{RATE_LOG}"

    def handle(state: VersionedState, batch: DataFrame, version: int) -> None:
        rows = batch.where(F.col("data_timestamp") > F.lit(after).cast("date"))
        logged = rows.withColumn("batch", F.lit(version).cast("long"))
        # Few files for each date, and a busy date over several tasks.
        logged.hint("rebalance", "data_timestamp").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "data_timestamp", "batch"
        ).parquet(log_root)
        touched = rows.select(F.col("data_timestamp").alias("_d"), F.col("mode").alias("_m")).distinct()
        log = spark.read.schema(logged.schema).parquet(log_root).where(F.col("batch") <= F.lit(version)).drop("batch")
        on = (F.col("data_timestamp") == F.col("_d")) & F.col("mode").eqNullSafe(F.col("_m"))
        current = materialize(latest_rows(log.join(touched, on, "left_semi"), RATE_KEY, RATE_ORDER))
        fresh = R.segment_medians(R.with_segments(R.prepare_rates(current, after)), ["mode_type"], ordered=False)
        previous = _previous(state, "median_by_mode", version)
        if previous is not None:
            shifted = touched.select(F.date_add(F.col("_d"), R.RATE_SHIFT_DAYS).alias("_d"), "_m")
            keep_on = (F.col("data_timestamp") == F.col("_d")) & F.col("mode_type").eqNullSafe(F.col("_m"))
            fresh = previous.join(shifted, keep_on, "left_anti").unionByName(fresh)
        state.stage("median_by_mode", fresh, version)

    return _run_batches(spark, source, state_root, handle, trigger)


def rate_median_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median per date and mode maintained by a stream over every rate publication."""
    root = new_state_root(spark, "rate-median-stream")
    maintain_rate_medians(spark, stream_stored_table(spark, base_dir, "lane_rates"), root).awaitTermination()
    return VersionedState(spark, root).read("median_by_mode").orderBy("data_timestamp", "mode_type")


# Prices: the latest fetch wins per date, whatever order fetches arrive in.

SERIES_STATE_COLUMNS = ["ticker", "geography", "ds", "y", "fetched_at", "payload_id"]


def maintain_price_series(spark: SparkSession, source: DataFrame, state_root: str, trigger=None) -> StreamingQuery:
    """Keep ``price_series`` and ``payload_quarantine`` current from a stream of payloads."""

    def handle(state: VersionedState, batch: DataFrame, version: int) -> None:
        bad = invalid_payloads(batch).select("payload_id", "ticker", "geography", "fetched_at")
        previous_bad = _previous(state, "payload_quarantine", version)
        state.stage("payload_quarantine", bad if previous_bad is None else previous_bad.unionByName(bad).distinct(), version)
        records = usable_records(batch).select(*SERIES_STATE_COLUMNS)
        previous = _previous(state, "price_series", version)
        rows = records if previous is None else previous.unionByName(records)
        best = rows.groupBy("ticker", "geography", "ds").agg(
            F.max(F.struct("fetched_at", "payload_id", "y")).alias("_w")
        )
        state.stage(
            "price_series",
            best.select(
                "ticker", "geography", "ds", F.col("_w.y").alias("y"), F.col("_w.fetched_at").alias("fetched_at"),
                F.col("_w.payload_id").alias("payload_id"),
            ),
            version,
        )

    return _run_batches(spark, source, state_root, handle, trigger)


def price_payload_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean price series maintained by a stream over every stored payload."""
    root = new_state_root(spark, "price-stream")
    maintain_price_series(spark, stream_stored_table(spark, base_dir, "price_payloads"), root).awaitTermination()
    return VersionedState(spark, root).read("price_series").select("ticker", "geography", "ds", "y", "fetched_at")
