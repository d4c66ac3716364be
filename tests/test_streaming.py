"""Streams and the incremental study over batches built here from the stored tables.

Each test writes the rows of a table in several files ordered by arrival time,
stops after some of them and restarts from the saved state; the final result
must equal the batch report over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fuelscope.plans import loads as L
from fuelscope.plans import prices as P
from fuelscope.plans import rates as R
from fuelscope.plans.reports import Comparisons
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_loads, read_payloads, read_rates, read_scenarios
from fuelscope.streaming import incremental, streams
from fuelscope.streaming.state import VersionedState

from .oracle import _close


def _split_by_time(df, column, parts, folder):
    """Write ``df`` as ``parts`` Parquet files, earliest rows first; returns the file folders in order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column, *df.columns)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"batch{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_part_files(src, dest_folder, name):
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    for i, f in enumerate(files):
        os.link(os.path.join(src, f), os.path.join(dest_folder, f"{name}-{i}.parquet"))


def _same(a, b, key):
    ra = sorted((tuple(r) for r in a.collect()), key=lambda r: tuple(str(x) for x in r[:key]))
    rb = sorted((tuple(r) for r in b.collect()), key=lambda r: tuple(str(x) for x in r[:key]))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


def test_load_median_stream_survives_restart(spark, sf0001, scratch_dir):
    raw = read_loads(spark, sf0001)
    batches = _split_by_time(raw, "recorded_at", 3, os.path.join(scratch_dir, "parts"))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    root = os.path.join(scratch_dir, "state")
    for i, b in enumerate(batches[:2]):
        _move_part_files(b, feed, f"b{i}")
    q = streams.maintain_load_medians(spark, streams.stream_table(spark, feed, "*.parquet", raw.schema, 1), root)
    q.awaitTermination()
    assert VersionedState(spark, root).last_commit()["version"] == 2
    _move_part_files(batches[2], feed, "b2")
    q = streams.maintain_load_medians(spark, streams.stream_table(spark, feed, "*.parquet", raw.schema, 1), root)
    q.awaitTermination()
    final = VersionedState(spark, root).read("weekly_median_by_mode")
    _same(final.select("data_timestamp", "mode_type", "fuel_rpm"), L.load_median_by_mode(spark, sf0001), 2)


def test_rate_median_stream_updates_only_touched_groups(spark, sf0001, scratch_dir):
    raw = read_rates(spark, sf0001)
    batches = _split_by_time(raw, "published_at", 3, os.path.join(scratch_dir, "parts"))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    for i, b in enumerate(batches):
        _move_part_files(b, feed, f"b{i}")
    root = os.path.join(scratch_dir, "state")
    streams.maintain_rate_medians(spark, streams.stream_table(spark, feed, "*.parquet", raw.schema, 1), root).awaitTermination()
    assert VersionedState(spark, root).last_commit()["version"] == 3
    final = VersionedState(spark, root).read("median_by_mode")
    _same(final, R.rate_median_by_mode(spark, sf0001), 2)


def test_rate_median_stream_resumes_and_reads_only_its_log(spark, sf0001, scratch_dir):
    raw = read_rates(spark, sf0001)
    batches = _split_by_time(raw, "published_at", 3, os.path.join(scratch_dir, "parts"))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    root = os.path.join(scratch_dir, "state")
    for i, b in enumerate(batches[:2]):
        _move_part_files(b, feed, f"b{i}")
    streams.maintain_rate_medians(spark, streams.stream_table(spark, feed, "*.parquet", raw.schema, 1), root).awaitTermination()
    assert VersionedState(spark, root).last_commit()["version"] == 2
    _move_part_files(batches[2], feed, "b2")
    streams.maintain_rate_medians(spark, streams.stream_table(spark, feed, "*.parquet", raw.schema, 1), root).awaitTermination()
    assert VersionedState(spark, root).last_commit()["version"] == 3
    _same(VersionedState(spark, root).read("median_by_mode"), R.rate_median_by_mode(spark, sf0001), 2)
    # The log holds each publication after the study start once, under its date and batch.
    log = spark.read.parquet(os.path.join(root, streams.RATE_LOG))
    after = raw.where(F.col("data_timestamp") > F.lit(R.RATE_AFTER).cast("date"))
    assert log.count() == after.count()
    assert {r["batch"] for r in log.select("batch").distinct().collect()} == {1, 2, 3}


def test_price_stream_later_fetch_wins_in_any_arrival_order(spark, sf0001, scratch_dir):
    raw = read_payloads(spark, sf0001)
    # Newest fetches arrive first.
    batches = _split_by_time(raw.withColumn("_neg", -F.unix_micros("fetched_at")), "_neg", 3, os.path.join(scratch_dir, "parts"))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    for i, b in enumerate(batches):
        _move_part_files(b, feed, f"b{i}")
    root = os.path.join(scratch_dir, "state")
    schema = raw.withColumn("_neg", F.lit(0).cast("long")).schema
    streams.maintain_price_series(spark, streams.stream_table(spark, feed, "*.parquet", schema, 1), root).awaitTermination()
    got = VersionedState(spark, root).read("price_series").select("ticker", "geography", "ds", "y", "fetched_at")
    _same(got, P.price_series_ingest(spark, sf0001), 3)
    bad = VersionedState(spark, root).read("payload_quarantine")
    assert bad.count() == P.price_payload_quarantine(spark, sf0001).count()


def _as_folder(spark, base, name, folder):
    """Store a table of ``base`` in ``folder`` as several Parquet files."""
    spark.read.parquet(os.path.join(base, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_load_stream_reads_a_table_of_several_files(spark, sf0001, scratch_dir):
    base = _as_folder(spark, sf0001, "freight_loads", scratch_dir)
    _same(streams.load_weekly_median_stream(spark, base), L.load_median_by_mode(spark, sf0001), 2)


def test_rate_stream_reads_a_table_of_several_files(spark, sf0001, scratch_dir):
    base = _as_folder(spark, sf0001, "lane_rates", scratch_dir)
    _same(streams.rate_median_stream(spark, base), R.rate_median_by_mode(spark, sf0001), 2)


def test_price_stream_reads_a_table_of_several_files(spark, sf0001, scratch_dir):
    base = _as_folder(spark, sf0001, "price_payloads", scratch_dir)
    _same(streams.price_payload_stream(spark, base), P.price_series_ingest(spark, sf0001), 3)


def _study(spark, loads_df, base):
    band = P.band_for(price_series(read_payloads(spark, base)), read_scenarios(spark, base), P.LOAD_START, P.LOAD_END)
    return Comparisons(L.LoadStudy(loads_df), band, relabel_modes=True).long_form()


def test_incremental_load_study_resumes_after_a_stop(spark, sf0001, scratch_dir):
    raw = read_loads(spark, sf0001)
    batches = _split_by_time(raw, "recorded_at", 3, os.path.join(scratch_dir, "parts"))
    root = os.path.join(scratch_dir, "state")
    payloads, scenarios = read_payloads(spark, sf0001), read_scenarios(spark, sf0001)
    received = None
    for i, path in enumerate(batches):
        part = spark.read.parquet(path)
        received = part if received is None else received.unionByName(part)
        if i == 1:
            # A run that stops before its commit: a staged table nobody may see.
            state = VersionedState(spark, root)
            state.stage("load_fuel_study", spark.createDataFrame([], "x int"), 3)
            assert state.last_commit()["version"] == 1
        incremental.refresh_load_study(spark, received, payloads, scenarios, root)
        _same(incremental.published_load_study(spark, root), _study(spark, received, sf0001), 8)
    _same(incremental.published_load_study(spark, root), _study(spark, raw, sf0001), 8)
