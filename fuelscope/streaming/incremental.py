"""The load study kept current as new shipment versions land.

Each run merges the versions received since the last run into the current
load table, reruns the study on it and publishes all outputs with one commit
that also records the latest recorded_at processed.  A run that stops before
its commit publishes nothing; the next run starts again from the last commit,
so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.plans import loads as L
from fuelscope.plans.prices import LOAD_END, LOAD_START
from fuelscope.plans.studies import write_load_study
from fuelscope.sources.payloads import price_series
from fuelscope.sources.tables import read_loads, read_payloads, read_scenarios
from fuelscope.sources.versions import LOAD_KEY, LOAD_ORDER, latest_rows
from fuelscope.streaming.state import VersionedState, new_state_root

CURRENT_TABLE = "current_loads"
PUBLISHED_TABLE = "load_fuel_study"


def refresh_load_study(
    spark: SparkSession,
    received: DataFrame,
    payloads: DataFrame,
    scenarios: DataFrame,
    state_root: str,
    window: L.LoadWindow = L.LoadWindow(),
) -> int:
    """Bring the published load study up to date with the versions in ``received``.

    ``received`` is the table of all shipment versions received so far; only rows
    at or after the recorded watermark are read (rows exactly at it are merged
    again, which changes nothing).  Prices are re-parsed each run since new
    fetches may revise them.  Returns the committed version.
    """
    state = VersionedState(spark, state_root)
    last = state.last_commit()
    version = 1 if last is None else int(last["version"]) + 1
    new_rows = received
    if last is not None and last["watermark"] is not None:
        new_rows = received.where(F.col("recorded_at") >= F.lit(last["watermark"]))
    previous = state.read(CURRENT_TABLE, int(last["version"])) if last is not None else None
    merged_input = new_rows if previous is None else previous.unionByName(new_rows.select(*previous.columns))
    current = state.stage(CURRENT_TABLE, latest_rows(merged_input, LOAD_KEY, LOAD_ORDER), version)
    watermark = current.agg(F.max("recorded_at")).first()[0]

    def sink(name: str, df: DataFrame) -> DataFrame:
        return state.stage(name, df, version)

    write_load_study(current, price_series(payloads), scenarios, sink, window, LOAD_START, LOAD_END)
    state.commit(version, watermark)
    return version


def published_load_study(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The load study as last published under ``state_root``."""
    return VersionedState(spark, state_root).read(PUBLISHED_TABLE)


def load_study_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the incremental load study from a fresh state over every received version."""
    root = new_state_root(spark, "load-study")
    refresh_load_study(
        spark, read_loads(spark, base_dir), read_payloads(spark, base_dir), read_scenarios(spark, base_dir), root
    )
    return published_load_study(spark, root)
