"""Building a Spark session with the settings the library is tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job of the library relies on or benefits from.
DEFAULT_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join
    # partitions, and broadcast a join side only once its real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates of timestamps are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # No web UI: jobs run unattended.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of a finished job are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "fuelscope",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults.

    ``checkpoint_dir`` is used only when the cluster names none in
    ``spark.checkpoint.dir``; on a cluster that folder must be shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        target = configured or checkpoint_dir
        if target:
            sc.setCheckpointDir(target)
    return spark
