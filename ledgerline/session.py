"""Session settings the warehouse jobs expect, and where they keep scratch data."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings that matter for the warehouse jobs: adaptive execution re-plans
#: joins from runtime sizes (a broadcast only happens below the measured
#: threshold) and splits skewed shuffle partitions; the session time zone is
#: pinned so that dates never shift between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage use ``DataFrame.checkpoint``, which writes here; it
    must be a shared, reliable file system on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "before running jobs that number rows or resume loads.")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the stored layers: ``spark.ledgerline.warehouse``, a folder that all machines share.

    Where it is not set, the layers live below the shared checkpoint folder
    (``spark.checkpoint.dir``).  A folder that only one machine sees is never
    chosen; without either setting this raises.
    """
    base = spark.conf.get("spark.ledgerline.warehouse", None)
    if base:
        return base.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared and spark.sparkContext.getCheckpointDir():
        shared = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]  # without the session's own folder
    if not shared:
        raise RuntimeError("No warehouse folder: set spark.ledgerline.warehouse, or spark.checkpoint.dir, "
                           "to a folder that all machines share.")
    return f"{shared.rstrip('/')}/ledgerline-warehouse"
