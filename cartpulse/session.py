"""Session settings the jobs are tuned for, and the shared folder they store tables in."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for production sessions. Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes; skew-join handling
# splits a hot key's partition (such as the carry-bag product) across tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a large cluster run, on top of ``RECOMMENDED_CONF``.

    The initial shuffle partition count is sized for the biggest shuffle (the
    line items keyed by order, then by customer): about 256 MB per partition
    of ``input_bytes``, between four and sixteen waves of the cluster's cores
    (more would only add shuffle-block bookkeeping). Adaptive
    execution then coalesces small partitions toward the advisory size and
    splits skewed ones, so the same setting holds from one unit of scale to a
    thousand. Scan splits stay at 256 MB so a task's input fits in memory.
    """
    per_partition = 256 * 1024 * 1024
    partitions = max(4 * total_cores, min((input_bytes or 0) // per_partition, 16 * total_cores))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(per_partition),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def local_session(cores: int = 8, app_name: str = "cartpulse", checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in conf.items():
        builder = builder.config(k.replace("_", "."), v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream checkpoints and exports.

    The folder the cluster names in ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); when neither is set, a ``cartpulse`` folder in the
    session's SQL warehouse directory, the location the cluster configures for
    managed tables. Either must be on storage every executor can reach.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartpulse_store"
