"""Session settings and the shared output folder of the batch stages."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL settings the jobs are designed for: adaptive execution re-plans joins and partition counts
# from runtime sizes (a join side is broadcast only when its materialised size is under the
# threshold, else the sort-merge join stays), and splits skewed join partitions.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_CONF = "fundscope.output.dir"


def build_session(app_name: str = "fundscope", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SQL_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Where it is unset, a folder in the warehouse, which driver and executors share as well, is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which the stages write their tables and reports."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/fundscope-output"
