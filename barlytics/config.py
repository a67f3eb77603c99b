"""Session settings and output locations shared by all jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Session option naming the root folder that jobs write their tables under.
OUTPUT_CONF = "spark.barlytics.output.dir"


def build_session(master: str | None = None, app_name: str = "barlytics",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced,
    skewed joins are split and small join sides are broadcast only after
    their real size has been measured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Bar times are UTC instants; calendar functions must render them in UTC.

    Written times get their minimum and maximum per row group, so that time filters skip data.
    Folders of trading days are listed by as many tasks as the cluster runs at once, not by one each.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, taken from the session.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a local session, a test) is a folder under the output root used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder for written tables: argument, session option, then warehouse."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return warehouse.rstrip("/") + "/barlytics"


def dataset_tag(source_dir: str) -> str:
    """A stable folder name for the tables derived from one input folder."""
    path = source_dir.rstrip("/")
    if "://" not in path:
        path = os.path.abspath(path)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(path) or "root"
    return f"{base}-{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str,
               out_dir: str | None = None) -> str:
    """Location of table ``name`` derived from the tables in ``source_dir``."""
    return f"{output_root(spark, out_dir)}/{dataset_tag(source_dir)}/{name}"
