"""Session settings and the shared storage folder used for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Timestamps are interpreted in UTC, AQE re-plans
#: joins and skewed partitions at runtime, and stateful streams keep their state in
#: RocksDB (the per-key state of a large stream does not fit in the JVM heap).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "thermocline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`BASE_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of :data:`BASE_CONF` to an existing session."""
    for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
              "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(k, BASE_CONF[k])


def use_utc(spark: SparkSession) -> None:
    """Interpret timestamps in UTC: hour buckets, dates and hour truncation are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the ``spark.checkpoint.dir`` setting of the session. When that is unset the
    folder falls back to ``<spark.sql.warehouse.dir>/_thermocline`` (the warehouse is
    the cluster's shared table store), which also becomes the context's checkpoint
    folder, so later ``DataFrame.checkpoint()`` calls land in the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_thermocline"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below :func:`checkpoint_root` for one run of ``job``.

    Every call names a new folder, so a rerun never reads or overwrites the output
    or checkpoint of another run.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"
