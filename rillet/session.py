"""Session construction and shared settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution (runtime
# partition coalescing, broadcast conversion for small sides and splitting of
# skewed join partitions) and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming jobs keep their state below it, so a lost executor or a restarted
    job resumes from shared storage rather than a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; streaming state needs a shared folder")
    return path
