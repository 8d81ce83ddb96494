"""Spark session settings the jobs are tuned for.

The jobs are plain DataFrame plans; these settings only let Spark's adaptive
execution re-plan them at run time (coalescing small shuffles, converting
joins to broadcast when a side is measured small, splitting skewed join
partitions such as the one holding a very large employer's contract).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied to sessions this package creates.  A session handed in by
# a caller is used as it is.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only sides measured below this size at run time.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remote calls must not be duplicated by speculative copies of a task.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rostersync", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
