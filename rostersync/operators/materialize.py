"""Computing a shared intermediate once and cutting its lineage.

A multi-step job such as the family enrolment reads its eligible members,
holders and routes many times.  Different column pruning makes those
sub-plans unequal, so Spark cannot reuse their shuffles and would recompute
the whole selection for every consumer.  :func:`materialize` runs the plan
once into a Parquet table under the session's checkpoint folder (shared
storage on a cluster, so it survives the loss of any executor) and returns a
DataFrame that reads it back.  Unlike ``DataFrame.checkpoint`` on an
uncached plan, this computes the plan once, and the read-back keeps column
pruning, filter pushdown and the file sizes adaptive execution plans with.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's own folder below ``spark.checkpoint.dir``, on storage that all executors share.

    A local session without the setting uses its warehouse folder.  A cluster
    session must have it.  The folder holds every intermediate of the session;
    delete it once the results are stored.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/intermediate"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate", *partition_cols: str) -> DataFrame:
    """``df`` computed once into a table under the checkpoint folder, with a folder per value of ``partition_cols``."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)
    # Without rows there is no folder, and so no file, to take the schema from.
    return (spark.read.schema(df.schema) if partition_cols else spark.read).parquet(path)
