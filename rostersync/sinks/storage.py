"""Durable outputs: versioned snapshots, re-runnable appends, dated archives and reports.

Plain Parquet has no MERGE or UPDATE, so a changed mapping is written as a
new snapshot folder ``<base>/version=<v>`` and readers take the newest
version that committed (has ``_SUCCESS``).  The snapshot being read is never
overwritten.  Appends go to a ``run_id`` partition written with dynamic
partition overwrite, so re-running a run after a failure replaces its own
rows instead of duplicating them; Spark's commit protocol already keeps a
retried task from writing twice.  Readers pass over what runs have written that
are not complete (see :mod:`rostersync.sinks.runs`).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Where a folder keeps the notes of the runs that write into it; a note moves from one to the other when its run is complete.
BEGUN, COMPLETE = "_runs/begun", "_runs/complete"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file, whole or not at all."""
    part, fs = _fs(spark, f"{path}.part")
    with_text = fs.create(part, True)
    with_text.write(bytearray(json.dumps(note).encode()))
    with_text.close()
    fs.rename(part, _fs(spark, path)[0])


def move_note(spark: SparkSession, path: str, to: str) -> None:
    """Move a small file in one step."""
    target, fs = _fs(spark, to)
    fs.mkdirs(target.getParent())
    fs.rename(_fs(spark, path)[0], target)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The content of a small JSON file, or None if there is none."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def open_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The runs under ``root`` that have begun and are not complete, each with the mapping version it may write."""
    notes = [name for name in _children(spark, f"{root}/{BEGUN}") if name.endswith(".json")]
    return {name.removesuffix(".json"): (read_note(spark, f"{root}/{BEGUN}/{name}") or {}).get("version") for name in notes}


def _parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Snapshot versions under ``base`` that count, oldest first."""
    p, fs = _fs(spark, base)
    hidden = set(open_runs(spark, _parent(base)).values())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker) and name[len("version="):] not in hidden:
                out.append(name[len("version="):])
    return sorted(out)


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed snapshot under ``base``, or None."""
    versions = committed_versions(spark, base)
    return f"{base}/version={versions[-1]}" if versions else None


def write_snapshot(df: DataFrame, base: str, version: str, again: bool = False) -> str:
    """Write ``df`` as a new snapshot; fails if the version exists, unless the same run writes it ``again`` after a stop."""
    path = f"{base}/version={version}"
    df.write.mode("overwrite" if again else "errorifexists").parquet(path)
    return path


def _named(df: DataFrame, run: str | Column) -> DataFrame:
    return df.withColumn("run_id", F.lit(run) if isinstance(run, str) else run)


def append_run(df: DataFrame, path: str, run: str | Column, partition_cols: tuple[str, ...] = ()) -> None:
    """Append ``df`` under the partition of ``run`` (a name, or a column of names); re-running the same run replaces its rows."""
    (_named(df, run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_id", *partition_cols).parquet(path))


def rows_of_run(spark: SparkSession, path: str, run: str, schema: StructType) -> DataFrame:
    """What ``run`` has appended to the log at ``path``; a run without rows has no folder there."""
    folder = f"{path}/run_id={run}"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def highest_id(spark: SparkSession, path: str, id_col: str, run_id: str | None) -> int:
    """The largest ``id_col`` of the log at ``path``, the rows of ``run_id`` aside; 0 for a new log."""
    if not path_exists(spark, path):
        return 0
    # The schema is given because a log whose runs had no rows so far has no file to infer it from.
    ids = spark.read.schema(f"{id_col} bigint").option("recursiveFileLookup", "true").parquet(path)
    others = ids.filter(~F.col("_metadata.file_path").contains(f"/run_id={run_id}/"))
    return others.agg(F.max(id_col)).first()[0] or 0


def logged_runs(spark: SparkSession, path: str) -> list[str]:
    """The runs whose rows the log at ``path`` holds and that are complete."""
    hidden = open_runs(spark, _parent(path))
    found = [name.removeprefix("run_id=") for name in _children(spark, path) if name.startswith("run_id=")]
    return [name for name in found if name not in hidden]


def read_log(spark: SparkSession, path: str, runs: list[str] | None = None) -> DataFrame:
    """Rows of a log: those that lay there as plain files before, and those of ``runs`` (default: of all complete runs)."""
    runs = logged_runs(spark, path) if runs is None else runs
    others = [name for name in _children(spark, path) if name.startswith("run_id=") and name.removeprefix("run_id=") not in runs]
    log = spark.read.option("recursiveFileLookup", "true").parquet(path)
    if not others:
        return log
    return log.filter(~F.regexp_extract("_metadata.file_path", "/(run_id=[^/]+)/", 1).isin(others))


def write_json_lines(df: DataFrame, path: str, run: str | Column, partition_cols: tuple[str, ...] = (),
                     skip_empty: bool = True) -> bool:
    """Write ``df`` as JSON Lines (null fields kept), partitioned; nothing when empty.

    The innermost partition is ``run_id``, so running the same run again
    replaces what it wrote.  Returns whether anything was written.  The
    emptiness test reads at most one row.
    """
    if skip_empty and df.isEmpty():
        return False
    (_named(df, run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("ignoreNullFields", "false").partitionBy(*partition_cols, "run_id").json(path))
    return True
