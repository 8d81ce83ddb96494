"""The previous row of each row within its key, without one task per key.

``lag(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task; a member or employer holding a third of all rows would then be
sorted and scanned by a single core.  :func:`previous_in_order` gets the same
answer from a range partitioning of the whole ordered row set instead:

1. ``repartitionByRange`` on (key, order) splits the sorted rows into
   partitions of about equal size, cutting a hot key across several of them,
   and ``monotonically_increasing_id`` after a local sort numbers the rows in
   global order (partition index in the high bits, position in the low bits).
2. The numbered rows are written once under the session's checkpoint folder,
   so the numbering stays fixed if an executor is lost and a stage re-runs.
3. ``lag`` over each range partition (balanced by construction) finds every
   predecessor except the one of a partition's first row; that one is the
   last row of the nearest earlier non-empty partition, taken from a table of
   at most one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def previous_by_window(df: DataFrame, key_cols: list[str], order_cols: list[str],
                       carry_cols: list[str], prefix: str = "previous_") -> DataFrame:
    """The same result as :func:`previous_in_order` from ``lag`` over a window per key.

    Every row of a key goes to one task, so use it only where keys are known
    to be small.
    """
    w = Window.partitionBy(*key_cols).orderBy(*order_cols)
    return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry_cols])


def previous_in_order(df: DataFrame, key_cols: list[str], order_cols: list[str],
                      carry_cols: list[str], prefix: str = "previous_",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``prefix + c`` = the value of ``c`` in the row just before, for ``c`` in ``carry_cols``.

    "Before" means among rows with equal ``key_cols`` (nulls form one key, as
    in SQL's ``PARTITION BY``), in ascending ``order_cols`` with nulls first.
    ``order_cols`` must break every tie (end it with a unique column); a row
    with no predecessor gets nulls, so carry a never-null column to tell.
    ``partitions`` is the number of range partitions (default: the session's
    shuffle width); the work per task is about ``rows / partitions`` however
    the rows fall over the keys.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [F.col(c).asc_nulls_first() for c in key_cols + order_cols]
    numbered = (df.repartitionByRange(n, *sort_cols)
                  .sortWithinPartitions(*sort_cols)
                  .withColumn("_seq", F.monotonically_increasing_id()))
    numbered = materialize(numbered, "ordered-rows").withColumn(
        "_part", F.shiftrightunsigned("_seq", _ROW_BITS))

    tracked = key_cols + [c for c in carry_cols if c not in key_cols]
    # One row per non-empty range partition: bounded by ``n``, so one task may
    # order it and every task may receive it.  The last id per partition is a
    # hash aggregate of one number (no sort of the rows); the rows holding
    # those ids are then picked by a broadcast lookup.
    last_ids = numbered.groupBy("_part").agg(F.max("_seq").alias("_seq")).select("_seq")
    ends = numbered.join(F.broadcast(last_ids), "_seq").select(
        "_part", F.struct(*[F.col(c).alias(c) for c in tracked]).alias("_last"))
    boundary = ends.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_boundary"))

    within = Window.partitionBy("_part").orderBy("_seq")
    lagged = numbered.select(
        "*", F.lag("_seq").over(within).alias("_prev_seq"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in tracked])
    joined = lagged.join(F.broadcast(boundary), "_part", "left")

    first_in_part = F.col("_prev_seq").isNull()

    def before(c: str) -> Column:
        return F.when(first_in_part, F.col(f"_boundary.{c}")).otherwise(F.col(f"_lag_{c}"))

    has_row = ~first_in_part | F.col("_boundary").isNotNull()
    same_key = has_row
    for c in key_cols:
        same_key = same_key & before(c).eqNullSafe(F.col(c))
    out = joined.select(*df.columns,
                        *[F.when(same_key, before(c)).alias(prefix + c) for c in carry_cols])
    return out
