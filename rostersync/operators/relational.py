"""Reusable relational operators of the enrolment jobs.

Each takes and returns DataFrames and column names, and is written so that
Catalyst plans it as equi-joins and partial aggregations: no Cartesian
product, no nested-loop join, no unbounded group collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_keys(df: DataFrame, key_cols: list[str], key_name: str = "match_key",
                 rank_name: str = "key_rank") -> DataFrame:
    """One row per non-null value among ``key_cols``, tagged with its position.

    Matching a row on column A *or* column B, written literally, makes Spark
    plan a Cartesian product.  Exploding the candidate keys first turns it into
    one equi-join; ``rank_name`` (0 for the first column) lets a later
    aggregation prefer a match on the first key.  Equal values in two columns
    give two rows with different ranks, so a caller that needs one row per
    input row reduces by key afterwards.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias(rank_name), F.col(c).alias(key_name))
                      for i, c in enumerate(key_cols)])
    kept = F.filter(pairs, lambda p: p[key_name].isNotNull())
    return (df.withColumn("_k", F.explode(kept))
              .withColumn(rank_name, F.col(f"_k.{rank_name}"))
              .withColumn(key_name, F.col(f"_k.{key_name}"))
              .drop("_k"))


def either_key_join(left: DataFrame, key_cols: list[str], right: DataFrame, right_key: str,
                    key_name: str = "match_key", rank_name: str = "key_rank") -> DataFrame:
    """Rows of ``left`` joined to ``right`` where ``right_key`` equals any of ``key_cols``.

    Null keys never match.  Output keeps ``rank_name`` (which left column
    matched) so callers can reduce to one row per left key.
    """
    exploded = explode_keys(left, key_cols, key_name, rank_name)
    return exploded.join(right.withColumnRenamed(right_key, key_name), key_name, "inner")


def anti_join_not_in(left: DataFrame, key: str, excluded: DataFrame, excluded_key: str) -> DataFrame:
    """``left`` rows whose ``key`` is NOT IN ``excluded[excluded_key]``, with SQL's null rule.

    ``NOT IN`` over a list holding a null is never true, so one null in
    ``excluded`` empties the result.  Written as a left anti-join on the
    distinct non-null keys (a hash-partitioned join whose map-side
    de-duplication absorbs a key repeated many times) plus an uncorrelated
    EXISTS over the null keys, which Spark evaluates once as a scalar
    subquery (``LIMIT 1``) rather than as a join.
    """
    keys = (excluded.select(F.col(excluded_key).alias(key))
            .filter(F.col(key).isNotNull()).distinct())
    null_guard = excluded.filter(F.col(excluded_key).isNull()).select(F.lit(1).alias("one"))
    return left.join(keys, key, "left_anti").filter(~null_guard.exists())


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str],
                 largest: bool = False) -> DataFrame:
    """One row per ``keys``: the values of the row that sorts first by ``order``
    (last, when ``largest``).

    A top-1-per-group expressed as ``min(struct(order..., values...))``, so it
    aggregates partially before the shuffle: a key holding a third of all
    rows costs one small partial result per task instead of one huge sort
    partition.  Struct comparison puts nulls first, so build ``order`` with
    :func:`nulls_last` where SQL's ``NULLS LAST`` is meant.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in value_cols])
    pick = F.max if largest else F.min
    return (df.groupBy(*keys).agg(pick(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]))


def nulls_last(c: Column | str) -> list[Column]:
    """Sort components for ascending order with nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]
