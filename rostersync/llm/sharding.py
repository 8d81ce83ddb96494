"""Shards of near-equal size, made from sampled splitters over the text key.

Rows are ordered by a hash of their text, so equal texts lie side by side.  A
sample of keys, drawn in proportion to row sizes, gives quantile boundaries
that cut the key space into many ranges of about equal bytes.  A range that
is overfull (a text that very many rows share, or one very long text) is
subdivided by a second key, so that no task numbers all of it.  The ranges are
then packed into shards, largest first onto the lightest shard; the parts of one
go to the same shard if it can hold them.

Only the sample and one row of counts per range reach the driver; both are
bounded by ``ranges``, not by the data.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

SAMPLES_PER_RANGE = 16


def _splitters(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Range boundaries: quantiles of keys drawn with a chance in proportion to the row's size."""
    draw = F.pmod(F.xxhash64("_key", "_row", F.lit("draw")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chance = F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / max(total, 1))
    keys = np.sort(np.array([r[0] for r in keyed.where(draw < chance).select("_key").collect()], dtype=np.int64))
    return np.unique(keys[::SAMPLES_PER_RANGE])


def _pack(cells: pd.DataFrame, shards: int, most: float) -> pd.DataFrame:
    """A shard for every part of a cell, and the first slot of the part's rows in it.

    The parts of a cell stay together, as they may hold the same text, unless
    that makes more than ``most`` bytes.
    """
    load = [(0, 0, s) for s in range(shards)]
    taken, out = [0] * shards, []
    whole = cells.groupby("cell")["bytes"].transform("sum") <= most
    units = cells.assign(alone=cells["part"].where(~whole, -1)).groupby(["cell", "alone"])
    for _, unit in sorted(units, key=lambda u: (-u[1]["bytes"].sum(), u[0])):
        held, count, shard = heapq.heappop(load)
        for cell, part, n in unit.sort_values("part")[["cell", "part", "rows"]].itertuples(index=False):
            out.append((int(cell), int(part), shard, taken[shard]))
            taken[shard] += int(n)
        heapq.heappush(load, (held + int(unit["bytes"].sum()), count + int(unit["rows"].sum()), shard))
    return pd.DataFrame(out, columns=["cell", "part", "shard", "_first"])


def shard_by_size(docs: DataFrame, shards: int = 16, ranges: int | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard and its slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (0 to ``shards`` - 1) and slot (0, 1, 2, ... within the shard).  Shards
    differ by less than a range of 1/``ranges`` of all bytes (by default four
    ranges per shuffle partition, 512 at least), or by the longest text where
    that is more.  Rows of equal text share a shard unless together they hold
    more than a shard's fair part of all bytes.  A null text counts as empty; rows with null or
    repeated ids are rows like any other; an empty table gives no rows.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key"),
        F.monotonically_increasing_id().alias("_row")), "shard_keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = ranges or max(512, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds, fair = _splitters(keyed, total, ranges), max(1.0, total / ranges)

    @F.pandas_udf("int")
    def cell_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    def overfull(rows: DataFrame, by: list[str], most: float, parts: str) -> DataFrame:
        """In how many parts to deal what ``by`` names; a row only for those over ``most`` bytes, of which there are few."""
        found = rows.groupBy(*by).agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > most)
        return F.broadcast(found.select(*by, F.ceil(F.col("_bytes") / fair).cast("int").alias(parts)))

    in_cell = keyed.withColumn("cell", cell_of("_key"))
    # A range is dealt out by text, and a text that is too much for one range by row.
    texts = overfull(keyed, ["_key"], 4 * fair, "_by_row")
    ranged = overfull(in_cell, ["cell"], 2 * fair, "_by_text")
    placed = in_cell.join(ranged, "cell", "left").join(texts, "_key", "left").withColumn("part", F.pmod(F.when(
        F.col("_by_row").isNull(), F.xxhash64("_key", F.lit("part"))).otherwise(F.xxhash64("doc_id", "_row")),
        F.greatest(F.coalesce("_by_text", F.lit(1)), F.coalesce("_by_row", F.lit(1)))).cast("int"))
    cells = placed.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    packed = _pack(pd.DataFrame([r.asDict() for r in cells.collect()], columns=["cell", "part", "rows", "bytes"]), shards, total / shards + fair)
    where = spark.createDataFrame(list(packed.itertuples(index=False, name=None)),
                                  "cell int, part int, shard int, _first bigint")
    order = Window.partitionBy("cell", "part").orderBy("_key", "doc_id", "_row")
    return (placed.withColumn("_nth", F.row_number().over(order))
            .join(F.broadcast(where), ["cell", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_first") + F.col("_nth") - 1).cast("bigint").alias("slot")))
