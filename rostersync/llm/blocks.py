"""Comparing all rows within groups of any size, in blocks.

A group's members are dealt into blocks of bounded size, and every pair of
blocks becomes a unit of work of its own, so a group that holds a third of all
rows is spread over many tasks.  Tasks hold one unit at a time and return one
row per member, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEMBERS = 192  # of a block


def block_pairs(members: DataFrame, group: list[str], key: str, size: int = MEMBERS) -> DataFrame:
    """``members`` of groups of two and more, once for each pair of blocks they belong to.

    Adds _left and _right (the pair) and _own (the member's block).
    """
    many = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(size)).cast("int")
    return (members.join(many, group)
            .withColumn("_own", F.pmod(F.xxhash64(key, F.lit("block")), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("_left", F.least("_own", "_other")).withColumn("_right", F.greatest("_own", "_other"))
            .drop("_n", "_other"))


def map_units(paired: DataFrame, group: list[str], schema: str,
              compare: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """``compare`` run over the units of :func:`block_pairs`, many small ones at a time.

    It gets a table of rows sorted by unit, the first row of every unit, the
    unit of every row, and the rows' own blocks with -1 where the unit is a
    block with itself; :func:`unit_pairs` turns these into the pairs to look at.
    """
    unit = [*group, "_left", "_right"]
    kind = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, held = to_arrow_schema(kind), None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            first = _starts(rows, unit)
            cut = int(first[-1]) if len(first) else 0
            held = rows.slice(cut)
            if cut:
                yield from _compared(rows.slice(0, cut), unit, compare, arrow)
        if held is not None and held.num_rows:
            yield from _compared(held, unit, compare, arrow)
    return paired.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(run, kind)


def _starts(rows: pa.Table, unit: list[str]) -> np.ndarray:
    """Where a new unit begins, among rows sorted by unit."""
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for c in unit:
        v = rows[c].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def _compared(rows: pa.Table, unit: list[str], compare, arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
    first = _starts(rows, unit)
    sizes = np.diff(np.append(first, rows.num_rows))
    own = np.where(rows["_left"].to_numpy() == rows["_right"].to_numpy(), -1, rows["_own"].to_numpy())
    # Runs of whole units with a bounded number of pairs.
    run = np.cumsum(sizes.astype(np.int64) ** 2) // 400_000
    for a, b in zip(*(lambda e: (e[:-1], e[1:]))(np.flatnonzero(np.diff(run, prepend=-1, append=run[-1] + 1)))):
        at, end = first[a], first[b] if b < len(first) else rows.num_rows
        made = compare(rows.slice(at, end - at), first[a:b] - at, sizes[a:b], own[at:end])
        yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)


def unit_pairs(first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers i < j of all pairs that a unit compares: across its two blocks, or within its only one."""
    rows = np.arange(int(sizes.sum()))
    after = np.repeat(first + sizes, sizes) - rows - 1
    i = np.repeat(rows, after)
    j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(after) - after, after)
    wanted = (own[i] < 0) | (own[i] != own[j])
    return i[wanted], j[wanted]


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every row the smallest id it reaches over the links i-j: a tree's worth of links instead of all of them."""
    label = ids.copy()
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            break
    return label
