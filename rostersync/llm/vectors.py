"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms; its hash is
the axis it then lies nearest to.  Several such hashes make a bucket, and the
second-nearest axes give further buckets to look into (multiprobe).  Vectors
that meet in a bucket are compared by exact cosine, which yields the groups of
linked vectors.  All links of a vector lie in its group, so the groups are then
compared whole to count them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .batches import Rows, map_batches
from .blocks import block_pairs, map_units, smallest_linked, unit_pairs
from .components import connected_components

TABLES, AXES, PROBES = 10, 3, 4


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        y = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, axes: int = AXES, probes: int = PROBES) -> np.ndarray:
    """The ``tables * probes`` buckets of every vector.

    A table's first bucket takes the nearest axis of ``axes`` rotations; the
    others swap in the second-nearest axis where it is closest to the nearest.
    """
    count, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(17).choice([-1.0, 1.0], (tables, axes, 3, width))
    rows, out = np.arange(count), []
    for table in range(tables):
        best, second, gap = [], [], []
        for flips in signs[table]:
            x = padded
            for s in flips:
                x = _hadamard(x * s)
            size = np.abs(x)
            top = np.argpartition(size, -2, axis=1)[:, -2:]
            top = np.where((size[rows, top[:, 0]] > size[rows, top[:, 1]])[:, None], top, top[:, ::-1])
            code = 2 * top + (x[rows[:, None], top] < 0)
            best.append(code[:, 0])
            second.append(code[:, 1])
            gap.append(size[rows, top[:, 0]] - size[rows, top[:, 1]])
        best, second, gap = np.array(best), np.array(second), np.argsort(gap, axis=0)
        for probe in range(probes):
            codes = best.copy()
            if probe:
                codes[gap[probe - 1], rows] = second[gap[probe - 1], rows]
            key = np.full(count, table, dtype=np.int64)
            for c in codes:
                key = key * (2 * width) + c
            out.append(key)
    return np.stack(out, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _links(rows: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a unit whose cosine is high enough, by row number."""
    lists = rows["embedding"].combine_chunks()
    vectors = _unit(lists.flatten().to_numpy().reshape(rows.num_rows, -1))
    i, j = unit_pairs(first, sizes, own)
    same = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= similarity
    return i[same], j[same]


def link_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Every row of ``vectors`` (vec_id, embedding, label) with its near duplicates.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``similarity``.  Returns vec_id, n_links (other rows
    linked directly), component_id (smallest vec_id reachable) and kept
    (component_id is the row's own).  Null labels, null, zero or empty vectors,
    null or non-finite components and null ids link with nothing; vectors of
    different lengths don't link.  Rows that repeat a vec_id are compared as
    rows, and their links count for the id as a whole.  Other columns are
    ignored.
    """
    value = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = materialize(vectors.select(
        "vec_id", F.col("label").cast("bigint").alias("label"), F.when(usable, value).alias("embedding"),
        F.monotonically_increasing_id().alias("row_id")), "vectors")
    good = rows.where("embedding is not null").withColumn("dims", F.size("embedding"))

    def hashed(batch: pa.RecordBatch) -> dict:
        dims, values, offsets = batch["dims"].to_numpy(), batch["embedding"].values.to_numpy(), batch["embedding"].offsets.to_numpy()
        out = np.zeros((len(dims), TABLES * PROBES), dtype=np.int64)
        for d in np.unique(dims):
            at = np.flatnonzero(dims == d)
            out[at] = bucket_keys(_unit(values[offsets[at][:, None] + np.arange(d)]))
        return {"row_id": batch["row_id"], "label": batch["label"], "dims": batch["dims"], "buckets": list(out)}

    member = (map_batches(good, "row_id bigint, label bigint, dims int, buckets array<bigint>", lambda: hashed)
              .withColumn("bucket", F.explode(F.array_distinct("buckets"))).drop("buckets"))
    meeting = ["bucket", "label", "dims"]
    paired = block_pairs(member, meeting, "row_id").join(good.select("row_id", "embedding"), "row_id")

    def linked(found: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> dict:
        i, j = _links(found, first, sizes, own, similarity)
        ids = found["row_id"].to_numpy()
        least = smallest_linked(ids, i, j)
        return {"a": ids[least != ids], "b": least[least != ids]}

    def counted(found: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> dict:
        i, j = _links(found, first, sizes, own, similarity)
        return {"row_id": found["row_id"].to_numpy(), "n": np.bincount(np.concatenate([i, j]), minlength=found.num_rows)}

    groups = materialize(connected_components(map_units(paired, meeting, "a bigint, b bigint", linked))
                         .join(good.select(F.col("row_id").alias("id"), "vec_id", "embedding"), "id")
                         .withColumnRenamed("id", "row_id"), "vector_groups")
    links = (map_units(block_pairs(groups, ["component"], "row_id"), ["component"], "row_id bigint, n bigint", counted)
             .groupBy("row_id").agg(F.sum("n").alias("n_links")))
    least = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = groups.select("row_id", "component").join(least, "component").join(links, "row_id")
    return (rows.join(found, "row_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
