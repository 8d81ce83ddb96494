"""Near-duplicate texts by SetSketch registers.

A text's set of word shingles is reduced to registers.  A register is the
smallest of exponentially distributed hash values over the set, kept only as
the truncated logarithm to a base near 1; registers of two sets agree with a
chance close to the sets' similarity, and the register of a union is the
larger of the two, so sketches merge.  Texts that agree on a whole band of
registers are candidates.  The joint likelihood of two sketches, given both
set sizes, rules out those too far apart; the rest are confirmed on the full
shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .batches import map_batches
from .blocks import block_pairs, map_units, smallest_linked, unit_pairs
from .components import connected_components
from .hashing import mix, shingle_sets

REGISTERS = 256
MISSED = 1e-4  # the chance, at most, that a pair just similar enough shares no band
BASE, RATE, TOP = 1.001, 20.0, 32766
# A pair is ruled out when its sketches are this much (in log likelihood) better explained by a lower similarity.
DOUBT = 12.5

_RANDOM = np.random.default_rng(99)
_FACTORS = _RANDOM.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes, which must not be empty."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (short[at:at + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    waits = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, TOP).astype(np.int16)


def band_rows(similarity: float) -> int:
    """How many registers to band together: as many as the chance to miss a pair allows."""
    return max((r for r in range(1, 17) if (1 - similarity ** r) ** (REGISTERS // r) <= MISSED), default=1)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` registers."""
    bands = len(sketch) // rows
    key = np.arange(bands, dtype=np.uint64)
    for c in sketch[:bands * rows].astype(np.uint64).reshape(bands, rows).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + c + np.uint64(1))
    return key.view(np.int64)


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches may come from sets of at least ``similarity``, by their joint likelihood."""
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    u = n_left / (n_left + n_right)
    most = np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    grid = np.linspace(0, 1, 41)
    steps = np.concatenate([similarity * grid[:-1], similarity + (1 - similarity) * grid])[:, None]
    j = np.minimum(steps, most)
    p, q = chance(u - (1 - u) * j), chance(1 - u - u * j)
    likely = above * np.log(p) + below * np.log(q) + (left.shape[1] - above - below) * np.log(np.clip(1 - p - q, 1e-9, 1))
    far = steps[:, 0] < similarity
    return (most >= similarity) & (likely[~far].max(axis=0) >= likely[far].max(axis=0) - DOUBT)


def _similar(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for pairs of sorted sets."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    near = 100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])
    out = np.zeros(len(i), dtype=bool)
    # For each left set, the hashes of all its partners are looked up at once.
    order = np.flatnonzero(near)
    order = order[np.argsort(i[order], kind="stable")]
    for run in np.split(order, np.flatnonzero(np.diff(i[order])) + 1) if len(order) else []:
        own, others = sets[i[run[0]]], [sets[k] for k in j[run]]
        hits = np.concatenate(others)
        at = np.minimum(np.searchsorted(own, hits), len(own) - 1)
        ends = np.cumsum([0, *(len(o) for o in others)])
        shared = np.add.reduceat((own[at] == hits).astype(np.int64), ends[:-1])
        out[run] = 100 * shared >= percent * (len(own) + np.diff(ends) - shared)
    return out


def link_texts(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its group of near duplicates.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z.  A text's set holds its distinct runs of ``shingle`` words, or all
    its words as one run if it has fewer.  Texts link when their sets share at
    least ``percent`` in 100 of their union.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (component_id is the
    row's own).  Null and wordless texts have an empty set and link with
    nothing, as do rows with a null doc_id.  Rows that share a doc_id share
    their links.  Other columns are ignored.
    """
    rows_of_band = band_rows(percent / 100)

    def sketched(batch: pa.RecordBatch) -> dict:
        out: dict = {"doc_id": batch["doc_id"], "n_shingles": [], "same": [], "check": [], "bands": [], "sketch": []}
        for s in shingle_sets(batch["text"].to_pylist(), shingle):
            sketch = registers(s) if len(s) else None
            out["n_shingles"].append(len(s))
            out["same"].append(int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else None)
            out["check"].append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
            out["bands"].append(None if sketch is None else band_keys(sketch, rows_of_band))
            out["sketch"].append(None if sketch is None else sketch.tobytes())
        return out

    rows = materialize(map_batches(docs.select("doc_id", "text"), "doc_id bigint, n_shingles bigint, same bigint, "
                                   "check bigint, bands array<bigint>, sketch binary", lambda: sketched), "sketches")
    # Texts with equal sets need no comparing: one stands for all, and links lead to it.
    sets = ["same", "check", "n_shingles"]
    known = rows.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy(*sets).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = known.select("doc_id", *sets).join(first.where("copies > 1"), sets).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    standing = materialize(known.join(first.select(*sets, F.col("first").alias("doc_id")), [*sets, "doc_id"], "left_semi")
                           .dropDuplicates(["doc_id", *sets]).select("doc_id", "n_shingles", "bands", "sketch"), "distinct_sketches")
    member = standing.select("doc_id", F.explode("bands").alias("band"))

    def near(found: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> dict:
        ids, n = found["doc_id"].to_numpy(), found["n_shingles"].to_numpy().astype(float)
        sketch = np.frombuffer(b"".join(found["sketch"].to_pylist()), dtype=np.int16).reshape(found.num_rows, -1)
        i, j = unit_pairs(first, sizes, own)
        keep = np.concatenate([plausible(sketch[i[k:k + 20_000]], sketch[j[k:k + 20_000]], n[i[k:k + 20_000]], n[j[k:k + 20_000]],
                                         percent / 100) for k in range(0, len(i), 20_000)] or [np.zeros(0, bool)])
        least = smallest_linked(ids, i[keep], j[keep])
        return {"a": ids[least != ids], "b": least[least != ids]}

    paired = block_pairs(member, ["band"], "doc_id").join(standing.drop("bands"), "doc_id")
    groups = materialize(connected_components(map_units(paired, ["band"], "a bigint, b bigint", near)), "candidate_groups")
    texts = docs.select("doc_id", "text").join(groups.withColumnRenamed("id", "doc_id"), "doc_id")

    def sets_of(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "component": batch["component"],
                "shingles": [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), shingle)]}

    whole = materialize(map_batches(texts, "doc_id bigint, component bigint, shingles binary", lambda: sets_of)
                        .where("length(shingles) > 0"), "candidate_sets")

    def confirmed(found: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> dict:
        ids = found["doc_id"].to_numpy()
        i, j = unit_pairs(first, sizes, own)
        same = _similar([np.frombuffer(b, dtype=np.uint64) for b in found["shingles"].to_pylist()], i, j, percent)
        least = smallest_linked(ids, i[same], j[same])
        return {"a": ids[least != ids], "b": least[least != ids]}

    links = map_units(block_pairs(whole, ["component"], "doc_id"), ["component"], "a bigint, b bigint", confirmed)
    found = connected_components(links.union(copies)).select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))
    return (rows.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
