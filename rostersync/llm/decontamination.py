"""Finding benchmark items inside documents, small edits included.

The q-gram lemma says that a text holding an item of m characters with at most
k edits shares at least m - q + 1 - k * q of its q-grams, all near one
diagonal (text position minus item position).  Shared q-grams are counted in
overlapping diagonal bands; a band that reaches the bound is then checked by
an alignment confined to the band.  Nothing within the edit budget is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Rows, map_batches
from .hashing import chunks, distinct

Q = 8
EDITS = 0.08  # of the item's length
ITEMS_AT_ONCE = 2_000_000  # characters of items that a task holds; more items take more passes
_TABLE_BITS = 22
SHORTEST = 4 * Q  # characters of an item that may be edited; shorter ones are looked for word by word
_APART = b"\0" * Q  # between texts; no item has it
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(1, 128) if not chr(c).isalnum()]] = 32


def plain(texts: list[bytes]) -> np.ndarray:
    """Lower-case texts as one byte array, apart from each other, every run of ASCII signs and blanks as one space."""
    data = _PLAIN[np.frombuffer(_APART.join([b"", *(t.replace(b"\0", b" ") for t in texts), b""]), dtype=np.uint8)]
    space = data == 32
    return data[~(space & np.append(False, space[:-1]))]


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", data, strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


@dataclass(frozen=True)
class Items:
    """A block of benchmark items with their distinct q-grams, sorted, and the items and positions that hold each."""

    ids: list[int | None]
    texts: list[np.ndarray]
    grams: np.ndarray
    entries: np.ndarray  # where each q-gram's entries begin
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, str]]) -> Items:
        held = [(i, p) for i, t in rows if len(p := plain([t.lower().encode()])[Q:-Q]) >= SHORTEST]
        every = np.concatenate([_grams(p) for _, p in held] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(held)), [len(p) - Q + 1 for _, p in held])
        at = np.concatenate([np.arange(len(p) - Q + 1) for _, p in held] or [item])
        order = np.argsort(every, kind="stable")
        grams, entries = np.unique(every[order], return_index=True)
        return cls([i for i, _ in held], [p for _, p in held], grams, np.append(entries, len(every)), item[order], at[order])

    def table(self) -> np.ndarray:
        """Marks for a quick first look whether a q-gram may be among these."""
        known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        known[_slot(self.grams)] = True
        return known


def _aligned(items: list[np.ndarray], texts: np.ndarray, width: int) -> np.ndarray:
    """The fewest edits that turn each item into a part of its text (a row), within ``width`` diagonals."""
    sizes, steps = np.array([len(i) for i in items]), np.arange(width, dtype=np.int16)
    item = np.zeros((len(items), sizes.max()), dtype=np.uint8)
    for k, i in enumerate(items):
        item[k, :len(i)] = i
    cost, out = np.zeros((len(items), width), dtype=np.int16), np.zeros(len(items), dtype=np.int64)
    for k in range(item.shape[1]):
        step = cost + (texts[:, k:k + width] != item[:, k, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - steps, axis=1) + steps
        if (done := sizes == k + 1).any():
            out[done] = cost[done].min(axis=1)
    return out


def leaks(texts: list[str | None], items: Items, table: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each text the items that it holds, as (number of the item, edits)."""
    out: list[dict[int, int]] = [{} for _ in texts]
    sizes = np.array([len(t) for t in items.texts], dtype=np.int64)
    if not len(sizes):
        return [[] for _ in texts]
    budget = (sizes * EDITS).astype(np.int64)
    bound, half = np.maximum(1, sizes - Q + 1 - budget * Q), budget + 1
    for first, run in chunks([(t or "").lower() for t in texts]):
        data = plain(run)
        begins = np.flatnonzero((data[:-1] == 0) & (data[1:] != 0)) + 1  # of the texts that have any characters
        owner = np.flatnonzero([len(t) > 0 for t in run])
        grams = _grams(data)
        hits = np.flatnonzero(table[_slot(grams)])
        wanted = grams[hits]
        low = np.minimum(np.searchsorted(items.grams, wanted), len(items.grams) - 1)
        known = items.grams[low] == wanted
        hits, low = hits[known], low[known]
        number = items.entries[low + 1] - items.entries[low]
        entry = np.repeat(items.entries[low] - np.cumsum(number) + number, number) + np.arange(int(number.sum()))
        item = items.item[entry]
        diagonal = np.repeat(hits, number) - items.at[entry] + sizes.max()  # never negative
        # Bands are two halves wide and begin at every half, so one of them holds the whole alignment.
        many = len(data) + 2 * sizes.max() + 2
        halves, count = np.unique(item * many + diagonal // half[item], return_counts=True)
        before = distinct(np.concatenate([halves, halves - 1]))

        def counted(key: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(halves, key), len(halves) - 1)
            return np.where(halves[at] == key, count[at], 0)
        band = before[counted(before) + counted(before + 1) >= bound[np.maximum(before // many, 0)]] if len(halves) else before
        which = band // many
        start = band % many * half[which] - sizes.max()
        for part in np.array_split(np.arange(len(band)), len(band) // 1000 + 1):
            if not len(part):
                continue
            width = int(2 * half[which[part]].max()) + 1
            around = start[part][:, None] + np.arange(width + int(sizes[which[part]].max()))
            text = np.where((around >= 0) & (around < len(data)), data[np.clip(around, 0, len(data) - 1)], 0)
            edits = _aligned([items.texts[w] for w in which[part]], text, width)
            for k in np.flatnonzero(edits <= budget[which[part]]):
                w = int(which[part[k]])
                # The text that holds the middle of the item: the separators cost more edits than the budget allows.
                at = np.searchsorted(begins, start[part[k]] + half[w] + sizes[w] // 2, side="right") - 1
                held = out[first + int(owner[max(at, 0)])]
                held[w] = min(int(edits[k]), held.get(w, int(edits[k])))
    return [sorted(held.items()) for held in out]


def short_items(rows: list[tuple[int | None, str]]) -> dict[bytes, list[tuple[int | None, list[bytes]]]]:
    """The items too short for edits, as words, under the first of these."""
    out: dict[bytes, list[tuple[int | None, list[bytes]]]] = {}
    for item, text in rows:
        p = plain([text.lower().encode()])[Q:-Q]
        if len(p) < SHORTEST and (words := p.tobytes().split()):
            out.setdefault(words[0], []).append((item, words))
    return out


def short_leaks(text: str | None, items: dict[bytes, list[tuple[int | None, list[bytes]]]]) -> list[int | None]:
    """The short items whose words stand in the text in a row."""
    words = plain([(text or "").lower().encode()]).tobytes().strip(b"\0").split() if items else []
    found: dict[int, int | None] = {}
    if not items.keys().isdisjoint(words):
        for at, word in enumerate(words):
            for item in items.get(word, ()):
                if words[at:at + len(item[1])] == item[1]:
                    found[id(item)] = item[0]
    return list(found.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with leaks, an array of the benchmark items (item_id, edits) that its text holds.

    Texts are compared in lower case, with every run of ASCII signs and blanks as
    one space.  An item
    counts as held when at most 8 % of its length must be edited.  All columns
    stay; one named leaks is replaced.  Null and empty texts hold nothing.
    Items of under 32 characters must be there word for word; null ones and those
    without a letter or digit are held by no text.  Repeated items are found once for each row.  The items
    are the queries here: they are handed to the tasks in blocks of bounded
    size, and each block takes one pass over the documents.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("leaks").schema)
    size = F.length("text") + 1
    blocks = (benchmark.where("text is not null").groupBy(F.spark_partition_id().alias("part")).agg(F.sum(size).alias("size"))
              .agg(F.sum("size")).first()[0] or 0) // ITEMS_AT_ONCE + 1
    out = docs.drop("leaks").withColumn("leaks", F.array().cast("array<struct<item_id:bigint,edits:int>>"))
    for block in range(blocks):
        rows = benchmark.where("text is not null").where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def prepare(sent=sent) -> Rows:
            known = Items.of(sent.value)
            table, short = known.table(), short_items(sent.value)

            def rows(batch: pa.RecordBatch) -> dict:
                texts = batch["text"].to_pylist()
                found = leaks(texts, known, table)
                before = batch["leaks"].to_pylist()
                return {**{c: batch[c] for c in batch.schema.names},
                        "leaks": [b + [{"item_id": known.ids[w], "edits": e} for w, e in f]
                                  + [{"item_id": i, "edits": 0} for i in short_leaks(t, short)] for b, f, t in zip(before, found, texts)]}
            return rows
        out = map_batches(out, f"{kinds}, leaks array<struct<item_id:bigint,edits:int>>", prepare)
    return out
