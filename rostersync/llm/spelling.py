"""Grouping spelling variants: words that are one letter apart from a far more frequent one.

A letter inserted, deleted or replaced leaves all of a word before it and all
after it as they were.  So words are dealt into groups by what is left when a
third of their length is taken out, and each group is compared densely, block
by block: its words are rows of padded code-point matrices, one aligned left
and one right, and two words are one edit apart exactly if their common prefix
and suffix together reach the longer one's length less one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .blocks import block_pairs, map_units, unit_pairs

PARTS = 3
_CELLS = 8_000_000  # of the matrices compared at a time


def count_words(docs: DataFrame, shortest: int = 7, at_least: int = 2) -> DataFrame:
    """word and n, its occurrences, over the whole texts of ``docs`` (text and any other columns).

    Words are runs of Latin letters, the accented ones up to U+00FF included,
    of ``shortest`` letters or more; only A-Z are lower-cased.  Words that occur
    fewer than ``at_least`` times are left out.  Null texts hold no word.
    """
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points the rows of two matrices share from the left; no two rows are equal."""
    return np.argmin(a == b, axis=1)


def _one_edit(found: pa.Table, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows i, j whose words are one edit apart, each pair from one of its groups only."""
    words, size = found["word"].to_numpy(), found["size"].to_numpy()
    longest, part = found["longest"].to_numpy(), found["part"].to_numpy()
    wanted = np.maximum(size[i], size[j]) == longest[i]
    i, j, left, right = i[wanted], j[wanted], [], []
    for length in np.unique(longest[i]).tolist():
        pairs = np.flatnonzero(longest[i] == length)
        rows, at = np.unique(np.concatenate([i[pairs], j[pairs]]), return_inverse=True)
        padded = [np.array([fill(w) for w in words[rows]], dtype=f"U{length}").view(np.uint32).reshape(-1, length)
                  for fill in (str, lambda w, n=length: w.rjust(n, "\0"))]
        backwards = padded[1][:, ::-1]
        at = at.reshape(2, -1)
        for start in range(0, len(pairs), step := max(1, _CELLS // length)):
            some = pairs[start:start + step]
            a, b = at[:, start:start + step]
            prefix = _common(padded[0][a], padded[0][b])
            near = prefix + _common(backwards[a], backwards[b]) >= length - 1
            near &= (PARTS * (prefix + 1) - 1) // length == part[i[some]]  # the part that holds the edit
            left.append(i[some[near]])
            right.append(j[some[near]])
    return (np.concatenate(left), np.concatenate(right)) if left else (i[:0], j[:0])


def _compare(found: pa.Table, first: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> dict:
    """For each word with near ones among the units: their number and the most frequent of them."""
    i, j = _one_edit(found, *unit_pairs(first, sizes, own))
    word, near, n = np.concatenate([i, j]), np.concatenate([j, i]), found["n"].to_numpy()
    words = found["word"].to_numpy()
    rank = np.unique(words[near], return_inverse=True)[1] if len(near) else near
    order = np.lexsort((rank, -n[near], word))
    rows, start, count = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][start]
    return {"word": words[rows], "near": count, "best": words[best], "best_n": n[best]}


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following forms from word to word ends; every step doubles the distance covered."""
    hops = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if hops.join(onward, "root", "left_semi").isEmpty():
            return hops
        hops = materialize(hops.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "spelling_roots")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (word, n) with the spelling that each stands for.

    Adds form (the most frequent word one edit away, if that is ``ratio``
    times as frequent; ties: the first in code-point order), root (the last
    word when forms are followed; the word itself without one), n_near (words
    one edit away) and form_n.  Rows that repeat a word are added up; null and
    empty words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    words = materialize(words.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    # A word's longest partner has its own length or one letter more.
    groups = (words.withColumn("size", F.length("word"))
              .withColumn("longest", F.explode(F.array(F.col("size"), F.col("size") + 1)))
              .withColumn("part", F.explode(F.array(*[F.lit(p) for p in range(PARTS)])))
              .withColumn("start", F.expr(f"longest * part div {PARTS}")).withColumn("end", F.expr(f"longest * (part + 1) div {PARTS}"))
              .where("start < end")
              .select("word", "n", "size", "longest", "part", F.expr(
                  "xxhash64(part, left(word, cast(start as int)), right(word, cast(longest - end as int)))").alias("rest")))
    group = ["longest", "rest"]
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    near = (map_units(block_pairs(groups, group, "word"), group, "word string, near bigint, best string, best_n bigint", _compare)
            .groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling_forms")
    return (found.join(_last_forms(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
