"""Bounded samples of labelled texts, to fit a classifier on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 50_000  # characters of a text to learn from; longer ones are scored but not learnt from


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: str, rows: int) -> tuple[list[str], np.ndarray]:
    """At most ``rows`` texts with a 0/1 ``label``, the same ones each time: those whose hashed doc_id is smallest.

    ``allowed`` is an SQL condition on doc_id that a row must meet.  Rows with a
    null id or label, or a text that is null or over ``LONGEST``, are passed over.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & F.expr(allowed))
             .groupBy("doc_id").agg(F.max(label).alias("_label")))
    # Twice as many ids as rows, as some texts may be missing; both are fixed numbers.
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows)
    found = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST).join(F.broadcast(drawn), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect())
    return [r["text"] for r in found], np.array([r["_label"] for r in found], dtype=float)
