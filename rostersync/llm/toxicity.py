"""Toxicity by subword embeddings.

A passage is a bag of its words' character n-grams, word edges included.
Every n-gram has a small vector, found by hashing; the passage is the average
of its n-gram vectors, and a linear softmax over that average says how likely
it is toxic.  Vectors and softmax are learnt together.  A misspelt word shares
most n-grams with the words it comes from, so it scores like them without
having been seen.

A few words make a long text toxic, and an average over all of it would drown
them.  So passages are short, and a text counts as its most toxic passage, in
training as in use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Rows, map_batches
from .hashing import IS_SPACE, LOWER, chunks
from .samples import labelled_sample

BUCKET_BITS = 18
SIZES = (4, 5)
WORDS = 2  # of a passage
DIMENSIONS = 8
ROUNDS = 15
_CODES = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def _grams(texts: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """For each n-gram size the buckets at every byte and whether an n-gram starts there; word starts, ends and texts."""
    data = np.frombuffer(b" " + b" ".join([*texts, b"", b""]), dtype=np.uint8)
    space = IS_SPACE[data]
    codes = _CODES[np.where(space, np.uint8(32), LOWER[data])]
    spaces = np.cumsum(space, dtype=np.int32)
    grams, h = [], codes
    for n in range(2, max(SIZES) + 1):
        if len(data) < n:
            break
        h = h[:len(data) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in SIZES:  # only the first and the last character may be a space
            bucket = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            grams.append((bucket, spaces[n - 2:len(data) - 1] == spaces[:len(data) - n + 1]))
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    text_ends = 1 + np.cumsum([len(t) + 1 for t in texts])
    return grams, starts, ends, np.searchsorted(text_ends, starts, side="right")


def _passages(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each passage, and the text it belongs to."""
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    nth = np.arange(len(owner)) - np.repeat(begins, np.diff(np.append(begins, len(owner))))
    first = np.flatnonzero(nth % WORDS == 0)
    return first, owner[first]


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the log odds of its passage (its vector times the softmax weights), and the offset."""

    weights: np.ndarray
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic; a text without words has that of an empty passage."""
        out = np.full(len(texts), self.offset)
        for at, run in chunks(texts):
            grams, starts, ends, owner = _grams(run)
            if not len(starts):
                continue
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for n, (bucket, starts_here) in zip(SIZES, grams):
                sums = np.zeros(len(bucket) + 1)
                np.cumsum(self.weights[bucket] * starts_here, out=sums[1:])
                total += sums[np.minimum(ends, len(bucket))] - sums[np.minimum(starts - 1, len(bucket))]
                count += np.maximum(ends - starts + 3 - n, 0)
            first, text = _passages(owner)
            odds = np.add.reduceat(total, first) / np.maximum(np.add.reduceat(count, first), 1)
            best = np.full(len(run), -np.inf)
            np.maximum.at(best, text, odds)
            out[at:at + len(run)] += np.where(np.isfinite(best), best, 0)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def train(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """A model learnt from texts and their 0/1 labels by gradient steps over all of them.

    Each text's error goes to its passages in proportion to how toxic they
    look; at first that is all of them alike, in the end the worst one.
    """
    labels = np.asarray(labels, dtype=float)
    parts, text_of, done = [], [], 0  # the n-grams of each part of the texts, with their passages
    for at, run in chunks(texts):
        grams, starts, ends, owner = _grams(run)
        first, text = _passages(owner) if len(owner) else (starts, owner)
        passage_at = starts[first] - 1
        for bucket, starts_here in grams:
            where = np.flatnonzero(starts_here & True)
            where = where[where >= (passage_at[0] if len(first) else len(starts_here))]
            parts.append((bucket[where].astype(np.int32),
                          (np.searchsorted(passage_at, where, side="right") - 1 + done).astype(np.int32)))
        text_of.append(text + at)
        done += len(first)
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 1, DIMENSIONS)
    softmax /= np.linalg.norm(softmax)
    rate = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
    offset = float(np.log(rate / (1 - rate)))
    if not done:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), offset)
    text = np.concatenate(text_of)
    share = 1 / np.maximum(sum(np.bincount(owner, minlength=done) for _, owner in parts), 1)
    seen, seen_softmax, seen_offset = np.full(len(vectors), 1e-8), np.full(DIMENSIONS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        weights = vectors @ softmax
        odds = sum(np.bincount(owner, weights=weights[bucket], minlength=done) for bucket, owner in parts) * share + offset
        best = np.full(len(labels), -np.inf)
        np.maximum.at(best, text, odds)
        near = np.exp(odds - best[text])
        part = near / np.bincount(text, weights=near, minlength=len(labels))[text]
        pull = (1 / (1 + np.exp(-best)) - labels)[text] * part
        pull_each = pull * share
        slope = sum(np.bincount(bucket, weights=pull_each[owner], minlength=len(vectors)) for bucket, owner in parts)
        softmax_slope = slope @ vectors
        seen += slope ** 2
        vectors -= (4.0 * slope / np.sqrt(seen))[:, None] * softmax[None, :]
        seen_softmax += softmax_slope ** 2
        softmax = softmax - 0.02 * softmax_slope / np.sqrt(seen_softmax)
        seen_offset += pull.sum() ** 2
        offset -= 0.5 * pull.sum() / np.sqrt(seen_offset)
    return ToxicityModel((vectors @ softmax).astype(np.float32), float(offset))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on).

    Every row gets a score from its whole text; null, empty and wordless texts
    get that of an empty passage, which is low.  Other columns are ignored.
    """
    def prepare() -> Rows:
        def rows(batch: pa.RecordBatch) -> dict:
            score = model.scores(batch["text"].to_pylist())
            return {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype(np.int32)}
        return rows
    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, score double, predicted int", prepare)


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: str = "true", rows: int = 4000) -> ToxicityModel:
    """A model learnt from at most ``rows`` of the documents that ``labels`` (doc_id, toxic) marks and ``allowed`` admits."""
    return train(*labelled_sample(docs, labels, "toxic", allowed, rows))
