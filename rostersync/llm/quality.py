"""Text quality by pairwise ranking.

Every text is described by a few measures of its characters and words.  Pairs
of one good and one poor text are preferences; the Bradley-Terry model learns
weights for which the better text of a pair scores higher, by logistic loss on
the differences of the measures.  The score that splits the learnt texts as
their labels do becomes the threshold, 0.7.

Every labelled text stands in at least one pair.  Measures and pairs stay in
Spark; each step of Newton's method is one pass over the pairs, of which only
sums come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize

from .batches import Rows, map_batches
from .hashing import chunks, distinct, word_hashes

THRESHOLD = 0.7
PAIRS = 100_000  # few texts meet several others each, to make about so many pairs
GROUP = 4000  # texts of the commoner label that are paired in one place
RIDGE = 1e-3
STEPS = 40
_BYTES = np.arange(256)
_CLASSES = {  # bytes of each kind; letters outside ASCII are two bytes from 0xC3 on
    "upper": (_BYTES >= 65) & (_BYTES <= 90), "lower": (_BYTES >= 97) & (_BYTES <= 122), "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [*b".?!"]), "comma": np.isin(_BYTES, [*b",;:"]), "bar": np.isin(_BYTES, [*b"|<>{}[]\\/_=~^"]),
    "symbol": np.isin(_BYTES, [*b"#$%&*@+"]), "mark": _BYTES == 33, "line": _BYTES == 10, "other": _BYTES >= 128,
}


def measures(texts: list[str | None]) -> np.ndarray:
    """One row of measures per text: shares of character kinds, repeated words, word and line length, size."""
    rows = []
    for _, run in chunks(texts):
        data = np.frombuffer(b" ".join([*run, b""]), dtype=np.uint8)
        ends = np.cumsum([len(t) + 1 for t in run])
        starts = np.concatenate([[0], ends[:-1]])
        count = np.array([np.add.reduceat(kind[data].astype(np.int32), starts) for kind in _CLASSES.values()], dtype=float)
        words, begins = word_hashes(run)
        n_words = np.diff(begins)
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1)
        repeats = same[begins[1:]] - same[np.minimum(begins[:-1] + 1, begins[1:])]
        spread = np.array([len(distinct(words[a:b])) for a, b in zip(begins[:-1], begins[1:])])
        size = ends - starts - 1
        shares = [np.log((c + 0.2) / (size + 20)) for c in count]
        rows.append(np.column_stack([
            *shares, np.log((repeats + 0.2) / (n_words + 10)), np.log((spread + 1) / (n_words + 1)),
            np.log((size + 1) / (n_words + 1)), np.log(n_words + 1), np.log((n_words + 1) / (count[8] + 1))]))
    return np.concatenate(rows) if rows else np.zeros((0, len(_CLASSES) + 5))


def _spread(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardized measures with their squares and products."""
    z = np.clip((x - mean) / scale, -6, 6)
    i, j = np.triu_indices(z.shape[1])
    return np.column_stack([z, z[:, i] * z[:, j] / 3])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return _spread(x, self.mean, self.scale) @ self.weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1 for each text; a text at the threshold gets exactly 0.7."""
        above = np.clip(self.raw(measures(texts)) - self.threshold, -500, 500)
        return 1 / (1 + (1 / THRESHOLD - 1) * np.exp(-above))


def _pairs(good: np.ndarray, poor: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of good and poor texts to compare: each of the larger side meets ``turns`` others, if there are so many."""
    many, few = max(len(good), len(poor)), min(len(good), len(poor))
    turns = min(turns, few)
    one = np.tile(np.arange(many), turns)
    other = (one + np.repeat(np.arange(turns), many)) % max(few, 1)
    return (one, other) if len(good) >= len(poor) else (other, one)


def _sums(good: np.ndarray, poor: np.ndarray, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number, loss, slope and curvature of pairs, given by the measures of their texts, summed up into one vector."""
    size = len(weights)
    total = np.zeros(2 + size + size ** 2)
    for at in range(0, len(good), GROUP):
        apart = _spread(good[at:at + GROUP], mean, scale) - _spread(poor[at:at + GROUP], mean, scale)
        lead = apart @ weights
        wrong = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
        total += np.concatenate([[len(apart), np.logaddexp(0, -lead).sum()], -wrong @ apart,
                                 (apart.T @ (apart * (wrong * (1 - wrong))[:, None])).ravel()])
    return total


def _learn(sums: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The weights of least loss by Newton's method; ``sums`` gives those of :func:`_sums` over all pairs."""
    weights, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(STEPS):
        tried = weights + step
        pairs, loss, *rest = sums(tried)
        loss = loss / pairs + RIDGE / 2 * tried @ tried
        if loss > least:  # too far
            step = step / 2
            continue
        gain, weights, least = least - loss, tried, loss
        if gain < 1e-5 * loss:
            break
        slope, curve = np.array(rest[:size]) / pairs, np.reshape(rest[size:], (size, size)) / pairs
        step = -np.linalg.solve(curve + RIDGE * np.eye(size), slope + RIDGE * weights)
    return weights


def _one_sided(mean: np.ndarray, scale: np.ndarray, poor: int) -> QualityModel:
    """The model for texts of one label: every text is on its side of the threshold."""
    return QualityModel(mean, scale, np.zeros(_spread(mean[None], mean, scale).shape[1]), 1.0 if poor else -1.0)


def train(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """A ranking learnt from texts and their 0/1 labels; with one label only, every text is on its side of the threshold."""
    x = measures(texts)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    good, poor = x[labels == 1], x[labels == 0]
    if not len(good) or not len(poor):
        return _one_sided(mean, scale, len(poor))
    one, other = _pairs(good, poor, -(-PAIRS // max(len(good), len(poor))))
    z = _spread(x, mean, scale)
    weights = _learn(lambda w: _sums(good[one], poor[other], mean, scale, w), z.shape[1])
    return QualityModel(mean, scale, weights, float(np.sort(z @ weights)[len(poor) - 1:len(poor) + 1].mean()))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _measured(docs: DataFrame, labels: DataFrame, allowed: str) -> DataFrame:
    """The measures (x) of every document that has a text and a label and is ``allowed``, and whether it is good."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))

    def prepare() -> Rows:
        return lambda batch: {"doc_id": batch["doc_id"], "x": list(measures(batch["text"].to_pylist()))}
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.expr(allowed))
    return map_batches(texts, "doc_id bigint, x array<double>", prepare).join(known, "doc_id")


def _preferences(measured: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """Pairs of the measures of a good and a poor text; every text is in one at least.

    Texts are dealt into groups and paired there.  Those of the rarer label
    stand in as many groups as it takes for each group to have some.
    """
    many, few = max(n_good, n_poor), min(n_good, n_poor)
    groups = -(-many // GROUP)
    copies = min(groups, -(-groups * GROUP // 8 // few))
    turns = -(-PAIRS // many)
    rare = F.col("good") == F.lit(n_good < n_poor)
    dealt = (measured.withColumn("key", F.xxhash64("doc_id", "x"))
             .withColumn("nth", F.explode(F.when(rare, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))))
             .select("key", "good", "x", F.pmod(F.pmod("key", F.lit(groups)) + F.col("nth"), F.lit(groups)).alias("group")))

    def paired(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        x, is_good = _matrix(group["x"]), group["good"].to_numpy()
        one, other = _pairs(x[is_good], x[~is_good], turns)
        return pa.table({"better": pa.array(list(x[is_good][one]), pa.list_(pa.float64())),
                         "worse": pa.array(list(x[~is_good][other]), pa.list_(pa.float64()))})
    return dealt.groupBy("group").applyInArrow(paired, "better array<double>, worse array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: str = "true") -> QualityModel:
    """A model learnt from all documents that ``labels`` (doc_id, quality) marks and ``allowed``, an SQL condition on doc_id, admits.

    Rows with a null id, text or label are passed over.
    """
    measured = materialize(_measured(docs, labels, allowed), "text_measures")
    width = measures([""]).shape[1]
    found = measured.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"),
                         F.array(*[F.avg(F.col("x")[k]) for k in range(width)]).alias("mean"),
                         F.array(*[F.stddev_pop(F.col("x")[k]) for k in range(width)]).alias("scale")).first()
    n_good, n_poor = found["good"], found["poor"]
    mean, scale = (np.array(found["mean"]), np.array(found["scale"]) + 1e-3) if n_good + n_poor else (np.zeros(width), np.ones(width))
    if not n_good or not n_poor:
        return _one_sided(mean, scale, n_poor)
    pairs = materialize(_preferences(measured, n_good, n_poor), "text_preferences")

    def sums(weights: np.ndarray) -> np.ndarray:
        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(_sums(_matrix(b["better"]), _matrix(b["worse"]), mean, scale, weights) for b in batches if b.num_rows)
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"sums": [total]})
        return np.sum([r["sums"] for r in pairs.mapInArrow(of_task, "sums array<double>").collect()], axis=0)
    weights = _learn(sums, _spread(mean[None], mean, scale).shape[1])
    ranking = QualityModel(mean, scale, weights, 0.0)
    scores = map_batches(measured.select("x"), "score double", lambda: lambda batch: {"score": ranking.raw(_matrix(batch["x"]))})
    # The scores on either side of the split, found among all to a hundred-thousandth of their number.
    sides = [(n_poor - 0.5) / (n_good + n_poor), (n_poor + 0.5) / (n_good + n_poor)]
    split = scores.agg(F.percentile_approx("score", sides, 100_000).alias("sides")).first()["sides"]
    return QualityModel(mean, scale, weights, sum(split) / 2)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score (0 to 1, higher: likelier good) and predicted (1 from 0.7 on) from the whole text.

    All columns stay; columns of these two names are replaced.  Null, empty
    and wordless texts are scored by the same measures.
    """
    docs = docs.drop("score", "predicted")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def prepare() -> Rows:
        def rows(batch: pa.RecordBatch) -> dict:
            score = model.scores(batch["text"].to_pylist())
            return {**{c: batch[c] for c in batch.schema.names}, "score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}
        return rows
    return map_batches(docs, f"{kinds}, score double, predicted int", prepare)
