"""Turns raw documents into a clean, tokenized corpus, step by step.

Each stage is a function of (spark, docs, root): it takes the documents that
the stage before it kept and returns a DataFrame.  All but the last keep the
columns of ``docs``.  ``root`` is the folder of the tables that stages learn
from or compare with.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm import decontamination, lines, pieces, quality, sketches
from rostersync.operators.materialize import materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeping_columns(stage: Stage) -> Stage:
    """``stage`` given only the columns it works on; all others pass by in one column, whatever their names."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        used = [c for c in docs.columns if c in ("doc_id", "text", "n_chars")]
        others = {c: f"c{n}" for n, c in enumerate(docs.columns) if c not in used}
        packed = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
        left = stage(spark, docs.select(*used, packed.alias("others")), root)
        return left.select(*[F.col(c) if c in used else F.col(f"others.{others[c]}").alias(c) for c in docs.columns])
    return run_stage


@_keeping_columns
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality model, learnt from the labelled ones, rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


@_keeping_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages that an earlier document has; n_chars follows the text."""
    left = lines.remove_repeated_lines(docs).drop("removed_lines")
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


@_keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word runs, the one with the smallest doc_id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = sketches.link_texts(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    first = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


@_keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two sampled segmentations of every document, with the model that TOKENIZER_DIR holds."""
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.sample_segmentations(docs, vocabulary)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``, each written as Parquet and read again for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
