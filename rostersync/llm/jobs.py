"""The text operators run over the tables of a folder: functions of (spark, root).

``root`` holds one Parquet table per name, for example ``<root>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, html, lines, pieces, quality, sharding, sketches, toxicity, vectors, whitening


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and keep flag of every embedding: cosine of 0.98 or more within a label."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four strongest components of their covariance, each scaled to unit variance."""
    return whitening.whiten(whitening.whole_numbers(_table(spark, root, "embeddings")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group and keep flag of every document: 85 % of three-word runs shared."""
    return sketches.link_texts(_table(spark, root, "documents"), shingle=3, percent=85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    return sharding.shard_by_size(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _with_held_out(scores: DataFrame, rule: str) -> DataFrame:
    return scores.select("doc_id", F.coalesce(F.expr(rule), F.lit(False)).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is.  A fifth of the ids, by hash, is held out from learning to measure the model on."""
    docs, held_out = _table(spark, root, "documents"), "crc32(cast(string(doc_id) as binary)) % 5 = 0"
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), f"not ({held_out})")
    return _with_held_out(toxicity.score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is.  A quarter of the ids, by hash, is held out from learning to measure the model on."""
    docs, held_out = _table(spark, root, "documents"), "crc32(cast(string(doc_id) as binary)) % 4 = 2"
    model = quality.fit_quality(docs, _table(spark, root, "labels"), f"not ({held_out})")
    return _with_held_out(quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that an earlier one has."""
    return lines.remove_repeated_lines(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_pages(_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    found = decontamination.find_leaks(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def sampled_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, each with the text that it decodes to.

    ``model`` is a SentencePiece model file, by default piece_bpe_32k.model in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = pieces.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.decode_segmentations(pieces.sample_segmentations(_table(spark, root, "documents"), vocabulary), vocabulary)
