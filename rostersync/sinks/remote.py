"""Calling the partner's web service from the executors, one call per distinct key.

A request table ``(key, payload)`` is de-duplicated, spread over a fixed
number of partitions (which caps the number of concurrent connections), and
each partition calls ``transport`` for its rows inside ``mapInPandas``.  The
result is a response table ``(kind, key, http_status, body, error,
responded_at)``, the same shape as recorded answers, so every later decision
is a join.

Spark may recompute a stage or retry a task, which would repeat calls, so
:func:`call_once` writes the responses in small committed waves and re-reads
them, and on a re-run skips keys that already have a recorded response.
Delivery is at-least-once for a task that fails midway.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..sources.responses import usable
from .storage import path_exists

# transport(kind, key, payload) -> (http_status or None, body text or None, error text or None)
Transport = Callable[[str, str, "str | None"], "tuple[int | None, str | None, str | None]"]

RESPONSE_SCHEMA = "kind string, key string, http_status int, body string, error string, responded_at timestamp_ntz"


def call_partner(requests: DataFrame, kind: str, transport: Transport, partitions: int = 8) -> DataFrame:
    """Response table of calling ``transport`` once per distinct request key.

    ``requests`` has ``key`` and optionally ``payload``.  A transport that
    raises is recorded as a failed call with the exception text.
    """
    if "payload" not in requests.columns:
        requests = requests.withColumn("payload", F.lit(None).cast("string"))
    distinct = (requests.filter(F.col("key").isNotNull())
                .groupBy("key").agg(F.min("payload").alias("payload")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for key, payload in zip(pdf["key"], pdf["payload"]):
                try:
                    status, body, error = transport(kind, key, None if pd.isna(payload) else payload)
                except Exception as exc:  # a failed call is data, not a job failure
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((kind, key, status, body, error, _dt.datetime.now()))
            frame = pd.DataFrame(out, columns=["kind", "key", "http_status", "body", "error", "responded_at"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return distinct.repartition(partitions, "key").mapInPandas(run, RESPONSE_SCHEMA)


def call_once(spark: SparkSession, requests: DataFrame, kind: str, transport: Transport,
              store: str, partitions: int = 8, chunk: int = 500, retry: bool = False) -> DataFrame:
    """Call the partner for keys with no response stored under ``store`` yet, then read all back.

    ``store`` is a folder on shared storage holding this run's responses,
    partitioned by kind.  The requests go out in waves of about ``chunk``
    calls for each of the ``partitions`` connections, and each wave's answers
    are committed before the next begins.  A lost task thus repeats about
    ``chunk`` calls at most, a stopped job one wave, and a re-run calls only
    the missing keys; with ``retry`` also those that got no usable answer, so
    that a key may have several.
    """
    path = f"{store}/kind={kind}"
    answers = spark.read.schema(RESPONSE_SCHEMA.removeprefix("kind string, "))
    pending = requests.filter(F.col("key").isNotNull())
    if path_exists(spark, path):
        answered = answers.parquet(path).filter(usable()) if retry else answers.parquet(path)
        pending = pending.join(answered.select("key"), "key", "left_anti")
    # Written once: the requests of later waves must not change while earlier ones are sent.
    pending = materialize(pending, f"{kind}_requests")
    waves = max(1, -(-pending.count() // (partitions * chunk)))
    if waves > 1:
        wave = F.pmod(F.xxhash64("key"), F.lit(waves)).cast("int")
        pending = materialize(pending.withColumn("wave", wave).repartition("wave"), f"{kind}_waves", "wave")
    for number in range(waves):
        part = pending.filter(F.col("wave") == number).drop("wave") if waves > 1 else pending
        call_partner(part, kind, transport, partitions).drop("kind").write.mode("append").parquet(path)
    return answers.parquet(path).withColumn("kind", F.lit(kind)).select(
        "kind", "key", "http_status", "body", "error", "responded_at")
