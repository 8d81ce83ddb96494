"""Written outputs read back equal, remote calls happen once per key, and the stream resumes."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from rostersync.config import RunConfig
from rostersync.plans import  enrolment, history
from rostersync.sinks.remote import call_once, call_partner
from rostersync.sinks.storage import latest_snapshot, write_snapshot
from rostersync.sources.tables import Tables

CONFIG = RunConfig(run_ts=dt.datetime(2026, 1, 5, 8, 0, 0))


def _t(spark, data_dir, scale="sf0.001"):
    return Tables.from_parquet(spark, os.path.join(data_dir, scale))


def test_snapshots_switch_readers_and_never_overwrite(spark, scratch):
    base = f"{scratch}/mapping"
    a = spark.createDataFrame([("1", 1)], "tax_id string, department_id bigint")
    b = spark.createDataFrame([("1", 2)], "tax_id string, department_id bigint")
    write_snapshot(a, base, "20260101T000000-a")
    write_snapshot(b, base, "20260102T000000-b")
    latest = latest_snapshot(spark, base)
    assert latest.endswith("20260102T000000-b")
    assert [tuple(r) for r in spark.read.parquet(latest).collect()] == [("1", 2)]
    try:
        write_snapshot(a, base, "20260102T000000-b")
        raise AssertionError("overwrote an existing snapshot")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)


def test_partner_is_called_once_per_distinct_key(spark, scratch):
    requests = spark.createDataFrame([("a", "{}"), ("a", "{}"), ("b", None), (None, None)],
                                     "key string, payload string")

    def transport(kind, key, payload):
        if key == "b":
            raise TimeoutError("made-up timeout for the test")
        return 200, json.dumps({"key": key}), None

    out = call_partner(requests, "member_lookup", transport, partitions=2).collect()
    assert sorted((r.key, r.http_status) for r in out) == [("a", 200), ("b", None)]
    assert [r.error for r in out if r.key == "b"][0].startswith("TimeoutError")
    store = f"{scratch}/responses"
    first = call_once(spark, requests, "member_lookup", transport, store).count()
    second = call_once(spark, requests, "member_lookup", transport, store).count()
    assert first == second == 2


def test_stopped_calls_repeat_one_wave_at_most(spark, scratch):
    requests = spark.range(60).select(F.col("id").cast("string").alias("key"))
    log = f"{scratch}/calls"
    os.makedirs(log)

    def transport(kind, key, payload):
        if len(os.listdir(log)) == 35:  # made up for the test: the task dies once, midway
            open(f"{log}/stopped", "w").close()
            raise SystemExit("stopped")
        open(f"{log}/{key}-{time.time_ns()}", "w").close()
        return 200, "{}", None

    with pytest.raises(Exception, match="stopped|SystemExit|crashed|exited"):
        call_once(spark, requests, "member_lookup", transport, f"{scratch}/answers", partitions=1, chunk=10)
    answers = call_once(spark, requests, "member_lookup", transport, f"{scratch}/answers", partitions=1, chunk=10)
    assert answers.count() == answers.select("key").distinct().count() == 60
    wave = requests.groupBy(F.pmod(F.xxhash64("key"), F.lit(6))).count().agg(F.max("count")).first()[0]
    assert 60 <= len(os.listdir(log)) - 1 <= 60 + wave


@pytest.mark.parametrize("variant", ["preview", "legacy"])
def test_documents_carry_the_holders_dates(spark, data_dir, variant):
    t = Tables.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    members = enrolment.selected_members(t) if variant == "legacy" else None
    f = enrolment.enrolment_frames(t, CONFIG.with_(variant=variant), members)
    dates = {r["family_id"]: r for r in history.holder_document_dates(t, CONFIG).filter(F.col("variant") == variant).collect()}
    starts = dict(f.rows.select("member_id", "addon_started_at").collect())
    any_start = dict(t.member_addon.groupBy("member_id").agg(F.max("started_at")).collect())
    documents = enrolment.family_documents(f).collect()
    assert len(documents) == len(dates) > 0
    for r in documents:
        party, row = r["document"]["responsavelFinanceiro"], dates[r["family_id"]]
        holder, run = r["holder_member_id"], CONFIG.run_ts
        if r["source"] == "backfilled":
            at = any_start.get(holder) or (run if variant == "preview" else None)
        else:
            at = starts[holder] if variant == "preview" else run
        want = at and at.strftime("%Y-%m-%d")
        assert party["dataApresentacao"] == party["dataAssinaturaContrato"] == row["signed_on"] == want
        if r["source"] == "backfilled":
            assert r["document"]["dependente"][0]["MMYYYY1Pagamento"] == row["first_payment"]
