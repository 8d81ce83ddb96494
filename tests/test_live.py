"""Live runs through the remote-call stage equal the runs over recorded answers.

The transport below is made up for the tests: it replays the recorded
partner answers instead of calling a real service.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalise
from rostersync import live
from rostersync.config import RunConfig
from rostersync.plans import departments, enrolment, presence
from rostersync.sinks.storage import latest_snapshot
from rostersync.sources.responses import distinct_responses, responses
from rostersync.sources.tables import TABLE_NAMES, Tables

CONFIG = RunConfig(run_ts=dt.datetime(2026, 1, 5, 8, 0, 0))
KINDS = ("postal", "member_lookup", "family_delivery", "dependent_delivery", "department_create",
         "department_lookup")


@pytest.fixture(scope="module")
def recorded(spark, data_dir):
    t = Tables.from_parquet(spark, os.path.join(data_dir, "sf0.01"))
    answers = {(r.kind, r.key): (r.http_status, r.body, r.error)
               for r in distinct_responses(t.partner_response, KINDS).collect()}
    return t, answers


def replay(answers):
    def transport(kind, key, payload):
        return answers.get((kind, key), (None, None, None))
    return transport


def rows(df, cols):
    return normalise(tuple(r) for r in df.select(*cols).collect())


def test_live_audit_equals_recorded(spark, recorded, scratch):
    t, answers = recorded
    live.audit_presence_live(spark, t, replay(answers), scratch, f"{scratch}/presence_log", CONFIG, partitions=4)
    got = spark.read.parquet(f"{scratch}/presence_log")
    cols = ["member_id", "cpf", "status", "http_status", "message"]
    assert rows(got, cols) == rows(presence.presence_log_rows(t, CONFIG), cols)
    stored = spark.read.parquet(f"{scratch}/answers/run_id=20260105T080000/kind=member_lookup")
    assert stored.count() == stored.select("key").distinct().count() == presence.distinct_lookup_keys(t).count()


def test_live_enrolment_equals_recorded(spark, recorded, scratch):
    t, answers = recorded
    out = live.enrol_live(spark, t, replay(answers), scratch, CONFIG, partitions=4)
    cols = ["member_id", "kind", "department", "cpf", "name", "status", "http_status", "message"]
    assert rows(out["delivery_log"], cols) == rows(enrolment.delivery_log_rows(t, CONFIG), cols)
    assert rows(out["family_documents"], ["family_id", "payload"]) == \
        rows(enrolment.family_document(t, CONFIG), ["family_id", "payload"])


def test_live_sync_equals_recorded(spark, recorded, scratch):
    t, answers = recorded
    totals = live.sync_departments_live(spark, t, replay(answers), scratch, CONFIG, partitions=4).collect()[0]
    want = departments.sync_totals(t).collect()[0]
    assert (totals.ok, totals.errors, totals.by_lookup) == (want.ok, want.errors, want.by_lookup)
    snap = spark.read.parquet(latest_snapshot(spark, f"{scratch}/department_map"))
    assert rows(snap, ["tax_id", "department_id"]) == \
        rows(departments.upsert_department_map(t), ["tax_id", "department_id"])
    looked = spark.read.parquet(f"{scratch}/answers/run_id=20260105T080000/kind=department_lookup")
    conflicts = departments.department_sync_decisions(t).filter("conflict").count()
    assert looked.count() == conflicts


def test_live_verify_equals_recorded(spark, recorded, scratch):
    t, answers = recorded
    summary = live.verify_departments_live(spark, t, replay(answers), scratch, CONFIG, partitions=4)
    assert tuple(summary.collect()[0]) == tuple(departments.reconciliation_summary(t).collect()[0])
    detail = spark.read.json(f"{scratch}/reconciliation/detail")
    assert detail.count() == departments.verify_departments(t).filter(F.col("class") != "OK").count()


def test_live_key_list_and_preview_equal_recorded(spark, recorded, scratch):
    t, answers = recorded
    lines = live.audit_key_list_live(spark, t, replay(answers), scratch, f"{scratch}/report", CONFIG, partitions=4)
    assert rows(lines, ["position", "line"]) == rows(presence.audit_key_list(t), ["position", "line"])
    documents = live.preview_live(spark, t, replay(answers), scratch, CONFIG, partitions=4)
    assert rows(documents, ["family_id", "payload"]) == rows(enrolment.preview_families(t, CONFIG), ["family_id", "payload"])


def test_only_due_lookups_are_asked_and_failed_ones_again(spark, tables_of, scratch):
    answered, failed = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    given = tables_of(cpf_list=[dict(position=n, cpf=c) for n, c in enumerate(("111", "222", "333", "444"))],
                      partner_response=[dict(kind="member_lookup", key="111", http_status=404, responded_at=answered),
                                        dict(kind="member_lookup", key="111", http_status=None, responded_at=failed),
                                        dict(kind="member_lookup", key="222", http_status=503, responded_at=failed)])
    for name in TABLE_NAMES:
        given.table(name).write.parquet(f"{scratch}/{name}.parquet")

    def ask(day, down):
        def transport(kind, key, payload):
            return (None, None, "down") if key == down else (200, f'["{key} on day {day}"]', None)
        rows = live.ask_due_lookups(spark, Tables.from_parquet(spark, scratch), transport, scratch, CONFIG.with_(run_ts=dt.datetime(2026, 1, day)), 2)
        return [tuple(r) for r in rows.collect()]
    assert ask(5, down="333") == [("member_lookup", 3, 2)]
    assert ask(6, down=None) == [("member_lookup", 1, 1)]
    assert ask(7, down=None) == []
    answers = responses(Tables.from_parquet(spark, scratch), "member_lookup", http_status=F.col("http_status"), body=F.col("body")).collect()
    assert {r.key: (r.http_status, r.body) for r in answers} == {
        "111": (404, None), "222": (200, '["222 on day 5"]'), "333": (200, '["333 on day 6"]'), "444": (200, '["444 on day 5"]')}
