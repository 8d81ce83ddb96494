"""Jobs repeated over the folder they read from and write to, also after a stop between writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import normalise
from rostersync.config import RunConfig
from rostersync.plans import departments, eligibility
from rostersync.sources.tables import TABLE_NAMES, Tables

CONFIG = RunConfig(run_ts=dt.datetime(2026, 1, 5, 8, 0, 0))
NEXT = CONFIG.with_(run_ts=dt.datetime(2026, 1, 6, 8, 0, 0))
WRITES = ("write_snapshot", "append_run", "write_json_lines")


@pytest.fixture()
def folder(spark, data_dir, scratch):
    """A copy of the tables that jobs may write into."""
    source = Tables.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    for name in TABLE_NAMES:
        source.table(name).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def on_record(spark, folder):
    """Everything that later runs and readers find in the folder, but for the ids of log rows."""
    t = Tables.from_parquet(spark, folder)
    frames = [t.department_map, t.presence_log.drop("log_id")]
    assert t.presence_log.count() == t.presence_log.select("log_id").distinct().count()
    for name in ("department_outcomes", "payloads", "repair/summary", "repair/detail"):
        if os.path.isdir(f"{folder}/{name}"):
            frames.append(spark.read.json(f"{folder}/{name}"))
    if os.path.isdir(f"{folder}/delivery_log"):
        frames.append(spark.read.parquet(f"{folder}/delivery_log").drop("log_id"))
    return [normalise(tuple(r) for r in f.select(sorted(f.columns)).collect()) for f in frames]


def test_what_a_sync_decided_and_who_is_eligible_later_can_be_reused(tables_of):
    company = [{"company_id": 1, "cnpj": "11", "status": "A"}, {"company_id": 2, "cnpj": "22", "caepf": "23", "status": "A"},
               {"company_id": 3, "cnpj": "33", "status": "A"}, {"company_id": 4, "cnpj": "", "status": None}]
    answer = {"kind": "department_create", "http_status": 201, "responded_at": dt.datetime(2026, 1, 1)}
    t = tables_of(
        company=company, contract=[{"contract_id": c, "company_id": c, "nature": "3"} for c in (1, 2, 3, 4)] + [{"contract_id": 5}],
        plan_member=[{"member_id": m, "contract_id": m % 6, "person_id": m, "status": "A"} for m in range(12)],
        member_addon=[{"member_id": m, "product_id": 301000101} for m in (*range(12), 1, 2)], presence_log=[],
        department_map=[{"tax_id": "11", "department_id": 7}, {"tax_id": "11"}, {"tax_id": "23", "department_id": 8}, {"tax_id": None, "department_id": 9}],
        partner_response=[{**answer, "key": "22", "body": '{"depid": 5}'}, {**answer, "key": "33", "body": '{"depid": 6}'}, {**answer, "key": "33", "body": "none"}])
    decided = departments.department_sync_decisions(t, record=True)
    after = departments.upsert_department_map(t, decided)

    def rows(frame):
        return normalise(tuple(r) for r in frame.collect())
    assert rows(after) == rows(departments.upsert_department_map(t))
    assert rows(departments.department_outcomes(t, decided=decided)) == rows(departments.department_outcomes(t))
    later = eligibility.eligible_member_rows(t.replace(department_map=after))
    before, whole = eligibility.eligible_member_rows(t, later=later), eligibility.eligible_member_rows(t)
    assert rows(before.select(whole.columns)) == rows(whole)
    assert later.count() > before.count() > 0
