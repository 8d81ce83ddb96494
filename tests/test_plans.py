"""Physical-plan checks: no Cartesian products, no Python in the hot path, pushdown and pruning."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rostersync import jobs
from rostersync.plans import enrolment, history
from rostersync.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [n for n in ("pending_departments", "eligible_members", "family_holders", "family_document",
                    "delivery_log_rows", "audit_presence", "verify_departments", "repair_departments",
                    "sync_departments", "audit_coverage", "members_waiting_on_department", "postal_address_lookup")]


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_product_or_python_stage(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = jobs.eligible_members(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "plan_member" in line]
    assert scans, plan
    assert any("PushedFilters: [IsNotNull(status), EqualTo(status,A)" in s for s in scans)
    assert all("mother_name" not in s for s in scans)
    addon_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "member_addon" in line]
    assert any("IsNull(cancelled_at)" in s and "In(product_id" in s for s in addon_scans)


def test_found_member_guard_is_a_scalar_subquery(spark, data_dir):
    df = jobs.eligible_members(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "Subquery" in plan and "isnull" in plan.lower()


def test_documents_read_the_member_table_once(spark, data_dir, monkeypatch):
    f = enrolment.enrolment_frames(Tables.from_parquet(spark, os.path.join(data_dir, "sf0.001")))
    reads, table = [], Tables.table
    monkeypatch.setattr(Tables, "table", lambda self, name: reads.append(name) or table(self, name))
    docs = enrolment.family_documents(f)
    assert reads.count("plan_member") == 1
    assert docs.count() == f.holders.filter("holder_member_id IS NOT NULL").count() > 0
    assert f.holders.filter("source = 'backfilled'").count() > 0


def shuffled_rows(node) -> int:
    """How many rows the shuffles of an executed plan wrote."""
    written, children = node.metrics().get("shuffleRecordsWritten"), node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_headcount_shuffles_changes_not_every_month(spark, tables_of):
    def addon(member: int, start: str, end: str | None = None, product: int = 301000101) -> dict:
        return {"member_id": member, "product_id": product, "started_at": start and dt.datetime.fromisoformat(start),
                "cancelled_at": end and dt.datetime.fromisoformat(end)}
    t = tables_of(
        contract=[{"contract_id": 1, "company_id": 1}, {"contract_id": 2, "company_id": None}],
        plan_member=[{"member_id": m, "contract_id": 1} for m in (1, 2, 3)] + [{"member_id": 4, "contract_id": 2}, {"member_id": 5}],
        member_addon=[addon(1, "2000-01-15"), addon(1, "2000-01-15"), addon(1, "2010-03-01", "2011-01-01"),  # repeated and overlapping
                      addon(2, "2025-03-10", "2025-05-01"), addon(2, "2025-08-31", "2025-09-01"), addon(2, "2025-10-02", "2025-10-30"),
                      addon(3, "2025-12-31"), addon(3, "2026-01-01"), addon(3, None), addon(3, "2001-01-01", product=1),
                      addon(4, "2025-11-01", "2025-12-01"), addon(5, "2020-01-01"), addon(6, "2020-01-01")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = history.monthly_headcount(t)
        rows = {(r.company_id, r.month.isoformat()[:7]): (r.covered, r.joined, r.left_plan) for r in df.collect()}
        assert 0 < shuffled_rows(df._jdf.queryExecution().executedPlan()) < 60
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    changes = {"2000-01": (1, 1, 0), "2025-03": (2, 1, 0), "2025-04": (2, 0, 0), "2025-05": (1, 0, 1), "2025-08": (2, 1, 0), "2025-09": (1, 0, 1), "2025-12": (2, 1, 0)}
    months = [f"{y}-{m:02}" for y in range(2000, 2026) for m in range(1, 13)]
    assert rows == {(1, m): changes.get(m, (1, 0, 0)) for m in months} | {(None, "2025-11"): (1, 1, 0), (None, "2025-12"): (0, 0, 1)}
