"""Laws the jobs must keep whatever the data: order, partitioning, idempotence, coverage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise
from rostersync.plans import departments, eligibility, families, presence
from rostersync.sources.tables import TABLE_NAMES, Tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(spark, data_dir, request):
    """The tables with nulls and repeats, and a scale where the live selection is not empty."""
    return Tables.from_parquet(spark, os.path.join(data_dir, request.param))


def _shuffled(t: Tables) -> Tables:
    """The same tables with rows in another order and spread over other partitions."""
    frames = {n: t.table(n).repartition(5, F.rand(7)).sortWithinPartitions(F.rand(3)) for n in TABLE_NAMES}
    return t.replace(**frames)


@pytest.mark.parametrize("job", [
    departments.pending_departments, departments.company_department, departments.verify_departments,
    eligibility.eligible_members, families.group_families, families.family_holders, families.best_contact,
    families.member_address, presence.audit_presence, eligibility.latest_presence_status,
])
def test_result_ignores_row_order_and_partitioning(odd, job):
    a = normalise(tuple(r) for r in job(odd).collect())
    b = normalise(tuple(r) for r in job(_shuffled(odd)).collect())
    assert a == b


def test_upsert_is_idempotent(odd):
    once = departments.upsert_department_map(odd)
    twice = departments.upsert_mapping(once, departments.sync_changes(odd))
    assert normalise(tuple(r) for r in once.collect()) == normalise(tuple(r) for r in twice.collect())


def test_second_repair_changes_nothing(odd):
    repaired = departments.update_department_ids(odd)
    again = odd.replace(department_map=repaired)
    assert departments.repair_changes(again).count() == 0
    assert normalise(tuple(r) for r in departments.update_department_ids(again).collect()) == \
        normalise(tuple(r) for r in repaired.collect())


def test_insert_missing_is_idempotent_and_clears_pending(odd):
    once = departments.insert_missing_mappings(odd)
    t2 = odd.replace(department_map=once)
    assert departments.pending_departments(t2).count() == 0
    assert departments.insert_missing_mappings(t2).count() == once.count()


def test_every_eligible_member_is_in_exactly_one_family(odd):
    elig = eligibility.eligible_members(odd)
    fams = families.group_families(odd)
    exploded = fams.select(F.explode("member_ids").alias("member_id"))
    assert exploded.count() == elig.count() == exploded.distinct().count()
    assert exploded.join(elig, "member_id", "left_anti").count() == 0
    holders = families.family_holders(odd)
    assert holders.count() == fams.count()


def test_audit_log_ids_continue_the_sequence(odd):
    m = odd.presence_log.agg(F.max("log_id")).collect()[0][0]
    ids = presence.assign_log_ids(odd)
    n = ids.count()
    got = sorted(r.log_id for r in ids.collect())
    assert got == list(range(m + 1, m + n + 1))
    again = sorted(r.log_id for r in presence.assign_log_ids(odd).collect())
    assert again == got


def test_lookup_estimate_is_within_five_percent(odd):
    est = eligibility.lookup_key_estimate(odd).collect()[0]
    exact = presence.distinct_lookup_keys(odd).count()
    assert abs(est.keys - exact) <= 0.05 * exact
    assert est.members == eligibility.eligible_members(odd).filter(F.col("cpf").rlike("[0-9]")).count()


def test_backlog_and_coverage_laws(odd):
    backlog = eligibility.enrolment_backlog(odd)
    total = backlog.agg(F.sum("members")).collect()[0][0] or 0
    assert total == eligibility.eligible_members(odd).count()
    assert backlog.filter(F.col("families") > F.col("members")).count() == 0
    cov = eligibility.audit_coverage(odd)
    assert cov.filter(F.col("found") + F.col("not_found") + F.col("errors") + F.col("unchecked")
                      != F.col("members")).count() == 0


def test_daily_candidates_partition_the_eligible_members(odd):
    since = eligibility.eligible_since(odd).join(eligibility.eligible_members(odd).select("member_id"), "member_id")
    days = [r[0] for r in since.select(F.to_date("eligible_since")).distinct().limit(3).collect()]
    import datetime as dt
    for d in days:
        run_day = d + dt.timedelta(days=1)
        got = {r.member_id for r in eligibility.daily_enrolment_candidates(odd, run_day=run_day).collect()}
        want = {r.member_id for r in since.filter(F.to_date("eligible_since") == F.lit(d)).collect()}
        assert got == want
