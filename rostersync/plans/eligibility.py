"""Which members may be enrolled, and reports on the ones waiting.

A member is eligible when it is active, holds a live dental add-on, belongs
to a contract whose employer is mapped to a partner department, and has not
been found by a presence check.  The plan is laid out so that every join on
``member_id`` shares one hash partitioning of the member table (add-ons are
aggregated to one row per member before joining, and the found-member
exclusion is an anti-join on the same key), and the employer side is
reduced to one row per contract before it meets the members.  A contract
holding a large share of all members is then a one-to-many join that
adaptive execution either broadcasts (when the contract side is measured
small) or splits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, RunConfig
from ..functions.cleaning import blank_null, digits, has_digit
from ..operators.materialize import materialize
from ..operators.relational import anti_join_not_in
from ..sources.tables import Tables
from .departments import (company_department_matches, department_sync_decisions, pending_departments,
                          qualifying_contracts)

FOUND = "ENCONTRADO"
NOT_FOUND = "NAO_ENCONTRADO"
ERROR = "ERRO"

ELIGIBLE_COLUMNS = ["member_id", "holder_id", "contract_id", "company_id", "cpf", "name",
                    "member_type", "department_id", "addon_started_at"]


def _day(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value.replace(hour=0, minute=0, second=0, microsecond=0)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def live_dental_addons(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Add-on rows of a dental product with no cancellation date (a future one also excludes)."""
    return t.member_addon.filter(F.col("product_id").isin(*config.dental_products)
                                 & F.col("cancelled_at").isNull())


def live_addons(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Distinct live dental subscriptions with the number of identical source rows."""
    return (live_dental_addons(t, config)
            .groupBy("member_id", "product_id", "started_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def member_companies(t: Tables) -> DataFrame:
    """Each member with its contract and employer; members missing either are dropped."""
    contract = t.contract.select("contract_id", "company_id", blank_null("nature").alias("nature"))
    company = t.company.select("company_id", blank_null("cnpj").alias("cnpj"),
                               blank_null("caepf").alias("caepf"))
    return (t.plan_member.select("member_id", "contract_id")
            .join(contract, "contract_id").join(company, "company_id")
            .select("member_id", "contract_id", "company_id", "nature", "cnpj", "caepf"))


def active_holders(t: Tables) -> DataFrame:
    """Active members typed as holders: the pool a family's missing holder is taken from."""
    return (t.plan_member.filter((F.col("status") == "A") & (F.col("member_type") == "T"))
            .select("member_id", "contract_id", "person_id", "holder_id",
                    blank_null("cpf").alias("cpf")))


def members_ever_found(t: Tables) -> DataFrame:
    """Members the presence audit has ever found; a null member id forms its own row."""
    return (t.presence_log.filter(F.col("status") == FOUND)
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("found_checks"), F.min("checked_at").alias("first_found_at")))


def mapped_companies(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """(company_id, department_id) of the employers that are mapped, one row each."""
    companies = t.company.select("company_id", blank_null("cnpj").alias("cnpj"),
                                 blank_null("caepf").alias("caepf"))
    return company_department_matches(companies, t.department_map, config.match_caepf).select("company_id", "department_id")


def mapped_contracts(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """(contract_id, company_id, department_id) for contracts whose employer is mapped."""
    return t.contract.select("contract_id", "company_id").join(mapped_companies(t, config), "company_id")


def eligible_member_rows(t: Tables, config: RunConfig = DEFAULT,
                         member_ids: DataFrame | None = None, later: DataFrame | None = None) -> DataFrame:
    """Eligible members with every plan_member column, the employer and department.

    ``config.variant`` decides whether the employer may match by CAEPF and
    whether members found by a presence check are excluded.  ``member_ids``
    (a one-column DataFrame) restricts the run to chosen members.  ``later``
    is this result under a later mapping, when a caller already holds it: a
    mapping never loses a tax id, so only the employers are matched again.
    """
    if later is not None:
        return later.drop("department_id").join(mapped_companies(t, config), "company_id")
    members = t.plan_member.filter(F.col("status") == "A")
    if member_ids is not None:
        chosen = member_ids.select(F.col(member_ids.columns[0]).cast("bigint").alias("member_id")).distinct()
        members = members.join(chosen, "member_id", "left_semi")
    addons = (live_dental_addons(t, config).groupBy("member_id")
              .agg(F.max("started_at").alias("addon_started_at")))
    df = members.join(addons, "member_id")
    if config.exclude_found:
        df = anti_join_not_in(df, "member_id", t.presence_log.filter(F.col("status") == FOUND), "member_id")
    return df.join(mapped_contracts(t, config), "contract_id")


def eligible_members(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """One row per member that the enrolment run may send."""
    return eligible_member_rows(t, config).select(*ELIGIBLE_COLUMNS)


def family_id_of(holder_id: str = "holder_id", member_id: str = "member_id"):
    """Family key: the holder id when set and not 0, else the member's own id."""
    h = F.col(holder_id)
    return F.when(h.isNotNull() & (h != 0), h).otherwise(F.col(member_id))


def eligible_since(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """(member_id, eligible_since): earliest recorded_at of a member's live dental add-on rows."""
    return (live_dental_addons(t, config).groupBy("member_id")
            .agg(F.min("recorded_at").alias("eligible_since")))


# Upper bounds (whole days from start to arrival) of the lag buckets of addon_arrival_lag.
ARRIVAL_LAG_BUCKETS = (("within_1_day", 1), ("within_7_days", 7), ("within_30_days", 30),
                       ("within_90_days", 90), ("within_365_days", 365))


def addon_arrival_lag(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Per month of arrival, dental add-on rows by how many whole days after their start they arrived.

    The daily run picks members by the day their add-on row was recorded, so
    a row recorded long after its start is enrolled late; these counts show
    how far back a run must look to catch most of them.  The lag is the
    whole days from ``started_at`` to ``recorded_at``; rows without a start
    are counted apart, and rows recorded before their start (future-dated
    subscriptions) too.  Every row counts, copies included, since each
    reached the system.  One partial aggregate per month.
    """
    rows = t.member_addon.filter(F.col("product_id").isin(*config.dental_products))
    lag = F.datediff(F.to_date("recorded_at"), F.to_date("started_at"))
    counts = [F.count(F.lit(1)).alias("rows"),
              F.count_if(F.col("started_at").isNull()).alias("no_start"),
              F.count_if(lag < 0).alias("before_start")]
    low = 0
    for name, high in ARRIVAL_LAG_BUCKETS:
        counts.append(F.count_if((lag >= low) & (lag <= high)).alias(name))
        low = high + 1
    counts += [F.count_if(lag >= low).alias("later"), F.max(lag).alias("max_lag_days")]
    return (rows.groupBy(F.date_format("recorded_at", "yyyy-MM").alias("recorded_month"))
            .agg(*counts))


def daily_enrolment_candidates(t: Tables, config: RunConfig = DEFAULT,
                               run_day="2025-06-02") -> DataFrame:
    """Eligible members whose first live dental add-on was recorded the day before ``run_day``."""
    day = _day(run_day)
    start, end = day - _dt.timedelta(days=1), day
    since = eligible_since(t, config).filter(
        (F.col("eligible_since") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("eligible_since") < F.lit(end).cast("timestamp_ntz")))
    return (eligible_members(t, config).join(since, "member_id")
            .select("member_id", family_id_of().alias("family_id"), "eligible_since"))


def enrolment_days(t: Tables, config: RunConfig, days: list[_dt.date]) -> DataFrame:
    """Eligible member rows with the one of ``days`` they are enrolled on: the day after their first live dental add-on was recorded."""
    due = (eligible_since(t, config).select("member_id", F.date_add(F.to_date("eligible_since"), 1).alias("run_day"))
           .filter(F.col("run_day").isin(days)))
    return eligible_member_rows(t, config).join(due, "member_id")


def addons_on_day(t: Tables, day="2024-03-15") -> DataFrame:
    """Add-on subscriptions started on one calendar day, exact repeats counted once."""
    start = _day(day)
    end = start + _dt.timedelta(days=1)
    return (t.member_addon
            .filter((F.col("started_at") >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col("started_at") < F.lit(end).cast("timestamp_ntz")))
            .groupBy("member_id", "product_id", "started_at", "cancelled_at")
            .agg(F.count(F.lit(1)).alias("copies")))


def product_catalogue(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Dental products with their live subscription rows and distinct members."""
    usage = (live_dental_addons(t, config).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("live"), F.countDistinct("member_id").alias("members")))
    products = t.addon_product.filter(F.col("product_id").isin(*config.dental_products))
    return (products.join(usage, "product_id", "left")
            .select("product_id", F.trim("name").alias("name"), "fee",
                    F.coalesce("live", F.lit(0)).alias("live"),
                    F.coalesce("members", F.lit(0)).alias("members")))


def list_keys(t: Tables) -> DataFrame:
    """Digits-only keys of the supplied taxpayer-number list, with how many list rows carry each."""
    return (t.cpf_list.filter(has_digit("cpf")).groupBy(digits("cpf").alias("key"))
            .agg(F.count(F.lit(1)).alias("list_hits")))


def members_by_key(t: Tables) -> DataFrame:
    """Members whose taxpayer number is in the supplied list, any status."""
    members = t.plan_member.filter(has_digit("cpf")).select("member_id", digits("cpf").alias("key"), "status")
    return (members.join(list_keys(t), "key")
            .select("member_id", F.col("key").alias("cpf"), "status", "list_hits"))


def orphan_addons(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Add-on rows that refer to no known member, summarised per member id."""
    live = F.col("product_id").isin(*config.dental_products) & F.col("cancelled_at").isNull()
    return (t.member_addon.join(t.plan_member.select("member_id"), "member_id", "left_anti")
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("product_id").alias("products"),
                 F.count_if(live).alias("live_dental"), F.max("recorded_at").alias("last_recorded_at")))


def _subscribed_active_members(t: Tables, config: RunConfig) -> DataFrame:
    holders = live_dental_addons(t, config).select("member_id")
    return t.plan_member.filter(F.col("status") == "A").join(holders, "member_id", "left_semi")


def members_waiting_on_department(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Active subscribed members whose employer has no department mapping, per employer tax id."""
    companies = t.company.select("company_id", blank_null("cnpj").alias("cnpj"),
                                 blank_null("caepf").alias("caepf"))
    mapped = company_department_matches(companies, t.department_map, True).select("company_id")
    unmapped = companies.join(mapped, "company_id", "left_anti")
    contracts = t.contract.select("contract_id", "company_id").join(unmapped, "company_id")
    return (_subscribed_active_members(t, config).select("member_id", "contract_id")
            .join(contracts, "contract_id")
            .groupBy(F.coalesce("cnpj", "caepf").alias("tax_id"))
            .agg(F.count(F.lit(1)).alias("members"), F.countDistinct("company_id").alias("companies")))


def department_sync_backlog(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Pending employer tax ids that the recorded sync left without a department id.

    One row per tax id of :func:`pending_departments` whose sync outcome is an
    error, or that was skipped because it has no digit to send.  Each carries
    how long its employees have been waiting (the earliest enrolment among the
    members of its employer-plan contracts, and the whole days from that to the
    run date), how many active members with a live dental add-on it blocks, and
    the partner's last answer (status, message, time), so that the employers
    that keep failing can be chased.  Members are first narrowed to the
    contracts of pending tax ids; counts and dates are then partial aggregates
    per contract before they meet the per-tax-id side, so a contract holding a
    large share of all members costs one small row per task.
    """
    # Read three times below; written once so the employer tables are not re-joined each time.
    pending = materialize(pending_departments(t), "pending_departments")
    decided = department_sync_decisions(t, pending, record=True).select(
        "tax_id", "outcome", "http_status", "message", "answered_at")
    open_ids = (pending.join(decided, "tax_id", "left")
                .filter(F.col("outcome").isNull() | (F.col("outcome") != "success"))
                .select("tax_id", "name", "is_caepf",
                        F.coalesce("outcome", F.lit("skipped")).alias("outcome"),
                        "http_status", "message", "answered_at"))
    contracts = qualifying_contracts(t).join(pending.select("tax_id"), "tax_id", "left_semi")
    live = live_dental_addons(t, config).select("member_id").distinct().withColumn("_live", F.lit(1))
    members = (t.plan_member.select("member_id", "contract_id", "enrolled_at", "status")
               .join(contracts.select("contract_id"), "contract_id", "left_semi"))
    per_contract = (members.join(live, "member_id", "left")
                    .groupBy("contract_id")
                    .agg(F.min("enrolled_at").alias("waiting_since"),
                         F.count_if((F.col("status") == "A") & F.col("_live").isNotNull())
                          .alias("blocked_members")))
    per_tax = (contracts.join(per_contract, "contract_id", "left")
               .groupBy("tax_id")
               .agg(F.min("waiting_since").alias("waiting_since"),
                    F.coalesce(F.sum("blocked_members"), F.lit(0)).alias("blocked_members")))
    run_day = F.lit(config.run_ts.date())
    return (open_ids.join(per_tax, "tax_id", "left")
            .select("tax_id", "name", "is_caepf", "outcome", "http_status", "message", "answered_at",
                    "waiting_since",
                    F.datediff(run_day, F.to_date("waiting_since")).alias("waiting_days"),
                    F.coalesce("blocked_members", F.lit(0)).cast("bigint").alias("blocked_members")))


def presence_by_member(t: Tables) -> DataFrame:
    """Per member: whether ever found, the latest check (by checked_at, then log_id) and the check count."""
    latest = F.max(F.struct("checked_at", "log_id", "status", "http_status")).alias("latest")
    return (t.presence_log.filter(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(latest, F.max(F.col("status") == FOUND).alias("ever_found"),
                 F.count(F.lit(1)).alias("checks")))


def latest_presence_status(t: Tables) -> DataFrame:
    """Each member's most recent presence check, whatever order the log rows arrived in."""
    return presence_by_member(t).select(
        "member_id", "latest.status", "latest.http_status", "latest.checked_at", "latest.log_id",
        "ever_found", "checks")


def audit_coverage(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Per contract: subscribed active members found, not found, failed on or never checked."""
    p = presence_by_member(t).select("member_id", "ever_found", F.col("latest.status").alias("last_status"))
    m = _subscribed_active_members(t, config).select("member_id", "contract_id").join(p, "member_id", "left")
    found = F.coalesce("ever_found", F.lit(False))
    return m.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(found).alias("found"),
        F.count_if(~found & (F.col("last_status") == NOT_FOUND)).alias("not_found"),
        F.count_if(~found & (F.col("last_status") == ERROR)).alias("errors"),
        F.count_if(F.col("ever_found").isNull()).alias("unchecked"))


def presence_not_found_index(t: Tables) -> DataFrame:
    """Member ids ever logged as not found, per taxpayer number compared as a number."""
    log = t.presence_log.filter((F.col("status") == NOT_FOUND) & F.col("member_id").isNotNull()
                                & F.col("cpf").rlike(r"^[0-9]+\z"))
    return (log.groupBy(F.col("cpf").try_cast("bigint").alias("cpf_number"), "member_id")
            .agg(F.count(F.lit(1)).alias("checks")))


def enrolment_backlog(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Per employer: eligible members, their families, and members lacking a department id."""
    e = eligible_members(t, config)
    return e.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.countDistinct(family_id_of()).alias("families"),
        F.count_if(F.col("department_id").isNull()).alias("without_department"))


def lookup_key_estimate(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Approximate number of distinct partner lookups of an audit run (HyperLogLog++), and exact members."""
    e = eligible_members(t, config).filter(has_digit("cpf"))
    return e.agg(F.approx_count_distinct(digits("cpf"), 0.01).cast("double").alias("keys"),
                 F.count(F.lit(1)).alias("members"))


def reenrolled_members(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """People enrolled under more than one member id with the same taxpayer number.

    One row per (person_id, cleaned cpf) held by two or more member rows, with
    how many of them are active and how many the live run would send; a count
    above one means the partner would receive the same person twice.
    """
    elig = eligible_members(t, config).select("member_id", F.lit(True).alias("_eligible"))
    m = (t.plan_member.filter(has_digit("cpf"))
         .select("member_id", "person_id", digits("cpf").alias("cpf"), "status")
         .join(elig, "member_id", "left"))
    return (m.groupBy("person_id", "cpf")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.min("member_id").alias("first_member_id"), F.max("member_id").alias("last_member_id"),
                 F.count_if(F.col("status") == "A").alias("active"),
                 F.count_if(F.coalesce("_eligible", F.lit(False))).alias("eligible"))
            .filter(F.col("members") > 1))
