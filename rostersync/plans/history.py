"""Reports over the logs that past runs left: deliveries, presence checks and add-on history.

Both logs may hold a row twice and out of order, so the reports count runs,
members and times, never rows or log ids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, RunConfig
from ..functions.cleaning import digits
from ..sources.responses import DEPARTMENT_LOOKUP, MEMBER_LOOKUP, POSTAL, usable
from ..sources.tables import Tables
from .documents import holder_addon_starts
from .eligibility import eligible_member_rows, live_dental_addons
from .enrolment import DEPENDENT_KIND, FAMILY_KIND, enrolment_frames, selected_members

DELIVERED, REJECTED = ("OK_VIDA", "OK_DEP"), ("ERRO_VIDA", "ERRO_DEP")
FOUND, NOT_FOUND = "ENCONTRADO", "NAO_ENCONTRADO"


def _delivered():
    return F.coalesce(F.col("status").isin(*DELIVERED), F.lit(False))


def family_delivery_history(t: Tables) -> DataFrame:
    """Each family's delivery attempts over all runs, with its first success and the failures since the last one."""
    log = t.delivery_log
    attempts = (log.filter(F.col("kind") == FAMILY_KIND).groupBy("family_id", "run_at")
                .agg(F.max(F.coalesce(F.col("status") == "OK_VIDA", F.lit(False))).alias("ok")))
    # One entry per run at most, so the list of failures stays short.
    families = attempts.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"),
        F.min("run_at").alias("first_attempt_at"), F.max("run_at").alias("last_attempt_at"),
        F.min(F.when(F.col("ok"), F.col("run_at"))).alias("first_success_at"),
        F.max(F.when(F.col("ok"), F.col("run_at"))).alias("_last_success"),
        F.collect_list(F.when(~F.col("ok"), F.col("run_at"))).alias("_failed"))
    dependents = log.groupBy("family_id").agg(F.count_distinct(F.when(
        (F.col("kind") == DEPENDENT_KIND) & (F.col("status") == "OK_DEP"), F.col("member_id"))).alias("dependents_delivered"))
    since = F.size(F.filter("_failed", lambda at: F.col("_last_success").isNull() | (at > F.col("_last_success"))))
    return dependents.join(families, "family_id", "left").select(
        "family_id", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        "first_attempt_at", "last_attempt_at", "first_success_at",
        F.when(F.col("_failed").isNull(), 0).otherwise(since).cast("bigint").alias("failing_runs"), "dependents_delivered")


def delivery_confirmation(t: Tables) -> DataFrame:
    """Whether later presence checks found the members whose delivery was logged as a success."""
    log = t.delivery_log
    sent = log.filter(_delivered()).groupBy("member_id").agg(F.min("run_at").alias("delivered_at"))
    again = (log.join(sent, "member_id").filter(F.col("run_at") > F.col("delivered_at"))
             .groupBy("member_id").agg(F.count_distinct("run_at").alias("resent_runs")))
    checks = (t.presence_log.select("member_id", "status", "checked_at").join(sent, "member_id")
              .filter(F.col("checked_at") >= F.col("delivered_at")).groupBy("member_id")
              .agg(F.min(F.when(F.col("status") == FOUND, F.col("checked_at"))).alias("found_at"),
                   F.count_if(F.col("status") == NOT_FOUND).alias("_not_found")))
    outcome = F.when(F.col("found_at").isNotNull(), "confirmed").when(F.col("_not_found") > 0, "missing").otherwise("unchecked")
    return sent.join(again, "member_id", "left").join(checks, "member_id", "left").select(
        "member_id", "delivered_at", F.coalesce("resent_runs", F.lit(0)).cast("bigint").alias("resent_runs"),
        outcome.alias("outcome"), "found_at")


def rejection_reasons(t: Tables) -> DataFrame:
    """Why deliveries fail, with how many members ever failed and how many still do in their latest run.

    Messages that differ only in case, spacing or numbers are one reason.
    """
    log = t.delivery_log
    latest = (log.groupBy("member_id", "run_at").agg(F.max(_delivered()).alias("_ok"))
              .groupBy("member_id").agg(F.max("run_at").alias("_latest"), F.max_by("_ok", "run_at").alias("_ok")))
    reason = F.regexp_replace(F.regexp_replace(F.lower("message"), "[0-9]+", "#"), r"[ \t\n\x0B\f\r]+", " ")
    open_now = (F.col("run_at") == F.col("_latest")) & ~F.col("_ok")
    return (log.filter(F.col("status").isin(*REJECTED)).join(latest, "member_id")
            .groupBy("http_status", F.coalesce(F.trim(reason), F.lit("")).alias("reason"))
            .agg(F.count_distinct("member_id").alias("members"),
                 F.count_distinct(F.when(open_now, F.col("member_id"))).alias("open_members"),
                 F.count_distinct("run_at").alias("runs"),
                 F.min("run_at").alias("first_seen_at"), F.max("run_at").alias("last_seen_at")))


def members_to_remove(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Members the partner still carries although they left or lost their dental add-on, with the reason.

    Holders whose family is still entitled stay, and so do people entitled
    under another member id.
    """
    members = t.plan_member.select("member_id", "status", "member_type", "holder_id", digits("cpf").alias("_cpf"))
    entitled = (members.filter(F.col("status") == "A")
                .join(live_dental_addons(t, config).select("member_id"), "member_id", "left_semi"))
    checks = t.presence_log.filter(F.col("member_id").isNotNull() & F.col("status").isin(FOUND, NOT_FOUND))
    last = (checks.groupBy("member_id").agg(F.max_by(F.struct("status", "cpf", "checked_at"), F.struct("checked_at", "log_id")).alias("c"))
            .filter(F.col("c.status") == FOUND)
            .select("member_id", F.coalesce(digits("c.cpf"), F.lit("")).alias("cpf"), F.col("c.checked_at").alias("found_at")))
    carrying = (members.filter((F.col("status") == "A") & (F.col("member_type") == "T"))
                .join(entitled.select(F.col("holder_id").alias("member_id")), "member_id", "left_semi"))
    gone = (last.join(entitled, "member_id", "left_anti").join(carrying, "member_id", "left_anti")
            .join(entitled.filter("_cpf != ''").select(F.col("_cpf").alias("cpf")), "cpf", "left_anti"))
    addons = (t.member_addon.filter(F.col("product_id").isin(*config.dental_products))
              .groupBy("member_id").agg(F.max("cancelled_at").alias("ended_at"), F.lit(True).alias("_had")))
    known = members.select("member_id", "status", F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), "unknown").when(~F.coalesce(F.col("status") == "A", F.lit(False)), "inactive")
              .when(F.col("_had"), "cancelled").otherwise("no_addon"))
    return gone.join(known, "member_id", "left").join(addons, "member_id", "left").select(
        "member_id", "cpf", reason.alias("reason"), "ended_at", "found_at")


def monthly_headcount(t: Tables, config: RunConfig = DEFAULT, last_month: _dt.date = _dt.date(2025, 12, 1)) -> DataFrame:
    """Each employer's members with a dental add-on at every month's end, and who joined and left since the last one."""
    def month(at: str):
        return F.year(at) * 12 + F.month(at) - 1
    final = last_month.year * 12 + last_month.month - 1
    # An add-on counts from the month it starts in to the one before it is cancelled in.
    until = F.least(F.lit(final), F.coalesce(month("cancelled_at") - 1, F.lit(final)))
    spans = (t.member_addon.filter(F.col("product_id").isin(*config.dental_products) & F.col("started_at").isNotNull())
             .select("member_id", month("started_at").alias("_from"), until.alias("_to")).filter("_from <= _to"))
    months = F.flatten(F.transform(F.collect_set(F.struct("_from", "_to")), lambda s: F.sequence(s["_from"], s["_to"])))
    covered = (spans.groupBy("member_id").agg(F.array_distinct(months).alias("_in"))
               .withColumn("_next", F.transform("_in", lambda m: m + 1)))
    where = t.plan_member.join(t.contract.select("contract_id", "company_id"), "contract_id").select("member_id", "company_id")
    # Only the months in which a member joins or leaves are shuffled; who is covered in between follows from them.
    changes = F.concat(F.transform(F.array_except("_in", "_next"), lambda m: F.struct(m.alias("m"), F.lit(1).alias("by"))),
                       F.transform(F.array_except("_next", "_in"), lambda m: F.struct(m.alias("m"), F.lit(-1).alias("by"))))
    changed = (covered.join(where, "member_id").select("company_id", F.explode(changes).alias("e")).filter(F.col("e.m") <= final)
               .groupBy("company_id", "e.m").agg(F.count_if(F.col("e.by") > 0).alias("joined"), F.count_if(F.col("e.by") < 0).alias("left_plan")))
    by_month = Window.partitionBy("company_id").orderBy("m")
    standing = changed.select("*", F.sum(F.col("joined") - F.col("left_plan")).over(by_month).alias("covered"),
                              F.lead("m", 1, final + 1).over(by_month).alias("_until"))
    # The months up to the next change, if anyone is covered in them.
    last = F.when(F.col("covered") > 0, F.col("_until") - 1).otherwise(F.col("m"))
    counted = standing.withColumn("_first", F.col("m")).withColumn("m", F.explode(F.sequence("m", last)))
    first_day = F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))

    def in_first(count: str):
        return F.when(F.col("m") == F.col("_first"), F.col(count)).otherwise(0).alias(count)
    return counted.select("company_id", first_day.alias("month"), "covered", in_first("joined"), in_first("left_plan"))


def lookups_due(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Partner lookups that the jobs need and that have no usable recorded answer, with how many rows need each."""
    def keys(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), digits(column).alias("key"))
    needed = (keys(eligible_member_rows(t, config), MEMBER_LOOKUP, "cpf").unionByName(keys(t.cpf_list, MEMBER_LOOKUP, "cpf"))
              .unionByName(keys(t.contract, POSTAL, "postal_code")).unionByName(keys(t.person_address, POSTAL, "postal_code"))
              .unionByName(keys(t.department_map, DEPARTMENT_LOOKUP, "tax_id"))
              .filter(F.col("key") != "").groupBy("kind", "key").agg(F.count(F.lit(1)).alias("uses")))
    answers = t.partner_response.groupBy("kind", "key").agg(F.max(usable()).alias("_usable"))
    return (needed.join(answers, ["kind", "key"], "left").filter(~F.coalesce("_usable", F.lit(False)))
            .select("kind", "key", F.when(F.col("_usable").isNull(), "missing").otherwise("failed").alias("reason"), "uses"))


def answer_store(t: Tables) -> DataFrame:
    """The current answer to every lookup ever made, past presence checks included.

    The newest usable answer stands, whatever failed since; ``failures`` counts
    the times it was asked for in vain after that.  Of answers given at the
    same moment a presence check's counts, the one logged last.
    """
    key = ["kind", "key"]
    recorded = t.partner_response.filter(F.col("kind").isin(MEMBER_LOOKUP, POSTAL, DEPARTMENT_LOOKUP)).select(
        *key, F.col("responded_at").alias("at"), F.lit(None).cast("bigint").alias("log_id"), "http_status", "body")
    checked = t.presence_log.select(F.lit(MEMBER_LOOKUP).alias("kind"), digits("cpf").alias("key"), F.col("checked_at").alias("at"),
                                    "log_id", "http_status", "body").filter(F.col("key") != "")
    answers = recorded.unionByName(checked).withColumn("usable", usable())
    # Structs compare field by field, and a null log id is the smallest.
    best = answers.groupBy(*key).agg(F.max(F.when(F.col("usable"), F.struct("at", "log_id", "http_status", "body"))).alias("best"))
    failed = (answers.filter(~F.col("usable")).select(*key, "at").distinct()
              .join(best.select(*key, F.col("best.at").alias("answered_at")), key)
              .filter(F.col("answered_at").isNull() | (F.col("at") > F.col("answered_at")))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("failures")))
    return best.join(failed, key, "left").select(
        *key, "best.http_status", "best.body", F.col("best.at").alias("answered_at"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def holder_document_dates(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """The signature date and first payment month that each family's preview and legacy documents carry."""
    def dates(variant: str, members: DataFrame | None) -> DataFrame:
        f = enrolment_frames(t, config.with_(variant=variant), members)
        found = f.holders.filter(F.col("holder_member_id").isNotNull())
        return found.join(holder_addon_starts(found, t, f.config), "family_id").select(
            F.lit(variant).alias("variant"), "family_id", "holder_member_id", "source",
            F.date_format("signed_at", "yyyy-MM-dd").alias("signed_on"), F.date_format("first_paid_at", "yyyyMM").alias("first_payment"))
    return dates("preview", None).unionByName(dates("legacy", selected_members(t)))
