"""Presence audit: is each member known to the partner?

Each distinct cleaned taxpayer number is looked up once per run (the lookup
table is keyed by it), the answer is classified, and every member sharing the
number receives the same result.  Audit rows are appended to the presence log
with new ids continuing its sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, FOUND_MESSAGE_TEMPLATE, NOT_FOUND_MESSAGE, RunConfig
from ..functions import bodies
from ..functions.cleaning import cut, digits, has_digit, is_2xx, sanitize_message
from ..operators.ordered import previous_in_order
from ..operators.sequence import assign_sequential_ids
from ..sources.responses import MEMBER_LOOKUP, responses
from ..sources.tables import Tables
from .eligibility import ERROR, FOUND, NOT_FOUND, eligible_members


def _lookups(t: Tables, **more: Column) -> DataFrame:
    """What the classification reads of each member lookup answer; ``items`` is the length of an array body."""
    return responses(t, MEMBER_LOOKUP, http_status=F.col("http_status"), items=bodies.array_length("body"),
                     error=F.col("error"), **more)


def _classified(r: DataFrame, missing_error: Column) -> DataFrame:
    """Status, found count and message of lookup answers; ``missing_error`` is the
    message of an error without error text."""
    n = F.col("items")
    ok = is_2xx("http_status")
    status = F.when(~ok, ERROR).when(F.coalesce(n > 0, F.lit(False)), FOUND).otherwise(NOT_FOUND)
    message = (F.when(~ok, F.coalesce(F.col("error"), missing_error))
               .when(status == FOUND, F.format_string(FOUND_MESSAGE_TEMPLATE, n))
               .otherwise(F.lit(NOT_FOUND_MESSAGE)))
    return r.select("*", status.alias("status"),
                    F.when(status == FOUND, n).otherwise(0).cast("int").alias("found_count"),
                    message.alias("message"))


def classify_presence(t: Tables) -> DataFrame:
    """Every recorded member lookup answer classified as found, not found or error."""
    r = _classified(_lookups(t), F.lit(None).cast("string"))
    return r.select(F.col("key").alias("cpf"), "status", "http_status", "found_count", "message")


def first_registration(t: Tables) -> DataFrame:
    """Family registration id from the first element of each member lookup answer."""
    usable = is_2xx("http_status") & F.coalesce(bodies.array_length("body") > 0, F.lit(False))
    reg = F.try_variant_get(bodies.parse("body"), "$[0].matricula_contrato_familia", "string")
    return (responses(t, MEMBER_LOOKUP, registration_id=F.when(usable, bodies.as_long(reg)))
            .select(F.col("key").alias("cpf"), "registration_id"))


def distinct_lookup_keys(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Each cleaned taxpayer number of eligible members once, with how many members share it."""
    e = eligible_members(t, config).filter(has_digit("cpf"))
    return e.groupBy(digits("cpf").alias("cpf")).agg(F.count(F.lit(1)).alias("member_count"))


def audit_results(t: Tables, config: RunConfig = DEFAULT, with_body: bool = False, members: DataFrame | None = None) -> DataFrame:
    """Audit outcome of every eligible member (``members``, if a caller holds them) with a taxpayer number, on request with the raw answer body."""
    body = {"body": F.col("body")} if with_body else {}
    e = (eligible_members(t, config) if members is None else members).filter(has_digit("cpf")).select(
        "member_id", digits("cpf").alias("cpf"), cut("name", config.log_name_width).alias("name"))
    answers = _classified(_lookups(t, **body), F.lit("no-response")).select(
        F.col("key").alias("cpf"), "http_status", "status", "message", *body)
    df = e.join(answers, "cpf", "left")
    missing = F.col("status").isNull()
    return df.select(
        "member_id", "cpf", "name",
        F.when(missing, ERROR).otherwise(F.col("status")).alias("status"),
        "http_status",
        F.when(missing, "no-response").otherwise(F.col("message")).alias("message"),
        *body)


def audit_presence(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """One audit row per eligible member with a taxpayer number."""
    return audit_results(t, config).select("member_id", "cpf", "name", "status", "http_status", "message")


def presence_log_rows(t: Tables, config: RunConfig = DEFAULT, last_id: int = 0, members: DataFrame | None = None) -> DataFrame:
    """Rows to append to the presence log: the run time and new ids, above all existing ones and ``last_id``."""
    start = F.greatest(t.presence_log.agg(F.max("log_id").alias("m")).select("m").scalar(), F.lit(last_id))
    rows = assign_sequential_ids(audit_results(t, config, True, members), ["member_id"], start)
    return rows.select(
        "log_id", "member_id", "cpf", "name", "status", "http_status",
        cut("message", config.message_width).alias("message"), "body",
        F.lit(config.run_ts).cast("timestamp_ntz").alias("checked_at"))


def assign_log_ids(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """The presence-log ids the audit rows of this run receive."""
    return presence_log_rows(t, config).select("member_id", "log_id")


def usable_list_keys(t: Tables) -> DataFrame:
    """Supplied taxpayer numbers as lookup keys, in list order, repeats kept."""
    kept = t.cpf_list.filter(has_digit("cpf")).select("position", digits("cpf").alias("cpf"))
    first = kept.groupBy("cpf").agg(F.min("position").alias("first_position"))
    return kept.join(first, "cpf").select("position", "cpf", "first_position").orderBy("position")


def audit_key_list(t: Tables) -> DataFrame:
    """Presence result of each supplied taxpayer number, with its report line."""
    kept = t.cpf_list.filter(has_digit("cpf")).select("position", digits("cpf").alias("cpf"))
    answers = _classified(_lookups(t), F.lit("")).select(
        F.col("key").alias("cpf"), "http_status", "status", "message")
    df = kept.join(answers, "cpf", "left")
    status = F.coalesce("status", F.lit(ERROR))
    http_text = F.coalesce(F.col("http_status").cast("string"), F.lit("no-response"))
    message = sanitize_message(F.coalesce("message", F.lit("")))
    return (df.select("position", "cpf", status.alias("status"), http_text.alias("http_text"),
                      message.alias("message"))
            .withColumn("line", F.concat_ws(";", "cpf", "status", "http_text", "message"))
            .orderBy("position"))


def presence_status_changes(t: Tables) -> DataFrame:
    """Answered checks whose result differs from the member's previous answered check.

    Only found and not-found answers count: an error says nothing about
    whether the partner knows the member, so a found, error, found sequence is
    stable.  Checks are ordered by ``checked_at`` with ``log_id`` breaking
    ties, since log rows arrive late and ids do not follow check time.  Rows
    without a member id belong to no member and are left out.  A member
    checked very often is spread over many tasks (see
    :func:`~rostersync.operators.ordered.previous_in_order`).
    """
    answered = (t.presence_log
                .filter(F.col("member_id").isNotNull() & F.col("status").isin(FOUND, NOT_FOUND))
                .select("member_id", "log_id", "checked_at", "status"))
    df = previous_in_order(answered, ["member_id"], ["checked_at", "log_id"],
                           ["log_id", "checked_at", "status"])
    changed = df.filter(F.col("previous_log_id").isNotNull()
                        & (F.col("previous_status") != F.col("status")))
    return changed.select("member_id", "previous_log_id", "previous_checked_at", "previous_status",
                          "log_id", "checked_at", "status")
