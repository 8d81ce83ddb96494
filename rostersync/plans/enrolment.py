"""Family enrolment: documents, delivery decisions, the dependent fallback and the audit trail.

One run goes: eligible members -> families and holders -> family documents ->
delivery answers -> families whose holder the partner already knows are
re-sent one dependent at a time under the family's registration id ->
delivery log rows and archived payloads.  Remote answers are response tables
(recorded, or produced by :mod:`rostersync.sinks.remote`), so every decision
here is a join and an expression, checkable offline.

:func:`enrolment_frames` builds the shared pieces once per run so the
pipeline functions and the individual reports use the same plan fragments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HOLDER_KNOWN_TEXT, RunConfig
from ..functions import bodies
from ..functions.cleaning import cut, cut_or_empty, digits, is_2xx
from ..sources.responses import DEPENDENT_DELIVERY, FAMILY_DELIVERY, responses
from ..operators.materialize import materialize
from ..sources.tables import Tables
from .documents import (dependent_document_struct, family_document_struct, family_members,
                        holder_addon_starts, holder_details, holder_member_rows, to_json_keep_nulls)
from .eligibility import eligible_member_rows, family_id_of, list_keys
from .families import family_groups, family_key, holders_of, run_time
from .presence import first_registration

FAMILY_KIND, DEPENDENT_KIND = "family", "dependent"
FAMILY_TAG, DEPENDENT_TAG = "AssociadoPJ", "NovoDependente"


@dataclass
class EnrolmentFrames:
    rows: DataFrame      # eligible member rows with family_id
    holders: DataFrame   # family_id, holder_member_id, source, department_id
    config: RunConfig
    tables: Tables


def enrolment_frames(t: Tables, config: RunConfig = DEFAULT,
                     member_ids: DataFrame | None = None, rows: DataFrame | None = None) -> EnrolmentFrames:
    """Eligible rows (optionally restricted or given) and each family's holder, each computed once."""
    if rows is None:
        rows = eligible_member_rows(t, config, member_ids)
    rows = materialize(rows.withColumn("family_id", family_id_of()), "eligible_rows")
    holders = materialize(holders_of(t, family_groups(rows), config), "holders")
    return EnrolmentFrames(rows, holders, config, t)


def family_documents(f: EnrolmentFrames) -> DataFrame:
    """(family_id, holder_member_id, source, department_id, document, payload) per family with a holder."""
    holders = holder_member_rows(f.holders, f.tables)
    members = family_members(f.rows, holders, f.tables, f.config)
    details = holder_details(holders, f.tables, f.config)
    key = family_key(f.rows)
    df = details.join(members, key)
    doc = family_document_struct(f.config)
    return df.select(*key, "holder_member_id", "source", "department_id",
                     doc.alias("document"), to_json_keep_nulls(doc).alias("payload"))


def family_document(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Enrolment document of every family with a holder, as JSON text."""
    return family_documents(enrolment_frames(t, config)).select(
        "family_id", "holder_member_id", "source", "payload")


def _message(resp_fields: list[str]):
    """First non-empty of the given body fields, then the body on success or the error text on failure."""
    v = bodies.parse("body")
    picks = [F.nullif(bodies.field_text(v, n), F.lit("")) for n in resp_fields]
    fallback = F.when(is_2xx("http_status"), F.col("body")).otherwise(F.col("error"))
    return F.coalesce(*picks, fallback)


def _answers(f: EnrolmentFrames, kind: str, given: DataFrame | None, **read: Column) -> DataFrame:
    """key and the columns ``read`` of the answers given, or else of the recorded ones."""
    if given is None:
        return responses(f.tables, kind, **read)
    return given.select("key", *[column.alias(name) for name, column in read.items()])


def family_routes(f: EnrolmentFrames, family_answers: DataFrame | None = None) -> DataFrame:
    """Family delivery outcome and whether the family goes to the per-dependent path."""
    v = bodies.parse("body")
    known = (F.coalesce(bodies.field_text(v, "resultMessage").contains(HOLDER_KNOWN_TEXT), F.lit(False))
             | bodies.number_equals(v, "resultCode", 3))
    a = _answers(f, FAMILY_DELIVERY, family_answers, http_status=F.col("http_status"), to_dependents=known,
                 message=_message(["resultMessage", "message"]))
    fam = f.holders.filter(F.col("holder_member_id").isNotNull())
    df = fam.join(a, fam["family_id"].cast("string") == a["key"], "left").drop("key")
    return df.select(
        *family_key(f.rows), "holder_member_id", "source", "department_id",
        F.when(is_2xx("http_status"), "OK_VIDA").otherwise("ERRO_VIDA").alias("status"),
        "http_status",
        F.coalesce("to_dependents", F.lit(False)).alias("to_dependents"),
        "message")


def document_gaps(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Families whose enrolment document would go out with blank parts, and which parts.

    One row per family with a holder whose document lacks a contact, a
    postal code, a city (the address was not resolved, or the answer has no
    city), the holder's taxpayer number, a department id or a birth date,
    so the source rows can be fixed before the delivery.  The flags are read
    from the document itself, so they always describe what would be sent;
    the member array is not built.
    """
    f = enrolment_frames(t, config)
    details = holder_details(holder_member_rows(f.holders, f.tables), f.tables, f.config).withColumn(
        "dependente", F.lit(None).cast("array<string>"))
    party = family_document_struct(f.config).getField("responsavelFinanceiro")
    address = party.getField("endereco")
    flags = {
        "no_contact": F.size(party.getField("contatoResponsavelFinanceiro")) == 0,
        "no_postal_code": address.getField("cep").isNull(),
        "no_city": address.getField("municipio").isNull(),
        "no_cpf": party.getField("cpf") == "",
        "no_department": party.getField("departamento") == "",
        "no_birth_date": party.getField("dataNascimento") == "",
    }
    any_gap = F.lit(False)
    for flag in flags.values():
        any_gap = any_gap | flag
    return (details.select("family_id", "holder_member_id", "source",
                           *[c.alias(n) for n, c in flags.items()])
            .filter(any_gap))


def route_existing_holders(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Family delivery status and the families sent on to the per-dependent path."""
    return family_routes(enrolment_frames(t, config)).select(
        "family_id", "status", "http_status", "to_dependents", "message")


def dependents_for(f: EnrolmentFrames, routes: DataFrame, registrations: DataFrame | None = None) -> DataFrame:
    """Eligible non-holder members of families whose holder the partner knows, with the registration id."""
    regs = registrations if registrations is not None else first_registration(f.tables)
    holder_cpf = f.tables.plan_member.select(F.col("member_id").alias("holder_member_id"),
                                             digits("cpf").alias("holder_cpf"))
    key = family_key(f.rows)
    fams = (routes.filter("to_dependents").select(*key, "holder_member_id")
            .join(holder_cpf, "holder_member_id")
            .filter(F.col("holder_cpf") != "")
            .join(regs.select(F.col("cpf").alias("holder_cpf"), "registration_id"), "holder_cpf")
            .filter(F.col("registration_id").isNotNull()))
    deps = f.rows.filter(~F.coalesce(F.col("member_type") == "T", F.lit(False)))
    sent = deps.join(fams, key)
    if f.config.variant != "legacy":
        return sent
    starts = holder_addon_starts(f.holders.filter("source = 'backfilled'"), f.tables, f.config)
    return sent.join(starts.withColumnRenamed("holder_started_at", "backfilled_holder_started_at"), "family_id", "left")


def dependents_to_send(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Dependents of families whose holder the partner already knows, ready for per-dependent delivery."""
    f = enrolment_frames(t, config)
    return dependents_for(f, family_routes(f)).select(
        "member_id", "family_id", "holder_member_id", "registration_id")


def dependent_documents(f: EnrolmentFrames, deps: DataFrame) -> DataFrame:
    """One enrolment document per dependent, as a struct and as JSON text."""
    doc = dependent_document_struct(f.config)
    return deps.select("member_id", *family_key(f.rows), "holder_member_id", doc.alias("document"),
                       to_json_keep_nulls(doc).alias("payload"))


def dependent_document(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Enrolment document of every dependent of a holder already known to the partner."""
    f = enrolment_frames(t, config)
    return dependent_documents(f, dependents_for(f, family_routes(f))).select(
        "member_id", "family_id", "holder_member_id", "payload")


def dependent_statuses(f: EnrolmentFrames, deps: DataFrame, dependent_answers: DataFrame | None = None) -> DataFrame:
    """Per-dependent delivery status and message from the delivery answers."""
    a = _answers(f, DEPENDENT_DELIVERY, dependent_answers, http_status=F.col("http_status"),
                 message=_message(["mensagem", "message"]))
    df = deps.join(a, deps["member_id"].cast("string") == a["key"], "left").drop("key")
    return df.withColumn("status", F.when(is_2xx("http_status"), "OK_DEP").otherwise("ERRO_DEP"))


def dependent_delivery_status(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Success or error of each per-dependent delivery, with the partner's message."""
    f = enrolment_frames(t, config)
    deps = dependents_for(f, family_routes(f))
    return dependent_statuses(f, deps).select("member_id", "status", "http_status", "message")


def delivery_log_frame(f: EnrolmentFrames, routes: DataFrame, dep_status: DataFrame,
                       family_docs: DataFrame | None = None, dep_docs: DataFrame | None = None) -> DataFrame:
    """Delivery audit rows: one per family attempt (under its holder) and one per dependent attempt.

    ``payload`` carries the document text sent when the documents are given.
    """
    cfg = f.config
    fam, key = routes, family_key(routes)
    family_rows = fam.select(F.col("holder_member_id").alias("member_id"), *key,
                             F.lit(FAMILY_KIND).alias("kind"), "department_id", "status",
                             "http_status", "message")
    fam_dept = fam.select(*key, F.col("department_id").alias("_fam_dept"))
    dep_rows = (dep_status.join(fam_dept, key, "left")
                .select("member_id", *key, F.lit(DEPENDENT_KIND).alias("kind"),
                        F.col("_fam_dept").alias("department_id"), "status", "http_status", "message"))
    both = family_rows.unionByName(dep_rows)
    people = f.tables.plan_member.select("member_id", F.col("cpf").alias("_cpf"), F.col("name").alias("_name"))
    out = both.join(people, "member_id", "left").select(
        "member_id", *key, "kind",
        F.coalesce(F.col("department_id").cast("string"), F.lit("")).alias("department"),
        F.coalesce(cut(digits("_cpf"), 11), F.lit("")).alias("cpf"),
        cut_or_empty("_name", cfg.log_name_width).alias("name"),
        "status", "http_status", cut("message", cfg.message_width).alias("message"))
    if family_docs is not None and dep_docs is not None:
        # A person may hold several families, so the family is part of the key.
        payloads = (family_docs.select(F.col("holder_member_id").alias("member_id"), *key,
                                       F.lit(FAMILY_KIND).alias("kind"), "payload")
                    .unionByName(dep_docs.select("member_id", *key, F.lit(DEPENDENT_KIND).alias("kind"), "payload")))
        out = out.join(payloads, ["member_id", *key, "kind"], "left")
    return out


def delivery_log_rows(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Delivery audit rows of one enrolment run."""
    f = enrolment_frames(t, config)
    routes = materialize(family_routes(f), "routes")
    deps = dependents_for(f, routes)
    return delivery_log_frame(f, routes, dependent_statuses(f, deps)).select(
        "member_id", "kind", "department", "cpf", "name", "status", "http_status", "message")


def payloads_frame(f: EnrolmentFrames, family_docs: DataFrame, dep_docs: DataFrame) -> DataFrame:
    """Every attempted document of a run tagged by kind, with the run's date parts."""
    run, day = run_time(f.config), [c for c in family_key(f.rows) if c == "run_day"]
    fam = family_docs.select(*day, F.lit(FAMILY_TAG).alias("kind"), F.col("holder_member_id").alias("holder_id"),
                             F.col("holder_member_id").alias("member_id"), "payload")
    dep = dep_docs.select(*day, F.lit(DEPENDENT_TAG).alias("kind"), F.col("holder_member_id").alias("holder_id"),
                          "member_id", "payload")
    return (fam.unionByName(dep)
            .withColumn("year", F.date_format(run, "yyyy"))
            .withColumn("month", F.date_format(run, "MM"))
            .withColumn("day", F.date_format(run, "dd")))


def payload_archive(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Every attempted family and dependent document of a run, tagged by kind and dated."""
    f = enrolment_frames(t, config)
    deps = dependents_for(f, family_routes(f))
    return payloads_frame(f, family_documents(f), dependent_documents(f, deps))


def enrolment_run(t: Tables, config: RunConfig = DEFAULT, member_ids: DataFrame | None = None,
                  rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """All outputs of one enrolment run: members with their family, documents, routes, dependent statuses, log and archive."""
    f = enrolment_frames(t, config, member_ids, rows)
    fam_docs = materialize(family_documents(f), "family_documents")
    routes = materialize(family_routes(f), "routes")
    deps = materialize(dependents_for(f, routes), "dependents")
    dep_docs = dependent_documents(f, deps)
    dep_status = dependent_statuses(f, deps)
    log = delivery_log_frame(f, routes, dep_status, fam_docs, dep_docs)
    return {"members": f.rows, "family_documents": fam_docs, "routes": routes, "dependent_documents": dep_docs,
            "dependent_status": dep_status, "delivery_log": log,
            "payloads": payloads_frame(f, fam_docs, dep_docs)}


def enrolment_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per family or dependent attempt: kind, member, family, status and payload."""
    return outputs["delivery_log"].select("kind", "member_id", "family_id", "status", "http_status",
                                          "department", "payload")


def enrol_families(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Live enrolment: every family document, then dependents of already-known holders."""
    return enrolment_summary(enrolment_run(t, config.with_(variant="live")))


def preview_families(t: Tables, config: RunConfig = DEFAULT, member_ids: DataFrame | None = None) -> DataFrame:
    """Family documents under the preview rules, without delivery.

    Preview rules: CNPJ-only mapping, no exclusion of found members, contract
    postal code, add-on start dates.  ``member_ids`` chooses the members; by
    default every member is a candidate.
    """
    f = enrolment_frames(t, config.with_(variant="preview"), member_ids)
    return family_documents(f).select("family_id", "holder_member_id", "source", "payload")


def selected_members(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """(member_id) of members whose taxpayer number is chosen.

    ``keys`` is a one-column DataFrame of taxpayer numbers; by default the
    supplied list (``cpf_list``).  Numbers are compared digits-only.
    """
    chosen = (list_keys(t).select("key") if keys is None
              else keys.select(digits(keys.columns[0]).alias("key")).filter(F.col("key") != "").distinct())
    return (t.plan_member.select("member_id", digits("cpf").alias("key"))
            .join(chosen, "key", "left_semi").select("member_id"))


def enrol_selected(t: Tables, config: RunConfig = DEFAULT, keys: DataFrame | None = None) -> DataFrame:
    """Legacy enrolment of the :func:`selected_members`, found or not by a presence check."""
    cfg = config.with_(variant="legacy")
    members = selected_members(t, keys)
    return enrolment_summary(enrolment_run(t, cfg, members))


def delivery_retry_candidates(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Delivery attempts of a run worth re-sending: no response at all, or a 5xx server error.

    A 4xx answer is the partner rejecting the document and is not retried
    unchanged; successes are done.  One row per attempt (family or dependent).
    """
    f = enrolment_frames(t, config)
    routes = materialize(family_routes(f), "routes")
    deps = dependents_for(f, routes)
    log = delivery_log_frame(f, routes, dependent_statuses(f, deps))
    reason = (F.when(F.col("http_status").isNull(), "no_response")
              .when(F.col("http_status") >= 500, "server_error"))
    return (log.filter(reason.isNotNull())
            .select("member_id", "kind", "family_id", "http_status", reason.alias("reason")))
