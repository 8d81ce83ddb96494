"""Runs against the partner's live web service.

Each remote step builds its request table, calls the partner once per
distinct key from the executors (:func:`rostersync.sinks.remote.call_once`,
which stores the answers on shared storage before anything reads them), and
hands the answers to the same plans the recorded-answer jobs use.  The
enrolment is two-phase: the dependent path depends on the family delivery
answers, so those are stored before the dependents are chosen.

``transport(kind, key, payload)`` is supplied by the caller: it adds the
access token at send time (the token is never stored) and returns
``(http_status or None, body text or None, error text or None)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT, RunConfig
from .functions.cleaning import digits, has_digit
from .operators.materialize import materialize
from .pipelines import (begin_run, run_audit_key_list, run_audit_presence, run_id, run_preview, run_repair_departments, run_sync_departments,
                        run_verify_departments, write_enrolment_outputs)
from .plans import departments, enrolment, presence
from .plans.documents import holder_locations, to_json_keep_nulls
from .plans.eligibility import list_keys
from .plans.history import lookups_due
from .sinks.remote import Transport, call_once
from .sinks.storage import append_run
from .sources.responses import (DEPARTMENT_CREATE, DEPARTMENT_LOOKUP, DEPENDENT_DELIVERY, FAMILY_DELIVERY,
                                MEMBER_LOOKUP, POSTAL, usable)
from .sources.tables import Tables


def _store(out_root: str, config: RunConfig) -> str:
    return f"{out_root}/answers/run_id={run_id(config)}"


def _with_answers(t: Tables, *answers: DataFrame) -> Tables:
    combined = answers[0]
    for a in answers[1:]:
        combined = combined.unionByName(a)
    return t.replace(partner_response=combined)


def _postal_lookups(spark: SparkSession, f: enrolment.EnrolmentFrames, transport: Transport, store: str,
                    partitions: int) -> DataFrame:
    keys = (holder_locations(f.holders, f.tables, f.config).filter(F.col("postal_code").isNotNull())
            .select(F.col("postal_code").alias("key")))
    return call_once(spark, keys, POSTAL, transport, store, partitions)


def enrol_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
               config: RunConfig = DEFAULT, partitions: int = 8,
               member_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Resolve postal codes, deliver family documents, then dependents of known holders; log and archive."""
    run, t = begin_run(spark, t, out_root, "enrolment", config)
    store = _store(out_root, config)
    f = enrolment.enrolment_frames(t, config, member_ids)
    postal = _postal_lookups(spark, f, transport, store, partitions)
    f = enrolment.EnrolmentFrames(f.rows, f.holders, config, _with_answers(t, postal))
    docs = materialize(enrolment.family_documents(f), "family_documents")
    family_answers = call_once(spark, docs.select(F.col("family_id").cast("string").alias("key"), "payload"),
                               FAMILY_DELIVERY, transport, store, partitions)
    routes = materialize(enrolment.family_routes(f, family_answers), "routes")
    holder_cpfs = (routes.filter("to_dependents")
                   .join(t.plan_member.select(F.col("member_id").alias("holder_member_id"), "cpf"),
                         "holder_member_id")
                   .filter(has_digit("cpf")).select(digits("cpf").alias("key")))
    lookups = call_once(spark, holder_cpfs, MEMBER_LOOKUP, transport, store, partitions)
    registrations = presence.first_registration(_with_answers(t, lookups))
    deps = materialize(enrolment.dependents_for(f, routes, registrations), "dependents")
    dep_docs = enrolment.dependent_documents(f, deps)
    dep_answers = call_once(spark, dep_docs.select(F.col("member_id").cast("string").alias("key"), "payload"),
                            DEPENDENT_DELIVERY, transport, store, partitions)
    dep_status = enrolment.dependent_statuses(f, deps, dep_answers)
    outputs = {"family_documents": docs, "routes": routes, "dependent_documents": dep_docs,
               "dependent_status": dep_status,
               "delivery_log": enrolment.delivery_log_frame(f, routes, dep_status, docs, dep_docs),
               "payloads": enrolment.payloads_frame(f, docs, dep_docs)}
    if not run.complete:
        write_enrolment_outputs(spark, outputs, out_root, config, run.name)
        run.finish()
    return outputs


def sync_departments_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                          config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Create pending employers at the partner, look up conflicts, then record the outcomes."""
    store = _store(out_root, config)
    doc = departments.department_document(t, config).filter(F.col("tax_key") != "")
    body = F.struct("cd_empresa", "nome", "nr_cgc", "cd_orgao", "cd_grupo", "tpempresa", "classificacao",
                    F.col("is_caepf").alias("isCAEPF"))
    created = call_once(spark, doc.select(F.col("tax_key").alias("key"), to_json_keep_nulls(body).alias("payload")),
                        DEPARTMENT_CREATE, transport, store, partitions)
    conflicts = (departments.department_sync_decisions(_with_answers(t, created))
                 .filter("conflict").select(F.col("k").alias("key")))
    looked = call_once(spark, conflicts, DEPARTMENT_LOOKUP, transport, store, partitions)
    return run_sync_departments(spark, _with_answers(t, created, looked), out_root, config)


def ask_due_lookups(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                    config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Ask the partner once for every lookup that is due, and add the answers to the recorded ones under ``out_root``.

    Lookups that fail stay due for the next run.  Returns how many lookups of
    each kind were made and how many of them were answered.
    """
    run, t = begin_run(spark, t, out_root, "lookups", config)
    due = materialize(lookups_due(t, config).select("kind", "key"), "due_lookups")
    answers = [call_once(spark, due.filter(F.col("kind") == kind).select("key"), kind, transport, _store(out_root, config), partitions, retry=True)
               for kind in ((MEMBER_LOOKUP, POSTAL, DEPARTMENT_LOOKUP) if not run.complete else ())]
    if answers:
        append_run(answers[0].unionByName(answers[1]).unionByName(answers[2]), f"{out_root}/partner_response.parquet", run.name)
        run.finish()
    asked = Tables.from_parquet(spark, out_root).partner_response.join(due, ["kind", "key"], "left_semi")
    return (asked.groupBy("kind", "key").agg(F.max(usable()).alias("answered"))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("lookups"), F.count_if("answered").alias("answered")))


def _mapping_lookups(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                     config: RunConfig, partitions: int) -> Tables:
    keys = t.department_map.filter(has_digit("tax_id")).select(digits("tax_id").alias("key"))
    return _with_answers(t, call_once(spark, keys, DEPARTMENT_LOOKUP, transport, _store(out_root, config),
                                      partitions))


def verify_departments_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                            config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Look every mapped tax id up at the partner and write the reconciliation report."""
    return run_verify_departments(spark, _mapping_lookups(spark, t, transport, out_root, config, partitions),
                                  out_root, config)


def repair_departments_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                            config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Look every mapped tax id up at the partner, write the repaired mapping and the report."""
    return run_repair_departments(spark, _mapping_lookups(spark, t, transport, out_root, config, partitions),
                                  out_root, config)


def audit_presence_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str,
                        presence_log_path: str, config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Look each eligible member's cleaned taxpayer number up once and append the presence rows."""
    keys = presence.distinct_lookup_keys(t, config).select(F.col("cpf").alias("key"))
    answers = call_once(spark, keys, MEMBER_LOOKUP, transport, _store(out_root, config), partitions)
    return run_audit_presence(spark, _with_answers(t, answers), presence_log_path, config)


def audit_key_list_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str, report_path: str,
                        config: RunConfig = DEFAULT, partitions: int = 8) -> DataFrame:
    """Look each supplied taxpayer number up once and write the report in list order."""
    answers = call_once(spark, list_keys(t).select("key"), MEMBER_LOOKUP, transport, _store(out_root, config), partitions)
    return run_audit_key_list(spark, _with_answers(t, answers), report_path)


def preview_live(spark: SparkSession, t: Tables, transport: Transport, out_root: str, config: RunConfig = DEFAULT,
                 partitions: int = 8, member_ids: DataFrame | None = None) -> DataFrame:
    """Resolve the holders' postal codes at the partner, then write the preview documents; nothing is delivered."""
    f = enrolment.enrolment_frames(t, config.with_(variant="preview"), member_ids)
    postal = _postal_lookups(spark, f, transport, _store(out_root, config), partitions)
    return run_preview(spark, _with_answers(t, postal), out_root, config, member_ids)
