"""Employer sync, mapping maintenance, reconciliation and repair.

The partner keeps one "department" per employer tax id, and the local
``department_map`` records the partner's id for each tax id.  These jobs

* find employers the partner does not know yet (``pending_departments``),
* decide, from the partner's create and lookup answers, which of them now
  have an id (``sync_departments``) and fold the ids into a new mapping
  snapshot (``upsert_department_map``),
* compare every mapping row with the partner's record
  (``verify_departments``) and replace incoherent local ids
  (``repair_departments`` / ``update_department_ids``).

Joins are on exact tax-id text where the source compares raw values, and on
digits-only keys where the partner is asked; both sides are reduced to one
row per key before joining, so repeated mapping rows or answers never
multiply output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, DEPARTMENT_EXISTS_TEXT, LOOKUP_WITHOUT_ID_MESSAGE, RunConfig
from ..functions import bodies
from ..functions.cleaning import blank_null, cut, digits, has_digit, is_2xx
from ..operators.materialize import materialize
from ..operators.relational import either_key_join
from ..sources.responses import DEPARTMENT_CREATE, DEPARTMENT_LOOKUP, distinct_responses, responses
from ..sources.tables import Tables

# Alias orders under which the partner's answers carry the department id and tax id.
SYNC_ID_FIELDS = ("depid", "depId", "DepId")
CHECK_ID_FIELDS = ("depId", "depid", "DepId")
TAX_ID_FIELDS = ("CNPJ", "cnpj", "nr_cgc", "NR_CGC")

API_ERROR = "ERRO_API"


def _companies(t: Tables) -> DataFrame:
    """Companies with empty text read as null."""
    c = t.company
    return c.select("company_id", blank_null("name").alias("name"), blank_null("cnpj").alias("cnpj"),
                    blank_null("caepf").alias("caepf"), "status")


# --------------------------------------------------------------------------- identifiers

def clean_identifiers(t: Tables) -> DataFrame:
    """Each employer's tax ids reduced to digits, and the one used in lookups."""
    c = t.company
    cnpj, caepf = digits("cnpj"), digits("caepf")
    return c.select("company_id", cnpj.alias("cnpj_digits"), caepf.alias("caepf_digits"),
                    F.when(cnpj != "", cnpj).otherwise(caepf).alias("tax_digits"))


# --------------------------------------------------------------------------- employers

def eligible_companies(t: Tables) -> DataFrame:
    """Active employers with a tax id holding at least one employer-plan (nature '3') contract."""
    plans = (t.contract.filter(F.col("nature") == "3")
             .groupBy("company_id").agg(F.count(F.lit(1)).alias("contracts")))
    companies = _companies(t).filter((F.col("status") == "A")
                                     & F.coalesce("cnpj", "caepf").isNotNull())
    return companies.join(plans, "company_id").select("company_id", "cnpj", "caepf", "contracts")


def _collapse_by_tax_id(companies: DataFrame) -> DataFrame:
    """One row per tax id (CNPJ, else CAEPF): smallest name and the individual-employer flag."""
    return (companies.withColumn("tax_id", F.coalesce("cnpj", "caepf"))
            .filter(F.col("tax_id").isNotNull())
            .groupBy("tax_id")
            .agg(F.min("name").alias("name"),
                 F.max(F.when(F.col("cnpj").isNull(), 1).otherwise(0)).cast("int").alias("is_caepf"),
                 F.count(F.lit(1)).alias("companies")))


def companies_by_tax_id(t: Tables) -> DataFrame:
    """Employers that hold any contract, collapsed to one row per tax id."""
    with_contract = _companies(t).join(t.contract.select("company_id"), "company_id", "left_semi")
    return _collapse_by_tax_id(with_contract)


def qualifying_contracts(t: Tables) -> DataFrame:
    """(contract_id, tax_id) of employer-plan contracts whose employer is active and has a tax id.

    ``tax_id`` is the CNPJ, else the CAEPF, as stored: the key of
    :func:`pending_departments`.
    """
    companies = (_companies(t).filter((F.col("status") == "A") & F.coalesce("cnpj", "caepf").isNotNull())
                 .select("company_id", F.coalesce("cnpj", "caepf").alias("tax_id")))
    return (t.contract.filter(F.col("nature") == "3").select("contract_id", "company_id")
            .join(companies, "company_id").select("contract_id", "tax_id"))


def pending_departments(t: Tables) -> DataFrame:
    """Qualifying employer tax ids that have no row in the department mapping.

    A mapping row with a null department id still counts as present.
    """
    qualifying = (_companies(t)
                  .filter((F.col("status") == "A") & F.coalesce("cnpj", "caepf").isNotNull())
                  .join(t.contract.filter(F.col("nature") == "3").select("company_id"),
                        "company_id", "left_semi"))
    mapped = t.department_map.select(blank_null("tax_id").alias("tax_id")).filter(
        F.col("tax_id").isNotNull()).distinct()
    return (_collapse_by_tax_id(qualifying)
            .join(mapped, "tax_id", "left_anti")
            .select("tax_id", "name", "is_caepf"))


def department_document(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """The partner's department creation document for each pending tax id.

    ``nr_cgc`` is the tax id as stored; ``tax_key`` (its digits) is what the
    partner is asked with.
    """
    p = config.partner
    return pending_departments(t).select(
        digits("tax_id").alias("tax_key"),
        F.lit(str(p.contract_code)).alias("cd_empresa"),
        cut("name", config.name_width).alias("nome"),
        F.col("tax_id").alias("nr_cgc"),
        F.lit(None).cast("string").alias("cd_orgao"),
        F.lit(None).cast("string").alias("cd_grupo"),
        F.lit(p.company_type).cast("int").alias("tpempresa"),
        F.lit(p.classification).cast("int").alias("classificacao"),
        F.col("is_caepf").cast("int").alias("is_caepf"),
    )


def mapping_by_tax_id(department_map: DataFrame) -> DataFrame:
    """The mapping reduced to one row per exact tax id: smallest non-null id, or null."""
    return (department_map.select(blank_null("tax_id").alias("tax_id"), "department_id")
            .filter(F.col("tax_id").isNotNull())
            .groupBy("tax_id").agg(F.min("department_id").alias("department_id")))


def company_department_matches(companies: DataFrame, department_map: DataFrame,
                               match_caepf: bool = True) -> DataFrame:
    """(company_id, matched_by, department_id) for companies whose CNPJ (or CAEPF) is mapped.

    A CNPJ match wins over a CAEPF match; the department id is the smallest
    non-null id among mapping rows of the winning key.
    """
    keys = ["cnpj", "caepf"] if match_caepf else ["cnpj"]
    joined = either_key_join(companies.select("company_id", *keys), keys,
                             mapping_by_tax_id(department_map), "tax_id")
    # The mapping is reduced to one row per tax id, so a company has at most one
    # row per key rank: min_by is exact, and hash-aggregates partially.
    best = joined.groupBy("company_id").agg(F.min("key_rank").alias("key_rank"),
                                            F.min_by("department_id", "key_rank").alias("department_id"))
    return best.select("company_id",
                       F.when(F.col("key_rank") == 0, "cnpj").otherwise("caepf").alias("matched_by"),
                       "department_id")


def company_department(t: Tables) -> DataFrame:
    """Partner department id of each employer, matching either of its tax ids."""
    return company_department_matches(_companies(t), t.department_map)


# --------------------------------------------------------------------------- answers

def department_response_fields(t: Tables) -> DataFrame:
    """Department id and tax id read from every department create or lookup answer."""
    v = bodies.parse("body")
    shape = bodies.shape("body", v)
    obj = shape == "object"
    return distinct_responses(
        t.partner_response, [DEPARTMENT_CREATE, DEPARTMENT_LOOKUP],
        http_status=F.col("http_status"), body_shape=shape,
        id_sync=F.when(obj, bodies.first_text(v, SYNC_ID_FIELDS)),
        id_check=F.when(obj, bodies.first_text(v, CHECK_ID_FIELDS)),
        remote_tax=F.when(obj, bodies.first_text(v, TAX_ID_FIELDS)))


def _create_message(body: str = "body") -> Column:
    """What a create answer says: an array body as JSON text, else field Erro, else field error, else the body.

    Empty values fall through to the next choice.
    """
    v = bodies.parse(body)
    shape = bodies.shape(body, v)
    return F.coalesce(
        F.when(shape == "array", F.col(body)),
        F.nullif(bodies.field_text(v, "Erro"), F.lit("")),
        F.nullif(bodies.field_text(v, "error"), F.lit("")),
        F.when(F.col(body).isNotNull() & (shape != "null"), F.col(body)),
        F.lit('""'))


def create_answer_fields() -> dict[str, Column]:
    """What a create answer decides: the new department's id if it was made, and whether the partner had it already."""
    given = bodies.as_long(bodies.first_text(bodies.parse("body"), SYNC_ID_FIELDS))
    made = F.when(is_2xx("http_status"), given)
    exists = made.isNull() & (F.col("http_status") == 400) & _create_message().contains(DEPARTMENT_EXISTS_TEXT)
    return {"made": made, "exists": F.coalesce(exists, F.lit(False))}


def lookup_answer_fields() -> dict[str, Column]:
    """What a lookup answer decides: the id of the department that it found."""
    return {"found": F.when(is_2xx("http_status"), bodies.as_long(bodies.first_text(bodies.parse("body"), SYNC_ID_FIELDS)))}


def department_sync_decisions(t: Tables, pending: DataFrame | None = None, record: bool = False) -> DataFrame:
    """Every processed pending tax id with its outcome, and with the deciding answer's text if it is for the ``record``.

    Pending tax ids without any digit are not processed.  The lookup answer is
    consulted only for a 400 conflict ("already exists") on create.
    ``pending`` is :func:`pending_departments` when a caller already holds it.
    Answers are decided where they are read, so only ids and short fields are
    shuffled; ``record`` adds api_response and message, and with them the raw
    bodies, one per tax id.
    """
    if pending is None:
        pending = pending_departments(t)
    pending = pending.filter(has_digit("tax_id")).withColumn("k", digits("tax_id"))
    short = {"status": F.col("http_status"), "at": F.col("responded_at")}
    # Last, so that of several answers at one time the same one decides with and without them.
    created = responses(t, DEPARTMENT_CREATE, **create_answer_fields(), **short,
                        **({"body": F.col("body")} if record else {}))
    looked = responses(t, DEPARTMENT_LOOKUP, **lookup_answer_fields(), **short,
                       **({"body": F.col("body"), "error": F.col("error")} if record else {}))
    df = (pending.join(created.select(F.col("key").alias("k"), F.struct(*created.columns[1:]).alias("post")), "k", "left")
          .join(looked.select(F.col("key").alias("k"), F.struct(*looked.columns[1:]).alias("get")), "k", "left"))

    made, found = F.col("post.made"), F.col("get.found")
    conflict = F.coalesce("post.exists", F.lit(False))
    department = F.when(conflict, found).otherwise(made)

    def deciding(name: str) -> Column:
        return F.when(conflict, F.col(f"get.{name}")).otherwise(F.col(f"post.{name}"))
    text = [deciding("body").alias("api_response"),
            F.when(department.isNull(), F.when(conflict, F.coalesce(F.nullif("get.error", F.lit("")), F.lit(LOOKUP_WITHOUT_ID_MESSAGE)))
                   .otherwise(_create_message("post.body"))).alias("message")] if record else []
    return df.select(
        "k", "tax_id", "name", conflict.alias("conflict"),
        F.when(department.isNotNull(), "success").otherwise("error").alias("outcome"),
        F.when(department.isNotNull(), F.when(conflict, "GET").otherwise("POST")).alias("origin"),
        department.alias("department_id"), deciding("status").alias("http_status"), deciding("at").alias("answered_at"), *text)


def sync_departments(t: Tables) -> DataFrame:
    """Outcome of creating each pending employer at the partner."""
    return department_sync_decisions(t).select(
        F.col("tax_id"), "outcome", "origin", "department_id", "http_status")


def department_outcomes(t: Tables, config: RunConfig = DEFAULT, decided: DataFrame | None = None) -> DataFrame:
    """Per-employer outcome record of a sync, routed to a success or an error folder.

    ``decided`` is :func:`department_sync_decisions` for the record when a caller already holds it.
    """
    d = department_sync_decisions(t, record=True) if decided is None else decided
    return d.select(
        F.col("k").alias("tax_id"),
        cut("name", config.name_width).alias("name"),
        F.when(F.col("outcome") == "success", "sucesso").otherwise("erro").alias("folder"),
        "outcome", "origin", "department_id", "http_status", "api_response", "message",
    )


def sync_totals(t: Tables) -> DataFrame:
    """Successes, errors and lookup-recovered successes of a sync; skipped tax ids apart.

    The pending tax ids feed both the decisions and the skipped count, so they
    are written once rather than derived from the employer tables twice.
    """
    pending = materialize(pending_departments(t), "pending_departments")
    d = department_sync_decisions(t, pending)
    counts = d.agg(
        F.count_if(F.col("outcome") == "success").alias("ok"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if((F.col("outcome") == "success") & (F.col("origin") == "GET")).alias("by_lookup"))
    skipped = pending.filter(~has_digit("tax_id")).agg(F.count(F.lit(1)).alias("skipped"))
    return counts.select("ok", "errors", "by_lookup", skipped.select("skipped").scalar().alias("skipped"))


# --------------------------------------------------------------------------- mapping changes

def sync_changes(t: Tables, decided: DataFrame | None = None) -> DataFrame:
    """(tax_id, department_id) changes of a sync: one per digits-only key, largest id winning."""
    d = (department_sync_decisions(t) if decided is None else decided).filter(F.col("outcome") == "success")
    return d.groupBy(F.col("k").alias("tax_id")).agg(F.max("department_id").alias("department_id"))


def upsert_mapping(department_map: DataFrame, changes: DataFrame) -> DataFrame:
    """Mapping with ``changes`` (tax_id, department_id) applied: update equal tax ids, insert the rest.

    ``changes`` must hold one row per tax id.  Re-applying the same changes
    gives the same table.
    """
    ch = changes.select("tax_id", F.col("department_id").alias("_new"))
    updated = (department_map.join(ch, "tax_id", "left")
               .select("tax_id", F.when(F.col("_new").isNotNull(), F.col("_new"))
                       .otherwise(F.col("department_id")).alias("department_id")))
    inserted = ch.join(department_map.select("tax_id").filter(F.col("tax_id").isNotNull()).distinct(),
                       "tax_id", "left_anti").select("tax_id", F.col("_new").alias("department_id"))
    return updated.unionByName(inserted)


def upsert_department_map(t: Tables, decided: DataFrame | None = None) -> DataFrame:
    """The mapping after folding in the ids a sync obtained.

    The changes (one row per synced tax id) are written once, since the
    update and the insert both read them.  ``decided`` is
    :func:`department_sync_decisions` when a caller already holds it.
    """
    return upsert_mapping(t.department_map, materialize(sync_changes(t, decided), "sync_changes"))


def insert_missing_mappings(t: Tables) -> DataFrame:
    """The mapping with every pending tax id added under a null department id."""
    added = pending_departments(t).select("tax_id", F.lit(None).cast("bigint").alias("department_id"))
    return t.department_map.select("tax_id", "department_id").unionByName(added)


def department_map_conflicts(t: Tables) -> DataFrame:
    """Digits-only tax ids that occur in more than one mapping row."""
    m = t.department_map.filter(has_digit("tax_id")).withColumn("tax_digits", digits("tax_id"))
    g = m.groupBy("tax_digits").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tax_id").alias("raw_forms"),
        F.countDistinct("department_id").alias("distinct_ids"),
        F.count_if(F.col("department_id").isNull()).alias("null_ids"))
    return g.filter(F.col("rows") >= 2).withColumn("conflicting", F.col("distinct_ids") > 1)


def shared_department_ids(t: Tables) -> DataFrame:
    """Partner department ids that the mapping gives to more than one digits-only tax id.

    The partner keeps one department per employer, so such an id points at
    least one employer's members to another employer's department.  Each row
    has how many tax ids and mapping rows carry the id and the smallest and
    largest tax id (the full list could be long).  Rows are reduced to one per
    (id, tax id) before the per-id count, so both steps aggregate map-side.
    """
    m = (t.department_map.filter(has_digit("tax_id") & F.col("department_id").isNotNull())
         .select("department_id", digits("tax_id").alias("tax_digits")))
    pairs = m.groupBy("department_id", "tax_digits").agg(F.count(F.lit(1)).alias("rows"))
    return (pairs.groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("tax_ids"), F.sum("rows").alias("rows"),
                 F.min("tax_digits").alias("first_tax_id"), F.max("tax_digits").alias("last_tax_id"))
            .filter(F.col("tax_ids") > 1))


# --------------------------------------------------------------------------- reconciliation

def _local_remote_pairs(t: Tables) -> DataFrame:
    """Each mapping row with a digit, paired with the partner's lookup answer for its digits."""
    m = t.department_map.filter(has_digit("tax_id")).withColumn("k", digits("tax_id"))
    v = bodies.parse("body")
    # A missing body or one that is no object is an answer without fields; only JSON null counts as a failure.
    found = bodies.shape("body", v) == "object"
    answers = responses(
        t, DEPARTMENT_LOOKUP,
        answered=is_2xx("http_status") & ~F.coalesce(F.is_variant_null(v), F.lit(False)),
        remote_id=F.when(found, bodies.first_text(v, CHECK_ID_FIELDS)),
        remote_id_is_number=F.when(found, bodies.first_is_number(v, CHECK_ID_FIELDS)),
        remote_tax=digits(F.when(found, bodies.first_text(v, TAX_ID_FIELDS)))).withColumnRenamed("key", "k")
    df = m.join(answers, "k", "left").withColumn("answered", F.coalesce("answered", F.lit(False)))
    # A remote id counts as missing when absent, empty text or the number zero.
    id_missing = (F.col("remote_id").isNull() | (F.col("remote_id") == "")
                  | (F.coalesce(F.col("remote_id_is_number"), F.lit(False))
                     & (F.col("remote_id").try_cast("double") == 0)))
    return df.withColumn("remote_id_missing", id_missing)


def verify_departments(t: Tables) -> DataFrame:
    """Each mapping row compared with the partner's record: OK, DIVERGENCIA, SEM_DADOS_API or ERRO_API."""
    df = _local_remote_pairs(t)
    empty = F.col("remote_id_missing") & (F.col("remote_tax") == "")
    tax_differs = F.col("remote_tax") != F.col("k")
    id_differs = F.coalesce(F.col("department_id").cast("string") != F.col("remote_id"), F.lit(False))
    local_missing = F.col("department_id").isNull()
    cls = (F.when(~F.col("answered"), API_ERROR).when(empty, "SEM_DADOS_API")
           .when(tax_differs | id_differs | local_missing, "DIVERGENCIA").otherwise("OK"))
    compared = F.col("answered") & ~empty
    return df.select(
        "tax_id", F.col("department_id").alias("local_id"),
        F.when(F.col("answered"), F.col("remote_id")).alias("remote_id"),
        F.when(F.col("answered"), F.col("remote_tax")).alias("remote_tax"),
        cls.alias("class"),
        F.when(compared, tax_differs).alias("tax_differs"),
        F.when(compared, id_differs).alias("id_differs"),
        F.when(compared, local_missing).alias("local_id_missing"),
    )


def reconciliation_summary(t: Tables) -> DataFrame:
    """Totals of the reconciliation: local rows (skipped included), OK, inconsistent, API errors."""
    v = verify_departments(t).agg(
        F.count_if(F.col("class") == "OK").alias("total_ok"),
        F.count_if(F.col("class").isin("DIVERGENCIA", "SEM_DADOS_API")).alias("total_inconsistent"),
        F.count_if(F.col("class") == API_ERROR).alias("total_api_errors"))
    total = t.department_map.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return v.select(total.alias("total_local"), "total_ok", "total_inconsistent", "total_api_errors")


def repair_departments(t: Tables) -> DataFrame:
    """Repair action of each mapping row: ATUALIZADO, INALTERADO, IGNORADO or ERRO."""
    df = _local_remote_pairs(t)
    ignored = F.col("remote_id_missing") | (F.col("remote_tax") == "") | (F.col("remote_tax") != F.col("k"))
    same = (F.col("department_id").isNotNull() & (F.col("department_id") != 0)
            & (F.col("department_id").cast("string") == F.col("remote_id")))
    action = (F.when(~F.col("answered"), "ERRO").when(ignored, "IGNORADO")
              .when(same, "INALTERADO")
              # An id that is not a whole number can't be stored, and must not wipe the one that is.
              .when(bodies.as_long(F.col("remote_id")).isNull(), "ERRO").otherwise("ATUALIZADO"))
    return df.select(
        "tax_id", action.alias("action"), F.col("department_id").alias("id_before"),
        F.when(action == "ATUALIZADO", bodies.as_long(F.col("remote_id"))).alias("id_after"))


def repair_summary(t: Tables) -> DataFrame:
    """Totals of the repair: local rows (skipped included), updated, ignored, errors."""
    r = repair_departments(t).agg(
        F.count_if(F.col("action") == "ATUALIZADO").alias("total_updated"),
        F.count_if(F.col("action") == "IGNORADO").alias("total_ignored"),
        F.count_if(F.col("action") == "ERRO").alias("total_errors"))
    total = t.department_map.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return r.select(total.alias("total_local"), "total_updated", "total_ignored", "total_errors")


def repair_changes(t: Tables) -> DataFrame:
    """(k, id_after) of the updates a repair decided, one per digits-only key."""
    return (repair_departments(t).filter(F.col("action") == "ATUALIZADO")
            .groupBy(digits("tax_id").alias("k")).agg(F.max("id_after").alias("id_after")))


def apply_repairs(department_map: DataFrame, changes: DataFrame) -> DataFrame:
    """Mapping rows whose digits-only tax id was repaired take the new id; no row is added."""
    return (department_map.withColumn("k", digits("tax_id"))
            .join(changes.withColumn("_hit", F.lit(True)), "k", "left")
            .select("tax_id", F.when(F.col("_hit"), F.col("id_after"))
                    .otherwise(F.col("department_id")).alias("department_id")))


def update_department_ids(t: Tables) -> DataFrame:
    """The full mapping after applying a repair's updates to existing rows only."""
    return apply_repairs(t.department_map, repair_changes(t))
