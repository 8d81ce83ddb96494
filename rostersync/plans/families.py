"""Families, holders, contacts and addresses of the members to enrol.

A family is the set of eligible members sharing a holder id.  Its document
needs one holder: the first eligible member typed as holder, else the
holder's own member row fetched from the member table (a "backfill"), else
the family is an orphan and no document is built.  All top-1-per-key picks
(best contact, address, holder) are partial aggregations of
``min(struct(...))``, so a person or family with very many rows never lands
whole in one sort partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, RunConfig
from ..functions import bodies
from ..functions.cleaning import (blank_null, compose_phone, cut_or_empty, day_text, digits,
                                  house_number_digits_text, house_number_numeric,
                                  house_number_text, is_2xx, month_text, recode_phone_type,
                                  recode_role, recode_sex)
from ..operators.materialize import materialize
from ..operators.relational import best_per_key, nulls_last
from ..sources.responses import POSTAL, responses
from ..sources.tables import Tables
from .departments import company_department_matches
from .eligibility import active_holders, eligible_member_rows, family_id_of

EMAIL_CONTACT_TYPE = 50
PHONE_PRIORITY, EMAIL_PRIORITY = 1, 2


# --------------------------------------------------------------------------- families

def run_time(config: RunConfig) -> Column:
    """When a row's run takes place: the run's time, or the same time of the row's own ``run_day``."""
    at = F.lit(config.run_ts).cast("timestamp_ntz")
    if not config.by_day:
        return at
    midnight = _dt.datetime.combine(config.run_ts.date(), _dt.time())
    return F.col("run_day").cast("timestamp_ntz") + F.lit(config.run_ts - midnight)


def family_key(rows: DataFrame) -> list[str]:
    """What tells families apart: their id, within a run day if the rows have one."""
    return [c for c in ("run_day", "family_id") if c in rows.columns]


def _with_family(rows: DataFrame) -> DataFrame:
    return rows.withColumn("family_id", family_id_of())


def family_groups(rows: DataFrame) -> DataFrame:
    """(family_id, member_count, member_ids, selected_holder, selected_department_id) over eligible rows.

    The selected holder is the smallest member id typed as holder; its
    department id travels with it so later steps need not re-derive it.
    """
    holder = F.min(F.when(F.col("member_type") == "T",
                          F.struct(F.col("member_id").alias("id"), F.col("department_id").alias("dept"))))
    rows = _with_family(rows)
    key = family_key(rows)
    return (rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("member_count"),
                 F.array_sort(F.collect_list("member_id")).alias("member_ids"),
                 holder.alias("_holder"))
            .select(*key, "member_count", "member_ids", F.col("_holder.id").alias("selected_holder"),
                    F.col("_holder.dept").alias("selected_department_id")))


def group_families(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Eligible members grouped into families keyed by their holder."""
    return family_groups(eligible_member_rows(t, config)).select("family_id", "member_count", "member_ids")


def backfill_candidates(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Active holder-typed members of a mapped employer, with that employer's department id.

    Add-ons and presence checks are not consulted.
    """
    companies = t.company.select("company_id", blank_null("cnpj").alias("cnpj"),
                                 blank_null("caepf").alias("caepf"))
    matched = company_department_matches(companies, t.department_map, config.match_caepf)
    contracts = t.contract.select("contract_id", "company_id").join(
        matched.select("company_id", "department_id"), "company_id")
    return active_holders(t).select("member_id", "contract_id").join(contracts, "contract_id")


def holders_of(t: Tables, groups: DataFrame, config: RunConfig = DEFAULT) -> DataFrame:
    """Each family's holder: (family_id, holder_member_id, source, department_id).

    ``department_id`` is the holder's employer's department (null when the
    mapping row has none, or for an orphan family).  Candidates are one row
    per member id and are read only for families without a selected holder,
    so ``groups`` is joined once and never re-derived.
    """
    cands = (backfill_candidates(t, config)
             .select(F.col("member_id").alias("family_id"), F.lit(True).alias("_can_backfill"),
                     F.col("department_id").alias("backfill_department_id")))
    key = family_key(groups)
    df = groups.select(*key, "selected_holder", "selected_department_id").join(cands, "family_id", "left")
    backfilled = F.col("selected_holder").isNull() & F.coalesce("_can_backfill", F.lit(False))
    return df.select(
        *key,
        F.when(F.col("selected_holder").isNotNull(), F.col("selected_holder"))
         .when(backfilled, F.col("family_id")).alias("holder_member_id"),
        F.when(F.col("selected_holder").isNotNull(), "selected")
         .when(backfilled, "backfilled").alias("source"),
        F.when(F.col("selected_holder").isNotNull(), F.col("selected_department_id"))
         .when(backfilled, F.col("backfill_department_id")).alias("department_id"))


def family_holders(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Each family's holder: selected among its members, backfilled, or null (orphan)."""
    groups = family_groups(eligible_member_rows(t, config))
    return holders_of(t, groups, config).select("family_id", "holder_member_id", "source")


# --------------------------------------------------------------------------- member fields

def member_codes(t: Tables) -> DataFrame:
    """Partner role and sex code of every member row."""
    return t.plan_member.select("member_id", recode_role().alias("role"), recode_sex().alias("sex_code"))


def plan_entry_columns(config: RunConfig, dates_from=None) -> dict:
    """Plan-entry fields of a member row (the ``dependente`` element of the documents).

    Dates are the run's unless ``dates_from`` (a column, e.g. the add-on start)
    is given, as in preview documents.
    """
    p = config.partner
    run = run_time(config)
    source = run if dates_from is None else dates_from
    return {
        "role": recode_role(),
        "sex": recode_sex(),
        "name": cut_or_empty("name", config.name_width),
        "mother_name": cut_or_empty("mother_name", config.name_width),
        "birth_date": F.coalesce(day_text("born_at"), F.lit("")),
        "cpf": digits("cpf"),
        "plan": F.lit(p.plan).cast("int"),
        "plan_value": F.lit(p.plan_value),
        "waiting": F.lit(p.waiting).cast("int"),
        "clerk": F.lit(p.clerk).cast("int"),
        "first_payment": month_text(source),
        "register_date": day_text(source),
    }


def member_plan_entries(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Each eligible member recoded into the partner's plan-entry fields."""
    cols = plan_entry_columns(config)
    return eligible_member_rows(t, config).select("member_id", *[c.alias(n) for n, c in cols.items()])


# --------------------------------------------------------------------------- contacts

def contact_candidates(t: Tables) -> DataFrame:
    """Primary phones (priority 1) and primary e-mails (priority 2) of each person."""
    phones = t.person_phone.filter(F.col("is_primary") == "S").select(
        "person_id", compose_phone().alias("contact"), recode_phone_type().alias("contact_type"),
        F.lit(PHONE_PRIORITY).alias("priority"))
    emails = t.person_email.filter(F.col("is_primary") == "S").select(
        "person_id", F.col("email").alias("contact"),
        F.lit(EMAIL_CONTACT_TYPE).cast("int").alias("contact_type"), F.lit(EMAIL_PRIORITY).alias("priority"))
    return phones.unionByName(emails)


def best_contact(t: Tables, persons: DataFrame | None = None) -> DataFrame:
    """One contact per person: phone before e-mail, then smallest value and type (nulls last).

    A primary phone of unknown type wins and hides the e-mail, as the partner
    documents expect.  ``persons`` (a ``person_id`` column) limits the work to
    the people who need a contact; the semi-join and the aggregation share one
    partitioning by person.
    """
    c = contact_candidates(t)
    if persons is not None:
        c = c.join(persons.select("person_id").distinct(), "person_id", "left_semi")
    order = [F.col("priority"), *nulls_last("contact"), *nulls_last("contact_type")]
    return best_per_key(c, ["person_id"], order, ["contact", "contact_type"])


# --------------------------------------------------------------------------- addresses

def house_number_forms(t: Tables) -> DataFrame:
    """Numeric and text forms of every distinct raw house number, with its address count."""
    return (t.person_address.groupBy("house_number").agg(F.count(F.lit(1)).alias("rows"))
            .select("house_number", house_number_numeric("house_number").alias("numeric"),
                    house_number_text("house_number").alias("text"), "rows"))


def first_address(t: Tables, persons: DataFrame | None = None) -> DataFrame:
    """Per person, the address with the smallest postal code, then house number (nulls last)."""
    a = t.person_address
    if persons is not None:
        a = a.join(persons.select("person_id").distinct(), "person_id", "left_semi")
    order = [*nulls_last("postal_code"), *nulls_last("house_number")]
    return best_per_key(a, ["person_id"], order, ["postal_code", "house_number"])


def member_locations(rows: DataFrame, t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Member rows with ``postal_code`` (digits) and the raw ``house_number_raw`` of the chosen address.

    In the live rules the address postal code wins over the contract's; the
    other variants use the contract's.
    """
    addr = first_address(t, rows).select("person_id", F.col("postal_code").alias("_addr_pc"),
                                   F.col("house_number").alias("house_number_raw"))
    contract_pc = t.contract.select("contract_id", F.col("postal_code").alias("_contract_pc"),
                                    F.col("nature").alias("contract_nature"))
    df = rows.join(addr, "person_id", "left").join(contract_pc, "contract_id", "left")
    from_contract = F.nullif(digits("_contract_pc"), F.lit(""))
    if config.address_postal_code:
        pc = F.coalesce(F.nullif(digits("_addr_pc"), F.lit("")), from_contract)
    else:
        pc = from_contract
    return df.withColumn("postal_code", pc).drop("_addr_pc", "_contract_pc")


def member_address(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Each eligible member's postal code and house number text.

    The eligible rows are written once: the address pick is limited to their
    people, and that restriction reads the written rows.
    """
    rows = member_locations(materialize(eligible_member_rows(t, config), "eligible_rows"), t, config)
    return rows.select("member_id", "postal_code",
                       house_number_digits_text("house_number_raw").alias("house_number"))


def postal_keys(t: Tables) -> DataFrame:
    """Distinct non-empty digit strings of the postal codes in use."""
    a = t.contract.select(digits("postal_code").alias("postal_code"))
    b = t.person_address.select(digits("postal_code").alias("postal_code"))
    return a.unionByName(b).filter(F.col("postal_code") != "").distinct()


def postal_answers(t: Tables) -> DataFrame:
    """Every recorded postal answer read into the partner's address ids, one row per postal code.

    ``resolved`` is true only for a usable answer; the id fields are null otherwise.
    """
    v = bodies.parse("body")
    dados = bodies.field(v, "dados")
    ok = (is_2xx("http_status") & (bodies.shape("body", v) == "object")
          & bodies.number_equals(v, "codigo", 1)
          & dados.isNotNull() & ~F.coalesce(F.is_variant_null(dados), F.lit(False)))

    def part(name: str, typ: str):
        return F.when(ok, F.try_variant_get(dados, f"$.{name}", typ))

    return responses(
        t, POSTAL, resolved=ok,
        street_type_id=part("IdTipoLogradouro", "int"),
        street=part("Logradouro", "string"),
        district_id=part("IdBairro", "int"),
        city_id=part("IdMunicipio", "int"),
        state_id=part("IdUf", "int"),
        state=part("Uf", "string")).withColumnRenamed("key", "postal_code")


def resolve_postal(keys: DataFrame, t: Tables) -> DataFrame:
    """Partner address ids of the postal codes in ``keys``; a code without a usable answer is unresolved."""
    return (keys.join(postal_answers(t), "postal_code", "left")
            .withColumn("resolved", F.coalesce("resolved", F.lit(False))))


def postal_address_lookup(t: Tables) -> DataFrame:
    """Every distinct postal code in use resolved to the partner's street, district, city and state."""
    return resolve_postal(postal_keys(t), t)


def orphan_families(t: Tables, config: RunConfig = DEFAULT) -> DataFrame:
    """Families that get no document because no holder could be found, with the reason.

    ``holder_missing``: no member row has the family's id; ``holder_inactive``:
    it is not active; ``holder_not_typed``: it is active but not typed as holder;
    ``holder_unmapped``: its employer has no department mapping.  These are the
    rejects an operator follows up on before the next run.
    """
    groups = materialize(family_groups(eligible_member_rows(t, config)), "family_groups")
    holders = holders_of(t, groups, config).filter(F.col("holder_member_id").isNull()).select("family_id")
    pm = t.plan_member.select(F.col("member_id").alias("family_id"), "status", "member_type")
    reason = (F.when(F.col("status").isNull() & F.col("member_type").isNull() & ~F.col("_exists"),
                     "holder_missing")
              .when(F.coalesce(F.col("status") != "A", F.lit(True)), "holder_inactive")
              .when(F.coalesce(F.col("member_type") != "T", F.lit(True)), "holder_not_typed")
              .otherwise("holder_unmapped"))
    return (holders.join(groups.select("family_id", "member_count"), "family_id")
            .join(pm.withColumn("_exists", F.lit(True)), "family_id", "left")
            .withColumn("_exists", F.coalesce("_exists", F.lit(False)))
            .select("family_id", "member_count", reason.alias("reason")))
