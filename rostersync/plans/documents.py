"""Nested enrolment documents, built as Spark structs and serialised at the edge.

The family document carries a financial party (the holder, with address
and contact) and one plan entry per member, holder included.  The
dependent document enrols a single dependent under a family the partner
already knows.  Field names and order are the partner's wire format; nulls
are written, not dropped (``to_json`` with ``ignoreNullFields=false``).
Per-family member arrays are assembled by ``collect_list`` over the family
key, after all per-member work is done row-wise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, RunConfig
from ..functions.cleaning import (blank_null, cut_or_empty, day_text, month_text, digits,
                                  house_number_digits_text, house_number_text)
from ..operators.materialize import materialize
from ..sources.tables import Tables
from .eligibility import eligible_member_rows, family_id_of
from .families import best_contact, family_groups, family_key, holders_of, member_locations, plan_entry_columns, postal_answers, run_time

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_keep_nulls(c: Column) -> Column:
    """JSON text of a struct or array, writing null fields."""
    return F.to_json(c, JSON_OPTIONS)


def plan_entry_struct(config: RunConfig, dates_from: Column | None = None,
                      extra: list[Column] | None = None) -> Column:
    """One ``dependente`` element of a document, in wire order."""
    cols = plan_entry_columns(config, dates_from)
    entry = [
        cols["role"].alias("tipo"),
        cols["name"].alias("nome"),
        cols["birth_date"].alias("dataNascimento"),
        cols["cpf"].alias("cpf"),
        cols["sex"].alias("sexo"),
        cols["plan"].alias("plano"),
        cols["plan_value"].alias("planoValor"),
        cols["mother_name"].alias("nomeMae"),
        cols["waiting"].alias("carenciaAtendimento"),
        cols["first_payment"].alias("MMYYYY1Pagamento"),
        cols["clerk"].alias("funcionarioCadastro"),
        cols["register_date"].alias("dataCadastroLoteContrato"),
    ]
    return F.struct(*entry, *(extra or []))


def holder_addon_starts(holders: DataFrame, t: Tables, config: RunConfig) -> DataFrame:
    """The dates that preview and legacy documents take from each family's holder.

    Returns family_id, holder_started_at (a selected holder's newest live
    dental add-on start, a backfilled one's newest start of any add-on),
    signed_at and first_paid_at.  Legacy documents of selected holders carry
    the run's date, and so does the signature of a preview whose backfilled
    holder has no add-on start.
    """
    live = F.col("product_id").isin(*config.dental_products) & F.col("cancelled_at").isNull()
    starts = t.member_addon.groupBy(F.col("member_id").alias("holder_member_id")).agg(
        F.max("started_at").alias("_any"), F.max(F.when(live, F.col("started_at"))).alias("_live"))
    backfilled = F.col("source") == "backfilled"
    started = F.col("holder_started_at")
    if config.variant == "preview":
        signed, paid = F.when(backfilled, F.coalesce(started, run_time(config))).otherwise(started), started
    else:
        signed = paid = F.when(backfilled, started).otherwise(run_time(config))
    return (holders.filter(F.col("holder_member_id").isNotNull()).select("family_id", "holder_member_id", "source")
            .join(starts, "holder_member_id", "left")
            .withColumn("holder_started_at", F.when(backfilled, F.col("_any")).otherwise(F.col("_live")))
            .select("family_id", "holder_started_at", signed.alias("signed_at"), paid.alias("first_paid_at")))


def preview_entry_dates(t: Tables, config: RunConfig = DEFAULT, member_ids: DataFrame | None = None) -> DataFrame:
    """Registration day and first payment month that the preview documents carry for each member.

    Preview rules: CNPJ-only mapping and no exclusion of found members.  A
    member whose add-on has no start is registered on its holder's date and
    has no first payment.  ``member_ids`` restricts to chosen members; by
    default every member is a candidate.
    """
    config = config.with_(variant="preview")
    rows = materialize(eligible_member_rows(t, config, member_ids).withColumn("family_id", family_id_of())
                       .select("member_id", "family_id", "holder_id", "member_type", "department_id", "addon_started_at"), "preview_members")
    starts = holder_addon_starts(holders_of(t, family_groups(rows), config), t, config).select("family_id", "signed_at")
    return rows.join(starts, "family_id", "left").select(
        "member_id", day_text(F.coalesce("addon_started_at", "signed_at")).alias("register_date"),
        month_text("addon_started_at").alias("first_payment"))


def _member_entry(config: RunConfig) -> Column:
    """A member's plan entry.

    A preview dates it by the member's own add-on start, else by the holder's
    signature; the month of the first payment is only ever the member's own.
    A legacy document dates a backfilled holder by its add-on start.
    """
    if config.variant == "live":
        return plan_entry_struct(config)
    own = F.col("addon_started_at")
    if config.variant == "legacy":
        return plan_entry_struct(config, F.when(F.col("_first") == 0, own).otherwise(run_time(config)))
    return (plan_entry_struct(config, F.coalesce(own, F.col("signed_at")))
            .withField("MMYYYY1Pagamento", month_text("addon_started_at")))


def holder_member_rows(holders: DataFrame, t: Tables) -> DataFrame:
    """The families that have a holder, each with every column of the holder's member row.

    They are written once: the member entries, the contact and the address all
    read this small table instead of joining the member table again.  Every
    holder is an active member typed as one, so only those are joined.
    """
    people = (t.plan_member.filter((F.col("status") == "A") & (F.col("member_type") == "T"))
              .withColumnRenamed("member_id", "holder_member_id"))
    return materialize(holders.filter(F.col("holder_member_id").isNotNull()).join(people, "holder_member_id"), "holder_rows")


def family_members(rows: DataFrame, holders: DataFrame, t: Tables, config: RunConfig) -> DataFrame:
    """(family_id, dependente array) with a backfilled holder first, then members by id.

    ``holders`` are :func:`holder_member_rows`.
    """
    key = family_key(holders)
    holder_rows = (holders.filter(F.col("source") == "backfilled").withColumnRenamed("holder_member_id", "member_id")
                   .withColumn("addon_started_at", F.lit(None).cast("timestamp_ntz"))
                   .withColumn("_first", F.lit(0)))
    if config.variant != "live":
        starts = holder_addon_starts(holders, t, config)
        holder_rows = (holder_rows.drop("addon_started_at").join(starts, "family_id", "left")
                       .withColumnRenamed("holder_started_at", "addon_started_at"))
    members = rows.withColumn("_first", F.lit(1))
    cols = [*key, "member_id", "_first", "member_type", "kinship", "sex", "name",
            "mother_name", "born_at", "cpf", "addon_started_at"]
    both = members.select(*cols).unionByName(holder_rows.select(*cols))
    with_holder = both.join(holders.select(*key), key, "left_semi")
    if config.variant != "live":
        with_holder = with_holder.join(starts, "family_id", "left")
    packed = F.struct(F.col("_first").alias("o1"), F.col("member_id").alias("o2"), _member_entry(config).alias("e"))
    return (with_holder.groupBy(*key).agg(F.array_sort(F.collect_list(packed)).alias("_m"))
            .select(*key, F.transform("_m", lambda x: x["e"]).alias("dependente")))


def holder_locations(holders: DataFrame, t: Tables, config: RunConfig) -> DataFrame:
    """Holder member rows with their postal code (digits) and raw house number."""
    h = holders.filter(F.col("holder_member_id").isNotNull())
    pm = t.plan_member.withColumnRenamed("member_id", "holder_member_id")
    return member_locations(h.join(pm, "holder_member_id"), t, config)


def holder_details(holders: DataFrame, t: Tables, config: RunConfig) -> DataFrame:
    """Holder rows with department, postal code, house number text, resolved address and contact.

    ``holders`` are :func:`holder_member_rows`; the contact and the address are
    picked only for their people.  The address answers are joined as one row
    per postal code; a holder without a usable answer gets ``resolved`` null,
    which the document reads as unresolved.
    """
    df = holders.join(best_contact(t, holders), "person_id", "left")
    df = member_locations(df, t, config)
    selected_numeric = config.variant != "preview"
    number = (F.when((F.col("source") == "selected") & F.lit(selected_numeric),
                     house_number_digits_text("house_number_raw"))
              .otherwise(house_number_text("house_number_raw")))
    df = df.withColumn("house_number", number)
    if config.variant != "live":
        df = df.join(holder_addon_starts(holders, t, config), "family_id", "left")
    return df.join(postal_answers(t), "postal_code", "left")


def family_document_struct(config: RunConfig) -> Column:
    """The family document over a holder-details row with ``dependente``.

    It is dated by the run; preview and legacy documents as :func:`holder_addon_starts` says.
    """
    p = config.partner
    run_day = day_text(run_time(config) if config.variant == "live" else F.col("signed_at"))
    cpf = digits("cpf")
    resolved = F.coalesce(F.col("resolved"), F.lit(False))
    address = F.struct(
        F.col("postal_code").alias("cep"),
        F.when(resolved, F.col("street_type_id")).alias("tipoLogradouro"),
        F.when(resolved, F.coalesce(F.col("street"), F.lit(""))).otherwise(F.lit("")).alias("logradouro"),
        F.col("house_number").alias("numero"),
        F.lit("").alias("complemento"),
        F.when(resolved, F.col("district_id")).alias("bairro"),
        F.when(resolved, F.col("city_id")).alias("municipio"),
        F.when(resolved, F.col("state_id")).alias("uf"),
        F.when(resolved, F.coalesce(F.col("state"), F.lit(""))).otherwise(F.lit("")).alias("descricaoUf"),
    )
    has_contact = (F.coalesce(F.col("contact"), F.lit("")) != "") & (F.coalesce(F.col("contact_type"), F.lit(0)) != 0)
    contacts = F.filter(F.array(F.when(has_contact, F.struct(F.col("contact_type").alias("tipo"),
                                                             F.col("contact").alias("dado")))),
                        lambda x: x.isNotNull())
    signature = run_day.alias("dataAssinaturaContrato")
    codes = dict(config.contract_code_by_nature)
    contract_code = F.lit(p.contract_code)
    if codes:
        by_nature = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
        contract_code = F.coalesce(F.try_element_at(by_nature, F.col("contract_nature")), contract_code)
    party = [
        contract_code.cast("int").alias("codigoContrato"),
        cut_or_empty("name", config.name_width).alias("nome"),
        F.coalesce(day_text("born_at"), F.lit("")).alias("dataNascimento"),
        cpf.alias("cpf"),
        F.when(F.col("sex") == "M", 1).otherwise(0).cast("int").alias("sexo"),
        blank_null("id_number").alias("identidadeNumero"),
        F.coalesce(blank_null("id_issuer"), F.lit(p.default_issuer)).alias("identidadeOrgaoExpeditor"),
        F.concat(F.lit("MAT-"), cpf).alias("matricula"),
        run_day.alias("dataApresentacao"),
    ]
    if config.variant == "live":
        party.append(signature)
    party += [
        F.lit(p.due_day).alias("diaVencimento"),
        F.lit(p.payment_type).cast("int").alias("tipoPagamento"),
        F.lit(p.sale_origin).cast("int").alias("origemVenda"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("")).alias("departamento"),
    ]
    if config.variant != "live":
        party.append(signature)
    party += [
        address.alias("endereco"),
        F.lit(p.status_change_flag).cast("int").alias("fl_AlteraSituacao"),
        contacts.alias("contatoResponsavelFinanceiro"),
    ]
    partner_code = F.coalesce(F.nullif(F.lit(p.partner_code), F.lit(p.staging_partner_code)),
                              F.lit(DEFAULT.partner.partner_code))
    return F.struct(
        F.lit(p.retained_commission).alias("parcelaRetidaComissao"),
        F.lit(p.include_fees).alias("incluirMensalidades"),
        F.struct(partner_code.cast("int").alias("codigo"),
                 F.lit(p.billing_type).cast("int").alias("tipoCobranca"),
                 F.lit(p.adhesion).cast("int").alias("adesionista"),
                 F.lit(p.max_fee_id).alias("maxMensalidadeId")).alias("parceiro"),
        F.struct(*party).alias("responsavelFinanceiro"),
        F.col("dependente"),
    )


def dependent_document_struct(config: RunConfig) -> Column:
    """The per-dependent document over an eligible member row with ``registration_id``."""
    p = config.partner
    run_day = day_text(run_time(config))
    extra = [
        F.lit("").alias("numeroProposta"), F.lit(0).alias("rcaId"),
        F.lit(0).alias("cd_orientacao_sexual"), F.lit("").alias("OutraOrientacaoSexual"),
        F.lit(0).alias("cd_ident_genero"), F.lit("").alias("OutraIdentidadeGenero"),
        F.lit("").alias("idExterno"), F.lit("").alias("numeroCarteira"),
        F.lit("").alias("observacaoUsuario"),
    ]
    party = [F.col("registration_id").alias("codigo")]
    if config.variant == "legacy":
        party.append(F.coalesce(day_text("backfilled_holder_started_at"), run_day)
                     .alias("dataAssinaturaContrato"))
    else:
        party += [run_day.alias("dataAssinaturaContrato"),
                  F.lit(p.status_change_flag).cast("int").alias("fl_AlteraSituacao")]
    partner_code = F.coalesce(F.nullif(F.lit(p.partner_code), F.lit(p.staging_partner_code)),
                              F.lit(DEFAULT.partner.partner_code))
    return F.struct(
        F.struct(partner_code.cast("int").alias("codigo"),
                 F.lit(p.adhesion).cast("int").alias("adesionista")).alias("parceiro"),
        F.struct(*party).alias("responsavelFinanceiro"),
        F.array(plan_entry_struct(config, None, extra)).alias("dependente"),
        F.array().cast("array<string>").alias("contatoDependente"),
    )
