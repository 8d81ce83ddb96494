"""Hand-written cases for the rules that are easy to get wrong.

All names, taxpayer numbers, tax ids and partner answers below are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rostersync.config import RunConfig
from rostersync.plans import departments, eligibility, enrolment, families, presence

TS = dt.datetime(2024, 1, 10, 9, 0)
DENTAL = 301000101
CNPJ = "11111111000111"
CAEPF = "22222222000122"


def member(mid, holder=None, contract=10, mtype="T", status="A", cpf=None, sex="M", kinship=None, **kw):
    row = dict(member_id=mid, holder_id=holder, contract_id=contract, person_id=mid, name=f"Person {mid}",
               mother_name=None, born_at=dt.datetime(1980, 5, 4), cpf=cpf, id_number="123", id_issuer=None,
               sex=sex, status=status, member_type=mtype, kinship=kinship, enrolled_at=TS)
    row.update(kw)
    return row


def addon(mid, product=DENTAL, cancelled=None, started=TS, recorded=TS):
    return dict(member_id=mid, product_id=product, started_at=started, cancelled_at=cancelled, recorded_at=recorded)


def base(**over):
    rows = dict(
        company=[dict(company_id=1, name="Acme", cnpj=CNPJ, caepf=None, status="A")],
        contract=[dict(contract_id=10, company_id=1, nature="3", postal_code="01000-000")],
        department_map=[dict(tax_id=CNPJ, department_id=500)],
        plan_member=[member(1, holder=1, cpf="00000000191")],
        member_addon=[addon(1)],
        presence_log=[], partner_response=[], person_address=[], person_phone=[], person_email=[],
    )
    rows.update(over)
    return rows


def ids(df, col="member_id"):
    return sorted(r[col] for r in df.select(col).collect())


def response(kind, key, status, body, error=None):
    return dict(kind=kind, key=key, http_status=status, body=body, error=error, responded_at=TS)


# --------------------------------------------------------------------------- eligibility

def test_cancelled_or_missing_addon_is_not_eligible(tables_of):
    t = tables_of(**base(plan_member=[member(1, 1), member(2, 2), member(3, 3)],
                         member_addon=[addon(1), addon(2, cancelled=dt.datetime(2030, 1, 1)),
                                       addon(3, product=301000199)]))
    assert ids(eligibility.eligible_members(t)) == [1]


def test_company_mapped_by_both_ids_gives_one_row_and_cnpj_wins(tables_of):
    t = tables_of(**base(company=[dict(company_id=1, name="Acme", cnpj=CNPJ, caepf=CAEPF, status="A")],
                         department_map=[dict(tax_id=CAEPF, department_id=7), dict(tax_id=CNPJ, department_id=9),
                                         dict(tax_id=CNPJ, department_id=9)]))
    rows = eligibility.eligible_members(t).collect()
    assert [(r.member_id, r.department_id) for r in rows] == [(1, 9)]
    cd = departments.company_department(t).collect()
    assert [(r.company_id, r.matched_by, r.department_id) for r in cd] == [(1, "cnpj", 9)]


def test_caepf_only_mapping_is_live_but_not_preview(tables_of):
    t = tables_of(**base(company=[dict(company_id=1, name="Acme", cnpj=None, caepf=CAEPF, status="A")],
                         department_map=[dict(tax_id=CAEPF, department_id=7)]))
    assert ids(eligibility.eligible_members(t)) == [1]
    assert ids(eligibility.eligible_members(t, RunConfig(variant="preview"))) == []


def test_null_department_id_still_maps_and_is_not_pending(tables_of):
    t = tables_of(**base(department_map=[dict(tax_id=CNPJ, department_id=None)]))
    assert departments.pending_departments(t).count() == 0
    docs = enrolment.family_document(t).collect()
    assert json.loads(docs[0].payload)["responsavelFinanceiro"]["departamento"] == ""


def test_found_once_stays_excluded(tables_of):
    log = [dict(log_id=1, member_id=1, cpf="00000000191", status="ENCONTRADO", checked_at=TS),
           dict(log_id=2, member_id=1, cpf="00000000191", status="NAO_ENCONTRADO", checked_at=TS + dt.timedelta(days=3))]
    t = tables_of(**base(presence_log=log))
    assert ids(eligibility.eligible_members(t)) == []
    assert ids(eligibility.eligible_members(t, RunConfig(variant="preview"))) == [1]


def test_found_row_with_null_member_empties_the_live_selection(tables_of):
    log = [dict(log_id=1, member_id=None, cpf="99999999999", status="ENCONTRADO", checked_at=TS)]
    t = tables_of(**base(plan_member=[member(1, 1), member(2, 2)], member_addon=[addon(1), addon(2)],
                         presence_log=log))
    assert eligibility.eligible_members(t).count() == 0
    found = eligibility.members_ever_found(t).collect()
    assert [(r.member_id, r.found_checks) for r in found] == [(None, 1)]


def test_empty_text_counts_as_null_and_raw_tax_ids_are_compared(tables_of):
    t = tables_of(
        company=[dict(company_id=1, name="", cnpj="", caepf=CAEPF, status="A"),
                 dict(company_id=2, name="Beta", cnpj="11.111.111/0001-11", caepf=None, status="A"),
                 dict(company_id=3, name="Gama", cnpj=CNPJ, caepf=None, status="a")],
        contract=[dict(contract_id=10, company_id=1, nature="3"), dict(contract_id=11, company_id=2, nature="3"),
                  dict(contract_id=12, company_id=3, nature="3")],
        department_map=[dict(tax_id=CNPJ, department_id=1)])
    rows = {r.tax_id: (r.name, r.is_caepf) for r in departments.pending_departments(t).collect()}
    assert rows == {CAEPF: (None, 1), "11.111.111/0001-11": ("Beta", 0)}


# --------------------------------------------------------------------------- contacts and addresses

def test_primary_phone_of_unknown_type_hides_the_email(tables_of):
    t = tables_of(person_phone=[dict(person_id=1, area_code="11", number="55554444", phone_type="X", is_primary="S")],
                  person_email=[dict(person_id=1, email="a@example.com", is_primary="S")])
    row = families.best_contact(t).collect()[0]
    assert (row.contact, row.contact_type) == ("1155554444", None)


def test_phone_with_null_area_code_is_the_number_alone(tables_of):
    t = tables_of(person_phone=[dict(person_id=1, area_code=None, number="55554444", phone_type="C", is_primary="S"),
                                dict(person_id=2, area_code=None, number=None, phone_type="C", is_primary="S"),
                                dict(person_id=3, area_code="11", number="1", phone_type="R", is_primary="N")])
    got = {r.person_id: (r.contact, r.contact_type) for r in families.contact_candidates(t).collect()}
    assert got == {1: ("55554444", 1), 2: (None, 1)}


@pytest.mark.parametrize("raw,numeric,text,digits_text", [
    (" 007 ", 7, "007", "7"), ("S/N", 0, "S/N", "0"), (None, 0, "0", "0"), ("12A", 0, "12A", "0"),
    ("1500\t", 1500, "1500", "1500"), ("", 0, "0", "0"), ("km 4", 0, "km 4", "0"), (" 42 ", 42, "42", "42"),
])
def test_house_number_forms(spark, raw, numeric, text, digits_text):
    from pyspark.sql import functions as F

    from rostersync.functions.cleaning import house_number_digits_text, house_number_numeric, house_number_text
    df = spark.createDataFrame([(raw,)], "h string")
    r = df.select(house_number_numeric("h").alias("n"), house_number_text("h").alias("t"),
                  house_number_digits_text("h").alias("d"), F.lit(1)).collect()[0]
    assert (int(r.n), r.t, r.d) == (numeric, text, digits_text)


def _holder_family(tables_of, holder_status="A", holder_found=False, house="' 007 '"):
    log = ([dict(log_id=1, member_id=1, cpf="00000000191", status="ENCONTRADO", checked_at=TS)]
           if holder_found else [])
    return tables_of(**base(
        plan_member=[member(1, 1, cpf="00000000191", status=holder_status), member(2, 1, mtype="D", kinship="F",
                                                                                 cpf="00000000272", sex="F")],
        member_addon=[addon(1), addon(2)], presence_log=log,
        person_address=[dict(person_id=1, postal_code="01000-000", house_number=house.strip("'"))]))


def test_selected_holder_house_number_is_numeric_text(tables_of):
    t = _holder_family(tables_of)
    doc = json.loads(enrolment.family_document(t).collect()[0].payload)
    assert doc["responsavelFinanceiro"]["endereco"]["numero"] == "7"
    assert [d["tipo"] for d in doc["dependente"]] == [1, 4]


def test_backfilled_holder_is_first_and_keeps_house_number_text(tables_of):
    t = _holder_family(tables_of, holder_found=True)
    rows = enrolment.family_document(t).collect()
    assert [(r.family_id, r.holder_member_id, r.source) for r in rows] == [(1, 1, "backfilled")]
    doc = json.loads(rows[0].payload)
    assert doc["responsavelFinanceiro"]["endereco"]["numero"] == "007"
    assert [d["cpf"] for d in doc["dependente"]] == ["00000000191", "00000000272"]


def test_inactive_holder_makes_an_orphan_family(tables_of):
    t = _holder_family(tables_of, holder_status="C")
    holders = families.family_holders(t).collect()
    assert [(r.family_id, r.holder_member_id, r.source) for r in holders] == [(1, None, None)]
    assert enrolment.family_document(t).count() == 0


def test_holder_without_sex_or_cpf_and_failed_postal_lookup(tables_of):
    t = tables_of(**base(plan_member=[member(1, 1, cpf=None, sex=None)],
                         partner_response=[response("postal", "01000000", None, None, "timeout")]))
    doc = json.loads(enrolment.family_document(t).collect()[0].payload)
    party = doc["responsavelFinanceiro"]
    assert (party["sexo"], party["cpf"], party["matricula"]) == (0, "", "MAT-")
    assert party["identidadeOrgaoExpeditor"] == "SSP"
    addr = party["endereco"]
    assert addr == {"cep": "01000000", "tipoLogradouro": None, "logradouro": "", "numero": "0", "complemento": "",
                    "bairro": None, "municipio": None, "uf": None, "descricaoUf": ""}
    assert party["contatoResponsavelFinanceiro"] == []


def test_postal_code_text_one_does_not_resolve(tables_of):
    t = tables_of(contract=[dict(contract_id=10, company_id=1, nature="3", postal_code="01000000"),
                            dict(contract_id=11, company_id=1, nature="3", postal_code="02000000")],
                  partner_response=[
                      response("postal", "01000000", 200, '{"codigo":"1","dados":{"IdUf":7}}'),
                      response("postal", "02000000", 200, '{"codigo": 1, "dados": {"IdUf": 7, "Uf": "SP"}}')])
    got = {r.postal_code: (r.resolved, r.state_id, r.state) for r in families.postal_address_lookup(t).collect()}
    assert got == {"01000000": (False, None, None), "02000000": (True, 7, "SP")}


# --------------------------------------------------------------------------- delivery

def test_only_the_number_three_sends_a_family_to_the_dependent_path(tables_of):
    pm = [member(1, 1, cpf="00000000191"), member(2, 1, mtype="D", kinship="E", cpf="00000000272"),
          member(3, 3, cpf="00000000353", contract=10), member(4, 3, mtype="A", cpf="00000000434")]
    answers = [response("family_delivery", "1", 200, '{"resultCode":3}'),
               response("family_delivery", "3", 200, '{"resultCode":"3"}'),
               response("member_lookup", "00000000191", 200, '[{"matricula_contrato_familia": 777}]'),
               response("member_lookup", "00000000353", 200, '[{"matricula_contrato_familia": 888}]'),
               response("dependent_delivery", "2", 400, '{"message":"rejected"}', "failed")]
    t = tables_of(**base(plan_member=pm, member_addon=[addon(i) for i in range(1, 5)], partner_response=answers))
    routes = {r.family_id: r.to_dependents for r in enrolment.route_existing_holders(t).collect()}
    assert routes == {1: True, 3: False}
    deps = enrolment.dependents_to_send(t).collect()
    assert [(r.member_id, r.family_id, r.registration_id) for r in deps] == [(2, 1, 777)]
    status = enrolment.dependent_delivery_status(t).collect()
    assert [(r.member_id, r.status, r.message) for r in status] == [(2, "ERRO_DEP", "rejected")]
    doc = json.loads(enrolment.dependent_document(t).collect()[0].payload)
    assert doc["responsavelFinanceiro"]["codigo"] == 777 and doc["contatoDependente"] == []
    log = {(r.member_id, r.kind): r.status for r in enrolment.delivery_log_rows(t).collect()}
    assert log == {(1, "family"): "OK_VIDA", (3, "family"): "OK_VIDA", (2, "dependent"): "ERRO_DEP"}


# --------------------------------------------------------------------------- presence

def test_two_members_sharing_a_cpf_share_one_lookup(tables_of):
    pm = [member(1, 1, cpf="000.000.001-91"), member(2, 2, cpf="00000000191")]
    t = tables_of(**base(plan_member=pm, member_addon=[addon(1), addon(2)],
                         partner_response=[response("member_lookup", "00000000191", 200, "[{}, {}]")]))
    keys = presence.distinct_lookup_keys(t).collect()
    assert [(r.cpf, r.member_count) for r in keys] == [("00000000191", 2)]
    rows = presence.audit_presence(t).collect()
    assert sorted((r.member_id, r.status, r.message) for r in rows) == [
        (1, "ENCONTRADO", "Encontrado(s) 2 registro(s) na API"),
        (2, "ENCONTRADO", "Encontrado(s) 2 registro(s) na API")]


def test_key_list_report_lines(tables_of):
    t = tables_of(cpf_list=[dict(position=1, cpf="000.000.001-91\r"), dict(position=2, cpf="n/a"),
                            dict(position=3, cpf="00000000191"), dict(position=4, cpf="5")],
                  partner_response=[response("member_lookup", "00000000191", 500, None, "a;\r\nb"),
                                    response("member_lookup", "5", 200, "{}")])
    lines = [r.line for r in presence.audit_key_list(t).collect()]
    assert lines == ["00000000191;ERRO;500;a b", "00000000191;ERRO;500;a b",
                     "5;NAO_ENCONTRADO;200;Nenhum registro encontrado na API"]
    keys = [(r.position, r.first_position) for r in presence.usable_list_keys(t).collect()]
    assert keys == [(1, 1), (3, 1), (4, 4)]


# --------------------------------------------------------------------------- departments

def test_conflict_with_status_409_is_an_error_without_lookup(tables_of):
    t = tables_of(**base(
        department_map=[],
        partner_response=[response("department_create", CNPJ, 409,
                                   '{"Erro": "Já existe um Departamento cadastrado com esse CNPJ"}'),
                          response("department_lookup", CNPJ, 200, '{"depId": 5}')]))
    rows = departments.department_outcomes(t).collect()
    assert [(r.outcome, r.origin, r.http_status) for r in rows] == [("error", None, 409)]
    assert rows[0].message == "Já existe um Departamento cadastrado com esse CNPJ"


def test_conflict_recovered_by_lookup_and_upserted(tables_of):
    t = tables_of(**base(
        department_map=[dict(tax_id="33333333000133", department_id=1)],
        partner_response=[response("department_create", CNPJ, 400,
                                   '[{"Erro": "Já existe um Departamento cadastrado com esse CNPJ"}]'),
                          response("department_lookup", CNPJ, 200, '{"depid": "55"}')]))
    rows = departments.sync_departments(t).collect()
    assert [(r.tax_id, r.outcome, r.origin, r.department_id) for r in rows] == [(CNPJ, "success", "GET", 55)]
    mapping = sorted(tuple(r) for r in departments.upsert_department_map(t).collect())
    assert mapping == [("11111111000111", 55), ("33333333000133", 1)]


def test_reconciliation_and_repair_disagree_on_missing_remote_id(tables_of):
    t = tables_of(department_map=[dict(tax_id=CNPJ, department_id=7), dict(tax_id=CAEPF, department_id=7),
                                  dict(tax_id="44444444000144", department_id=8), dict(tax_id="n/a", department_id=1)],
                  partner_response=[response("department_lookup", CNPJ, 200, f'{{"CNPJ": "{CNPJ}"}}'),
                                    response("department_lookup", CAEPF, 200, f'{{"depId": "7", "cnpj": "{CAEPF}"}}'),
                                    response("department_lookup", "44444444000144", 200, "null")])
    verify = {r.tax_id: r["class"] for r in departments.verify_departments(t).collect()}
    assert verify == {CNPJ: "OK", CAEPF: "OK", "44444444000144": "ERRO_API"}
    repair = {r.tax_id: r.action for r in departments.repair_departments(t).collect()}
    assert repair == {CNPJ: "IGNORADO", CAEPF: "INALTERADO", "44444444000144": "ERRO"}
    summary = departments.reconciliation_summary(t).collect()[0]
    assert tuple(summary) == (4, 2, 0, 1)


# --------------------------------------------------------------------------- follow-up reports

def test_sync_backlog_keeps_failed_and_skipped_tax_ids(tables_of):
    # Made-up employers: 1 created, 2 rejected, 3 unanswered, 4 has no digit in its tax id.
    other, third = "33333333000133", "44444444000144"
    t = tables_of(**base(
        company=[dict(company_id=1, name="Acme", cnpj=CNPJ, caepf=None, status="A"),
                 dict(company_id=2, name="Beta", cnpj=other, caepf=None, status="A"),
                 dict(company_id=3, name="Gama", cnpj=third, caepf=None, status="A"),
                 dict(company_id=4, name="Delta", cnpj="n/a", caepf=None, status="A")],
        contract=[dict(contract_id=10, company_id=1, nature="3"), dict(contract_id=20, company_id=2, nature="3"),
                  dict(contract_id=21, company_id=2, nature="3"), dict(contract_id=30, company_id=3, nature="3"),
                  dict(contract_id=40, company_id=4, nature="3")],
        department_map=[],
        plan_member=[member(1, 1, contract=10), member(2, 2, contract=20, enrolled_at=dt.datetime(2023, 1, 1)),
                     member(3, 2, contract=21, mtype="D", enrolled_at=dt.datetime(2022, 6, 1)),
                     member(4, 4, contract=21, status="C"), member(5, 5, contract=21),
                     member(6, 6, contract=40)],
        member_addon=[addon(1), addon(2), addon(3), addon(3), addon(4), addon(5, cancelled=TS), addon(6)],
        partner_response=[response("department_create", CNPJ, 200, '{"depid": 9}'),
                          response("department_create", other, 500,
                                   '{"error": "Request failed with status code 500"}')]))
    rows = {r.tax_id: r for r in eligibility.department_sync_backlog(t).collect()}
    assert sorted(rows) == sorted([other, third, "n/a"])
    beta = rows[other]
    assert (beta.outcome, beta.http_status, beta.message) == ("error", 500, "Request failed with status code 500")
    # Members 2 and 3 block it (3 holds two identical add-on rows); 4 is cancelled, 5's add-on is cancelled.
    assert (beta.waiting_since, beta.blocked_members) == (dt.datetime(2022, 6, 1), 2)
    assert beta.waiting_days == (dt.date(2026, 1, 5) - dt.date(2022, 6, 1)).days
    assert (rows[third].outcome, rows[third].blocked_members, rows[third].waiting_since) == ("error", 0, None)
    assert (rows["n/a"].outcome, rows["n/a"].blocked_members) == ("skipped", 1)


def test_status_changes_skip_errors_and_order_by_check_time(tables_of):
    day = dt.timedelta(days=1)
    log = [dict(log_id=10, member_id=1, status="ENCONTRADO", checked_at=TS + 2 * day),
           dict(log_id=11, member_id=1, status="NAO_ENCONTRADO", checked_at=TS),
           dict(log_id=12, member_id=1, status="ERRO", checked_at=TS + 3 * day),
           dict(log_id=13, member_id=1, status="ENCONTRADO", checked_at=TS + 4 * day),
           dict(log_id=15, member_id=1, status="NAO_ENCONTRADO", checked_at=TS + 5 * day),
           dict(log_id=14, member_id=1, status="ENCONTRADO", checked_at=TS + 5 * day),
           dict(log_id=20, member_id=None, status="ENCONTRADO", checked_at=TS),
           dict(log_id=21, member_id=None, status="NAO_ENCONTRADO", checked_at=TS + day),
           dict(log_id=30, member_id=2, status="NAO_ENCONTRADO", checked_at=TS)]
    t = tables_of(**base(presence_log=log))
    got = [(r.previous_log_id, r.previous_status, r.log_id, r.status)
           for r in presence.presence_status_changes(t).orderBy("checked_at", "log_id").collect()]
    assert got == [(11, "NAO_ENCONTRADO", 10, "ENCONTRADO"), (14, "ENCONTRADO", 15, "NAO_ENCONTRADO")]


def test_document_gaps_flag_blank_parts(tables_of):
    # Made-up holder 1 has no taxpayer number, contact or postal answer; holder 2 is complete.
    t = tables_of(**base(
        plan_member=[member(1, 1, cpf=None), member(2, 2, cpf="00000000272", person_id=2)],
        member_addon=[addon(1), addon(2)],
        person_phone=[dict(person_id=2, area_code="11", number="55554444", phone_type="C", is_primary="S")],
        person_address=[dict(person_id=2, postal_code="02000000", house_number="10")],
        partner_response=[response("postal", "02000000", 200,
                                   '{"codigo": 1, "dados": {"IdMunicipio": 7, "IdUf": 1, "Uf": "SP"}}')]))
    rows = [tuple(r) for r in enrolment.document_gaps(t).collect()]
    assert rows == [(1, 1, "selected", True, False, True, True, False, False)]


def test_shared_department_ids_compare_digits(tables_of):
    # Made-up mapping: id 5 on one tax id in two spellings, id 6 on three tax ids, nulls ignored.
    t = tables_of(department_map=[
        dict(tax_id=CNPJ, department_id=5), dict(tax_id="11.111.111/0001-11", department_id=5),
        dict(tax_id=CAEPF, department_id=6), dict(tax_id="33333333000133", department_id=6),
        dict(tax_id="33.333.333/0001-33", department_id=6), dict(tax_id="44444444000144", department_id=6),
        dict(tax_id=None, department_id=6), dict(tax_id="n/a", department_id=6),
        dict(tax_id="55555555000155", department_id=None), dict(tax_id="66666666000166", department_id=None)])
    rows = [tuple(r) for r in departments.shared_department_ids(t).collect()]
    assert rows == [(6, 3, 4, CAEPF, "44444444000144")]


def test_addon_arrival_lag_buckets_whole_days(tables_of):
    # Made-up add-on rows recorded on one day with starts at bucket edges; times of day are ignored.
    rec = dt.datetime(2024, 3, 10, 1, 0)
    starts = [None, rec + dt.timedelta(days=2), rec - dt.timedelta(hours=2), rec - dt.timedelta(days=1),
              rec - dt.timedelta(days=2), rec - dt.timedelta(days=7), rec - dt.timedelta(days=8),
              rec - dt.timedelta(days=365), rec - dt.timedelta(days=366)]
    rows = [addon(i, started=s, recorded=rec) for i, s in enumerate(starts)]
    rows.append(addon(99, product=301000199, started=None, recorded=rec))
    t = tables_of(member_addon=rows)
    got = eligibility.addon_arrival_lag(t).collect()
    assert [tuple(r) for r in got] == [("2024-03", 9, 1, 1, 2, 2, 1, 0, 1, 1, 366)]


def test_answers_without_fields_are_empty_and_only_json_null_is_an_error(tables_of):
    bodies = {"1": None, "2": "[1]", "3": "null", "4": "not json", "5": '{"depId": "12a", "CNPJ": "5"}', "6": '{"depId": 0, "nr_cgc": ""}'}
    t = tables_of(department_map=[dict(tax_id=k, department_id=3) for k in bodies],
                  partner_response=[response("department_lookup", k, 200, body) for k, body in bodies.items()])
    verify = {r.tax_id: r["class"] for r in departments.verify_departments(t).collect()}
    assert verify == {"1": "SEM_DADOS_API", "2": "SEM_DADOS_API", "3": "ERRO_API", "4": "SEM_DADOS_API", "5": "DIVERGENCIA", "6": "SEM_DADOS_API"}
    repair = {r.tax_id: r.action for r in departments.repair_departments(t).collect()}
    assert repair == {"1": "IGNORADO", "2": "IGNORADO", "3": "ERRO", "4": "IGNORADO", "5": "ERRO", "6": "IGNORADO"}
