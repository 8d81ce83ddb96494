"""Family and dependent documents rebuilt piece by piece from the reference SQL results."""

from __future__ import annotations

import json
import os

import pytest

from compare import duck_connection
from rostersync import jobs
from rostersync.plans import reference_sql

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def pieces(data_dir):
    con = duck_connection(os.path.join(data_dir, SCALE))

    def q(name):
        rel = con.sql(reference_sql(name))
        cols = list(rel.columns)
        return [dict(zip(cols, r)) for r in rel.fetchall()]

    return {
        "entries": {r["member_id"]: r for r in q("member_plan_entries")},
        "address": {r["member_id"]: r for r in q("member_address")},
        "postal": {r["postal_code"]: r for r in q("postal_address_lookup")},
        "contact": {r["person_id"]: r for r in q("best_contact")},
        "holders": {r["family_id"]: r for r in q("family_holders")},
        "families": {r["family_id"]: r for r in q("group_families")},
        "eligible": {r["member_id"]: r for r in q("eligible_members")},
        "deps": {r["member_id"]: r for r in q("dependents_to_send")},
    }


def entry_of(e):
    return {"tipo": e["role"], "nome": e["name"], "dataNascimento": e["birth_date"], "cpf": e["cpf"],
            "sexo": e["sex"], "plano": 124, "planoValor": "6.59", "nomeMae": e["mother_name"],
            "carenciaAtendimento": 1, "MMYYYY1Pagamento": e["first_payment"], "funcionarioCadastro": 72694,
            "dataCadastroLoteContrato": e["register_date"]}


def test_legacy_and_preview_select_by_their_rules(spark, data_dir):
    root = os.path.join(data_dir, SCALE)
    con = duck_connection(root)
    legacy_families = {r[0] for r in con.sql("""
        SELECT DISTINCT CASE WHEN m.holder_id IS NOT NULL AND m.holder_id <> 0 THEN m.holder_id ELSE m.member_id END
        FROM plan_member m
        JOIN member_addon a ON a.member_id = m.member_id
             AND a.product_id BETWEEN 301000101 AND 301000105 AND a.cancelled_at IS NULL
        JOIN contract c ON c.contract_id = m.contract_id JOIN company co ON co.company_id = c.company_id
        WHERE m.status = 'A'
          AND EXISTS (SELECT 1 FROM department_map d WHERE d.tax_id = nullif(co.cnpj, ''))
          AND regexp_replace(coalesce(m.cpf, ''), '[^0-9]', '', 'g') IN
              (SELECT regexp_replace(cpf, '[^0-9]', '', 'g') FROM cpf_list WHERE regexp_matches(cpf, '[0-9]'))
    """).fetchall()}
    got = jobs.enrol_selected(spark, root)
    fams = {r.family_id for r in got.filter("kind = 'family'").collect()}
    assert fams and fams <= legacy_families
    preview = jobs.preview_families(spark, root).collect()
    for r in preview[:50]:
        doc = json.loads(r.payload)
        party = list(doc["responsavelFinanceiro"])
        assert party.index("dataAssinaturaContrato") == party.index("departamento") + 1


GAP_FLAGS = ("no_contact", "no_postal_code", "no_city", "no_cpf", "no_department", "no_birth_date")


def _gaps_of(doc: dict) -> tuple[bool, ...]:
    party = doc["responsavelFinanceiro"]
    address = party["endereco"]
    return (not party["contatoResponsavelFinanceiro"], address["cep"] is None, address["municipio"] is None,
            party["cpf"] == "", party["departamento"] == "", party["dataNascimento"] == "")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_document_gaps_equal_what_the_documents_carry(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    expected = {}
    for r in jobs.family_document(spark, root).collect():
        flags = _gaps_of(json.loads(r.payload))
        if any(flags):
            expected[r.family_id] = (r.holder_member_id, r.source, *flags)
    got_df = jobs.document_gaps(spark, root)
    assert got_df.columns == ["family_id", "holder_member_id", "source", *GAP_FLAGS]
    got = {r.family_id: tuple(r)[1:] for r in got_df.collect()}
    assert expected and got == expected


def test_document_gaps_under_preview_rules_on_odd_rows(spark, data_dir):
    from rostersync.config import RunConfig
    from rostersync.plans import enrolment
    from rostersync.sources.tables import Tables

    t = Tables.from_parquet(spark, os.path.join(data_dir, "odd"))
    preview = RunConfig(variant="preview")
    expected = {}
    for r in enrolment.preview_families(t, preview).collect():
        flags = _gaps_of(json.loads(r.payload))
        if any(flags):
            expected[r.family_id] = (r.holder_member_id, r.source, *flags)
    got = {r.family_id: tuple(r)[1:] for r in enrolment.document_gaps(t, preview).collect()}
    assert expected and got == expected
