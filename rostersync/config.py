"""Run parameters and the partner's wire-format constants.

Every job takes a :class:`RunConfig`.  The defaults are the values the
enrolment service uses in production; callers override them per run
(for example the run timestamp, which stamps every document of a run).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Dental add-on products that make a member eligible for enrolment.
DENTAL_PRODUCTS: tuple[int, ...] = (301000101, 301000102, 301000103, 301000104, 301000105)

# Conflict text the partner returns when a department already exists for a tax id.
DEPARTMENT_EXISTS_TEXT = "Já existe um Departamento cadastrado com esse CNPJ"
# Text inside a family-delivery answer that means the holder is already enrolled.
HOLDER_KNOWN_TEXT = "Titular já cadastrado"
# Audit messages written to the presence log.
NOT_FOUND_MESSAGE = "Nenhum registro encontrado na API"
FOUND_MESSAGE_TEMPLATE = "Encontrado(s) %d registro(s) na API"
# Message of a sync error after a lookup that returned no department id.
LOOKUP_WITHOUT_ID_MESSAGE = "GET não retornou depId"
# Header of the semicolon-delimited key-list report.
KEY_LIST_REPORT_HEADER = "CPF;STATUS_API;HTTP_STATUS;MENSAGEM"


@dataclass(frozen=True)
class PartnerConstants:
    """Fixed values of the partner's enrolment and department documents."""

    partner_code: int = 72692          # parceiro.codigo
    staging_partner_code: int = 71709  # remapped to partner_code
    contract_code: int = 27552         # responsavelFinanceiro.codigoContrato, department cd_empresa
    billing_type: int = 1              # parceiro.tipoCobranca
    adhesion: int = 0                  # parceiro.adesionista
    max_fee_id: str = "0"              # parceiro.maxMensalidadeId
    retained_commission: str = "0"     # parcelaRetidaComissao
    include_fees: str = "0"            # incluirMensalidades
    due_day: str = "01"                # diaVencimento
    payment_type: int = 513            # tipoPagamento
    sale_origin: int = 13              # origemVenda
    status_change_flag: int = 16       # fl_AlteraSituacao
    plan: int = 124                    # plano
    plan_value: str = "6.59"           # planoValor
    waiting: int = 1                   # carenciaAtendimento
    clerk: int = 72694                 # funcionarioCadastro
    company_type: int = 2              # department tpempresa
    classification: int = 2            # department classificacao
    default_issuer: str = "SSP"        # identidadeOrgaoExpeditor when missing


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run of the enrolment jobs.

    ``variant`` selects the enrolment rules: ``live`` (the default daily job),
    ``preview`` (build documents for chosen members without delivering) or
    ``legacy`` (enrol chosen taxpayer numbers with the older date rules).
    """

    run_ts: _dt.datetime = _dt.datetime(2026, 1, 5, 8, 0, 0)
    dental_products: tuple[int, ...] = DENTAL_PRODUCTS
    partner: PartnerConstants = field(default_factory=PartnerConstants)
    variant: str = "live"
    # Whether the members of a live run carry a run_day each: every day then has families and documents of its own.
    by_day: bool = False
    # Partner contract code per contract nature; natures not listed use partner.contract_code.
    contract_code_by_nature: tuple[tuple[str, int], ...] = ()
    name_width: int = 70       # names in documents
    log_name_width: int = 100  # names in audit logs
    message_width: int = 4000  # messages in audit logs

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def match_caepf(self) -> bool:
        """Whether the mapping may match an employer by its CAEPF as well as its CNPJ."""
        return self.variant == "live"

    @property
    def exclude_found(self) -> bool:
        """Whether members already found by a presence check are left out."""
        return self.variant == "live"

    @property
    def address_postal_code(self) -> bool:
        """Whether the address postal code wins over the contract's."""
        return self.variant == "live"


DEFAULT = RunConfig()
