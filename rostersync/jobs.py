"""Every job of the package as a function of (spark, root).

``root`` is a folder holding the source tables as ``<name>.parquet``.  Each
function reads only the tables its plan needs and returns a lazy DataFrame;
nothing is collected on the driver.  These are the names a scheduler or a
notebook calls; the DataFrame-level functions they wrap live in
:mod:`rostersync.plans` and take a :class:`~rostersync.sources.tables.Tables`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from . import pipelines
from .operators.materialize import new_folder
from .plans import departments, documents, eligibility, enrolment, families, history, presence
from .sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_parquet(spark, root)


# ---------------------------------------------------------------------- departments

def clean_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each employer's tax ids reduced to digits, and the one used in lookups."""
    return departments.clean_identifiers(_tables(spark, root))

def eligible_companies(spark: SparkSession, root: str) -> DataFrame:
    """Active employers with a tax id holding at least one employer-plan (nature '3') contract."""
    return departments.eligible_companies(_tables(spark, root))

def companies_by_tax_id(spark: SparkSession, root: str) -> DataFrame:
    """Employers that hold any contract, collapsed to one row per tax id."""
    return departments.companies_by_tax_id(_tables(spark, root))

def pending_departments(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying employer tax ids that have no row in the department mapping."""
    return departments.pending_departments(_tables(spark, root))

def department_document(spark: SparkSession, root: str) -> DataFrame:
    """The partner's department creation document for each pending tax id."""
    return departments.department_document(_tables(spark, root))

def company_department(spark: SparkSession, root: str) -> DataFrame:
    """Partner department id of each employer, matching either of its tax ids."""
    return departments.company_department(_tables(spark, root))

def department_response_fields(spark: SparkSession, root: str) -> DataFrame:
    """Department id and tax id read from every department create or lookup answer."""
    return departments.department_response_fields(_tables(spark, root))

def sync_departments(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of creating each pending employer at the partner."""
    return departments.sync_departments(_tables(spark, root))

def department_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per-employer outcome record of a sync, routed to a success or an error folder."""
    return departments.department_outcomes(_tables(spark, root))

def sync_totals(spark: SparkSession, root: str) -> DataFrame:
    """Successes, errors and lookup-recovered successes of a sync; skipped tax ids apart."""
    return departments.sync_totals(_tables(spark, root))

def upsert_department_map(spark: SparkSession, root: str) -> DataFrame:
    """The mapping after folding in the ids a sync obtained."""
    return departments.upsert_department_map(_tables(spark, root))

def insert_missing_mappings(spark: SparkSession, root: str) -> DataFrame:
    """The mapping with every pending tax id added under a null department id."""
    return departments.insert_missing_mappings(_tables(spark, root))

def department_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Digits-only tax ids that occur in more than one mapping row."""
    return departments.department_map_conflicts(_tables(spark, root))

def shared_department_ids(spark: SparkSession, root: str) -> DataFrame:
    """Partner department ids the mapping gives to more than one employer tax id."""
    return departments.shared_department_ids(_tables(spark, root))

def verify_departments(spark: SparkSession, root: str) -> DataFrame:
    """Each mapping row compared with the partner's record: OK, DIVERGENCIA, SEM_DADOS_API or ERRO_API."""
    return departments.verify_departments(_tables(spark, root))

def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the reconciliation: local rows (skipped included), OK, inconsistent, API errors."""
    return departments.reconciliation_summary(_tables(spark, root))

def repair_departments(spark: SparkSession, root: str) -> DataFrame:
    """Repair action of each mapping row: ATUALIZADO, INALTERADO, IGNORADO or ERRO."""
    return departments.repair_departments(_tables(spark, root))

def repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the repair: local rows (skipped included), updated, ignored, errors."""
    return departments.repair_summary(_tables(spark, root))

def update_department_ids(spark: SparkSession, root: str) -> DataFrame:
    """The full mapping after applying a repair's updates to existing rows only."""
    return departments.update_department_ids(_tables(spark, root))


# ---------------------------------------------------------------------- eligibility

def live_addons(spark: SparkSession, root: str) -> DataFrame:
    """Distinct live dental subscriptions with the number of identical source rows."""
    return eligibility.live_addons(_tables(spark, root))

def member_companies(spark: SparkSession, root: str) -> DataFrame:
    """Each member with its contract and employer; members missing either are dropped."""
    return eligibility.member_companies(_tables(spark, root))

def active_holders(spark: SparkSession, root: str) -> DataFrame:
    """Active members typed as holders: the pool a family's missing holder is taken from."""
    return eligibility.active_holders(_tables(spark, root))

def members_ever_found(spark: SparkSession, root: str) -> DataFrame:
    """Members the presence audit has ever found; a null member id forms its own row."""
    return eligibility.members_ever_found(_tables(spark, root))

def eligible_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per member that the enrolment run may send."""
    return eligibility.eligible_members(_tables(spark, root))

def addon_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per month of arrival, dental add-on rows counted by days between their start and their arrival."""
    return eligibility.addon_arrival_lag(_tables(spark, root))

def daily_enrolment_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Eligible members whose first live dental add-on was recorded the day before ``run_day``."""
    return eligibility.daily_enrolment_candidates(_tables(spark, root))

def addons_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Add-on subscriptions started on one calendar day, exact repeats counted once."""
    return eligibility.addons_on_day(_tables(spark, root))

def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Dental products with their live subscription rows and distinct members."""
    return eligibility.product_catalogue(_tables(spark, root))

def members_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Members whose taxpayer number is in the supplied list, any status."""
    return eligibility.members_by_key(_tables(spark, root))

def orphan_addons(spark: SparkSession, root: str) -> DataFrame:
    """Add-on rows that refer to no known member, summarised per member id."""
    return eligibility.orphan_addons(_tables(spark, root))

def members_waiting_on_department(spark: SparkSession, root: str) -> DataFrame:
    """Active subscribed members whose employer has no department mapping, per employer tax id."""
    return eligibility.members_waiting_on_department(_tables(spark, root))

def department_sync_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending employer tax ids the sync left unresolved, with waiting time, blocked members and last answer."""
    return eligibility.department_sync_backlog(_tables(spark, root))

def latest_presence_status(spark: SparkSession, root: str) -> DataFrame:
    """Each member's most recent presence check, whatever order the log rows arrived in."""
    return eligibility.latest_presence_status(_tables(spark, root))

def audit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: subscribed active members found, not found, failed on or never checked."""
    return eligibility.audit_coverage(_tables(spark, root))

def presence_not_found_index(spark: SparkSession, root: str) -> DataFrame:
    """Member ids ever logged as not found, per taxpayer number compared as a number."""
    return eligibility.presence_not_found_index(_tables(spark, root))

def enrolment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per employer: eligible members, their families, and members lacking a department id."""
    return eligibility.enrolment_backlog(_tables(spark, root))

def lookup_key_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct partner lookups of an audit run (HyperLogLog++), and exact members."""
    return eligibility.lookup_key_estimate(_tables(spark, root))


# ---------------------------------------------------------------------- families

def group_families(spark: SparkSession, root: str) -> DataFrame:
    """Eligible members grouped into families keyed by their holder."""
    return families.group_families(_tables(spark, root))

def family_holders(spark: SparkSession, root: str) -> DataFrame:
    """Each family's holder: selected among its members, backfilled, or null (orphan)."""
    return families.family_holders(_tables(spark, root))

def member_codes(spark: SparkSession, root: str) -> DataFrame:
    """Partner role and sex code of every member row."""
    return families.member_codes(_tables(spark, root))

def member_plan_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible member recoded into the partner's plan-entry fields."""
    return families.member_plan_entries(_tables(spark, root))

def preview_entry_dates(spark: SparkSession, root: str) -> DataFrame:
    """Registration day and first payment month that preview documents carry."""
    return documents.preview_entry_dates(_tables(spark, root))

def contact_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Primary phones (priority 1) and primary e-mails (priority 2) of each person."""
    return families.contact_candidates(_tables(spark, root))

def best_contact(spark: SparkSession, root: str) -> DataFrame:
    """One contact per person: phone before e-mail, then smallest value and type (nulls last)."""
    return families.best_contact(_tables(spark, root))

def house_number_forms(spark: SparkSession, root: str) -> DataFrame:
    """Numeric and text forms of every distinct raw house number, with its address count."""
    return families.house_number_forms(_tables(spark, root))

def member_address(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible member's postal code and house number text."""
    return families.member_address(_tables(spark, root))

def postal_address_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct postal code in use resolved to the partner's street, district, city and state."""
    return families.postal_address_lookup(_tables(spark, root))


# ---------------------------------------------------------------------- presence

def classify_presence(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded member lookup answer classified as found, not found or error."""
    return presence.classify_presence(_tables(spark, root))

def first_registration(spark: SparkSession, root: str) -> DataFrame:
    """Family registration id from the first element of each member lookup answer."""
    return presence.first_registration(_tables(spark, root))

def distinct_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned taxpayer number of eligible members once, with how many members share it."""
    return presence.distinct_lookup_keys(_tables(spark, root))

def audit_presence(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per eligible member with a taxpayer number."""
    return presence.audit_presence(_tables(spark, root))

def assign_log_ids(spark: SparkSession, root: str) -> DataFrame:
    """The presence-log ids the audit rows of this run receive."""
    return presence.assign_log_ids(_tables(spark, root))

def usable_list_keys(spark: SparkSession, root: str) -> DataFrame:
    """Supplied taxpayer numbers as lookup keys, in list order, repeats kept."""
    return presence.usable_list_keys(_tables(spark, root))

def audit_key_list(spark: SparkSession, root: str) -> DataFrame:
    """Presence result of each supplied taxpayer number, with its report line."""
    return presence.audit_key_list(_tables(spark, root))

def presence_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Answered presence checks whose result flipped against the member's previous answered check."""
    return presence.presence_status_changes(_tables(spark, root))


# ---------------------------------------------------------------------- enrolment

def family_document(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment document of every family with a holder, as JSON text."""
    return enrolment.family_document(_tables(spark, root))

def document_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Families whose document would go out without contact, postal code, city, taxpayer number, department or birth date."""
    return enrolment.document_gaps(_tables(spark, root))

def route_existing_holders(spark: SparkSession, root: str) -> DataFrame:
    """Family delivery status and the families sent on to the per-dependent path."""
    return enrolment.route_existing_holders(_tables(spark, root))

def dependents_to_send(spark: SparkSession, root: str) -> DataFrame:
    """Dependents of families whose holder the partner already knows, ready for per-dependent delivery."""
    return enrolment.dependents_to_send(_tables(spark, root))

def dependent_document(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment document of every dependent of a holder already known to the partner."""
    return enrolment.dependent_document(_tables(spark, root))

def dependent_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Success or error of each per-dependent delivery, with the partner's message."""
    return enrolment.dependent_delivery_status(_tables(spark, root))

def delivery_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivery audit rows of one enrolment run."""
    return enrolment.delivery_log_rows(_tables(spark, root))

def payload_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every attempted family and dependent document of a run, tagged by kind and dated."""
    return enrolment.payload_archive(_tables(spark, root))

def enrol_families(spark: SparkSession, root: str) -> DataFrame:
    """Live enrolment: every family document, then dependents of already-known holders."""
    return enrolment.enrol_families(_tables(spark, root))

def preview_families(spark: SparkSession, root: str) -> DataFrame:
    """Family documents under the preview rules, without delivery."""
    return enrolment.preview_families(_tables(spark, root))

def enrol_selected(spark: SparkSession, root: str) -> DataFrame:
    """Legacy enrolment of chosen taxpayer numbers, found or not by a presence check."""
    return enrolment.enrol_selected(_tables(spark, root))


def orphan_families(spark: SparkSession, root: str) -> DataFrame:
    """Families that get no document because no holder could be found, with the reason."""
    return families.orphan_families(_tables(spark, root))


def reenrolled_members(spark: SparkSession, root: str) -> DataFrame:
    """People enrolled under more than one member id with the same taxpayer number."""
    return eligibility.reenrolled_members(_tables(spark, root))


def delivery_retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Delivery attempts of a run worth re-sending: no response at all, or a 5xx server error."""
    return enrolment.delivery_retry_candidates(_tables(spark, root))


# ---------------------------------------------------------------------- history

def family_delivery_history(spark: SparkSession, root: str) -> DataFrame:
    """Each family's delivery attempts over all runs, with its first success."""
    return history.family_delivery_history(_tables(spark, root))


def delivery_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Whether later presence checks found the members whose delivery succeeded."""
    return history.delivery_confirmation(_tables(spark, root))


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why deliveries fail, and how many members still fail for each reason."""
    return history.rejection_reasons(_tables(spark, root))


def members_to_remove(spark: SparkSession, root: str) -> DataFrame:
    """Members the partner still carries although they left or lost their dental add-on."""
    return history.members_to_remove(_tables(spark, root))


def monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Each employer's covered members at every month's end, with joiners and leavers."""
    return history.monthly_headcount(_tables(spark, root))


def lookups_due(spark: SparkSession, root: str) -> DataFrame:
    """Partner lookups the jobs need that have no usable recorded answer."""
    return history.lookups_due(_tables(spark, root))


def answer_store(spark: SparkSession, root: str) -> DataFrame:
    """The current answer to every partner lookup ever made, past presence checks included."""
    return history.answer_store(_tables(spark, root))


def holder_document_dates(spark: SparkSession, root: str) -> DataFrame:
    """Signature date and first payment month of preview and legacy family documents."""
    return history.holder_document_dates(_tables(spark, root))


# ---------------------------------------------------------------------- runs

def daily_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The day's employer sync, presence audit and family enrolment, each working on what the one before left.

    The outputs go to a new folder below the checkpoint folder.
    """
    return pipelines.run_daily_cycle(spark, _tables(spark, root), new_folder(spark, "daily_cycle"))


def morning_run(spark: SparkSession, root: str, first: _dt.date = _dt.date(2025, 1, 1), last: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    """Every delivery attempt of the mornings from ``first`` to ``last``, each over the members recorded the day before.

    The outputs go to a new folder below the checkpoint folder.
    """
    return pipelines.run_mornings(spark, _tables(spark, root), new_folder(spark, "morning_run"), first, last)


# ---------------------------------------------------------------------- streaming

def incremental_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Enrol, batch by batch as add-on rows arrive, the members a new live dental add-on makes eligible."""
    from .streaming.incremental import incremental_enrolment as run

    return run(spark, root)


def enrol_when_ready(spark: SparkSession, root: str) -> DataFrame:
    """Enrol each member once both its add-on and its employer's department are on record, in whichever order they arrive."""
    from .streaming.readiness import enrol_when_ready as run

    return run(spark, root)
