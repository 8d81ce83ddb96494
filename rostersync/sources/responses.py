"""Recorded answers of the partner's web service, as response tables.

Every remote step of the jobs is modelled as request table -> response table
-> classification.  A response table has one row per (kind, key) with
``http_status`` (null: no response), the raw ``body`` text and transport
``error`` text.  Rows recorded twice are collapsed here, before any join, so a
repeated answer never repeats an output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import Tables

POSTAL = "postal"
MEMBER_LOOKUP = "member_lookup"
FAMILY_DELIVERY = "family_delivery"
DEPENDENT_DELIVERY = "dependent_delivery"
DEPARTMENT_CREATE = "department_create"
DEPARTMENT_LOOKUP = "department_lookup"


ANSWER = ("http_status", "body", "error", "responded_at")


def usable(status: str = "http_status") -> Column:
    """Whether the partner gave an answer, a refusal or an empty one included; without one the call is made again."""
    return F.coalesce(F.col(status) < 500, F.lit(False))


def distinct_responses(partner_response: DataFrame, kinds: list[str] | tuple[str, ...], **read: Column) -> DataFrame:
    """One row per (kind, key) of the given kinds, with the columns ``read`` or else the whole answer.

    ``read`` names expressions over the answer's columns.  They are computed
    before the shuffle, which then carries a few short fields in place of the
    raw body.

    The newest usable answer is taken, or the newest failure if there is no
    other, so a lookup that is asked again after a failure counts.  The
    aggregation is partial (map-side), so a key recorded many times is
    collapsed before the shuffle.
    """
    return _current(partner_response.filter(F.col("kind").isin(*kinds)), ["kind", "key"], read)


def _current(answers: DataFrame, by: list[str], read: dict[str, Column]) -> DataFrame:
    read = read or {name: F.col(name) for name in ANSWER}
    return (answers
            .select(*by, usable().alias("_usable"), F.col("responded_at").alias("_at"), *[column.alias(name) for name, column in read.items()])
            .groupBy(*by)
            .agg(F.max(F.struct("_usable", "_at", *read)).alias("r"))
            .select(*by, *[f"r.{name}" for name in read]))


def responses(tables: Tables, kind: str, **read: Column) -> DataFrame:
    """Response table of one kind: key and the columns ``read``, or else http_status, body, error and responded_at.

    It is partitioned by key alone, so a join on the key does not shuffle the answers again.
    """
    return _current(tables.partner_response.filter(F.col("kind") == kind), ["key"], read)
