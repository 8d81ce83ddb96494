"""The jobs of the enrolment service, as functions over :class:`~rostersync.sources.tables.Tables`.

Queries whose result can be stated exactly ship a reference SQL text beside
them (``sql/<name>.sql``), written for DuckDB over the same tables and kept
close to the rules as stated (OR joins, ``NOT IN``) rather than to the Spark
plans.  The test suite runs both and compares the results.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Reference SQL text of query ``name``."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
