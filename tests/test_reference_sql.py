"""Every job with an exact result equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from rostersync import jobs
from rostersync.plans import reference_sql, reference_sql_names

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_dir):
    return {s: duck_connection(os.path.join(data_dir, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, duck, name, scale):
    root = os.path.join(data_dir, scale)
    spark_cols, spark_out = spark_rows(getattr(jobs, name)(spark, root))
    sql_cols, sql_out = duck_rows(duck[scale], reference_sql(name))
    assert spark_cols == sql_cols
    assert spark_out == sql_out, diff(spark_out, sql_out)
