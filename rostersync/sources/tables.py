"""Input tables of the enrolment service.

:class:`Tables` is a bag of DataFrames, one per source table.  It reads
Parquet folders lazily (only the tables a job touches are scanned, and
Catalyst prunes their columns and pushes filters into the scan) or wraps
DataFrames built elsewhere, for example by a JDBC read or a test.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sinks.storage import committed_versions, logged_runs, read_log

TS = T.TimestampNTZType()

# Declared schemas.  Columns are conformed to these on read, so a source with
# upper-case names or a missing optional column still loads.
SCHEMAS: dict[str, T.StructType] = {
    "company": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("caepf", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "contract": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("nature", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]),
    "plan_member": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("holder_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mother_name", T.StringType()),
        T.StructField("born_at", TS),
        T.StructField("cpf", T.StringType()),
        T.StructField("id_number", T.StringType()),
        T.StructField("id_issuer", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("member_type", T.StringType()),
        T.StructField("kinship", T.StringType()),
        T.StructField("enrolled_at", TS),
    ]),
    "member_addon": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("started_at", TS),
        T.StructField("cancelled_at", TS),
        T.StructField("recorded_at", TS),
    ]),
    "person_address": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("house_number", T.StringType()),
    ]),
    "person_phone": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("phone_type", T.StringType()),
        T.StructField("is_primary", T.StringType()),
    ]),
    "person_email": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("is_primary", T.StringType()),
    ]),
    "department_map": T.StructType([
        T.StructField("tax_id", T.StringType()),
        T.StructField("department_id", T.LongType()),
    ]),
    "presence_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("checked_at", TS),
    ]),
    "partner_response": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("responded_at", TS),
    ]),
    "delivery_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("run_at", TS),
        T.StructField("member_id", T.LongType()),
        T.StructField("family_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]),
    "cpf_list": T.StructType([
        T.StructField("position", T.LongType()),
        T.StructField("cpf", T.StringType()),
    ]),
    "addon_product": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("fee", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)
LOGS = ("presence_log", "delivery_log", "partner_response")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, matching names case-insensitively.

    A column the source lacks becomes a typed null; extra columns are dropped;
    types are cast (safely) to the declared ones.
    """
    from pyspark.sql import functions as F

    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables:
    """Source tables of one run, read on first use.

    ``Tables.from_parquet(spark, root)`` reads ``root/<name>.parquet``;
    ``Tables(spark, company=df, ...)`` wraps given DataFrames.  Tables not
    given and with no root are empty, so a job over a subset still plans.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.root = root
        self._given: dict[str, DataFrame] = {
            name: conform(df, SCHEMAS[name]) for name, df in frames.items()
        }
        self._frames = dict(self._given)
        self._state: dict | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SCHEMAS[name]
            if self.root is not None:
                path = os.path.join(self.root, f"{name}.parquet")
                if name == "department_map" and (version := self.state()[name]):
                    path = os.path.join(self.root, name, f"version={version}")
                df = conform(read_log(self.spark, path, self.state()[name] if name in LOGS else []), schema)
            else:
                df = self.spark.createDataFrame([], schema)
            self._frames[name] = df
        return self._frames[name]

    def state(self) -> dict:
        """What earlier runs left under the root that this bag reads: the mapping version and the runs in each log."""
        if self._state is None and self.root is not None:
            self._state = {"department_map": max(committed_versions(self.spark, os.path.join(self.root, "department_map")), default=None),
                           **{name: logged_runs(self.spark, os.path.join(self.root, f"{name}.parquet")) for name in LOGS}}
        return self._state or {}

    def as_of(self, state: dict) -> "Tables":
        """A copy that reads what another bag's :meth:`state` says, whatever runs have written since."""
        out = self.reopened()
        out._state = state or None
        return out

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. a new mapping snapshot."""
        out = Tables(self.spark, self.root, **{**self._given, **frames})
        out._state = self._state
        out._frames = {**self._frames, **{name: out._given[name] for name in frames}}
        return out

    def reopened(self) -> "Tables":
        """A copy that lists the files under its root again, so that rows written since are seen."""
        return Tables(self.spark, self.root, **self._given)

    company = property(lambda self: self.table("company"))
    contract = property(lambda self: self.table("contract"))
    plan_member = property(lambda self: self.table("plan_member"))
    member_addon = property(lambda self: self.table("member_addon"))
    person_address = property(lambda self: self.table("person_address"))
    person_phone = property(lambda self: self.table("person_phone"))
    person_email = property(lambda self: self.table("person_email"))
    department_map = property(lambda self: self.table("department_map"))
    presence_log = property(lambda self: self.table("presence_log"))
    partner_response = property(lambda self: self.table("partner_response"))
    delivery_log = property(lambda self: self.table("delivery_log"))
    cpf_list = property(lambda self: self.table("cpf_list"))
    addon_product = property(lambda self: self.table("addon_product"))


def read_jdbc(spark: SparkSession, url: str, table: str, name: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read one source table over JDBC, split into parallel range reads.

    ``partition_column`` should be the table's numeric key so each executor
    reads one key range; the result is conformed to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    return conform(reader.load(), SCHEMAS[name])
