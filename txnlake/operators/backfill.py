"""Add cards, merchants and dates that streamed rows use but the dimensions lack.

New card and merchant keys are ``max(existing key) + 1 + id`` with a unique
``monotonically_increasing_id``, so they are unique and above every existing
key without numbering rows in one partition. New dates get their
``yyyyMMdd`` key. Attributes come from one streamed row of the member.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import customer_age, parse_iso_date
from txnlake.operators.star import calendar_rows, with_surrogate_key
from txnlake.schemas import CUSTOMER_ATTRIBUTES
from txnlake.sources.tables import append_table, read_if_present


@dataclass(frozen=True)
class DimensionTable:
    """A dimension kept as a published snapshot and the members added to it since."""

    base: str
    added: str

    def read(self, spark: SparkSession) -> DataFrame:
        members = spark.read.parquet(self.base)
        added = read_if_present(spark, self.added, members.schema)
        return members if added is None else members.unionByName(added)

    def add(self, members: DataFrame) -> None:
        columns = members.sparkSession.read.parquet(self.base).columns
        append_table(members.select(*columns), self.added)


def _max_key(dim: DataFrame, key: str) -> int:
    row = dim.agg(F.max(key)).first()
    return int(row[0]) if row and row[0] is not None else -1


def new_customers(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Card-dimension rows for streamed cards the dimension lacks."""
    typed = (silver.where(F.col("cc_num").isNotNull())
                   .withColumn("dob", parse_iso_date("dob"))
                   .withColumn("customer_age", customer_age("trans_date", "dob")))
    members = typed.select("cc_num", *CUSTOMER_ATTRIBUTES).dropDuplicates(["cc_num"])
    known = customers.where(F.col("cc_num").isNotNull()).select("cc_num").distinct()
    fresh = members.join(known, "cc_num", "left_anti")
    return with_surrogate_key(fresh, "customer_key", _max_key(customers, "customer_key"))


def new_merchants(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    members = (silver.where(F.col("merchant").isNotNull())
                     .select("merchant", "category").dropDuplicates(["merchant"]))
    known = merchants.where(F.col("merchant").isNotNull()).select("merchant").distinct()
    fresh = members.join(known, "merchant", "left_anti")
    return with_surrogate_key(fresh, "merchant_key", _max_key(merchants, "merchant_key"))


def new_dates(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    dates = silver.where(F.col("trans_date").isNotNull()).select("trans_date").distinct()
    known = calendar.where(F.col("trans_date").isNotNull()).select("trans_date").distinct()
    return calendar_rows(dates.join(known, "trans_date", "left_anti"))


def extend_dimensions(silver: DataFrame, customers: DimensionTable, merchants: DimensionTable,
                      calendar: DimensionTable) -> None:
    """Add the cards, merchants and dates of ``silver`` that the dimensions lack; a second run adds none."""
    spark = silver.sparkSession
    for dimension, missing in ((customers, new_customers), (merchants, new_merchants), (calendar, new_dates)):
        dimension.add(missing(silver, dimension.read(spark)))


def new_member_report(customers: DataFrame, merchants: DataFrame, dates: DataFrame) -> DataFrame:
    """(dimension, natural_key, surrogate_key) for the added members."""
    c = customers.select(F.lit("customer").alias("dimension"),
                         F.col("cc_num").cast("string").alias("natural_key"),
                         F.col("customer_key").alias("surrogate_key"))
    m = merchants.select(F.lit("merchant").alias("dimension"),
                         F.col("merchant").alias("natural_key"),
                         F.col("merchant_key").alias("surrogate_key"))
    d = dates.select(F.lit("date").alias("dimension"),
                     F.date_format("trans_date", "yyyy-MM-dd").alias("natural_key"),
                     F.col("date_key").cast("bigint").alias("surrogate_key"))
    return c.unionByName(m).unionByName(d)
