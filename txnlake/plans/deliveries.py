"""One lasting star that grows with every delivery of history lines, without a rebuild.

A delivery adds the cards and merchants that the dimensions lack; known ones keep their keys. The last version of each of
its transactions is appended to the fact's versions, of which readers take the newest. So a load costs as much as its
delivery, corrections replace what came before, and neither the order of deliveries nor loading one again matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import date_key
from txnlake.operators.backfill import DimensionTable, extend_dimensions
from txnlake.operators.clean import drop_index_columns, enrich_batch, enrich_stream, filter_positive_amount
from txnlake.operators.common import left_lookup
from txnlake.operators.quality import validate_export_schema
from txnlake.operators.star import dim_customer_rows, dim_date_rows, dim_merchant_rows
from txnlake.plans.layout import LakePaths
from txnlake.schemas import FACT_COLUMNS, INDEX_COLUMNS
from txnlake.sources.tables import overwrite_table, read_if_present, read_table


def last_versions(rows: DataFrame) -> DataFrame:
    """The row of each ``trans_num`` with the highest ``unix_time``, then the highest ``line`` (NULL lowest).

    All NULL ids count as one. Copies are combined before the shuffle, so an id may have any number of them.
    """
    others = [c for c in rows.columns if c not in ("trans_num", "unix_time", "line")]
    return rows.groupBy("trans_num").agg(F.max(F.struct("unix_time", "line", *others)).alias("last")).select("trans_num", "last.*")


def _dimensions(lake: LakePaths) -> list[DimensionTable]:
    return [DimensionTable(path, f"{path}_added") for path in (lake.dim_customer, lake.dim_merchant, lake.dim_date)]


def load_delivery(spark: SparkSession, delivery: DataFrame, lake: LakePaths, name: str | None = None) -> None:
    """Insert the new transactions of ``delivery`` into the star at ``lake`` and update corrected ones.

    Give a ``name`` to make a repeated load replace its own rows instead of adding equal ones.
    """
    validate_export_schema(delivery)
    line = next((F.col(f"`{c}`").cast("bigint") for c in INDEX_COLUMNS if c in delivery.columns), F.lit(None).cast("bigint"))
    plain = drop_index_columns(delivery.withColumn("line", line))
    dimensions = _dimensions(lake)
    for dimension, members in zip(dimensions, (dim_customer_rows, dim_merchant_rows, dim_date_rows)):
        if read_if_present(spark, dimension.base, "_ int") is None:  # the first delivery starts with empty dimensions
            overwrite_table(members(enrich_batch(plain.limit(0))), dimension.base)

    name = name or uuid.uuid4().hex[:12]
    arrived = f"{lake.delivered}/delivery={name}"
    overwrite_table(enrich_stream(last_versions(plain)), arrived)
    versions = read_table(spark, arrived)
    extend_dimensions(filter_positive_amount(versions), *dimensions)
    customers, merchants, _ = (dimension.read(spark) for dimension in dimensions)
    keyed = left_lookup(left_lookup(versions, customers, "cc_num", ["customer_key"], unique=True),
                        merchants, "merchant", ["merchant_key"], unique=True)
    overwrite_table(keyed.withColumn("date_key", date_key("trans_date")).select(*FACT_COLUMNS, "unix_time", "line"),
                    f"{lake.fact_versions}/delivery={name}")


def delivered_fact(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """The fact after all deliveries: the last version of each transaction, if it has a positive amount, a card and a merchant."""
    newest = last_versions(read_table(spark, lake.fact_versions).drop("delivery"))
    return filter_positive_amount(newest).where("customer_key IS NOT NULL AND merchant_key IS NOT NULL").select(*FACT_COLUMNS)


def delivered_transactions(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """The fact after all deliveries with the card number and merchant that its keys stand for."""
    customers, merchants, _ = (dimension.read(spark) for dimension in _dimensions(lake))
    named = left_lookup(left_lookup(delivered_fact(spark, lake), customers, "customer_key", ["cc_num"], unique=True),
                        merchants, "merchant_key", ["merchant"], unique=True)
    return named.select("trans_num", "cc_num", "merchant", *FACT_COLUMNS[3:])
