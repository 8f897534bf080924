"""A lasting lake: refreshed from newer exports while its streams go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.common import count_if, left_lookup
from txnlake.operators.merge import FactTable
from txnlake.plans.batch import build_star, run_batch_star, write_bronze
from txnlake.plans.layout import LakePaths, commit_load, job_lake, log
from txnlake.plans.merge import stream_to_gold
from txnlake.plans.publish import publish_lake
from txnlake.plans.streams import start_fact_merge_stream
from txnlake.schemas import TRANSACTION_COLUMNS
from txnlake.sources.exports import ExportError, read_export
from txnlake.sources.tables import read_table, table_path
from txnlake.streaming.consumer import consume_available, drain


def refresh_lake(spark: SparkSession, export: DataFrame, envelopes: str, lake: LakePaths) -> LakePaths:
    """One cycle of a lasting lake; returns it with its new load.

    The batch tables are built anew from ``export``, the streams take up the envelopes that have arrived
    in the folder since they last ran, and all streamed rows are merged into the new fact with its
    keys. Only then does the load replace the one before, so readers never miss merged rows.
    """
    load = lake.next_load()
    run_batch_star(spark, export, load)
    consume_available(spark, envelopes, load)
    stream_to_gold(spark, load)
    commit_load(spark, load)
    return load


def merge_arrived(spark: SparkSession, envelopes: str, lake: LakePaths) -> DataFrame:
    """One scheduled run between refreshes: merge what has arrived since the last run; returns the fact.

    The first run after a refresh merges all streamed rows again, with the keys of the new load.
    """
    if lake.load is None:
        raise ValueError(f"the lake at {lake.root} has no batch tables yet")
    consume_available(spark, envelopes, lake)
    fact = FactTable(increments=lake.fact_increments, base=lake.fact)
    drain(start_fact_merge_stream(spark, lake, fact, *(read_table(spark, dimension) for dimension in (
        lake.dim_customer, lake.dim_merchant, lake.dim_date))))
    return fact.read(spark)


def load_csv_export(spark: SparkSession, path: str, lake: LakePaths) -> LakePaths:
    """Build bronze, silver and the star from a CSV export; returns the lake with its new load.

    A missing column stops the load before anything is written. Values that their column's type cannot hold are
    counted while bronze is written; any of them stops the load too, before it replaces the one before.
    """
    load = lake.next_load()
    checks = Observation("csv export")
    export = read_export(spark, path)
    checked = export.observe(checks, *(count_if(F.array_contains("faults", name)).alias(name)
                                       for name in (*TRANSACTION_COLUMNS, "record")))
    bronze = write_bronze(spark, checked.drop("faults"), load)
    faults = {name: n for name, n in checks.get.items() if n}
    if faults:
        raise ExportError(f"values that do not fit their column in {path}: {faults}")
    build_star(spark, bronze, load)
    commit_load(spark, load)
    return load


def published_transactions(spark: SparkSession) -> DataFrame:
    """The published fact with the card number and merchant name that its keys stand for."""
    fact = spark.table("vw_fact_transaction")
    named = left_lookup(left_lookup(fact, spark.table("vw_dim_customer"), "customer_key", ["cc_num"], unique=True),
                        spark.table("vw_dim_merchant"), "merchant_key", ["merchant"], unique=True)
    return named.select("trans_num", "cc_num", "merchant", *fact.drop("trans_num", "customer_key", "merchant_key").columns)


# Jobs --------------------------------------------------------------------------------

def csv_star_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the lake from the CSV export at ``path``; returns bronze as written."""
    lake = load_csv_export(spark, path, job_lake(spark, "csv_star_load"))
    return read_table(spark, lake.bronze)


def lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake from the newest history and envelopes and publish it; returns the published transactions."""
    lake = refresh_lake(spark, spark.read.parquet(table_path(source_dir, "txn_history")), table_path(source_dir, "txn_events"),
                        job_lake(spark, "lake_refresh"))
    log.info("published %s", ", ".join(publish_lake(spark, lake)))
    return published_transactions(spark)


def lake_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the envelopes that arrived since the last run into the lasting lake's fact."""
    return merge_arrived(spark, table_path(source_dir, "txn_events"), job_lake(spark, "lake_merge"))
