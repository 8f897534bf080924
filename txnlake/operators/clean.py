"""Bronze and silver cleaning rules for transactions.

Batch silver types and enriches bronze rows, keeps one row per ``trans_num``
and only then drops non-positive amounts. The order matters: when the copy
that survives deduplication has a bad amount, the transaction disappears even
if another copy was valid.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import (
    customer_age,
    full_name,
    parse_iso_date,
    parse_utc_time,
    sanitize_name,
    transaction_date,
    transaction_hour,
)
from txnlake.schemas import BATCH_DERIVED, INDEX_COLUMNS


class ColumnNameClash(ValueError):
    """Two column names became equal after sanitising."""


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop an export's row-index column (``Unnamed: 0`` or ``_c0``) when present."""
    present = [c for c in INDEX_COLUMNS if c in df.columns]
    return df.drop(*present) if present else df


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Make column names safe for Parquet; fail early, naming any clash."""
    new = [sanitize_name(c) for c in df.columns]
    clashes = {n: k for n, k in Counter(new).items() if k > 1}
    if clashes:
        detail = "; ".join(
            f"{n!r} from " + ", ".join(repr(o) for o, s in zip(df.columns, new) if s == n)
            for n in clashes)
        raise ColumnNameClash(f"column names clash after sanitising: {detail}")
    return df.toDF(*new) if new != df.columns else df


def bronze_from_export(export: DataFrame) -> DataFrame:
    """Bronze rows: every export line kept, index column dropped, names made safe."""
    return sanitize_column_names(drop_index_columns(export))


def enrich_stream(df: DataFrame) -> DataFrame:
    """Time parts and full name, as streaming silver adds them."""
    ts = parse_utc_time("trans_date_trans_time")
    return (df.withColumn("trans_ts", ts)
              .withColumns({"trans_hour": transaction_hour("trans_ts"),
                            "trans_date": transaction_date("trans_ts"),
                            "full_name": full_name("first", "last")}))


def enrich_batch(df: DataFrame) -> DataFrame:
    """Typed birth date, time parts, age and full name, as batch silver adds them."""
    typed = (df.withColumn("dob", parse_iso_date("dob"))
               .withColumn("trans_ts", parse_utc_time("trans_date_trans_time")))
    derived = typed.withColumns({
        "trans_hour": transaction_hour("trans_ts"),
        "trans_date": transaction_date("trans_ts"),
        "full_name": full_name("first", "last"),
    }).withColumn("customer_age", customer_age("trans_date", "dob"))
    base = [c for c in df.columns if c not in BATCH_DERIVED]
    return derived.select(*base, *BATCH_DERIVED)


def dedupe_transactions(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per ``trans_num``; all NULL ids count as one id.

    Which copy survives is left open. The plan is a hash-partitioned
    aggregation with a map-side partial step, so an id repeated a million
    times on one executor is combined there before the shuffle.
    """
    return df.dropDuplicates(keys or ["trans_num"])


def filter_positive_amount(df: DataFrame) -> DataFrame:
    """Keep ``amt > 0``: NULL, zero and negative go; NaN stays (NaN sorts above all)."""
    return df.filter(F.col("amt") > 0)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Batch silver: enrich, dedupe on ``trans_num``, then filter amounts."""
    return filter_positive_amount(dedupe_transactions(enrich_batch(drop_index_columns(bronze))))


def stream_silver_rows(bronze: DataFrame) -> DataFrame:
    """Streaming silver from streaming bronze (batch or stream): enrich, dedupe.

    No amount filter and no age; ``dob`` stays text.
    """
    return dedupe_transactions(enrich_stream(bronze))


def strict_silver_rows(silver: DataFrame) -> DataFrame:
    """Streaming silver under the batch rules: typed ``dob``, age, amount filter."""
    typed = (silver.withColumn("dob", parse_iso_date("dob"))
                   .withColumn("customer_age", customer_age("trans_date", "dob")))
    order = [c for c in silver.columns if c != "dob"] + ["dob", "customer_age"]
    return filter_positive_amount(typed.select(*order))
