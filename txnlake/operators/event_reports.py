"""Profiles of the event feed: redeliveries, lateness, replays and new members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import parse_utc_time
from txnlake.operators.common import count_if, is_fraud
from txnlake.operators.sketches import HLL_LG_K_FINE, approx_distinct
from txnlake.sources.events import parsed_with_envelope


def event_quality(envelopes: DataFrame) -> DataFrame:
    """One row: envelopes, distinct bodies, redeliveries, NULL-id rows,
    distinct ids and ids carried by two or more envelopes.

    One scan and one parse. A body determines its parsed id, so grouping by
    (id, body digest) counts distinct bodies, and regrouping those by id
    counts ids; both steps combine map-side. Bodies are compared by SHA-256
    digest, which keeps the shuffle small.
    """
    parsed = parsed_with_envelope(envelopes, keep=["body"]).select(
        "trans_num", F.sha2(F.col("body"), 256).alias("digest"))
    per_body = parsed.groupBy("trans_num", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_body.groupBy("trans_num").agg(F.sum("n").alias("n"),
                                               F.count(F.lit(1)).alias("bodies"))
    has_id = F.col("trans_num").isNotNull()
    out = per_id.agg(
        F.sum("n").cast("bigint").alias("envelopes"),
        F.sum("bodies").cast("bigint").alias("distinct_bodies"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("bigint")
         .alias("null_id_rows"),
        count_if(has_id).alias("distinct_ids"),
        count_if(has_id & (F.col("n") >= 2)).alias("repeated_ids"))
    return out.select("envelopes", "distinct_bodies",
                      (F.col("envelopes") - F.col("distinct_bodies")).alias("redelivered"),
                      "null_id_rows", "distinct_ids", "repeated_ids")


def arrival_lag(envelopes: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: envelopes with a valid time, late ones, largest lag."""
    parsed = parsed_with_envelope(envelopes, keep=["enqueuedTime"])
    ts = parse_utc_time("trans_date_trans_time")
    micros = F.unix_micros("enqueuedTime") - F.unix_micros(ts)
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    timed = (parsed.select(F.to_date("enqueuedTime").alias("arrival_date"), lag.alias("lag"))
                   .where(F.col("lag").isNotNull()))
    return (timed.groupBy("arrival_date")
                 .agg(F.count(F.lit(1)).alias("events"),
                      count_if(F.col("lag") > F.lit(late_seconds)).alias("late_events"),
                      F.max("lag").alias("max_lag")))


def approx_distinct_ids_per_day(envelopes: DataFrame) -> DataFrame:
    parsed = parsed_with_envelope(envelopes, keep=["enqueuedTime"])
    return (parsed.groupBy(F.to_date("enqueuedTime").alias("arrival_date"))
                  .agg(F.count(F.lit(1)).alias("envelopes"),
                       approx_distinct("trans_num", HLL_LG_K_FINE).alias("distinct_ids")))


def replayed_ids(envelopes: DataFrame, history: DataFrame, fact: DataFrame) -> DataFrame:
    """Event ids by where else they occur: both, history_only, fact_only or new.

    One union and one map-side-combined aggregation on the id; each source
    contributes a bit, so no join of id sets is needed.
    """
    ev = parsed_with_envelope(envelopes, keep=[]).select("trans_num", F.lit(1).alias("src"))
    hi = history.select("trans_num", F.lit(2).alias("src"))
    fa = fact.select("trans_num", F.lit(4).alias("src"))
    tagged = ev.unionByName(hi).unionByName(fa).where(F.col("trans_num").isNotNull())
    seen = tagged.groupBy("trans_num").agg(F.bit_or("src").alias("bits"))
    group = (F.when(F.col("bits") == 7, "both").when(F.col("bits") == 3, "history_only")
              .when(F.col("bits") == 5, "fact_only").otherwise("new"))
    return (seen.where((F.col("bits") % 2) == 1).groupBy(group.alias("seen_in"))
                .agg(F.count(F.lit(1)).alias("ids")))


def new_cards(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards in streamed silver that the card dimension lacks, with first use,
    rows, fraud rows and distinct merchants.

    Two map-side-combined aggregations, (card, merchant) then card, so a hot
    card is combined before any shuffle; the anti-join sees one row per card.
    """
    per_pair = (silver.where(F.col("cc_num").isNotNull()).groupBy("cc_num", "merchant")
                      .agg(F.min("trans_ts").alias("first_seen"),
                           F.count(F.lit(1)).alias("n"),
                           count_if(is_fraud()).alias("f")))
    per = per_pair.groupBy("cc_num").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("f").cast("bigint").alias("fraud_txns"),
        F.count("merchant").alias("merchants"))
    known = customers.where(F.col("cc_num").isNotNull()).select("cc_num").distinct()
    return per.join(known, "cc_num", "left_anti")


def late_backlog(envelopes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ids that arrived only after the calendar had their date, per day of their first arrival.

    ``calendar`` says in ``loaded_at`` when each date was added. An id counts if all its envelopes with a date of the calendar
    came later than that; a redelivery, being later still, changes nothing.
    """
    day = F.to_date(parse_utc_time("trans_date_trans_time"))
    arrived = (parsed_with_envelope(envelopes, keep=["enqueuedTime"]).where(F.col("trans_num").isNotNull())
               .groupBy("trans_num", day.alias("trans_date")).agg(F.min("enqueuedTime").alias("first")))
    ids = (arrived.join(calendar.select("trans_date", "loaded_at"), "trans_date").groupBy("trans_num")
           .agg(F.min("first").alias("first"), F.every(F.col("first") > F.col("loaded_at")).alias("late"),
                F.collect_set("trans_date").alias("dates")).where("late"))  # at most the calendar's dates
    return (ids.select(F.to_date("first").alias("arrival_date"), F.posexplode("dates").alias("place", "trans_date"))
            .groupBy("arrival_date", "trans_date").agg(count_if(F.col("place") == 0).alias("ids"))
            .groupBy("arrival_date").agg(F.sum("ids").alias("ids"), F.count(F.lit(1)).alias("dates")))
