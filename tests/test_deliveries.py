"""History deliveries against the last version of each transaction, found in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnlake.plans.deliveries import delivered_transactions, load_delivery
from txnlake.plans.layout import LakePaths


@pytest.mark.parametrize("folder,order", [("sf0.001", (0, 1)), ("odd", (1, 0, 1))])
def test_star_equals_last_versions(spark, data_root, scratch_dir, folder, order):
    history = spark.read.parquet(f"{data_root}/{folder}/txn_history.parquet")
    lake, keys = LakePaths(scratch_dir), {}
    for part in order:
        load_delivery(spark, history.where(F.pmod(F.coalesce("_c0", F.lit(0)), F.lit(2)) == part), lake)
        found = {r.cc_num: r.customer_key for r in spark.read.parquet(f"{lake.dim_customer}_added").collect()}
        assert found.items() >= keys.items()
        keys = found
    assert len(set(keys.values())) == len(keys)

    low = lambda value: (value is not None, value)
    versions = {}
    for row in history.collect():
        versions.setdefault(row.trans_num, {}).setdefault((low(row.unix_time), low(row._c0)), set()).add((row.cc_num, row.merchant, str(row.amt), row.is_fraud))
    last = {name: found[max(found)] for name, found in versions.items()}
    good = lambda v: v[0] is not None and v[1] is not None and v[2] != "None" and not float(v[2]) <= 0
    got = {r.trans_num: (r.cc_num, r.merchant, str(r.amt), r.is_fraud) for r in delivered_transactions(spark, lake).collect()}
    assert all(row in last[name] for name, row in got.items())
    assert set(got) >= {name for name, rows in last.items() if all(map(good, rows))}
    assert set(got) <= {name for name, rows in last.items() if any(map(good, rows))}


def test_older_versions_never_return(spark, sf0001, scratch_dir):
    line = spark.read.parquet(f"{sf0001}/txn_history.parquet").where("amt > 0 AND cc_num IS NOT NULL AND merchant IS NOT NULL").limit(1).drop("trans_num", "unix_time", "amt")
    versions = line.crossJoin(spark.createDataFrame(  # made up for the test: id, time and amount of each version
        [("a", 2, -1.0), ("a", 1, 5.0), ("b", 1, 5.0), ("b", 2, 7.0), ("c", None, 1.0), (None, 1, 2.0), (None, 3, 4.0)],
        "trans_num string, unix_time bigint, amt double")).cache()
    for turn, times in enumerate(("unix_time >= 2", "unix_time < 2 OR unix_time IS NULL", "unix_time = 1")):
        load_delivery(spark, versions.where(times), LakePaths(scratch_dir), f"d{turn}")
    got = Counter((r.trans_num, r.amt) for r in delivered_transactions(spark, LakePaths(scratch_dir)).collect())
    assert got == Counter([("b", 7.0), ("c", 1.0), (None, 4.0)])
