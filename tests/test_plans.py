"""Physical-plan properties of the report and quality jobs."""

from __future__ import annotations

import contextlib
import re
import io

import pytest

from txnlake.plans import quality, reports

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fraud_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(reports.fraud_by_category(spark, sf0001))
    assert "EqualTo(is_fraud,1)" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.fraud_by_hour(spark, sf0001))
    assert "ReadSchema: struct<trans_hour:int,amt:double,is_fraud:int>" in plan


def test_star_report_scans_the_fact_once(spark, sf0001):
    plan = _plan(reports.star_report(spark, sf0001))
    assert plan.count("gold_fact.parquet]") == 1


_WINDOW_SPEC = re.compile(r"windowspecdefinition\(([^,)]*)")


def _global_windows(plan: str) -> int:
    """Windows with no partition spec: their spec starts with a sort order or the frame."""
    firsts = [m.group(1).strip() for m in _WINDOW_SPEC.finditer(plan)]
    return sum(f.startswith("specifiedwindowframe") or " ASC" in f or " DESC" in f
               for f in firsts)


def test_global_window_detection(spark, sf0001):
    assert _global_windows(_plan(reports.top_cards_by_spend(spark, sf0001))) == 1
    assert _global_windows(_plan(reports.category_amount_percentiles(spark, sf0001))) == 0
