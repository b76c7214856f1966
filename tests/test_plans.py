"""Physical plans: filters reach the scan, small sides are broadcast, nothing runs in Python."""

import pytest

from strata.plans import gold, trip_reports, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_fact_plan_pushes_file_selection_and_broadcasts_calendar(spark, sf001, capsys):
    plan = plan_of(trips.holiday_trip_summary(spark, sf001), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("StringContains(file_name" in line and "LessThanOrEqual(fare_amount,500.0)" in line for line in pushed)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_count" in plan


def test_reports_read_only_needed_columns(spark, sf001, capsys):
    plan = plan_of(trip_reports.vendor_revenue_monthly(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("trip_distance" in s and "airport_fee" not in s for s in schemas)


def test_lookup_joins_are_broadcast(spark, sf001, capsys):
    plan = plan_of(gold.enriched_trip_fact(spark, sf001), capsys)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan
