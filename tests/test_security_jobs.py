"""Row-security jobs compared with independent SQL, plus laws of the entitlement filter."""

import pytest
from pyspark.sql import functions as F

from strata.operators.security import filter_by_entitlement
from strata.plans import security
from strata.plans import security_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (security.secured_sales_read, sql.SECURED_SALES_SQL),
    (security.secured_targets_read, sql.SECURED_TARGETS_SQL),
    (security.secured_read_with_principal, sql.SECURED_WITH_PRINCIPAL_SQL),
    (security.entitlement_pairs, sql.ENTITLEMENT_PAIRS_SQL),
    (security.country_access_check, sql.COUNTRY_ACCESS_SQL),
    (security.rls_visibility_summary, sql.RLS_VISIBILITY_SQL),
    (security.secured_monthly_achievement, sql.MONTHLY_ACHIEVEMENT_SQL),
    (security.grant_audit, sql.GRANT_AUDIT_SQL),
    (security.load_sales_tables, sql.LOAD_COUNTS_SQL),
    (security.rep_target_attainment, sql.REP_TARGET_ATTAINMENT_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, duck, sf001, job, expected_sql):
    assert_same_rows(job(spark, sf001), duck, expected_sql)


def _tables(spark):
    # Made-up sales rows and grants (invented e-mail addresses) for the test.
    sales = spark.createDataFrame(
        [("US", 1), ("US", 1), ("CA", 2), (None, 3), ("us", 4), ("UK", 5)], "CountryCode string, v int")
    grants = spark.createDataFrame(
        [("rep1@x.example", "US"), ("rep1@x.example", "US"), ("admin@x.example", "UK"), ("admin@x.example", None),
         ("Admin@x.example", "CA")], "SalesEmailId string, CountryCode string")
    return sales, grants


def test_duplicate_grants_do_not_multiply_rows(spark):
    sales, grants = _tables(spark)
    rows = filter_by_entitlement(sales, grants, "rep1@x.example").collect()
    assert sorted(r.v for r in rows) == [1, 1]


def test_exact_comparison_and_no_admin_bypass(spark):
    sales, grants = _tables(spark)
    assert [r.v for r in filter_by_entitlement(sales, grants, "admin@x.example").collect()] == [5]
    assert [r.v for r in filter_by_entitlement(sales, grants, "Admin@x.example").collect()] == [2]
    assert filter_by_entitlement(sales, grants, "nobody@x.example").count() == 0


def test_case_folding_is_opt_in(spark):
    sales, grants = _tables(spark)
    rows = filter_by_entitlement(sales, grants, "ADMIN@X.EXAMPLE", casefold=True).collect()
    assert sorted(r.v for r in rows) == [2, 5]


def test_result_is_sub_multiset_and_keeps_columns(spark):
    sales, grants = _tables(spark)
    out = filter_by_entitlement(sales, grants, "rep1@x.example")
    assert out.columns == sales.columns
    assert out.exceptAll(sales).count() == 0


def test_semi_join_plan_broadcasts_grants(spark, sf001, capsys):
    security.secured_sales_read(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_over_long_value_fails_typed_load(spark, tmp_path):
    bad = spark.createDataFrame([("USA", "rep", "r@x.example")], "CountryCode string, SalesRep string, SalesEmailId string")
    with pytest.raises(Exception):
        security.insert_typed(spark, bad, "grants_too_long", security.GRANTS_DDL, str(tmp_path / "g"))


def _sample_warehouse(spark):
    """Six target lines of four countries, and grants for three people, all made up for the test."""
    import datetime as dt
    from decimal import Decimal as D

    lines = [("NO", 7, 11, "110.50", "200"), ("NO", 8, 3, "39.50", "40"), ("PT", 7, 1, "10", "15"), ("JP", 9, 60, "900", "850"),
             ("JP", 7, 2, "20", "30"), ("KE", 8, 5, "65", "70")]
    targets = spark.createDataFrame(
        [(c, dt.date(2025, 5, p), p, q, D(r), D(t), None) for c, p, q, r, t in lines],
        "CountryCode string, SalesDate date, ProductID int, QuantitySold int, Revenue decimal(18,2), "
        "Target decimal(18,2), Achievement decimal(18,2)")
    grants = spark.createDataFrame(
        [("Ola", "ola@shop.example", "NO"), ("Rui", "rui@shop.example", "PT"), ("Rui", "rui@shop.example", "JP"),
         ("Eve", "eve@shop.example", "XX")],
        "SalesRep string, SalesEmailId string, CountryCode string")
    return targets, grants


@pytest.mark.parametrize("principal,rows,revenue,target", [
    ("ola@shop.example", 2, 150, 240),
    ("rui@shop.example", 3, 930, 895),
    ("eve@shop.example", 0, None, None),
])
def test_sample_visibility_table(spark, principal, rows, revenue, target):
    from strata.operators.security import apply_row_policies
    targets, grants = _sample_warehouse(spark)
    view = apply_row_policies(spark, {"sample_targets_secured": (targets, "CountryCode")}, grants, principal)[0]
    got = spark.sql(f"SELECT count(*) AS n, sum(Revenue) AS r, sum(Target) AS t FROM {view}").first()
    assert got.n == rows
    assert (None if got.r is None else float(got.r)) == revenue
    assert (None if got.t is None else float(got.t)) == target


def test_sample_policy_switched_off_shows_everything(spark):
    from strata.operators.security import apply_row_policies
    targets, grants = _sample_warehouse(spark)
    view = apply_row_policies(spark, {"sample_targets_open": (targets, "CountryCode")}, grants,
                              "eve@shop.example", enabled=False)[0]
    got = spark.sql(f"SELECT count(*) AS n, sum(Revenue) AS r, sum(Target) AS t FROM {view}").first()
    assert (got.n, float(got.r), float(got.t)) == (6, 1145.0, 1205.0)


def test_column_predicate_matches_semi_join(spark):
    from strata.operators.security import entitlement_predicate
    sales, grants = _tables(spark)
    for who in ("rep1@x.example", "admin@x.example", "nobody@x.example"):
        by_column = sorted(r.v for r in sales.filter(entitlement_predicate(grants, who, "CountryCode")).collect())
        by_join = sorted(r.v for r in filter_by_entitlement(sales, grants, who).collect())
        assert by_column == by_join
