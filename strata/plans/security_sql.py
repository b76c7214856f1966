"""Independent SQL (DuckDB dialect) for the row-security jobs.

Visibility: a row is visible to a principal when a grant pairs that exact
e-mail with the row's exact country code; NULL codes match nothing.
"""

from __future__ import annotations

ADMIN = "admin@sales.example"

SECURED_SALES_SQL = f"""
SELECT * FROM country_sales s
WHERE s.CountryCode IN (SELECT CountryCode FROM rep_grants WHERE SalesEmailId = '{ADMIN}' AND CountryCode IS NOT NULL)"""

SECURED_TARGETS_SQL = f"""
SELECT * FROM sales_targets s
WHERE s.CountryCode IN (SELECT CountryCode FROM rep_grants WHERE SalesEmailId = '{ADMIN}' AND CountryCode IS NOT NULL)"""

SECURED_WITH_PRINCIPAL_SQL = f"SELECT *, '{ADMIN}' AS principal FROM (" + SECURED_SALES_SQL + ")"

ENTITLEMENT_PAIRS_SQL = """
SELECT s.*, g.SalesRep, g.SalesEmailId FROM country_sales s JOIN rep_grants g ON s.CountryCode = g.CountryCode"""

COUNTRY_ACCESS_SQL = """
SELECT c.CountryCode, EXISTS (SELECT 1 FROM rep_grants g WHERE g.CountryCode = c.CountryCode
                              AND g.SalesEmailId = 'lower.case@sales.example') AS allowed
FROM (SELECT DISTINCT CountryCode FROM country_sales WHERE CountryCode IS NOT NULL) c"""

RLS_VISIBILITY_SQL = """
WITH pairs AS (SELECT DISTINCT SalesEmailId, CountryCode FROM rep_grants WHERE CountryCode IS NOT NULL),
users AS (SELECT DISTINCT SalesEmailId FROM rep_grants),
s AS (SELECT p.SalesEmailId, count(*) AS n, sum(Revenue) AS rev FROM pairs p JOIN country_sales x
      ON x.CountryCode = p.CountryCode GROUP BY 1),
t AS (SELECT p.SalesEmailId, count(*) AS n, sum(Revenue) AS rev, sum(Target) AS tgt FROM pairs p
      JOIN sales_targets x ON x.CountryCode = p.CountryCode GROUP BY 1)
SELECT u.SalesEmailId, coalesce(s.n, 0) AS sales_rows, CAST(s.rev AS DECIMAL(20,2)) AS sales_revenue,
       coalesce(t.n, 0) AS target_rows, CAST(t.rev AS DECIMAL(28,2)) AS target_revenue,
       CAST(t.tgt AS DECIMAL(28,2)) AS target_total
FROM users u LEFT JOIN s USING (SalesEmailId) LEFT JOIN t USING (SalesEmailId)"""

MONTHLY_ACHIEVEMENT_SQL = """
WITH v AS (""" + SECURED_TARGETS_SQL + """)
SELECT CountryCode, strftime(SalesDate, '%Y-%m') AS month, CAST(sum(QuantitySold) AS BIGINT) AS quantity,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(Target) AS DECIMAL(28,2)) AS target,
       CASE WHEN sum(Target) IS NULL OR sum(Target) = 0 THEN NULL
            ELSE CAST(sum(Revenue) FILTER (WHERE Target IS NOT NULL) AS DOUBLE) / CAST(sum(Target) AS DOUBLE) END
         AS achievement
FROM v GROUP BY 1, 2"""

GRANT_AUDIT_SQL = """
WITH g AS (SELECT SalesRep, SalesEmailId, CountryCode, count(*) AS copies FROM rep_grants GROUP BY ALL),
codes AS (SELECT CountryCode FROM country_sales UNION SELECT CountryCode FROM sales_targets)
SELECT g.*, CASE WHEN g.CountryCode IS NULL THEN 'null_country'
                 WHEN g.CountryCode NOT IN (SELECT CountryCode FROM codes WHERE CountryCode IS NOT NULL) THEN 'no_data'
                 WHEN copies > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM g"""

LOAD_COUNTS_SQL = """
SELECT 'sales' AS table_name, count(*) AS row_count FROM country_sales
UNION ALL SELECT 'targets', count(*) FROM sales_targets
UNION ALL SELECT 'grants', count(*) FROM rep_grants"""

REP_TARGET_ATTAINMENT_SQL = """
WITH pairs AS (SELECT DISTINCT SalesRep, CountryCode FROM rep_grants WHERE CountryCode IS NOT NULL),
c AS (SELECT CountryCode, sum(Revenue) AS revenue, sum(Target) AS target,
             sum(Revenue) FILTER (WHERE Target IS NOT NULL) AS rwt
      FROM sales_targets WHERE CountryCode IS NOT NULL GROUP BY 1)
SELECT SalesRep, count(DISTINCT p.CountryCode) AS countries, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(target) AS DECIMAL(28,2)) AS target,
       CASE WHEN sum(target) IS NULL OR sum(target) = 0 THEN NULL
            ELSE CAST(sum(rwt) AS DOUBLE) / CAST(sum(target) AS DOUBLE) END AS attainment
FROM pairs p JOIN c USING (CountryCode) GROUP BY SalesRep"""
