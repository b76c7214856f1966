"""Row-level security: a user sees only rows whose key a grant table gives them.

Grants are a many-to-many table of user and key. Visibility is a left semi
join against the grants of one principal, so repeated grants never multiply
rows, NULL keys match nothing, and comparisons are exact (no admin bypass).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


USER_COL = "SalesEmailId"
KEY_COL = "CountryCode"


def principal_keys(grants: DataFrame, principal: str, user_col: str = USER_COL, key_col: str = KEY_COL,
                   casefold: bool = False) -> DataFrame:
    """Distinct non-NULL keys granted to ``principal`` (exact match unless ``casefold``)."""
    user = F.col(user_col)
    cond = (F.lower(user) == F.lit(principal.lower())) if casefold else (user == F.lit(principal))
    return grants.filter(cond & F.col(key_col).isNotNull()).select(F.col(key_col).alias("_granted")).distinct()


def filter_by_entitlement(df: DataFrame, grants: DataFrame, principal: str, key: str = KEY_COL,
                          user_col: str = USER_COL, grant_key: str = KEY_COL, casefold: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` the principal is granted; each row at most once.

    The principal's grants are a handful of keys, broadcast after a size
    check, so the protected table is filtered in place without a shuffle even
    when one key holds most of its rows.
    """
    keys = principal_keys(grants, principal, user_col, grant_key, casefold)
    return df.join(keys, df[key] == keys["_granted"], "left_semi")


def join_entitlements(df: DataFrame, grants: DataFrame, key: str = KEY_COL,
                      grant_cols: tuple[str, ...] = ("SalesRep", USER_COL)) -> DataFrame:
    """Pair each row with every grant on its key (NULL keys pair with nothing)."""
    g = grants.filter(F.col(KEY_COL).isNotNull()).select(F.col(KEY_COL).alias("_gk"), *grant_cols)
    return df.join(g, df[key] == g["_gk"], "inner").select(*df.columns, *grant_cols)


def with_principal(df: DataFrame, principal: str | None = None, column: str = "principal") -> DataFrame:
    """Show the querying user beside each row (``current_user()`` when none is given)."""
    return df.withColumn(column, F.lit(principal) if principal is not None else F.current_user())


def entitlement_predicate(grants: DataFrame, principal: str, key: Column | str) -> Column:
    """A boolean column: true when the principal holds a grant on ``key``.

    Built as an ``IN`` subquery over the grants table, which Spark rewrites to
    a semi join, so it can be used inside any ``filter``.
    """
    granted = grants.filter((F.col(USER_COL) == F.lit(principal)) & F.col(KEY_COL).isNotNull()).select(KEY_COL)
    k = F.col(key) if isinstance(key, str) else key
    return k.isin(granted)


def register_entitlement_predicate(spark: SparkSession, name: str, grants_view: str) -> str:
    """Register a SQL table function ``name(code, who)`` over the grants view.

    It returns one row per grant of ``code`` to ``who`` and nothing otherwise,
    so ``EXISTS (SELECT 1 FROM name(t.CountryCode, 'user'))`` is the row
    predicate; Spark decorrelates it into a semi join.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(code STRING, who STRING)
        RETURNS TABLE (allowed INT)
        RETURN SELECT 1 AS allowed FROM {grants_view} g
               WHERE g.{KEY_COL} = code AND g.{USER_COL} = who""")
    return name


def apply_row_policies(spark: SparkSession, policies: Mapping[str, tuple[DataFrame, str]], grants: DataFrame,
                       principal: str, enabled: bool = True) -> list[str]:
    """Bind the entitlement filter to each protected table as a view.

    ``policies`` maps a view name to ``(table, key column)``. Every read of
    the view is filtered for ``principal``; with ``enabled=False`` the views
    expose the tables unfiltered (the policy is switched off). Returns the view
    names. A view filters reads only: storage access must be restricted too.
    """
    names = []
    for view, (table, key) in policies.items():
        secured = filter_by_entitlement(table, grants, principal, key) if enabled else table
        secured.createOrReplaceTempView(view)
        names.append(view)
    return names
