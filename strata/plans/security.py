"""Sales warehouse with per-country row security.

``country_sales`` and ``sales_targets`` are protected by ``rep_grants``: a
user (``SalesEmailId``) sees a row only when a grant pairs them with the
row's ``CountryCode``. Jobs here load the typed tables, serve secured reads,
and audit the grants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.operators.security import (
    KEY_COL,
    USER_COL,
    apply_row_policies,
    join_entitlements,
    register_entitlement_predicate,
    with_principal,
)
from strata.schemas import GRANTS_DDL, SALES_DDL, TARGETS_DDL
from strata.session import prepare, run_folder
from strata.sources.files import read_table

DEFAULT_PRINCIPAL = "admin@sales.example"
# Declared warehouse tables: (table name, source table, column DDL).
SALES_TABLES = (
    ("sales", "country_sales", SALES_DDL),
    ("targets", "sales_targets", TARGETS_DDL),
    ("grants", "rep_grants", GRANTS_DDL),
)


def _suffix() -> str:
    return uuid.uuid4().hex[:10]


def insert_typed(spark: SparkSession, df: DataFrame, name: str, ddl: str, path: str) -> None:
    """Create (or drop and recreate) a typed table and insert ``df`` by column name.

    Dates and numbers given as text are cast to the declared types, and one
    that cannot be cast fails the load. So does text over its CHAR or VARCHAR width.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")
    view = f"_insert_src_{_suffix()}"
    types = {f.name: f.dataType for f in spark.table(name).schema if not isinstance(f.dataType, StringType)}
    df.select(*(F.col(c).cast(types[c]) if c in types else F.col(c) for c in df.columns)).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def load_sales_tables(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Create the typed sales, target and grant tables and fill them from the sources."""
    prepare(spark)
    tag = prefix or f"wh_{_suffix()}"
    folder = run_folder(spark, "warehouse")
    frames = []
    for short, source, ddl in SALES_TABLES:
        name = f"{tag}_{short}"
        insert_typed(spark, read_table(spark, data_dir, source), name, ddl, f"{folder}/{short}")
        frames.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(short).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def secured_views(spark: SparkSession, data_dir: str, principal: str) -> dict[str, str]:
    """Bind the grant filter to both protected tables; return their view names."""
    prepare(spark)
    grants = read_table(spark, data_dir, "rep_grants")
    tag = _suffix()
    policies = {
        f"secured_sales_{tag}": (read_table(spark, data_dir, "country_sales"), KEY_COL),
        f"secured_targets_{tag}": (read_table(spark, data_dir, "sales_targets"), KEY_COL),
    }
    sales, targets = apply_row_policies(spark, policies, grants, principal)
    return {"sales": sales, "targets": targets}


def secured_sales_read(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """The sales rows ``principal`` may see, read through the secured view."""
    return spark.table(secured_views(spark, data_dir, principal)["sales"])


def secured_targets_read(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """The sales-target rows ``principal`` may see, read through the secured view."""
    return spark.table(secured_views(spark, data_dir, principal)["targets"])


def secured_read_with_principal(spark: SparkSession, data_dir: str,
                                principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Visible sales rows with the querying user's name as a last column."""
    return with_principal(secured_sales_read(spark, data_dir, principal), principal)


def entitlement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (sales row, grant) pair on an equal country code; repeats multiply."""
    prepare(spark)
    return join_entitlements(read_table(spark, data_dir, "country_sales"), read_table(spark, data_dir, "rep_grants"))


def country_access_check(spark: SparkSession, data_dir: str,
                         principal: str = "lower.case@sales.example") -> DataFrame:
    """For each distinct non-NULL country code in sales, whether the grant predicate allows it.

    Evaluated through the registered SQL predicate function, exactly as a
    bound row policy would call it.
    """
    prepare(spark)
    tag = _suffix()
    grants_view, codes_view = f"_grants_{tag}", f"_codes_{tag}"
    read_table(spark, data_dir, "rep_grants").createOrReplaceTempView(grants_view)
    (read_table(spark, data_dir, "country_sales").select(KEY_COL).filter(F.col(KEY_COL).isNotNull())
     .distinct().createOrReplaceTempView(codes_view))
    fn = register_entitlement_predicate(spark, f"country_predicate_{tag}", grants_view)
    return spark.sql(
        f"SELECT c.{KEY_COL}, EXISTS (SELECT 1 FROM {fn}(c.{KEY_COL}, :who)) AS allowed FROM {codes_view} c",
        args={"who": principal})


def _per_country(df: DataFrame, aggs) -> DataFrame:
    return df.filter(F.col(KEY_COL).isNotNull()).groupBy(KEY_COL).agg(*aggs)


def rls_visibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user in the grants: visible sales and target rows and their totals.

    Both protected tables are first reduced to one row per country, then
    joined to the distinct (user, country) grants, so the work on the large
    tables is a map-side aggregation and the join involves only small inputs.
    """
    prepare(spark)
    grants = read_table(spark, data_dir, "rep_grants")
    sales = _per_country(read_table(spark, data_dir, "country_sales"),
                         [F.count(F.lit(1)).alias("s_rows"), F.sum("Revenue").alias("s_rev")])
    targets = _per_country(read_table(spark, data_dir, "sales_targets"),
                           [F.count(F.lit(1)).alias("t_rows"), F.sum("Revenue").alias("t_rev"),
                            F.sum("Target").alias("t_target")])
    pairs = grants.filter(F.col(KEY_COL).isNotNull()).select(USER_COL, KEY_COL).distinct()
    # The per-country aggregates are derived from the protected tables; adaptive
    # execution broadcasts them from their measured size, with no second pass.
    per_user = (pairs.join(sales, KEY_COL, "left")
                .join(targets, KEY_COL, "left")
                .groupBy(USER_COL)
                .agg(F.sum("s_rows").alias("s_rows"), F.sum("s_rev").alias("s_rev"),
                     F.sum("t_rows").alias("t_rows"), F.sum("t_rev").alias("t_rev"),
                     F.sum("t_target").alias("t_target")))
    users = grants.select(USER_COL).distinct()
    out = users.join(per_user, USER_COL, "left")
    return out.select(
        USER_COL,
        F.coalesce(F.col("s_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        F.col("s_rev").cast("decimal(20,2)").alias("sales_revenue"),
        F.coalesce(F.col("t_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.col("t_rev").cast("decimal(28,2)").alias("target_revenue"),
        F.col("t_target").cast("decimal(28,2)").alias("target_total"),
    )


def secured_monthly_achievement(spark: SparkSession, data_dir: str,
                                principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Monthly quantity, revenue, target and recomputed achievement per visible country.

    Achievement is the revenue of rows with a target divided by their target
    total; the stored ratio is ignored.
    """
    rows = secured_targets_read(spark, data_dir, principal)
    has_target = F.col("Target").isNotNull()
    agg = (rows.groupBy(KEY_COL, F.date_format("SalesDate", "yyyy-MM").alias("month"))
           .agg(F.sum("QuantitySold").cast("bigint").alias("quantity"),
                F.sum("Revenue").cast("decimal(28,2)").alias("revenue"),
                F.sum("Target").cast("decimal(28,2)").alias("target"),
                F.sum(F.when(has_target, F.col("Revenue"))).alias("_rev_with_target")))
    ach = F.when(F.col("target").isNull() | (F.col("target") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_rev_with_target").cast("double") / F.col("target").cast("double"))
    return agg.select(KEY_COL, "month", "quantity", "revenue", "target", ach.alias("achievement"))


def grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct grant with its copies and the first issue: null_country, no_data, repeated or ok."""
    prepare(spark)
    grants = read_table(spark, data_dir, "rep_grants")
    codes = (read_table(spark, data_dir, "country_sales").select(KEY_COL)
             .union(read_table(spark, data_dir, "sales_targets").select(KEY_COL))
             .filter(F.col(KEY_COL).isNotNull()).distinct()
             .select(F.col(KEY_COL).alias("_code"), F.lit(True).alias("_has_data")))
    counted = grants.groupBy("SalesRep", USER_COL, KEY_COL).agg(F.count(F.lit(1)).alias("copies"))
    joined = counted.join(codes, counted[KEY_COL] == codes["_code"], "left")
    issue = (F.when(F.col(KEY_COL).isNull(), "null_country")
             .when(F.col("_has_data").isNull(), "no_data")
             .when(F.col("copies") > 1, "repeated")
             .otherwise("ok"))
    return joined.select("SalesRep", USER_COL, KEY_COL, "copies", issue.alias("issue"))


def rep_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales rep: granted countries with targets, revenue against target, and attainment.

    Each rep sees the target rows of the countries granted to them (any of
    their e-mail spellings counts as their own grant). The target table is
    reduced to one row per country first, so the join involves only small
    inputs whatever the size of the protected table. Attainment is revenue
    of rows with a target divided by the target total; the stored ratio is
    not used.
    """
    prepare(spark)
    grants = read_table(spark, data_dir, "rep_grants")
    has_target = F.col("Target").isNotNull()
    per_country = _per_country(read_table(spark, data_dir, "sales_targets"), [
        F.sum("Revenue").alias("revenue"), F.sum("Target").alias("target"),
        F.sum(F.when(has_target, F.col("Revenue"))).alias("revenue_with_target")])
    pairs = grants.filter(F.col(KEY_COL).isNotNull()).select("SalesRep", KEY_COL).distinct()
    joined = pairs.join(per_country, KEY_COL, "inner")
    out = joined.groupBy("SalesRep").agg(
        F.countDistinct(KEY_COL).alias("countries"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("target").cast("decimal(28,2)").alias("target"),
        F.sum("revenue_with_target").alias("_rwt"))
    attainment = F.when(F.col("target").isNull() | (F.col("target") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_rwt").cast("double") / F.col("target").cast("double"))
    return out.select("SalesRep", "countries", "revenue", "target", attainment.alias("attainment"))
