"""Warehouse data-quality checks and the quality report.

Each check returns its offending rows (empty means pass).  Checks on raw
extracts take the bronze tables; checks on cleaned data take silver or gold
tables.  ``quality_report`` runs all of them as one Spark job and reports a
violation count and pass flag per check; row-level checks on the same table
share one scan through conditional counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import AS_OF_DEFAULT
from starforge.functions.text import fold
from starforge.operators import missing_keys
from starforge.operators.relational import null_key_salt
from starforge.operators.checks import (after_any, bad_int_date, bad_measures,
                                        check_not_blank, check_primary_key,
                                        check_whitespace as padded_values, join_fanout,
                                        unpivot_columns)
from starforge.plans.gold import GOLD_CTES, FACT_COLUMNS, StarSchema, build_star, sent_if_few
from starforge.plans.silver import sales_clean_columns, silver_frames
from starforge.sources.tables import read_source, read_sources
from starforge.sources.warehouse import default_store

# Columns whose values must carry no surrounding spaces, per raw table.
WHITESPACE_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_px_cat_g1v2": ["cat", "subbcat", "maintenance"],
}
# Bounds of plausible integer order, ship and due dates.
INT_DATE_LO, INT_DATE_HI = 20000101, 20260101
INT_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
# Birth dates before this day are implausible.
OLDEST_BIRTH_DATE = "1924-01-01"
CATEGORY_TEXT_COLUMNS = ["cat", "subbcat", "maintenance"]


def customer_keys(crm_cust_info: DataFrame) -> DataFrame:
    """Customer ids that are NULL or occur more than once."""
    return check_primary_key(crm_cust_info, "cst_id")


def product_keys(crm_prd_info: DataFrame) -> DataFrame:
    """Product version ids that are NULL or occur more than once."""
    return check_primary_key(crm_prd_info, "prd_id")


def whitespace(bronze: dict[str, DataFrame]) -> DataFrame:
    """Distinct space-padded values in the checked columns of the raw tables."""
    parts = [padded_values(bronze[t], cols).select(F.lit(t).alias("table_name"), "*")
             for t, cols in WHITESPACE_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "value", "row_count")


def product_cost_condition():
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def product_cost(crm_prd_info: DataFrame) -> DataFrame:
    """Product versions with a missing or negative cost; zero passes."""
    return crm_prd_info.where(product_cost_condition()).select("prd_id", "prd_key", "prd_cost")


def product_date_order_condition():
    return after_any("prd_start_dt", ["prd_end_dt"])


def product_date_order(silver_products: DataFrame) -> DataFrame:
    """Cleaned product versions that start after they end."""
    return (silver_products.where(product_date_order_condition())
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def sales_date_order_condition():
    return after_any("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def sales_date_order(silver_sales: DataFrame) -> DataFrame:
    """Cleaned order lines dated after their ship date or their due date."""
    return (silver_sales.where(sales_date_order_condition())
            .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                    "sls_ship_dt", "sls_due_dt"))


def int_dates(crm_sales_details: DataFrame, lo: int = INT_DATE_LO,
              hi: int = INT_DATE_HI) -> DataFrame:
    """Raw integer dates that are not positive, not eight digits or out of bounds.

    One row per bad value occurrence; 0 is shown as NULL.
    """
    suspects = crm_sales_details.where(
        F.greatest(*[bad_int_date(c, lo, hi) for c in INT_DATE_COLUMNS]))
    pairs = unpivot_columns(suspects.select(INT_DATE_COLUMNS), INT_DATE_COLUMNS)
    return (pairs.where(bad_int_date("value", lo, hi))
            .select("column_name", F.nullif(F.col("value"), F.lit(0)).alias("value")))


def sales_measures_condition():
    return bad_measures("sls_sales", "sls_quantity", "sls_price")


def sales_measures(silver_sales: DataFrame) -> DataFrame:
    """Cleaned lines whose amount is not quantity times price, or with a
    missing or non-positive measure."""
    return (silver_sales.where(sales_measures_condition())
            .select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"))


def birth_dates(erp_cust_az12: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Distinct raw birth dates that are implausibly old or in the future."""
    b = F.col("bdate")
    cond = (b < F.lit(OLDEST_BIRTH_DATE).cast("date")) | \
        (b.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz"))
    return erp_cust_az12.where(cond).select("bdate").distinct()


def location_reference(silver_locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Location ids matching no customer number, with ``NOT IN`` semantics."""
    return missing_keys(silver_locations, "cid", silver_customers, "cst_key").select("cid")


def category_blanks(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """Distinct NULL or blank category, subcategory and maintenance values."""
    return check_not_blank(erp_px_cat_g1v2, CATEGORY_TEXT_COLUMNS).select("column_name", "value")


def customer_join_fanout(silver_customers: DataFrame, silver_demographics: DataFrame,
                         silver_locations: DataFrame) -> DataFrame:
    """Customers that the ERP enrichment joins turn into several rows."""
    return join_fanout(silver_customers, "cst_key",
                       [(silver_demographics, "cid"), (silver_locations, "cid")],
                       group=F.col("cst_id"), shown="cst_id")


def product_join_fanout(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Current product numbers that appear more than once after the category join."""
    current = silver_products.where(F.col("prd_end_dt").isNull())
    return join_fanout(current, "cat_id", [(silver_categories, "id")],
                       group=fold(F.col("prd_key")), shown="prd_key")


def star_integrity(star: StarSchema) -> DataFrame:
    """Fact rows whose product or customer key is NULL or has no dimension row."""
    # NULL keys (the usual orphans) get a spread-out second join key so they do
    # not all land in one partition of a sort-merge join.
    def keys(dim, name, alias):
        k = F.col(name)
        return dim.select(k.alias(alias), F.when(k.isNull(), -1).otherwise(0).alias(alias + "_s")).distinct()
    pk = sent_if_few(keys(star.dim_products, "product_key", "__pk"))
    ck = keys(star.dim_customers, "customer_key", "__ck").hint("shuffle_hash")
    fact = star.fact_sales
    fact = (fact.withColumn("__pk_s", null_key_salt(F.col("product_key")))
                .withColumn("__ck_s", null_key_salt(F.col("customer_key"))))
    joined = (fact.join(pk, (fact["product_key"] == pk["__pk"]) & (fact["__pk_s"] == pk["__pk_s"]), "left")
                  .join(ck, (fact["customer_key"] == ck["__ck"]) & (fact["__ck_s"] == ck["__ck_s"]), "left"))
    flagged = joined.select(*FACT_COLUMNS,
                            F.col("__pk").isNull().alias("missing_product"),
                            F.col("__ck").isNull().alias("missing_customer"))
    return flagged.where(F.col("missing_product") | F.col("missing_customer"))


def all_checks(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
               star: StarSchema, as_of: str = AS_OF_DEFAULT) -> dict[str, DataFrame]:
    """Every assertion, keyed by check name, as violation DataFrames."""
    return {
        "check_customer_keys": customer_keys(bronze["crm_cust_info"]),
        "check_product_keys": product_keys(bronze["crm_prd_info"]),
        "check_whitespace": whitespace(bronze),
        "check_product_cost": product_cost(bronze["crm_prd_info"]),
        "check_product_date_order": product_date_order(silver["crm_prd_info"]),
        "check_sales_date_order": sales_date_order(silver["crm_sales_details"]),
        "check_int_dates": int_dates(bronze["crm_sales_details"]),
        "check_sales_measures": sales_measures(silver["crm_sales_details"]),
        "check_birth_dates": birth_dates(bronze["erp_cust_az12"], as_of),
        "check_location_reference": location_reference(silver["erp_loc_a101"],
                                                       silver["crm_cust_info"]),
        "check_category_blanks": category_blanks(bronze["erp_px_cat_g1v2"]),
        "check_customer_join_fanout": customer_join_fanout(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "check_product_join_fanout": product_join_fanout(silver["crm_prd_info"],
                                                         silver["erp_px_cat_g1v2"]),
        "check_star_integrity": star_integrity(star),
    }


def _fused_row_counts(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                      silver_from_bronze: bool = False) -> DataFrame:
    """Counts of the row-level checks, one conditional aggregate per table.

    With ``silver_from_bronze`` (silver sales is the silver plan over these
    raw lines, not a stored table) the raw and cleaned order-line checks
    share one scan of the raw lines.
    """
    int_dates_count = sum((F.count_if(bad_int_date(c, INT_DATE_LO, INT_DATE_HI))
                           for c in INT_DATE_COLUMNS), F.lit(0).cast("bigint"))
    if silver_from_bronze:
        raw = bronze["crm_sales_details"]
        flags = [bad_int_date(c, INT_DATE_LO, INT_DATE_HI).alias(f"__bad_{c}")
                 for c in INT_DATE_COLUMNS]
        both = raw.select(*flags, *sales_clean_columns())
        fused = both.agg(
            F.count_if(sales_date_order_condition()).alias("check_sales_date_order"),
            F.count_if(sales_measures_condition()).alias("check_sales_measures"),
            sum((F.count_if(F.col(f"__bad_{c}")) for c in INT_DATE_COLUMNS),
                F.lit(0).cast("bigint")).alias("check_int_dates"))
        sales, raw_sales = fused, None
    else:
        sales = silver["crm_sales_details"].agg(
            F.count_if(sales_date_order_condition()).alias("check_sales_date_order"),
            F.count_if(sales_measures_condition()).alias("check_sales_measures"))
        raw_sales = bronze["crm_sales_details"].agg(int_dates_count.alias("check_int_dates"))
    products = silver["crm_prd_info"].agg(
        F.count_if(product_date_order_condition()).alias("check_product_date_order"))
    raw_products = bronze["crm_prd_info"].agg(
        F.count_if(product_cost_condition()).alias("check_product_cost"))
    parts = []
    for df in (sales, raw_sales, products, raw_products):
        if df is None:
            continue
        names = df.columns
        parts.append(df.unpivot([], names, "check_name", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_CHECKS = {"check_sales_date_order", "check_sales_measures", "check_int_dates",
              "check_product_date_order", "check_product_cost"}
CHECK_ORDER = ["check_customer_keys", "check_product_keys", "check_whitespace",
               "check_product_cost", "check_product_date_order", "check_sales_date_order",
               "check_int_dates", "check_sales_measures", "check_birth_dates",
               "check_location_reference", "check_category_blanks",
               "check_customer_join_fanout", "check_product_join_fanout",
               "check_star_integrity"]


def quality_report_from(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                        star: StarSchema, as_of: str = AS_OF_DEFAULT,
                        silver_from_bronze: bool = False) -> DataFrame:
    """One row per check: its name, violation count and pass flag.

    The whole report is one DataFrame, so one action computes every check.
    """
    checks = all_checks(bronze, silver, star, as_of)
    out = _fused_row_counts(bronze, silver, silver_from_bronze)
    for name in CHECK_ORDER:
        if name in ROW_CHECKS:
            continue
        out = out.unionByName(checks[name].agg(F.count(F.lit(1)).alias("violations"))
                              .select(F.lit(name).alias("check_name"), "violations"))
    return out.select("check_name", F.col("violations").cast("bigint").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


def _inputs(spark: SparkSession, source_dir: str, as_of: str):
    bronze = read_sources(spark, source_dir)
    silver = silver_frames(spark, source_dir, as_of)
    return bronze, silver


def check_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_keys(read_source(spark, source_dir, "crm_cust_info"))


def check_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_keys(read_source(spark, source_dir, "crm_prd_info"))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return whitespace(read_sources(spark, source_dir, list(WHITESPACE_COLUMNS)))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost(read_source(spark, source_dir, "crm_prd_info"))


def check_product_date_order(spark: SparkSession, source_dir: str,
                             as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return product_date_order(silver_frames(spark, source_dir, as_of, ["crm_prd_info"])["crm_prd_info"])


def check_sales_date_order(spark: SparkSession, source_dir: str,
                           as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_sales_details"])
    return sales_date_order(s["crm_sales_details"])


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return int_dates(read_source(spark, source_dir, "crm_sales_details"))


def check_sales_measures(spark: SparkSession, source_dir: str,
                         as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_sales_details"])
    return sales_measures(s["crm_sales_details"])


def check_birth_dates(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return birth_dates(read_source(spark, source_dir, "erp_cust_az12"), as_of)


def check_location_reference(spark: SparkSession, source_dir: str,
                             as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["erp_loc_a101", "crm_cust_info"])
    return location_reference(s["erp_loc_a101"], s["crm_cust_info"])


def check_category_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_blanks(read_source(spark, source_dir, "erp_px_cat_g1v2"))


def check_customer_join_fanout(spark: SparkSession, source_dir: str,
                               as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return customer_join_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def check_product_join_fanout(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_prd_info", "erp_px_cat_g1v2"])
    return product_join_fanout(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def check_star_integrity(spark: SparkSession, source_dir: str,
                         as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return star_integrity(build_star(silver_frames(spark, source_dir, as_of)))


def quality_report_frame(spark: SparkSession, source_dir: str,
                         as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The report over the raw tables in ``source_dir``, not yet written."""
    bronze, silver = _inputs(spark, source_dir, as_of)
    return quality_report_from(bronze, silver, build_star(silver), as_of, silver_from_bronze=True)


def quality_report(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run every check over the raw tables, write the report as the table
    ``gold.quality_report`` in the warehouse store, and return it."""
    store = default_store(spark)
    store.write(quality_report_frame(spark, source_dir, as_of), "gold", "quality_report")
    return store.table("gold", "quality_report")


# Reference SQL (DuckDB dialect) for each check, over the raw tables and the
# silver and gold reference CTEs.
CHECK_CUSTOMER_KEYS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_KEYS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_WHITESPACE_SQL = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subbcat', subbcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
SELECT table_name, column_name, value, count(*) AS row_count
FROM v WHERE value != trim(value, ' ')
GROUP BY table_name, column_name, value
"""

CHECK_PRODUCT_COST_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
"""

CHECK_PRODUCT_DATE_ORDER_SQL = f"""WITH {GOLD_CTES}
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products
WHERE prd_start_dt > prd_end_dt
"""

CHECK_SALES_DATE_ORDER_SQL = f"""WITH {GOLD_CTES}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_INT_DATES_SQL = """
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details)
SELECT column_name, nullif(value, 0) AS value FROM v
WHERE value <= 0 OR length(CAST(value AS VARCHAR)) != 8
   OR value > 20260101 OR value < 20000101
"""

CHECK_SALES_MEASURES_SQL = f"""WITH {GOLD_CTES}
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales != sls_quantity * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

CHECK_BIRTH_DATES_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '2026-01-01 00:00:00'
"""

CHECK_LOCATION_REFERENCE_SQL = f"""WITH {GOLD_CTES}
SELECT cid FROM silver_locations
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
"""

CHECK_CATEGORY_BLANKS_SQL = """
SELECT DISTINCT column_name, value FROM (
  SELECT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
  UNION ALL SELECT 'subbcat', subbcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2) v
WHERE value IS NULL OR rtrim(value, ' ') = ''
"""

CHECK_CUSTOMER_JOIN_FANOUT_SQL = f"""WITH {GOLD_CTES}
SELECT c.cst_id, count(*) AS row_count
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
GROUP BY c.cst_id HAVING count(*) > 1
"""

CHECK_PRODUCT_JOIN_FANOUT_SQL = f"""WITH {GOLD_CTES}
SELECT min(p.prd_key) AS prd_key, count(*) AS row_count
FROM silver_products p
LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
WHERE p.prd_end_dt IS NULL
GROUP BY upper(rtrim(p.prd_key, ' ')) HAVING count(*) > 1
"""

CHECK_STAR_INTEGRITY_SQL = f"""WITH {GOLD_CTES}
SELECT f.*, p.product_key IS NULL AS missing_product, c.customer_key IS NULL AS missing_customer
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE p.product_key IS NULL OR c.customer_key IS NULL
"""

QUALITY_REPORT_SQL = f"""WITH {GOLD_CTES},
counts AS (
  SELECT 'check_customer_keys' AS check_name, (SELECT count(*) FROM ({CHECK_CUSTOMER_KEYS_SQL})) AS violations
  UNION ALL SELECT 'check_product_keys', (SELECT count(*) FROM ({CHECK_PRODUCT_KEYS_SQL}))
  UNION ALL SELECT 'check_whitespace', (SELECT count(*) FROM ({CHECK_WHITESPACE_SQL}))
  UNION ALL SELECT 'check_product_cost', (SELECT count(*) FROM ({CHECK_PRODUCT_COST_SQL}))
  UNION ALL SELECT 'check_product_date_order', (SELECT count(*) FROM silver_products WHERE prd_start_dt > prd_end_dt)
  UNION ALL SELECT 'check_sales_date_order', (SELECT count(*) FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
  UNION ALL SELECT 'check_int_dates', (SELECT count(*) FROM ({CHECK_INT_DATES_SQL}))
  UNION ALL SELECT 'check_sales_measures', (SELECT count(*) FROM silver_sales
      WHERE sls_sales != sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL
         OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0)
  UNION ALL SELECT 'check_birth_dates', (SELECT count(*) FROM ({CHECK_BIRTH_DATES_SQL}))
  UNION ALL SELECT 'check_location_reference', (SELECT count(*) FROM silver_locations
      WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers))
  UNION ALL SELECT 'check_category_blanks', (SELECT count(*) FROM ({CHECK_CATEGORY_BLANKS_SQL}))
  UNION ALL SELECT 'check_customer_join_fanout', (SELECT count(*) FROM (
      SELECT c.cst_id FROM silver_customers c
      LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
      LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
      GROUP BY c.cst_id HAVING count(*) > 1))
  UNION ALL SELECT 'check_product_join_fanout', (SELECT count(*) FROM (
      SELECT 1 FROM silver_products p
      LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
      WHERE p.prd_end_dt IS NULL GROUP BY upper(rtrim(p.prd_key, ' ')) HAVING count(*) > 1))
  UNION ALL SELECT 'check_star_integrity', (SELECT count(*) FROM fact_sales
      WHERE product_key IS NULL OR customer_key IS NULL))
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM counts
"""
