"""Key integrity and profiling across the CRM and ERP sources.

These jobs explain why rows fail to connect (unknown product numbers and
customer ids, customer numbers present in only some sources, categories that
do not exist) and where sources disagree.  Each compares keys through
``fold`` and reduces every side to one row per key before joining, so a
heavily repeated key is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import AS_OF_DEFAULT
from starforge.functions.text import fold
from starforge.operators import current_rows, missing_keys
from starforge.operators.checks import unpivot_columns
from starforge.plans.gold import GOLD_CTES, build_dim_products, star_from_sources
from starforge.plans.silver import sales_clean_columns, silver_frames
from starforge.schemas import BRONZE, columns
from starforge.sources.tables import read_source


def unmatched_sales_keys_from(sales: DataFrame, silver_products: DataFrame,
                              silver_customers: DataFrame) -> DataFrame:
    """Order lines whose product number or customer id finds no current
    product or customer, counted and summed per reason.

    Lines are summed per product and customer first, so lines without a
    customer, or of a popular one, meet the lookups as a few rows.
    """
    sales = (sales.groupBy(fold(F.col("sls_prd_key")).alias("sls_prd_key"), "sls_cust_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sls_sales")))
    products = (current_rows(silver_products, "prd_end_dt")
                .select(fold(F.col("prd_key")).alias("__p")).distinct()
                .withColumn("__has_p", F.lit(True)))
    customers = (silver_customers.select(F.col("cst_id").alias("__c")).distinct()
                 .withColumn("__has_c", F.lit(True)))
    flagged = (sales.join(products, sales["sls_prd_key"] == products["__p"], "left")
                    .join(customers, sales["sls_cust_id"] == customers["__c"], "left"))
    no_product = F.col("__has_p").isNull()
    no_customer = F.col("__has_c").isNull()
    reason = (F.when(no_product & no_customer, "both")
              .when(no_product, "product").when(no_customer, "customer"))
    return (flagged.where(no_product | no_customer).groupBy(reason.alias("reason"))
            .agg(F.sum("lines").cast("bigint").alias("line_count"),
                 F.sum("sls_sales").cast("bigint").alias("total_sales")))


def customer_key_crosswalk_from(silver_customers: DataFrame, silver_demographics: DataFrame,
                                silver_locations: DataFrame) -> DataFrame:
    """Each normalised customer number with the sources that know it.

    The three sources are tagged and unioned, then grouped once on the
    normalised number: one shuffle, no outer joins.
    """
    def tagged(df, col, crm, demo, loc):
        return df.select(fold(F.col(col)).alias("customer_number"),
                         F.lit(crm).alias("__crm"), F.lit(demo).alias("__demo"),
                         F.lit(loc).alias("__loc"))
    union = (tagged(silver_customers, "cst_key", 1, 0, 0)
             .unionByName(tagged(silver_demographics, "cid", 0, 1, 0))
             .unionByName(tagged(silver_locations, "cid", 0, 0, 1)))
    return (union.where(F.col("customer_number").isNotNull())
            .groupBy("customer_number")
            .agg((F.max("__crm") == 1).alias("in_crm"),
                 (F.max("__demo") == 1).alias("in_demographics"),
                 (F.max("__loc") == 1).alias("in_locations"),
                 F.sum("__demo").cast("bigint").alias("demographics_rows"),
                 F.sum("__loc").cast("bigint").alias("locations_rows")))


def products_without_category_from(dim_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Current products whose category id matches no ERP category."""
    missing = missing_keys(dim_products, "category_id", silver_categories, "id", null_aware=False)
    return missing.select("product_key", "product_number", "category_id")


def conflicting_customer_attributes_from(silver_demographics: DataFrame,
                                         silver_locations: DataFrame) -> DataFrame:
    """Customers whose ERP rows disagree on birth date, gender or country.

    NULL counts as a value of its own.
    """
    def distinct_with_null(c):
        return (F.countDistinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    demo = (silver_demographics.groupBy(fold(F.col("cid")).alias("customer_number"))
            .agg(distinct_with_null("bdate").alias("birth_date"),
                 distinct_with_null("gen").alias("gender")))
    loc = (silver_locations.groupBy(fold(F.col("cid")).alias("customer_number"))
           .agg(distinct_with_null("cntry").alias("country")))
    long = (unpivot_columns(demo, ["birth_date", "gender"], "attribute", "distinct_values",
                            keep=["customer_number"])
            .unionByName(unpivot_columns(loc, ["country"], "attribute", "distinct_values",
                                         keep=["customer_number"])))
    return long.where(F.col("distinct_values") > 1)


def duplicate_sales_lines_from(crm_sales_details: DataFrame) -> DataFrame:
    """Raw order lines sent more than once, identical in every column.

    Two passes keep the shuffle small: first only a 64-bit hash of each line
    is counted (partial aggregation reduces a heavily repeated line to one row
    per task), then only lines whose hash occurs more than once are grouped
    on their full contents.  Equal lines always share a hash, so nothing is
    missed; a hash collision only adds a candidate that the exact grouping
    then drops.
    """
    cols = columns(BRONZE["crm_sales_details"])
    line_hash = F.xxhash64(*[F.col(c) for c in cols])
    repeated = (crm_sales_details.groupBy(line_hash.alias("__h"))
                .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__h"))
    candidates = crm_sales_details.withColumn("__h", line_hash).join(repeated, "__h", "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# Coded silver columns profiled for review, by bronze table name.
PROFILED_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
}


def profile_code_domains_from(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct cleaned values of the coded columns with their row counts."""
    out = None
    for table, cols in PROFILED_COLUMNS.items():
        part = (unpivot_columns(silver[table].select(*cols), cols)
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_layers_from(crm_sales_details: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and money per order year in the extract, after cleaning and in the fact.

    ``repair_effect`` is what repaired amounts changed, ``join_effect`` what
    lines with several dimension matches added.  Cleaning keeps one row per
    line, so one scan gives the first two layers.
    """
    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    lines = (crm_sales_details.select(F.col("sls_sales").alias("sent"), *sales_clean_columns())
             .groupBy(F.year("sls_order_dt").alias("order_year"))
             .agg(F.count(F.lit(1)).alias("source_lines"), total("sent").alias("source_sales"),
                  total("sls_sales").alias("silver_sales")))
    facts = (fact.groupBy(F.year("order_date").alias("__year"))
             .agg(F.count(F.lit(1)).alias("fact_rows"), total("sales_amount").alias("fact_sales")))
    return (lines.join(facts, F.col("order_year").eqNullSafe(F.col("__year")), "left").drop("__year")
            .withColumn("repair_effect", F.col("silver_sales") - F.col("source_sales"))
            .withColumn("join_effect", F.col("fact_sales") - F.col("silver_sales")))


def reconcile_layers(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return reconcile_layers_from(read_source(spark, source_dir, "crm_sales_details"),
                                 star_from_sources(spark, source_dir, as_of).fact_sales)


def unmatched_sales_keys(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_prd_info", "crm_cust_info"])
    return unmatched_sales_keys_from(read_source(spark, source_dir, "crm_sales_details"),
                                     s["crm_prd_info"], s["crm_cust_info"])


def customer_key_crosswalk(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return customer_key_crosswalk_from(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def products_without_category(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_prd_info", "erp_px_cat_g1v2"])
    dim = build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return products_without_category_from(dim, s["erp_px_cat_g1v2"])


def conflicting_customer_attributes(spark: SparkSession, source_dir: str,
                                    as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["erp_cust_az12", "erp_loc_a101"])
    return conflicting_customer_attributes_from(s["erp_cust_az12"], s["erp_loc_a101"])


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_sales_lines_from(read_source(spark, source_dir, "crm_sales_details"))


def profile_code_domains(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return profile_code_domains_from(silver_frames(spark, source_dir, as_of, list(PROFILED_COLUMNS)))


# Reference SQL (DuckDB dialect).
UNMATCHED_SALES_KEYS_SQL = f"""WITH {GOLD_CTES},
p AS (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM silver_products WHERE prd_end_dt IS NULL),
c AS (SELECT DISTINCT cst_id FROM silver_customers),
f AS (SELECT s.sls_sales, p.k IS NULL AS np, c.cst_id IS NULL AS nc FROM crm_sales_details s
      LEFT JOIN p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
      LEFT JOIN c ON s.sls_cust_id = c.cst_id)
SELECT CASE WHEN np AND nc THEN 'both' WHEN np THEN 'product' ELSE 'customer' END AS reason,
       count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM f WHERE np OR nc GROUP BY 1
"""

CUSTOMER_KEY_CROSSWALK_SQL = f"""WITH {GOLD_CTES},
k AS (SELECT upper(rtrim(cst_key, ' ')) AS n FROM silver_customers
      UNION SELECT upper(rtrim(cid, ' ')) FROM silver_demographics
      UNION SELECT upper(rtrim(cid, ' ')) FROM silver_locations),
c AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS n FROM silver_customers),
d AS (SELECT upper(rtrim(cid, ' ')) AS n, count(*) AS r FROM silver_demographics GROUP BY 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS n, count(*) AS r FROM silver_locations GROUP BY 1)
SELECT k.n AS customer_number, c.n IS NOT NULL AS in_crm, d.n IS NOT NULL AS in_demographics,
       l.n IS NOT NULL AS in_locations, coalesce(d.r, 0) AS demographics_rows, coalesce(l.r, 0) AS locations_rows
FROM k LEFT JOIN c ON k.n = c.n LEFT JOIN d ON k.n = d.n LEFT JOIN l ON k.n = l.n
WHERE k.n IS NOT NULL
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = f"""WITH {GOLD_CTES}
SELECT product_key, product_number, category_id FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories k
                  WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.category_id, ' ')))
"""

CONFLICTING_CUSTOMER_ATTRIBUTES_SQL = f"""WITH {GOLD_CTES},
d AS (SELECT upper(rtrim(cid, ' ')) AS customer_number,
             count(DISTINCT bdate) + max(CASE WHEN bdate IS NULL THEN 1 ELSE 0 END) AS b,
             count(DISTINCT gen) + max(CASE WHEN gen IS NULL THEN 1 ELSE 0 END) AS g
      FROM silver_demographics GROUP BY 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS customer_number,
             count(DISTINCT cntry) + max(CASE WHEN cntry IS NULL THEN 1 ELSE 0 END) AS c
      FROM silver_locations GROUP BY 1)
SELECT customer_number, 'birth_date' AS attribute, CAST(b AS BIGINT) AS distinct_values FROM d WHERE b > 1
UNION ALL SELECT customer_number, 'gender', CAST(g AS BIGINT) FROM d WHERE g > 1
UNION ALL SELECT customer_number, 'country', CAST(c AS BIGINT) FROM l WHERE c > 1
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

PROFILE_CODE_DOMAINS_SQL = f"""WITH {GOLD_CTES}
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, count(*) AS row_count
  FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, count(*) FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM silver_locations GROUP BY 3
"""

RECONCILE_LAYERS_SQL = f"""WITH {GOLD_CTES},
layers AS (
  SELECT 'raw' AS layer, year(r.d) AS order_year, CAST(r.sls_sales AS BIGINT) AS sales
  FROM (SELECT sls_sales, CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
               THEN TRY_CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d
        FROM crm_sales_details) r
  UNION ALL SELECT 'silver', year(sls_order_dt), sls_sales FROM silver_sales
  UNION ALL SELECT 'gold', year(order_date), sales_amount FROM fact_sales)
SELECT CAST(order_year AS INT) AS order_year,
       count(*) FILTER (WHERE layer = 'raw') AS source_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE layer = 'raw'), 0) AS BIGINT) AS source_sales,
       CAST(coalesce(sum(sales) FILTER (WHERE layer = 'silver'), 0) AS BIGINT) AS silver_sales,
       count(*) FILTER (WHERE layer = 'gold') AS fact_rows,
       CAST(coalesce(sum(sales) FILTER (WHERE layer = 'gold'), 0) AS BIGINT) AS fact_sales,
       silver_sales - source_sales AS repair_effect, fact_sales - silver_sales AS join_effect
FROM layers GROUP BY 1
"""
