"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with dense surrogate keys in a fixed global order,
so keys hold for one snapshot: the fact is always rebuilt with its
dimensions from the same silver tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import AS_OF_DEFAULT
from starforge.functions import prefer_source
from starforge.functions.text import fold
from starforge.operators import (current_rows, enrich, fold_group_agg, lookup_keys,
                                 project_rename, surrogate_key)
from starforge.plans.silver import SILVER_CTES, silver_frames
from starforge.schemas import GOLD, columns
from starforge.session import checkpoint_root
from starforge.sources.warehouse import default_store

CUSTOMER_COLUMNS = columns(GOLD["dim_customers"])
PRODUCT_COLUMNS = columns(GOLD["dim_products"])
FACT_COLUMNS = columns(GOLD["fact_sales"])


def customer_attributes(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """The customer dimension without its keys, with the CRM as master.

    Customers are left-joined to ERP demographics and locations on the folded
    customer number; ERP-only ids are left out.  The CRM gender wins unless it
    is unknown.
    """
    joined = enrich(customers, [(demographics.select("cid", "bdate", "gen"), "cst_key", "cid"),
                                (locations.select("cid", "cntry"), "cst_key", "cid")])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"))


def build_dim_customers(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Customer dimension; keys number the rows by customer id, then the other columns."""
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS[1:]]
    return surrogate_key(customer_attributes(customers, demographics, locations), order, "customer_key")


def product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its keys: current versions with their ERP category."""
    joined = enrich(current_rows(products, "prd_end_dt"),
                    [(categories.select("id", "cat", "subbcat", "maintenance"), "cat_id", "id")])
    return project_rename(joined, {
        "prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
        "cat_id": "category_id", "cat": "category", "subbcat": "sub_category",
        "maintenance": "maintenance", "prd_line": "product_line",
        "prd_cost": "product_cost", "prd_start_dt": "product_start_date"})


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension; keys number the rows by start date, then product
    number, then the other columns."""
    first = ["product_start_date", "product_number"]
    rest = [c for c in PRODUCT_COLUMNS[1:] if c not in first]
    order = [F.col(c).asc_nulls_first() for c in first + rest]
    return surrogate_key(product_attributes(products, categories), order, "product_key").select(PRODUCT_COLUMNS)


#: Products that are sent to every task; more are shuffled, together with the order lines.
MOST_SENT_PRODUCTS = 1_000_000


def sent_if_few(products: DataFrame) -> DataFrame:
    """``products``, marked for a join that sorts no order lines: sent to every
    task, or hashed within each partition if they are many."""
    few = products.limit(MOST_SENT_PRODUCTS + 1).count() <= MOST_SENT_PRODUCTS
    return products.hint("broadcast" if few else "shuffle_hash")


def _lookups(dim_products: DataFrame, dim_customers: DataFrame) -> list[tuple]:
    """How order lines find their customer and product keys.

    Customers come first, while the lines are still narrow: theirs is the join
    that shuffles the lines.  They are hashed within each partition, so lines
    are neither sorted nor spilled and a task holds only its customers.
    """
    return [(dim_customers.hint("shuffle_hash"), "sls_cust_id", "customer_id", "customer_key"),
            (sent_if_few(dim_products), "sls_prd_key", "product_number", "product_key")]


def build_fact_sales(sales: DataFrame, dim_products: DataFrame,
                     dim_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned order line with the two surrogate keys.

    A line gets the current product version whatever its date; orphans keep
    a NULL key and several matches multiply the line.  Columns of ``sales``
    named in ``keep`` follow the fact's own.
    """
    keyed = lookup_keys(sales, _lookups(dim_products, dim_customers))
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"), *keep)


@dataclass
class StarSchema:
    """The three gold tables of one snapshot (and, when built in this run,
    the silver sales the fact came from)."""
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    silver_sales: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def build_star(silver: dict[str, DataFrame], materialize: bool = False) -> StarSchema:
    """Gold tables from the silver tables (keyed by bronze name).

    With ``materialize`` the two dimensions are checkpointed to the shared
    checkpoint folder, so their numbering is computed once and every reader
    of the snapshot (the fact, reports, checks) sees the same keys.
    """
    customers = build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                    silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    if materialize:
        checkpoint_root(customers.sparkSession)
        customers, products = customers.checkpoint(), products.checkpoint()
    fact = build_fact_sales(silver["crm_sales_details"], products, customers)
    return StarSchema(customers, products, fact, silver["crm_sales_details"])


def star_from_sources(spark: SparkSession, source_dir: str,
                      as_of: str = AS_OF_DEFAULT) -> StarSchema:
    """The star schema of the raw tables in ``source_dir``."""
    return build_star(silver_frames(spark, source_dir, as_of))


ENRICHED_CUSTOMER_COLUMNS = ["customer_id", "country", "gender", "marital_status", "birth_date"]
ENRICHED_PRODUCT_COLUMNS = ["product_number", "product_name", "category", "sub_category",
                            "product_line", "product_cost"]


def enrich_sales(star: StarSchema) -> DataFrame:
    """Every fact row with its customer and product attributes.

    Left joins on the surrogate keys keep orphans, with NULL attributes.
    When the star was built in this run from silver sales, the attributes are
    instead picked up by the same lookups that assign the keys, which gives
    the same rows with two joins fewer.
    """
    if star.silver_sales is not None:
        return _enrich_at_lookup(star)
    cust = star.dim_customers.select(
        F.col("customer_key").alias("__ck"), "customer_id", "country", "gender",
        "marital_status", "birth_date")
    prod = star.dim_products.select(
        F.col("product_key").alias("__pk"), "product_number", "product_name", "category",
        "sub_category", "product_line", "product_cost")
    fact = star.fact_sales
    out = (fact.join(cust, fact["customer_key"] == cust["__ck"], "left")
               .join(prod, fact["product_key"] == prod["__pk"], "left"))
    return out.select(*FACT_COLUMNS, "customer_id", "country", "gender", "marital_status",
                      "birth_date", "product_number", "product_name", "category",
                      "sub_category", "product_line", "product_cost",
                      F.year("order_date").alias("order_year"))


def _enrich_at_lookup(star: StarSchema) -> DataFrame:
    prod_attrs = [F.col(c).alias(f"__p_{c}") for c in ENRICHED_PRODUCT_COLUMNS]
    cust_attrs = [F.col(c).alias(f"__c_{c}") for c in ENRICHED_CUSTOMER_COLUMNS]
    keyed = lookup_keys(star.silver_sales, _lookups(star.dim_products, star.dim_customers), carry=[cust_attrs, prod_attrs])
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        *[F.col(f"__c_{c}").alias(c) for c in ENRICHED_CUSTOMER_COLUMNS],
        *[F.col(f"__p_{c}").alias(c) for c in ENRICHED_PRODUCT_COLUMNS],
        F.year("sls_order_dt").alias("order_year"))


def sales_by_attributes(silver: dict[str, DataFrame], customer: Sequence[str] = (),
                        product: Sequence[str] = (), by_year: bool = False) -> DataFrame:
    """``line_count``, ``total_quantity``, ``total_sales`` and ``customers`` of the
    fact for each combination of the named dimension attributes (and ``order_year``).

    Lines are summed per product and customer before they meet the attributes,
    so a bestseller or a reseller costs no more than others, no raw line is
    sorted, and no surrogate keys are needed.  Values differing in case only
    are separate here.  Orphan lines have NULL attributes; a line counts once
    for every product and customer it matches, as in the fact.  The sums may
    be nearly as many as the lines, so they are not sorted either.
    """
    year = [F.year("sls_order_dt").alias("order_year")] if by_year else []
    years = ["order_year"] if by_year else []
    totals = [F.sum(c).alias(c) for c in ("line_count", "total_quantity", "total_sales")]
    lines = (silver["crm_sales_details"]
             .groupBy(*year, "sls_cust_id", fold(F.col("sls_prd_key")).alias("sls_prd_key"))
             .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sls_quantity").alias("total_quantity"),
                  F.sum("sls_sales").alias("total_sales")))
    products = sent_if_few(product_attributes(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    customers = customer_attributes(silver["crm_cust_info"], silver["erp_cust_az12"],
                                    silver["erp_loc_a101"]).hint("shuffle_hash")
    by_product = (lookup_keys(lines, [(products, "sls_prd_key", "product_number", "product_number")], [product])
                  .groupBy(*years, "sls_cust_id", *product).agg(*totals))
    # One row for every matching customer of the dimension and its purchases.
    by_customer = lookup_keys(by_product, [(customers, "sls_cust_id", "customer_id", "customer_id")], [customer])
    return by_customer.groupBy(*years, *customer, *product).agg(*totals, F.count("customer_id").alias("customers"))


def sales_by_year_country_category_from(silver: dict[str, DataFrame]) -> DataFrame:
    """Sales amount, quantity and lines by order year, country and category.

    Country and category group on their folded text and show each group's
    smallest original value; orphan and undated lines stay in the totals.
    """
    sums = sales_by_attributes(silver, ["country"], ["category"], by_year=True)
    return fold_group_agg(sums, ["country", "category"], ["order_year"], [
        F.sum(c).cast("bigint").alias(c) for c in ("total_sales", "total_quantity", "line_count")]).select(
        "order_year", "country", "category", "total_sales", "total_quantity", "line_count")


def dim_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    s = silver_frames(spark, source_dir, as_of, ["crm_prd_info", "erp_px_cat_g1v2"])
    return build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return star_from_sources(spark, source_dir, as_of).fact_sales


def sales_enriched(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Write the enriched sales as ``gold.sales_enriched``, partitioned by order
    year so reports on a year range read only those folders, and return it.

    Each write task writes its own rows' years; rows are not shuffled by year,
    which would put a whole (or undated) year into one task.
    """
    store = default_store(spark)
    store.write(enrich_sales(star_from_sources(spark, source_dir, as_of)), "gold",
                "sales_enriched", partition_by=["order_year"])
    return store.table("gold", "sales_enriched")


def sales_by_year_country_category(spark: SparkSession, source_dir: str,
                                   as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return sales_by_year_country_category_from(silver_frames(spark, source_dir, as_of))


# Reference SQL (DuckDB dialect) for the gold tables, built on the silver
# reference SQL.  fold(x) is upper(rtrim(x, ' ')).
GOLD_CTES = SILVER_CTES + """,
customers_joined AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         l.cntry AS country,
         CASE WHEN c.cst_gndr != 'N/A' THEN c.cst_gndr ELSE coalesce(d.gen, 'N/A') END AS gender,
         c.cst_marital_status AS marital_status, d.bdate AS birth_date,
         c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
            first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
            gender NULLS FIRST, marital_status NULLS FIRST, birth_date NULLS FIRST,
            create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customers_joined),
products_joined AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subbcat AS sub_category,
         k.maintenance AS maintenance, p.prd_line AS product_line,
         p.prd_cost AS product_cost, p.prd_start_dt AS product_start_date
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_start_date NULLS FIRST,
            product_number NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
            category_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
            maintenance NULLS FIRST, product_line NULLS FIRST,
            product_cost NULLS FIRST) AS BIGINT) AS product_key, *
  FROM products_joined),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
         s.sls_price AS price, s.sls_quantity AS quantity, s.sls_sales AS sales_amount
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
sales_enriched AS (
  SELECT f.*, c.customer_id, c.country, c.gender, c.marital_status, c.birth_date,
         p.product_number, p.product_name, p.category, p.sub_category, p.product_line,
         p.product_cost, CAST(year(f.order_date) AS INTEGER) AS order_year
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"
SALES_ENRICHED_SQL = f"WITH {GOLD_CTES} SELECT * FROM sales_enriched"
SALES_BY_YEAR_COUNTRY_CATEGORY_SQL = f"""WITH {GOLD_CTES}
SELECT order_year, min(country) AS country, min(category) AS category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count
FROM sales_enriched
GROUP BY order_year, upper(rtrim(country, ' ')), upper(rtrim(category, ' '))
"""
