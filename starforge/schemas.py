"""Declared schemas of every warehouse table, in column order.

Bronze tables are the extracts as received; silver tables are the cleaned
copies with a load timestamp; gold tables are the star schema.  The loaders
bind extract fields to these schemas by position and never infer types.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, "
                     "cst_lastname string, cst_marital_status string, cst_gndr string, "
                     "cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, "
                    "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                         "sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
                         "sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subbcat string, maintenance string",
}

SILVER = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, "
                     "cst_lastname string, cst_marital_status string, cst_gndr string, "
                     "cst_create_date date, dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, "
                    "prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date, "
                    "dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                         "sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
                         "sls_sales int, sls_quantity int, sls_price int, "
                         "dwh_create_date timestamp_ntz",
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subbcat string, maintenance string, "
                       "dwh_create_date timestamp_ntz",
}

GOLD = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, "
                     "first_name string, last_name string, country string, gender string, "
                     "marital_status string, birth_date date, create_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, "
                    "product_name string, category_id string, category string, "
                    "sub_category string, maintenance string, product_line string, "
                    "product_cost int, product_start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, "
                  "order_date date, ship_date date, due_date date, price int, "
                  "quantity int, sales_amount int",
}

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# Load order of the six extracts: CRM first, then ERP.
SOURCE_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details",
                 "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")


_TYPES = {
    "string": T.StringType, "int": T.IntegerType, "bigint": T.LongType,
    "date": T.DateType, "timestamp_ntz": T.TimestampNTZType, "timestamp": T.TimestampType,
    "double": T.DoubleType, "boolean": T.BooleanType,
}


def fields(ddl: str) -> list[tuple[str, str]]:
    """``"a int, b string"`` as ``[("a", "int"), ("b", "string")]``."""
    out = []
    for part in ddl.split(","):
        name, type_name = part.split()
        out.append((name, type_name))
    return out


def struct(ddl: str) -> T.StructType:
    """A flat column list as a StructType; every column is nullable."""
    return T.StructType([T.StructField(n, _TYPES[t](), True) for n, t in fields(ddl)])


def columns(ddl: str) -> list[str]:
    return [n for n, _ in fields(ddl)]
