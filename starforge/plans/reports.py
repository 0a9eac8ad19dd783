"""Sales reports over the gold star schema.

Reports read the fact (and, through ``enrich_sales``, the dimension
attributes).  Every report aggregates before any window: windows only run
over already-aggregated rows (months, years, one row per product or per
customer-day), never over raw order lines.  Text attributes group on their
folded form (trailing spaces removed, upper case) and show each group's
smallest original value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import AS_OF_DEFAULT
from starforge.functions.dates import whole_years
from starforge.functions.text import fold
from starforge.operators import fold_group_agg, spread, surrogate_key
from starforge.plans.gold import (GOLD_CTES, StarSchema, customer_attributes, product_attributes, sales_by_attributes,
                                  star_from_sources)
from starforge.functions import default_null, split_composite_key, to_day
from starforge.operators.windows import next_in_order, position_in_order
from starforge.plans.silver import PRODUCT_VERSION_ORDER, silver_frames
from starforge.session import checkpoint_root
from starforge.sources.tables import read_source

# Age bands of the customer age report, as (label, lowest age, highest age).
AGE_BANDS = [("<25", None, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None)]


#: Pairs of products to expect for each order line.
PAIRS_PER_LINE = 2

#: Months that the bits of one number stand for.
MONTHS_HELD = 60


def _sum(c: str) -> Column:
    return F.sum(c).cast("bigint")


def _month(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def order_summary_from(fact: DataFrame) -> DataFrame:
    """One row per order (folded order number) with its totals and dates."""
    return (fact.groupBy(fold(F.col("order_number")).alias("order_number"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _sum("quantity").alias("total_quantity"),
                 _sum("sales_amount").alias("total_sales"),
                 F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"),
                 F.max("ship_date").alias("ship_date")))


def monthly_sales_trend_from(fact: DataFrame) -> DataFrame:
    """Monthly totals, distinct customers and orders, and a running total."""
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(_month().alias("month"))
               .agg(_sum("sales_amount").alias("total_sales"),
                    _sum("quantity").alias("total_quantity"),
                    F.countDistinct("customer_key").alias("customers"),
                    F.countDistinct(fold(F.col("order_number"))).alias("orders")))
    # One row per month: a small, already-aggregated input for the window.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", F.sum("total_sales").over(running).cast("bigint"))


def yearly_sales_growth_from(fact: DataFrame) -> DataFrame:
    """Yearly sales with the previous calendar year's sales and the growth rate."""
    yearly = (fact.where(F.col("order_date").isNotNull())
              .groupBy(F.year("order_date").alias("order_year"))
              .agg(_sum("sales_amount").alias("total_sales")))
    w = Window.orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("total_sales").over(w))
    out = yearly.withColumn("previous_sales", prev_sales)
    growth = _ratio(F.col("total_sales") - F.col("previous_sales"), F.col("previous_sales"))
    return out.withColumn("growth", growth)


def product_performance_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product: lines, units, sales, customers, rank and share in its category."""
    per_product = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(F.count(F.lit(1)).alias("line_count"),
                        F.coalesce(_sum("quantity"), F.lit(0).cast("bigint")).alias("total_quantity"),
                        F.coalesce(_sum("sales_amount"), F.lit(0).cast("bigint")).alias("total_sales"),
                        F.countDistinct("customer_key").alias("customers"))
                   .join(dim_products.select("product_key", "product_number", "category"), "product_key"))
    # The per-product table feeds a size check, the ranking and the category
    # totals: checkpoint it once instead of recomputing the fact for each.
    checkpoint_root(fact.sparkSession)
    per_product = per_product.checkpoint()
    # Rank = the first position among products of the category with the
    # same sales, positions ordered by sales descending (ties by key).
    ranked = position_in_order(per_product.withColumn("__neg_sales", -F.col("total_sales")),
                               F.col("category"), ["__neg_sales", "product_key"], "__pos")
    ties = (ranked.groupBy(F.col("category").alias("__tc"), F.col("total_sales").alias("__ts"))
            .agg(F.min("__pos").alias("__rank")))
    totals = (per_product.groupBy(F.col("category").alias("__cc"))
              .agg(F.sum("total_sales").alias("__category_total")))
    out = (ranked.join(ties, ranked["category"].eqNullSafe(ties["__tc"])
                       & (ranked["total_sales"] == ties["__ts"]))
                 .join(totals, ranked["category"].eqNullSafe(totals["__cc"])))
    return out.select(
        "product_key", "product_number", "category", "line_count", "total_quantity",
        "total_sales", "customers", F.col("__rank").cast("int").alias("category_rank"),
        _ratio(F.col("total_sales"), F.col("__category_total")).alias("category_share"))


def top_products_per_category_from(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category (ties by product key).

    Spark applies the limit per partition before the shuffle, so a large
    category never moves more than ``k`` rows per task.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    ranked = performance.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "product_key", "product_number",
                    "total_sales"))


def customer_lifetime_summary_from(fact: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Per buying customer: orders, lines, spend, first and last order, recency."""
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.countDistinct(fold(F.col("order_number"))).alias("orders"),
                         F.count(F.lit(1)).alias("line_count"),
                         F.coalesce(_sum("sales_amount"), F.lit(0).cast("bigint")).alias("total_sales"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    as_of_day = F.to_date(F.lit(as_of))
    return per_customer.withColumn("days_since_last",
                                   F.datediff(as_of_day, F.col("last_order")).cast("int"))


def customer_churn_flags_from(summary: DataFrame, dim_customers: DataFrame,
                              threshold_days: int = 180) -> DataFrame:
    """Customers whose last order is more than ``threshold_days`` before the load date."""
    gone = summary.where(F.col("days_since_last") > threshold_days)
    return (gone.join(dim_customers.select("customer_key", "customer_id"), "customer_key")
            .select("customer_key", "customer_id", "last_order", "days_since_last",
                    F.col("total_sales").alias("lifetime_value")))


#: Rows of two numbers that are sent to every task instead of being shuffled: about 30 MB.
MOST_BROADCAST = 1_000_000


def sales_by_product_number(silver: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Dates and amounts of the fact, and the categories, both keyed by product number.

    Sums over products need no surrogate keys, and no line has to be sorted to
    meet its customer: only customers with several rows in the dimension change
    a sum, as their lines count once for each row.  These are broadcast unless
    they are more than ``MOST_BROADCAST``.
    """
    customers = customer_attributes(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    repeated = (customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count(F.lit(1)).alias("times"))
                .where("times > 1"))
    if repeated.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    sales = silver["crm_sales_details"].join(repeated, "sls_cust_id", "left").select(
        fold("sls_prd_key").alias("product_key"), F.col("sls_order_dt").alias("order_date"),
        (F.col("sls_sales") * F.coalesce("times", F.lit(1))).alias("sales_amount"))
    products = product_attributes(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return sales, products.select(fold("product_number").alias("product_key"), "category")


def category_monthly_yoy_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly sales per category beside those of the same month a year before.

    Lines are summed per product and month first; only these sums meet the
    categories.  The year before is found by its month, so gaps never shift it.
    """
    per_product = (fact.where(F.col("order_date").isNotNull())
                   .groupBy("product_key", _month().alias("month"))
                   .agg(F.sum("sales_amount").alias("sales")))
    named = (per_product.join(dim_products.select("product_key", "category"), "product_key", "left")
             .withColumn("group", fold(F.col("category"))))
    monthly = named.groupBy("group", "month").agg(_sum("sales").alias("total_sales"), F.min("category").alias("shown"))
    # A category and its months are few, so the window over them is small.
    monthly = monthly.withColumn("category", F.min("shown").over(Window.partitionBy("group")))
    year_before = Window.partitionBy("group").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return (monthly.withColumn("previous_year_sales", F.max("total_sales").over(year_before))
            .select("category", "month", "total_sales", "previous_year_sales",
                    _ratio(F.col("total_sales") - F.col("previous_year_sales"), F.col("previous_year_sales")).alias("growth")))


def monthly_gross_profit_from(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales less the cost of each line's product version.

    A line's version is the latest one of its product that started on or
    before the order date.  Lines are summed per product and day before they
    meet the versions, so a bestseller costs no more than any other product.
    """
    counted = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
             .groupBy(fold(F.col("sls_prd_key")).alias("product"), F.col("sls_order_dt").alias("day"))
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(counted).alias("counted_lines"),
                  F.sum(F.when(counted, F.col("sls_sales"))).alias("sales"),
                  F.sum(F.when(counted, F.col("sls_quantity"))).alias("units")))
    # One row per product and start day: at most as many as there are days.
    versions = (products.where(F.col("prd_start_dt").isNotNull())
                .groupBy(fold(F.col("prd_key")).alias("of_product"), F.col("prd_start_dt").alias("start"))
                .agg(F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].alias("cost"))
                .withColumn("next_start", F.lead("start").over(Window.partitionBy("of_product").orderBy("start"))))
    valid = ((F.col("product") == F.col("of_product")) & (F.col("day") >= F.col("start"))
             & (F.col("next_start").isNull() | (F.col("day") < F.col("next_start"))))
    costed = F.col("of_product").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(costed, value)), F.lit(0)).cast("bigint")
    return (daily.join(versions, valid, "left").groupBy(_month("day").alias("month"))
            .agg(_sum("lines").alias("line_count"), total(F.col("counted_lines")).alias("costed_lines"),
                 total(F.col("sales")).alias("costed_sales"), total(F.col("units") * F.col("cost")).alias("cost_of_goods"))
            .withColumn("gross_profit", F.col("costed_sales") - F.col("cost_of_goods")))


def _quintile(position: Column, n: Column) -> Column:
    """Group 1..5 of a 1-based position when ``n`` rows are cut into five
    consecutive groups whose sizes differ by at most one, larger groups first."""
    q = F.floor(n / 5)
    r = n % 5
    big = r * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((position - big - 1) / q) + 1)).cast("int")


def customer_rfm_scores_from(summary: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (5 best) per buying customer.

    Each score cuts the customers, sorted from worst to best, into five
    near-equal groups.  Positions come from ``surrogate_key``'s range-partitioned
    numbering, so no step sorts all customers in one task.
    """
    # The summary feeds four passes (a count and three rankings): checkpoint it
    # once to the shared checkpoint folder instead of recomputing its lineage.
    checkpoint_root(summary.sparkSession)
    base = summary.where(F.col("last_order").isNotNull()).select(
        "customer_key", "days_since_last", "orders", "total_sales").checkpoint()
    n = base.agg(F.count(F.lit(1))).scalar()
    orders = {
        "recency_score": [F.col("days_since_last").desc(), F.col("customer_key").asc()],
        "frequency_score": [F.col("orders").asc(), F.col("customer_key").asc()],
        "monetary_score": [F.col("total_sales").asc(), F.col("customer_key").asc()],
    }
    scored = None
    for name, order in orders.items():
        pos = surrogate_key(base, order, "__pos")
        part = pos.select("customer_key", _quintile(F.col("__pos"), n).alias(name))
        scored = part if scored is None else scored.join(part, "customer_key")
    return scored.select(
        "customer_key", "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") * 100 + F.col("frequency_score") * 10
         + F.col("monetary_score")).cast("int").alias("rfm"))


def _first_months(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("customer_key").agg(F.min(_month()).alias("first_month"))


def new_customers_by_month_from(fact: DataFrame) -> DataFrame:
    """Customers counted in the month of their first dated order, with a running total."""
    monthly = (_first_months(fact).groupBy(F.col("first_month").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_customers",
                              F.sum("new_customers").over(running).cast("bigint"))


def cohort_retention_from(fact: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and months since the first order.

    The months of five years in which a customer bought are the bits of one
    number, so a customer takes a few rows however often it buys.  All of a
    cohort is active in its first month, which gives the cohort's size.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("month") % MONTHS_HELD)
    held = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_key", month.alias("month"))
            .groupBy("customer_key", F.floor(F.col("month") / MONTHS_HELD).cast("int").alias("years"))
            .agg(F.bit_or(bit).alias("months"), F.min("month").alias("first")))
    since = F.col("years") * MONTHS_HELD + F.col("at") - F.col("first")
    active = (held.withColumn("first", F.min("first").over(Window.partitionBy("customer_key")))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_HELD - 1))))
              .where(F.getbit("months", F.col("at")) == 1)
              .groupBy("first", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return (active.withColumn("cohort_size", size)
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                    "months_since", "active_customers", "cohort_size",
                    _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention")))


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def sales_by_age_band_from(silver: dict[str, DataFrame], as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Sales and buying customers by age band at the load date."""
    age = whole_years(F.col("birth_date"), F.to_date(F.lit(as_of)))
    return (sales_by_attributes(silver, ["birth_date"]).groupBy(age_band(age).alias("age_band"))
            .agg(_sum("line_count").alias("line_count"), _sum("total_sales").alias("total_sales"),
                 _sum("customers").alias("customers")))


def sales_by_gender_marital_from(silver: dict[str, DataFrame]) -> DataFrame:
    """Sales by gender and marital status (folded text groups)."""
    return fold_group_agg(sales_by_attributes(silver, ["gender", "marital_status"]), ["gender", "marital_status"], [], [
        _sum(c).alias(c) for c in ("line_count", "total_sales", "customers")])


def category_share_by_country_from(silver: dict[str, DataFrame]) -> DataFrame:
    """Each category's share of its country's sales (folded text groups)."""
    sums = sales_by_attributes(silver, ["country"], ["category"]).withColumn("__cf", fold(F.col("country")))
    grouped = fold_group_agg(sums, ["category"], ["__cf"],
                             [F.min("country").alias("country"), _sum("total_sales").alias("total_sales")])
    # One row per country and category: a small input for the window.
    country_total = F.sum("total_sales").over(Window.partitionBy("__cf"))
    country_shown = F.min("country").over(Window.partitionBy("__cf"))
    return grouped.select(country_shown.alias("country"), "category", "total_sales",
                          _ratio(F.col("total_sales"), country_total).alias("share"))


def shipping_lead_times_from(fact: DataFrame) -> DataFrame:
    """Per order year: average and maximum days to ship, and late lines."""
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    late = F.coalesce(F.col("ship_date") > F.col("due_date"), F.lit(False))
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.avg(days).alias("avg_ship_days"),
                 F.max(days).cast("int").alias("max_ship_days"),
                 F.count_if(late).alias("late_lines")))


def _pairs_within(baskets: DataFrame, chunk_products: int) -> DataFrame:
    """(product_a, product_b) with a < b for the sorted ``products`` of each order.

    The pairs of an order with more than ``chunk_products`` are formed by
    several tasks, each for so many first products.
    """
    size = F.size("products")
    start = F.explode(F.sequence(F.lit(0), size - 1, F.lit(chunk_products)))
    large = (baskets.where(size > chunk_products).select("order", "products", start.alias("start"))
             .select("order", "start", F.slice("products", F.col("start") + 1, size).alias("products"))
             .repartition("order", "start").select("products"))
    return (baskets.where(size <= chunk_products).select("products").unionByName(large)
            .select("products", F.posexplode(F.slice("products", 1, chunk_products)).alias("at", "product_a"))
            .select("product_a", F.explode(F.slice("products", F.col("at") + 2, size)).alias("product_b")))


def basket_pairs_from(sales: DataFrame, min_orders: int = 3, chunk_products: int = 64) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Orders and products compare on folded text; repeated lines count once.
    Lines meet once, by order, and their pairs once; neither is sorted for a
    join, and both are dealt to more tasks as the lines grow.
    """
    lines = sales.count()
    items = (sales.select(fold(F.col("sls_ord_num")).alias("order"),
                          fold(F.col("sls_prd_key")).alias("product"))
             .where(F.col("order").isNotNull() & F.col("product").isNotNull()))
    baskets = (spread(items, lines, "order").groupBy("order")
               .agg(F.array_sort(F.collect_set("product")).alias("products")).where(F.size("products") > 1))
    pairs = spread(_pairs_within(baskets, chunk_products), PAIRS_PER_LINE * lines, "product_a", "product_b")
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def product_line_mix_from(silver: dict[str, DataFrame]) -> DataFrame:
    """Yearly sales per product line and the line's share of the year."""
    sums = sales_by_attributes(silver, product=["product_line"], by_year=True)
    grouped = fold_group_agg(sums.where(F.col("order_year").isNotNull()),
                             ["product_line"], ["order_year"],
                             [_sum("total_sales").alias("total_sales")])
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return grouped.select("order_year", "product_line", "total_sales",
                          _ratio(F.col("total_sales"), year_total).alias("share"))


def repeat_purchase_rate_from(fact: DataFrame) -> DataFrame:
    """Per year: buying customers and the share with two or more orders.

    A customer has two orders when the smallest and the largest hash of its
    order numbers differ, so no order numbers are collected.  Two hashes, 128
    bits in all, tell the numbers apart.
    """
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    order = fold(F.col("order_number"))
    hashes = [F.when(order.isNotNull(), F.xxhash64(F.lit(seed), order)) for seed in (1, 2)]
    repeats = [F.coalesce(F.min(h) != F.max(h), F.lit(False)) for h in hashes]
    per_customer = (dated.groupBy(F.year("order_date").alias("order_year"), "customer_key")
                    .agg((repeats[0] | repeats[1]).alias("repeats")))
    return (per_customer.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("repeats").alias("repeat_buyers"))
            .withColumn("repeat_rate", _ratio(F.col("repeat_buyers"), F.col("buyers"))))


def running_customer_sales_from(fact: DataFrame, lines: int = 0) -> DataFrame:
    """Per customer and day: the day's sales and the customer's running total.

    Lines are first summed per customer and day, so the window sees at most
    one row per day even for a customer with a large share of all lines.  The
    days may be nearly as many as the fact's ``lines``, so both steps are dealt
    to more tasks as these grow.
    """
    dated = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_key", "order_date", "sales_amount"))
    daily = (spread(dated, lines, "customer_key", "order_date").groupBy("customer_key", "order_date")
             .agg(F.coalesce(_sum("sales_amount"), F.lit(0).cast("bigint")).alias("day_sales")))
    daily = spread(daily, lines, "customer_key")
    w = (Window.partitionBy("customer_key").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_sales", F.sum("day_sales").over(w).cast("bigint"))


def product_cost_history_from(crm_prd_info: DataFrame) -> DataFrame:
    """Every product version with its range, version number and cost change.

    Versions are ordered exactly as the silver product plan orders them to
    derive end dates.  The next start, the previous cost and the position
    come from the distributed ordered operators, so a product key with very
    many versions is not ordered in one task.
    """
    key = fold(F.col("prd_key"))
    order = ["prd_start_dt", *PRODUCT_VERSION_ORDER]
    base = crm_prd_info.withColumn("__cost", default_null("prd_cost", 0))
    # Positions first: exact repeated rows tie on every column, and ordering
    # the other passes by position too keeps each row paired with its own
    # neighbours.
    ordered = position_in_order(base, key, order, "__version")
    total = [*order, "__version"]
    ordered = next_in_order(ordered, key, total, "prd_start_dt", "__next_start")
    ordered = next_in_order(ordered, key, total, "__cost", "__prev_cost", reverse=True)
    cat_id, number = split_composite_key("prd_key")
    out = ordered.select(
        "prd_id", number.alias("prd_key"), cat_id.alias("cat_id"),
        to_day("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(F.col("__next_start").cast("date"), 1).alias("prd_end_dt"),
        F.col("__cost").alias("prd_cost"),
        F.col("__version").cast("int").alias("version"),
        (F.col("__cost") - F.col("__prev_cost")).cast("int").alias("cost_change"))
    return out.withColumn("is_current", F.col("prd_end_dt").isNull())


def product_margin_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per current product: sales, units, cost of goods at current cost, margin."""
    per_product = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(_sum("sales_amount").alias("total_sales"),
                        _sum("quantity").alias("total_quantity"))
                   .join(dim_products.select("product_key", "product_number", F.col("product_cost").alias("__cost")),
                         "product_key"))
    cogs = (F.col("total_quantity") * F.col("__cost")).cast("bigint")
    return per_product.select(
        "product_key", "product_number", "total_sales", "total_quantity",
        cogs.alias("cost_of_goods"), (F.col("total_sales") - cogs).alias("margin"),
        _ratio(F.col("total_sales") - cogs, F.col("total_sales")).alias("margin_rate"))


# Query entry points over the raw tables in ``source_dir``.

def _star(spark, source_dir, as_of=AS_OF_DEFAULT) -> StarSchema:
    return star_from_sources(spark, source_dir, as_of)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary_from(_star(spark, source_dir).fact_sales)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_trend_from(_star(spark, source_dir).fact_sales)


def yearly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_sales_growth_from(_star(spark, source_dir).fact_sales)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return product_performance_from(star.fact_sales, star.dim_products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category_from(product_performance(spark, source_dir))


def customer_lifetime_summary(spark: SparkSession, source_dir: str,
                              as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return customer_lifetime_summary_from(_star(spark, source_dir, as_of).fact_sales, as_of)


def customer_churn_flags(spark: SparkSession, source_dir: str,
                         as_of: str = AS_OF_DEFAULT) -> DataFrame:
    star = _star(spark, source_dir, as_of)
    return customer_churn_flags_from(customer_lifetime_summary_from(star.fact_sales, as_of), star.dim_customers)


def category_monthly_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_monthly_yoy_from(*sales_by_product_number(silver_frames(spark, source_dir)))


def monthly_gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_frames(spark, source_dir, names=["crm_sales_details", "crm_prd_info"])
    return monthly_gross_profit_from(silver["crm_sales_details"], silver["crm_prd_info"])


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm_scores_from(customer_lifetime_summary(spark, source_dir))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_customers_by_month_from(_star(spark, source_dir).fact_sales)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention_from(_star(spark, source_dir).fact_sales)


def sales_by_age_band(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return sales_by_age_band_from(silver_frames(spark, source_dir, as_of), as_of)


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_gender_marital_from(silver_frames(spark, source_dir))


def category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share_by_country_from(silver_frames(spark, source_dir))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_lead_times_from(_star(spark, source_dir).fact_sales)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = silver_frames(spark, source_dir, names=["crm_sales_details"])["crm_sales_details"]
    return basket_pairs_from(sales)


def product_line_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_line_mix_from(silver_frames(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_rate_from(_star(spark, source_dir).fact_sales)


def running_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return running_customer_sales_from(star.fact_sales, star.silver_sales.count())


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_history_from(read_source(spark, source_dir, "crm_prd_info"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return product_margin_from(star.fact_sales, star.dim_products)


# Reference SQL (DuckDB dialect) for the reports, over the gold reference CTEs.
ORDER_SUMMARY_SQL = f"""WITH {GOLD_CTES}
SELECT upper(rtrim(order_number, ' ')) AS order_number, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       min(customer_key) AS customer_key, min(order_date) AS order_date, max(ship_date) AS ship_date
FROM fact_sales GROUP BY 1
"""

MONTHLY_SALES_TREND_SQL = f"""WITH {GOLD_CTES},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT customer_key) AS customers,
             count(DISTINCT upper(rtrim(order_number, ' '))) AS orders
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(sum(total_sales) OVER (ORDER BY month) AS BIGINT) AS running_sales FROM m
"""

YEARLY_SALES_GROWTH_SQL = f"""WITH {GOLD_CTES},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT y.order_year, y.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales != 0 THEN (y.total_sales - p.total_sales) / p.total_sales::DOUBLE END AS growth
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1
"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {GOLD_CTES},
p AS (SELECT product_key, min(product_number) AS product_number, min(category) AS category,
             count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
             count(DISTINCT customer_key) AS customers
      FROM sales_enriched WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS category_rank,
       CASE WHEN sum(total_sales) OVER (PARTITION BY category) != 0
            THEN total_sales / (sum(total_sales) OVER (PARTITION BY category))::DOUBLE END AS category_share
FROM p
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH perf AS ({PRODUCT_PERFORMANCE_SQL}),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key) AS INTEGER) AS rank,
             product_key, product_number, total_sales FROM perf)
SELECT * FROM r WHERE rank <= 5
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {GOLD_CTES}
SELECT customer_key, count(DISTINCT upper(rtrim(order_number, ' '))) AS orders, count(*) AS line_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS days_since_last
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
"""

CUSTOMER_RFM_SCORES_SQL = f"""WITH s AS ({CUSTOMER_LIFETIME_SUMMARY_SQL}),
b AS (SELECT * FROM s WHERE last_order IS NOT NULL),
r AS (SELECT customer_key,
        CAST(ntile(5) OVER (ORDER BY days_since_last DESC, customer_key) AS INTEGER) AS recency_score,
        CAST(ntile(5) OVER (ORDER BY orders, customer_key) AS INTEGER) AS frequency_score,
        CAST(ntile(5) OVER (ORDER BY total_sales, customer_key) AS INTEGER) AS monetary_score
      FROM b)
SELECT *, recency_score * 100 + frequency_score * 10 + monetary_score AS rfm FROM r
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {GOLD_CTES},
f AS (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
m AS (SELECT month, count(*) AS new_customers FROM f GROUP BY 1)
SELECT *, CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers FROM m
"""

COHORT_RETENTION_SQL = f"""WITH {GOLD_CTES},
a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (SELECT c.cohort, CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM a JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT x.cohort, x.months_since, x.active_customers, z.cohort_size,
       x.active_customers / z.cohort_size::DOUBLE AS retention
FROM x JOIN z USING (cohort)
"""

SALES_BY_AGE_BAND_SQL = f"""WITH {GOLD_CTES},
a AS (SELECT *, CASE WHEN birth_date IS NULL THEN NULL
                     ELSE date_diff('year', birth_date, DATE '2026-01-01')
                          - CASE WHEN strftime(DATE '2026-01-01', '%m%d') < strftime(birth_date, '%m%d') THEN 1 ELSE 0 END
                END AS age FROM sales_enriched)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
            ELSE '65+' END AS age_band,
       count(*) AS line_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS customers
FROM a GROUP BY 1
"""

SALES_BY_GENDER_MARITAL_SQL = f"""WITH {GOLD_CTES}
SELECT min(gender) AS gender, min(marital_status) AS marital_status, count(*) AS line_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS customers
FROM sales_enriched GROUP BY upper(rtrim(gender, ' ')), upper(rtrim(marital_status, ' '))
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = f"""WITH {GOLD_CTES},
g AS (SELECT upper(rtrim(country, ' ')) AS cf, min(country) AS country, min(category) AS category,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM sales_enriched GROUP BY upper(rtrim(country, ' ')), upper(rtrim(category, ' ')))
SELECT min(country) OVER (PARTITION BY cf) AS country, category, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY cf) != 0
            THEN total_sales / (sum(total_sales) OVER (PARTITION BY cf))::DOUBLE END AS share
FROM g
"""

SHIPPING_LEAD_TIMES_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS line_count,
       avg(ship_date - order_date) AS avg_ship_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE ship_date > due_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

BASKET_PAIRS_SQL = f"""WITH {GOLD_CTES},
i AS (SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
FROM i a JOIN i b ON a.o = b.o AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 3
"""

PRODUCT_LINE_MIX_SQL = f"""WITH {GOLD_CTES},
g AS (SELECT order_year, min(product_line) AS product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM sales_enriched WHERE order_date IS NOT NULL GROUP BY order_year, upper(rtrim(product_line, ' ')))
SELECT order_year, product_line, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY order_year) != 0
            THEN total_sales / (sum(total_sales) OVER (PARTITION BY order_year))::DOUBLE END AS share
FROM g
"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {GOLD_CTES},
c AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key,
             count(DISTINCT upper(rtrim(order_number, ' '))) AS orders
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*)::DOUBLE AS repeat_rate
FROM c GROUP BY 1
"""

RUNNING_CUSTOMER_SALES_SQL = f"""WITH {GOLD_CTES},
d AS (SELECT customer_key, order_date, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS day_sales
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(day_sales) OVER (PARTITION BY customer_key ORDER BY order_date) AS BIGINT) AS cumulative_sales FROM d
"""

PRODUCT_COST_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS version, lag(coalesce(prd_cost, 0)) OVER w AS prev_cost,
         CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS end_dt
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                        prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                        prd_end_dt ASC NULLS FIRST))
SELECT prd_id, substr(prd_key, 7) AS prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       CAST(prd_start_dt AS DATE) AS prd_start_dt, end_dt AS prd_end_dt, coalesce(prd_cost, 0) AS prd_cost,
       CAST(version AS INTEGER) AS version, CAST(coalesce(prd_cost, 0) - prev_cost AS INTEGER) AS cost_change,
       end_dt IS NULL AS is_current
FROM v
"""

PRODUCT_MARGIN_SQL = f"""WITH {GOLD_CTES},
p AS (SELECT product_key, min(product_number) AS product_number,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             min(product_cost) AS cost
      FROM sales_enriched WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT product_key, product_number, total_sales, total_quantity,
       CAST(total_quantity * cost AS BIGINT) AS cost_of_goods,
       total_sales - CAST(total_quantity * cost AS BIGINT) AS margin,
       CASE WHEN total_sales != 0 THEN (total_sales - CAST(total_quantity * cost AS BIGINT)) / total_sales::DOUBLE END AS margin_rate
FROM p
"""

MONTHLY_GROSS_PROFIT_SQL = f"""WITH {GOLD_CTES},
lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
versions AS (
  SELECT l.line, p.prd_cost, row_number() OVER (
      PARTITION BY l.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST, p.prd_cost DESC) AS nth
  FROM lines l JOIN silver_products p
    ON upper(rtrim(l.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')) AND p.prd_start_dt <= l.sls_order_dt),
costs AS (
  SELECT l.*, v.prd_cost, v.line IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
  FROM lines l LEFT JOIN versions v ON l.line = v.line AND v.nth = 1)
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS line_count,
       count(*) FILTER (WHERE costed) AS costed_lines,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE costed), 0) AS BIGINT) AS costed_sales,
       CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (WHERE costed), 0) AS BIGINT) AS cost_of_goods,
       costed_sales - cost_of_goods AS gross_profit
FROM costs GROUP BY 1
"""
