"""Reports on a few made-up rows with results worked out by hand."""

import datetime as dt

from starforge.plans.integrity import reconcile_layers_from
from starforge.plans.reports import (basket_pairs_from, category_monthly_yoy_from, cohort_retention_from, customer_churn_flags_from,
                                     customer_lifetime_summary_from, customer_rfm_scores_from, monthly_gross_profit_from,
                                     monthly_sales_trend_from, new_customers_by_month_from, order_summary_from, product_line_mix_from,
                                     product_margin_from, product_performance_from, repeat_purchase_rate_from,
                                     running_customer_sales_from, sales_by_gender_marital_from, sales_by_product_number,
                                     shipping_lead_times_from, top_products_per_category_from, yearly_sales_growth_from)
from starforge.plans.gold import sales_by_year_country_category_from
from starforge.schemas import BRONZE, SILVER, struct

FACT = ("order_number string, product_key long, customer_key long, order_date date, quantity int, "
        "sales_amount int")


def test_churned_customers(spark):
    fact = spark.createDataFrame([
        ("A", 1, 1, dt.date(2025, 7, 5), 1, 10),   # exactly 180 days: not listed
        ("B", 1, 2, dt.date(2025, 7, 4), 1, 7), ("b ", 1, 2, dt.date(2024, 1, 1), 1, None),
        ("C", 1, 3, None, 1, 5), ("D", 1, None, dt.date(2020, 1, 1), 1, 5)], FACT)
    customers = spark.createDataFrame([(1, 11), (2, 12), (3, 13)], "customer_key long, customer_id long")
    got = customer_churn_flags_from(customer_lifetime_summary_from(fact), customers).collect()
    assert [tuple(r) for r in got] == [(2, 12, dt.date(2025, 7, 4), 181, 7)]


def test_category_sales_against_the_year_before(spark):
    fact = spark.createDataFrame([
        ("A", 1, 1, dt.date(2023, 5, 9), 1, 10), ("B", 2, 1, dt.date(2024, 5, 1), 1, 15),
        ("C", 1, 1, dt.date(2024, 6, 1), 1, 4), ("D", 9, 1, dt.date(2024, 5, 1), 1, None),
        ("E", None, 1, dt.date(2025, 5, 1), 1, 3), ("F", 1, 1, None, 1, 99)], FACT)
    products = spark.createDataFrame([(1, "bikes"), (2, "Bikes ")], "product_key long, category string")
    got = category_monthly_yoy_from(fact, products).collect()
    assert {tuple(r) for r in got} == {
        ("Bikes ", dt.date(2023, 5, 1), 10, None, None), ("Bikes ", dt.date(2024, 5, 1), 15, 10, 0.5),
        ("Bikes ", dt.date(2024, 6, 1), 4, None, None), (None, dt.date(2024, 5, 1), None, None, None),
        (None, dt.date(2025, 5, 1), 3, None, None)}


def test_gross_profit_uses_the_version_of_the_day(spark):
    sales = spark.createDataFrame([
        ("p1 ", dt.date(2024, 5, 1), 100, 2), ("P1", dt.date(2024, 5, 20), 100, 2), ("P1", dt.date(2024, 5, 20), 100, 2),
        ("P1", dt.date(2024, 4, 1), 50, 1),       # before the first version
        ("P1", dt.date(2024, 5, 2), None, 1), ("P9", dt.date(2024, 5, 2), 7, 1), ("P1", None, 9, 9)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([
        (1, "P1", 10, dt.date(2024, 5, 1)), (None, "P1", 99, dt.date(2024, 5, 1)), (2, "p1", 20, dt.date(2024, 5, 20))],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date")
    got = monthly_gross_profit_from(sales, products).collect()
    assert {tuple(r) for r in got} == {(dt.date(2024, 4, 1), 1, 0, 0, 0, 0), (dt.date(2024, 5, 1), 5, 3, 300, 100, 200)}


def test_layers_reconcile_by_year(spark):
    raw = spark.createDataFrame([
        ("A", "P", 1, 20240501, 20240502, 20240503, None, 2, 5), ("B", "P", 1, 20240501, 20240502, 20240503, 10, 1, 10),
        ("C", "P", 1, 0, 0, 0, 4, 1, 4)], BRONZE["crm_sales_details"])
    fact = spark.createDataFrame([(dt.date(2024, 5, 1), 10), (dt.date(2024, 5, 1), 10), (dt.date(2024, 5, 1), 10), (None, 4)],
                                 "order_date date, sales_amount int")
    got = {tuple(r) for r in reconcile_layers_from(raw, fact).collect()}
    assert got == {(2024, 2, 10, 20, 3, 30, 10, 10), (None, 1, 4, 4, 1, 4, 0, 0)}


def day(text):
    return dt.date.fromisoformat(text) if text else None


LINES = "order_number string, product_key long, customer_key long, order_date date, ship_date date, due_date date, quantity int, sales_amount int"


def lines(spark):
    """Seven made-up order lines: two customers, an orphan, an undated line, and an order in two spellings."""
    return spark.createDataFrame([
        ("A1", 1, 1, day("2023-01-05"), day("2023-01-07"), day("2023-01-06"), 2, 20),
        ("a1 ", 2, 1, day("2023-01-05"), day("2023-01-09"), day("2023-01-10"), 1, 30),
        ("B1", 1, 1, day("2023-03-01"), None, day("2023-03-10"), 1, 10),
        ("C1", 1, 2, day("2023-03-02"), day("2023-03-02"), None, 3, 30),
        ("D1", 2, 2, day("2024-03-02"), day("2024-03-03"), day("2024-03-03"), 1, None),
        ("E1", None, None, day("2024-03-05"), day("2024-03-06"), day("2024-03-07"), 1, 5),
        ("F1", 2, 2, None, None, None, None, 40)], LINES)


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_orders_months_and_years(spark):
    fact = lines(spark)
    assert {r[:4] for r in rows(order_summary_from(fact))} == {
        ("A1", 2, 3, 50), ("B1", 1, 1, 10), ("C1", 1, 3, 30), ("D1", 1, 1, None), ("E1", 1, 1, 5), ("F1", 1, None, 40)}
    assert ("A1", 2, 3, 50, 1, day("2023-01-05"), day("2023-01-09")) in rows(order_summary_from(fact))
    # Month, sales, quantity, customers, orders, running sales.
    assert rows(monthly_sales_trend_from(fact)) == {
        (day("2023-01-01"), 50, 3, 1, 1, 50), (day("2023-03-01"), 40, 4, 2, 2, 90), (day("2024-03-01"), 5, 2, 1, 2, 95)}
    assert rows(yearly_sales_growth_from(fact)) == {(2023, 90, None, None), (2024, 5, 90, -85 / 90)}
    # 2, 4 and 0 days in 2023, one of four lines late; one day each in 2024.
    assert rows(shipping_lead_times_from(fact)) == {(2023, 4, 2.0, 4, 1), (2024, 2, 1.0, 1, 0)}


def test_customers_over_time(spark):
    fact = lines(spark)
    assert rows(new_customers_by_month_from(fact)) == {(day("2023-01-01"), 1, 1), (day("2023-03-01"), 1, 2)}
    assert rows(cohort_retention_from(fact)) == {
        (day("2023-01-01"), 0, 1, 1, 1.0), (day("2023-01-01"), 2, 1, 1, 1.0), (day("2023-03-01"), 0, 1, 1, 1.0),
        (day("2023-03-01"), 12, 1, 1, 1.0)}
    assert rows(repeat_purchase_rate_from(fact)) == {(2023, 2, 1, 0.5), (2024, 1, 0, 0.0)}
    assert rows(running_customer_sales_from(fact)) == {
        (1, day("2023-01-05"), 50, 50), (1, day("2023-03-01"), 10, 60), (2, day("2023-03-02"), 30, 30), (2, day("2024-03-02"), 0, 30)}


def test_scores_cut_customers_into_five_groups(spark):
    summary = spark.createDataFrame([(k, day("2024-01-01"), 100 - k, k, 10 * (7 - k)) for k in range(7)] + [(9, None, None, 1, 1)],
                                    "customer_key long, last_order date, days_since_last int, orders long, total_sales long")
    # Seven customers make groups of 2, 2, 1, 1 and 1 from worst to best.
    group = [1, 1, 2, 2, 3, 4, 5]
    assert rows(customer_rfm_scores_from(summary)) == {
        (k, group[k], group[k], group[6 - k], 110 * group[k] + group[6 - k]) for k in range(7)}


def test_products_rank_and_margin(spark):
    products = spark.createDataFrame([(1, "P1", "Bikes", 4), (2, "P2", "Bikes", None), (3, "P3", "Bikes", 1)],
                                     "product_key long, product_number string, category string, product_cost int")
    performance = product_performance_from(lines(spark), products)
    assert rows(performance) == {(1, "P1", "Bikes", 3, 6, 60, 2, 2, 60 / 130), (2, "P2", "Bikes", 3, 2, 70, 2, 1, 70 / 130)}
    assert rows(top_products_per_category_from(performance, 1)) == {("Bikes", 1, 2, "P2", 70)}
    assert rows(product_margin_from(lines(spark), products)) == {(1, "P1", 60, 6, 24, 36, 0.6), (2, "P2", 70, 2, None, None, None)}


def test_pairs_bought_together(spark):
    items = [("1", "a"), ("1", "B "), ("1", "b"), ("2", "A"), ("2", "b"), ("2", "c"), ("3", "a"), ("3", "c"), (None, "a")]
    sales = spark.createDataFrame(items, "sls_ord_num string, sls_prd_key string")
    for chunk in (1, 64):
        assert rows(basket_pairs_from(sales, min_orders=2, chunk_products=chunk)) == {("A", "B", 2), ("A", "C", 2)}


def silver(spark):
    """Made-up silver tables: customer 1 has two ERP locations, product P two spellings of one category."""
    def table(name, *found):
        fields = struct(SILVER[name]).fields
        return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in found], struct(SILVER[name]))

    sale = lambda product, customer, date, amount: {"sls_prd_key": product, "sls_cust_id": customer, "sls_order_dt": day(date),
                                                    "sls_quantity": 1, "sls_sales": amount}
    return {
        "crm_sales_details": table("crm_sales_details", sale("p ", 1, "2024-01-01", 10), sale("P", 1, "2024-02-01", 5),
                                   sale("Q", 2, "2024-02-01", 7), sale("P", 2, None, 1), sale("X", None, "2024-05-05", 3)),
        "crm_prd_info": table("crm_prd_info", {"prd_key": "P", "cat_id": "A", "prd_line": "Road"}, {"prd_key": "Q", "cat_id": "B", "prd_line": "road "},
                              {"prd_key": "Q", "cat_id": "A", "prd_end_dt": day("2020-01-01")}),
        "erp_px_cat_g1v2": table("erp_px_cat_g1v2", {"id": "A", "cat": "Bikes"}, {"id": "b", "cat": "BIKES"}),
        "crm_cust_info": table("crm_cust_info", {"cst_id": 1, "cst_key": "k1", "cst_gndr": "MALE", "cst_marital_status": "SINGLE"},
                               {"cst_id": 2, "cst_key": "k2", "cst_gndr": "N/A", "cst_marital_status": "SINGLE"}),
        "erp_cust_az12": table("erp_cust_az12", {"cid": "K2", "gen": "Male"}),
        "erp_loc_a101": table("erp_loc_a101", {"cid": "k1", "cntry": "Peru"}, {"cid": "K1", "cntry": "Chile"})}


def test_sales_by_dimension_attributes(spark):
    tables = silver(spark)
    # Lines of customer 1 count for both of its rows in the dimension.
    assert rows(sales_by_year_country_category_from(tables)) == {
        (2024, "Peru", "Bikes", 15, 2, 2), (2024, "Chile", "Bikes", 15, 2, 2), (2024, None, "BIKES", 7, 1, 1),
        (None, None, "Bikes", 1, 1, 1), (2024, None, None, 3, 1, 1)}
    assert rows(sales_by_gender_marital_from(tables)) == {("MALE", "SINGLE", 6, 38, 3), (None, None, 1, 3, 0)}
    assert rows(product_line_mix_from(tables)) == {(2024, "Road", 37, 37 / 40), (2024, None, 3, 3 / 40)}


def test_category_months_count_lines_for_every_customer_row_and_read_them_once(spark):
    report = category_monthly_yoy_from(*sales_by_product_number(silver(spark)))
    # Customer 1 has two rows in the dimension.
    assert rows(report) == {("BIKES", day("2024-01-01"), 20, None, None), ("BIKES", day("2024-02-01"), 17, None, None),
                            (None, day("2024-05-01"), 3, None, None)}
    fact = spark.createDataFrame([("A", 1, 1, dt.date(2023, 5, 9), 1, 10)], FACT)
    products = spark.createDataFrame([(1, "bikes")], "product_key long, category string")
    plan = category_monthly_yoy_from(fact, products)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
