"""Physical plan properties: no Python in the data path, no shuffle where a
plan is a projection, and filters and column pruning reaching the scans."""

import datetime as dt
import re

import pytest

from starforge.plans import approx, gold, integrity, quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [gold.sales_by_year_country_category, quality.quality_report_frame,
                                   reports.customer_lifetime_summary, reports.basket_pairs,
                                   integrity.unmatched_sales_keys])
def test_no_python_in_the_data_path(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_comparison_is_short_enough_to_be_compiled(spark, sf_small):
    """The JVM interprets methods of more than 8,000 bytes, which is several times slower."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = quality.check_sales_date_order(spark, sf_small)._jdf.queryExecution().explainString(mode)
    assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8000


@pytest.mark.parametrize("query", [gold.fact_sales, approx.sample_sales_by_category, quality.check_star_integrity,
                                   reports.product_line_mix])
def test_order_lines_find_their_keys_unsorted(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def _fact(spark):
    return spark.createDataFrame([("A", 1, dt.date(2024, 5, 1), "x", 3)],
                                 "order_number string, customer_key long, order_date date, category string, sales_amount int")


def test_repeat_buyers_are_found_without_collecting_orders(spark):
    """Lines are shuffled per customer and year, then counted per year."""
    assert _plan(reports.repeat_purchase_rate_from(_fact(spark))).count("Exchange hashpartitioning") == 2


def test_cohorts_are_built_in_one_pass(spark):
    assert "Join" not in _plan(reports.cohort_retention_from(_fact(spark)))


def test_pairs_are_formed_without_joining_lines(spark):
    sales = spark.createDataFrame([("1", "A"), ("1", "B")], "sls_ord_num string, sls_prd_key string")
    assert "Join" not in _plan(reports.basket_pairs_from(sales))


def test_running_sales_take_more_tasks_as_lines_grow(spark):
    """Days are summed and then ordered by as many tasks as the lines need; the result is the same."""
    fact, lines = _fact(spark), 20_000_000
    tasks = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", _plan(reports.running_customer_sales_from(fact, lines)))
    assert tasks == ["20", "20"]
    assert reports.running_customer_sales_from(fact, lines).collect() == reports.running_customer_sales_from(fact).collect()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(quality.check_product_cost(spark, sf_small))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_fact_reports_read_only_their_columns(spark, sf_small):
    plan = _plan(reports.yearly_sales_growth(spark, sf_small))
    sales = next(line for line in plan.splitlines() if "crm_sales_details" in line)
    for unused in ("sls_ord_num", "sls_ship_dt", "sls_due_dt"):
        assert unused not in sales


@pytest.mark.parametrize("query", [gold.sales_by_year_country_category, reports.category_share_by_country,
                                   reports.product_line_mix, reports.sales_by_gender_marital])
def test_order_lines_are_summed_unsorted(spark, sf_small, query):
    """The first step after projecting the order lines is a hash aggregate."""
    lines = _plan(query(spark, sf_small)).splitlines()
    at = next(i for i, line in enumerate(lines) if "crm_sales_details" in line)
    above = [line for line in reversed(lines[:at]) if "Project" not in line and "ColumnarToRow" not in line]
    assert "HashAggregate" in above[0]
