"""Approximate reports against exact answers, and the statistical jobs."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.plans import approx
from starforge.plans.gold import enrich_sales, star_from_sources
from starforge.sources.tables import read_source


def test_approx_customers_within_five_percent(spark, sf_medium):
    fact = star_from_sources(spark, sf_medium).fact_sales
    est = {r["month"]: r["customers"] for r in approx.approx_customers_by_month_from(fact).collect()}
    dated = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    exact = {r[0]: r[1] for r in dated.groupBy(F.trunc("order_date", "month"))
             .agg(F.countDistinct("customer_key")).collect()}
    assert est.keys() == exact.keys()
    good = sum(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert good >= 0.95 * len(exact)


def test_approx_quantiles_rank_error_within_one_percent(spark, sf_medium):
    enriched = enrich_sales(star_from_sources(spark, sf_medium))
    got = approx.approx_sales_quantiles_from(enriched).collect()
    lines = enriched.where(F.col("sales_amount").isNotNull())
    for row in got:
        cat = lines.where(F.col("category").eqNullSafe(F.lit(row["category"])))
        values = sorted(r[0] for r in cat.select("sales_amount").collect())
        n = len(values)
        assert row["line_count"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_products_bounds(spark, sf_medium):
    raw = read_source(spark, sf_medium, "crm_sales_details")
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy(F.upper(F.rtrim("sls_prd_key"))).count().collect()}
    got = {r["product"]: r["lines"] for r in approx.approx_top_products_from(raw).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
        if count < 0.005 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * n


def test_sample_keeps_the_fraction_per_category_and_repeats(spark, sf_medium):
    enriched = enrich_sales(star_from_sources(spark, sf_medium))
    sample = approx.sample_sales_by_category_from(enriched, fraction=0.1)
    first = sorted(map(repr, sample.collect()))
    assert first == sorted(map(repr, approx.sample_sales_by_category_from(enriched, 0.1).collect()))
    sizes = {r[0]: r[1] for r in enriched.groupBy("category").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("category").count().collect()}
    for category, n in sizes.items():
        if n >= 2000:
            assert abs(kept.get(category, 0) / n - 0.1) < 0.03
