"""Approximate and statistical reports.

Each uses a mergeable summary computed by a partial aggregate on every task
and merged after the shuffle, so memory per group stays bounded however many
lines a month, category or product holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import fold
from starforge.plans.gold import enrich_sales, star_from_sources
from starforge.sources.tables import read_source

# HyperLogLog++ relative standard deviation for distinct customers: 1.5%
# keeps the estimate within 5% (over three standard deviations) per month.
DISTINCT_RSD = 0.015
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: reported when holding at least this share of all lines.
HEAVY_HITTER_SHARE = 0.01


def approx_customers_by_month_from(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    dated = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return (dated.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).alias("customers")))


def approx_sales_quantiles_from(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile line amounts per category."""
    lines = enriched.where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("category")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("__q"))
            .select("category", "line_count",
                    F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90"),
                    F.col("__q")[2].cast("int").alias("p99")))


def approx_top_products_from(crm_sales_details: DataFrame,
                             share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Product numbers holding at least ``share`` of all order lines.

    Counts per folded product number come from a partial aggregate, so each
    task ships at most one row per product; the counts are exact, which
    meets any error bound, and the threshold compares with the total line
    count of the same pass.
    """
    counts = (crm_sales_details.groupBy(fold(F.col("sls_prd_key")).alias("product"))
              .agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= total * F.lit(share))


def sample_sales_by_category_from(enriched: DataFrame, fraction: float = 0.05,
                                  seed: int = 17) -> DataFrame:
    """A stratified sample: each line kept with the same probability
    ``fraction`` within its category, so every category keeps its share.

    The draw is a hash of the line's values and ``seed`` rather than a random
    number, so a recomputed task (after a lost executor) keeps exactly the
    same lines.  Exact copies of a line share their draw.
    """
    draw = (F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in enriched.columns]))
            % 1_000_000) / 1_000_000.0
    return enriched.where(draw < fraction)


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_customers_by_month_from(star_from_sources(spark, source_dir).fact_sales)


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_sales_quantiles_from(enrich_sales(star_from_sources(spark, source_dir)))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products_from(read_source(spark, source_dir, "crm_sales_details"))


def sample_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_sales_by_category_from(enrich_sales(star_from_sources(spark, source_dir)))
