"""Read the raw extract tables.

A source folder holds one Parquet dataset per extract, named after the
bronze table (``crm_sales_details.parquet`` and so on).  Each is read with its
declared bronze schema, so a changed upstream type fails loudly instead of
flowing through, and Parquet scans get column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import BRONZE


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract as a DataFrame with its declared schema."""
    return spark.read.schema(BRONZE[name]).parquet(table_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or BRONZE.keys()
    return {n: read_source(spark, source_dir, n) for n in names}
