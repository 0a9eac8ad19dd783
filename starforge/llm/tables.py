"""Shared helpers: written intermediate tables and ordered partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.session import work_dir

#: One word: a run of anything but space, tab, line feed, vertical tab, form
#: feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written below the session's shared work folder.

    Later steps read the files, so a lost executor costs a reread instead of
    a recomputation, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
               frame_bytes: int = 8 << 20) -> DataFrame:
    """``df.mapInPandas(function, schema)`` with exact ids and small frames.

    Columns of 64-bit integers arrive as pandas' nullable integers, so an id
    keeps all its digits in a batch that also has a null.  A frame holds about
    ``frame_bytes`` at most (one row, if that is longer), so long texts do not
    add up in a task's memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = max(1, batch.num_rows * frame_bytes // max(batch.nbytes, frame_bytes))
            for at in range(0, batch.num_rows, step):
                yield batch.slice(at, step).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(frames(batches)):
            yield pa.RecordBatch.from_pandas(found, arrow_schema, preserve_index=False)

    return df.mapInArrow(run, schema)


def join_counted(rows: DataFrame, counted: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row for each ``key`` and its number ``n`` of rows.

    Nulls match each other; ``n`` is not kept.  Keys with more than one in
    ``share`` of all counted rows, of which there are fewer than ``share``, are
    joined by broadcast: their rows stay where they are instead of meeting in
    one task.  ``counted`` is read several times, so it should be written.
    """
    least = (counted.agg(F.sum("n")).first()[0] or 0) / share
    renamed = counted.withColumnRenamed(key, "counted_key")
    same = F.col(key).eqNullSafe(F.col("counted_key"))
    large = F.broadcast(renamed.where(F.col("n") > least).drop("n"))
    small = renamed.where(F.col("n") <= least).drop("n")
    return (rows.join(large, same).drop("counted_key")
            .unionByName(rows.join(large.select("counted_key"), same, "left_anti").join(small, same).drop("counted_key")))


def utf8_bytes(text) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def ordered_parts(df: DataFrame, key: str, part: str, parts: int) -> tuple[DataFrame, int]:
    """Number ``df``'s rows by range of the numeric column ``key``.

    Adds the column ``part``: rows of a lower part have lower keys, equal keys
    share a part, and parts hold about equal numbers of rows.  The split
    points are fixed values, so separate jobs agree on them.  Keys must have
    few repeats for parts to be even.  Null keys come first.
    """
    ranks = [i / parts for i in range(1, parts)]
    cuts = []
    if ranks:
        row = df.agg(F.percentile_approx(F.col(key).cast("double"), ranks, 20 * parts)).first()
        cuts = sorted(set(row[0] or []))
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return df.withColumn(part, F.lit(0)), 1
    value = f"{part}_of"
    keyed = df.withColumn(value, F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    numbered = Bucketizer(splits=splits, inputCol=value, outputCol=f"{part}_at").transform(keyed)
    return (numbered.withColumn(part, F.col(f"{part}_at").cast("int"))
            .drop(value, f"{part}_at"), len(splits) - 1)


def shuffle_parts(spark: SparkSession, least: int = 1) -> int:
    """The number of partitions that the session shuffles into."""
    return max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
