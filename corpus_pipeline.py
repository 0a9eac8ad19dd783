"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, source folder), with ``docs`` as its
predecessor wrote them, and all but the last return the columns of documents.
Columns beyond doc_id, text and source stay as they are, whatever their names
(but for names that begin with two underscores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.lines import remove_repeated_lines
from starforge.llm.mixing import mixed_documents
from starforge.llm.neardup import near_duplicates
from starforge.llm.packing import pack
from starforge.llm.quality import judge_quality
from starforge.llm.tables import read_table, written
from starforge.llm.tokens import LOWER_WORDS, tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules; rows without an id are judged like others."""
    kept = written(judge_quality(docs, read_table(spark, folder, "labels")).where("kept").select(
        F.col("doc_id").alias("__kept_doc"), F.col("text_hash").alias("__kept_text")).distinct(), "kept-texts")
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_doc"))
                     & (F.xxhash64("text") == F.col("__kept_text")), "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left empty by it go."""
    cut = remove_repeated_lines(docs, count="__cut_count")
    return cut.where((F.col("__cut_count") == 0) | (F.trim("text", F.lit(" \t\r\n")) != "")).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    A row is known by the hash of its id and text, so rows that share an id,
    or have none, are told apart, and of repeated rows one stays.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    kept = written(near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text")).where("kept")
                   .select(F.col("doc_id").alias("__kept_key")).distinct(), "kept-keys")
    return keyed.join(kept, F.col("__key") == F.col("__kept_key"), "left_semi").dropDuplicates(["__key"]).drop("__key")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; documents may repeat or go."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file(LOWER_WORDS))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near-duplicates", near_dedup),
          ("source mix", source_mix), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
