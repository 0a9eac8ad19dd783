"""Selecting documents that resemble a target, by importance resampling.

Two generative models count hashed n-grams: one over documents labelled as
wanted, one over all.  A document's importance is the ratio of its probability
under both, and adding Gumbel noise to its logarithm before taking the k
highest draws k documents in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_frames, read_table, utf8_bytes, written

BUCKETS = 1 << 18


def ngram_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Hashes of all single words and pairs of neighbouring words, in lower case."""
    words = utf8_bytes((text or "").lower()).split()
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    pairs ^= pairs >> np.uint64(31)
    return (np.concatenate([single, pairs]) % np.uint64(buckets)).astype(np.int64)


def ngram_counts(docs: DataFrame, wanted: set[int]) -> np.ndarray:
    """Counts for each bucket: over all texts, and over those in ``wanted``."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = ngram_buckets(text)
                np.add.at(totals[0], found, 1)
                if doc_id in known.value:
                    np.add.at(totals[1], found, 1)
        seen = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": seen, "raw": totals[0, seen], "target": totals[1, seen]})

    counts = np.zeros((2, BUCKETS))
    sums = (map_frames(docs.select("doc_id", "text"), count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    counts[:, sums["bucket"].to_numpy(int)] = sums[["raw", "target"]].to_numpy().T
    return counts


def log_ratios(counts: np.ndarray, prior: float = 20.0) -> np.ndarray:
    """Log of target over raw probability per bucket; ``prior`` imaginary raw
    n-grams in each bucket keep rare buckets near 0."""
    raw, target = counts
    if not target.sum():
        return np.zeros(len(raw))
    share = target.sum() / raw.sum()
    return np.log((target + prior * share) / ((raw + prior) * share))


def highest(scores: DataFrame, column: str, k: int, ties: list[str], bins: int = 10_000) -> DataFrame:
    """Exactly the ``k`` rows with the highest finite ``column`` (fewer if there are fewer).

    Counts in equal bins find the one in which the k-th row lies; narrowing it
    again and again leaves a few rows to be ordered by value and ``ties``.
    """
    low, high = scores.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return scores.limit(0)
    above, inside = 0, None
    while high > low:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(bins - 1))
        inside = F.col(column).between(low, high)
        counts = dict(scores.where(inside).groupBy(at.alias("bin")).count().collect())
        last = None
        for bin_ in sorted(counts, reverse=True):
            last = bin_
            if above + counts[bin_] >= k:
                break
            above += counts[bin_]
        edges = scores.where(inside & (at == last)).agg(F.min(column), F.max(column)).first()
        if above + counts[last] < k:
            return scores
        if (edges[0], edges[1]) == (low, high) or counts[last] <= bins:
            low, high = edges
            break
        low, high = edges
    rest = scores.where(F.col(column).between(low, high)).orderBy(F.desc(column), *ties).limit(k - above)
    return scores.where(F.col(column) > high).union(rest)


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, target_rows: int = 50_000,
             seed: int = 13) -> DataFrame:
    """doc_id, ``log_weight`` and ``draw`` of the selected documents.

    ``share`` of the documents is selected; by default as large a share as is
    wanted (good and not toxic) among the labelled ones.  The target model
    reads at most ``target_rows`` wanted documents, those with the lowest
    hashes of their ids; the raw model reads all.  Texts without words have
    weight 0.  Rows that share an id are drawn together.  Without labels the
    weights are equal.  An empty table gives an empty result.
    """
    wanted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    if share is None:
        share = labels.agg(F.avg(F.coalesce(wanted, F.lit(False)).cast("int"))).first()[0] or 0.5
    chosen = labels.where(wanted).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(ngram_counts(docs, {row[0] for row in chosen.collect()})))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "log_weight": [
                float(ratios.value[ngram_buckets(text)].sum()) for text in batch["text"]]})

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12).cast("double") + 0.5) / float(1 << 52)
    scores = written(map_frames(docs.select("doc_id", "text"), weigh, "doc_id long, log_weight double")
                     .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    return highest(scores, "draw", math.ceil(share * scores.count()), ["doc_id"])


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble those labelled good and not toxic."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
