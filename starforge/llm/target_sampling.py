"""Drawing documents that resemble a target text collection.

Words and runs of words fall into hashed buckets.  A bucket gains as much as
it is more frequent in the target than in all documents, a document weighs the
mean gain of its words, and Gumbel noise on the weights turns "the highest
scores" into a random draw in proportion to importance.  A radix sort gives
the final ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .radix import radix_ranked
from .tables import map_frames, read_table, utf8_bytes, written

#: Letters in lower case, digits and all bytes beyond ASCII; everything else parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
REMEMBERED = 200_000


class Buckets(dict):
    """The bucket of every feature asked for; remembers those seen, up to a bound."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.count
        return found

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words, and the buckets of all runs of 1 to ``longest`` words."""
        words = utf8_bytes(text).translate(WORD_BYTES).split()
        features = words
        for size in range(2, longest + 1):
            features = features + [b" ".join(words[at:at + size]) for at in range(len(words) - size + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, totals = Buckets(buckets), np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                totals += np.bincount(known.of(text, longest)[1], minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": seen, "n": totals[seen]})

    found = (map_frames(docs.select("text"), count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(int)] = found["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of target over raw frequency, with one more of each bucket in both."""
    n, s, t = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(in_target + 1) * (s + n)) / (float(in_raw + 1) * (t + n))))
                     for in_raw, in_target in zip(raw.tolist(), target.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                     least_words: int = 20, seed: int = 2024) -> DataFrame:
    """doc_id, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``least_words`` words or more, ``percent`` are drawn:
    those with the highest scores, ties to the smaller doc_id.  They have ranks
    from 1 on, all others null.  The noise depends on seed and doc_id alone.
    Null and empty texts have no words and weigh 0; rows without an id share
    one noise and come last in ties; rows that share an id are ranked one by
    one, the one with fewer features first.  An empty table gives an empty
    result, and an empty target gains from rare words only.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, gain = Buckets(buckets), gains.value
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                n_words, found = known.of(text, longest)
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                shown = "" if doc_id is pd.NA else doc_id
                drawn = (int(hashlib.sha256(f"{seed}:{shown}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
                rows.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(drawn)))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"])

    scored = written(map_frames(docs.select("doc_id", "text"), weigh,
                                "doc_id long, n_words long, n_features long, weight long, score long")
                     .withColumn("behind", -F.col("score")), "target-scores")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    ranked = radix_ranked(scored.where(able), ["behind", "doc_id", "n_features"], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
