"""Quality rules: an isolation forest over rule statistics.

Plain rules reject documents that are too short or repeat themselves.  The
others are scored by a forest of random splits over their statistics: few
splits isolate an unusual document.  The score from which a document is
rejected comes from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_frames, read_table, utf8_bytes, written

SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Counts whose rates for a word are the forest's features.
RATES = ["n_symbols", "word_chars", "n_dup_lines", "n_repeat_words"]


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows (a power of two long) that occur twice or more."""
    size, found = len(ids), ids
    span = 1
    while span < window:
        if len(found) <= span:
            return 0
        pairs = found[:-span] * np.int64(size) + found[span:]
        distinct, found = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(found):
            return 0
        span *= 2
    starts = np.flatnonzero(np.bincount(found)[found] > 1)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + window, 1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def count_rules(text: str | None) -> tuple[int, ...]:
    """The values named in COUNTS for one text; a null text has no words."""
    text = text or ""
    words = utf8_bytes(text).split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if utf8_bytes(line).strip()] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(ids))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_hash`` and the COUNTS of every whole text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([count_rules(text) for text in frame["text"]], columns=COUNTS, dtype="int64")
            for name in ("text_hash", "doc_id"):
                found.insert(0, name, frame[name].array)
            yield found

    return map_frames(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), count,
                      ", ".join(f"{name} long" for name in ["doc_id", "text_hash", *COUNTS]))


def features(stats: pd.DataFrame) -> np.ndarray:
    """Logarithms of rates for a word, so that a text's length does not make it unusual."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    return np.log1p(np.column_stack([stats[name] / words for name in RATES]))


def feature_range(stats: DataFrame) -> np.ndarray | None:
    """The lowest and the highest value of each of the ``features``, in two rows; None without rows."""
    rates = [F.col(name) / F.greatest("n_words", F.lit(1)) for name in RATES]
    found = stats.agg(*map(F.min, rates), *map(F.max, rates)).first()
    return None if found[0] is None else np.log1p(np.array(found, float).reshape(2, -1))


def _expected_depth(rows: int) -> float:
    """Mean depth of a random search tree over ``rows`` values."""
    return 0.0 if rows < 2 else 2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


class IsolationForest:
    """Random trees over ``usual`` rows; each sees ``sample`` of them.

    Cuts are drawn from the range of ``every``, which holds at least the lowest
    and highest values of all rows, so that they also fall where usual rows
    have no values: an unusual row is soon alone there, even if many others
    are unusual in the same way.
    """

    def __init__(self, usual: np.ndarray, every: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 3):
        random = np.random.default_rng(seed)
        self.sample = min(sample, len(usual))
        self.most = 2 * math.ceil(math.log2(max(self.sample, 2)))
        self.trees = []
        for _ in range(trees):
            nodes: list[list[float]] = []
            self._grow(usual[random.choice(len(usual), self.sample, replace=False)],
                       every.min(axis=0), every.max(axis=0), 0, nodes, random)
            self.trees.append(np.array(nodes))

    def _grow(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, nodes: list, random) -> int:
        """Add the node for ``rows``: [column, cut, lower child, upper child, path length]."""
        at = len(nodes)
        nodes.append([0, math.inf, at, at, depth + _expected_depth(len(rows))])
        spread = np.flatnonzero(high > low)
        if depth < self.most and len(rows) > 1 and len(spread):
            column = random.choice(spread)
            cut = random.uniform(low[column], high[column])
            under = rows[:, column] <= cut
            below, above = high.copy(), low.copy()
            below[column] = above[column] = cut
            nodes[at][:4] = [column, cut, self._grow(rows[under], low, below, depth + 1, nodes, random),
                             self._grow(rows[~under], above, high, depth + 1, nodes, random)]
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the sooner random splits isolate a row, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for nodes in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(self.most):
                node = nodes[at]
                at = np.where(rows[every, node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
            total += nodes[at, 4]
        return 2.0 ** (-total / len(self.trees) / max(_expected_depth(self.sample), 1e-9))


def calibrated(histogram: pd.DataFrame, bins: int, clean_cost: float) -> float:
    """The score from which to reject, from counts by ``bin`` and ``quality``.

    It minimises the share of bad documents that stay plus ``clean_cost``
    times the share of good ones that go.  Without both kinds of labels
    nothing is rejected.
    """
    counts = np.zeros((2, bins + 1))
    np.add.at(counts, (histogram["quality"].to_numpy(int), histogram["bin"].to_numpy(int)), histogram["count"].to_numpy())
    if not counts.sum(axis=1).all():
        return math.inf
    below = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    cost = below[0] + clean_cost * (1 - below[1])
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return math.inf if best[-1] >= bins else (best[len(best) // 2] + 1) / bins


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_384, clean_cost: float = 10.0,
                  bins: int = 1000) -> DataFrame:
    """doc_id, ``text_hash`` (xxhash64), the COUNTS, ``base_failed``, ``score`` and ``kept`` for every document.

    The forest takes the documents labelled good as usual (all, where none
    is), at most ``sample_rows`` with the lowest hashes of their ids, and cuts
    within the range of all documents; the threshold uses every labelled
    document that the plain rules leave.  Null and empty texts have no words
    and fail.  A verdict depends on the text alone: rows with equal or no ids
    are judged one by one, and equal texts alike.  Other columns are not read.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    stats = written(rule_statistics(docs).withColumn("base_failed", base_failed), "rule-statistics")
    usable = stats.where("not base_failed")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    whole_range = feature_range(usable)
    if whole_range is None:
        return stats.withColumn("score", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))

    def sampled(rows: DataFrame) -> pd.DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), *COUNTS).limit(sample_rows).select(*COUNTS).toPandas()

    usual = sampled(usable.join(known.where("quality = 1"), "doc_id"))
    forest = spark.sparkContext.broadcast(
        IsolationForest(features(sampled(usable) if usual.empty else usual), whole_range))

    @F.pandas_udf("double")
    def score(n_words: pd.Series, word_chars: pd.Series, n_symbols: pd.Series, n_dup_lines: pd.Series,
              n_repeat_words: pd.Series) -> pd.Series:
        rows = pd.concat([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1, keys=COUNTS)
        return pd.Series(forest.value.score(features(rows)))

    scored = stats.withColumn("score", score(*COUNTS))
    histogram = (scored.where("not base_failed").join(known, "doc_id")
                 .groupBy("quality", F.floor(F.col("score") * bins).cast("int").alias("bin")).count().toPandas())
    return scored.withColumn("kept", ~F.col("base_failed")
                             & (F.col("score") < F.lit(calibrated(histogram, bins, clean_cost))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "score")
