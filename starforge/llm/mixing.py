"""Mixing sources to target weights by Pareto order sampling.

Longer documents are worth more: a document's expected number of copies grows
by the same step with every doubling of its length, as far as its source's
target allows.  The whole part of that number is certain.  The rest is the
chance of one more copy: documents are ranked by the odds of a random number
divided by the odds of their inclusion, and taken in that order until the
source's words reach its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import WORD, read_table, written

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source and no document gives more than this many times its words.
MOST_COPIES = 3
BINS = 1 << 14


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words that each source is to give: (source, source_size, target).

    All sources' words are shared out by weight.  A source stops at ``most``
    times its size and the excess is shared among the others by weight.
    Sorting by size for a unit of weight, the sources that stop come first, so
    running sums find them.  ``sizes`` has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("stop", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    stopped = ranked.withColumn("level", level).withColumn("stops", F.col("level") * F.col("weight") > F.col("stop"))
    # The first source that does not stop has the true level; later ones are lower.
    share = F.max(F.when(~F.col("stops"), F.col("level"))).over(whole)
    return stopped.select("source", "source_size",
                          F.when(F.col("stops"), F.col("stop"))
                          .otherwise(F.coalesce(share * F.col("weight"), F.col("stop"))).alias("target"))


def _random(doc: list[str], seed: int) -> Column:
    """A number above 0 and below 1 that depends on the document alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *doc), 12).cast("double") + 0.5) / float(1 << 52)


def expected_copies(words: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``whole`` copies and the ``chance`` of one more for each source and ``doubling`` of length.

    ``words`` has the words of each source and doubling.  Copies are
    proportional to the doubling and stop at ``most``; the longest documents
    stop first, so running sums find the factor that meets the target.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("doubling"))
    before = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = longest_first.rowsBetween(0, Window.unboundedFollowing)
    factor = F.try_divide(F.col("target") - most * F.coalesce(F.sum("words").over(before), F.lit(0)),
                          F.sum(F.col("words") * F.col("doubling")).over(rest))
    found = (words.join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("factor", factor))
    # The first factor with which its documents do not stop is the true one; later ones are lower.
    true = F.max(F.when(F.col("factor") * F.col("doubling") <= most, F.col("factor"))).over(Window.partitionBy("source"))
    copies = F.least(F.coalesce(true * F.col("doubling"), F.lit(float(most))), F.lit(float(most)))
    return (found.withColumn("copies", copies).withColumn("whole", F.floor("copies"))
            .select("source", "doubling", "words", "source_size", "target", "whole", (F.col("copies") - F.col("whole")).alias("chance")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES, seed: int = 11) -> DataFrame:
    """Add ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    Each source's copies add up to its target within about one document.
    Nulls: no text counts no words, and rows without a source are a source of
    their own, the last by name.  Documents without words are kept once.
    Rows equal in id and text draw the same number, so they are taken or left
    together.  Every column of ``docs`` is kept, but own ones with the names
    above are replaced; an empty table stays empty.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doubling = F.length(F.bin("mix_size"))
    drawn = written(docs.select("source", size.alias("mix_size"), "doc_id", F.xxhash64("text").alias("text_hash"),
                                _random(["doc_id", "text"], seed).alias("draw")), "mix-draws")
    words = written(drawn.groupBy("source", doubling.alias("doubling")).agg(F.sum("mix_size").alias("words")), "mix-words")
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    plan = written(expected_copies(words, targets, most).withColumnsRenamed(
        {"source": "mix_source", "doubling": "mix_doubling", "source_size": "mix_source_size", "target": "mix_target"}), "mix-plan")
    same = F.col("source").eqNullSafe(F.col("mix_source"))
    # The ratio of odds as a number from 0 to 1; documents without a chance come last.
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance"))
    rank = odds / (odds + F.col("chance"))
    ranked = drawn.join(plan, same & (doubling == F.col("mix_doubling"))).where("mix_size > 0 and chance > 0").withColumn("rank", rank)

    # Sums in equal bins of the rank find the bin in which a source reaches its
    # goal; only that bin's documents are ordered one by one.
    in_bin = F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1))
    so_far = Window.partitionBy("source").orderBy("bin")
    bins = (ranked.groupBy("source", in_bin.alias("bin")).agg(F.sum("mix_size").alias("words"))
            .withColumn("sum_to", F.sum("words").over(so_far)))
    wanted = plan.groupBy("mix_source").agg((F.max("mix_target") - F.sum(F.col("whole") * F.col("words"))).alias("rest"))
    reached = written(bins.join(wanted, same).where((F.col("rest") > F.col("sum_to") - F.col("words")) & (F.col("rest") <= F.col("sum_to")))
                      .select("mix_source", "bin", (F.col("rest") - F.col("sum_to") + F.col("words")).alias("wanted")), "mix-bins")
    last = ranked.drop("mix_source").join(reached, same & (in_bin == F.col("bin")))
    up_to = Window.partitionBy("mix_source").orderBy("rank", "doc_id", "text_hash")
    # A document is taken if that brings the source nearer to its goal.
    limits = written(last.withColumn("middle", F.sum("mix_size").over(up_to) - F.col("mix_size") / 2).groupBy("mix_source").agg(
        F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("last_taken"), F.min("rank").alias("first_seen"))
        # Where the bin's first document is too long already, all before it are taken.
        .select(F.col("mix_source").alias("limit_source"), F.coalesce("last_taken", F.col("first_seen") - F.lit(2.0 ** -53)).alias("limit")), "mix-limits")
    plan = plan.join(limits, F.col("mix_source").eqNullSafe(F.col("limit_source")), "left").drop("limit_source", "words")
    one_more = (F.col("chance") > 0) & (rank <= F.coalesce("limit", F.lit(-1.0)))
    return (docs.withColumn("mix_size", size).withColumn("draw", _random(["doc_id", "text"], seed))
            .join(plan, same & (doubling == F.col("mix_doubling")))
            .withColumn("mix_copies", F.when(F.col("mix_size") == 0, F.lit(1)).otherwise(F.col("whole") + one_more.cast("long")).cast("int"))
            .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mixture itself: each document as many times as the mix takes it, with its own columns."""
    own = [F.col(c).alias(c if c in ("doc_id", "text", "source") else f"own_{c}") for c in docs.columns]
    copies = mix_sources(docs.select(*own), weights, most).where("mix_copies > 0")
    return (copies.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
            .select(*[F.col(c if c in ("doc_id", "text", "source") else f"own_{c}").alias(c) for c in docs.columns]))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
