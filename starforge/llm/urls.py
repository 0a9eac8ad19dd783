"""URL filter: rules first, then naive Bayes over words split out of host names.

Host names join words without spaces.  A unigram model of page text splits
them, and a multinomial naive Bayes model scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

#: (verdict, host, path prefix); a rule also fits the host's subdomains.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Words that mark a host as an example of unwanted pages.
BLOCK_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
LONGEST_WORD = 24
BUCKETS = 1 << 16


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    host = F.coalesce(F.regexp_extract(url, shape, 1), F.lit(""))
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.coalesce(F.regexp_extract(url, shape, 2), F.lit("")))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1:]))
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(F.concat(F.lit("."), host).endswith("." + name) & F.col(path).startswith(prefix),
               F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, prefix in ranked])


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely split of ``name`` into words, by their counts.

    An unknown word is ten times less likely for every further letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + (math.log(counts[word] / total) if (word := name[start:end]) in counts
                                           else -math.log(total) - math.log(10) * (end - start)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def page_words(pages: DataFrame) -> DataFrame:
    """Counts of the words in all pages' visible text: (word, n).

    Words of more than LONGEST_WORD letters are never parts of a split name and do not count.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for html in batch["html"].dropna():
                found.update(word for word in re.findall(r"[^\W\d_]+", re.sub(r"<[^>]*>", " ", html).lower())
                             if len(word) <= LONGEST_WORD)
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return pages.select("html").mapInPandas(count, "word string, n long")


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words) for distinct ``hosts``, their names split into words.

    Only words that occur inside some name are looked up, so the size of the
    vocabulary does not matter.
    """
    names = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"([^.\-_0-9:@]+)"))).alias("at", "name"))
    # Parts that hyphens already divide are words too.
    parted = (hosts.select(F.explode(F.split("host", r"\.")).alias("name")).where("name like '%-%'")
              .select(F.explode(F.split("name", "-")).alias("word")).where(F.length("word").between(2, LONGEST_WORD))
              .select("word", F.lit(1).cast("long").alias("n")))
    known = written(counts.union(parted).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = max(known.agg(F.sum("n")).first()[0] or 1, 2)
    length = F.length("name")
    inside = (names.select("name").distinct()
              .select("name", F.explode(F.sequence(F.lit(1), length)).alias("start"))
              .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), length - F.col("start") + 1))).alias("size"))
              .select("name", F.expr("substring(name, start, size)").alias("word")).distinct())
    needed = known.join(inside.select("word").distinct(), "word", "left_semi")
    found = (inside.join(needed, "word", "left").groupBy("name")
             .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(one, {row["word"]: row["n"] for row in rows}, total)
                          for one, rows in zip(name, known)])

    return (names.join(found.select("name", split("name", "known").alias("words")), "name")
            .groupBy("host").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))),
                                                       lambda part: part["words"])).alias("words")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               block_words: Sequence[str] = BLOCK_WORDS) -> DataFrame:
    """page_id, host, path, rule, verdict and ``score`` (log odds for blocking) of every page.

    Hosts that contain one of ``block_words`` are the examples of unwanted
    pages, all others of wanted ones; the model extends them to hosts and
    paths with similar words.  Null URLs and those without ``://`` have empty
    parts and are judged by the prior odds alone.  Repeated rows are judged
    one by one.  An empty table gives an empty result.
    """
    host, path = url_parts("url")
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    words = written(host_words(parsed.select("host").distinct(), page_words(parsed)), "host-words")
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"([^\W\d_]{2,})"))
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")
    tokens = (parsed.drop("html").join(words, "host", "left")
              .withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
              .select("page_id", "host", "path", F.arrays_overlap("words", F.array(*map(F.lit, block_words))).alias("unwanted"),
                      F.transform(F.concat("words", in_path), bucket).alias("tokens")))
    tokens = written(tokens, "url-tokens")
    counts = np.zeros((2, BUCKETS))
    for row in (tokens.select("unwanted", F.explode("tokens").alias("token")).groupBy("unwanted", "token").count()
                .toLocalIterator()):
        counts[int(row["unwanted"]), row["token"]] += row["count"]
    pages_of = dict(tokens.groupBy("unwanted").count().collect())
    prior = math.log((pages_of.get(True, 0) + 1) / (pages_of.get(False, 0) + 1))
    # One imaginary word of the overall mixture smooths each class; words never seen are neutral.
    overall = (counts.sum(axis=0) + 1e-3) / (counts.sum() + 1e-3 * BUCKETS)
    shares = (counts + overall) / (counts.sum(axis=1, keepdims=True) + 1)
    odds = np.log(shares[1]) - np.log(shares[0])
    model = pages.sparkSession.sparkContext.broadcast(odds)

    @F.pandas_udf("double")
    def score(tokens: pd.Series) -> pd.Series:
        return pd.Series([prior + float(model.value[np.asarray(found, int)].sum()) for found in tokens])

    return (tokens.withColumn("score", score("tokens")).withColumn("fits", matching_rule("host", "path", rules))
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL filter lets through."""
    return judge_urls(read_table(spark, folder, "pages"))
