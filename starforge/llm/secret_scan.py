"""Finding secrets in texts, with built-in functions only.

Patterns find assignments to names like "password", access keys and long
hexadecimal numbers.  Other secrets have no form but are random, so every long
piece of letters and digits also faces a battery of tests.

The encoding is the smallest alphabet that holds the piece.  If the piece were
random there, its characters would be equally frequent (chi-squared), it would
change between the halves of the alphabet about every second time (runs), and
neighbours would not depend on each other (serial correlation).  A piece that
fails one of the tests is text.

Short pieces can pass by chance.  Ordinary names change between words, capitals
and numbers now and then, random ones all the time, and the longer a piece, the
less likely an ordinary one has so many changes.  Pieces are reported up to the
probability at which the expected share of ordinary ones among all reported
reaches a limit (the procedure of Benjamini and Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
PIECE = r"[A-Za-z0-9+/_-]{16,}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of common encodings, the smallest first.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, LOWER.upper(), LOWER.upper() + "234567", DIGITS + LOWER,
             DIGITS + LOWER.upper(), DIGITS + LOWER.upper() + LOWER, LOWER.upper() + LOWER + DIGITS + "+/",
             LOWER.upper() + LOWER + DIGITS + "-_", LOWER.upper() + LOWER + DIGITS + "+/-_")
#: Steps of the logarithms of probabilities, and their number.
STEP, STEPS = 0.25, 4000


def pattern_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end (code points) of the matches whose ``group`` has ``least`` characters, in order."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(whole)), whole,
                                  lambda gap, found: F.struct(F.length(gap).alias("gap"), F.length(found).alias("size"))),
                       counted, lambda size, part: F.struct(size["gap"].alias("gap"), size["size"].alias("size"),
                                                            (F.length(part) >= least).alias("counts")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, size: Column) -> Column:
        start = done["at"] + size["gap"]
        end = start + size["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(size["counts"], F.concat(done["found"], span)).otherwise(done["found"]).alias("found"))

    spans = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def encoding(piece: Column) -> Column:
    """The smallest of ALPHABETS that holds all characters of ``piece``, or null."""
    return F.coalesce(*[F.when(F.translate(piece, alphabet, "") == "", F.lit(alphabet)) for alphabet in ALPHABETS])


def looks_random(piece: Column, alphabet: Column, most: float = 3.7) -> Column:
    """Whether no test tells ``piece`` from random characters of ``alphabet``.

    ``most`` standard deviations are what random pieces exceed once in some
    thousands of tests.
    """
    size, length = F.length(alphabet).cast("double"), F.length(piece).cast("double")
    characters = F.regexp_extract_all(piece, F.lit("."), F.lit(0))
    equal = F.regexp_extract_all(F.array_join(F.array_sort(characters), ""), F.lit(r"(.)\1*"), F.lit(0))
    squares = F.aggregate(equal, F.lit(0.0), lambda total, run: total + F.length(run).cast("double") * F.length(run))
    # The cube root of a chi-squared value is nearly normal.
    spread = 2 / (9 * (size - 1))
    uniform = (F.cbrt((squares * size / length - length) / (size - 1)) - 1 + spread) / F.sqrt(spread)
    # Values lie around 0, so that the products of neighbours add up to about 0.
    values = F.transform(characters, lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    pairs = F.aggregate(values, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("products"), F.lit(0.0).alias("changes")),
                        lambda done, v: F.struct(v.alias("last"), (done["products"] + done["last"] * v).alias("products"),
                                                 (done["changes"] + F.when(done["last"] * v < 0, 1.0).otherwise(0.0)).alias("changes")))
    serial = pairs["products"] / ((size * size - 1) / 12) / F.sqrt(length - 1)
    runs = (2 * pairs["changes"] - (length - 1)) / F.sqrt(length - 1)
    return F.greatest(F.abs(uniform), F.abs(serial), F.abs(runs)) <= most


def ordinary_log_chance(piece: Column, usual: float = 0.1) -> Column:
    """Logarithm of the chance that an ordinary name of this length has so many parts, at most.

    Parts are words (with a capital first or throughout) and numbers; in
    ordinary names one begins at every tenth character (``usual``) or less.
    """
    letters = F.translate(piece, "+/_-", "")
    gaps = F.greatest(F.length(letters) - 1, F.lit(1)).cast("double")
    share = F.greatest(F.lit(0.0), F.regexp_count(letters, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")) - 1) / gaps
    rest = 1 - share
    # Chernoff's bound for a binomial tail.
    bound = -gaps * (share * F.log(share / usual) + F.when(rest > 0, rest * F.log(rest / (1 - usual))).otherwise(0.0))
    return F.when(share > usual, bound).otherwise(0.0)


def discovery_limit(counts: Iterable[tuple[int, int]], false_share: float) -> int | None:
    """The last step of probabilities to report, from (step, distinct pieces) pairs; None for none.

    Step i holds logarithms above -(i + 1) * STEP and up to -i * STEP.
    """
    counts = sorted(counts, reverse=True)
    total, seen, limit = sum(n for _, n in counts), 0, None
    for step, n in counts:
        seen += n
        if math.exp(-step * STEP) * total <= false_share * seen:
            limit = step
    return limit


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """doc_id and ``secrets`` of every document: kind, start and end in order of start.

    Positions count code points, the end is exclusive.  Kinds are those of
    PATTERNS, which may overlap each other, and ``random`` for other pieces
    that pass the tests, of which about ``false_share`` may be ordinary.
    Numbers without letters are not reported.  Null and empty texts have no
    secrets.  Every row is judged by its text alone, whatever its id, and
    repeated pieces count once for the limit.  An empty table gives an empty
    result.
    """
    text = F.coalesce("text", F.lit(""))

    def named(spans: Column | str, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.concat(*[named(pattern_spans(F.col("whole"), pattern, group, least), rank, kind)
                      for rank, (kind, pattern, group, least) in enumerate(PATTERNS)])
    spans = (docs.select("doc_id", text.alias("whole"))
             .select("doc_id", "whole", F.array_sort(base).alias("base"), pattern_spans(F.col("whole"), PIECE, 0, 16).alias("pieces")))
    inside = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    free = spans.select("doc_id", "base", F.transform(
        F.filter("pieces", lambda s: ~inside(s)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                           F.substring(F.col("whole"), s["start"] + 1, s["end"] - s["start"]).alias("piece"))).alias("pieces"))
    free = free.select("doc_id", "base", F.transform("pieces", lambda s: s.withField("alphabet", encoding(s["piece"]))).alias("pieces"))
    tested = written(free.select("doc_id", "base", F.transform("pieces", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["piece"]).alias("piece"),
        F.when(looks_random(s["piece"], s["alphabet"]), F.least(F.floor(-ordinary_log_chance(s["piece"]) / STEP), F.lit(STEPS)))
        .otherwise(0).cast("int").alias("step"))).alias("pieces")), "secret-pieces")
    counts = (tested.select(F.explode("pieces").alias("p")).groupBy("p.piece").agg(F.max("p.step").alias("step"))
              .groupBy("step").count().collect())
    limit = discovery_limit([tuple(row) for row in counts], false_share)
    least = STEPS + 1 if limit is None else max(limit, 1)
    found = named(F.filter("pieces", lambda s: s["step"] >= least), len(PATTERNS), RANDOM)
    return tested.select("doc_id", F.transform(F.array_sort(F.concat("base", found)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind and all positions."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[number(kind) for kind, *_ in PATTERNS], F.sha2(shown(base), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"))
