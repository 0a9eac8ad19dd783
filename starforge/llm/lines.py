"""Line dedup by pairwise alignment.

Documents that share a passage are aligned: of the lines that both have once,
patience diff keeps the longest run in the same order, and every passage that
grows around these lines is deleted from the later document.
A line ends at a line feed or at the end of a sentence or clause, so passages
inside paragraphs count too, and a changed word costs only its clause.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .tables import join_counted, map_frames, read_table, written

#: Between lines; each keeps the line feed or space that ends it.
LINE_END = r"(?<=\n)|(?<=[.!?,;:] )"
#: Weighs a line's hash by its place in a run; odd, so that it can be divided out.
PLACE = 0x9E3779B97F4A7C15


def cut_lines(text: bytes) -> list[bytes]:
    """The lines of a UTF-8 text, cut where LINE_END matches."""
    if b"\0" in text:
        return re.split(LINE_END.encode(), text)
    for end in (b"\n", b". ", b"! ", b"? ", b", ", b"; ", b": "):
        text = text.replace(end, end + b"\0")
    return text.split(b"\0")


def line_runs(lines: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end (exclusive) and key of the runs by which a document is compared.

    These are the shortest runs of ``least`` words or more from each line on
    and up to each line.  Every line of a passage of ``least`` words lies in
    such a run inside the passage.  Equal runs have equal keys; all lines have
    words.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    every = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    onward = ends <= len(words)
    # Many runs up to a line are also the run from their first line on.
    back = (starts >= 0) & (ends[starts] != every + 1)
    first, last = np.concatenate([every[onward], starts[back]]), np.concatenate([ends[onward], every[back] + 1])
    weights, inverse = (np.cumprod(np.full(len(words), factor, np.uint64)) for factor in (PLACE, pow(PLACE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * weights)])
    return first, last, ((sums[last] - sums[first]) * inverse[first]).view(np.int64)


def patience(pairs: list[tuple[int, int]]) -> list[int]:
    """Indices of the longest run of ``pairs`` (sorted by first) rising in both."""
    tops: list[int] = []
    tails: list[int] = []
    back: list[int] = []
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(tops, value)
        back.append(tails[at - 1] if at else -1)
        tops[at:at + 1], tails[at:at + 1] = [value], [i]
    run, at = [], tails[-1] if tails else -1
    while at >= 0:
        run.append(at)
        at = back[at]
    return run[::-1]


def common_passages(later: np.ndarray, words: np.ndarray, earlier: np.ndarray, earlier_words: np.ndarray, least: int) -> np.ndarray:
    """Flags for the lines of ``later`` that lie in a passage which ``earlier`` has, too.

    A passage is a row of equal lines with ``least`` words in all.  Lines are
    given by their hashes.  Those that both documents have once are aligned by
    patience diff and grow in both directions while neighbours are equal.  So
    do shared runs of ``least`` words that this leaves out: passages that moved
    or that a document has more than once.
    """
    found = np.zeros(len(later), bool)
    a, b = later.tolist(), earlier.tolist()
    total = np.concatenate([[0], np.cumsum(words)])

    def grow(at: int, place: int) -> int:
        start, end, step = at, at, place - at
        while start and start + step and a[start - 1] == b[start + step - 1]:
            start -= 1
        while end < len(a) and end + step < len(b) and a[end] == b[end + step]:
            end += 1
        if total[end] - total[start] >= least:
            found[start:end] = True
        return end

    once_a, once_b = Counter(a), Counter(b)
    places = {line: at for at, line in enumerate(b) if once_b[line] == 1}
    pairs = [(at, places[line]) for at, line in enumerate(a) if once_a[line] == 1 and line in places]
    step, end = None, 0
    for at, place in (pairs[i] for i in patience(pairs)):
        if place - at != step or at >= end:  # else the last one grew over it
            step, end = place - at, grow(at, place)
    first, _, keys = line_runs(earlier, earlier_words, least)
    run_places = dict(zip(keys.tolist(), first.tolist()))
    for at, end, key in zip(*(part.tolist() for part in line_runs(later, words, least))):
        if key in run_places and not found[at:end].all():
            grow(at, run_places[key])
    return found


def cut_flags(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Flags for all lines to cut, from the ``places`` among lines with words; lines without words between two cut ones go, too."""
    full = np.flatnonzero(words)
    cut = np.zeros(len(full), bool)
    cut[places] = True
    flags = np.zeros(len(words), bool)
    flags[full] = cut
    before = np.cumsum(words > 0)
    inner = np.flatnonzero((words == 0) & (before > 0) & (before < len(full)))
    flags[inner] = cut[before[inner] - 1] & cut[np.minimum(before[inner], len(full) - 1)]
    return flags


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Per document that repeats earlier ones: doc_id, ``text_hash`` and ``repeated``, a flag for each line.

    Each run of lines that together reach ``least_words`` words leads to the
    earliest document (by doc_id) that has the run, so documents are aligned
    only where they share a passage, and never all with all.  Popular runs and
    popular earliest documents are spread over tasks.
    """
    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cut = [cut_lines(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "lines": [
                np.array([xxh3_64_intdigest(line.strip(b" \r\n")) for line in lines], np.uint64).view(np.int64)
                for lines in cut], "words": [[len(line.split()) for line in lines] for lines in cut]})

    marks = F.struct("lines", "words")
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    lines = written(map_frames(texts, mark, "doc_id long, text_hash long, lines array<long>, words array<int>")
                    .select("doc_id", "text_hash", marks.alias("marks"))
                    .groupBy("doc_id").agg(F.min(F.struct("text_hash", "marks")).alias("first"))
                    .select("doc_id", "first.text_hash", "first.marks.lines", "first.marks.words"), "lines")

    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = [np.unique(line_runs(a[w > 0], w[w > 0], least_words)[2]) for a, w in zip(frame["lines"], frame["words"])]
            if keys:
                yield pd.DataFrame({"doc_id": np.repeat(frame["doc_id"].to_numpy(np.int64), list(map(len, keys))), "run": np.concatenate(keys)})

    runs = map_frames(lines.select("doc_id", "lines", "words"), key, "doc_id long, run long")
    first = written(runs.groupBy("run").agg(F.min("doc_id").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-runs")
    pairs = written(join_counted(runs, first, "run").where("earliest < doc_id").select("doc_id", "earliest").distinct(), "line-partners")

    # An earliest document with many partners gets copies, 400 for all such documents together at most.
    total = max(pairs.count(), 1)
    popular = written(pairs.groupBy(F.col("earliest").alias("of_earliest")).agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > total / 200), "popular-partners")
    copies = F.broadcast(popular.withColumn("copies", F.ceil(F.col("n") * 200 / F.lit(total)).cast("int")).drop("n"))
    spread = lambda df: (df.join(copies, F.col("earliest") == F.col("of_earliest"), "left").drop("of_earliest")
                         .withColumn("copies", F.coalesce("copies", F.lit(1))))
    asked = spread(pairs).withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int")).drop("copies")
    held = spread(lines.select(F.col("doc_id").alias("earliest"), F.col("lines").alias("earlier"), F.col("words").alias("earlier_words")))
    held = held.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "places": [
                np.flatnonzero(common_passages(a[v > 0], v[v > 0], b[w > 0], w[w > 0], least_words)).astype(np.int32)
                for a, v, b, w in zip(frame["lines"], frame["words"], frame["earlier"], frame["earlier_words"])]})

    both = asked.join(held, ["earliest", "copy"]).join(lines.select("doc_id", "lines", "words"), "doc_id")
    aligned = (map_frames(both.select("doc_id", "lines", "words", "earlier", "earlier_words"), align, "doc_id long, places array<int>")
               .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))

    @F.pandas_udf("array<boolean>")
    def flags(places: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([cut_flags(np.asarray(p, int), np.asarray(w, int)) for p, w in zip(places, words)])

    return (aligned.where("size(places) > 0").join(lines.select("doc_id", "text_hash", "words"), "doc_id")
            .select("doc_id", "text_hash", flags("places", "words").alias("repeated")))


def remove_repeated_lines(docs: DataFrame, least_words: int = 20, count: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut from the later documents' texts.

    A line is cut if it lies in a row of lines with ``least_words`` words in
    all which one earlier document (by doc_id) has, too.  Adds ``count``, the
    number of lines cut, in place of an own column of that name; all other
    columns stay.  A text that only repeats others becomes empty.  Rows without
    an id or a text are returned as they are; rows that share an id are not
    compared with each other, and lines are cut from the first of their texts
    alone.  An empty table stays empty.
    """
    found = written(repeated_passages(docs, least_words), "repeated-lines").select(
        F.col("doc_id").alias("__cut_doc"), F.col("text_hash").alias("__cut_text"), F.col("repeated").alias("__cut_lines"))
    lines = F.split(F.col("text"), LINE_END)
    left = F.array_join(F.filter(lines, lambda line, at: ~F.get("__cut_lines", at)), "")
    return (docs.join(found, (F.col("doc_id") == F.col("__cut_doc")) & (F.xxhash64("text") == F.col("__cut_text")), "left")
            .withColumn("text", F.when(F.col("__cut_doc").isNull(), F.col("text")).otherwise(left))
            .withColumn(count, F.coalesce(F.size(F.filter("__cut_lines", lambda cut: cut)), F.lit(0)))
            .drop("__cut_doc", "__cut_text", "__cut_lines"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
