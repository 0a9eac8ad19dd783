"""Near-duplicate documents by circulant MinHash.

A first permutation spreads a document's shingles over a circle; a second one,
shifted by one place for each coordinate, gives all coordinates of the
signature.  Bands of coordinates propose pairs, and the full shingle sets
decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import map_frames, read_table, utf8_bytes, written

CIRCLE = 1 << 20
#: The chance that a pair exactly at the threshold shares no band: one in about 1.4 million.
MISSED = 7e-7
#: Coordinates to make the bands of; only thresholds of a few percent need more.
COORDINATES = 180
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands, of how many coordinates each, miss a pair similar to ``percent`` in MISSED of the cases at most.

    Longer bands propose fewer pairs in vain, so they are as long as COORDINATES allow.
    """
    share = min(max(percent, 1), 99) / 100
    bands = lambda rows: math.ceil(math.log(MISSED) / math.log1p(-share ** rows))
    rows = 1
    while bands(rows + 1) * (rows + 1) <= COORDINATES:
        rows += 1
    return bands(rows), rows


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A-Z in lower case.

    A text with fewer words has one shingle, all of them; without words none.
    """
    words = utf8_bytes(text).translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ hashed[at:len(words) - width + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _shifted(coordinates: int) -> np.ndarray:
    """Row i holds the second permutation's values from place i on."""
    values = np.random.default_rng(17).permutation(CIRCLE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest shifted value for each coordinate."""
    places = (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)
    smallest = np.full(coordinates, CIRCLE, np.int32)
    for start in range(0, len(places), 2048):
        np.minimum(smallest, _shifted(coordinates)[places[start:start + 2048]].min(axis=0), out=smallest)
    return smallest


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.reshape(bands, -1).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct hashes."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: n_shingles, a digest of its set, band keys and the low byte of each coordinate."""
    bands, band_rows = band_shape(percent)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in frames:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, width)
                if len(found):
                    coordinates = signature(found, bands * band_rows)
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(coordinates, bands),
                                 coordinates.astype(np.uint8).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return map_frames(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    first = sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b"))
    return pairs.join(first, "a").join(second, "b").where(check("of_a", "of_b")).select("a", "b")


def links_across(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, block: int = 500) -> DataFrame:
    """Links (a, b) between different components of ``members`` (band, node, component).

    In a band, nodes outside its largest component are compared with all
    others, block by block.  Sketches rule out most pairs, full sets decide,
    and pairs that other links already connect are skipped.
    """
    per_component = members.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("digest"))
    mixed = (per_component.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"),
                                               F.count(F.lit(1)).alias("parts"), F.sum("digest").alias("digest"))
             .where("parts > 1 and n > 2")
             # Bands with the same members need one look.
             .groupBy("digest", "n").agg(F.min(F.struct("band", "top")).alias("b"))
             .select("b.band", F.col("b.top.component").alias("top"), F.ceil(F.col("n") / block).cast("int").alias("blocks"),
                     F.ceil((F.col("n") - F.col("b.top.n")) / block).cast("int").alias("outer_blocks")))
    held = (members.join(written(mixed, "mixed-bands"), "band")
            .join(sets, "node").join(classes.select("node", "sketch"), "node"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    outside = held.where("component != top").select("band", "node", "component", "hashes", "sketch", F.lit(True).alias("outside"),
                                                    own("outer_blocks").alias("i"), every("blocks").alias("j"))
    inside = held.select("band", "node", "component", "hashes", "sketch", F.lit(False).alias("outside"),
                         every("outer_blocks").alias("i"), own("blocks").alias("j"))
    coordinates = math.prod(band_shape(percent))
    # Six standard deviations below the equal bytes expected at the threshold.
    share = percent / 100
    least = coordinates * share - 6 * (coordinates * share * (1 - share)) ** 0.5

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, others = rows[rows["outside"]], rows[~rows["outside"]]
        joined = {c: c for c in rows["component"]}

        def root(c):
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        found = []
        if len(asked) and len(others):
            sketches = np.stack([np.frombuffer(s, np.uint8) for s in others["sketch"]])
            sets_of = [np.frombuffer(h, np.uint64) for h in others["hashes"]]
            nodes, components = others["node"].tolist(), others["component"].tolist()
            for node, component, hashes, sketch in zip(asked["node"], asked["component"], asked["hashes"], asked["sketch"]):
                own_set = np.frombuffer(hashes, np.uint64)
                for at in np.flatnonzero((sketches == np.frombuffer(sketch, np.uint8)).sum(axis=1) >= least):
                    if root(component) != root(components[at]) and similar(own_set, sets_of[at], percent):
                        joined[root(component)] = root(components[at])
                        found.append((node, nodes[at]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return outside.union(inside).groupBy("band", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents whose sets of ``width``-word shingles are similar to ``percent``
    or more are linked; a component's document with the smallest id is kept.
    Equal sets are compared once.  Texts without words are linked with nothing
    and kept.  Rows that share an id count as copies of each other where their
    sets are equal, and all of them are kept if one is.  A row without an id
    belongs to the documents with the same set and is kept if none has an id.
    Other columns are not read.  An empty table gives an empty result.
    """
    signed = written(signatures(docs, width, percent), "signatures")
    classes = written(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.min(F.struct("bands", "sketch")).alias("s")).select("digest", "node", "s.*"), "classes")
    bands = classes.select("node", F.explode("bands").alias("band"))
    heads = written(bands.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last"))
                    .where("head < last").select("band", "head"), "band-heads")
    members = written(bands.join(heads, "band"), "band-members")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "hashes": [shingles(t, width).tobytes() for t in batch["text"]]})

    nodes = written(members.select(F.col("node").alias("doc_id")).distinct(), "band-nodes")
    sets = written(map_frames(docs.select("doc_id", "text").join(nodes, "doc_id"), sets_of, "node long, hashes binary")
                   .groupBy("node").agg(F.max("hashes").alias("hashes")), "shingle-sets")
    stars = written(verified(members.where("node > head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct(),
                             sets, percent), "star-links")
    labels = written(connected_components(stars), "labels")
    labelled = written(members.join(labels, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")), "labelled-members")
    more = written(links_across(labelled, classes, sets, percent), "cross-links")
    if not more.isEmpty():
        labels = written(connected_components(
            labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)), "labels")
    components = (classes.join(labels, "node", "left")
                  .select("digest", F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles", "digest").join(written(components, "components"), "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
