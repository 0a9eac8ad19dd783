"""SimHash fingerprints and search within a Hamming radius.

Every term of a text votes with its weight on each bit of the fingerprint, so
texts that share most of their terms get nearly equal bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_frames, ordered_parts, read_table, shuffle_parts, utf8_bytes, written

BITS = 64


def simhash(text: str | None) -> int:
    """64 bits.  Terms are pairs of neighbouring words (a single word by itself),
    each weighing 1 plus the logarithm of its count; no words give 0."""
    words = utf8_bytes(text).split()
    if not words:
        return 0
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 1:
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:]
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(32)
    terms, counts = np.unique(hashed, return_counts=True)
    weights = 1 + np.log(counts)
    bits = np.unpackbits(terms.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = weights @ bits > weights.sum() / 2
    return int.from_bytes(np.packbits(votes).tobytes(), "big")


def likeness(a: int, b: int) -> float:
    """The share of equal bits."""
    return 1 - (a ^ b).bit_count() / BITS


def shown(value: int) -> str:
    return f"{value:016x}"


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the text with a replaced second half, and their likeness.

    The half comes from the start of the next document in order of doc_id; the
    last document takes the first one's.  Texts are moved once: documents are
    dealt out by range of doc_id, and each range's first document also goes to
    the range before.  A null text counts as empty.  Rows that share a doc_id
    follow each other in the order of their texts.  An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    numbered, parts = ordered_parts(docs, "doc_id", "part", shuffle_parts(spark))
    starts = {r["part"]: r["first"] for r in
              numbered.groupBy("part").agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(starts)
    # A row for each part: where its first document also has to go.
    also = spark.createDataFrame([(order[i - 1], starts[part], part) for i, part in enumerate(order)] or [(0, 0, -1)],
                                 "before int, first_id long, of_part int")
    guests = (numbered.join(F.broadcast(also), (F.col("part") == F.col("of_part")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select("doc_id", "text", F.col("before").alias("part"), F.lit(True).alias("guest")))
    dealt = (numbered.select("doc_id", "text", "part", F.lit(False).alias("guest")).union(guests)
             .repartitionById(parts, "part").sortWithinPartitions("part", "guest", "doc_id", "text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # (doc_id, text, fingerprint, part) that waits for its next text
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in batch.itertuples(index=False):
                own = simhash(text)
                if last is not None and last[3] == part:
                    rows.append(edited(*last[:3], text, own))
                last = None if guest else (doc_id, text, own, part)
            yield pd.DataFrame(rows, columns=list(RESULT))

    def edited(doc_id, text, own, following, theirs):
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        of_changed = simhash(changed)
        return (doc_id, len(text), hashlib.sha256(utf8_bytes(changed)).hexdigest(), shown(own), shown(of_changed),
                likeness(own, of_changed), likeness(own, theirs))

    return map_frames(dealt, compare, ", ".join(f"{k} {v}" for k, v in RESULT.items()))


RESULT = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
          "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs (query, fingerprint, distance) of distinct values at most ``radius`` bits apart.

    Both tables have a hexadecimal ``fingerprint`` column.  The bits are cut
    into ``blocks``; two values within the radius agree on at least
    ``blocks - radius`` of them.  For every choice of so many blocks, one
    table with these bits in front finds the values that agree there, so no
    pair is missed.  Nulls match nothing.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        value = F.conv("fingerprint", 16, -10).cast("long")
        return (df.where("fingerprint is not null").select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), value.alias(f"{name}_bits"),
                        F.posexplode(F.array(*[F.lit(m).bitwiseAND(value) for m in signed])).alias("table", "front")))

    distance = F.bit_count(F.col("query_bits").bitwiseXOR(F.col("found_bits")))
    return (tables(queries, "query").join(tables(fingerprints, "found"), ["table", "front"])
            .where(distance <= radius).select("query", F.col("found").alias("fingerprint"), distance.alias("distance"))
            .distinct())


def document_fingerprints(spark: SparkSession, folder: str, radius: int = 3) -> DataFrame:
    """Fingerprints of all documents and how well they tell edited from other texts.

    Every hundredth document also gets ``n_near``: how many documents, itself
    included, have a fingerprint within ``radius`` bits.
    """
    found = written(fingerprint_with_edits(read_table(spark, folder, "documents")), "fingerprints")
    asked = found.where("doc_id % 100 = 0").select("fingerprint").distinct()
    sizes = found.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    near = (within_radius(found, asked, radius).join(sizes, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near")))
    return found.join(near, "fingerprint", "left").select(
        *RESULT, F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near"))
