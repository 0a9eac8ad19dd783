"""Packing documents into training sequences along a space-filling curve.

Documents with similar words get near places on a Hilbert curve.  Laid end to
end in that order and cut into sequences of equal length, neighbours in a
sequence are alike and only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import map_frames, ordered_parts, read_table, shuffle_parts, written
from .tokens import LOWER_WORDS, tokenizer_file, word_tokenizer

DIMENSIONS = 3
DEPTH = 12
FEATURES = 1024
END = 1


def hilbert_keys(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Places of grid ``points`` (rows of whole numbers below 2**depth) on the Hilbert curve.

    From the coarsest bit down, each cell's corner order is mirrored and
    swapped as the curve turns; the turned coordinates' bits, interleaved and
    decoded from Gray code, are the place.
    """
    axes = points.astype(np.int64).T.copy()
    dimensions = len(axes)
    for level in range(depth - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    gray = np.zeros(axes.shape[1], np.int64)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level & 1)
    step = 1
    while step < depth * dimensions:
        gray ^= gray >> step
        step *= 2
    return gray


def curve_places(token_ids: list[np.ndarray], seed: int = 5) -> np.ndarray:
    """A place for every document, from the hashed counts of its tokens."""
    axes = np.random.default_rng(seed).normal(size=(FEATURES, DIMENSIONS))
    points = np.zeros((len(token_ids), DIMENSIONS))
    for row, ids in enumerate(token_ids):
        counts = np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22), minlength=FEATURES)
        weights = np.sqrt(counts)
        points[row] = weights @ axes / max(np.sqrt(counts.sum()), 1)
    share = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys((share * ((1 << DEPTH) - 1)).astype(np.int64))


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """One row for every piece of a document in a sequence of ``length`` tokens.

    A document's tokens end with the id 1.  Null and empty texts have that one
    alone.  Documents at the same place, such as copies, follow in an order
    drawn from their ids, so a large group of copies spreads over tasks; rows
    that share an id are packed one by one.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            ids = [np.append(np.frombuffer(found, "<u2"), np.uint16(END)) for found in tokenizer.encode(batch["text"].tolist())]
            mixed = np.array([xxhash.xxh3_64_intdigest(repr(d).encode()) & 0xFFFF for d in batch["doc_id"].tolist()], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "place": curve_places(ids) << 16 | mixed,
                                "n_tokens": [len(found) for found in ids], "ids": [found.tobytes() for found in ids]})

    encoded = written(map_frames(docs.select("doc_id", "text"), tokenize, "doc_id long, place long, n_tokens long, ids binary",
                                 frame_bytes=4 << 20), "packing-tokens")
    numbered, parts = ordered_parts(encoded, "place", "part", shuffle_parts(spark))
    starts, total = {}, 0
    for row in sorted(numbered.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect(), key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["n"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, current = 0, None
        for batch in batches:
            pieces = []
            for doc_id, part, ids in zip(batch["doc_id"], batch["part"], batch["ids"]):
                if part != current:
                    at, current = starts[part], part
                ids = np.frombuffer(ids, "<u2").astype("<u4")
                done = 0
                while done < len(ids):
                    size = min(len(ids) - done, length - at % length)
                    pieces.append((doc_id, done, size, zlib.crc32(ids[done:done + size].tobytes()), len(ids),
                                   at // length, at % length))
                    done, at = done + size, at + size
            yield pd.DataFrame(pieces, columns=PIECE)

    return map_frames(numbered.select("doc_id", "part", "place", "ids").repartitionById(parts, "part")
                      .sortWithinPartitions("part", "place", "doc_id", "ids").select("doc_id", "part", "ids"),
                      cut, ", ".join(f"{name} long" for name in PIECE))


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file(LOWER_WORDS))
