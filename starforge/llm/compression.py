"""Compressing vectors to short codes by product quantization, in exact whole numbers.

Components become integers, and a vector is cut into parts.  Every part is
replaced by the number of the nearest entry in its position's codebook, and
the codebooks move to the means of what they attract.  Distances come from
matrix products of doubles that cannot round: integers are split into limbs so
small that a sum of products stays below 2**53, and the products are put
together again as 64-bit integers.  Equal input gives equal codes everywhere.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import join_counted, read_table, written

#: Rows compared with a codebook at once.
ROWS = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as sum of limbs[i] * 2**(bits * i), each limb a double below 2**bits in size."""
    found = []
    while values.size and max(-int(values.min()), int(values.max())) >= 1 << bits:
        found.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for 64-bit integers; the results must fit 64 bits."""
    bits = (53 - math.ceil(math.log2(max(a.shape[1], 2)))) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    b_limbs = limbs(b, bits)
    for i, high in enumerate(limbs(a, bits)):
        for j, low in enumerate(b_limbs):
            total += (high @ low.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest row of ``book`` for each row of ``parts``, and the squared distance."""
    sizes = (book * book).sum(axis=1)
    at, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), ROWS):
        some = parts[start:start + ROWS]
        further = sizes - 2 * exact_products(some, book)
        best = further.argmin(axis=1)
        at[start:start + ROWS] = best
        distance[start:start + ROWS] = further[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return at, distance


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` whose ``vector`` has only finite components, each x replaced by floor(scale * x).

    Null and empty vectors go, too.
    """
    schema = ", ".join(f"`{name}` {'array<long>' if name == vector else kind}" for name, kind in rows.dtypes)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(vector)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            broken = np.zeros(len(sizes), bool)
            broken[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)]] = True
            values = np.where(np.isfinite(values), np.floor(values * scale), 0)
            if np.abs(values).max(initial=0) >= 2.0 ** 62:
                raise ValueError(f"a component of {vector} is too large for exact distances")
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.astype(np.int64))
            columns = [lists if name == vector else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(~broken))

    return rows.where(F.size(vector) > 0).mapInArrow(convert, schema)


def moved_books(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Every entry of ``books`` at the floored mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(vector), parts * width)
            for part in range(parts):
                own = rows[:, part * width:(part + 1) * width]
                np.add.at(sums[part], nearest(own, books[part])[0], np.hstack([own, np.ones((len(own), 1), np.int64)]))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells]})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    found = (vectors.select(vector).mapInArrow(add_up, "cell long, total long")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    sums[found["cell"].to_numpy(int)] = found["total"]
    sums = sums.reshape(parts, entries, width + 1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` (two hex digits for each part) and ``error``, and the codebooks.

    The codebooks, an array (part, entry, position), start as the parts of the
    ``entries`` vectors with the smallest keys (nulls last, then by vector) and
    move ``rounds`` times.  ``error`` is the squared distance between vector
    and code.  Rows whose vector is null, empty or has a null or non-finite
    component are left out; repeated rows are coded alike.  All other vectors
    need the same length, a multiple of ``parts``; ValueError tells of others
    and of components too large for 64-bit distances.  Other columns stay, but
    for own ones named ``code`` or ``error``, which are replaced.  An empty
    table gives an empty result and codebooks without entries.
    """
    rows = rows.drop("code", "error")
    kept = written(whole_vectors(rows, vector, scale), "whole-vectors")
    first = [row[0] for row in kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()]
    lengths = kept.agg(F.min(F.size(vector)), F.max(F.size(vector)),
                       F.max(F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector))))).first()
    if not first:
        return kept.drop(vector).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors of {lengths[0]} to {lengths[1]} components cannot be cut into {parts} equal parts")
    if 4 * lengths[0] * lengths[2] ** 2 >= 1 << 63:
        raise ValueError(f"a component of {vector} is too large for exact distances")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = moved_books(kept, vector, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = books.shape[2]
        for batch in batches:
            values = _matrix(batch.column(vector), parts * width)
            found = [nearest(values[:, part * width:(part + 1) * width], books[part]) for part in range(parts)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            others = [name for name in batch.schema.names if name != vector]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], [*others, "code", "error"])

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in kept.dtypes if name != vector), "code string, error long"])
    return kept.mapInArrow(encode, schema), books


def with_group_sum(rows: DataFrame, group: str, value: str, name: str, share: int = 1000) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with the same ``group``, nulls together."""
    sums = written(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias(name)), "group-sums")
    return join_counted(rows, sums, group, share)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors for each vector and label."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return with_group_sum(written(coded, "vector-codes"), "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
