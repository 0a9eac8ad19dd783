"""Ranking rows by a distributed radix sort.

The key columns are read as a row of digits, and rows are dealt out by one
digit at a time, least significant first.  In every pass a block counts its
digits, sums over all blocks say where each block's rows of a digit begin, and
a stable counting sort gives every row its new place.  Blocks are equal ranges
of places, so neither equal keys nor large values make one task longer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import shuffle_parts, written

DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20


def key_digits(rows: DataFrame, keys: Sequence[str], most_bits: int = DIGIT_BITS) -> tuple[int, list[Column]]:
    """The number of ``rows``, and their keys' digits, the least significant first.

    A key takes the bits that its range needs; one more digit puts nulls last.
    """
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[f(F.col(k)).alias(f"{name}_{at}") for at, k in enumerate(keys)
                                                       for name, f in (("low", F.min), ("high", F.max), ("known", F.count))]).first()
    digits: list[Column] = []
    for at, key in reversed(list(enumerate(keys))):
        low, high = found[f"low_{at}"], found[f"high_{at}"]
        if low is not None:
            wide = high - low >= 1 << 63
            value = F.col(key).bitwiseXOR(F.lit(-1 << 63)) if wide else F.col(key) - F.lit(low)
            bits = 64 if wide else (high - low).bit_length()
            passes = math.ceil(bits / most_bits)
            size = math.ceil(bits / max(passes, 1))
            digits += [F.coalesce(F.shiftrightunsigned(value, size * i).bitwiseAND(F.lit((1 << size) - 1)), F.lit(0)).cast("int")
                       for i in range(passes)]
        if low is not None and found[f"known_{at}"] < found["rows"]:
            digits.append(F.col(key).isNull().cast("int"))
    return found["rows"], digits


def radix_ranked(rows: DataFrame, keys: Sequence[str], name: str, most_bits: int = DIGIT_BITS) -> DataFrame:
    """``rows`` with their rank, from 1 on, in ascending order of ``keys`` (long columns, nulls last).

    Rows equal in all keys follow each other in any order.  ``name`` replaces
    an own column of that name.  An empty table gives an empty result.
    """
    rows = rows.drop(name)
    total, digits = key_digits(rows, keys, most_bits)
    blocks = max(shuffle_parts(rows.sparkSession), math.ceil(total / BLOCK_ROWS))
    block_rows = max(math.ceil(total / blocks), 1)
    columns = rows.columns
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in rows.dtypes), f"`{name}` long"])
    # Before the first pass rows have no places; any even spread over blocks will do.
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks))
    # One digit at least, so that every row gets a place.
    for digit in digits or [F.lit(0)]:
        dealt = rows.select("*", block.cast("int").alias("radix_block"), digit.alias("radix_digit"))
        counts = written(dealt.groupBy("radix_digit", "radix_block").agg(F.count(F.lit(1)).alias("n")), "digit-counts")
        # At most 2**most_bits sums reach the driver.
        sums = counts.groupBy("radix_digit").agg(F.sum("n").alias("n")).orderBy("radix_digit").toPandas()
        starts = dict(zip(sums["radix_digit"].tolist(), (sums["n"].cumsum() - sums["n"]).tolist()))
        earlier = Window.partitionBy("radix_digit").orderBy("radix_block")
        offsets = counts.select("radix_block", "radix_digit", (F.sum("n").over(earlier) - F.col("n")).alias("offset"))

        def place(block_of: pa.Table, begins: pa.Table) -> pa.Table:
            if name in block_of.column_names:
                block_of = block_of.sort_by(name)
            own = block_of["radix_digit"].to_numpy()
            order = np.argsort(own, kind="stable")
            found, first, counted = np.unique(own[order], return_index=True, return_counts=True)
            begin = dict(zip(begins["radix_digit"].to_pylist(), begins["offset"].to_pylist()))
            from_here = np.array([starts[digit] + begin[digit] for digit in found.tolist()], np.int64) - first
            places = np.empty(len(own), np.int64)
            places[order] = np.arange(len(own)) + np.repeat(from_here, counted)
            return block_of.select(columns).append_column(name, pa.array(places))

        rows = written(dealt.groupBy("radix_block").cogroup(offsets.groupBy("radix_block")).applyInArrow(place, schema), "radix-pass")
        block = F.floor(F.col(name) / block_rows)
    return rows.withColumn(name, F.col(name) + 1)
