"""Shard assignment on a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring of hash values.  A row belongs to
the next virtual node clockwise; where that node's shard is full, the row goes
on clockwise to the next shard with room.  Capacities add up to the number of
rows, so shard counts differ by at most one, while most rows stay where the
plain ring puts them.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from .tables import read_table

RING_BITS = 52


def ring(shards: int, virtual_nodes: int, seed: int = 7) -> tuple[list[int], list[int]]:
    """Positions of all virtual nodes in ring order, and their shards.

    A shard's nodes depend on its number alone, so a new shard leaves the
    others' nodes where they are.
    """
    placed = sorted((int(at), shard) for shard in range(shards)
                    for at in np.random.default_rng([seed, shard]).integers(
                        0, 1 << RING_BITS, virtual_nodes))
    return [at for at, _ in placed], [shard for _, shard in placed]


def place_arcs(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spread arc loads over shards: (arc, first rank, end rank, shard, first slot).

    ``counts`` are the rows before each virtual node.  Rows are first offered
    to their own node's shard, then what is left of every arc to the next node
    clockwise, and so on; each row finds room within one turn.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slot = [0] * shards
    placed = []
    waiting = [(arc, 0) for arc, count in enumerate(counts) if count]
    for step in range(len(owners)):
        left = []
        for arc, first in waiting:
            shard = owners[(arc + step) % len(owners)]
            taken = min(room[shard], counts[arc] - first)
            if taken:
                placed.append((arc, first, first + taken, shard, slot[shard]))
                room[shard] -= taken
                slot[shard] += taken
            if first + taken < counts[arc]:
                left.append((arc, first + taken))
        waiting = left
        if not waiting:
            break
    return placed


def assign_shards(rows: DataFrame, key: list[str], shards: int, virtual_nodes: int = 64,
                  cells: int = 4096) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in its shard) to ``rows``.

    ``key`` columns place a row on the ring and order rows that share a
    position, so they should tell rows apart; rows equal in all of them are
    interchangeable.  Nulls are values like others.  The driver holds one count
    for each virtual node and each of the ``cells`` equal parts of the ring,
    however many rows there are.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    nodes, owners = ring(shards, virtual_nodes)
    edges = sorted({*nodes, *((1 << RING_BITS) * i // cells for i in range(1, cells))})
    splits = [float("-inf"), *map(float, edges), float("inf")]
    position = F.shiftrightunsigned(F.xxhash64(F.lit(RING_BITS), *key), 64 - RING_BITS)
    placed = Bucketizer(splits=splits, inputCol="ring_position", outputCol="ring_cell").transform(
        rows.withColumn("ring_position", position.cast("double")))
    found = {int(r[0]): r[1] for r in placed.groupBy("ring_cell").count().collect()}

    arc_of = [bisect_left(nodes, edge) for edge in edges] + [len(nodes)]
    counts, cell_start = [0] * len(nodes), []
    for cell, arc in enumerate(arc_of):
        arc %= len(nodes)  # past the last node the ring begins again
        cell_start.append((arc, counts[arc]))
        counts[arc] += found.get(cell, 0)
    runs: dict[int, list] = {}
    for arc, first, end, shard, slot in place_arcs(counts, owners, shards):
        runs.setdefault(arc, []).append((first, end, shard, slot))
    pieces = []  # rank range within each cell, with its shard and the slot of rank 0
    for cell, (arc, start) in enumerate(cell_start):
        stop = start + found.get(cell, 0)
        pieces += [(float(cell), max(first, start) - start, min(end, stop) - start, shard, slot - first + start)
                   for first, end, shard, slot in runs.get(arc, []) if first < stop and end > start]
    table = spark.createDataFrame(
        pd.DataFrame(pieces, columns=["of_cell", "rank_from", "rank_to", "shard", "slot_from"]),
        "of_cell double, rank_from long, rank_to long, shard int, slot_from long")
    ranked = placed.selectExpr(
        "*", "row_number() over (partition by ring_cell order by ring_position, "
        + ", ".join(f"`{c}`" for c in key) + ") - 1 as cell_rank")
    # At most one row for each cell, node and shard change: safe to broadcast.
    return (ranked.join(F.broadcast(table), (F.col("ring_cell") == F.col("of_cell"))
                        & (F.col("cell_rank") >= F.col("rank_from"))
                        & (F.col("cell_rank") < F.col("rank_to")))
            .withColumn("slot", F.col("slot_from") + F.col("cell_rank"))
            .drop("ring_position", "ring_cell", "cell_rank", "of_cell", "rank_from", "rank_to", "slot_from"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, for writing balanced training shards.

    ``size`` is the text's UTF-8 length plus eight bytes for the id; a null
    text has no bytes.  Documents per shard differ by at most one.
    """
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(sized, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
