"""Token-id files: a corpus as coded blocks of ids in order of doc_id.

A dataset is a folder of Parquet files with one row for each block: ``part``
and ``block`` order the rows, ``ids`` holds the coded ids, and ``docs`` lists
the documents that start in the block with their numbers of ids.  A row without
ids comes before the blocks that were coded together; it holds how often each
id occurs in them, which the coder needs.  Spark writes
and commits the files, so the folder may lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import work_dir

from .idcoder import decode_blocks, encode_blocks, id_shares
from .tables import map_frames, ordered_parts, read_table, shuffle_parts
from .tokens import BYTE_LEVEL, tokenizer_file, word_tokenizer

END = 2
#: Ids in a block, and blocks that are coded together.  More and shorter blocks are faster.
BLOCK, BLOCKS_AT_ONCE = 1024, 4096
BLOCK_ROW = "part int, block long, n_ids long, ids binary, docs array<struct<doc_id:long,n_tokens:long>>"


def write_ids(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every whole text, end it with id 2 and write all ids to ``path``.

    A null text counts as empty.  Rows that share a doc_id follow each other in
    the order of their texts; null ids come first.  An empty table gives a
    folder without rows.
    """
    numbered, parts = ordered_parts(docs.select("doc_id", "text"), "doc_id", "part", shuffle_parts(docs.sparkSession))
    dealt = numbered.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "text")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        part, block, waiting, starts = None, 0, [], []

        def coded(ids: np.ndarray) -> pd.DataFrame:
            """Rows for ``ids``, with the documents of ``starts`` that begin in them."""
            shares = id_shares(np.bincount(ids, minlength=1 << 16))
            blocks = encode_blocks(ids, shares, BLOCK)
            begun: list[list] = [[] for _ in blocks]
            for at, doc_id, count in starts:
                begun[at // BLOCK].append({"doc_id": doc_id, "n_tokens": count})
            return pd.DataFrame({"part": part, "block": range(block, block + len(blocks) + 1),
                                 "n_ids": [0] + [min(BLOCK, len(ids) - at) for at in range(0, len(ids), BLOCK)],
                                 "ids": [zlib.compress(shares.astype("<u4").tobytes()), *blocks], "docs": [[], *begun]})

        length = 0
        for batch in batches:
            for doc_id, of_part, ids in zip(batch["doc_id"], batch["part"], tokenizer.encode(batch["text"].tolist())):
                full = length >= BLOCKS_AT_ONCE * BLOCK
                if part is not None and (of_part != part or full):
                    ids_now = np.concatenate(waiting)
                    # Within a part, an unfinished block waits for more ids.
                    cut = len(ids_now) if of_part != part else len(ids_now) // BLOCK * BLOCK
                    later = [s for s in starts if s[0] >= cut]
                    starts = [s for s in starts if s[0] < cut]
                    yield coded(ids_now[:cut])
                    block = 0 if of_part != part else block + cut // BLOCK + 1
                    waiting, length = [ids_now[cut:]], len(ids_now) - cut
                    starts = [(s[0] - cut, *s[1:]) for s in later]
                part = of_part
                found = np.append(np.frombuffer(ids, "<u2"), np.uint16(END))
                starts.append((length, None if doc_id is pd.NA else doc_id, len(found)))
                waiting.append(found)
                length += len(found)
        if length:
            yield coded(np.concatenate(waiting))

    map_frames(dealt, encode, BLOCK_ROW, frame_bytes=4 << 20).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a dataset: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum covers the document's ids as little-endian 32-bit integers.
    A damaged block fails the read.
    """
    blocks = spark.read.schema(BLOCK_ROW).parquet(path)
    starts, total = {}, 0
    for row in sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect(), key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at, crc, left, open_docs, shares = None, 0, 0, 0, [], None
        for batch in batches:
            tables = np.flatnonzero(batch["n_ids"] == 0).tolist()
            for first, end in zip([0, *tables], [*tables, len(batch)]):
                some, rows = batch.iloc[first:end], []
                if first in tables and len(some):
                    shares = np.frombuffer(zlib.decompress(some["ids"].iloc[0]), "<u4").astype(np.int64)
                    some = some.iloc[1:]
                for of_part, ids, docs in zip(some["part"], decode_blocks(some["ids"].tolist(), shares), some["docs"]):
                    if of_part != part:
                        part, at = of_part, starts[of_part]
                    open_docs += [(doc["doc_id"], doc["n_tokens"]) for doc in docs]
                    ids, used = ids.astype("<u4"), 0
                    while used < len(ids):
                        left = left or open_docs[0][1]
                        size = min(left, len(ids) - used)
                        crc = zlib.crc32(ids[used:used + size].tobytes(), crc)
                        used, left = used + size, left - size
                        if not left:
                            doc_id, count = open_docs.pop(0)
                            rows.append((doc_id, at, count, crc))
                            at, crc = at + count, 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_frames(blocks.repartitionById(max(starts, default=0) + 1, "part").sortWithinPartitions("part", "block"),
                      decode, "doc_id long, start long, n_tokens long, ids_crc32 long", frame_bytes=64 << 20)


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    path = work_dir(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_LEVEL))
    return read_ids(spark, path)
