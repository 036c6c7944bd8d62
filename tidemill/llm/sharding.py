"""Reproducible shuffle of a table into shards, computed from row numbers.

Rows are numbered from 0 in the order of their id and text.  A keyed Feistel
network permutes the row numbers, and the permuted number alone gives the shard
and the slot within it.  Nothing about the shuffle has to be stored: the place
of any row, and the row at any place, follow from the seed and the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.llm.words import mix
from tidemill.tables import read_table

ROUNDS = 6
SHARDS = 8


class Permutation:
    """A keyed bijection of 0..n-1 onto itself.

    The Feistel network works on numbers of an even count of bits, at least as
    many as n needs; a result of n or more is permuted again until it lies
    below n (cycle walking), which keeps the whole a bijection.
    """

    def __init__(self, n: int, seed: int):
        self.n = n
        self.half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        self.low = np.uint64((1 << self.half) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(2**32 - 5))

    def _rounds(self, x: np.ndarray, forward: bool) -> np.ndarray:
        left, right = x >> np.uint64(self.half), x & self.low
        for key in self.keys if forward else self.keys[::-1]:
            if forward:
                left, right = right, left ^ (mix(right + key) & self.low)
            else:
                left, right = right ^ (mix(left + key) & self.low), left
        return (left << np.uint64(self.half)) | right

    def _walk(self, numbers: np.ndarray, forward: bool) -> np.ndarray:
        x = self._rounds(np.asarray(numbers).astype(np.uint64), forward)
        out = np.flatnonzero(x >= self.n)
        while len(out):
            x[out] = self._rounds(x[out], forward)
            out = out[x[out] >= self.n]
        return x.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        return self._walk(rows, True)

    def row(self, places: np.ndarray) -> np.ndarray:
        return self._walk(places, False)


def number_rows(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Add gapless numbers from 0 in the given order, without sorting in one task.

    The rows are range-partitioned, sorted within partitions and written with
    their partition and position; the partitions' row counts then turn a position
    into a global number.  A random last key lets rows that are equal in all of
    ``order`` spread over partitions.
    """
    tie = F.rand(17)
    ordered = df.repartitionByRange(*order, tie).sortWithinPartitions(*order)
    placed = keep(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "numbered",
    )
    sizes = placed.groupBy("_part").count().orderBy("_part").collect()
    starts, total = [], 0
    for part, count in sizes:
        starts.append((part, total))
        total += count
    offsets = df.sparkSession.createDataFrame(starts, "_part int, _start long")
    return placed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


def shard_rows(
    docs: DataFrame, shards: int = SHARDS, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
    shard_name: str = "shard", slot_name: str = "slot",
) -> DataFrame:
    """The input rows with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The same rows, seed and shard count
    give the same places however the table is split into files.  Null ids come
    first in the numbering; rows that are equal in every column may swap places.
    Existing columns named like the new ones are replaced.
    """
    docs = docs.drop(shard_name, slot_name)
    marker = "_row_number"
    rest = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = number_rows(docs, [F.col(id_col), F.xxhash64(text_col), rest], marker)
    n = numbered.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(Permutation(n, seed).place(rows.to_numpy()))

    placed = numbered.withColumn(marker, place(marker))
    return placed.withColumns(
        {shard_name: (F.col(marker) % shards).cast("int"), slot_name: F.floor(F.col(marker) / shards).cast("long")}
    ).drop(marker)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document in a shuffle over eight shards.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    # the digest stands in for the text, so whole texts are not shuffled
    narrow = docs.select("doc_id", F.concat_ws(":", "size", "text_crc32", F.xxhash64("text")).alias("text"), "size", "text_crc32")
    return shard_rows(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
