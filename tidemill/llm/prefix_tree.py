"""The tree of common conversation beginnings.

Every distinct beginning of a conversation (its first ``d`` turns) is a node at
depth ``d``.  Nodes that several conversations share show how much of them need
be stored, or read by a model, only once.

A beginning is known by a digest, the exclusive or of its turns' hashes, each
taken with its place.  A count-min sketch of all digests goes to every task: an
estimate of one proves that a beginning belongs to a single conversation, and so
do all longer ones of it.  These tails become nodes where they are.  Only the
beginnings before them, which may be shared, are grouped by their digest.

Sums over a subtree need no walk through the tree.  The smallest member of a node
is also the smallest of every node below it that it belongs to, so one number for
each conversation, the depth from which on it is the smallest, tells what
it adds to each of its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.store import keep

#: The sketch has two rows of so many cells for each beginning, but at most ``MOST_CELLS`` (in bytes); beyond that it proves less.
CELLS_EACH, MOST_CELLS = 8, 1 << 25
#: Cells that travel together when the tasks' sketches are added up.
CHUNK = 1 << 14
#: Turns of a conversation whose digests one task works out in a row.
SEGMENT = 4096
#: Characters of member ids that are hashed at once.
PIECE = 1 << 20

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame, id_col: str, order: list[str], kept: list[Column], name: str = "place") -> DataFrame:
    """The columns ``kept`` and each row's place, from 1, among the rows of its id in the given order (nulls first).

    Rows are dealt out by ranges of id and order, so one long conversation is spread over tasks.
    """
    keys = [F.col(f"`{c}`") for c in (id_col, *order)]
    ordered = turns.repartitionByRange(*keys, F.rand(17)).sortWithinPartitions(*keys)
    spot = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = keep(ordered.select(*kept, keys[0].alias("_id"), F.spark_partition_id().alias("_part"), spot.alias("_at")), "turns")
    # one row for every task that a conversation is spread over
    spans = placed.groupBy("_id", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    spans = spans.select(F.col("_id").alias("_own"), F.col("_part").alias("_span"), shift.alias("_shift"))
    found = placed.join(spans, F.col("_id").eqNullSafe(F.col("_own")) & (F.col("_part") == F.col("_span")))
    return found.withColumn(name, F.col("_at") + F.col("_shift")).drop("_id", "_part", "_at", "_own", "_span", "_shift")


def _beginnings(turns: DataFrame, order: list[str]) -> DataFrame:
    """``id, place, z1, z2, chars, upto``: the digest of the beginning that ends with each turn, and the characters in the turn and up to it."""
    said = [F.xxhash64(F.lit(seed), "role", "text").alias(f"h{seed}") for seed in (1, 2)]
    placed = numbered_turns(turns, "id", order, [F.col("id"), *said, F.char_length("text").cast("long").alias("chars")])
    turn = placed.select(
        "id", "place", "chars", F.floor((F.col("place") - 1) / SEGMENT).alias("segment"), *[F.xxhash64("place", f"h{i}").alias(f"z{i}") for i in (1, 2)]
    )
    within = Window.partitionBy("id", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    totals = turn.groupBy("id", "segment").agg(F.bit_xor("z1").alias("b1"), F.bit_xor("z2").alias("b2"), F.sum("chars").alias("b"))
    before = Window.partitionBy("id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("id", "segment", *[F.coalesce(f(c).over(before), F.lit(0)).alias(c) for f, c in ((F.bit_xor, "b1"), (F.bit_xor, "b2"), (F.sum, "b"))])
    running = turn.select(
        "id", "segment", "place", "chars", F.bit_xor("z1").over(within).alias("z1"), F.bit_xor("z2").over(within).alias("z2"), F.sum("chars").over(within).alias("upto")
    )
    return running.join(totals, ["id", "segment"]).select(
        "id", "place", F.col("z1").bitwiseXOR(F.col("b1")).alias("z1"), F.col("z2").bitwiseXOR(F.col("b2")).alias("z2"), "chars", (F.col("upto") + F.col("b")).alias("upto")
    )


def count_min_sketch(digests: DataFrame, rows: int) -> np.ndarray:
    """Two rows of cells, which count digests up to two; ``digests`` has the columns ``z1`` and ``z2``, each used for one row of cells."""
    cells = min(MOST_CELLS, max(CHUNK, 1 << (CELLS_EACH * rows).bit_length()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for own, name in zip(counts, ("z1", "z2")):
                at, times = np.unique(batch.column(name).to_numpy() & (cells - 1), return_counts=True)
                own[at] = np.minimum(own[at] + times, 2)
        yield from _chunks({i: c for i, c in enumerate(counts.reshape(-1, CHUNK)) if c.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                total[i] = np.minimum(total.get(i, 0) + np.frombuffer(packed.as_py(), np.uint8), 2).astype(np.uint8)
        yield from _chunks(total)

    schema, out = "chunk int, counts binary", np.zeros((2 * cells // CHUNK, CHUNK), np.uint8)
    merged = digests.select("z1", "z2").mapInArrow(add, schema).repartition("chunk").mapInArrow(merge, schema)
    for row in merged.toLocalIterator():  # two rows of at most MOST_CELLS bytes
        out[row.chunk] = np.frombuffer(row.counts, np.uint8)
    return out.reshape(2, cells)


def _chunks(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for i, counts in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["chunk", "counts"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted members, each node's in pieces of text."""
    for batch in batches:
        z1, z2, ids = (batch.column(c).to_numpy() for c in ("z1", "z2", "id"))
        new = np.flatnonzero(np.append(True, (z1[1:] != z1[:-1]) | (z2[1:] != z2[:-1]))) if len(ids) else np.zeros(0, int)
        starts = np.unique(np.concatenate([new, np.arange(0, len(ids), PIECE // 20)])).astype(int)
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(z1[starts]), pa.array(z2[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())], names=["z1", "z2", "first", "ids"])


def _sha256(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's pieces one after the other, so that no list of members is ever held as a whole."""
    row = lambda node, sha: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([sha.hexdigest()])], names=["z1", "z2", "ends"])
    node, sha = None, None
    for batch in batches:
        for z1, z2, ids in zip(*(batch.column(c).to_pylist() for c in ("z1", "z2", "ids"))):
            if node == (z1, z2):
                sha.update(b",")
            else:
                if node:
                    yield row(node, sha)
                node, sha = (z1, z2), hashlib.sha256()
            sha.update(ids.encode())
    if node:
        yield row(node, sha)


def _ends(members: DataFrame) -> DataFrame:
    keys = ["z1", "z2", "id"]
    pieces = members.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_joined_ids, "z1 long, z2 long, first long, ids string")
    return pieces.repartition("z1", "z2").sortWithinPartitions("z1", "z2", "first").mapInArrow(_sha256, "z1 long, z2 long, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one (depth 0) included.

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the smallest member of the beginning
    that is one turn shorter, ``n_convs`` the members, ``n_children`` the ways it goes on, ``n_leaves`` the nodes without children at
    or below it, ``saved_tokens`` the characters at or below it that need not be stored again, and ``ends_sha256`` the SHA-256
    of the ids, ascending and joined by commas, of the conversations that end here.

    Turns are ordered by ``order_col`` (nulls first), ties by role and text.  A null role or text is an empty one; repeated turns
    count each time.  Rows without an id belong to no conversation and are left out.  ``conversations`` may name further ids,
    which have no turns.  Ids are whole numbers.  Other columns are ignored, and without conversations the result is empty.
    """
    own = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    said = turns.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{order_col}`").alias("turn"), own(role_col).alias("role"), own(text_col).alias("text"))
    begun = keep(_beginnings(said.where("id IS NOT NULL"), ["turn", "role", "text"]), "beginnings")
    sketch = count_min_sketch(begun, begun.count())

    @F.pandas_udf("boolean")
    def alone(z1: pd.Series, z2: pd.Series) -> pd.Series:
        mask = sketch.shape[1] - 1
        return pd.Series(np.minimum(sketch[0][z1.to_numpy() & mask], sketch[1][z2.to_numpy() & mask]) == 1)

    # tail: from which depth on a conversation's beginnings are its own for certain
    members = begun.withColumn("alone", alone("z1", "z2")).groupBy("id").agg(F.max("place").alias("last"), F.min(F.when(F.col("alone"), F.col("place"))).alias("tail"))
    if conversations is not None:
        ids = conversations.select(F.col(f"`{id_col}`").cast("long").alias("id")).where("id IS NOT NULL").distinct()
        members = members.join(ids, "id", "full").withColumn("last", F.coalesce("last", F.lit(0)))
    members = keep(members, "conversations")

    root = members.select("id", F.lit(0).alias("place"), *[F.lit(0).alias(c) for c in ("z1", "z2", "chars", "upto")], "last")
    maybe = begun.join(members, "id").where("tail IS NULL OR place < tail").select("id", "place", "z1", "z2", "chars", "upto", "last")
    maybe = keep(maybe.unionByName(root), "shared-beginnings")
    node = ["z1", "z2", "place"]
    tops = keep(maybe.groupBy(*node).agg(F.min("id").alias("top"), (F.max("last") == F.col("place")).alias("childless")), "smallest-members")

    # first: the depth from which on a conversation is the smallest member of its beginnings; leaf: whether it is so of one without children
    found = tops.groupBy(F.col("top").alias("id")).agg(F.min("place").alias("found"), F.max("childless").alias("childless"))
    firsts = members.join(found, "id", "left").select(
        "id", F.coalesce("found", "tail", F.col("last") + 1).alias("first"), (F.col("tail").isNotNull() | F.coalesce("childless", F.lit(False))).alias("leaf")
    )
    parted = keep(maybe.join(firsts, "id"), "parted-beginnings")
    told = parted.where("place < first").groupBy("id").agg(F.max("upto").alias("told"))
    one = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).cast("long")
    repeated = F.when(F.col("place") < F.col("first"), F.col("told") - F.col("upto") + F.col("chars")).otherwise(0)
    nodes = parted.join(told, "id", "left").groupBy(*node).agg(
        F.min("id").alias("conv"), F.count("*").alias("n_convs"), one((F.col("first") <= F.col("place") + 1) & (F.col("place") < F.col("last"))).alias("n_children"),
        one(F.col("leaf")).alias("n_leaves"), F.sum(repeated).alias("saved"),
    )
    parents = keep(
        parted.where("place = first - 1 AND first <= last").join(tops, node).select(F.col("id").alias("conv"), "first", F.col("top").alias("parent")), "parents"
    )
    ends = _ends(parted.where("place = last"))
    shared = nodes.join(ends, ["z1", "z2"], "left").select("conv", "place", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends", F.lit(EMPTY_SHA256)).alias("ends"))
    ended = F.col("place") == F.col("last")
    tails = begun.join(members, "id").where("place >= tail").select(
        F.col("id").alias("conv"), "place", F.lit(1).alias("n_convs"), F.when(ended, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved"),
        F.when(ended, F.sha2(F.col("id").cast("string"), 256)).otherwise(F.lit(EMPTY_SHA256)).alias("ends"),
    )
    parent = F.when(F.col("place") == 0, None).when(F.col("place") == F.col("first"), F.col("parent")).otherwise(F.col("conv"))
    return shared.unionByName(tails).join(parents, "conv", "left").select(
        F.col("conv").alias("conv_id"), F.col("place").cast("long").alias("depth"), parent.cast("long").alias("parent_conv_id"),
        *[F.col(c).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves")], F.col("saved").cast("long").alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
