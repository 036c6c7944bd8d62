"""Near-duplicate documents by the resemblance of their word shingles.

Each document's set of word shingles is summarised by the minima of many
universal hash functions.  Documents that agree on all minima of one band meet
in a bucket; pairs from a bucket are checked first on a bit sketch of the
minima and then on the full shingle sets, and connected components of the
confirmed links form the groups.

Documents with equal shingle sets are one node of the graph from the start, so
exact copies cost nothing however many there are.  A bucket is never expanded
into all of its pairs unless it is small.  Its members are first compared with a
few leaders; then only those that are still apart from the bucket's largest
component have to be compared with the rest.  In a large bucket, two of those
either share a shingle that few members have, by which they are joined, or share
frequent shingles only; what each has in common with the bucket's most typical
member then bounds the resemblance and rules nearly all such pairs out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components
from tidemill.llm.store import keep, keep_result
from tidemill.llm.words import blocks, hash_words, mix, shingles
from tidemill.tables import read_table

BANDS = 24
ROWS_PER_BAND = 5
LEADERS = 3
#: Buckets of up to this many documents are small; a shingle of up to this many documents is rare.
FEW = 16
#: Two sets of resemblance 0.8 differ in about 12 of the 120 sketch bits; more than 31 happens once in a million pairs.
MOST_DIFFERING_BITS = 31

_rng = np.random.default_rng(1)
_MULTIPLIERS = _rng.integers(1, 2**63, BANDS * ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, BANDS * ROWS_PER_BAND, dtype=np.uint64)
_BAND_SALT = _rng.integers(1, 2**63, BANDS, dtype=np.uint64)

SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_key binary, bits_a long, bits_b long, bands array<long>"


def minima(distinct: np.ndarray) -> np.ndarray:
    """The smallest value that each hash function takes over a non-empty set."""
    low = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(distinct), 512):
        np.minimum(low, (distinct[i : i + 512, None] * _MULTIPLIERS + _OFFSETS).min(axis=0), out=low)
    return low


def _band_keys(low: np.ndarray) -> np.ndarray:
    keys = _BAND_SALT.copy()
    for column in low.reshape(BANDS, ROWS_PER_BAND).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _sketch_batches(size: int):
    weights = np.uint64(1) << np.arange(60, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bits, bands = [], [], [], []
            for block in blocks(batch.column("text")):
                hashes, firsts = shingles(hash_words(block), size)
                for i in range(block.rows):
                    own = np.unique(hashes[firsts[i] : firsts[i + 1]])
                    counts.append(len(own))
                    if not len(own):
                        keys.append(None), bits.append((0, 0)), bands.append(None)
                        continue
                    low = minima(own)
                    odd = mix(low) & np.uint64(1)
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    bits.append((int((odd[:60] * weights).sum()), int((odd[60:] * weights).sum())))
                    bands.append(_band_keys(low))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                    pa.array([a for a, _ in bits], pa.int64()), pa.array([b for _, b in bits], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "bits_a", "bits_b", "bands"],
            )

    return run


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, firsts = shingles(hash_words(block), size)
                own = [np.unique(hashes[firsts[i] : firsts[i + 1]]).view(np.int64) for i in range(block.rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_key").slice(block.first, block.rows), pa.array(own, pa.list_(pa.int64()))],
                    names=["set_key", "shingles"],
                )

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )


def _likely(percent: int, common: str = "least(x.n, y.n)"):
    """``common``, a bound on the shingles that x and y share, and the sketch bits allow the resemblance."""
    return F.expr(
        f"100 * {common} >= {percent} * (x.n + y.n - {common})"
        f" AND bit_count(x.bits_a ^ y.bits_a) + bit_count(x.bits_b ^ y.bits_b) <= {MOST_DIFFERING_BITS}"
    )


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the resemblance."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
        .where(f"100 * common >= {percent} * (sizes - common)")
        .select("a", "b")
    )


def _remaining_pairs(shared: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs across components within each bucket, without those inside the bucket's largest component."""
    labelled = (
        shared.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    parts = labelled.groupBy("band", "component").count()
    largest = (
        parts.groupBy("band").agg(F.count("*").alias("parts"), F.sum("count").alias("members"), F.max(F.struct("count", "component")).alias("top"))
        .where("parts > 1").select("band", "members", F.col("top.component").alias("top"))
    )
    apart = keep(labelled.join(largest, "band"), "apart")
    across = "x.component != y.component AND (y.component = y.top OR x.set_key < y.set_key)"

    few = apart.where(F.col("members") <= FEW)
    pairs = _pairs(few.alias("x").join(few.alias("y"), F.expr(f"x.band = y.band AND x.component != x.top AND {across}") & _likely(percent)))

    many = apart.where(F.col("members") > FEW)
    nodes = many.groupBy("set_key").agg(F.max(F.col("component") != F.col("top")).alias("outside"))
    held = sets.join(nodes, "set_key").select("set_key", "outside", F.explode("shingles").alias("shingle"))
    rare = keep(held.join(held.groupBy("shingle").count().where(F.col("count") <= FEW).select("shingle"), "shingle"), "rare-shingles")
    own = rare.groupBy("set_key").agg(F.collect_list("shingle").alias("rare"))
    frequent = keep(
        sets.join(nodes, "set_key").join(own, "set_key", "left")
        .select("set_key", "shingles", F.when(F.col("rare").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "rare")).alias("frequent")),
        "frequent-shingles",
    )
    # the member with the most frequent shingles is a bucket's most typical one
    many = many.join(frequent.select("set_key", F.size("frequent").alias("f")), "set_key")
    typical = many.groupBy("band").agg(F.max(F.struct("f", "set_key", "component")).alias("t"))
    many = many.join(typical.select("band", F.col("t.set_key").alias("typical"), F.col("t.component").alias("typical_component")), "band")
    to_typical = many.select("set_key", "typical").where("set_key != typical").distinct()
    of = lambda name: F.size(F.array_intersect(f"m.{name}", f"t.{name}"))
    met = (
        to_typical.join(frequent.alias("m"), "set_key").join(frequent.alias("t"), F.expr("typical = t.set_key"))
        .select(F.col("m.set_key"), "typical", of("frequent").alias("met"), of("shingles").alias("common"), F.size("t.shingles").alias("of_typical"))
    )
    # members linked with the typical one have found its component
    linked = f"typical_component = top AND 100 * common >= {percent} * (n + of_typical - common)"
    many = keep(
        many.join(met, ["set_key", "typical"], "left")
        .withColumn("met", F.coalesce("met", "f"))
        .withColumn("component", F.when(F.expr(linked), F.col("top")).otherwise(F.col("component"))),
        "bounded",
    )
    # shared frequent shingles are among those one has in common with the typical member or those the other has beside it
    bound = "least(x.f, y.f, x.met + y.f - y.met, y.met + x.f - x.met)"
    by_bound = _pairs(
        many.where("component != top").alias("x").join(many.alias("y"), F.expr(f"x.band = y.band AND {across}") & _likely(percent, bound))
    )
    by_rare = _pairs(rare.where("outside").alias("x").join(rare.alias("y"), F.expr("x.shingle = y.shingle AND x.set_key != y.set_key")))
    by_typical = to_typical.select(F.least("set_key", "typical").alias("a"), F.greatest("set_key", "typical").alias("b"))
    return pairs.unionByName(by_bound).unionByName(by_rare).unionByName(by_typical).distinct()


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, and group_key, equal for rows of one group (null without words)."""
    texts = _texts(docs, id_col, text_col)
    sketches = keep(texts.mapInArrow(_sketch_batches(shingle_words), SKETCH_SCHEMA), "sketches")
    nodes = sketches.where("n_shingles > 0").dropDuplicates(["set_key"])
    entries = nodes.select("set_key", F.col("n_shingles").alias("n"), "bits_a", "bits_b", F.explode("bands").alias("band"))
    met = entries.groupBy("band").count().where("count > 1").select("band")
    shared = keep(entries.join(met, "band"), "buckets")

    wanted = shared.select("set_key").distinct()
    places = sketches.join(wanted, "set_key").groupBy("set_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("at"))
    places = places.select("set_key", F.col("at.doc_id").alias("at_id"), F.col("at.text_hash").alias("at_hash"))
    found = texts.join(places, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_hash") == F.col("at_hash")))
    sets = keep(
        found.select("set_key", "text").dropDuplicates(["set_key"])  # texts take less room on their way than their shingles
        .mapInArrow(_set_batches(shingle_words), "set_key binary, shingles array<long>"),
        "shingle-sets",
    )

    member = F.struct("set_key", "n", "bits_a", "bits_b")
    leaders = (
        shared.groupBy("band")
        .agg(*[F.min(F.struct(F.xxhash64("set_key", F.lit(i)).alias("h"), member.alias("x"))).alias(f"l{i}") for i in range(LEADERS)])
        .select("band", F.explode(F.array_distinct(F.array(*[F.col(f"l{i}.x") for i in range(LEADERS)]))).alias("l"))
        .select("band", "l.*")
    )
    tried = keep(
        _pairs(shared.alias("x").join(leaders.alias("y"), (F.expr("x.band = y.band AND x.set_key != y.set_key")) & _likely(percent))),
        "pairs",
    )
    links = keep(_confirm(tried, sets, percent), "links")
    components = connected_components(links)

    rest = _remaining_pairs(shared, sets, components, percent)
    more = keep(_confirm(rest.join(tried, ["a", "b"], "left_anti"), sets, percent), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    return sketches.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_key").alias("group_key")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    A-Z count as a-z; words are separated by ASCII white space.  A text with
    fewer than ``shingle_words`` words has one shingle, its whole sequence.  Two
    documents are linked when their sets' intersection is at least ``percent``
    per cent of their union; ``component_id`` is the smallest id that links
    reach.  Null, empty and blank texts have no shingles and are their own
    component.  Rows that repeat an id are documents of their own with the same
    id.  An empty table gives an empty result.
    """
    rows = keep_result(lambda: _grouped(docs, shingle_words, percent, id_col, text_col), "groups")
    lowest = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("lowest"))
    return rows.join(lowest, "group_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The input rows, with one row left of each group of near-duplicates: that with the smallest id.

    Rows without words are all kept.  Of rows that repeat both id and text one is left.
    """
    rows = keep_result(lambda: _grouped(docs, shingle_words, percent, id_col, text_col), "groups")
    first = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    )
    grouped = rows.where("group_key IS NOT NULL").join(first, "group_key")
    same = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    dropped = grouped.where(f"NOT ({same})").select("doc_id", "text_hash").distinct()
    repeated = grouped.where(same).groupBy("doc_id", "text_hash").count().where("count > 1")
    marks = keep(
        dropped.withColumn("repeats", F.lit(False)).unionByName(repeated.select("doc_id", "text_hash", F.lit(True).alias("repeats"))),
        "dropped",
    ).select(F.col("doc_id").alias("_near_id"), F.col("text_hash").alias("_near_hash"), F.col("repeats").alias("_near_repeats"))
    joined = docs.join(
        marks, F.col(id_col).cast("long").eqNullSafe(F.col("_near_id")) & (F.xxhash64(text_col) == F.col("_near_hash")), "left"
    )
    single = joined.where("_near_repeats IS NULL").select(*[docs[c] for c in docs.columns])
    if marks.where("_near_repeats").isEmpty():
        return single
    once = joined.where("_near_repeats").dropDuplicates(["_near_id", "_near_hash"]).select(*[docs[c] for c in docs.columns])
    return single.unionByName(once)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)
