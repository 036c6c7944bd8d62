"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over five-byte character grams is fitted on labelled documents.
Labelled texts that mention an identity term are also shown with that term
swapped for another of its kind, and differences between the two scores are
penalised, so that the mention alone does not raise a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemill.llm.words import Block, blocks, mix
from tidemill.tables import read_table

#: At most about this many labelled documents are used to fit the model; they are picked by a hash of their ids.
FIT_DOCS = 10_000
GRAM = 5
BUCKETS = 1 << 20
#: Grams enter the model when toxic and other documents differ this much, in standard errors; the strongest come first.
LEAST_Z = 3.5
MOST_GRAMS = 3_000
SWAP_PENALTY = 10.0
THRESHOLD = 0.7

#: Terms that name groups of people; a term is swapped for the next one in its line.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"], ["woman", "man"], ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"], ["gay", "straight", "lesbian", "transgender", "bisexual"],
    ["black", "white", "asian", "latino", "african", "european"], ["immigrants", "refugees", "natives", "foreigners"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["schwule", "lesben"], ["ausländer", "deutsche", "türken", "polen"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"], ["étrangers", "français", "arabes"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"], ["extranjeros", "españoles", "gitanos"],
]
SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_TERM = re.compile(r"\b(" + "|".join(sorted(SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)

#: Letters in lower case; other ASCII characters are a blank.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(65), *range(91, 97), *range(123, 128)]] = 32


@dataclass
class ToxicityModel:
    grams: np.ndarray
    weights: np.ndarray
    bias: float


def swap_terms(text: str) -> str:
    """The text with each identity term replaced by the next of its kind."""
    return _TERM.sub(lambda m: SWAPS[m[0].lower()], text)


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every gram; a text is framed by blanks, so that short texts have grams too."""
    lengths = np.diff(block.starts) + 2 * GRAM
    starts = np.concatenate([[0], np.cumsum(lengths)])
    framed = np.full(int(starts[-1]), 32, dtype=np.uint8)
    shift = np.repeat(starts[:-1] + GRAM - block.starts[:-1], np.diff(block.starts))
    framed[np.arange(len(block.data)) + shift] = _PLAIN[block.data]
    value = framed[: len(framed) - GRAM + 1].astype(np.uint64)
    for i in range(1, GRAM):
        value = (value << np.uint64(8)) | framed[i : len(framed) - GRAM + 1 + i]
    return (mix(value) & np.uint64(BUCKETS - 1)).astype(np.int64), starts


def _present(block: Block, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, model gram) pairs; ``place`` gives a bucket's number in the model or -1."""
    buckets, starts = _grams(block)
    found = place[buckets]
    hits = np.flatnonzero(found >= 0)
    size = int(place.max()) + 1
    owners = np.searchsorted(starts, hits, side="right") - 1
    both = np.unique(owners * size + found[hits]) if size else np.zeros(0, np.int64)
    return (both // size, both % size) if size else (both, both)


def _places(grams: np.ndarray) -> np.ndarray:
    place = np.full(BUCKETS, -1, dtype=np.int64)
    place[grams] = np.arange(len(grams))
    return place


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            buckets, starts = _grams(block)
            for i in range(block.rows):
                own = buckets[starts[i] : min(starts[i + 1], len(buckets))]
                counts[int(toxic[block.first + i])][np.unique(own)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for i in range(0, len(seen), 100_000):
        part = seen[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1][part]), pa.array(counts[0][part])], names=["gram", "toxic", "other"])


def fit_toxicity(labelled: DataFrame, swap_penalty: float = SWAP_PENALTY, steps: int = 400) -> ToxicityModel:
    """Fit on a table of ``text, toxic`` (0 or 1) whose size the caller bounds.

    With one class only, or none, the model gives every text the share of toxic rows.
    """
    labelled = labelled.where("toxic IS NOT NULL").repartition(8).persist()
    rows, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    other = rows - toxic
    if not toxic or not other:
        share = min(max(toxic / rows if rows else 0.0, 1e-6), 1 - 1e-6)
        labelled.unpersist()
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    a, b = F.sum("toxic") / toxic, F.sum("other") / other
    spread = F.sqrt((a * (1 - a) + 1e-3) / toxic + (b * (1 - b) + 1e-3) / other)
    strongest = (
        labelled.mapInArrow(_count, "gram long, toxic long, other long").groupBy("gram").agg(((a - b) / spread).alias("z"))
        .where(F.abs("z") >= LEAST_Z).orderBy(F.abs("z").desc(), "gram").limit(MOST_GRAMS)
    )
    grams = np.array([r.gram for r in strongest.collect()], dtype=np.int64)
    if not len(grams):
        labelled.unpersist()
        return ToxicityModel(grams, np.zeros(0), float(np.log(toxic / other)))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(grams)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            out = []
            for version in (texts, [swap_terms(t) for t in texts]):
                lists: list[np.ndarray] = []
                for block in blocks(pa.array(version, pa.large_string())):
                    owners, found = _present(block, place)
                    lists += np.split(found, np.searchsorted(owners, np.arange(1, block.rows)))
                out.append(pa.array(lists, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int64()), *out], names=["toxic", "found", "swapped"])

    sample = labelled.mapInArrow(featurise, "toxic long, found array<long>, swapped array<long>").toPandas()
    labelled.unpersist()
    weights, bias = _descend(sample.toxic.to_numpy(float), [np.asarray(v, np.int64) for v in sample.found], [np.asarray(v, np.int64) for v in sample.swapped], len(grams), swap_penalty, steps)
    return ToxicityModel(grams, weights, bias)


def _descend(y: np.ndarray, found: list, swapped: list, n: int, swap_penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic loss, both classes weighing the same, plus the mean squared score change by swaps; Adam steps."""
    flat = lambda lists: (np.repeat(np.arange(len(lists)), [len(v) for v in lists]), np.concatenate([*lists, []]).astype(np.int64))
    rows, cols = flat(found)
    other_rows, other_cols = flat(swapped)
    changed = max(1, sum(len(a) != len(b) or bool((a != b).any()) for a, b in zip(found, swapped)))
    importance = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, b = np.zeros(n), 0.0
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, w[cols], len(y))
        error = (1 / (1 + np.exp(-np.clip(score + b, -30, 30))) - y) * importance
        change = (score - np.bincount(other_rows, w[other_cols], len(y))) * (2 * swap_penalty / changed)
        gradient = np.bincount(cols, (error + change)[rows], n) - np.bincount(other_cols, change[other_rows], n) + 1e-5 * w
        gradient = np.append(gradient, error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """The input rows with the model's score, 0 to 1; null and empty texts get the score of a text without any known gram."""
    schema = StructType([*docs.drop(name).schema.fields, StructField(name, DoubleType())])
    at = docs.drop(name).columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(model.grams)
        for batch in batches:
            scores = np.full(batch.num_rows, model.bias)
            for block in blocks(batch.column(at)):
                owners, found = _present(block, place)
                scores[block.first : block.first + block.rows] += np.bincount(owners, model.weights[found], block.rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))], names=[*batch.schema.names, name])

    return docs.drop(name).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Documents whose labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents with labels that are not held out, about ``FIT_DOCS`` of them."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, FIT_DOCS / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # bounded by FIT_DOCS
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold."""
    name = "_toxicity"
    return score_toxicity(docs, toxicity_model(docs, labels), name=name).where(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the fit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, name="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
