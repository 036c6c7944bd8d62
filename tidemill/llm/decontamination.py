"""Benchmark items that leaked into documents, word for word or reworded.

Documents are read once and reduced to the numbers of the words that the
benchmark has; everything after that works on those numbers.  Overlapping
passages become TF-IDF vectors, a randomised singular value decomposition over
all passages gives a latent space, and passages that lie close to an item in it
are candidates.  A candidate counts when item and passage have a long enough
common subsequence of words; if it is shorter than for a near copy, the passage
must also have the item's answer.

The benchmark is handled in blocks of a fixed size, so what the tasks hold of it
does not grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.llm.words import blocks, hash_words
from tidemill.tables import read_table

PASSAGE = 32
RANK = 96
ITEMS_PER_BLOCK = 2_000
LEAST_COSINE = 0.6
#: Share of an item's words in the common subsequence: from the first on a passage is a near copy, from the second on a paraphrase.
NEAR_COPY = 0.8
PARAPHRASE = 0.6
#: Without answers of its own, an item's last words are its answer.
ANSWER_WORDS = 5


@dataclass
class Items:
    """A block of the benchmark: ids, word numbers (from 1) of each item and answer, and the sorted hashes they number."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray


def _hashed(texts: list[str]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for block in blocks(pa.array(texts, pa.large_string())):
        words = hash_words(block)
        out += np.split(words.hashes, words.firsts[1:-1])
    return out


def number_items(rows: list[tuple]) -> Items:
    """``rows`` are (id, text, answer or None); items without words are left out."""
    texts, answers = _hashed([r[1] or "" for r in rows]), _hashed([r[2] or "" for r in rows])
    held = [i for i, words in enumerate(texts) if len(words)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts, *answers]))
    number = lambda h: np.searchsorted(vocabulary, h) + 1
    return Items(
        [rows[i][0] for i in held], [number(texts[i]) for i in held],
        [number(answers[i] if len(answers[i]) else texts[i][-ANSWER_WORDS:]) for i in held], vocabulary,
    )


def _number_words(vocabulary: np.ndarray):
    """Rows of id and one 32-bit number for each word of the text, 0 for words that no item has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words = hash_words(block)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                numbers = np.where(vocabulary[at] == words.hashes, at + 1, 0).astype(np.int32)
                packed = [numbers[a:b].tobytes() for a, b in zip(words.firsts[:-1], words.firsts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows), pa.array(packed, pa.binary())], names=["doc_id", "numbers"]
                )

    return run


def _terms(numbers: np.ndarray, passages: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (passage, word) pairs with their counts; other words are dropped."""
    known = numbers > 0
    both, counts = np.unique(passages[known] * size + numbers[known], return_counts=True)
    return both // size, both % size, counts


def _runs(batches: Iterator[pa.RecordBatch], words: int = 200_000) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Whole documents in runs of about so many words."""
    ids, texts, n = [], [], 0
    for batch in batches:
        for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("numbers")):
            ids.append(doc_id)
            texts.append(np.frombuffer(packed.as_buffer(), np.int32))
            n += len(texts[-1])
            if n >= words:
                yield ids, texts
                ids, texts, n = [], [], 0
    if ids:
        yield ids, texts


def _passages(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """All word numbers and the passage of each, without overlaps; a text's last passage may be short."""
    lengths = np.array([len(t) for t in texts])
    count = -(-lengths // PASSAGE)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.repeat(np.cumsum(count) - count, lengths)
    return np.concatenate(texts), first + place // PASSAGE, int(count.sum())


def word_weights(numbered: DataFrame, size: int) -> np.ndarray:
    """Smooth inverse document frequency of each benchmark word over all passages, at least 1: a leak in every document makes its own words common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for _, texts in _runs(batches):
            numbers, passages, count = _passages(texts)
            seen += np.bincount(_terms(numbers, passages, size)[1], minlength=size)
            seen[0] += count  # no word has the number 0
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["word", "passages"])

    rows = numbered.mapInArrow(run, "word long, passages long").groupBy("word").agg(F.sum("passages")).collect()
    seen = np.zeros(size)
    for word, count in rows:
        seen[word] = count
    total = max(seen[0], 1)
    weights = np.log((1 + total) / (1 + seen)) + 1
    weights[0] = 0
    return weights


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _embed(owners: np.ndarray, words: np.ndarray, counts: np.ndarray, n: int, weighted: np.ndarray) -> np.ndarray:
    """Sum of the weighted word vectors of each passage; ``owners`` are sorted."""
    out = np.zeros((n, weighted.shape[1]), dtype=weighted.dtype)
    if len(owners):
        begins = np.flatnonzero(np.diff(owners, prepend=-1))
        out[owners[begins]] = np.add.reduceat(weighted[words] * counts[:, None].astype(weighted.dtype), begins, axis=0)
    return out


def latent_space(numbered: DataFrame, items: Items, weights: np.ndarray, rank: int = RANK, passes: int = 1) -> np.ndarray:
    """An orthonormal basis (words x rank) of the leading right singular vectors of the passages' TF-IDF matrix.

    Each pass multiplies the matrix and its transpose with the current basis, task
    by task, and adds the parts up in Spark.  The items are passages too, with the
    weight of all documents together, so that words only they have are kept.
    """
    size = len(weights)
    rank = min(rank, size)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, rank)))[0]
    names = [f"y{i}" for i in range(rank)]
    lengths = [len(w) for w in items.words]
    own = _terms(np.concatenate(items.words), np.repeat(np.arange(len(lengths)), lengths), size)

    def multiply(terms: tuple, n: int, basis: np.ndarray) -> np.ndarray:
        owners, words, counts = terms
        useful = weights[words] > 0
        owners, words, counts = owners[useful], words[useful], counts[useful]
        along = _embed(owners, words, counts, n, (weights[:, None] * basis).astype(np.float32))
        order = np.argsort(words, kind="stable")
        back = _embed(words[order], owners[order], counts[order], size, along)
        return back * weights[:, None]

    for _ in range(passes):
        current = basis

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, rank))
            for _, texts in _runs(batches):
                numbers, passages, count = _passages(texts)
                total += multiply(_terms(numbers, passages, size), count, current)
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(total[at, i]) for i in range(rank)]], names=["word", *names])

        parts = numbered.mapInArrow(run, "word long, " + ", ".join(f"{n} double" for n in names)).groupBy("word").agg(*[F.sum(n) for n in names])
        product = np.zeros((size, rank))
        for row in parts.collect():  # as many rows as the block has words
            product[row[0]] = row[1:]
        items_part = multiply(own, len(lengths), current)
        scale = np.linalg.norm(product) / max(np.linalg.norm(items_part), 1e-12)
        basis = np.linalg.qr(product + items_part * (scale or 1.0))[0]
    return basis


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with bit-parallel steps over ``b``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | (1 << i)
    row = 0
    for word in b.tolist():
        if word in where:
            x = row | where[word]
            row = x & ~(x - ((row << 1) | 1))
    return row.bit_count()


def _search(items: Items, weights: np.ndarray, basis: np.ndarray):
    lengths = [len(w) for w in items.words]
    size = len(weights)
    weighted = (weights[:, None] * basis).astype(np.float32)
    terms = _terms(np.concatenate(items.words), np.repeat(np.arange(len(lengths)), lengths), size)
    of_items = _unit(_embed(*terms, len(lengths), weighted)).T.copy()
    half = PASSAGE // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _runs(batches):
            # vectors of half passages; a passage is two neighbours of one text
            counts = np.array([max(1, -(-len(t) // half)) for t in texts])
            ends = np.cumsum(counts)
            numbers = np.concatenate(texts)
            of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            place = np.arange(len(numbers)) - np.repeat(np.cumsum([len(t) for t in texts]) - [len(t) for t in texts], [len(t) for t in texts])
            useful = np.flatnonzero(weights[numbers] > 0)
            owners = (ends - counts)[of[useful]] + place[useful] // half
            vectors = _embed(owners, numbers[useful], np.ones(len(useful)), int(ends[-1]), weighted)
            both = vectors.copy()
            both[:-1] += vectors[1:]
            both[ends - 1] = vectors[ends - 1]
            found: dict[tuple[int, int], list] = {}
            some = np.flatnonzero(both.any(axis=1))
            for i in range(0, len(some), 4096):
                part = some[i : i + 4096]
                near = _unit(both[part]) @ of_items
                for p, item in zip(*np.nonzero(near >= LEAST_COSINE)):
                    doc = int(np.searchsorted(ends, part[p], side="right"))
                    at = int(part[p] - (ends[doc] - counts[doc])) * half
                    words = items.words[item]
                    # the passage may hold any part of the item
                    span = texts[doc][max(0, at - len(words)) : at + PASSAGE + len(words)]
                    shared = common_subsequence(words, span) / len(words)
                    if shared < PARAPHRASE:
                        continue
                    if shared < NEAR_COPY and common_subsequence(items.answers[item], span) < len(items.answers[item]):
                        continue
                    best = found.setdefault((doc, int(item)), [0.0, 0.0])
                    best[:] = [max(best[0], float(near[p, item])), max(best[1], shared)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[d] for d, _ in found], pa.int64()), pa.array([items.ids[i] for _, i in found], pa.int64()),
                    pa.array([v[0] for v in found.values()], pa.float64()), pa.array([v[1] for v in found.values()], pa.float64()),
                ],
                names=["doc_id", "item_id", "cosine", "shared"],
            )

    return run


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", answer_col: str | None = None,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Pairs ``doc_id, item_id`` of documents and the benchmark items they have, with ``cosine`` and ``shared``.

    ``shared`` is the share of the item's words in the common subsequence.  A-Z
    count as a-z.  Null and empty texts and items have no pairs; a pair is named
    once however often the document repeats the item or the table repeats a row.
    """
    schema = "doc_id long, item_id long, cosine double, shared double"
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")).where("text IS NOT NULL")
    n_blocks = max(1, -(-items.count() // items_per_block))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    leaks = None
    for i in range(n_blocks):
        numbered_items = number_items([tuple(r) for r in items.where(block == i).collect()])
        if not numbered_items.ids:
            continue
        numbered = keep(texts.mapInArrow(_number_words(numbered_items.vocabulary), "doc_id long, numbers binary"), "word-numbers")
        weights = word_weights(numbered, len(numbered_items.vocabulary) + 1)
        basis = latent_space(numbered, numbered_items, weights)
        found = numbered.mapInArrow(_search(numbered_items, weights, basis), schema)
        leaks = found if leaks is None else leaks.unionByName(found)
    if leaks is None:
        return docs.sparkSession.createDataFrame([], schema)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("shared").alias("shared"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that have no benchmark item.

    A row is known by its id and text together, so a leak takes no other row with it that has the same id, or none either.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    found = keep(benchmark_leaks(docs.select(key.alias("_leak_key"), F.col(text_col)), benchmark, "_leak_key", text_col).select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(found, key == F.col("_leak"), "left_anti")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that has a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
