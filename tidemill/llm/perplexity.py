"""Document quality by the perplexity of a word model trained on trusted text.

The model is an interpolated bigram model with modified Kneser-Ney discounts over
every word of the trusted text.  The logarithm of a word's probability after
another is a sum of up to four values: one for any word at all, one that the word
adds, one that its predecessor adds, and one that the two add together.  A word's
two values go together unless it ends its text.  These are the model's terms, kept in one table.  So a document's score is the
sum of its terms' values.  Terms that make up a large share of the trusted text are
looked up where the document is read; there can only be a bounded number of them.
All others meet the table by a shuffle.

Both the pairs of the trusted text and the terms of the documents take more room
than the texts.  So they are handled a slice at a time, and the texts are read again for each slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.store import brief_shuffles, discard, keep, keep_result
from tidemill.llm.words import Words, blocks, hash_words
from tidemill.tables import read_table

#: Documents above this quantile of their language's trusted documents are rejected.
QUANTILE = 0.995
#: One trusted document in this many only sets the threshold, because the model knows those it was trained on too well.
HELD_OUT = 5
#: A term is frequent if it makes up at least one in this many; so there are at most three times as many frequent terms.
FREQUENT = 1 << 20
#: Pairs and terms are handled in this many slices, one after another; the word that they end with decides.
SLICES = 6
#: A slice is looked up in parts of at most about this many of the model's terms, and in at least so many parts.
PART_TERMS, PARTS = 1 << 22, 16
#: Stands before the first word of a text.
START = 0x5851F42D4C957F2D


@dataclass
class WordModel:
    """``unseen`` is the log-probability of a word that the trusted text lacks, ``start`` what the beginning of a text adds.

    ``terms`` has a table for each slice, with columns ``term, value, frequent``.
    """

    unseen: float
    start: float
    terms: list[DataFrame]


def _neighbours(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's predecessor in its text, and the term of the two."""
    before = np.roll(words.hashes, 1)
    firsts = words.firsts[:-1]
    before[firsts[firsts < len(before)]] = START
    return before, ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ words.hashes


def _pair_term(v: str, w: str) -> Column:
    """The same term as ``_neighbours`` gives."""
    return F.shiftleft(v, 1).bitwiseOR(F.shiftrightunsigned(v, 63)).bitwiseXOR(F.col(w))


def _count_pairs(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs whose second word is in a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), 8 << 20):
                words = hash_words(block)
                before, pairs = _neighbours(words)
                here = np.flatnonzero(words.hashes.view(np.int64) % SLICES == part)
                _, at, counts = np.unique(pairs[here], return_index=True, return_counts=True)
                at = here[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[at].view(np.int64)), pa.array(words.hashes[at].view(np.int64)), pa.array(counts)], names=["v", "w", "n"]
                )

    return run


def discounts(times: dict[int, int]) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more, given how many things were counted once, twice, three and four times.

    Where too few were counted for the formula, a discount stays between 0.1 and just below its count.
    """
    n1, n2, n3, n4 = (max(times.get(i, 0), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _taken(count: str, off: list[float]) -> Column:
    return F.when(F.col(count) == 1, off[0]).when(F.col(count) == 2, off[1]).otherwise(off[2])


def fit_words(trusted: DataFrame) -> WordModel:
    """Learn from the column ``text``; nulls are empty texts.  Without any word, every word has probability one."""
    slices, counts = [], []
    for i in range(SLICES):
        pairs = trusted.mapInArrow(_count_pairs(i), "v long, w long, n long").groupBy("v", "w").agg(F.sum("n").alias("n"))
        slices.append(keep(pairs, "pair-counts"))
        counts.append(keep(slices[i].groupBy("w").agg(F.count("*").alias("places"), F.sum("n").alias("uses")), "word-counts"))
    pairs, counted = (reduce(DataFrame.unionAll, tables) for tables in (slices, counts))
    after = discounts(dict(pairs.where("n <= 4").groupBy("n").count().collect()))
    by_places = counted.groupBy(F.least("places", F.lit(5)).alias("places")).agg(F.count("*"), F.sum("places"), F.sum("uses")).collect()  # five rows
    if not by_places:
        return WordModel(0.0, 0.0, [trusted.sparkSession.createDataFrame([], "term long, value float, frequent boolean")] * SLICES)
    types, kinds, tokens = (sum(row[i] for row in by_places) for i in (1, 2, 3))
    times = {row[0]: row[1] for row in by_places}
    alone = discounts(times)
    left = sum(times.get(i, 0) * alone[min(i, 3) - 1] for i in range(1, 6)) / kinds
    unseen = left / (types + 1)

    freed = F.sum(_taken("n", after))
    contexts = [
        keep(
            pairs.where(F.pmod("v", F.lit(SLICES)) == i).groupBy("v").agg(freed.alias("freed"), F.log(freed / F.sum("n")).alias("back")),
            "contexts",
        )
        for i in range(SLICES)
    ]
    before = reduce(DataFrame.unionAll, contexts)
    start = before.where(F.col("v") == START).first()["back"]

    term = lambda df, key, value, uses: df.select(
        key.alias("term"), value.cast("float").alias("value"), (F.col(uses) * FREQUENT >= tokens).alias("frequent")
    )
    own = F.log(F.col("share") / unseen)
    together = F.log1p((F.col("n") - _taken("n", after)) / (F.col("freed") * F.col("share")))
    found = []
    for i in range(SLICES):
        words = counts[i].select("w", "uses", ((F.col("places") - _taken("places", alone)) / kinds + unseen).alias("share"))
        terms = (
            term(words.join(contexts[i], F.col("w") == F.col("v"), "left"), F.col("w"), own + F.coalesce("back", F.lit(0.0)), "uses")
            .unionAll(term(words, F.bitwise_not("w"), own, "uses"))
            .unionAll(term(slices[i].join(before.select("v", "freed"), "v").join(words.select("w", "share"), "w"), _pair_term("v", "w"), together, "n"))
        )
        found.append(keep(terms.sortWithinPartitions("term"), "terms"))  # takes less room sorted
        discard(slices[i])
    discard(*counts, *contexts)
    return WordModel(math.log(unseen), start, found)


def _sorted_terms(terms: np.ndarray, values: np.ndarray, otherwise: float) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(terms)
    # the last entry stands for all terms beyond the largest
    return np.append(terms[order], np.iinfo(np.int64).max), np.append(values[order].astype(np.float64), otherwise)


def _values(terms: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each term; the last one for those that are not known."""
    at = np.searchsorted(known, terms)
    return np.where(known[at] == terms, values[at], values[-1])


#: Terms of a block's documents that fall into one part: the documents' keys, how many terms each has, and the terms.
#: Once for each block, ``logs`` has what its frequent terms add up to, and in the first slice ``words`` the number of words.
ASKED = ["part", "keys", "counts", "terms", "logs", "words"]


def _ask(model: WordModel, part: int, parts: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum the frequent terms of a slice by document, and ask for the others."""
    unseen, start = model.unseen, model.start

    def asked(number: int, *arrays: np.ndarray | None) -> pa.RecordBatch:
        packed = [pa.array([None if a is None else a.tobytes()], pa.binary()) for a in arrays]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *packed], names=ASKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_keys = batch.column("key").to_numpy()
            for block in blocks(batch.column("text"), 4 << 20):
                words, keys = hash_words(block), all_keys[block.first : block.first + block.rows]
                _, pairs = _neighbours(words)
                owner, n_words = words.owner(), np.diff(words.firsts)
                single, last = words.hashes.copy(), words.firsts[1:][n_words > 0] - 1
                single[last] = ~single[last]
                here = np.flatnonzero(words.hashes.view(np.int64) % SLICES == part)
                terms, owner = np.concatenate([single[here], pairs[here]]).view(np.int64), np.tile(owner[here], 2)
                value = _values(terms, *frequent.value)
                rare = np.isnan(value)
                log = np.bincount(owner, np.where(rare, 0.0, value), block.rows).astype(np.float64)  # integers if there are none
                if part == 0:
                    log += n_words * unseen + (n_words > 0) * start
                none = np.zeros(0, np.int64)
                yield asked(int(keys[0] % parts), keys, np.zeros(block.rows, np.uint32), none, log, n_words.astype(np.int64) if part == 0 else None)
                terms, owner = terms[rare], owner[rare]
                number = (terms.view(np.uint64) >> np.uint64(32)).astype(np.int64) % parts
                order = np.argsort(number * block.rows + owner)
                ends = np.cumsum(np.bincount(number, minlength=parts))
                for i in np.flatnonzero(np.diff(ends, prepend=0)):
                    at = order[ends[i - 1] if i else 0 : ends[i]]
                    who, counts = np.unique(owner[at], return_counts=True)
                    yield asked(int(i), keys[who], counts.astype(np.uint32), terms[at], None, None)

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the asked terms by document; in each part the model's terms come first."""
    number, found, known = None, [], None
    for batch in batches:
        parts, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
        for first, end in zip([0, *changes], [*changes, len(parts)]):
            if first == end:
                continue
            if parts[first] != number:
                number, found, known = parts[first], [(np.zeros(0, np.int64), np.zeros(0, np.float32))], None
            if not asks[first]:
                found.append(tuple(batch.column(name).slice(first, end - first).to_numpy() for name in ("term", "value")))
                continue
            if known is None:
                known, found = _sorted_terms(*map(np.concatenate, zip(*found)), 0.0), []
            for row in range(first, end):
                packed = [batch.column(name)[row].as_buffer() for name in ASKED[1:]]
                keys, counts, terms, log, words = (
                    None if data is None else np.frombuffer(data, kind) for data, kind in zip(packed, (np.int64, np.uint32, np.int64, np.float64, np.int64))
                )
                if log is None:
                    log = np.bincount(np.repeat(np.arange(len(keys)), counts), _values(terms, *known), len(keys))
                words = pa.nulls(len(keys), pa.int64()) if words is None else pa.array(words)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(log), words], names=["key", "log", "n_words"])


def score_words(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, lang, n_words, perplexity`` (null without words)."""
    terms = reduce(DataFrame.unionAll, model.terms)
    frequent = terms.where("frequent").select("term", "value").toArrow()  # at most 3 * FREQUENT rows
    frequent = docs.sparkSession.sparkContext.broadcast(_sorted_terms(*(frequent.column(name).to_numpy() for name in ("term", "value")), np.nan))
    parts = max(PARTS, math.ceil(terms.count() / SLICES / PART_TERMS))

    doc_id, text, lang = F.col(id_col).cast("long"), F.col(text_col), F.col(lang_col).cast("string")
    # rows with the same key are equal, and so are their scores
    rows = docs.select(F.xxhash64(doc_id, text, text.isNull(), lang).alias("key"), doc_id.alias("doc_id"), text.alias("text"), lang.alias("lang"))
    packed = ", ".join(f"{name} binary" for name in ASKED[1:])
    sums = []
    for i in range(SLICES):
        asked = rows.select("key", "text").mapInArrow(_ask(model, i, parts, frequent), f"part long, {packed}")
        told = model.terms[i].where("NOT frequent").select(F.pmod(F.shiftrightunsigned("term", 32), F.lit(parts)).alias("part"), "term", "value")
        met = told.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
        answers = met.repartition(parts, "part").sortWithinPartitions("part", "asks").mapInArrow(_answer, "key long, log double, n_words long")
        total = answers.groupBy("key").agg(F.sum("log").alias("log"), F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"))
        sums.append(keep(total, "sums"))
    frequent.destroy()
    total = reduce(DataFrame.unionAll, sums).groupBy("key").agg((F.sum("log") / F.sum("copies")).alias("log"), F.max("n_words").alias("n_words"))
    return rows.select("key", "doc_id", "lang").join(total, "key").select(
        "doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.exp(-F.col("log") / F.col("n_words"))).alias("perplexity")
    )


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, n_words, perplexity, kept`` for every document; ``trusted_ids`` has the ids of trusted ones.

    A document is kept when its perplexity is at most the quantile of the trusted
    documents in its language that the model was not trained on; one without words is not.  Where a language has no
    trusted documents, all trusted ones set the threshold, and without any, every
    document with words is kept.  Null languages are a language.
    """
    ids = trusted_ids.select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = docs.join(ids.where(~held_out), "doc_id", "left_semi").select("text")
    with brief_shuffles(docs.sparkSession):
        scores = keep_result(lambda: score_words(docs, fit_words(trusted)), "perplexity")
    own = scores.where(held_out).join(ids, "doc_id", "left_semi").where("perplexity IS NOT NULL")
    top = F.percentile_approx("perplexity", quantile, 10_000)
    overall = own.agg(top.alias("limit")).first()[0]
    limits = own.groupBy("lang").agg(top.alias("limit")).select(F.col("lang").alias("_lang"), "limit")
    limit = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", "n_words", "perplexity", F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept")
    )


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document; those labelled good are the trusted text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_perplexity(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))
