"""Log-probabilities of texts under a weighted backoff automaton of word pairs.

The automaton has a root and a state for each frequent word (and one for all
others).  A state has an arc for every word that followed it in the training texts,
weighted by the smoothed probability of the pair, and a failure arc to the root,
which has an arc for every word.  A text is read once from left to right: each word
is an arc of the present state or, by way of the failure arc, of the root; it adds
that arc's weight and leads to the word's own state.

The states are few, as a word needs a fixed share of all tokens to have one, and go
to every task.  The arcs grow with the training texts and stay in Spark: documents
are read in blocks, each block asks for the arcs that its words may take, and gets
these and no others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.llm.words import Block, blocks, hash_words
from tidemill.tables import read_table

#: Share of the training tokens that gives a word a state; so there are at most 2^20 of them.
STATE_SHARE = 2.0**-20
STATE_BITS = 21
#: Weight of the root's distribution against a state's own counts, in tokens.
PRIOR = 1000.0
#: Bytes of text in a block of documents.
BLOCK_BYTES = 3 << 23
#: Bytes of text that are read at once within a block.
READ_BYTES = 1 << 19
#: Bytes of text whose words are counted before they leave a task.
COUNTED_BYTES = 1 << 23
#: Keys of arcs that are put together at once at least, and that leave a task at once.
MERGED_KEYS = 1 << 18
#: Stands for the end of a text.  It also precedes the first word of one.
END = np.uint64(0x5E0F7E87)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and each text's first token."""
    words = hash_words(block)
    return np.insert(words.hashes, words.firsts[1:], END), words.firsts + np.arange(len(words.firsts))


@dataclass
class States:
    """The frequent words (sorted hashes) with their counts, and the root's other statistics.

    A word's number is its place among them plus 1; 0 is any other word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    discount: float

    def number(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at + 1, 0)

    def steps(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each token, the state it is read in, and the keys of the arcs it may take.

        A pair's key is made of two numbers.  A word without a state also has one for itself, below zero.
        """
        number = self.number(words)
        state = np.roll(number, 1)
        state[firsts[:-1]] = self.number(np.array([END]))[0]
        return number, state, (state << STATE_BITS) | number

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their training count; all unseen words are one, which gets what the others are discounted."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.types) / self.tokens


def _own_key(words: np.ndarray) -> np.ndarray:
    return (words | np.uint64(1 << 63)).view(np.int64)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of several runs with their summed counts; a run has each key once."""
    keys = np.concatenate([own for own, _ in found])
    keys.sort()  # in place, as the table of np.unique takes several times the memory
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    keys = keys[first]
    total = np.zeros(len(keys), found[0][1].dtype)
    for own, n in found:
        total[np.searchsorted(keys, own)] += n
    return keys, total


def _merged_early(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The same for any number of runs: they are merged whenever half as many keys as the last merge left have come."""
    found, limit, waiting = [], MERGED_KEYS, 0
    for run in runs:
        found.append(run)
        waiting += len(run[0])
        if waiting > limit:
            found = [_merged(found)]
            waiting = len(found[0][0])
            limit = waiting + max(waiting // 2, MERGED_KEYS)
    return _merged(found)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, read = [], 0

    def counted() -> pa.RecordBatch:
        words, n = _merged(found)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    for batch in batches:
        for block in blocks(batch.column("text"), READ_BYTES):
            words, n = np.unique(tokens(block)[0], return_counts=True)
            found.append((words, n))
            read += len(block.data)
            if read >= COUNTED_BYTES:
                yield counted()
                found, read = [], 0
    if found:
        yield counted()


def fit_states(training: DataFrame) -> States:
    """Count all words of the training texts and give the frequent ones a state."""
    counted = keep(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).first()
    frequent = (F.col("n") >= STATE_SHARE * total.tokens) | (F.col("word") == int(END))
    top = counted.where(frequent).toArrow()  # at most 1 / STATE_SHARE words
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    discount = min(max(total.once / max(total.once + 2 * total.twice, 1), 0.1), 0.9)
    return States(hashes[order], counts[order], total.tokens, total.types, discount)


def _runs(states: States, docs: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """A block's documents a few at a time: tokens, each document's first one, their steps, and which of them the model learns from."""
    for batch in docs:
        learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text"), READ_BYTES):
            words, firsts = tokens(block)
            yield words, firsts, *states.steps(words, firsts), np.repeat(learnt[block.first : block.first + block.rows], np.diff(firsts))


def _arcs(states: States, docs: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the arcs that a block may take, with their counts in its own training texts."""

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words, _, number, _, pairs, learnt in _runs(states, docs):
            rare = number == 0
            for part, counted in ((learnt, 1), (~learnt, 0)):
                keys, n = np.unique(np.concatenate([_own_key(words[rare & part]), pairs[part]]), return_counts=True)
                yield keys, n.astype(np.int32) * counted

    return _merged_early(found())


def _requests(states: States):
    def run(block: tuple[pa.Scalar, ...], docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = _arcs(states, docs)
        for at in range(0, len(keys), MERGED_KEYS):
            part = slice(at, at + MERGED_KEYS)
            yield pa.RecordBatch.from_arrays([pa.repeat(block[0], len(keys[part])), pa.array(keys[part]), pa.array(n[part], pa.int64())], names=["block", "key", "n"])

    return run


def _traverse(states: States, id_col: str):
    """Read each document of a block from left to right; ``elsewhere`` has the counts of its arcs in other blocks."""
    log = lambda p: np.log10(np.maximum(p, 1e-300))
    # the state of all other words leads on to what the frequent ones leave of the root's distribution
    root = np.append(0.0, states.root(states.counts))
    root[0] = max(1 - root.sum(), 1e-12)
    seen = np.append(max(states.tokens - states.counts.sum(), 0), states.counts)

    def run(docs: pa.Table, elsewhere: pa.Table) -> pa.Table:
        schema = [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if not docs.num_rows:
            return pa.table([docs["id"], docs["held_out"], *[pa.array([], t) for t in (pa.int64(),) * 3 + (pa.float64(),) * 2]], names=schema)
        texts = docs.select(["text", "held_out"]).to_batches()
        keys, n = _arcs(states, texts)
        totals = n.astype(np.int64)
        for batch in elsewhere.to_batches():
            totals[np.searchsorted(keys, batch.column("key").to_numpy())] += batch.column("n").to_numpy()
        found = []
        for words, firsts, number, state, pairs, _ in _runs(states, texts):
            rare = np.flatnonzero(number == 0)
            times = np.append(0, states.counts)[number]
            times[rare] = totals[np.searchsorted(keys, _own_key(words[rare]))]
            # without a count of the pair this is the failure arc's weight times that of the root's arc
            weight = log((totals[np.searchsorted(keys, pairs)] + PRIOR * root[number]) / (seen[state] + PRIOR))
            weight[rare] += log(states.root(times[rare]) / root[0])
            base = np.log10((times + 1) / (states.tokens + states.types + 1))
            found.append((np.diff(firsts), *[np.add.reduceat(v, firsts[:-1]) for v in ((times > 0).astype(np.int64), base, weight)]))
        n, known, base, score = map(np.concatenate, zip(*found))
        return pa.table([docs["id"], docs["held_out"], n, known, np.full(len(n), states.tokens), base, score], names=schema)

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probability, learnt from the documents for which ``held_out`` is not true.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those that occur in the training texts, whose tokens are
    ``train_tokens``.  ``base_score`` is the log10 probability by word counts alone, with one added to each, and ``score`` that of the
    automaton.  Words are runs of anything but white space; A-Z count as a-z.

    A null text is an empty one, which is only its end.  Null ids and repeated rows stay, and other columns are ignored.
    Without training texts every word is unseen and has probability 1.  Without documents the result is empty.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    states = fit_states(rows.where("NOT held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // BLOCK_BYTES))
    # both users of this exchange read the same shuffled texts
    dealt = rows.withColumn("block", block).repartition("block")
    asked = dealt.groupBy("block").applyInArrow(_requests(states), "block long, key long, n long")
    # a block knows its own counts
    arcs = asked.select("block", "key", (F.sum("n").over(Window.partitionBy("key")) - F.col("n")).alias("n")).where("n > 0")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(arcs.groupBy("block")).applyInArrow(_traverse(states, id_col), schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by their id, is held out."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
