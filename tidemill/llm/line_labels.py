"""Document quality from line labels.

A linear-chain conditional random field labels each line of a text as content or
boilerplate from how the line is written and from its neighbours' labels.  A
document is kept when enough of its words are in content lines.  The field is
fitted on labelled documents: lines of good documents stand for content, those
of bad ones for boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemill.llm.words import BASE, Block, Words, blocks, hash_words, mix
from tidemill.tables import read_table

#: At most about this many labelled documents are used to fit the field; they are picked by a hash of their ids.
FIT_DOCS = 4_000
#: Share of words in content lines from which a document is kept.
LEAST_CONTENT = 0.5
FEATURES = ["constant", "symbols", "capitals", "digits", "marks", "repeats", "short", "no_words"]
SYMBOLS = b"#*$%&|<>"

_KIND = {name: np.zeros(256, dtype=np.int64) for name in ("symbols", "capitals", "digits", "marks", "letters", "points")}
_KIND["symbols"][list(SYMBOLS)] = 1
_KIND["capitals"][65:91] = 1
_KIND["digits"][48:58] = 1
_KIND["marks"][list(b"!?=_~^\\{}[]")] = 1
_KIND["letters"][[*range(65, 91), *range(97, 123), *range(0xC0, 256)]] = 1
_KIND["points"][[*range(0x80), *range(0xC0, 256)]] = 1  # every byte but the later ones of a character


@dataclass
class LineModel:
    """Scores of the labels 0 (content) and 1 (boilerplate) by feature, and of each label after another."""

    state: np.ndarray
    step: np.ndarray


@dataclass
class Lines:
    """The lines of a block: feature rows, words in each, and the first line of each text."""

    features: np.ndarray
    words: np.ndarray
    firsts: np.ndarray


def split_lines(block: Block, words: Words) -> Lines:
    """Cut texts at line feeds; a text has one line more than line feeds."""
    data = block.data
    begins = np.union1d(block.starts[:-1], np.flatnonzero(data == 10) + 1)
    begins = np.append(begins[begins < len(data)], len(data)).astype(np.int64)
    firsts = np.searchsorted(begins[:-1], block.starts)
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(_KIND[kind][data])])[begins])
    at = np.searchsorted(words.begins, begins)
    n = np.diff(at)
    same = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if len(words.hashes) > 1:
        same[2:] = words.hashes[1:] == words.hashes[:-1]
    same = np.cumsum(same)
    repeats = np.where(n > 1, same[at[1:]] - same[np.minimum(at[:-1] + 1, len(same) - 1)], 0)
    some, letters = np.maximum(n, 1), np.maximum(count("letters"), 1)
    features = np.stack([
        np.ones(len(n)), np.minimum(count("symbols") / some, 2), count("capitals") / letters, np.minimum(count("digits") / letters, 1),
        np.minimum(count("marks") / some, 2), repeats / some, (n < 4).astype(float), (n == 0).astype(float),
    ], axis=1)
    return Lines(features, n, firsts)


def _padded(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in order of falling line count, and for each step the number of texts that reach it."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    reach = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    return order, reach


def best_labels(model: LineModel, lines: Lines) -> np.ndarray:
    """The most probable label sequence of each text (Viterbi), all texts of a block side by side."""
    scores = lines.features @ model.state
    order, reach = _padded(lines.firsts)
    starts = lines.firsts[:-1][order]
    back = np.zeros((len(scores), 2), dtype=np.int8)
    best = np.zeros((len(order), 2))
    for t, n in enumerate(reach):
        at = starts[:n] + t
        if t:
            through = best[:n, :, None] + model.step
            back[at] = through.argmax(axis=1)
            best[:n] = through.max(axis=1)
        best[:n] += scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    current = best.argmax(axis=1)
    for t in range(len(reach) - 1, -1, -1):
        at = starts[: reach[t]] + t
        labels[at] = current[: reach[t]]
        current[: reach[t]] = back[at, current[: reach[t]]]
    return labels


def fit_lines(features: np.ndarray, firsts: np.ndarray, bad: np.ndarray, steps: int = 150) -> LineModel:
    """Maximise the probability of the texts' labels, every line having its text's label; both classes weigh the same."""
    order, reach = _padded(firsts)
    starts, bad = firsts[:-1][order], bad[order].astype(np.int64)
    weight = np.where(bad == 1, 0.5 / max(np.diff(firsts)[order][bad == 1].sum(), 1), 0.5 / max(np.diff(firsts)[order][bad == 0].sum(), 1))
    state, step = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    sums = [np.zeros(features.shape[1] * 2 + 4) for _ in range(2)]
    for turn in range(1, steps + 1):
        scores = features @ state
        forward = np.zeros((len(features), 2))
        for t, n in enumerate(reach):
            at = starts[:n] + t
            forward[at] = scores[at] + (np.logaddexp.reduce(forward[at - 1][:, :, None] + step, axis=1) if t else 0)
        grad_state, grad_step = np.zeros_like(state), np.zeros_like(step)
        after = np.zeros((len(order), 2))  # log-sum of everything after the line
        total = np.zeros(len(order))
        for t in range(len(reach) - 1, -1, -1):
            n = reach[t]
            at = starts[:n] + t
            ends = n - (reach[t + 1] if t + 1 < len(reach) else 0)
            if ends:
                last = slice(n - ends, n)
                total[last] = np.logaddexp.reduce(forward[at[last]], axis=1)
            chance = np.exp(forward[at] + after[:n] - total[:n, None])
            truth = np.eye(2)[bad[:n]]
            grad_state += features[at].T @ ((truth - chance) * weight[:n, None])
            if t:
                incoming = scores[at] + after[:n]
                pair = np.exp(forward[at - 1][:, :, None] + step + incoming[:, None, :] - total[:n, None, None])
                grad_step += ((truth[:, :, None] * truth[:, None, :] - pair) * weight[:n, None, None]).sum(axis=0)
                after[:n] = np.logaddexp.reduce(step + incoming[:, None, :], axis=2)
        gradient = np.concatenate([(grad_state - 1e-4 * state).ravel(), (grad_step - 1e-2 * step).ravel()])
        sums[0] = 0.9 * sums[0] + 0.1 * gradient
        sums[1] = 0.999 * sums[1] + 0.001 * gradient**2
        move = 0.1 * (sums[0] / (1 - 0.9**turn)) / (np.sqrt(sums[1] / (1 - 0.999**turn)) + 1e-10)
        state, step = state + move[:-4].reshape(state.shape), step + move[-4:].reshape(2, 2)
    return LineModel(state, step)


def line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on about ``FIT_DOCS`` documents with a quality label; without both kinds of labels every line counts as content."""
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
    share = min(1.0, FIT_DOCS / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                lines = split_lines(block, hash_words(block, lower=False))
                rows = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.firsts[:-1], lines.firsts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(block.first, block.rows), pa.array(rows, pa.binary())], names=["quality", "features"]
                )

    # bounded by FIT_DOCS
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
    rows = sample.mapInArrow(featurise, "quality long, features binary").toPandas()
    features = [np.frombuffer(f, np.float32).reshape(-1, len(FEATURES)).astype(float) for f in rows.features]
    if rows.quality.nunique() < 2 or not sum(map(len, features)):
        return LineModel(np.tile([1.0, 0.0], (len(FEATURES), 1)), np.zeros((2, 2)))
    firsts = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    return fit_lines(np.concatenate(features), firsts, rows.quality.to_numpy() == 0)


def _repeat_words(words: Words) -> np.ndarray:
    """For each text, the words that lie in a run of three words found at least twice in it."""
    h, owner = words.hashes, words.owner()
    covered = np.zeros(len(h), dtype=bool)
    if len(h) > 2:
        run = mix(mix(mix(h[:-2]) * BASE + h[1:-1]) * BASE + h[2:]) + owner[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        _, which, counts = np.unique(run[inside], return_inverse=True, return_counts=True)
        at = inside[counts[which] > 1]
        for i in range(3):
            covered[at + i] = True
    return np.bincount(owner[covered], minlength=len(words.firsts) - 1)


def _repeated_lines(text: str | None) -> int:
    seen: set[str] = set()
    repeats = 0
    for line in (text or "").split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    return repeats


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def assess_lines(docs: DataFrame, model: LineModel, least_content: float = LEAST_CONTENT, text_col: str = "text") -> DataFrame:
    """The input rows with word, symbol and repetition counts, ``content_share``, ``base_failed`` and ``kept``.

    Texts with fewer than 50 words, or with more than half of their words in
    repeated three-word runs, fail the base rules; null and empty texts are among
    them, with all counts 0.  Existing columns of the new names are replaced.
    """
    docs = docs.drop(*COUNTS, "content_share", "base_failed", "kept")
    added = [*[StructField(name, LongType()) for name in COUNTS], StructField("content_share", DoubleType())]
    schema = StructType([*docs.schema.fields, *added])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = np.zeros((len(COUNTS), batch.num_rows), dtype=np.int64), np.zeros(batch.num_rows)
            for block in blocks(batch.column(at)):
                words = hash_words(block, lower=False)
                lines = split_lines(block, words)
                n = np.diff(words.firsts)
                points = np.concatenate([[0], np.cumsum(_KIND["points"][block.data])])
                letters = np.concatenate([[0], np.cumsum(points[words.ends] - points[words.begins])])
                symbols = np.concatenate([[0], np.cumsum(_KIND["symbols"][block.data])])
                content = np.concatenate([[0], np.cumsum(np.where(best_labels(model, lines) == 0, lines.words, 0))])
                here = slice(block.first, block.first + block.rows)
                counts[:, here] = [n, np.diff(letters[words.firsts]), np.diff(symbols[block.starts]), np.zeros(block.rows), _repeat_words(words)]
                shares[here] = np.diff(content[lines.firsts]) / np.maximum(n, 1)
            counts[3] = [_repeated_lines(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, counts), pa.array(shares)], names=[*batch.schema.names, *COUNTS, "content_share"])

    assessed = docs.mapInArrow(run, schema)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return assessed.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the verdict of the line labels for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_model(docs, read_table(spark, tables_dir, "labels"))
    return assess_lines(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
