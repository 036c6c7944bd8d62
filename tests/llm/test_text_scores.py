import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows, sentence
from tidemill.llm import text_scores as module
from tidemill.llm.text_scores import document_scores, score_texts

COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def read(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def expected(docs, share):
    """Every text word by word, through dictionaries; ``docs`` holds pairs of a text and whether it is held out."""
    words, pairs = Counter(), Counter()
    training = [read(text) for text, held_out in docs if not held_out]
    for text in training:
        words.update(text)
    total, types = sum(words.values()), len(words)
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    frequent = {w for w, n in words.items() if n >= share * total or w is None}
    name = lambda w: w if w in frequent else 0
    for text in training:
        pairs.update(zip(map(name, [None, *text]), map(name, text)))
    after = Counter()
    for (state, _), n in pairs.items():
        after[state] += n
    root = lambda w: ((words[w] - discount if words[w] else discount * types) / total) if total else 1.0
    others = 1 - sum(root(w) for w in frequent & set(words))
    out = []
    for text, _ in docs:
        base, score, state = 0.0, 0.0, name(None)
        for w in read(text):
            base += math.log10((words[w] + 1) / (total + types + 1))
            to = name(w)
            known = root(w) if w in frequent and total else others
            score += math.log10((pairs[state, to] + module.PRIOR * known) / (after[state] + module.PRIOR)) + (0 if to != 0 or not total else math.log10(root(w) / others))
            state = to
        out.append((len(read(text)), sum(words[w] > 0 for w in read(text)), total, base, score))
    return out


@pytest.mark.parametrize("share,block", [(2.0**-20, 1 << 25), (0.002, 1 << 12)])
def test_matches_plain_traversal(spark, monkeypatch, share, block):
    monkeypatch.setattr(module, "STATE_SHARE", share)
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    monkeypatch.setattr(module, "COUNTED_BYTES", 1 << 11)
    rows = [r for r in odd_rows() if len(r[1] or "") < 20_000] + [(i, sentence(i % 35, 12) + " THE End", "en", "a", 1) for i in range(10, 60)]
    held_out = lambda r: r[0] is not None and r[0] % 5 == 2
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", F.lit("other")).withColumn("block", F.lit(1))
    got = score_texts(docs, F.col("doc_id") % 5 == 2)
    assert got.columns == COLUMNS
    want = sorted((str(r[0]), *e) for r, e in zip(rows, expected([(r[1], held_out(r)) for r in rows], share)))
    have = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got.collect())
    assert [w[:4] for w in want] == [h[:4] for h in have]
    assert all(w[4:] == pytest.approx(h[4:], abs=1e-8) for w, h in zip(want, have))


def test_scores_are_probabilities(spark):
    texts = ["a b a c", "b b a", "c", "a d e f g"]
    words = ["a", "b", "c", "d", "e", "f", "g", "unseen"]
    rows = list(enumerate(texts)) + [(100, "")] + [(200 + i, w) for i, w in enumerate(words)] + [(300 + i, f"{w} {w}") for i, w in enumerate(words)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    # "w w" has one more step than "w", from w to itself
    again = [10 ** (score[300 + i] - score[200 + i]) for i in range(len(words))]
    assert all(0 < p < 1 for p in again)
    # all texts of at most one word: less than 1 in sum, as longer ones have the rest
    assert 0 < 10 ** score[100] + sum(10 ** score[200 + i] for i in range(len(words))) < 1


def test_no_training_texts_and_no_documents(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in score_texts(docs, F.lit(True)).collect()} == {(0, 0, 0.0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_held_out_documents_are_likelier_than_by_counts(spark):
    got = document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held_out = got.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert got.count() == 1000 and 100 < held_out[2] < 200 and held_out[0] > 0.95 * held_out[1]


def test_arcs_of_a_block_take_little_memory_and_leave_in_parts(monkeypatch):
    monkeypatch.setattr(module, "READ_BYTES", 1 << 16)
    monkeypatch.setattr(module, "MERGED_KEYS", 1 << 12)
    text = sentence(1, 8_000)
    docs = pa.record_batch({"text": [text] * 100, "held_out": [i % 2 == 0 for i in range(100)]})
    states = module.States(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, 1, 0.5)
    parts = list(module._requests(states)((pa.scalar(7),), iter([docs])))
    words = read(text)
    assert max(p.num_rows for p in parts) <= 1 << 12 and sum(p.num_rows for p in parts) == len(set(words)) + 1  # one pair: all words share a state
    assert sum(sum(p["n"].to_pylist()) for p in parts) == 2 * 50 * len(words) and {b for p in parts for b in p["block"].to_pylist()} == {7}

    keys = np.arange(50_000)
    tracemalloc.start()
    merged, n = module._merged_early((keys.copy(), np.ones(len(keys), np.int32)) for _ in range(100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (merged == keys).all() and (n == 100).all()
    assert peak < 20 * keys.nbytes  # the runs alone are 150 times that
