import hashlib
import random

import pytest

from tidemill.llm import prefix_tree as module
from tidemill.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, more=()):
    """Every node by plain enumeration."""
    talks = {c: [] for c in more}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for *_, r, t in sorted(turns)) for c, turns in talks.items()}
    nodes = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    out = []
    for start, members in nodes.items():
        below = [n for n in nodes if n[: len(start)] == start]
        ends = ",".join(map(str, sorted(c for c in members if talks[c] == start)))
        children = [n for n in below if len(n) == len(start) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        out.append((min(members), len(start), min(nodes[start[:-1]]) if start else None, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


# made-up turns
ODD = [
    (1, None, None, "hello", "x"), (1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (2, None, "", "hello", None), (None, 1, "user", "nobody's", "x"),
    (3, 5, "user", "b", "x"), (3, 5, "user", "a", "x"), (4, 1, "user", "a", "x"), (4, 2, "user", "b", "x"), (5, 1, "user", "é漢" * 50_000, "x"),
]


@pytest.mark.parametrize("cells", [1 << 14, 1 << 25])
def test_matches_enumeration(spark, monkeypatch, cells):
    rng = random.Random(3)
    rows = list(ODD)
    for conv in range(10, 150):
        for turn in range(rng.choice([1, 2, 3, 9])):
            rows.append((conv, turn, "user", "ab"[: rng.choice([1, 1, 1, 2])] * (turn + 1), "x"))
    monkeypatch.setattr(module, "MOST_CELLS", cells)
    monkeypatch.setattr(module, "SEGMENT", 4)
    more = [(1000,), (1001,), (10,), (None,)]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(more, "conv_id long"))
    assert found(got) == expected(rows, [1000, 1001])


def test_common_conversations(spark):
    rows = [(c, t, "user", f"turn {t}", "x") for c in range(300) for t in range(3)]
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_no_conversations_or_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(prefix_tree(empty)) == []
    assert found(prefix_tree(empty, spark.createDataFrame([(7,), (3,)], "conv_id long"))) == expected([], [3, 7])
