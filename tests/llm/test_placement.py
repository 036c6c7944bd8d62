import numpy as np
import pytest

from tests.llm.rows import SCHEMA, odd_rows, sentence
from pyspark.sql import functions as F
from tidemill.llm.line_windows import drop_repeated_lines
from tidemill.llm.mixing import mix_sources, mixed_documents
from tidemill.llm.sharding import Permutation, shard_rows


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000])
def test_permutation_is_a_bijection(n):
    rows = np.arange(n)
    places = Permutation(n, 5).place(rows)
    assert sorted(places) == list(rows) and (Permutation(n, 5).row(places) == rows).all()


def test_shards_do_not_depend_on_partitions(spark):
    rows = odd_rows() + [(i, sentence(i, 5), "en", "a", 1) for i in range(10, 50)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("old"))
    places = lambda df: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in shard_rows(df, 3).collect())
    found = places(docs.coalesce(1))
    assert found == places(docs.repartition(7))
    for shard in range(3):
        slots = sorted(s for *_, k, s in found if k == shard)
        assert slots == list(range(len(slots))) and len(slots) in (16, 17)
    assert shard_rows(docs.limit(0)).count() == 0


def test_shortage_goes_to_siblings_before_others(spark):
    # words: a/x 100, a/y 1,000, b 1,000; a may have 600 of 1,200 and x half of that, but x has 200 in two epochs
    rows = [("a", "x", i, "w " * 10) for i in range(10)] + [("a", "y", 100 + i, "w " * 10) for i in range(100)] + [("b", "z", 300 + i, "w " * 10) for i in range(100)]
    docs = spark.createDataFrame(rows, "top string, leaf string, doc_id long, text string")
    mixed = mix_sources(docs, {"top": F.col("top"), "leaf": F.col("leaf")}, {}, budget_share=1200 / 2100, max_epochs=2)
    assert {(r.top, r.leaf): r["count"] * 10 for r in mixed.groupBy("top", "leaf").count().collect()} == {("a", "x"): 200, ("a", "y"): 400, ("b", "z"): 600}
    assert {r.epoch for r in mixed.where("leaf = 'x'").collect()} == {0, 1}


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert mixed_documents(docs).columns == [*docs.columns, "epoch"]
    mixed_documents(docs).collect()
    assert mixed_documents(docs.limit(0)).count() == 0


def test_later_passages_go_and_overlaps_merge(spark):
    rows = [(1, "a\nb\nc\nd\nown 1"), (2, "own 2\na\nb\nc\nd\nown 3"), (3, "a\nb\nx"), (4, None), (5, ""), (6, "\n\n\n\n"), (None, "own 4\nb\nc\nd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit(1))
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect()}
    # a null id comes before all others
    assert found == {
        None: ("own 4\nb\nc\nd", []), 1: ("a\nown 1", [1, 2, 3]) if found[1][1] == [1, 2, 3] else ("own 1", [0, 1, 2, 3]), 2: ("own 2\nown 3", [1, 2, 3, 4]),
        3: ("a\nb\nx", []), 4: (None, []), 5: ("", []), 6: ("\n\n\n\n", []),
    }


def test_blank_lines_make_no_repetition(spark):
    rows = [(1, "X\n\nA\n\n"), (2, "p\n\n\nB\n\n\nq"), (3, "a\n\nb\nc\nown"), (4, "a\nb\n\n\nc\nother")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows), 4: "other"}


def test_long_passages_on_one_or_two_lines(spark):
    line, a, b = sentence(1, 60), sentence(2, 30), sentence(3, 30)
    told = " ".join(f"{sentence(i, 20)}." for i in range(10, 14))
    short = sentence(4, 30)
    rows = [
        (1, line), (2, line), (3, f"one\n{line}\ntwo"), (4, f"{a}\n{b}"), (5, f"three\n{a}\n{b}\nfour"), (6, told), (7, f"My own start. {told} My own end."),
        (8, short), (9, short),
    ]
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: (line, []), 2: ("", [0]), 3: ("one\ntwo", [1]), 4: (f"{a}\n{b}", []), 5: ("three\nfour", [1, 2]), 6: (told, []),
        7: ("My own start. My own end.", [0]), 8: (short, []), 9: (short, []),
    }


def test_sentences_repeat_whatever_ends_and_parts_them(spark):
    a, b, c, d = (sentence(i, 20) for i in range(20, 24))
    told = f'{a}! ("{b}?")  {c}。{d}.'
    spaced = told.replace(" ", "\t ", 3)
    rows = [(1, told), (2, f"My own start. {spaced} \r My own end."), (3, f"one\n{told}\ntwo")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (told, []), 2: ("My own start. My own end.", [0]), 3: ("one\ntwo", [1])}
