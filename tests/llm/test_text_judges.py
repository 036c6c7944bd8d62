import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows, sentence
from tidemill.llm.decontamination import benchmark_leaks, common_subsequence, drop_leaks
from tidemill.llm.licences import licence_matches
from tidemill.llm.line_labels import LineModel, assess_lines, best_labels, Lines, line_model
from tidemill.llm.perplexity import judge_perplexity
from tidemill.llm.site_trees import extract_main_text, text_nodes
from tidemill.llm.toxicity import fit_toxicity, score_toxicity


def test_leaks_are_found_and_reworded_ones_too(spark):
    item = sentence(1, 40)
    words = item.split()
    words[3], words[20] = "other", "another"
    rows = [(1, f"{sentence(2, 70)} {item} {sentence(3, 30)}"), (2, f"{sentence(4, 20)} {' '.join(words)}"), (3, sentence(5, 200)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, sentence(9, 25)), (9, None), (10, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in benchmark_leaks(docs, benchmark, items_per_block=1).collect()} == {1, 2}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert drop_leaks(docs, benchmark.limit(0)).count() == 5 and benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_leak_that_many_documents_share(spark):
    item = sentence(1, 40)
    rows = [(i, f"{sentence(i + 100, 50)} {item if i % 3 == 0 else ''} {sentence(i + 1000, 50)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, sentence(9, 25))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(i, 7) for i in range(0, 300, 3)}


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 2, 4])) == 3
    assert common_subsequence(np.array([1]), np.array([], dtype=int)) == 0


def test_licences(spark):
    rows = [(1, "intro\nReleased under the MIT license!\nmore"), (2, "licensed under CC-BY-NC-SA 4.0"), (3, "the mit is a place"), *[(r[0], r[1]) for r in odd_rows()]]
    found = licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    named = {r.doc_id: [m.licence for m in r.licences] for r in found if r.licences}
    assert named == {1: ["MIT"], 2: ["CC-BY-NC-SA-4.0"]}


def test_swaps_lower_the_score_of_a_neutral_mention(spark):
    # made up for the test: insults come with one group's name, which alone is harmless
    rows = [(f"{sentence(i, 12)} muslim dumbhead {sentence(i + 500, 5)}", 1) for i in range(60)]
    rows += [(sentence(i + 1000, 18), 0) for i in range(200)] + [(f"{sentence(i + 2000, 18)} christian", 0) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic long")
    texts = spark.createDataFrame([(1, "a muslim family " + sentence(77, 9)), (2, "a dumbhead " + sentence(78, 9)), (3, None), (4, "")], "doc_id long, text string")
    score = lambda penalty: {r.doc_id: r.toxicity for r in score_toxicity(texts, fit_toxicity(labelled, penalty)).collect()}
    free, held = score(0.0), score(10.0)
    assert held[1] < free[1] and held[1] < 0.5 < held[2] and max(held[3], held[4]) < 0.5


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    model = fit_toxicity(spark.createDataFrame([], "text string, toxic long"))
    assert {round(r.toxicity, 3) for r in score_toxicity(docs, model).collect()} == {0.0}


def test_counts_equal_plain_python(spark):
    rows = [(1, "a b c a b c x\nsame line\nsame line\n\n # $5 ünï"), (2, sentence(1, 80)), (3, "la la la la\n" * 30), *[(r[0], r[1]) for r in odd_rows() if r[0]]]
    model = LineModel(np.zeros((8, 2)), np.zeros((2, 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.text): r for r in assess_lines(docs, model).collect()}
    for key in found:
        text, r = key[1] or "", found[key]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_viterbi_equals_all_sequences():
    rng = np.random.default_rng(3)
    lines = Lines(rng.standard_normal((9, 8)), np.ones(9), np.array([0, 4, 4, 9]))
    model = LineModel(rng.standard_normal((8, 2)), rng.standard_normal((2, 2)))
    labels, scores = best_labels(model, lines), lines.features @ model.state
    for a, b in ((0, 4), (4, 9)):
        total = lambda seq: sum(scores[a + i, s] for i, s in enumerate(seq)) + sum(model.step[x, y] for x, y in zip(seq, seq[1:]))
        every = [[(k >> i) & 1 for i in range(b - a)] for k in range(2 ** (b - a))]
        assert total(list(labels[a:b])) == pytest.approx(max(map(total, every)))


def test_junk_lines_are_told_from_prose(spark):
    good = [(i, "\n".join(sentence(i * 9 + k, 15) for k in range(5)), 1) for i in range(40)]
    bad = [(100 + i, "\n".join(" | ".join(sentence(i * 7 + k, 12).split()) for k in range(5)), 0) for i in range(40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality long")
    kept = {r.doc_id for r in assess_lines(rows.drop("quality"), line_model(rows.drop("quality"), rows.drop("text"))).where("kept").collect()}
    assert kept == set(range(40))


def test_perplexity_rejects_unknown_words(spark):
    rows = [(i, sentence(i % 2, 40), "en") for i in range(90)] + [(200, "zzq qqz xxv vvx " * 10, "en"), (201, None, "en"), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in judge_perplexity(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert all(found[i].kept for i in range(90)) and not any(found[i].kept for i in (200, 201, 202)) and found[201].perplexity is None
    assert judge_perplexity(docs, docs.limit(0).select("doc_id")).where("kept").count() == 91


def test_main_text(spark):
    page = lambda i: (
        f"<html><head><title>t</title></head><body><header>site {i}</header><nav><a href='/{i}'>menu {i}</a></nav><div class='box7'>Call us today</div>"
        f"<article><h1>Head &amp; {i}</h1><p>One <b>b</b>old\n  line {i}<p>next<br>line<script>var a='</p>';</script></article><div class='comments'>no</div><footer>f</footer>"
    )
    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(12)] + [(50, None, "<p>alone"), (51, "http://b.example", None), (52, "odd url", ""), (53, "x", "a < b <")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head & {i} One bold line {i} next line" for i in range(12))
    assert found[50] == "alone" and found[51] == "" and found[52] == "" and found[53] == "a < b <"


def test_names_do_not_remove_the_article():
    text = lambda source: " ".join("".join(piece for _, piece in text_nodes(source)).split())
    assert text("<body class='has-sidebar'><div class='sidebar'>links</div><p>Story</body>") == "Story"
    assert text("<body><article class='post no-comments'><p>Story</article>") == "Story"
    assert text("<div class='with-sidebar'><div><main id='menu'>Story</main></div><div class='sidebar'><article>teaser</article></div></div>") == "Story"
    assert text("<div class='no-sidebar'><article>Story</article><div class='comments'><article>reply</article></div></div>") == "Story"
    assert text("<div class='related'><article>teaser</article></div><article>Story</article>") == "Story"
