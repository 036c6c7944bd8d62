"""Copied pages, repeated ids and columns whose names clash with the operators' own."""

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows, sentence
from tidemill.llm.decontamination import drop_leaks
from tidemill.llm.mixing import mixed_documents
from tidemill.llm.site_trees import extract_main_text

MENU = "<div><p>Home and all the rest</p></div>"


def texts(spark, pages):
    rows = spark.createDataFrame([(i, f"https://site.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("element", ["article", "div"])
def test_articles_of_a_site_with_copied_pages_stay(spark, element):
    article = [sentence(i if i < 20 else 1000, 30) for i in range(100)]
    pages = [f"<html><body>{MENU}<{element} class=text><p>{text}</p></{element}></body></html>" for text in article]
    found = texts(spark, pages)
    assert all(text in got for text, got in zip(article, found))
    # the menu is the same on all 21 different pages
    assert found == article if element == "article" else "Home" not in "".join(found)


def test_equal_pages_and_copied_articles_stay(spark):
    assert texts(spark, ["<body><div><p>One text</p></div></body>"] * 12) == ["One text"] * 12
    pages = [f"<body><p>Page {'i' * i}</p><article><h1>Title</h1><p>One text</p></article></body>" for i in range(12)]
    assert all(got.endswith("Title One text") for got in texts(spark, pages))


@pytest.mark.parametrize(
    "html,text",
    [
        ("<article>a <svg width=1/> b</article>", "a b"), ("<article>a <svg><text>x</text></svg> b</article>", "a b"),
        ("<title-bar>a</title-bar><article>b</article>", "a b"), ("<styled-text>a</styled-text> b", "a b"),
        ('<article>a <a class="share" href=x>tell a friend</a> b <a class=link>c</a></article>', "a b c"), ("<script>x</script><p>a", "a"),
    ],
)
def test_tags_are_matched_whole(spark, html, text):
    assert texts(spark, [html]) == [text]


def test_mix_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame(odd_rows() + [(i, sentence(i, 9), "en", "src1", 9) for i in range(20, 60)], SCHEMA)
    clashing = docs.withColumns({name: F.lit("own") for name in ("whole", "cut", "rest", "key", "words", "supply")})
    pick = lambda df: sorted(str((r.doc_id, r.epoch)) for r in df.collect())
    assert pick(mixed_documents(clashing)) == pick(mixed_documents(docs)) and mixed_documents(clashing).columns == [*clashing.columns, "epoch"]


def test_a_leak_takes_no_other_row_with_it(spark):
    item = sentence(1, 40)
    leak = f"{sentence(2, 60)} {item} {sentence(3, 60)}"
    rows = [(None, leak), (None, sentence(4, 100)), (7, leak), (7, sentence(5, 100)), (8, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_leak_key", F.lit("own"))
    left = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(str(r.text) for r in left.collect()) == sorted(str(t) for _, t in rows if t != leak)
