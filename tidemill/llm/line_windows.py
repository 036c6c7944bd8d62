"""Removal of passages that repeat across documents, line by line.

Every run of three consecutive lines is hashed, and every shorter run of over 50
words.  Blank lines do not count, and a line of over 50 words counts as one line
for each sentence.  A run that occurs more than once in the whole table keeps its
first occurrence, by document id and then by position; what later occurrences
cover is removed.  Overlapping runs cover a longer passage together, so a
repeated passage goes as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.tables import read_table

WINDOW_LINES = 3
#: Runs of more words are passages however few lines they take up, and lines of more words are cut into sentences.
LONG_WORDS = 50
#: A sentence's last characters, with the white space before the next one.
SENTENCE_END = r"((?:[.!?][\"')\]]{0,2}\s{1,4}|[。！？])(?=\S))"


def _squeezed(text: Column) -> Column:
    # most texts have single spaces only, which is seen faster than replaced
    other = reduce(or_, (F.contains(text, F.lit(space)) for space in ("  ", "\t", "\r", "\f", "\x0B")))
    return F.trim(F.when(other, F.regexp_replace(text, r"[ \t\r\f\x0B]+", " ")).otherwise(text))


def _n_words(squeezed: Column) -> Column:
    return F.size(F.split(squeezed, " "))


def _pieces(text_col: str) -> Column:
    """``(line, text)`` of each line, or of each sentence of a long line, in order."""
    # so many words have twice as many characters, which are counted faster
    long = lambda x: (F.length(x) > 2 * LONG_WORDS) & (_n_words(_squeezed(x)) > LONG_WORDS)
    # a line has no line feed of its own, so one can mark where its sentences end
    parts = lambda x: F.when(long(x), F.split(F.regexp_replace(x, SENTENCE_END, "$1\n"), "\n")).otherwise(F.array(x))
    return F.flatten(F.transform(
        F.split(text_col, "\n"), lambda x, i: F.transform(parts(x), lambda part: F.struct(i.alias("line"), part.alias("text")))
    ))


def repeated_line_positions(docs: DataFrame, window: int = WINDOW_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positions of lines and sentences to remove: ``doc_id, text_hash, removed`` (sorted, distinct), for affected rows only.

    Lines are compared after trimming and with runs of white space as one space.
    Blank lines within a repeated run go with it.
    """
    squeezed = F.transform(_pieces(text_col), lambda p: _squeezed(p["text"]))
    full = F.filter(
        F.transform(squeezed, lambda x, i: F.struct(i.alias("at"), F.when(x != "", F.xxhash64(x)).alias("hash"), _n_words(x).alias("words"))),
        lambda x: x["hash"].isNotNull(),
    )

    def runs_of(n: int) -> Column:
        def run(x: Column, i: Column) -> Column:
            part = [x, *[F.get("h", i + k) for k in range(1, n)]]
            whole = i + n <= F.size("h")
            if n < window:
                whole = whole & (sum((y["words"] for y in part[1:]), x["words"]) > LONG_WORDS)
            return F.when(whole, F.struct(x["at"].alias("at"), part[-1]["at"].alias("to"), F.xxhash64(*[y["hash"] for y in part]).alias("run")))

        return F.filter(F.transform("h", run), lambda r: r.isNotNull())

    runs = (
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), full.alias("h"))
        .select("doc_id", "text_hash", F.explode(F.concat(*[runs_of(n) for n in range(1, window + 1)])).alias("r"))
        .select("doc_id", "text_hash", "r.*")
    )
    runs = keep(runs, "line-runs")
    often = keep(runs.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    repeats = keep(runs.join(often, "run"), "repeats")
    # rows that repeat both id and text count as one document, so that they are treated alike
    place = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text_hash", "at")
    # kept apart, so that the join can split the rows of a very common run
    first = keep(repeats.groupBy("run").agg(F.min(place).alias("first")), "first-runs")
    later = repeats.join(first, "run").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "to"))))).alias("removed")
    )


def drop_repeated_lines(
    docs: DataFrame, window: int = WINDOW_LINES, id_col: str = "doc_id", text_col: str = "text", removed_name: str = "removed_lines"
) -> DataFrame:
    """The input rows with repeated passages cut out of the text, and ``removed_lines``, the positions (from 0) of lines cut wholly or in part.

    Null texts stay as they are.  A text whose lines all go becomes empty.  Rows that repeat both id and text get
    the same result.
    """
    found = repeated_line_positions(docs, window, id_col, text_col).select(
        F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("removed").alias("_cut")
    )
    docs = docs.drop(removed_name)
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("_cut_id")) & (F.xxhash64(text_col) == F.col("_cut_hash")), "left")
    joined = joined.withColumn("_pieces", F.when(F.col("_cut").isNotNull(), _pieces(text_col)))
    joined = joined.withColumn("_left", F.filter("_pieces", lambda x, i: ~F.array_contains("_cut", i)))
    lines = F.array_distinct(F.transform("_cut", lambda i: F.get("_pieces", i)["line"]))
    new_line = lambda x, i: (i > 0) & (F.get("_left", i - 1)["line"] != x["line"])
    left = F.array_join(F.transform("_left", lambda x, i: F.concat(F.when(new_line(x, i), "\n").otherwise(""), x["text"])), "")
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(left)
    return joined.select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns],
        F.coalesce(lines, F.array().cast("array<int>")).alias(removed_name),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or line already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumn("n_removed", F.size("removed_lines").cast("long"))
