import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.rows import SCHEMA, odd_rows, sentence
from tidemill.llm import perplexity
from tidemill.llm.perplexity import discounts, fit_words, judge_perplexity, score_words


def plain_model(texts: list[str]):
    """Interpolated modified Kneser-Ney over word pairs, word by word."""
    pairs = Counter()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip([None, *words], words))
    places = Counter(w for _, w in pairs)
    after, alone = discounts(Counter(pairs.values())), discounts(Counter(places.values()))
    followers = defaultdict(list)
    for (v, _), n in pairs.items():
        followers[v].append(n)
    spare = sum(alone[min(n, 3) - 1] for n in places.values()) / len(pairs) / (len(places) + 1)

    def probability(v, w):
        share = spare + (max(places[w] - alone[min(places[w], 3) - 1], 0) / len(pairs) if w in places else 0)
        if v not in followers:
            return share
        total, n = sum(followers[v]), pairs[v, w]
        return (n - after[min(n, 3) - 1] if n else 0) / total + share * sum(after[min(k, 3) - 1] for k in followers[v]) / total

    return probability, places


def test_equals_plain_kneser_ney(spark, monkeypatch):
    trusted = [sentence(i % 30, 40) + " the end of the text" for i in range(80)]
    texts = [trusted[0], sentence(900, 50), "unseen words only", "the the THE end", "the", "", None, sentence(3, 20) + " unseen " + sentence(4, 20)]
    probability, places = plain_model(trusted)
    assert sum(probability("the", w) for w in places) + probability("the", "unseen") == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "CAST(NULL AS STRING) AS lang")
    for frequent in (1, 50, 1 << 20):  # none, some and all terms are looked up where the documents are read
        monkeypatch.setattr("tidemill.llm.perplexity.FREQUENT", frequent)
        found = {r.doc_id: r for r in score_words(docs, fit_words(spark.createDataFrame([(t,) for t in trusted], "text string"))).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = (text or "").lower().split()
            assert found[i].n_words == len(words)
            if words:
                log = sum(math.log(probability(v, w)) for v, w in zip([None, *words], words))
                assert found[i].perplexity == pytest.approx(math.exp(-log / len(words)), rel=1e-5)
            else:
                assert found[i].perplexity is None


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    ids = docs.select("doc_id")
    found = judge_perplexity(docs, ids)
    assert found.columns == ["doc_id", "lang", "n_words", "perplexity", "kept"] and found.count() == docs.count()
    assert judge_perplexity(docs.limit(0), ids).count() == 0 and judge_perplexity(docs, ids.limit(0)).where("kept").count() == 6


def test_terms_travel_in_slices_and_leave_nothing_behind(spark, monkeypatch):
    """No table of a slice holds more than a part of the pairs, and only the result stays."""
    monkeypatch.setattr(perplexity, "FREQUENT", 1)
    sizes, real = {}, perplexity.keep

    def keep(df, label):
        kept = real(df, label)
        sizes.setdefault(label, []).append(kept.count())
        return kept

    monkeypatch.setattr(perplexity, "keep", keep)
    texts = [sentence(i, 60) for i in range(40)]
    rows = [(i, text, "en") for i, text in enumerate(texts)] + [(3, texts[3], "en")] * 2 + [(None, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    folder = Path(spark.conf.get("spark.checkpoint.dir")) / "tidemill-llm"
    before = set(folder.glob("*"))
    found = judge_perplexity(docs, docs.select("doc_id").where("doc_id < 30")).collect()
    assert len(found) == len(rows)
    same = [r for r in found if r.doc_id == 3]
    assert len(same) == 3 and len({round(r.perplexity, 6) for r in same}) == 1 and {r.n_words for r in same} == {len(texts[3].split())}
    assert len(sizes["pair-counts"]) > 1 and max(sizes["pair-counts"]) < sum(sizes["pair-counts"]) / 2
    assert [path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before] == ["perplexity"]
