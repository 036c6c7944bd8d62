import re

from tests.llm.rows import sentence
from tidemill.llm.licences import PERCENT, SENTENCE_END, TEMPLATES, licence_matches


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def plain_licences(text: str) -> set[str]:
    """Every passage against every template."""
    found = set()
    for passage in [*text.split("\n"), *re.split(SENTENCE_END, text), *re.split(r"\n[ \t\r]*\n", text), text]:
        own = bigrams(passage)
        scores = [(2 * len(own & t) / (len(own) + len(t)), -i) for i, t in enumerate(bigrams(t) for _, t in TEMPLATES)]
        best, i = max(scores)
        if best * 100 >= PERCENT:
            found.add(TEMPLATES[-i][0])
    return found


def test_equals_plain_dice(spark):
    texts = [f"{sentence(i, 12)}. {notice} {sentence(i + 99, 30)}.\n{sentence(i + 500, 20)}" for i, (_, notice) in enumerate(TEMPLATES)]
    texts += [notice.replace("the", "this", 1) for _, notice in TEMPLATES] + [notice.replace(" ", "\n", 4) for _, notice in TEMPLATES]
    found = licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {m.licence for m in r.licences} for r in found} == {i: plain_licences(text) for i, text in enumerate(texts)}


def test_notice_inside_a_line(spark):
    texts = ["All rights reserved. Released under the MIT License.", "Tool v. 3. This work is licensed under the GNU Affero General Public License, version 3. Enjoy it!", "A licence to print money. Nothing more is said."]
    found = licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [m.licence for m in r.licences] for r in found} == {0: ["MIT"], 1: ["AGPL-3.0"], 2: []}
