from itertools import combinations

from tests.llm.rows import SCHEMA, odd_rows, sentence
from tidemill.llm.components import connected_components
from tidemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for p in places:
        words[p] = f"changed{p}"
    return " ".join(words)


def brute_force(rows: list[tuple], size: int) -> dict[int, int]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_brute_force(spark):
    base = sentence(3, 120)
    rows = [(i, edited(base, list(range(i % 7, i % 7 + 12 * (i % 5), 12))), "en", "a", 0) for i in range(60)]
    rows += [(100 + i, sentence(i, 40 + i), "en", "a", 0) for i in range(20)] + [(200, base.upper(), "en", "a", 0), (201, "", "en", "a", 0), (202, None, "en", "a", 0)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays(spark):
    text = sentence(5, 60)
    rows = [(3, text, "en", "a", 1), (3, text, "en", "a", 1), (2, text + " end", "en", "a", 1), (9, sentence(6, 60), "en", "a", 1), *odd_rows()]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in left.collect())
    assert ids == sorted(["None", "None", "1", "2", "2", "3", "4", "5", "6", "7", "9"])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
