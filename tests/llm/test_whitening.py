import os

import numpy as np
import pytest

from tidemill.llm.whitening import leading_pairs, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(vectors, components):
    """The same by numpy, over the distinct fixed-point vectors."""
    fit = np.unique(vectors, axis=0)
    centred = fit - fit.mean(axis=0)
    values, own = np.linalg.eigh(centred.T @ centred / len(fit))
    values, own = values[::-1][:components], own[:, ::-1][:, :components]
    return len(fit), fit.sum(axis=0), values / centred.var(axis=0).sum(), (vectors - fit.mean(axis=0)) @ own / np.sqrt(values)


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5, 0.1], [4, 4, 4, 1, 1], [1, 1 - 1e-13, 1e-9, 0, 0], [0, 0, 0, 0, 0], [7]])
def test_leading_pairs(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = q @ np.diag(values) @ q.T
    found, vectors = leading_pairs(matrix, 3)
    assert np.allclose(found, values[:3], atol=1e-14 * 50)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * 50)


def test_matches_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), "x"), (None, good[8].tolist(), None)]
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5, [1.0] * 7, [1e30] * 6]
    df = spark.createDataFrame(rows + [(100 + i, v, "x") for i, v in enumerate(bad)], SCHEMA)
    x = np.floor(np.array([v for _, v, _ in rows], dtype=np.float64) * 256).astype(np.int64)
    n, sums, explained, whitened = expected(x, 4)
    got = {}
    for r in whiten(df).collect():
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained / explained[r.component - 1] - 1) < 1e-9
        got.setdefault((r.vec_id, r.component), []).append((r.deviation, r.whitened))
    assert sum(map(len, got.values())) == 4 * len(rows)
    sign = np.sign([got[0, k + 1][0][1] / whitened[0, k] for k in range(4)])
    for row, (vec_id, _, _) in enumerate(rows):
        for k in range(4):
            for deviation, value in got[vec_id, k + 1]:
                assert deviation == int(((n * x[row] - sums) ** 2).sum()) and abs(value - sign[k] * whitened[row, k]) < 1e-9


def test_few_directions_and_empty_tables(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "x") for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.component for r in whiten(df).collect()} == {1}
    assert whiten(df.limit(1)).count() == 0 and whiten(df.limit(0)).count() == 0
    far = [(1, [2.0**54], "x"), (2, [-(2.0**54)], "x"), (3, [2.0**54], "x")]
    assert {(r.deviation, round(r.whitened, 9)) for r in whiten(spark.createDataFrame(far, SCHEMA)).collect()} == {(None, -1.0), (None, 1.0)}
    assert {abs(round(r.whitened, 9)) for r in whiten(spark.createDataFrame(far, SCHEMA)).collect()} == {1.0}


def test_every_embedding_is_whitened(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = whitened_embeddings(spark, folder)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v))")
    assert got.count() == 4 * usable.count()
