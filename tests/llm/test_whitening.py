"""Exact scatter matrices and whitened components against plain arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from brickyard.llm import whitening


@pytest.mark.parametrize("top", [3, 300, 2**40, 2**62])
def test_products_from_bit_planes_are_exact(top):
    x = np.random.default_rng(1).integers(-top, top, (131, 5), dtype=np.int64)
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_components_match_brute_force(spark, tmp):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0, 1, (300, 6)) @ rng.normal(0, 0.4, (6, 6))).round(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[7].tolist(), "x") for i in range(50)] + rows[:2]
    odd = [(990, None, "x"), (991, [float("nan")] * 6, "x"), (992, [None] * 6, "x"), (993, [float("-inf")] + [0.0] * 5, "x"),
           (994, [1.0], "x"), (995, [], "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").write.parquet(f"{tmp}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, tmp).collect()

    steps = {i: [int(np.floor(256 * c)) for c in v] for i, v, _ in rows}
    fitted = sorted({tuple(x) for x in steps.values()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in fitted])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows) and {r.vec_id for r in got} == set(steps)
    signs = {}
    for r in got:
        e, v = values[-r.component], directions[:, -r.component]
        x = steps[r.vec_id]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        wanted = sum((c - s / n) * w for c, s, w in zip(x, sums, v)) / e**0.5
        if abs(wanted) > 1e-6:
            assert signs.setdefault(r.component, np.sign(wanted * r.whitened)) == np.sign(wanted * r.whitened)
        assert abs(abs(wanted) - abs(r.whitened)) < 1e-9 and abs(r.explained - e / values.sum()) < 1e-12
        assert r.identity_error < 1e-9


def test_vectors_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [0.5, 1.0])], schema)).collect()
    assert [(r.deviation, r.whitened, r.n) for r in same] == [(0, [], 1)] * 3
    line = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 2.0])], schema)).collect()
    assert [len(r.whitened) for r in line] == [1, 1] and abs(abs(line[0].whitened[0]) - 1) < 1e-12
