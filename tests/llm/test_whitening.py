"""Whitening against exact sums and a dense eigenvalue solver."""

import numpy as np
import pytest

from sectorflow.llm import whitening


def plain(vectors, most=8):
    """n, exact squared deviations, eigenvalues and whitened values of usable vectors."""
    x = np.floor(np.array(vectors, float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    deviation = [sum(int(v) ** 2 for v in row) for row in n * x - total]
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return n, deviation, values / np.trace(centred.T @ centred / n), centred @ axes / np.sqrt(values)


def check(got, keys, vectors, exact=1e-9):
    n, deviation, explained, white = plain(vectors)
    rows = {(r.vec_id, r.component): r for r in got}
    assert len(rows) == len(got) == len(keys) * len(explained)
    signs = [np.sign(rows[keys[0], c + 1].whitened * white[0, c]) for c in range(len(explained))]
    for i, key in enumerate(keys):
        for c, share in enumerate(explained):
            r = rows[key, c + 1]
            assert (r.n, r.deviation) == (n, deviation[i])
            assert abs(r.whitened - signs[c] * white[i, c]) < exact and abs(r.explained / share - 1) < 1e-9 and r.identity_error < 1e-9


def test_equals_dense_solver(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    known = rows.collect()
    got = whitening.whiten(rows.repartition(7)).collect()
    check(got, [r.vec_id for r in known], [r.embedding for r in known])


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(40, 5)) * [5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    bad = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    rows = [(i, v, "x") for i, v in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    check(whitening.whiten(frame).collect(), list(range(40)), good)


@pytest.mark.parametrize("vectors, usable", [([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 9, 0), ([[0.0, 2.0], [1.0, 2.0], [1.0, 2.0]], 1), ([None], None)])
def test_components_without_variance(spark, vectors, usable):
    got = whitening.whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()
    assert len(got) == (0 if usable is None else 2 * len(vectors))
    assert all((r.whitened is not None) == (r.component <= (usable or 0)) for r in got)


@pytest.mark.parametrize("case", ["random", "equal values", "blocks", "graded", "low rank"])
def test_directions_of_hard_matrices(case):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(30, 30))
    if case == "equal values":
        a = np.linalg.qr(a)[0] * 3.0
    elif case == "blocks":
        a = np.diag([4.0, 4.0, 4.0, 2.0, 2.0] + [1.0] * 25)
    elif case == "graded":
        a = a * np.logspace(0, -12, 30)
    elif case == "low rank":
        a = a[:, :4] @ rng.normal(size=(4, 30))
    squares, axes = whitening.principal_directions(np.linalg.qr(a, mode="r"), 8)
    want = np.linalg.svd(a, compute_uv=False)[:8] ** 2
    assert np.allclose(squares, want, rtol=1e-12, atol=1e-26 * want[0])
    kept = axes[:, want > 1e-20 * want[0]]
    assert np.abs(kept.T @ kept - np.eye(kept.shape[1])).max() < 1e-10
    assert np.abs(a.T @ (a @ kept) - kept * squares[:kept.shape[1]]).max() < 1e-12 * want[0]
