"""Embedding whitening by a QR reduction and a bidiagonal qd solver.

Each task centres its rows and reduces them to one triangular factor; groups of tasks combine
theirs, so only a square matrix of the embeddings' width reaches the driver.  There Householder
reflections make it bidiagonal, the differential qd algorithm finds its singular values to high
relative accuracy, and twisted factorisations give the directions.  Entries are counted in whole
steps of 1/1024, so sums and deviations are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table, stored

COMPONENTS = 8
STEPS, OFFSET = 1024, 100_000
#: Entries from this size on cannot be counted in steps and make a vector unusable, like infinite ones.
LARGEST = float(1 << 40)
#: Groups in which the tasks' factors are combined before the last one.
COMBINING_TASKS = 64
EPS = float(np.finfo(float).eps)


def whole_steps(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x) of the usable rows, with the entries of ``x`` as whole numbers.

    A vector with null or non-finite entries is left out, and one shorter than the longest counts
    as having null entries.
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = embeddings.where(F.col(vector).isNotNull()).where(usable)
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    rows = rows.where((F.size(vector) == width) & (F.size(vector) > 0))
    return rows.select("vec_id", F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "total": [matrix(batch.column("x")).sum(0)]})

    parts = rows.select("x").mapInArrow(add, "n long, total array<long>")
    sums = parts.select("n", F.posexplode("total").alias("pos", "total")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sorted(sums.collect())  # one row per entry of a vector
    return (found[0].n if found else 0), [r.total for r in found]


def scaled_deviations(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """n * x - total as whole numbers, with small intermediate results."""
    mean, rest = np.array([divmod(t, n) for t in total], np.int64).T
    return n * (x - mean) - rest


def triangular_factor(rows: DataFrame, n: int, total: list[int]) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    width = len(total)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            centred = scaled_deviations(matrix(batch.column("x")), n, total) / n
            factor = np.linalg.qr(np.vstack([factor, centred]), mode="r")
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId() % COMBINING_TASKS], pa.int32()), "factor": [factor.tobytes()]})

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        factor = np.zeros((0, width))
        for part in parts["factor"]:
            factor = np.linalg.qr(np.vstack([factor, np.frombuffer(part).reshape(-1, width)]), mode="r")
        return pd.DataFrame({"part": [0], "factor": [factor.tobytes()]})

    schema = "part int, factor binary"
    factors = rows.select("x").mapInArrow(reduce, schema).groupBy("part").applyInPandas(combine, schema)
    factor = np.frombuffer(factors.groupBy("part").applyInPandas(combine, schema).first().factor).reshape(-1, width)
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right orthogonal factor V, so that ``a = U B V'``."""
    a, size = a.copy(), len(a)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 1:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step; None if the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        top = d + off
        ratio = q[i + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift if top else q[i + 1] - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling."""
    values: list[float] = []
    blocks = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        # Cut where the upper diagonal no longer matters; shifts add up in ``base``.
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS * EPS * (base + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            values.append(base + q[0])
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], base), (q[cut + 1:], e[cut + 1:], base)]
        else:
            # Least eigenvalue of the last two rows, a little reduced; lower if it proves too large.
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            root = math.hypot(a - b, 2 * math.sqrt(q[-2] * e[-1]))
            shift = 0.98 * max(0.0, 2 * (a * b - q[-2] * e[-1]) / (a + b + root))
            for tried in (shift, shift / 4, shift / 64, 0.0):
                done = qd_sweep(q, e, tried)
                if done:
                    blocks.append((*done, base + tried))
                    break
    return np.array(sorted(values, reverse=True))


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of a bidiagonal matrix for the given squared singular values."""
    size, d, factor = len(diagonal), diagonal ** 2, upper / diagonal[:-1]
    tiny = d.max() * EPS ** 2
    found: list[np.ndarray] = []
    for k, value in enumerate(squares):
        for _ in range(3):  # the last correction of the value is far below rounding
            down, up = np.empty(size), np.empty(size)
            lower, higher = np.empty(size - 1), np.empty(size - 1)
            down[0], up[-1] = -value, d[-1] - value
            for i in range(size - 1):
                pivot = down[i] + d[i] or tiny
                lower[i] = d[i] * factor[i] / pivot
                down[i + 1] = lower[i] * factor[i] * down[i] - value
            for i in reversed(range(size - 1)):
                link = d[i] * factor[i] ** 2
                pivot = link + up[i + 1] or tiny
                higher[i] = d[i] * factor[i] / pivot
                up[i] = d[i] * (up[i + 1] / pivot if link else 1.0) - value
            gamma = down + up + value
            close = [v for v, s in zip(found, squares) if abs(s - squares[k]) <= 1e-9 * squares[0]]
            for twist in np.argsort(np.abs(gamma), kind="stable"):
                z = np.zeros(size)
                z[twist] = 1.0
                for i in reversed(range(twist)):
                    z[i] = -lower[i] * z[i + 1]
                for i in range(twist, size - 1):
                    z[i + 1] = -higher[i] * z[i]
                length = np.linalg.norm(z)
                vector = z / length
                for other in close * 2:  # equal values: any directions at right angles will do
                    vector = vector - (other @ vector) * other
                if np.linalg.norm(vector) > 0.1:
                    break
            vector /= np.linalg.norm(vector)
            correction = gamma[twist] / length ** 2
            if close or abs(correction) <= EPS * value:
                break
            value += correction
        found.append(vector)
    return np.array(found).T


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of a square matrix and their right vectors."""
    scale = np.abs(factor).max()
    if not scale:
        return np.zeros(min(most, len(factor))), np.eye(len(factor))[:, :most]
    diagonal, upper, right = bidiagonalise(factor / scale)
    least = np.abs(diagonal).max() * EPS * 1e-3  # far below rounding; keeps every division defined
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    squares = squared_singular_values(diagonal, upper)[:most]
    return squares * scale ** 2, right @ twisted_vectors(diagonal, upper, squares)


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings: one row per usable vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (usable vectors), deviation (squared
    distance from the mean in units of 1/n steps, exact; it fails rather than wrap beyond 64 bits),
    whitened, explained (the component's share of the variance) and identity_error (how far the
    covariance of the whitened values is from the identity).

    Repeated rows stay repeated and count each time.  Components without variance have a null
    ``whitened``; a table without usable vectors gives no rows.  Other columns are ignored.
    """
    rows = whole_steps(embeddings, vector)
    n, total = exact_sums(rows)
    if not n:
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))))
    factor = triangular_factor(rows, n, total)
    squares, directions = principal_directions(factor, components)
    spread = squares > max(squares[0], 1e-300) * (len(total) * EPS) ** 2
    projection = directions / np.where(spread, np.sqrt(squares / n), np.inf) / n
    key = embeddings.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = scaled_deviations(matrix(batch.column("x")), n, total)
            if np.abs(moved).max(initial=0).astype(float) ** 2 * len(total) < 2.0 ** 62:
                deviation = (moved * moved).sum(1)
            else:
                deviation = [sum(v * v for v in row) for row in moved.tolist()]
            white = moved @ projection
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                                             ["vec_id", "deviation", "white"])

    white = stored(rows.mapInArrow(project, f"vec_id {key}, deviation long, white array<double>"), "whitened")
    used = np.flatnonzero(spread).tolist()
    error = None
    if used:
        pairs = [F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) - float(i == j) for i in used for j in used if i <= j]
        error = max(abs(v) for v in white.agg(*(p.alias(f"c{k}") for k, p in enumerate(pairs))).first())
    shares = squares / max(np.sum(factor ** 2), 1e-300)
    known = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(bool(spread[i])).alias("spread"), F.lit(float(s)).alias("explained"))
                      for i, s in enumerate(shares)])
    values = white.select("vec_id", "deviation", F.explode(F.arrays_zip("white", known.alias("known"))).alias("c"))
    return values.select("vec_id", "c.known.component", F.lit(n).cast("long").alias("n"), "deviation",
                         F.when(F.col("c.known.spread"), F.col("c.white")).alias("whitened"), "c.known.explained",
                         F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table whitened to its first eight components."""
    return whiten(read_table(spark, root, "embeddings"))
