"""Whitening of embeddings by the exact characteristic polynomial of their scatter matrix.

Components become whole numbers, so their scatter matrix is known exactly from
one pass over the vectors.  Its characteristic polynomial is computed modulo
many primes, each in a task of its own, and put together by the Chinese
remainder theorem.  All its roots are real, so the number of sign changes
among the coefficients of the shifted polynomial tells how many lie above any
point: halving finds every eigenvalue to far more digits than a double has,
repeated ones included.  The eigenvectors follow by inverse iteration.

What meets in one place depends on the vectors' length only, never on their
number.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole steps for each unit of a component.
STEPS = 64
#: Most components returned.
COMPONENTS = 32
#: Binary digits of an eigenvalue after the point.
DIGITS = 64
#: Vectors multiplied at once, and bits of the limbs that large numbers are cut into: products stay exact in doubles.
ROWS, LIMB = 4096, 20


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is not empty and holds finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) <> double('infinity'))")


def whole(column: pa.Array) -> np.ndarray:
    """Components as whole numbers; rows are vectors.

    A constant added to all of them would change neither distances nor
    components, so there is none here.  Numbers stop at 2^62.
    """
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(np.clip(STEPS * flat.reshape(len(column), -1), -2.0**62, 2.0**62)).astype("i8")


def limbs(x: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as sums of small ones times powers of ``2 ** LIMB``."""
    cut = []
    while np.abs(x).max(initial=0) >= 1 << LIMB:
        cut.append((x & ((1 << LIMB) - 1)).astype("f8"))
        x = x >> LIMB
    return [*cut, x.astype("f8")]


def products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of whole numbers as Python integers, without rounding."""
    parts, total = limbs(y), np.zeros((y.shape[1],) * 2, object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total += (a.T @ b).astype("i8").astype(object) << LIMB * (i + j)
    return total


def _split(numbers) -> list[list[int]]:
    """Whole numbers as six 32-bit limbs each, the last with the sign, which Spark can add up exactly."""
    return [[*((int(v) >> 32 * k) & 0xFFFFFFFF for k in range(5)), int(v) >> 160] for v in numbers]


def _moments(batches):
    """Number of vectors of every length, and the sums and products of their components, by cell."""
    held: dict[int, list] = {}
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for d in np.unique(lengths).tolist():
            part = batch.column("vector").filter(pa.array(lengths == d))
            for start in range(0, len(part), ROWS):
                y = whole(part.slice(start, ROWS))
                y = np.concatenate([np.ones((len(y), 1), "i8"), y], axis=1)
                held[d] = held.get(d, 0) + products(y)
    for d, total in held.items():
        above = np.triu_indices(d + 1)
        limbs = np.array(_split(total[above]), "i8").T
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(above[0]), d), pa.int32()), pa.array(np.arange(len(above[0])), pa.int32()), *map(pa.array, limbs)],
            ["d", "cell", *(f"l{k}" for k in range(6))])


def moments(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number of vectors, sums and sums of products, as Python integers; None without vectors.

    Vectors of another length than most are refused.
    """
    cells = rows.select("vector").mapInArrow(_moments, "d int, cell int, " + ", ".join(f"l{k} long" for k in range(6)))
    found = cells.groupBy("d", "cell").agg(*[F.sum(f"l{k}").alias(f"l{k}") for k in range(6)]).collect()
    if not found:
        return None
    if len({r.d for r in found}) > 1:
        raise ValueError(f"vectors of different lengths: {sorted({r.d for r in found})}")
    d = found[0].d
    total, above = np.zeros((d + 1, d + 1), object), np.triu_indices(d + 1)
    for r in found:
        i, j = above[0][r.cell], above[1][r.cell]
        total[i, j] = total[j, i] = sum(int(r[f"l{k}"]) << 32 * k for k in range(6))
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def is_prime(n: int) -> bool:
    """Miller and Rabin's test, exact for 32-bit numbers with these bases."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    return all(x in (1, n - 1) or any(pow(x, 2 ** k, n) == n - 1 for k in range(1, twos))
               for x in (pow(base, (n - 1) >> twos, n) for base in (2, 3, 5, 7)))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo ``p`` below 2^31, highest power first, through the matrix's Hessenberg form."""
    h, d = np.array(matrix % p, "i8"), len(matrix)
    for k in range(d - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        swap = [k + 1, k + 1 + int(pivots[0])]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        times = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - times[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * times % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from those before.
    found = np.zeros((d + 1, d + 1), "i8")
    found[0, 0] = 1
    for k in range(1, d + 1):
        found[k, 1:] = found[k - 1, :-1]
        factors, chain = np.zeros(k, "i8"), 1
        for i in range(k - 1, -1, -1):
            factors[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else chain
        found[k] = (found[k] - (found[:k] * factors[:, None] % p).sum(axis=0)) % p
    return found[d, ::-1]


def characteristic_polynomial(rows: DataFrame, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric matrix of whole numbers without negative eigenvalues, highest power first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # By Maclaurin's inequality, no coefficient is larger than with all eigenvalues equal.
    bound = 2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)) + 1
    primes, product, p = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(p):
            primes.append(p)
            product *= p
        p -= 2

    def reduced(batches):
        for batch in batches:
            kept = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(kept, pa.list_(pa.int64()))], ["p", "remainders"])

    spark = rows.sparkSession
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(reduced, "p long, remainders array<long>")
    total = [0] * (d + 1)
    for r in found.collect():
        rest = product // r.p
        unit = rest * pow(rest, -1, r.p)
        total = [t + unit * x for t, x in zip(total, r.remainders)]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def above(polynomial: list[int], x: int) -> int:
    """How many roots are larger than ``x``, if all are real: the sign changes of the polynomial shifted by ``x``."""
    shifted = list(polynomial)
    for end in range(len(shifted) - 1, 0, -1):
        for k in range(1, end + 1):
            shifted[k] += x * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in polynomial:
        total = total * x + c
    return total


def largest_roots(polynomial: list[int], top: int, count: int, digits: int = DIGITS) -> list[int]:
    """The ``count`` largest roots, repeated ones as often as they occur, times ``2 ** digits`` and rounded up.

    ``top`` is no smaller than any root.  Intervals are halved until each
    holds one root, whose place the polynomial's sign then tells.
    """
    scaled = [c << digits * k for k, c in enumerate(polynomial)]
    found, open_ = [], [(-1, top << digits, len(polynomial) - 1, 0)]
    while open_:
        low, high, over_low, over_high = open_.pop()
        if over_high >= count or over_low == over_high:
            continue
        if over_low - over_high == 1:
            # Above the interval, the sign is that of (-1) to the number of roots there.
            sign = -1 if over_high % 2 else 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if value(scaled, middle) * sign >= 0 else (middle, high)
        if high - low == 1:
            found += [high] * (over_low - over_high)
            continue
        middle = (low + high) // 2
        over = above(scaled, middle)
        open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return sorted(found, reverse=True)[:count]


def null_vectors(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors for known eigenvalues in falling order, by inverse iteration; columns are vectors.

    Vectors of equal or very near eigenvalues are kept at right angles.
    """
    random, d = np.random.default_rng(0), len(matrix)
    found, size = np.zeros((d, len(values))), np.abs(matrix).max()
    for k, e in enumerate(values):
        near = found[:, :k][:, values[:k] - e < 1e-6 * size]
        vector = random.normal(size=d)
        # A shift in the last digits keeps the matrix regular.
        shifted = matrix - (e + 4e-16 * size) * np.eye(d)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector -= near @ (near.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main components, each scaled to variance one.

    A component ``c`` of a vector counts as the whole number ``floor(64 c)``.
    Returns for each vector and component, from 1
    by falling variance: ``vec_id``, ``component``, ``n`` (vectors in all),
    ``deviation`` (exact squared distance of ``n`` times the vector from the
    sums of all; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest
    difference of the results' covariance from the identity).

    Rows with a null or empty vector or a null or non-finite entry are left
    out.  Repeated rows count again.  There are no more components than
    directions in which vectors differ, so an empty table, a single vector or
    equal ones give no rows.  Vectors of different lengths are an error.
    Other columns are ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = usable(vectors, id_col, vector_col)
    known = moments(rows)
    scatter = None if known is None else known[0] * known[2] - np.outer(known[1], known[1])
    if scatter is None or not scatter.any():
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, _ = known
    trace = int(np.trace(scatter))
    polynomial = characteristic_polynomial(rows, scatter)
    roots = [r for r in largest_roots(polynomial, trace + 1, min(components, len(scatter))) if r > 0]
    # Eigenvalues of n * n times the covariance.
    values = np.array([r / 2**DIGITS for r in roots])
    axes = null_vectors(scatter.astype("f8"), values) * (n / np.sqrt(values))
    explained = values / trace

    def centred(column):
        """``n`` times the vectors less their sums, exact, and the whitened vectors."""
        y = whole(column)
        fits = int(np.abs(y).max(initial=0)) * n + int(np.abs(sums).max()) < 2**63
        away = n * y - sums.astype("i8") if fits else n * y.astype(object) - sums
        return away, (away / n).astype("f8") @ axes

    def covariance(batches):
        total, ones = np.zeros((len(values) + 1,) * 2), None
        for batch in batches:
            _, white = centred(batch.column("vector"))
            ones = np.concatenate([np.ones((len(white), 1)), white], axis=1)
            total += ones.T @ ones
        if ones is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "x"])

    cells = rows.select("vector").mapInArrow(covariance, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).orderBy("cell")
    total = np.array([r.x for r in cells.collect()]).reshape((len(values) + 1,) * 2) / n
    error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(values))).max())

    def projected(batches):
        m = len(values)
        for batch in batches:
            away, white = centred(batch.column("vector"))
            if away.dtype == object or float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] >= 2**63:
                exact = [int(d) if d < 2**63 else None for d in (away.astype(object) ** 2).sum(axis=1)]
            else:
                exact = (away * away).sum(axis=1)
            each = pa.array(np.repeat(np.arange(len(white)), m))
            size = len(white) * m
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, m + 1, dtype="i4"), len(white))), pa.array(np.full(size, n)),
                 pa.array(exact, pa.int64()).take(each), pa.array(white.ravel()), pa.array(np.tile(explained, len(white))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)
