"""Whiten embeddings: project them on their strongest components, each scaled to variance 1."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.sources.tables import read_table

COMPONENTS = 8
#: Embeddings become whole numbers of this step, moved by OFFSET.
STEPS_PER_UNIT = 1024
OFFSET = 100_000
QUADRATURE_POINTS = 8
FILTER_ROUNDS = 12
MOST_SPLITS = 30
#: Components with less than this share of the total variance are rounding noise.
LEAST_SHARE = 1e-12
LONG_MAX = 2 ** 63 - 1


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the inertia of the shifted matrix.

    Symmetric elimination leaves pivots with the signs of the eigenvalues.  Where every
    diagonal entry left is small beside the others, two rows are eliminated at once.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        i = int(np.argmax(np.abs(np.diag(a))))
        off = np.abs(a - np.diag(np.diag(a)))
        largest = off.max(initial=0)
        if abs(a[i, i]) >= 0.6 * largest:
            if a[i, i] == 0:
                break
            rows = [i]
        else:
            rows = list(np.unravel_index(int(off.argmax()), a.shape))
        rest = np.setdiff1d(np.arange(len(a)), rows)
        pivot = a[np.ix_(rows, rows)]
        above += 1 if len(rows) == 2 else int(a[i, i] > 0)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, rows)] @ np.linalg.solve(pivot, a[np.ix_(rows, rest)])
        a = (a + a.T) / 2
    return above


def filter_interval(matrix: np.ndarray, low: float, high: float, expected: int) -> np.ndarray | None:
    """Eigenvectors of the ``expected`` eigenvalues between ``low`` and ``high``; None if they don't settle.

    A contour around the interval, summed by Gauss-Legendre quadrature of solves with
    complex shifts, filters a block of vectors down to the interval's eigenvectors
    (FEAST).  Rayleigh-Ritz extracts them, and filtering starts again from these.
    """
    unit = np.eye(len(matrix))
    accurate = 1e-13 * np.linalg.norm(matrix)
    width = min(len(matrix), expected + max(4, expected // 2))
    block = np.random.default_rng(0).standard_normal((len(matrix), width))
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    for _ in range(FILTER_ROUNDS):
        filtered = np.zeros_like(block)
        for weight, turn in zip(weights, np.exp(0.5j * np.pi * (1 - nodes))):
            solved = np.linalg.solve((centre + radius * turn) * unit - matrix, block)
            filtered += weight * (radius * turn * solved).real
        basis = np.linalg.qr(filtered)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == expected and error <= accurate:
            return block[:, inside]
    return None


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, below: int, above: int,
                         splits: int = 0) -> list[np.ndarray]:
    """All eigenvectors for eigenvalues between two bounds, given how many exceed each bound.

    An interval that is wide beside its smallest eigenvalues is split until the filter settles.
    """
    if below == above:
        return []
    found = filter_interval(matrix, low, high, below - above)
    if found is not None:
        return [found]
    if splits == MOST_SPLITS:
        raise ArithmeticError(f"{below - above} eigenvalues between {low} and {high} could not be separated")
    middle = low ** 0.55 * high ** 0.45
    count = count_above(matrix, middle)
    return [*eigenvectors_between(matrix, middle, high, count, above, splits + 1),
            *eigenvectors_between(matrix, low, middle, below, count, splits + 1)]


def top_components(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors (columns), none missed.

    Halving an interval by inertia counts finds a bound with just the wanted eigenvalues
    above it, and the counts also tell how many the filter has to find.  Equal
    eigenvalues at the bound stay together until the last ones are cut off.
    """
    total = float(np.trace(covariance))
    if not total > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    low, high = LEAST_SHARE * total, 1.01 * total
    count, upper = count_above(covariance, low), high
    while count > components and upper - low > 1e-6 * low:
        middle = (low * upper) ** 0.5
        at_middle = count_above(covariance, middle)
        if at_middle >= components:
            low, count = middle, at_middle
        else:
            upper = middle
    basis = np.linalg.qr(np.hstack(eigenvectors_between(covariance, low, high, count, 0)))[0]
    values, inner = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:components], (basis @ inner)[:, ::-1][:, :components]


def _whole_steps(column: pa.Array, size: int) -> np.ndarray:
    """Embeddings as rows of whole steps, before the offset."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(STEPS_PER_UNIT * values).reshape(-1, size)


def _sum_cells(rows: DataFrame, cells_of, size: int) -> np.ndarray:
    """Sums of ``cells_of(steps)`` over all embeddings, added up in tasks first and then by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells_of(_whole_steps(batch["embedding"], size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "total"])

    sums = rows.select("embedding").mapInArrow(partial, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    return np.array([total for _, total in sorted(sums.collect())])


def whiten_embeddings(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Project embeddings on their strongest components, scaled so that their covariance is the identity.

    Entries become whole steps ``x = floor(1024 * entry) + 100000`` first.  Sums of whole
    numbers don't depend on their order, so reruns give the same components.  Tasks add up
    their rows, and only sums whose size depends on the embeddings' length reach the driver.

    One row per embedding and component (numbered from 1, strongest first): the id,
    ``component``, ``n`` (embeddings), ``deviation`` (the sum of ``(n*x - S)^2`` over all
    entries, ``S`` being the entry's sum over all embeddings; null where a long can't hold it),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error`` (how far the
    results' covariance is from the identity, at most).

    Embeddings that are null, empty or hold null or non-finite entries are left out, and so are those of
    another length than most (of equally common lengths, the longest counts).  Repeated rows
    count each on their own.  Components without variance are left out, so an empty table,
    a single embedding or equal ones give no rows.  Other columns are ignored.
    """
    entry = F.col(vector_column).cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_column).alias("id"), entry.alias("embedding")).where(finite & (F.size(entry) > 0))
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double"
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double").withColumnRenamed(
            "id", id_column)
    size, n = common
    rows = rows.where(F.size("embedding") == size)

    sums = _sum_cells(rows, lambda steps: steps.sum(0), size)
    # Centring on a whole number keeps the products whole; what is left of the mean is under half a step.
    centre = np.round(sums / n)
    left = sums / n - centre
    products = _sum_cells(rows, lambda steps: (steps - centre).T @ (steps - centre), size).reshape(size, size)
    covariance = products / n - np.outer(left, left)
    values, axes = top_components(covariance, components)
    project = axes / np.sqrt(values)
    shares = values / np.trace(covariance)

    def whiten(steps: np.ndarray) -> np.ndarray:
        return (steps - centre - left) @ project

    def covariances(steps: np.ndarray) -> np.ndarray:
        whitened = whiten(steps)
        return np.vstack([whitened.T @ whitened, whitened.sum(0)])

    k = len(values)
    if k:
        checked = _sum_cells(rows, covariances, size).reshape(k + 1, k) / n
        identity_error = float(np.abs(checked[:k] - np.outer(checked[k], checked[k]) - np.eye(k)).max())
    else:
        identity_error = 0.0
    whole_sums = [int(s) for s in sums]

    def deviations(steps: np.ndarray) -> list[int | None]:
        """In whole numbers; the offset cancels out."""
        if size * (n * np.abs(steps).max() + np.abs(sums).max()) ** 2 < 2 ** 62:
            return ((n * steps.astype("i8") - np.array(whole_sums)) ** 2).sum(1).tolist()
        exact = [sum((n * int(x) - s) ** 2 for x, s in zip(row, whole_sums)) for row in steps]
        return [d if d <= LONG_MAX else None for d in exact]

    def project_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                steps = _whole_steps(batch["embedding"], size)
                repeat = np.repeat(np.arange(len(steps)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(steps))),
                     pa.array(np.full(len(repeat), n)), pa.array(deviations(steps), pa.int64()).take(pa.array(repeat)),
                     pa.array(whiten(steps).ravel()), pa.array(np.tile(shares, len(steps)))],
                    ["id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(project_rows, schema).withColumn(
        "identity_error", F.lit(identity_error)).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table on its eight strongest components."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
