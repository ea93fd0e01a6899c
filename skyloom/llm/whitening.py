"""Whitening of vectors by shifted Cholesky QR factorisation.

Entries become whole numbers, of which sums and deviations are exact.  The
centred rows A are never brought together: each pass sums the Gram matrix of
the rows as they are orthogonalised so far, factors it on the driver, and the
next pass applies one more triangular solve.  The first Gram matrix is shifted
where it has no Cholesky factor.  The product R of the factors has the singular
values and right singular vectors of A, which are the scales and directions of
the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyloom.llm.storage import Scratch

#: Whole units of an entry of 1.0.
UNITS = 256
#: Entries beyond this size can't be told apart exactly and count as not finite.
LARGEST = 2.0**40
#: Most passes that orthogonalise; two or three are the rule.
PASSES = 5
#: A component whose variance is a smaller share of the largest one has none.
NO_VARIANCE = 1e-24


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all ``rows`` (x) of a measure of bounded size; each task adds up its own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(batch.column("x"))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "part"])

    found = rows.select("x").mapInArrow(run, f"at int, part {kind}").groupBy("at").agg(
        F.sum(F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")).alias("part")).collect()
    return [r.part for r in sorted(found)]


def solve(a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Q with Q R = A for an upper triangular R, column by column."""
    q = np.empty_like(a)
    for j in range(a.shape[1]):
        q[:, j] = (a[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def factor(gram: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted if rounding has left it without one."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 11 * len(gram) * np.finfo(float).eps * np.trace(gram))


@dataclass
class Whitening:
    """Components of ``n`` distinct rows with the sums ``sums``, by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The rows' coordinates with unit variance; not a number where a component has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(x) @ self.directions / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of n x from the sums, exact, and whether they fit 64 bits."""
        low = np.array([s % 2**64 for s in self.sums], np.uint64).view(np.int64)
        scaled = self.n**2 * (self.centred(x) ** 2).sum(axis=1)
        return ((x * np.int64(self.n) - low) ** 2).sum(axis=1), scaled < 2.0**63  # what wraps on the way doesn't change a sum that fits


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """The components of stored distinct ``rows`` (x: equally long arrays of whole numbers)."""
    n = rows.count()
    if not n:
        return None
    sums = [int(s) for s in _summed(rows, lambda x: x.sum(axis=0), "long")]
    size = len(sums)
    centre = Whitening(n, sums, np.empty((size, 0)), np.empty(0), np.empty(0))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = centre.centred(x)
        for r in factors:
            q = solve(q, r)
        return q.T @ q

    product, orthogonal = np.eye(size), False
    while not orthogonal and len(factors) < PASSES:
        found = np.array(_summed(rows, gram, "double")).reshape(size, size)
        if not found.any():
            break
        orthogonal = np.abs(found - np.eye(size)).max() < 0.01
        factors.append(factor(found))
        product = factors[-1] @ product
    _, scales, directions = np.linalg.svd(product if factors else np.zeros((size, size)))
    variances = scales**2 / n
    variances[variances <= NO_VARIANCE * variances[0]] = 0
    explained = variances / variances.sum() if variances[0] else np.full(size, np.nan)
    model = Whitening(n, sums, directions[:components].T, variances[:components], explained[:components])
    known = int((model.variances > 0).sum())
    if known:
        def moments(x: np.ndarray) -> np.ndarray:
            z = model.whitened(x)[:, :known]
            return np.vstack([z.T @ z, z.sum(axis=0)])

        second = np.array(_summed(rows, moments, "double")).reshape(known + 1, known) / n
        model.identity_error = float(np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(known)).max())
    return model


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of ``vectors`` (vec_id, embedding) along their leading components.

    Entries c become whole numbers floor(UNITS * c).  The components are those
    of the distinct vectors, each counted once.  Returns one row for each
    vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance of n
    times the vector from the vectors' sum, null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity).

    Vectors that are null, empty or hold a null, non-finite or huge entry give no
    rows, nor do those of another length than most (the shorter length where two
    are equally frequent).  Null and repeated ids are kept.  A component without
    variance has null for ``whitened``; without any variance the last two columns
    are null too.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    stored = scratch.keep(vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * UNITS).cast("long")).alias("x")), "rows")
    lengths = stored.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = stored.where(F.size("x") == (lengths["size"] if lengths else 0))
    model = fit(scratch.keep(rows.select("x").distinct(), "distinct"), components)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, known = _rows(batch.column("x")), len(model.variances)
            each, count = np.repeat(np.arange(len(x)), known), len(x) * known
            deviations, fits = model.deviations(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, known + 1, dtype=np.int32), len(x))),
                pa.array(np.full(count, model.n)),
                pa.array(deviations[each], mask=~fits[each]),
                pa.array(model.whitened(x).ravel(), from_pandas=True),
                pa.array(np.tile(model.explained, len(x)), from_pandas=True),
                pa.array([model.identity_error] * count, pa.float64())], names=names)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
