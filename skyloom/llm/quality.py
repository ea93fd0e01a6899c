"""Text quality by regularised quadratic discriminant analysis of document statistics.

A text is described by a few transformed statistics: its length, its mix of
letters, capitals, digits, marks and lines, and how much its words and lines
repeat.  Each class is a normal distribution of these.  Its covariance is shrunk
towards the pooled one and towards a sphere, so that few labelled texts are
enough.  The score is the posterior probability of the good class, from the
difference of the log densities; the Mahalanobis distances come from Cholesky
factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyloom.llm.shingles import text_buffer, word_hashes
from skyloom.llm.storage import Scratch

STATISTICS = ["words", "word_length", "capitals", "digits", "marks", "bars", "other_bytes", "lines",
              "capital_words", "marked_words", "same_as_last", "distinct_words", "distinct_pairs"]
#: Weight of the pooled covariance, and of the sphere of the same size, in a class's covariance.
TO_POOLED, TO_SPHERE = 0.2, 0.02

_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[[*range(97, 123)]] = 1
_KINDS[[*range(65, 91)]] = 2
_KINDS[[*range(48, 58)]] = 3
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and b != 124]] = 4
_KINDS[124] = 5
_KINDS[128:] = 6
_KINDS[10] = 7
_BLOCK = 1 << 20


def _share(part: np.ndarray | float, whole: np.ndarray | float) -> float:
    """Log odds of a share; short texts are drawn towards one in fifty."""
    return float(np.log((part + 1) / (whole - part + 50)))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null is read as empty."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, words in enumerate(word_hashes(texts)):
        kinds, pairs_of_capitals, runs_of_marks = np.zeros(8, dtype=np.int64), 0, 0
        for at in range(offsets[row], offsets[row + 1], _BLOCK):
            part = _KINDS[data[at : min(at + _BLOCK, offsets[row + 1])]]
            kinds += np.bincount(part, minlength=8)
            pairs_of_capitals += np.count_nonzero((part[1:] == 2) & (part[:-1] == 2))
            runs_of_marks += np.count_nonzero((part[1:] == 4) & (part[:-1] == 4))
        size, count = int(kinds.sum()), len(words)
        letters = kinds[1] + kinds[2] + kinds[6]
        different = len(np.unique(words))
        pairs = words[:-1] * np.uint64(3) + words[1:]
        out[row] = [
            np.log1p(count), np.log1p(letters / max(count, 1)), _share(kinds[2], max(letters, kinds[2])), _share(kinds[3], size), _share(kinds[4], size),
            _share(kinds[5], size), _share(kinds[6], size), np.log1p(kinds[7]) - np.log1p(count), _share(pairs_of_capitals, size),
            _share(runs_of_marks, size), _share(np.count_nonzero(words[1:] == words[:-1]), max(count - 1, 0)),
            np.log((different + 1) / (count + 1)), np.log((len(np.unique(pairs)) + 1) / (len(pairs) + 1))]
    return out


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of class 0 and class 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        if not len(self.means):
            return np.full(len(rows), 0.5)
        density = [offset - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """The discriminant from each class's row count, column sums and sums of products."""
    if len(counts) < 2 or counts.min() < 1:
        return Discriminant(np.zeros((0, 0)), np.zeros((0, 0, 0)), np.zeros(0))
    means = sums / counts[:, None]
    scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    size = means.shape[1]
    pooled = scatter.sum(axis=0) / max(counts.sum() - 2, 1) + 1e-6 * np.eye(size)
    scale = np.sqrt(np.diag(pooled))
    whiten, offsets = [], []
    for k in range(2):
        own = (1 - TO_POOLED) * scatter[k] / max(counts[k] - 1, 1) + TO_POOLED * pooled
        own = own / np.outer(scale, scale)
        own = (1 - TO_SPHERE) * own + TO_SPHERE * np.trace(own) / size * np.eye(size)
        factor = np.linalg.cholesky(own)
        whiten.append(np.linalg.inv(factor) / scale)
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiten), np.array(offsets))


def described(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` without its text but with ``statistics``, stored."""
    @F.pandas_udf("array<double>")
    def of(texts):
        import pandas as pd

        return pd.Series(list(statistics(pa.array(texts, pa.string()))))

    return scratch.keep(docs.withColumn("statistics", of("text")).drop("text"), "statistics")


def learn(rows: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit to the described ``rows`` that ``labels`` (doc_id, quality) marks 0 or 1; of several labels the smallest holds.

    Counts, sums and products are added up where the rows are.  Without rows
    of both classes every score is 0.5.
    """
    marks = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    size = len(STATISTICS)

    def moments(batches):
        n, sums, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, size)
            y = batch.column("quality").to_numpy()
            for k in range(2):
                n[k] += np.count_nonzero(y == k)
                sums[k] += x[y == k].sum(axis=0)
                squares[k] += x[y == k].T @ x[y == k]
        flat = np.concatenate([np.column_stack([n, sums]), squares.reshape(2, -1)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(list(flat))], names=["quality", "moments"])

    total = (rows.join(marks, "doc_id").select("quality", "statistics").mapInArrow(moments, "quality long, moments array<double>")
             .select("quality", F.posexplode("moments").alias("at", "x")).groupBy("quality", "at").agg(F.sum("x").alias("x")).toPandas())
    if total.empty:
        return fit(np.zeros(0), np.zeros((0, size)), np.zeros((0, size, size)))
    flat = total.pivot(index="quality", columns="at", values="x").to_numpy()
    return fit(flat[:, 0], flat[:, 1 : size + 1], flat[:, size + 1 :].reshape(2, size, size))


def score(rows: DataFrame, model: Discriminant, threshold: float = 0.7) -> DataFrame:
    """Replace the ``statistics`` by ``score`` (higher: better text) and ``predicted`` (1 from ``threshold`` on)."""
    @F.pandas_udf("double")
    def value(found):
        import pandas as pd

        return pd.Series(model.score(np.stack(found.to_list())) if len(found) else [], dtype=float)

    return rows.withColumn("score", value("statistics")).withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("statistics")
