"""Toxicity by how much more often byte runs stand in toxic texts.

Every run of six bytes is counted in toxic and in ordinary texts.  The
logarithm of how far its frequency in either class exceeds the one in both
together, drawn towards none for rare runs, tells how toxic it is.  All runs
that tell anything are in the model, however many they are.

Two measures are taken of a text: the mean of its runs, and the odds that any
of its passages of 64 bytes is toxic, which a long ordinary remainder cannot
hide.  A logistic curve turns them into a probability.  It is fitted to
labelled texts, each scored by counts that leave out its part of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyloom.llm.grams import byte_blocks, grams, letters_only
from skyloom.llm.storage import Scratch, hashed_share, join_by_size

ORDER = 6
#: Occurrences, as frequent as in all texts, that are added to those of each run in each class.
PRIOR = 2.0
#: Runs whose logarithms differ by less than this between the classes are taken as equally frequent.
LEAST_DIFFERENCE = 1.0
#: About so many labelled texts, chosen by a hash of the id, fit the logistic curve.
CALIBRATION_TEXTS = 20_000
#: Each labelled text belongs to one of so many folds; the curve is fitted to scores from the other folds' counts.
FOLDS = 3
WINDOW = 64
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = letters_only()


@dataclass
class ToxicityModel:
    """How toxic each byte run is, in ascending order of runs, and the logistic curve over a text's two measures."""

    runs: np.ndarray
    difference: np.ndarray
    curve: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self._slot(self.runs)] = True

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return (runs * _SPREAD) >> np.uint64(64 - _FILTER_BITS)

    def differences(self, texts: pa.Array) -> np.ndarray:
        """For each text, the mean of its runs and the logarithm of the odds that some passage is toxic, by byte."""
        total, size, odds = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))
        for row, data in byte_blocks(texts, _FOLD, ORDER - 1):
            found = grams(data, ORDER)
            size[row] += len(found)
            place = np.flatnonzero(self.maybe[self._slot(found)])
            if len(place) and len(self.runs):
                found = found[place]
                at = np.minimum(np.searchsorted(self.runs, found), len(self.runs) - 1)
                value = np.where(self.runs[at] == found, self.difference[at], 0)
                total[row] += value.sum()
                _, first = np.unique(found, return_index=True)  # a repeated expression tells no more than one
                passages = np.bincount(place[first] // WINDOW, value[first])
                toxic = passages[passages > 0]
                odds[row] = np.logaddexp.reduce(np.append(toxic + np.log(-np.expm1(-toxic)), odds[row]))
        return np.stack([total / np.maximum(size, 1), odds / WINDOW], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.differences(texts) @ self.curve[1:], -700, 700)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each run by part (fold and class), summed over some megabytes at a time."""
    held: dict[int, list[np.ndarray]] = {}
    size = 0

    def counted():
        for part, found in held.items():
            runs, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), pa.array(np.full(len(n), part, dtype=np.int32)), pa.array(n)], names=["run", "part", "n"])

    for batch in batches:
        parts = batch.column("part").to_pylist()
        for row, data in byte_blocks(batch.column("text"), _FOLD, ORDER - 1):
            held.setdefault(parts[row], []).append(grams(data, ORDER))
            size += len(data)
            if size > 4_000_000:
                yield from counted()
                held, size = {}, 0
    yield from counted()


def _difference(toxic: Column, ordinary: Column, all_toxic: int, all_ordinary: int) -> Column:
    """How toxic a run is by its occurrences in either class, of so many of all runs."""
    share = all_toxic / max(all_toxic + all_ordinary, 1)

    def excess(n: Column, share: float) -> Column:
        return F.log((n + PRIOR) / ((toxic + ordinary) * share + PRIOR))

    return excess(toxic, share) - excess(ordinary, 1 - share)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slopes by Newton steps, with a weak pull to zero."""
    scale = np.maximum(x.std(axis=0), 1e-12)
    rows, w = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(1 + x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(w)), rows.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w / np.append(1, scale)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Of an id with several labels the largest holds.  Without labelled texts of
    both classes every score is 0.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    marks = scratch.keep(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    texts = join_by_size(docs.where("text IS NOT NULL").select("doc_id", F.lower("text").alias("text")), marks, "doc_id").withColumn(
        "part", 2 * fold + F.col("toxic"))
    parts = [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(2 * FOLDS)]
    counted = scratch.keep(texts.select("text", "part").mapInArrow(_count, "run long, part int, n long").groupBy("run").agg(*parts), "runs")
    totals = [n or 0 for n in counted.agg(*[F.sum(f"n{k}") for k in range(2 * FOLDS)]).first()]

    def without(left_out: int | None) -> Column:
        ordinary, toxic = ([k for k in range(kind, 2 * FOLDS, 2) if k // 2 != left_out] for kind in (0, 1))
        both = [sum((F.col(f"n{k}") for k in kind), F.lit(0)) for kind in (toxic, ordinary)]
        return _difference(*both, *[sum(totals[k] for k in kind) for kind in (toxic, ordinary)])

    differences = counted.select("run", *[without(k).alias(f"d{k}") for k in [None, *range(FOLDS)]])
    telling = differences.where(F.greatest(*[F.abs(d) for d in differences.columns[1:]]) >= LEAST_DIFFERENCE).toArrow()
    runs = telling.column("run").to_numpy().view(np.uint64)
    order = np.argsort(runs)

    def model_of(column: str) -> ToxicityModel:
        difference = telling.column(column).to_numpy()[order]
        tells = np.abs(difference) >= LEAST_DIFFERENCE
        return ToxicityModel(runs[order][tells], difference[tells], np.zeros(3))

    model, *others = map(model_of, differences.columns[1:])
    shared = docs.sparkSession.sparkContext.broadcast(others)

    @F.pandas_udf("array<double>")
    def unseen(texts, parts):
        import pandas as pd

        out = np.zeros((len(texts), 2))
        for k in range(FOLDS):
            rows = np.flatnonzero(parts.to_numpy() // 2 == k)
            out[rows] = shared.value[k].differences(pa.array(texts.iloc[rows], pa.string()))
        return pd.Series(list(out))

    chosen = hashed_share("doc_id", "curve") < CALIBRATION_TEXTS / max(marks.count(), 1)
    sample = texts.where(chosen).select(unseen("text", "part").alias("x"), "toxic").toPandas()
    if sample["toxic"].nunique() == 2:
        model.curve = _logistic(np.stack(sample["x"].to_list()), sample["toxic"].to_numpy())
    else:
        model.curve = np.array([-np.inf, 0.0, 0.0])
    return model


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored like a text without any telling run.
    Other columns are kept; earlier columns of those two names are replaced.
    """
    docs = docs.drop("score", "predicted")
    rest = [c for c in docs.columns]
    lowered = docs.select(F.struct(*rest).alias("_row"), F.coalesce(F.lower("text"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def value(texts):
        import pandas as pd

        return pd.Series(shared.value.score(pa.array(texts, pa.string())))

    return lowered.select("_row.*", value("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
