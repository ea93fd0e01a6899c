"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, learned from
texts of known language.  A context's escape probability, its number of
different followers over that number plus its occurrences, hands the
probability of other bytes on to the next shorter context.  With the statistics
frozen, the code length of every byte after every context is a constant.
Each language's tree is therefore laid out as a table, and a text's exact code
length in the language is a sum of table entries over all its bytes.  A tree keeps
every context of its training texts, whatever the other languages have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyloom.llm.grams import byte_blocks, grams, letters_only
from skyloom.llm.storage import Scratch, hashed_share

#: At most about this many documents of each language are learned from.
TRAINING_DOCUMENTS = 4_000
#: With more languages than this, a process looks their contexts up in one table at a time, which it builds anew.
HELD_TABLES = 8
UNDETERMINED = "und"

_FOLD = letters_only()


@dataclass
class ContextTrees:
    """Frozen code lengths in nats: ``cost[state, symbol, language]``."""

    languages: list[str]
    contexts: list[np.ndarray]  # of orders 1, 2 and 3; states are numbered in this order after the empty context
    symbols: np.ndarray  # the column of each byte
    cost: np.ndarray
    _states: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_states": None}

    def states(self) -> np.ndarray:
        """The state of the longest known context for every three symbols, in a table no wider than the symbols in use."""
        if self._states is None:
            width, at = self.cost.shape[1], 1
            table = np.zeros((width, width, width), dtype=np.min_scalar_type(len(self.cost)))
            for order, known in enumerate(self.contexts, 1):
                place = tuple(self.symbols[(known >> 8 * back) & 255] for back in reversed(range(order)))
                table[(slice(None),) * (3 - order) + place] = np.arange(at, at + len(known))
                at += len(known)
            self._states = table.reshape(-1)
        return self._states

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in each language."""
        total, states, width = np.zeros((len(texts), len(self.languages))), self.states(), self.cost.shape[1]
        flat = self.cost.reshape(-1, len(self.languages))
        for row, data in byte_blocks(texts, _FOLD, 3):
            for start in range(3, len(data), 1 << 16):
                part = self.symbols[data[start - 3 : start + (1 << 16)]]
                before = (part[:-3] * width + part[1:-2]) * width + part[2:-1]
                total[row] += flat[states[before].astype(np.int64) * width + part[3:]].sum(axis=0, dtype=np.float64)
        return total


@dataclass
class LanguageTrees:
    """One tree for each language."""

    languages: list[str]
    trees: list[ContextTrees]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in each language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for k, tree in enumerate(self.trees):
            lengths[:, k] = tree.code_lengths(texts)[:, 0]
            if len(self.trees) > HELD_TABLES:
                tree._states = None
        return lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each run of four bytes by language, summed over a few megabytes at a time."""
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def counted():
        for lang, parts in held.items():
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, data in byte_blocks(batch.column("text"), _FOLD, 3):
            held.setdefault(langs[row], []).append(grams(data, 4))
            size += len(data)
            if size > 8_000_000:
                yield from counted()
                held, size = {}, 0
    yield from counted()


def learn(labelled: DataFrame) -> LanguageTrees:
    """Fit the trees to ``labelled`` (doc_id, text, lang); rows without text or lang are skipped.

    Of a language with more than TRAINING_DOCUMENTS documents a part of about
    that size is used, chosen by a hash of the id.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, TRAINING_DOCUMENTS / n).otherwise(share)
    part = known.where(hashed_share("doc_id") < share)
    counts = Scratch(labelled.sparkSession, "language").keep(
        part.select("lang", F.lower("text").alias("text")).mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "runs")

    def tree(lang: str) -> ContextTrees:
        own = counts.where(F.col("lang") == lang).toPandas()
        return fit([lang], own["lang"].to_numpy(), own["gram"].to_numpy(), own["n"].to_numpy())

    languages = sorted(sizes)
    return LanguageTrees(languages, [tree(lang) for lang in languages])


def fit(languages: list[str], langs: np.ndarray, runs: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Build the trees from counts of four-byte runs by language."""
    used = np.flatnonzero(sum(np.bincount((runs >> 8 * back) & 255, minlength=256) for back in range(4)))
    symbols = np.full(256, len(used), dtype=np.int32)
    symbols[used] = np.arange(len(used))
    width, count = len(used) + 1, len(languages)
    column, language = symbols[runs & 255], np.searchsorted(languages, langs)
    contexts = [np.unique((runs >> 8) & (256**order - 1)) for order in (1, 2, 3)]
    cost = np.zeros((1 + sum(map(len, contexts)), width, count), dtype=np.float32)
    shorter = np.full((1, width, count), 1 / 256)
    at, below = 0, np.zeros(1, dtype=np.int64)
    for order, known in enumerate([np.zeros(1, dtype=np.int64), *contexts]):
        context = (runs >> 8) & (256**order - 1)
        row = np.minimum(np.searchsorted(known, context), len(known) - 1)
        kept = known[row] == context
        seen = np.zeros((len(known), width, count))
        np.add.at(seen, (row[kept], column[kept], language[kept]), n[kept])
        kinds = (seen > 0).sum(axis=1, keepdims=True)
        # The next shorter context is the same without its oldest byte.
        parent = np.zeros(len(known), dtype=np.int64)
        if order > 1:
            suffix = known & (256 ** (order - 1) - 1)
            parent = np.minimum(np.searchsorted(below, suffix), len(below) - 1)
        chance = (seen + kinds * shorter[parent]) / np.maximum(seen.sum(axis=1, keepdims=True) + kinds, 1)
        chance = np.where(kinds > 0, chance, shorter[parent])
        cost[at : at + len(known)] = -np.log(chance)
        at, below, shorter = at + len(known), known, chance
    return ContextTrees(languages, contexts, symbols, cost)


def identify(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (with a ``text`` column).

    ``lang_pred`` is the language with the shortest code, the first by name on
    a tie, and ``score`` its posterior probability.  A text that is null or has
    no letter, or any text if no language was learned, is ``und`` with score 0.
    Other columns are kept; earlier columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def best(texts):
        import pandas as pd

        trees = model.value
        lengths = trees.code_lengths(pa.array(texts, pa.string()))
        chosen = lengths.argmin(axis=1)
        score = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
        return pd.DataFrame({"lang_pred": np.array(trees.languages, dtype=object)[chosen], "score": score})

    if not trees.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", best(F.when(has_letter, F.lower("text")).otherwise(F.lit(""))))
    return found.withColumns({
        "lang_pred": F.when(has_letter, F.col("_found.lang_pred")).otherwise(F.lit(UNDETERMINED)),
        "score": F.when(has_letter, F.col("_found.score")).otherwise(F.lit(0.0))}).drop("_found")


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row is in the part of the ids kept from learning; never for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))
