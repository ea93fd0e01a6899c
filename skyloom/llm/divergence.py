"""How far the sources of a language differ in their use of words.

Terms are counted where the texts lie, and only the counts are shuffled.  Every
group of documents, one source in one language, then has its counts as arrays
sorted by term id, one for each slice of the language's terms.  A task receives the
arrays of a slice for two blocks of groups and merges them pair by pair: the
shorter array is looked up in the longer, and terms that both, one or neither of
the two groups have are priced separately.  Slices and blocks are of bounded
size, so neither a long vocabulary nor many sources make a large task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from skyloom.llm.storage import Scratch

#: Added to every count of a kept term, so that absent terms have a share too.
SMOOTHING = 5
#: Shares are whole parts of this number, besides the one that every term has.
PARTS = 1_000_000_000
#: About how many terms a slice and how many groups a block hold.
SLICE_TERMS, BLOCK_GROUPS = 1 << 14, 64
#: Different terms that a task counts before it hands the counts on.
WAITING_TERMS = 200_000

#: A-Z become small letters, other ASCII characters white space.
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_GROUP = ["lang", "source"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term and documents that have it, by language and source."""
    counts, documents, waiting = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        columns = zip(*rows) if rows else [()] * 5
        kinds = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "documents": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            terms = text.as_py().translate(_LETTERS).split()
            group = counts[lang, source]
            waiting -= len(group)
            group.update(terms)
            waiting += len(group)
            documents[lang, source].update(set(terms))
            if waiting > WAITING_TERMS:
                yield counted()
                counts.clear()
                documents.clear()
                waiting = 0
    yield counted()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(PARTS * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long division within 64 bits."""
    whole, rest = np.zeros(len(counts), np.int64), counts + SMOOTHING
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + SMOOTHING * terms)
        whole = whole * 1000 + digits
    return whole + 1


def _share(count: str, total: str, terms: str) -> Column:
    """The same as an expression of columns."""
    return F.expr(f"({PARTS}BD * CAST({count} + {SMOOTHING} AS DECIMAL(20, 0))) DIV CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0)) + 1")


def distance(a: tuple, b: tuple, terms: int) -> int:
    """Sum of share differences over a slice of ``terms`` terms.

    ``a`` and ``b`` hold a group's sorted term ids, their shares, and its share of
    a term that it lacks.
    """
    (short, short_shares, short_absent), (long, long_shares, long_absent) = sorted((a, b), key=lambda g: len(g[0]))
    at = np.searchsorted(long, short)
    both = at < len(long)
    both[both] = long[at[both]] == short[both]
    shared = at[both]
    only_long = np.ones(len(long), bool)
    only_long[shared] = False
    neither = terms - len(short) - len(long) + len(shared)
    return int(np.abs(short_shares[both] - long_shares[shared]).sum() + np.abs(short_shares[~both] - long_absent).sum()
               + np.abs(long_shares[only_long] - short_absent).sum() + neither * abs(short_absent - long_absent))


def _merge(task: pa.Table) -> pa.Table:
    """Distances, within one slice, of the pairs of groups that the task's two blocks form."""
    groups = []
    for row in range(len(task)):
        source, block, total, terms = (task.column(c)[row].as_py() for c in ("source", "block", "total", "terms"))
        ids, counts = (task.column(c)[row].values.to_numpy() for c in ("ids", "counts"))
        groups.append((source, block, (ids, shares(counts, total, terms), int(shares(np.zeros(1, np.int64), total, terms)[0]) if terms else 0)))
    groups.sort(key=lambda g: g[0].encode())
    lang, first, second, size = (task.column(c)[0].as_py() for c in ("lang", "first", "second", "slice_terms"))
    found = [(lang, a, b, distance(x, y, size)) for i, (a, p, x) in enumerate(groups) for b, q, y in groups[i + 1 :] if (min(p, q), max(p, q)) == (first, second)]
    columns = zip(*found) if found else [()] * 4
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], names=["lang", "source", "item", "value"])


def source_differences(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of ``docs`` (text, lang, source) within each language.

    A term is a run of ASCII letters, with A-Z in lower case, and other
    characters beyond ASCII.  A language keeps the terms that at least
    ``least_documents`` of its documents have.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (by falling value, then by item):

    * part ``pair``: each other source of the language and the sum of the
      differences between both sources' shares of every kept term;
    * part ``term``: the ``top`` terms by how far the source's share exceeds the
      language's, only those that the source has and uses more.

    Null texts, languages and sources count as empty strings.  A source without
    terms is compared like any other; without kept terms all distances are 0.  A
    language with a single source has no pairs.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    empty = F.lit("")
    rows = docs.select(*[F.coalesce(c, empty).alias(c) for c in _GROUP], F.coalesce("text", empty).cast("binary").alias("text"))
    counted = scratch.keep(rows.mapInArrow(_count, "lang string, source string, term binary, n long, documents long").groupBy(*_GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")

    by_lang = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    kept = scratch.keep(by_lang.select("lang", "term", "lang_n"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    n_slices = F.ceil(F.col("terms") / SLICE_TERMS)
    by_slice = Window.partitionBy("lang", "slice")
    numbered = scratch.keep(kept.join(langs, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), n_slices)).withColumn(
        "id", F.row_number().over(by_slice.orderBy("term"))), "terms")
    slices = numbered.groupBy("lang", "slice").agg(F.count("*").alias("slice_terms"))

    used = scratch.keep(counted.drop("documents").join(numbered, ["lang", "term"]), "used")
    totals = used.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = scratch.keep(rows.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left").fillna(0, ["total", "terms"]), "groups")

    # Every group has an array for every slice of its language, an empty one where it has none of the terms.
    arrays = used.groupBy(*_GROUP, "slice").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("found"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_GROUPS).alias("blocks"))
    every = groups.join(blocks, "lang").join(slices, "lang", "left").fillna(0, ["slice", "slice_terms"]).join(arrays, [*_GROUP, "slice"], "left")
    block, other = F.pmod(F.xxhash64("source"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = every.withColumn("block", block).withColumn("other", other).select(
        "lang", "slice", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "source", "block", "total", "terms", "slice_terms",
        F.coalesce("found.id", F.array().cast("array<int>")).alias("ids"), F.coalesce("found.n", F.array().cast("array<long>")).alias("counts"))
    one_way = scratch.keep(tasks.groupBy("lang", "slice", "first", "second").applyInArrow(_merge, "lang string, source string, item string, value long").groupBy(
        *_GROUP, "item").agg(F.sum("value").alias("value")), "pairs")
    both_ways = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    own = used.join(groups.select(*_GROUP, "total"), _GROUP)
    terms = own.select(*_GROUP, F.col("term").cast("string").alias("item"), (
        _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    pair_part = both_ways.select(*_GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    term_part = terms.select(*_GROUP, F.lit("term").alias("part"), "item", "value", rank.alias("rank")).where(F.col("rank") <= top)
    return pair_part.unionByName(term_part)
