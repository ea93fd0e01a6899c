"""Benchmark items inside documents, by MinHash containment and exact confirmation.

An item is short and a document may be very long, so their resemblance says
nothing.  What counts is containment: the share of the item's word shingles that
the document has.  The items are partitioned by size, each partition up to twice
the size of the one before.  A partition's size sets how many shingles an item
may miss, and so how long its MinHash sample, the shingles with the smallest
hashes, must be to show at least half as a hit in every document that contains
the item.  A document's shingles are looked up in the samples of all items; an
item with enough hits is confirmed on all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyloom.llm.shingles import shingle_set, word_hashes

#: Items are searched for in portions of about so many, so that what every task holds is bounded.
PORTION_ITEMS = 50_000
WIDTH = 5


@dataclass
class ItemIndex:
    """Samples and full shingle sets of one portion of the items."""

    item_ids: pa.Array
    members: list[np.ndarray]
    least_hits: np.ndarray
    widths: list[int]
    sampled: np.ndarray  # distinct shingles of all samples, ascending
    first: np.ndarray  # where each one's owners start, and the end of the last
    owners: np.ndarray

    def shingles_of(self, words: np.ndarray) -> np.ndarray:
        """A document's distinct shingles of every width that items have, ascending."""
        return np.unique(np.concatenate([shingle_set(words, width) for width in self.widths])) if self.widths else words[:0]

    def search(self, found: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """(item number, containment) of the items contained in an ascending shingle set."""
        if not len(found) or not len(self.sampled):
            return
        at = np.minimum(np.searchsorted(self.sampled, found), len(self.sampled) - 1)
        at = at[self.sampled[at] == found]
        if not len(at):
            return
        items, hits = np.unique(np.concatenate([self.owners[self.first[k] : self.first[k + 1]] for k in at.tolist()]), return_counts=True)
        for item in items[hits >= self.least_hits[items]].tolist():
            own = self.members[item]
            at = np.minimum(np.searchsorted(found, own), len(found) - 1)
            share = np.count_nonzero(found[at] == own) / len(own)
            if share >= least:
                yield item, share


def index_items(item_ids: pa.Array, texts: pa.Array, least: float, shortest: int = 1) -> ItemIndex:
    """Partition the items of at least ``shortest`` words by size and sample each of them.

    A contained item misses at most a share of 1 - ``least`` of its shingles.  A
    sample of twice that number and one, for the largest item of the partition,
    thus has more hits than misses, and no contained item is lost.
    """
    words = list(word_hashes(texts))
    members = [shingle_set(w, WIDTH) if len(w) >= shortest else w[:0] for w in words]
    sizes = np.array([len(m) for m in members], dtype=np.int64)
    partition = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    length = np.minimum(2 * np.floor((1 - least) * partition + 1e-9).astype(np.int64) + 1, sizes)
    missed = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64)
    sample = np.concatenate([m[:n] for m, n in zip(members, length)]) if members else np.zeros(0, dtype=np.uint64)
    order = np.argsort(sample, kind="stable")
    sampled, first = np.unique(sample[order], return_index=True)
    widths = sorted({min(WIDTH, len(w)) for w, m in zip(words, members) if len(m)})
    return ItemIndex(item_ids, members, np.maximum(length - missed, 1), widths, sampled, np.append(first, len(sample)), np.repeat(np.arange(len(members)), length)[order])


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.8, shortest: int = 1) -> DataFrame:
    """The items of which a document contains at least the share ``least``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id`` and
    ``containment``, the exact share of the item's distinct 5-word shingles
    found anywhere in the document.  An item of fewer words is one shingle, its
    whole word sequence; items of fewer than ``shortest`` words are not searched
    for.  Null and empty texts contain nothing and are contained in
    nothing.  Every row of either table counts on its own.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    types = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    portions = max(1, -(-items.count() // PORTION_ITEMS))

    def searched(portion: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).toArrow()
        ids, texts = (pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in (rows.column("item_id"), rows.column("text")))
        index = docs.sparkSession.sparkContext.broadcast(index_items(ids, texts, least, shortest))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, item, share) for row, words in enumerate(word_hashes(batch.column("text")))
                         for item, share in index.value.search(index.value.shingles_of(words), least)]
                if found:
                    rows, numbers, shares = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), index.value.item_ids.take(pa.array(numbers)), pa.array(shares)],
                        names=["doc_id", "item_id", "containment"])

        return docs.mapInArrow(run, f"doc_id {types[0]}, item_id {types[1]}, containment double")

    return reduce(DataFrame.unionByName, map(searched, range(portions)))
