"""Near-duplicate vectors of one label, by a pigeonhole join over subspaces.

Unit vectors of cosine c lie at a squared distance of 2 - 2c.  All vectors are
turned by one fixed rotation, which spreads their variance evenly, and split
into blocks of coordinates.  Two vectors within the distance are within that
block's proportional share of it in at least one block.  So each block is
range-joined on a grid over its leading coordinates: a vector is at home in one
cell and visits the neighbouring cells that its range reaches.  Pairs that meet
and are close in the block are confirmed by their exact cosine.

A pair is counted in the first block in which it is close, in the home cell of
its smaller vector, and so exactly once.  Tasks therefore return only the
number of links of each vector and links that join their cell's groups, never
all pairs.  Cells with many vectors are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyloom.llm.components import components
from skyloom.llm.storage import Scratch, sorted_groups

#: Coordinates of a block, and those of them that span the grid.
BLOCK, GRID = 16, 3
#: Vectors on either side of a task's comparison.
CHUNK = 2_000
_SLACK = 1e-9


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after the fixed rotation for their dimension."""
    turn, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((vectors.shape[1],) * 2))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn


def _blocks(size: int, distance: float) -> list[tuple[slice, float]]:
    """The coordinates of each block and its share of the squared distance."""
    count = max(1, size // BLOCK)
    cuts = np.linspace(0, size, count + 1).astype(int)
    return [(slice(a, b), distance * (b - a) / size + _SLACK) for a, b in zip(cuts[:-1], cuts[1:])]


def _visits(distance: float):
    """Each vector's home cell and the cells it visits, in every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                turned = _rotated(part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, size))
                for block, (coordinates, share) in enumerate(_blocks(int(size), distance)):
                    reach = np.sqrt(share)
                    lead = turned[:, coordinates][:, :GRID]
                    home = np.floor(lead / (2 * reach))
                    inside = lead - home * 2 * reach
                    side = np.where(inside < reach, -1, 1)
                    gap = np.square(np.minimum(inside, 2 * reach - inside))
                    for step in product((0, 1), repeat=lead.shape[1]):
                        there = np.flatnonzero(gap @ np.array(step) <= share)
                        cell = ((home[there] + side[there] * step).astype(np.int64) + (1 << 18)) @ (1 << (20 * np.arange(lead.shape[1])))
                        yield pa.RecordBatch.from_arrays([
                            part.column("node").take(pa.array(there)), part.column("place").take(pa.array(there)),
                            pa.array(np.full(len(there), block, dtype=np.int32)), pa.array(cell), pa.array(np.full(len(there), not any(step)))],
                            names=["node", "place", "block", "cell", "at_home"])
    return run


def _joins(at_home: pa.Table, visitors: pa.Table, block: int, least: float) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Links found in one part of a cell: the number for each node, and a forest over them."""
    def read(table):
        size = table.column("size")[0].as_py()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
        return table.column("node").to_numpy(), table.column("copies").to_numpy(), vectors, _rotated(vectors)

    nodes, copies, vectors, turned = read(at_home)
    others, other_copies, other_vectors, other_turned = read(visitors)
    norms, other_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(other_vectors, axis=1)
    blocks = _blocks(vectors.shape[1], 2 - 2 * least)
    coordinates, share = blocks[block]
    links, root, forest = {}, {}, []

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    there = other_turned[:, coordinates]
    square = np.square(there).sum(axis=1)
    for start in range(0, len(nodes), 128):
        here = turned[start : start + 128, coordinates]
        apart = np.square(here).sum(axis=1)[:, None] + square - 2 * here @ there.T
        left, right = np.nonzero((apart <= share + _SLACK) & (others > nodes[start : start + 128, None]))
        for cut in range(0, len(left), 50_000):
            a, b = left[cut : cut + 50_000] + start, right[cut : cut + 50_000]
            close = np.einsum("ij,ij->i", vectors[a], other_vectors[b]) / (norms[a] * other_norms[b]) >= least
            a, b = a[close], b[close]
            for before, (earlier, less) in enumerate(blocks[:block]):
                new = np.square(turned[a][:, earlier] - other_turned[b][:, earlier]).sum(axis=1) > less
                a, b = a[new], b[new]
            for ends, n in ((nodes[a], other_copies[b]), (others[b], copies[a])):
                found, where = np.unique(ends, return_inverse=True)
                for node, more in zip(found.tolist(), np.bincount(where, n).astype(np.int64).tolist()):
                    links[node] = links.get(node, 0) + more
            for x, y in zip(nodes[a].tolist(), others[b].tolist()):
                p, q = find(x), find(y)
                if p != q:
                    root[max(p, q)] = min(p, q)
                    forest.append((x, y))
    return links, forest


def _meet(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_groups(batches, ["place", "block", "cell", "i", "j"]):
            own = part.column("at_home").to_numpy()
            at_home, visitors = part.filter(pa.array(own)), part.filter(pa.array(~own))
            if not len(at_home) or not len(visitors):
                continue
            links, forest = _joins(at_home, visitors, part.column("block")[0].as_py(), least)
            rows = [(node, n, None) for node, n in links.items()] + [(a, 0, b) for a, b in forest]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=["node", "links", "other"])
    return run


def similar_vectors(table: DataFrame, least: float = 0.93) -> DataFrame:
    """Link the vectors of equal label whose cosine is at least ``least``.

    ``table`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  Returns one row for each input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest vec_id that links lead to, itself included) and ``kept``.
    Rows with a null label, and vectors that are null, empty, zero or hold a
    null or non-finite component, have no links; vectors of different length
    have none with each other.  Equal vectors are compared once for all.
    """
    scratch = Scratch(table.sparkSession, "similar-vectors")
    usable = F.expr("label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)")
    rows = scratch.keep(table.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws("|", F.col("label").cast("string"), F.array_join("vector", ",")), 256))), "rows")
    kinds = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("smallest"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    nodes = scratch.keep(kinds.withColumns({
        "node": F.monotonically_increasing_id(), "size": F.size("vector"), "place": F.xxhash64("label", F.size("vector"))}), "nodes")
    visits = scratch.keep(nodes.select("node", "place", "size", "vector").mapInArrow(
        _visits(2 - 2 * least), "node long, place long, block int, cell long, at_home boolean"), "visits")

    cell = ["place", "block", "cell"]
    sizes = visits.groupBy(*cell).agg(F.ceil(F.sum(F.col("at_home").cast("long")) / CHUNK).cast("int").alias("homes"),
                                      F.ceil(F.count("*") / CHUNK).cast("int").alias("guests")).where("homes > 0")
    hashed = F.xxhash64("node")
    # Every vector of a cell, at home or not, meets those at home: homes are dealt to rows i and all to columns j.
    dealt = visits.join(sizes, cell).withColumns({"i": F.pmod(hashed, F.col("homes")).cast("int"), "j": F.pmod(hashed, F.col("guests")).cast("int")})
    as_home = dealt.where("at_home").select("node", *cell, F.lit(True).alias("at_home"), "i", F.explode(F.expr("sequence(0, guests - 1)")).alias("j"))
    as_guest = dealt.select("node", *cell, F.lit(False).alias("at_home"), F.explode(F.expr("sequence(0, homes - 1)")).alias("i"), "j")
    order = [*cell, "i", "j"]
    found = scratch.keep(
        as_home.unionByName(as_guest).join(nodes.select("node", "size", "vector", "copies"), "node")
        .repartition(*order).sortWithinPartitions(*order).mapInArrow(_meet(least), "node long, links long, other long"), "found")

    groups = components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")), scratch)
    counts = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    placed = scratch.keep(nodes.select("key", "node", "smallest", "copies").join(groups, "node", "left").join(counts, "node", "left").select(
        "key", "smallest", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "placed")
    named = placed.join(placed.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("key", "links", "component_id")
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
