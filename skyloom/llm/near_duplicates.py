"""Near-duplicate documents by word shingles: banded MinHash, odd sketches, exact confirmation.

1. Each text becomes its set of 5-word shingles.  192 MinHash values in 32
   bands of 6 give the candidates; two sets of similarity 0.85 share no band
   in fewer than one case in a million.
2. An odd sketch says which candidates are worth confirming: one MinHash
   sample from each of 1,024 hash ranges flips one bit of a 2,048-bit parity
   map, and the population count of two maps' XOR estimates the similarity.
   Pairs estimated more than five standard deviations below the threshold are
   left out; the deviation is computed for the sizes of the two sets.
3. The full shingle sets of the remaining pairs decide.

Groups of copies never meet as all their pairs.  Equal sets are one node.  Each
band's bucket first links its members with one of them, and the components of
those links are formed.  Only members of a bucket that are still in different
components are then compared, in cells of bounded size, and members of the
bucket's main component are not compared with each other.  A cell confirms its
pairs itself and returns only links that join two components, so a large group
of near copies gives no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from skyloom.llm.components import components
from skyloom.llm.shingles import mix, shingle_set, word_hashes
from skyloom.llm.storage import Scratch, join_by_size, sorted_groups

WIDTH = 5
BANDS, ROWS = 32, 6
SAMPLES, SKETCH_BITS = 1024, 2048
#: A pair is confirmed unless its sketches differ by so many standard deviations more than expected at the threshold.
DEVIATIONS = 5
#: About so many rows, and shingles in them, are on either side of a cell, in which the remaining members of a bucket are compared.
CELL, CELL_SHINGLES = 128, 1_000_000

_U = np.uint64
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=_U)) | _U(1)
_ROW_FACTORS = mix(np.arange(1001, 1001 + ROWS, dtype=_U)) | _U(1)
_RANGES = np.arange(SAMPLES, dtype=_U) * _U(2**64 // SAMPLES)


def band_keys(members: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's MinHash values."""
    least = np.full(BANDS * ROWS, 2**64 - 1, dtype=_U)
    for at in range(0, len(members), 256):
        np.minimum(least, (members[at : at + 256, None] * _FACTORS).min(axis=0), out=least)
    keys = (mix(least).reshape(BANDS, ROWS) * _ROW_FACTORS).sum(axis=1, dtype=_U)
    return mix(keys + np.arange(BANDS, dtype=_U))


def odd_sketch(members: np.ndarray) -> np.ndarray:
    """The parity map of the set's MinHash samples as 64-bit words."""
    first = np.searchsorted(members, _RANGES)
    samples = members[first[first < np.append(first[1:], len(members))]]
    bits = (mix(samples) >> _U(40)) % _U(SKETCH_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(_U)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, keys, sketches = [], [], [], []
        for words in word_hashes(batch.column("text")):
            members = shingle_set(words, WIDTH)
            digests.append(xxhash.xxh3_128_digest(members.tobytes()))
            sizes.append(len(members))
            if len(members):
                keys.append(band_keys(members).view(np.int64))
                sketches.append(odd_sketch(members).view(np.int64))
            else:
                keys.append([])
                sketches.append([])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
            pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            names=["doc_id", "digest", "n_shingles", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sets, held = [], [], 0
        for words in word_hashes(batch.column("text")):
            members = shingle_set(words, WIDTH)
            digests.append(xxhash.xxh3_128_digest(members.tobytes()))
            sets.append(members.view(np.int64))
            held += len(members)
            if held > 4_000_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["digest", "members"])
                digests, sets, held = [], [], 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["digest", "members"])


def _most_odd_bits(a, b, least: float, exp):
    """How many bits the sketches of sets of ``a`` and ``b`` shingles may differ in at the ``least`` similarity.

    That is the expected number and DEVIATIONS standard deviations, with the
    addition of Bernstein's inequality for short sets, where few bits vary and
    their number is skewed.  What varies
    is how many samples differ, as shingles that share a hash range hide each
    other, and how many of those samples meet in one bit.  The shingles in a
    range are taken as Poisson distributed; as the sets' sizes are known, the
    part of the variance that follows from the sizes is taken off again.  Works
    on arrays and on columns.
    """
    both = 1.0 * (a + b) / (SAMPLES * (1 + least))  # shingles in a range: of either set, of both, of one only
    in_a, in_b = 1.0 * a / SAMPLES, 1.0 * b / SAMPLES
    common, only_a, only_b = least * both, both - in_b, both - in_a
    no_a, no_b, none = exp(-in_a), exp(-in_b), exp(-both)
    one, two = no_a + no_b - 2 * none, 1 - no_a - no_b + none - least * (1 - none)
    mean = one + 2 * two
    # How the mean changes with the number of shingles of each kind.
    more_only = 2 * least * ((1 - none) / both - none)
    by_a, by_b = no_a + more_only, no_b + more_only
    by_common = no_a + no_b + more_only - 2 * (1 - none) / both
    spread = one + 4 * two - mean * mean - common * by_common * by_common - only_a * by_a * by_a - only_b * by_b * by_b

    differing = SAMPLES * mean
    alone = exp(-2.0 * differing / SKETCH_BITS)
    meeting = (SKETCH_BITS * (1 - alone * alone) - 4 * differing * alone * alone) / 4
    variance = meeting + SAMPLES * spread * alone * alone
    return SKETCH_BITS / 2 * (1 - alone) + DEVIATIONS * (variance + 1e-6) ** 0.5 + DEVIATIONS**2 / 6


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("digest").alias("a"), F.col("members").alias("left")), "a").join(
        sets.select(F.col("digest").alias("b"), F.col("members").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", shared.alias("i"), (F.size("left") + F.size("right")).alias("n")).where(
        f"100L * i >= {percent}L * (n - i)").select("a", "b")


def _cells(entries: DataFrame) -> DataFrame:
    """Copy each bucket member to the cells in which it meets members of other components.

    Members of the bucket's most common component and all others are dealt to
    blocks of about CELL rows, or fewer large ones; a cell is a pair of blocks,
    at least one of them of the others.
    """
    def blocks(n, size):
        return F.ceil(F.greatest(n / CELL, size / CELL_SHINGLES)).cast("int")

    order = F.struct("n", "root")
    tally = entries.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy("band").agg(
        F.max_by("root", order).alias("main"), F.max("n").alias("n_main"), F.max_by("size", order).alias("size_main"),
        F.sum("n").alias("n_all"), F.sum("size").alias("size_all"))
    mixed = tally.where("n_all > n_main").select(
        "band", "main", blocks(F.col("n_main"), F.col("size_main")).alias("main_blocks"),
        blocks(F.col("n_all") - F.col("n_main"), F.col("size_all") - F.col("size_main")).alias("other_blocks"))
    dealt = entries.join(mixed, "band").withColumn("inner", F.col("root") == F.col("main")).withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.when(F.col("inner"), F.col("main_blocks")).otherwise(F.col("other_blocks"))).cast("int"))
    cell = F.expr("""
        CASE WHEN inner THEN transform(sequence(0, other_blocks - 1), j -> struct(block AS i, main_blocks + j AS j))
        ELSE concat(transform(sequence(0, main_blocks - 1), i -> struct(i AS i, main_blocks + block AS j)),
                    transform(filter(sequence(0, other_blocks - 1), j -> j != block),
                              j -> struct(main_blocks + least(block, j) AS i, main_blocks + greatest(block, j) AS j))) END""")
    return dealt.select("digest", "root", "band", F.explode(cell).alias("cell")).select(
        "digest", "root", "band", F.col("cell.i").alias("i"), F.col("cell.j").alias("j"))


def _close_pairs(cell: pa.Table, root: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a cell with the later rows of other components that have a close sketch.

    Two sets that share several bands are a pair only in the first of these.
    """
    def matrix(column: str, kind) -> np.ndarray:
        return cell.column(column).combine_chunks().flatten().to_numpy().view(kind).reshape(len(cell), -1)

    sketches, bands, sizes = matrix("sketch", _U), matrix("bands", np.int64), cell.column("n_shingles").to_numpy()
    band = cell.column("band")[0].as_py()
    for row in range(len(cell) - 1):
        other = row + 1 + np.flatnonzero(root[row + 1 :] != root[row])
        if len(other):
            odd = np.bitwise_count(sketches[other] ^ sketches[row]).sum(axis=1)
            other = other[odd <= _most_odd_bits(sizes[other], sizes[row], least, np.exp)]
        if len(other):
            first = (bands[other] == bands[row]).argmax(axis=1)
            yield row, other[bands[row][first] == band]


def _components_in(cell: pa.Table) -> np.ndarray:
    """The component of each row as a number."""
    return np.unique(np.array(cell.column("root").to_pylist(), dtype=object), return_inverse=True)[1]


def _with_partners(least: float):
    """The rows of each cell that have a close one of another component; rows arrive sorted by (band, i, j)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["band", "i", "j"]):
            close = np.zeros(len(cell), dtype=bool)
            for row, others in _close_pairs(cell, _components_in(cell), least):
                close[others] = True
                close[row] |= len(others) > 0
            if close.any():
                yield from cell.filter(pa.array(close)).combine_chunks().to_batches()
    return run


def _joining_links(least: float, percent: int):
    """Links that join two components, from the full sets in each cell; rows arrive sorted by (band, i, j)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["band", "i", "j"]):
            root, a, b = _components_in(cell), [], []
            sets = cell.column("members").combine_chunks()
            for row, others in _close_pairs(cell, root.copy(), least):
                own = sets[row].values.to_numpy()
                for other in others:
                    if root[other] == root[row]:
                        continue
                    theirs = sets[int(other)].values.to_numpy()
                    shared = len(np.intersect1d(own, theirs, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                        root[root == root[other]] = root[row]
                        a.append(cell.column("digest")[row].as_py())
                        b.append(cell.column("digest")[int(other)].as_py())
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents whose shingle sets have at least ``percent`` hundredths in common.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to, itself included) and ``kept``
    (whether that is the row's own).  Texts that are null or without words have
    no shingles and are linked with nothing.  Rows that repeat a doc_id are
    treated as documents of their own; of equal rows each is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    least = percent / 100
    id_type = docs.schema["doc_id"].dataType.simpleString()
    profiles = scratch.keep(docs.mapInArrow(
        _profiles, f"doc_id {id_type}, digest binary, n_shingles long, bands array<long>, sketch array<long>"), "profiles")
    # A set is fetched again by the smallest id of its texts; min leaves out nulls.
    nodes = scratch.keep(profiles.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]), "nodes")
    entries = nodes.select("digest", "n_shingles", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    # The member that meets the most others over all bands is the likeliest source of a group of copies.
    members = scratch.keep(entries.join(buckets, "band").withColumn("meets", F.sum("n").over(Window.partitionBy("digest"))).drop("n"), "members")
    centres = members.groupBy("band").agg(F.max_by("digest", F.struct("meets", "digest")).alias("centre"))

    sketches = nodes.select("digest", "sketch", "n_shingles")
    stars = members.join(centres, "band").where("digest != centre").select(F.col("digest").alias("a"), F.col("centre").alias("b")).distinct()
    odd = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    stars = scratch.keep(
        stars.join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b")
        .where(odd <= _most_odd_bits(F.col("size_a"), F.col("size_b"), least, F.exp)).select("a", "b"), "stars")
    met = scratch.keep(members.select("digest").distinct().join(nodes.select("digest", "doc_id"), "digest"), "met")
    ids = scratch.keep(met.select("doc_id").distinct(), "ids")
    sets = scratch.keep(
        join_by_size(docs, ids, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL")).mapInArrow(_sets, "digest binary, members array<long>")
        .join(met.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]), "sets")

    links = scratch.keep(_confirmed(stars, sets, percent), "star-links")
    first = scratch.keep(components(links, scratch), "star-groups")
    placed = members.select("digest", "band", "n_shingles").join(first.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "root", F.coalesce("root", "digest"))
    in_cells = _cells(scratch.keep(placed, "placed")).join(nodes.select("digest", "n_shingles", "bands", "sketch"), "digest")

    def by_cell(rows: DataFrame) -> DataFrame:
        return rows.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")

    close = scratch.keep(by_cell(in_cells).mapInArrow(_with_partners(least), in_cells.schema), "close")
    joining = scratch.keep(by_cell(close.join(sets, "digest")).mapInArrow(_joining_links(least, percent), "a binary, b binary"), "joining-links")
    # Stars of the first groups stand for their links, so only what the new links join is left to settle.
    groups = components(first.toDF("a", "b").unionByName(joining), scratch)

    smallest = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("smallest"))
    placed = smallest.join(groups.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "smallest", F.coalesce("root", "digest").alias("root"))
    placed = scratch.keep(placed, "roots")
    named = placed.join(placed.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return profiles.select("doc_id", "digest", "n_shingles").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
