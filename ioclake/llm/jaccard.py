"""Groups of documents whose word n-gram sets overlap by Jaccard similarity.

The overlap of every two documents is an entry of the product of the document
by n-gram incidence matrix with its transpose. The product is formed in blocks,
and only where the sizes of the sets leave a link possible:

1. Documents with the same set become one node.
2. A pair above the threshold shares one of the rarest fifth of its n-grams.
   The product over only these columns, one block of n-grams per task, gives
   the pairs to consider. A bitmap of each set then bounds the overlap of a
   pair from above and discards most others.
3. What remains connects into families. Each family's documents are brought
   together in blocks of bounded size, and the product of two blocks counts the
   exact overlaps. A family of many blocks meets its first block, and then only
   the documents that this left apart.

The nodes of an n-gram that more than ``LONG_COLUMN`` of them share are compared
with two of them first. Only if that leaves them apart, their bitmaps are
brought together. No step drops or caps anything, so the links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm import storage
from ioclake.llm.wordhash import NOT_SPACE, Words, mix, pieces
from ioclake.operators.components import connected_components

WORDS = 5
PERCENT = 80
LONG_COLUMN = 64
COLUMN_BLOCK = 1 << 14     # nodes of one n-gram whose bitmaps are compared in one task
FREQUENT_GRAMS = 1 << 19   # n-grams whose frequency is known to all tasks, at most
FREQUENT_IN_BATCH = 3
COUNT_BYTES = 1 << 25
BLOCK_NODES = 512
BLOCK_GRAMS = 1 << 20
_COLUMNS_AT_ONCE = 1 << 12
_HELD_ENTRIES = 1 << 20

written = partial(storage.written, tidy=True)


class Sets:
    """Sets of n-gram hashes of a batch of texts: sorted by text and hash, each hash once."""

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, NOT_SPACE)
        counts = words.counts()
        owners, hashes = [], []
        for n, h in words.grams(min(size, int(counts.max(initial=0)))):
            if n == size:
                at = np.flatnonzero(words.whole(n))
            else:  # a text of fewer words is a single n-gram
                at = words.first[:-1][counts == n]
            owners.append(np.searchsorted(words.first, at, "right") - 1)
            hashes.append(h[at])
        owner, self.grams = np.concatenate([np.empty(0, np.int64), *owners]), np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.lexsort((self.grams, owner))
        owner, self.grams = owner[order], self.grams[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (self.grams[1:] != self.grams[:-1])
        self.owner, self.grams = owner[new], self.grams[new]
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.sizes) - self.sizes

    def nodes(self) -> np.ndarray:
        """One 64-bit digest per set; 0 for an empty one."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.grams ^ np.uint64(0x5851F42D4C957F2D)))])
        digest = mix(sums[self.first + self.sizes] - sums[self.first] + self.sizes.astype(np.uint64))
        return np.where(self.sizes > 0, digest, np.uint64(0)).view(np.int64)

    def of(self, k: int) -> np.ndarray:
        return self.grams[self.first[k]:self.first[k] + self.sizes[k]]


def _bitmap(grams: np.ndarray) -> bytes:
    """Parity of the set's hashes in at least four times as many cells."""
    cells = 1 << max(6, int(4 * len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _most_common(x: bytes, y: bytes, n_x: int, n_y: int) -> int:
    """Upper bound of the overlap of two sets: every differing cell holds a hash that only one of them has."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    if len(a) > len(b):
        a, b = b, a
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return (n_x + n_y - int(np.bitwise_count(a ^ b).sum())) // 2


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = Sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.sizes, pa.int64()), pa.array(sets.nodes()),
                 pa.array([_bitmap(sets.of(k)) for k in range(batch.num_rows)], pa.binary())],
                names=["doc_id", "n_shingles", "node", "bitmap"])

    return describe


def _common_grams(size: int):
    """Function for mapInArrow: n-grams that several documents of one batch share, with their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= FREQUENT_IN_BATCH
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])],
                                              names=["gram", "n"])

        for batch in pieces(batches, "text"):
            held.append(Sets(batch.column("text"), size).grams)
            n += batch.nbytes
            if n >= COUNT_BYTES:
                yield counted()
                held, n = [], 0
        if held:
            yield counted()

    return count


def frequent_grams(docs: DataFrame, size: int, most: int = FREQUENT_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and how often each was seen; at most ``most`` of them.

    They only order the columns of the matrix, so it does no harm that rare ones are missing.
    """
    counts = written(docs.select("text").mapInArrow(_common_grams(size), "gram long, n long")
                     .groupBy("gram").agg(F.sum("n").alias("n")), "frequent_grams")
    by_size = counts.groupBy(F.floor(F.log2("n") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    level, total = None, 0
    for row in by_size:
        total += row["count"]
        if total > most:
            break
        level = row["level"]
    if level is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rows = counts.where(F.floor(F.log2("n") * 4) >= level).toArrow()
    grams = rows.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows.column("n").to_numpy()[order]


def _rarest(size: int, percent: int, frequent):
    """Function for mapInArrow: each set's rarest n-grams, one of which any set above the threshold shares."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = frequent.value
        for batch in pieces(batches, "text"):
            sets = Sets(batch.column("text"), size)
            often = np.zeros(len(sets.grams), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, sets.grams), len(known) - 1)
                often = np.where(known[at] == sets.grams, seen[at], 0)
            order = np.lexsort((sets.grams, often, sets.owner))
            owner = sets.owner[order]
            within = np.arange(len(owner)) - sets.first[owner]
            wanted = sets.sizes - (percent * sets.sizes + 99) // 100 + 1
            kept = within < wanted[owner]
            owner = owner[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.grams[order][kept].view(np.int64)), pa.array(sets.nodes()[owner]),
                 pa.array(sets.sizes[owner], pa.int64())], names=["gram", "node", "n"])

    return emit


def _column_products(percent: int):
    """Function for mapInArrow over entries sorted by n-gram and size.

    Gives the pairs of nodes that share an n-gram and are close enough in size.
    For an n-gram of more than LONG_COLUMN nodes it gives the n-gram with each of
    them instead, marked ``long``.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, known_long = None, None
        for batch in _with_end(batches):
            part = [np.empty(0, np.int64)] * 3 if batch is None else [
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("gram", "node", "n")]
            gram, node, n = part if rest is None else [np.concatenate(x) for x in zip(rest, part)]
            if not len(gram):
                continue
            stop = len(gram) if batch is None else int(np.searchsorted(gram, gram[-1]))  # the last may go on
            went_on = known_long
            if len(gram) - stop > _HELD_ENTRIES:  # all but its last node can leave already
                known_long, stop = gram[-1], len(gram) - 1
            rest = gram[stop:], node[stop:], n[stop:]
            gram, node, n = (np.append(x[:stop], x[stop:][:1 if known_long is not None and stop < len(x)
                                                          and gram[stop] == known_long else 0]) for x in (gram, node, n))
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])  # copies have the same node
            gram, node, n = gram[new], node[new], n[new]
            lengths = np.unique(gram, return_counts=True)[1]
            length = np.repeat(lengths, lengths)
            length[(gram == went_on) | (gram == known_long)] = LONG_COLUMN + 1
            long = length > LONG_COLUMN
            found = [np.stack([gram[long], node[long], np.ones(long.sum(), np.int64)])]
            for shift in range(1, LONG_COLUMN):
                same = np.flatnonzero((gram[:-shift] == gram[shift:]) & ~long[shift:])
                if not len(same):
                    break
                same = same[100 * n[same] >= percent * n[same + shift]]
                a, b = node[same], node[same + shift]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b), np.zeros(len(a), np.int64)]))
            a, b, long = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(long.astype(bool))], names=["a", "b", "long"])

    return multiply


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linkable(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, n_x, n_y = (batch.column(c).to_pylist() for c in ("bitmap_a", "bitmap_b", "n_a", "n_b"))
            most = np.array([_most_common(*pair) for pair in zip(x, y, n_x, n_y)], np.int64)
            keep = 100 * most >= percent * (np.array(n_x, np.int64) + np.array(n_y, np.int64) - most)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return keep


def possible_forest(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets whose bitmaps leave a link possible, directly or through others."""
    widths = np.array([len(b) for b in bitmaps])
    rows, place = {}, np.zeros(len(bitmaps), np.int64)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        place[at] = np.arange(len(at))
        rows[width] = np.frombuffer(b"".join(bitmaps[k] for k in at), np.uint64).reshape(len(at), -1)
    edges, apart = [], np.arange(len(bitmaps))
    while len(apart):
        reached, apart = [int(apart[0])], apart[1:]
        while reached and len(apart):
            x = reached.pop()
            n, low, high = sizes[apart], np.minimum(sizes[apart], sizes[x]), np.maximum(sizes[apart], sizes[x])
            linked = 100 * low >= percent * high
            for width in np.unique(widths[apart[linked]]).tolist():
                at = np.flatnonzero(linked & (widths[apart] == width))
                own, others = rows[int(widths[x])][place[x]], rows[width][place[apart[at]]]
                if len(own) > others.shape[1]:
                    own = np.bitwise_xor.reduce(own.reshape(-1, others.shape[1]), axis=0)
                others = np.bitwise_xor.reduce(others.reshape(len(at), -1, len(own)), axis=1)
                most = (sizes[x] + n[at] - np.bitwise_count(others ^ own).sum(1, dtype=np.int64)) // 2
                linked[at] = 100 * most >= percent * (sizes[x] + n[at] - most)
            edges += [(x, int(y)) for y in apart[linked]]
            reached += apart[linked].tolist()
            apart = apart[~linked]
    return edges


def _column_forest(percent: int):
    """Function for applyInArrow over nodes that share an n-gram: the possible links, reduced to a spanning forest."""

    def connect(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        edges = possible_forest(table.column("bitmap").to_pylist(), table.column("n").to_numpy(), percent)
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return connect


def _set_rows(size: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = Sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("meets"), pa.array(sets.nodes()),
                 pa.array([sets.of(k).tobytes() for k in range(batch.num_rows)], pa.binary())],
                names=["meets", "node", "grams"])

    return emit


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set: incidence matrix times incidence matrix."""
    counts = np.zeros((len(left), len(right)), np.float32)
    columns = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(columns), _COLUMNS_AT_ONCE):
        some = columns[start:start + _COLUMNS_AT_ONCE]
        blocks = []
        for sets in (left, right):
            block = np.zeros((len(sets), len(some)), np.float32)
            for k, grams in enumerate(sets):
                part = grams[np.searchsorted(grams, some[0]):np.searchsorted(grams, some[-1], "right")]
                at = np.minimum(np.searchsorted(some, part), len(some) - 1)
                block[k, at[some[at] == part]] = 1
            blocks.append(block)
        counts += blocks[0] @ blocks[1].T
    return counts


def _block_products(percent: int):
    """Function for applyInArrow: links between two blocks of a family, reduced to a spanning forest."""

    def multiply(table: pa.Table) -> pa.Table:
        nodes, at, row = np.unique(table.column("node").to_numpy(), return_index=True, return_inverse=True)
        sides = table.column("side").to_numpy()
        grams = table.column("grams")
        sets = [np.frombuffer(grams[int(k)].as_py(), np.uint64) for k in at]
        left = np.unique(row[sides != 1])
        right = np.unique(row[sides != 0])
        edges = []
        if len(left) and len(right):
            common = overlaps([sets[k] for k in left], [sets[k] for k in right]).astype(np.int64)
            sizes = np.array([len(s) for s in sets])
            linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
            root = np.arange(len(nodes))
            for i, row in zip(left, linked):
                to = right[row]
                roots = np.unique(root[np.append(to, i)])
                if len(roots) > 1:
                    edges += [(nodes[roots[0]], nodes[r]) for r in roots[1:]]
                    root[np.isin(root, roots[1:])] = roots[0]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return multiply


def possible_families(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Components of possible links, ``node, component``, from ``pairs`` (``a, b, long``) and ``nodes`` (``node, n, bitmap``)."""
    columns = pairs.where("long").select(F.col("a").alias("gram"), F.col("b").alias("node"))
    ends = columns.groupBy("gram").agg(F.array(F.min("node"), F.max("node")).alias("ends"))
    to_ends = columns.join(ends, "gram").select("node", F.explode("ends").alias("end")).where("node <> end").select(
        F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    sides = [nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"bitmap_{s}")) for s in "ab"]
    possible = pairs.where("not long").select("a", "b").union(to_ends).join(sides[0], "a").join(sides[1], "b").mapInArrow(
        _linkable(percent), "a long, b long")
    families = written(connected_components(possible), "families")

    labelled = columns.join(families, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.ceil(F.count(F.lit(1)) / COLUMN_BLOCK).alias("n_blocks"), F.min("node").alias("first"))
             .where("low <> high").select("gram", "n_blocks", "first"))
    mixed = written(columns.join(mixed, "gram").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks"))), "mixed_columns")
    if mixed.isEmpty():
        return families
    forest = mixed.join(nodes, "node").groupBy("gram", "block").applyInArrow(_column_forest(percent), "a long, b long")
    # The blocks of an n-gram stay together, as a link between them has not been ruled out.
    across = mixed.where("n_blocks > 1").select(F.col("first").alias("a"), F.col("node").alias("b"))
    return written(connected_components(families.toDF("a", "b").union(forest).union(across)), "families")


def _products(docs: DataFrame, wanted: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within the groups that ``wanted`` (``doc_id, meets``) sends documents to; ``meets`` lists ``family, i, j, side``."""
    texts = docs.join(wanted, "doc_id").select("meets", "text")
    meets = wanted.schema["meets"].dataType.simpleString()
    rows = texts.mapInArrow(_set_rows(size), f"meets {meets}, node long, grams binary").select("node", "grams", F.inline("meets"))
    return rows.groupBy("family", "i", "j").applyInArrow(_block_products(percent), "a long, b long")


def family_links(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect what is linked within each family, from its members ``node, component, doc_id, n``.

    Every document meets the first block of its family. Copies of one text are
    connected then; the few documents outside a family's largest group meet all others.
    """
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_NODES), F.ceil(F.sum("n") / BLOCK_GRAMS))
    members = families.withColumnRenamed("component", "family")
    members = members.join(members.groupBy("family").agg(blocks.alias("n_blocks")), "family")
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))

    def meeting(i, j, side):
        return F.struct(F.col("family"), i.cast("long").alias("i"), j.cast("long").alias("j"), F.lit(side).alias("side"))

    zero = F.lit(0)
    with_first = F.when(block > 0, F.array(meeting(zero, block, 1))).otherwise(
        F.transform(F.sequence(zero.cast("long"), F.col("n_blocks") - 1), lambda j: F.struct(
            F.col("family"), zero.cast("long").alias("i"), j.alias("j"), F.when(j == 0, 2).otherwise(0).alias("side"))))
    links = written(_products(docs, members.select("doc_id", with_first.alias("meets")), size, percent), "links")
    large = members.where("n_blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links)
    large = written(large.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"), "large_families")
    largest = (large.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("family")
               .agg(F.max_by("group", F.struct("n", "group")).alias("largest")))
    large = large.join(largest, "family").withColumn("outside", F.col("group") != F.col("largest"))
    n_outside = large.where("outside").groupBy("family").agg(blocks.alias("n_outside"))
    large = large.join(n_outside, "family")
    own = F.pmod(F.xxhash64("node"), F.col("n_outside"))
    every = lambda n, pair: F.transform(F.sequence(zero.cast("long"), n - 1), pair)
    as_right = every(F.col("n_outside"), lambda i: meeting(i, block, 1))
    as_left = every(F.col("n_blocks"), lambda j: meeting(own, j, 0))
    meets = F.when(F.col("outside"), F.concat(as_right, as_left)).otherwise(as_right)
    return links.union(_products(docs, large.select("doc_id", meets.alias("meets")), size, percent))


def similar_groups(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by white space and compared with A-Z in lower case. A set holds the
    distinct runs of ``size`` words, or all words as one run if there are fewer.
    Returns one row per input row: ``doc_id``, ``n_shingles``, and ``component_id``,
    the smallest doc_id of the group. Null, empty and blank texts have empty sets
    and stay alone. Repeated ids are separate rows; an empty input gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    members = written(docs.mapInArrow(_describe(size), "doc_id long, n_shingles long, node long, bitmap binary"), "sets")
    filled = members.where("n_shingles > 0")

    frequent = spark.sparkContext.broadcast(frequent_grams(docs, size))
    entries = docs.select("text").mapInArrow(_rarest(size, percent, frequent), "gram long, node long, n long")
    pairs = written(entries.repartition("gram").sortWithinPartitions("gram", "n", "node")
                    .mapInArrow(_column_products(percent), "a long, b long, long boolean").distinct(), "pairs")
    one_each = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                          F.first("bitmap").alias("bitmap"))
    families = possible_families(pairs, one_each.select("node", "n", "bitmap"), percent)
    links = family_links(docs, families.join(one_each.select("node", "doc_id", "n"), "node"), size, percent)
    groups = connected_components(links)

    labelled = members.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    least = (labelled.where("n_shingles > 0").groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id")))
    return (labelled.withColumn("group", group).join(least, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with all columns."""
    kept = similar_groups(docs).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
