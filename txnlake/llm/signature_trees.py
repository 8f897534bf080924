"""Documents with nearly the same word shingles, found with trees of signatures.

A document's signature is a bitmap of its hashed shingles. Trees over some thousand
documents hold in each node the OR of the bitmaps below it and the range of set sizes.
Two nodes are compared by the largest overlap that any two of their documents could
have; only where that suffices are their children compared, and at last the sets.

Before that, documents are brought together without comparing all with all:

1. Documents with equal sets become one class.
2. A document whose shingles occur nowhere else in more than the allowed number of
   cases cannot have a partner. A quarter of all shingles is enough to tell.
3. Of the remaining classes, two that are similar enough must share one of their few
   rarest shingles. Classes connected through such shingles share a tree; a very large
   group is dealt over several trees, which are then compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.components import connected_components
from txnlake.llm.staging import staged
from txnlake.llm.words import Words, mix, split

#: Most documents and most shingles of one tree, on average.
TREE_DOCUMENTS, TREE_SHINGLES = 2048, 1 << 20

_BITS = 4096
_FANOUT = 8
_PAIRS = 1 << 13
_HASH_BITS = 54  # the other ten bits number a slice's documents while its shingles are sorted


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes, ascending, and where they begin."""
    at, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    document = np.searchsorted(words.first, at, "right") - 1
    if len(short):  # the whole sequence is the only shingle
        whole = [int(mix(np.array([hash(tuple(words.hashes[words.first[d]:words.first[d + 1]].tolist())) & (1 << 64) - 1],
                                  np.uint64))[0]) for d in short.tolist()]
        hashes, document = np.append(hashes, np.array(whole, np.uint64)), np.append(document, short)
    keys = np.sort((document.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(words.counts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), starts


def _sizes(size: int):
    """Number of shingles and a 128-bit digest of the set, for each document."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split(batch.column(1), fold_case=True):
                sets, starts = _shingles(words, size)
                digests = []
                for seed in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(seed << 60)), dtype=np.uint64))
                    digests.append(pa.array((sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(starts) - 1), pa.array(np.diff(starts)), *digests],
                    names=["id", "n", "d1", "d2"])
    return sizes


def _quarter(size: int):
    """The shingles in the lowest quarter of the hash range, with their documents."""
    def quarter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split(batch.column(1), fold_case=True):
                sets, starts = _shingles(words, size)
                low = np.flatnonzero(sets < np.uint64(1 << _HASH_BITS - 2))
                own = np.searchsorted(starts, low, "right") - 1 + words.row
                yield pa.RecordBatch.from_arrays([pa.array(sets[low].view(np.int64)), pa.array(ids[own])],
                                                 names=["shingle", "id"])
    return quarter


def _sets(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split(batch.column(1), fold_case=True):
                sets, starts = _shingles(words, size)
                raw, bounds = memoryview(sets.astype("<u8").tobytes()), (starts * 8).tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.row, len(starts) - 1), pa.array(np.diff(starts)),
                    pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["id", "n", "shingles"])
    return sets_of


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            sets = [np.frombuffer(s.as_buffer(), "<i8") for s in part.column(2)]
            own = np.repeat(np.arange(len(part)), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets)), part.column(0).take(pa.array(own)),
                 part.column(1).take(pa.array(own))], names=["shingle", "id", "n"])


class _Tree:
    """Signatures of documents, from single documents (level 0) up to at most a few nodes."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), _BITS), bool)
        for row, s in zip(bits, sets):
            row[(s & np.uint64(_BITS - 1)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        spare = sizes - np.bitwise_count(maps).sum(axis=1).astype(np.int64)
        self.levels = [(maps, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > _FANOUT:
            maps, least, most, spare = self.levels[-1]
            at = np.arange(0, len(maps), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(spare, at)))


def _possible(level: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some document below node i could be similar enough to one below node j.

    Each set bit stands for at least one shingle, so two documents share at most as many
    shingles as bits, and those that a document has beyond its own bits.
    """
    maps, least, most, spare = level
    fits = (100 * most[i] >= percent * least[j]) & (100 * most[j] >= percent * least[i])
    i, j = i[fits], j[fits]
    shared = np.bitwise_count(maps[i] & maps[j]).sum(axis=1).astype(np.int64) + np.minimum(spare[i], spare[j])
    fits[fits] = (100 + percent) * shared >= percent * (least[i] + least[j])
    return fits


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def tree_components(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Labels after joining those of all similar documents; a group gets its smallest label.

    Documents that already have the same label are not compared.
    """
    order = np.lexsort(([len(s) for s in sets], [int(s[0]) for s in sets]))  # likely partners side by side
    sets, labels = [sets[i] for i in order], labels[order]
    tree = _Tree(sets)

    def visit(depth: int, i: np.ndarray, j: np.ndarray) -> None:
        nonlocal labels
        for at in range(0, len(i), _PAIRS):
            a, b = i[at:at + _PAIRS], j[at:at + _PAIRS]
            if depth == 0:
                apart = (labels[a] != labels[b]) & (a < b)
                a, b = a[apart], b[apart]
            fits = _possible(tree.levels[depth], a, b, percent)
            a, b = a[fits], b[fits]
            if depth:
                steps = np.arange(_FANOUT)
                below = len(tree.levels[depth - 1][0])
                a = np.repeat((a[:, None] * _FANOUT + steps), _FANOUT, axis=1).reshape(-1)
                b = np.tile((b[:, None] * _FANOUT + steps), (1, _FANOUT)).reshape(-1)
                real = (a < below) & (b < below) & (a <= b)
                visit(depth - 1, a[real], b[real])
                continue
            for x, y in zip(a.tolist(), b.tolist()):
                if labels[x] != labels[y] and _similar(sets[x], sets[y], percent):
                    low, high = sorted((labels[x], labels[y]))
                    labels[labels == high] = low

    top = np.arange(len(tree.levels[-1][0]))
    i, j = (x.reshape(-1) for x in np.meshgrid(top, top, indexing="ij"))
    visit(len(tree.levels) - 1, i[i <= j], j[i <= j])
    result = np.empty_like(labels)
    result[order] = labels
    return result


def _compared(members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between labels, from comparing the trees of each pair (tree_a, tree_b)."""
    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), "<u8") for s in table["shingles"].combine_chunks()]
        before = table["label"].to_numpy()
        after = tree_components(sets, before.copy(), percent)
        return pa.table({"a": before, "b": after})

    both = pairs.select("tree_a", "tree_b", F.explode(F.array_distinct(F.array("tree_a", "tree_b"))).alias("tree"))
    return (members.join(both, "tree").select("tree_a", "tree_b", "label", "shingles")
            .groupBy("tree_a", "tree_b").applyInArrow(compare, "a long, b long"))


def _dealt(members: DataFrame, group: list[str]) -> DataFrame:
    """``members`` with their group's number of trees and each one's own number in it."""
    trees = members.groupBy(*group).agg(F.greatest(
        F.ceil(F.count("*") / TREE_DOCUMENTS), F.ceil(F.sum("n") / TREE_SHINGLES)).cast("int").alias("trees"))
    return members.join(trees, group).withColumn("number", F.pmod(F.xxhash64("id"), F.col("trees")).cast("int"))


def _rare_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share one of their rarest shingles.

    Of n shingles, at most ``n - ceil(percent * n / 100)`` may be missing in a partner, so the
    partner has one of any choice of one more. Shingles of one class only are the rarest.
    """
    every = Window.partitionBy("shingle")
    shared = (sets.mapInArrow(_exploded, "shingle long, id long, n long")
              .withColumn("classes", F.count("*").over(every)).where("classes > 1"))
    own = Window.partitionBy("id")
    missing = F.floor(F.col("n") * (100 - percent) / 100)
    alone = F.col("n") - F.count("*").over(own)
    rare = (shared.withColumn("alone", alone)
            .withColumn("place", F.row_number().over(own.orderBy("classes", "shingle")))
            .where(F.col("place") + F.col("alone") <= missing + 1))
    return rare.select(F.col("id").alias("a"), F.min("id").over(every).alias("b"))


def similar_documents(documents: DataFrame, percent: int = 80, shingle_words: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with
    fewer than ``shingle_words`` words is one shingle; one without words, empty or null, has
    none and no partner. Returns for each row the document's id, ``n_shingles`` and
    ``component_id``, the smallest id of its group. Rows that share an id count as one
    document; rows without an id link nothing and have no component. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sizes = staged(texts.mapInArrow(_sizes(shingle_words), "id long, n long, d1 long, d2 long"), "shingle-counts")
    known = sizes.where("n > 0 AND id IS NOT NULL")
    classes = staged(known.groupBy("n", "d1", "d2").agg(F.min("id").alias("label")), "shingle-classes")

    lonely = (texts.where("id IS NOT NULL").mapInArrow(_quarter(shingle_words), "shingle long, id long")
              .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
              .groupBy("id").agg(F.count("*").alias("lonely")))
    wanted = (classes.select(F.col("label").alias("id"), "n").join(lonely, "id", "left")
              .where(F.coalesce("lonely", F.lit(0)) * 100 <= F.col("n") * (100 - percent)).select("id"))
    sets = staged(texts.join(wanted, "id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "id long, n long, shingles binary"), "shingle-sets")

    groups = connected_components(_rare_links(sets, percent))
    members = staged(_dealt(sets.join(groups.withColumnRenamed("vertex", "id"), "id"), ["component"])
                     .withColumn("tree", F.concat_ws("-", "component", "number"))
                     .withColumn("label", F.col("id")), "shingle-trees")
    # Each tree by itself, and with the first tree of its group.
    trees = members.select("component", "tree").distinct()
    first = F.concat_ws("-", "component", F.lit(0))
    pairs = trees.select(F.explode(F.array_distinct(F.array("tree", first))).alias("tree_a"), F.col("tree").alias("tree_b"))
    links = staged(_compared(members, pairs, percent), "shingle-links")
    joined = connected_components(links)
    split_groups = members.where("trees > 1")
    if not split_groups.isEmpty():
        links = links.union(_remaining(split_groups, joined, percent))
        joined = connected_components(links)

    labels = classes.join(joined.withColumnRenamed("vertex", "label"), "label", "left").select(
        "n", "d1", "d2", F.coalesce("component", "label").alias("component_id"))
    named = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sizes.join(staged(labels, "shingle-labels"), ["n", "d1", "d2"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), named.alias("component_id"))


def _remaining(members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Links that the first comparisons of groups with several trees cannot have shown.

    Most of such a group is by now one component, which need not be compared with itself.
    Its other documents get trees of their own, compared with all trees of the group.
    """
    members = (members.select("id", "n", "shingles", F.col("component").alias("family"))
               .join(joined.select(F.col("vertex").alias("id"), F.col("component").alias("now")), "id", "left")
               .withColumn("label", F.coalesce("now", "id")).drop("now"))
    count = members.groupBy("family", "label").agg(F.count("*").alias("size"))
    largest = count.groupBy("family").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    members = members.join(largest, "family").withColumn("other", F.col("label") != F.col("main"))
    members = staged(_dealt(members, ["family", "other"])
                     .withColumn("tree", F.concat_ws("-", "family", "other", "number")), "shingle-trees")
    trees = members.select("family", "other", "tree").distinct()
    others = trees.where("other").select("family", F.col("tree").alias("tree_a"))
    pairs = (others.join(trees.withColumnRenamed("tree", "tree_b"), "family")
             .where("NOT other OR tree_a <= tree_b").select("tree_a", "tree_b"))
    return staged(_compared(members, pairs, percent), "shingle-links")
