"""Scores documents by masked pseudo-likelihood: how well each word follows from both its sides.

A small network sees the two words before and the two after a masked word. It predicts the word's class and
then the word among those of its class, each with a full softmax. Words of similar frequency form a class,
and all classes are about equally frequent, so that most words have few rivals.

The frequent words have a *place* of their own in the network; all others share places by their hash. Within a
shared place a word has its exact share of the corpus. Tasks hold the counts of the words that occur
most; those of the others come from a table that grows with the corpus, in a join that no rare word can skew.

All documents take part in training. In each pass every task trains a copy of the network on its own
documents; the mean of the copies, weighted by how often each part was trained, starts the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.staging import staged
from txnlake.llm.words import Words, split

#: Words with a place of their own, places that the others share (a power of two), and words whose counts tasks hold.
FREQUENT, SHARED, COUNTED = 3 << 12, 1 << 12, 1 << 18
CLASSES, HIDDEN = 128, 16
#: A copy of the network learns from about so many words, if there are as many.
COPY_WORDS = 3 << 20
_SIDES = (-2, -1, 1, 2)
_REACH = 2
#: Words of the first update of a copy and of its later ones; between them updates grow by a twentieth each.
_FIRST_BATCH, _LAST_BATCH = 1 << 8, 1 << 14
#: Words scored at once.
_BATCH = 1 << 15
#: Words whose chances for all classes are held at once, so that they stay in the CPU's cache.
_ROWS = 1 << 10
_COLUMNS = [f"w{i}" for i in range(HIDDEN)]


@dataclass
class Network:
    """What tasks hold.

    ``counted`` are the hashes of the most frequent words in order, with the ``place`` and the ``share`` of
    each: the logarithm of its part of the place's occurrences. ``shared`` are the places by the last bits of other
    words' hashes. ``bounds`` are the classes' first places and the end, ``within`` the log frequency of
    each place in its class and ``classes`` that of each class. ``logs`` is each place's log count.
    """

    counted: np.ndarray
    place: np.ndarray
    share: np.ndarray
    shared: np.ndarray
    bounds: np.ndarray
    within: np.ndarray
    classes: np.ndarray
    logs: np.ndarray
    weights: np.ndarray

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place and share; the share is NaN for words whose counts are elsewhere."""
        place, share = self.shared[(hashes & np.uint64(len(self.shared) - 1)).astype(np.int64)], np.full(len(hashes), np.nan)
        if len(self.counted):
            order, at = np.argsort(hashes), np.empty(len(hashes), np.int64)  # neighbours are then found in the same part of the cache
            at[order] = np.minimum(np.searchsorted(self.counted, hashes[order]), len(self.counted) - 1)
            known = self.counted[at] == hashes
            place[known], share[known] = self.place[at[known]], self.share[at[known]]
        return place, share

    def parts(self) -> dict[str, slice]:
        """The rows of ``weights`` that hold each part of the network; the last input is a document's edge."""
        places, at, parts = len(self.within), 0, {}
        for name, rows in (("inputs", places + 1), ("outputs", places), ("sides", len(_SIDES) * HIDDEN), ("bias", 1),
                           ("classes", CLASSES), ("class_bias", CLASSES // HIDDEN)):
            parts[name] = slice(at, at := at + rows)
        return parts


@dataclass
class MaskedModel:
    """The network, and the counts of all words of the corpus (word, n)."""

    network: Network
    counts: DataFrame


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split(batch.column(0), fold_case=True):
            found, n = np.unique(words.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])


def _with_edges(words: Words, places: np.ndarray, edge: int) -> np.ndarray:
    """The places of a slice's words with as many edges around each document as the network can see."""
    stream = np.full(len(places) + _REACH * (len(words.counts) + 1), edge)
    stream[np.arange(len(places)) + _REACH * (words.documents + 1)] = places
    return stream


class _Run:
    """The network at work on streams of places, and in training if it has a ``rate``."""

    def __init__(self, network: Network, rate: float | None = None):
        self.network, self.rate = network, rate
        self.weights = network.weights if rate is None else network.weights.copy()
        self.parts = network.parts()
        view = lambda name: self.weights[self.parts[name]]
        self.inputs, self.outputs, self.bias, self.classes = map(view, ("inputs", "outputs", "bias", "classes"))
        self.sides = view("sides").reshape(HIDDEN, -1)  # a matrix for each side, next to each other
        self.class_bias = view("class_bias").reshape(-1)
        self.class_of = np.repeat(np.arange(CLASSES), np.diff(network.bounds))
        if rate is None:
            self.sent = self.inputs @ self.sides
        else:
            self.squares, self.seen = np.full(self.weights.shape, 0.01, np.float32), np.zeros(len(self.weights), np.int64)

    def _learn(self, name: str, slope: np.ndarray, rows=slice(None)) -> None:
        """One AdaGrad step for some rows of a part."""
        part, slope = self.parts[name], slope.reshape(-1, HIDDEN)
        squares = self.squares[part]
        total = squares[rows] + slope * slope
        squares[rows] = total
        self.weights[part][rows] -= self.rate * slope / np.sqrt(total)
        self.seen[part][rows] += 1

    @np.errstate(over="ignore", invalid="ignore")
    def logs(self, stream: np.ndarray) -> np.ndarray:
        """Log-probability of each place that is no edge; ``stream`` starts and ends with places that are only seen."""
        network, learns = self.network, self.rate is not None
        edge, sizes = len(network.within), np.diff(network.bounds)
        own = stream[_REACH:-_REACH]
        real = np.flatnonzero(own != edge)
        order = _order(own[real], edge)  # words of a place, and so of a class, are then next to each other
        at = real[order] + _REACH
        place = stream[at]
        kind, place_ends = self.class_of[place], _ends(place, edge)
        ends = place_ends[network.bounds]
        if not learns:
            sent, row = self.sent, stream
        else:
            input_ends = _ends(stream, edge + 1)
            taken = np.diff(input_ends) > 0
            found = np.flatnonzero(taken)
            sent, row = self.inputs[found] @ self.sides, (np.cumsum(taken) - 1)[stream]
        sent = sent.reshape(-1, HIDDEN)  # a row for each input and side
        hidden = self.bias + sum(sent.take(row[at + side] * len(_SIDES) + i, axis=0) for i, side in enumerate(_SIDES))
        np.maximum(hidden, 0, out=hidden)

        chosen = self.classes.take(kind, axis=0) + self.outputs.take(place, axis=0)
        class_bias = self.class_bias + network.classes
        logs = np.einsum("ij,ij->i", hidden, chosen) + class_bias[kind] + network.within[place]
        if learns:
            back, of_classes, of_outputs = -chosen, -_sums(hidden, ends), -_sums(hidden, place_ends)
        of_bias = -np.diff(ends).astype(np.float32) if learns else None
        for start in range(0, len(at), _ROWS):
            rows = slice(start, start + _ROWS)
            total, slopes = _log_total(hidden[rows], self.classes, class_bias, learns, of_bias)
            logs[rows] -= total
            if learns:
                back[rows] += slopes[0]
                of_classes += slopes[1]
        for c in np.flatnonzero((np.diff(ends) > 0) & (sizes > 1)):
            rows, members = slice(ends[c], ends[c + 1]), slice(network.bounds[c], network.bounds[c + 1])
            total, slopes = _log_total(hidden[rows], self.outputs[members], network.within[members], learns)
            logs[rows] -= total
            if learns:
                back[rows] += slopes[0]
                self._learn("outputs", of_outputs[members] + slopes[1], members)
        if learns and len(at):
            self._learn("classes", of_classes)
            self._learn("class_bias", of_bias)
            passed = np.zeros((len(stream) + 2 * _REACH, HIDDEN), np.float32)
            passed[at + _REACH] = back * (hidden > 0)
            slopes = np.hstack([passed[_REACH - side:_REACH - side + len(stream)] for side in _SIDES])
            by_input = _sums((slopes @ self.sides.T).take(_order(stream, edge), axis=0), input_ends)
            self._learn("sides", self.inputs.take(stream, axis=0).T @ slopes)
            self._learn("bias", passed.sum(axis=0))
            self._learn("inputs", by_input[found], found)
        result = np.empty_like(logs)
        result[order] = logs
        return result


def _order(places: np.ndarray, most: int) -> np.ndarray:
    """The order that sorts places; small integers are sorted in linear time."""
    return np.argsort(places.astype(np.min_scalar_type(most)), kind="stable")


def _ends(places: np.ndarray, number: int) -> np.ndarray:
    """Where each place begins among the sorted ones, and the end."""
    return np.append(0, np.cumsum(np.bincount(places, minlength=number)))


def _sums(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the rows between each end and the next."""
    sums, found = np.zeros((len(ends) - 1, rows.shape[1]), rows.dtype), np.flatnonzero(np.diff(ends))
    if len(found):
        sums[found] = np.add.reduceat(rows, ends[found])
    return sums


def _log_total(seen: np.ndarray, outputs: np.ndarray, bias: np.ndarray, learns: bool,
               of_bias: np.ndarray | None = None) -> tuple[np.ndarray, tuple | None]:
    """By row, the logarithm of the sum of all outputs' odds; if it ``learns``, also its slopes by row and by output.

    The slopes of the bias are added to ``of_bias``, if given.
    """
    scores, odds = seen @ outputs.T, np.exp(bias)
    np.exp(scores, out=scores)
    total = scores @ odds
    if total.min() > 1e-30 and total.max() < 1e30:
        log = np.log(total)
    else:  # too large or small for single precision
        scores = seen @ outputs.T + bias
        highest = scores.max(axis=1)
        np.exp(scores - highest[:, None], out=scores)
        odds, total = np.ones_like(bias), scores.sum(axis=1)
        log = highest + np.log(total)
    if not learns:
        return log, None
    part = 1 / total
    if of_bias is not None:
        of_bias += part @ scores * odds
    return log, (scores @ (outputs * odds[:, None]) * part[:, None], scores.T @ (seen * part[:, None]) * odds[:, None])


def _trained(shared, rate: float):
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        run, size, edge = _Run(network, rate), float(_FIRST_BATCH), len(network.within)
        rest = np.full(_REACH, edge)
        for batch in batches:
            for words in split(batch.column(0), fold_case=True):
                rest = np.append(rest, _with_edges(words, network.places(words.hashes)[0], edge)[_REACH:])
                while len(rest) >= int(size) + 2 * _REACH:
                    run.logs(rest[:int(size) + 2 * _REACH])
                    rest, size = rest[int(size):], min(size * 21 / 20, _LAST_BATCH)
        run.logs(np.append(rest, np.full(_REACH, edge)))
        rows = np.flatnonzero(run.seen)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(run.seen[rows]), *map(pa.array, run.weights[rows].T.copy())],
                                         names=["at", "seen", *_COLUMNS])
    return trained


def _new_network(counts: DataFrame) -> Network:
    """A network without training: every word has its frequency."""
    top = counts.orderBy(F.desc("n"), "word").limit(COUNTED).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    bucket = (words & np.uint64(SHARED - 1)).astype(np.int64)
    totals = np.zeros(SHARED)
    for at, total in counts.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1)).alias("at")).agg(F.sum("n")).collect():
        totals[at] = total
    own = min(FREQUENT, len(words))
    totals -= np.bincount(bucket[:own], n[:own], SHARED)
    often = np.append(n[:own], totals)
    # Places are numbered by frequency, so that each class is a range of them.
    order = np.argsort(-often, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    sizes = np.maximum(often[order], 1e-3)  # a place that nothing has taken yet
    kinds = np.minimum((np.cumsum(sizes) - sizes) / sizes.sum() * CLASSES, CLASSES - 1).astype(np.int64)
    of_class = np.bincount(kinds, sizes, CLASSES)
    place = np.append(number[:own], number[own + bucket[own:]])
    by_hash = np.argsort(words)
    network = Network(
        words[by_hash], place[by_hash], (np.log(n) - np.log(sizes[place]))[by_hash], number[own:],
        np.searchsorted(kinds, np.arange(CLASSES + 1)), np.log(sizes / of_class[kinds]).astype(np.float32),
        np.log(np.maximum(of_class, 1e-3) / sizes.sum()).astype(np.float32), np.log(sizes), np.zeros((0, HIDDEN), np.float32))
    parts, draw = network.parts(), np.random.default_rng(7)
    weights = np.zeros((parts["class_bias"].stop, HIDDEN), np.float32)
    for name, spread in (("inputs", 0.1), ("sides", 0.5 / HIDDEN ** 0.5)):
        weights[parts[name]] = draw.normal(0, spread, weights[parts[name]].shape)
    return replace(network, weights=weights)


def train_masked_model(documents: DataFrame, passes: int = 2, rate: float = 0.1, text_column: str = "text") -> MaskedModel:
    """Word statistics and network of all documents; each pass trains on its own share of them."""
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"))
    counts = staged(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    network = _new_network(counts)
    kinds = ", ".join(["at int, seen long", *(f"{c} float" for c in _COLUMNS)])
    for turn in range(passes):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).coalesce(max(1, total // (passes * COPY_WORDS)))
        means = (share.mapInArrow(_trained(spark.sparkContext.broadcast(network), rate), kinds).groupBy("at")
                 .agg(*((F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in _COLUMNS)).toArrow())
        weights = network.weights.copy()
        weights[means["at"].to_numpy()] = np.stack([means[c].to_numpy() for c in _COLUMNS], axis=1)
        network = replace(network, weights=weights)
    return MaskedModel(network, counts)


def score_likelihood(documents: DataFrame, model: MaskedModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_words``, ``log_likelihood`` (summed over all words) and ``per_word`` for each row's id.

    Ordinary text is likelier per word than random words. A word that the model's corpus lacks counts as if it had
    occurred there once. A null or empty text has no words, the sum 0 and a null mean; rows with repeated
    or null ids are scored like all others; other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", documents.schema[id_column].dataType),
        T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.LongType()))])
    shared = documents.sparkSession.sparkContext.broadcast(model.network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, row = shared.value, TaskContext.get().partitionId() << 40
        run, edge = _Run(network), len(network.within)
        for batch in batches:
            for words in split(batch.column(1), fold_case=True):
                (places, share), size = network.places(words.hashes), len(words.counts)
                stream, rare = _with_edges(words, places, edge), np.isnan(share)
                logs = np.concatenate([np.zeros(0), *(run.logs(stream[at:at + _BATCH + 2 * _REACH])
                                                      for at in range(0, len(stream) - 2 * _REACH, _BATCH))])
                logs += np.where(rare, -network.logs[places], share)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(size)), batch.column(0).slice(words.row, size), pa.array(words.counts),
                     pa.array(np.bincount(words.documents, logs, size).astype(float)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[words.first], pa.int32()),
                                              pa.array(words.hashes[rare].view(np.int64)))],
                    names=schema.names)
                row += size

    known = staged(documents.select(id_column, text_column).mapInArrow(scored, schema), "network-scores")
    rare = (known.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("rare")))
    total = F.col("log_likelihood") + F.coalesce("rare", F.lit(0.0))
    return (known.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", total.alias("log_likelihood"))
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))
