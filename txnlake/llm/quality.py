"""A document quality classifier trained by co-training on two views of each document.

One classifier sees the text's content (its words and their beginnings), the other the page's
metadata and layout (source, language, length, shares of capitals, digits and marks, and how
often words repeat). In each round both label all documents of the corpus that they are sure of,
for the other to learn from: tasks count in how many good and bad ones each feature occurs. Their scores are then
calibrated and weighted on labelled documents that neither has seen.

Only the number of labelled documents used is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.staging import staged
from txnlake.llm.words import Words, hash_words, mix, split

_BUCKETS = 1 << 20
#: Buckets whose counts travel together in one row.
_RANGE = 1 << 14
_COUNTS = "view int, range int, buckets array<long>, bad array<long>, good array<long>"
_MODEL = "buckets array<int>, weights array<double>, mixing array<double>"
_BEGINNING = 5
_WORDLIKE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_ASCII = np.arange(256)
_CLASSES = {"capitals": (_ASCII >= 65) & (_ASCII <= 90), "digits": (_ASCII >= 48) & (_ASCII <= 57),
            "marks": (_ASCII > 32) & (_ASCII < 127) & ~_WORDLIKE, "lines": _ASCII == 10}


def _content(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) of each word and of each longer word's beginning, with repeats."""
    long = words.ends - words.starts > _BEGINNING
    beginnings = mix(hash_words(words.data | np.uint8(0x20), words.starts[long], words.starts[long] + _BEGINNING))
    documents = words.documents
    buckets = np.concatenate([words.hashes, beginnings]) & np.uint64(_BUCKETS - 1)
    return np.concatenate([documents, documents[long]]), buckets.astype(np.int64)


def _layout(words: Words, source: list, lang: list) -> np.ndarray:
    """One bucket for each property of each document, by row."""
    sizes, columns = np.diff(words.bounds), []
    for flags in _CLASSES.values():
        total = np.append(0, np.cumsum(flags[words.data]))[words.bounds]
        columns.append(np.digitize(np.diff(total) / np.maximum(sizes, 1), [0.001, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5]))
    order = np.lexsort((words.hashes, words.documents))
    fresh = np.append(True, (np.diff(words.hashes[order].view(np.int64)) != 0) | (np.diff(words.documents[order]) != 0))
    distinct = np.bincount(words.documents[order][fresh[:len(order)]], minlength=len(sizes))
    columns.append(np.digitize(distinct / np.maximum(words.counts, 1), [0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9]))
    columns.append(np.log2(sizes + 1).astype(np.int64))
    columns += [np.array([int.from_bytes(blake2b(str(v).encode(), digest_size=6).digest(), "little") for v in column], np.int64)
                for column in (source, lang)]
    keys = [mix(c.astype(np.uint64) + np.uint64((i + 1) << 50)) & np.uint64(_BUCKETS - 1) for i, c in enumerate(columns)]
    return np.stack(keys, axis=1).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled documents (text, source, lang, label, place) as label, place and both views' distinct buckets."""
    for batch in batches:
        source, lang, labels = (batch.column(i).to_pylist() for i in (1, 2, 3))
        for words in split(batch.column(0), _WORDLIKE, fold_case=True):
            own = slice(words.row, words.row + len(words.counts))
            documents, buckets = _content(words)
            keys = np.unique(documents * _BUCKETS + buckets)
            bounds = np.searchsorted(keys, np.arange(len(words.counts) + 1) * _BUCKETS)
            yield pa.RecordBatch.from_arrays([
                pa.array(labels[own], pa.int32()), batch.column(4).slice(words.row, len(words.counts)),
                pa.array([keys[a:b] % _BUCKETS for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64())),
                pa.array(list(_layout(words, source[own], lang[own])), pa.list_(pa.int64()))],
                names=["label", "place", "content", "layout"])


@dataclass
class _View:
    """The documents' buckets of one view, one document after another."""

    buckets: np.ndarray
    sizes: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        own = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(own, weights[self.buckets], len(self.sizes)) + weights[-1]


def _probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, start: list[float]) -> np.ndarray:
    """Logistic regression on a few columns, drawn to ``start``."""
    weights, start = np.array(start), np.array(start)
    for _ in range(25):
        p = _probability(x @ weights)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(start))
        weights = weights + np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * (weights - start))
    return weights


def _fit(view: _View, rows: np.ndarray, good: np.ndarray, hints: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression weights by bucket, and last the intercept.

    ``hints`` are weights that the other view's sure documents suggest. They count as much as they help
    on ``rows``; the telling buckets of these documents are then weighted on top.
    """
    chosen = np.repeat(rows, view.sizes)
    buckets, own = view.buckets[chosen], np.repeat(np.cumsum(rows) - 1, view.sizes)[chosen]
    y = good[rows].astype(float)
    hinted = np.bincount(own, hints[buckets], len(y))
    center, spread = hinted.mean() if len(y) else 0.0, max(hinted.std(), 1e-9) if len(y) else 1.0
    scale, _ = _newton(np.stack([(hinted - center) / spread, np.ones(len(y))], axis=1), y, [0.0, 0.0])
    scale = max(scale, 0.0) / spread
    offset = scale * (hinted - center)
    seen = np.bincount(buckets, minlength=_BUCKETS)
    expected = seen * y.mean() if len(y) else seen * 0.5
    surprise = (np.bincount(buckets, y[own], _BUCKETS) - expected) ** 2 / np.maximum(expected * (1 - y.mean() if len(y) else 0.5), 1e-9)
    telling = np.flatnonzero(surprise > 12)  # about one bucket in 2000 gets there by chance
    number = np.full(_BUCKETS, -1)
    number[telling] = np.arange(len(telling))
    features = number[buckets]
    features, own = features[features >= 0], own[features >= 0]
    weights, slopes = np.zeros(len(telling) + 1), np.full(len(telling) + 1, 1e-3)
    for _ in range(steps):  # AdaGrad on all rows
        margin = offset + np.bincount(own, weights[features], len(y)) + weights[-1]
        error = _probability(margin) - y
        slope = np.append(np.bincount(features, error[own], len(telling)), error.sum()) + 0.1 * weights
        slopes += slope ** 2
        weights -= 0.5 * slope / np.sqrt(slopes)
    result = np.append(scale * hints, -scale * center)
    result[np.append(telling, _BUCKETS)] += weights
    return result


@dataclass
class QualityModel:
    """Bucket weights of both views (last: intercept), and how their scores combine."""

    content: np.ndarray
    layout: np.ndarray
    mixing: np.ndarray


def _packed(model: QualityModel) -> pa.Table:
    """The model as one row. Most buckets weigh nothing; only the others are listed, the layout's after the content's."""
    weights = np.concatenate([model.content, model.layout])
    telling = np.flatnonzero(weights)
    return pa.table([[telling.astype(np.int32)], [weights[telling]], [model.mixing]], names=["buckets", "weights", "mixing"])


def _unpacked(row: pa.Table) -> QualityModel:
    buckets, telling, mixing = (column.combine_chunks().flatten().to_numpy() for column in row.columns)
    weights = np.zeros(2 * (_BUCKETS + 1))
    weights[buckets] = telling
    return QualityModel(*weights.reshape(2, -1), mixing)


def _view_scores(model: QualityModel, words: Words, source: list, lang: list) -> tuple:
    """Both views' scores of a slice's documents, and the distinct buckets (document times ``_BUCKETS`` plus bucket) of the first."""
    rows, buckets = _content(words)
    telling = model.content[buckets] != 0
    keys = np.unique(rows[telling] * _BUCKETS + buckets[telling])
    layout = _layout(words, source, lang)
    return (np.bincount(keys // _BUCKETS, model.content[keys % _BUCKETS], len(words.counts)) + model.content[-1],
            model.layout[layout].sum(axis=1) + model.layout[-1], rows, buckets, layout)


def _sure_documents(shared, sure: float):
    """For each view, in how many documents that the other view is sure of each bucket occurs, by what that view says."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value, np.zeros((2, 2, _BUCKETS + 1), np.int64)  # view, good, bucket; last all documents
        for batch in batches:
            source, lang = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for words in split(batch.column(0), _WORDLIKE, fold_case=True):
                own = slice(words.row, words.row + len(words.counts))
                content, layout, rows, buckets, properties = _view_scores(model, words, source[own], lang[own])
                for view, score in ((0, layout), (1, content)):
                    p = _probability(score)
                    for good, certain in ((0, p <= 1 - sure), (1, p >= sure)):
                        counts[view, good, -1] += certain.sum()
                        if view:
                            found = properties[certain].ravel()
                        else:
                            chosen = certain[rows]
                            found = np.unique(rows[chosen] * _BUCKETS + buckets[chosen]) % _BUCKETS
                        np.add.at(counts[view, good], found, 1)
        for view in range(2):
            found = np.flatnonzero(counts[view].sum(axis=0))
            yield from _by_range(view, found, *counts[view][:, found]).to_batches()
    return counted


def _by_range(view: int, buckets: np.ndarray, bad: np.ndarray, good: np.ndarray) -> pa.Table:
    """Counts of ascending buckets, a row for each range of buckets that has any."""
    ranges, first = np.unique(buckets // _RANGE, return_index=True)
    bounds = pa.array(np.append(first, len(buckets)).astype(np.int32))
    return pa.table([pa.array(np.full(len(ranges), view, np.int32)), pa.array(ranges.astype(np.int32)),
                     *(pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int64))) for x in (buckets, bad, good))],
                    names=["view", "range", "buckets", "bad", "good"])


def _summed(tasks: pa.Table) -> pa.Table:
    """One range's counts of all tasks, added up."""
    buckets, bad, good = (tasks[name].combine_chunks().flatten().to_numpy() for name in ("buckets", "bad", "good"))
    found, own = np.unique(buckets, return_inverse=True)
    sums = np.zeros((2, len(found)), np.int64)
    np.add.at(sums[0], own, bad)
    np.add.at(sums[1], own, good)
    return _by_range(tasks["view"][0].as_py(), found, *sums)


def _hints(counts: pa.Table, view: int) -> np.ndarray:
    """How much more often each bucket occurs in good than in bad documents, as a logarithm; 0 for rare buckets."""
    own = counts.filter(pa.array(counts["view"].to_numpy() == view))
    bad, good = np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1)
    buckets, *sums = (own[name].combine_chunks().flatten().to_numpy() for name in ("buckets", "bad", "good"))
    bad[buckets], good[buckets] = sums
    if not bad[-1] or not good[-1]:
        return np.zeros(_BUCKETS)
    odds = np.log((good[:-1] + 1) / (good[-1] + 2)) - np.log((bad[:-1] + 1) / (bad[-1] + 2))
    return np.where(good[:-1] + bad[:-1] >= 5, odds, 0)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, rounds: int = 2,
                        sure: float = 0.98) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality, toxic); good is quality 1 and not toxic.

    At most ``max_labelled`` labelled documents are used, chosen by the hash of their id. In each round both views
    score all documents of the corpus, and each learns from every one that the other is sure of. Labels
    without a quality or toxic value are left out. Without any usable label every document scores one half.
    """
    spark = documents.sparkSession
    spread = F.xxhash64("doc_id")
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", F.expr("int(quality = 1 AND toxic = 0)").alias("label")).orderBy(spread, "label").limit(max_labelled))
    known = staged(documents.select("doc_id", "text", "source", "lang").join(F.broadcast(sample), "doc_id")  # bounded by max_labelled
                   .select("text", "source", "lang", "label", spread.alias("place"))
                   .mapInArrow(_features, "label int, place long, content array<long>, layout array<long>"), "labelled-documents")

    def fitted(hints) -> QualityModel | None:
        def train(table: pa.Table) -> pa.Table:
            table = table.sort_by("place").combine_chunks()  # the same folds in every run
            views = []
            for name in ("content", "layout"):
                lists = table[name].combine_chunks()
                views.append(_View(lists.flatten().to_numpy(), lists.value_lengths().to_numpy()))
            good = table["label"].to_numpy() == 1
            held = np.arange(len(good)) % 5 == 0
            learned = [_fit(view, ~held, good, own) for view, own in zip(views, hints.value)]
            # The views' scores are calibrated together on documents that neither has learned from.
            x = np.stack([*(np.clip(view.scores(w)[held], -30, 30) for view, w in zip(views, learned)), np.ones(held.sum())], axis=1)
            mixing = _newton(x, good[held].astype(float), [0.5, 0.5, 0.0])
            return _packed(QualityModel(*learned, mixing))

        row = known.groupBy(F.lit("sample")).applyInArrow(train, _MODEL).toArrow()
        return _unpacked(row) if row.num_rows else None

    model = fitted(spark.sparkContext.broadcast([np.zeros(_BUCKETS)] * 2))
    if model is None:
        return QualityModel(np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1), np.zeros(3))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        counts = (documents.select("text", "source", "lang")
                  .mapInArrow(_sure_documents(shared, sure), _COUNTS)
                  .groupBy("view", "range").applyInArrow(_summed, _COUNTS).toArrow())  # at most all buckets
        model = fitted(spark.sparkContext.broadcast([_hints(counts, view) for view in range(2)]))
    return model


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.5, prefix: str = "") -> DataFrame:
    """``documents`` with ``content_score``, ``layout_score``, ``quality`` (probability) and ``keep``.

    All columns are kept; columns of the four names are replaced, unless these get a ``prefix``. A null text scores as an
    empty one, a null source or language as a value of its own.
    """
    added = T.StructType([T.StructField(prefix + n, T.DoubleType()) for n in ("content_score", "layout_score", "quality")]
                         + [T.StructField(prefix + "keep", T.BooleanType())])
    columns = [f for f in documents.schema if f.name not in added.names]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 16 MB

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            source, lang = batch["source"].to_pylist(), batch["lang"].to_pylist()
            content, layout = np.zeros(len(batch)), np.zeros(len(batch))
            for words in split(batch["text"], _WORDLIKE, fold_case=True):
                own = slice(words.row, words.row + len(words.counts))
                content[own], layout[own], *_ = _view_scores(model, words, source[own], lang[own])
            content, layout = np.clip(content, -30, 30), np.clip(layout, -30, 30)
            quality = _probability(np.stack([content, layout, np.ones(len(batch))], axis=1) @ model.mixing)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c) for c in (content, layout, quality, quality >= threshold))],
                names=[*batch.schema.names, *added.names])

    return (documents.select(*(f.name for f in columns))
            .mapInArrow(scored, T.StructType([*columns, *added.fields])))
