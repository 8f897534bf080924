"""Exact top-k search by BM25 over an inverted index in shards, with block-max pruning.

A shard holds the postings of some thousand documents, ordered so that blocks of neighbours use
similar words. For frequent words each block keeps the largest score a document of it can
get. A block is looked at for a query only if these maxima, with what its rarer words
contribute, could beat the query's k-th best document so far (block-max WAND). Queries are
searched many at a time, so bounds and scores are matrix products.

All shards score with the corpus's own document frequencies and mean length, so merging their
best documents gives exactly the best of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm.staging import staged
from txnlake.llm.words import Words, ragged, split

K1, B = 1.2, 0.75
SHARD_DOCUMENTS, SHARD_BYTES = 1 << 13, 1 << 26
#: Queries sent to the shards together, and scored together within a shard.
QUERY_BLOCK, _BATCH = 1 << 12, 256
_BLOCK = 64
#: Words in more than one of so many documents have block maxima; others are few enough to add up.
_FREQUENT = 50


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct words: document, word hash and occurrences."""
    documents = words.documents
    order = np.lexsort((words.hashes, documents))
    hashes, documents = words.hashes[order], documents[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1]))[:len(order)])
    return documents[new], hashes[new], np.diff(np.append(new, len(order)))


def _similar_together(document: np.ndarray, term: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Documents ordered by which of the most frequent words they use, then by length."""
    count = np.bincount(term)
    keys = [lengths]
    for frequent in np.argsort(-count, kind="stable")[:12][::-1]:
        has = np.zeros(len(lengths), bool)
        has[document[term == frequent]] = True
        keys.append(has)
    return np.lexsort(keys)


def _shards():
    names = ["ids", "lengths", "terms", "starts", "documents", "counts"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, ids, size, rows = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            document, hashes, counts, lengths = (np.concatenate(x) for x in zip(*waiting))
            terms, term = np.unique(hashes, return_inverse=True)
            order = _similar_together(document, term, lengths) if len(terms) else np.arange(len(lengths))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            by_term = np.lexsort((place[document], term))
            raw = [x.tobytes() for x in (
                lengths[order].astype("<u4"), terms.astype("<u8"),
                np.searchsorted(term[by_term], np.arange(len(terms) + 1)).astype("<u4"),
                place[document][by_term].astype("<u4"), counts[by_term].astype("<u4"))]
            own = pa.concat_arrays(ids).take(pa.array(order))
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), *(pa.array([r], pa.binary()) for r in raw)],
                names=names)

        for batch in batches:
            for words in split(batch.column(1), fold_case=True):
                document, hashes, counts = _terms(words)
                waiting.append((document + rows, hashes, counts, words.counts))
                ids.append(batch.column(0).slice(words.row, len(words.counts)))
                rows, size = rows + len(words.counts), size + len(words.data)
                if rows >= SHARD_DOCUMENTS or size >= SHARD_BYTES:
                    yield shard()
                    waiting, ids, size, rows = [], [], 0, 0
        if rows:
            yield shard()
    return shards


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The inverted index of every whole text, a shard in each row, written to the shared folder."""
    binary = [T.StructField(n, T.BinaryType()) for n in ("lengths", "terms", "starts", "documents", "counts")]
    schema = T.StructType([T.StructField("ids", T.ArrayType(documents.schema[id_column].dataType)), *binary])
    return staged(documents.select(id_column, text_column).mapInArrow(_shards(), schema), "search-index")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split(batch.column(1), fold_case=True):
            documents, hashes, _ = _terms(words)
            bounds = np.searchsorted(documents, np.arange(len(words.counts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.row, len(words.counts)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["id", "terms"])


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _frequencies(shared):
    """In how many of a shard's documents each wanted word occurs."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column(0), batch.column(1)):
                terms, sizes = _numbers(terms, "<u8"), np.diff(_numbers(starts, "<u4").astype(np.int64))
                at = np.searchsorted(vocabulary, terms)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms
                total[at[known]] += sizes[known]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])
    return frequencies


class _Shard:
    """A shard's postings of the queries' words, with their BM25 scores."""

    def __init__(self, ids: pa.Array, columns: list, vocabulary: np.ndarray, idf: np.ndarray, frequent: np.ndarray, mean: float):
        lengths, terms, starts = _numbers(columns[0], "<u4"), _numbers(columns[1], "<u8"), _numbers(columns[2], "<u4")
        documents, counts = _numbers(columns[3], "<u4").astype(np.int64), _numbers(columns[4], "<u4")
        self.size = -(-len(lengths) // _BLOCK) * _BLOCK
        self.real = len(lengths)
        self.ranks = np.full(self.size, self.size)
        self.ranks[pc.sort_indices(ids).to_numpy()] = np.arange(self.real)
        at = np.searchsorted(vocabulary, terms)
        at = np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms, at, -1)
        term = np.repeat(at, np.diff(starts.astype(np.int64)))
        term, documents, counts = term[term >= 0], documents[term >= 0], counts[term >= 0]
        self.wanted = np.zeros(len(vocabulary), bool)
        scores = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[documents] / mean))
        row = frequent[term]
        self.dense = np.zeros((int(frequent.max(initial=-1)) + 1, self.size), np.float32)
        self.dense[row[row >= 0], documents[row >= 0]] = scores[row >= 0]
        self.most = self.dense.reshape(len(self.dense), -1, _BLOCK).max(axis=2)
        rare = row < 0
        self.documents, self.scores = documents[rare], scores[rare].astype(np.float32)
        self.starts = np.searchsorted(term[rare], np.arange(len(vocabulary) + 1))
        # The same postings by document, in full precision and always in the order of the words.
        order = np.argsort(documents, kind="stable")
        self.own_terms, self.own_scores = term[order], scores[order]
        self.own_starts = np.searchsorted(documents[order], np.arange(self.size + 1))

    def exact(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """The full scores of some documents for a query. Equal documents have equal scores, in any shard."""
        starts, sizes = self.own_starts[documents], self.own_starts[documents + 1] - self.own_starts[documents]
        at = ragged(starts, sizes)
        self.wanted[terms] = True
        chosen = self.wanted[self.own_terms[at]]
        self.wanted[terms] = False
        return np.bincount(np.repeat(np.arange(len(documents)), sizes)[chosen], self.own_scores[at[chosen]], len(documents))

    def search(self, queries: list[np.ndarray], frequent: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents (or fewer, then -inf) of each query, and their scores."""
        weights = np.zeros((len(queries), len(self.dense)), np.float32)
        totals = np.zeros((len(queries), self.size), np.float32)
        for own, total, terms in zip(weights, totals, queries):
            rows = frequent[terms]
            own[rows[rows >= 0]] = 1
            rare = terms[rows < 0]
            starts, sizes = self.starts[rare], self.starts[rare + 1] - self.starts[rare]
            chosen = ragged(starts[sizes > 0], sizes[sizes > 0])
            total += np.bincount(self.documents[chosen], self.scores[chosen], self.size)
        totals[:, self.real:] = -np.inf
        k = min(k, self.real)

        # The full scores of the documents with the best rare words give a first k-th best.
        best = np.argpartition(-totals, k - 1, axis=1)[:, :k]
        scores = np.take_along_axis(totals, best, 1) + np.einsum("qt,tqk->qk", weights, self.dense[:, best])
        bounds = totals.reshape(len(queries), -1, _BLOCK).max(axis=2) + weights @ self.most
        # Sums of n numbers in single precision are off by n roundings at most; what comes so near is a candidate.
        slack = np.float32(1) - np.array([len(terms) + 2 for terms in queries], np.float32) * np.float32(2 ** -22)
        least = lambda rows: np.maximum(scores[rows].min(axis=1), 0) * slack[rows]
        needed = bounds >= least(slice(None))[:, None]
        candidates = []
        for block in np.argsort(-needed.sum(axis=0)).tolist():
            asked = np.flatnonzero(needed[:, block] & (bounds[:, block] >= least(slice(None))))
            if not len(asked):
                continue
            own = slice(block * _BLOCK, (block + 1) * _BLOCK)
            full = totals[asked, own] + weights[asked] @ self.dense[:, own]
            row, column = np.nonzero((full >= least(asked)[:, None]) & (full > 0))
            candidates.append((asked[row], column + own.start, full[row, column]))
            names = np.broadcast_to(np.arange(own.start, own.stop), full.shape)
            full = np.where((names[:, :, None] == best[asked][:, None, :]).any(axis=2), -np.inf, full)
            better = np.flatnonzero(full.max(axis=1) > scores[asked].min(axis=1))
            rows = asked[better]
            names = np.concatenate([best[rows], names[better]], axis=1)
            full = np.concatenate([scores[rows], full[better]], axis=1)
            chosen = np.argpartition(-full, k - 1, axis=1)[:, :k]
            best[rows], scores[rows] = np.take_along_axis(names, chosen, 1), np.take_along_axis(full, chosen, 1)
        best, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf)
        if candidates:
            query, document, near = (np.concatenate(column) for column in zip(*candidates))
            order = np.argsort(query, kind="stable")
            ends = np.searchsorted(query[order], np.arange(len(queries) + 1))
            for i in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[i]:ends[i + 1]]
                if len(own) > k:  # the threshold has risen since the first were found
                    own = own[near[own] >= np.partition(near[own], -k)[-k] * slack[i]]
                found = document[own]
                exact = self.exact(queries[i], found)
                chosen = np.lexsort((self.ranks[found], -exact))[:k]
                best[i, :len(chosen)], scores[i, :len(chosen)] = found[chosen], exact[chosen]
        return best, scores


def _searched(shared, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, vocabulary, idf, mean, documents = shared.value
        common = idf < np.log(1 + (documents + 0.5) / (documents / _FREQUENT + 0.5))
        frequent = np.where(common, np.cumsum(common) - 1, -1)
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column(0)[i].values
                shard = _Shard(ids, [batch.column(c)[i] for c in range(1, 6)], vocabulary, idf, frequent, mean)
                for at in range(0, len(queries), _BATCH):
                    best, scores = shard.search(queries[at:at + _BATCH], frequent, k)
                    found = np.flatnonzero(scores.reshape(-1) > 0)
                    query = (np.repeat(np.arange(len(best)), best.shape[1]) + at)[found]
                    own = ids.take(pa.array(best.reshape(-1)[found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at], pa.int32()), pa.array([query.astype("<i4").tobytes()]),
                         pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                         pa.array([scores.reshape(-1)[found].astype("<f8").tobytes()])],
                        names=["batch", "queries", "ids", "scores"])
    return searched


def _merged(k: int):
    """The k best of each query over the shards' results, which arrive batch by batch of queries."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, pa.Table] = {}
        for batch in batches:
            for at, queries, ids, scores in zip(*(batch.column(i) for i in range(4))):
                more = pa.table({"query": _numbers(queries, "<i4"), "id": ids.values, "score": _numbers(scores, "<f8")})
                table = pa.concat_tables([best[at.as_py()].drop_columns("rank"), more]) if at.as_py() in best else more
                table = table.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
                query = table["query"].to_numpy()
                rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
                table = table.append_column("rank", pa.array(rank, pa.int32()))
                best[at.as_py()] = table.filter(pa.array(rank <= k))
        for table in best.values():
            yield from table.combine_chunks().to_batches()
    return merged


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query's whole text.

    ``queries`` has the same id and text columns. Each distinct word of a query counts once; words
    are separated by ASCII white space and compared with A-Z in lower case. Returns ``query_id``,
    the document's id, ``score`` and ``rank`` (from 1; ties go to the smaller id). Documents that
    share no word with a query are not listed, so a null or empty query has no rows. Rows with
    equal ids are separate documents; other columns are ignored.
    """
    spark = documents.sparkSession
    index = build_index(documents, id_column, text_column)
    size = index.select(F.size("ids").alias("n"), "lengths").mapInArrow(
        _summed_lengths, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    terms = queries.select(id_column, text_column).mapInArrow(_query_terms, T.StructType([
        T.StructField("id", queries.schema[id_column].dataType), T.StructField("terms", T.ArrayType(T.LongType()))]))
    best, waiting = None, []
    for row in terms.toLocalIterator():
        waiting.append(row)
        if len(waiting) == QUERY_BLOCK:
            best, waiting = _block(index, waiting, size, k, id_column, best), []
    if waiting or best is None:
        best = _block(index, waiting, size, k, id_column, best)
    return best


def _summed_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [int(_numbers(x, "<u4").sum()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(words, pa.int64())], names=["n", "words"])


def _block(index: DataFrame, rows: list, size: tuple, k: int, id_column: str, earlier: DataFrame | None) -> DataFrame:
    """The results of a block of queries, after those of ``earlier`` blocks."""
    spark, documents = index.sparkSession, size[0] or 0
    queries = [np.array(row["terms"], np.int64).view(np.uint64) for row in rows]
    vocabulary = np.unique(np.concatenate([*queries, np.zeros(1, np.uint64)]))
    shared = spark.sparkContext.broadcast(vocabulary)
    counted = (index.select("terms", "starts").mapInArrow(_frequencies(shared), "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    count = np.zeros(len(vocabulary))
    count[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log(1 + (documents - count + 0.5) / (count + 0.5))
    numbered = [np.searchsorted(vocabulary, q) for q in queries]
    shared = spark.sparkContext.broadcast((numbered, vocabulary, idf, (size[1] or 0) / max(documents, 1), documents))
    id_type = index.schema["ids"].dataType.elementType
    packed = T.StructType([T.StructField("batch", T.IntegerType()), T.StructField("queries", T.BinaryType()),
                           T.StructField("ids", T.ArrayType(id_type)), T.StructField("scores", T.BinaryType())])
    found = (index.mapInArrow(_searched(shared, k), packed).repartition("batch")
             .mapInArrow(_merged(k), T.StructType([
                 T.StructField("query", T.IntegerType()), T.StructField("id", id_type),
                 T.StructField("score", T.DoubleType()), T.StructField("rank", T.IntegerType())])))
    names = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(rows)], T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("query_id", id_type)]))
    result = (found.join(F.broadcast(names), "query")  # as many as QUERY_BLOCK
              .select("query_id", F.col("id").alias(id_column), "score", "rank"))
    return result if earlier is None else earlier.union(result)
