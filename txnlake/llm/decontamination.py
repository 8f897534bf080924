"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Text becomes a template: numbers, names and units turn into typed slots, other words stay.
Windows of template words are joined on their hashes. A window counts only if its names and units were
filled consistently: what mostly stands for one of the question stands for it here too. Two of
them may have become one. Equal numbers of a question are often chance, so each may have changed by itself. Verbatim copies are found by windows of the plain
words, whatever these are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.staging import staged
from txnlake.llm.words import Words, mix, split

#: Words that are units where they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles g gram grams kg mg t ton tons lb lbs pound pounds oz "
         "ounce ounces l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours "
         "day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees "
         "mph kmh w kw v hz c f k").split()

#: Letters and digits, and all bytes of non-ASCII characters.
_WORDLIKE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_DIGIT = np.array([chr(b).isdigit() and b < 0x80 for b in range(256)])
_CAPITAL = np.array([chr(b).isupper() and b < 0x80 for b in range(256)])
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?:\n\r\"", np.uint8))
_NUMBER, _NAME, _UNIT = 1, 2, 3
_UNIT_HASHES = np.sort(next(split(pa.array([" ".join(UNITS)]), _WORDLIKE, fold_case=True)).hashes)

#: Window hashes of the benchmark that are searched for in one pass over the documents: 32 MB.
BLOCK_WINDOWS = 1 << 22


@dataclass
class Templates:
    """A slice's template words: for each its kind (0: literal) and value, whether a sentence or line starts with it, and the template's hash."""

    words: Words
    kinds: np.ndarray
    values: np.ndarray
    opens: np.ndarray
    template: np.ndarray


def _templates(column: pa.Array) -> Iterator[Templates]:
    for words in split(column, _WORDLIKE, fold_case=True):
        data, starts, ends = words.data, words.starts, words.ends
        kinds, opens = np.zeros(len(starts), np.int8), np.zeros(len(starts), bool)
        if len(starts):
            previous = np.append(0, ends[:-1])  # what follows the word before
            after = data[previous]
            opens = _STOPS[after] | _STOPS[data[np.maximum(starts - 1, 0)]]
            opens[words.first[:-1][words.counts > 0]] = True
            kinds[_CAPITAL[data[starts]] & ~opens] = _NAME
            kinds[_DIGIT[data[starts]]] = _NUMBER
            numbers = np.append(False, kinds[:-1] == _NUMBER)
            kinds[numbers & np.isin(words.hashes, _UNIT_HASHES)] = _UNIT
            # "1,250.5" is one number: its later parts are left out.
            part = numbers & (kinds == _NUMBER) & (starts - previous == 1) & ((after == ord(",")) | (after == ord(".")))
            part[words.first[:-1][words.counts > 0]] = False
            values = words.hashes.copy()
            heads = np.flatnonzero(~part)
            values = np.add.reduceat(values, heads)
            first = np.append(0, np.cumsum(~part))[words.first]
            words = Words(words.row, data, words.bounds, starts[heads], ends[heads], first, values)
            kinds, opens = kinds[heads], (opens | (after == ord(")")))[heads]
        template = np.where(kinds > 0, mix(kinds.astype(np.uint64)), words.hashes)
        yield Templates(words, kinds, words.hashes, opens, template)


def _windows(texts: Templates, length: int, literals: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and hashes of windows, and whether they are templates.

    Templates are the windows of which a share of ``literals`` words is literal; all windows are there as plain words.
    """
    at, hashes = texts.words.windows(length, values=texts.template)
    literal = np.append(0, np.cumsum(texts.kinds == 0))
    enough = literal[at + length] - literal[at] >= literals * length
    plain = texts.words.windows(length, lane=1)[1]
    return (np.concatenate([at[enough], at]), np.concatenate([hashes[enough], plain]),
            np.arange(enough.sum() + len(at)) < enough.sum())


def _matches(lengths: list[int], longest: int, literals: float, shared=None):
    """Windows with their place and slot values; of documents only those whose hash is ``shared``."""
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _templates(batch.column(2)):
                words = texts.words
                slots = np.append(0, np.cumsum(texts.kinds > 0))
                # The last bit tells numbers (0) from names and units.
                filled = texts.values[texts.kinds > 0].view(np.int64) & ~1 | (texts.kinds[texts.kinds > 0] != _NUMBER)
                opens = np.append(texts.opens, True)
                opens[words.first] = True
                for length in lengths:
                    at, hashes, template = _windows(texts, length, literals)
                    own = np.searchsorted(words.first, at, "right") - 1
                    if shared is None:  # an item shorter than a window is a window as a whole
                        chosen = np.minimum(words.counts[own], longest) == length
                    else:
                        wanted = shared.value
                        chosen = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                        if length < longest:  # a few ordinary words are an item only where they stand alone
                            chosen &= (slots[at + length] > slots[at]) | opens[at] & opens[at + length]
                    at, hashes, own, template = at[chosen], hashes[chosen], own[chosen], template[chosen]
                    rows = pa.array(own + words.row)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(rows), batch.column(1).take(rows),
                        pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), length), pa.int32()),
                        pa.array(at - words.first[own]), pa.array(slots[at] - slots[words.first[own]]),
                        pa.array([filled[slots[a]:slots[a + length * t]] for a, t in zip(at.tolist(), template.tolist())],
                                 pa.list_(pa.int64()))],
                        names=["id", "key", "window", "length", "at", "slot", "slots"])
    return matches


def _stretch(windows: list[dict]) -> tuple[int, int, int]:
    """Words, first word and changed values of the longest stretch of consistent windows; no words if there is none."""
    slots = {(w["slot"] + i, pair) for w in windows for i, pair in enumerate(zip(w["item_slots"], w["slots"]))}
    fillings = defaultdict(Counter)
    for _, (item, document) in slots:
        fillings[item][document] += 1
    usual = {}
    for item, filling in fillings.items():
        (document, n), *others = filling.most_common(2)
        usual[item] = None if others and others[0][1] == n else document
    stretches = []
    for w in sorted(windows, key=lambda w: w["at"]):
        pairs = set(zip(w["item_slots"], w["slots"]))
        if all(usual[item] == document for item, document in pairs if item & 1):
            if not stretches or w["at"] > stretches[-1][1]:
                stretches.append([w["at"], 0, set()])
            stretches[-1][1] = w["at"] + w["length"]
            stretches[-1][2] |= {item for item, document in pairs if item != document}
    return max(((end - first, first, len(changed)) for first, end, changed in stretches),
               key=lambda s: (s[0], -s[1]), default=(0, 0, 0))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([_stretch(windows) for windows in batch.column(2).to_pylist()], np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found.T.copy())],
                                         names=["id", "item", "n_words", "first_word", "n_changed"])


def _keyed(table: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return table.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"),
                        F.col(text_column).alias("text"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, length: int = 10, literals: float = 0.5,
                         id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """Benchmark items that whole documents hold, verbatim or with other numbers, names or units.

    A match is a window of ``length`` words, equal or with other values; of the latter a share of at least
    ``literals`` must be literal words. An item with fewer words must match as a whole and, unless it has a number or name, fill whole
    sentences or lines. Letter case and punctuation do not matter. Returns for
    each document and item ``n_words`` matched in a row, ``first_word`` (in the document, from 0)
    and ``n_changed`` slot values. Null and empty texts match nothing; a repeated row is reported
    once; other columns are ignored.
    """
    spark = documents.sparkSession
    slots = "id {}, key long, window long, length int, at long, slot long, slots array<long>"
    kind = lambda table, column: table.schema[column].dataType.simpleString()
    items = (_keyed(benchmark, item_column, item_text_column)
             .mapInArrow(_matches(list(range(1, length + 1)), length, literals), slots.format(kind(benchmark, item_column)))
             .select(F.col("id").alias("item"), F.col("key").alias("item_key"), "window", "length",
                     F.col("at").alias("item_at"), F.col("slots").alias("item_slots")).distinct())
    items = staged(items, "benchmark-windows")
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    total = items.select("window").distinct().count()
    texts, found = _keyed(documents, id_column, text_column), None
    blocks = -(-total // BLOCK_WINDOWS)
    for block in range(max(blocks, 1)):
        own = items.select("window").distinct().where(F.pmod("window", F.lit(max(blocks, 1))) == block)
        wanted = np.sort(np.array([row[0] for row in own.toLocalIterator()], np.int64).view(np.uint64))
        if not len(wanted):
            wanted = np.zeros(1, np.uint64)
        shared = spark.sparkContext.broadcast(wanted)
        part = texts.mapInArrow(_matches(lengths, length, literals, shared), slots.format(kind(documents, id_column)))
        found = part if found is None else found.union(part)
    # A run has at most as many windows as its item.
    runs = (found.join(items, ["window", "length"])
            .groupBy("id", "key", "item", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set(F.struct("at", "length", "slot", "slots", "item_slots")).alias("windows"))
            .select("id", "item", "windows")
            .mapInArrow(_stretches, f"id {kind(documents, id_column)}, item {kind(benchmark, item_column)}, "
                                    "n_words long, first_word long, n_changed long"))
    best = F.max(F.struct("n_words", (-F.col("first_word")).alias("first"), (-F.col("n_changed")).alias("changed")))
    return (runs.where("n_words > 0").groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.n_words",
                    (-F.col("best.first")).alias("first_word"), (-F.col("best.changed")).alias("n_changed")))
