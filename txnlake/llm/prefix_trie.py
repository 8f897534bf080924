"""Finds the turns that conversations share from their start, with a trie built in shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.parentheses import Parentheses
from txnlake.llm.staging import staged

#: A path holds 20 bytes for each turn: the digest of its role and text, and the text's length in code points.
_TURN = np.dtype([("digest", ">u8", 2), ("length", ">u4")])
#: A shard has at least so many paths, so that each level has far fewer than the one before.
_SHARD_PATHS = 64
#: A long list of conversations is handled in pieces of at most so many ids.
_IDS = 256
_SALTS = 16

#: What is known of the last nodes of a path, from the top: conversations and the smallest of them, and the children,
#: leaves and savings below that no other path holds, and the digest of the conversations that end there.
_SUMS = ("members", "children", "leaves", "saved")
_KNOWN = ("smallest", *_SUMS)
_PATH = "path binary, " + ", ".join(f"{name} array<bigint>" for name in _KNOWN) + ", ends array<string>"
_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, node binary, parent binary")
_COLUMNS = [part.split()[0] for part in f"{_NODE}, {_PATH}".split(", ")]
_TYPES = {"ends": pa.list_(pa.string()), "ends_sha256": pa.string(), "path": pa.binary(), "node": pa.binary(),
          "parent": pa.binary()} | {name: pa.list_(pa.int64()) for name in _KNOWN}
_NO_ENDS = hashlib.sha256().hexdigest()
_FAR = np.iinfo(np.int64).max


def _table(rows: int, **columns) -> pa.RecordBatch:
    """A batch of nodes or paths; columns not given are null."""
    kind = lambda name: _TYPES.get(name, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kind(name)) if name in columns else pa.nulls(rows, kind(name)) for name in _COLUMNS],
        names=_COLUMNS)


def _finished_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted lists of ids; only the running digest of a list is held."""
    names = ["path", *_KNOWN, "ends"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        path, smallest, members, digests = zip(*rows)
        one = lambda values: pa.array([[value] for value in values], pa.list_(pa.int64()))
        none = one([0] * len(rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(path, pa.binary()), one(smallest), one(members), none, none, none,
             pa.array([[digest.hexdigest()] for digest in digests], pa.list_(pa.string()))], names=names)

    now, done = None, []
    for part in batches:
        for path, smallest, members, ids in zip(*(column.to_pylist() for column in part.columns)):
            if now and now[0] == path:
                now[3].update(b"," + ids.encode())
                now = (path, now[1], now[2] + members, now[3])
                continue
            if now:
                done.append(now)
            now = (path, smallest, members, hashlib.sha256(ids.encode()))
        if len(done) > 4096:
            yield batch(done)
            done = []
    if now:
        yield batch([*done, now])


def _shared_turns(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the path before."""
    both, start = np.minimum(depth[1:], depth[:-1]), np.cumsum(depth) - depth
    pair = np.repeat(np.arange(len(both)), both)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(both) - both, both)
    one, other = turns["digest"][start[pair] + place], turns["digest"][start[pair + 1] + place]
    differ = (one != other).any(axis=1)
    np.minimum.at(both, pair[differ], place[differ])
    return np.append(0, both)


def _prefix_digests(path: bytes) -> list[bytes]:
    """A digest for every node from the root to the end of ``path``."""
    running = hashlib.blake2b(digest_size=16)
    digests = [running.digest()]
    for at in range(0, len(path), _TURN.itemsize):
        running.update(path[at:at + _TURN.itemsize])
        digests.append(running.digest())
    return digests


def _shard(rows: list[dict], whole: bool, named: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of neighbouring paths, given in order and each once.

    Other shards can hold more of the nodes on the first and the last path. Unless this shard is the
    ``whole`` trie, those two paths are returned for the next level with all that is known below them.
    ``named`` nodes come with their digests, for children settled earlier that look for their parent.
    """
    paths = [row["path"] for row in rows]
    turns = np.frombuffer(bytearray(b"".join(paths)), _TURN)
    depth = np.array([len(path) // _TURN.itemsize for path in paths])
    shared = _shared_turns(turns, depth)
    new = depth - shared
    new[0] += 1  # the root
    tree = Parentheses(np.append(0, depth[:-1] - shared[1:]), new)
    parent, end = tree.parents(), np.cumsum(new) - 1

    def way(node: int, steps: int | None = None) -> list[int]:
        found = []
        while node >= 0 and len(found) != steps:
            found.append(int(node))
            node = parent[node]
        return found[::-1]

    of_path = np.repeat(np.arange(len(depth)), depth)
    place = np.arange(len(turns)) - np.repeat(np.cumsum(depth) - depth, depth)
    length = np.append(0, turns["length"][place >= shared[of_path]].astype(np.int64))
    at = np.array([node for i, row in enumerate(rows) for node in way(end[i], len(row["ends"]))])
    flat = {name: np.array([value for row in rows for value in row[name]]) for name in (*_KNOWN, "ends")}
    own = {name: np.zeros(len(parent), np.int64) for name in _SUMS} | {"smallest": np.full(len(parent), _FAR)}
    for name in _SUMS:
        np.add.at(own[name], at, flat[name])
    np.minimum.at(own["smallest"], at, flat["smallest"])
    ends = np.full(len(parent), _NO_ENDS, object)
    told = flat["ends"] != _NO_ENDS
    ends[at[told]] = flat["ends"][told]

    members, smallest = tree.sums(own["members"]), tree.minima(own["smallest"])
    children = own["children"] + np.bincount(parent[1:], minlength=len(parent))
    settled_below = (tree.sizes == 1) & (own["children"] > 0)  # no leaf, though nothing is left between its parentheses
    leaves = tree.leaves() + tree.sums(own["leaves"] - settled_below)
    saved = tree.sums(own["saved"] + (members - 1) * length)

    first, last = way(end[0]), way(end[-1])
    edge = np.zeros(len(parent), bool)
    digest = np.full(len(parent), None, object)
    if not whole:
        edge[first + last] = True
    for i in range(len(paths)) if named else (0, -1):
        digest[way(end[i])] = _prefix_digests(paths[i])
    below_edge = (parent >= 0) & edge[parent] & ~edge
    done = np.flatnonzero(~edge)
    unknown = below_edge[done] | (parent[done] < 0)
    yield _table(
        len(done), conv_id=smallest[done], depth=tree.depth[done], n_convs=members[done], n_children=children[done],
        n_leaves=leaves[done], saved_tokens=saved[done], ends_sha256=ends[done], node=digest[done] if named else [None] * len(done),
        parent_conv_id=np.where(unknown, None, smallest[parent[done]]),
        parent=np.where(below_edge[done], digest[parent[done]], None))
    if whole:
        return
    below = np.flatnonzero(below_edge)
    for name, values in (("members", members), ("leaves", leaves), ("saved", saved), ("children", np.ones_like(members))):
        np.add.at(own[name], parent[below], values[below])
    np.minimum.at(own["smallest"], parent[below], smallest[below])
    for nodes, path in ((first, paths[0]), (last[len(set(first) & set(last)):], paths[-1])):
        if nodes:
            yield _table(1, path=[path], ends=[ends[nodes].tolist()], **{name: [own[name][nodes]] for name in _KNOWN})


def _level(paths: DataFrame, shard_turns: int, whole: bool, named: bool) -> DataFrame:
    """Nodes and open paths of sorted ``paths``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if not whole and turns >= shard_turns and len(rows) >= _SHARD_PATHS:
                    yield from _shard(rows, whole, named)
                    rows, turns = [], 0
                rows.append(row)
                turns += len(row["path"]) // _TURN.itemsize
        if rows:
            yield from _shard(rows, whole, named)

    return staged(paths.mapInArrow(build, f"{_NODE}, {_PATH}"), "trie-level")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's id and ``path``: its turns in order, as digests and text lengths."""
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    length = F.unhex(F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, length).alias("part")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda at: F.hex(at.part)), ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 20) -> DataFrame:
    """One row per distinct start of a conversation, the empty start included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` can add ids without any turn. For each
    start of ``depth`` turns: ``conv_id`` (the smallest of its conversations), ``parent_conv_id`` (that of
    the start one turn shorter), ``n_convs``, ``n_children`` (starts one turn longer), ``n_leaves``
    (starts below it that nothing continues, itself included), ``saved_tokens`` (code points spared in it and
    all longer starts by storing each shared turn once) and ``ends_sha256`` (digest of the ascending,
    comma-joined ids of conversations that end there).

    Turns are ordered by ``turn``, null first, and equal numbers by content, so repeated rows are turns of
    their own. A null role or text is empty; rows with a null conv_id are left out; other columns are
    ignored; without conversations there are no rows.

    A task builds the trie of about ``shard_turns`` turns at a time, 20 bytes each without their texts. It
    holds single conversations whole. What neighbouring shards share is merged in further levels.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    lists = (conversation_paths(turns, conversations)
             .groupBy("path", F.floor(F.col("conv_id") / _IDS).alias("some"))  # splits a path that very many share
             .agg(F.min("conv_id").alias("smallest"), F.count("*").alias("members"),
                  F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids")).drop("some"))
    paths = (staged(lists, "trie-paths").repartitionByRange("path").sortWithinPartitions("path", "smallest")
             .mapInArrow(_finished_paths, _PATH))
    levels = [_level(paths, shard_turns, whole=False, named=False)]
    whole = False
    while not whole:
        edges = levels[-1].where("path is not null").select("path", *_KNOWN, "ends")
        count, size = edges.agg(F.count("*"), F.sum(F.length("path"))).first()
        shards = min(count // _SHARD_PATHS, (size or 0) // (shard_turns * _TURN.itemsize))
        whole = shards < 2
        edges = edges.repartition(1) if whole else edges.repartitionByRange(shards, "path")
        levels.append(_level(edges.sortWithinPartitions("path"), shard_turns, whole, named=True))
    nodes = reduce(DataFrame.unionByName, levels).where("path is null").drop("path", *_KNOWN, "ends")
    named = (reduce(DataFrame.unionByName, levels[1:]).where("node is not null")
             .select(F.col("node").alias("parent"), F.col("conv_id").alias("above"),
                     F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    salted = nodes.where("parent is not null").withColumn("salt", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(_SALTS)).cast("int"))
    found = salted.join(named, ["parent", "salt"]).withColumn("parent_conv_id", F.col("above"))
    columns = [name for name in nodes.columns if name not in ("node", "parent")]
    return nodes.where("parent is null").select(columns).union(found.select(columns))
