"""What conversations have in common from their first turn on, as a trie.

Conversations are sorted by their turns and dealt out in ranges, so each shard
holds neighbours. A shard packs its turns into a double-array trie: the child of
state s by turn t is ``BASE[s] + t``, and it is one if ``CHECK`` names s there.
Only the nodes on the way to a shard's first and last conversation can go on in
other shards. Those few are merged over all shards afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from campusflow.llm.stored import stored

#: Turns of a shard.
SHARD_TURNS = 400_000
_DIGEST = 16
_NOTHING = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame, *keys: str, turn: str = "turn") -> DataFrame:
    """Rows ``(role, text)`` to one row per key with all ``turns``, in the order
    of ``turn`` (null first), then of role and text. Nulls become empty."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), *filled)))
    return rows.groupBy(*keys).agg(turns.alias("turns")).select(*keys, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class DoubleArray:
    """A trie over dense turn numbers, built from the root down."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = 0
        self.low = self.top = 1  # no free slot before, no used one from here on

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.pad(self.base, (0, more)), np.pad(self.check, (0, more), constant_values=-1)

    def _free(self, count: int) -> np.ndarray:
        """The first free slots."""
        self._reserve(self.top + count)
        width = 2 * count + 64
        while len(free := np.flatnonzero(self.check[self.low:self.low + width] < 0)) < count:
            width *= 2
        slots = free[:count] + self.low
        self.low = int(slots[-1]) + 1
        return slots

    def _fit(self, steps: np.ndarray) -> int:
        """A slot that is free, as are those at all ``steps`` from it."""
        self._reserve(self.top + int(steps[-1]) + 1)
        tried = np.flatnonzero(self.check[self.low:self.top] < 0)[:max(1, 2048 // len(steps))] + self.low
        fits = (self.check[tried[:, None] + steps] < 0).all(axis=1)
        return int(tried[fits.argmax()]) if fits.any() else self.top

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add distinct children, those of one parent next to each other."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(first, len(parents)))
        for k in np.flatnonzero(counts > 1)[np.argsort(-counts[counts > 1], kind="stable")].tolist():
            own = np.sort(turns[first[k]:first[k] + counts[k]])
            slot = self._fit(own - own[0])
            self.base[parents[first[k]]] = slot - own[0]
            self.check[slot + own - own[0]] = parents[first[k]]
            self.top = max(self.top, slot + int(own[-1] - own[0]) + 1)
        single = first[counts == 1]
        if len(single):
            slots = self._free(len(single))
            self.base[parents[single]] = slots - turns[single]
            self.check[slots] = parents[single]
            self.top = max(self.top, int(slots[-1]) + 1)

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``states`` by ``turns``, -1 where there is none."""
        slots = self.base[states] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


def _dense(turns: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Number turns by their first place in ``order``, so that siblings get near numbers."""
    halves = turns.view(np.uint64).reshape(-1, 2)[order]
    by = np.lexsort((halves[:, 1], halves[:, 0]))  # stable: equal turns keep their order
    new = np.append(True, (halves[by][1:] != halves[by][:-1]).any(axis=1))[:len(by)]
    kind = np.cumsum(new) - 1
    rank = np.empty(int(new.sum()), np.int64)
    rank[np.argsort(by[new], kind="stable")] = np.arange(len(rank))
    out = np.empty(len(turns), np.int64)
    out[order[by]] = rank[kind]
    return out


def _digests(path: bytes, most: int) -> list[bytes]:
    """A digest of the first 0, 1, ... turns of a conversation."""
    running, out = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, most * _DIGEST, _DIGEST):
        running.update(path[at:at + _DIGEST])
        out.append(running.digest())
    return out


_NODE = {"shard": pa.int64(), "place": pa.int64(), "path": pa.binary(), "above": pa.binary(), "depth": pa.int64(), "first": pa.int64(), "parent": pa.int64(),
         "size": pa.int64(), "n": pa.int64(), "children": pa.int64(), "leaves": pa.int64(), "saved": pa.int64(), "ends": pa.string()}
_NODE_SCHEMA = ", ".join(f"{name} {({'int64': 'long', 'binary': 'binary', 'string': 'string'})[str(kind)]}" for name, kind in _NODE.items())


def shard_nodes(shard: int, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray) -> pa.RecordBatch:
    """The nodes of sorted conversations; ``sizes`` are the bytes of all their turns.

    Nodes that other shards may share have a ``path``, and count in
    ``children``, ``leaves`` and ``saved`` only what lies below in this shard
    alone; their ``ends`` are ids. Other nodes are complete, but for the parent's
    id if only ``above`` tells the parent."""
    lengths = np.array([len(p) // _DIGEST for p in paths])
    begins = np.cumsum(lengths) - lengths
    depths = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    turns = _dense(np.frombuffer(b"".join(paths), np.uint8), np.argsort(depths, kind="stable"))

    trie, state = DoubleArray(), np.zeros(len(ids), np.int64)
    active, levels, edges = np.arange(len(ids)), [], []
    while len(active):
        depth = len(levels)
        here = state[active]
        new = np.append(True, here[1:] != here[:-1])
        heads = np.flatnonzero(new)
        edges.append([int(state[k]) for k in (0, len(ids) - 1) if lengths[k] >= depth])
        levels.append((here[heads], np.diff(np.append(heads, len(active))), np.minimum.reduceat(ids[active], heads),
                       sizes[begins[active[heads]] + depth - 1] if depth else np.zeros(1, np.int64)))
        active = active[lengths[active] > depth]
        if len(active):
            here, by = state[active], turns[begins[active] + depth]
            new = np.append(True, (here[1:] != here[:-1]) | (by[1:] != by[:-1]))
            trie.add(here[new], by[new])
            state[active] = trie.step(here, by)

    children, leaves, saved, least = (np.zeros(trie.top, np.int64) for _ in range(4))
    shared = np.zeros(trie.top, bool)
    shared[[s for level in edges for s in level]] = True
    for slots, n, first, size in reversed(levels):
        least[slots] = first
        saved[slots] += np.where(shared[slots], 0, (n - 1) * size)
        leaves[slots] += ~shared[slots] & (children[slots] == 0)
        own = slots[~shared[slots]]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)

    ends: dict[int, str] = {}
    heads = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
    for a, b in zip(heads.tolist(), np.append(heads[1:], len(ids)).tolist()):
        listed = ",".join(map(str, ids[a:b].tolist()))
        ends[int(state[a])] = listed if shared[state[a]] else hashlib.sha256(listed.encode()).hexdigest()
    digests: dict[int, bytes] = {}
    for k in (0, len(ids) - 1):
        at = 0
        for depth, digest in enumerate(_digests(paths[k], int(lengths[k]))):
            digests[at] = digest
            if depth < lengths[k]:
                at = int(trie.step(np.array([at]), turns[begins[k] + depth:begins[k] + depth + 1])[0])

    slots, n, first, size = (np.concatenate(c) for c in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    parents, open_ = trie.check[slots], shared[slots]
    place = {s: k for k, s in enumerate(digests)}  # the way to the first conversation, then the rest of that to the last
    columns = {
        "shard": np.full(len(slots), shard), "place": [place.get(s) for s in slots.tolist()], "path": [digests.get(s) for s in slots.tolist()],
        "above": [digests.get(p) if s else None for s, p in zip(slots.tolist(), parents.tolist())], "depth": depth, "first": first,
        "parent": pa.array(least[parents], mask=shared[parents]), "size": size, "n": n, "children": children[slots], "leaves": leaves[slots], "saved": saved[slots],
        "ends": [ends.get(s, None if o else _NOTHING) for s, o in zip(slots.tolist(), open_.tolist())]}
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, _NODE[name]) for name, c in columns.items()], list(_NODE))


def _pack(turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, shard = [], 0, TaskContext.get().partitionId() << 32

        def solve() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            return shard_nodes(shard, np.asarray(table["id"]), table["path"].to_pylist(), np.asarray(table["sizes"].chunk(0).flatten()))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                filled += batch.num_rows + len(batch.column(2).flatten())
            if filled >= turns:
                yield solve()
                held, filled, shard = [], 0, shard + 1
        if held:
            yield solve()
    return run


@dataclass
class _Shared:
    path: bytes
    above: bytes | None
    depth: int
    first: int
    size: int
    n: int
    children: int
    leaves: int
    saved: int


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join shared nodes as they come in order. Only those on the way to the
    current one are held."""
    way: list[_Shared] = []
    names = [*_Shared.__dataclass_fields__]

    def close(depth: int) -> Iterator[_Shared]:
        while len(way) > depth:
            node = way.pop()
            node.leaves = node.leaves if node.children else 1
            node.saved += (node.n - 1) * node.size
            if way:
                way[-1].children += 1
                way[-1].leaves += node.leaves
                way[-1].saved += node.saved
            yield node

    def rows(nodes: list[_Shared]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([getattr(node, name) for node in nodes], _NODE[name]) for name in names], names)

    for batch in batches:
        done: list[_Shared] = []
        for row in batch.select(names).to_pylist():
            node = _Shared(**row)
            if len(way) > node.depth and way[node.depth].path == node.path:
                same = way[node.depth]
                same.first = min(same.first, node.first)
                for name in ("n", "children", "leaves", "saved"):
                    setattr(same, name, getattr(same, name) + getattr(node, name))
            else:
                done += close(node.depth)
                way.append(node)
        yield rows(done)
    yield rows(list(close(0)))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path from sorted lists of ids, however many."""
    path, running = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([running.hexdigest()])], ["path", "ends"])

    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if own != path:
                if running:
                    yield row()
                path, running = own, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ids.encode())
    if running:
        yield row()


def _turn_digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of conversations, given as ``turns`` ``(role,
    text)``: ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``.

    A node stands for the first ``depth`` turns of its ``n_convs`` members, the
    conversations that begin with them, and is named by the least of their ids;
    the root has depth 0. ``n_leaves`` counts the childless nodes from it down.
    ``saved_tokens`` adds up, from it down, the bytes of each node's last text
    for every member but one: what a cache of prefixes saves. ``ends_sha256``
    is the digest of the ids of members that end here, ascending, with commas.

    Ids are whole numbers; rows without one are left out, and rows that repeat
    an id count as often. Null roles and texts are empty. Null or empty
    ``turns`` belong to the root alone. Without conversations there is no node.
    """
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    own = conversations.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.array_join(F.transform(turns, _turn_digest), "")).alias("path"),
                               F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes")).where("id IS NOT NULL")
    nodes = stored(own.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(_pack(shard_turns), _NODE_SCHEMA), "trie-nodes")

    shared = nodes.where("path IS NOT NULL")
    merged = shared.drop("ends").repartition(1).sortWithinPartitions("shard", "place")  # two ways a shard
    merged = stored(merged.mapInArrow(_merge, "path binary, above binary, depth long, first long, size long, n long, children long, leaves long, saved long"), "trie-top")
    ends = shared.where("ends IS NOT NULL").select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard")
    ends = ends.mapInArrow(_hash_ends, "path binary, ends string")
    names = merged.select(F.col("path").alias("above"), F.col("first").alias("named"))
    top = merged.join(ends, "path", "left").join(names, "above", "left").withColumn("ends", F.coalesce("ends", F.lit(_NOTHING)))

    # Names of shared parents come back to each shard, so no task meets all children of a frequent beginning.
    by_shard = shared.select("shard", F.col("path").alias("above")).join(names, "above")
    rest = nodes.where("path IS NULL").join(by_shard, ["shard", "above"], "left").withColumn("named", F.coalesce("parent", "named"))
    return top.select(*(columns := ["first", "depth", "named", "n", "children", "leaves", "saved", "ends"])).union(rest.select(*columns)).toDF(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
