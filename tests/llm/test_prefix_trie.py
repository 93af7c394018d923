"""The trie of conversations against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from campusflow.llm.prefix_trie import DoubleArray, gather_turns, prefix_trie

TYPE = "conv_id long, turns array<struct<role:string,text:string>>, id long, path string, shard long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x", 1) for i, t in rows], TYPE)


def brute_force(rows):
    rows = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in rows if i is not None]
    members = {}
    for i, turns in rows:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)]
        ends = ",".join(map(str, sorted(i for i, turns in rows if turns == node)))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in below), len(leaves),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 50, 10_000])
def test_nodes_equal_brute_force(spark, shard_turns):
    # Made-up turns with few texts, so that conversations share beginnings.
    draw = random.Random(6)
    rows = [(k, [(draw.choice(["user", "assistant", None]), draw.choice(["a", "é", "", None, "long " * 9])) for _ in range(draw.randint(0, 5))]) for k in range(100)]
    rows += [(200 + k, [("user", "a"), ("assistant", "same")]) for k in range(60)]
    rows += [(300, None), (301, []), (302, [("user", "a")] * 90), (None, [("user", "a")]), (-5, [("us", "era")]), (5, [("use", "ra")]), (5, [("use", "ra")])]
    got = [tuple(r) for r in prefix_trie(table(spark, rows).repartition(5), shard_turns=shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_only_turnless_or_no_conversations(spark):
    assert {tuple(r) for r in prefix_trie(table(spark, [(3, []), (2, None)])).collect()} == brute_force([(3, []), (2, None)])
    assert prefix_trie(table(spark, [])).count() == prefix_trie(table(spark, [(None, [])])).count() == 0


def test_double_array_finds_exactly_what_was_added():
    draw = np.random.default_rng(1)
    trie, known, states = DoubleArray(), {}, np.array([0])
    for _ in range(5):
        pairs = sorted({(int(s), int(t)) for s in states for t in draw.integers(0, 400, draw.integers(1, 9))})
        parents, turns = np.array(pairs).T
        trie.add(parents, turns)
        states = trie.step(parents, turns)
        known.update(zip(pairs, states.tolist()))
    assert len(set(known.values())) == len(known) and -1 not in known.values()
    every = np.array([(s, t) for s in [0, *known.values()][:300] for t in range(400)]).T
    assert trie.step(*every).tolist() == [known.get((s, t), -1) for s, t in every.T.tolist()]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (1, 1, "assistant", "b"), (2, 1, "user", "x"), (2, 1, "user", "x")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), "conv_id").collect()}
    assert got == {1: [("user", "a"), ("", ""), ("assistant", "b"), ("user", "c")], 2: [("user", "x")] * 2}
