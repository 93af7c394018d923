"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import resource
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from campusflow.llm import repeated_passages
from campusflow.llm.components import connected_components
from campusflow.llm.near_duplicates import near_duplicates, superminhash
from campusflow.llm.words import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(rows):
    sets, least = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {(i, len(sets[i]), least[i], least[i] == i) for i in sets}


def test_groups_equal_brute_force(docs):
    draw, rows = random.Random(3), []
    base = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(60)] for _ in range(6)]
    for k in range(90):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = str(draw.random())
        rows.append((k, draw.choice([" ", "\n"]).join(words)))
    rows += [(200, None), (201, ""), (202, " \t"), (203, "Two words"), (204, "two\nWORDS"), (205, "É x"), (206, "é x"), (207, "long " * 3000)]
    got = {tuple(r) for r in near_duplicates(docs(rows)).collect()}
    assert got == groups(rows)


def test_links_between_outlying_copies_are_found(docs):
    """Copies too far from the common text to link with it, some of which link with each other."""
    draw = random.Random(5)
    base, rows = [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(100)], []
    for k in range(240):
        words = list(rows[-1][1] if k % 3 == 0 and rows else base)
        for _ in range(draw.choice([0, 1, 2, 3, 4, 5])):
            words[draw.randrange(100)] = str(draw.random())
        rows.append((k, words))
    rows = [(k, " ".join(words)) for k, words in rows]
    assert {tuple(r) for r in near_duplicates(docs(rows)).collect()} == groups(rows)


def test_rows_without_id_stay_and_no_rows_give_none(docs):
    got = near_duplicates(docs([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")])).collect()
    assert sorted((r.id is None, r.component_id, r.kept) for r in got if r.id) == [(False, 3, True)] * 2
    assert all(r.kept for r in got) and len(got) == 4
    assert near_duplicates(docs([])).count() == 0


def test_signatures_estimate_similarity():
    items = mix(np.arange(1, 3001, dtype=np.uint64))
    left, right = items[:2000], items[500:2500]
    both = superminhash(np.concatenate([left, right]), np.array([2000, 2000]), 300)
    assert abs((both[0] == both[1]).mean() - 1500 / 2500) < 0.1


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (7, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def without_repeats(rows, length):
    seen = Counter(t[k:k + length] for _, t in rows for k in range(len(t) - length + 1))
    for i, text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield i, len(text), len(text) - len(kept), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept


@pytest.mark.parametrize(("length", "crowd", "batch"), [(40, 40_000, 40_000), (41, 3, 40_000), (40, 40_000, 30)])
def test_removed_passages_equal_brute_force(docs, monkeypatch, length, crowd, batch):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "BATCH", batch)
    draw = random.Random(length)
    base = ["".join(draw.choice("abé \n") for _ in range(300)) for _ in range(4)]
    rows = [(k, "".join(draw.choice(base)[at:at + draw.randint(5, 90)] for at in draw.sample(range(200), draw.randint(0, 5)))) for k in range(80)]
    rows += [(200, "a" * 300), (201, "ab" * 100), (202, ""), (203, None)]
    got = {tuple(r)[:5] + (bytes(r.kept),) for r in repeated_passages.remove_repeats(docs(rows), length=length).collect()}
    assert got == set(without_repeats([(i, (t or "").encode()) for i, t in rows], length))


def test_no_documents_have_no_repeats(docs):
    assert repeated_passages.remove_repeats(docs([])).count() == 0


def test_monotonous_texts_take_little_memory():
    """20 MB of one character, and of a short pattern, are a few segments."""
    for pattern in ("-", "- - +"):
        texts = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([pattern * (20_000_000 // len(pattern))])], ["row", "text"])
        rows = list(repeated_passages._list_segments(400)([texts]))
        assert sum(batch.num_rows for batch in rows) < 1000
        assert sum(sum(batch.column(6).to_pylist()) for batch in rows) > 10_000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss < 1_800_000  # kilobytes, with all that the tests hold
