"""Shared lines against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from campusflow.llm.line_repeats import documents_without_shared_lines, drop_lines, shared_lines

SPACE = " \t\n\v\f\r"


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line).strip(SPACE)


def without_shared_lines(rows, documents, least=1):
    holders = {}
    for row in set(rows):
        for line in (row[1] or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(row)
    gone = {key for key, of in holders.items() if len(key) >= least and len(of) >= documents}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if line_key(line) not in gone]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def ordered(rows):
    return sorted(rows, key=repr)


def test_equals_brute_force_on_odd_texts(docs):
    draw = random.Random(2)
    common = ["Home | News", " home | news\t", "É", "é", "ÉA", "Éa ", "K", "k", "K", " ", "}", "", " \v", "x" * 5000]
    rows = [(k, "\n".join(draw.choice(common + [f"own {k}", f"pair {k // 2}"]) for _ in range(draw.randint(1, 9)))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "}\n" * 500), (104, "\n".join(["own"] * 300 + ["K"] * 3 + ["own"] * 70)), (None, "K\nleft"), (None, "k\nleft too")]
    rows += [(200, "K\nrepeated row")] * 3 + [(200, "}\nsame id, other text")]
    for documents, least in ((10, 1), (2, 1), (5, 3), (1, 1)):
        got = drop_lines(docs(rows), shared_lines(docs(rows), documents=documents, least=least))
        assert ordered(map(tuple, got.collect())) == ordered(without_shared_lines(rows, documents, least))


def test_bitmap_holds_only_pieces_with_a_dropped_line(docs):
    rows = [(k, "\n".join(["shared"] + [f"{k} {n}" for n in range(400)] + ["shared", "shared"])) for k in range(3)]
    out = shared_lines(docs(rows), documents=3).collect()
    assert {(r.id, r.n_dropped, tuple(map(tuple, r.dropped))) for r in out} == {(k, 3, ((0, 1), (6, (1 << 17) | (1 << 18)))) for k in range(3)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, None)]])
def test_tables_without_lines(docs, rows):
    shared = shared_lines(docs(rows))
    assert shared.count() == 0
    assert [tuple(r) for r in drop_lines(docs(rows), shared).collect()] == [(r[0], 1, 0, "") for r in rows]


def test_registered_form_gives_digests(spark, docs, tmp_path):
    rows = [(k, f"Menu\nown {k}") for k in range(12)] + [(12, None)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in documents_without_shared_lines(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {(k, 2, 1, digest(f"own {k}")) for k in range(12)} | {(12, 1, 0, digest(""))}


def test_no_python_in_the_plan(docs, capsys):
    rows = docs([(k, "Menu") for k in range(12)])
    drop_lines(rows, shared_lines(rows)).withColumn("digest", F.sha2("kept", 256)).explain("formatted")
    assert not any(word in capsys.readouterr().out for word in ("EvalPython", "InArrow", "InPandas", "PythonUDF"))
