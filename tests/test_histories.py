"""Persons, hourly load, status transitions and remote histories against plain
Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from campusflow.plans import arrears, contact_centre, identities, remote_history
from campusflow.sources.schemas import CALLS, REMOTE_READS

T0 = dt.datetime(2020, 3, 29, 0, 0)


def test_persons_equal_union_find(spark):
    draw = random.Random(8)
    rows = [[f"tax:{draw.randrange(300)}", f"reg:{draw.randrange(300)}"] for _ in range(150)]
    rows += [[f"chain:{k}", f"chain:{k + 1}"] for k in range(60)] + [["hot:1", f"student:{k}"] for k in range(300)]
    rows += [["alone:é"], ["alone:a:b"], [], rows[0]]
    parent = {i: i for row in rows for i in row}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for row in rows:
        for i in row:
            low, high = sorted((root(row[0]), root(i)))
            parent[high] = low
    sizes = Counter(root(i) for i in parent)
    got = identities.group_identifiers(spark.createDataFrame([(row,) for row in rows], "ids array<string>"))
    assert sorted(map(tuple, got.collect())) == sorted((*i.split(":", 1), root(i), sizes[root(i)]) for i in parent)


def test_blank_and_placeholder_ids_name_nobody(spark):
    rows = spark.createDataFrame([(1, "00000000000", ""), (2, None, "  "), (3, " ", "00000000000")], "s int, t string, r string")
    got = identities.identifiers(rows, {"student": "s", "tax": "t", "reg": "r"})
    assert sorted(r.ids for r in got.collect()) == [["student:1"], ["student:2"], ["student:3", "reg:00000000000"]]


def test_hourly_load_equals_a_count_by_seconds(spark):
    draw, calls = random.Random(3), []
    for k in range(120):
        at = T0 + dt.timedelta(seconds=draw.choice([0, 5, 3599, 3600, 82_800, draw.randrange(90_000)]))
        calls.append((k, None, at, at, draw.choice([None, -4, 0, 1, 5, 600, 8000]), draw.choice(["a", "A", "b "]), None, "x"))
    rows = spark.createDataFrame(calls + calls[:30], CALLS)
    busy = defaultdict(Counter)
    for _, _, at, _, seconds, queue, _, _ in calls:
        for s in range(seconds or 0):
            moment = at + dt.timedelta(seconds=s)
            busy[moment.replace(minute=0, second=0), queue][moment] += 1
    want = {(hour, queue, max(n.values()), round(sum(n.values()) / 3600, 9)) for (hour, queue), n in busy.items()}
    assert {(r.hour, r.queue, r.peak_calls, round(r.mean_calls, 9)) for r in contact_centre.hourly_load(rows).collect()} == want


def test_a_later_month_never_fills_a_gap(spark):
    rows = [(1, 1, 3, "late"), (1, 1, 5, "paid"), (2, 1, 3, "late"), (2, 1, 4, "paid"), (3, 1, 3, "late"), (3, 2, 4, "paid")]
    got = arrears.status_transitions(spark.createDataFrame(rows, "student_id long, course_id int, due_month int, status string"))
    assert {tuple(r) for r in got.collect()} == {(3, "late", None, 2, 2 / 3), (3, "late", "paid", 1, 1 / 3), (4, "paid", None, 2, 1.0), (5, "paid", None, 1, 1.0)}


def _reads(spark, runs):
    """``runs``: (run, total headers, pages of (id, date), statuses)."""
    rows = []
    for run, totals, pages, statuses in runs:
        for page, (total, records, status) in enumerate(zip(totals, pages, statuses)):
            headers = None if total is None else [("Date", "x"), *(("x-TOTAL-count", t) for t in total)]
            body = json.dumps({"result": [{"sys_id": i, "u_data_colacao_digital": d} for i, d in records]}) if status == 200 else '{"error": {}}'
            rows.append((len(rows), 1, run, page * 2, 2, T0 + dt.timedelta(days=run, minutes=page), status, headers, body))
    return spark.createDataFrame(rows, REMOTE_READS)


def test_reads_are_complete_only_with_a_steady_matching_total(spark):
    one, two = [("a", "")], [("b", "")]
    reads = _reads(spark, [
        (1, [["2"], ["2"]], [one, two], [200, 200]), (2, [["2"], None], [one, two], [200, 200]), (3, [["2"], ["3"]], [one, two], [200, 200]),
        (4, [["2", "3"]], [one + two], [200]), (5, [["two"]], [one + two], [200]), (6, [["0"]], [[]], [200]), (7, [None], [[]], [200]),
        (8, [["0"]], [[]], [500]), (9, [["2", "2"], ["9"], ["2"]], [one, [], one + two + [(None, "")]], [200, 429, 200])])
    got = {r.run_id: (r.request_count, r.failed_count, r.record_count, r.repeated_count, r.reported_total, r.complete) for r in remote_history.audit_reads(reads).collect()}
    assert got == {1: (2, 0, 2, 0, 2, True), 2: (2, 0, 2, 0, None, False), 3: (2, 0, 2, 0, None, False), 4: (1, 0, 2, 0, None, False), 5: (1, 0, 2, 0, None, False),
                   6: (1, 0, 0, 0, 0, True), 7: (1, 0, 0, 0, None, False), 8: (1, 1, 0, 0, None, False), 9: (3, 1, 2, 1, 2, True)}


def test_every_complete_read_can_be_rebuilt_from_the_history(spark):
    draw, runs, held = random.Random(4), [], {}
    for run in range(9):
        records = [(i, draw.choice(["", None, "2020-07-15"])) for i in "abcdef" if draw.random() < 0.7]
        whole = run not in (2, 5)
        runs.append((run, [[str(len(records) + (not whole))]], [records], [200]))
        if whole:
            held[T0 + dt.timedelta(days=run)] = set(records)
    reads = _reads(spark, runs)
    history = remote_history.change_history(reads, remote_history.audit_reads(reads)).collect()
    for at, records in held.items():
        assert {(r.record_id, r.ceremony_date) for r in history if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)} == records
    assert all((a.record_id, a.valid_to, a.ceremony_date) != (b.record_id, b.valid_from, b.ceremony_date) for a in history for b in history)
