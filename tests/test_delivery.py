"""Delivered changes, with recorders in place of the registry's database and
the remote service, and stops at every point."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.plans import delivery, reconciliation as R
from campusflow.sinks.keyed import KeyedTable
from tests.conftest import scale_dir


class RecordedRegistry:
    """Takes a change at once or not at all, and stops where it is told."""

    def __init__(self, rows, stops):
        self.rows, self.stops, self.changes = rows, stops, {}

    def read(self):
        return self.rows

    def applied(self, change):
        return change in self.changes

    def _take(self, kind, rows, change):
        if f"before {kind}" in self.stops:
            self.stops.remove(f"before {kind}")
            raise ConnectionError(kind)
        assert change not in self.changes
        self.changes[change] = [tuple(r) for r in rows.collect()]
        if f"after {kind}" in self.stops:
            self.stops.remove(f"after {kind}")
            raise ConnectionError(kind)

    def insert(self, rows, change):
        self._take("insert", rows.select("reg_no", "active"), change)

    def release(self, tax_ids, change):
        self._take("release", tax_ids.select("tax_id"), change)


def recorded_service(log, stop):
    """Connections that list each accepted delete in a file, the first after
    ``stop`` deletes being lost with its answer."""
    def connect():
        class Service:
            def _accepted(self):
                return open(log).read().split() if os.path.exists(log) else []

            def exists(self, record_id):
                return record_id not in self._accepted()

            def delete(self, record_id):
                with open(log, "a") as out:
                    out.write(record_id + "\n")
                if len(self._accepted()) == stop:
                    raise ConnectionError(record_id)
        return Service()
    return connect


def test_no_change_is_sent_twice_wherever_a_run_stops(spark, tmp_path):
    folder, log = scale_dir("odd"), str(tmp_path / "deleted")
    stops = ["before insert", "after insert", "before release", "after release"]
    registry = RecordedRegistry(R.registry_table(spark, folder), stops)
    run = lambda: delivery.deliver(spark, folder, registry, recorded_service(log, 2), str(tmp_path / "state"), "2020-07-31")
    for _ in range(5):
        with pytest.raises(Exception, match="insert|release|ConnectionError"):
            run()
    assert not stops
    sent = [tuple(r) for r in run().collect()]
    assert sorted(sent, key=repr) == sorted(map(tuple, run().collect()), key=repr)
    by_action = Counter(action for _, action, *_ in sent)
    deleted = open(log).read().split()
    assert len(deleted) == len(set(deleted)) > 2
    assert sorted(deleted) == sorted(key for _, action, key, _ in sent if action == "delete")
    inserted, released = registry.changes["2020-07-31 insert"], registry.changes["2020-07-31 release"]
    assert len(inserted) == by_action["insert"] > 0 and {active for _, active in inserted} == {0}
    assert Counter(t for t, in released) == Counter(key for _, action, key, _ in sent if action == "release")


def test_delivery_changes_the_stored_targets(spark, tmp_path):
    folder, state = scale_dir("sf0.001"), str(tmp_path)
    sent = delivery.graduation_sync_delivery(spark, folder, "2020-07-31", state).cache()
    registry, records = KeyedTable(spark, f"{state}/registry", "tax_id", 16).read(), KeyedTable(spark, f"{state}/remote", "record_id", 16).read()
    count = {r.action: r["count"] for r in sent.groupBy("action").count().collect()}
    assert registry.count() == R.registry_table(spark, folder).count() + count.get("insert", 0)
    assert records.count() == R.snapshot_of(spark, folder).count() - count.get("delete", 0)
    released = sent.where("action = 'release'").select(F.col("record_key").alias("tax_id"))
    assert registry.join(released, registry["tax_id"].eqNullSafe(released["tax_id"]), "left_semi").where("active <> 1").count() == 0


def test_a_change_touches_only_the_parts_of_its_keys(spark, tmp_path):
    rows = spark.createDataFrame([(str(k % 40) if k % 7 else None, k) for k in range(400)], "key string, value int")
    table = KeyedTable(spark, str(tmp_path / "t"), "key", parts=16).create(rows)
    before = table._folders()
    changed = spark.createDataFrame([("3",), (None,)], "key string")
    negate = lambda part: part.withColumn("value", F.when(F.col("key").eqNullSafe("3") | F.col("key").isNull(), -F.col("value")).otherwise(F.col("value")))
    for _ in range(2):  # the second time changes nothing
        table.rewrite(changed, negate, "negate")
        table.add(spark.createDataFrame([("3", 1000)], "key string, value int"), "more")
    after = table._folders()
    assert sum(before[part] != after[part] for part in before) in (1, 2)
    want = [(k, -v if k in (None, "3") else v) for k, v in map(tuple, rows.collect())] + [("3", 1000)]
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(want, key=repr)
    table.rewrite(table.read(), lambda part: part.limit(0), "empty")
    assert table.read().count() == 0 and table.read().columns == ["key", "value"]
