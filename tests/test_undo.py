"""A reconciliation taken back, on rows with repeats and NULL keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusflow.plans import jobs, reconciliation as R, undo
from tests.conftest import scale_dir


def test_undo_restores_both_targets_and_keeps_what_others_added(spark, tmp_path):
    folder, state = scale_dir("odd"), str(tmp_path)
    run = {r.action: r.row_count for r in jobs.graduation_sync_run(spark, folder, "2020-07-31", state).collect()}
    registry, records = jobs.sync_targets(spark, state)
    added = registry.limit(1).withColumn("reg_no", F.lit("added by others"))
    got = dict(map(tuple, undo.undo_sync(spark, state, registry=registry.union(added)).collect()))
    assert (got["withdraw"], got["restore"]) == (run["registered"], run["deleted"]) and got["reset"] > 0
    back, remote = jobs.sync_targets(spark, state)
    before = R.registry_table(spark, folder).union(added)
    assert back.exceptAll(before.select(*back.columns)).count() == before.select(*back.columns).exceptAll(back).count() == 0
    snap = R.snapshot_of(spark, folder).select(*remote.columns)
    assert remote.exceptAll(snap).count() == snap.exceptAll(remote).count() == 0
    assert {r.row_count for r in undo.undo_sync(spark, state).collect()} == {0}
