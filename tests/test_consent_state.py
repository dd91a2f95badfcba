"""Stored consent state: merges are idempotent, old edits change nothing, deletes stick;
the edit stream survives a restart with the same result."""

from __future__ import annotations

import datetime as dt

from cohortkit.plans.consent_history import ConsentStore, state_as_of, upserted_manifest
from cohortkit.sources.tables import SCHEMAS
from cohortkit.streaming import consent_edits as ce


def _manifest(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["consent_manifest"])


def _edits(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["consent_edits"])


T = dt.datetime


def test_upsert_rules(spark):
    # Made-up consent rows and edits for the test.
    m = _manifest(spark, [
        (1, "Admire", "001-0001", "A1B", True, False, False, False, T(2019, 1, 1)),
        (2, "Admire", "001-0002", "C2D", True, False, False, False, T(2019, 1, 1)),
        (3, "Admire", "001-0003", "E3F", True, False, False, False, T(2019, 1, 1)),
    ])
    e = _edits(spark, [
        (1, T(2018, 1, 1), "update", "Admire", "old", "A1B", False, False, False, False),  # older than the form
        (2, T(2019, 1, 1), "update", "Admire", "same-time", "C2D", False, False, True, False),  # equal time: edit wins
        (3, T(2020, 1, 1), "delete", None, None, None, None, None, None, None),
        (3, T(2020, 1, 1), "delete", None, None, None, None, None, None, None),  # a copy
        (4, T(2020, 1, 1), "insert", "Rialto", "001-0004", "G4H", True, None, False, None),
        (5, T(2020, 1, 1), "delete", None, None, None, None, None, None, None),  # unknown id
    ])
    got = {r.consent_id: r for r in upserted_manifest(m, e).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].trialno == "001-0001"
    assert got[2].trialno == "same-time" and got[2].updated_at == T(2019, 1, 1)
    assert got[4].trial == "Rialto"
    past = {r.consent_id: r for r in state_as_of(m, e, T(2019, 6, 1)).collect()}
    assert set(past) == {1, 2, 3} and past[2].export_to_research is False


def test_store_merge_is_idempotent_and_keeps_deletes(spark, scratch_dir):
    m = _manifest(spark, [(1, "Admire", "001-0001", "A1B", True, False, False, False, T(2019, 1, 1))])
    store = ConsentStore(spark, f"{scratch_dir}/consent")
    store.initialise(m)
    delete = _edits(spark, [(1, T(2020, 1, 1), "delete", None, None, None, None, None, None, None)])
    store.merge(delete)
    store.merge(delete)
    assert store.current().count() == 0
    older = _edits(spark, [(1, T(2019, 6, 1), "update", "Admire", "x", "A1B", True, False, False, False)])
    store.merge(older)
    assert store.current().count() == 0


def test_stream_restart_gives_same_state(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/edits"
    edits = spark.read.parquet(f"{small_dir}/consent_edits.parquet")
    first, second = edits.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/part=1")
    q = ce.start(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", file_glob="*.parquet", available_now=True)
    q.awaitTermination()
    second.write.parquet(f"{src}/part=2")
    q = ce.start(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", file_glob="*.parquet", available_now=True)
    q.awaitTermination()
    restarted = {tuple(r) for r in ce.read_state(spark, f"{scratch_dir}/out").collect()}
    whole = {tuple(r) for r in ce.consent_edit_stream_state(spark, small_dir, work_dir=f"{scratch_dir}/whole").collect()}
    assert restarted == whole
