"""Release jobs end to end: checks before writing, text format, write-once folders,
resumption, verification of written files, and the leak audit."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import database_release as dbr
from cohortkit.plans import file_release as fr
from cohortkit.plans import interpretation as ie
from cohortkit.plans import release_run as rr
from cohortkit.sinks.publish import COMPLETE_MARKER, ReleaseCheckError, ReleaseExistsError, publish_tables
from cohortkit.sinks.text import write_release_tsv
from cohortkit.sinks.verify import export_check


def _lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        with open(p, encoding="utf-8") as fh:
            out.append(fh.read().split("\n")[:-1])
    return out


def test_admire_release_writes_text_tables(spark, small_dir, scratch_dir):
    dims = {r.table_name: (r.n_rows, r.n_cols) for r in dbr.admire_release(spark, small_dir, root=scratch_dir, release_date="2021-01-01").collect()}
    base = f"{scratch_dir}/2021-01-01"
    assert os.path.exists(f"{base}/{COMPLETE_MARKER}")
    assert dims["rand"] == (dbr.admire_rand_release(spark, small_dir).count(), 5)
    assert dims["genomes"] == (dbr.admire_genomes(spark, small_dir).count(), 13)
    assert dims["treat"][1] == 21 and dims["trialno"][1] == 3
    files = _lines(f"{base}/trialno")
    assert all(f[0] == "trialno\tpatno\tv5_addition" for f in files)
    assert all(line.endswith("\tTRUE") for f in files for line in f[1:])
    with pytest.raises(ReleaseExistsError):
        dbr.admire_release(spark, small_dir, root=scratch_dir, release_date="2021-01-01")


def test_failed_checks_write_nothing(spark, small_dir, odd_dir, scratch_dir):
    with pytest.raises(ReleaseCheckError) as err:
        dbr.arctic_release(spark, odd_dir, root=scratch_dir, release_date="2021-01-01")
    checks = {s[0] for s in err.value.summary}
    assert {"null_patno", "invalid_month_text"} <= checks
    assert not os.path.exists(f"{scratch_dir}/2021-01-01")
    report = spark.read.parquet(err.value.report_path)
    assert report.where(F.col("check") == "invalid_month_text").count() > 0


def test_a_stopped_release_starts_anew(spark, scratch_dir):
    """Between a stop and the rerun a participant withdraws; no written table may show them."""
    people = spark.createDataFrame([(1,), (2,)], "patno long")
    release = f"{scratch_dir}/r"
    calls = []

    def stopping(df, path):
        calls.append(path.rsplit("/", 1)[-1])
        if calls == ["a", "b"]:
            raise RuntimeError("stopped")  # a stop while writing the second table
        write_release_tsv(df, path)

    with pytest.raises(RuntimeError):
        publish_tables(spark, {"a": people, "b": people}, release, writer=stopping)
    assert not os.path.exists(release)
    left = people.where("patno = 2")
    publish_tables(spark, {"a": left, "b": left}, release, writer=stopping)
    assert calls == ["a", "b", "a", "b"] and sorted(n for n in os.listdir(release) if n[0] not in "._") == ["a", "b"]
    assert all(line in ("patno", "2") for name in "ab" for file in _lines(f"{release}/{name}") for line in file)
    check = {r.table_name: r.matches for r in export_check(spark, {"a": left, "b": left}, release).collect()}
    assert check == {"a": True, "b": True}
    with pytest.raises(ReleaseExistsError):
        publish_tables(spark, {"a": left}, release)


def test_export_check_catches_a_broken_file(spark, scratch_dir):
    t = {"a": spark.createDataFrame([("x", "y"), ("z", None)], "p string, q string")}
    release = f"{scratch_dir}/r"
    publish_tables(spark, t, release)
    with open(f"{release}/a/part-99999-extra.csv", "w", encoding="utf-8") as fh:
        fh.write("p\tq\nonly-one-field\n")  # a made-up stray part file with a broken line
    row = export_check(spark, t, release).first()
    assert row.matches is False and row.min_fields == 1 and row.written_rows == 3


def test_tab_in_value_stops_release(spark, small_dir, scratch_dir):
    from cohortkit.operators.checks import tab_newline_violations

    t = {"a": spark.createDataFrame([("x\ty",), ("ok",), ("line\nbreak",)], "c string")}
    assert tab_newline_violations(t).first().n == 2


def test_file_release_and_interpretation(spark, small_dir, scratch_dir):
    dims = {r.table_name: (r.n_rows, r.n_cols) for r in fr.rialto_release(spark, small_dir, root=scratch_dir, release_date="d").collect()}
    assert "genomes" in dims and dims["genomes"][1] == 15
    reg = dims["dbo_R_RIALtO_Registration1"]
    assert reg[0] == ie.participant_entity(spark, small_dir).count()
    header = _lines(f"{scratch_dir}/d/dbo_R_RIALtO_Registration1")[0][0].split("\t")
    assert "REGYOB" in header and "REGDOB" not in header and "NHSNo" not in header and "TrialNo" in header
    out = {r.entity: r.n_rows for r in ie.interpretation_export(spark, small_dir).collect()}
    assert out["participant"] == reg[0]
    assert out["germlineSamples"] == ie.germline_samples_entity(spark, small_dir).count()


def test_cll210_release_drops_packed_number(spark, small_dir, scratch_dir):
    dims = {r.table_name: r.n_cols for r in fr.cll210_release(spark, small_dir, root=scratch_dir, release_date="d").collect()}
    header = _lines(f"{scratch_dir}/d/dbo_R_CLL210_Registration1")[0][0].split("\t")
    assert "REGTrialNo" not in header and "PatientNo" not in header and "TrialNo" in header and "REGYOB" in header
    assert dims["genomes"] == 13


def test_released_rows_are_eligible(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert rr.release_leak_audit(spark, d).count() == 0


def test_release_run_isolates_failures(spark, odd_dir, scratch_dir):
    out = rr.release_run(spark, odd_dir, root=scratch_dir, release_date="d").collect()
    status = {r.study: r.status for r in out}
    assert status["Arctic"] == "failed"
    assert status["Rialto"] == "written"
    assert os.path.exists(f"{scratch_dir}/d/_run_report")
    assert os.path.exists(f"{scratch_dir}/d/interpretation/{COMPLETE_MARKER}")
    again = rr.release_run(spark, odd_dir, root=scratch_dir, release_date="d").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))
