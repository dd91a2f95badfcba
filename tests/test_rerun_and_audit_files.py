"""Releases that are stopped, audit files read back, and inputs stored as folders."""

import os

import pytest
from cohortkit.session import path_exists
from cohortkit.sinks.publish import COMPLETE_MARKER, ReleaseCheckError, publish_tables
from cohortkit.sinks.text import write_audit_tsv
from cohortkit.streaming.consent_edits import consent_edit_stream_state


def test_release_that_fails_verification_is_not_published(spark, scratch_dir):
    def wrong(written):
        assert path_exists(spark, f"{written}/t/_SUCCESS")
        raise AssertionError("rows differ")

    folder = os.path.join(scratch_dir, "release")
    with pytest.raises(AssertionError):
        publish_tables(spark, {"t": spark.range(3)}, folder, verify=wrong)
    assert not path_exists(spark, folder)
    publish_tables(spark, {"t": spark.range(3)}, folder, verify=lambda written: None)
    assert path_exists(spark, f"{folder}/{COMPLETE_MARKER}")
    assert [n for n in os.listdir(folder) if not n.startswith(".")] and "t" in os.listdir(folder)


def test_audit_file_tells_missing_from_the_text_na(spark, scratch_dir):
    rows = spark.createDataFrame([("NA", 1), (None, None), ('say "x"', 2)], "name string, n int")
    write_audit_tsv(rows.coalesce(1), f"{scratch_dir}/audit")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/audit").collect()]
    assert sorted(lines) == sorted(["name\tn", '"NA"\t1', "NA\tNA", '"say ""x"""\t2'])


def test_edit_log_may_be_a_folder(spark, small_dir, scratch_dir):
    edits = spark.read.parquet(f"{small_dir}/consent_edits.parquet")
    edits.repartition(3).write.parquet(f"{scratch_dir}/consent_edits.parquet")
    one = consent_edit_stream_state(spark, small_dir).collect()
    many = consent_edit_stream_state(spark, scratch_dir).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
