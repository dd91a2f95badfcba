"""Physical plans: no Python evaluation, no Cartesian products, filters and column pruning
reaching the Parquet scans."""

from __future__ import annotations

import pytest
from cohortkit.plans import database_release as dbr
from cohortkit.plans import file_release as fr


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_cohort_filters_reach_the_scan(spark, small_dir):
    plan = _plan(dbr.admire_treat_release(spark, small_dir))
    assert "PushedFilters: [IsNotNull(study), EqualTo(study,Admire)" in plan
    # Only the treatment columns the release needs are read.
    assert "initf03" not in plan and "nhsnof03" not in plan


def test_table_landing_reads_only_its_files(spark, small_dir):
    job = fr.FileStudyRelease(spark, small_dir, fr.RIALTO)
    name = "dbo_R_RIALtO_Baseline2"
    plan = _plan(job.landed.table(name))
    assert "EqualTo(file_name,clinical/000/dbo_R_RIALtO_Baseline2.txt)" in plan or "In(file_name" in plan
