"""Month texts that must stop a job, and numbers in text releases."""

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.database_release import admire_treat_release
from cohortkit.sinks.text import as_text_columns, write_release_tsv


def _treatment_data(spark, folder, month):
    """One consented participant with one treatment row, made up for the test."""
    consent = [(1, "Admire", "001-0001", "AB1", True, False, False, False)]
    flags = "valid_consent boolean, patient_deceased boolean, outstanding_consent_query boolean, partial_consent boolean"
    spark.createDataFrame(consent, f"consent_id long, trial string, trialno string, patientid string, {flags}").withColumn(
        "updated_at", F.lit("2020-01-01").cast("timestamp")
    ).write.parquet(f"{folder}/consent_manifest.parquet")
    spark.createDataFrame([("Admire", "001-0001", 7)], "study string, trialno string, patno long").write.parquet(
        f"{folder}/trialno_links.parquet"
    )
    texts = (
        "chemog chemomod othtx pcp chemocont chemotype chemonotg pcpnotg chemoereas pcpname chemonotgoth pcpnameoth "
        "pcpnotgoth chemoereasoth chemocycddaten chemocycsdaten chemocycedaten chemoedaten"
    ).split()
    row = spark.range(1).select(F.lit("Admire").alias("study"), F.lit(7).cast("long").alias("patno"))
    row = row.withColumns({c: F.lit(None).cast("string") for c in texts} | {c: F.lit(1) for c in ("chemocycrec", "chemocycran")})
    row.withColumn("chemocycddaten", F.lit(month)).write.parquet(f"{folder}/treat_cycles.parquet")
    return str(folder)


def test_treatment_release_fails_at_a_month_that_does_not_exist(spark, tmp_path):
    good = admire_treat_release(spark, _treatment_data(spark, tmp_path / "good", "3/2011")).collect()
    assert [str(r.chemocycddate) for r in good] == ["2011-03-15"]
    with pytest.raises(Exception, match="13/2011"):
        admire_treat_release(spark, _treatment_data(spark, tmp_path / "bad", "13/2011")).collect()


def test_text_releases_hold_whole_numbers_and_sort_them_as_numbers(spark, tmp_path):
    values = [0.1, 1.23e-12, 5.0, 100.0, 1e10, -2.5e-7, 0.0, None]
    texts = [r.x for r in as_text_columns(spark.createDataFrame([(v,) for v in values], "x double").coalesce(1)).collect()]
    assert texts == ["0.1", "0.00000000000123", "5", "100", "10000000000", "-0.00000025", "0", None]
    write_release_tsv(spark.createDataFrame([(10,), (2,), (1,)], "n int"), str(tmp_path / "sorted"), order_by=["n"])
    parts = sorted((tmp_path / "sorted").glob("part-*"))
    assert [line for p in parts for line in p.read_text().splitlines() if line != "n"] == ["1", "2", "10"]
