"""Audits of the sequencing manifest and the delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.identifiers import SAMPLE_SUFFIXES
from cohortkit.plans.consent_audits import patient_samples
from cohortkit.sources.tables import Tables


def sample_suffix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Tables(spark, data_dir).sequencing_manifest
    pid, sid = F.col("patientid"), F.col("sample_id")
    well_formed = sid.isin(*[F.concat(pid, F.lit(x)) for x in SAMPLE_SUFFIXES])
    bad = s.where(~F.coalesce(well_formed, F.lit(False)))
    return (
        bad.groupBy("patientid", "sample_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "patientid",
            "sample_id",
            F.when(pid.isNull(), "no_patientid")
            .when(sid.startswith(pid), "unknown_suffix")
            .otherwise("other_patient")
            .alias("reason"),
            "n_rows",
        )
    )


def unpaired_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    per = patient_samples(Tables(spark, data_dir).sequencing_manifest)
    return per.where((F.col("n_germline") == 0) | (F.col("n_tumour") == 0)).select("patientid", "n_germline", "n_tumour")


def unknown_sequenced_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    per = patient_samples(t.sequencing_manifest).select("patientid", "n_samples")
    known = t.consent_manifest.where(F.col("patientid").isNotNull()).select("patientid")
    return per.join(known, "patientid", "left_anti")


def build_mix_by_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (trial, well, build) triples, counted per (trial, build).

    Consent is reduced to distinct (patientid, trial) pairs before the join so repeated
    consent rows never multiply sample rows.
    """
    t = Tables(spark, data_dir)
    trials = t.consent_manifest.where(F.col("patientid").isNotNull()).select("patientid", "trial").distinct()
    wells = t.sequencing_manifest.where(F.col("patientid").isNotNull()).select("patientid", "sample_well", "build").distinct()
    triples = wells.join(trials, "patientid", "inner").select("trial", "sample_well", "build").distinct()
    return triples.groupBy("trial", "build").agg(F.count_distinct("sample_well").alias("n_samples"))


def redelivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Tables(spark, data_dir).delivery_report
    return (
        r.groupBy("platekey")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
            F.count_distinct("delivery_version").alias("n_versions"),
        )
        .where(F.col("n_deliveries") > 1)
    )


_GL = "coalesce(sample_id LIKE '%\\_GL%' ESCAPE '\\', false)"

SAMPLE_SUFFIX_AUDIT_SQL = """
SELECT patientid, sample_id,
  CASE WHEN patientid IS NULL THEN 'no_patientid' WHEN starts_with(sample_id, patientid) THEN 'unknown_suffix'
       ELSE 'other_patient' END AS reason, count(*) AS n_rows
FROM sequencing_manifest
WHERE NOT coalesce(sample_id IN (patientid || '_GL', patientid || '_T1', patientid || '_T2', patientid || '_CLL',
                                  patientid || '_T1_REPEAT1'), false)
GROUP BY patientid, sample_id
"""

UNPAIRED_SAMPLES_SQL = f"""
SELECT patientid, count(DISTINCT CASE WHEN {_GL} THEN sample_well END) AS n_germline,
       count(DISTINCT CASE WHEN NOT {_GL} THEN sample_well END) AS n_tumour
FROM sequencing_manifest WHERE patientid IS NOT NULL GROUP BY patientid
HAVING n_germline = 0 OR n_tumour = 0
"""

UNKNOWN_SEQUENCED_PATIENTS_SQL = """
SELECT patientid, count(DISTINCT sample_well) AS n_samples FROM sequencing_manifest
WHERE patientid IS NOT NULL AND patientid NOT IN (SELECT patientid FROM consent_manifest WHERE patientid IS NOT NULL)
GROUP BY patientid
"""

BUILD_MIX_BY_TRIAL_SQL = """
SELECT trial, build, count(DISTINCT sample_well) AS n_samples FROM (
  SELECT DISTINCT c.trial, s.sample_well, s.build FROM sequencing_manifest s JOIN consent_manifest c ON s.patientid = c.patientid)
GROUP BY trial, build
"""

REDELIVERED_SAMPLES_SQL = """
SELECT platekey, count(*) AS n_deliveries, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
       count(DISTINCT delivery_version) AS n_versions
FROM delivery_report GROUP BY platekey HAVING count(*) > 1
"""
