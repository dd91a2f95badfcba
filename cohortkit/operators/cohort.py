"""Cohort selection: which participants' data may be released.

A participant is in a study's cohort when one of the study's consent form entries is
eligible: ``(valid_consent OR patient_deceased) AND NOT outstanding_consent_query`` is TRUE.
Keys are carried as one-column DataFrames and applied with semi joins, never collected, so
the cohort can be as large as the data. Spark's adaptive execution broadcasts a key set only
when its measured size is under the broadcast threshold and falls back to a shuffle join
otherwise, and splits skewed partitions of the larger side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import eligibility, is_eligible


def flag_eligibility(consent: DataFrame, name: str = "export_to_research") -> DataFrame:
    """Add the three-valued eligibility flag to consent rows."""
    return consent.withColumn(name, eligibility())


def study_consent(consent: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Consent rows of one study: trial label equal to one of ``labels`` exactly."""
    return consent.where(F.col("trial").isin(list(labels)))


def eligible_consent(consent: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Eligible consent rows (only TRUE eligibility), optionally of one study."""
    rows = consent if labels is None else study_consent(consent, labels)
    return rows.where(is_eligible())


def cohort_trialnos(consent: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Non-NULL trial numbers of eligible rows of a study. Repeats are kept for checks."""
    return eligible_consent(consent, labels).where(F.col("trialno").isNotNull()).select("trialno")


def cohort_patientids(consent: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Non-NULL patient ids of eligible rows of a study. Repeats are kept for checks."""
    return eligible_consent(consent, labels).where(F.col("patientid").isNotNull()).select("patientid")


def study_links(links: DataFrame, study: str) -> DataFrame:
    return links.where(F.col("study") == study).select("trialno", "patno")


def cohort_links(links: DataFrame, consent: DataFrame, study: str, labels: Sequence[str]) -> DataFrame:
    """Link rows of a study whose trial number is a cohort trial number.

    One row per link row (a semi join), so a trial number entered twice in consent does not
    duplicate its link; repeated link rows stay repeated.
    """
    return filter_to_cohort(study_links(links, study), cohort_trialnos(consent, labels), "trialno")


def filter_to_cohort(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``; duplicates of ``df`` are kept, NULL never matches."""
    other = keys.select(F.col(key).alias("__cohort_key"))
    return df.join(other, df[key] == other["__cohort_key"], "left_semi")


def cohort_participants(links: DataFrame, consent: DataFrame, studies: Sequence[str]) -> DataFrame:
    """Distinct ``study, patno`` of the consented cohorts of several studies whose consent rows,
    links and forms go by the same name."""
    eligible = eligible_consent(consent, studies).select(F.col("trial").alias("study"), "trialno")
    return links.where(F.col("study").isin(list(studies))).join(eligible, ["study", "trialno"], "left_semi").select("study", "patno").distinct()
