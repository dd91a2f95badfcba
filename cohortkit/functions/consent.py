"""Consent eligibility and identifier linkage categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def eligibility(valid="valid_consent", deceased="patient_deceased", query="outstanding_consent_query") -> Column:
    """Research export eligibility: ``(valid OR deceased) AND NOT query``.

    Spark evaluates this under SQL three-valued logic, so an unknown flag can leave the
    result NULL. The NULL is kept for audit; only TRUE is eligible (see ``is_eligible``).
    """
    v = F.col(valid) if isinstance(valid, str) else valid
    d = F.col(deceased) if isinstance(deceased, str) else deceased
    q = F.col(query) if isinstance(query, str) else query
    return (v | d) & ~q


def is_eligible(*args) -> Column:
    """TRUE only when eligibility is TRUE; NULL counts as not eligible."""
    return F.coalesce(eligibility(*args), F.lit(False))


# Linkage categories of a consent entry from four membership flags:
# C = trial number in a clinical release, G = patient id sequenced,
# P = patient id in the biobank, T = trial number in the biobank.
LINKAGE_CATEGORIES = [
    "suspect_trialno",
    "suspect_patientid",
    "no_clinical_data",
    "all_agree",
    "no_external_record",
    "sequenced_unlinked",
    "linked_biobank_differs",
    "partial_biobank_match",
]


def linkage_category(c: Column, g: Column, p: Column, t: Column) -> Column:
    """First-match rule chain over never-NULL flags; returns NULL when only C holds."""
    return (
        F.when(~c & g & p & ~t, "suspect_trialno")
        .when(c & ~g & ~p & t, "suspect_patientid")
        .when(~c & p & t, "no_clinical_data")
        .when(c & g & p & t, "all_agree")
        .when(~c & ~g & ~p & ~t, "no_external_record")
        .when(~c & g & ~p & ~t, "sequenced_unlinked")
        .when(c & g & ~(p & t), "linked_biobank_differs")
        .when(p | t, "partial_biobank_match")
    )
