"""Versioned consent state: the manifest row and later edits of each consent form entry.

Every version is a row ``(consent_id, time, from_edit, op, content...)``. The current state of
an id is its greatest version by ``(time, from_edit)``: the latest time wins and, on equal
time, an edit beats the manifest row. Picking it is a ``max`` over a struct, which Spark
aggregates partially on every mapper before the shuffle, so an id with many edits costs one
row per partition, not one task holding all its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import eligibility

CONTENT = [
    "trial",
    "trialno",
    "patientid",
    "valid_consent",
    "patient_deceased",
    "outstanding_consent_query",
    "partial_consent",
]


def manifest_versions(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        "consent_id",
        F.col("updated_at").alias("time"),
        F.lit(False).alias("from_edit"),
        F.lit("manifest").alias("op"),
        *CONTENT,
    )


def edit_versions(edits: DataFrame) -> DataFrame:
    """Edits as versions; copies of one edit (same id and time) count once."""
    return edits.dropDuplicates(["consent_id", "edited_at"]).select(
        "consent_id",
        F.col("edited_at").alias("time"),
        F.lit(True).alias("from_edit"),
        "op",
        *CONTENT,
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its greatest version (``time``, then ``from_edit``), deletes included."""
    best = versions.groupBy("consent_id").agg(
        F.max(F.struct("time", "from_edit", "op", *CONTENT)).alias("v")
    )
    return best.select("consent_id", "v.*")


def current_state(manifest: DataFrame, edits: DataFrame, as_of=None) -> DataFrame:
    """Latest live version of every id (ids whose latest version is a delete are absent).

    With ``as_of``, only versions with ``time <= as_of`` count.
    """
    versions = manifest_versions(manifest).unionByName(edit_versions(edits))
    if as_of is not None:
        versions = versions.where(F.col("time") <= F.lit(as_of).cast("timestamp"))
    return latest_versions(versions).where(F.col("op") != "delete")


def state_with_eligibility(state: DataFrame) -> DataFrame:
    return state.withColumn("export_to_research", eligibility())
