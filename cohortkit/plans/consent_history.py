"""Consent history: the current consent manifest after its edit log, the state at a past
time, and who entered or left the releasable cohort between two times.

``ConsentStore`` keeps the merged state as a stored table that later edit batches are merged
into. It keeps tombstones for deleted ids with their delete time, so an edit older than a
delete can never resurrect an id, and each merge is idempotent: merging the same edits again
yields the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import is_eligible
from cohortkit.operators.versions import (
    CONTENT,
    current_state,
    edit_versions,
    latest_versions,
    manifest_versions,
    state_with_eligibility,
)
from cohortkit.session import fresh_work_dir
from cohortkit.sinks.versioned import VersionedTable
from cohortkit.sources.tables import Tables

AS_OF = _dt.datetime(2019, 1, 1, 0, 0, 0)
CHANGE_FROM = _dt.datetime(2018, 1, 1, 0, 0, 0)
CHANGE_TO = _dt.datetime(2020, 1, 1, 0, 0, 0)

UPSERT_COLUMNS = ["consent_id", *CONTENT, "updated_at"]


def upserted_manifest(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    return current_state(manifest, edits).select("consent_id", *CONTENT, F.col("time").alias("updated_at"))


def state_as_of(manifest: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    state = current_state(manifest, edits, as_of)
    return state_with_eligibility(state).select(
        "consent_id",
        "trial",
        "trialno",
        "patientid",
        "valid_consent",
        "patient_deceased",
        "outstanding_consent_query",
        F.col("time").alias("version_time"),
        "export_to_research",
    )


def cohort_changes(manifest: DataFrame, edits: DataFrame, t1, t2) -> DataFrame:
    """Ids whose eligibility differs between ``t1`` and ``t2`` (absent counts as not eligible)."""
    a = current_state(manifest, edits, t1).select(
        "consent_id",
        is_eligible().alias("e1"),
        F.col("trial").alias("trial1"),
        F.col("trialno").alias("trialno1"),
        F.col("patientid").alias("patientid1"),
        F.lit(True).alias("present1"),
    )
    b = current_state(manifest, edits, t2).select(
        "consent_id",
        is_eligible().alias("e2"),
        F.col("trial").alias("trial2"),
        F.col("trialno").alias("trialno2"),
        F.col("patientid").alias("patientid2"),
        F.lit(True).alias("present2"),
    )
    j = a.join(b, "consent_id", "full")
    e1 = F.coalesce("e1", F.lit(False))
    e2 = F.coalesce("e2", F.lit(False))
    present2 = F.coalesce("present2", F.lit(False))
    return j.where(e1 != e2).select(
        "consent_id",
        F.when(present2, F.col("trial2")).otherwise(F.col("trial1")).alias("trial"),
        F.when(present2, F.col("trialno2")).otherwise(F.col("trialno1")).alias("trialno"),
        F.when(present2, F.col("patientid2")).otherwise(F.col("patientid1")).alias("patientid"),
        F.when(e2, "entered").otherwise("left").alias("change"),
    )


class ConsentStore:
    """The merged consent manifest kept as a stored, versioned table under ``path``.

    State rows are versions (deleted ids kept as tombstones with their delete time), so a
    later merge of older edits can neither resurrect a deleted id nor undo a newer change,
    and merging the same edits twice yields the same state.
    """

    STATE_COLUMNS = ["consent_id", "time", "from_edit", "op", *CONTENT]

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def initialise(self, manifest: DataFrame, edits: DataFrame | None = None) -> None:
        """Create the store from the manifest (and a first batch of edits, merged in the same
        write) unless it already exists."""
        if not self.table.versions():
            versions = manifest_versions(manifest)
            if edits is not None:
                versions = versions.unionByName(edit_versions(edits))
            self.table.write_next(latest_versions(versions).select(*self.STATE_COLUMNS))
        elif edits is not None:
            self.merge(edits)

    def merge(self, edits: DataFrame) -> None:
        state = self.table.read()
        if state is None:
            raise RuntimeError("initialise the store with the consent manifest first")
        merged = latest_versions(state.select(*self.STATE_COLUMNS).unionByName(edit_versions(edits)))
        self.table.write_next(merged.select(*self.STATE_COLUMNS))

    def current(self) -> DataFrame:
        """The live consent manifest: one row per id not deleted."""
        return (
            self.table.read()
            .where(F.col("op") != "delete")
            .select("consent_id", *CONTENT, F.col("time").alias("updated_at"))
        )


def consent_manifest_upsert(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the edit log into the stored consent manifest (a fresh store under the shared
    checkpoint folder unless ``store_path`` names an existing one) and return its current
    state."""
    t = Tables(spark, data_dir)
    store = ConsentStore(spark, store_path or fresh_work_dir(spark, "consent-store"))
    store.initialise(t.consent_manifest, t.consent_edits)
    return store.current()


def consent_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return state_as_of(t.consent_manifest, t.consent_edits, as_of)


def cohort_changes_between(spark: SparkSession, data_dir: str, t1=CHANGE_FROM, t2=CHANGE_TO) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohort_changes(t.consent_manifest, t.consent_edits, t1, t2)


_VERSIONS = """
SELECT consent_id, updated_at AS time, false AS from_edit, 'manifest' AS op, trial, trialno, patientid,
       valid_consent, patient_deceased, outstanding_consent_query, partial_consent FROM consent_manifest
UNION ALL
SELECT consent_id, edited_at, true, op, trial, trialno, patientid, valid_consent, patient_deceased,
       outstanding_consent_query, partial_consent
FROM (SELECT DISTINCT ON (consent_id, edited_at) * FROM consent_edits)
"""


def _state_sql(as_of: str | None) -> str:
    where = f"WHERE time <= TIMESTAMP '{as_of}'" if as_of else ""
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY consent_id ORDER BY time DESC, from_edit DESC) AS rn
  FROM ({_VERSIONS}) {where}) WHERE rn = 1 AND op <> 'delete'
"""


CONSENT_MANIFEST_UPSERT_SQL = f"""
SELECT consent_id, trial, trialno, patientid, valid_consent, patient_deceased, outstanding_consent_query,
       partial_consent, time AS updated_at FROM ({_state_sql(None)})
"""

CONSENT_AS_OF_SQL = f"""
SELECT consent_id, trial, trialno, patientid, valid_consent, patient_deceased, outstanding_consent_query,
       time AS version_time, (valid_consent OR patient_deceased) AND NOT outstanding_consent_query AS export_to_research
FROM ({_state_sql('2019-01-01 00:00:00')})
"""

_E = "coalesce((valid_consent OR patient_deceased) AND NOT outstanding_consent_query, false)"

COHORT_CHANGES_BETWEEN_SQL = f"""
WITH a AS (SELECT *, {_E} AS e FROM ({_state_sql('2018-01-01 00:00:00')})),
b AS (SELECT *, {_E} AS e FROM ({_state_sql('2020-01-01 00:00:00')}))
SELECT coalesce(b.consent_id, a.consent_id) AS consent_id,
  CASE WHEN b.consent_id IS NOT NULL THEN b.trial ELSE a.trial END AS trial,
  CASE WHEN b.consent_id IS NOT NULL THEN b.trialno ELSE a.trialno END AS trialno,
  CASE WHEN b.consent_id IS NOT NULL THEN b.patientid ELSE a.patientid END AS patientid,
  CASE WHEN coalesce(b.e, false) THEN 'entered' ELSE 'left' END AS change
FROM a FULL OUTER JOIN b ON a.consent_id = b.consent_id
WHERE coalesce(a.e, false) <> coalesce(b.e, false)
"""
