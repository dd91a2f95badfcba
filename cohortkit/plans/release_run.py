"""Release run: every study's release for one release date, failures isolated per study,
then the interpretation export; and an independent audit of built releases."""

from __future__ import annotations

import datetime as _dt
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import is_eligible
from cohortkit.operators.policy import load_policy
from cohortkit.plans import database_release as dbr
from cohortkit.plans import flair
from cohortkit.plans.database_release import SOURCE_OF, release_dimensions
from cohortkit.plans.file_release import CLL210, RIALTO, FileStudyRelease
from cohortkit.plans.interpretation import export_from_snapshot
from cohortkit.plans.studies import ADMIRE
from cohortkit.session import fresh_work_dir, path_exists, read_marker, write_marker
from cohortkit.sinks.publish import COMPLETE_MARKER, ReleaseCheckError
from cohortkit.sources.tables import Tables

STUDIES = ["Admire", "Arctic", "CLLFlair", "CLLClear", "Rialto", "CLL210"]


def run_all(spark: SparkSession, data_dir: str, root: str, release_date: str) -> DataFrame:
    """Release every study under ``<root>/<release_date>/<study>/``.

    A study whose checks fail writes nothing and is reported 'failed'; the others go on.
    A study already written completely by an earlier run is skipped. Violations of failed
    studies are collected in ``<root>/<release_date>/_run_report``, one report for each run.
    """
    base = f"{root.rstrip('/')}/{release_date}"
    jobs = {
        "Admire": lambda d: dbr.admire_release(spark, data_dir, release_dir=d),
        "Arctic": lambda d: dbr.arctic_release(spark, data_dir, release_dir=d),
        "CLLFlair": lambda d: flair.flair_release(spark, data_dir, release_dir=d),
        "CLLClear": lambda d: dbr.clear_release(spark, data_dir, release_dir=d),
    }
    rialto = FileStudyRelease(spark, data_dir, RIALTO)
    jobs["Rialto"] = lambda d: rialto.run(release_dir=d)
    jobs["CLL210"] = lambda d: FileStudyRelease(spark, data_dir, CLL210).run(release_dir=d)

    written, failed = [], []
    report_parts = []
    for study in STUDIES:
        study_dir = f"{base}/{study}"
        if path_exists(spark, f"{study_dir}/{COMPLETE_MARKER}"):
            written.append(study)
            continue
        try:
            jobs[study](study_dir)
            written.append(study)
        except ReleaseCheckError as err:
            failed.append(study)
            report_parts.append(spark.read.parquet(err.report_path))
        except Exception as err:  # any other failure of one study must not stop the others
            failed.append(study)
            message = "".join(traceback.format_exception_only(type(err), err)).strip()
            report_parts.append(
                spark.createDataFrame(
                    [(study, "job_error", None, None, message, None)],
                    "study string, check string, table_name string, column_name string, value string, n bigint",
                )
            )
    if report_parts:
        report = report_parts[0]
        for p in report_parts[1:]:
            report = report.unionByName(p)
        report.write.parquet(f"{base}/_run_report/run={uuid.uuid4().hex}")

    interp_dir = f"{base}/interpretation"
    if "Rialto" in written and not path_exists(spark, f"{interp_dir}/{COMPLETE_MARKER}"):
        # A release written by an earlier, stopped run names its snapshot in its marker.
        snapshot_dir = rialto.snapshot_dir or read_marker(spark, f"{base}/Rialto/{COMPLETE_MARKER}")
        export_from_snapshot(spark, snapshot_dir, f"{interp_dir}/entities-{uuid.uuid4().hex}")
        write_marker(spark, f"{interp_dir}/{COMPLETE_MARKER}")

    parts = [
        release_dimensions(spark, f"{base}/{study}").select(
            F.lit(study).alias("study"), "table_name", "n_rows", F.col("n_cols").cast("int"), F.lit("written").alias("status")
        )
        for study in written
    ]
    if failed:
        parts.append(
            spark.createDataFrame(
                [(s, None, None, None, "failed") for s in failed],
                "study string, table_name string, n_rows bigint, n_cols int, status string",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_run(spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None) -> DataFrame:
    return run_all(spark, data_dir, root or fresh_work_dir(spark, "release-run"), release_date or _dt.date.today().isoformat())


# Independent audit -------------------------------------------------------------------------


def _audit_rows(study: str, table: str, kind: str, n) -> DataFrame:
    return n.select(F.lit(study).alias("study"), F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.col("n").cast("bigint"))


def _count_outside(df: DataFrame, key: str, allowed: DataFrame) -> DataFrame:
    """Rows whose ``key`` is NULL or not in ``allowed``: ``n``."""
    a = allowed.select(F.col(allowed.columns[0]).alias("__ok")).where(F.col("__ok").isNotNull()).distinct()
    return df.join(a, df[key] == a["__ok"], "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _policy_findings(spark, study: str, tables: dict[str, DataFrame], policy, source_of) -> list[DataFrame]:
    parts = []
    for name, df in tables.items():
        src = source_of(name)
        for col in policy.columns("drop", src):
            if col in df.columns:
                parts.append(_audit_rows(study, name, "denied_column", spark.range(1).select(F.lit(1).alias("n"))))
        for col in policy.columns("mask", src):
            if col in df.columns:
                parts.append(_audit_rows(study, name, "unmasked_value", df.agg(F.count(F.col(f"`{col}`")).alias("n"))))
    return parts


def release_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released rows of ineligible participants and released denied or unmasked columns, for
    the Admire, Rialto and CLL210 releases as built. Eligibility is recomputed here from the
    consent rows, independently of the release code path."""
    t = Tables(spark, data_dir)
    consent = t.consent_manifest
    parts: list[DataFrame] = []

    # Admire: eligible patnos through the link table.
    admire_ok_trialnos = consent.where((F.col("trial") == "Admire") & is_eligible()).select("trialno")
    links = t.trialno_links.where(F.col("study") == "Admire")
    ok_patnos = links.join(admire_ok_trialnos, "trialno", "left_semi").select("patno")
    admire = dbr.release_tables(t, ADMIRE, load_policy(t.release_policy, "Admire"))
    for name, df in admire.items():
        parts.append(_audit_rows("Admire", name, "ineligible_row", _count_outside(df, "patno", ok_patnos)))
    parts += _policy_findings(spark, "Admire", admire, load_policy(t.release_policy, "Admire"), lambda n: SOURCE_OF.get(n))

    for spec in (RIALTO, CLL210):
        job = FileStudyRelease(spark, data_dir, spec, stage=False)
        ok_consent = consent.where((F.col("trial") == spec.name) & is_eligible())
        ok_people = job.crosswalk().join(ok_consent.select("trialno"), "trialno", "left_semi").select("person_id")
        ok_patientids = ok_consent.select("patientid")
        tables = job.release_tables()
        for name, df in tables.items():
            if name == "genomes":
                counted = _count_outside(df, "patientid", ok_patientids)
            else:
                keyed = df.withColumn("__pid", F.when(F.col("PersonId").rlike(r"^[0-9]+$"), F.col("PersonId").try_cast("bigint")))
                counted = _count_outside(keyed, "__pid", ok_people)
            parts.append(_audit_rows(spec.name, name, "ineligible_row", counted))
        parts += _policy_findings(spark, spec.name, tables, job.policy, lambda n: n)

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("study", "table_name", "kind").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
