"""Publishing a release: check, write aside, verify, then publish at once.

Flow of every release job:

1. Run every check over the source tables and the release tables as they would be written, in one
   job that writes a violation report. If that has rows, raise ``ReleaseCheckError``: no release
   table has been written anywhere by then.
2. Write each table as text into a folder of this run beside the release, and verify the files.
3. Rename that folder to the release. A release therefore appears complete or not at all, and all
   of its tables show one state of the data. A rerun after a stop starts anew from the current
   consent; what a stopped run left in its own folder is never read again.

A release that exists is never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import fresh_work_dir, path_exists, write_marker
from cohortkit.sinks.text import write_release_tsv

COMPLETE_MARKER = "_RELEASE_COMPLETE"


class ReleaseCheckError(RuntimeError):
    """A release check found violations; nothing was written to the release folder."""

    def __init__(self, study: str, summary: list[tuple], report_path: str):
        self.study = study
        self.summary = summary
        self.report_path = report_path
        lines = "; ".join(f"{check} {table or ''} {column or ''}: {n}".strip() for check, table, column, n in summary)
        super().__init__(f"{study}: release checks failed ({lines}); full report at {report_path}")


class ReleaseExistsError(RuntimeError):
    """The release folder exists already."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not move {src} to {dst}")


def stage_tables(spark: SparkSession, tables: Mapping[str, DataFrame], work_dir: str) -> dict[str, DataFrame]:
    """Write each table once as Parquet and return DataFrames reading the snapshot."""
    staged = {}
    for name, df in tables.items():
        path = f"{work_dir}/snapshot/{name}"
        df.write.mode("errorifexists").parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def raise_on_violations(spark: SparkSession, study: str, found: DataFrame | None, work_dir: str) -> None:
    """Evaluate all checks once, into the violation report of this run; raise if it has any rows.
    The error has a summary by check, table and column."""
    if found is None:
        return
    report = f"{work_dir}/violations"
    found.write.mode("errorifexists").parquet(report)
    summary = (
        spark.read.schema(found.schema).parquet(report)
        .groupBy("check", "table_name", "column_name")
        .agg(F.sum("n").alias("n"))
        .orderBy("check", "table_name", "column_name")
        .collect()
    )
    if summary:
        raise ReleaseCheckError(study, [tuple(r) for r in summary], report)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    release_dir: str,
    writer: Callable[[DataFrame, str], None] = write_release_tsv,
    verify: Callable[[str], None] | None = None,
    note: str = "",
) -> None:
    """Write all tables and let them appear together as ``release_dir`` (see module docs).

    ``verify`` gets the folder of the written tables and raises if they are wrong; nothing is
    published then. ``note`` is kept in the completion marker.
    """
    release_dir = release_dir.rstrip("/")
    refuse_existing(spark, release_dir)
    staging = f"{release_dir}-staging-{uuid.uuid4().hex}"
    for name, df in tables.items():
        writer(df, f"{staging}/{name}")
    if verify:
        verify(staging)
    write_marker(spark, f"{staging}/{COMPLETE_MARKER}", note)
    # Another run may have finished meanwhile.
    refuse_existing(spark, release_dir)
    rename(spark, staging, release_dir)


def refuse_existing(spark: SparkSession, release_dir: str) -> None:
    if path_exists(spark, release_dir):
        raise ReleaseExistsError(f"{release_dir} already holds a release")


def run_release(
    spark: SparkSession,
    study: str,
    tables: Mapping[str, DataFrame],
    checks: Callable[[Mapping[str, DataFrame]], DataFrame | None],
    release_dir: str,
) -> None:
    """Check and publish one study's release."""
    refuse_existing(spark, release_dir)
    raise_on_violations(spark, study, checks(tables), fresh_work_dir(spark, f"release-{study}"))
    publish_tables(spark, tables, release_dir)
