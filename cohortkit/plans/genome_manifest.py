"""Genome manifest: from the lab's raw manifest files and the delivery report to the
ingested sequencing manifest, plus the ingest reports and the upsert into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import genome_build, repair_well
from cohortkit.session import fresh_work_dir
from cohortkit.sinks.versioned import VersionedTable
from cohortkit.sources.lab_manifests import kept_samples, manifest_headers, manifest_rows
from cohortkit.sources.tables import SEQUENCING_COLUMNS, Tables

DELIVERY_COLUMNS = ["deliveryid", "delivery_date", "path", "bam_date", "bam_size", "status", "delivery_version"]
BUILD_COLUMNS = ["sample_well", "sample_id", "patientid", *DELIVERY_COLUMNS, "build"]


def build_genome_manifest(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Kept manifest samples left-joined to their deliveries (every delivery of a well is a
    row), with the genome build derived from the delivery version."""
    samples = kept_samples(lines).select("sample_well", "sample_id", "patientid")
    deliveries = report.select(F.col("platekey"), *DELIVERY_COLUMNS)
    joined = samples.join(deliveries, samples["sample_well"] == deliveries["platekey"], "left")
    return joined.select(
        "sample_well", "sample_id", "patientid", *DELIVERY_COLUMNS, genome_build(F.col("delivery_version")).alias("build")
    )


def genome_manifest_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the genome manifest, write it as a typed snapshot with the per-file layout report
    under ``out_dir`` (default: a fresh folder under the checkpoint folder) and return the
    snapshot."""
    out_dir = out_dir or fresh_work_dir(spark, "genome-manifest")
    write_genome_manifest(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/genome_manifest")


def write_genome_manifest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the genome manifest as a typed snapshot and the per-file layout report."""
    t = Tables(spark, data_dir)
    build_genome_manifest(t.manifest_lines, t.delivery_report).write.mode("errorifexists").parquet(f"{out_dir}/genome_manifest")
    manifest_headers(t.manifest_lines).write.mode("errorifexists").parquet(f"{out_dir}/layouts")


def manifest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).manifest_lines
    rows = manifest_rows(lines)
    kept = F.col("sample_id").isNotNull() & F.col("raw_well").isNotNull()
    repaired = kept & (repair_well(F.col("raw_well")) != F.col("raw_well"))
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(repaired).alias("n_wells_repaired"),
    )
    # Files with a header but no data line still get a report row.
    layouts = manifest_headers(lines).select("file_name", "layout")
    j = layouts.join(per_file, "file_name", "left")
    n_data = F.coalesce("n_data_lines", F.lit(0)).cast("bigint")
    n_kept = F.coalesce("n_kept", F.lit(0)).cast("bigint")
    return j.select(
        "file_name",
        "layout",
        n_data.alias("n_data_lines"),
        n_kept.alias("n_kept"),
        (n_data - n_kept).alias("n_dropped"),
        F.coalesce("n_wells_repaired", F.lit(0)).cast("bigint").alias("n_wells_repaired"),
    )


def manifest_wells_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    kept = kept_samples(t.manifest_lines)
    delivered = t.delivery_report.select(F.col("platekey").alias("sample_well")).distinct()
    return (
        kept.join(delivered, "sample_well", "left_anti")
        .groupBy("sample_well", "sample_id")
        .agg(F.min("file_name").alias("file_name"))
    )


def latest_per_well(rows: DataFrame) -> DataFrame:
    """One row per ``sample_well``: the latest delivery (NULL dates last), then the greater
    delivery id, then the greater path (NULL last). A ``max`` over an ordering struct, so the
    choice is combined on every mapper before the shuffle, even for a well with many rows."""
    key = F.struct(
        F.col("delivery_date").isNotNull().alias("k1"),
        F.col("delivery_date").alias("k2"),
        F.col("deliveryid").isNotNull().alias("k3"),
        F.col("deliveryid").alias("k4"),
        F.col("path").isNotNull().alias("k5"),
        F.col("path").alias("k6"),
        *[F.col(c).alias(f"r_{c}") for c in SEQUENCING_COLUMNS],
    )
    best = rows.groupBy("sample_well").agg(F.max(key).alias("b"))
    return best.select(*[F.col(f"b.r_{c}").alias(c) for c in SEQUENCING_COLUMNS])


def merge_sequencing(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing rows (copies once) whose well has no new row, plus the latest new row per well."""
    kept_new = latest_per_well(new_rows.select(*SEQUENCING_COLUMNS))
    old = existing.select(*SEQUENCING_COLUMNS).distinct()
    untouched = old.join(kept_new.select("sample_well"), "sample_well", "left_anti").select(*SEQUENCING_COLUMNS)
    return untouched.unionByName(kept_new)


def sequencing_manifest_merge(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the newly built genome manifest into the stored sequencing manifest (a fresh
    store under the shared checkpoint folder unless ``store_path`` names an existing one) and
    return its current state."""
    t = Tables(spark, data_dir)
    store = SequencingStore(spark, store_path or fresh_work_dir(spark, "sequencing-store"))
    store.initialise(t.sequencing_manifest, build_genome_manifest(t.manifest_lines, t.delivery_report))
    return store.current()


class SequencingStore:
    """The ingested sequencing manifest as a stored, versioned table.

    ``merge`` upserts newly built manifest rows by plate well; merging the same rows again
    gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def initialise(self, existing: DataFrame, new_rows: DataFrame | None = None) -> None:
        """Create the store from the existing manifest (and a first batch of new rows, merged
        in the same write) unless it already exists."""
        if not self.table.versions():
            first = existing.select(*SEQUENCING_COLUMNS).distinct()
            self.table.write_next(first if new_rows is None else merge_sequencing(existing, new_rows))
        elif new_rows is not None:
            self.merge(new_rows)

    def merge(self, new_rows: DataFrame) -> None:
        current = self.table.read()
        if current is None:
            raise RuntimeError("initialise the store with the sequencing manifest first")
        self.table.write_next(merge_sequencing(current, new_rows))

    def current(self) -> DataFrame:
        return self.table.read()

