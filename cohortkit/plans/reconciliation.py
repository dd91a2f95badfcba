"""Identifier reconciliation across consent, biobank, sequencing and released clinical data.

For every consent entry: is its patient id in the biobank and in the sequencing manifest, is
its trial number in the biobank and in each study's built release, which linkage category
follows, and what the biobank records for each of its ids. Membership is tested against
distinct key sets with joins (never collected), so flags cost one shuffle per key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import linkage_category
from cohortkit.operators.components import connected_components
from cohortkit.plans import database_release as dbr
from cohortkit.plans.file_release import CLL210, RIALTO, FileStudyRelease
from cohortkit.plans.identifier_audits import clean_biobank
from cohortkit.plans.studies import ADMIRE, ARCTIC
from cohortkit.session import checkpoint_root, fresh_work_dir, materialize
from cohortkit.sinks.text import write_audit_tsv
from cohortkit.sources.tables import Tables

TRIALNO_COLUMNS = ("TrialNo", "trialno")


def harvest_trialnos(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL, non-empty trial numbers of every table that has a trial-number column."""
    parts = [
        df.select(F.col(c).cast("string").alias("trialno"))
        for df in tables.values()
        for c in TRIALNO_COLUMNS
        if c in df.columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("trialno").isNotNull() & (F.col("trialno") != "")).distinct()


def release_trialnos(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Trial numbers that each study's clinical release shows."""
    t = Tables(spark, data_dir)
    return {
        "admire": harvest_trialnos(dbr.release_tables(t, ADMIRE)),
        "arctic": harvest_trialnos(dbr.release_tables(t, ARCTIC)),
        "cll210": FileStudyRelease(spark, data_dir, CLL210, stage=False).released_trialnos(),
        "rialto": FileStudyRelease(spark, data_dir, RIALTO, stage=False).released_trialnos(),
    }


def _flag(df: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: TRUE when ``df[key]`` is in the distinct ``keys`` (never NULL)."""
    k = keys.select(F.col(keys.columns[0]).alias(f"__{name}")).where(F.col(f"__{name}").isNotNull()).distinct()
    joined = df.join(k, df[key] == k[f"__{name}"], "left")
    return joined.withColumn(name, F.col(f"__{name}").isNotNull()).drop(f"__{name}")


def flagged_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consent rows with the eight membership flags and the linkage category."""
    t = Tables(spark, data_dir)
    biobank = clean_biobank(t.biobank_rows)
    df = t.consent_manifest.select("consent_id", "trial", "trialno", "patientid")
    df = _flag(df, "patientid", biobank.select("patientid"), "in_biobank_patientid")
    df = _flag(df, "trialno", biobank.select("trialno"), "in_biobank_trialno")
    df = _flag(df, "patientid", t.sequencing_manifest.select("patientid"), "in_genome_manifest")
    # One table of released trial numbers with a flag per study, joined once.
    harvested = release_trialnos(spark, data_dir)
    tagged = None
    for study, keys in harvested.items():
        part = keys.select("trialno", F.lit(study).alias("study"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_trialno = tagged.groupBy(F.col("trialno").alias("__cd_trialno")).agg(
        *[F.max((F.col("study") == s).cast("int")).alias(f"__in_{s}") for s in harvested]
    )
    df = df.join(per_trialno, df["trialno"] == per_trialno["__cd_trialno"], "left")
    df = df.select(
        *[c for c in df.columns if not c.startswith("__")],
        *[F.coalesce(F.col(f"__in_{s}") == 1, F.lit(False)).alias(f"in_{s}_cd") for s in harvested],
    )
    c = F.col("in_admire_cd") | F.col("in_arctic_cd") | F.col("in_cll210_cd") | F.col("in_rialto_cd")
    df = df.withColumn("in_any_cd", c)
    return df.withColumn(
        "category",
        linkage_category(F.col("in_any_cd"), F.col("in_genome_manifest"), F.col("in_biobank_patientid"), F.col("in_biobank_trialno")),
    )


def identifier_reconciliation(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """The reconciliation, computed once into a table under the checkpoint folder, written
    as a tab-separated audit file (text quoted, NULL as NA) and returned from the table."""
    table = materialize(spark, reconcile(spark, data_dir), "reconciliation")
    write_audit_tsv(table, audit_path or fresh_work_dir(spark, "reconciliation-audit"))
    return table


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = clean_biobank(t.biobank_rows).select("patientid", "trialno").distinct()
    by_patient = pairs.where(F.col("patientid").isNotNull()).select(
        F.col("patientid").alias("__bp"), F.col("trialno").alias("trialno_biobank")
    )
    by_trialno = pairs.where(F.col("trialno").isNotNull()).select(
        F.col("trialno").alias("__bt"), F.col("patientid").alias("patientid_biobank")
    )
    df = flagged_consent(spark, data_dir)
    df = df.join(by_patient, df["patientid"] == by_patient["__bp"], "left").drop("__bp")
    df = df.join(by_trialno, df["trialno"] == by_trialno["__bt"], "left").drop("__bt")
    return df.select(
        "consent_id",
        "trial",
        "trialno",
        "patientid",
        "in_biobank_patientid",
        "in_biobank_trialno",
        "in_genome_manifest",
        "in_admire_cd",
        "in_arctic_cd",
        "in_cll210_cd",
        "in_rialto_cd",
        "in_any_cd",
        "category",
        "trialno_biobank",
        "patientid_biobank",
    )


def linkage_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_consent(spark, data_dir).groupBy("trial", "category").agg(F.count(F.lit(1)).alias("n_rows"))


def identifier_edges(t: Tables) -> DataFrame:
    """Edges between identifier nodes 'T:<trialno>', 'P:<patientid>', 'N:<study>:<patno>'
    from consent rows, link rows and biobank rows (values as stored)."""

    def tn(c):
        return F.concat(F.lit("T:"), c)

    return (
        t.consent_manifest.where(F.col("trialno").isNotNull() & F.col("patientid").isNotNull())
        .select(tn(F.col("trialno")).alias("src"), F.concat(F.lit("P:"), F.col("patientid")).alias("dst"))
        .unionByName(
            t.trialno_links.select(
                tn(F.col("trialno")).alias("src"),
                F.concat(F.lit("N:"), F.col("study"), F.lit(":"), F.col("patno").cast("string")).alias("dst"),
            )
        )
        .unionByName(
            t.biobank_rows.where(F.col("trialno").isNotNull() & F.col("patientid").isNotNull()).select(
                F.concat(F.lit("P:"), F.col("patientid")).alias("src"), tn(F.col("trialno")).alias("dst")
            )
        )
    )


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    t = Tables(spark, data_dir)
    edges = identifier_edges(t)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(spark, edges)
    # Nodes whose only edges are self-loops are their own cluster.
    labelled = nodes.join(labels, "node", "left").select("node", F.coalesce("cluster", "node").alias("cluster"))
    sizes = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_if(F.col("node").startswith("T:")).alias("n_trialnos"),
        F.count_if(F.col("node").startswith("P:")).alias("n_patientids"),
    )
    return labelled.join(sizes, "cluster").select("node", "cluster", "cluster_size", "n_trialnos", "n_patientids")
