"""Re-shape the Rialto release into the interpretation data model: participants, germline
samples, tumour samples and matched germline-tumour pairs.

Constants of the target model are parameters. Two consent flags default to FALSE so the
export never claims more consent than the release records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import is_germline
from cohortkit.operators.joins import full_outer_join
from cohortkit.plans.file_release import RIALTO, FileStudyRelease
from cohortkit.session import fresh_work_dir
from cohortkit.sinks.publish import stage_tables

REGISTRATION = "dbo_R_RIALtO_Registration1"
BASELINE = "dbo_R_RIALtO_Baseline2"
CENTER = "RTH"
PROGRAMME_PHASE = "CLL"
PARTICIPANT_CONSENTS = {
    "primaryFindingConsent": True,
    "programmeConsent": True,
    "carrierStatusConsent": False,
    "secondaryFindingConsent": False,
}
GERMLINE_CONSTANTS = {"LDPCode": CENTER, "source": "SALIVA", "preparationMethod": "ORAGENE", "product": "DNA", "programmePhase": PROGRAMME_PHASE}
TUMOUR_CONSTANTS = {
    "LDPCode": CENTER,
    "programmePhase": PROGRAMME_PHASE,
    "diseaseType": "HAEMONC",
    "diseaseSubType": "CHRONIC_LYMPHOCYTIC_LEUKAEMIA",
    "tumourType": "PRIMARY",
    "source": "BLOOD",
    "preparationMethod": "EDTA",
    "tissueSource": "NA",
}


def participants(registration: DataFrame) -> DataFrame:
    return registration.select(
        F.col("TrialNo").alias("individualId"),
        F.lit(CENTER).alias("center"),
        F.col("REGSex").alias("sex"),
        F.col("REGYOB").cast("int").alias("yearOfBirth"),
        *[F.lit(v).alias(k) for k, v in PARTICIPANT_CONSENTS.items()],
    )


def _with_baseline(samples: DataFrame, baseline: DataFrame, date_column: str, extra: list[str]) -> DataFrame:
    b = baseline.select(F.col("TrialNo").alias("__bt"), F.col(date_column).alias("__date"), *extra)
    return samples.join(b, samples["trialno"] == b["__bt"], "left")


def germline_samples(genomes: DataFrame, baseline: DataFrame) -> DataFrame:
    g = _with_baseline(genomes.where(is_germline(F.col("sample_id"))), baseline, "sample_sal_date", [])
    c = GERMLINE_CONSTANTS
    return g.select(
        F.col("trialno").alias("individualId"),
        F.col("sample_well").alias("sampleId"),
        F.col("sample_id").alias("labSampleId"),
        F.lit(c["LDPCode"]).alias("LDPCode"),
        F.lit(c["source"]).alias("source"),
        F.lit(c["preparationMethod"]).alias("preparationMethod"),
        F.lit(c["product"]).alias("product"),
        F.lit(c["programmePhase"]).alias("programmePhase"),
        F.col("__date").alias("clinicSampleDateTime"),
    )


def tumour_samples(genomes: DataFrame, baseline: DataFrame) -> DataFrame:
    t = _with_baseline(
        genomes.where(~is_germline(F.col("sample_id"))), baseline, "sample_40_date", [F.col("BMT_CLLCells").alias("__cells")]
    )
    c = TUMOUR_CONSTANTS
    return t.select(
        F.col("trialno").alias("individualId"),
        F.col("sample_well").alias("sampleId"),
        F.col("sample_id").alias("labSampleId"),
        F.lit(c["LDPCode"]).alias("LDPCode"),
        F.col("sample_id").alias("tumourId"),
        F.lit(c["programmePhase"]).alias("programmePhase"),
        F.lit(c["diseaseType"]).alias("diseaseType"),
        F.lit(c["diseaseSubType"]).alias("diseaseSubType"),
        F.lit(c["tumourType"]).alias("tumourType"),
        F.lit(c["source"]).alias("source"),
        F.lit(c["preparationMethod"]).alias("preparationMethod"),
        F.lit(c["tissueSource"]).alias("tissueSource"),
        F.col("__date").alias("clinicSampleDateTime"),
        F.col("__cells").try_cast("double").alias("tumourContent"),
    )


def matched_samples(genomes: DataFrame) -> DataFrame:
    """Every germline-tumour pair of a participant (equal non-NULL trial number), and each
    sample without a partner once with the other side NULL."""
    germ = is_germline(F.col("sample_id"))
    g = genomes.where(germ).select(F.col("trialno").alias("g_trialno"), F.col("sample_well").alias("germlineSampleId"))
    t = genomes.where(~germ).select(F.col("trialno").alias("t_trialno"), F.col("sample_well").alias("tumourSampleId"))
    pairs = full_outer_join(g, t, "g_trialno", "t_trialno")
    return pairs.select(
        F.coalesce("g_trialno", "t_trialno").alias("individualId"), "germlineSampleId", "tumourSampleId"
    )


def entities(release: dict[str, DataFrame]) -> dict[str, DataFrame]:
    genomes, baseline = release["genomes"], release[BASELINE]
    return {
        "participant": participants(release[REGISTRATION]),
        "germlineSamples": germline_samples(genomes, baseline),
        "tumourSamples": tumour_samples(genomes, baseline),
        "matchedSamples": matched_samples(genomes),
    }


def export_from_snapshot(spark: SparkSession, snapshot_dir: str, out_dir: str) -> DataFrame:
    """Read a Rialto release snapshot, write the four entity tables as a typed snapshot and
    return ``entity, n_rows`` counted from what was written."""
    names = ["genomes", BASELINE, REGISTRATION]
    release = {n: spark.read.parquet(f"{snapshot_dir}/{n}") for n in names}
    parts = []
    for name, df in entities(release).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        parts.append(spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("entity"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _release(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return FileStudyRelease(spark, data_dir, RIALTO).release_tables()


def participant_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return participants(_release(spark, data_dir)[REGISTRATION])


def germline_samples_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _release(spark, data_dir)
    return germline_samples(r["genomes"], r[BASELINE])


def tumour_samples_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _release(spark, data_dir)
    return tumour_samples(r["genomes"], r[BASELINE])


def matched_samples_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_samples(_release(spark, data_dir)["genomes"])


def interpretation_export(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage the Rialto release snapshot, then export the entities from the snapshot."""
    work_dir = work_dir or fresh_work_dir(spark, "interpretation")
    stage_tables(spark, _release(spark, data_dir), f"{work_dir}/release")
    return export_from_snapshot(spark, f"{work_dir}/release/snapshot", f"{work_dir}/entities")
