"""Releases of the file-backed trials (Rialto, CLL210), built from raw pipe files.

Flow: land the study's files; build the participant crosswalk from the clinical identifiers;
full-outer-join it to the study's consent rows (the participant manifest, an audit of who is
linked to what); generalise birth dates to years; attach ``TrialNo`` to every table by
``PersonId``; keep eligible participants; drop the study's denied columns; add the consented
genomes; check; write a typed snapshot and the text release; re-read and verify it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import compose_trialno, dob_text_year, eligibility, unpack_trialno
from cohortkit.operators.checks import tab_newline_violations, violations
from cohortkit.operators.cohort import filter_to_cohort
from cohortkit.operators.joins import full_outer_join
from cohortkit.operators.policy import Policy, apply_policy, load_policy
from cohortkit.operators import profile
from cohortkit.operators.profile import distinct_values, missingness_profile, profiled_dimensions, table_dimensions
from cohortkit.session import fresh_work_dir, materialize
from cohortkit.sinks.publish import publish_tables, raise_on_violations, refuse_existing, stage_tables
from cohortkit.sinks.text import write_audit_tsv
from cohortkit.sinks.verify import assert_export_matches, export_check
from cohortkit.sources.pipe_files import LandedFiles, land_lines
from cohortkit.sources.tables import SEQUENCING_COLUMNS, Tables

DIGITS = r"^[0-9]+$"


@dataclass(frozen=True)
class FileStudy:
    name: str  # consent trial label and policy study
    file_tag: str  # substring of the study's file names
    packed_trialno: bool  # CLL210 packs site and patient into one number
    # table-name suffix -> (birth-date text column, year column that replaces it)
    birth_dates: dict = field(default_factory=dict)
    # table-name suffix -> {source column: landed name}
    renames: dict = field(default_factory=dict)
    manifest_ids: tuple = ()


RIALTO = FileStudy(
    "Rialto",
    "dbo_R_RIALtO_",
    packed_trialno=False,
    birth_dates={"Registration1": ("REGDOB", "REGYOB"), "frmQOL_eortc": ("QL30Birthdate", "QL30Birthyear")},
    manifest_ids=("person_id", "patient_no", "hospital_site"),
)
CLL210 = FileStudy(
    "CLL210",
    "dbo_R_CLL210_",
    packed_trialno=True,
    birth_dates={"Registration1": ("REGDOB", "REGYOB")},
    renames={"Registration1": {"REGTrialNo": "PatientNo"}},
    manifest_ids=("person_id",),
)


def _whole(c: Column) -> Column:
    """Integer value of an all-digit text; NULL otherwise."""
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def _suffix(table: str, study: FileStudy) -> str:
    return table.split(study.file_tag, 1)[-1]


class FileStudyRelease:
    """Lazy pieces of one file-backed study's release over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, study: FileStudy, stage: bool = True):
        """``stage``: parse the raw files once into a snapshot that later steps read (best
        when whole tables are written); without it every step parses lazily and Catalyst
        prunes the parse to the columns it uses (best for audits that read a few columns)."""
        self.spark = spark
        self.study = study
        self.stage = stage
        self.t = Tables(spark, data_dir)
        self._landed: LandedFiles | None = None
        self._landed_tables: dict[str, DataFrame] | None = None
        self._policy: Policy | None = None
        self._crosswalk: DataFrame | None = None
        self._manifest: DataFrame | None = None
        self.snapshot_dir: str | None = None

    # landing ---------------------------------------------------------------------------
    @property
    def landed(self) -> LandedFiles:
        if self._landed is None:
            self._landed = land_lines(self.t.rialto_lines, self.study.file_tag)
        return self._landed

    def landed_tables(self) -> dict[str, DataFrame]:
        """The study's landed tables, parsed once per job into a snapshot under the shared
        checkpoint folder. The crosswalk, the manifest and every release table read the
        snapshot, so raw lines are split once, and each later plan stays small."""
        if self._landed_tables is None:
            if self.stage:
                self.stage_landing(fresh_work_dir(self.spark, f"landing-{self.study.name}"))
            else:
                self._landed_tables = self.landed.tables()
        return self._landed_tables

    def stage_landing(self, work_dir: str) -> None:
        """Parse every landed table once into a text snapshot that all later steps read."""
        self._landed_tables = self.landed.stage(f"{work_dir}/landed")

    @property
    def policy(self) -> Policy:
        if self._policy is None:
            self._policy = load_policy(self.t.release_policy, self.study.name)
        return self._policy

    def _renamed(self, table: str, df: DataFrame) -> DataFrame:
        for old, new in self.study.renames.get(_suffix(table, self.study), {}).items():
            if old in df.columns:
                df = df.withColumnRenamed(old, new)
        return df

    # participants ------------------------------------------------------------------------
    def crosswalk(self) -> DataFrame:
        """Distinct participant identifiers, written once per job because every release table
        and the manifest use it (its size is the number of participants)."""
        if self._crosswalk is None:
            self._crosswalk = materialize(self.spark, self._build_crosswalk(), f"crosswalk-{self.study.name}")
        return self._crosswalk

    def _build_crosswalk(self) -> DataFrame:
        parts = []
        for name, df in self.landed_tables().items():
            df = self._renamed(name, df)
            cols = set(df.columns)
            if self.study.packed_trialno:
                if not {"PersonId", "PatientNo"} <= cols:
                    continue
                parts.append(
                    df.where(F.col("PersonId").rlike(DIGITS)).select(
                        F.col("PersonId").try_cast("bigint").alias("person_id"),
                        unpack_trialno(F.col("PatientNo")).alias("trialno"),
                    )
                )
            else:
                if not {"PersonId", "PatientNo", "HospitalSite"} <= cols:
                    continue
                parts.append(
                    df.select(
                        _whole(F.col("PersonId")).alias("person_id"),
                        _whole(F.col("PatientNo")).alias("patient_no"),
                        _whole(F.col("HospitalSite")).alias("hospital_site"),
                    )
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = out.dropna().distinct()
        if not self.study.packed_trialno:
            out = out.withColumn("trialno", compose_trialno(F.col("hospital_site"), F.col("patient_no")))
        return out

    def consent(self) -> DataFrame:
        return self.t.consent_manifest.where(F.col("trial") == self.study.name)

    def participant_manifest(self) -> DataFrame:
        """Crosswalk full-outer-joined to the study's consent rows, written once per job."""
        if self._manifest is None:
            self._manifest = materialize(self.spark, self._build_manifest(), f"manifest-{self.study.name}")
        return self._manifest

    def _build_manifest(self) -> DataFrame:
        xw = self.crosswalk().withColumnRenamed("trialno", "xw_trialno")
        consent = self.consent().select(
            F.col("trialno").alias("c_trialno"),
            "consent_id",
            "patientid",
            "valid_consent",
            "patient_deceased",
            "outstanding_consent_query",
            "partial_consent",
        )
        joined = full_outer_join(xw, consent, "xw_trialno", "c_trialno")
        sequenced = (
            self.t.sequencing_manifest.where(F.col("patientid").isNotNull())
            .select(F.col("patientid").alias("__seq"))
            .distinct()
            .withColumn("__in", F.lit(True))
        )
        flagged = joined.join(sequenced, joined["patientid"] == sequenced["__seq"], "left")
        return flagged.select(
            F.coalesce("xw_trialno", "c_trialno").alias("trialno"),
            *self.study.manifest_ids,
            "consent_id",
            "patientid",
            "valid_consent",
            "patient_deceased",
            "outstanding_consent_query",
            "partial_consent",
            F.coalesce("__in", F.lit(False)).alias("in_genome_manifest"),
            eligibility().alias("export_to_research"),
        )

    def eligible_manifest(self) -> DataFrame:
        return self.participant_manifest().where(F.col("export_to_research"))

    def genomes(self) -> DataFrame:
        manifest = self.participant_manifest()
        eligible_ids = manifest.where(F.col("export_to_research") & F.col("patientid").isNotNull())
        kept = filter_to_cohort(self.t.sequencing_manifest, eligible_ids.select("patientid"), "patientid")
        ids = manifest.where(F.col("patientid").isNotNull()).select(
            F.col("patientid").alias("__pid"), "trialno", *self.study.manifest_ids
        )
        return kept.join(ids, kept["patientid"] == ids["__pid"], "left").select(
            *SEQUENCING_COLUMNS, "trialno", *self.study.manifest_ids
        )

    # release tables ----------------------------------------------------------------------
    def release_tables(self, apply_deny_list: bool = True) -> dict[str, DataFrame]:
        eligible_people = self.eligible_manifest().where(F.col("person_id").isNotNull()).select("person_id")
        trialno_of = self.crosswalk().select(F.col("person_id").alias("__xw_pid"), F.col("trialno").alias("TrialNo"))
        out: dict[str, DataFrame] = {}
        for name, df in self.landed_tables().items():
            df = self._renamed(name, df)
            if "PersonId" not in df.columns:
                continue  # see unreleased_tables
            birth = self.study.birth_dates.get(_suffix(name, self.study))
            if birth and birth[0] in df.columns:
                df = df.withColumn(birth[1], dob_text_year(F.col(birth[0]))).drop(birth[0])
            if self.study.packed_trialno and "PatientNo" in df.columns:
                df = df.drop("PatientNo")
            df = df.drop("TrialNo").withColumn("__pid", _whole(F.col("PersonId")))
            kept = df.join(eligible_people, df["__pid"] == eligible_people["person_id"], "left_semi")
            linked = kept.join(trialno_of, kept["__pid"] == trialno_of["__xw_pid"], "left").drop("__pid", "__xw_pid")
            if apply_deny_list:
                linked = apply_policy(linked, self.policy, name)
            out[name] = linked
        genomes = self.genomes()
        out["genomes"] = apply_policy(genomes, self.policy, "genomes") if apply_deny_list else genomes
        return out

    def unreleased_tables(self) -> DataFrame:
        """Landed tables that are not released, as they have no participant key to filter them by."""
        names = [(name,) for name in self.landed.table_names() if "PersonId" not in self.landed.columns(name)]
        return self.spark.createDataFrame(names, "table_name string")

    def released_trialnos(self) -> DataFrame:
        """Distinct trial numbers that the release shows, without building it: those of eligible
        people with a row in any released table, and those of the released genomes."""
        people = self.landed.fields().where("column_name = 'PersonId'").select(_whole(F.col("value")).alias("person_id")).distinct()
        eligible = self.eligible_manifest().select("person_id")
        shown = self.crosswalk().join(people, "person_id", "left_semi").join(eligible, "person_id", "left_semi")
        return shown.select("trialno").unionByName(self.genomes().select("trialno")).where("trialno <> ''").distinct()

    # checks ------------------------------------------------------------------------------
    def deny_list_violations(self) -> DataFrame:
        """Denied columns that occur in no landed table of the study (exact names)."""
        names = self.landed.headers.select(F.explode("header").alias("column_name")).distinct()
        denied = self.t.release_policy.where(
            (F.col("study") == self.study.name) & (F.col("action") == "drop") & F.col("table_name").isNull()
        ).select(F.lit(self.study.name).alias("study"), "column_name")
        return denied.join(names, "column_name", "left_anti").select("study", "column_name").distinct()

    def checks(self, staged: dict[str, DataFrame]) -> DataFrame:
        found = [
            violations(self.deny_list_violations(), self.study.name, "denied_column_not_found", column_name=F.col("column_name"), n=F.lit(1))
        ]
        tabs = tab_newline_violations(staged)
        if tabs is not None:
            found.append(
                violations(tabs, self.study.name, "tab_or_newline", table_name=F.col("table_name"), column_name=F.col("column_name"), n=F.col("n"))
            )
        out = found[0]
        for f in found[1:]:
            out = out.unionByName(f)
        return out

    def review_values(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Distinct free-text values of the study's review columns in released tables."""
        parts = []
        for name, df in tables.items():
            cols = [c for c in self.policy.columns("review", name) if c in df.columns]
            part = distinct_values(df, name, cols)
            if part is not None:
                parts.append(part)
        if not parts:
            return self.spark.createDataFrame([], "table_name string, column_name string, value string, n_rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # the whole job -----------------------------------------------------------------------
    def run(self, root: str | None = None, release_date: str | None = None, release_dir: str | None = None) -> DataFrame:
        spark = self.spark
        if release_dir is None:
            root = root or fresh_work_dir(spark, "releases")
            release_date = release_date or _dt.date.today().isoformat()
            release_dir = f"{root.rstrip('/')}/{release_date}"
        refuse_existing(spark, release_dir)
        work_dir = fresh_work_dir(spark, f"release-{self.study.name}")
        self.stage_landing(work_dir)
        tables = self.release_tables()
        raise_on_violations(spark, self.study.name, self.checks(tables), work_dir)
        missing = materialize(spark, missingness_profile(self.landed.fields()), f"missingness-{self.study.name}")
        write_audit_tsv(profiled_dimensions(missing), f"{work_dir}/reports/dimensions")
        write_audit_tsv(missing, f"{work_dir}/reports/missingness")
        write_audit_tsv(self.unreleased_tables(), f"{work_dir}/reports/unreleased_tables")
        write_audit_tsv(self.participant_manifest(), f"{work_dir}/reports/participant_manifest")
        staged = stage_tables(spark, tables, work_dir)
        self.snapshot_dir = f"{work_dir}/snapshot"
        if self.policy.review:
            write_audit_tsv(self.review_values(staged), f"{work_dir}/reports/free_text_review")
        verified = []

        def verify(folder: str) -> None:
            rows = export_check(spark, staged, folder).collect()
            assert_export_matches(rows)
            verified.extend((r.table_name, r.written_rows, r.expected_cols) for r in rows)

        publish_tables(spark, staged, release_dir, verify=verify, note=self.snapshot_dir)
        return spark.createDataFrame(verified, "table_name string, n_rows bigint, n_cols int")


# Query entry points over one data folder -----------------------------------------------




def clinical_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_lines(Tables(spark, data_dir).rialto_lines).quarantine()


def clinical_file_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every file table as a text snapshot (plus the quarantined lines) under
    ``out_dir`` and summarise what was landed, read back from the snapshot."""
    landed = land_lines(Tables(spark, data_dir).rialto_lines)
    out_dir = out_dir or fresh_work_dir(spark, "landing")
    names = landed.table_names()
    for name in names:
        landed.table(name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    landed.quarantine("line").write.mode("errorifexists").parquet(f"{out_dir}/_quarantine")
    parts = [
        spark.read.parquet(f"{out_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(landed.n_files(name)).cast("bigint").alias("n_files"),
            "n_rows",
            F.lit(len(landed.columns(name))).cast("int").alias("n_cols"),
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_lines(Tables(spark, data_dir).rialto_lines).catalog()


def base_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's columns in catalog order as one list: the starting allow-list."""
    cat = column_catalog(spark, data_dir)
    return cat.groupBy("table_name").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))), lambda s: s["column_name"]),
            ", ",
        ).alias("column_list"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
    )


def rialto_table_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_dimensions(FileStudyRelease(spark, data_dir, RIALTO).landed.fields())


def rialto_missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness_profile(FileStudyRelease(spark, data_dir, RIALTO).landed.fields())


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(land_lines(Tables(spark, data_dir).rialto_lines).fields())


def deny_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        FileStudyRelease(spark, data_dir, RIALTO)
        .deny_list_violations()
        .unionByName(FileStudyRelease(spark, data_dir, CLL210).deny_list_violations())
    )


# Birth-date text columns of the file-backed trials, by table-name suffix.
BIRTH_DATE_COLUMNS = {"Registration1": "REGDOB", "frmQOL_eortc": "QL30Birthdate"}


def dob_year_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = land_lines(Tables(spark, data_dir).rialto_lines)
    parts = []
    for name in landed.table_names():
        for suffix, column in BIRTH_DATE_COLUMNS.items():
            if name.endswith("_" + suffix) and column in landed.columns(name):
                value = F.col(column)
                parts.append(
                    landed.table(name)
                    .where(value.isNotNull() & dob_text_year(value).isNull())
                    .groupBy(value.alias("value"))
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rialto_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, RIALTO, stage=False).crosswalk().select("person_id", "patient_no", "hospital_site", "trialno")


def cll210_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, CLL210, stage=False).crosswalk().select("person_id", "trialno")


def rialto_participant_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, RIALTO, stage=False).participant_manifest()


def cll210_participant_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, CLL210, stage=False).participant_manifest()


def rialto_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, RIALTO, stage=False).genomes()


def cll210_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileStudyRelease(spark, data_dir, CLL210, stage=False).genomes()


def rialto_release(
    spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None, release_dir: str | None = None
) -> DataFrame:
    return FileStudyRelease(spark, data_dir, RIALTO).run(root, release_date, release_dir)


def cll210_release(
    spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None, release_dir: str | None = None
) -> DataFrame:
    return FileStudyRelease(spark, data_dir, CLL210).run(root, release_date, release_dir)


def cll210_free_text_review(spark: SparkSession, data_dir: str) -> DataFrame:
    job = FileStudyRelease(spark, data_dir, CLL210)
    return job.review_values(job.release_tables())


def release_export_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the Rialto release tables as text and compare the files with the tables."""
    job = FileStudyRelease(spark, data_dir, RIALTO)
    work_dir = fresh_work_dir(spark, "export-check")
    staged = stage_tables(spark, job.release_tables(), work_dir)
    release_dir = f"{(root or work_dir).rstrip('/')}/release"
    publish_tables(spark, staged, release_dir)
    return export_check(spark, staged, release_dir)
