"""Releases of the database-backed trials (Admire, Arctic, CLLClear).

The cohort is chosen through the study's link table: eligible consent trial numbers select
link rows, whose ``patno`` keys filter every clinical table by semi join. Genomes are tied to
participants either through consent and link rows (``genome_key='patno'``) or directly by the
consented patient id (``genome_key='patientid'``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import require_month_text
from cohortkit.operators.checks import (
    month_text_violations,
    null_key_counts,
    tab_newline_violations,
    violations,
)
from cohortkit.operators.cohort import (
    cohort_links,
    eligible_consent,
    filter_to_cohort,
    study_consent,
    study_links,
)
from cohortkit.operators.policy import apply_policy, load_policy
from cohortkit.plans.studies import (
    ADMIRE,
    ARCTIC,
    CLEAR,
    TREAT_MONTH_COLUMNS,
    TREAT_SPEC,
    TRIALNO_SPEC,
    DatabaseStudy,
    rand_spec,
    study_forms,
)
from cohortkit.session import fresh_work_dir
from cohortkit.sinks.publish import run_release
from cohortkit.sinks.verify import written_dimensions
from cohortkit.sources.tables import SEQUENCING_COLUMNS, Tables

# Source table of each release table, for policy rows that name source tables.
SOURCE_OF = {
    "genomes": "sequencing_manifest",
    "rand": "rand_forms",
    "treat": "treat_cycles",
    "trialno": "trialno_links",
}


def cohort_patnos(t: Tables, study: DatabaseStudy) -> DataFrame:
    """Link rows ``(trialno, patno)`` of the study's consented cohort."""
    return cohort_links(t.trialno_links, t.consent_manifest, study.link_study, study.labels)


def released_links(t: Tables, study: DatabaseStudy) -> DataFrame:
    """All link rows of the study whose ``patno`` is in the cohort, under any trial number."""
    links = t.trialno_links.where(F.col("study") == study.link_study).select("trialno", "patno")
    return filter_to_cohort(links, cohort_patnos(t, study).select("patno"), "patno")


def linked_genomes(t: Tables, study: DatabaseStudy) -> DataFrame:
    """Sequencing rows with the study's participant keys, restricted to the cohort.

    Sequencing rows are joined to the study's consent rows on ``patientid`` and then to its
    link rows on ``trialno``. The cohort filter on ``patno`` rejects rows without a link, so
    both joins are inner joins (Catalyst would derive the same from left joins + filter).
    """
    consent = study_consent(t.consent_manifest, study.labels).select(
        "patientid", F.col("trialno").alias("consent_trialno")
    )
    links = study_links(t.trialno_links, study.link_study)
    joined = (
        t.sequencing_manifest.join(consent, "patientid", "inner")
        .join(links, F.col("consent_trialno") == links["trialno"], "inner")
        .select(*SEQUENCING_COLUMNS, "patno", links["trialno"])
    )
    return filter_to_cohort(joined, cohort_patnos(t, study), "patno")


def consented_genomes(t: Tables, study: DatabaseStudy) -> DataFrame:
    """Sequencing rows of consented patient ids, each with the trial number of every eligible
    consent row naming that patient id."""
    eligible = (
        eligible_consent(t.consent_manifest, study.labels)
        .where(F.col("patientid").isNotNull())
        .select("patientid", "trialno")
    )
    return t.sequencing_manifest.join(eligible, "patientid", "inner").select(*SEQUENCING_COLUMNS, "trialno")


def release_tables(t: Tables, study: DatabaseStudy, policy: dict | None = None) -> dict[str, DataFrame]:
    """The study's release tables, lazily; the study's column policy applied last."""
    patnos = cohort_patnos(t, study).select("patno")
    genomes = linked_genomes(t, study) if study.genome_key == "patno" else consented_genomes(t, study)
    rand = rand_spec(study.race_name).project(filter_to_cohort(study_forms(t.rand_forms, study), patnos, "patno"))
    treat = TREAT_SPEC.project(filter_to_cohort(study_forms(t.treat_cycles, study), patnos, "patno"))
    trialno = TRIALNO_SPEC.project(released_links(t, study))
    tables = {"genomes": genomes, "rand": rand, "treat": treat, "trialno": trialno}
    if policy is not None:
        tables = {name: apply_policy(df, policy, SOURCE_OF[name]) for name, df in tables.items()}
    return tables


def key_duplicates(t: Tables, studies: Sequence[DatabaseStudy]) -> DataFrame:
    """Repeated cohort trial numbers, patient ids or clinical keys of the studies.

    ``study, key_name, key_value, n``. All keys of all studies are counted together.
    """
    labels = F.create_map(*[F.lit(x) for study in studies for label in study.labels for x in (label, study.name)])
    consent = eligible_consent(t.consent_manifest, [label for study in studies for label in study.labels])
    consent = consent.select(F.element_at(labels, F.col("trial")).alias("study"), "trialno", "patientid")
    entered = F.array(*[F.struct(F.lit(key).alias("key_name"), F.col(key).alias("key_value")) for key in ("trialno", "patientid")])
    entered = consent.select("study", F.inline(entered)).where("key_value is not null")
    names = F.create_map(*[F.lit(x) for study in studies for x in (study.link_study, study.name)])
    links = t.trialno_links.where(F.col("study").isin([study.link_study for study in studies])).withColumn("study", F.element_at(names, F.col("study")))
    linked = links.join(consent.select("study", "trialno"), ["study", "trialno"], "left_semi")
    linked = linked.select("study", F.lit("patno").alias("key_name"), F.col("patno").cast("string").alias("key_value"))
    return entered.unionByName(linked).groupBy("study", "key_name", "key_value").agg(F.count("*").alias("n")).where("n > 1")


def null_patno(t: Tables, studies: list[str]) -> DataFrame:
    """Rows without a clinical key per study and source table (checked before any filter)."""
    parts = []
    for name in ("rand_forms", "treat_cycles"):
        src = getattr(t, name).where(F.col("study").isin(studies))
        parts.append(
            src.groupBy("study")
            .agg(F.count_if(F.col("patno").isNull()).alias("n_null"))
            .select("study", F.lit(name).alias("table_name"), "n_null")
        )
    return parts[0].unionByName(parts[1]).where(F.col("n_null") > 0)


def study_checks(t: Tables, study: DatabaseStudy):
    """All pre-write checks of a database-backed release, as one violations DataFrame."""

    def checks(staged: dict[str, DataFrame]) -> DataFrame:
        found = [
            violations(
                key_duplicates(t, [study]),
                study.name,
                "repeated_cohort_key",
                column_name=F.col("key_name"),
                value=F.col("key_value"),
                n=F.col("n"),
            ),
            violations(
                null_key_counts(
                    {"rand_forms": study_forms(t.rand_forms, study), "treat_cycles": study_forms(t.treat_cycles, study)},
                    "patno",
                ),
                study.name,
                "null_patno",
                table_name=F.col("table_name"),
                column_name="patno",
                n=F.col("n"),
            ),
            violations(
                month_text_violations(study_forms(t.treat_cycles, study), list(TREAT_MONTH_COLUMNS.values())),
                study.name,
                "invalid_month_text",
                table_name="treat_cycles",
                column_name=F.col("column_name"),
                value=F.col("value"),
                n=F.col("n"),
            ),
        ]
        missing_key = [name for name, df in staged.items() if "patno" not in df.columns and name != "genomes"]
        if missing_key:
            spark = t.spark
            found.append(
                violations(
                    spark.createDataFrame([(m,) for m in missing_key], "table_name string"),
                    study.name,
                    "missing_patno_column",
                    table_name=F.col("table_name"),
                    n=F.lit(1),
                )
            )
        tabs = tab_newline_violations(staged)
        if tabs is not None:
            found.append(
                violations(
                    tabs,
                    study.name,
                    "tab_or_newline",
                    table_name=F.col("table_name"),
                    column_name=F.col("column_name"),
                    n=F.col("n"),
                )
            )
        out = found[0]
        for f in found[1:]:
            out = out.unionByName(f)
        return out

    return checks


def release_dimensions(spark: SparkSession, release_dir: str) -> DataFrame:
    """``table_name, n_rows, n_cols`` of a written release, read back from its files."""
    return written_dimensions(spark, release_dir).select(
        "table_name", F.col("written_rows").alias("n_rows"), F.col("max_fields").alias("n_cols")
    )


def release_folder(spark: SparkSession, root: str | None, release_date: str | None) -> str:
    """``<root>/<release_date>``; a fresh folder under the checkpoint folder when no root is given."""
    root = root or fresh_work_dir(spark, "releases")
    release_date = release_date or _dt.date.today().isoformat()
    return f"{root.rstrip('/')}/{release_date}"


def release_study(
    spark: SparkSession,
    data_dir: str,
    study: DatabaseStudy,
    root: str | None = None,
    release_date: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Build, check and write one study's release under ``<root>/<release_date>/`` (or the
    given ``release_dir``).

    Raises ``ReleaseCheckError`` (and writes nothing) when a check fails. Returns the
    written tables' dimensions, read back from the files.
    """
    t = Tables(spark, data_dir)
    policy = load_policy(t.release_policy, study.name)
    release_dir = release_dir or release_folder(spark, root, release_date)
    run_release(spark, study.name, release_tables(t, study, policy), study_checks(t, study), release_dir)
    return release_dimensions(spark, release_dir)


# Query entry points over one data folder -----------------------------------------------


def admire_cohort_patnos(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_patnos(Tables(spark, data_dir), ADMIRE)


def admire_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_genomes(Tables(spark, data_dir), ADMIRE)


def admire_rand_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_tables(Tables(spark, data_dir), ADMIRE)["rand"]


def admire_treat_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released treatment table alone. No release checks run before it, so the query itself
    fails at a month text that has no mid-month date."""
    t = Tables(spark, data_dir)
    rows = filter_to_cohort(study_forms(t.treat_cycles, ADMIRE), cohort_patnos(t, ADMIRE).select("patno"), "patno")
    return TREAT_SPEC.project(rows.withColumns({c: require_month_text(F.col(c)) for c in TREAT_SPEC.month_sources()}))


def admire_trialno_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_tables(Tables(spark, data_dir), ADMIRE)["trialno"]


def cohort_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_duplicates(Tables(spark, data_dir), [ADMIRE, ARCTIC, CLEAR])


def null_patno_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_patno(Tables(spark, data_dir), ["Admire", "Arctic", "CLLClear", "CLLFlair", "CLLFlair/CLLClear"])


def admire_release(
    spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None, release_dir: str | None = None
) -> DataFrame:
    return release_study(spark, data_dir, ADMIRE, root, release_date, release_dir)


def arctic_release(
    spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None, release_dir: str | None = None
) -> DataFrame:
    return release_study(spark, data_dir, ARCTIC, root, release_date, release_dir)


def clear_release(
    spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None, release_dir: str | None = None
) -> DataFrame:
    return release_study(spark, data_dir, CLEAR, root, release_date, release_dir)


# Reference statements (DuckDB dialect) stating what the queries above return -------------

_ELIGIBLE = "coalesce((valid_consent OR patient_deceased) AND NOT outstanding_consent_query, false)"

ADMIRE_COHORT_PATNOS_SQL = f"""
SELECT l.trialno, l.patno FROM trialno_links l
WHERE l.study = 'Admire' AND l.trialno IN (
  SELECT trialno FROM consent_manifest WHERE trial = 'Admire' AND {_ELIGIBLE} AND trialno IS NOT NULL)
"""

ADMIRE_GENOMES_SQL = f"""
SELECT s.patientid, s.sample_well, s.sample_id, s.deliveryid, s.delivery_date, s.path, s.bam_date,
       s.bam_size, s.status, s.delivery_version, s.build, l.patno, l.trialno
FROM sequencing_manifest s
LEFT JOIN (SELECT * FROM consent_manifest WHERE trial = 'Admire') c ON s.patientid = c.patientid
LEFT JOIN (SELECT * FROM trialno_links WHERE study = 'Admire') l ON c.trialno = l.trialno
WHERE l.patno IN (SELECT patno FROM ({ADMIRE_COHORT_PATNOS_SQL}))
"""

ADMIRE_RAND_RELEASE_SQL = f"""
SELECT patno, CAST(year(dob) AS INTEGER) AS yobf03, sexf03, racef03, trialnof03
FROM rand_forms WHERE study = 'Admire' AND patno IN (SELECT patno FROM ({ADMIRE_COHORT_PATNOS_SQL}))
"""


def _mid_month(c: str) -> str:
    return f"make_date(CAST(split_part({c}, '/', 2) AS INTEGER), CAST(split_part({c}, '/', 1) AS INTEGER), 15)"


ADMIRE_TREAT_RELEASE_SQL = f"""
SELECT patno, chemog, chemotype, chemocycrec, chemocycran, chemonotg, CAST(NULL AS VARCHAR) AS chemonotgoth,
  {_mid_month('chemocycddaten')} AS chemocycddate, {_mid_month('chemocycsdaten')} AS chemocycsdate,
  {_mid_month('chemocycedaten')} AS chemocycedate, chemomod, othtx, pcp, pcpname,
  CAST(NULL AS VARCHAR) AS pcpnameoth, pcpnotg, CAST(NULL AS VARCHAR) AS pcpnotgoth, chemocont,
  {_mid_month('chemoedaten')} AS chemoedate, chemoereas, CAST(NULL AS VARCHAR) AS chemoereasoth
FROM treat_cycles WHERE study = 'Admire' AND patno IN (SELECT patno FROM ({ADMIRE_COHORT_PATNOS_SQL}))
"""

ADMIRE_TRIALNO_RELEASE_SQL = f"""
SELECT trialno, patno, true AS v5_addition FROM trialno_links
WHERE study = 'Admire' AND patno IN (SELECT patno FROM ({ADMIRE_COHORT_PATNOS_SQL}))
"""

COHORT_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (
  SELECT '{s}' AS study, 'trialno' AS key_name, trialno AS key_value, count(*) AS n FROM consent_manifest
  WHERE trial = '{s}' AND {_ELIGIBLE} AND trialno IS NOT NULL GROUP BY trialno HAVING count(*) > 1
  UNION ALL
  SELECT '{s}', 'patientid', patientid, count(*) FROM consent_manifest
  WHERE trial = '{s}' AND {_ELIGIBLE} AND patientid IS NOT NULL GROUP BY patientid HAVING count(*) > 1
  UNION ALL
  SELECT '{s}', 'patno', CAST(patno AS VARCHAR), count(*) FROM trialno_links
  WHERE study = '{s}' AND trialno IN (SELECT trialno FROM consent_manifest
    WHERE trial = '{s}' AND {_ELIGIBLE} AND trialno IS NOT NULL)
  GROUP BY patno HAVING count(*) > 1)"""
    for s in ("Admire", "Arctic", "CLLClear")
)

NULL_PATNO_VIOLATIONS_SQL = """
SELECT study, table_name, n_null FROM (
  SELECT study, 'rand_forms' AS table_name, count(*) FILTER (WHERE patno IS NULL) AS n_null FROM rand_forms GROUP BY study
  UNION ALL
  SELECT study, 'treat_cycles', count(*) FILTER (WHERE patno IS NULL) FROM treat_cycles GROUP BY study)
WHERE n_null > 0 AND study IN ('Admire', 'Arctic', 'CLLClear', 'CLLFlair', 'CLLFlair/CLLClear')
"""
