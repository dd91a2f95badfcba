"""Audits of identifier quality: malformed values, ambiguous links, biobank conflicts,
month texts the release would reject, and repair suggestions for bad trial numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import normalise_trialno, strip_tag, valid_month_text
from cohortkit.functions.identifiers import PATIENTID_PATTERN, PLATEKEY_PATTERN, TRIALNO_PATTERN
from cohortkit.plans.studies import TREAT_MONTH_COLUMNS
from cohortkit.session import fresh_work_dir
from cohortkit.sources.tables import Tables


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    checked = [
        ("consent_manifest", "trialno", TRIALNO_PATTERN),
        ("consent_manifest", "patientid", PATIENTID_PATTERN),
        ("trialno_links", "trialno", TRIALNO_PATTERN),
        ("sequencing_manifest", "patientid", PATIENTID_PATTERN),
        ("sequencing_manifest", "sample_well", PLATEKEY_PATTERN),
        ("biobank_rows", "trialno", TRIALNO_PATTERN),
        ("biobank_rows", "patientid", PATIENTID_PATTERN),
    ]
    parts = [
        getattr(t, table)
        .where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
        for table, column, pattern in checked
    ]
    return _stack(parts)


def ambiguous_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    links = Tables(spark, data_dir).trialno_links
    by_patno = (
        links.groupBy("study", "patno")
        .agg(F.count_distinct("trialno").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_distinct") >= 2)
        .select("study", F.lit("patno").alias("key_kind"), F.col("patno").cast("string").alias("key_value"), "n_distinct", "n_rows")
    )
    by_trialno = (
        links.groupBy("study", "trialno")
        .agg(F.count_distinct("patno").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_distinct") >= 2)
        .select("study", F.lit("trialno").alias("key_kind"), F.col("trialno").alias("key_value"), "n_distinct", "n_rows")
    )
    return by_patno.unionByName(by_trialno)


def clean_biobank(biobank_rows: DataFrame) -> DataFrame:
    """Biobank manifest rows: the workbook tag removed from patient ids and '/' in trial numbers
    replaced by '-'. No deduplication: repeated rows stay."""
    return biobank_rows.select(
        strip_tag(F.col("patientid")).alias("patientid"),
        normalise_trialno(F.col("trialno")).alias("trialno"),
        "origin",
    )


def biobank_manifest_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned biobank manifest as a typed snapshot under ``out_dir`` (default: a
    fresh folder under the checkpoint folder) and return the snapshot."""
    out_dir = out_dir or fresh_work_dir(spark, "biobank-manifest")
    clean_biobank(Tables(spark, data_dir).biobank_rows).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def biobank_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct id pairs first (one shuffle), then counterparts per id on each side."""
    pairs = (
        clean_biobank(Tables(spark, data_dir).biobank_rows)
        .where(F.col("patientid").isNotNull() & F.col("trialno").isNotNull())
        .select("patientid", "trialno")
        .distinct()
    )

    def side(key: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_counterparts"), F.sort_array(F.collect_list(other)).alias("c"))
            .where(F.col("n_counterparts") >= 2)
            .select(
                F.lit(key).alias("id_kind"),
                F.col(key).alias("id_value"),
                "n_counterparts",
                F.array_join("c", ",").alias("counterparts"),
            )
        )

    return side("patientid", "trialno").unionByName(side("trialno", "patientid"))


def mid_month_date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    treat = Tables(spark, data_dir).treat_cycles
    cols = list(TREAT_MONTH_COLUMNS.values())
    long = treat.select(
        "study",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv"),
    ).select("study", "kv.column_name", "kv.value")
    return (
        long.where(~valid_month_text(F.col("value")))
        .groupBy("study", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _two_ints(c):
    """Read a trial-number text as two integers: trimmed, split on one '-' or '/'."""
    pattern = r"^([0-9]+)[-/]([0-9]+)$"
    trimmed = F.trim(c)
    ok = trimmed.rlike(pattern)
    a = F.regexp_extract(trimmed, pattern, 1).try_cast("decimal(38,0)")
    b = F.regexp_extract(trimmed, pattern, 2).try_cast("decimal(38,0)")
    return ok, a, b


def trialno_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    links = t.trialno_links
    consent = t.consent_manifest.where(F.col("trialno").isNotNull())
    known = links.select(F.col("study").alias("__s"), F.col("trialno").alias("__t")).distinct()
    unmatched = consent.join(
        known, (consent["trial"] == known["__s"]) & (consent["trialno"] == known["__t"]), "left_anti"
    )
    ok, a, b = _two_ints(F.col("trialno"))
    parsed = unmatched.where(ok).select("consent_id", "trial", "trialno", "patientid", a.alias("a"), b.alias("b"))
    lok, la, lb = _two_ints(F.col("trialno"))
    link_parsed = links.where(lok).select(
        F.col("study"), F.col("trialno").alias("candidate_trialno"), "patno", la.alias("a"), lb.alias("b")
    )
    cand = parsed.join(
        link_parsed,
        (parsed["trial"] == link_parsed["study"]) & (parsed["a"] == link_parsed["a"]) & (parsed["b"] == link_parsed["b"]),
        "inner",
    ).select("consent_id", "trial", parsed["trialno"], "patientid", "candidate_trialno", "patno").distinct()
    initials = (
        t.rand_forms.where(F.col("patno").isNotNull() & F.col("initf03").isNotNull())
        .select(F.col("study").alias("__rs"), F.col("patno").alias("__rp"), F.upper("initf03").alias("__ini"))
        .distinct()
    )
    want = F.upper(F.concat(F.substring("patientid", 1, 1), F.substring("patientid", -1, 1)))
    cand = cand.withColumn("__want", want)
    matched = (
        cand.join(
            initials,
            (cand["trial"] == initials["__rs"]) & (cand["patno"] == initials["__rp"]) & (cand["__want"] == initials["__ini"]),
            "left_semi",
        )
        .select("consent_id", "candidate_trialno", "patno")
        .withColumn("__m", F.lit(True))
    )
    return (
        cand.join(matched, ["consent_id", "candidate_trialno", "patno"], "left")
        .select(
            "consent_id",
            "trialno",
            "candidate_trialno",
            "patno",
            F.coalesce("__m", F.lit(False)).alias("initials_match"),
        )
    )


MALFORMED_IDENTIFIERS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS n FROM {table}
WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '{pattern.strip('^$')}') GROUP BY {column}"""
    for table, column, pattern in [
        ("consent_manifest", "trialno", TRIALNO_PATTERN),
        ("consent_manifest", "patientid", PATIENTID_PATTERN),
        ("trialno_links", "trialno", TRIALNO_PATTERN),
        ("sequencing_manifest", "patientid", PATIENTID_PATTERN),
        ("sequencing_manifest", "sample_well", PLATEKEY_PATTERN),
        ("biobank_rows", "trialno", TRIALNO_PATTERN),
        ("biobank_rows", "patientid", PATIENTID_PATTERN),
    ]
)

AMBIGUOUS_LINK_ROWS_SQL = """
SELECT study, 'patno' AS key_kind, CAST(patno AS VARCHAR) AS key_value, count(DISTINCT trialno) AS n_distinct,
       count(*) AS n_rows
FROM trialno_links GROUP BY study, patno HAVING count(DISTINCT trialno) >= 2
UNION ALL
SELECT study, 'trialno', trialno, count(DISTINCT patno), count(*)
FROM trialno_links GROUP BY study, trialno HAVING count(DISTINCT patno) >= 2
"""

BIOBANK_MANIFEST_BUILD_SQL = """
SELECT replace(patientid, ' (CLL210)', '') AS patientid, replace(trialno, '/', '-') AS trialno, origin FROM biobank_rows
"""

BIOBANK_ID_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT patientid, trialno FROM ({BIOBANK_MANIFEST_BUILD_SQL})
           WHERE patientid IS NOT NULL AND trialno IS NOT NULL)
SELECT 'patientid' AS id_kind, patientid AS id_value, count(*) AS n_counterparts,
       string_agg(trialno, ',' ORDER BY trialno) AS counterparts
FROM p GROUP BY patientid HAVING count(*) >= 2
UNION ALL
SELECT 'trialno', trialno, count(*), string_agg(patientid, ',' ORDER BY patientid)
FROM p GROUP BY trialno HAVING count(*) >= 2
"""

MID_MONTH_DATE_ERRORS_SQL = " UNION ALL ".join(
    f"""SELECT study, '{c}' AS column_name, {c} AS value, count(*) AS n FROM treat_cycles
WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '(0?[1-9]|1[0-2])/[0-9]{{4}}') GROUP BY study, {c}"""
    for c in TREAT_MONTH_COLUMNS.values()
)

TRIALNO_REPAIR_CANDIDATES_SQL = """
WITH u AS (
  SELECT c.* FROM consent_manifest c WHERE c.trialno IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM trialno_links l WHERE l.study = c.trial AND l.trialno = c.trialno)),
pu AS (SELECT consent_id, trial, trialno, patientid,
         CAST(regexp_extract(trim(trialno), '^([0-9]+)[-/]([0-9]+)$', 1) AS DECIMAL(38,0)) AS a,
         CAST(regexp_extract(trim(trialno), '^([0-9]+)[-/]([0-9]+)$', 2) AS DECIMAL(38,0)) AS b
       FROM u WHERE regexp_full_match(trim(trialno), '([0-9]+)[-/]([0-9]+)')),
pl AS (SELECT study, trialno, patno,
         CAST(regexp_extract(trim(trialno), '^([0-9]+)[-/]([0-9]+)$', 1) AS DECIMAL(38,0)) AS a,
         CAST(regexp_extract(trim(trialno), '^([0-9]+)[-/]([0-9]+)$', 2) AS DECIMAL(38,0)) AS b
       FROM trialno_links WHERE regexp_full_match(trim(trialno), '([0-9]+)[-/]([0-9]+)'))
SELECT DISTINCT pu.consent_id, pu.trialno, pl.trialno AS candidate_trialno, pl.patno,
  EXISTS (SELECT 1 FROM rand_forms r WHERE r.study = pu.trial AND r.patno = pl.patno
          AND upper(r.initf03) = upper(left(pu.patientid, 1) || right(pu.patientid, 1))) AS initials_match
FROM pu JOIN pl ON pl.study = pu.trial AND pl.a = pu.a AND pl.b = pu.b
"""
