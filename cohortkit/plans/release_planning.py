"""Questions asked before a release: what an appending release changes, how long to wait for late
consent edits, and how many participants would stand alone in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import is_eligible
from cohortkit.operators.cohort import cohort_participants
from cohortkit.operators.forms import filled_forms, form_fields
from cohortkit.operators.versions import CONTENT, edit_versions, manifest_versions
from cohortkit.plans.consent_history import CHANGE_FROM, CHANGE_TO
from cohortkit.sources.tables import Tables

STUDIES = ("Admire", "Arctic", "CLLClear")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def cohort_membership_changes(t: Tables, t1, t2, studies=STUDIES) -> DataFrame:
    """``study, patno, change`` of participants who are in the cohort at one of two times only:
    ``add`` if only at ``t2``, ``withdraw`` if only at ``t1``.

    The state at both times comes from one aggregation over the versions of each consent entry.
    """
    versions = manifest_versions(t.consent_manifest).unionByName(edit_versions(t.consent_edits))
    version = F.struct("time", "from_edit", "op", *CONTENT)
    states = versions.groupBy("consent_id").agg(
        *[F.max(F.when(F.col("time") <= F.lit(at).cast("timestamp"), version)).alias(name) for name, at in (("v1", t1), ("v2", t2))]
    )

    def trialno_of(state: str):
        fields = [F.col(f"{state}.{c}") for c in ("valid_consent", "patient_deceased", "outstanding_consent_query")]
        return (F.col(f"{state}.op") != "delete") & is_eligible(*fields)

    entries = F.array(
        *[
            F.when(trialno_of(state), F.struct(F.col(f"{state}.trial").alias("study"), F.col(f"{state}.trialno").alias("trialno"), F.lit(state == "v2").alias("later")))
            for state in ("v1", "v2")
        ]
    )
    eligible = states.select(F.inline(F.array_compact(entries))).where(F.col("study").isin(list(studies)) & F.col("trialno").isNotNull())
    before, after = F.bool_or(~F.col("later")).alias("before"), F.bool_or("later").alias("after")
    trialnos = eligible.groupBy("study", "trialno").agg(before, after)
    members = t.trialno_links.join(trialnos, ["study", "trialno"]).groupBy("study", "patno").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    return members.where("before <> after").select("study", "patno", F.when(F.col("after"), "add").otherwise("withdraw").alias("change"))


def participant_rows(t: Tables) -> DataFrame:
    """``study, patno, table_name, n_rows`` over the link table and all clinical tables and forms.

    Counted before any join, so a participant with very many rows reaches it as one row a table.
    """
    forms = t.clinical_forms
    rows = filled_forms(forms, ["study", "patno"], {form: F.lit(1) for form in form_fields(forms)}).drop("value")
    for name in ("trialno_links", "rand_forms", "treat_cycles"):
        rows = rows.unionByName(getattr(t, name).select("study", "patno", F.lit(name).alias("table_name")))
    return rows.groupBy("study", "patno", "table_name").agg(F.count("*").alias("n_rows"))


def appending_release_delta(spark: SparkSession, data_dir: str, t1=CHANGE_FROM, t2=CHANGE_TO) -> DataFrame:
    """Rows that a release at ``t2`` adds to one made at ``t1``, or must withdraw from it, for each
    participant and table."""
    t = Tables(spark, data_dir)
    changed = participant_rows(t).join(cohort_membership_changes(t, t1, t2), ["study", "patno"])
    return changed.select("study", "table_name", "patno", "change", "n_rows")


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """``lateness, n``: microseconds by which edits arrive later than the latest edit seen before
    them, and how many do. 0 for edits that are not late, and for the first ones.

    The running maximum over all arrivals is taken in two steps: over the maxima of all hours, and
    then within each hour, so that no task holds more than the arrival times of one hour.
    """
    edits = arrivals.select(F.unix_micros("arrived_at").alias("arrived"), F.unix_micros("edited_at").alias("edited"))
    edits = edits.groupBy("arrived", "edited").agg(F.count("*").alias("n"))
    times = edits.groupBy("arrived").agg(F.max("edited").alias("latest")).withColumn("hour", F.expr(f"arrived div {MICROS_PER_HOUR}"))
    hours = times.groupBy("hour").agg(F.max("latest").alias("latest"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("latest").over(earlier(Window.orderBy("hour"))).alias("hours_before"))
    within = F.max("latest").over(earlier(Window.partitionBy("hour").orderBy("arrived")))
    seen = times.join(hours, "hour").select("arrived", F.greatest("hours_before", within).alias("seen"))
    return edits.join(seen, "arrived").select(F.greatest(F.coalesce(F.col("seen") - F.col("edited"), F.lit(0)), F.lit(0)).alias("lateness"), "n")


def consent_edit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many consent edits are how many days late, and how many a job would lose that waits so long."""
    late = arrival_lateness(Tables(spark, data_dir).edit_arrivals)
    days = F.expr(f"(lateness + {MICROS_PER_DAY - 1}) div {MICROS_PER_DAY}")
    counts = late.groupBy(days.alias("lateness_days")).agg(F.sum("n").alias("n_edits"))
    later = Window.orderBy(F.desc("lateness_days")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("lateness_days", "n_edits", F.coalesce(F.sum("n_edits").over(later), F.lit(0)).alias("n_lost"))


def disclosure_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many groups of how many released participants share birth year, sex, ethnicity and site.
    Groups of size 1 are participants who could be recognised by these alone."""
    t = Tables(spark, data_dir)
    released = t.rand_forms.join(cohort_participants(t.trialno_links, t.consent_manifest, STUDIES), ["study", "patno"], "left_semi")
    profile = [F.year("dob").alias("birth_year"), "sexf03", "racef03", F.substring_index("trialnof03", "-", 1).alias("site")]
    people = released.select("study", "patno", *profile).distinct()
    groups = people.groupBy("study", "birth_year", "sexf03", "racef03", "site").agg(F.count("*").alias("group_size"))
    return groups.groupBy("study", "group_size").agg(F.count("*").alias("n_groups"))


# Reference statements (DuckDB dialect) stating what the queries above return -------------


def _cohort_at(time: str) -> str:
    return f"""
SELECT DISTINCT l.study, l.patno FROM trialno_links l JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY consent_id ORDER BY time DESC, from_edit DESC) AS rn FROM (
      SELECT consent_id, updated_at AS time, false AS from_edit, 'manifest' AS op, trial, trialno, valid_consent,
        patient_deceased, outstanding_consent_query FROM consent_manifest
      UNION ALL
      SELECT consent_id, edited_at, true, op, trial, trialno, valid_consent, patient_deceased, outstanding_consent_query FROM consent_edits)
    WHERE time <= TIMESTAMP '{time}')
  WHERE rn = 1 AND op <> 'delete' AND (valid_consent OR patient_deceased) AND NOT outstanding_consent_query) c
ON c.trial = l.study AND c.trialno = l.trialno WHERE l.study IN ('Admire', 'Arctic', 'CLLClear')
"""


_FORMS = (
    "medhist onmedcon doserec dosemod end3cycle endtrt m3posttrt m12postran m18postran m24postran anfup othtx12m othtx18m "
    "othtx24m othtxafu othtxdet seccan24m seccanafu progress othtxprogp death othtxdeath seccandeath secc24m seccd"
).split()

APPENDING_RELEASE_DELTA_SQL = f"""
WITH a AS ({_cohort_at('2018-01-01 00:00:00')}), b AS ({_cohort_at('2020-01-01 00:00:00')}),
changed AS (
  SELECT *, 'add' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
  UNION ALL SELECT *, 'withdraw' FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
held AS (
  SELECT study, patno, 'trialno_links' AS table_name FROM trialno_links
  UNION ALL SELECT study, patno, 'rand_forms' FROM rand_forms
  UNION ALL SELECT study, patno, 'treat_cycles' FROM treat_cycles
  {' '.join(f"UNION ALL SELECT study, patno, '{form}' FROM clinical_forms WHERE {form} IS NOT NULL" for form in _FORMS)})
SELECT study, table_name, patno, change, count(*) AS n_rows FROM held JOIN changed USING (study, patno) GROUP BY ALL
"""

CONSENT_EDIT_LATENESS_SQL = """
WITH late AS (
  SELECT greatest(0, coalesce(epoch_us(max(edited_at) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING
    AND INTERVAL 1 MICROSECOND PRECEDING)) - epoch_us(edited_at), 0)) AS us FROM edit_arrivals),
days AS (SELECT CAST((us + 86399999999) // 86400000000 AS BIGINT) AS lateness_days, count(*) AS n_edits FROM late GROUP BY 1)
SELECT lateness_days, n_edits, (SELECT coalesce(sum(n_edits), 0) FROM days d WHERE d.lateness_days > days.lateness_days) AS n_lost FROM days
"""

DISCLOSURE_RISK_PROFILE_SQL = """
SELECT study, group_size, count(*) AS n_groups FROM (
  SELECT study, count(DISTINCT patno) AS group_size FROM rand_forms r
  WHERE study IN ('Admire', 'Arctic', 'CLLClear') AND EXISTS (
    SELECT 1 FROM trialno_links l JOIN consent_manifest c ON c.trial = l.study AND c.trialno = l.trialno
    WHERE l.study = r.study AND l.patno = r.patno AND (c.valid_consent OR c.patient_deceased) AND NOT c.outstanding_consent_query)
  GROUP BY study, year(dob), sexf03, racef03, split_part(trialnof03, '-', 1))
GROUP BY study, group_size
"""
