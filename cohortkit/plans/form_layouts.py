"""Release of all clinical forms of a study, each in its own layout.

A study's layouts are derived from the fields that the forms are stored with and a few rules: which
forms and fields are left out, which are months, which are blanked because they hold names or free
text, and which have another name in the release. A new field or form therefore needs no code, and
studies differ only in their rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import mid_month_date, valid_month_text
from cohortkit.operators.checks import violations
from cohortkit.operators.cohort import filter_to_cohort
from cohortkit.operators.forms import filled_forms, form_fields
from cohortkit.plans.database_release import cohort_patnos, release_folder
from cohortkit.plans.studies import ADMIRE, ARCTIC, DatabaseStudy
from cohortkit.session import fresh_work_dir
from cohortkit.sinks.publish import publish_tables, raise_on_violations, refuse_existing
from cohortkit.sources.tables import Tables

MONTH_FIELD = re.compile(r"date.*(n|new)\Z")
#: Names of fields with free text: what "other" stands for, or the name of another trial.
FREE_TEXT_FIELD = re.compile(r"(name|reas|caus|route|trt|hmds)oth|othtype|trialname")
FREE_TEXT_BUT_RELEASED = {"trialnameafu", "othtxnameothd"}
BLANK_FIELDS = {"diagdate", "medcond", "mctrtstop", "livassesdate18m", "trialafu", "othtxnamed"}


@dataclass(frozen=True)
class FormRules:
    study: DatabaseStudy
    forms_left_out: frozenset[str]
    fields_left_out: frozenset[str]
    months: frozenset[str] = frozenset()
    blank: frozenset[str] = frozenset()
    #: Released names that do not follow from the stored ones.
    names: Mapping[str, str] = field(default_factory=dict)

    def is_blank(self, name: str) -> bool:
        free_text = FREE_TEXT_FIELD.search(name) and name not in FREE_TEXT_BUT_RELEASED
        return name in BLANK_FIELDS | self.blank or bool(free_text)

    def is_month(self, name: str) -> bool:
        return name in self.months or bool(MONTH_FIELD.search(name))

    def released_name(self, name: str) -> str:
        month_ending = MONTH_FIELD.search(name)
        return self.names.get(name) or (name[: month_ending.start(1)] if month_ending else name)

    def layouts(self, forms: DataFrame) -> dict[str, list[str]]:
        """The stored fields of each released form, in released order."""
        return {
            form: [name for name in fields if name not in self.fields_left_out]
            for form, fields in form_fields(forms).items()
            if form not in self.forms_left_out
        }


ADMIRE_FORMS = FormRules(
    ADMIRE,
    forms_left_out=frozenset({"secc24m", "seccd"}),
    fields_left_out=frozenset({"diagnewdate"}),
    names={"seccdiagdatedn": "seccdiagdate", "othtxreas24m": "trial24m"},
)
ARCTIC_FORMS = FormRules(
    ARCTIC,
    forms_left_out=frozenset({"othtx12m", "othtx18m", "othtx24m", "othtxdet", "seccan24m", "seccanafu", "seccandeath"}),
    fields_left_out=frozenset({"diagdate"}),
    months=frozenset({"diagnewdate"}),
    blank=frozenset({"lympassessdaten"}),
    names={
        "diagnewdate": "diagdate",
        "lympassessdaten": "lympassessdateb",
        "physlympassess": "physlympassessb",
        "ingnod512m": "ingnodsize12m",
    },
)


def study_form_values(t: Tables, rules: FormRules) -> DataFrame:
    """``patno, table_name, value``: every filled-in form of the study, for all participants.

    ``value`` holds the released ``fields`` as stored texts, blanked ones as NULL, and which of
    them are ``months``.
    """
    forms = t.clinical_forms.where(F.col("study") == rules.study.link_study)

    def values(form: str, fields: list[str]) -> Column:
        # One text for each form: hundreds of separate column objects take longer to make than to run.
        texts = ", ".join("NULL" if rules.is_blank(name) else f"string(`{form}`.`{name}`)" for name in fields)
        months = ", ".join(str(rules.is_month(name)).lower() for name in fields)
        return F.expr(f"named_struct('fields', CAST(array({texts}) AS array<string>), 'months', array({months}))")

    return filled_forms(forms, ["patno"], {form: values(form, fields) for form, fields in rules.layouts(forms).items()})


def released_forms(t: Tables, rules: FormRules) -> DataFrame:
    """``table_name, patno, value`` of the consented participants, months as mid-month dates."""
    kept = filter_to_cohort(study_form_values(t, rules), cohort_patnos(t, rules.study).select("patno"), "patno")
    dated = F.zip_with("value.fields", "value.months", lambda v, month: F.when(month, mid_month_date(v).cast("string")).otherwise(v))
    return kept.select("table_name", "patno", dated.alias("value"))


def form_violations(t: Tables, rules: FormRules) -> DataFrame:
    """Month texts of any participant that name no month, and released values that a line of text
    cannot carry. Both are found in one pass over the forms."""
    layouts = rules.layouts(t.clinical_forms)
    released = cohort_patnos(t, rules.study).select("patno").distinct().withColumn("released", F.lit(True))
    rows = study_form_values(t, rules).join(released, "patno", "left")

    def check(value: Column, month: Column) -> Column:
        broken = F.col("released") & value.rlike("[\t\n\r]")
        return F.when(month & ~valid_month_text(value), "invalid_month_text").when(broken, "tab_or_newline")

    checked = rows.select("table_name", "value.fields", F.zip_with("value.fields", "value.months", check).alias("checks"))
    failed = checked.where(F.exists("checks", F.isnotnull)).select("table_name", "fields", F.posexplode("checks").alias("at", "check"))
    counted = (
        failed.where("check is not null")
        .groupBy("check", "table_name", "at", F.get("fields", F.col("at")).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    names = ", ".join(f"'{form}', array({', '.join(map(repr, fields))})" for form, fields in layouts.items())
    column = F.get(F.element_at(F.expr(f"map({names})"), F.col("table_name")), F.col("at"))
    return violations(counted, rules.study.name, F.col("check"), F.col("table_name"), column, F.col("value"), F.col("n"))


def release_forms(t: Tables, rules: FormRules, release_dir: str) -> DataFrame:
    """Check and write all forms of a study under ``release_dir``; ``table_name, patno, line`` of what was written.

    A line holds the patno and the form's values, separated by tabs, NULL as empty text.
    """
    spark = t.spark
    refuse_existing(spark, release_dir)
    work_dir = fresh_work_dir(spark, f"forms-{rules.study.name}")
    raise_on_violations(spark, rules.study.name, form_violations(t, rules), work_dir)
    released_forms(t, rules).write.partitionBy("table_name").parquet(f"{work_dir}/forms")
    layouts = rules.layouts(t.clinical_forms)
    written = spark.read.schema("patno bigint, value array<string>, table_name string").parquet(f"{work_dir}/forms")
    tables = {
        form: written.where(F.col("table_name") == form).selectExpr("patno", *[f"value[{i}] AS `{rules.released_name(name)}`" for i, name in enumerate(fields)])
        for form, fields in layouts.items()
    }
    publish_tables(spark, tables, release_dir)
    return written.select("table_name", "patno", F.concat_ws("\t", "patno", F.array_join("value", "\t", "")).alias("line"))


def admire_table_layouts(spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None) -> DataFrame:
    return release_forms(Tables(spark, data_dir), ADMIRE_FORMS, release_folder(spark, root, release_date))


def arctic_table_layouts(spark: SparkSession, data_dir: str, root: str | None = None, release_date: str | None = None) -> DataFrame:
    return release_forms(Tables(spark, data_dir), ARCTIC_FORMS, release_folder(spark, root, release_date))
