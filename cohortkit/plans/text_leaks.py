"""Names and health numbers that released free text still shows, though their own columns are withheld."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.profile import distinct_values
from cohortkit.plans.file_release import CLL210, RIALTO, FileStudyRelease
from cohortkit.session import materialize

IDENTIFYING_COLUMNS = ("CompBy", "INVName", "REGConsultant", "RandCheckedBy", "RandomisedBy", "NHSNo")

_LETTER = r"\p{L}\p{Nd}"
#: A run of letters and digits, or any other character but a space.
_PART = rf"[{_LETTER}]+|[^{_LETTER} ]"


def _even(text: Column) -> Column:
    """``text`` in lower case, with one space for each run of white space."""
    return F.lower(F.regexp_replace(text, r"(?U)\s+", " "))


def _parts(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_PART), F.lit(0)))


def values_in_texts(values: DataFrame, texts: DataFrame) -> DataFrame:
    """Each row of ``texts(text, ...)`` with each of ``values(value)`` that occurs in it as a whole.

    A value stands in a text where no letter or digit touches it; case and the kind of white space
    do not matter. The longest part of a value must be a part of the text too, so texts and values
    meet by an equal part, and only those that do are searched. Null and blank values never occur.
    """
    spark = texts.sparkSession
    texts = materialize(spark, texts.where("text is not null").withColumn("text_id", F.monotonically_increasing_id()), "searched-texts")
    sought = values.where("value is not null").distinct().withColumn("even", F.trim(_even(F.col("value"))))
    longest = F.array_max(F.transform(_parts(F.col("even")), lambda part: F.struct(F.length(part).alias("size"), part.alias("part"))))
    sought = sought.where("even <> ''").select("value", "even", longest["part"].alias("part"))
    # Only ids travel with the parts, however long their texts are.
    parts = texts.select("text_id", F.explode(_parts(_even(F.col("text")))).alias("part"))
    met = parts.join(sought, "part").select("text_id", "value", "even")
    quoted = F.replace(F.col("even"), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    whole = F.concat(F.lit(rf"(?<![{_LETTER}])\Q"), quoted, F.lit(rf"\E(?![{_LETTER}])"))
    return texts.join(met, "text_id").where(F.rlike(_even(F.col("text")), whole)).drop("text_id", "even")


def released_text_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``study, table_name, column_name, value, n_rows``: identifying values of either file-backed
    study in the released tables of both; no rows if the releases are clean."""
    values, texts = [], []
    for study in (RIALTO, CLL210):
        release = FileStudyRelease(spark, data_dir, study)
        held = release.landed.fields().where(F.col("column_name").isin(*IDENTIFYING_COLUMNS))
        values.append(held.select(F.regexp_replace("value", r"(?U)^\s+|\s+$", "").alias("value")))
        for name, table in release.release_tables().items():
            if name != "genomes":
                written = table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in table.columns])
                texts.append(distinct_values(written, name, written.columns).withColumn("study", F.lit(study.name)))
    found = values_in_texts(reduce(DataFrame.unionByName, values), reduce(DataFrame.unionByName, texts).withColumnRenamed("value", "text"))
    return found.groupBy("study", "table_name", "column_name", "value").agg(F.sum("n_rows").alias("n_rows"))
