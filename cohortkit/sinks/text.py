"""Delimited text output: release tables and audit files.

Release tables are tab-separated with a header, no quoting and NULL as empty text. Because
nothing is quoted, a value holding a tab or a line break would corrupt the file; release jobs
therefore reject such values before writing (see ``operators.checks.tab_newline_violations``).
Booleans are written TRUE/FALSE and doubles without exponents, as downstream tools expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Only very large and very small numbers have an exponent to spell out.
        text = c.cast("string")
        plain = F.when(text.contains("E"), F.format_string("%.340f", c)).otherwise(text)
        return F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column rendered as the text the release files carry."""

    def text(f: T.StructField) -> Column | str:
        name = f"`{f.name}`"
        return name if isinstance(f.dataType, T.StringType) else _as_text(F.col(name), f.dataType).alias(f.name)

    return df.select([text(f) for f in df.schema.fields])


def write_release_tsv(df: DataFrame, path: str, mode: str = "errorifexists", order_by: list[str] | None = None) -> None:
    """Tab-separated text with a header line per part file, no quoting, NULL as empty.

    Row order is unspecified unless ``order_by`` is given, which adds a global sort (a range
    shuffle) before the write."""
    # Sorted before the conversion to text, so that numbers sort as numbers.
    text = as_text_columns(df.orderBy(*order_by) if order_by else df)
    (
        text
        .write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_audit_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Audit files for people, not loaders: all text quoted, NULL written as a bare NA, so that
    the text NA and a missing value differ."""
    quoted = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    text = as_text_columns(df)

    def spelled(name: str):
        value = F.col(f"`{name}`")
        marked = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')) if name in quoted else value
        return F.coalesce(marked, F.lit("NA")).alias(name)

    (
        text.select(*map(spelled, text.columns))
        .write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .csv(path)
    )


def read_release_tsv(spark, path: str) -> DataFrame:
    """Read a released table back: header, tab-separated, quoting off, empty as NULL."""
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("inferSchema", False)
        .csv(path)
    )
