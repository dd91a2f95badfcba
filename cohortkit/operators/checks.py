"""Release checks. Each returns a DataFrame of violations in one shape, so a job unions all
its checks and evaluates them in a single action; an empty result means the release may be
written.

Violation shape: ``study, check, table_name, column_name, value, n``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import valid_month_text

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("study", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def violations(df: DataFrame, study: str, check: str | Column, table_name=None, column_name=None, value=None, n=None) -> DataFrame:
    def lit_or(c, default_type="string"):
        if c is None:
            return F.lit(None).cast(default_type)
        if isinstance(c, str):
            return F.lit(c)
        return c

    return df.select(
        F.lit(study).alias("study"),
        lit_or(check).alias("check"),
        lit_or(table_name).cast("string").alias("table_name"),
        lit_or(column_name).cast("string").alias("column_name"),
        lit_or(value).cast("string").alias("value"),
        lit_or(n, "bigint").cast("bigint").alias("n"),
    )


def repeated_values(keys: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` occurring more than once, with their count (a partial-then-final
    aggregate, so a hot value is pre-counted on every mapper before the shuffle)."""
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def null_key_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per table, the number of rows with a NULL ``key`` (only tables with a violation)."""
    parts = [
        df.agg(F.count_if(F.col(key).isNull()).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def month_text_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for month texts the mid-month date rule rejects.

    The wide table is unpivoted to (column, value) so one aggregation covers all columns.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return (
        long.where(~valid_month_text(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tab_newline_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, n)``: values holding a tab, line feed or carriage return,
    which an unquoted text release cannot carry. One aggregate pass per table."""

    def breaks(c: Column) -> Column:
        return c.contains("\t") | c.contains("\n") | c.contains("\r")

    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        counts = df.agg(
            *[F.count_if(breaks(F.col(f"`{c}`"))).alias(c) for c in text_cols]
        )
        long = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n")) for c in text_cols])
            ).alias("kv")
        ).select(F.lit(name).alias("table_name"), "kv.column_name", "kv.n")
        parts.append(long.where(F.col("n") > 0))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
