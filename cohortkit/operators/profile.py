"""Table profiles: dimensions, missing values and approximate distinct counts.

The fields of all tables are aggregated together, by table and column, so one pass over the data
serves any number of tables of any width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def field_profile(fields: DataFrame, **measures: Column) -> DataFrame:
    """``table_name, column_name, n_rows, n_missing`` and the given measures of ``value``, for every
    column of ``fields`` (see ``LandedFiles.fields``), also of tables without rows."""
    counted = fields.groupBy("table_name", "column_name").agg(F.count("value").alias("n_filled"), *[m.alias(name) for name, m in measures.items()])
    # A window holds one row for each column of a table.
    n_rows = F.max(F.when(F.col("column_name").isNull(), F.col("n_filled"))).over(Window.partitionBy("table_name"))
    rows = counted.withColumn("n_rows", n_rows).where("column_name is not null")
    return rows.select("table_name", "column_name", "n_rows", (F.col("n_rows") - F.col("n_filled")).alias("n_missing"), *measures)


def missingness_profile(fields: DataFrame) -> DataFrame:
    """``table_name, column_name, n_missing, n_rows`` for every column of every table."""
    return field_profile(fields).select("table_name", "column_name", "n_missing", "n_rows")


def table_dimensions(fields: DataFrame) -> DataFrame:
    """``table_name, n_rows, n_cols``."""
    return profiled_dimensions(field_profile(fields))


def profiled_dimensions(profile: DataFrame) -> DataFrame:
    """``table_name, n_rows, n_cols`` from a profile with a row for each column of a table."""
    return profile.groupBy("table_name").agg(F.max("n_rows").alias("n_rows"), F.count("*").cast("int").alias("n_cols"))


def approx_distinct_profile(fields: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``table_name, column_name, n_rows, n_null, n_distinct_approx``.

    One HyperLogLog++ sketch serves every column: the sketch of a column has a fixed size of a few
    kilobytes, and partial ones are merged across partitions. With a relative standard deviation
    of 1% the 5% error bound is five deviations wide.
    """
    profile = field_profile(fields, n_distinct_approx=F.approx_count_distinct("value", rsd).cast("double"))
    return profile.select("table_name", "column_name", "n_rows", F.col("n_missing").alias("n_null"), "n_distinct_approx")


def distinct_values(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """``table_name, column_name, value, n_rows``: each non-NULL value of the given columns
    with the number of rows holding it (map-side partial counts before the shuffle)."""
    if not columns:
        return None
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).alias("value")) for c in columns])).alias("kv")
    ).select("kv.column_name", "kv.value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "n_rows")
    )
