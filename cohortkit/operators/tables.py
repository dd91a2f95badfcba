"""Small table-set operators used when assembling a study's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position, for a source whose header is wrong."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def keep_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns that the table has, in the listed order."""
    return df.select(*[f"`{c}`" for c in columns if c in df.columns])


def stack_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a table are NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def run_table_queries(spark: SparkSession, sources: Mapping[str, DataFrame], queries: Mapping[str, str]) -> dict[str, DataFrame]:
    """Run one Spark SQL statement per release table over the source tables registered as
    temporary views; each result is named after its statement."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    return {name: spark.sql(sql) for name, sql in queries.items()}
