"""Study extracts from the clinical database.

``read_jdbc_table`` reads one table in parallel: the key range is split into
``num_partitions`` strides and each task reads one stride, so no single connection carries
the whole table. Bounds come from one ``MIN``/``MAX`` query when not given. Filters on the
returned DataFrame are pushed into the database's WHERE clause by Spark.

``extract_study`` copies a study's source tables into a typed Parquet snapshot, clustered
by the clinical key so later cohort semi joins read sorted, prunable row groups. Each file has
a bounded number of rows, and a participant with more of them spans several files. The source
is any function from table name to DataFrame: a JDBC reader on the database, or the landed
Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import fresh_work_dir
from cohortkit.sources.tables import SCHEMAS, read_table

STUDY_TABLES = ("trialno_links", "rand_forms", "treat_cycles")

#: Rows of an extract that one task sorts and writes, about.
FILE_ROWS = 500_000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """A database table read by ``num_partitions`` parallel range queries on an integer key."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=properties
        ).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def clustered(rows: DataFrame, key: str, file_rows: int) -> DataFrame:
    """``rows`` in ranges of ``key`` of about ``file_rows`` rows each, sorted by it. Rows of one key
    are told apart by their other values, so a key that has many is dealt to several ranges."""
    n_ranges = -(-rows.count() // file_rows)
    return rows.repartitionByRange(max(n_ranges, 1), F.col(key), F.xxhash64(*rows.columns)).sortWithinPartitions(key)


def extract_study(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    study: str,
    out_dir: str,
    tables: Sequence[str] = STUDY_TABLES,
    key: str = "patno",
    file_rows: int = FILE_ROWS,
) -> DataFrame:
    """Write each table's rows of ``study`` with its declared schema, range-partitioned and
    sorted by ``key``; return ``table_name, n_rows, n_cols, schema`` read from the extract."""
    parts = []
    for name in tables:
        schema = SCHEMAS[name]
        df = source(name).where(F.col("study") == study)
        typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        clustered(typed, key, file_rows).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(written.columns)).alias("n_cols"),
                F.lit(written.schema.simpleString()).alias("schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def study_schema_extract(spark: SparkSession, data_dir: str, study: str = "Admire", out_dir: str | None = None) -> DataFrame:
    """Extract one study's source tables from landed Parquet tables (the same job runs on a
    database through ``read_jdbc_table``)."""
    out_dir = out_dir or fresh_work_dir(spark, f"extract-{study}")
    return extract_study(spark, lambda name: read_table(spark, data_dir, name), study, out_dir)
