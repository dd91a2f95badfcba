"""Verification of a written text release against the computed tables.

One scan of the written text gives, per table, the physical line count and the fewest and
most fields on any line. Lines are grouped by the table folder taken from the file path,
so the scan is a single distributed aggregation whatever the number of tables or files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def written_dimensions(spark: SparkSession, release_dir: str, sep: str = "\t") -> DataFrame:
    """``table_name, written_rows, n_files, min_fields, max_fields`` of a written release.

    ``written_rows`` is physical lines minus one header line per part file.
    """
    text = spark.read.text(f"{release_dir.rstrip('/')}/*/part-*")
    path = F.col("_metadata.file_path")
    lines = text.select(
        F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1).alias("table_name"),
        path.alias("file_path"),
        (F.size(F.split(F.col("value"), sep, -1))).alias("n_fields"),
    )
    return lines.groupBy("table_name").agg(
        (F.count(F.lit(1)) - F.count_distinct("file_path")).alias("written_rows"),
        F.count_distinct("file_path").alias("n_files"),
        F.min("n_fields").cast("int").alias("min_fields"),
        F.max("n_fields").cast("int").alias("max_fields"),
    )


def expected_dimensions(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, expected_rows, expected_cols`` of computed tables (one count each)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("expected_rows")).select(
            F.lit(name).alias("table_name"), "expected_rows", F.lit(len(df.columns)).alias("expected_cols")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_check(spark: SparkSession, tables: Mapping[str, DataFrame], release_dir: str) -> DataFrame:
    """Expected against written dimensions per table; ``matches`` is the verdict."""
    written = written_dimensions(spark, release_dir)
    expected = expected_dimensions(spark, tables)
    joined = expected.join(written, "table_name", "full")
    return joined.select(
        "table_name",
        F.col("expected_rows").cast("bigint"),
        F.col("expected_cols").cast("int"),
        F.col("written_rows").cast("bigint"),
        "min_fields",
        "max_fields",
        F.coalesce(
            (F.col("written_rows") == F.col("expected_rows"))
            & (F.col("min_fields") == F.col("expected_cols"))
            & (F.col("max_fields") == F.col("expected_cols")),
            F.lit(False),
        ).alias("matches"),
    )


def assert_export_matches(check: list[Row]) -> None:
    """Fail when any table's written dimensions, as ``export_check`` gives them, differ from the computed ones."""
    bad = [r for r in check if not r.matches]
    if bad:
        raise RuntimeError(f"written release differs from computed tables: {[r.asDict() for r in bad]}")
