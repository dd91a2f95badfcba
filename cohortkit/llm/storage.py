"""Staging tables between the steps of one operator."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import fresh_work_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from a table all executors share: a lost executor re-reads it, and
    the shuffles that made it are no longer needed. Spark deletes a shuffle's files only once
    the JVM has collected its plan, so that is asked for here; otherwise the disk would hold
    the shuffles of all steps at once.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    schema = df.schema
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
