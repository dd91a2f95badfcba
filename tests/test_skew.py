"""A hot key holding a third of the rows: the cohort semi join stays exact, and adaptive
execution splits the hot partition instead of giving it to one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.cohort import filter_to_cohort


def test_hot_key_is_split_and_result_exact(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    old = {k: spark.conf.get(k) for k in keys}
    try:
        # Small thresholds so that local test data behaves like a large skewed shuffle.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        n = 30_000
        rows = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10).alias("patno"),
            F.col("id").alias("row"),
        )
        cohort = spark.range(0, n + 20, 2).select(F.col("id").alias("patno")).union(spark.createDataFrame([(1,)], "patno long"))
        kept = filter_to_cohort(rows, cohort, "patno")
        got = kept.collect()
        assert len(got) == n // 3 + sum(1 for i in range(n) if i % 3 and (i + 10) % 2 == 0)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan or "SortMergeJoin(skew=true)" in plan, plan
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
