"""Connected components of long chains."""

import random

from cohortkit.operators.components import connected_components


def test_shuffled_chain_is_one_cluster(spark):
    names = [f"n{i:04d}" for i in range(1200)]
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    found = connected_components(spark, edges)
    assert found.count() == 1200
    assert [r.cluster for r in found.select("cluster").distinct().collect()] == ["n0000"]
