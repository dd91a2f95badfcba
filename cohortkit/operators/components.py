"""Connected components of an edge list, by iterated minimum-label propagation.

Every node starts labelled with itself; each round, a node takes the smallest label among
itself and its neighbours (a join of edges to labels, then a ``min`` aggregation that Spark
combines on every mapper, so a very high-degree node is reduced before the shuffle), and
offers it to the node it was labelled with before, so that a whole group moves when one of its
members finds a smaller label. Each node then adopts its label's own label (a shortcut that
halves long chains). Rounds repeat until no label changes; a chain of 50,000 nodes takes 16.

Each round's labels are written once as a table in the shared work folder and read back:
this cuts the lineage (a lost executor recomputes at most one round) without computing a
round twice, and the written ``changed`` flag answers the convergence test with a cheap scan.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import fresh_work_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, cluster`` for every node of ``edges(src, dst)``; cluster is the smallest node
    label (byte order) of the node's component."""
    work = fresh_work_dir(spark, "components")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both.where(F.col("src") != F.col("dst")).distinct().write.parquet(f"{work}/edges")
    both = spark.read.parquet(f"{work}/edges")
    # Start from the smallest neighbour (or self), which is round one for free.
    first = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
    first.select("node", F.least("node", "m").alias("cluster")).write.parquet(f"{work}/round-0")
    labels = spark.read.parquet(f"{work}/round-0")
    for n in count(1):
        offers = both.join(labels.select(F.col("node").alias("src"), F.col("cluster").alias("offer")), "src")
        best = offers.groupBy(F.col("dst").alias("node")).agg(F.min("offer").alias("offer"))
        moved = labels.join(best, "node").where("offer < cluster")
        # The smaller label goes to the node itself and to the node it was labelled with.
        wanted = moved.select(F.explode(F.array("node", "cluster")).alias("node"), "offer").groupBy("node").agg(F.min("offer").alias("offer"))
        prop = labels.join(wanted, "node", "left").select(
            "node", F.col("cluster").alias("old"), F.least("cluster", F.coalesce("offer", "cluster")).alias("cluster")
        )
        parent = prop.select(F.col("node").alias("cluster"), F.col("cluster").alias("grand"))
        updated = prop.join(parent, "cluster", "left").select(
            "node", "old", F.least("cluster", F.coalesce("grand", "cluster")).alias("cluster")
        )
        updated.select("node", "cluster", (F.col("cluster") != F.col("old")).alias("changed")).write.parquet(f"{work}/round-{n}")
        written = spark.read.parquet(f"{work}/round-{n}")
        if written.where("changed").limit(1).count() == 0:
            return written.select("node", "cluster")
        labels = written.select("node", "cluster")
