"""A signed-off list of a dataset's rows: one root digest, and for each row a proof that it is in it.

Every row is a leaf. The leaves of a source, in the order of doc_id, are joined three by three into
a node until one node, the source's subroot, is left; the subroots are joined likewise into the
root. A proof holds the digests of the siblings on the way up, so one row can be checked against
the root without any other row.

Proofs are gathered by pointer jumping: each node begins with its own siblings and a pointer to its
parent. Joining the nodes with themselves on the pointer appends the segment of the node pointed at
and doubles the distance, so a tree of a billion leaves needs five joins for each leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
PROOF_TYPE = "array<struct<before: binary, after: binary>>"


def hash_text(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_hex(digest: Column) -> Column:
    """Digests are kept as bytes and hashed and shown as lowercase hex."""
    return F.lower(F.hex(digest))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values. Each is written with its length, so that no two rows with
    different values are written alike; null differs from an empty text."""
    spelled = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return hash_text(F.concat(*[F.coalesce(s, F.lit("-")) for s in spelled]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to; another than the manifest's
    means that the row or its proof was changed."""
    return F.aggregate(proof, leaf, lambda digest, step: hash_text(as_hex(F.concat(step.before, digest, step.after))))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's to the root's, left to right."""
    return hash_text(F.array_join(F.transform(proof, lambda step: as_hex(F.concat(step.before, step.after))), ""))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``tree_id``, ``place`` (from 0) and ``size`` within each value of ``tree``.

    Rows are sorted over the whole cluster, and each partition adds the counts of those before it,
    so a tree with most of the rows is numbered by many tasks. Trees are ordered by their ids.
    """
    # The row number parts rows that are equal in all else, so that many of them do not meet in one task.
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).orderBy(tree, *order, "row").drop("row")
    ordered = stage(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of", "part", "first", before.alias("before"), F.min("first").over(whole).alias("tree_id"), F.sum("n").over(whole).alias("size"))
    joined = ordered.join(stage(parts, "tree-parts"), F.col(tree).eqNullSafe(F.col("of")) & (part == F.col("part")))
    return joined.withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "of", "part", "first", "before")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees over ``leaves(place, digest, ..., tree_id, size)``, and their tops.

    Each level holds runs of up to three neighbours, ``tree_id, size, parent, run``. The tops are
    ``tree_id, digest`` of the node that is left of each tree.
    """
    widest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while not levels or widest > 1:
        widest = -(-widest // FAN_OUT) if levels else widest
        node = F.struct("place", *[c for c in nodes.columns if c not in ("place", "tree_id", "size")])
        runs = nodes.groupBy("tree_id", "size", F.expr(f"place div {FAN_OUT}").alias("parent"))
        levels.append(stage(runs.agg(F.array_sort(F.collect_list(node)).alias("run")), "tree-level"))
        joined = F.array_join(F.transform("run", lambda node: as_hex(node.digest)), "")
        size = F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size")
        nodes = levels[-1].where("size > 1").select(F.col("parent").alias("place"), hash_text(joined).alias("digest"), "tree_id", size)
    tops = [level.where("size = 1").select("tree_id", F.col("run")[0].digest.alias("top")) for level in levels]
    return levels, reduce(DataFrame.unionByName, tops)


def with_siblings(level: DataFrame) -> DataFrame:
    """The nodes of a level, each with its siblings as a ``proof`` of one step; a top has no steps."""

    def joined(nodes: Column) -> Column:
        return F.aggregate(nodes, F.lit(b""), lambda found, node: F.concat(found, node.digest))

    def step(node: Column, i: Column) -> Column:
        siblings = F.struct(joined(F.slice("run", F.lit(1), i)).alias("before"), joined(F.slice("run", i + 2, F.lit(FAN_OUT))).alias("after"))
        return F.struct(node.alias("node"), F.when(F.col("size") > 1, F.array(siblings)).otherwise(F.array().cast(PROOF_TYPE)).alias("proof"))

    return level.select("tree_id", F.explode(F.transform("run", step)).alias("n")).select("tree_id", "n.node.*", "n.proof")


def prove(levels: list[DataFrame]) -> DataFrame:
    """The leaves with their whole ``proof``, by pointer jumping.

    After each round a node's proof reaches twice as far, and only every other level is still
    pointed at, so each level takes part in one join as the one pointed at.
    """
    paths, distance = [with_siblings(level) for level in levels], 1
    while len(paths) > 1:
        jumped = []
        for i in range(0, len(paths), 2):
            path = paths[i]
            if i + 1 < len(paths):
                far = paths[i + 1].select("tree_id", F.col("place").alias("ancestor"), F.col("proof").alias("rest"))
                near = path.withColumn("ancestor", F.expr(f"place div {FAN_OUT**distance}"))
                rest = F.coalesce("rest", F.array().cast(PROOF_TYPE))
                path = near.join(far, ["tree_id", "ancestor"], "left").withColumn("proof", F.concat("proof", rest)).drop("ancestor", "rest")
                # What is pointed at next is written first: small tables are then known to be small.
                path = stage(path, "tree-paths") if i // 2 % 2 else path
            jumped.append(path)
        paths, distance = jumped, 2 * distance
    return paths[0]


def dataset_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, received`` for every row of ``docs``.

    Digests are bytes. ``proof`` lists the siblings ``before`` and ``after`` each node on the way
    from the leaf to the root. ``received`` may give the leaf digest of the row as it came back from
    elsewhere, to be checked with ``folded_root``.

    Null sources form one source, the first. Rows with equal or missing doc_ids are leaves of their
    own, in the order of their digests; null ids come first. Other columns are not read, whatever
    their names. An empty table has no rows and no root.
    """
    received = F.lit(None).cast("binary") if received is None else received
    leaf = leaf_digest(*[F.col(name) for name in FIELDS])
    leaves = docs.select(F.col("doc_id").cast("long"), "source", leaf.alias("digest"), received.alias("received"))
    levels, subroots = grow(numbered(stage(leaves, "leaves"), "source", "doc_id", "digest").drop("source"))
    sources = subroots.select(F.lit(0).alias("dataset"), F.col("tree_id").alias("source_id"), F.col("top").alias("digest"))
    upper_levels, root = grow(numbered(stage(sources, "subroots"), "dataset", "source_id").drop("dataset"))
    upper = prove(upper_levels).join(root, "tree_id")
    upper = stage(upper.select(F.col("source_id").alias("tree_id"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("rest")), "source-proofs")
    proof = F.concat("proof", "rest").alias("proof")
    return prove(levels).join(upper, "tree_id").select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof, "received")


def manifest_rows(manifest: DataFrame) -> DataFrame:
    """A manifest with digests as text, and whether each received row is still the one listed."""
    checked = manifest.withColumn("folded", folded_root(F.col("received"), F.col("proof")))
    return checked.select(
        "doc_id",
        *[as_hex(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")],
        as_hex(proof_digest(F.col("proof"))).alias("proof_sha256"),
        as_hex(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
