"""The manifest against trees built in plain Python, on made-up rows with odd ones among them."""

from hashlib import sha256

from pyspark.sql import functions as F

from cohortkit.llm.merkle_manifest import dataset_manifest, folded_root, manifest_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree_over(nodes):
    """The top of a tree and each leaf's siblings, level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    proofs[leaf] += [nodes[other] for other in run if other != at]
        groups = [[leaf for at in run for leaf in groups[at]] for run in runs]
        nodes = [digest(*[nodes[at] for at in run]) for run in runs]
    return nodes[0], proofs


def expected_rows(rows):
    """``doc_id, leaf, subroot, root, proof_sha256`` of every row, sorted."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf_of(r)), r[0]) for r in rows if r[1] == source)
        trees.append((leaves, *tree_over([key[2] for key, _ in leaves])))
    root, upper = tree_over([top for _, top, _ in trees])
    return sorted(
        (str(doc_id), key[2], top, root, digest(*proof, *above))
        for (leaves, top, proofs), above in zip(trees, upper, strict=True)
        for (key, doc_id), proof in zip(leaves, proofs, strict=True)
    )


def made_up_rows():
    sizes = {"b": 31, None: 10, "": 4, "a": 3, "é": 1, "z": 82}
    rows = [(100 * n - i, source, "en", None if i == 2 else i, f"line {i}\nend" * (i % 4)) for source, n in sizes.items() for i in range(n)]
    rows += [(7, "a", None, 1, None), (7, "a", None, 1, None), (7, "a", None, 1, ""), (None, "a", "en", 2, "x" * 200_000)]
    return [(*r, 5, "clash") for r in rows]


def test_manifest_equals_trees_in_python(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest_rows(dataset_manifest(docs)).select("doc_id", "leaf", "subroot", "root", "proof_sha256").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected_rows(rows)


def test_one_row_and_no_row(spark):
    one = [(1, "a", "en", 1, "x", 5, "clash")]
    (row,) = manifest_rows(dataset_manifest(spark.createDataFrame(one, SCHEMA))).collect()
    assert row.leaf == row.subroot == row.root == leaf_of(one[0]) and row.proof_sha256 == digest()
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_rows_do_not_verify(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    manifest = dataset_manifest(docs)
    folded = manifest.select("root", folded_root(F.col("leaf"), F.col("proof")).alias("own"), folded_root(F.col("root"), F.col("proof")).alias("other"))
    assert folded.where("own <> root or other = root or own is null").count() == 0
