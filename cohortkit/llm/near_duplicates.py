"""Groups of near-duplicate documents, by an inverted join on MinHash signature coordinates.

Two documents are linked if their sets of word shingles overlap by at least ``similarity``
(intersection over union). The share of equal coordinates in their signatures estimates that
overlap, so a pair must match in ``MATCHES`` of ``COORDINATES`` places; a linked pair misses that
with a probability below one in a million. The join goes from rare to frequent:

1. Documents with equal sets form a class, and only its smallest doc_id goes on.
2. Each document is posted under its rarest coordinate-value pairs. Two signatures that match
   often enough share one of the first ``COORDINATES - MATCHES + 1`` in any common order, so the
   frequent rest is skipped.
3. In each posting list all documents are compared with one leader, the one with the most
   frequent coordinates. That joins large groups without making all their pairs.
4. Documents that are still apart from their list's leader are compared with every member of
   the list outside their own group, so no link between groups is missed.
5. Lists of more than ``LONGEST_LIST`` documents mostly come from one common passage. For the
   documents in them the same join is made on their rarest shingles, which the passage has not.

Counts of equal coordinates sort out most candidates. A sketch of about one bit a shingle then
proves most others too different, so few full sets travel to confirm the links that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage
from cohortkit.llm.text_units import Sums, Texts, mixed, text_slices
from cohortkit.operators.components import connected_components

COORDINATES = 64
MATCHES = 33
#: At most so many coordinate-value pairs count as frequent and are sent to all tasks.
FREQUENT_VALUES = 200_000

LONGEST_LIST = 100

_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, ascending within each, and how many each text has.

    A shingle is ``width`` consecutive words with A-Z read as a-z; a text with fewer words has
    all of them as one shingle, and a text without words has none.
    """
    starts, ends, firsts = texts.words()
    sums = Sums(texts.word_hashes(starts, ends, lower=True))
    n_words = np.diff(firsts)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    ends_at = np.cumsum(counts)
    at = np.arange(int(counts.sum())) - np.repeat(ends_at - counts - firsts[:-1], counts)
    shingles = sums.stretch(at, np.repeat(np.minimum(n_words, width), counts))
    for a, b in zip((ends_at - counts).tolist(), ends_at.tolist(), strict=True):
        shingles[a:b].sort()
    text = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.bincount(text[new], minlength=len(counts))


def parity_sketches(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A bit field for each set: each shingle flips one bit. Longer sets have longer fields."""
    sizes = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64))
    ends = np.cumsum(sizes)
    places = (shingles & np.repeat(sizes - 1, counts).astype(np.uint64)).astype(np.int64) + np.repeat(ends - sizes, counts)
    data = np.packbits(np.bincount(places, minlength=int(sizes.sum())) & 1, bitorder="little").tobytes()
    return [data[a:b] for a, b in zip(((ends - sizes) // 8).tolist(), (ends // 8).tolist(), strict=True)]


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of two sets: each of them flips one bit."""
    short = min(len(a), len(b))
    parts = np.frombuffer(a + b, np.uint8).reshape(-1, short)
    return int(np.bitwise_count(np.bitwise_xor.reduce(parts, axis=0)).sum())


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                shingles, counts = shingle_sets(texts, width)
                some = counts > 0
                at = (np.cumsum(counts) - counts)[some]
                signature = np.zeros((len(counts), COORDINATES), np.uint32)
                digests = np.zeros((2, len(counts)), np.uint64)
                if len(at):
                    for k, factor in enumerate(_FACTORS):
                        signature[some, k] = np.minimum.reduceat(shingles * factor, at) >> np.uint64(32)
                    digests[0, some] = np.add.reduceat(mixed(shingles), at)
                    digests[1, some] = np.add.reduceat(mixed(shingles ^ _FACTORS[0]), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array(counts.astype(np.int32)),
                        *(pa.array(d.view(np.int64)) for d in digests),
                        pa.array([s.view(np.uint8).reshape(-1, 4).T.tobytes() for s in signature], pa.binary()),
                        pa.array(parity_sketches(shingles, counts), pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "sketch"],
                )

    return sign


def _values(signatures: pa.Array) -> np.ndarray:
    """A row for each signature, with one number for each coordinate and its value.

    Signatures hold the lowest bytes of all coordinates first, then the next ones.
    """
    planes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, 4, COORDINATES)
    values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32)[:, :, 0]
    return values.astype(np.int64) | np.arange(COORDINATES) << 32


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, counts = np.unique(_values(batch.column(0)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["value", "n"])


def _frequent(counted: DataFrame, n_values: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of ``counted(value, n)`` with the highest counts, ascending, and their counts; of
    ``n_values`` in all no more than ``FREQUENT_VALUES`` can be among them."""
    least = n_values // FREQUENT_VALUES
    totals = counted.groupBy("value").agg(F.sum("n").alias("n"))
    found = totals.where(F.col("n") > max(4, least)).orderBy("value").toArrow()
    return found.column("value").to_numpy(), found.column("n").to_numpy()


def _ranks(values: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of ``values``; 0 for those that are not frequent."""
    if not len(frequent):
        return np.zeros(values.shape, np.int64)
    at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
    return np.where(frequent[at] == values, counts[at], 0)


def _postings(frequent: np.ndarray, counts: np.ndarray):
    """Posts each document under its rarest values; ``weight`` counts its frequent ones."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values(batch.column(2))
            rank = _ranks(values, frequent, counts)
            order = (mixed(values.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) | np.minimum(rank, (1 << 31) - 1) << 32
            kept = COORDINATES - MATCHES + 1
            rarest = np.argpartition(order, kept - 1, axis=1)[:, :kept]
            row = pa.array(np.repeat(np.arange(len(values)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.take_along_axis(values, rarest, axis=1).ravel()),
                    batch.column(0).take(row),
                    batch.column(1).take(row),
                    pa.array(np.repeat((rank > 0).sum(axis=1), kept)),
                ],
                ["value", "doc_id", "n_shingles", "weight"],
            )

    return post


def _matching(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose signatures match in enough coordinates and whose sketches
    do not prove them too different. One byte stands for a coordinate."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [np.frombuffer(b"".join(batch.column(f"low_{s}").to_pylist()), np.uint8).reshape(-1, COORDINATES) for s in "ab"]
            some = batch.filter(pa.array((low[0] == low[1]).sum(axis=1) >= MATCHES))
            sketches = zip(some.column("sketch_a").to_pylist(), some.column("sketch_b").to_pylist(), strict=True)
            apart = np.array([least_difference(a, b) for a, b in sketches], np.int64)
            near = (100 + percent) * apart <= (100 - percent) * some.column("n_both").to_numpy()
            yield some.select(["a", "b"]).filter(pa.array(near))

    low = F.substring("signature", 1, COORDINATES)
    sides = [
        signed.select(F.col("doc_id").alias(s), low.alias(f"low_{s}"), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}"))
        for s in "ab"
    ]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    n_both = (F.col("n_a").cast("long") + F.col("n_b")).alias("n_both")
    return joined.select("a", "b", "low_a", "low_b", "sketch_a", "sketch_b", n_both).mapInArrow(match, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Staged ``doc_id, shingles`` of the documents in ``wanted(doc_id)``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                shingles, counts = shingle_sets(texts, width)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), sets], ["doc_id", "shingles"])

    return stage(docs.join(wanted, "doc_id", "left_semi").mapInArrow(spell, "doc_id long, shingles array<long>"), "shingle-sets")


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets overlap enough, as ``src, dst``."""
    pairs = stage(pairs, "candidate-pairs")
    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), width)
    sides = [sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stage(both.where(100 * common >= percent * union).select(F.col("a").alias("src"), F.col("b").alias("dst")), "near-links")


def _rare_shingle_postings(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``members(doc_id, ...)`` under each of their rarest shingles, as ``value``; ``left`` counts
    the shingles from there on.

    Of two sets that overlap enough, each has one of the other's among its first
    ``size - percent * size / 100 + 1`` shingles, from rare to frequent.
    """
    sets = _full_sets(docs, members.select("doc_id"), width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["value", "n"])

    n_values = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    frequent, counts = _frequent(sets.select("shingles").mapInArrow(count, "value long, n long"), n_values)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(batch.column(0), batch.column(1), strict=True):
                values = shingles.values.to_numpy()
                size = len(values)
                kept = size - -(-size * percent // 100) + 1
                rarest = values[np.lexsort((values, _ranks(values, frequent, counts)))[:kept]]
                columns = [pa.array(rarest), pa.array(size - np.arange(len(rarest))), pa.repeat(doc_id, len(rarest))]
                yield pa.RecordBatch.from_arrays(columns, ["value", "left", "doc_id"])

    return sets.mapInArrow(post, "value long, left long, doc_id long").join(members, "doc_id")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A
    null text, or one without words, has no shingles and is linked with nothing; so is a row
    without a doc_id. Rows that share a doc_id are linked.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = stage(
        docs.mapInArrow(_signatures(width), "doc_id long, n_shingles int, digest_a long, digest_b long, signature binary, sketch binary"),
        "signatures",
    )
    same_set = ["n_shingles", "digest_a", "digest_b"]
    some = every.where("n_shingles > 0 and doc_id is not null")
    classes = stage(some.groupBy(*same_set).agg(F.min_by(F.struct("doc_id", "signature", "sketch"), "doc_id").alias("first")), "classes")
    signed = classes.select("first.*", "n_shingles")

    counted = signed.select("signature").mapInArrow(_count_values, "value long, n long")
    post = _postings(*_frequent(counted, COORDINATES * signed.count()))
    posted = signed.select("doc_id", "n_shingles", "signature").mapInArrow(
        post, "value long, doc_id long, n_shingles int, weight long"
    )
    posted = stage(posted, "postings")
    leaders = posted.groupBy("value").agg(
        F.max(F.struct("weight", -F.col("doc_id"), "n_shingles")).alias("top"), F.count("*").alias("n")
    )
    leaders = leaders.where("n > 1").select("value", (-F.col("top.col2")).alias("leader"), F.col("top.n_shingles").alias("leader_size"), "n")
    leaders = stage(leaders, "leaders")
    lists = stage(posted.join(leaders, "value"), "posting-lists")

    def alike(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    to_leader = lists.where((F.col("doc_id") != F.col("leader")) & alike("n_shingles", "leader_size"))
    pairs = to_leader.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _confirmed(docs, _matching(pairs, signed, percent), width, percent)

    groups = connected_components(spark, links).select(F.col("node").alias("doc_id"), F.col("cluster").alias("group"))
    grouped = lists.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    of_leader = groups.select(F.col("doc_id").alias("leader"), F.col("group").alias("leader_group"))
    grouped = grouped.join(of_leader, "leader", "left").withColumn("leader_group", F.coalesce("leader_group", "leader"))
    grouped = stage(grouped.select("value", "n", "doc_id", "n_shingles", "group", (F.col("group") != F.col("leader_group")).alias("apart")), "grouped-lists")
    short, long = grouped.where(F.col("n") <= LONGEST_LIST), grouped.where(F.col("n") > LONGEST_LIST)
    open_lists = long.where("apart").select("value").distinct()
    members = long.join(open_lists, "value", "left_semi").groupBy("doc_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("group").alias("group"), F.max("apart").alias("apart")
    )
    rare = stage(_rare_shingle_postings(docs, stage(members, "long-list-members"), width, percent), "rare-shingles")

    def between_groups(posted: DataFrame) -> DataFrame:
        a, b = posted.where("apart").alias("a"), posted.alias("b")
        # Of two documents that are both apart, the smaller doc_id stands first.
        once = ~F.col("b.apart") | (F.col("a.doc_id") < F.col("b.doc_id"))
        near = (F.col("a.group") != F.col("b.group")) & alike("a.n_shingles", "b.n_shingles")
        # If this is the first value they share, they can share no more than what is left.
        enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))
        joined = a.join(b, (F.col("a.value") == F.col("b.value")) & near & once & enough)
        return joined.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()

    rest = between_groups(short.withColumn("left", F.col("n_shingles"))).unionByName(between_groups(rare)).distinct()
    more = _confirmed(docs, _matching(rest, signed, percent), width, percent)

    found = connected_components(spark, links.unionByName(more)).withColumnRenamed("node", "first_doc")
    members = classes.select(*same_set, F.col("first.doc_id").alias("first_doc")).join(found, "first_doc", "left")
    members = members.withColumn("component_id", F.coalesce("cluster", "first_doc")).select(*same_set, "component_id")
    linked = every.select("doc_id", *same_set).join(members, same_set, "left")
    own = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return linked.select("doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group and whether it is the one to keep, on shingles of four words."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"), width=4, percent=80)
    return groups.select(
        "doc_id", F.col("n_shingles").cast("long"), "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
