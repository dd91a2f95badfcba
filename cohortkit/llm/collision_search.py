"""Nearest neighbours by counting collisions on single projections.

Each vector is projected on ``PROJECTIONS`` random directions, and each direction keeps its
values in a sorted array. A query opens a window around its own value in every array. Virtual
rehashing doubles all windows until enough vectors have collided with the query in at least
``COLLISIONS`` arrays; those are verified by their exact distance. Near vectors project near the
query in most directions, so they pass first.

The index is built in blocks of rows, each small enough for one task, and every query searches
every block. A query's best of all blocks are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus

PROJECTIONS = 128
COLLISIONS = 77
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000
#: The share of a block that is verified for each query, at least. Where all distances are nearly
#: equal, as between random directions, collisions tell near from far only roughly.
VERIFIED_SHARE = 0.15


class SortedProjections:
    """Sorted single projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        random = np.random.default_rng(5)
        # Directions at right angles repeat each other least; a basis has as many as dimensions.
        bases = [np.linalg.qr(random.standard_normal((vectors.shape[1],) * 2))[0] for _ in range(-(-PROJECTIONS // vectors.shape[1]))]
        self.directions = np.concatenate(bases, axis=1)[:, :PROJECTIONS]
        values = vectors @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        # The first windows span the middle quarter of the values.
        spread = np.subtract(*np.quantile(self.values, [0.625, 0.375], axis=1)).mean()
        # Equal vectors may fill the middle; then the whole range gives the scale.
        self.width = float(spread) or float(np.ptp(self.values)) / 100 or 1.0

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest found, as distance and id; the query's own row is left out."""
        centre = query @ self.directions
        width = self.width
        hits = np.zeros(len(self.ids), np.int64)
        bounds = [(int(i), int(i)) for i in map(np.searchsorted, self.values, centre)]
        wanted = max(2 * k, VERIFIED_SHARE * len(self.ids))
        while True:
            opened, wider = [], []
            for (low, high), values, order, c in zip(bounds, self.values, self.order, centre, strict=True):
                new_low = int(np.searchsorted(values, c - width / 2, side="left"))
                new_high = int(np.searchsorted(values, c + width / 2, side="right"))
                new_low, new_high = min(low, new_low), max(high, new_high)
                opened += [order[new_low:low], order[high:new_high]]
                wider.append((new_low, new_high))
            bounds = wider
            hits += np.bincount(np.concatenate(opened), minlength=len(hits))
            found = np.flatnonzero(hits >= COLLISIONS)
            if len(found) > wanted or len(found) == len(self.ids):
                break
            width *= 2 if len(found) < wanted / 100 else 1.2
        found = found[self.ids[found] != query_id]
        distances = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[found], distances))[:k]
        return list(zip(distances[best].tolist(), self.ids[found][best].tolist(), strict=True))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` as doubles, without vectors that are null, zero or not finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & finite & some).select(F.col("vec_id").cast("long"), vector.alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id, embedding``. ``score`` is the Euclidean distance of the original
    vectors in double precision; equal distances rank by vec_id. A query never finds its own
    vec_id. Vectors that are null, zero or hold null or non-finite components take no part; equal
    vectors of different ids all do. With fewer candidates than ``k``, all are returned.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block, query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    left = vectors.select("vec_id", "vector", block.cast("int").alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("vec_id", "vector", every(blocks).alias("block"), query_block.cast("int").alias("query_block"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            by_size: dict[int, list[int]] = {}
            for i, n in enumerate(rows.column("vector").combine_chunks().value_lengths().to_pylist()):
                by_size.setdefault(n, []).append(i)
            # Vectors of different lengths have no distance.
            for size, at in by_size.items():
                part = rows.take(at)
                index = SortedProjections(part.column("vec_id").to_numpy(), _matrix(part, size))
                for query_id, query in zip(asked.column("vec_id").to_pylist(), asked.column("vector").to_pylist(), strict=True):
                    if len(query) == size:
                        out += [(query_id, vec_id, d) for d, vec_id in index.nearest(query_id, np.array(query), k)]
        columns = list(zip(*out, strict=True)) or [[]] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    # At most k rows of each block reach a query's group.
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )


def _matrix(rows: pa.Table, size: int) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
