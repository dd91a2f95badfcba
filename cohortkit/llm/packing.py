"""Packing documents into training sequences of fixed length by concatenating and cutting.

All documents' ids stand one after another, in the order of the staged table's parts. A first
pass sums the ids of each part; the running total of those sums (one number for each part) says
where each part, and so each document, begins in the whole. A second pass cuts the whole at
every multiple of the sequence length and keeps one boundary record for each piece. Only the
last sequence can be short.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage
from cohortkit.llm.token_ids import encode_documents, tokenizer_file


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048) -> DataFrame:
    """``sequence_id, offset, doc_id, start, length, doc_tokens, ids`` for every piece.

    A piece is the part of one document that lies in one sequence: ``length`` ids from ``start``
    of the document, put at ``offset`` of the sequence. ``ids`` are little-endian unsigned
    32-bit integers. A null or empty text is one piece holding the end id; an empty table has
    no pieces. Rows with equal texts or ids are packed as often as they occur.
    """
    tokens = stage(encode_documents(docs, tokenizer, end_id).withColumn("part", F.spark_partition_id()), "packing")
    sums = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total")).orderBy("part").collect()
    begins = [0, *accumulate(r.total for r in sums)]
    parts = docs.sparkSession.createDataFrame(
        [(r.part, b) for r, b in zip(sums, begins, strict=False)], "part int, part_start long"
    )
    placed = tokens.join(F.broadcast(parts), "part").withColumn("first", F.col("part_start") + F.col("before"))
    size = F.lit(sequence_length).cast("long")
    first, end = F.col("first"), F.col("first") + F.col("n_tokens")

    def piece(sequence_id):
        low, high = F.greatest(first, sequence_id * size), F.least(end, (sequence_id + 1) * size)
        return F.struct(
            sequence_id.alias("sequence_id"),
            (low - sequence_id * size).alias("offset"),
            (low - first).alias("start"),
            (high - low).alias("length"),
            F.substring("ids", (4 * (low - first) + 1).cast("int"), (4 * (high - low)).cast("int")).alias("ids"),
        )

    # The slices are cut before the rows are made, so a long document's ids are not repeated.
    pieces = F.transform(F.sequence(F.floor(first / size), F.floor((end - 1) / size)), piece)
    return placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(pieces)).select(
        "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum in place of its ids."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
