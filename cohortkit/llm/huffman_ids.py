"""Token ids of a corpus in a compact file format, by canonical length-limited Huffman codes.

A corpus folder holds two Parquet tables:

``code``: ``id, bits``, the code length of each id that occurs. Lengths alone fix a canonical
code: shorter codes come first, and ids of equal length follow each other.

``blocks``: rows in ascending order of ``range, block``. A block holds whole documents, in
ascending order of doc_id, and can be read without any other. ``payload`` holds their codes;
each document begins at a byte. ``checkpoints`` has the bit at which each run of ``RUN`` ids
begins; runs never cross documents, so many can be decoded at once and none needs the ids
before it. ``doc_ids`` and ``doc_tokens`` describe the documents, and ``start`` counts all ids
before the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage
from cohortkit.llm.token_ids import encode_documents, tokenizer_file
from cohortkit.session import fresh_work_dir

LONGEST_CODE = 18
RUN = 512
BLOCK_BYTES = 1_000_000
RANGE_IDS = 8_000_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by merging packages level by level."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    packages, levels = np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        at = np.argsort(both, kind="stable")
        levels.append(at < n)
        both = both[at][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    ranked, wanted = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:wanted].sum())
        ranked[:taken] += 1
        wanted = 2 * (wanted - taken)
    lengths = np.empty(n, np.int64)
    lengths[order] = ranked
    return lengths


class Code:
    """Canonical codes of ``ids`` with the given lengths, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = np.left_shift(1, LONGEST_CODE - lengths)
        firsts = np.cumsum(spans) - spans
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.word = np.zeros_like(self.bits)
        self.bits[ids], self.word[ids] = lengths, firsts >> (LONGEST_CODE - lengths)
        self.ids, self.lengths, self.spans = ids, lengths, spans

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and its code's length for every value of the next ``LONGEST_CODE`` bits."""
        rest = (1 << LONGEST_CODE) - int(self.spans.sum())
        pad = lambda x: np.concatenate([np.repeat(x, self.spans), np.zeros(rest, x.dtype)])
        return pad(self.ids.astype(np.uint32)), pad(self.lengths)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Codes of documents of the given sizes; each one's bytes and its runs' first bits."""
        bits = self.bits[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        lasts = np.cumsum(sizes)
        firsts = lasts - sizes
        n_bytes = (ends[lasts] - ends[firsts] + 7) // 8
        byte_at = np.cumsum(n_bytes) - n_bytes
        at = ends[:-1] + np.repeat(8 * byte_at - ends[firsts], sizes)
        # A code touches at most two 32-bit words, and no two codes share a bit.
        spread = self.word[ids].astype(np.uint64) << (64 - bits - (at & 31)).astype(np.uint64)
        words = np.bincount(at >> 5, spread >> np.uint64(32), int(n_bytes.sum()) // 4 + 2)
        words += np.bincount((at >> 5) + 1, spread & np.uint64(0xFFFFFFFF), len(words))
        within = np.arange(len(ids)) - np.repeat(firsts, sizes)
        return words.astype(">u4").tobytes()[: int(n_bytes.sum())], n_bytes, at[within % RUN == 0]


def decode_runs(payload: np.ndarray, at: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of runs that begin at bits ``at``; all runs advance together, one id a step."""
    ids, bits = table
    padded = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
    word = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    order = np.argsort(-sizes, kind="stable")
    at, left = at[order].astype(np.int64), sizes[order]
    begins = (np.cumsum(sizes) - sizes)[order]
    out = np.empty(int(sizes.sum()), np.uint32)
    running = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
    for step, n in enumerate(running):
        now = at[:n]
        code = (word[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST_CODE)
        out[begins[:n] + step] = ids[code]
        now += bits[code]
    return out


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
            if len(found) > len(counts):
                counts, found = found, counts
            counts[: len(found)] += found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])


def _encode_rows(ids: np.ndarray, lengths: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for some in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                sizes = some.column("n_tokens").to_numpy()
                flat = np.frombuffer(b"".join(some.column("ids").to_pylist()), "<u4")
                payload, n_bytes, at = code.encode(flat, sizes)
                cuts = np.concatenate([[0], np.cumsum(n_bytes)])
                runs = np.cumsum(-(-sizes // RUN))
                at = np.split(at, runs[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        some.column("n_tokens"),
                        pa.array([payload[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                        pa.array([x - 8 * c for x, c in zip(at, cuts, strict=False)], pa.list_(pa.int64())),
                        some.column("range"),
                    ],
                    ["doc_id", "n_tokens", "payload", "checkpoints", "range"],
                )

    return encode


def _block_rows(range_starts: list[int]):
    names = ["range", "block", "start", "doc_ids", "doc_tokens", "checkpoints", "payload"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, number, start = None, 0, 0
        docs, sizes, marks, parts, held = [], [], [], [], 0

        def block():
            row = [here, number, start, docs, sizes, np.concatenate(marks), b"".join(parts)]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("doc_id", "n_tokens", "payload", "checkpoints", "range")]
            for doc_id, n, payload, at, part in zip(*columns, strict=True):
                if docs and (part != here or held + len(payload) > BLOCK_BYTES):
                    yield block()
                    number, start = number + 1, start + sum(sizes)
                    docs, sizes, marks, parts, held = [], [], [], [], 0
                if part != here:
                    here, number, start = part, 0, range_starts[part]
                docs.append(doc_id)
                sizes.append(n)
                marks.append(np.array(at) + 8 * held)
                parts.append(payload)
                held += len(payload)
        if docs:
            yield block()

    return blocks


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` to ``folder`` in the format described above.

    A null or empty text has the end id alone; an empty table makes empty tables. Rows with a
    null doc_id come first; rows that share a doc_id are all kept, next to each other.
    """
    spark = docs.sparkSession
    tokens = stage(encode_documents(docs, tokenizer, end_id).drop("before"), "token-ids")
    # At most one row for each id of the vocabulary.
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ids = np.array([r.id for r in counts], np.int64)
    lengths = code_lengths(np.array([r.n for r in counts], np.int64))
    code = list(zip(ids.tolist(), lengths.tolist(), strict=True))
    spark.createDataFrame(code, "id long, bits long").coalesce(1).write.parquet(f"{folder}/code")

    ranges = max(1, -(-sum(r.n for r in counts) // RANGE_IDS))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or [])) if ranges > 1 else []
    here = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("doc_id"))) if cuts else F.lit(0)
    tokens = tokens.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(here))
    sums = {r.range: r.n for r in tokens.groupBy("range").agg(F.sum("n_tokens").alias("n")).collect()}
    starts = [0, *accumulate(sums.get(i, 0) for i in range(len(cuts) + 1))]
    (
        tokens.mapInArrow(_encode_rows(ids, lengths), "doc_id long, n_tokens long, payload binary, checkpoints array<long>, range int")
        .repartitionById(len(cuts) + 1, F.col("range"))
        .sortWithinPartitions("range", "doc_id")
        .mapInArrow(
            _block_rows(starts),
            "range int, block int, start long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, payload binary",
        )
        .write.option("compression", "uncompressed")
        .parquet(f"{folder}/blocks")
    )


def read_corpus_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for every document of a corpus folder."""
    code = spark.read.parquet(f"{folder}/code").collect()
    ids, lengths = np.array([r.id for r in code], np.int64), np.array([r.bits for r in code], np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(ids, lengths).table()
        for batch in batches:
            for start, docs, sizes, at, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sizes = np.array(sizes)
                runs = -(-sizes // RUN)
                last = np.cumsum(runs) - 1
                counts = np.full(len(at), RUN)
                counts[last] = sizes - RUN * (runs - 1)
                flat = decode_runs(np.frombuffer(payload, np.uint8), np.array(at), counts, table).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.array([flat[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks").select("start", "doc_ids", "doc_tokens", "checkpoints", "payload")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def corpus_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' ids, read the files back and give each document's place and checksum."""
    folder = fresh_work_dir(spark, "corpus-ids")
    write_corpus(read_corpus(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_corpus_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
