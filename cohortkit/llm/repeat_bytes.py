"""Removing long byte strings that occur more than once, by suffix arrays.

Every string of ``window`` bytes that occurs twice has the same minimiser at each place, so the
runs around a minimiser meet in one bucket. There their suffixes are sorted, and a scan of the
common prefixes of neighbours with a stack visits the tree of common-prefix intervals. An
interval whose suffixes are preceded by different bytes is a maximal repeat; all its occurrences
are put out. Runs that occur more than once as a whole repeat throughout and travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import window_runs as wr
from cohortkit.llm.storage import read_corpus, stage

GRAM_BYTES = 40


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    changed = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (changed.bit_length() + 7) // 8


def maximal_repeats(strings: list[bytes], shortest: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences ``(string, at)`` of each maximal repeat of ``shortest`` bytes or
    more: one that its occurrences cannot all extend by the same byte to either side.

    What stands before a string's first byte is unknown, and counts as different everywhere.
    """
    suffixes = sorted((s[at:], i, at) for i, s in enumerate(strings) for at in range(len(s) - shortest + 1))
    shared, turns, left = [0], [0], None
    for k, (suffix, i, at) in enumerate(suffixes):
        before, left = left, strings[i][at - 1] if at else None
        if k:
            above = suffixes[k - 1][0]
            shared.append(common_prefix(above, suffix) if above[:shortest] == suffix[:shortest] else 0)
            turns.append(turns[-1] + (left is None or left != before))
    shared.append(0)
    # Each open interval has its common prefix's length and its first suffix.
    open_intervals: list[tuple[int, int]] = []
    for k in range(1, len(shared)):
        first = k - 1
        while open_intervals and open_intervals[-1][0] > shared[k]:
            length, first = open_intervals.pop()
            if turns[k - 1] > turns[first]:
                yield length, [(i, at) for _, i, at in suffixes[first:k]]
        if shared[k] and (not open_intervals or open_intervals[-1][0] < shared[k]):
            open_intervals.append((shared[k], first))


def repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """``doc_id, begin, end``: the bytes to remove from each document, as spans that may overlap."""

    def compare(runs: list[dict]) -> Iterator[tuple[int, int, int]]:
        for length, places in maximal_repeats([run["packed"] for run in runs], window):
            for i, at in places:
                yield i, at, length

    gram = min(GRAM_BYTES, window)
    runs = wr.repeated_runs(docs, window, gram, words=False)
    contents = stage(wr.different_runs(runs), "byte-contents")
    once = contents.where("times = 1")
    packed = stage(wr.cut_runs(docs, contents.where("n_contents > 1"), words=False), "packed-bytes")
    found = wr.compare_runs(packed, window, gram, False, compare, "total > 1")
    placed = runs.join(contents.select("key", "content", "times"), ["key", "content"])
    whole = placed.where("times > 1").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end"))
    begin = F.col("start") + F.col("at")
    # A run that occurs once is the one place that its text was read from.
    parts = once.join(found, ["key", "content"])
    return whole.unionByName(parts.select("doc_id", begin.alias("begin"), (begin + F.col("length")).alias("end")))


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs(doc_id, text)``.

    Texts are taken as UTF-8; ``kept`` holds the bytes that are left and ``n_spans`` counts the
    maximal removed stretches. Strings repeat across documents or within one, and may overlap;
    they never cross documents. A null or empty text, or one shorter than ``window``, loses
    nothing, nor does a row without a doc_id. Rows that share a doc_id lose the same spans.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sizes, removed, stretches, kept = [], [], [], []
                for text, spans in zip(some.column(1), some.column(2), strict=True):
                    data = (text.as_py() or "").encode()
                    sizes.append(len(data))
                    if spans.is_valid and data:
                        gone = wr.covered(len(data), spans.as_py())
                        removed.append(int(gone.sum()))
                        stretches.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                        data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    else:
                        removed.append(0)
                        stretches.append(0)
                    kept.append(data)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, stretches)), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    spans = wr.with_spans(docs, repeated_bytes(docs, window))
    return spans.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left."""
    kept = remove_repeated_bytes(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
