"""Removing passages that an earlier document already has, by super-k-mers.

A passage repeats where a window of ``window`` words also starts in a document with a smaller
doc_id. Neighbouring windows that share a minimiser travel as one packed string to the bucket of
that minimiser, where sorting the windows brings equal ones together and the smallest doc_id
first. Strings that occur more than once travel once: every later document has all of their
windows. Strings of a very frequent minimiser are first split by longer ones, which fewer share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import window_runs as wr
from cohortkit.llm.storage import read_corpus, stage

GRAM_WORDS = 8


def _later_windows(window: int):
    def compare(runs: list[dict]) -> Iterator[tuple[int, int, int]]:
        windows = sorted(
            (text, run["first_doc"], i, at)
            for i, run in enumerate(runs)
            for at, text in enumerate(wr.windows_of(run["packed"], window, words=True))
        )
        last, first_doc = None, 0
        for text, doc, i, at in windows:
            if text != last:
                last, first_doc = text, doc
            elif doc > first_doc:
                yield i, at, window

    return compare


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, begin, end``: the words to remove from each document, as spans that may overlap."""
    gram = min(GRAM_WORDS, window)
    runs = wr.repeated_runs(docs, window, gram, words=True)
    contents = stage(wr.different_runs(runs), "passage-contents")
    packed = stage(wr.cut_runs(docs, contents.where("n_contents > 1"), words=True), "packed-passages")
    found = wr.compare_runs(packed, window, gram, True, _later_windows(window), "first_doc > earliest")
    placed = runs.join(contents.select("key", "content", "first_doc"), ["key", "content"])
    whole = placed.where("doc_id > first_doc").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end"))
    begin = F.col("start") + F.col("at")
    parts = placed.where("doc_id = first_doc").join(found, ["key", "content"])
    return whole.unionByName(parts.select("doc_id", begin.alias("begin"), (begin + F.col("length")).alias("end")))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs(doc_id, text)``.

    ``kept`` holds the words that are left, joined by one space. A null or empty text, or one
    shorter than a window, loses nothing. Repeats within one document stay, and so do rows
    without a doc_id, which are not compared. Rows that share a doc_id count as one document.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sizes, removed, kept = [], [], []
                for text, spans in zip(some.column(1), some.column(2), strict=True):
                    words = (text.as_py() or "").encode().split()
                    gone = wr.covered(len(words), spans.as_py()) if spans.is_valid else np.zeros(len(words), bool)
                    sizes.append(len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if removed[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    spans = wr.with_spans(docs, repeated_passages(docs, window))
    return spans.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a checksum of what is left."""
    kept = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
