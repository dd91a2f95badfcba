"""Runs of neighbouring windows that share a minimiser, and the runs whose windows can repeat.

A window is ``window`` consecutive units (words or bytes) of one text. Its minimiser is the
least hashed stretch of ``gram`` units in it, so equal windows have equal minimisers wherever
they stand. Neighbouring windows mostly share theirs: a run of them is one row, not one row a
window. A window can only repeat if its run's minimiser occurs in another run; most runs of a
corpus drop out there, by a count over narrow rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stage
from cohortkit.llm.text_units import Sums, Texts, sliding_min, text_slices

RUN_SCHEMA = "doc_id long, start int, size int, key long, content long"
FOUND_SCHEMA = "key long, content long, at int, length int"

#: The runs of a minimiser with more different ones than this are split by longer minimisers, so
#: that no task has to hold them together.
MOST_RUNS_TOGETHER = 2_000
_PLACE_BITS = np.uint64(32)


def runs_of(hashes: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs in texts whose units begin at ``firsts`` (the last entry is the end of all).

    Gives each run's text, its first unit, its number of units, its minimiser and a hash of all
    its units. Where a minimiser occurs twice, its first occurrence counts, so a run never
    holds the same window twice.
    """
    empty = np.empty(0, np.int64)
    if len(hashes) < window:
        return empty, empty, empty, empty, empty
    sums = Sums(hashes)
    grams = sums.stretch(np.arange(len(hashes) - gram + 1), gram)
    placed = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_min(placed, window - gram + 1) & np.uint64((1 << 32) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[: len(place)]
    whole = np.arange(len(place)) + window <= firsts[text + 1]
    begins = np.ones(len(place), bool)
    begins[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(begins & whole)
    # A run ends where the next begins or where its text has no more whole windows.
    following = np.append(begins[1:], len(place))
    ends = np.minimum(following, firsts[text[begins] + 1] - window + 1)
    sizes = ends - begins + window - 1
    return text[begins], begins - firsts[text[begins]], sizes, grams[place[begins]].view(np.int64), sums.stretch(begins, sizes).view(np.int64)


def units_of(texts: Texts, words: bool) -> tuple[np.ndarray, ...]:
    """A hash of each word or byte, its first and last-plus-one byte, and each text's first unit."""
    if words:
        starts, ends, firsts = texts.words()
        return texts.word_hashes(starts, ends), starts, ends, firsts
    starts = np.arange(len(texts.data))
    return texts.byte_hashes(), starts, starts + 1, texts.offsets


def repeated_runs(docs: DataFrame, window: int, gram: int, words: bool) -> DataFrame:
    """Staged runs of ``docs(doc_id, text)`` whose minimiser occurs in more than one run.

    ``start`` and ``size`` count units; ``content`` tells apart runs of one minimiser.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                hashes, _, _, firsts = units_of(texts, words)
                text, start, size, key, content = runs_of(hashes, firsts, window, gram)
                ids = batch.column(0).slice(row, end - row).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(key), pa.array(content)],
                    ["doc_id", "start", "size", "key", "content"],
                )

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    runs = stage(known.mapInArrow(find, RUN_SCHEMA), "window-runs")
    # Counts are staged, not joined as they are: Spark splits a frequent key's rows only where both
    # sides of a join come straight from a shuffle.
    shared = stage(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-minimisers")
    return stage(runs.join(shared, "key"), "repeated-runs")


def different_runs(runs: DataFrame) -> DataFrame:
    """One row for each minimiser and content: its ``first_doc``, how many ``times`` it occurs,
    one place to read it (``doc_id, start, size``) and how many contents its minimiser has."""
    contents = stage(
        runs.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start", "size")).alias("place"), F.count("*").alias("times")),
        "different-runs",
    )
    each = stage(contents.groupBy("key").agg(F.count("*").alias("n_contents")), "contents-of-minimisers")
    return contents.join(each, "key").select("key", "content", "times", "n_contents", F.col("place.doc_id").alias("first_doc"), "place.*")


def cut_runs(docs: DataFrame, runs: DataFrame, words: bool) -> DataFrame:
    """The units of each of ``runs``, as ``packed`` bytes; words are joined by one space."""
    lists = runs.groupBy(F.col("doc_id").alias("run_doc")).agg(
        F.collect_list(F.struct("start", "size", "key", "content", "first_doc", "times", "n_contents")).alias("runs")
    )
    names = ["key", "content", "first_doc", "times", "n_contents", "packed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(0)):
                data = texts.data.tobytes()
                starts, ends, firsts = texts.words() if words else (None, None, texts.offsets)
                out = []
                for text, found in enumerate(batch.column(1).slice(row, end - row).to_pylist()):
                    for run in found:
                        a = firsts[text] + run["start"]
                        b = a + run["size"]
                        if b <= firsts[text + 1]:
                            packed = b" ".join(data[starts[a] : ends[b - 1]].split()) if words else data[a:b]
                            out.append([*(run[n] for n in names[:-1]), packed])
                columns = list(zip(*out, strict=True)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "packed" else pa.int64()) for c, n in zip(columns, names, strict=True)], names
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("run_doc"), "text")
    schema = ", ".join(f"{n} {'binary' if n == 'packed' else 'long'}" for n in names)
    return texts.join(lists, "run_doc").select("text", "runs").mapInArrow(cut, schema)


def compare_in_buckets(packed: DataFrame, compare: Callable[[list[dict]], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """``key, content, at, length`` of the stretches that ``compare`` finds among the runs of each
    minimiser; it gets them as rows and yields a row's number, first unit and number of units."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for _, group in groupby(rows, key=lambda row: row["key"]):
            group = list({row["content"]: row for row in group}.values())
            found = defaultdict(list)
            for i, at, length in compare(group):
                found[i].append((at, at + length))
            for i, spans in found.items():
                out += [(group[i]["key"], group[i]["content"], a, b - a) for a, b in merged(spans)]
            if len(out) > 10_000:
                yield _found(out)
                out = []
        yield _found(out)

    together = packed.where(F.col("n_contents") <= MOST_RUNS_TOGETHER)
    return together.repartition("key").sortWithinPartitions("key").mapInArrow(work, FOUND_SCHEMA)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same units in as few spans as possible."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "content", "at", "length"]
    )


def compare_runs(
    packed: DataFrame, window: int, gram: int, words: bool, compare: Callable[[list[dict]], Iterator[tuple[int, int, int]]], repeats: str
) -> DataFrame:
    """``key, content, at, length`` of the stretches of ``packed`` runs that repeat in other runs.

    Runs of a minimiser that has too many to hold together are split by minimisers of more units,
    which fewer runs share, and their parts are compared likewise. A minimiser of a whole window
    has only that window. ``repeats`` says when a part repeats as a whole: a condition on its run's
    ``first_doc``, and on the ``earliest`` document and the number of runs (``total``) with it.
    """
    near = compare_in_buckets(packed, compare)
    many = packed.where(F.col("n_contents") > MOST_RUNS_TOGETHER)
    if gram == window or many.isEmpty():
        return near
    gram = (gram + window + 1) // 2
    parts = stage(split_runs(many, window, gram, words), "parts-of-runs")
    part = ["part_key", "part_content"]
    different = parts.groupBy(*part).agg(F.min("first_doc").alias("earliest"), F.sum("times").alias("total"), F.min("packed").alias("packed"))
    different = stage(different, "different-parts")
    shared = stage(different.groupBy("part_key").agg(F.count("*").alias("n_contents")).where("n_contents > 1"), "shared-part-minimisers")
    names = {"part_key": "key", "part_content": "content", "earliest": "first_doc", "total": "times"}
    again = stage(different.join(shared, "part_key").withColumnsRenamed(names), "packed-parts")
    found = compare_runs(again, window, gram, words, compare, repeats)
    found = found.select(F.col("key").alias("part_key"), F.col("content").alias("part_content"), F.col("at").alias("inner"), "length")
    placed = parts.drop("packed").join(different.drop("packed"), part)
    whole = placed.where(repeats).select("key", "content", "at", F.col("size").alias("length"))
    inside = placed.where(~F.expr(repeats)).join(found, part).select("key", "content", (F.col("at") + F.col("inner")).alias("at"), "length")
    return near.unionByName(whole).unionByName(inside)


def split_runs(packed: DataFrame, window: int, gram: int, words: bool) -> DataFrame:
    """The parts of ``packed`` runs whose windows share a minimiser of ``gram`` units.

    Each has its run's ``key, content, first_doc, times``, its first unit ``at`` and ``size`` there,
    and a ``part_key``, ``part_content`` and ``packed`` of its own.
    """
    names = ["key", "content", "first_doc", "times"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(len(names))):
                hashes, starts, ends, firsts = units_of(texts, words)
                run, at, size, key, _ = runs_of(hashes, firsts, window, gram)
                data, begins = texts.data.tobytes(), firsts[run] + at
                cut = [data[a:b] for a, b in zip(starts[begins].tolist(), ends[begins + size - 1].tolist(), strict=True)]
                content = np.frombuffer(b"".join(md5(c).digest()[:8] for c in cut), np.int64)
                runs = [batch.column(i).slice(row, end - row).take(pa.array(run)) for i in range(len(names))]
                own = [pa.array(at, pa.int32()), pa.array(size, pa.int32()), pa.array(key), pa.array(content), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(runs + own, [*names, "at", "size", "part_key", "part_content", "packed"])

    schema = "key long, content long, first_doc long, times long, at int, size int, part_key long, part_content long, packed binary"
    return packed.select(*names, "packed").mapInArrow(split, schema)


def windows_of(packed: bytes, window: int, words: bool) -> list[bytes]:
    """Every window of a run, in order."""
    if not words:
        return [packed[i : i + window] for i in range(len(packed) - window + 1)]
    spaces = [-1, *(m.start() for m in re.finditer(b" ", packed)), len(packed)]
    return [packed[a + 1 : b] for a, b in zip(spaces, spaces[window:], strict=False)]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every document; ``spans(doc_id, begin, end)`` may overlap."""
    lists = spans.groupBy(F.col("doc_id").alias("span_doc")).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(lists, texts["doc_id"] == lists["span_doc"], "left").select("doc_id", "text", "spans")


def covered(n: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``n`` units lie in a span."""
    steps = np.zeros(n + 1, np.int64)
    for span in spans or []:
        steps[min(span["begin"], n)] += 1
        steps[min(span["end"], n)] -= 1
    return np.cumsum(steps[:-1]) > 0
