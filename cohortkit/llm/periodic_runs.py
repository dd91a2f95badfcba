"""Periodic runs of words, such as a line that a broken page repeats over and over.

A run is a stretch of words in which each word equals the one ``period`` words before it, for two
periods at least. Runs are found on the tree of a text's suffixes: suffixes are joined into
classes by decreasing common prefix, the way Kruskal joins edges by weight, and each class keeps
its positions in order. Two positions that become neighbours when their classes join, at a
distance within the common prefix, are one period apart. Their common prefix tells where the run
ends, and a differing word before them that it begins there, so each run is found exactly once.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_units import Sums, text_slices

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
COLLAPSED_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_order(units: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in the order of what follows them up to their entry in ``ends``, by prefix doubling.

    Only positions that are still tied are sorted again, so texts with few repeats are cheap.
    """
    _, groups, sizes = np.unique(units, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[groups]
    tied, step = np.flatnonzero(sizes[groups] > 1), 1
    while len(tied):
        after = tied + step
        following = np.where(after < ends[tied], rank[np.minimum(after, len(rank) - 1)] + 1, 0)
        order = np.argsort(rank[tied] << 32 | following)
        tied, following = tied[order], following[order]
        group, place = rank[tied], np.arange(len(tied))
        begins = np.append(True, group[1:] != group[:-1])
        parts = begins | np.append(True, following[1:] != following[:-1])
        rank[tied] = group + np.maximum.accumulate(place * parts) - np.maximum.accumulate(place * begins)
        tied = tied[~(parts & np.append(parts[1:], True))]
        step *= 2
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    return order


def common_prefixes(sums: Sums, left: np.ndarray, right: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many units from ``left`` on equal those from ``right`` on; both lie in one text."""
    room = ends[left] - np.maximum(left, right)
    found = np.zeros(len(left), np.int64)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        longer = found + (1 << bit)
        fits = np.flatnonzero(longer <= room)
        same = sums.stretch(left[fits], longer[fits]) == sums.stretch(right[fits], longer[fits])
        found[fits[same]] = longer[fits[same]]
    return found


def neighbours_by_prefix(left: list[int], right: list[int], prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Join the classes of ``left`` and ``right`` positions in the given order of decreasing prefix.

    Yields each pair of positions that become neighbours in a class, and the common prefix at
    which they do. The smaller class moves into the larger one.
    """
    classes: dict[int, list[int]] = {}
    for a, b, prefix in zip(left, right, prefixes, strict=True):
        small, large = sorted((classes.get(a) or [a], classes.get(b) or [b]), key=len)
        for i, at in enumerate(small):
            place = bisect(large, at)
            if place and (i == 0 or large[place - 1] > small[i - 1]):
                yield large[place - 1], at, prefix
            if place < len(large) and (i + 1 == len(small) or large[place] < small[i + 1]):
                yield at, large[place], prefix
        if len(large) == 1:
            classes[large[0]] = large
        for at in small:
            classes[at] = large
            insort(large, at)


def periodic_runs(hashes: np.ndarray, firsts: np.ndarray, min_length: int) -> list[tuple[int, int, int, int]]:
    """``text, start, length, period`` of all runs in texts whose units begin at ``firsts``, in order.

    The last entry of ``firsts`` is the end of all texts.
    """
    least = (min_length + 1) // 2
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    if len(hashes) < least:
        return []
    # A run repeats its first ``least`` units, so texts that repeat no such stretch have none.
    grams = Sums(hashes).stretch(np.arange(len(hashes) - least + 1), least)
    gram_text = text[: len(grams)]
    whole = np.arange(len(grams)) + least <= firsts[gram_text + 1]
    grams, gram_text = grams[whole] ^ gram_text[whole].astype(np.uint64) << np.uint64(40), gram_text[whole]
    order = np.argsort(grams)
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]
    busy = np.zeros(len(firsts) - 1, bool)
    busy[gram_text[again]] = True
    places = np.flatnonzero(busy[text])
    if not len(places):
        return []

    hashes, text = hashes[places], text[places]
    begins = np.searchsorted(text, text)
    ends = np.searchsorted(text, text, side="right")
    _, units = np.unique(hashes, return_inverse=True)
    suffixes = suffix_order(text * (int(units.max()) + 1) + units, ends)
    left, right = suffixes[:-1], suffixes[1:]
    near = (text[left] == text[right]) & (hashes[left] == hashes[right])
    left, right = left[near], right[near]
    prefixes = common_prefixes(Sums(hashes), left, right, ends)
    by_prefix = np.argsort(-prefixes, kind="stable")
    by_prefix = by_prefix[prefixes[by_prefix] >= least]
    runs = []
    for start, later, prefix in neighbours_by_prefix(*(x[by_prefix].tolist() for x in (left, right, prefixes))):
        period = later - start
        if period <= prefix and period + prefix >= min_length:
            if start == begins[start] or hashes[start - 1] != hashes[later - 1]:
                runs.append((int(text[start]), int(start - begins[start]), period + prefix, period))
    return sorted(runs, key=lambda run: (run[0], run[1], run[3]))


def collapse_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` without those that a run ``(start, length, period)`` holds after its first period."""
    kept, done = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:begin]
        done = max(done, end)
    return b" ".join(kept + words[done:])


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists ``start, length, period`` in words, by start and then period, for all runs of
    ``min_length`` or more words that no neighbouring word extends. ``collapsed`` is the text with
    the first period of each run only, words joined by one space. Null and empty texts have no
    runs and collapse to an empty text. Repeated rows and rows without a doc_id give a row each;
    other columns, whatever their names, are not read; an empty table gives none. Words are
    compared by 64-bit hashes. One text is handled by one task, whatever its length.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                starts, ends, firsts = texts.words()
                found: list[list[tuple[int, int, int]]] = [[] for _ in range(row, end)]
                for text, *run in periodic_runs(texts.word_hashes(starts, ends), firsts, min_length):
                    found[text].append(tuple(run))
                data = texts.data.tobytes()
                bounds = texts.offsets.tolist()
                kept = [collapse_words(data[a:b].split(), runs) for a, b, runs in zip(bounds, bounds[1:], found, strict=False)]
                rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs] for runs in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(rows, pa.list_(RUN_TYPE)), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, COLLAPSED_SCHEMA)


def run_summary(collapsed: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest one, and checksums of its runs and of what
    is left; of equally long runs the one that begins first counts, then the shorter period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    summary = collapsed.withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return summary.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
