"""Periodic runs against a search of every period, on small made-up texts with odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm.periodic_runs import collapse_runs, periodic_runs, run_summary


def runs_by_search(words, min_length):
    """All runs, by trying each period and each stretch that keeps it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 2 * period):
                found.setdefault((start, end - start), period)
            # The next stretch with this period begins where the last one's words run out.
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    words = []
    while len(words) < 60:
        words += [rng.choice("abc") for _ in range(rng.randint(1, 4))] * rng.randint(1, 9)
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    texts = [random_words(rng) for _ in range(300)] + [[], ["a"], ["a"] * 300, ["a", "b"] * 40]
    for min_length in (4, 12):
        values = np.array([ord(w) * 2654435761 for text in texts for w in text], np.uint64)
        firsts = np.cumsum([0, *map(len, texts)])
        found = periodic_runs(values, firsts, min_length)
        assert found == [(i, *run) for i, text in enumerate(texts) for run in runs_by_search(text, min_length)]


def test_collapsed_texts(spark):
    line = "see our menu and our prices today "
    rows = [
        (1, "Before: " + line * 5 + "after", "x", 1),
        (1, "Before: " + line * 5 + "after", "x", 1),
        (2, None, None, None),
        (3, "", "x", 2),
        (None, "ha\t" * 12, "x", 3),
        (4, " é  b\nc ", "x", 4),
        (5, "no " * 11, "x", 5),
        (6, "yes sir " * 50_000, "x", 6),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    found = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    once = ([(1, 35, 7)], "Before: see our menu and our prices today after")
    assert found == [
        (0, [(0, 12, 1)], "ha"), (1, *once), (1, *once), (2, [], ""), (3, [], ""), (4, [], "é b c"),
        (5, [], " ".join(["no"] * 11)), (6, [(0, 100_000, 2)], "yes sir"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a " * 12 + "b " * 14 + "c d " * 7
    summary = run_summary(collapse_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")))
    first, second = summary.orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 12, 14, 1, 14000) and tuple(second)[1:6] == (0, None, None, None, None)
    expected = summary.sparkSession.range(1).select(F.sha2(F.lit("0,12,1\n12,14,1\n26,14,2\n"), 256)).first()[0]
    assert first.runs_sha256 == expected and second.runs_sha256 == summary.sparkSession.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
