"""Quality rules for documents: counts with fixed limits, then distance from normal writing.

A document's writing is described by two histograms: the kinds of its characters, and how many
of its words are among the most common words of each language. Both are compared with those of
its language by the Jensen-Shannon distance (0: equal, 1: nothing in common). The references are
the mean shares of all documents labelled good, each counted equally, so neither junk nor a few
huge texts become the norm.

Everything here is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage

SPACE = "[\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Frequent words of each language, lower case.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "with", "as", "by", "be", "this", "are", "from"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "pas", "avec"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"],
}

#: Kinds of characters, each a pattern; what fits none is counted as "letter".
CHARACTER_KINDS = {"upper": "\\p{Lu}", "symbol": SYMBOLS, "mark": "[!\"'-)+-;=?@\\[-`{}~]"}


#: The histograms of a document and their numbers of bins.
HISTOGRAMS = {"characters": len(CHARACTER_KINDS) + 1, "vocabulary": len(COMMON_WORDS) + 1}


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but space and the control characters 9 to 13."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, lang, text)`` with word, symbol and repetition counts and both histograms."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    # Each step is a projection of its own: what a lambda reads must be a column, not an
    # expression evaluated for every element.
    counted = docs.select(
        "doc_id",
        "lang",
        words_of(text).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        lines.alias("lines"),
        *(F.regexp_count(text, F.lit(kind)).cast("long").alias(name) for name, kind in CHARACTER_KINDS.items()),
    )
    words, n = F.col("words"), F.size("words")
    triples = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    every_common = sorted({w for group in COMMON_WORDS.values() for w in group})
    counted = counted.select(
        "*",
        n.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= 3, F.sort_array(triples)).alias("triples"),
        F.filter(F.transform(words, F.lower), lambda w: w.isin(every_common)).alias("common"),
    ).drop("words", "lines")
    sorted_triples = F.col("triples")
    def same(t: Column, other: Column) -> Column:
        return F.coalesce(t["hash"] == F.get(sorted_triples, other)["hash"], F.lit(False))

    again = F.filter(sorted_triples, lambda t, k: same(t, k + 1) | same(t, k - 1))
    counted = counted.withColumn("again", again).drop("triples")
    covered = F.array_distinct(F.flatten(F.transform("again", lambda t: F.array(t["at"], t["at"] + 1, t["at"] + 2))))
    kinds = [F.col("word_chars") - sum(map(F.col, CHARACTER_KINDS)), *map(F.col, CHARACTER_KINDS)]
    known = [_how_many("common", group) for group in COMMON_WORDS.values()]
    return counted.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        F.col("symbol").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*(F.greatest(k, F.lit(0)).cast("double") for k in kinds)).alias("characters"),
        F.array(F.col("n_words") - F.size("common"), *known).cast("array<double>").alias("vocabulary"),
    )


def _how_many(words: str, wanted: list[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(wanted)))


def shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def distance(p: Column, q: Column, bins: int) -> Column:
    """The Jensen-Shannon distance of two arrays of ``bins`` shares, with logarithms to base 2."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = [part(p[i], q[i]) + part(q[i], p[i]) for i in range(bins)]
    return F.sqrt(F.greatest(reduce(lambda a, b: a + b, terms) / 2, F.lit(0.0)))


def normal_shares(counts: DataFrame, good: DataFrame | None) -> DataFrame:
    """``language, all_characters, all_vocabulary``: the mean shares of each language's documents.

    They are those of every document in ``good(doc_id)`` that has not failed. A language without
    such documents has the means of all of its own that have not failed, but its character kinds
    are those of the good documents of all languages, if there are any.
    """
    passed = counts.where(~F.col("base_failed")).withColumn("language", F.coalesce("lang", F.lit("")))
    marked = passed.withColumn("good", F.lit(False))
    if good is not None:
        known = good.select(F.col("doc_id").cast("long").alias("good_id")).distinct()
        marked = passed.join(known, F.col("doc_id") == F.col("good_id"), "left").withColumn("good", F.col("good_id").isNotNull())
    marked = marked.select("language", "good", *(shares(F.col(n)).alias(n) for n in HISTOGRAMS))
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, bins in HISTOGRAMS.items() for i in range(bins)]
    sums = stage(marked.groupBy("language", "good").agg(*sums), "reference-sums")

    def mean(name: str) -> Column:
        return shares(F.array(*(F.col(f"{name}{i}") for i in range(HISTOGRAMS[name]))))

    means = sums.select("language", "good", *(mean(n).alias(n) for n in HISTOGRAMS))
    own = means.groupBy("language").agg(*(F.max_by(n, "good").alias(f"all_{n}") for n in HISTOGRAMS), F.max("good").alias("good"))
    every = sums.where("good").agg(*(F.sum(f"characters{i}").alias(f"characters{i}") for i in range(HISTOGRAMS["characters"])))
    every = every.select(F.when(F.col("characters0").isNotNull(), mean("characters")).alias("every"))
    characters = F.when(F.col("good"), F.col("all_characters")).otherwise(F.coalesce("every", "all_characters"))
    return own.crossJoin(F.broadcast(every)).select("language", characters.alias("all_characters"), "all_vocabulary")


def judge_quality(
    docs: DataFrame, good: DataFrame | None = None, min_words: int = 50, character_limit: float = 0.28, word_limit: float = 0.22
) -> DataFrame:
    """Every row of ``docs(doc_id, lang, text)`` with its counts, distances and verdict.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in three-word windows
    that the text repeats. Others are also rejected if their character kinds or common words are
    further from their language's than the limits. ``good`` has the doc_ids of documents labelled
    good, which say what is normal. A null text counts as empty and fails. Rows without a language
    form a language of their own; one in which all documents fail has no distances.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = text_counts(docs.select(F.col("doc_id").cast("long"), "lang", "text")).withColumn("base_failed", failed)
    counts = stage(counts, "text-counts")
    normal = stage(normal_shares(counts, good), "references")
    joined = counts.join(normal, F.coalesce("lang", F.lit("")) == F.col("language"), "left").select(
        *counts.columns, *(shares(F.col(n)).alias(f"{n}_shares") for n in HISTOGRAMS), *(f"all_{n}" for n in HISTOGRAMS)
    )
    judged = joined.select(
        *counts.columns,
        *(
            distance(F.col(f"{n}_shares"), F.col(f"all_{n}"), bins).alias(to)
            for (n, bins), to in zip(HISTOGRAMS.items(), ["character_distance", "word_distance"], strict=True)
        ),
    )
    far = (F.col("character_distance") > character_limit) | (F.col("word_distance") > word_limit)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))


def labelled_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` of the documents labelled as good."""
    return read_corpus(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_corpus(spark, data_dir, "documents"), labelled_good(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
