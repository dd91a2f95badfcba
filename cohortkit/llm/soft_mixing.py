"""Mixing documents to target weights of domains that most documents do not name.

Some documents have a domain in a table of labels. A naive Bayes classifier over their most
telling words gives every document a posterior for each domain, so a document counts in part
for several. Each document then gets a rate, the number of copies to expect of it. The rates
minimise the squared distance between the expected tokens of each domain and its target, by
projected gradient: all rates take a step along the gradient and negative ones become zero. A
step needs one sum for each domain over all documents.

Everything here is a DataFrame expression; the Python side only handles one number for each
domain, or pair of domains.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage

#: Words that the classifier looks for.
FIT_WORDS = 400
STEPS = 40


def text_words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+")


def telling_words(docs: DataFrame, labelled: DataFrame, words: int) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """Log prior of each domain, and for each telling word its log odds of domain and rest.

    Texts count as sets of words. The entry for the empty word holds for every word that is not
    listed, so a long text without a domain's telling words speaks against that domain.
    Fitted on all labelled documents. Words rank by how unevenly the domains use them.
    """
    known = stage(labelled.where("domain is not null"), "fit-labels")
    sizes = {r.domain: r.n for r in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}, {}
    total = sum(sizes.values())
    used = docs.join(known, "doc_id").select("domain", F.explode(F.array_distinct(text_words(F.col("text")))).alias("word")).where("word != ''")
    counts = stage(used.groupBy("word").agg(*(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(sizes))), "word-counts")
    uses = sum(F.col(f"n{i}") for i in range(len(sizes)))
    # A word tells much if its uses are far from each domain's share of documents.
    surprise = sum(((F.col(f"n{i}") - uses * (n / total)) ** 2) / (uses * (n / total)) for i, n in enumerate(sizes.values()))
    top = counts.where(uses >= 5).orderBy(surprise.desc(), "word").limit(words).collect()
    every = [n or 0 for n in counts.agg(*(F.sum(f"n{i}") for i in range(len(sizes)))).first()]
    seen = {row.word: [row[f"n{i}"] for i in range(len(sizes))] for row in top}
    seen[""] = [n - sum(s[i] for s in seen.values()) for i, n in enumerate(every)]
    odds = {}
    for word, uses_of in seen.items():
        usual = (sum(uses_of) + 0.5) / (sum(every) + 1)
        odds[word] = {d: math.log((s + 0.5) / (n + 1) / usual) for d, s, n in zip(sizes, uses_of, every, strict=True)}
    return {d: math.log(n / total) for d, n in sizes.items()}, odds


def domain_posteriors(docs: DataFrame, labelled: DataFrame, words: int = FIT_WORDS) -> tuple[DataFrame, list[str]]:
    """``doc_id, n_tokens, posteriors`` for every document, and the domains' order in the array."""
    priors, odds = telling_words(docs, labelled, words)
    domains = sorted(priors)
    counted = docs.select("doc_id", F.filter(text_words(F.col("text")), lambda w: w != "").alias("words"))
    found = F.array_distinct(F.filter("words", lambda w: w.isin(list(odds) or [""])))
    different = F.size(F.array_distinct("words"))
    counted = counted.select(
        "doc_id", F.size("words").cast("double").alias("n_tokens"), different.alias("n_different"), found.alias("found")
    )
    if not domains:
        return counted.select("doc_id", "n_tokens", F.array().cast("array<double>").alias("posteriors")), domains
    known, weights = F.lit(list(odds)), [[odds[w][d] for w in odds] for d in domains]

    def score(domain: str, weight: list[float]) -> Column:
        worth = F.transform("places", lambda at: F.element_at(F.lit(weight), at))
        return F.aggregate(worth, F.lit(priors[domain]) + F.col("n_unlisted") * odds[""][domain], lambda a, x: a + x)

    places = F.transform("found", lambda w: F.array_position(known, w).cast("int"))
    placed = counted.select("doc_id", "n_tokens", (F.col("n_different") - F.size("found")).alias("n_unlisted"), places.alias("places"))
    scored = placed.select("doc_id", "n_tokens", F.array(*map(score, domains, weights)).alias("scores"))
    scored = scored.withColumn("top", F.array_max("scores")).select(
        "doc_id", "n_tokens", F.transform("scores", lambda s: F.exp(s - F.col("top"))).alias("likelihoods")
    )
    total = F.aggregate("likelihoods", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "n_tokens", F.transform("likelihoods", lambda x: x / total).alias("posteriors")), domains


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], tolerance: float = 1e-4) -> tuple[Column, np.ndarray, np.ndarray]:
    """The rate of each row of ``members(n_tokens, posteriors)``, the targets, and what is met.

    All rates start at 1. The domain with the greatest weight keeps all its tokens (of equal ones,
    the largest domain), and the others follow from it: a scarce one gets rates above 1. Rows that
    are more likely than not from domains without a weight get rate 0, and the others are fitted
    without regard to those domains.
    """
    p = [F.col("posteriors")[i] for i in range(len(domains))]
    unwanted = sum((p[i] for i, d in enumerate(domains) if weights.get(d, 0.0) <= 0), F.lit(0.0)) > 0.5
    places = [i for i, d in enumerate(domains) if weights.get(d, 0.0) > 0]
    n, tokens, p, members = len(places), F.col("n_tokens"), [p[i] for i in places], members.where(~unwanted)
    target, met = np.zeros(len(domains)), np.zeros(len(domains))
    if not n:
        return F.lit(0.0), target, met
    sums = members.agg(
        *(F.sum(tokens * p[i]).alias(f"t{i}") for i in range(n)),
        *(F.sum(tokens * p[i] * p[j]).alias(f"g{i}_{j}") for i in range(n) for j in range(n)),
    ).first()
    have = np.array([sums[f"t{i}"] or 0.0 for i in range(n)])
    wanted = np.array([weights[domains[i]] for i in places])
    main = max(range(n), key=lambda i: (have[i] > 0, wanted[i], have[i]))
    goal = wanted * (have[main] / wanted[main])
    # Distances count by how much the domains overlap; in that measure a full step never overshoots.
    overlap = np.array([[sums[f"g{i}_{j}"] or 0.0 for j in range(n)] for i in range(n)])
    measure = np.linalg.pinv(overlap, hermitian=True)
    rate, now = F.lit(1.0), have
    for _ in range(STEPS):
        if np.abs(now - goal).max() <= tolerance * max(goal.sum(), 1.0):
            break
        step = measure @ (now - goal)
        rate = F.greatest(F.lit(0.0), rate - sum(p[i] * float(step[i]) for i in range(n)))
        row = members.agg(*(F.sum(tokens * rate * p[i]).alias(f"t{i}") for i in range(n))).first()
        now = np.array([row[i] or 0.0 for i in range(n)])
    target[places], met[places] = goal, now
    return F.when(unwanted, 0.0).otherwise(rate), target, met


def report_misses(domains: list[str], weights: dict[str, float], target: np.ndarray, met: np.ndarray, tolerance: float = 1e-3) -> None:
    """Warn of domains whose expected tokens are not their target, or that no label names."""
    missed = [f"{d}: {m:.0f} of {t:.0f} tokens" for d, t, m in zip(domains, target, met, strict=True) if abs(m - t) > tolerance * max(target.sum(), 1.0)]
    missed += [f"{d}: no labelled documents" for d, w in weights.items() if w > 0 and d not in domains]
    if missed:
        warnings.warn(f"The mix misses its targets; {', '.join(missed)}", stacklevel=3)


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens, posteriors, rate, copies`` for every row of ``docs(doc_id, text)``.

    ``labelled`` has ``doc_id, domain``; ``weights`` gives each domain's share of all tokens, and
    domains without one get none. Shares that are not met are told in a warning. ``posteriors`` maps domains to probabilities. ``copies`` rounds
    ``rate`` up or down by the document's hash, so that many documents meet it on average and a
    rerun decides alike. A null text has no tokens. Without labels every document keeps rate 1.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labelled = labelled.select(F.col("doc_id").cast("long"), "domain").dropDuplicates(["doc_id"])
    members, domains = domain_posteriors(docs, labelled)
    members = stage(members, "posteriors")
    rate = F.lit(1.0)
    if domains:
        rate, target, met = fit_rates(members, domains, weights)
        report_misses(domains, weights, target, met)
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    named = F.map_from_arrays(F.lit(domains or [""]), "posteriors") if domains else F.create_map().cast("map<string,double>")
    return members.select("doc_id", "n_tokens", named.alias("posteriors"), rate.alias("rate")).select(
        "doc_id", F.col("n_tokens").cast("long"), "posteriors", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies")
    )


#: Shares of tokens from clean, poor and toxic documents.
CLEAN_MIX = {"clean": 0.94, "poor": 0.03, "toxic": 0.03}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from ``labels(doc_id, quality, toxic)``; rows without labels have none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates that mix all documents to ``CLEAN_MIX``."""
    labels = label_domains(read_corpus(spark, data_dir, "labels"))
    return mix_domains(read_corpus(spark, data_dir, "documents"), labels, CLEAN_MIX)
