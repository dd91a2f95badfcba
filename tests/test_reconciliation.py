"""Identifier reconciliation checked against a plain-Python version of its rules, given the
trial numbers of the built releases."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from brute import read_rows
from cohortkit.plans import reconciliation as rc
from cohortkit.sources import database as db

def category(c, g, p, t):
    bits = "".join("1" if x else "0" for x in (c, g, p, t))
    if bits == "0110":
        return "suspect_trialno"
    if bits == "1001":
        return "suspect_patientid"
    if not c and p and t:
        return "no_clinical_data"
    if bits == "1111":
        return "all_agree"
    if bits == "0000":
        return "no_external_record"
    if bits == "0100":
        return "sequenced_unlinked"
    if c and g and not (p and t):
        return "linked_biobank_differs"
    if p or t:
        return "partial_biobank_match"
    return None


def test_reconciliation_matches_python(spark, small_dir):
    consent = read_rows(small_dir, "consent_manifest")
    biobank = [
        (
            None if r["patientid"] is None else r["patientid"].replace(" (CLL210)", ""),
            None if r["trialno"] is None else r["trialno"].replace("/", "-"),
        )
        for r in read_rows(small_dir, "biobank_rows")
    ]
    bp = {p for p, _ in biobank if p is not None}
    bt = {t for _, t in biobank if t is not None}
    seq = {r["patientid"] for r in read_rows(small_dir, "sequencing_manifest") if r["patientid"] is not None}
    released = {k: {r.trialno for r in df.collect()} for k, df in rc.release_trialnos(spark, small_dir).items()}
    pairs = set(biobank)
    want = Counter()
    for r in consent:
        pid, tno = r["patientid"], r["trialno"]
        p, t, g = pid in bp, tno in bt, pid in seq
        cd = {k: tno is not None and tno in v for k, v in released.items()}
        c = any(cd.values())
        base = (r["consent_id"], r["trial"], tno, pid, p, t, g, cd["admire"], cd["arctic"], cd["cll210"], cd["rialto"], c, category(c, g, p, t))
        by_pid = [bt_ for bp_, bt_ in pairs if pid is not None and bp_ == pid] or [None]
        by_tno = [bp_ for bp_, bt_ in pairs if tno is not None and bt_ == tno] or [None]
        for x in by_pid:
            for y in by_tno:
                want[base + (x, y)] += 1
    got = Counter(tuple(r) for r in rc.identifier_reconciliation(spark, small_dir).collect())
    assert got == want
    per = Counter((k[1], k[12]) for k in {k[0]: k for k in want}.values())
    assert {(r.trial, r.category): r.n_rows for r in rc.linkage_category_counts(spark, small_dir).collect()} == dict(per)


def test_study_extract_keeps_study_rows(spark, small_dir, scratch_dir):
    got = {r.table_name: (r.n_rows, r.n_cols) for r in db.study_schema_extract(spark, small_dir, "Admire", f"{scratch_dir}/x").collect()}
    for name in db.STUDY_TABLES:
        rows = read_rows(small_dir, name)
        assert got[name] == (sum(1 for r in rows if r["study"] == "Admire"), len(rows[0]))


def test_extract_spreads_a_participant_with_most_rows(spark, scratch_dir):
    rows = [("Admire", f"001-{i:04}", 1 if i % 5 else i) for i in range(3000)] + [("Arctic", "002-0001", 1)]
    source = spark.createDataFrame(rows, "study string, trialno string, patno long")
    (found,) = db.extract_study(spark, lambda name: source, "Admire", f"{scratch_dir}/x", ["trialno_links"], file_rows=300).collect()
    assert (found.table_name, found.n_rows, found.n_cols) == ("trialno_links", 3000, 3)
    written = spark.read.parquet(f"{scratch_dir}/x/trialno_links")
    assert sorted(map(tuple, written.collect())) == sorted(rows[:3000])
    per_file = written.groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.min("patno").alias("least"), F.max("patno").alias("most")).collect()
    assert max(r.n for r in per_file) < 900
    ranges = sorted((r.least, r.most) for r in per_file)
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))
