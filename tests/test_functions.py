"""Column expressions on small rows built here, including odd ones (NULLs, padding, junk)."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from cohortkit.functions import (
    compose_trialno,
    dob_text_year,
    eligibility,
    genome_build,
    is_eligible,
    is_germline,
    linkage_category,
    mid_month_date,
    normalise_trialno,
    patient_from_sample,
    repair_well,
    strip_tag,
    unpack_trialno,
    valid_month_text,
)


def _one(spark, expr, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_eligibility_all_27_combinations(spark):
    vals = [True, False, None]
    rows = list(itertools.product(vals, vals, vals))
    df = spark.createDataFrame(rows, "valid_consent boolean, patient_deceased boolean, outstanding_consent_query boolean")
    got = df.select("*", eligibility().alias("e"), is_eligible().alias("ok")).collect()
    for r in got:
        v, d, q = r.valid_consent, r.patient_deceased, r.outstanding_consent_query
        either = True if (v or d) else (None if (v is None or d is None) else False)
        notq = None if q is None else (not q)
        if either is False or notq is False:
            want = False
        elif either is None or notq is None:
            want = None
        else:
            want = True
        assert r.e == want, (v, d, q)
        assert r.ok == (want is True)


def test_eligibility_examples(spark):
    rows = [(True, None, False, True), (False, True, False, True), (False, False, False, False), (True, True, True, False),
            (False, None, False, None), (True, False, None, None), (None, None, True, False)]
    df = spark.createDataFrame(rows, "v boolean, d boolean, q boolean, want boolean")
    for r in df.select("want", eligibility("v", "d", "q").alias("e")).collect():
        assert r.e == r.want


def test_month_texts(spark):
    values = ["1/2011", "01/2011", "12/2020", "13/2011", "00/2012", "2011", " 04/2012 ", "", "04/12", None, "4/2012x"]
    got = _one(spark, mid_month_date(F.col("s")), values, "s string")
    assert got[:3] == [dt.date(2011, 1, 15), dt.date(2011, 1, 15), dt.date(2020, 12, 15)]
    assert got[3:] == [None] * 8
    ok = _one(spark, valid_month_text(F.col("s")), values, "s string")
    assert ok == [True, True, True, False, False, False, False, False, False, True, False]


def test_birth_year_texts(spark):
    values = ["1950-03-02", "1950/03/02", "1950-03-02 00:00:00", "02/03/1950", "unknown", "1950-02-30", None, "1950-3-2"]
    assert _one(spark, dob_text_year(F.col("s")), values, "s string") == [1950, 1950, 1950, None, None, None, None, None]


def test_compose_trialno_pads_never_truncates(spark):
    df = spark.createDataFrame([(11, 675), (1234, 5), (None, 3), (1, None)], "site long, n long")
    got = [r[0] for r in df.select(compose_trialno(F.col("site"), F.col("n"))).collect()]
    assert got == ["011-0675", "1234-0005", None, None]


def test_unpack_trialno(spark):
    values = ["110675", "10001", "1234", "", None, "12a456", "0000675", "123450001"]
    assert _one(spark, unpack_trialno(F.col("s")), values, "s string") == [
        "011-0675", "001-0001", None, None, None, None, "000-0675", "12345-0001"
    ]


def test_patient_from_sample(spark):
    values = ["A1B_GL", "A1B_T1", "A1B_T2", "A1B_CLL", "A1B_T1_REPEAT1", "A1B_T3", "A1B_GL_2", "A1B", None]
    assert _one(spark, patient_from_sample(F.col("s")), values, "s string") == [
        "A1B", "A1B", "A1B", "A1B", "A1B", "A1B_T3", "A1B_GL_2", "A1B", None
    ]


def test_repair_well(spark):
    values = ["LP1234567-DNA_A1", "LP1234567_DNA_A01", "LP1234567_DNA_H9", "LP1234567-DNA_A10", None]
    assert _one(spark, repair_well(F.col("s")), values, "s string") == [
        "LP1234567-DNA_A01", "LP1234567-DNA_A01", "LP1234567-DNA_H09", "LP1234567-DNA_A10", None
    ]


def test_biobank_cleaning(spark):
    assert _one(spark, strip_tag(F.col("s")), ["A1B (CLL210)", "A1B", None, " (CLL210) (CLL210)x"], "s string") == [
        "A1B", "A1B", None, "x"
    ]
    assert _one(spark, normalise_trialno(F.col("s")), ["011/0675", "11/675/", None], "s string") == ["011-0675", "11-675-", None]


def test_genome_build_and_germline(spark):
    assert _one(spark, genome_build(F.col("s")), ["V1", "V2", "V3", "V4", "V6", None], "s string") == [
        "b37", "b37", "b37", "b38", "b38", None
    ]
    assert _one(spark, is_germline(F.col("s")), ["X_GL", "X_GL_2", "X_T1", None, "GLX"], "s string") == [
        True, True, False, False, False
    ]


def test_linkage_categories_all_16(spark):
    rows = list(itertools.product([False, True], repeat=4))
    df = spark.createDataFrame(rows, "c boolean, g boolean, p boolean, t boolean")
    got = {
        (r.c, r.g, r.p, r.t): r.cat
        for r in df.select("*", linkage_category(F.col("c"), F.col("g"), F.col("p"), F.col("t")).alias("cat")).collect()
    }

    def code(bits):
        return got[tuple(b == "1" for b in bits)]

    assert code("0110") == "suspect_trialno"
    assert code("1001") == "suspect_patientid"
    assert code("0011") == code("0111") == "no_clinical_data"
    assert code("1111") == "all_agree"
    assert code("0000") == "no_external_record"
    assert code("0100") == "sequenced_unlinked"
    assert code("1100") == code("1101") == code("1110") == "linked_biobank_differs"
    for bits in ("0001", "0010", "0101", "1010", "1011"):
        assert code(bits) == "partial_biobank_match"
    assert code("1000") is None
