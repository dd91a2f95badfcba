"""Property tests on generated small tables with NULL flags, NULL keys, repeated rows and
near-miss labels: only eligible participants are released, filters are idempotent, and
germline and tumour samples partition the genomes."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions import is_germline
from cohortkit.operators.cohort import cohort_links, filter_to_cohort

FLAG = st.sampled_from([True, False, None])
LABEL = st.sampled_from(["Admire", "admire", "Admire ", "Arctic"])
TRIALNO = st.sampled_from(["001-0001", "001-0002", "1-2", None, "002-0003"])
PATNO = st.sampled_from([1, 2, 3, None])

consent_rows = st.lists(st.tuples(LABEL, TRIALNO, FLAG, FLAG, FLAG), max_size=12)
link_rows = st.lists(st.tuples(st.sampled_from(["Admire", "Arctic"]), TRIALNO.filter(lambda x: x is not None), PATNO.filter(lambda x: x is not None)), max_size=10)
form_rows = st.lists(st.tuples(st.sampled_from(["Admire", "Arctic"]), PATNO, st.sampled_from(["a", "b"])), max_size=12)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def eligible(v, d, q):
    either = True if (v or d) else (None if (v is None or d is None) else False)
    notq = None if q is None else (not q)
    return either is True and notq is True


@SETTINGS
@given(consent=consent_rows, links=link_rows, forms=form_rows)
def test_only_eligible_participants_are_released(spark, consent, links, forms):
    c = spark.createDataFrame(
        consent, "trial string, trialno string, valid_consent boolean, patient_deceased boolean, outstanding_consent_query boolean"
    )
    link = spark.createDataFrame(links, "study string, trialno string, patno long")
    form = spark.createDataFrame(forms, "study string, patno long, x string").where(F.col("study") == "Admire")
    cohort = cohort_links(link, c, "Admire", ["Admire"])
    released = filter_to_cohort(form, cohort.select("patno"), "patno")

    ok_trialnos = {t for (lab, t, v, d, q) in consent if lab == "Admire" and t is not None and eligible(v, d, q)}
    ok_links = Counter((t, p) for (s, t, p) in links if s == "Admire" and t in ok_trialnos)
    assert Counter(tuple(r) for r in cohort.collect()) == ok_links
    ok_patnos = {p for (_, p) in ok_links}
    want = Counter(r for r in forms if r[0] == "Admire" and r[1] is not None and r[1] in ok_patnos)
    assert Counter(tuple(r) for r in released.collect()) == want
    again = filter_to_cohort(released, cohort.select("patno"), "patno")
    assert Counter(tuple(r) for r in again.collect()) == want


@SETTINGS
@given(ids=st.lists(st.one_of(st.none(), st.text(alphabet="AB_GLT1", max_size=6)), max_size=15))
def test_germline_and_tumour_partition_samples(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "sample_id string")
    germ = df.where(is_germline(F.col("sample_id"))).count()
    tum = df.where(~is_germline(F.col("sample_id"))).count()
    assert germ + tum == len(ids)
    assert germ == sum(1 for i in ids if i is not None and "_GL" in i)
