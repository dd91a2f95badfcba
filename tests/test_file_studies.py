"""File-backed study jobs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest

from brute import land, read_rows
from cohortkit.plans import file_release as fr
from cohortkit.plans import interpretation as ie
from cohortkit.plans.reconciliation import harvest_trialnos
from cohortkit.sinks.publish import ReleaseCheckError
from cohortkit.sources.tables import SEQUENCING_COLUMNS


def elig(r):
    v, d, q = r["valid_consent"], r["patient_deceased"], r["outstanding_consent_query"]
    either = True if (v or d) else (None if (v is None or d is None) else False)
    notq = None if q is None else (not q)
    if either is False or notq is False:
        return False
    if either is None or notq is None:
        return None
    return True


def digits(x):
    return x is not None and x.isascii() and x.isdigit()


def rialto_crosswalk(tables):
    out = set()
    for cols, rows in tables.values():
        if {"PersonId", "PatientNo", "HospitalSite"} <= set(cols):
            for r in rows:
                v = (r["PersonId"], r["PatientNo"], r["HospitalSite"])
                if all(digits(x) for x in v):
                    p, n, s = (int(x) for x in v)
                    out.add((p, n, s, f"{s:03d}-{n:04d}"))
    return out


def cll210_crosswalk(tables):
    out = set()
    for name, (cols, rows) in tables.items():
        key = "REGTrialNo" if name.endswith("Registration1") else "PatientNo"
        if "PersonId" in cols and key in cols:
            for r in rows:
                if digits(r["PersonId"]) and digits(r[key]) and len(r[key]) > 4:
                    out.add((int(r["PersonId"]), f"{int(r[key][:-4]):03d}-{r[key][-4:]}"))
    return out


def manifest(xw, consent, sequenced, ids):
    """Full outer join on trialno; xw rows are tuples ending in trialno."""
    rows = []
    matched_c = set()
    for x in xw:
        hits = [c for c in consent if c["trialno"] is not None and c["trialno"] == x[-1]]
        for c in hits:
            matched_c.add(c["consent_id"])
            rows.append((x, c))
        if not hits:
            rows.append((x, None))
    for c in consent:
        if c["consent_id"] not in matched_c:
            rows.append((None, c))
    out = []
    for x, c in rows:
        flags = ["consent_id", "patientid", "valid_consent", "patient_deceased", "outstanding_consent_query", "partial_consent"]
        cv = tuple(c[f] if c else None for f in flags)
        pid = c["patientid"] if c else None
        out.append(
            (x[-1] if x else c["trialno"],) + (tuple(x[:ids]) if x else (None,) * ids) + cv
            + (pid is not None and pid in sequenced, elig(c) if c else None)
        )
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_manifests_and_genomes(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_rows(data_dir, "rialto_lines")
    consent = read_rows(data_dir, "consent_manifest")
    seq = read_rows(data_dir, "sequencing_manifest")
    sequenced = {s["patientid"] for s in seq if s["patientid"] is not None}
    for study, spec_xw, ids, fn_m, fn_g in (
        ("Rialto", rialto_crosswalk(land(lines, "dbo_R_RIALtO_")[0]), 3, fr.rialto_participant_manifest, fr.rialto_genomes),
        ("CLL210", cll210_crosswalk(land(lines, "dbo_R_CLL210_")[0]), 1, fr.cll210_participant_manifest, fr.cll210_genomes),
    ):
        rows = [c for c in consent if c["trial"] == study]
        if study == "Rialto":
            xw = [(p, n, s, t) for p, n, s, t in spec_xw]
        else:
            xw = [(p, t) for p, t in spec_xw]
        want = manifest(xw, rows, sequenced, ids)
        got = [tuple(r) for r in fn_m(spark, data_dir).collect()]
        assert Counter(got) == Counter(want), study
        eligible_pids = {m[1 + ids + 1] for m in want if m[-1] is True and m[1 + ids + 1] is not None}
        ident = [(m[1 + ids + 1], (m[0],) + m[1 : 1 + ids]) for m in want if m[1 + ids + 1] is not None]
        want_g = Counter()
        for s in seq:
            if s["patientid"] in eligible_pids:
                base = tuple(s[c] for c in SEQUENCING_COLUMNS)
                hits = [v for p, v in ident if p == s["patientid"]]
                for h in hits or [(None,) * (1 + ids)]:
                    want_g[base + h] += 1
        assert Counter(tuple(r) for r in fn_g(spark, data_dir).collect()) == want_g, study


def year_of(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2})( .*)?", text)
    if not m:
        return None
    try:
        dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return int(m.group(1))


def test_registration_and_entities(spark, small_dir):
    lines = read_rows(small_dir, "rialto_lines")
    consent = read_rows(small_dir, "consent_manifest")
    tables, _ = land(lines, "dbo_R_RIALtO_")
    xw = rialto_crosswalk(tables)
    rows = [c for c in consent if c["trial"] == "Rialto"]
    ok_trialnos = {c["trialno"] for c in rows if elig(c) is True and c["trialno"] is not None}
    ok_people = {p for p, n, s, t in xw if t in ok_trialnos}
    trialnos = {}
    for p, n, s, t in xw:
        trialnos.setdefault(p, []).append(t)
    cols, reg = tables["dbo_R_RIALtO_Registration1"]
    want = Counter()
    for r in reg:
        pid = int(r["PersonId"]) if digits(r["PersonId"]) else None
        if pid in ok_people:
            for t in trialnos.get(pid, [None]):
                want[(t, "RTH", r["REGSex"], year_of(r["REGDOB"]), True, True, False, False)] += 1
    assert Counter(tuple(r) for r in ie.participant_entity(spark, small_dir).collect()) == want


def test_matched_pairs_cover_every_sample(spark, small_dir):
    genomes = fr.rialto_genomes(spark, small_dir).collect()
    germ = [(g.trialno, g.sample_well) for g in genomes if g.sample_id and "_GL" in g.sample_id]
    tum = [(g.trialno, g.sample_well) for g in genomes if not (g.sample_id and "_GL" in g.sample_id)]
    want = Counter()
    for t, w in germ:
        partners = [tw for tt, tw in tum if t is not None and tt == t]
        for p in partners or [None]:
            want[(t, w, p)] += 1
    for t, w in tum:
        if t is None or not any(gt == t for gt, _ in germ):
            want[(t, None, w)] += 1
    assert Counter(tuple(r) for r in ie.matched_samples_entity(spark, small_dir).collect()) == want


def test_free_text_review(spark, small_dir):
    policy = read_rows(small_dir, "release_policy")
    review = {p["column_name"] for p in policy if p["study"] == "CLL210" and p["action"] == "review"}
    job = fr.FileStudyRelease(spark, small_dir, fr.CLL210)
    want = Counter()
    for name, df in job.release_tables().items():
        for col in sorted(review & set(df.columns)):
            for (v,) in df.select(col).collect():
                if v is not None:
                    want[(name, col, v)] += 1
    got = {(r.table_name, r.column_name, r.value): r.n_rows for r in fr.cll210_free_text_review(spark, small_dir).collect()}
    assert got == dict(want)


def test_sample_entities_match_python(spark, small_dir):
    release = fr.FileStudyRelease(spark, small_dir, fr.RIALTO).release_tables()
    genomes = [r.asDict() for r in release["genomes"].collect()]
    baseline = [r.asDict() for r in release[ie.BASELINE].collect()]

    def partners(t):
        return [b for b in baseline if t is not None and b["TrialNo"] == t] or [None]

    want_g, want_t = Counter(), Counter()
    for g in genomes:
        germ = g["sample_id"] is not None and "_GL" in g["sample_id"]
        for b in partners(g["trialno"]):
            if germ:
                want_g[(g["trialno"], g["sample_well"], g["sample_id"], "RTH", "SALIVA", "ORAGENE", "DNA", "CLL",
                        b["sample_sal_date"] if b else None)] += 1
            else:
                cells = b["BMT_CLLCells"] if b else None
                try:
                    content = float(cells) if cells is not None else None
                except ValueError:
                    content = None
                want_t[(g["trialno"], g["sample_well"], g["sample_id"], "RTH", g["sample_id"], "CLL", "HAEMONC",
                        "CHRONIC_LYMPHOCYTIC_LEUKAEMIA", "PRIMARY", "BLOOD", "EDTA", "NA",
                        b["sample_40_date"] if b else None, content)] += 1
    assert Counter(tuple(r) for r in ie.germline_samples_entity(spark, small_dir).collect()) == want_g
    assert Counter(tuple(r) for r in ie.tumour_samples_entity(spark, small_dir).collect()) == want_t


@pytest.mark.parametrize("study", [fr.RIALTO, fr.CLL210], ids=lambda s: s.name)
def test_released_trialnos_are_those_of_the_built_release(spark, small_dir, odd_dir, study):
    for folder in (small_dir, odd_dir):
        job = fr.FileStudyRelease(spark, folder, study, stage=False)
        built = {r.trialno for r in harvest_trialnos(job.release_tables()).collect()}
        assert built and {r.trialno for r in job.released_trialnos().collect()} == built


def test_a_misspelt_denied_column_stops_the_release(spark, small_dir, scratch_dir):
    for name in os.listdir(small_dir):
        if name != "release_policy.parquet":
            os.symlink(f"{small_dir}/{name}", f"{scratch_dir}/{name}")
    policy = spark.read.parquet(f"{small_dir}/release_policy.parquet")
    typo = spark.createDataFrame([("Rialto", None, "NHSNumbr", "drop")], policy.schema)  # a made-up typing error
    policy.unionByName(typo).write.parquet(f"{scratch_dir}/release_policy.parquet")
    assert [tuple(r) for r in fr.deny_list_check(spark, scratch_dir).collect()] == [("Rialto", "NHSNumbr")]
    with pytest.raises(ReleaseCheckError):
        fr.rialto_release(spark, scratch_dir, root=f"{scratch_dir}/out", release_date="d")
    assert not os.path.exists(f"{scratch_dir}/out")
