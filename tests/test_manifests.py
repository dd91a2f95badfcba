"""Genome manifest jobs checked against a plain-Python parse of the raw CSV lines."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from brute import read_rows, split_quoted, unquote
from cohortkit.plans import genome_manifest as gm
from cohortkit.sources.tables import SEQUENCING_COLUMNS

SUFFIX = re.compile(r"(_GL|_T1_REPEAT1|_T1|_T2|_CLL)$")


def parse(data_dir):
    files = defaultdict(dict)
    for r in read_rows(data_dir, "manifest_lines"):
        files[r["file_name"]][r["line_no"]] = r["line"]
    out = []
    report = {}
    for f, lines in files.items():
        header = [unquote(x) for x in split_quoted(lines.get(7, ""), ",")]
        named = "Sample ID" in header and "Sample Well" in header
        ip, wp = (header.index("Sample ID"), header.index("Sample Well")) if named else (0, 1)
        n_data = kept = repaired = 0
        for no in sorted(k for k in lines if k > 7):
            n_data += 1
            vals = [unquote(x) or None for x in split_quoted(lines[no], ",")]
            sid = vals[ip] if ip < len(vals) else None
            well = vals[wp] if wp < len(vals) else None
            if sid is None or well is None:
                continue
            kept += 1
            fixed = re.sub(r"_([A-H])([0-9])$", r"_\g<1>0\2", well.replace("_DNA", "-DNA"))
            repaired += fixed != well
            out.append((f, sid, fixed, SUFFIX.sub("", sid)))
        report[f] = ("named" if named else "positional", n_data, kept, n_data - kept, repaired)
    return out, report


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_build_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    samples, report = parse(data_dir)
    deliveries = defaultdict(list)
    for r in read_rows(data_dir, "delivery_report"):
        deliveries[r["platekey"]].append(r)
    want = Counter()
    for _, sid, well, pid in samples:
        for d in deliveries.get(well) or [None]:
            v = d["delivery_version"] if d else None
            build = None if v is None else ("b37" if v in ("V1", "V2", "V3") else "b38")
            rest = tuple(d[c] for c in gm.DELIVERY_COLUMNS) if d else (None,) * len(gm.DELIVERY_COLUMNS)
            want[(well, sid, pid, *rest, build)] += 1
    got = Counter(tuple(r) for r in gm.genome_manifest_build(spark, data_dir).collect())
    assert got == want
    got_report = {r.file_name: tuple(r)[1:] for r in gm.manifest_file_report(spark, data_dir).collect()}
    assert got_report == report
    no_delivery = {}
    for f, sid, well, _ in samples:
        if well not in deliveries:
            no_delivery[(well, sid)] = min(f, no_delivery.get((well, sid), f))
    got_nd = {(r.sample_well, r.sample_id): r.file_name for r in gm.manifest_wells_without_delivery(spark, data_dir).collect()}
    assert got_nd == no_delivery


def test_merge_keeps_latest_delivery_per_well(spark, small_dir, scratch_dir):
    data = gm.sequencing_manifest_merge(spark, small_dir)
    rows = data.collect()
    new_wells = {r.sample_well for r in gm.genome_manifest_build(spark, small_dir).collect()}
    per_well = Counter(r.sample_well for r in rows if r.sample_well in new_wells)
    assert set(per_well.values()) == {1}
    assert data.columns == SEQUENCING_COLUMNS
    store = gm.SequencingStore(spark, f"{scratch_dir}/seq")
    store.initialise(spark.read.parquet(f"{small_dir}/sequencing_manifest.parquet"))
    new = gm.genome_manifest_build(spark, small_dir)
    store.merge(new)
    once = Counter(tuple(r) for r in store.current().collect())
    store.merge(new)
    assert Counter(tuple(r) for r in store.current().collect()) == once
    assert once == Counter(tuple(r) for r in rows)
