"""Landing raw pipe files, checked against a plain-Python parse of the same lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import components, land, read_rows, split_quoted
from cohortkit.functions import compose_trialno
from cohortkit.plans import file_release as fr
from cohortkit.operators.profile import approx_distinct_profile, table_dimensions
from cohortkit.sources.pipe_files import DuplicateHeaderError, land_lines


def test_split_on_small_made_up_lines(spark):
    lines = ['a|b|c', '"x|y"|z', '"a ""q"" b"|NA', '', '|', '"open|quote', 'one "mid" quote|2', '"a"|NA|']
    df = spark.createDataFrame([("f.txt", i + 2, s) for i, s in enumerate(lines)] + [("f.txt", 1, "h1|h2")],
                               "file_name string, line_no int, line string")
    landed = land_lines(df)
    got = {r.line_no: r.n_fields for r in landed.lines.collect()}
    assert [got[i + 2] for i in range(len(lines))] == [len(split_quoted(s, "|")) for s in lines]
    table = {tuple(r) for r in landed.table("f").collect()}
    assert ('x|y', 'z') in table
    assert ('a "q" b', None) in table
    assert (None, None) in table


def test_text_after_a_closing_quote_is_kept(spark):
    df = spark.createDataFrame([("f.txt", 1, "h1|h2"), ("f.txt", 2, '"a|b"c|d')], "file_name string, line_no int, line string")
    assert [tuple(r) for r in land_lines(df).table("f").collect()] == [('"a|b"c', "d")]


def test_profiles_name_every_column(spark):
    # Table E has no rows, and column C of table T only a file without rows.
    rows = [("T.txt", 1, "A|B"), ("T.txt", 2, "1|"), ("T.txt", 3, "1|NA"), ("x/T.txt", 1, "C|A"), ("E.txt", 1, "A")]
    fields = land_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).fields()
    found = sorted(tuple(r) for r in approx_distinct_profile(fields).collect())
    assert found == [("E", "A", 0, 0, 0.0), ("T", "A", 2, 0, 1.0), ("T", "B", 2, 2, 0.0), ("T", "C", 2, 2, 0.0)]
    assert sorted(tuple(r) for r in table_dimensions(fields).collect()) == [("E", 0, 1), ("T", 2, 3)]


def test_duplicate_header_fails(spark):
    df = spark.createDataFrame([("d/t.txt", 1, "A|B|A"), ("d/t.txt", 2, "1|2|3")], "file_name string, line_no int, line string")
    with pytest.raises(DuplicateHeaderError):
        land_lines(df)


def test_files_of_one_table_stack_by_name(spark):
    # Two delivery folders hold the same table with columns in another order, one with an extra column.
    rows = [
        ("a/T.txt", 1, "Id|Name"), ("a/T.txt", 2, "1|x"),
        ("b/T.txt", 1, "Extra|Id|Name"), ("b/T.txt", 2, "e|2|y"), ("b/T.txt", 3, "e|2|y|bad"),
    ]
    landed = land_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert landed.columns("T") == ["Id", "Name", "Extra"]
    assert sorted(tuple(r) for r in landed.table("T").collect()) == [("1", "x", None), ("2", "y", "e")]
    assert [tuple(r) for r in landed.quarantine().collect()] == [("b/T.txt", 3, 4, 3)]
    cat = {(r.column_name, r.ordinal) for r in landed.catalog().collect()}
    assert cat == {("Id", 1), ("Name", 2), ("Extra", 3)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_landing_matches_python_parse(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_rows(data_dir, "rialto_lines")
    tables, quarantine = land(lines)
    landed = land_lines(spark.read.parquet(f"{data_dir}/rialto_lines.parquet"))
    assert Counter(tuple(r) for r in landed.quarantine().collect()) == Counter(quarantine)
    for name, (cols, rows) in tables.items():
        assert landed.columns(name) == cols
        got = Counter(tuple(r) for r in landed.table(name).collect())
        assert got == Counter(tuple(r[c] for c in cols) for r in rows), name


def test_profiles_match_python(spark, small_dir):
    tables, _ = land(read_rows(small_dir, "rialto_lines"), "dbo_R_RIALtO_")
    got = {(r.table_name, r.column_name): (r.n_missing, r.n_rows) for r in fr.rialto_missingness_profile(spark, small_dir).collect()}
    want = {}
    for name, (cols, rows) in tables.items():
        for c in cols:
            want[(name, c)] = (sum(1 for r in rows if r[c] is None), len(rows))
    assert got == want
    dims = {r.table_name: (r.n_rows, r.n_cols) for r in fr.rialto_table_dimensions(spark, small_dir).collect()}
    assert dims == {n: (len(rows), len(cols)) for n, (cols, rows) in tables.items()}


def test_approx_distinct_within_bound(spark, small_dir):
    tables, _ = land(read_rows(small_dir, "rialto_lines"))
    for r in fr.approx_distinct_profile(spark, small_dir).collect():
        cols, rows = tables[r.table_name]
        exact = len({row[r.column_name] for row in rows if row[r.column_name] is not None})
        if exact == 0:
            assert r.n_distinct_approx == 0
        else:
            assert abs(r.n_distinct_approx - exact) <= 0.05 * exact


def test_crosswalks_match_python(spark, odd_dir):
    lines = read_rows(odd_dir, "rialto_lines")
    tables, _ = land(lines, "dbo_R_RIALtO_")
    want = set()
    for cols, rows in tables.values():
        if {"PersonId", "PatientNo", "HospitalSite"} <= set(cols):
            for r in rows:
                v = (r["PersonId"], r["PatientNo"], r["HospitalSite"])
                if all(x is not None and x.isascii() and x.isdigit() for x in v):
                    p, n, s = (int(x) for x in v)
                    want.add((p, n, s, f"{s:03d}-{n:04d}"))
    assert {tuple(r) for r in fr.rialto_crosswalk(spark, odd_dir).collect()} == want

    tables, _ = land(lines, "dbo_R_CLL210_")
    want = set()
    for name, (cols, rows) in tables.items():
        key = "REGTrialNo" if name.endswith("Registration1") else "PatientNo"
        if "PersonId" in cols and key in cols:
            for r in rows:
                pid, packed = r["PersonId"], r[key]
                if pid and pid.isascii() and pid.isdigit() and packed and packed.isascii() and packed.isdigit() and len(packed) > 4:
                    want.add((int(pid), f"{int(packed[:-4]):03d}-{packed[-4:]}"))
    assert {tuple(r) for r in fr.cll210_crosswalk(spark, odd_dir).collect()} == want


def test_dob_failures_and_deny_list(spark, small_dir):
    tables, _ = land(read_rows(small_dir, "rialto_lines"))
    got = Counter({(r.table_name, r.column_name, r.value): r.n for r in fr.dob_year_failures(spark, small_dir).collect()})
    import re, datetime as dt

    def ok(v):
        m = re.fullmatch(r"([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2})( .*)?", v)
        if not m:
            return False
        try:
            dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
            return True
        except ValueError:
            return False

    want = Counter()
    for name, (cols, rows) in tables.items():
        col = "REGDOB" if name.endswith("_Registration1") else ("QL30Birthdate" if name.endswith("_frmQOL_eortc") else None)
        if col in cols:
            for r in rows:
                if r[col] is not None and not ok(r[col]):
                    want[(name, col, r[col])] += 1
    assert got == want
    assert fr.deny_list_check(spark, small_dir).count() == 0


def test_compose_never_null_for_digits(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert df.select(compose_trialno(F.col("a"), F.col("b"))).first()[0] == "001-0002"


def test_components_brute_force(spark, small_dir):
    from cohortkit.plans.reconciliation import identifier_clusters

    edges = []
    for r in read_rows(small_dir, "consent_manifest"):
        if r["trialno"] is not None and r["patientid"] is not None:
            edges.append(("T:" + r["trialno"], "P:" + r["patientid"]))
    for r in read_rows(small_dir, "trialno_links"):
        edges.append(("T:" + r["trialno"], f"N:{r['study']}:{r['patno']}"))
    for r in read_rows(small_dir, "biobank_rows"):
        if r["trialno"] is not None and r["patientid"] is not None:
            edges.append(("P:" + r["patientid"], "T:" + r["trialno"]))
    want = components(edges)
    got = {r.node: r for r in identifier_clusters(spark, small_dir).collect()}
    assert set(got) == set(want)
    sizes = Counter(want.values())
    for node, root in want.items():
        assert got[node].cluster == root
        assert got[node].cluster_size == sizes[root]


def test_landing_summary_and_catalog_match_python(spark, small_dir, scratch_dir):
    lines = read_rows(small_dir, "rialto_lines")
    tables, _ = land(lines)
    files = Counter(r["file_name"].rsplit("/", 1)[-1][:-4] for r in lines if r["line_no"] == 1)
    got = {r.table_name: (r.n_files, r.n_rows, r.n_cols) for r in fr.clinical_file_landing(spark, small_dir, f"{scratch_dir}/land").collect()}
    assert got == {n: (files[n], len(rows), len(cols)) for n, (cols, rows) in tables.items()}
    cat = {(r.table_name, r.column_name): r.ordinal for r in fr.column_catalog(spark, small_dir).collect()}
    assert cat == {(n, c): i + 1 for n, (cols, _) in tables.items() for i, c in enumerate(cols)}
    proj = {r.table_name: (r.column_list, r.n_columns) for r in fr.base_projections(spark, small_dir).collect()}
    assert proj == {n: (", ".join(cols), len(cols)) for n, (cols, _) in tables.items()}


def test_lines_of_one_file_stay_spread_over_tasks(spark):
    rows = [("a/T.txt", 1, "A|B")] + [("a/T.txt", i, f"{i}|x") for i in range(2, 4001)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(8, "line_no")
    table = land_lines(lines).table("T").withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in table.groupBy("task").count().collect()]
    assert sum(per_task) == 3999 and max(per_task) < 1500
