"""Identifying values inside released texts, against a search of every text for every value."""

from __future__ import annotations

import re
from collections import Counter

from brute import land, read_rows
from cohortkit.plans.file_release import CLL210, RIALTO, FileStudyRelease
from cohortkit.plans.text_leaks import IDENTIFYING_COLUMNS, released_text_leaks, values_in_texts


def occurs(value: str, text: str) -> bool:
    value, text = (re.sub(r"\s+", " ", x).lower() for x in (value, text))
    return re.search(rf"(?<![^\W_]){re.escape(value)}(?![^\W_])", text) is not None


def test_values_stand_alone_in_any_case_and_spacing(spark):
    # Names and texts are made up for the test.
    values = ["Dr A. Smith", "dr a. smith", "O'Neil", "Åse", "12 34", "?!", r"x\Ey", "", "  ", None]
    texts = ["Seen by DR  A.\tSMITH.", "Dr A. Smithson", "(o'neil)", "åse, 12\n34", "112 34", "what?!", r"x\Ey", "_Åse_", "", None]
    found = values_in_texts(spark.createDataFrame([(v,) for v in values], "value string"), spark.createDataFrame([(t,) for t in texts], "text string"))
    want = {(t, v) for t in texts if t for v in values if v and v.strip() and occurs(v, t)}
    assert ("Seen by DR  A.\tSMITH.", "dr a. smith") in want
    assert Counter((r.text, r.value) for r in found.collect()) == Counter(want)


def test_leaks_of_both_studies(spark, small_dir):
    tables, _ = land(read_rows(small_dir, "rialto_lines"))
    values = {r[c].strip() for _, rows in tables.values() for r in rows for c in IDENTIFYING_COLUMNS if r.get(c)} - {""}
    want = Counter()
    for study in (RIALTO, CLL210):
        for name, table in FileStudyRelease(spark, small_dir, study).release_tables().items():
            if name == "genomes":
                continue
            cells = Counter((c, str(x)) for row in table.collect() for c, x in row.asDict().items() if x is not None)
            for (column, text), n in cells.items():
                for value in values:
                    if value.lower().split()[0] in text.lower() and occurs(value, text):
                        want[study.name, name, column, value] += n
    found = released_text_leaks(spark, small_dir)
    assert {tuple(r)[:4]: r.n_rows for r in found.collect()} == want
