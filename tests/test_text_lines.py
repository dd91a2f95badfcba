"""Raw files on disk become numbered lines that land like the line tables."""

from __future__ import annotations

import os

from cohortkit.sources.pipe_files import land_lines
from cohortkit.sources.text_lines import read_line_files


def test_files_become_numbered_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "clinical", "001")
    os.makedirs(folder)
    # A made-up two-row clinical export with a quoted pipe and an empty value.
    with open(os.path.join(folder, "dbo_R_Test_Table.txt"), "w", encoding="utf-8") as fh:
        fh.write('PersonId|Comments\n1|"a | b"\n2|\n')
    lines = read_line_files(spark, os.path.join(scratch_dir, "clinical"))
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [
        ("001/dbo_R_Test_Table.txt", 1, "PersonId|Comments"),
        ("001/dbo_R_Test_Table.txt", 2, '1|"a | b"'),
        ("001/dbo_R_Test_Table.txt", 3, "2|"),
    ]
    table = land_lines(lines).table("dbo_R_Test_Table")
    assert sorted(tuple(r) for r in table.collect()) == [("1", "a | b"), ("2", None)]
