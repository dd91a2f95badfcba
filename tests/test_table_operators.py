"""Table-set helpers on small made-up tables."""

from __future__ import annotations

import pytest

from cohortkit.operators.tables import keep_present, rename_positional, run_table_queries, stack_tables


def test_table_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "a long, w string")
    assert rename_positional(a, ["id", "well"]).columns == ["id", "well"]
    with pytest.raises(ValueError):
        rename_positional(a, ["only"])
    assert keep_present(a, ["w", "missing", "a"]).columns == ["w", "a"]
    b = spark.createDataFrame([("y", 2)], "w string, extra long")
    rows = {tuple(r) for r in stack_tables([a, b]).collect()}
    assert rows == {(1, "x", None), (None, "y", 2)}
    out = run_table_queries(spark, {"src": a}, {"t": "SELECT a * 10 AS a10 FROM src"})
    assert out["t"].first().a10 == 10
