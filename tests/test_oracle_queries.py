"""Queries stated as SQL are compared with DuckDB over the same tables: the smallest scale
and the odd-rows copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from cohortkit.streaming import consent_edits as ce
from oracle import assert_same


def test_edit_stream_matches_sql(spark, small_dir, scratch_dir):
    df = ce.consent_edit_stream_state(spark, small_dir, work_dir=scratch_dir)
    assert_same(df, ce.CONSENT_EDIT_STREAM_STATE_SQL, small_dir)
