"""Column expressions shared by every job. All are native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from cohortkit.functions.consent import eligibility, is_eligible, linkage_category
from cohortkit.functions.dates import birth_year, dob_text_year, mid_month_date, require_month_text, valid_month_text
from cohortkit.functions.identifiers import (
    compose_trialno,
    genome_build,
    is_germline,
    normalise_trialno,
    patient_from_sample,
    repair_well,
    strip_tag,
    unpack_trialno,
)

__all__ = [
    "birth_year",
    "compose_trialno",
    "dob_text_year",
    "eligibility",
    "genome_build",
    "is_eligible",
    "is_germline",
    "linkage_category",
    "mid_month_date",
    "normalise_trialno",
    "patient_from_sample",
    "repair_well",
    "require_month_text",
    "strip_tag",
    "unpack_trialno",
    "valid_month_text",
]
