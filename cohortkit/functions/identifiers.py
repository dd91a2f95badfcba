"""Identifier formats and repairs: trial numbers, patient ids, plate keys, sample ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sample-id suffixes of the sequencing lab: germline first, then tumour suffixes.
GERMLINE_SUFFIX = "_GL"
SAMPLE_SUFFIXES = ["_GL", "_T1", "_T2", "_CLL", "_T1_REPEAT1"]

# Whole-value identifier formats (ASCII, case-sensitive).
TRIALNO_PATTERN = r"^[0-9]{3,}-[0-9]{4,}\z"
PATIENTID_PATTERN = r"^[A-Z][0-9]+[A-Z]\z"
PLATEKEY_PATTERN = r"^LP[0-9]{7}-DNA_[A-H](0[1-9]|1[0-2])\z"

# Tag some biobank workbooks append to patient ids.
CLL210_TAG = " (CLL210)"


def _pad(n: Column, width: int) -> Column:
    """Zero-pad a non-negative integer to at least ``width`` digits without truncating."""
    s = n.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def compose_trialno(site: Column, number: Column) -> Column:
    """'SSS-NNNN' from a site and patient number, padded but never truncated; NULL if either is."""
    return F.when(site.isNotNull() & number.isNotNull(), F.concat(_pad(site, 3), F.lit("-"), _pad(number, 4)))


def unpack_trialno(packed: Column) -> Column:
    """Unpack a site*10000+patient number written as digits: 110675 gives '011-0675'.

    Four digits or fewer (no site), NULL, or text that is not all ASCII digits give NULL.
    """
    digits = packed.rlike(r"^[0-9]{5,}$")
    # Text arithmetic, so arbitrarily long digit strings never overflow an integer type.
    site_txt = F.substring(packed, F.lit(1), F.length(packed) - 4)
    site_trim = F.regexp_replace(site_txt, r"^0+(?=[0-9])", "")
    site_pad = F.when(F.length(site_trim) >= 3, site_trim).otherwise(F.lpad(site_trim, 3, "0"))
    patient = F.substring(packed, -4, 4)
    return F.when(digits, F.concat(site_pad, F.lit("-"), patient))


def patient_from_sample(sample_id: Column) -> Column:
    """Patient id: the sample id without one trailing known suffix; other suffixes stay."""
    return F.regexp_replace(sample_id, r"(_GL|_T1_REPEAT1|_T1|_T2|_CLL)$", "")


def repair_well(well: Column) -> Column:
    """Plate-key repair: '_DNA' becomes '-DNA', a final '_<A-H><digit>' gets a zero."""
    fixed = F.replace(well, F.lit("_DNA"), F.lit("-DNA"))
    return F.regexp_replace(fixed, r"_([A-H])([0-9])$", "_$10$2")


def strip_tag(c: Column, tag: str = CLL210_TAG) -> Column:
    """Remove every occurrence of a literal tag; NULL stays NULL."""
    return F.replace(c, F.lit(tag), F.lit(""))


def normalise_trialno(c: Column) -> Column:
    """Replace every '/' by '-', without padding or trimming."""
    return F.translate(c, "/", "-")


def genome_build(version: Column) -> Column:
    """'b37' for delivery versions V1-V3, 'b38' for any other version, NULL when unknown."""
    return F.when(version.isin("V1", "V2", "V3"), "b37").when(version.isNotNull(), "b38")


def is_germline(sample_id: Column) -> Column:
    """Germline when the sample id contains '_GL' anywhere; NULL ids are tumour."""
    return F.coalesce(sample_id.contains(GERMLINE_SUFFIX), F.lit(False))
