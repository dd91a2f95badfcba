"""Raw genome manifest CSV files from the sequencing lab.

Files arrive as one row per physical line: ``file_name, line_no, line``. Each file has six
preamble lines, its header on line 7, then data. Fields are comma-separated with '"'
quoting; an empty field is NULL. Most files name their columns 'Sample ID' and 'Sample Well';
files with another layout carry the sample id and well in columns 1 and 2.

Parsing is a JVM regular expression per line; each data line finds its file's header through
a join with one row per file, so no file has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import patient_from_sample, repair_well

HEADER_LINE = 7
SAMPLE_ID = "Sample ID"
SAMPLE_WELL = "Sample Well"

# One comma-separated field: quoted (doubled quotes inside, and whatever follows the closing quote)
# or a run of non-comma characters.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line: unquoted, empty as NULL."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)

    def value(f: Column) -> Column:
        quoted = f.rlike(r'^"(?:[^"]++|"")*+"$')
        text = F.when(quoted, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)
        return F.when(text == "", F.lit(None).cast("string")).otherwise(text)

    return F.transform(raw, value)


def manifest_headers(lines: DataFrame) -> DataFrame:
    """``file_name, layout, id_pos, well_pos``: the header layout of every file."""
    header = lines.where(F.col("line_no") == HEADER_LINE).select("file_name", csv_fields(F.col("line")).alias("h"))
    id_pos = F.array_position("h", SAMPLE_ID).cast("int")
    well_pos = F.array_position("h", SAMPLE_WELL).cast("int")
    named = (id_pos > 0) & (well_pos > 0)
    return header.select(
        "file_name",
        F.when(named, "named").otherwise("positional").alias("layout"),
        F.when(named, id_pos).otherwise(F.lit(1)).alias("id_pos"),
        F.when(named, well_pos).otherwise(F.lit(2)).alias("well_pos"),
    )


def manifest_rows(lines: DataFrame) -> DataFrame:
    """Every data line: ``file_name, line_no, layout, sample_id, raw_well``."""
    data = lines.where(F.col("line_no") > HEADER_LINE).select("file_name", "line_no", csv_fields(F.col("line")).alias("f"))
    # One row a file. With the rows at hand Spark knows how few they are, and leaves the lines in place.
    found = manifest_headers(lines)
    headers = lines.sparkSession.createDataFrame(found.collect(), found.schema)
    joined = data.join(headers, "file_name", "inner")

    def pick(pos: Column) -> Column:
        return F.when(F.size("f") >= pos, F.element_at("f", F.greatest(pos, F.lit(1))))

    return joined.select(
        "file_name",
        "line_no",
        "layout",
        pick(F.col("id_pos")).alias("sample_id"),
        pick(F.col("well_pos")).alias("raw_well"),
    )


def kept_samples(lines: DataFrame) -> DataFrame:
    """Data rows with both a sample id and a well, the well repaired and the patient derived:
    ``file_name, line_no, sample_id, raw_well, sample_well, patientid``."""
    rows = manifest_rows(lines).where(F.col("sample_id").isNotNull() & F.col("raw_well").isNotNull())
    return rows.select(
        "file_name",
        "line_no",
        "sample_id",
        "raw_well",
        repair_well(F.col("raw_well")).alias("sample_well"),
        patient_from_sample(F.col("sample_id")).alias("patientid"),
    )
