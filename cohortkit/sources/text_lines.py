"""Raw text files as ``file_name, line_no, line`` rows: the shape the pipe-file landing and
the lab-manifest parser read.

Each file is read whole by one task (``wholetext``) so its lines keep their numbers, then
split into lines with ``posexplode``; a single file must therefore fit in a task's memory,
which holds for clinical exports and lab manifests. ``file_name`` is the path relative to
the given folder, so tables are named by their base file name as usual.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Every line of every file under ``folder`` whose name matches ``pattern``."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    root = re.escape(folder.rstrip("/").split(":", 1)[-1].lstrip("/"))
    lines = files.select(
        F.regexp_replace("path", r"^.*?" + root + "/", "").alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
