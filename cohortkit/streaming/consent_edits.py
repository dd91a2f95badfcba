"""Streaming job: latest edit per consent form from an edit log that arrives out of order.

The edit log is read as a file stream. Copies of one edit (same id and time) are removed by
streaming deduplication, and a streaming aggregation keeps, per id, the greatest edit by
``edited_at`` and the number of distinct edits. No watermark is set because no edit may be
dropped for arriving late; the state therefore holds one entry per edit key and one per
consent id, which is what the result needs.

Output uses update mode into ``foreachBatch``: every micro-batch writes its changed ids into
``<output>/updates/batch=<id>/attempt=<uuid>``. A batch replayed after a failure computes the
same rows from the checkpointed state and writes them as another attempt, so nothing is
overwritten. State and progress live in the checkpoint folder, so a restart resumes where it
stopped and the final result is the same. The current result is, per id, the row from the
highest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.session import fresh_work_dir, is_folder
from cohortkit.sources.tables import SCHEMAS

EDIT_COLUMNS = [
    "op",
    "trial",
    "trialno",
    "patientid",
    "valid_consent",
    "patient_deceased",
    "outstanding_consent_query",
    "partial_consent",
]


def latest_edit_stream(edits: DataFrame) -> DataFrame:
    """The streaming aggregation: one row per id with its latest edit and edit count."""
    unique = edits.dropDuplicates(["consent_id", "edited_at"])
    return unique.groupBy("consent_id").agg(
        F.max(F.struct("edited_at", *EDIT_COLUMNS)).alias("e"),
        F.count(F.lit(1)).alias("n_edits"),
    )


def start(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the stream over the Parquet files of ``source_dir`` (optionally only those whose
    name matches ``file_glob``); returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(SCHEMAS["consent_edits"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    edits = reader.parquet(source_dir)
    result = latest_edit_stream(edits)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a second attempt folder with the same rows; nothing is
        # overwritten or deleted, and the reader treats attempts of one batch as equal.
        batch.write.mode("errorifexists").parquet(f"{output_dir}/updates/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current result: per id, the row written by the highest batch."""
    updates = spark.read.parquet(f"{output_dir}/updates")
    w = Window.partitionBy("consent_id").orderBy(F.col("batch").desc(), F.col("attempt").desc())
    latest = updates.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
    return latest.select("consent_id", "e.edited_at", *[f"e.{c}" for c in EDIT_COLUMNS], "n_edits")


def consent_edit_stream_state(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the edit log of a data folder to completion and return its state."""
    work_dir = work_dir or fresh_work_dir(spark, "consent-edit-stream")
    # The log may be one file or a folder of part files.
    log = f"{data_dir.rstrip('/')}/consent_edits.parquet"
    source, names = (log, "*.parquet") if is_folder(spark, log) else (data_dir, "consent_edits.parquet")
    query = start(spark, source, f"{work_dir}/output", f"{work_dir}/checkpoint", file_glob=names)
    query.awaitTermination()
    return read_state(spark, f"{work_dir}/output")


CONSENT_EDIT_STREAM_STATE_SQL = """
WITH u AS (SELECT DISTINCT ON (consent_id, edited_at) * FROM consent_edits),
r AS (SELECT *, row_number() OVER (PARTITION BY consent_id ORDER BY edited_at DESC) AS rn,
             count(*) OVER (PARTITION BY consent_id) AS n_edits FROM u)
SELECT consent_id, edited_at, op, trial, trialno, patientid, valid_consent, patient_deceased,
       outstanding_consent_query, partial_consent, n_edits FROM r WHERE rn = 1
"""
