"""A stored table updated by whole-version rewrites: the merge target of upserts.

Each update writes the complete next version into a private folder and renames it to
``v<n>``; readers take the newest complete version. A stop before the rename leaves the
previous version current and the rerun repeats the update; a stop after it is simply the
finished update. Merge rules used with this store are idempotent, so repeating an update
never loses or doubles rows. (Writing whole versions is what an in-place merge into a plain
Parquet table can safely do; a table format with transactional MERGE would write only the
changed files.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import write_marker
from cohortkit.sinks.publish import rename


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[int]:
        jvm, fs, hpath = self._fs()
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
        return sorted(out)

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v{versions[-1]}")

    def write_next(self, df: DataFrame) -> int:
        versions = self.versions()
        n = versions[-1] + 1 if versions else 0
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        rename(self.spark, staging, f"{self.path}/v{n}")
        write_marker(self.spark, f"{self.path}/_CURRENT", str(n))
        return n
