"""Declared schemas of the raw input tables and a loader that enforces them.

Reading with a declared schema (instead of inferring one) keeps identifier columns as text,
so leading zeros survive, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _D, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONSENT_CONTENT = [
    ("trial", _S),
    ("trialno", _S),
    ("patientid", _S),
    ("valid_consent", _B),
    ("patient_deceased", _B),
    ("outstanding_consent_query", _B),
    ("partial_consent", _B),
]

SEQUENCING_COLUMNS = [
    "patientid",
    "sample_well",
    "sample_id",
    "deliveryid",
    "delivery_date",
    "path",
    "bam_date",
    "bam_size",
    "status",
    "delivery_version",
    "build",
]

SCHEMAS: dict[str, T.StructType] = {
    "consent_manifest": _schema(("consent_id", _L), *CONSENT_CONTENT, ("updated_at", _TS)),
    "consent_edits": _schema(("consent_id", _L), ("edited_at", _TS), ("op", _S), *CONSENT_CONTENT),
    "trialno_links": _schema(("study", _S), ("trialno", _S), ("patno", _L)),
    "rand_forms": _schema(
        ("study", _S),
        ("patno", _L),
        ("dob", _D),
        ("sexf03", _S),
        ("racef03", _S),
        ("trialnof03", _S),
        ("initf03", _S),
        ("nhsnof03", _S),
    ),
    "treat_cycles": _schema(
        ("study", _S),
        ("patno", _L),
        ("chemog", _S),
        ("chemotype", _S),
        ("chemocycrec", _I),
        ("chemocycran", _I),
        ("chemonotg", _S),
        ("chemonotgoth", _S),
        ("chemocycddaten", _S),
        ("chemocycsdaten", _S),
        ("chemocycedaten", _S),
        ("chemomod", _S),
        ("othtx", _S),
        ("pcp", _S),
        ("pcpname", _S),
        ("pcpnameoth", _S),
        ("pcpnotg", _S),
        ("pcpnotgoth", _S),
        ("chemocont", _S),
        ("chemoedaten", _S),
        ("chemoereas", _S),
        ("chemoereasoth", _S),
    ),
    "sequencing_manifest": _schema(
        ("patientid", _S),
        ("sample_well", _S),
        ("sample_id", _S),
        ("deliveryid", _S),
        ("delivery_date", _D),
        ("path", _S),
        ("bam_date", _D),
        ("bam_size", _L),
        ("status", _S),
        ("delivery_version", _S),
        ("build", _S),
    ),
    "manifest_lines": _schema(("file_name", _S), ("line_no", _I), ("line", _S)),
    "delivery_report": _schema(
        ("platekey", _S),
        ("no", _I),
        ("type", _S),
        ("deliveryid", _S),
        ("delivery_date", _D),
        ("path", _S),
        ("bam_date", _D),
        ("bam_size", _L),
        ("status", _S),
        ("delivery_version", _S),
    ),
    "biobank_rows": _schema(
        ("origin", _S), ("patientid", _S), ("trialno", _S), ("sample_type", _S), ("received", _D)
    ),
    "rialto_lines": _schema(("file_name", _S), ("line_no", _I), ("line", _S)),
    "edit_arrivals": _schema(("consent_id", _L), ("edited_at", _TS), ("arrived_at", _TS)),
    "release_policy": _schema(("study", _S), ("table_name", _S), ("column_name", _S), ("action", _S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema.

    Timestamps may be stored without a zone; they are read as the session-zone
    ``timestamp`` the rest of the package expects.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cols = []
    for field in schema.fields:
        cols.append(df[field.name].cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    @property
    def clinical_forms(self) -> DataFrame:
        """One row per filled-in form, in the struct named after the form. Forms differ between
        deliveries, so they are read with the nested schema that they are stored with."""
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/clinical_forms.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
