"""Study definitions of the database-backed trials and their release-table layouts.

A study is data, not code: its consent labels, the study name used by link and form tables,
how its genomes are tied to the cohort, and the projection of each release table. The same
release job serves every study.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.spec import TableSpec, constant, keep, mask, mid_month, rename, year

# Treatment form: month texts become mid-month dates, and the free-text "other" fields are
# kept in the layout but blanked, so identifying narrative never leaves the source.
TREAT_SPEC = TableSpec(
    "treat",
    "treat_cycles",
    (
        keep("patno"),
        keep("chemog"),
        keep("chemotype"),
        keep("chemocycrec"),
        keep("chemocycran"),
        keep("chemonotg"),
        mask("chemonotgoth"),
        mid_month("chemocycddate", "chemocycddaten"),
        mid_month("chemocycsdate", "chemocycsdaten"),
        mid_month("chemocycedate", "chemocycedaten"),
        keep("chemomod"),
        keep("othtx"),
        keep("pcp"),
        keep("pcpname"),
        mask("pcpnameoth"),
        keep("pcpnotg"),
        mask("pcpnotgoth"),
        keep("chemocont"),
        mid_month("chemoedate", "chemoedaten"),
        keep("chemoereas"),
        mask("chemoereasoth"),
    ),
)

# Month-text source columns of the treatment form.
TREAT_MONTH_COLUMNS = {c.name: c.source for c in TREAT_SPEC.columns if c.kind == "mid_month"}


def rand_spec(race_name: str = "racef03") -> TableSpec:
    """Randomisation form: the birth date is generalised to its year; initials and health
    number are never selected."""
    race = keep("racef03") if race_name == "racef03" else rename(race_name, "racef03")
    return TableSpec(
        "rand", "rand_forms", (keep("patno"), year("yobf03", "dob"), keep("sexf03"), race, keep("trialnof03"))
    )


# Link table released with a marker of the appending release it belongs to.
TRIALNO_SPEC = TableSpec(
    "trialno", "trialno_links", (keep("trialno"), keep("patno"), constant("v5_addition", True, "boolean"))
)

# Flair randomisation form: key renamed, birth year only.
FLAIR_RAND_SPEC = TableSpec("randf04", "rand_forms", (keep("patno"), year("yob", "dob"), rename("sexf04", "sexf03")))


@dataclass(frozen=True)
class DatabaseStudy:
    """A trial whose clinical tables come from the study database, keyed by ``patno``."""

    name: str
    labels: tuple[str, ...]
    link_study: str
    genome_key: str = "patno"  # 'patno': genomes via consent and link rows; 'patientid': by consent id
    race_name: str = "racef03"
    tables: tuple[str, ...] = ("genomes", "rand", "treat", "trialno")
    form_studies: tuple[str, ...] = field(default=())

    @property
    def forms(self) -> tuple[str, ...]:
        return self.form_studies or (self.link_study,)


ADMIRE = DatabaseStudy("Admire", ("Admire",), "Admire")
ARCTIC = DatabaseStudy("Arctic", ("Arctic",), "Arctic", race_name="ethnicityf03")
CLEAR = DatabaseStudy("CLLClear", ("CLLClear",), "CLLClear", genome_key="patientid")

# Flair has no link table: links are inferred from consent trial numbers and form keys.
FLAIR_LABELS = ("CLLFlair", "CLLFlair/CLLClear")

DATABASE_STUDIES = {s.name: s for s in (ADMIRE, ARCTIC, CLEAR)}


def study_forms(df: DataFrame, study: DatabaseStudy) -> DataFrame:
    return df.where(F.col("study").isin(list(study.forms)))
