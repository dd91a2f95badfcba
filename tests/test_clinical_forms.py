"""Clinical forms in their released layouts and what is derived from them, on a few made-up
participants whose expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import form_layouts as fl
from cohortkit.sinks.publish import ReleaseCheckError
from cohortkit.sources.tables import SCHEMAS

FORMS = """study string, patno bigint, compby string,
  medhist struct<diagdate: string, diagnewdate: string, physlympassess: string, lympassessdaten: string, assessdatebn: string,
    fbcdatebn: string, hbb: string, pltsb: string, wbcb: string, ancneuphilb: string, alclympcytb: string>,
  othtx24m struct<othtxsdate24m: date, othtxreas24m: string>,
  progress struct<pprogdatepn: string>,
  death struct<deaddaten: string, deadcausoth: string>,
  anfup struct<aliveafu: string, alivedateafun: string>,
  seccd struct<seccdiagdatedn: string>"""
FORM_NAMES = ["medhist", "othtx24m", "progress", "death", "anfup", "seccd"]


def filled(study, patno, form, *values):
    return (study, patno, "A. Person", *[values if name == form else None for name in FORM_NAMES])


def write_study(spark, folder, forms, consented=("001-0001", "001-0002")):
    """Participants 1 and 2 gave consent in both studies, participant 3 did not."""
    consent = [(i, study, trialno, None, trialno in consented, False, False, None, None) for i, (study, trialno) in enumerate((s, f"001-000{n}") for s in ("Admire", "Arctic") for n in (1, 2, 3))]
    links = [(study, f"001-000{n}", n) for study in ("Admire", "Arctic") for n in (1, 1, 2, 3)]
    spark.createDataFrame(consent, SCHEMAS["consent_manifest"]).write.parquet(f"{folder}/consent_manifest.parquet")
    spark.createDataFrame(links, SCHEMAS["trialno_links"]).write.parquet(f"{folder}/trialno_links.parquet")
    visits = [f"{form} struct<alive{v}: string, alivedate{v}n: string, fbcdate{v}n: string, hb{v}: string, plts{v}: string, wbc{v}: string, ancneuphil{v}: string, alclympcyt{v}: string>"
              for form, v in (("end3cycle", "3c"), ("endtrt", "end"), ("m3posttrt", "3m"), ("m12postran", "12m"), ("m18postran", "18m"), ("m24postran", "24m"))]
    df = spark.createDataFrame(forms, FORMS)
    for visit in visits:
        name, kind = visit.split(" ", 1)
        df = df.withColumn(name, F.lit(None).cast(kind))
    df.write.parquet(f"{folder}/clinical_forms.parquet")


HISTORY = ("Y", "3/2010", "N", "04/2010", "12/2010", "1/2011", "12.5", "<2.5", "ND", None, "7\n")
MADE_UP = [
    filled("Admire", 1, "medhist", *HISTORY[:-1], "7"),
    filled("Admire", 1, "medhist", *HISTORY[:-1], "7"),
    filled("Admire", 2, "othtx24m", dt.date(2012, 2, 9), "other trial"),
    filled("Admire", 2, "death", "5/2012", "a name"),
    filled("Admire", 3, "death", "5/2013", "not consented"),
    filled("Admire", 1, "seccd", "1/2012"),
    filled("Arctic", 1, "medhist", *HISTORY[:3], "no month", *HISTORY[4:-1], None),
    filled("Arctic", None, "death", "5/2013", None),
]


def lines(df):
    return sorted((r.table_name, r.patno, r.line) for r in df.collect())


def test_layouts_of_both_studies(spark, scratch_dir):
    write_study(spark, scratch_dir, MADE_UP)
    history = "1\t\tN\t2010-04-15\t2010-12-15\t2011-01-15\t12.5\t<2.5\tND\t\t7"
    assert lines(fl.admire_table_layouts(spark, scratch_dir, f"{scratch_dir}/admire", "d")) == [
        ("death", 2, "2\t2012-05-15\t"), ("medhist", 1, history), ("medhist", 1, history), ("othtx24m", 2, "2\t2012-02-09\tother trial"),
    ]
    arctic = "1\t2010-03-15\tN\t\t2010-12-15\t2011-01-15\t12.5\t<2.5\tND\t\t"
    assert lines(fl.arctic_table_layouts(spark, scratch_dir, f"{scratch_dir}/arctic", "d")) == [("medhist", 1, arctic)]

    def header(study, form):
        (first, *_) = sorted(glob.glob(f"{scratch_dir}/{study}/d/{form}/part-*"))
        with open(first, encoding="utf-8") as file:
            return file.readline().rstrip("\n").split("\t")

    counts = ["hbb", "pltsb", "wbcb", "ancneuphilb", "alclympcytb"]
    assert header("admire", "medhist") == ["patno", "diagdate", "physlympassess", "lympassessdate", "assessdateb", "fbcdateb", *counts]
    assert header("arctic", "medhist") == ["patno", "diagdate", "physlympassessb", "lympassessdateb", "assessdateb", "fbcdateb", *counts]
    assert header("admire", "othtx24m") == ["patno", "othtxsdate24m", "trial24m"]
    assert header("arctic", "seccd") == ["patno", "seccdiagdatedn"[:-1]]


@pytest.mark.parametrize(
    "form, check",
    [
        (filled("Admire", 3, "death", "13/2012", None), ("invalid_month_text", "death", "deaddaten", 1)),
        (filled("Admire", 1, "anfup", "Y\t", "1/2012"), ("tab_or_newline", "anfup", "aliveafu", 1)),
    ],
)
def test_a_failed_check_writes_nothing(spark, scratch_dir, form, check):
    write_study(spark, scratch_dir, [*MADE_UP, form])
    with pytest.raises(ReleaseCheckError) as error:
        fl.admire_table_layouts(spark, scratch_dir, f"{scratch_dir}/out", "d")
    assert error.value.summary == [check] and not os.path.exists(f"{scratch_dir}/out")


def test_a_broken_value_that_is_not_released_does_no_harm(spark, scratch_dir):
    write_study(spark, scratch_dir, [filled("Admire", 3, "anfup", "Y\t", None), filled("Admire", 1, "death", None, "a\tb")])
    assert lines(fl.admire_table_layouts(spark, scratch_dir, f"{scratch_dir}/out", "d")) == [("death", 1, "1\t\t")]
