"""What the readmission models store and hold in memory, since their tables grow."""

from __future__ import annotations
from pyspark.sql import functions as F

from tessera.functions import missing_text_to_null, missing_texts_to_null
from tessera.plans import readmission


def test_joined_extracts_carry_texts_as_one_array_each(spark):
    """Values made up for the test."""
    encounters = spark.createDataFrame(
        [(1, "train", 3, "250", "?"), (1, "train", 3, "250", "?"), (2, "test", 4, " NA ", "No"), (3, "train", 5, None, "NAB")],
        "tmpID bigint, dataset string, time_in_hospital int, diag_1 string, diag_1_desc string",
    )
    meds = spark.createDataFrame([(1, "No", "Up"), (1, "?", "Up"), (2, "", "No")], "tmpID bigint, insulin string, change string")
    patients = spark.createDataFrame([(1, "\u00a0", 70, True), (3, "F", 60, False)], "tmpID bigint, gender string, age int, readmitted_y boolean")
    joined = readmission.joined_extracts(encounters, meds, patients)
    assert joined.columns == [
        "tmpID", "dataset", "time_in_hospital", "diag_1", "diag_1_desc", "insulin", "change", "gender", "age", "readmitted_y"
    ]
    assert sorted(map(tuple, joined.collect()), key=str) == [
        (1, "train", 3, "250", None, "No", "Up", None, 70, True),
        (1, "train", 3, "250", None, None, "Up", None, 70, True),
        (2, "test", 4, None, "No", None, "No", None, None, None),
        (3, "train", 5, None, "NAB", None, None, "F", 60, False),
    ]
    plan = joined._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    kinds = [plan.output().apply(i).dataType().simpleString() for i in range(plan.output().size())]
    assert "string" not in kinds and kinds.count("array<string>") == 3


def test_missing_texts_of_an_array_are_those_of_single_columns(spark):
    texts = ["", " ", "\t", "?", " ?", "?\u3000", "??", "NA", "NA ", "\u00a0NA", "NAN", "N", "No", "na", "~", "\u007f", "!", "é", "0", "A?", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select(missing_text_to_null("t").alias("one"), F.get(missing_texts_to_null(F.array("t")), F.lit(0)).alias("all"))
    assert [r["all"] for r in found.collect()] == [r["one"] for r in found.collect()]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
