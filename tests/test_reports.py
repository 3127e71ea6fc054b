"""Model reports and cohort profiles, rebuilt with pandas and NumPy from the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import readmission, readmission_risk


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return readmission_risk._rows(spark, small_dir)


@pytest.fixture(scope="module")
def cohort(spark, small_dir):
    return readmission_risk._cohort(spark, small_dir).toPandas()


def test_cohort_counts(spark, small_dir, cohort):
    found = {(r["dimension"], r["value"]): r["patients"] for r in readmission_risk.top_risk_cohort_counts_job(spark, small_dir).collect()}
    meds = spark.read.parquet(f"{small_dir}/encounter_meds.parquet").toPandas()
    joined = cohort[["tmpID"]].merge(meds[["tmpID", "insulin"]].drop_duplicates(), how="left", on="tmpID")
    expected = {("lab_procedures", None): cohort["num_lab_procedures"].sum()}
    for name, frame in (("insulin", joined), ("admission_source_id", cohort)):
        for value, own in frame.groupby(name, dropna=False):
            expected[name, value if isinstance(value, str) else None] = own["tmpID"].nunique()
    assert found == expected


def test_cohort_diagnoses(spark, small_dir, cohort):
    found = readmission_risk.top_risk_cohort_diagnoses_job(spark, small_dir).toPandas()
    per = cohort.groupby("diag_1_desc").agg(
        patients=("tmpID", "size"), mean_stay=("time_in_hospital", "mean"), mean_score=("score", "mean")
    ).reset_index()
    for measure, column in (("stay", "mean_stay"), ("score", "mean_score")):
        want = per.sort_values([column, "diag_1_desc"], ascending=[False, True]).head(10)
        own = found[found["measure"] == measure].sort_values("rank")
        assert own["diag_1_desc"].tolist() == want["diag_1_desc"].tolist()
        assert own["patients"].tolist() == want["patients"].tolist()
        assert own[column].tolist() == pytest.approx(want[column].tolist())


def test_group_audit(rows):
    found = readmission_risk.group_audit(rows).collect()
    scored = readmission_risk.scored_test_rows(rows).select("readmitted_y", "score", "race", "gender").toPandas()
    assert {r["dimension"] for r in found} == {"race", "gender"}
    for r in found:
        own = scored[scored[r["dimension"]].isna() if r["value"] is None else scored[r["dimension"]] == r["value"]]
        flagged, y = own["score"] >= 0.39, own["readmitted_y"].astype(bool)
        assert (r["encounters"], r["readmitted"]) == (len(own), y.sum())
        assert [r["mean_score"], r["flagged_share"]] == pytest.approx([own["score"].mean(), flagged.mean()])
        for name, part in (("recall", flagged[y]), ("false_alarm_rate", flagged[~y])):
            assert r[name] is None if part.empty else r[name] == pytest.approx(part.mean())
    for dimension in ("race", "gender"):
        assert sum(r["encounters"] for r in found if r["dimension"] == dimension) == len(scored)


def test_resampled_accuracy_is_near_that_of_the_whole_model(rows):
    fit = readmission_risk.fit_rows(rows)
    n = fit.count()
    score = readmission_risk.fit_least_squares(readmission_risk.linear_moments(rows)).score()
    whole = fit.select(F.avg(((score >= 0.5) == (F.col("y") == 1)).cast("double"))).first()[0]
    found = readmission_risk.bootstrap_scores(rows, resamples=5).collect()
    assert [r["resample"] for r in found] == [1, 2, 3, 4, 5]
    for r in found:
        assert abs(r["draws"] - n) <= 5 * math.sqrt(n)
        assert abs(r["out_of_bag"] - 0.368 * n) <= 3 * math.sqrt(n)
        assert abs(r["accuracy"] - whole) <= 5 / math.sqrt(n)


def test_features_are_taken_by_position(spark, small_dir):
    table = readmission.readmission_table_build_job(spark, small_dir)
    found = readmission.feature_tests(table).collect()
    assert all(table.columns[r["position"] - 1] == r["feature"] for r in found)
    texts = [c for c, kind in table.dtypes[:-1] if kind == "string" and c != "dataset"]
    assert [r["feature"] for r in found] == texts and table.columns[-1] == "readmitted_y"
