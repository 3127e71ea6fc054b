"""Queries without a SQL statement, checked by their defining properties."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tessera.plans import households, readmission, readmission_risk
from tessera.sources.tables import work_dir


def _duck(base, sql):
    return duckdb.sql(sql.replace("{base}", base)).fetchall()


def test_design_split_is_exact_and_repeatable(spark, odd_dir):
    enc = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    a = {r["tmpID"]: r["part"] for r in readmission.design_split(enc).collect()}
    b = {r["tmpID"]: r["part"] for r in readmission.design_split(enc.repartition(5)).collect()}
    c = {r["tmpID"]: r["part"] for r in readmission.design_split(enc, seed=7).collect()}
    n = _duck(odd_dir, "SELECT count(DISTINCT tmpID) FROM '{base}/encounters.parquet' WHERE dataset = 'train'")[0][0]
    assert len(a) == n and a == b and a != c
    assert sum(v == "design" for v in a.values()) == math.floor(0.1 * n + 0.5)


def test_encounter_sample_is_exact_distinct_and_unchanged(spark, odd_dir):
    enc = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    rows = readmission.encounter_sample_exact(enc).collect()
    ids = [r["tmpID"] for r in rows]
    assert len(ids) == 1000 and len(set(ids)) == 1000
    source = {r["tmpID"]: tuple(r) for r in enc.select("tmpID", "dataset", "time_in_hospital", "number_inpatient", "diag_1").collect()}
    assert all(source[r["tmpID"]] == tuple(r) for r in rows)
    again = sorted(r["tmpID"] for r in readmission.encounter_sample_exact(enc.repartition(3)).collect())
    assert again == sorted(ids)


def _rank_ok(values, got, p, n):
    values = sorted(values)
    exact = max(1, math.ceil(p * n))
    lo, hi = max(1, exact - math.floor(0.01 * n)), min(n, exact + math.floor(0.01 * n))
    return values[lo - 1] <= got <= values[hi - 1]


def test_approximate_quantiles_within_rank_error(spark, odd_dir):
    hh = spark.read.parquet(f"{odd_dir}/households.parquet")
    got = households.spend_quantiles_approx(hh).collect()
    table = pq.read_table(f"{odd_dir}/households.parquet").to_pandas()
    for r in got:
        vals = table.loc[table["state"] == r["state"], "y_householdSpend"].dropna().tolist()
        assert r["households"] == (table["state"] == r["state"]).sum()
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(vals, q, p, len(vals))
    enc = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    deciles = readmission.encounter_quantiles_approx(enc).collect()
    frame = pq.read_table(f"{odd_dir}/encounters.parquet").to_pandas().drop_duplicates("tmpID")
    for r in deciles[:40]:
        grp = frame[frame["diag_1"].isna()] if r["diag_1"] is None else frame[frame["diag_1"] == r["diag_1"]]
        assert r["encounters"] == len(grp)
        labs = grp["num_lab_procedures"].dropna().tolist()
        for i, q in enumerate(r["lab_deciles"]):
            assert _rank_ok(labs, q, (i + 1) / 10, len(labs))


def test_approximate_cardinality_close_to_exact(spark, odd_dir):
    enc = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    approx = {r["column_name"]: r["approx_distinct"] for r in readmission.encounter_cardinality_approx(enc).collect()}
    frame = pq.read_table(f"{odd_dir}/encounters.parquet").to_pandas()
    for c in frame.columns:
        exact = frame[c].dropna().nunique()
        if exact < 100:
            assert approx[c] == exact
        else:
            assert abs(approx[c] - exact) <= 0.05 * exact


def test_source_schema_profile_counts(spark, small_dir):
    prof = {(r["table_name"], r["column_name"]): r for r in readmission.source_schema_profile_job(spark, small_dir).collect()}
    for t in readmission.SOURCE_TABLES:
        table = pq.read_table(f"{small_dir}/{t}.parquet")
        for i, name in enumerate(table.column_names):
            r = prof[(t, name)]
            assert r["position"] == i + 1 and r["row_count"] == table.num_rows
            assert r["non_null_count"] == table.num_rows - table.column(name).null_count


def test_top_risk_export_is_replaced_by_each_run(spark, small_dir):
    for _ in range(2):
        cohort = readmission_risk.readmission_top_risk_job(spark, small_dir)
        folder = work_dir(spark, "exports", "readmission")
        assert os.listdir(folder.removeprefix("file:")) == ["top_risk_scores.csv"]
        back = spark.read.option("header", True).option("nullValue", "NA").schema("tmpID bigint, score double")
        back = back.csv(f"{folder}/top_risk_scores.csv")
        assert sorted(map(tuple, back.collect())) == sorted((r["tmpID"], r["score"]) for r in cohort.collect())


def test_linear_fit_on_readmission_rows_matches_numpy(spark, small_dir):
    rows = readmission_risk._rows(spark, small_dir)
    table = {r["term"]: r for r in readmission_risk.linear_fit_table(rows).collect()}
    fit = readmission_risk.fit_rows(rows).select(*readmission_risk.FEATURES, "y").toPandas().astype(float)
    x = np.column_stack([np.ones(len(fit)), fit[list(readmission_risk.FEATURES)].to_numpy()])
    beta = np.linalg.lstsq(x, fit["y"].to_numpy(), rcond=None)[0]
    got = [table["(Intercept)"]["estimate"]] + [table[f]["estimate"] for f in readmission_risk.FEATURES]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-9)
    assert table["age"]["n"] == len(fit)
    scores = readmission_risk.test_scores(rows).collect()
    assert all(abs(r["probability"] - 1 / (1 + math.exp(-r["score"]))) < 1e-12 for r in scores)
    top = readmission_risk.top_risk(rows, spark.read.parquet(f"{small_dir}/encounters.parquet")).collect()
    best = sorted(scores, key=lambda r: (-r["score"], r["tmpID"]))[:100]
    assert [r["tmpID"] for r in top] == [r["tmpID"] for r in best]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_score_density_integrates_to_one(spark, small_dir):
    rows = readmission_risk._rows(spark, small_dir)
    dens = readmission_risk.score_density(rows).toPandas()
    for _, grp in dens.groupby("readmitted_y"):
        grp = grp.sort_values("point")
        assert len(grp) == 512 and (grp["bandwidth"] > 0).all()
        area = np.trapezoid(grp["density"], grp["x"])
        assert abs(area - 1.0) < 0.01


def test_logistic_cutoff_sweep_counts_every_complete_test_row(spark, small_dir):
    rows = readmission_risk._rows(spark, small_dir)
    sweep = readmission_risk.logistic_cutoff_sweep(rows).collect()
    n = readmission_risk.complete_rows(readmission_risk.test_rows(rows), readmission_risk.FEATURES, "y").count()
    assert sorted(r["cutoff"] for r in sweep) == sorted(readmission_risk.MODEL_CUTOFFS)
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == n for r in sweep)
    assert sum(r["best"] for r in sweep) == 1
    low, high = min(sweep, key=lambda r: r["cutoff"]), max(sweep, key=lambda r: r["cutoff"])
    assert low["tp"] + low["fp"] >= high["tp"] + high["fp"]
