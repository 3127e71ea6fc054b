"""Hospital readmission: feature encodings, a baseline rule, and the least-squares risk model.

Modelling rows are distinct encounters with a patient row, labelled 1 when
the patient was readmitted. Three groups of jobs work on them:

* encodings learned on design rows (training extract by default) and applied
  to every row: numeric gap filling with flags, frequent-level indicators,
  level prevalence and level impact (smoothed log-odds);
* the baseline rule "readmitted if the patient had at least ``c`` prior
  inpatient visits", evaluated on the test extract: confusion matrix,
  cutoff sweep, full report and ROC curve;
* a least-squares model of the 0/1 label on ten counts and measurements,
  fitted on complete training rows from one Gram-matrix aggregate: the
  coefficient table, backward selection by AIC, t-statistic importance, the
  logistic counterpart, test-set scores, cutoff sweep and ROC area, and the
  top-100 risk cohort with its profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.evaluation import (
    classification_report,
    confusion_matrix,
    cutoff_sweep,
    per_class_metrics,
    roc_area,
    roc_curve,
)
from tessera.operators.features import (
    level_impact_encoding,
    level_indicator_encoding,
    level_prevalence_encoding,
    numeric_missing_encoding,
)
from tessera.operators.models import (
    backward_selection,
    coefficient_table,
    complete_rows,
    fit_least_squares,
    fit_logistic,
    gram_moments,
    logistic_table,
)
from tessera.operators.resampling import bootstrap_accuracy
from tessera.operators.statistics import density_by_group
from tessera.plans.readmission import KEY, NUMERIC_COLUMNS, SEED, clean_missing_text, distinct_key_counts, modelling_rows
from tessera.sources import read_table
from tessera.sources.tables import cut_lineage, replace_csv, run_dir, write_table

LABEL = "y"

# Features of the least-squares and logistic models, in term order.
FEATURES = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
    "age",
    "wgt",
)

# Columns of the encoding examples.
ENCODED_NUMERIC = ("age", "wgt", "num_lab_procedures")
ENCODED_CATEGORICAL = ("admission_type_id", "admission_source_id", "diag_1")

# The baseline rule scores an encounter by its prior inpatient visits.
BASELINE_SCORE = "number_inpatient"
BASELINE_CUTOFFS = (1, 2, 3)
MODEL_CUTOFFS = (0.5, 0.39, 0.6)

# A cutoff that finds more of the readmitted than an even one does.
LOWERED_CUTOFF = 0.39

# Patient attributes by which the score's errors are compared.
GROUPS = ("race", "gender")

# Size of the highest-risk cohort.
COHORT_SIZE = 100

# Record columns shown beside the cohort's scores.
COHORT_DETAILS = (
    "time_in_hospital", "num_lab_procedures", "number_inpatient", "admission_source_id", "diag_1_desc", "age",
)

COHORT_TEXT = ("admission_source_id", "diag_1_desc")


def design_rows(rows: DataFrame, dataset: str = "train") -> DataFrame:
    return rows.where(F.col("dataset") == dataset)


def test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("dataset") == "test")


# --- encodings --------------------------------------------------------------------------


def numeric_encoding(rows: DataFrame, design: DataFrame | None = None) -> DataFrame:
    d = design if design is not None else design_rows(rows)
    return numeric_missing_encoding(d, rows, ENCODED_NUMERIC, KEY)


def indicator_encoding(rows: DataFrame, design: DataFrame | None = None) -> DataFrame:
    d = design if design is not None else design_rows(rows)
    return level_indicator_encoding(d, rows, ENCODED_CATEGORICAL, KEY, LABEL)


def prevalence_encoding(rows: DataFrame, design: DataFrame | None = None) -> DataFrame:
    d = design if design is not None else design_rows(rows)
    return level_prevalence_encoding(d, rows, ENCODED_CATEGORICAL, KEY, LABEL)


def impact_encoding(rows: DataFrame, design: DataFrame | None = None) -> DataFrame:
    d = design if design is not None else design_rows(rows)
    return level_impact_encoding(d, rows, ENCODED_CATEGORICAL, KEY, LABEL)


# --- baseline rule ----------------------------------------------------------------------


def _actual() -> F.Column:
    return F.col("readmitted_y")


def baseline_confusion_matrix(rows: DataFrame, cutoff: int = 1) -> DataFrame:
    t = test_rows(rows)
    return confusion_matrix(t, _actual(), F.col(BASELINE_SCORE) >= F.lit(cutoff))


def baseline_cutoff_metrics(rows: DataFrame, cutoffs: Sequence[int] = BASELINE_CUTOFFS) -> DataFrame:
    return cutoff_sweep(test_rows(rows), _actual(), BASELINE_SCORE, cutoffs, "int")


def baseline_classification_report(rows: DataFrame, cutoff: int = 1) -> DataFrame:
    return classification_report(test_rows(rows), _actual(), F.col(BASELINE_SCORE) >= F.lit(cutoff))


def baseline_roc_curve(rows: DataFrame) -> DataFrame:
    return roc_curve(test_rows(rows), _actual(), BASELINE_SCORE)


# --- least-squares risk model -----------------------------------------------------------


def fit_rows(rows: DataFrame) -> DataFrame:
    """Complete training rows of the model."""
    return complete_rows(design_rows(rows), FEATURES, LABEL)


def linear_moments(rows: DataFrame):
    return gram_moments(fit_rows(rows), FEATURES, LABEL)


def linear_fit_table(rows: DataFrame) -> DataFrame:
    return coefficient_table(rows.sparkSession, fit_least_squares(linear_moments(rows)))


def linear_backward_selection(rows: DataFrame) -> DataFrame:
    steps = backward_selection(linear_moments(rows))
    return rows.sparkSession.createDataFrame(steps, "step int, removed string, terms_left int, aic double")


def linear_importance(rows: DataFrame, k: int = 10) -> DataFrame:
    fit = fit_least_squares(linear_moments(rows))
    ranked = sorted(
        [(t, abs(v) if v is not None else None) for t, v in zip(fit.terms, fit.t_value) if t in FEATURES],
        key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]),
    )
    out = [(t, a, i + 1) for i, (t, a) in enumerate(ranked[:k])]
    return rows.sparkSession.createDataFrame(out, "term string, abs_t double, rank int")


def logistic_fit_table(rows: DataFrame) -> DataFrame:
    return logistic_table(rows.sparkSession, fit_logistic(design_rows(rows), FEATURES, LABEL))


def test_scores(rows: DataFrame) -> DataFrame:
    """Every complete test encounter with its least-squares score, squashed probability and call at 0.5."""
    fit = fit_least_squares(linear_moments(rows))
    scored = complete_rows(test_rows(rows), FEATURES, LABEL).withColumn("score", fit.score())
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))
    return scored.select(
        KEY, "readmitted_y", "score", prob.alias("probability"), (prob >= F.lit(0.5)).alias("predicted")
    )


def scored_test_rows(rows: DataFrame) -> DataFrame:
    """Complete test encounters with every column and the least-squares score."""
    fit = fit_least_squares(linear_moments(rows))
    return complete_rows(test_rows(rows), FEATURES, LABEL).withColumn("score", fit.score())


def model_cutoff_sweep(rows: DataFrame, cutoffs: Sequence[float] = MODEL_CUTOFFS) -> DataFrame:
    sweep = cutoff_sweep(test_scores(rows), _actual(), "score", cutoffs)
    return sweep.select("cutoff", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1",
                        "balanced_accuracy", "best")


def model_roc(rows: DataFrame) -> DataFrame:
    return roc_area(test_scores(rows), _actual(), "score")


def logistic_probability(rows: DataFrame) -> F.Column:
    """The probability of readmission by a logistic model of the training rows, as an expression over the features."""
    fit = fit_logistic(design_rows(rows), FEATURES, LABEL)
    eta = F.lit(0.0)
    for term, b in zip(fit.terms, fit.estimate):
        if b is None:
            continue
        eta = eta + (F.lit(b) if term == "(Intercept)" else F.lit(b) * F.col(term).cast("double"))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def probability_calibration(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed readmission rate of the test encounters, per equal-width bin."""
    scored = test_rows(rows).dropna(subset=list(FEATURES)).withColumn("p", logistic_probability(rows))
    return (
        scored.groupBy(F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(
            F.count("*").alias("encounters"), F.avg("p").alias("mean_probability"),
            (F.count_if("readmitted_y") / F.count("*")).alias("observed_rate"),
        )
    )


def class_metrics(rows: DataFrame, cutoff: float = LOWERED_CUTOFF) -> DataFrame:
    """Precision, recall and F1 of the least-squares score for each outcome, with the accuracy over both."""
    score = fit_least_squares(linear_moments(rows)).score()
    scored = test_rows(rows).dropna(subset=list(FEATURES)).select("readmitted_y", (score >= cutoff).alias("call"))
    return per_class_metrics(scored, "readmitted_y", "call")


def bootstrap_scores(rows: DataFrame, resamples: int = 25, seed: int = SEED) -> DataFrame:
    """Accuracy of the least-squares model on rows that its bootstrap resample left out, one row per resample."""
    found = bootstrap_accuracy(design_rows(rows), KEY, FEATURES, LABEL, resamples, seed)
    return rows.sparkSession.createDataFrame(found, "resample int, draws bigint, out_of_bag bigint, accuracy double")


def group_audit(rows: DataFrame, cutoff: float = LOWERED_CUTOFF) -> DataFrame:
    """How often the least-squares score flags, finds and wrongly alarms in each patient group, by race and by gender."""
    groups = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in GROUPS])
    flagged = F.col("score") >= F.lit(cutoff)
    return (
        scored_test_rows(rows).select("readmitted_y", "score", F.inline(groups))
        .groupBy("dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_if("readmitted_y").alias("readmitted"),
            F.avg("score").alias("mean_score"),
            F.avg(flagged.cast("double")).alias("flagged_share"),
            F.avg(F.when(F.col("readmitted_y"), flagged.cast("double"))).alias("recall"),
            F.avg(F.when(~F.col("readmitted_y"), flagged.cast("double"))).alias("false_alarm_rate"),
        )
    )


def logistic_cutoff_sweep(rows: DataFrame, cutoffs: Sequence[float] = MODEL_CUTOFFS) -> DataFrame:
    """Cutoff metrics of the logistic model's probabilities on complete test encounters.

    The model is fitted on complete training rows; its probability is the
    logistic function of the linear predictor, a Column expression over the
    feature columns.
    """
    scored = complete_rows(test_rows(rows), FEATURES, LABEL).withColumn("probability", logistic_probability(rows))
    sweep = cutoff_sweep(scored, _actual(), "probability", cutoffs)
    return sweep.select("cutoff", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1",
                        "balanced_accuracy", "best")


def score_density(rows: DataFrame, points: int = 512) -> DataFrame:
    """Smoothed distribution of the least-squares test score for readmitted and other encounters.

    Gaussian kernels with the rule-of-thumb bandwidth, per outcome, on an
    evenly spaced grid; shows how far apart the two outcomes' scores lie.
    """
    return density_by_group(test_scores(rows), "score", "readmitted_y", points)


def top_risk(rows: DataFrame, records: DataFrame, k: int = COHORT_SIZE, positives_only: bool = False) -> DataFrame:
    """The ``k`` highest-scoring test encounters (ties by id) with rank and details from their ``records``.

    Only numbers are scored; the texts of the cohort alone are looked up in the raw encounters.
    """
    scored = scored_test_rows(rows)
    if positives_only:
        scored = scored.where(F.col("readmitted_y"))
    order = [F.col("score").desc(), F.col(KEY).asc()]
    top = scored.orderBy(*order).limit(k)
    numbers = [c for c in COHORT_DETAILS if c not in COHORT_TEXT]
    top = top.select(
        KEY, "score", "readmitted_y", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *numbers
    )
    texts = records.select(KEY, *COHORT_TEXT).join(F.broadcast(top.select(KEY)), KEY, "left_semi").distinct()
    found = top.join(clean_missing_text(texts), KEY).orderBy("rank")
    return found.select(KEY, "score", "readmitted_y", "rank", *COHORT_DETAILS)


def export_scores(cohort: DataFrame) -> str:
    """Write ``tmpID`` and ``score`` as one headed CSV file (missing as NA) in place of the last export; returns its folder."""
    return replace_csv(cohort.select(KEY, "score").coalesce(1), "readmission", "top_risk_scores.csv")


def cohort_counts(cohort: DataFrame, meds: DataFrame) -> DataFrame:
    """Cohort encounters per insulin level and admission source, and total lab procedures."""
    insulin = clean_missing_text(meds.distinct()).select(KEY, "insulin")
    keys = F.broadcast(cohort.select(KEY))
    with_insulin = cohort.select(KEY, "admission_source_id").join(
        insulin.join(keys, KEY, "left_semi"), KEY, "left"
    )
    counts = distinct_key_counts(with_insulin, ("insulin", "admission_source_id"), "patients")
    labs = cohort.agg(F.sum("num_lab_procedures").cast("bigint").alias("patients")).select(
        F.lit("lab_procedures").alias("dimension"), F.lit(None).cast("string").alias("value"), "patients"
    )
    return counts.unionByName(labs)


def cohort_diagnoses(cohort: DataFrame, k: int = 10) -> DataFrame:
    """Top primary diagnoses of the cohort by mean stay and by mean score."""
    per = (
        cohort.where(F.col("diag_1_desc").isNotNull())
        .groupBy("diag_1_desc")
        .agg(F.count(F.lit(1)).alias("patients"), F.avg("time_in_hospital").alias("mean_stay"),
             F.avg("score").alias("mean_score"))
    )
    parts = []
    for measure, col in (("stay", "mean_stay"), ("score", "mean_score")):
        order = [F.col(col).desc(), F.col("diag_1_desc").asc()]
        top = per.orderBy(*order).limit(k)
        parts.append(top.select(
            F.lit(measure).alias("measure"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "diag_1_desc", "patients", "mean_stay", "mean_score",
        ))
    return parts[0].unionByName(parts[1])


# --- jobs over a folder of raw tables -------------------------------------------------


def _rows(spark: SparkSession, base_dir: str, text: Sequence[str] = ()) -> DataFrame:
    """Modelling rows with their counts and the ``text`` columns, stored: every job here reads them in several passes."""
    encounters = read_table(spark, base_dir, "encounters")
    columns = ["dataset", *NUMERIC_COLUMNS, *text]
    rows = modelling_rows(encounters, read_table(spark, base_dir, "patients"), columns)
    return write_table(rows, run_dir(spark, "readmission", "modelling_rows"))


def numeric_missing_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_encoding(_rows(spark, base_dir))


def level_indicator_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_encoding(_rows(spark, base_dir, ENCODED_CATEGORICAL))


def level_prevalence_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prevalence_encoding(_rows(spark, base_dir, ENCODED_CATEGORICAL))


def level_impact_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return impact_encoding(_rows(spark, base_dir, ENCODED_CATEGORICAL))


def baseline_confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_confusion_matrix(_rows(spark, base_dir))


def baseline_cutoff_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_cutoff_metrics(_rows(spark, base_dir))


def baseline_classification_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_classification_report(_rows(spark, base_dir))


def baseline_roc_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baseline_roc_curve(_rows(spark, base_dir))


def readmission_linear_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_fit_table(_rows(spark, base_dir))


def readmission_backward_selection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_backward_selection(_rows(spark, base_dir))


def readmission_linear_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_importance(_rows(spark, base_dir))


def readmission_logistic_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_fit_table(_rows(spark, base_dir))


def readmission_test_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return test_scores(_rows(spark, base_dir))


def readmission_cutoff_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_cutoff_sweep(_rows(spark, base_dir))


def readmission_model_roc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_roc(_rows(spark, base_dir))


def readmission_logistic_cutoff_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_cutoff_sweep(_rows(spark, base_dir))


def readmission_class_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_metrics(_rows(spark, base_dir))


def readmission_probability_calibration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return probability_calibration(_rows(spark, base_dir))


def readmission_bootstrap_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bootstrap_scores(_rows(spark, base_dir))


def readmission_group_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_audit(_rows(spark, base_dir))


def readmission_score_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_density(_rows(spark, base_dir))


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_risk(_rows(spark, base_dir), read_table(spark, base_dir, "encounters"))


def readmission_top_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-risk cohort; its ids and scores also replace the CSV export of the run before."""
    cohort = cut_lineage(_cohort(spark, base_dir))
    export_scores(cohort)
    return cohort


def top_risk_cohort_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cohort = _cohort(spark, base_dir)
    return cohort_counts(cohort, read_table(spark, base_dir, "encounter_meds"))


def top_risk_cohort_diagnoses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_diagnoses(_cohort(spark, base_dir))


# --- DuckDB statements of the same results --------------------------------------------

def _modelling_sql() -> str:
    from tessera.plans.readmission import _DUCK_ENC, _DUCK_PAT

    return f"SELECT e.*, p.* EXCLUDE (tmpID), CAST(p.readmitted_y AS INTEGER) AS y FROM {_DUCK_ENC} e JOIN {_DUCK_PAT} p USING (tmpID)"


_DUCK_ROWS = f"m AS ({_modelling_sql()}), d AS (SELECT * FROM m WHERE dataset = 'train')"

NUMERIC_MISSING_ENCODING_SQL = f"""
WITH {_DUCK_ROWS},
mu AS (SELECT {", ".join(f"avg(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS {c}" for c in ENCODED_NUMERIC)} FROM d)
""" + " UNION ALL ".join(
    f"SELECT m.tmpID, '{c}' AS column_name, "
    f"CASE WHEN m.{c} IS NULL OR NOT isfinite(CAST(m.{c} AS DOUBLE)) THEN mu.{c} ELSE CAST(m.{c} AS DOUBLE) END AS value_clean, "
    f"CAST(m.{c} IS NULL OR NOT isfinite(CAST(m.{c} AS DOUBLE)) AS INTEGER) AS is_bad FROM m, mu"
    for c in ENCODED_NUMERIC
)

_DUCK_LEVELS = (
    "lv AS (" + " UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS lvl, y FROM d" for c in ENCODED_CATEGORICAL) + "), "
    "rl AS (" + " UNION ALL ".join(f"SELECT tmpID, '{c}' AS c, {c} AS lvl FROM m" for c in ENCODED_CATEGORICAL) + "), "
    "st AS (SELECT c, lvl, count(*) AS n, sum(y) AS s FROM lv GROUP BY c, lvl)"
)

LEVEL_INDICATOR_ENCODING_SQL = f"""
WITH {_DUCK_ROWS}, {_DUCK_LEVELS},
freq AS (SELECT c, coalesce(lvl, 'NA') AS level FROM st WHERE n >= 0.02 * (SELECT count(*) FROM d))
SELECT rl.tmpID, rl.c AS column_name, freq.level, CAST(coalesce(rl.lvl, 'NA') = freq.level AS INTEGER) AS indicator
FROM rl JOIN freq ON rl.c = freq.c
"""

LEVEL_PREVALENCE_ENCODING_SQL = f"""
WITH {_DUCK_ROWS}, {_DUCK_LEVELS}
SELECT rl.tmpID, rl.c AS column_name, rl.lvl AS level,
  coalesce(st.n / (SELECT count(*) FROM d), 0.0) AS prevalence
FROM rl LEFT JOIN st ON rl.c = st.c AND rl.lvl IS NOT DISTINCT FROM st.lvl
"""

LEVEL_IMPACT_ENCODING_SQL = f"""
WITH {_DUCK_ROWS}, {_DUCK_LEVELS}, pp AS (SELECT avg(y) AS p FROM d)
SELECT rl.tmpID, rl.c AS column_name, rl.lvl AS level,
  CASE WHEN pp.p <= 0 OR pp.p >= 1 THEN NULL WHEN st.n IS NULL THEN 0.0
       ELSE ln(((st.s + pp.p) / (st.n + 1)) / (1 - (st.s + pp.p) / (st.n + 1))) - ln(pp.p / (1 - pp.p)) END AS impact
FROM rl LEFT JOIN st ON rl.c = st.c AND rl.lvl IS NOT DISTINCT FROM st.lvl, pp
"""

_DUCK_TEST = f"m AS ({_modelling_sql()}), t AS (SELECT * FROM m WHERE dataset = 'test')"

BASELINE_CONFUSION_MATRIX_SQL = f"""
WITH {_DUCK_TEST}
SELECT a.actual, a.predicted, (SELECT count(*) FROM t WHERE readmitted_y = a.actual
  AND (number_inpatient >= 1) = a.predicted) AS count
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) a(actual, predicted)
"""

BASELINE_CUTOFF_METRICS_SQL = f"""
WITH {_DUCK_TEST},
c AS (
  SELECT CAST(k.cutoff AS INTEGER) AS cutoff,
    count(*) FILTER (WHERE readmitted_y AND number_inpatient >= k.cutoff) AS tp,
    count(*) FILTER (WHERE NOT readmitted_y AND number_inpatient >= k.cutoff) AS fp,
    count(*) FILTER (WHERE NOT readmitted_y AND number_inpatient < k.cutoff) AS tn,
    count(*) FILTER (WHERE readmitted_y AND number_inpatient < k.cutoff) AS fn
  FROM (VALUES {", ".join(f"({c})" for c in BASELINE_CUTOFFS)}) k(cutoff), t
  WHERE number_inpatient IS NOT NULL GROUP BY k.cutoff
),
r AS (
  SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity FROM c
),
f AS (SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1,
             (recall + specificity) / 2 AS balanced_accuracy FROM r)
SELECT *, row_number() OVER (ORDER BY balanced_accuracy DESC NULLS LAST, cutoff) = 1 AS best FROM f
"""

BASELINE_ROC_CURVE_SQL = f"""
WITH {_DUCK_TEST},
c AS (SELECT CAST(number_inpatient AS DOUBLE) AS th, count(*) FILTER (WHERE readmitted_y) AS pos,
             count(*) FILTER (WHERE NOT readmitted_y) AS neg
      FROM t WHERE number_inpatient IS NOT NULL GROUP BY 1),
cum AS (SELECT th, pos, neg, sum(pos) OVER (ORDER BY th DESC) AS cp, sum(neg) OVER (ORDER BY th DESC) AS cn FROM c),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
auc AS (SELECT sum(pos * (N - cn) + pos * neg / 2.0) / (P * N) AS a FROM cum, tot GROUP BY P, N)
SELECT th AS threshold, cp / P AS tpr, cn / N AS fpr, a AS auc FROM cum, tot, auc
UNION ALL SELECT NULL, 0.0, 0.0, a FROM auc
"""
