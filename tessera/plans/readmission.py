"""Hospital readmission: preparing and profiling the diabetic-encounter extracts.

Three extracts describe each hospital stay: the encounter itself, the
medication changes during it, and the patient with the outcome (readmitted
or not). They arrive dirty: missing values are written as NULL, empty text,
``?`` or ``NA``; some rows are delivered twice; an encounter may have two
medication rows or none, and a few have no patient row.

This module holds the shared preparation and every profile of the raw data:

* :func:`readmission_table` joins the distinct extracts on ``tmpID``, drops
  columns missing too often among training rows and fills seven categorical
  columns with their training modes;
* :func:`modelling_rows` is the narrower table models are fitted on: distinct
  encounters with a patient row and a 0/1 label;
* profiles of missing values, summaries, cardinality, correlations, level
  counts, histograms, box statistics and densities; repeatable samples and
  splits; ordered inspection (head, tail, pages, positions).

Distinct rows of each extract are taken after hash-partitioning on
``tmpID``: equal rows share an id, so that one shuffle serves both the
deduplication and every later join on the id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import missing_text_to_null, missing_texts_to_null
from tessera.operators.aggregates import column_mode
from tessera.operators.ordering import head_tail, slice_rows, take_positions
from tessera.operators.profiling import (
    constant_columns,
    missing_tokens_profile,
    profile_cardinality,
    profile_cardinality_approx,
    profile_schema,
    profile_summary,
    sparse_columns,
)
from tessera.operators.sampling import sample_exact, split_rows
from tessera.operators.statistics import (
    approx_quantiles,
    box_stats,
    correlation_matrix,
    density_by_group,
    histogram_integers,
    histogram_sturges,
    independence_tests,
    pair_panels,
)
from tessera.sources import read_table
from tessera.sources.tables import load_csv, run_dir, stage_csv, write_table

KEY = "tmpID"

# Integer counts of an encounter.
NUMERIC_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)

# Diabetes drugs of the medication extract, as stored.
DRUGS = (
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide", "glipizide",
    "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol", "troglitazone",
    "tolazamide", "examide", "citoglipton", "insulin", "glyburide_metformin", "glipizide_metformin",
    "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
)

# Dosage levels a drug column holds.
DOSAGE_LEVELS = ("No", "Steady", "Up", "Down")

# Columns filled with their commonest training value in the readmission table.
MODE_FILLED = (
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "race",
    "diag_1_desc",
    "diag_2_desc",
    "diag_3_desc",
)

# A column missing in more than this share of training rows is dropped.
SPARSE_LIMIT = 0.35

# Columns shown when inspecting encounters in order.
INSPECT_COLUMNS = ("tmpID", "time_in_hospital", "num_medications", "diag_1")
INSPECT_ORDER = (("time_in_hospital", False), ("tmpID", True))

# Columns summarised by box-plot statistics.
BOX_COLUMNS = ("time_in_hospital", "num_procedures", "number_outpatient", "number_inpatient")

# Seed of repeatable samples and splits.
SEED = 42


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def clean_missing_text(df: DataFrame) -> DataFrame:
    """NULL for empty or white-space-only text, ``?`` and ``NA`` in every text column."""
    return df.select(
        *[
            missing_text_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else _c(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_by_key(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, hash-partitioned on the encounter id.

    Partitioning on the id first serves both the deduplication (rows that
    are equal share an id) and the join on the id, so each side is shuffled
    once. With ``columns`` only the id and these are kept. One hash then stands
    for all other columns, so rows that differ only there stay apart without
    their texts being shuffled.
    """
    if columns is None:
        return df.repartition(_c(KEY)).distinct()
    others = [_c(c) for c in df.columns if c != KEY and c not in columns]
    # the hash passes over NULLs, so their places count as well
    rest = F.xxhash64(*others, *[c.isNull() for c in others]) if others else F.lit(0)
    kept = df.select(_c(KEY), *[_c(c) for c in columns if c != KEY], rest.alias("__rest"))
    return kept.repartition(_c(KEY)).distinct().drop("__rest")


def distinct_encounters(encounters: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct encounter rows (repeated deliveries are identical copies), partitioned on the id."""
    return distinct_by_key(encounters, columns)


def _packed(extract: DataFrame, texts: str) -> DataFrame:
    """Distinct rows of an extract, partitioned on the id, with all text columns in one array named ``texts``."""
    kinds = [(f.name, isinstance(f.dataType, T.StringType)) for f in extract.schema.fields if f.name != KEY]
    packed = F.array(*[_c(c) for c, is_text in kinds if is_text]).cast("array<string>").alias(texts)
    return distinct_by_key(extract.select(_c(KEY), *[_c(c) for c, is_text in kinds if not is_text], packed))


def joined_extracts(encounters: DataFrame, meds: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct, cleaned encounters left-joined to distinct medication rows and to patients.

    Two differing medication rows of one encounter give two joined rows. All
    three sides arrive hash-partitioned on the id, so the joins add no
    further shuffle. The texts of a row travel as one array per extract: sorting and merging
    then copy a few values a row instead of fifty, and one expression cleans them all.
    """
    sides = {"__encounter": encounters, "__meds": meds, "__patient": patients}
    enc, med, pat = (_packed(df, texts) for texts, df in sides.items())
    joined = enc.join(med, KEY, "left").join(pat, KEY, "left")
    cleaned = joined.withColumns({texts: missing_texts_to_null(texts) for texts in sides})
    columns = [_c(KEY)]
    for texts, df in sides.items():
        place = 0
        for f in df.schema.fields:
            if f.name == KEY:
                continue
            if isinstance(f.dataType, T.StringType):
                columns.append(F.get(texts, F.lit(place)).alias(f.name))
                place += 1
            else:
                columns.append(_c(f.name))
    return cleaned.select(*columns)


def sparse_column_report(joined: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """Missing fraction of every joined column but the key among training rows, and whether it is too sparse."""
    train = joined.where(F.col("dataset") == "train")
    cols = [c for c in joined.columns if c != KEY]
    return sparse_columns(train, limit, cols)


def readmission_table(
    encounters: DataFrame, meds: DataFrame, patients: DataFrame, store: str | None = None
) -> DataFrame:
    """The cleaned readmission table: joined extracts, sparse columns dropped, modes filled from training rows.

    One aggregate over the joined training rows yields every column's missing
    fraction. The fill values are found by counting each value first, since
    descriptions are free text (ties go to the smallest). The joined rows are read
    several times, so they are written to ``store`` (by default a new work folder) and
    read back, which also cuts the lineage.
    """
    store = store or run_dir(encounters.sparkSession, "readmission", "joined_extracts")
    joined = write_table(joined_extracts(encounters, meds, patients), store)
    train = joined.where(F.col("dataset") == "train")
    cols = [c for c in joined.columns if c != KEY]
    fill_cols = [c for c in MODE_FILLED if c in joined.columns]
    stats = train.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_c(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    rows = stats["__rows"]
    sparse = [c for i, c in enumerate(cols) if rows and (rows - stats[f"n{i}"]) / rows > SPARSE_LIMIT]
    modes = column_mode(train, [c for c in fill_cols if c not in sparse])
    fills = {c: F.coalesce(_c(c), F.lit(mode)) for c, mode in modes.items() if mode is not None}
    return joined.drop(*sparse).withColumns(fills)


def feature_tests(table: DataFrame) -> DataFrame:
    """Whether each text column of the readmission table is related to the outcome, over its training rows.

    The columns are taken by their places: the last one is the outcome, and every text column
    before it but ``dataset`` is a feature.
    """
    *before, outcome = table.dtypes
    places = {name: i for i, (name, kind) in enumerate(before, 1) if kind == "string" and name != "dataset"}
    train = table.where((F.col("dataset") == "train") & _c(outcome[0]).isNotNull())
    tests = independence_tests(train, list(places), outcome[0])
    position = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])[F.col("feature")]
    return tests.select(position.cast("int").alias("position"), *tests.columns)


def modelling_rows(encounters: DataFrame, patients: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct cleaned encounters with a patient row, and the 0/1 label ``y``; of the encounters only ``columns``, if given."""
    enc = clean_missing_text(distinct_encounters(encounters, columns))
    pat = clean_missing_text(patients.distinct())
    return enc.join(pat, KEY, "inner").withColumn("y", F.col("readmitted_y").cast("int"))


# --- profiles ----------------------------------------------------------------------------


def encounter_missing_profile(encounters: DataFrame) -> DataFrame:
    """NULLs and missing-value tokens per column of the raw extract, repeats included."""
    return missing_tokens_profile(encounters)


def encounter_numeric_summary(encounters: DataFrame) -> DataFrame:
    """Min, interpolated quartiles, mean, max and NULL count of each integer column."""
    return profile_summary(distinct_encounters(encounters, NUMERIC_COLUMNS), NUMERIC_COLUMNS).select(
        "column_name", "min", "q1", "median", "q3", "mean", "max", F.col("missing").cast("bigint")
    )


def encounter_cardinality(encounters: DataFrame) -> DataFrame:
    """Exact distinct stored values per column, NULL counting as one value."""
    return profile_cardinality(encounters)


def encounter_cardinality_approx(encounters: DataFrame) -> DataFrame:
    """HyperLogLog++ distinct-value estimate per column (relative error about 1%)."""
    return profile_cardinality_approx(encounters).select(
        "column_name", F.col("approx_distinct").cast("bigint").alias("approx_distinct")
    )


def constant_medication_columns(meds: DataFrame) -> DataFrame:
    """Medication columns holding one value on every row, with that value."""
    return constant_columns(meds, [c for c in meds.columns if c != KEY])


def class_balance(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounters per extract and outcome, and their share of the extract's encounters with a patient row."""
    rows = distinct_encounters(encounters, ["dataset"]).join(patients.distinct().select(KEY, "readmitted_y"), KEY)
    counts = rows.groupBy("dataset", "readmitted_y").agg(F.count(F.lit(1)).alias("encounters"))
    per_dataset = Window.partitionBy("dataset")
    return counts.withColumn("share", F.col("encounters") / F.sum("encounters").over(per_dataset))


def encounter_numeric_correlations(encounters: DataFrame) -> DataFrame:
    """Pearson r between every ordered pair of the integer encounter columns."""
    return correlation_matrix(distinct_encounters(encounters, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def medication_level_matrix(meds: DataFrame) -> DataFrame:
    """Rows per dosage level for every drug column; anything else (NULL included) is ``other``."""
    rows = meds.distinct()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, d in enumerate(DRUGS):
        aggs += [F.count_if(_c(d) == lvl).alias(f"{i}__{lvl}") for lvl in DOSAGE_LEVELS]
    wide = rows.agg(*aggs)
    structs = []
    for i, d in enumerate(DRUGS):
        levels = [F.col(f"{i}__{lvl}") for lvl in DOSAGE_LEVELS]
        other = F.col("rows") - sum(levels[1:], levels[0])
        structs.append(
            F.struct(
                F.lit(d).alias("drug"), *[c.alias(lvl) for c, lvl in zip(levels, DOSAGE_LEVELS)], other.alias("other")
            )
        )
    return wide.select(F.inline(F.array(*structs)))


def patient_age_histogram(patients: DataFrame) -> DataFrame:
    """Patient ages in rounded Sturges bins, empty bins kept."""
    return histogram_sturges(patients, "age", "patients")


def inpatient_visit_histogram(encounters: DataFrame) -> DataFrame:
    """Encounters per number of prior inpatient visits, every value between min and max shown."""
    return histogram_integers(distinct_encounters(encounters, ["number_inpatient"]), "number_inpatient", "encounters")


def visit_count_box_stats(encounters: DataFrame) -> DataFrame:
    """Tukey box statistics of stay length and visit counts."""
    return box_stats(distinct_encounters(encounters, BOX_COLUMNS), BOX_COLUMNS)


def weight_density_by_readmission(patients: DataFrame) -> DataFrame:
    """Gaussian kernel density of weight for readmitted and other patients (512 grid points)."""
    return density_by_group(patients, "wgt", "readmitted_y", 512)


def numeric_pair_panels(encounters: DataFrame, bins: int = 10) -> DataFrame:
    """Scatter-matrix data for the encounter counts: moments, r and binned trend per column pair."""
    return pair_panels(distinct_encounters(encounters, NUMERIC_COLUMNS), NUMERIC_COLUMNS, bins)


def _encounter_level(table: DataFrame) -> DataFrame:
    """Distinct rows of encounter-level columns (medication duplicates removed)."""
    return table.distinct()


def diagnosis_mean_stay_top10(table: DataFrame, k: int = 10) -> DataFrame:
    """Primary diagnoses with the longest mean stay, ranked; ties by description."""
    per_diag = (
        _encounter_level(table.select(KEY, "diag_1_desc", "time_in_hospital"))
        .where(F.col("diag_1_desc").isNotNull())
        .groupBy("diag_1_desc")
        .agg(F.count(F.lit(1)).alias("encounters"), F.avg("time_in_hospital").alias("mean_stay"))
    )
    order = [F.col("mean_stay").desc(), F.col("diag_1_desc").asc()]
    top = per_diag.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_key_counts(df: DataFrame, dims: Sequence[str], name: str) -> DataFrame:
    """Distinct keys per value of each of ``dims``, stacked as ``(dimension, value, name)``.

    Rows expand once into ``(dimension, value, key)`` triples, which are
    deduplicated and then counted: two aggregates with partial combining, no
    per-group key sets held in memory.
    """
    triples = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), _c(d).cast("string").alias("value")) for d in dims])
        ).alias("p"),
        _c(KEY),
    ).select("p.*", KEY)
    return triples.distinct().groupBy("dimension", "value").agg(F.count(F.lit(1)).alias(name))


def admission_insulin_counts(table: DataFrame) -> DataFrame:
    """Encounters per admission source and per insulin level."""
    return distinct_key_counts(table, ("admission_source_id", "insulin"), "encounters")


def design_split(encounters: DataFrame, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Training encounter ids labelled ``design`` (exactly round(fraction * n)) or ``fit``, by seed and id only."""
    ids = encounters.where(F.col("dataset") == "train").select(KEY).distinct()
    return split_rows(ids, KEY, fraction, seed, "part", ("design", "fit"))


def encounter_sample_exact(encounters: DataFrame, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct encounters, chosen by seed and id only."""
    return sample_exact(distinct_encounters(encounters), KEY, n, seed).select(
        KEY, "dataset", "time_in_hospital", "number_inpatient", "diag_1"
    )


def encounter_quantiles_approx(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact encounter count and approximate deciles of lab procedures and medications per primary code."""
    deciles = [i / 10 for i in range(1, 10)]
    return distinct_encounters(encounters).groupBy("diag_1").agg(
        F.count(F.lit(1)).alias("encounters"),
        approx_quantiles("num_lab_procedures", deciles, accuracy).alias("lab_deciles"),
        approx_quantiles("num_medications", deciles, accuracy).alias("medication_deciles"),
    )


def _inspect(df: DataFrame) -> DataFrame:
    return distinct_encounters(df).select(*INSPECT_COLUMNS)


def encounter_head_tail(encounters: DataFrame, n: int = 10, end: str = "head") -> DataFrame:
    """First or last ``n`` encounters by stay (longest first), then id, with their position."""
    out = head_tail(_inspect(encounters), INSPECT_ORDER, n, end)
    return out.select("position", *INSPECT_COLUMNS)


def encounter_sorted_page(encounters: DataFrame, start: int = 101, n: int = 50) -> DataFrame:
    """Encounters at positions ``start`` .. ``start + n - 1`` of the inspection order."""
    return slice_rows(_inspect(encounters), INSPECT_ORDER, start, n).select("position", *INSPECT_COLUMNS)


def encounter_take_positions(
    encounters: DataFrame, positions: Sequence[int] = (26, 1, 2, 11, 108), store: str | None = None
) -> DataFrame:
    """Encounters at arbitrary positions of the inspection order, in the order requested."""
    out = take_positions(_inspect(encounters), INSPECT_ORDER, positions, store=store)
    return out.select("position", *INSPECT_COLUMNS, "request_index")


# --- jobs over a folder of raw tables -------------------------------------------------

SOURCE_TABLES = (
    "grocery_products", "country_population", "country_gdp", "country_indices", "country_status",
    "country_affiliation", "households", "consumer_profiles", "encounters", "encounter_meds", "patients",
    "game_rounds",
)


def _enc(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "encounters")


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return readmission_table(
        _enc(spark, base_dir), read_table(spark, base_dir, "encounter_meds"), read_table(spark, base_dir, "patients")
    )


def encounter_csv_import_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the encounters as headed CSV files in a new folder, and load them typed with missing codes as NULL."""
    encounters = _enc(spark, base_dir)
    path = run_dir(spark, "readmission", "encounters_csv")
    stage_csv(encounters, path)
    return load_csv(spark, path, encounters.schema)


def source_schema_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names, types, row and non-NULL counts of every column of every input table."""
    out = None
    for t in SOURCE_TABLES:
        prof = profile_schema(read_table(spark, base_dir, t), t)
        out = prof if out is None else out.unionByName(prof)
    return out


def readmission_feature_tests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_tests(readmission_table_build_job(spark, base_dir))


def readmission_table_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the readmission table, write it to a new folder under the shared work folder, return it."""
    return write_table(_table(spark, base_dir), run_dir(spark, "readmission", "readmission_table"))


def sparse_column_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = joined_extracts(
        _enc(spark, base_dir), read_table(spark, base_dir, "encounter_meds"), read_table(spark, base_dir, "patients")
    )
    return sparse_column_report(joined)


def encounter_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_missing_profile(_enc(spark, base_dir))


def encounter_numeric_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_numeric_summary(_enc(spark, base_dir))


def encounter_cardinality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_cardinality(_enc(spark, base_dir))


def encounter_cardinality_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_cardinality_approx(_enc(spark, base_dir))


def constant_medication_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return constant_medication_columns(read_table(spark, base_dir, "encounter_meds"))


def readmission_class_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_balance(_enc(spark, base_dir), read_table(spark, base_dir, "patients"))


def encounter_numeric_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_numeric_correlations(_enc(spark, base_dir))


def medication_level_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return medication_level_matrix(read_table(spark, base_dir, "encounter_meds"))


def patient_age_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_age_histogram(read_table(spark, base_dir, "patients"))


def inpatient_visit_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inpatient_visit_histogram(_enc(spark, base_dir))


def visit_count_box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_count_box_stats(_enc(spark, base_dir))


def weight_density_by_readmission_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weight_density_by_readmission(read_table(spark, base_dir, "patients"))


def numeric_pair_panels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_pair_panels(_enc(spark, base_dir))


def diagnosis_mean_stay_top10_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis_mean_stay_top10(_table(spark, base_dir))


def admission_insulin_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return admission_insulin_counts(_table(spark, base_dir))


def design_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return design_split(_enc(spark, base_dir))


def encounter_sample_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_sample_exact(_enc(spark, base_dir))


def encounter_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_quantiles_approx(_enc(spark, base_dir))


def encounter_head_tail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_head_tail(_enc(spark, base_dir))


def encounter_sorted_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_sorted_page(_enc(spark, base_dir))


def encounter_take_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_take_positions(_enc(spark, base_dir))


# --- DuckDB statements of the same results --------------------------------------------

# Text columns of each extract, in stored order.
_ENC_TEXT = (
    "dataset admission_type_id discharge_disposition_id admission_source_id medical_specialty diag_1 diag_1_desc "
    "diag_2_desc diag_3_desc max_glu_serum A1Cresult"
).split()
_MED_TEXT = [*DRUGS, "change", "diabetesMed"]
_PAT_TEXT = ["race", "gender", "payer_code"]
_ENC_COLUMNS = (
    "tmpID dataset admission_type_id discharge_disposition_id admission_source_id time_in_hospital "
    "medical_specialty num_lab_procedures num_procedures num_medications number_outpatient number_emergency "
    "number_inpatient diag_1 diag_1_desc diag_2_desc diag_3_desc number_diagnoses max_glu_serum A1Cresult"
).split()
_PAT_COLUMNS = "tmpID race gender age wgt payer_code readmitted_y".split()
_DUCK_SPARSE = ("medical_specialty", "payer_code")


def _duck_trim(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"


def _duck_missing(c: str) -> str:
    return f"CASE WHEN {_duck_trim(c)} IN ('', '?', 'NA') THEN NULL ELSE {c} END"


def _duck_clean(columns: Sequence[str], text: Sequence[str]) -> str:
    return ", ".join(f"{_duck_missing(c)} AS {c}" if c in text else c for c in columns)


_DUCK_ENC = f"(SELECT {_duck_clean(_ENC_COLUMNS, _ENC_TEXT)} FROM (SELECT DISTINCT * FROM encounters))"
_DUCK_MED = f"(SELECT {_duck_clean(['tmpID', *_MED_TEXT], _MED_TEXT)} FROM (SELECT DISTINCT * FROM encounter_meds))"
_DUCK_PAT = f"(SELECT {_duck_clean(_PAT_COLUMNS, _PAT_TEXT)} FROM (SELECT DISTINCT * FROM patients))"

_DUCK_JOINED = f"""
SELECT e.*, {", ".join(f"m.{c}" for c in _MED_TEXT)}, {", ".join(f"p.{c}" for c in _PAT_COLUMNS[1:])}
FROM {_DUCK_ENC} e LEFT JOIN {_DUCK_MED} m USING (tmpID) LEFT JOIN {_DUCK_PAT} p USING (tmpID)
"""


def _duck_train_mode(c: str) -> str:
    return (
        f"(SELECT {c} FROM j WHERE dataset = 'train' AND {c} IS NOT NULL "
        f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


_TABLE_COLUMNS = [c for c in [*_ENC_COLUMNS, *_MED_TEXT, *_PAT_COLUMNS[1:]] if c not in _DUCK_SPARSE]

READMISSION_TABLE_BUILD_SQL = f"""
WITH j AS ({_DUCK_JOINED})
SELECT {", ".join(f"coalesce({c}, {_duck_train_mode(c)}) AS {c}" if c in MODE_FILLED else c for c in _TABLE_COLUMNS)}
FROM j
"""

SPARSE_COLUMN_REPORT_SQL = f"""
WITH j AS ({_DUCK_JOINED}), t AS (SELECT * FROM j WHERE dataset = 'train')
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_fraction, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) > {SPARSE_LIMIT} AS sparse FROM t"
    for c in [*_ENC_COLUMNS[1:], *_MED_TEXT, *_PAT_COLUMNS[1:]]
)

ENCOUNTER_CSV_IMPORT_SQL = """
SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN {c} NOT IN ('', 'NA', '?') THEN {c} END AS {c}"
    for c in ("dataset admission_type_id discharge_disposition_id admission_source_id medical_specialty diag_1 diag_1_desc "
              "diag_2_desc diag_3_desc max_glu_serum A1Cresult").split()
) + """) FROM encounters
"""

ENCOUNTER_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {_duck_trim(c)} IN ('', '?', 'NA'))" if c in _ENC_TEXT else "CAST(0 AS BIGINT)")
    + " AS token_count, (count(*) FILTER (WHERE "
    + (f"{c} IS NULL OR {_duck_trim(c)} IN ('', '?', 'NA')" if c in _ENC_TEXT else f"{c} IS NULL")
    + ")) / count(*) AS missing_fraction FROM encounters"
    for c in _ENC_COLUMNS
)

ENCOUNTER_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, avg({c}) AS mean, "
    f"CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS missing "
    f"FROM (SELECT DISTINCT * FROM encounters)"
    for c in NUMERIC_COLUMNS
)

ENCOUNTER_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + CAST(count(*) > count({c}) AS BIGINT) AS distinct_values "
    f"FROM encounters"
    for c in _ENC_COLUMNS
)

CONSTANT_MEDICATION_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS value FROM encounter_meds "
    f"HAVING min({c}) = max({c}) AND count({c}) = count(*)"
    for c in _MED_TEXT
)

READMISSION_CLASS_BALANCE_SQL = """
SELECT dataset, readmitted_y, count(*) AS encounters,
  count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM (SELECT DISTINCT tmpID, dataset FROM encounters) e JOIN (SELECT DISTINCT tmpID, readmitted_y FROM patients) p
USING (tmpID) GROUP BY dataset, readmitted_y
"""


def _duck_corr(a: str, b: str, source: str) -> str:
    ya, xb = f"CAST({b} AS DOUBLE)", f"CAST({a} AS DOUBLE)"
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN regr_count({ya}, {xb}) >= 2 "
        f"AND regr_sxx({ya}, {xb}) > 0 AND regr_syy({ya}, {xb}) > 0 "
        f"THEN regr_sxy({ya}, {xb}) / sqrt(regr_sxx({ya}, {xb}) * regr_syy({ya}, {xb})) END AS r FROM {source}"
    )


ENCOUNTER_NUMERIC_CORRELATIONS_SQL = "WITH d AS (SELECT DISTINCT * FROM encounters) " + " UNION ALL ".join(
    _duck_corr(a, b, "d") for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS
)

MEDICATION_LEVEL_MATRIX_SQL = "WITH d AS (SELECT DISTINCT * FROM encounter_meds) " + " UNION ALL ".join(
    f"SELECT '{c}' AS drug, "
    + ", ".join(f"count(*) FILTER (WHERE {c} = '{lvl}') AS {lvl}" for lvl in DOSAGE_LEVELS)
    + f", count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in DOSAGE_LEVELS)})) AS other"
    + " FROM d"
    for c in DRUGS
)

PATIENT_AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM patients WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT *, (hi - lo) / ceil(log2(n) + 1) AS t FROM s),
w AS (
  SELECT *, CASE WHEN hi = lo THEN 1.0 ELSE (
    SELECT min(m * pow(10, floor(log10(t)))) FROM (VALUES (1), (2), (5), (10)) mm(m)
    WHERE m * pow(10, floor(log10(t))) >= t * (1 - 1e-12)) END AS w
  FROM k
),
e AS (SELECT floor(lo / w) * w AS start, ceil(hi / w) * w AS stop, w FROM w),
b AS (
  SELECT i, start + i * w AS lower, start + (i + 1) * w AS upper
  FROM e, range(0, greatest(1, CAST(round((stop - start) / w) AS BIGINT))) r(i)
)
SELECT lower, upper, (SELECT count(*) FROM v WHERE (v.x > b.lower OR (b.i = 0 AND v.x >= b.lower)) AND v.x <= b.upper)
  AS patients
FROM b
"""

INPATIENT_VISIT_HISTOGRAM_SQL = """
WITH d AS (SELECT number_inpatient AS v FROM (SELECT DISTINCT * FROM encounters) WHERE number_inpatient IS NOT NULL),
c AS (SELECT v, count(*) AS n FROM d GROUP BY v)
SELECT CAST(r.v AS INTEGER) AS number_inpatient, coalesce(c.n, 0) AS encounters
FROM (SELECT range AS v FROM range((SELECT min(v) FROM d), (SELECT max(v) FROM d) + 1)) r LEFT JOIN c USING (v)
"""

VISIT_COUNT_BOX_STATS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM encounters), v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM d WHERE {c} IS NOT NULL" for c in BOX_COLUMNS
    )
    + """),
r AS (SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
h AS (SELECT column_name, median(x) FILTER (WHERE rn <= (n + 1) // 2) AS lh,
             median(x) FILTER (WHERE rn > n - (n + 1) // 2) AS uh, median(x) AS med FROM r GROUP BY column_name),
w AS (SELECT column_name, min(x) FILTER (WHERE x >= lh - 1.5 * (uh - lh)) AS lw,
             max(x) FILTER (WHERE x <= uh + 1.5 * (uh - lh)) AS uw FROM v JOIN h USING (column_name) GROUP BY 1)
SELECT column_name, lw AS lower_whisker, lh AS lower_hinge, med AS median, uh AS upper_hinge, uw AS upper_whisker,
  (SELECT count(*) FROM v WHERE v.column_name = w.column_name AND (v.x < w.lw OR v.x > w.uw)) AS outliers
FROM w JOIN h USING (column_name)
"""
)

WEIGHT_DENSITY_BY_READMISSION_SQL = """
WITH v AS (SELECT readmitted_y AS g, wgt AS x FROM patients WHERE wgt IS NOT NULL AND NOT isnan(wgt)),
s AS (SELECT g, count(*) AS n, stddev_samp(x) AS sd, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
             min(x) AS lo, max(x) AS hi FROM v GROUP BY g),
b AS (SELECT *, 0.9 * (CASE WHEN least(coalesce(sd, 0), iqr / 1.34) > 0 THEN least(coalesce(sd, 0), iqr / 1.34)
                            WHEN coalesce(sd, 0) > 0 THEN sd ELSE 1 END) * pow(n, -0.2) AS h FROM s),
grid AS (SELECT g, p AS point, lo - 3 * h + p * (hi - lo + 6 * h) / 511 AS gx, h, n FROM b, range(0, 512) t(p))
SELECT grid.g AS readmitted_y, CAST(point AS INTEGER) AS point, gx AS x,
  sum(exp(-pow((gx - v.x) / h, 2) / 2)) / (h * sqrt(2 * pi())) / n AS density, h AS bandwidth
FROM grid JOIN v ON v.g = grid.g GROUP BY grid.g, point, gx, h, n
"""

DIAGNOSIS_MEAN_STAY_TOP10_SQL = f"""
WITH t AS ({READMISSION_TABLE_BUILD_SQL}),
d AS (SELECT diag_1_desc, count(*) AS encounters, avg(time_in_hospital) AS mean_stay
      FROM (SELECT DISTINCT tmpID, diag_1_desc, time_in_hospital FROM t WHERE diag_1_desc IS NOT NULL)
      GROUP BY diag_1_desc)
SELECT *, CAST(row_number() OVER (ORDER BY mean_stay DESC, diag_1_desc) AS INTEGER) AS rank
FROM d ORDER BY mean_stay DESC, diag_1_desc LIMIT 10
"""

ADMISSION_INSULIN_COUNTS_SQL = f"""
WITH t AS ({READMISSION_TABLE_BUILD_SQL})
SELECT 'admission_source_id' AS dimension, admission_source_id AS value, count(DISTINCT tmpID) AS encounters
FROM t GROUP BY 2
UNION ALL
SELECT 'insulin' AS dimension, insulin AS value, count(DISTINCT tmpID) AS encounters FROM t GROUP BY 2
"""

_DUCK_INSPECT = """
WITH o AS (
  SELECT row_number() OVER (ORDER BY time_in_hospital DESC NULLS LAST, tmpID) AS position,
         tmpID, time_in_hospital, num_medications, diag_1
  FROM (SELECT DISTINCT * FROM encounters)
)"""

ENCOUNTER_HEAD_TAIL_SQL = _DUCK_INSPECT + " SELECT * FROM o WHERE position <= 10"

ENCOUNTER_SORTED_PAGE_SQL = _DUCK_INSPECT + " SELECT * FROM o WHERE position BETWEEN 101 AND 150"

ENCOUNTER_TAKE_POSITIONS_SQL = _DUCK_INSPECT + """
SELECT o.*, CAST(w.request_index AS INTEGER) AS request_index
FROM o JOIN (VALUES (26, 1), (1, 2), (2, 3), (11, 4), (108, 5)) w(position, request_index) USING (position)
"""

SOURCE_SCHEMA_PROFILE_SQL = None
