"""Checks of the household and hospital sources before they are joined, filled or modelled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import blank_to_null, parse_currency, strip_text
from tessera.operators.quantiles import exact_quantiles
from tessera.sources.tables import read_table

SOURCES = ("encounters", "encounter_meds", "patients")
LEVEL_COLUMNS = (
    "admission_type_id discharge_disposition_id admission_source_id medical_specialty diag_1 max_glu_serum A1Cresult"
).split()
GAP_FIELDS = ("Gender", "Age", "EstHomeValue", "EthnicDescription", "HomeOwnerRenter")
DOSES = ("No", "Steady", "Up", "Down")


def row_marks(df: DataFrame) -> list[Column]:
    """Two hashes that tell rows apart; the hashes skip nulls, so where these stand is hashed as well."""
    nulls = F.concat(*(F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns))
    columns = [nulls, *(F.col(f"`{c}`") for c in df.columns)]
    return [F.xxhash64(*columns).alias("mark"), F.hash(*columns).alias("other_mark")]


def source_audit(tables: dict[str, DataFrame], reference: str) -> DataFrame:
    """How the ids and rows of several tables fit those of the ``reference`` table, one row per table.

    A row is compared by a hash of all its columns, so no free text is shuffled.
    """
    known = tables[reference].select("tmpID").where("tmpID is not null").distinct().withColumn("known", F.lit(1))

    def audit(name: str, table: DataFrame) -> DataFrame:
        copies = table.select("tmpID", *row_marks(table)).groupBy("tmpID", "mark", "other_mark").agg(F.count("*").alias("n"))
        ids = copies.groupBy("tmpID").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
        own = F.col("tmpID").isNotNull() & F.col("n").isNotNull()
        return ids.join(known, "tmpID", "full").agg(
            F.lit(name).alias("source"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.count_if(own).alias("ids"),
            F.coalesce(F.sum(F.col("n") - F.col("kinds")), F.lit(0)).alias("repeated_rows"),
            F.count_if(own & (F.col("kinds") > 1)).alias("conflicting_ids"),
            F.count_if(own & F.col("known").isNull()).alias("unknown_ids"),
            F.count_if(F.col("n").isNull()).alias("missing_ids"),
        )

    return reduce(DataFrame.union, (audit(name, table) for name, table in tables.items()))


def readmission_source_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated rows, conflicting records and encounters without a counterpart in the three hospital extracts."""
    return source_audit({name: read_table(spark, base_dir, name) for name in SOURCES}, "encounters")


def encounter_level_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category levels of the train and test extracts side by side; levels unseen in training are marked."""
    encounters = read_table(spark, base_dir, "encounters")
    rows = encounters.select(*row_marks(encounters), "tmpID", "dataset", *LEVEL_COLUMNS)
    rows = rows.distinct().where(F.col("dataset").isin("train", "test"))
    levels = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(blank_to_null(c).isNotNull() & ~F.col(c).isin("?", "NA"), F.col(c)).alias("level"),
            )
            for c in LEVEL_COLUMNS
        )
    )
    counted = (
        rows.select("dataset", F.inline(levels))
        .groupBy("column_name", "level")
        .agg(*(F.count_if(F.col("dataset") == d).alias(f"{d}_rows") for d in ("train", "test")))
    )
    totals = rows.agg(*(F.count_if(F.col("dataset") == d).alias(f"{d}_all") for d in ("train", "test")))
    return counted.crossJoin(F.broadcast(totals)).select(  # totals is one row
        "column_name",
        "level",
        "train_rows",
        "test_rows",
        F.try_divide("train_rows", "train_all").alias("train_share"),
        F.try_divide("test_rows", "test_all").alias("test_share"),
        (F.col("train_rows") == 0).alias("unseen"),
    )


def household_data_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which household lacks which of the fields that are otherwise filled with an estimate."""
    profiles = read_table(spark, base_dir, "consumer_profiles").select("tmpID", "EthnicDescription", "HomeOwnerRenter")
    # one profile per household: too many to broadcast, however small their files are
    joined = read_table(spark, base_dir, "households").join(profiles.hint("merge"), "tmpID", "left")

    def gap(field: str) -> Column:
        if field == "EstHomeValue":
            missing = parse_currency(field).isNull()
        else:
            missing = F.col(field).isNull() if field == "Age" else blank_to_null(field).isNull()
        stored = F.col(field).cast("string").alias("stored_value")
        return F.when(missing, F.struct(F.lit(field).alias("field"), stored))

    return joined.select("tmpID", F.inline(F.array_compact(F.array(*map(gap, GAP_FIELDS)))))


def household_donation_causes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors of each charitable cause among the households, what they spend, and whether enough answers are known."""
    donations = read_table(spark, base_dir, "household_donations")
    causes = [c for c in donations.columns if c != "tmpID"]
    joined = read_table(spark, base_dir, "households").select("tmpID", "y_householdSpend").join(
        donations.hint("merge"), "tmpID", "left"
    )
    answers = F.array(*(F.struct(F.lit(c).alias("cause"), F.lower(strip_text(c)).alias("answer")) for c in causes))
    yes, no = F.col("answer") == "yes", F.col("answer") == "no"
    known = F.count_if(yes | no)
    return (
        joined.select("y_householdSpend", F.inline(answers))
        .groupBy("cause")
        .agg(
            F.count_if(yes).alias("donors"),
            F.count_if(no).alias("non_donors"),
            ((F.count("*") - known) / F.count("*")).alias("missing_fraction"),
            (2 * (F.count("*") - known) <= F.count("*")).alias("usable"),
            F.avg(F.when(yes, F.col("y_householdSpend"))).alias("donor_mean_spend"),
            F.avg(F.when(no, F.col("y_householdSpend"))).alias("non_donor_mean_spend"),
        )
    )


def medication_readmission_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of readmitted encounters for every diabetes drug at each dosage level."""
    meds = read_table(spark, base_dir, "encounter_meds").distinct()
    drugs = [c for c in meds.columns if c not in ("tmpID", "change", "diabetesMed")]
    joined = meds.join(read_table(spark, base_dir, "patients").select("tmpID", "readmitted_y").hint("merge"), "tmpID")
    levels = F.array(*(F.struct(F.lit(c).alias("drug"), F.col(c).alias("dose")) for c in drugs))
    readmitted = F.coalesce(F.col("readmitted_y"), F.lit(False)).cast("int")
    return (
        joined.select(readmitted.alias("readmitted"), F.inline(levels))
        .groupBy("drug")
        .agg(*(F.avg(F.when(F.col("dose") == dose, F.col("readmitted"))).alias(dose) for dose in DOSES))
    )


READMISSION_SOURCE_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS source, (SELECT count(*) FROM {t}) AS total_rows, (SELECT count(DISTINCT tmpID) FROM {t}) AS ids,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT tmpID FROM (SELECT DISTINCT * FROM {t}) WHERE tmpID IS NOT NULL
                         GROUP BY tmpID HAVING count(*) > 1)) AS conflicting_ids,
  (SELECT count(DISTINCT tmpID) FROM {t} WHERE tmpID NOT IN (SELECT tmpID FROM encounters WHERE tmpID IS NOT NULL)) AS unknown_ids,
  (SELECT count(DISTINCT tmpID) FROM encounters WHERE tmpID NOT IN (SELECT tmpID FROM {t} WHERE tmpID IS NOT NULL)) AS missing_ids"""
    for t in SOURCES
)

ENCOUNTER_LEVEL_DRIFT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM encounters),
l AS ({" UNION ALL ".join(
    f"SELECT dataset, '{c}' AS column_name, CASE WHEN trim({c}, chr(32) || chr(9) || chr(10) || chr(13)) = '' OR {c} IN ('?', 'NA') THEN NULL ELSE {c} END AS level FROM e"
    for c in LEVEL_COLUMNS)})
SELECT column_name, level, count(*) FILTER (dataset = 'train') AS train_rows, count(*) FILTER (dataset = 'test') AS test_rows,
  count(*) FILTER (dataset = 'train') / (SELECT count(*) FROM e WHERE dataset = 'train') AS train_share,
  count(*) FILTER (dataset = 'test') / (SELECT count(*) FROM e WHERE dataset = 'test') AS test_share,
  count(*) FILTER (dataset = 'train') = 0 AS unseen
FROM l WHERE dataset IN ('train', 'test') GROUP BY column_name, level
"""

HOUSEHOLD_DATA_GAPS_SQL = """
WITH j AS (SELECT h.*, c.EthnicDescription, c.HomeOwnerRenter FROM households h LEFT JOIN consumer_profiles c USING (tmpID))
SELECT tmpID, 'Gender' AS field, Gender AS stored_value FROM j WHERE coalesce(trim(Gender), '') = ''
UNION ALL SELECT tmpID, 'Age', NULL FROM j WHERE Age IS NULL
UNION ALL SELECT tmpID, 'EstHomeValue', EstHomeValue FROM j WHERE try_cast(replace(EstHomeValue, '$', '') AS DOUBLE) IS NULL
UNION ALL SELECT tmpID, 'EthnicDescription', EthnicDescription FROM j WHERE coalesce(trim(EthnicDescription), '') = ''
UNION ALL SELECT tmpID, 'HomeOwnerRenter', HomeOwnerRenter FROM j WHERE coalesce(trim(HomeOwnerRenter), '') = ''
"""

HOUSEHOLD_DONATION_CAUSES_SQL = """
WITH d AS (UNPIVOT (SELECT tmpID, coalesce(COLUMNS(* EXCLUDE tmpID), '') FROM household_donations)
           ON COLUMNS(* EXCLUDE tmpID) INTO NAME cause VALUE answer),
c AS (SELECT DISTINCT cause FROM d),
a AS (SELECT c.cause, h.y_householdSpend AS spend, lower(trim(d.answer)) AS answer
      FROM households h CROSS JOIN c LEFT JOIN d ON d.tmpID = h.tmpID AND d.cause = c.cause)
SELECT cause, count(*) FILTER (answer = 'yes') AS donors, count(*) FILTER (answer = 'no') AS non_donors,
  count(*) FILTER (coalesce(answer, '') NOT IN ('yes', 'no')) / count(*) AS missing_fraction,
  count(*) FILTER (coalesce(answer, '') NOT IN ('yes', 'no')) / count(*) <= 0.5 AS usable,
  avg(spend) FILTER (answer = 'yes') AS donor_mean_spend, avg(spend) FILTER (answer = 'no') AS non_donor_mean_spend
FROM a GROUP BY cause
"""

MEDICATION_READMISSION_RATES_SQL = """
WITH m AS (SELECT DISTINCT * FROM encounter_meds),
j AS (SELECT m.* EXCLUDE (tmpID, change, diabetesMed), coalesce(p.readmitted_y, false)::INT AS y FROM m JOIN patients p USING (tmpID)),
u AS (UNPIVOT j ON COLUMNS(* EXCLUDE y) INTO NAME drug VALUE dose)
SELECT drug, avg(y) FILTER (dose = 'No') AS No, avg(y) FILTER (dose = 'Steady') AS Steady,
  avg(y) FILTER (dose = 'Up') AS Up, avg(y) FILTER (dose = 'Down') AS Down
FROM u GROUP BY drug
"""


def household_value_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median, total and maximum of home value, spend and store visits over all households."""
    households = read_table(spark, base_dir, "households")
    values = {
        "home_value": parse_currency("EstHomeValue"),
        "y_householdSpend": F.col("y_householdSpend"),
        "storeVisitFrequency": F.col("storeVisitFrequency").cast("double"),
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()))
    stacked = households.select(F.inline(pairs))
    medians = {name: middle for name, (middle,) in exact_quantiles(stacked, "measure", "value", (0.5,)).items()}
    medians = [(name, medians.get(name)) for name in values]
    return (
        stacked.groupBy("measure")
        .agg(
            F.count("value").alias("present"),
            F.avg("value").alias("mean"),
            F.sum("value").alias("total"),
            F.max("value").alias("maximum"),
        )
        .join(F.broadcast(spark.createDataFrame(medians, "measure string, median double")), "measure")
        .select("measure", "present", "mean", "median", "total", "maximum")
    )


HOUSEHOLD_VALUE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS measure, count(v) AS present, avg(v) AS mean, median(v) AS median, sum(v) AS total, "
    f"max(v) AS maximum FROM (SELECT {value} AS v FROM households)"
    for name, value in (
        ("home_value", "try_cast(replace(EstHomeValue, '$', '') AS DOUBLE)"),
        ("y_householdSpend", "y_householdSpend"),
        ("storeVisitFrequency", "storeVisitFrequency::DOUBLE"),
    )
)
