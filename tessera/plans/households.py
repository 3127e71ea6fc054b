"""Household segments from a direct-mail file and purchased consumer attributes.

The household file is left-joined to consumer attributes on ``tmpID`` and
cleaned once: blank text becomes NULL, the home value text is parsed, gender,
ethnicity and tenure are filled with their modes, age and home value with
their means, and age is rounded half to even. Four segment analyses read
that table:

* a *persona* (young women of one net-worth band and party): counts per
  state, the top states with their households and map extents, and mean home
  value per county of the leading state;
* *pet owners*: spend per ten-year age band, its trend, and counts by
  property type and tenure;
* *young families*: spend and home value by age, the largest ethnic groups
  (ties kept) and a drill-down into the largest one;
* *managers* with known net worth: occupation counts, net-worth bands and
  magazine purchase totals.

Every result is a ``groupBy`` over the cleaned table (partial aggregation
before the shuffle) or a join of it with a handful of keys; the fill values
are scalars computed together in one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import bin_intervals, blank_to_null, extract_number, parse_currency
from tessera.operators.features import broadcast_if_small
from tessera.operators.profiling import profile_missing
from tessera.operators.statistics import approx_quantiles, geo_clusters, geo_points, trendline
from tessera.sources import read_table
from tessera.sources.tables import cut_lineage, run_dir, write_table

# Columns of the cleaned household table, in output order.
HOUSEHOLD_COLUMNS = (
    "tmpID", "FirstName", "LastName", "Gender", "Age", "state", "county", "city", "fips", "lat", "lon",
    "home_value", "PropertyType", "y_householdSpend", "storeVisitFrequency", "EthnicDescription",
    "HomeOwnerRenter", "NetWorth", "CatOwner", "DogOwner", "PresenceOfChildrenCode", "OccupationIndustry",
    "PartiesDescription", "GardeningMagazineInHome", "CulinaryInterestMagazineInHome",
    "HealthFitnessMagazineInHome", "DoItYourselfMagazineInHome",
)

# Categorical columns filled with their commonest value, and numeric ones filled with their mean.
MODE_FILLED = ("Gender", "EthnicDescription", "HomeOwnerRenter")
MEAN_FILLED = ("Age", "home_value")

# The persona: women aged 23 to 30 in one net-worth band who lean to one party.
PERSONA = {"gender": "F", "age_low": 23, "age_high": 30, "net_worth": "$50000-99999", "party": "Democratic"}

# Lower edges of the ten-year age bands.
AGE_BAND_EDGES = (20, 30, 40, 50, 60, 70, 80, 90, 100)

# Young families: ages 25 to 35 flagged as likely to have a child.
YOUNG_FAMILY_AGES = (25, 35)
CHILD_CODES = ("Likely to have a child", "Modeled Likely to have a child")

# Occupation answers that carry no information.
# Purchased attributes by which prospects are compared with customers.
PROFILE = ("HomeOwnerRenter", "PresenceOfChildrenCode", "NetWorth")

UNINFORMATIVE_OCCUPATIONS = ("Unknown", "Other")
MANAGEMENT = "Management"

# Magazine purchase fields and the names the totals are reported under.
MAGAZINES = (
    ("GardeningMagazineInHome", "Gardening"),
    ("CulinaryInterestMagazineInHome", "CulinaryInterest"),
    ("HealthFitnessMagazineInHome", "HealthFitness"),
    ("DoItYourselfMagazineInHome", "DoItYourself"),
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _blank_text_to_null(df: DataFrame) -> DataFrame:
    """Empty or white-space-only text becomes NULL in every text column."""
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else _c(f.name)
            for f in df.schema.fields
        ]
    )


def household_table(households: DataFrame, consumers: DataFrame) -> DataFrame:
    """One cleaned row per household, with consumer attributes and filled gaps.

    Fill values are measured over the joined rows: the mode of each
    categorical column (ties to the smallest value) and the mean of age and
    home value. Age is rounded half to even after filling.

    Both tables grow with the mailing, so the join is always a merge join: profiles are few codes and
    compress so well that Spark would take their files for small and broadcast millions of rows.
    """
    hh = _blank_text_to_null(households)
    cp = _blank_text_to_null(consumers)
    joined = hh.join(cp.hint("merge"), "tmpID", "left").withColumn("home_value", parse_currency("EstHomeValue"))
    # One pass for all fill values; each mode keeps one counter per distinct
    # value of a low-cardinality attribute (ties go to the smallest value).
    fill = joined.agg(
        *[F.mode(_c(c), True).alias(c) for c in MODE_FILLED],
        *[F.avg(_c(c)).alias(c) for c in MEAN_FILLED],
    ).first()
    modes = {c: fill[c] for c in MODE_FILLED}
    means = {c: fill[c] for c in MEAN_FILLED}
    filled = joined.withColumns(
        {
            **{c: F.coalesce(_c(c), F.lit(modes[c])) for c in MODE_FILLED},
            **{c: F.coalesce(_c(c), F.lit(means[c]).cast("double")) for c in MEAN_FILLED},
        }
    ).withColumn("Age", F.bround("Age", 0))
    return filled.select(*[_c(c) for c in HOUSEHOLD_COLUMNS])


def prospect_spend(households: DataFrame, consumers: DataFrame) -> DataFrame:
    """Every purchased profile that is no customer yet, with what customers of the same profile spend.

    A missing attribute is a value of its own. Profiles are few combinations, so their means are small.
    The households are merged, not broadcast (see :func:`household_table`).
    """
    profile = [blank_to_null(c).alias(c) for c in PROFILE]
    customers = households.select("tmpID", F.col("y_householdSpend").alias("spend"), F.lit(True).alias("customer"))
    rows = consumers.select("tmpID", *profile).join(customers.hint("merge"), "tmpID", "left")
    similar = rows.where("customer").groupBy(*[_c(c).alias(f"own_{c}") for c in PROFILE]).agg(
        F.count(F.lit(1)).alias("similar_customers"), F.avg("spend").alias("expected_spend")
    )
    same = reduce(lambda a, b: a & b, (_c(c).eqNullSafe(_c(f"own_{c}")) for c in PROFILE))
    return rows.where("customer is null").join(broadcast_if_small(cut_lineage(similar)), same, "left").select(
        "tmpID", *PROFILE, F.coalesce("similar_customers", F.lit(0)).cast("bigint").alias("similar_customers"), "expected_spend"
    )


def household_missing_profile(households: DataFrame, consumers: DataFrame) -> DataFrame:
    """Missing and blank values per column of the joined household data, before any fill.

    ``missing_count`` counts NULLs (and NaN in floating-point columns),
    ``blank_count`` empty or white-space-only text; the fraction is of all
    joined rows. One aggregate covers every column.
    """
    joined = households.join(consumers.hint("merge"), "tmpID", "left")
    return profile_missing(joined).select("column_name", "missing_count", "missing_fraction", "blank_count")


def fits_persona(persona: dict | None = None) -> Column:
    """Whether a household matches the persona."""
    p = persona or PERSONA
    return (
        (F.col("Gender") == p["gender"])
        & F.col("Age").between(p["age_low"], p["age_high"])
        & (F.col("NetWorth") == p["net_worth"])
        & (F.col("PartiesDescription") == p["party"])
    )


def persona_households(table: DataFrame, persona: dict | None = None) -> DataFrame:
    """Rows matching the persona; a NULL in any tested column drops the row."""
    return table.where(fits_persona(persona))


def persona_state_counts(table: DataFrame) -> DataFrame:
    """Persona households per state."""
    return persona_households(table).groupBy("state").agg(F.count(F.lit(1)).alias("households"))


def _top_states(persona: DataFrame, k: int) -> DataFrame:
    """The ``k`` states with most persona households (ties by name) with their 1-based rank."""
    counts = persona.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("state").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select("state", F.row_number().over(Window.orderBy(*order)).cast("int").alias("state_rank"))


def persona_top_states(table: DataFrame, k: int = 5) -> DataFrame:
    """Persona households in the ``k`` leading states, with the state's rank.

    At most ``k`` state names are broadcast back to the household rows.
    """
    persona = persona_households(table)
    top = _top_states(persona, k)
    return persona.join(F.broadcast(top), "state").select(
        "tmpID", "FirstName", "LastName", "state", "county", "city", "lat", "lon", "home_value", "state_rank"
    )


def persona_county_home_value(table: DataFrame) -> DataFrame:
    """Mean home value of persona households per county of the leading persona state."""
    persona = persona_households(table)
    top = _top_states(persona, 1).select("state")
    return (
        persona.join(F.broadcast(top), "state")
        .groupBy("state", "county")
        .agg(F.count(F.lit(1)).alias("households"), F.avg("home_value").alias("mean_home_value"))
    )


def household_geo_points(table: DataFrame, k: int = 5) -> DataFrame:
    """Map layer: persona households of the leading states, each with its state's extent."""
    pts = persona_top_states(table, k).select("tmpID", "state", "lat", "lon")
    return geo_points(pts, "state", "lat", "lon").select(
        "tmpID", "state", "lat", "lon", "min_lat", "max_lat", "min_lon", "max_lon"
    )


def owns_pet() -> Column:
    """Whether a household has a cat or a dog; one side Yes is enough."""
    return (F.col("CatOwner") == "Yes") | (F.col("DogOwner") == "Yes")


def pet_owners(table: DataFrame) -> DataFrame:
    """Cat or dog owners; both sides unknown drops the row."""
    return table.where(owns_pet())


def age_band(c: Column | str = "Age") -> Column:
    """Number of ten-year band edges (20 .. 100) at or below the age."""
    return bin_intervals(c, AGE_BAND_EDGES)


def pet_owner_spend_by_age_band(table: DataFrame) -> DataFrame:
    """Pet-owner households and their mean spend per age band."""
    return (
        pet_owners(table)
        .groupBy(age_band().alias("age_band"))
        .agg(F.count(F.lit(1)).alias("households"), F.avg("y_householdSpend").alias("mean_spend"))
    )


def pet_owner_spend_trend(table: DataFrame) -> DataFrame:
    """Least-squares line through the per-band mean spend, one point per band."""
    bands = pet_owner_spend_by_age_band(table).select("age_band", "mean_spend")
    return trendline(bands, "age_band", "mean_spend").select(
        "age_band", "mean_spend", "slope", "intercept", "fitted"
    )


def _two_groupings(df: DataFrame, dims: tuple[str, str], name: str) -> DataFrame:
    """Counts per value of each of two columns, stacked as ``(dimension, value, name)``.

    The rows are expanded once into ``(dimension, value)`` pairs and counted in
    one aggregate, so the table is scanned once for both groupings.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), _c(d).cast("string").alias("value")) for d in dims])
        ).alias("p")
    ).select("p.*")
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias(name))


def pet_owner_property_tenure(table: DataFrame) -> DataFrame:
    """Pet owners per property type and per owner or renter status."""
    return _two_groupings(pet_owners(table), ("PropertyType", "HomeOwnerRenter"), "households")


def is_young_family() -> Column:
    """Whether a household is aged 25 to 35 and flagged as likely to have a child."""
    return F.col("Age").between(*YOUNG_FAMILY_AGES) & F.col("PresenceOfChildrenCode").isin(list(CHILD_CODES))


def young_families(table: DataFrame) -> DataFrame:
    """Households aged 25 to 35 flagged as likely to have a child."""
    return table.where(is_young_family())


def _by_age(df: DataFrame) -> DataFrame:
    return df.groupBy("Age").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg("y_householdSpend").alias("mean_spend"),
        F.avg("home_value").alias("mean_home_value"),
        F.sum("y_householdSpend").alias("spend"),
        F.count("y_householdSpend").alias("with_spend"),
    )


def young_family_age_profile(table: DataFrame) -> DataFrame:
    """Spend and home value per age, with the weighted and unweighted mean spend on every row.

    Both overall means come from the per-age table (one row per distinct age),
    so the window below spans a handful of rows, never the households.
    """
    per_age = _by_age(young_families(table))
    whole = Window.partitionBy()
    weighted = F.try_divide(F.sum("spend").over(whole), F.sum("with_spend").over(whole))
    return per_age.select(
        "Age", "households", "mean_spend", "mean_home_value",
        weighted.alias("weighted_mean_spend"),
        F.avg("mean_spend").over(whole).alias("unweighted_mean_spend"),
    )


def _ethnic_counts(young: DataFrame) -> DataFrame:
    counts = young.groupBy("EthnicDescription").agg(F.count(F.lit(1)).alias("households"))
    whole = Window.partitionBy()
    return counts.withColumn("share", F.col("households") / F.sum("households").over(whole))


def young_family_top_ethnic_groups(table: DataFrame, k: int = 5) -> DataFrame:
    """Ethnic groups whose young-family count ranks in the top ``k``, every boundary tie kept.

    The rank window runs over one row per ethnic group.
    """
    counts = _ethnic_counts(young_families(table))
    ranked = counts.withColumn("count_rank", F.rank().over(Window.orderBy(F.col("households").desc())).cast("int"))
    return ranked.where(F.col("count_rank") <= k).select("EthnicDescription", "households", "share", "count_rank")


def young_family_largest_group_drilldown(table: DataFrame) -> DataFrame:
    """Spend and home value by age within the largest ethnic group of young families."""
    young = young_families(table)
    largest = (
        _ethnic_counts(young)
        .orderBy(F.col("households").desc(), F.col("EthnicDescription").asc())
        .limit(1)
        .select("EthnicDescription", F.col("share").alias("group_share"))
    )
    inside = young.join(F.broadcast(largest), "EthnicDescription")
    per_age = inside.groupBy("EthnicDescription", "group_share", "Age").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg("y_householdSpend").alias("mean_spend"),
        F.avg("home_value").alias("mean_home_value"),
    )
    return per_age.select("EthnicDescription", "group_share", "Age", "households", "mean_spend", "mean_home_value")


def _known_net_worth(table: DataFrame) -> DataFrame:
    return table.where(F.col("NetWorth").isNotNull())


def occupation_counts(table: DataFrame) -> DataFrame:
    """Households with known net worth per informative occupation industry."""
    return (
        _known_net_worth(table)
        .where(F.col("OccupationIndustry").isNotNull() & ~F.col("OccupationIndustry").isin(list(UNINFORMATIVE_OCCUPATIONS)))
        .groupBy("OccupationIndustry")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def is_manager() -> Column:
    """Whether a household works in management and its net worth is known."""
    return (F.col("OccupationIndustry") == MANAGEMENT) & F.col("NetWorth").isNotNull()


def managers(table: DataFrame) -> DataFrame:
    """Management households with known net worth."""
    return table.where(is_manager())


def mailing_list(table: DataFrame) -> DataFrame:
    """Households in at least one segment, with a flag for each segment and the number of them."""
    segments = {
        "persona": fits_persona(), "pet_owner": owns_pet(), "young_family": is_young_family(), "manager": is_manager()
    }
    flagged = table.select(
        "tmpID", "FirstName", "LastName", "city", "county", "state",
        *[F.coalesce(inside, F.lit(False)).alias(name) for name, inside in segments.items()],
    )
    return flagged.withColumn("segments", sum(F.col(name).cast("int") for name in segments)).where("segments > 0")


def management_networth_bands(table: DataFrame) -> DataFrame:
    """Management households per net-worth band."""
    return managers(table).groupBy("NetWorth").agg(F.count(F.lit(1)).alias("households"))


def manager_magazine_totals(table: DataFrame, complete_only: bool = True) -> DataFrame:
    """Total magazine purchases by type among managers.

    Each field is read as the number left after deleting every character that
    is not a digit or a dot (0 when nothing parses). With ``complete_only``
    a household missing any of the four fields counts 0 for all four;
    otherwise each field is filled on its own.
    """
    rows = managers(table)
    complete = None
    for col, _ in MAGAZINES:
        present = F.col(col).isNotNull()
        complete = present if complete is None else complete & present
    parsed = []
    for col, name in MAGAZINES:
        value = extract_number(col, 0.0)
        if complete_only:
            value = F.when(complete, value).otherwise(F.lit(0.0))
        parsed.append(F.sum(value).alias(name))
    wide = rows.agg(*parsed)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("magazine"), F.coalesce(F.col(name), F.lit(0.0)).alias("total"))
                    for _, name in MAGAZINES
                ]
            )
        )
    )


def spend_quantiles_approx(households: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact household count and approximate spend quartiles per state.

    ``percentile_approx`` keeps a mergeable sketch per state, so a state with
    a third of all rows is summarised map-side like any other; its rank
    error is at most ``n / accuracy``.
    """
    q = approx_quantiles("y_householdSpend", (0.25, 0.5, 0.75), accuracy)
    return (
        households.groupBy("state")
        .agg(F.count(F.lit(1)).alias("households"), q.alias("q"))
        .select("state", "households", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


# --- jobs over a folder of raw tables -------------------------------------------------


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_table(read_table(spark, base_dir, "households"), read_table(spark, base_dir, "consumer_profiles"))


def household_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_missing_profile(read_table(spark, base_dir, "households"), read_table(spark, base_dir, "consumer_profiles"))


def prospect_spend_estimates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prospect list of the direct-mail campaign, stored as a table."""
    prospects = prospect_spend(read_table(spark, base_dir, "households"), read_table(spark, base_dir, "consumer_profiles"))
    return write_table(prospects, run_dir(spark, "households", "prospects"))


PROSPECT_SPEND_ESTIMATES_SQL = f"""
WITH p AS (SELECT tmpID, {", ".join(f"CASE WHEN regexp_matches({c}, '[^[:space:]]') THEN {c} END AS {c}" for c in PROFILE)}
           FROM consumer_profiles),
s AS (SELECT {", ".join(PROFILE)}, count(*) AS n, avg(y_householdSpend) AS spend
      FROM p JOIN households USING (tmpID) GROUP BY ALL)
SELECT p.*, coalesce(s.n, 0) AS similar_customers, s.spend AS expected_spend
FROM p LEFT JOIN s ON {" AND ".join(f"p.{c} IS NOT DISTINCT FROM s.{c}" for c in PROFILE)}
WHERE p.tmpID NOT IN (SELECT tmpID FROM households)
"""


def household_table_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the cleaned household table, write it to a new folder under the shared work folder, return it."""
    return write_table(_table(spark, base_dir), run_dir(spark, "households", "household_table"))


def household_mailing_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the mailing list of the four segments to a new folder and return it."""
    return write_table(mailing_list(_table(spark, base_dir)), run_dir(spark, "households", "mailing_list"))


def persona_state_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return persona_state_counts(_table(spark, base_dir))


def persona_top_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return persona_top_states(_table(spark, base_dir))


def persona_county_home_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return persona_county_home_value(_table(spark, base_dir))


def household_geo_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return household_geo_points(_table(spark, base_dir))


def household_geo_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_clusters(read_table(spark, base_dir, "households"), "lat", "lon", 0.5)


def pet_owner_spend_by_age_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pet_owner_spend_by_age_band(_table(spark, base_dir))


def pet_owner_spend_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pet_owner_spend_trend(_table(spark, base_dir))


def pet_owner_property_tenure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pet_owner_property_tenure(_table(spark, base_dir))


def young_family_age_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return young_family_age_profile(_table(spark, base_dir))


def young_family_top_ethnic_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return young_family_top_ethnic_groups(_table(spark, base_dir))


def young_family_largest_group_drilldown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return young_family_largest_group_drilldown(_table(spark, base_dir))


def occupation_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return occupation_counts(_table(spark, base_dir))


def management_networth_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return management_networth_bands(_table(spark, base_dir))


def manager_magazine_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return manager_magazine_totals(_table(spark, base_dir))


def household_spend_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_quantiles_approx(read_table(spark, base_dir, "households"))


# --- DuckDB statements of the same results --------------------------------------------

_HH_TEXT = (
    "FirstName LastName Gender state county city fips EstHomeValue PropertyType".split()
)
_CP_TEXT = (
    "EthnicDescription HomeOwnerRenter NetWorth CatOwner DogOwner PresenceOfChildrenCode OccupationIndustry "
    "PartiesDescription GardeningMagazineInHome CulinaryInterestMagazineInHome HealthFitnessMagazineInHome "
    "DoItYourselfMagazineInHome"
).split()


def _duck_blank(c: str) -> str:
    return rf"CASE WHEN regexp_replace({c}, '[\s\x{{00A0}}]', '', 'g') = '' THEN NULL ELSE {c} END"


def _duck_mode(c: str) -> str:
    return f"(SELECT {c} FROM j WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


HOUSEHOLD_TABLE_BUILD_SQL = f"""
WITH h AS (
  SELECT tmpID, Age, lat, lon, y_householdSpend, storeVisitFrequency,
    {", ".join(f"{_duck_blank(c)} AS {c}" for c in _HH_TEXT)}
  FROM households
), p AS (
  SELECT tmpID, {", ".join(f"{_duck_blank(c)} AS {c}" for c in _CP_TEXT)} FROM consumer_profiles
), j AS (
  SELECT h.*, {", ".join(f"p.{c}" for c in _CP_TEXT)},
    TRY_CAST(regexp_replace(replace(h.EstHomeValue, '$', ''), '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g') AS DOUBLE)
      AS home_value
  FROM h LEFT JOIN p USING (tmpID)
)
SELECT tmpID, FirstName, LastName, coalesce(Gender, {_duck_mode('Gender')}) AS Gender,
  round_even(coalesce(Age, (SELECT avg(Age) FROM j)), 0) AS Age,
  state, county, city, fips, lat, lon,
  coalesce(home_value, (SELECT avg(home_value) FROM j)) AS home_value,
  PropertyType, y_householdSpend, storeVisitFrequency,
  coalesce(EthnicDescription, {_duck_mode('EthnicDescription')}) AS EthnicDescription,
  coalesce(HomeOwnerRenter, {_duck_mode('HomeOwnerRenter')}) AS HomeOwnerRenter,
  NetWorth, CatOwner, DogOwner, PresenceOfChildrenCode, OccupationIndustry, PartiesDescription,
  GardeningMagazineInHome, CulinaryInterestMagazineInHome, HealthFitnessMagazineInHome, DoItYourselfMagazineInHome
FROM j
"""

_DUCK_PERSONA = f"""
persona AS (
  SELECT * FROM t WHERE Gender = '{PERSONA["gender"]}' AND Age BETWEEN {PERSONA["age_low"]} AND {PERSONA["age_high"]}
    AND NetWorth = '{PERSONA["net_worth"]}' AND PartiesDescription = '{PERSONA["party"]}'
),
top AS (
  SELECT state, CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS state_rank
  FROM persona GROUP BY state ORDER BY state_rank LIMIT 5
)"""

HOUSEHOLD_MAILING_LIST_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}),
f AS (
  SELECT tmpID, FirstName, LastName, city, county, state,
    coalesce(Gender = '{PERSONA["gender"]}' AND Age BETWEEN {PERSONA["age_low"]} AND {PERSONA["age_high"]}
      AND NetWorth = '{PERSONA["net_worth"]}' AND PartiesDescription = '{PERSONA["party"]}', false) AS persona,
    coalesce(CatOwner = 'Yes', false) OR coalesce(DogOwner = 'Yes', false) AS pet_owner,
    coalesce(Age BETWEEN {YOUNG_FAMILY_AGES[0]} AND {YOUNG_FAMILY_AGES[1]}
      AND PresenceOfChildrenCode IN {CHILD_CODES}, false) AS young_family,
    coalesce(OccupationIndustry = '{MANAGEMENT}', false) AND NetWorth IS NOT NULL AS manager
  FROM t
)
SELECT *, persona::INT + pet_owner::INT + young_family::INT + manager::INT AS segments FROM f WHERE segments > 0
"""

PERSONA_STATE_COUNTS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PERSONA}
SELECT state, count(*) AS households FROM persona GROUP BY state
"""

PERSONA_TOP_STATES_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PERSONA}
SELECT tmpID, FirstName, LastName, state, county, city, lat, lon, home_value, state_rank
FROM persona JOIN top USING (state)
"""

PERSONA_COUNTY_HOME_VALUE_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PERSONA}
SELECT state, county, count(*) AS households, avg(home_value) AS mean_home_value
FROM persona JOIN top USING (state) WHERE state_rank = 1 GROUP BY state, county
"""

HOUSEHOLD_GEO_POINTS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PERSONA},
pts AS (SELECT tmpID, state, lat, lon FROM persona JOIN top USING (state))
SELECT tmpID, state, lat, lon,
  min(lat) OVER (PARTITION BY state) AS min_lat, max(lat) OVER (PARTITION BY state) AS max_lat,
  min(lon) OVER (PARTITION BY state) AS min_lon, max(lon) OVER (PARTITION BY state) AS max_lon
FROM pts
"""

HOUSEHOLD_GEO_CLUSTERS_SQL = """
SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.5) AS BIGINT) AS cell_lon,
  count(*) AS households, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon
FROM households WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

_DUCK_BAND = " + ".join(f"CAST(Age >= {e} AS INTEGER)" for e in AGE_BAND_EDGES)
_DUCK_PETS = "pets AS (SELECT * FROM t WHERE CatOwner = 'Yes' OR DogOwner = 'Yes')"

PET_OWNER_SPEND_BY_AGE_BAND_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PETS}
SELECT {_DUCK_BAND} AS age_band, count(*) AS households, avg(y_householdSpend) AS mean_spend
FROM pets GROUP BY 1
"""

PET_OWNER_SPEND_TREND_SQL = f"""
WITH b AS ({PET_OWNER_SPEND_BY_AGE_BAND_SQL}),
f AS (SELECT regr_slope(mean_spend, age_band) AS slope, regr_intercept(mean_spend, age_band) AS intercept FROM b)
SELECT age_band, mean_spend, slope, intercept, intercept + slope * age_band AS fitted FROM b, f
"""

PET_OWNER_PROPERTY_TENURE_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_PETS}
SELECT 'PropertyType' AS dimension, PropertyType AS value, count(*) AS households FROM pets GROUP BY 2
UNION ALL
SELECT 'HomeOwnerRenter' AS dimension, HomeOwnerRenter AS value, count(*) AS households FROM pets GROUP BY 2
"""

_DUCK_YOUNG = (
    f"young AS (SELECT * FROM t WHERE Age BETWEEN {YOUNG_FAMILY_AGES[0]} AND {YOUNG_FAMILY_AGES[1]} "
    f"AND PresenceOfChildrenCode IN ({', '.join(repr(c) for c in CHILD_CODES)}))"
)

YOUNG_FAMILY_AGE_PROFILE_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_YOUNG},
a AS (SELECT Age, count(*) AS households, avg(y_householdSpend) AS mean_spend, avg(home_value) AS mean_home_value
      FROM young GROUP BY Age)
SELECT a.*, (SELECT avg(y_householdSpend) FROM young) AS weighted_mean_spend,
  (SELECT avg(mean_spend) FROM a) AS unweighted_mean_spend
FROM a
"""

_DUCK_ETHNIC = """
e AS (SELECT EthnicDescription, count(*) AS households, count(*) / (SELECT count(*) FROM young) AS share
      FROM young GROUP BY EthnicDescription)"""

YOUNG_FAMILY_TOP_ETHNIC_GROUPS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_YOUNG}, {_DUCK_ETHNIC}
SELECT * FROM (
  SELECT EthnicDescription, households, share, CAST(rank() OVER (ORDER BY households DESC) AS INTEGER) AS count_rank
  FROM e
) WHERE count_rank <= 5
"""

YOUNG_FAMILY_LARGEST_GROUP_DRILLDOWN_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}), {_DUCK_YOUNG}, {_DUCK_ETHNIC},
g AS (SELECT EthnicDescription, share AS group_share FROM e ORDER BY households DESC, EthnicDescription LIMIT 1)
SELECT g.EthnicDescription, g.group_share, y.Age, count(*) AS households, avg(y.y_householdSpend) AS mean_spend,
  avg(y.home_value) AS mean_home_value
FROM young y JOIN g USING (EthnicDescription) GROUP BY 1, 2, 3
"""

OCCUPATION_COUNTS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL})
SELECT OccupationIndustry, count(*) AS households FROM t
WHERE NetWorth IS NOT NULL AND OccupationIndustry IS NOT NULL AND OccupationIndustry NOT IN ('Unknown', 'Other')
GROUP BY 1
"""

MANAGEMENT_NETWORTH_BANDS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL})
SELECT NetWorth, count(*) AS households FROM t
WHERE NetWorth IS NOT NULL AND OccupationIndustry = 'Management' GROUP BY 1
"""


def _duck_mag(c: str) -> str:
    return f"coalesce(TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE), 0.0)"


_DUCK_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c, _ in MAGAZINES)

MANAGER_MAGAZINE_TOTALS_SQL = f"""
WITH t AS ({HOUSEHOLD_TABLE_BUILD_SQL}),
m AS (SELECT * FROM t WHERE NetWorth IS NOT NULL AND OccupationIndustry = 'Management')
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS magazine, coalesce(sum(CASE WHEN {_DUCK_COMPLETE} THEN {_duck_mag(col)} ELSE 0.0 END), 0.0)"
    f" AS total FROM m"
    for col, name in MAGAZINES
)

_HH_COLUMNS = (
    "tmpID FirstName LastName Gender Age state county city fips lat lon EstHomeValue PropertyType "
    "y_householdSpend storeVisitFrequency"
).split()
_HH_FLOAT = ("Age", "lat", "lon", "y_householdSpend")

HOUSEHOLD_MISSING_PROFILE_SQL = (
    "WITH j AS (SELECT h.*, "
    + ", ".join(f"p.{c}" for c in _CP_TEXT)
    + " FROM households h LEFT JOIN consumer_profiles p USING (tmpID)) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in _HH_FLOAT else "")
        + ") AS missing_count, count(*) FILTER (WHERE "
        + f"{c} IS NULL" + (f" OR isnan({c})" if c in _HH_FLOAT else "")
        + ") / count(*) AS missing_fraction, "
        + (rf"count(*) FILTER (WHERE regexp_replace({c}, '[\s\x{{00A0}}]', '', 'g') = '')" if c in (*_HH_TEXT, *_CP_TEXT) else "CAST(0 AS BIGINT)")
        + " AS blank_count FROM j"
        for c in [*_HH_COLUMNS, *_CP_TEXT]
    )
)
