"""Joins of households with their profiles: both tables grow, so neither may be broadcast, however small its files are."""

from __future__ import annotations

import pytest

from tessera.plans import data_care, households

HOUSEHOLDS = (
    "tmpID bigint, FirstName string, LastName string, Gender string, Age double, state string, county string, city string, "
    "fips string, lat double, lon double, EstHomeValue string, PropertyType string, y_householdSpend double, storeVisitFrequency int"
)
PROFILES = (
    "tmpID bigint, EthnicDescription string, HomeOwnerRenter string, NetWorth string, CatOwner string, DogOwner string, "
    "PresenceOfChildrenCode string, OccupationIndustry string, PartiesDescription string, GardeningMagazineInHome string, "
    "CulinaryInterestMagazineInHome string, HealthFitnessMagazineInHome string, DoItYourselfMagazineInHome string"
)


@pytest.fixture(scope="module")
def mailing(spark, tmp_path_factory) -> str:
    """Three households, made up for the test; the profile of one is missing, and one profile is a prospect."""
    path = str(tmp_path_factory.mktemp("mailing"))
    people = [(i, "A", "B", "F", 25.0 + i, "S", "C", "T", "1", 1.0, 2.0, "$100", "Residential", 10.0 * i, 1) for i in (1, 2, 3)]
    known = [(i, "E", "Owner", "$1", "Yes", "No", "Likely to have a child", "Management", "P", *["2 purchases"] * 4) for i in (1, 2, 4)]
    spark.createDataFrame(people, HOUSEHOLDS).write.parquet(f"{path}/households.parquet")
    spark.createDataFrame(known, PROFILES).write.parquet(f"{path}/consumer_profiles.parquet")
    return path


def joined_by_merge(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "SortMergeJoin [tmpID" in plan and "BroadcastHashJoin [tmpID" not in plan


@pytest.mark.parametrize("job", [
    households.manager_magazine_totals_job,
    households.persona_top_states_job,
    households.pet_owner_property_tenure_job,
    households.pet_owner_spend_trend_job,
    households.young_family_age_profile_job,
    households.young_family_top_ethnic_groups_job,
    data_care.household_data_gaps_job,
    households.household_geo_points_job,
    households.management_networth_bands_job,
    households.occupation_counts_job,
    households.persona_county_home_value_job,
    households.persona_state_counts_job,
    households.pet_owner_spend_by_age_band_job,
])
def test_profiles_are_not_broadcast(spark, mailing, job):
    assert joined_by_merge(job(spark, mailing))


def test_customers_are_not_broadcast_to_prospects(spark, mailing):
    tables = [spark.read.parquet(f"{mailing}/{name}.parquet") for name in ("households", "consumer_profiles")]
    prospects = households.prospect_spend(*tables)
    assert joined_by_merge(prospects)
    assert [(r["tmpID"], r["similar_customers"], r["expected_spend"]) for r in prospects.collect()] == [(4, 2, 15.0)]
