"""Reports on the star schema with row- and column-level security applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.dataset import open_dataset
from haulhouse.functions.money import ratio
from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic import roles
from haulhouse.semantic.measures import (
    select_base_measures,
    build_base_measure_sums,
    aggregate_base_measures,
    build_measure_columns,
)
from haulhouse.semantic.periods import TimeCalc
from haulhouse.semantic.query import HEADLINE_MEASURES, NO_FILTERS, Filters, evaluate
from haulhouse.session import checkpointed


def semantic_query(
    spark: SparkSession,
    location: str,
    upn: str = "manager001@freight.example",
    measures: Sequence[str] = HEADLINE_MEASURES,
    by: Sequence[str] = ("home_country", "year", "quarter"),
    filters: Filters = NO_FILTERS,
    time_calc: TimeCalc | str = TimeCalc.YTD,
) -> DataFrame:
    """Run a semantic query as the signed-in user. Defaults to year-to-date measures by quarter and carrier country."""
    dataset = open_dataset(spark, location)
    return evaluate(
        dataset.star,
        measures,
        by,
        filters,
        time_calc,
        roles.signed_in_user(dataset.table("user_regions"), upn),
    )


def role_regional(
    spark: SparkSession, location: str, cities: Sequence[str] = roles.HOME_REGION
) -> DataFrame:
    """Return a regional manager's measures by origin city and carrier, with each row's share of visible shipments."""
    star = open_dataset(spark, location).star
    role = roles.regional_manager(cities)
    visible_df = checkpointed(
        evaluate(star, HEADLINE_MEASURES, ["origin_city", "carrier_id"], role=role)
    )
    return visible_df.withColumn(
        "shipment_share",
        ratio("shipments", visible_df.agg(F.sum("shipments")).scalar()),
    )


def role_carrier_portal(
    spark: SparkSession, location: str, carrier_id: str = "CAR001"
) -> DataFrame:
    """Return an external carrier's own fact rows, excluding the margin."""
    facts_df = (
        roles.carrier_portal(carrier_id).view(open_dataset(spark, location).star).facts
    )
    return facts_df.select(
        *[name for name in schemas.FACT.names if name in facts_df.columns]
    )


def carrier_portal_scorecard(
    spark: SparkSession, location: str, carrier_id: str = "CAR001"
) -> DataFrame:
    """Return an external carrier's own monthly scorecard rows, excluding the margin."""
    dataset = open_dataset(spark, location)
    return roles.carrier_portal(carrier_id).view_scorecard(
        dataset.scorecard.drop("snapshot_utc"), dataset.star
    )


def role_user_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the lane count and totals visible to each report user, for auditing access grants.

    Facts are aggregated by city before the join to grants, to avoid fanning out fact rows per user.
    """
    dataset = open_dataset(spark, location)
    lane_totals_df = aggregate_base_measures(
        select_base_measures(dataset.star, HEADLINE_MEASURES, ["lane_id"]), ["lane_id"]
    )
    lanes_df = skew_aware_join(dataset.lanes, lane_totals_df, "lane_id")
    city_totals_df = lanes_df.groupBy("origin_city").agg(
        F.count("*").alias("lanes"), *build_base_measure_sums(lanes_df)
    )
    grants_df = skew_aware_join(
        roles.get_user_grants(dataset.table("user_regions")),
        city_totals_df,
        "origin_city",
    )
    user_totals_df = grants_df.groupBy("upn").agg(
        F.sum("lanes").alias("visible_lanes"), *build_base_measure_sums(grants_df)
    )
    return user_totals_df.select(
        "upn", "visible_lanes", *build_measure_columns(HEADLINE_MEASURES)
    ).fillna({"visible_lanes": 0, "shipments": 0})
