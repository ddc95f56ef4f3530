"""Network performance reports: measures by carrier, lane, city and service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.money import ratio
from haulhouse.functions.times import utc_month, year_month
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.ranking import get_top_n
from haulhouse.semantic import members
from haulhouse.semantic.measures import (
    MEASURES,
    select_base_measures,
    build_base_measure_sums,
    aggregate_base_measures,
    build_measure_columns,
)
from haulhouse.semantic.query import HEADLINE_MEASURES, Filters, evaluate
from haulhouse.session import checkpointed

# Dimensions and metrics that users can select in the report visual.
DIMENSION_CHOICES = ("carrier_name", "origin_city", "dest_city", "service_type")
METRIC_CHOICES = ("margin_pct", "otd_pct", "cost_per_km")

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def carrier_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return all twelve measures in ``MEASURES`` per carrier."""
    return evaluate(
        open_dataset(spark, location).star, list(MEASURES), by=["carrier_id"]
    )


def analyze_by(
    spark: SparkSession,
    location: str,
    dimensions: Sequence[str] = DIMENSION_CHOICES,
    metrics: Sequence[str] = METRIC_CHOICES,
) -> DataFrame:
    """Compute each metric for every member of each dimension, in one pass over the facts."""
    base_measures = select_base_measures(
        open_dataset(spark, location).star, metrics, dimensions
    )
    measure_cols = [name for name in base_measures.columns if name not in dimensions]
    dimension_cols = [F.col(name).cast("string") for name in dimensions]
    totals = aggregate_base_measures(
        base_measures.unpivot(measure_cols, dimension_cols, "dimension", "member"),
        ["dimension", "member"],
    )
    metric_values = totals.select(
        "dimension", "member", *build_measure_columns(metrics)
    )
    return metric_values.unpivot(
        ["dimension", "member"], list(metrics), "metric", "metric_value"
    )


def star_slice(
    spark: SparkSession,
    location: str,
    year: int = 2026,
    countries: Sequence[str] = ("NL", "DE"),
    min_km: int = 200,
) -> DataFrame:
    """Return weekly measures per service for a year's weekdays, filtered by carrier country and minimum lane distance."""
    filters = Filters(
        dates=(F.col("year") == year) & ~F.col("is_weekend"),
        carriers=F.col("home_country").isin(*countries),
        lanes=F.col("distance_km") >= min_km,
    )
    measures = [*HEADLINE_MEASURES, "avg_transit_hours", "revenue_per_tonne"]
    return evaluate(
        open_dataset(spark, location).star,
        measures,
        ["week_of_year", "service_type"],
        filters,
    )


def carriers_below_sla(spark: SparkSession, location: str) -> DataFrame:
    """Count carriers that miss the on-time SLA or have no shipments, per calendar month and overall (``all``)."""
    star = open_dataset(spark, location).star
    monthly_totals = aggregate_base_measures(
        select_base_measures(
            star, ["otd_pct"], ["carrier_id"], date=utc_month("pickup_ts")
        ),
        ["carrier_id", "date"],
    )
    month_lookup = F.broadcast(
        star.calendar.select("date", year_month("date").alias("year_month"))
    )
    periods = F.explode(F.array_compact(F.array("year_month", F.lit("all"))))
    period_rows = _with_placeholder_row(
        monthly_totals.join(month_lookup, "date", "left").withColumn("period", periods),
        period="all",
    )
    return members.count_carriers(
        aggregate_base_measures(period_rows, ["period", "carrier_id"]),
        star.carriers,
        ["period"],
    )


def lanes_below_half_avg_margin(spark: SparkSession, location: str) -> DataFrame:
    """Count lanes earning less than half the average lane margin, network-wide and within each origin city."""
    star = open_dataset(spark, location).star

    def explode_scopes(df: DataFrame) -> DataFrame:
        with_scope = df.withColumn(
            "scope", F.explode(F.array(F.lit("network"), F.lit("origin")))
        )
        return with_scope.withColumn(
            "origin_city", F.when(F.col("scope") == "origin", F.col("origin_city"))
        )

    lanes = star.lanes.select("lane_id", "origin_city")
    per_lane = checkpointed(
        skew_aware_join(
            lanes,
            aggregate_base_measures(
                select_base_measures(star, ["margin"], ["lane_id"]), ["lane_id"]
            ),
            "lane_id",
        )
    )
    scope_rows = _with_placeholder_row(explode_scopes(per_lane), scope="network")
    return members.count_lanes(
        scope_rows, explode_scopes(per_lane), ["scope", "origin_city"]
    )


def on_time_definitions(spark: SparkSession, location: str) -> DataFrame:
    """Compare the three on-time delivery rates and count the shipments on which the definitions disagree.

    Reports use the lane's standard transit time; finance uses the carrier-reported flag where it is not null.
    """
    measures = ["shipments", "otd_pct", "otd_flag_pct"]
    star = open_dataset(spark, location).star
    base_measures = select_base_measures(
        star, measures, ["service_type", "on_time_flag"], month=utc_month("pickup_ts")
    )
    on_time_flag = F.col("on_time_flag")
    meets_standard = F.col("_on_time") == 1
    comparison_exprs = {
        "otd_known_flag_pct": ratio(F.count_if(on_time_flag), F.count(on_time_flag)),
        "flagged_but_late": F.count_if(on_time_flag & ~meets_standard),
        "unflagged_but_on_time": F.count_if(~on_time_flag & meets_standard),
    }
    totals = base_measures.groupBy("month", "service_type").agg(
        *build_base_measure_sums(base_measures), *_alias_columns(comparison_exprs)
    )
    return totals.select(
        year_month("month").alias("year_month"),
        "service_type",
        *build_measure_columns(measures),
        *comparison_exprs,
    )


def lane_volume_map(spark: SparkSession, location: str) -> DataFrame:
    """Return shipment count and revenue per city pair, with coordinates where available."""
    data = open_dataset(spark, location)
    measures = ["shipments", "total_revenue"]
    city_cols = ["origin_city", "dest_city"]
    per_lane = skew_aware_join(
        aggregate_base_measures(
            select_base_measures(data.star, measures, ["lane_id"]), ["lane_id"]
        ),
        data.lanes,
        "lane_id",
    )
    flows = per_lane.groupBy(*city_cols).agg(
        F.count("*").alias("lanes"), *build_base_measure_sums(per_lane)
    )
    for prefix in ("origin", "dest"):
        coordinates = data.table("cities").selectExpr(
            f"city AS {prefix}_city", f"lat AS {prefix}_lat", f"lon AS {prefix}_lon"
        )
        flows = skew_aware_join(flows, coordinates, f"{prefix}_city")
    return flows.select(
        *city_cols,
        "origin_lat",
        "origin_lon",
        "dest_lat",
        "dest_lon",
        "lanes",
        *build_measure_columns(measures),
    )


def margin_decomposition(
    spark: SparkSession,
    location: str,
    path: Sequence[str] = ("origin_city", "service_type", "carrier_name"),
) -> DataFrame:
    """Roll up margin along the ``path`` hierarchy, with each node's share of its parent.

    ``depth`` distinguishes subtotal rows from null dimension values.
    """
    measures = ["shipments", "margin"]
    leaves = aggregate_base_measures(
        select_base_measures(open_dataset(spark, location).star, measures, path), path
    )
    depth = (len(path) - F.bit_count(F.grouping_id())).alias("depth")
    rollup_totals = leaves.rollup(*path).agg(depth, *build_base_measure_sums(leaves))
    nodes = checkpointed(
        rollup_totals.select("depth", *path, *build_measure_columns(measures))
    )

    def build_node_key(length: Column) -> Column:
        return F.slice(
            F.array(*[F.col(name).cast("string") for name in path]), 1, length
        )

    non_leaf_nodes = nodes.filter(F.col("depth") < len(path))
    parents = non_leaf_nodes.select(
        build_node_key(F.col("depth")).alias("parent"),
        F.col("margin").alias("parent_margin"),
    )
    children = nodes.withColumn(
        "parent", F.when(F.col("depth") > 0, build_node_key(F.col("depth") - 1))
    )
    share = ratio("margin", "parent_margin").alias("share_of_parent")
    return skew_aware_join(children, parents, "parent").select(*nodes.columns, share)


def top_lanes(spark: SparkSession, location: str, limit: int = 120) -> DataFrame:
    """Return the top lanes by shipment count, each with its share of all shipments."""
    star = open_dataset(spark, location).star
    demand = checkpointed(
        evaluate(star, ["shipments"], ["lane_id", "origin_city", "dest_city"])
    )
    ranked_lanes = get_top_n(
        demand, [F.desc("shipments"), F.asc("lane_id")], limit, "demand_rank"
    )
    share = ratio("shipments", demand.agg(F.sum("shipments")).scalar()).alias(
        "demand_share"
    )
    return ranked_lanes.select(
        "lane_id", "demand_rank", "origin_city", "dest_city", "shipments", share
    )


def transit_percentiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate p50, p90 and p99 transit times per lane, with the lane's standard transit time.

    Percentile sketches keep memory usage low even on high-volume lanes.
    """
    star = open_dataset(spark, location).star
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "transit_hours",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    valid_transits = star.facts.filter(F.col("transit_hours") > 0)
    per_lane = valid_transits.groupBy("lane_id").agg(
        F.count("*").alias("shipments"), estimates.alias("hours")
    )
    percentile_cols = {
        f"p{percentile}_hours": F.col("hours")[index]
        for index, percentile in enumerate(percentiles)
    }
    return skew_aware_join(per_lane, star.lanes, "lane_id").select(
        "lane_id", "shipments", "std_transit_hours", *_alias_columns(percentile_cols)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def _with_placeholder_row(df: DataFrame, **group_values: str) -> DataFrame:
    """Append a row that is null except for ``group_values``, so that the group's total appears even without facts."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *_alias_columns({k: F.lit(v) for k, v in group_values.items()})
    )
    return df.unionByName(placeholder, allowMissingColumns=True)
