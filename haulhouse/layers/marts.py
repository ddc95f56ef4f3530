"""Finance data marts built from the fact table: the monthly carrier scorecard and lane profitability."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.money import (
    comparable_ratio,
    exact_sum,
    exact_sum_sql,
    rounded_ratio,
    full_precision_sum,
)
from haulhouse.functions.times import utc_month, year_month
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.ranking import ntile_from_position, with_row_number, with_rank
from haulhouse.semantic.members import SLA_PERCENT

DECILES = 10


def to_scorecard_amount(amount: Column) -> Column:
    """Cast an exact sum to the scorecard's money type, rounding to cents and returning null on overflow."""
    return amount.try_cast(schemas.MONEY)


def scorecard(
    facts: DataFrame, carriers: DataFrame, built_at: datetime | None = None
) -> DataFrame:
    """Aggregate volume, cost, revenue, margin, cost per kilometre and on-time rate by pickup month and carrier.

    Each sum ignores nulls independently, so margin may differ from revenue minus cost. The on-time rate
    uses the carrier-reported flag and excludes null flags. Carrier names are joined after aggregation.
    """
    totals = (
        facts.filter(F.isnotnull("pickup_ts"))
        .groupBy(utc_month("pickup_ts").alias("month"), "carrier_id")
        .agg(
            F.count("*").alias("shipments"),
            F.sum("distance_km").alias("total_km"),
            exact_sum("total_cost_eur").alias("cost"),
            full_precision_sum("customer_revenue_eur").alias("revenue"),
            exact_sum("margin_eur").alias("margin"),
            F.count_if("on_time_flag").alias("on_time"),
            F.count("on_time_flag").alias("flagged"),
        )
    )

    def compute_ratio(numerator: str, divisor: str) -> Column:
        return rounded_ratio(F.col(numerator), F.col(divisor), 3)

    derived_columns = {
        "year_month": year_month("month"),
        "total_cost_eur": to_scorecard_amount(F.col("cost")),
        "total_revenue_eur": to_scorecard_amount(F.col("revenue")),
        "margin_eur": to_scorecard_amount(F.col("margin")),
        "margin_pct": compute_ratio("margin", "revenue").try_cast(schemas.SHARE),
        "cost_per_km_eur": compute_ratio("cost", "total_km").try_cast(
            schemas.UNIT_COST
        ),
        "otd_pct": compute_ratio("on_time", "flagged").try_cast(schemas.SHARE),
        "snapshot_utc": F.lit(built_at or datetime.now(UTC)),
    }
    enriched = skew_aware_join(
        totals, carriers.select("carrier_id", "carrier_name"), "carrier_id", "inner"
    )
    return enriched.withColumns(derived_columns).select(*schemas.SCORECARD.names)


def add_decile_and_sla_flag(scorecard_df: DataFrame) -> DataFrame:
    """Add ``margin_decile`` within each month (1 is best) and ``below_sla`` to the scorecard."""
    numbered = with_row_number(
        scorecard_df,
        [F.desc_nulls_last("margin_pct"), F.asc("carrier_id")],
        within=["year_month"],
    )
    derived_columns = {
        "margin_decile": ntile_from_position(DECILES).cast("int"),
        "below_sla": F.col("otd_pct") * 100 < SLA_PERCENT,
    }
    return numbered.withColumns(derived_columns).drop("position", "group_size")


def rank_lanes(facts: DataFrame, lanes: DataFrame) -> DataFrame:
    """Rank lanes with shipments by margin percentage, adding a decile and a ``reprice_flag`` for the bottom decile."""
    margin = exact_sum("margin_eur")
    totals = facts.groupBy("lane_id").agg(
        F.count("*").alias("shipments"),
        margin.cast("double").alias("margin_eur"),
        comparable_ratio(margin, exact_sum("customer_revenue_eur")).alias("margin_pct"),
        F.avg("cost_per_km_eur").alias("avg_cost_per_km"),
    )
    enriched = skew_aware_join(
        totals, lanes.select("lane_id", "origin_city", "dest_city"), "lane_id", "inner"
    )
    numbered = with_row_number(
        enriched, [F.desc_nulls_last("margin_pct"), F.asc("lane_id")]
    )
    return with_rank(numbered, "margin_pct", "margin_rank").select(
        "lane_id",
        "origin_city",
        "dest_city",
        "shipments",
        "margin_eur",
        "margin_pct",
        "avg_cost_per_km",
        "margin_rank",
        ntile_from_position(DECILES).alias("margin_decile"),
        (ntile_from_position(DECILES) == DECILES).cast("int").alias("reprice_flag"),
    )


def rank_lanes_sql(facts_table: str, lanes_table: str) -> str:
    """Return :func:`rank_lanes` as a single Spark SQL query over the given tables, for use in a view.

    A view cannot pin sampled range partitions, so lanes are ranked within fixed margin buckets, each one
    basis point wide. Only the bucket counts (at most 200,002 rows) pass through an unpartitioned window.
    """
    return f"""
        WITH totals AS (
            SELECT lane_id, count(*) AS shipments, avg(cost_per_km_eur) AS avg_cost_per_km,
                   {exact_sum_sql("margin_eur")} AS margin,
                   {exact_sum_sql("customer_revenue_eur")} AS revenue
            FROM {facts_table} GROUP BY lane_id
        ), shares AS (
            SELECT totals.*, origin_city, dest_city,
                   try_divide(double(margin * 100000000), double(revenue * 100000000)) AS margin_pct
            FROM totals JOIN {lanes_table} lanes ON lanes.lane_id = totals.lane_id
        ), banded AS (
            SELECT *, if(margin_pct IS NULL, -100001, floor(least(greatest(margin_pct, -10), 10) * 10000)) AS band
            FROM shares
        ), bands AS (
            SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS above, sum(count(*)) OVER () AS ranked
            FROM banded GROUP BY band
        ), placed AS (
            SELECT *, ranked DIV {DECILES} AS small_size, ranked % {DECILES} AS large_tiles,
                   above + rank() OVER (PARTITION BY band ORDER BY margin_pct DESC) AS margin_rank,
                   above + row_number() OVER (PARTITION BY band ORDER BY margin_pct DESC, lane_id) - 1 AS ahead
            FROM banded JOIN bands USING (band)
        ), tiled AS (
            SELECT *, 1 + if(ahead < large_tiles * (small_size + 1), ahead DIV (small_size + 1),
                             (ahead - large_tiles) DIV nullif(small_size, 0)) AS margin_decile
            FROM placed
        )
        SELECT lane_id, origin_city, dest_city, shipments, double(margin) AS margin_eur, margin_pct, avg_cost_per_km,
               margin_rank, margin_decile, int(margin_decile = {DECILES}) AS reprice_flag
        FROM tiled
    """
