"""Approximate monitoring metrics from mergeable sketches, which use bounded memory regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, floor_time, minutes_between, seconds_between
from skyledger.operators.flights import HAS_BOTH_ENDS, get_flights_with_routes
from skyledger.operators.joins import Lookup
from skyledger.operators.positions import IS_VALID
from skyledger.sources.warehouse import Source, open_database

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%; quantile rank error is at most 0.05%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2_000


def approx_route_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Count sold tickets and estimate distinct passengers per route, per origin and for the whole network.

    Tickets are scanned once; the rollup levels merge the per-route sketches.
    """
    db = open_database(spark, source)
    route_cols = ["origin_id", "destination_id"]
    route_lookup = Lookup(
        get_flights_with_routes(db)
        .where(HAS_BOTH_ENDS)
        .select("flight_id", *route_cols),
        "flight_id",
    )
    level_sql = "CASE WHEN origin_id IS NULL THEN 'network' WHEN destination_id IS NULL THEN 'origin' ELSE 'route' END"
    return (
        route_lookup.attach(
            db.flight_ticket.where("passenger_id IS NOT NULL"), "ticket_number", "inner"
        )
        .groupBy(route_cols)
        .agg(
            F.count("*").alias("sold"),
            F.hll_sketch_agg("passenger_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .rollup(route_cols)
        .agg(
            F.sum("sold").alias("sold_tickets"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .selectExpr(
            f"{level_sql} AS level",
            *route_cols,
            "sold_tickets",
            "hll_sketch_estimate(sketch) AS passengers",
        )
    )


def approx_departure_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each airport's departure delays, in minutes."""
    delay_minutes = minutes_between("scheduled_departure_time", "actual_departure_time")
    delay_quantiles = F.percentile_approx(
        delay_minutes, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        get_flights_with_routes(open_database(spark, source))
        .where("origin_id IS NOT NULL AND actual_departure_time IS NOT NULL")
        .groupBy("origin_id")
        .agg(F.count("*").alias("flights"), delay_quantiles.alias("delays"))
        .selectExpr(
            "origin_id",
            "flights",
            "delays[0] AS p50",
            "delays[1] AS p90",
            "delays[2] AS p99",
        )
    )


def approx_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the raw position feed by hour received: total and invalid rows, distinct airliners and lag in seconds."""
    lag_quantiles = F.percentile_approx(
        seconds_between("time", "received_at"), [0.5, 0.99], _QUANTILE_ACCURACY
    )
    return (
        open_database(spark, source)
        .airliner_position.groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"count_if(NOT ({IS_VALID})) AS invalid_rows"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(airliner_id, {_HLL_LG_CONFIG_K})) AS airliners"
            ),
            lag_quantiles.alias("lags"),
        )
        .selectExpr("* EXCEPT (lags)", "lags[0] AS lag_p50", "lags[1] AS lag_p99")
    )
