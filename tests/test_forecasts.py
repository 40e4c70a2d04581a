"""Evaluate the models on held-out data against naive baselines."""

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

from pyspark.sql import functions as F

from skyledger.plans.forecasts import (
    predict_arrival_delay,
    predict_position_status,
    predict_time_to_arrival,
)
from skyledger.schema import AIRBORNE_STATUSES
from skyledger.sources.database import Database
from skyledger.sources.warehouse import open_database
from tests.building import at, flight, link, read_tables, make_reports, write_tables
from tests.comparing import assert_same_rows
from tests.one_at_a_time import (
    ARRIVAL,
    ARRIVED,
    DEPARTED,
    DEPARTURE,
    AirlineReferenceModel,
    broken_rule,
    kept,
)

MINUTE = timedelta(minutes=1)


def held_out_flights(airline: AirlineReferenceModel) -> dict[int, dict]:
    completed = [
        row
        for row in airline.flight.values()
        if row[DEPARTED] and row[ARRIVED] and row[DEPARTED] < row[ARRIVED]
    ]
    cutoff = max(flight[DEPARTURE] for flight in completed) - timedelta(days=14)
    return {
        flight["flight_id"]: flight
        for flight in completed
        if flight[DEPARTURE] >= cutoff
    }


def test_arrival_delay_beats_departure_delay_baseline_without_target_leakage(
    spark, sample
):
    flights = held_out_flights(AirlineReferenceModel(read_tables(sample)))
    predictions = predict_arrival_delay(spark, sample).collect()
    actual_delays = {
        flight_id: (flight[ARRIVED] - flight[ARRIVAL]) / MINUTE
        for flight_id, flight in flights.items()
    }
    assert_same_rows([row[:2] for row in predictions], actual_delays.items())
    baseline_mae = fmean(
        abs(actual_delays[flight_id] - (row[DEPARTED] - row[DEPARTURE]) / MINUTE)
        for flight_id, row in flights.items()
    )
    assert (
        fmean(abs(row.delay_minutes - row.predicted_minutes) for row in predictions)
        < 0.75 * baseline_mae
    )

    db = open_database(spark, sample)
    shifted_arrival = F.when(
        F.col("flight_id").isin(*flights), F.expr(f"{ARRIVED} + INTERVAL 3 HOURS")
    ).otherwise(F.col(ARRIVED))
    shifted_result_df = predict_arrival_delay(
        spark, db | Database.of(flight=db.flight.withColumn(ARRIVED, shifted_arrival))
    )
    assert_same_rows(
        shifted_result_df.drop("delay_minutes"),
        [(row.flight_id, row.predicted_minutes) for row in predictions],
    )


def test_time_to_arrival_halves_schedule_baseline_error(spark, sample):
    airline = AirlineReferenceModel(read_tables(sample))
    airborne = [
        row
        for row in kept(airline.tables["airliner_position"])
        if row["status"] in AIRBORNE_STATUSES
    ]
    expected = [
        (flight_id, row["time"], (flight[ARRIVED] - row["time"]) / MINUTE)
        for flight_id, flight in held_out_flights(airline).items()
        if airline.airstrip_for(flight, "landing")
        for row in airborne
        if row["airliner_id"] == flight["airliner_id"]
        and flight[DEPARTED] <= row["time"] <= flight[ARRIVED]
    ]
    predictions = predict_time_to_arrival(spark, sample).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    baseline_mae = fmean(
        abs(minutes_left - (airline.flight[flight_id][ARRIVAL] - time) / MINUTE)
        for flight_id, time, minutes_left in expected
    )
    assert (
        fmean(abs(row.minutes_left - row.predicted_minutes) for row in predictions)
        <= baseline_mae / 2
    )


def test_predicts_constant_two_hour_delay_despite_outliers(spark, tmp_path):
    flights = [
        flight(hour, 7, 60 * hour, 60 * hour + 90, 60 * hour, 60 * hour + 210)
        for hour in range(600)
    ]
    outliers = [
        flight(600, 7, -(10**8), 90, 0, 210),
        flight(601, 7, 0, 90, -(10**7), 210),
    ]
    predictions = predict_arrival_delay(
        spark, write_tables(tmp_path, flight=flights + outliers)
    ).collect()
    assert predictions and all(
        abs(row.predicted_minutes - 120) < 1 for row in predictions
    )


def test_training_data_includes_22_hour_flights(spark, tmp_path):
    starts = [1440 * day for day in range(20)]
    duration = 22 * 60
    track = [
        (start + elapsed, (0, (duration - elapsed) / 8))
        for start in starts
        for elapsed in (0, 30, 60)
    ]
    source = write_tables(
        tmp_path,
        airport=[dict(airport_id=1)],
        airstrip=[dict(airstrip_id=1, airport_id=1)],
        flight=[
            flight(start, 7, start, start + duration, start, start + duration)
            for start in starts
        ],
        flight_airstrip=[link(start, 1, "landing") for start in starts],
        airliner_position=make_reports(
            *((7, minute, point, 9000, 800, "in_flight") for minute, point in track)
        ),
    )
    predictions = predict_time_to_arrival(spark, source).collect()
    assert predictions and all(
        abs(row.predicted_minutes - row.minutes_left) < 1 for row in predictions
    )


def test_status_prediction_halves_majority_class_baseline_error(spark, sample):
    feed = read_tables(sample)["airliner_position"]
    history = kept(feed)
    cutoff = max(row["time"] for row in history) - timedelta(hours=24)
    held_out = [
        (row["report_id"], row["status"]) for row in history if row["time"] > cutoff
    ]
    imputable = (
        row
        for row in feed
        if broken_rule(row) and not broken_rule(row | {"status": "faulty"})
    )
    predictions = predict_position_status(spark, sample).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [*held_out, *{(row["report_id"], None) for row in imputable}],
    )
    majority_class = Counter(
        row["status"] for row in history if row["time"] <= cutoff
    ).most_common(1)[0][0]
    error_count = sum(
        row.reported_status not in (None, row.predicted_status) for row in predictions
    )
    assert error_count <= sum(status != majority_class for _, status in held_out) / 2
