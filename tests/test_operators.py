"""Compare the generic operators with naive equivalents on skewed inputs with one hot key."""

from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.claims import find_rejected_claimants
from skyledger.operators.graphs import connected_components, find_roots
from skyledger.operators.joins import as_of_join, salted_join
from skyledger.operators.ordered import (
    explode_range,
    collapse_runs,
    slice_by_range,
    slice_by_time,
    with_consecutive_ids,
    with_previous,
    with_running_aggregates,
)
from tests.building import at
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

_random = Random(3)
EVENTS = sorted(
    (_random.choice([1, 1, 1, 2, 3]), at(minute), _random.choice([0, 0, 0, 7]))
    for minute in _random.sample([*range(300), *range(5000, 5100)], 250)
)


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "key bigint, time timestamp_ntz, value bigint")


@pytest.fixture(params=["by time", "by range"])
def sliced(request, events):
    return (
        slice_by_time(events)
        if request.param == "by time"
        else slice_by_range(events, "key", "time")
    )


def test_with_previous_matches_lag_across_slices(events, sliced):
    previous = F.lag(F.struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time")
    )
    expected_df = events.withColumn("previous", previous)
    assert_same_rows(
        with_previous(sliced, ["key"], ["time"], ["time", "value"]), expected_df
    )


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates_match_window_across_slices(events, sliced, combine):
    expected_df = events.withColumn(
        "value", combine("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        with_running_aggregates(sliced, ["key"], ["time"], value=combine), expected_df
    )


def test_runs_are_merged_across_slices(sliced):
    runs = [list(run) for _, run in groupby(EVENTS, lambda event: (event[0], event[2]))]
    next_events = [run[0] for run in runs[1:]] + [(None, None, None)]
    expected = [
        (
            run[0][0],
            run[0][2],
            run[0][1],
            next_event[1] if next_event[0] == run[0][0] else None,
            len(run),
        )
        for run, next_event in zip(runs, next_events)
    ]
    assert_same_rows(collapse_runs(sliced, ["key"], "time", "value"), expected)


def test_as_of_join_selects_latest_row_of_any_age_and_breaks_ties_by_highest_value(
    spark, events
):
    history = [
        (1, at(-9000), 1),
        (1, EVENTS[40][1], 3),
        (1, EVENTS[40][1], 2),
        (2, at(200), 4),
        (3, None, 5),
    ]
    expected = [
        (
            key,
            time,
            value,
            *max(
                (h[1:] for h in history if h[0] == key and h[1] and h[1] <= time),
                default=[None] * 2,
            ),
        )
        for key, time, value in EVENTS
    ]
    versions_df = spark.createDataFrame(
        history, "key bigint, since timestamp_ntz, version int"
    )
    assert_same_rows(
        as_of_join(events, versions_df, ["key"], "time", "since"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, label string"
    )
    assert_same_rows(
        salted_join(events, lookup_df, ["key"], "time", how),
        events.join(lookup_df, "key", how),
    )


def test_ids_are_reserved_without_gaps(events):
    start_ids = accumulate((value for *_, value in EVENTS), initial=100)
    expected = [
        (*event, row_id, start_id)
        for row_id, (event, start_id) in enumerate(zip(EVENTS, start_ids), -3)
    ]
    assert_same_rows(
        with_consecutive_ids(
            events, ["key", "time"], number=(-3, "1"), first=(100, "value")
        ),
        expected,
    )


def test_explode_range_skips_empty_ranges_and_splits_long_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(3, 21), (1, 0), (5, 5), (1, None)], "low int, high int"
    )
    assert_same_rows(
        explode_range(ranges_df, "n", "low", "high"),
        [(3, 21, n) for n in range(3, 22)] + [(5, 5, 5)],
    )


def test_finds_roots_of_chain_and_star_graphs(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 110)
    ]
    expected = [(node, 0, node) if node < 100 else (node, 100, 1) for node, _ in edges]
    assert_same_rows(
        find_roots(spark.createDataFrame(edges, "node bigint, parent bigint")), expected
    )


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    nodes = Random(1).sample(range(1000), 140)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        (max(edge), min(edge))
        for edge in [*pairwise(chain), *((star[0], node) for node in star[1:])]
    ]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "node long, component long"), "node"
        ),
        expected,
    )


def test_rejects_alternate_claimants_in_conflict_chain_and_all_but_first_on_hot_key(
    spark,
):
    chained_claims = [
        (claimant_id, f"link {claimant_id + offset}")
        for claimant_id in range(9)
        for offset in (0, 1)
    ]
    hot_key_claims = [(claimant_id, "popular") for claimant_id in range(100, 140)]
    rejected_df = find_rejected_claimants(
        spark.createDataFrame(
            chained_claims + hot_key_claims, "claimant bigint, claim string"
        )
    )
    assert_same_rows(rejected_df, zip([*range(1, 9, 2), *range(101, 140)]))
