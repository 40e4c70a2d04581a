"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from skyledger.catalog import discover_jobs
from skyledger.operators.joins import Lookup
from skyledger.plans.telemetry import position_history
from skyledger.session import BROADCAST_ROWS
from tests.building import at, flight
from tests.comparing import assert_same_rows


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.usefixtures("as_if_large")
def test_long_strings_count_towards_broadcast_limit(spark, final_plan):
    spark.conf.set(BROADCAST_ROWS, "10")
    wide_lookup = Lookup(
        spark.range(2).selectExpr("id", "repeat('x', 1000) AS text"),
        "id",
        extra_bytes="length(text)",
    )
    assert "SortMergeJoin" in final_plan(wide_lookup.attach(spark.range(100), "id"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "size, join", [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, final_plan, size, join):
    spark.conf.set(BROADCAST_ROWS, "10")
    assert join in final_plan(
        Lookup(spark.range(size), "id").attach(spark.range(100), "id")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("spread, is_copied", [("id", True), ("key", False)])
def test_large_lookup_is_replicated_only_when_salt_column_differs_from_join_key(
    spark, final_plan, spread, is_copied
):
    lookup = Lookup(spark.range(3).selectExpr("id AS key", "-id AS value"), "key")
    joined_df = lookup.attach(spark.range(10).selectExpr("id % 5 AS key", "id"), spread)
    assert ("Generate explode" in final_plan(joined_df)) == is_copied
    assert_same_rows(
        joined_df, [(i % 5, i, -(i % 5) if i % 5 < 3 else None) for i in range(10)]
    )
