"""Greedy conflict resolution: a claimant needs all of its claims, and a rejected claimant blocks no others."""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.folds import process_sorted_groups
from skyledger.operators.graphs import connected_components
from skyledger.operators.joins import salted_join
from skyledger.session import materialize, materialize_and_measure


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return the claimants that share a claim with an accepted claimant that has a lower id.

    ``claims`` must contain distinct (``claimant``, ``claim``) rows. Claimants that rank first on all their claims
    are accepted, and one join rejects all their competitors. The unresolved claimants are grouped into connected
    components, which are resolved in parallel, each in claimant order.
    """
    conflicts = materialize(_find_conflicting_claims(claims))
    outranked_claims = conflicts.where("claimant > first")
    outranked_ids = outranked_claims.selectExpr("claimant AS first").distinct()
    rejected = (
        salted_join(outranked_claims, outranked_ids, ["first"], "claimant", "left_anti")
        .select("claimant")
        .distinct()
    )
    remaining = conflicts.join(rejected, "claimant", "left_anti").select(
        "claimant", "claim"
    )
    unresolved, unresolved_count = materialize_and_measure(
        _find_conflicting_claims(remaining), "count(*)"
    )
    if not unresolved_count:
        return rejected
    edges = unresolved.where("claimant > first").selectExpr(
        "claimant", "first AS component"
    )
    grouped = unresolved.join(
        connected_components(edges, "claimant"), "claimant", "left"
    ).selectExpr("coalesce(component, claimant) AS group", "claimant", "claim")
    rejected_in_groups = process_sorted_groups(
        grouped, ["group"], ["claimant"], _reject_claimants_in_order, "claimant bigint"
    )
    return rejected.union(rejected_in_groups.select("claimant"))


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that have multiple claimants, with the lowest claimant as ``first``."""
    claim_stats = claims.groupBy("claim").agg(
        F.min("claimant").alias("first"), F.count("*").alias("rivals")
    )
    return salted_join(
        claims, claim_stats.where("rivals > 1"), ["claim"], "claimant", "inner"
    )


def _reject_claimants_in_order(claims: Iterator) -> Iterator[dict]:
    granted = set()
    for claimant, rows in groupby(claims, attrgetter("claimant")):
        requested = {row.claim for row in rows}
        if granted.isdisjoint(requested):
            granted |= requested
        else:
            yield {"claimant": claimant}
