"""Find connected components of documents without materializing all pairs in a group."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import numbers, rebatch_by_group
from skyledger.llm.frames import map_batches
from skyledger.operators.graphs import connected_components
from skyledger.operators.joins import Lookup
from skyledger.session import materialize, materialize_and_measure

# Takes a batch and each row's tile id; returns a vectorized predicate for whether pairs of its rows share an edge.
Linker = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_TILE_KEY = ["group", "pivot_block", "target_block"]
_BATCH_WEIGHT_FACTOR = 8


def find_group_components(
    members: DataFrame, payloads: DataFrame, linker: Linker, block_weight: int
) -> DataFrame:
    """Compute connected components over the edges that ``linker`` finds between members of the same group.

    Groups are hash-partitioned into blocks of about ``block_weight``, and components are found within each block.
    Multi-block groups are partitioned twice with different salts, so the blocks of one partitioning bridge those of
    the other. This connects nearly all of a group of duplicates in linear time. Members still outside a group's
    largest component are then compared with every block in the group, one pair of blocks per tile, so no edge is
    missed and no task holds more than a tile.

    ``members`` has the columns ``group``, ``doc_id`` and ``weight``. ``payloads`` has the columns that ``linker``
    reads, and is joined on the columns it shares with ``members``.
    """
    members = materialize(members)
    block_counts = members.groupBy("group").agg(
        F.expr(f"ceil(sum(weight) / {block_weight}) AS blocks")
    )
    large_groups = Lookup(block_counts.where("blocks > 1"), "group")
    salted_blocks_sql = "transform(array(0, 1), deal -> deal * blocks + pmod(xxhash64(deal, group, doc_id), blocks))"
    diagonal_tiles = (
        large_groups.attach(members, "doc_id")
        .withColumn(
            "block",
            F.expr(f"explode(IF(blocks IS NULL, array(0L), {salted_blocks_sql}))"),
        )
        .selectExpr(
            "*", "doc_id AS component", "block AS pivot_block", "block AS target_block"
        )
    )
    components = connected_components(
        _find_spanning_edges(diagonal_tiles, payloads, linker, block_weight), "doc_id"
    )
    if large_groups.is_empty:
        return components
    labelled = large_groups.attach(members, "doc_id", "left_semi").join(
        components, "doc_id", "left"
    )
    tiles = _build_remaining_tiles(
        labelled.withColumn("component", F.coalesce("component", "doc_id")),
        block_weight,
    )
    edges, n_edges = materialize_and_measure(
        _find_spanning_edges(tiles, payloads, linker, block_weight), "count(*)"
    )
    return (
        connected_components(components.union(edges), "doc_id")
        if n_edges
        else components
    )


def _build_remaining_tiles(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with every block in the group.

    Those members are hashed into the first blocks, which are the only pivots. The largest component fills the rest.
    """
    labelled = materialize(labelled)
    layouts = (
        labelled.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("component", "weight").alias("largest"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS outside"),
            F.expr(f"ceil(max(weight) / {block_weight}) AS inside"),
        )
        .where("outside > 0")
    )
    block_sql = "IF(component = largest, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    return (
        Lookup(layouts, "group")
        .attach(labelled, "doc_id", "inner")
        .withColumn("block", F.expr(block_sql))
        .withColumn(
            "partner",
            F.expr(
                "explode(sequence(0, outside - 1 + IF(block < outside, inside, 0)))"
            ),
        )
        .withColumns(
            {
                "pivot_block": F.least("block", "partner"),
                "target_block": F.greatest("block", "partner"),
            }
        )
    )


def _find_spanning_edges(
    tiles: DataFrame, payloads: DataFrame, linker: Linker, block_weight: int
) -> DataFrame:
    """Return a spanning forest for each tile, preserving its connectivity with at most one edge per member."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, tile_ids in rebatch_by_group(
            batches, _TILE_KEY, "weight", _BATCH_WEIGHT_FACTOR * block_weight
        ):
            components, block_ids = numbers(batch["component"]), numbers(batch["block"])
            role_masks = (
                block_ids == numbers(batch[name])
                for name in ("pivot_block", "target_block")
            )
            roots = _merge_tiles(
                tile_ids, components, *role_masks, linker(batch, tile_ids)
            )
            yield {
                "doc_id": components[roots < components],
                "component": roots[roots < components],
            }

    join_keys = [column for column in payloads.columns if column in tiles.columns]
    joined = (
        tiles.select(*_TILE_KEY, "block", "component", "weight", *join_keys)
        .join(payloads, join_keys)
        .drop(*join_keys)
    )
    ordered = joined.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "component"
    )
    return map_batches(ordered, find_edges, "doc_id long, component long")


def _merge_tiles(
    tile_ids: np.ndarray,
    components: np.ndarray,
    is_pivot: np.ndarray,
    is_target: np.ndarray,
    are_linked: Callable,
) -> np.ndarray:
    """Return the minimum component id reachable from each row within its tile.

    At step k, the k-th row of every tile is compared with the rows after it, skipping those already connected to it.
    """
    labels = np.unique(
        np.column_stack([tile_ids, components]), axis=0, return_inverse=True
    )[1]
    tile_starts = np.searchsorted(tile_ids, tile_ids)
    targets = np.flatnonzero(is_target)
    for step in count():
        targets = targets[
            (tile_starts[targets] + step < targets)
            & is_pivot[tile_starts[targets] + step]
        ]
        if not len(targets):
            break
        candidates = targets[labels[targets] != labels[tile_starts[targets] + step]]
        matches = (
            candidates[are_linked(tile_starts[candidates] + step, candidates)]
            if len(candidates)
            else candidates
        )
        if len(matches):
            label_map = np.arange(len(labels))
            label_map[labels[matches]] = labels[tile_starts[matches] + step]
            labels = label_map[labels]
    min_components = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_components, labels, components)
    return min_components[labels]
