"""Proximity detection between airliners, using a grid-based spatial self-join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    covering_cells,
    distance_km,
    grid_cell,
    point_from_prefix,
)
from skyledger.operators.joins import Lookup
from skyledger.operators.spatial import bands_for
from skyledger.session import TASK_ROWS, materialize, get_int_setting

_LOCATION_COLUMNS = ["latitude", "longitude", "altitude"]


def count_nearby_airliners(
    positions: DataFrame, time_col: str, radius_km: float, max_altitude_diff_m: int
) -> DataFrame:
    """Return the number of ``neighbours`` and the ``nearest_km`` for each position with other airliners nearby.

    Expects one position per airliner and ``time_col``. Each is compared only with positions in the grid cells that
    its radius overlaps, and matches are aggregated map-side, so no pairs are shuffled. Positions with identical
    coordinates are grouped before the join. Dense cells are split into a square grid of tiles, each a separate
    join key, so a hub's traffic is distributed across many tasks.
    """
    bands = bands_for(radius_km)
    keys = ["airliner_id", time_col]
    positions = materialize(
        positions.withColumns(
            {name: F.expr(f"double({name})") for name in ("latitude", "longitude")}
        )
    )
    indexed_positions = positions.withColumn(
        "_cell", grid_cell(point_from_prefix(), bands)
    )
    probes = positions.withColumn(
        "_cell", F.explode(covering_cells(point_from_prefix(), radius_km, bands))
    )

    tile_side = math.isqrt(get_int_setting(positions.sparkSession, TASK_ROWS))
    cell_splits = indexed_positions.groupBy(time_col, "_cell").agg(
        F.expr(f"int(ceil(count(*) / {tile_side})) AS strips")
    )
    dense_cells = Lookup(cell_splits.where("strips > 1"), time_col, "_cell")

    def with_tile_keys(
        df: DataFrame, salt_expr: str, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        return dense_cells.attach(df, salt_expr).selectExpr(
            *df.columns,
            f"pmod(hash({salt_expr}), coalesce(strips, 1)) AS {hashed_col}",
            f"explode(sequence(0, coalesce(strips, 1) - 1)) AS {replicated_col}",
        )

    locations = indexed_positions.groupBy(time_col, "_cell", *_LOCATION_COLUMNS).agg(
        F.count("*").alias("fixes")
    )
    locations = with_tile_keys(
        locations, ", ".join(_LOCATION_COLUMNS), "_column", "_row"
    )
    is_same_location = " AND ".join(
        f"{name} = other_{name}" for name in _LOCATION_COLUMNS
    )
    return (
        with_tile_keys(probes, "airliner_id", "_row", "_column")
        .join(
            locations.withColumnsRenamed(
                {name: f"other_{name}" for name in _LOCATION_COLUMNS}
            ),
            [time_col, "_cell", "_row", "_column"],
        )
        .withColumns(
            {
                "km": distance_km(point_from_prefix(), point_from_prefix("other_")),
                "met": F.expr(f"fixes - int({is_same_location})"),
            }
        )
        .where(
            f"abs(int(altitude) - other_altitude) <= {max_altitude_diff_m} AND met > 0 AND km <= {radius_km}"
        )
        .groupBy(keys)
        .agg(F.sum("met").alias("neighbours"), F.min("km").alias("nearest_km"))
    )
