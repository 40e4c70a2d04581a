"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered import SLICE, slice_by_time, with_running_aggregates
from skyledger.session import (
    BROADCAST_ROWS,
    SALT_BUCKETS,
    materialize_and_measure,
    get_int_setting,
)

_ROW_BYTES = 64


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_expr: str,
    how: str = "left",
) -> DataFrame:
    """Join with a salt hashed from ``salt_expr``, distributing each key's ``left`` rows across several tasks.

    Adaptive query execution cannot split a hot key when ``right`` comes directly from an aggregate on that key.
    The salt gives each side its own exchange, which lets it split skewed partitions further.
    """
    num_salts = get_int_setting(left.sparkSession, SALT_BUCKETS)
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    salted_left = left.selectExpr("*", f"pmod(hash({salt_expr}), {num_salts}) AS _salt")
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def with_membership_flag(
    df: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    flag_col: str,
    salt_expr: str = "",
) -> DataFrame:
    """Add a boolean column for whether each row's key exists in ``members``. Pass ``salt_expr`` for skewed keys."""
    flags = members.selectExpr(*on, f"true AS {flag_col}").distinct()
    flagged = (
        salted_join(df, flags, on, salt_expr)
        if salt_expr
        else df.join(flags, list(on), "left")
    )
    return flagged.fillna(False, flag_col)


class Lookup:
    """A narrow lookup table, materialized and measured once, for joining to much larger tables.

    It is broadcast if it has at most ``spark.skyledger.broadcastRows`` rows; otherwise the join is salted.
    For string or array columns, ``extra_bytes`` is an expression for their size; every 64 bytes count as an extra row.
    """

    def __init__(self, table: DataFrame, *on: str, extra_bytes: str = "0"):
        self.table, weighted_row_count = materialize_and_measure(
            table, f"sum(1 + ({extra_bytes}) / {_ROW_BYTES})"
        )
        self.is_empty = weighted_row_count is None
        self._is_small = self.is_empty or weighted_row_count <= get_int_setting(
            table.sparkSession, BROADCAST_ROWS
        )
        self._on = list(on)

    def attach(self, df: DataFrame, salt_expr: str, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``. ``salt_expr`` should vary among rows with the same key.

        If keys rarely repeat, pass a join key as ``salt_expr`` to skip salting, which would only replicate the table.
        """
        if self._is_small:
            return df.join(F.broadcast(self.table), self._on, how)
        if salt_expr in self._on:
            return df.join(self.table, self._on, how)
        return salted_join(df, self.table, self._on, salt_expr, how)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    slice_seconds: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each row to its key's latest ``history`` row with ``valid_from_col`` at or before ``time_col``.

    Ties are broken by the greatest values of the other history columns, in column order. Unmatched rows get nulls.
    To avoid a range join, both sides are unioned and scanned in time order within each slice, in ``tasks`` tasks.
    """
    history_cols = [
        valid_from_col,
        *(
            column
            for column in history.columns
            if column not in (*keys, valid_from_col)
        ),
    ]
    versions = history.selectExpr(
        *keys,
        f"{valid_from_col} AS {time_col}",
        f"struct({', '.join(history_cols)}) AS _latest",
    )
    versions = slice_by_time(
        versions.where(f"{time_col} IS NOT NULL"), time_col, slice_seconds
    )
    probes = slice_by_time(df, time_col, slice_seconds)
    slice_summary = union_by_name([probes.select(*keys, SLICE).distinct(), versions])
    history_first_order = [time_col, F.expr("_latest IS NULL")]
    combined = union_by_name([probes.withColumn("_probe", F.lit(True)), versions])
    matched = with_running_aggregates(
        combined, keys, history_first_order, slice_summary, tasks, _latest=F.max
    )
    return matched.where("_probe").select(*df.columns, "_latest.*")


def update_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the columns of ``updates``, including nulls. Keys in ``updates`` must be unique."""
    update_cols = [column for column in updates.columns if column != key]
    update_structs = updates.selectExpr(
        key, f"struct({', '.join(update_cols)}) AS _change"
    )
    update_exprs = {
        column: F.expr(f"IF(_change IS NULL, {column}, _change.{column})")
        for column in update_cols
    }
    return (
        target.join(update_structs, key, "left")
        .withColumns(update_exprs)
        .select(target.columns)
    )
