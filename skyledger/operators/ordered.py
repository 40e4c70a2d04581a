"""Order-dependent operations that scale to skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one airliner can produce a third of
the feed. These functions first split each key's rows into consecutive *slices*. Windows run within the slices,
and only one or two rows per slice go through a per-key window that combines the results across slices.

Assign slices with ``slice_by_time`` or ``slice_by_range``, then pass the result to the other functions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import period_index_sql
from skyledger.operators.sizing import deal_out
from skyledger.session import SLICE_SECONDS, TASK_ROWS, materialize, get_int_setting

SLICE = "_slice"

Order = Sequence[str | Column]
Combine = Callable[[str], Column]


def slice_by_time(
    df: DataFrame,
    time_expr: str = "time",
    seconds: int | None = None,
    newest_first: bool = False,
) -> DataFrame:
    """Assign rows to fixed-length time slices, so slice size depends on a key's row rate, not its history length."""
    period_index = period_index_sql(
        time_expr, seconds or get_int_setting(df.sparkSession, SLICE_SECONDS)
    )
    return df.withColumn(
        SLICE, F.expr(f"-{period_index}" if newest_first else period_index)
    )


def slice_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows into slices of similar size. The boundaries are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def with_previous(
    sliced: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row."""
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    # Both branches below read the same columns of ``lagged``, which lets them reuse its shuffle.
    lagged = sliced.withColumn("_row", F.struct(*columns)).withColumns(
        {
            "previous": F.lag("_row").over(slice_window),
            "_next": F.lead(SLICE).over(slice_window),
        }
    )
    slice_first_rows = (
        lagged.where("previous IS NULL OR _next IS NULL")
        .withColumn(
            "_across", F.lag("_row").over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .where("previous IS NULL")
        .drop("previous")
        .withColumnRenamed("_across", "previous")
    )
    return (
        lagged.where("previous IS NOT NULL")
        .unionByName(slice_first_rows)
        .drop(SLICE, "_row", "_next")
    )


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    slice_summary: DataFrame | None = None,
    tasks: int | None = None,
    **agg_funcs: Combine,
) -> DataFrame:
    """Replace columns with their running ``F.sum``, ``F.min`` or ``F.max`` per key, including the current row.

    Each slice gets a leading carry-in row with the aggregates of all preceding slices. To compute these from a
    cheaper DataFrame with the same slices and aggregates, pass it as ``slice_summary``. Sorts run in ``tasks`` tasks.
    """
    return with_sliced_running_aggregates(
        sliced, keys, order_by, slice_summary, tasks, **agg_funcs
    ).drop(SLICE)


def with_sliced_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    slice_summary: DataFrame | None = None,
    tasks: int | None = None,
    **agg_funcs: Combine,
) -> DataFrame:
    """Like ``with_running_aggregates``, but keep the slice column so later per-slice operations need no shuffle."""
    agg_exprs = {column: agg_func(column) for column, agg_func in agg_funcs.items()}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        (sliced if slice_summary is None else slice_summary)
        .groupBy(*keys, SLICE)
        .agg(*(expr.alias(column) for column, expr in agg_exprs.items()))
        .transform(deal_out, tasks, *keys)
        .withColumns(
            {column: expr.over(preceding_window) for column, expr in agg_exprs.items()}
            | {"_carried": F.lit(True)}
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        deal_out(
            sliced.unionByName(carry_in_rows, allowMissingColumns=True),
            tasks,
            *keys,
            SLICE,
        )
        .withColumns(
            {column: expr.over(running_window) for column, expr in agg_exprs.items()}
        )
        .where("_carried IS NULL")
        .drop("_carried")
    )


def collapse_runs(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    tasks: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null value into runs (gaps and islands).

    Returns the keys, the value, ``start`` (the run's first ``order_by`` value), ``end`` (the next run's start,
    null for the last run) and ``size`` (its row count). Runs are merged across slices in ``tasks`` tasks.
    """
    slice_window = Window.partitionBy(*keys, SLICE)
    ordered_window = slice_window.orderBy("start")
    slice_runs = (
        sliced.selectExpr(*keys, SLICE, value_col, f"{order_by} AS start")
        .withColumns(
            {
                "_before": F.lag(value_col).over(ordered_window),
                "_rest": F.count("*").over(slice_window)
                - F.row_number().over(ordered_window)
                + 1,
            }
        )
        .where(f"NOT _before <=> {value_col}")
        .withColumns(
            {
                "end": F.lead("start").over(ordered_window),
                "size": F.col("_rest") - F.lead("_rest", 1, 0).over(ordered_window),
            }
        )
    )
    # Group runs at slice boundaries by key for merging. Interior runs are complete and stay grouped by slice.
    grouped = slice_runs.withColumn(
        SLICE, F.expr(f"IF(_before IS NULL OR end IS NULL, NULL, {SLICE})")
    )
    merge_window = Window.partitionBy(*keys, SLICE).orderBy("start")
    return (
        deal_out(grouped, tasks, *keys, SLICE)
        .withColumns(
            {
                "_before": F.coalesce("_before", F.lag(value_col).over(merge_window)),
                "end": F.coalesce("end", F.lead("start").over(merge_window)),
            }
        )
        .withColumn(
            "_run", F.expr(f"count_if(NOT _before <=> {value_col})").over(merge_window)
        )
        .groupBy(*keys, SLICE, "_run", value_col)
        .agg(
            F.min("start").alias("start"),
            F.max_by("end", "start").alias("end"),
            F.sum("size").alias("size"),
        )
        .select(*keys, value_col, "start", "end", "size")
    )


def with_consecutive_ids(
    df: DataFrame, order_by: Sequence[str], **id_ranges: tuple[int, str]
) -> DataFrame:
    """Assign gap-free ids in ``order_by`` order, which must be unique.

    ``ticket_number=(first_id, "seats")`` reserves ``seats`` ids for each row, starting at ``first_id``, and stores
    the row's first id in ``ticket_number``. Only one total per slice is collected to the driver.
    """
    sliced = slice_by_range(df, *order_by)
    agg_exprs = [
        F.expr(f"sum({size_expr}) AS {id_col}")
        for id_col, (_, size_expr) in id_ranges.items()
    ]
    slice_totals = {
        row[SLICE]: row for row in sliced.groupBy(SLICE).agg(*agg_exprs).collect()
    }
    preceding_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    id_exprs = {}
    for id_col, (first_id, size_expr) in id_ranges.items():
        sizes = (
            slice_totals[slice_id][id_col] if slice_id in slice_totals else 0
            for slice_id in range(max(slice_totals, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(sizes, initial=first_id)
        )
        id_exprs[id_col] = F.expr(f"array({offsets})[{SLICE}]") + F.coalesce(
            F.expr(f"sum({size_expr})").over(preceding_window), F.lit(0)
        )
    return sliced.withColumns(id_exprs).drop(SLICE)


def next_id(column: str, *tables: DataFrame, first: int = 1) -> int:
    """Return the maximum id across ``tables`` plus one, or ``first`` if they are empty."""
    max_ids = [table.agg(F.max(column)).collect()[0][0] for table in tables]
    return max((max_id + 1 for max_id in max_ids if max_id is not None), default=first)


def explode_range(df: DataFrame, output_col: str, first: str, last: str) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunk_size = get_int_setting(df.sparkSession, TASK_ROWS)
    return (
        df.where(f"{first} <= {last}")
        .selectExpr(
            "*",
            f"explode(sequence(bigint({first}), bigint({last}), {chunk_size}L)) AS _from",
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_from"
        )
        .selectExpr(
            "*",
            f"explode(sequence(int(_from), int(least(_from + {chunk_size - 1}, {last})))) AS {output_col}",
        )
        .drop("_from")
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``place``. Each task keeps its own top ``k``, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
