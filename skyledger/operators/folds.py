"""Sequential, stateful processing per key, for logic that joins and window functions cannot express."""

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice, repeat
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.ordered import Order

_BATCH_ROWS = 10_000


def process_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    process_group: Callable[[Iterator], Iterator[dict]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Stream each key's rows, in order, through the generator ``process_group``.

    Spark shuffles and sorts, spilling as needed, and rows are read one Arrow batch at a time, so a group never
    has to fit in memory. ``process_group`` receives named tuples and yields dicts of the columns in ``schema``;
    the keys are added to its output. Timestamps are integer microseconds in both input and output. ``tasks`` sets
    the number of partitions; if omitted, Spark chooses it.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def iter_results(records: Iterator) -> Iterator[dict]:
        for _, group in groupby(records, attrgetter(*keys)):
            first_record = next(group)
            key_values = {key: getattr(first_record, key) for key in keys}
            for result in process_group(chain([first_record], group)):
                yield key_values | result

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(chain.from_iterable(map(_iter_records, batches)))
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, output_schema
    )


def _iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
    return map(
        namedtuple("Record", batch.schema.names), *map(_iter_values, batch.columns)
    )


def _iter_values(column: pa.Array) -> Iterator:
    """Iterate over a column's Python values. Dropping nulls and using NumPy is several times faster than ``to_pylist``."""
    non_null = column.drop_null()
    if pa.types.is_struct(column.type):
        field_names = [field.name for field in column.type]
        values = (
            dict(zip(field_names, field_values))
            for field_values in zip(*map(_iter_values, non_null.flatten()))
        )
    elif pa.types.is_list(column.type):
        items = _iter_values(non_null.flatten())
        values = (
            list(islice(items, length))
            for length in _iter_values(non_null.value_lengths())
        )
    else:
        primitives = (
            non_null.cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else non_null
        )
        values = iter(primitives.to_numpy(zero_copy_only=False).tolist())
    if not column.null_count:
        return values
    if not len(non_null):
        return repeat(None, len(column))
    return (
        next(values) if is_valid else None
        for is_valid in _iter_values(column.is_valid())
    )
