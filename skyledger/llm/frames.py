"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.batches import release_memory, to_batch
from skyledger.session import new_temp_path


def pack_row(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unpack_row(df: DataFrame, *keep_cols: str, **computed_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the given columns, replacing any fields with the same name."""
    new_cols = {name: F.col(name) for name in keep_cols} | computed_cols
    field_names = df.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), F.col("row").getField(name)).alias(name)
        for name in field_names
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back. Defaults to a path in the shared temp directory.

    Unlike a checkpoint, the result supports column pruning and can be read by later sessions.
    """
    path = path or new_temp_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting each dict of columns it yields with ``to_batch``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_batch(columns, arrow_schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)
