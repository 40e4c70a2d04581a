"""CSV I/O for master data: UTF-8, with the header and all values quoted except integers and NULL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.functions.text import try_cast_sql, cast_fails_sql

NULL_TEXT = "NULL"

_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "encoding": "UTF-8",
    "enforceSchema": False,
}

# ``monotonically_increasing_id`` stores the row number within each partition in its lower 33 bits.
_IS_FIRST_OF_PARTITION = f"monotonically_increasing_id() % {2**33} = 0"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new directory, each with a header.

    Spark's CSV writer cannot quote by data type, so the lines are formatted here and written as text.
    """
    field_exprs = (
        (
            f"string({field.name})"
            if isinstance(field.dataType, IntegralType)
            else f"""concat('"', replace(string({field.name}), '"', '""'), '"')"""
        )
        for field in rows.schema
    )
    line = F.concat_ws(
        ",", *(F.expr(f"coalesce({expr}, '{NULL_TEXT}')") for expr in field_exprs)
    )
    header = ",".join(f'"{name}"' for name in rows.columns) + "\n"
    lines = rows.select(
        F.concat(F.when(F.expr(_IS_FIRST_OF_PARTITION), header).otherwise(""), line)
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder)


def read_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a CSV file or directory and cast it to the declared schema, matching columns by name.

    Undeclared columns are ignored. Missing columns and empty or NULL fields become null. Values that fail to
    cast also become null, and their raw text is kept in the ``bad_values`` map, keyed by column name.
    """
    raw_df = spark.read.options(**_READ_OPTIONS).csv(path)
    present_cols = {
        name: dtype for name, dtype in columns.items() if name in raw_df.columns
    }
    text_df = raw_df.withColumns(
        {
            name: F.expr(f"nullif(nullif({name}, ''), '{NULL_TEXT}')")
            for name in present_cols
        }
    )
    cast_exprs = (
        f"{try_cast_sql(name, dtype) if name in present_cols else f'CAST(NULL AS {dtype})'} AS {name}"
        for name, dtype in columns.items()
    )
    failures = (
        f"'{name}', IF({cast_fails_sql(name, dtype)}, {name}, NULL)"
        for name, dtype in present_cols.items()
    )
    bad_values = f"map_filter(CAST(map({', '.join(failures)}) AS map<string, string>), (_, text) -> text IS NOT NULL)"
    return text_df.selectExpr(*cast_exprs, f"{bad_values} AS bad_values")
