"""A lazily loaded mapping of table names to DataFrames."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import TABLES, TITLE_COLUMNS, TITLE_TABLE, to_ddl
from skyledger.sources.files import HadoopFileSystem


class Database(Mapping[str, DataFrame]):
    """DataFrames keyed by table name, accessed as ``db.flight`` or ``db["flight"]`` and loaded on first use.

    ``paths`` holds the locations of tables that are backed directly by a Parquet file or directory.
    """

    def __init__(
        self,
        openers: Mapping[str, Callable[[], DataFrame]],
        paths: Mapping[str, str] | None = None,
    ):
        self.paths = paths or {}
        self._openers = {name: cache(opener) for name, opener in openers.items()}

    @classmethod
    def of(cls, **tables: DataFrame) -> "Database":
        """Create a database from existing DataFrames, which may come from a catalog or any other source."""
        return cls({name: partial(tables.get, name) for name in tables})

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Database":
        """Create a database that reads each table from ``<folder>/<name>.parquet`` with its declared schema."""
        schemas = {name: table.columns for name, table in TABLES.items()}
        if HadoopFileSystem(spark, folder).exists(f"{folder}/{TITLE_TABLE}.parquet"):
            schemas[TITLE_TABLE] = TITLE_COLUMNS
        paths = {name: f"{folder}/{name}.parquet" for name in schemas}

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(to_ddl(schemas[name])).parquet(paths[name])

        return cls({name: partial(read_table, name) for name in paths}, paths)

    def __or__(self, other: "Database") -> "Database":
        """Merge two databases. Tables in ``other`` override those with the same name."""
        return Database(self._openers | other._openers)

    def __getitem__(self, name: str) -> DataFrame:
        return self._openers[name]()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self:
            raise AttributeError(name)
        return self[name]

    def __contains__(self, name: object) -> bool:
        return name in self._openers

    def __iter__(self) -> Iterator[str]:
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)
