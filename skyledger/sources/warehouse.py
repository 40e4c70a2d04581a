"""Atomic commits across multiple Parquet tables.

A job writes data only to new directories, ``tables/<name>/part=<id>``, and then commits a small manifest,
``versions/<n>.json``, that lists the directories of every table. Readers use the latest manifest, so
they see all of a change or none of it, and an interrupted job has no visible effect. Files are never
overwritten or deleted. A warehouse supports one writer at a time. When a table only appends to a plain
Parquet source table, the manifest references the source path instead of copying its data.
"""

import copy
import json
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import to_ddl
from skyledger.session import new_temp_path, side_by_side
from skyledger.sources.database import Database
from skyledger.sources.files import HadoopFileSystem

Folder = str | os.PathLike
Source = Folder | Database

_PARTS_PER_TIER = 8


class Snapshot:
    """One version of a warehouse: its tables and its ``marks``, small metadata values such as feed offsets."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Database,
        tables: dict[str, dict],
        marks: dict,
    ):
        self.spark = spark
        self.root = root
        self.base = base
        self.marks = marks
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def db(self) -> Database:
        """The current tables, falling back to the source for any not written to this warehouse."""
        return self.base | Database(
            {
                name: partial(self._open, name, table)
                for name, table in self._tables.items()
            }
        )

    def read(self, name: str, section: str | None = None) -> DataFrame:
        """Read a table written to this warehouse, or one named section of it."""
        return (
            self.read_sections(name, [section])
            if section
            else self._open(name, self._tables[name])
        )

    def read_sections(self, name: str, sections: Iterable[object]) -> DataFrame:
        """Read the given sections without listing the table's other directories. Missing sections are ignored."""
        table = self._tables[name]
        parts = {
            label: table["parts"][label]
            for label in map(str, sections)
            if label in table["parts"]
        }
        return self._open(name, {"columns": table["columns"], "parts": parts})

    def folders(self) -> set[str]:
        """Return the directories under ``tables`` that this version references."""
        return {
            self._folder(name, part)
            for name, table in self._tables.items()
            for part in table["parts"].values()
        }

    def unseen(self, df: DataFrame, name: str, join_key: str | list[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table, or all rows if the table does not exist."""
        existing_df = self.db.get(name)
        return (
            df
            if existing_df is None
            else df.join(existing_df, join_key, "left_anti").select(df.columns)
        )

    def _open(self, name: str, table: dict) -> DataFrame:
        schema = to_ddl(table["columns"])
        part_dirs = [self._folder(name, part) for part in table["parts"].values()]
        if not part_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/tables/{name}"
        )
        df = reader.parquet(*part_dirs).selectExpr(*table["columns"])
        return (
            self.spark.read.schema(schema).parquet(table["inherits"]).union(df)
            if "inherits" in table
            else df
        )

    def _folder(self, name: str, part: str) -> str:
        return f"{self.root}/tables/{name}/part={part}"


class Draft(Snapshot):
    """An uncommitted warehouse version. Writes run concurrently; reading a table waits for its pending writes."""

    def __init__(
        self, published: Snapshot, files: HadoopFileSystem, start: Callable[..., Future]
    ):
        tables, marks = copy.deepcopy((published._tables, published.marks))
        super().__init__(published.spark, published.root, published.base, tables, marks)
        self._files = files
        self._start = start
        self._writes: dict[str, list[Future]] = defaultdict(list)

    def clear(self, *names: str) -> None:
        """Reset the data and schema of the given tables, regardless of the source or earlier versions."""
        self._tables.update({name: {"columns": {}, "parts": {}} for name in names})

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with the given DataFrame."""
        self.clear(name)
        self.append(name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        section: str | None = None,
    ) -> None:
        """Append rows to a table. A new table is initialized from the source table of the same name, if any.

        If ``section`` is given, the rows overwrite that section. This separates the few mutable rows
        from the bulk of finalized rows, which never need to be rewritten.
        """
        self._start_from_source(name, partition_by)
        part_dir = self._add_part(name, df, partition_by, section)
        self._write(
            [name], lambda: df.write.parquet(part_dir, partitionBy=list(partition_by))
        )

    def split(
        self,
        df: DataFrame,
        condition: str,
        name: str,
        else_name: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows matching ``condition`` to table ``name`` and the rest to ``else_name``, in a single pass."""
        self._start_from_source(name, partition_by)
        self._start_from_source(else_name, partition_by)
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        target_dirs = {
            table: self._add_part(table, df, partition_by)
            for table in (name, else_name)
        }

        def write_targets() -> None:
            routed_df = df.withColumn(
                "target", F.expr(f"IF({condition}, '{name}', '{else_name}')")
            )
            routed_df.write.parquet(staging, partitionBy=["target", *partition_by])
            for table, part_dir in target_dirs.items():
                self._files.make_folder(f"{staging}/target={table}")
                self._files.move(f"{staging}/target={table}", part_dir)

        self._write([name, else_name], write_targets)

    def replace_sections(self, name: str, df: DataFrame, section: str) -> None:
        """Partition rows by the SQL expression ``section`` and overwrite the matching sections in a single pass."""
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        routed_df = df.selectExpr("*", f"string({section}) AS section").hint(
            "rebalance", "section"
        )
        routed_df.write.parquet(staging, partitionBy=["section"])
        self._declare(name, df, ())
        for entry in self._files.names(staging):
            if entry.startswith("section="):
                self._files.move(
                    f"{staging}/{entry}",
                    self._add_part(name, df, (), entry.removeprefix("section=")),
                )

    def compact(self, name: str) -> None:
        """Compact a table's appended parts and inherited rows into one part, leaving named sections unchanged."""
        table = self._tables[name]
        appended_parts = [
            label for label, part in table["parts"].items() if label == part
        ]
        if appended_parts:
            inherited = (
                {"inherits": table.pop("inherits")} if "inherits" in table else {}
            )
            self._merge(name, appended_parts, inherited)

    def merge_small_parts(self) -> None:
        """Run tiered compaction: once a tier has eight appended parts, merge them into one part in the next tier.

        After n appends, a table has O(log n) parts and each row has been written O(log n) times.
        """
        for name, table in self._tables.items():
            parts_by_tier = defaultdict(list)
            for label, part in table["parts"].items():
                if label == part:
                    parts_by_tier[table.get("tiers", {}).get(part, 0)].append(part)
            for parts in parts_by_tier.values():
                if len(parts) >= _PARTS_PER_TIER:
                    self._merge(name, parts, {})

    def _merge(self, name: str, parts: list[str], inherited: dict) -> None:
        table = self._tables[name]
        tiers = table.setdefault("tiers", {})
        merged = {
            "columns": table["columns"],
            "parts": {part: table["parts"].pop(part) for part in parts},
        } | inherited
        self.append(
            name,
            self._open(name, merged).hint("rebalance", *table["partition_by"]),
            table["partition_by"],
        )
        tiers[next(reversed(table["parts"]))] = 1 + max(
            tiers.pop(part, 0) for part in parts
        )

    def hide(self, name: str, *columns: str) -> None:
        """Drop helper columns from a table's published schema without rewriting its files."""
        for column in columns:
            del self._tables[name]["columns"][column]

    def _open(self, name: str, table: dict) -> DataFrame:
        for future in self._writes[name]:
            future.result()
        return super()._open(name, table)

    def _start_from_source(self, name: str, partition_by: Sequence[str]) -> None:
        if name in self or name not in self.base:
            return
        if (path := self.base.paths.get(name)) and not partition_by:
            self._tables[name] = {
                "columns": dict(self.base[name].dtypes),
                "parts": {},
                "inherits": path,
            }
        else:
            self.replace(name, self.base[name], partition_by)

    def _add_part(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        section: str | None = None,
    ) -> str:
        """Register a new part in the manifest and return its directory."""
        part = f"p{uuid.uuid4().hex}"
        self._declare(name, df, partition_by)["parts"][section or part] = part
        return self._folder(name, part)

    def _declare(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> dict:
        """Validate and merge the schema, then return the manifest entry. New columns are null in other parts."""
        table = self._tables.setdefault(name, {"columns": {}, "parts": {}})
        if table.setdefault("partition_by", list(partition_by)) != list(partition_by):
            raise ValueError(
                f"{name} is partitioned by {table['partition_by']}, not {list(partition_by)}."
            )
        for column, dtype in df.dtypes:
            if table["columns"].setdefault(column, dtype) != dtype:
                raise ValueError(
                    f"{name}.{column} is {table['columns'][column]}, not {dtype}."
                )
        return table

    def _write(self, names: list[str], write_fn: Callable[[], None]) -> None:
        future = self._start(write_fn)
        for name in names:
            self._writes[name].append(future)


class Warehouse(Snapshot):
    """The latest (or a given) version of an output directory, overlaid on its source tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder | None = None,
        source: Source | None = None,
        version: int | None = None,
    ):
        """``source`` defaults to the last one used. If it equals ``root``, jobs read the warehouse's own tables."""
        self.files = HadoopFileSystem(
            spark, os.fspath(root) if root else new_temp_path(spark)
        )
        version_glob = "*" if version is None else f"{version:012d}"
        manifest_path = self.files.last_match(
            f"{self.files.folder}/versions/{version_glob}.json"
        )
        manifest = (
            json.loads(self.files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        source_path = (
            HadoopFileSystem(spark, os.fspath(source)).folder
            if isinstance(source, Folder)
            else None
        )
        in_place = source_path == self.files.folder and manifest_path is not None
        self._source = (
            manifest.get("source") if in_place or not source_path else source_path
        )
        base = source if isinstance(source, Database) else self._open_source(spark)
        super().__init__(
            spark,
            self.files.folder,
            base,
            manifest.get("tables", {}),
            manifest.get("marks", {}),
        )
        if in_place:
            self.base = self.db

    def _open_source(self, spark: SparkSession) -> Database:
        if self._source == self.files.folder:
            return Database.from_parquet(spark, self._source)
        return open_database(spark, self._source) if self._source else Database({})

    @contextmanager
    def update(self, **marks: object) -> Iterator[Draft]:
        """Atomically commit the block's writes and ``marks`` as a new version. Commit nothing if the block fails."""
        with side_by_side(self.spark) as start:
            draft = Draft(self, self.files, start)
            draft.marks.update(marks)
            yield draft
        version = self.version + 1
        manifest = {
            "version": version,
            "source": self._source,
            "marks": draft.marks,
            "tables": draft._tables,
        }
        self.files.create_text(
            f"{self.root}/versions/{version:012d}.json", json.dumps(manifest, indent=1)
        )
        self.version, self.marks, self._tables = version, draft.marks, draft._tables


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open a Parquet directory or a warehouse as a ``Database``. An existing ``Database`` is returned unchanged."""
    if isinstance(source, Database):
        return source
    fs = HadoopFileSystem(spark, os.fspath(source))
    if fs.exists(f"{fs.folder}/versions"):
        return Warehouse(spark, fs.folder).db
    return Database.from_parquet(spark, fs.folder)
