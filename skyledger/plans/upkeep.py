"""Warehouse maintenance: table reads, compaction and retention."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.warehouse import Folder, Warehouse


def read_table(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    """Read the published version of a warehouse table."""
    return Warehouse(spark, folder).db[table]


def compact_table(spark: SparkSession, folder: Folder, table: str) -> None:
    """Compact the small parts left by appends into one. Run only while no other job is writing to the warehouse."""
    with Warehouse(spark, folder).update() as draft:
        draft.compact(table)


def list_expired_folders(
    spark: SparkSession, folder: Folder, keep_versions: int = 1
) -> DataFrame:
    """List table folders not referenced by the latest ``keep_versions`` versions, for a retention tool to remove.

    Deleted rows stay on disk until then. Run only while no job is writing, or uncommitted parts will be listed too.
    """
    latest = Warehouse(spark, folder)
    older_versions = range(max(latest.version - keep_versions, 0) + 1, latest.version)
    referenced_paths = latest.folders().union(
        *(
            Warehouse(spark, folder, version=version).folders()
            for version in older_versions
        )
    )
    table_paths = [
        f"{latest.root}/tables/{name}"
        for name in latest.files.names(f"{latest.root}/tables")
    ]
    part_paths = {
        f"{table_path}/{part}"
        for table_path in table_paths
        for part in latest.files.names(table_path)
    }
    return spark.createDataFrame(
        zip(sorted(part_paths - referenced_paths)), "folder string"
    )
