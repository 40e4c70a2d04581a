"""Tests for table publishing, CSV I/O and exports."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from skyledger.plain_sql import statement
from skyledger.plans.exports import export_flight_bundles
from skyledger.plans.loading import import_master_csv
from skyledger.plans.upkeep import compact_table, list_expired_folders, read_table
from skyledger.schema import TABLES
from skyledger.session import get_shared_folder
from skyledger.sources.csv_files import read_csv, write_csv
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Warehouse, open_database
from tests.comparing import assert_same_rows, collect_rows


def test_updates_are_atomic_and_reads_are_snapshot_isolated(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Database.of(numbers=spark.range(2)))
    with warehouse.update(step=1) as transaction:
        transaction.append("numbers", spark.range(2, 4))
    snapshot_df = read_table(spark, tmp_path, "numbers")
    with pytest.raises(Exception, match="made to fail"), warehouse.update(
        step=2
    ) as transaction:
        transaction.replace("numbers", spark.range(9))
        transaction.replace(
            "others",
            spark.range(1).selectExpr("string(raise_error('made to fail')) AS text"),
        )
    assert Warehouse(spark, tmp_path).marks == {"step": 1}
    assert_same_rows(read_table(spark, tmp_path, "numbers"), spark.range(4))

    with warehouse.update() as transaction:
        transaction.replace("numbers", spark.range(1))
    assert (snapshot_df.count(), read_table(spark, tmp_path, "numbers").count()) == (
        4,
        1,
    )


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    with first_writer.update(winner=1):
        pass
    with pytest.raises(OSError, match="another writer"), stale_writer.update(winner=2):
        pass


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="numbers.id is bigint"), Warehouse(
        spark, tmp_path
    ).update() as transaction:
        transaction.append("numbers", spark.range(1))
        transaction.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_merges_appended_parts_and_preserves_sections(spark, tmp_path):
    for start in (0, 10, 20):
        with Warehouse(spark, tmp_path).update() as transaction:
            transaction.append("numbers", spark.range(start, start + 3))
            transaction.append(
                "numbers",
                spark.range(-start - 1, -start, numPartitions=1),
                section="open",
            )
    compact_table(spark, tmp_path, "numbers")
    warehouse = Warehouse(spark, tmp_path)
    assert len(warehouse.read("numbers").inputFiles()) == 2
    assert_same_rows(
        warehouse.read("numbers"), zip([-21, 0, 1, 2, 10, 11, 12, 20, 21, 22])
    )
    assert collect_rows(warehouse.read("numbers", "open")) == [(-21,)]


def test_compaction_bounds_part_count_and_merged_parts_expire(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for i in range(17):
        with warehouse.update() as transaction:
            transaction.merge_small_parts()
            transaction.append("numbers", spark.range(i, i + 1, numPartitions=1))
    assert len(warehouse.folders()) == 3
    assert_same_rows(warehouse.read("numbers"), spark.range(17))
    expired_folders = {
        row.folder for row in list_expired_folders(spark, tmp_path).collect()
    }
    assert len(expired_folders) == 16 and expired_folders.isdisjoint(
        warehouse.folders()
    )
    assert list_expired_folders(spark, tmp_path, keep_versions=2).count() == 8


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_csv_quotes_only_strings_and_decimals(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, Decimal("55.5"), 'a "b"', None)],
        "id int, x decimal(8,6), s string, n string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "t"))
    (part_file,) = (tmp_path / "t").glob("part-*")
    assert part_file.read_text() == '"id","x","s","n"\n1,"55.500000","a ""b""",NULL\n'


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    texts = [
        " ",
        '"',
        '""',
        '","',
        "\\",
        '\\"',
        "\r",
        "\n",
        "a\r\nb\rc\n",
        "#x",
        "\0",
        "\ufeffb",
        "null",
        "é" * 5000,
    ]
    df = spark.createDataFrame(
        [(text, i) for i, text in enumerate(texts)], "text string, id bigint"
    )
    write_csv(df, str(tmp_path / "t"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t"), dict(df.dtypes)).drop("bad_values"), df
    )


def test_csv_import_maps_columns_by_name_and_validates_rows(spark, tmp_path):
    csv_by_table = {
        "airport": "city,country,airport_id,latitude,longitude,altitude\r\nA,B,1,1.5,2,191.6\r\nA,B,2,high,2,0\r\n",
        "airstrip": "airstrip_id,airport_id,current_status,latitude,longitude\n1,1,free,0,0\n2,2,free,0,0\n",
        "airliner": 'airliner_id,airport_id,length,model\n1,1,"39.5",X\n2,1,NULL,X\n2,1,,Y\n3,"NULL",1,X\n',
        "employee": "employee_id,title\n",
    }
    for table, content in csv_by_table.items():
        (tmp_path / f"{table}.csv").write_bytes(content.encode())
    report_df = import_master_csv(spark, tmp_path, tmp_path / "output").where(
        "reason IS NOT NULL"
    )
    rejected = [
        ("airport", 2, "bad_value"),
        ("airstrip", 2, "reference"),
        ("airliner", 3, "required"),
    ]
    assert_same_rows(
        report_df.select("table_name", "record_id", "reason"),
        rejected + [("airliner", 2, "unique")] * 2,
    )
    db = open_database(spark, tmp_path / "output")
    assert db.airport.columns == list(TABLES["airport"].columns)
    assert collect_rows(db.airport) == [
        (1, Decimal("1.5"), 2, 192, None, "A", "B", None, None)
    ]
    assert db.airport_quarantine.first().bad_values == {"latitude": "high"}
    assert collect_rows(db.airliner) == [(1, 1, 39.5, None, None)]
