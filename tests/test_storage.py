"""Tests for stored tables under failures, retries and concurrent writes. The malformed files are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from comptoir.models.catalog import Models
from comptoir.operators.frames import collect_as_literal
from comptoir.sources.fixed_width import (
    CLIENT_FILES,
    ORDER_FILES,
    get_latest_client_export_parts,
)
from comptoir.storage.incremental import append_new_rows, delete_and_insert, upsert
from comptoir.storage.schema import SchemaMismatch
from comptoir.storage.scratch import materialize, scratch_folder
from comptoir.storage.table import StoredTable
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    deliveries,
    extract,
    create_df,
    fail_before_publish,
)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "table"))


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_table_can_be_overwritten_from_its_own_rows(spark, reopen):
    reopen().replace(spark.range(3))
    original_df = reopen().read()
    assert reopen().replace(original_df.where("id > 0")) == 2
    assert ids(reopen()) == [1, 2]
    assert original_df.count() == 3


def test_failed_or_interrupted_load_preserves_existing_data(spark, reopen):
    reopen().replace(spark.range(2))
    with pytest.raises(Exception, match="lost the source"):
        reopen().replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('lost the source'), id) as id"
            )
        )
    with fail_before_publish("table"):
        reopen().append(spark.range(5))
    assert ids(reopen()) == [0, 1]

    reopen().append(spark.range(2, 3))
    assert ids(reopen()) == [0, 1, 2]
    assert len(reopen().superseded_folders()) == 2


def test_task_retry_does_not_duplicate_rows(spark, reopen):
    def fail_late_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    flaky_df = spark.range(0, 40_000, numPartitions=2).mapInArrow(
        fail_late_on_first_attempt, "id long"
    )
    assert reopen().replace(flaky_df) == 40_000
    assert ids(reopen()) == list(range(40_000))


def test_stale_writer_fails_without_modifying_table(spark, reopen):
    stale_writer = reopen()
    reopen().append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert ids(reopen()) == [0]


def test_write_conflict_is_detected_without_intermediate_versions(spark, reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    concurrent_writer.version = 7
    concurrent_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))


def test_table_opens_at_latest_version(spark, reopen):
    table = reopen()
    draft = table.write_draft(spark.range(1))
    for number in range(12):
        table.publish(draft, keep=[], bookmark={"number": number})
    assert (reopen().version, reopen().bookmark) == (12, {"number": 11})


@pytest.mark.parametrize(
    ("columns", "culprit"),
    [
        (["id", "label", "1 as note"], "note"),
        (["id"], "label"),
        (["int(id) as id", "label"], "id"),
        (["id", "label", "id"], "id"),
    ],
)
def test_schema_mismatch_is_rejected_before_writing(
    spark, reopen, tmp_path, columns, culprit
):
    df = spark.range(1).withColumn("label", lit("a"))
    reopen().append(df)
    files = set(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatch, match=f"column {culprit} "):
        reopen().append(df.selectExpr(*columns))
    assert set(tmp_path.rglob("*")) == files

    reopen().append(df.select("label", "id"))
    assert collect_multiset(reopen().read()) == {(0, "a"): 2}


def test_declared_fact_schema_is_enforced_on_first_load(spark, warehouse):
    with pytest.raises(SchemaMismatch):
        warehouse.publish("fact_sends", spark.range(1))
    assert not warehouse.table("fact_sends").exists


def test_delete_and_insert_rewrites_only_partitions_with_deleted_rows(spark, reopen):
    def load(*rows):
        delete_and_insert(
            reopen(),
            create_df(spark, rows, "id int, k string, month string"),
            "k",
            col("month"),
        )

    load(
        (1, "a", "jan"),
        (2, None, "jan"),
        (3, "", "feb"),
        (4, "b", "feb"),
        (5, "b", "feb"),
        (6, "c", "feb"),
    )
    january_parts = [part for part in reopen().parts if part.partition == "jan"]
    load((7, "b", "mar"), (8, "b", "mar"), (9, "", "mar"), (10, None, "mar"))

    assert ids(reopen()) == [1, 2, 6, 7, 8, 9, 10]
    assert set(january_parts) < set(reopen().parts)
    assert [Path(folder).name for folder in reopen().superseded_folders()] == [
        "part=feb"
    ]


def test_delete_and_insert_handles_existing_unpartitioned_table(spark, reopen):
    ddl = "id int, k string, month string"
    reopen().replace(create_df(spark, [(1, "a", "jan"), (2, "b", "feb")], ddl))
    delete_and_insert(
        reopen(), create_df(spark, [(3, "a", "mar")], ddl), "k", col("month")
    )
    assert ids(reopen()) == [2, 3]


def test_append_new_rows_uses_null_safe_equality(spark, reopen):
    def load(*rows):
        return append_new_rows(
            reopen(), create_df(spark, rows, "k int, at string"), ["k", "at"], "at"
        )

    assert load((1, "2026-01-05"), (None, "2026-01-05"), (1, None)) == 3
    assert load((1, "2026-01-05"), (None, "2026-01-05"), (None, "2026-02-05")) == 1
    assert load((None, "2026-02-05")) == load((1, None)) == load() == 0


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_buckets(
    spark, reopen
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    expected, rewrite_counts = Counter(), []
    for batch_size in (200, 1, 0, 300, 1):
        parts_before = set(reopen().parts)
        upsert(
            reopen(),
            spark.range(batch_size).withColumn("total", lit(1)),
            "id",
            sum_by_id,
            buckets=5,
        )
        expected.update(range(batch_size))
        assert collect_by_key(reopen().read(), "id", "total") == expected
        rewrite_counts.append(len(set(reopen().parts) - parts_before))
    assert rewrite_counts == [5, 1, 0, 5, 1]


def test_purge_deletes_only_superseded_folders_from_current_run(
    spark, reopen, monkeypatch
):
    reopen().replace(spark.range(1))
    # Simulate a new run from this point on.
    monkeypatch.setattr("comptoir.storage.table._written_here", set())
    reopen().replace(spark.range(2), partition=expr("string(id)"))
    reopen().replace(spark.range(3))
    previous_run_folder, *current_run_folders = reopen().superseded_folders()

    assert reopen().purge_superseded() == [previous_run_folder]
    assert (
        Path(previous_run_folder).exists()
        and current_run_folders
        and not any(Path(folder).exists() for folder in current_run_folders)
    )
    assert ids(reopen()) == [0, 1, 2]


def make_order_file(number, lines=1, width=65):
    return f"CMDES_AS400_{number}.txt", (str(number) * width + "\n") * lines


def test_files_are_loaded_exactly_once_across_failures_and_redeliveries(spark, zone):
    def load(files):
        return zone.landing("ventes_commandes").append_files(files, ORDER_FILES)

    first_batch = deliveries(
        spark,
        make_order_file(1, lines=2),
        make_order_file(2, width=9),
        make_order_file(3, lines=0),
        start=datetime(2026, 2, 1),
    )
    with fail_before_publish("ventes_commandes"):
        load(first_batch)
    assert load(first_batch) == 2
    assert load(first_batch) == 0

    backdated = deliveries(spark, make_order_file(4, lines=3))
    redelivered = deliveries(
        spark,
        make_order_file(1),
        make_order_file(2),
        make_order_file(3),
        make_order_file(4),
        start=datetime(2026, 3, 1),
    )
    assert load(first_batch.union(backdated).union(redelivered)) == 3

    status_by_row_id = collect_by_key(zone.read("ventes_commandes"), "row_id", "stcmd")
    assert [status_by_row_id[row_id] for row_id in sorted(status_by_row_id)] == [
        "111111"
    ] * 2 + ["444444"] * 3
    assert collect_by_key(zone.refused_files(), "source_file", "refusal") == {
        "CMDES_AS400_2.txt": "line 1 is 9 characters wide, not 65"
    }


def test_source_files_of_imported_rows_are_not_reloaded(spark, zone):
    landed_df = extract(
        spark, "ventes_commandes", {"row_id": 70, "source_file": "CMDES_AS400_1.txt"}
    )
    assert [zone.landing("ventes_commandes").adopt(landed_df) for _ in range(2)] == [
        1,
        0,
    ]
    files = deliveries(spark, make_order_file(1), make_order_file(2))
    assert zone.landing("ventes_commandes").append_files(files, ORDER_FILES) == 1
    row_ids = collect_by_key(zone.read("ventes_commandes"), "source_file", "row_id")
    assert row_ids["CMDES_AS400_2.txt"] > row_ids["CMDES_AS400_1.txt"] == 70


@pytest.mark.parametrize(
    "latest", [["c" * 63, "damaged"], [""]], ids=["refused", "empty"]
)
def test_rejected_or_empty_client_export_preserves_existing_clients(
    spark, zone, latest
):
    def load(*files):
        return zone.landing("ventes_clients").replace_by_files(
            get_latest_client_export_parts(deliveries(spark, *files)), CLIENT_FILES
        )

    initial_files = [
        ("CLIENTS_AS400_202602_1.txt", "a" * 63),
        ("CLIENTS_AS400_202602_2.txt", "b" * 63),
        ("CLIENTS_AS400_202601_9.txt", "?"),
    ]
    assert load(*initial_files) == 2
    assert (
        load(
            *initial_files,
            *(
                (f"CLIENTS_AS400_202603_{part_no}.txt", content)
                for part_no, content in enumerate(latest)
            ),
        )
        == 0
    )
    assert collect_multiset(zone.read("ventes_clients"), "clicp") == {
        ("aaaaa",): 1,
        ("bbbbb",): 1,
    }


def test_client_row_ids_follow_part_and_line_order(spark, zone):
    export_parts = [
        (
            f"CLIENTS_AS400_202602_{part_no}.txt",
            f"{part_no * 10:063}\n{part_no * 10 + 1:063}",
        )
        for part_no in (10, 2, 1)
    ]
    zone.landing("ventes_clients").replace_by_files(
        deliveries(spark, *export_parts), CLIENT_FILES
    )
    sorted_rows = zone.read("ventes_clients").orderBy("row_id").collect()
    assert [int(row.clicp) for row in sorted_rows] == [10, 11, 20, 21, 100, 101]


def test_parts_with_different_arrival_times_form_one_export(spark, zone):
    export_parts = [
        (f"CLIENTS_AS400_202602_{part_no}.txt", str(part_no) * 63) for part_no in (1, 2)
    ]
    zone.landing("ventes_clients").replace_by_files(
        deliveries(spark, *export_parts), CLIENT_FILES
    )
    assert Models(zone).clients.count() == 2


def test_raw_tables_store_strings_and_restore_types_on_read(spark, zone):
    dst_gap_time = datetime(2026, 3, 29, 2, 30, 0, 5)
    movements = extract(
        spark, "stock_mouvements", {"mvtid": 2**62, "date_mvt": dst_gap_time}
    )
    movements = movements.withColumn("source_file", lit("db"))
    assert zone.replace("stock_mouvements", movements) == 1
    assert zone.replace("stock_mouvements", movements.limit(0)) == 0
    columns = "mvtid", "date_mvt", "quantite"
    assert collect_multiset(zone.table("stock_mouvements").read(), *columns) == {
        (str(2**62), "2026-03-29 02:30:00.000005", None): 1
    }
    assert collect_multiset(zone.read("stock_mouvements"), *columns) == {
        (2**62, dst_gap_time, None): 1
    }


@pytest.mark.parametrize(
    "value",
    [
        "4611686018427387905L",
        "timestamp_ntz '2026-03-29 02:30:00.000001'",
        "timestamp '2026-10-25 01:30:00Z'",
    ],
)
def test_collect_as_literal_preserves_exact_value(spark, value):
    df = spark.sql(f"select {value} as value")
    assert df.where(col("value") == collect_as_literal(df, F.max("value"))).count() == 1
    assert collect_as_literal(df.limit(0), F.max("value")) is None


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "anything")
