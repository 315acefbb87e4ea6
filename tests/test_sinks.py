import os
from contextlib import closing
from decimal import Decimal
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, count_scanned_rows
from tests.made_up import make_sale
from tillstream import Settings, read_table, superseded_folders
from tillstream.plans.hourly_sales import hourly_sales_backfill
from tillstream.sinks import table as table_module
from tillstream.sinks.jdbc import upsert_statement
from tillstream.sinks.output import Output
from tillstream.storage import materialize, create_scratch_folder, scratch_scope
from tillstream.streaming.hourly_sales import hourly_sales_stream

KEY_VALUE_SCHEMA = "k int, v int"


@pytest.fixture
def out(spark, output):
    return Output(spark, output)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql("VALUES " + ", ".join(map(str, rows))).toDF("k", "v")


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, out, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AT", 2)
    rng, expected = Random(0), {}
    table = out.table("t", KEY_VALUE_SCHEMA, ["k"])
    for value in range(22):
        upserted_keys, deleted_keys = rng.sample(range(12), 2), rng.sample(range(12), 2)
        table.upsert(
            pairs(*[(k, value) for k in upserted_keys]),
            delete=pairs(*[(k, 0) for k in deleted_keys]),
        )
        expected = {
            k: v for k, v in expected.items() if k not in deleted_keys
        } | dict.fromkeys(upserted_keys, value)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(read_table(spark, table.folder.path))) == expected
    assert len(table.folder.names()) <= 6


def test_key_lookup_prunes_buckets_and_pages(spark, out):
    table = out.table("t", "k string, v long", ["k"])
    table.replace(spark.range(400_000).selectExpr("string(id) AS k", "id AS v"))
    matched_df = table.read(matching=spark.sql("VALUES '7', '7', NULL").toDF("k"))
    assert collect_sorted_rows(matched_df) == [("7", 7)]
    assert count_scanned_rows(matched_df) <= 25_000


def test_small_upserts_do_not_compact_the_whole_table_or_much_larger_parts(
    spark, out, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AT", 3)
    table = out.table("t", "k long, v long", ["k"])
    table.replace(spark.range(40_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id * 40, batch_id * 40 + 40).selectExpr(
                "id AS k", "0L AS v"
            ),
            batch_id,
        )
        assert (
            spark.read.parquet((table.folder / table.folder.names()[-1]).path).count()
            < 40 * (batch_id + 1) + 1
        )
    assert len(table.read().inputFiles()) <= 4 * 4
    assert (table.read().count(), table.read().where("v = 0").count()) == (40_000, 200)


def test_failed_write_leaves_table_unchanged(out, pairs):
    table = out.table("t", KEY_VALUE_SCHEMA, ["k"])
    table.replace(pairs((1, 1)))
    folders_before = table.folder.names()
    with pytest.raises(Exception, match="broken"):
        table.upsert(table.read().withColumn("v", F.raise_error("broken").cast("int")))
    assert table.folder.names() == folders_before
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_replayed_batch_reads_previous_snapshot_and_writes_nothing(out, pairs):
    table = out.table("t", KEY_VALUE_SCHEMA, ["k"])
    log = out.log("log", KEY_VALUE_SCHEMA)
    table.upsert(pairs((1, 1)), 0)
    for _ in range(2):
        table.upsert(table.read(before=1).withColumn("v", F.col("v") + 1), 1)
        log.append(table.read(), 1)
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(log.read()) == [(1, 2)]
    )


def test_batch_that_compacted_a_bucket_can_be_replayed(out, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT", 2)
    running_table = out.table("t", KEY_VALUE_SCHEMA, ["k"])
    restarted_table = out.table("t", KEY_VALUE_SCHEMA, ["k"])
    running_table.upsert(pairs((1, 0)), 0)
    for batch_id in range(1, 9):
        for table in (running_table, restarted_table):
            assert collect_sorted_rows(table.read(before=batch_id)) == [
                (1, batch_id - 1)
            ]
            table.upsert(
                table.read(before=batch_id).withColumn("v", F.col("v") + 1), batch_id
            )
    assert collect_sorted_rows(running_table.read()) == [(1, 8)]


def test_compaction_drops_keys_that_fail_the_retention_filter(out, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT", 3)
    table = out.table("t", KEY_VALUE_SCHEMA, ["k"], small=True)
    for k in range(4):
        table.upsert(pairs((k, 0), (k + 10, 0)), keep=F.col("k") >= 4 * k)
    assert collect_sorted_rows(table.read(), "k") == [(12,), (13,)]


def test_replacing_a_table_preserves_files_from_earlier_runs(spark, output, pairs):
    for value in range(4):
        saved_df = Output(spark, output).save("t", pairs((1, value)))
    assert collect_sorted_rows(saved_df) == [(1, 3)]
    assert len(os.listdir(f"{output}/t")) == 4
    assert superseded_folders(spark, f"{output}/t") == [
        f"{output}/t/write-0000000{n}" for n in (2, 1)
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "x").path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_its_files_on_exit(spark):
    with scratch_scope(spark):
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert os.path.exists(file.removeprefix("file:"))
    assert not os.path.exists(file.removeprefix("file:"))


def test_hourly_sales_are_upserted_into_a_database(spark, source, output):
    # Derby ships with Spark and runs in-process, so it needs no server or port.
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().executeUpdate(
            "CREATE TABLE etl.hourly_sales (pay_hour VARCHAR(10) PRIMARY KEY, total_order_num BIGINT,"
            " total_sale DECIMAL(28, 2), item_buy_num BIGINT, create_time VARCHAR(19))"
        )
    # This is a dummy user for the test. Derby uses the user name as the default schema.
    settings = Settings(jdbc_url=url, jdbc_options=("user=etl",))
    source.sales(make_sale("A_1", 0))
    assert collect_sorted_rows(
        hourly_sales_stream(spark, source.path, output, settings)
    ) == [("2024030810", 1, Decimal(10), 1)]
    source.sales(make_sale("B_1", 0), make_sale("C_1", 3600))
    assert collect_sorted_rows(
        hourly_sales_backfill(spark, source.path, output, settings)
    ) == [
        ("2024030810", 2, Decimal(20), 2, "updated", Decimal(10)),
        ("2024030811", 1, Decimal(10), 1, "inserted", None),
    ]


def test_mysql_upsert_uses_on_duplicate_key_update():
    assert upsert_statement(
        "jdbc:mysql://host/db", "t", "stage", ["k", "v"], ["k"]
    ) == (
        "INSERT INTO t (k, v) SELECT k, v FROM stage s ON DUPLICATE KEY UPDATE v = s.v"
    )
