"""Tests for the physical plan properties that determine whether the jobs scale."""

import os
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted_rows, count_scanned_rows
from tests.made_up import opening
from tillstream.operators.lookups import MAX_BROADCAST_BYTES, CurrentLookups
from tillstream.operators.payments import parse_payments_with_malformed
from tillstream.operators.ranking import first_per, last_per, top_per
from tillstream.operators.window_join import window_join
from tillstream.plans.hourly_sales import hourly_sales_backfill, orders_to_hourly_sales
from tillstream.plans.offsets import feed_offset_gaps
from tillstream.session import configured
from tillstream.settings import DEFAULTS
from tillstream.sinks.output import Output
from tillstream.sources.lookups import pivot_dimensions, read_entries
from tillstream.sources.sales import MESSAGE_FIELDS, decode_sales
from tillstream.sources.tables import CHANGE_FEEDS, PAID_FEED, read_feed
from tillstream.streaming import lookups as live_lookups
from tillstream.streaming.changes import change_log_landing_stream
from tillstream.streaming.lookups import MAX_CACHED_BYTES_CONF, LiveLookups

# Lower the thresholds so that a few thousand rows are planned like gigabytes of data.
SCALED_DOWN_CONF = {
    MAX_BROADCAST_BYTES: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def sample(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield str(data_dir / "sf0.01")


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize(
    ("job", "feeds"),
    [(orders_to_hourly_sales, CHANGE_FEEDS), (hourly_sales_backfill, [PAID_FEED])],
)
def test_job_and_quarantine_share_one_scan_per_feed(
    spark, sample, written_plans, job, feeds
):
    result_df = job(spark, sample)
    assert re.findall(
        r"(\w+_feed)\.parquet", "".join([*written_plans, get_physical_plan(result_df)])
    ) == list(feeds)


def test_micro_batch_is_decoded_once_and_reread_from_splittable_files(
    spark, source, output, written_plans
):
    source.headers(opening("A", 0), "heartbeat")
    assert collect_sorted_rows(
        change_log_landing_stream(spark, source.path, output), "order_id"
    ) == [("A",)]
    assert not any("InMemoryTableScan" in plan for plan in written_plans)
    assert ["FileScan parquet" in plan for plan in written_plans] == [False, True, True]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/change_log_quarantine"), "payload"
    ) == [("heartbeat",)]


def test_decoding_codegen_stays_below_jit_method_size_limit(spark, sample):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            parse_payments_with_malformed(read_feed(spark, sample, *CHANGE_FEEDS)),
            decode_sales(read_feed(spark, sample, PAID_FEED), *MESSAGE_FIELDS).where(
                "reason IS NULL"
            ),
        ):
            stages = df._jdf.queryExecution().debug().codegenToSeq()
            assert (
                max(
                    stages.apply(n)._3().maxMethodCodeSize()
                    for n in range(stages.size())
                )
                < 8000
            )


def test_offset_reports_do_not_read_payloads(spark, sample):
    assert "payload" not in get_physical_plan(feed_offset_gaps(spark, sample))


def test_dimension_prefix_filter_is_pushed_down(spark, sample):
    assert "StringStartsWith(lookup_key,t_item_bc)" in get_physical_plan(
        pivot_dimensions(read_entries(spark, sample), "brand")
    )


def test_dimension_is_broadcast_only_below_size_threshold(spark, sample):
    lines_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 4 > 0, 0, id)) AS item_id"
    )

    def get_join_plan() -> str:
        return get_final_plan(
            CurrentLookups(read_entries(spark, sample)).attach(
                lines_df, brand="item_id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with configured(spark, SCALED_DOWN_CONF):
        assert "SortMergeJoin(skew=true)" in get_join_plan()


@pytest.mark.parametrize("options", [{}, {MAX_CACHED_BYTES_CONF: "0"}])
def test_stream_reloads_lookup_snapshot_only_when_files_change(
    spark, source, output, options
):
    lookups = LiveLookups(source.path, Output(spark, output), DEFAULTS)
    lines_df = spark.sql("VALUES '1', '2'").toDF("id")

    def collect_brands() -> list[tuple]:
        with configured(spark, options):
            return collect_sorted_rows(
                lookups.for_rows(lines_df, brand="id").attach(lines_df, brand="id")
            )

    source.lookups({"t_item_bc1": "a"})
    assert collect_brands() == [("1", "a"), ("2", None)]
    source.lookups({"t_item_bc2": "b"})
    assert collect_brands() == [("1", "a"), ("2", "b")]
    # Deliberately corrupt the file, initially preserving its size and mtime so the change is not detected.
    lookup_file = max(source.folder.glob("lookup_entries.parquet/*"))
    original_stat = lookup_file.stat()
    lookup_file.write_bytes(bytes(original_stat.st_size))
    os.utime(lookup_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert collect_brands() == [("1", "a"), ("2", "b")]
    lookup_file.touch()
    with pytest.raises(Exception, match="lookup_entries"):
        collect_brands()


def test_small_micro_batch_scans_few_pages_of_large_lookup_table(
    spark, source, output, monkeypatch
):
    source.lookups({f"t_detail_expand_order{n}": "1.50" for n in range(500_000)})
    lines_df = spark.sql("VALUES '77'").toDF("id")
    scanned_row_counts = []
    monkeypatch.setattr(
        live_lookups,
        "materialize",
        lambda df: scanned_row_counts.append(count_scanned_rows(df)) or df,
    )
    with configured(spark, {MAX_CACHED_BYTES_CONF: "0"}):
        lookups = LiveLookups(source.path, Output(spark, output), DEFAULTS).for_rows(
            lines_df, adjustment="id"
        )
    assert collect_sorted_rows(lookups.attach(lines_df, adjustment="id")) == [
        ("77", "1.50")
    ]
    assert 0 < sum(scanned_row_counts) <= 25_000


def test_batch_join_splits_skewed_order_partition(spark):
    payments_df = spark.range(30_000, numPartitions=8).select(
        "id", F.timestamp_seconds(F.lit(30)).alias("modified_at")
    )
    lines_df = payments_df.withColumn("order_id", F.expr("if(id % 4 > 0, 0, id)"))
    with configured(spark, SCALED_DOWN_CONF):
        assert "skew=true" in get_final_plan(
            window_join(lines_df, payments_df.withColumnRenamed("id", "order_id"))
        )


@pytest.mark.parametrize("pick", [first_per, last_per, partial(top_per, places=10)])
def test_ranking_applies_group_limit_before_shuffle(spark, pick):
    df = spark.range(100, numPartitions=4).selectExpr("id % 3 AS key", "id")
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(pick(df, ["key"], ["id"]))
    )
