"""Tests for how the jobs use Spark's Kafka connector."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import topic_files
from tests.compare import collect_sorted_rows
from tests.made_up import at, make_header_payment, make_line_payment, make_sale
from tillstream import Settings
from tillstream.plans.paid_feed import route_by_key_hash
from tillstream.sinks.kafka import writer_options
from tillstream.sources import kafka
from tillstream.sources.tables import (
    CHANGE_FEEDS,
    FEEDS,
    HEADER_FEED,
    LINE_FEED,
    PAID_FEED,
)
from tillstream.streaming.hourly_sales import hourly_sales_stream
from tillstream.streaming.paid_lines import paid_lines_from_commits, paid_lines_stream
from tillstream.streaming.whole_orders import whole_orders_stream


@pytest.fixture
def broker(spark, tmp_path, monkeypatch) -> Path:
    """Return a directory of empty topic files that acts as a fake Kafka broker."""
    cloudpickle.register_pickle_by_value(topic_files)
    spark.dataSource.register(topic_files.TopicFiles)
    monkeypatch.setattr(kafka, "FORMAT", topic_files.TopicFiles.name())
    for topic in FEEDS:
        (tmp_path / topic).touch()
    return tmp_path


def publish_payment(broker: Path, order_id: str) -> None:
    for topic, payment in (
        (HEADER_FEED, make_header_payment(order_id, 0)),
        (LINE_FEED, make_line_payment(f"{order_id}_1", 0)),
    ):
        with (broker / topic).open("a") as file:
            print(json.dumps(payment), file=file)


def read_published_sub_order_ids(broker: Path) -> list[str]:
    return [
        json.loads(message)["sub_order_id"]
        for message in (broker / PAID_FEED).read_text().splitlines()
    ]


def test_main_jobs_are_chained_through_kafka_topic(spark, source, output, broker):
    settings = Settings(kafka_servers=str(broker))
    for count, order_id in enumerate("AB", start=1):
        publish_payment(broker, order_id)
        publish_payment(broker, "A")
        paid_lines_stream(spark, source.path, f"{output}/lines", settings)
        hourly_df = hourly_sales_stream(spark, source.path, f"{output}/hours", settings)
        assert collect_sorted_rows(hourly_df) == [
            ("2024030810", count, Decimal(30 * count), 2 * count)
        ]
    assert read_published_sub_order_ids(broker) == ["A_1", "B_1"]


def test_topics_are_read_from_committed_group_offsets(spark, source, output, broker):
    commit_fields = {
        "group_name": "order_join",
        "partition_no": 0,
        "next_offset": 1,
        "committed_at": at(0),
    }
    source.add(
        "consumer_commits",
        [
            {"commit_id": n, "topic": topic, **commit_fields}
            for n, topic in enumerate(CHANGE_FEEDS)
        ],
    )
    publish_payment(broker, "A")
    publish_payment(broker, "B")
    paid_lines_from_commits(
        spark, source.path, output, Settings(kafka_servers=str(broker))
    )
    assert read_published_sub_order_ids(broker) == ["B_1"]


def test_keyed_messages_are_published_with_key_and_partition(spark, source, broker):
    settings = Settings(kafka_servers=str(broker))
    source.sales((2, make_sale("hello_2", 0)), (1, make_sale("hello_1", 0)))
    publish_payment(broker, "hello")
    route_by_key_hash(spark, source.path, settings=settings)
    whole_orders_stream(spark, source.path, settings=settings)
    routed_messages, [order_message] = (
        [
            json.loads(line)
            for line in (broker / f"{topic}-{99162322 % 32}").read_text().splitlines()
        ]
        for topic in (settings.routed_topic, settings.order_topic)
    )
    assert [(key, json.loads(value)) for key, value in routed_messages] == [
        ("hello", make_sale(f"hello_{n}", 0)) for n in "12"
    ]
    assert (order_message[0], json.loads(order_message[1])["lines"]) == (
        "hello",
        [make_line_payment("hello_1", 0)["data"]],
    )


def test_reader_and_writer_options():
    settings = Settings(
        kafka_servers="broker:9092",
        line_topic="lines",
        kafka_partitions=("lines=3",),
        start="latest",
    )
    assert kafka.reader_options(LINE_FEED, settings) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "lines",
        "startingOffsets": "latest",
    }
    offsets_with_partition_count = kafka.reader_options(LINE_FEED, settings, {1: 42})[
        "startingOffsets"
    ]
    assert json.loads(offsets_with_partition_count) == {
        "lines": {"0": -1, "1": 42, "2": -1}
    }
    offsets_without_partition_count = kafka.reader_options(
        HEADER_FEED, settings, {1: 42}
    )["startingOffsets"]
    assert json.loads(offsets_without_partition_count) == {
        HEADER_FEED: {"0": -1, "1": 42}
    }
    assert writer_options("lines", settings)["kafka.max.request.size"] == "10485760"


def test_extra_options_are_passed_to_reader_and_writer():
    settings = Settings(
        kafka_servers="broker:9092", kafka_options=("kafka.client.id=team=sales",)
    )
    for options in (
        kafka.reader_options(LINE_FEED, settings),
        writer_options("lines", settings),
    ):
        assert options["kafka.client.id"] == "team=sales"


def test_kafka_rows_are_converted_to_feed_schema(spark):
    messages_df = spark.sql(
        "SELECT binary('k') AS key, binary('{}') AS value, 2 AS partition, 7L AS offset,"
        " timestamp_seconds(0) AS timestamp"
    )
    assert collect_sorted_rows(kafka.to_feed_records(messages_df)) == [
        (2 * 2**48 + 7, 2, 7, datetime(1970, 1, 1), "k", "{}")
    ]
