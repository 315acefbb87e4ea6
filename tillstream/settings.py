"""Job settings: the business rules and deployment options that differ between installations."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any


def _setting(default: Any, description: str) -> Any:
    return field(default=default, metadata={"description": description})


@dataclass(frozen=True)
class Settings:
    """Job configuration. Every setting has a default, and each job reads only the settings it needs."""

    window_seconds: int = _setting(
        5, "length of the windows in which a header and a line must meet"
    )
    slide_seconds: int = _setting(2, "distance between the starts of those windows")
    lateness_seconds: int = _setting(
        1800, "how far behind the newest event a record may arrive"
    )
    memory_seconds: int = _setting(
        72 * 3600, "how long a published sub-order is remembered"
    )
    payment_timeout_seconds: int = _setting(
        1800, "how long a new order may stay unpaid"
    )
    open_status: str = _setting(
        "1", "the sub_order_status of a line that awaits payment"
    )
    paid_status: str = _setting("4", "the sub_order_status of a paid line")
    refunded_status: str = _setting("7", "the sub_order_status of a refunded line")
    business_types: tuple[str, ...] = _setting(
        ("0", "1"), "the bus_type values that count as sales"
    )
    excluded_categories: tuple[str, ...] = _setting(
        ("293",), "the cid1 values that do not count as sales"
    )
    lookup_table: str = _setting(
        "",
        "a table kept by a lookup merge job, to use instead of the bulk-loaded lookups",
    )

    start: str = _setting(
        "earliest", "where a new stream starts: earliest, latest or group:NAME"
    )
    commit_group: str = _setting(
        "", "a reader group under which the stream commits the offsets it has read"
    )
    commit_log: str = _setting(
        "", "a folder of commits to use and add to, instead of the source's table"
    )
    trigger_seconds: int = _setting(
        0, "seconds between deliveries; 0 reads what is available and stops"
    )
    stages: tuple[str, ...] = _setting(
        (), "run only these stages of a streaming job, instead of all"
    )
    feed_folder: str = _setting(
        "", "the folder to stream from, if it is not the source folder"
    )
    files_per_delivery: int = _setting(
        0, "most files of a feed in one delivery; 0 for no limit"
    )
    join_salts: int = _setting(
        4, "tasks that share one order's burst of lines in a streaming join"
    )

    kafka_servers: str = _setting(
        "", "brokers to stream from and publish to, instead of folders"
    )
    kafka_partitions: tuple[str, ...] = _setting(
        (), "each topic's partitions as TOPIC=NUMBER, for a group's start"
    )
    records_per_delivery: int = _setting(
        0, "most records of a topic in one delivery; 0 for no limit"
    )
    header_topic: str = _setting(
        "order_header_feed", "the Kafka topic of order changes"
    )
    line_topic: str = _setting(
        "order_line_feed", "the Kafka topic of order-line changes"
    )
    paid_topic: str = _setting("paid_line_feed", "the Kafka topic of paid lines")
    routed_topic: str = _setting(
        "routed_paid_lines", "the Kafka topic of paid lines routed by order"
    )
    order_topic: str = _setting("whole_orders", "the Kafka topic of whole orders")
    kafka_options: tuple[str, ...] = _setting(
        (), "further options of Spark's Kafka connector, each as NAME=VALUE"
    )
    jdbc_url: str = _setting(
        "", "a database to hold the hourly sales, instead of a folder"
    )
    jdbc_table: str = _setting(
        "hourly_sales", "the hourly sales table in that database"
    )
    jdbc_options: tuple[str, ...] = _setting(
        (), "connection properties, such as user and password, as NAME=VALUE"
    )

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, int) and value < 0:
                raise ValueError(f"{name} must not be negative")
            if isinstance(value, tuple) and not all(
                isinstance(item, str) for item in value
            ):
                raise ValueError(f"the values of {name} must be quoted")
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError(
                "slide_seconds must be positive and at most window_seconds"
            )
        if self.start not in ("earliest", "latest") and not self.start.startswith(
            "group:"
        ):
            raise ValueError(
                f"start must be earliest, latest or group:NAME, not {self.start!r}"
            )
        if self.join_salts < 1:
            raise ValueError("join_salts must be at least 1")
        if not all(
            "=" in option
            for option in (
                *self.kafka_partitions,
                *self.kafka_options,
                *self.jdbc_options,
            )
        ):
            raise ValueError(
                "kafka_partitions, kafka_options and jdbc_options must be written as NAME=VALUE"
            )

    @classmethod
    def load(cls, path: str | None = None, **overrides: Any) -> Settings:
        """Load settings from an optional TOML file, with ``overrides`` taking precedence."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        values = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in (values | overrides).items()
        }
        expected_types = {
            setting.name: type(setting.default) for setting in fields(cls)
        }
        for name, value in values.items():
            if name not in expected_types:
                raise ValueError(f"unknown setting {name!r}")
            if not isinstance(value, expected_types[name]):
                raise ValueError(
                    f"{name} must be of type {expected_types[name].__name__}, not {value!r}"
                )
        return cls(**values)


DEFAULTS = Settings()


def parse_key_value_options(options: tuple[str, ...]) -> dict[str, str]:
    """Parse ``NAME=VALUE`` options into a dictionary."""
    return dict(option.split("=", 1) for option in options)
