"""Builders for small input tables. All orders, people and payloads are synthetic test data."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.sources.tables import HEADER_FEED, LINE_FEED, PAID_FEED, SCHEMAS

# Aligned to the hour, with an even Unix timestamp.
START = datetime(2024, 3, 8, 10)
HOUR = 3600
DAY = 24 * HOUR

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
}


def at(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def timestamp_string_at(offset_seconds: float) -> str:
    return at(offset_seconds).strftime("%Y-%m-%d %H:%M:%S")


def make_change(
    tp: str, offset_seconds: float, updata: dict | None = None, **data
) -> dict:
    envelope = {
        "tp": tp,
        "es": "1",
        "data": {"modify_time": timestamp_string_at(offset_seconds), **data},
    }
    return envelope if updata is None else envelope | {"updata": updata}


def opening(order: str, offset_seconds: float, **data) -> dict:
    return make_change(
        "INSERT",
        offset_seconds,
        **{"order_id": order, "pay_time": "", "shop_id": "9", **data},
    )


def make_header_payment(order: str, offset_seconds: float, **data) -> dict:
    return make_change(
        "UPDATE",
        offset_seconds,
        {"pay_time": ""},
        **{"order_id": order, "pay_time": timestamp_string_at(offset_seconds), **data},
    )


def make_line_payment(sub_order: str, offset_seconds: float, **data) -> dict:
    """Build a payment CDC event for an order line. The order ID is the line ID's prefix (``A`` for ``A_1``)."""
    defaults = {
        "order_id": sub_order.partition("_")[0],
        "sub_order_id": sub_order,
        "sub_order_status": "4",
        "original_sub_order_id": "",
        "item_id": "11",
        "barcode": "B11",
        "buy_count": "2",
        "total_price": "30.00",
        "minus_value": "2.50",
        "bus_type": "0",
    }
    return make_change(
        "UPDATE", offset_seconds, {"sub_order_status": "1"}, **(defaults | data)
    )


def make_line_status_change(sub_order: str, offset_seconds: float, status: str) -> dict:
    return make_line_payment(sub_order, offset_seconds, sub_order_status=status)


def make_sale(sub_order: str, offset_seconds: float, **fields) -> dict:
    return {
        "order_id": sub_order.partition("_")[0],
        "sub_order_id": sub_order,
        "pay_time": timestamp_string_at(offset_seconds),
        "item_id": "11",
        "total_price": "10.00",
        "buy_count": "1",
        "bus_type": "0",
        "cid1": "91",
        **fields,
    }


def make_command(
    offset_seconds: float,
    op: str,
    key: str | None = "k",
    member=None,
    text=None,
    amount=None,
    ttl=None,
) -> dict:
    return {
        "issued_at": at(offset_seconds),
        "store_key": key,
        "op": op,
        "member_key": member,
        "text_value": text,
        "amount": None if amount is None else Decimal(str(amount)),
        "ttl_seconds": ttl,
    }


class Source:
    """A test source directory. Each append writes a new Parquet file to simulate incoming streaming data."""

    def __init__(self, root_dir: Path):
        self.folder = root_dir
        self.path = str(root_dir)
        self._ids = {table: count(1) for table in SCHEMAS}
        self._files = count()
        for table in SCHEMAS:
            self.add(table, [])

    def __str__(self) -> str:
        return self.path

    def add(self, table: str, rows: list[dict]) -> None:
        columns = [column.split() for column in SCHEMAS[table].split(", ")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
        )
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(
            table_dir / f"{next(self._files):04d}.parquet"
        )

    def feed(self, topic: str, *messages) -> None:
        """Append payloads or ``(arrival_seconds, payload)`` pairs to a topic. Dicts are serialized as compact JSON."""
        rows = []
        for message in messages:
            record_id = next(self._ids[topic])
            arrival_seconds, payload = (
                message if isinstance(message, tuple) else (record_id, message)
            )
            if isinstance(payload, dict):
                payload = json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
            rows.append(
                {
                    "record_id": record_id,
                    "partition_no": 0,
                    "offset_no": record_id,
                    "arrived_at": at(arrival_seconds),
                    "payload": payload,
                }
            )
        self.add(topic, rows)

    def headers(self, *messages) -> None:
        self.feed(HEADER_FEED, *messages)

    def lines(self, *messages) -> None:
        self.feed(LINE_FEED, *messages)

    def sales(self, *messages) -> None:
        self.feed(PAID_FEED, *messages)

    def lookups(self, entries: dict[str, str | None]) -> None:
        self.add(
            "lookup_entries",
            [
                {"lookup_key": key, "lookup_value": value}
                for key, value in entries.items()
            ],
        )

    def commands(self, *commands: dict) -> None:
        self.add(
            "store_commands",
            [{"seq": next(self._ids["store_commands"]), **row} for row in commands],
        )
