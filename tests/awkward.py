"""Random edge-case input, skewed toward a few keys and timestamps, with many ties, nulls and malformed values.

All data, including the corrupted payloads, is synthetic.
"""

import json
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.made_up import HOUR, Source, at, make_command, timestamp_string_at
from tillstream.sources.commands import ARGUMENTS
from tillstream.sources.lookups import KEY_PREFIXES
from tillstream.sources.tables import FEEDS, HEADER_FEED, LINE_FEED, PAID_FEED

_ORDER_IDS = ["A"] * 8 + ["a", "A ", "订单", "😀1", "7", *"BCDEFGHIJKLM"]
_ITEM_IDS = ["1", "1", "1", "2", "3", "4", "5", "10", "é", 6, "", None]
_BARCODES = ["b1", "b1", "b2", "1", "", None, *[f"c{index}" for index in range(150)]]
_AMOUNTS = [
    "10.00",
    "10.0",
    29.9,
    3,
    "1.005",
    "-1.005",
    "1e2",
    "25E-1",
    "0",
    "-7.5",
] * 3
_AMOUNTS += ["", None, "1,5", "+1", ".5", "1.", "1e15", "1\n", "NaN", True]
_COUNTS = ["1", "2", 3, "-1", "007", "999999999"] * 4 + [
    "",
    None,
    "1234567890",
    "1.0",
    " 1",
    "２",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    None,
    "2024-03-08",
    "2024-02-30 10:00:00",
    "0000-01-01 00:00:00",
    "2024-03-08 24:00:00",
    "2024-03-08T10:00:00",
    "2024-03-08 10:00:60",
    "1969-12-31 23:59:57",
    "1969-12-31 23:59:59",
    "0001-01-02 00:00:01",
    "1582-10-10 00:00:00",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "5",
    "heartbeat",
    "{}",
    '[{"tp":"INSERT"}]',
    "{'tp':'INSERT'}",
]
_TEXTS = ["x", "x", "y", "-1", "", None, "浙江", 'q"\\\n']


def _random_offset_seconds(rng: Random) -> int:
    """Return a time offset within one of several short bursts, spaced to exercise the jobs' time limits."""
    return rng.choice(
        [0, 0, 55, 1800, 3595, 10 * HOUR + 1795, 72 * HOUR, 100 * HOUR, 144 * HOUR]
    ) + rng.randrange(12)


def _random_timestamp_string(rng: Random) -> str | None:
    return (
        rng.choice(_EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.1
        else timestamp_string_at(_random_offset_seconds(rng))
        + rng.choice(["", "", ".975"])
    )


def _drop_random_fields(rng: Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() > 0.02}


def _random_text_fields(rng: Random, *names: str) -> dict:
    return {name: rng.choice(_TEXTS) for name in names}


def _random_line_fields(rng: Random) -> dict:
    order_id = rng.choice(_ORDER_IDS)
    return {
        "order_id": rng.choice([order_id] * 30 + ["B", "", None]),
        "sub_order_id": rng.choice(
            [f"{order_id}_{rng.randrange(6)}"] * 30 + ["", None]
        ),
        "item_id": rng.choice(_ITEM_IDS),
        "barcode": rng.choice(_BARCODES[: rng.choice([6, 156, 156, 156])]),
        "buy_count": rng.choice(_COUNTS),
        "total_price": rng.choice(_AMOUNTS),
        "bus_type": rng.choice(["0", "0", "1", "1", 0, "2", " 0", None]),
    }


def _random_envelope(rng: Random, data: dict, old_values: dict) -> dict:
    return _drop_random_fields(
        rng,
        {
            "tp": rng.choice(
                ["UPDATE"] * 20 + ["INSERT"] * 8 + ["DELETE"] * 3 + ["update", None]
            ),
            "es": rng.choice(["1", 2, None]),
            "updata": rng.choice([old_values] * 12 + [{}, None, "text", [1]]),
            "data": rng.choice(
                [
                    _drop_random_fields(
                        rng, data | {"modify_time": _random_timestamp_string(rng)}
                    )
                ]
                * 40
                + [None, "", [data]]
            ),
        },
    )


def _random_header_change(rng: Random) -> dict:
    data = {
        "order_id": rng.choice(
            [*_ORDER_IDS, 7, "", None, *[f"once{rng.randrange(40)}"] * 8]
        ),
        "pay_time": rng.choice(
            ["", _random_timestamp_string(rng), _random_timestamp_string(rng)]
        ),
        **_random_text_fields(
            rng,
            "consumer_id",
            "shop_id",
            "order_type",
            "channel_id",
            "buyer_province",
            "buyer_city",
        ),
    }
    return _random_envelope(
        rng,
        data,
        {
            "pay_time": rng.choice(["", "", "", None, "then"]),
            **_random_text_fields(rng, "shop_id"),
        },
    )


def _random_line_change(rng: Random) -> dict:
    data = _random_line_fields(rng) | {
        "sub_order_status": rng.choice(
            ["4"] * 8 + [4, "1", "5", "7", "7", "deleted", "", None]
        ),
        "original_sub_order_id": rng.choice(
            ["", "", None, f"{rng.choice(_ORDER_IDS)}_{rng.randrange(7)}"]
        ),
        "minus_value": rng.choice(_AMOUNTS),
        **_random_text_fields(rng, "store_code", "shop_type"),
    }
    return _random_envelope(
        rng, data, {"sub_order_status": rng.choice(["1", "4", "4", None])}
    )


def _random_sale(rng: Random) -> dict:
    return _drop_random_fields(
        rng,
        _random_line_fields(rng)
        | {
            "pay_time": _random_timestamp_string(rng),
            "deal_price": rng.choice([*_AMOUNTS, "29.799999999999997"]),
            "cid1": rng.choice(["91", "91", "91", "-1", "2930", "293", 293, None]),
            rng.choice(["gift", "Order_Id", "$", "a.b"]): rng.choice(
                [{"bus_type": "0"}, {"cid1": "293"}, [], "$", False]
            ),
            **_random_text_fields(
                rng,
                "consumer_id",
                "shop_id",
                "buyer_province",
                "buyer_city",
                "buyer",
                "brand_id",
            ),
            **_random_text_fields(
                rng,
                "dept_id",
                "deptId",
                "dept_name",
                "deptName",
                "buyer_group_name",
                "buyerGroupName",
            ),
        },
    )


def _generate_feed_records(rng: Random, make_payload, num_records: int) -> list[dict]:
    payloads: list[str | None] = []
    for _ in range(num_records):
        json_options = rng.choice(
            [{"separators": (",", ":"), "ensure_ascii": False}] * 5 + [{}]
        )
        text = json.dumps(make_payload(rng), **json_options)
        malformed = [
            rng.choice(_MALFORMED_PAYLOADS),
            text[: rng.randrange(len(text))],
            text + rng.choice(["}", " x", text]),
        ]
        payloads.append(
            rng.choice([text] * 40 + [f" {text}\n", *malformed, *payloads[-3:]])
        )
    record_ids = rng.sample(range(num_records), num_records)
    return [
        {
            "record_id": record_id,
            "partition_no": rng.choice([0, 0, 1, 2]),
            "offset_no": offset,
            "arrived_at": at(_random_offset_seconds(rng) + rng.choice([0, 0, 0.5, 60])),
            "msg_key": rng.choice(["hot", "hot", None, str(offset)]),
            "payload": payload,
        }
        for offset, (record_id, payload) in enumerate(zip(record_ids, payloads))
    ]


def store_commands(
    rng: Random, num_commands: int, ops=(*ARGUMENTS, "ping")
) -> list[dict]:
    """Generate commands for both mixed-type and single-type keys, with some duplicate rows."""
    ops_by_key = {
        "any": ops,
        "Any": ops,
        "": ops,
        None: ops,
        "lock": ["setnx"] * 8 + ["setxx", "get"],
        "count": ["incr"] * 12 + ["del", "get", "set"],
        "cart": ["hset", "hget", "hdel", "hincr"],
        "rank": ["zincr", "zincr", "zadd"],
        **{f"fans{index}": ["sadd", "sadd", "srem", "srem"] for index in range(4)},
    }
    rows = []
    for seq in rng.sample(range(num_commands), num_commands):
        key = rng.choice([*ops_by_key, "any", "any"])
        members = (
            [f"m{index}" for index in range(14)]
            if key == "rank"
            else ["a", "a", "a", "A", "", None]
        )
        row = make_command(
            rng.randrange(num_commands // 2),
            rng.choice(ops_by_key[key]),
            key,
            member=rng.choice(members),
            text=rng.choice(["v", "w", "12", "", None]),
            amount=rng.choice([1, 10, 100, -2.5, 0, 45, None]),
            ttl=rng.choice([None, None, None, 0, -1, 5, 10, 30, 10**6]),
        )
        rows += [{"seq": seq, **row}] * rng.choice([1] * 9 + [2])
    return rows


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    lookup_specs = {
        "adjustment": (
            [f"A_{index}" for index in range(6)],
            ["1.50", "2e0", "junk", "", None],
        ),
        "buyer": (_BARCODES[1:5], ["x", "y", "z", "", None]),
        "department": (
            ["x", "y", "-1"],
            ["23_Food_Snacks", "23_Food", "_a__b", "1_2_3_4", "", None],
        ),
        "category": (["1", "2", "3", "é", ""], ["91", "91", "293", "", None]),
        "brand": (["1", "2", "6"], ["b", "c", ""]),
        "item_name": (["1", "2", "10"], ["Red Tea", "", None]),
    }
    values_by_key = {
        KEY_PREFIXES[name] + id_: choices
        for name, (ids, choices) in lookup_specs.items()
        for id_ in ids
    }
    values_by_key |= {"T_ITEM_NEW1": ["x"], "t-item-new1": ["x"]}
    entries = [
        {"lookup_key": key, "lookup_value": rng.choice(values_by_key[key])}
        for key in values_by_key
        if rng.random() < 0.9
    ]
    lookup_changes = [
        {
            "change_id": change_id,
            "changed_at": at(_random_offset_seconds(rng)),
            "lookup_key": key,
            "op": rng.choice(["set"] * 6 + ["del", "del", "SET"]),
            "lookup_value": rng.choice(values_by_key[key]),
        }
        for change_id, key in enumerate(
            rng.choices([*values_by_key, *["t_item_new1"] * 12], k=150)
        )
    ]
    commits = [
        {
            "commit_id": commit_id,
            "committed_at": at(_random_offset_seconds(rng) - 2),
            "group_name": rng.choice(["order_join"] * 8 + ["audit"]),
            "topic": rng.choice([*FEEDS, "retired"]),
            "partition_no": rng.choice([0, 0, 1, 9]),
            "next_offset": rng.randrange(-5, 150),
        }
        for commit_id in range(80)
    ]
    stored_totals = [
        {
            "pay_hour": "2024030810",
            "total_order_num": 900,
            "total_sale": Decimal("1.00"),
            "item_buy_num": 9,
        },
        {"pay_hour": "2024030811"},
        {
            "pay_hour": "2024010100",
            "total_sale": Decimal("5.00"),
            "create_time": "2024-01-01 01:00:00",
        },
    ]
    return {
        HEADER_FEED: _generate_feed_records(rng, _random_header_change, 400),
        LINE_FEED: _generate_feed_records(rng, _random_line_change, 700),
        PAID_FEED: _generate_feed_records(rng, _random_sale, 500),
        "lookup_entries": entries + entries[::3],
        "lookup_changes": lookup_changes + lookup_changes[::7],
        "consumer_commits": commits,
        "store_commands": store_commands(rng, 900),
        "stored_hour_totals": stored_totals,
    }


def build_edge_case_source(folder: Path, seed: int) -> Source:
    source = Source(folder)
    for table, rows in generate_tables(seed).items():
        source.add(table, rows)
    return source
