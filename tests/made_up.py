"""Test data helpers. All data is synthetic, including the deliberately corrupted text.

Times are given in seconds after `START`.
"""

from __future__ import annotations

import json
import random
from codecs import BOM_UTF8
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicksieve.schemas import SCHEMAS

START = datetime(2024, 2, 29, 23, 0, tzinfo=UTC)
MIDNIGHT_OFFSET_SECONDS = 3600

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or a standard table name."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, converting timestamps to seconds after `START`."""

    def normalize_value(value: object) -> object:
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = df.select(*columns or df.columns).toArrow()
    rows = (tuple(map(normalize_value, row.values())) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all standard tables to `folder` as Parquet; those not in `tables` are empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class FileStreamSource:
    """Streaming file source for a standard table; each `deliver` call adds one Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path, table_name: str) -> None:
        self.folder = folder / table_name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder)
        )
        self._schema = SCHEMAS[table_name]
        self._numbers = count()

    def deliver(self, *rows: Sequence) -> DataFrame:
        staging_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        staging_path.rename(self.folder / f"{next(self._numbers)}.parquet")
        return self.stream


_id_counter = count(1)


def make_event(
    time: float,
    ip: str = "A",
    category: int = 1,
    kind: str = "click",
    received: float | None = None,
) -> tuple:
    """Build an `ad_events` row with a unique ID; `received` defaults to the event time."""
    return (
        next(_id_counter),
        at(time if received is None else received),
        at(time),
        category,
        ip,
        kind,
    )


def make_event_json(
    time: int, ip: str = "A", category: int = 1, kind: str = "click"
) -> str:
    unix_time = int(at(time).timestamp())
    return json.dumps(
        {"unix_time": unix_time, "category_id": category, "ip": ip, "type": kind}
    )


def make_topic_record(
    time: int, *fields: object, received: float | None = None
) -> tuple:
    """Build a `topic_records` row with a unique offset and value `make_event_json(time, *fields)`."""
    received_at = at(time if received is None else received)
    return (0, next(_id_counter), received_at, make_event_json(time, *fields).encode())


def make_lookup_write(
    time: float, ttl: int = 10, key: str = "bots_A", write_id: int | None = None
) -> tuple:
    """Build a `lookup_writes` row, generating an ID unless `write_id` is given."""
    return (
        next(_id_counter) if write_id is None else write_id,
        key,
        f"at {time}",
        at(time),
        ttl,
    )


_IPS = [
    *(
        "192.0.2.1",
        "192.0.2.2",
        "192.0.2.255",
        "198.51.100.7",
        "2001:db8::1",
        "2001:DB8::1",
    ),
    *(
        "",
        " 192.0.2.1",
        "192.0.2.01",
        "192.0.2.256",
        "192.0.2.3\n",
        "192.0.2.4:80",
        "bots_x",
        "x",
    ),
    *('"q\\', "１９２.0.2.1", "\U0001f600", "a, event rate: 1"),
]
_EVENT_TYPES = ["click"] * 5 + ["view"] * 4 + ["Click", " click", ""]
_CATEGORIES = [1, 1, 1, 2, 2, 3, 4, 5, 10, 0, -1, 5_000_000_000, 2**63 - 1, -(2**63)]
_UNIX_EPOCH_OFFSET_SECONDS = -START.timestamp()


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small standard tables with many ties, boundary values, duplicates, nulls and hot keys."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    ips = sorted({row[4] for row in events} - {None})
    log_tables = {
        "ad_events": events,
        "topic_records": _generate_topic_records(rng),
        "partial_counts": _generate_accumulators(
            rng, _IPS[:8], lambda slot: [at(600 * slot)]
        ),
        "window_registry": _generate_accumulators(
            rng, [*_IPS[:8], None], lambda slot: [at(300 * slot), at(300 * slot + 600)]
        ),
        "lookup_writes": _generate_lookup_writes(rng),
        "set_writes": _generate_additions(rng),
        "events": _generate_activity(rng),
    }
    tables = {
        **{
            name: rows + rng.choices(rows, k=len(rows) // 20)
            for name, rows in log_tables.items()
        },
        "line_logs": _generate_log_files(rng, _generate_json_lines_log),
        "array_logs": _generate_log_files(rng, _generate_json_array_log),
        "ip_labels": [
            (ip, rng.choice([True, False, False, None]), rng.random() < 0.3)
            for ip in [*rng.sample(ips, len(ips) * 3 // 4), "never seen"]
        ],
        "rule_profiles": [
            *(
                (1, 1000, 3, 5),
                (2, 1000, 3, 5),
                (3, 0, 0, 0),
                (4, 5, None, 5),
                (5, 7, 1, 30),
            ),
            (6, 2**31 - 1, 2**31 - 1, 2**31 - 1),
        ],
        "job_requests": [
            *(
                (1, ["sstream"], 1),
                (2, ["\x00 DStream\t"], 5),
                (3, ["sstream"], 6),
                (4, [], 1),
            ),
            *(
                (5, None, 1),
                (6, ["sstream", "dstream"], 1),
                (7, [None], 1),
                (8, ["batch"], 99),
            ),
            *((9, ["\xa0sstream"], 1), (10, ["sstream"], 4), (11, ["dstream"], None)),
            *((12, ["dstream"], 99), (13, ["SSTREAM"], 3)),
        ],
    }
    tables["evasion_events"] = tables["ad_events"]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_boundary_time(dice: random.Random) -> float:
    """Return a time on or near a window boundary in the two hours around midnight."""
    return 300 * dice.randrange(24) + dice.choice(
        [0, 0, 0, -1, 1, 9, 10, 11, -0.001, 0.25, 150]
    )


def _generate_delay(dice: random.Random) -> float:
    return dice.choice(
        [0, 0, 0, 0.5, 10, 10.001, 300, 600, 601, -90, -3600, 3600, 3601]
    )


def _generate_events(dice: random.Random) -> list[tuple]:
    def make_random_event(time: float) -> tuple:
        return (
            time,
            dice.choice(_CATEGORIES),
            dice.choice(_IPS),
            dice.choice(_EVENT_TYPES),
        )

    events = [make_random_event(_generate_boundary_time(dice)) for _ in range(700)]
    events += [
        make_random_event(time)
        for time in (
            _UNIX_EPOCH_OFFSET_SECONDS,
            _UNIX_EPOCH_OFFSET_SECONDS + 301,
            599.999999,
            600.000001,
        )
    ]
    events += [
        (-86400 * days, 1, "daily", "click")
        for days in (1, 2, 4, 5, 6, 8, 9, 10, 109.7)
    ]
    # Traffic bursts: one around midnight, one spread over a subnet, and one at a single timestamp.
    events += [
        (3000 + n % 600, 1 + n % 3, "203.0.113.9", dice.choice(_EVENT_TYPES))
        for n in range(1200)
    ]
    events += [(n % 300, 7, f"198.51.100.{n % 2}", "view") for n in range(1100)]
    events += [
        (4000, dice.randrange(4), "instant", dice.choice(_EVENT_TYPES))
        for _ in range(900)
    ]
    events += [(7 * n + (n % 9 == 0), 8, "steady", "view") for n in range(490, 560)]
    events += [(600 * n + n // 25, 8, "slow", "view") for n in range(-20, 10)]
    # Gateways: 80% of clicks come one second after their view for one IP, just under 80% for the other.
    for n in range(50):
        for ip, click_delay in [
            ("gateway", n % 5 > 0),
            ("hasty gateway", n % 5 > 0 and n > 1),
        ]:
            events += [
                (90 * n, 200 + n, ip, "view"),
                (90 * n + click_delay, 200 + n, ip, "click"),
            ]
    # Lockstep clickers: identical time slots, shared plus unique slots, a loose ring, and a chain.
    for member in range(12):
        unique_start = 1000 + 30 * member
        slots_by_pattern = {
            "twin": range(12),
            "busy twin": [
                *range(100, 112),
                *range(unique_start, unique_start + 10 + member // 3),
            ],
            "ring": dice.sample(range(200, 240), dice.randrange(8, 36)),
            "chain": range(300 + 10 * (member * 5 % 12), 320 + 10 * (member * 5 % 12)),
        }
        for pattern, seconds in slots_by_pattern.items():
            events += [
                (second, 20 + second % 7, f"{pattern} {member}", "click")
                for second in seconds
            ]
        crawl_path = range(100, 124)
        if member > 3:
            crawl_path = dice.sample(range(100, 126), dice.randrange(19, 24))
        events += [
            (5000 + n, category, f"crawler {member}", "view")
            for n, category in enumerate(crawl_path)
        ]

    ids = dice.sample(range(-(2**40), 2**40), len(events))
    rows = [
        (
            record_id,
            at(round(max(time, 0) + _generate_delay(dice), 3)),
            at(time),
            *fields,
        )
        for record_id, (time, *fields) in zip(ids, events)
    ]
    for index in range(40):
        null_index = 2 + index % 4
        rows[index] = (*rows[index][:null_index], None, *rows[index][null_index + 1 :])
    return [*rows, (2**50, at(0), at(10**6), None, "incomplete, far ahead", "click")]


def _generate_event_text(
    dice: random.Random, time: int, valid_json: bool = False
) -> str:
    fields = {
        "unix_time": int(at(time).timestamp()),
        "category_id": dice.choice(_CATEGORIES),
        "ip": dice.choice(_IPS[:2] * 6 + _IPS),
        "type": dice.choice(_EVENT_TYPES),
    }
    valid_text = json.dumps(fields, ensure_ascii=dice.random() < 0.5)
    if dice.random() < 0.7:
        return valid_text
    unix_time = fields["unix_time"]
    invalid_times = (unix_time * 1000 + 7, str(unix_time), unix_time + 0.0, -1, 10**13)
    overrides = [
        *({"unix_time": value} for value in invalid_times),
        *({"category_id": value} for value in ("7", 2**63, 1e3, True, None)),
        *({"ip": 5}, {"ip": None}, {"type": {"is": "click"}}, {"type": ["click"]}),
        *({"unix_time": 0}, {"page": {"ip": 1, "slots": [1, None]}}, {"payload": None}),
    ]
    variants = [
        json.dumps({**fields, **override}, sort_keys=True) for override in overrides
    ]
    variants += [
        valid_text.replace('"ip"', '"IP"'),
        f"[{valid_text}]",
        json.dumps(valid_text),
        "{}",
        "null",
        "7",
    ]
    if not valid_json:
        variants += [
            valid_text[:-1],
            valid_text + "}",
            valid_text + valid_text,
            f"{valid_text},{valid_text}",
            valid_text.replace('"', "'"),
        ]
        variants += ["", " "]
    return dice.choice(variants)


def _generate_topic_records(dice: random.Random) -> list[tuple]:
    messages = []
    for _ in range(900):
        time = int(_generate_boundary_time(dice))
        text = _generate_event_text(dice, time)
        variants = [
            text,
            json.dumps(text),
            json.dumps({"payload": text}),
            f'{{"payload":{text}}}',
        ]
        value = dice.choice(variants).encode()
        corrupt_value = dice.choice(
            [None, value.replace(b"2", b"\xff"), value[:-3], BOM_UTF8 + value]
        )
        messages.append(
            (
                at(time + _generate_delay(dice)),
                corrupt_value if dice.random() < 0.05 else value,
            )
        )
    messages.sort(key=lambda message: message[0])

    rows, offset = [], -3
    for message in messages:
        offset += dice.choice([1] * 60 + [2, 2**16, 2**32, 2**48])
        rows.append((dice.choice([0] * 20 + [1, 2]), offset, *message))
    return rows


def _generate_json_lines_log(dice: random.Random) -> str:
    lines = [
        _generate_event_text(dice, int(_generate_boundary_time(dice)))
        for _ in range(dice.randrange(1, 40))
    ]
    return dice.choice(["\n", "\r\n", "\r"]).join(lines) + dice.choice(
        ["", "\n", "\r", "\n\n"]
    )


def _generate_json_array_log(dice: random.Random) -> str:
    size = dice.randrange(40)
    elements = [
        _generate_event_text(dice, int(_generate_boundary_time(dice)), valid_json=True)
        for _ in range(size)
    ]
    text = "[" + ",\n".join(elements) + "]"
    edge_cases = [f" {text}\r\n", text[:-1], text + "]", text + text, "[]", "{}"]
    return dice.choice([text] * 6 + edge_cases)


def _generate_log_files(dice: random.Random, generate_content) -> list[tuple]:
    contents = [None, "", "\n", *(generate_content(dice) for _ in range(30))]
    return [(file_id, at(file_id), text) for file_id, text in enumerate(contents)]


def _generate_accumulators(
    dice: random.Random, ips: list, slot_to_timestamps
) -> list[tuple]:
    rows_by_key = {}
    for _ in range(250):
        key = (
            dice.randrange(4),
            dice.choice(ips),
            *slot_to_timestamps(dice.randrange(20)),
        )
        clicks = dice.choice([0, 1, 7, 8, 900])
        views = dice.choice([0, 1, 2, 200])
        category_ids = dice.choices([*_CATEGORIES, None], k=dice.randrange(12))
        rows_by_key[key] = (*key, clicks + views, clicks, views, category_ids)
    return list(rows_by_key.values())


def _generate_lookup_writes(dice: random.Random) -> list[tuple]:
    ttls = [10, 10, 10, 1, 9, 60, 299, 300, 600, 3600, 0, -1]
    keys = [f"bots_{ip}" for ip in _IPS] + _IPS[:3] + ["bots", "bots-x"]
    writes = [
        (dice.choice(keys), _generate_boundary_time(dice), dice.choice(ttls))
        for _ in range(300)
    ]
    writes += [
        ("bots_203.0.113.9", 3400 + dice.randrange(800) / 2, dice.choice([10, 30, 60]))
        for _ in range(150)
    ]
    writes.append(("bots_instant", 3999, 2**31 - 1))
    ids = dice.sample(range(-500, 500), len(writes))
    return [
        make_lookup_write(time, ttl, key, write_id)
        for write_id, (key, time, ttl) in zip(ids, writes)
    ]


def _generate_additions(dice: random.Random) -> list[tuple]:
    lines = [
        f"ip: {ip}, event rate: 3, clicks: 02, views: 1, categories: 2" for ip in _IPS
    ]
    valid_line = lines[0]
    lines += [
        valid_line + " ",
        valid_line + "\n",
        valid_line.upper(),
        valid_line[:-1],
        valid_line + "9" * 17,
        valid_line + "9" * 18,
    ]
    lines += [valid_line[:-1] + "２", valid_line + valid_line, ""]
    rows, time = [], 0
    for write_id in range(300):
        time += dice.choice([0, 0, 1, 5, 9, 10, 11])
        rows.append(
            (
                write_id,
                dice.choice(["logs"] * 4 + ["bots"]),
                dice.choice(lines),
                at(time),
            )
        )
    return rows


def _generate_activity(dice: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        '{"k": "1"}',
        '{"k": 1.0}',
        '{"k": 1',
        '[{"k": 1}]',
        '{"K": 1}',
        '{"k": 1}}',
    ]
    properties = [f'{{"k": {category}}}' for category in _CATEGORIES] * 3 + edge_cases
    # DST starts on this date in the test session's time zone, so 02:00-03:00 is skipped.
    dst_date = datetime(2024, 3, 10)
    times = [
        dst_date + timedelta(hours=hours) for hours in (-12, 0, 2.5, 11.99, 12, 24, 60)
    ] + [None]
    return [
        (
            n,
            dice.choice(times),
            dice.choice([*range(-1, 12), None]),
            dice.choice(_EVENT_TYPES),
            text,
        )
        for n, text in enumerate(dice.choices(properties, k=400))
    ]
