"""Tests for wire format decoding and encoding. All malformed JSON here is synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicksieve import jobs
from clicksieve.operators import wire
from clicksieve.operators.events import EVENT_FIELDS
from clicksieve.plans import ingest
from clicksieve.sources import logs
from clicksieve.sources.tables import read_events, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import START, make_event_json, make_dataframe, collect_sorted_rows

VALID_EVENT_JSON = make_event_json(0)
START_EPOCH_SECONDS = int(START.timestamp())


def override_event_fields(**fields: object) -> str:
    return json.dumps({**json.loads(VALID_EVENT_JSON), **fields})


def decode(spark, values, **options):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return wire.decode_records(
        make_dataframe(spark, enumerate(encoded), "n int, value binary"), **options
    )


def test_all_wire_forms_decode_to_same_event(spark):
    cases = [
        (VALID_EVENT_JSON, "bare"),
        (f" \n{VALID_EVENT_JSON}\t", "bare"),
        (VALID_EVENT_JSON.replace("click", r"click").replace("ip", r"ip"), "bare"),
        (override_event_fields(payload=None, page={"ip": 1, "type": [None]}), "bare"),
        (json.dumps(VALID_EVENT_JSON), "string"),
        (
            json.dumps({"schema": {"optional": False}, "payload": VALID_EVENT_JSON}),
            "envelope",
        ),
        (
            json.dumps({"payload": json.loads(VALID_EVENT_JSON), "ip": "outer"}),
            "envelope",
        ),
    ]
    decoded_df = decode(spark, [value for value, _ in cases])
    assert collect_sorted_rows(
        decoded_df, "n", "wire_form", *EVENT_FIELDS, "reason"
    ) == [(n, form, 0, 1, "A", "click", None) for n, (_, form) in enumerate(cases)]


def test_rejected_record_keeps_raw_bytes_and_reports_first_failure_reason(spark):
    values_by_reason = {
        "no_value": [None],
        "not_object": [
            *(
                "",
                "null",
                "7",
                f"[{VALID_EVENT_JSON}]",
                VALID_EVENT_JSON[:-1],
                f"{VALID_EVENT_JSON}}}",
                f"{VALID_EVENT_JSON},1]",
                VALID_EVENT_JSON + VALID_EVENT_JSON,
            ),
            *(
                VALID_EVENT_JSON.replace('"', "'"),
                json.dumps(json.dumps(VALID_EVENT_JSON)),
                '{"payload": false}',
            ),
            override_event_fields(extra=float("nan")),
            VALID_EVENT_JSON.encode().replace(b"A", b"\xff"),
        ],
        "missing_field": [
            "{}",
            override_event_fields(type=None, unix_time="x"),
            VALID_EVENT_JSON.replace("ip", "IP"),
        ],
        "bad_time": [
            override_event_fields(unix_time=timestamp, ip=5)
            for timestamp in (
                -1,
                10**10,
                2**70,
                str(START_EPOCH_SECONDS),
                float(START_EPOCH_SECONDS),
                True,
            )
        ],
        "bad_field": [
            *(
                override_event_fields(category_id=category)
                for category in ("1", 1.0, 2**63, [1])
            ),
            *(override_event_fields(ip=5), override_event_fields(type={"is": "click"})),
        ],
    }
    cases = [
        (value, reason)
        for reason, values in values_by_reason.items()
        for value in values
    ]
    rejected_df = wire.rejected(decode(spark, [value for value, _ in cases]))
    assert collect_sorted_rows(rejected_df) == [
        (n, value.encode() if isinstance(value, str) else value, reason)
        for n, (value, reason) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        ("s", [(0, "s", 0)]),
        (
            "ms",
            [
                (0, "ms", START_EPOCH_SECONDS / 1000 - START_EPOCH_SECONDS),
                (1, "ms", 0.25),
            ],
        ),
        ("auto", [(0, "s", 0), (1, "ms", 0.25)]),
    ],
)
def test_epoch_units(spark, unit, expected):
    values = [
        override_event_fields(unix_time=timestamp)
        for timestamp in (START_EPOCH_SECONDS, START_EPOCH_SECONDS * 1000 + 250, 10**13)
    ]
    events_df = wire.accepted(decode(spark, values, unit=unit))
    assert collect_sorted_rows(events_df, "n", "unit", "unix_time") == expected


def test_regex_fast_path_matches_json_parser(spark):
    rng = random.Random(5)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *'0-.e ",:\\{}_\né'])
            + text[pos + rng.randrange(2) :]
        )

    events = [
        VALID_EVENT_JSON,
        override_event_fields(ip="", category_id=-(10**17)),
        override_event_fields(unix_time=0, ip="2001:db8::1"),
    ]
    envelope = '{"schema":{"type":"string","optional":false},"payload":%s}'
    bare_and_quoted = [*events, *map(json.dumps, events)]
    fast_path_texts = bare_and_quoted + [envelope % text for text in bare_and_quoted]
    texts = fast_path_texts + [mutate(rng.choice(fast_path_texts)) for _ in range(5000)]

    def decode_and_split(values):
        decoded_df = decode(spark, values, unit="auto").drop("value")
        return collect_sorted_rows(wire.accepted(decoded_df)), collect_sorted_rows(
            wire.rejected(decoded_df)
        )

    # A leading space is insignificant in JSON but bypasses the regex fast path.
    accepted, rejected = decode_and_split(texts)
    assert (accepted, rejected) == decode_and_split([f" {text}" for text in texts])
    assert len(accepted) > 500 and len(rejected) > 500


@pytest.mark.parametrize("unit", ["s", "ms", "auto"])
@pytest.mark.parametrize("decoder", [wire.decode_records, wire.decode_lines])
def test_skip_plain_preserves_all_rejected_records(spark, decoder, unit):
    texts = [
        override_event_fields(unix_time=timestamp)
        for timestamp in (-1, 0, 10**10 - 1, 10**10, 10**13 - 1, 10**13)
    ]
    texts += [
        override_event_fields(category_id=2**63),
        VALID_EVENT_JSON[:-1],
        f"{VALID_EVENT_JSON}\n}}",
    ]
    values = [None, *texts, *map(json.dumps, texts)]
    df = make_dataframe(spark, enumerate(values), "n int, value string")
    slow_path_df = decoder(df, unit, skip_plain=True)
    assert collect_sorted_rows(wire.rejected(slow_path_df)) == collect_sorted_rows(
        wire.rejected(decoder(df, unit))
    )
    assert wire.accepted(slow_path_df).isEmpty()


def test_union_of_accepted_and_rejected_records_equals_input(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "topic_records")
    decoded_df = wire.decode_records(records_df)
    accepted_df, rejected_df = (
        filter_fn(decoded_df).select(*records_df.columns)
        for filter_fn in (wire.accepted, wire.rejected)
    )
    assert collect_sorted_rows(accepted_df.union(rejected_df)) == collect_sorted_rows(
        records_df
    )


@pytest.mark.parametrize("form", ["bare", "string", "envelope"])
def test_encode_decode_round_trip(spark, awkward_dir, form):
    events_df = read_events(spark, awkward_dir).withColumn("wire_form", F.lit(form))
    decoded_df = wire.decode_records(
        events_df.select(wire.encode_event(form).alias("value"))
    )
    truncated_df = events_df.withColumn(
        "unix_time", F.timestamp_seconds(F.unix_seconds("unix_time"))
    )
    columns = ("wire_form", *EVENT_FIELDS)
    assert collect_sorted_rows(decoded_df, *columns) == collect_sorted_rows(
        truncated_df, *columns
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    text = f"{VALID_EVENT_JSON}\r\n\n \t\n{VALID_EVENT_JSON[:9]}\r{make_event_json(1)}\n{json.dumps(VALID_EVENT_JSON)}\n{make_event_json(2)}"
    (input_dir / "a.json").write_bytes(text.encode())
    decoded_df = wire.decode_lines(logs.read_lines(spark, str(input_dir)))
    tables = jobs.load_events(decoded_df, str(tmp_path / "tables"))
    assert collect_sorted_rows(tables["events"], "unix_time") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(tables["quarantine"], "value") == [
        (json.dumps(VALID_EVENT_JSON),),
        (VALID_EVENT_JSON[:9],),
    ]
    assert tables["quarantine"].first().file.endswith("a.json")


def test_rejects_malformed_array_files_entirely_and_invalid_elements_individually(
    spark, tmp_path
):
    truncated_array = f"[{VALID_EVENT_JSON},\n{VALID_EVENT_JSON}"
    contents = [
        f"[{make_event_json(1)},\n7,\n{json.dumps(VALID_EVENT_JSON)},\n{make_event_json(2)}]\n",
        truncated_array,
        "[]",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.json").write_text(content)
    decoded_df = wire.decode_array_files(logs.read_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        wire.accepted(decoded_df), "element_no", "unix_time"
    ) == [(1, 1), (4, 2)]
    assert collect_sorted_rows(
        wire.rejected(decoded_df), "element_no", "value", "reason"
    ) == [
        (None, truncated_array, "not_array"),
        (2, "7", "not_object"),
        (3, json.dumps(VALID_EVENT_JSON), "not_object"),
    ]


def test_every_line_is_published_in_an_envelope(spark, awkward_dir):
    published_df = ingest.publish_log_lines(spark, awkward_dir)
    expected = run_sql(ingest.PUBLISHED_PAYLOADS_SQL, awkward_dir)
    assert_same_rows(published_df.select(*expected.column_names), expected)

    records = published_df.collect()
    schema = {"type": "string", "optional": False}
    assert all(
        json.loads(r.value) == {"schema": schema, "payload": r.payload} for r in records
    )
    partition_sizes = Counter(record.partition_id for record in records)
    assert (
        sorted(partition_sizes) == [0, 1, 2]
        and min(partition_sizes.values()) > len(records) / 4
    )


@pytest.mark.parametrize(
    "extra",
    [
        '"x": {"a": 1, "a": 2}',
        '"x": 1, "x": 2',
        f'"x": {"9" * 1200}',
        '"_seal": [1e999]',
    ],
    ids=["repeated inner key", "repeated key", "long number", "name of the seal"],
)
def test_extra_fields_do_not_affect_event_or_adjacent_records(spark, extra):
    extended_json = f"{VALID_EVENT_JSON[:-1]}, {extra}}}"
    values = [
        extended_json,
        json.dumps(extended_json),
        json.dumps({"payload": extended_json}),
        f'{{{extra}, "payload": {extended_json}}}',
    ]
    expected_row = (0, 1, "A", "click", None)
    assert (
        collect_sorted_rows(decode(spark, values), *EVENT_FIELDS, "reason")
        == [expected_row] * 4
    )
    lines_df = wire.decode_lines(
        make_dataframe(spark, [[extended_json]], "value string")
    )
    assert collect_sorted_rows(lines_df, *EVENT_FIELDS, "reason") == [expected_row]
    elements_df = wire.decode_array_files(
        make_dataframe(
            spark,
            [[f"[{VALID_EVENT_JSON},{extended_json},{VALID_EVENT_JSON}]"]],
            "content string",
        )
    )
    assert (
        collect_sorted_rows(elements_df, *EVENT_FIELDS, "reason") == [expected_row] * 3
    )


def test_string_array_element_is_never_accepted_as_object(spark):
    escaped = (
        '"'
        + "".join(f"\\u{ord(character):04x}" for character in VALID_EVENT_JSON)
        + '"'
    )
    strings = [
        json.dumps(VALID_EVENT_JSON),
        json.dumps(f" \n{VALID_EVENT_JSON}"),
        escaped,
        '"{}"',
        '"{"',
        "null",
    ]
    wrong_type_json = VALID_EVENT_JSON.replace('"A"', '{"a": 1, "a": 2}')
    files = [
        (n, f"[{text}, {VALID_EVENT_JSON}]")
        for n, text in enumerate([*strings, wrong_type_json])
    ]
    decoded_df = wire.decode_array_files(
        make_dataframe(spark, files, "n int, content string")
    )
    assert collect_sorted_rows(wire.accepted(decoded_df), "n", "element_no") == [
        (n, 2) for n, _ in files
    ]
    assert collect_sorted_rows(wire.rejected(decoded_df), "n", "element_no") == [
        (n, 1) for n, _ in files
    ]
