"""The JSON wire format: strict decoding of topic records and log files, and encoding for replay.

Decoders preserve all input columns and rows. They add the typed event fields and a `reason`
column, which is null for a valid event and otherwise holds the rejection reason:

    no_value       the input is null
    not_array      an array file is not exactly one complete JSON array
    not_object     invalid UTF-8, malformed JSON, or JSON that is not an object
    missing_field  one of the four fields is missing or null
    bad_time       `unix_time` is not an integer, or is out of range for its unit
    bad_field      `category_id` is not a 64-bit integer, or `ip` or `type` is not a string
    clock_ahead    the event time is too far ahead of its arrival time (set only by `reject_future`)

Most values use the *plain* layout (see `plain_layout`) and are parsed by a regex fast path. The
rest fall back to the JSON parser, which would give the same result for plain values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import SECOND, add_interval, intervals_since_epoch
from clicksieve.operators import strict_json
from clicksieve.operators.events import EVENT_FIELDS
from clicksieve.operators.plain_layout import (
    BARE_FORMAT,
    WIRE_FORMATS,
    PlainLayout,
    WireFormat,
)
from clicksieve.operators.strict_json import (
    pushdown_barrier,
    strict_cast,
    is_present,
    struct_expr,
)

EpochUnit = Literal["s", "ms", "auto"]
WireForm = Literal["bare", "string", "envelope"]
# `decode_records` or `decode_lines` with the `unit` argument bound.
Decoder = Callable[[DataFrame], DataFrame]

# The declared schema of an event on the wire.
WIRE_TYPES = {
    "unix_time": "BIGINT",
    "category_id": "BIGINT",
    "ip": "STRING",
    "type": "STRING",
}

# Maximum accepted epoch timestamp in each unit. Both fall in the year 2286.
MAX_SECONDS = 9_999_999_999
MAX_MILLIS = 9_999_999_999_999

_VARIANT_FIELDS = ", ".join(f"{name}: variant" for name in WIRE_TYPES)


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid events from the decoded rows."""
    return decoded.filter("reason IS NULL").drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows with their original columns and rejection `reason`."""
    return decoded.filter("reason IS NOT NULL").drop(*EVENT_FIELDS, "unit", "wire_form")


def reject_future(decoded: DataFrame, max_clock_skew: timedelta) -> DataFrame:
    """Mark events timestamped more than `max_clock_skew` after `received_at` as rejected."""
    is_future = F.col("unix_time") > add_interval("received_at", max_clock_skew)
    return decoded.withColumn(
        "reason", F.coalesce("reason", F.when(is_future, "clock_ahead"))
    )


def decode_records(
    records: DataFrame, unit: EpochUnit = "s", *, skip_plain: bool = False
) -> DataFrame:
    """Decode the `value` column of topic records and detect its `wire_form`.

    A value is a bare event object, a JSON string containing one, or an envelope whose `payload` is
    either. With unit `auto`, timestamps too large for seconds are read as milliseconds.
    `skip_plain` filters out plain records, for callers that only need the rejected ones.
    """
    df = _match_fast_path(records, WIRE_FORMATS, unit, skip_plain)
    df = strict_json.parse_json_object(
        df, "_record", "_unmatched", f"{_VARIANT_FIELDS}, payload: string"
    )
    df = strict_json.parse_json_string(df, "_quoted", "_unmatched")
    df = strict_json.parse_json_object(
        df, "_inner", "coalesce(_record.payload, _quoted)", _VARIANT_FIELDS
    )
    wire_form = """CASE
        WHEN _plain IS NOT NULL THEN CASE
            WHEN startswith(string(value), '{"schema"') THEN 'envelope'
            WHEN startswith(string(value), '"') THEN 'string'
            ELSE 'bare' END
        WHEN _record.payload IS NOT NULL THEN 'envelope'
        WHEN _record IS NULL THEN 'string'
        ELSE 'bare' END"""
    is_bare = "_record IS NOT NULL AND _record.payload IS NULL"
    fields = f"coalesce(_plain, if({is_bare}, {_cast_fields('_record')}, {_cast_fields('_inner')}))"
    df = df.select(
        *records.columns,
        F.expr(wire_form).alias("wire_form"),
        F.expr(fields).alias("_fields"),
    )
    return _validate_fields(df, unit, fault="if(value IS NULL, 'no_value', NULL)")


def decode_lines(
    lines: DataFrame, unit: EpochUnit = "s", *, skip_plain: bool = False
) -> DataFrame:
    """Decode log lines like `decode_records`, accepting only bare events and skipping blanks."""
    non_blank_lines = lines.filter(F.col("value").rlike(r"\S"))
    return _validate_fields(_parse_bare_fields(non_blank_lines, unit, skip_plain), unit)


def decode_array_files(files: DataFrame, unit: EpochUnit = "s") -> DataFrame:
    """Decode files whose `content` is a single JSON array of events into one row per element.

    A malformed file produces one rejected row and no elements. In rejected rows, `value` holds the
    raw text of the element, or of the whole file if `element_no` is null.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    file_checks = pushdown_barrier(
        _fault="CASE WHEN content IS NULL THEN 'no_value' WHEN _array IS NULL THEN 'not_array' END",
        _broken_text="if(_array IS NULL, content, NULL)",
    )
    elements = (
        strict_json.parse_json_array(files, "_array", "content")
        .selectExpr("* EXCEPT (content)", file_checks)
        .selectExpr("* EXCEPT (_array)", "posexplode_outer(_array) AS (_index, value)")
        .filter("_index IS NOT NULL OR _fault IS NOT NULL")
    )
    rejected_text = "if(reason IS NULL, NULL, coalesce(_broken_text, value))"
    return _validate_fields(
        _parse_bare_fields(elements, unit), unit, fault="_fault"
    ).select(
        *passthrough_columns,
        F.expr("_index + 1").alias("element_no"),
        F.expr(rejected_text).alias("value"),
        *EVENT_FIELDS,
        "unit",
        "reason",
    )


def _parse_bare_fields(
    raw_df: DataFrame, unit: EpochUnit, skip_plain: bool = False
) -> DataFrame:
    """Parse each `value` that is a bare JSON object into a `_fields` struct."""
    df = _match_fast_path(raw_df, [BARE_FORMAT], unit, skip_plain)
    df = strict_json.parse_json_object(df, "_event", "_unmatched", _VARIANT_FIELDS)
    return df.select(
        *raw_df.columns,
        F.expr(f"coalesce(_plain, {_cast_fields('_event')}) AS _fields"),
    )


def _match_fast_path(
    df: DataFrame, wire_formats: Sequence[WireFormat], unit: EpochUnit, skip_plain: bool
) -> DataFrame:
    """Extract the fields of each plain `value` into `_plain`; copy other values to `_unmatched`."""
    layout = PlainLayout(
        wire_formats, len(str(MAX_SECONDS if unit == "s" else MAX_MILLIS))
    )
    text = F.col("value").cast("string")
    if skip_plain:
        unmatched_df = df.filter(~layout.matches(text))
        return unmatched_df.withColumns({"_plain": F.lit(None), "_unmatched": text})

    fields = {
        name: f"cast(_parts[{index}] AS {data_type})"
        for index, (name, data_type) in enumerate(WIRE_TYPES.items())
    }
    return df.withColumn("_parts", layout.fields(text)).selectExpr(
        "* EXCEPT (_parts)",
        f"if(_parts[0] = '', NULL, {struct_expr(**fields, complete='true')}) AS _plain",
        "if(_parts[0] = '', string(value), NULL) AS _unmatched",
    )


def _cast_fields(event: str) -> str:
    """Build SQL that casts an event's fields (null on type mismatch) and adds a `complete` flag."""
    fields = {
        name: strict_cast(f"{event}.{name}", data_type)
        for name, data_type in WIRE_TYPES.items()
    }
    is_complete = " AND ".join(is_present(f"{event}.{name}") for name in WIRE_TYPES)
    return f"if({event} IS NULL, NULL, {struct_expr(**fields, complete=is_complete)})"


def _validate_fields(df: DataFrame, unit: EpochUnit, fault: str = "NULL") -> DataFrame:
    """Replace `_fields` with event columns, `unit` and `reason`. A `fault` takes precedence."""
    epoch = "_fields.unix_time"
    in_seconds = {"s": "true", "ms": "false", "auto": f"{epoch} <= {MAX_SECONDS}"}
    if unit not in in_seconds:
        raise ValueError(f"unit must be one of {sorted(in_seconds)}, not {unit!r}")

    in_range = f"{epoch} >= 0 AND {epoch} <= if({in_seconds[unit]}, {MAX_SECONDS}, {MAX_MILLIS})"
    timestamp = (
        f"if({in_seconds[unit]}, timestamp_seconds({epoch}), timestamp_millis({epoch}))"
    )
    has_type_mismatch = " OR ".join(f"_fields.{name} IS NULL" for name in WIRE_TYPES)
    reason = f"""CASE
        WHEN _fields IS NULL THEN 'not_object'
        WHEN NOT _fields.complete THEN 'missing_field'
        WHEN ({in_range}) IS NOT TRUE THEN 'bad_time'
        WHEN {has_type_mismatch} THEN 'bad_field' END"""
    validated_columns = pushdown_barrier(
        unix_time=f"if({in_range}, {timestamp}, NULL)",
        category_id="_fields.category_id",
        ip="_fields.ip",
        type="_fields.type",
        unit=f"if({in_seconds[unit]}, 's', 'ms')",
        reason=f"coalesce({fault}, {reason})",
    )
    return df.selectExpr("* EXCEPT (_fields)", validated_columns)


def wrap_in_envelope(payload: Column) -> Column:
    """Wrap a string payload in the envelope used by schema-aware JSON producers."""
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")))


def encode_event(form: WireForm = "bare") -> Column:
    """Serialize an event as single-line JSON, with its timestamp in whole epoch seconds."""
    epoch_seconds = intervals_since_epoch("unix_time", SECOND).alias("unix_time")
    event_json = F.to_json(F.struct(epoch_seconds, "category_id", "ip", "type"))
    forms = {
        "bare": event_json,
        "string": F.btrim(F.to_json(F.array(event_json)), F.lit("[]")),
        "envelope": wrap_in_envelope(event_json),
    }
    if form not in forms:
        raise ValueError(f"form must be one of {sorted(forms)}, not {form!r}")
    return forms[form]


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per `line`, with a 1-based `line_no`."""
    parts = F.col("_pieces")
    line_count = F.size(parts) - (F.element_at(parts, -1) == "").cast("int")
    return (
        files.withColumn("_pieces", F.split("content", "\r\n|\r|\n"))
        .select(
            "*", F.posexplode(F.slice(parts, 1, line_count)).alias("line_no", "line")
        )
        .withColumn("line_no", F.col("line_no").cast("long") + 1)
        .drop("content", "_pieces")
    )
