"""Regex fast path for *plain* events: all four fields in order, in range, with nothing to escape.

Producers write nearly all events this way. A plain event is always valid, and a single regex
match extracts its fields at a fraction of the cost of JSON parsing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.operators.events import EVENT_FIELDS


class WireFormat(NamedTuple):
    """The prefix and suffix around a serialized event, and how quotes are encoded inside it."""

    before: str
    after: str
    quote: str


_ENVELOPE_START = '{"schema":{"type":"string","optional":false},"payload":'

BARE_FORMAT = WireFormat("", "", '"')
WIRE_FORMATS = (
    WireFormat(f'{_ENVELOPE_START}"', '"}', r"\""),
    WireFormat(_ENVELOPE_START, "}", '"'),
    WireFormat('"', '"', r"\""),
    BARE_FORMAT,
)


@dataclass(frozen=True)
class PlainLayout:
    """Parser for plain events in any of `wrappings`, with up to `time_digits` timestamp digits."""

    wrappings: Sequence[WireFormat]
    time_digits: int

    def matches(self, text: Column) -> Column:
        """Return whether `text` matches the plain layout; false for null."""
        return F.coalesce(text.rlike(rf"\A(?:{self._alternatives()})\z"), F.lit(False))

    def fields(self, text: Column) -> Column:
        """Extract the four fields as an array of strings, all empty if `text` does not match."""
        # Each wire format has four capture groups. Groups of non-matching formats are empty.
        num_fields = len(EVENT_FIELDS)
        group_refs = [f"${i + 1}" for i in range(num_fields * len(self.wrappings))]
        replacement = ",".join(
            "".join(group_refs[i::num_fields]) for i in range(num_fields)
        )
        catch_all_pattern = rf"(?s)\A(?:{self._alternatives()}|.*)\z"
        return F.split(F.regexp_replace(text, catch_all_pattern, replacement), ",")

    def _alternatives(self) -> str:
        return "|".join(map(self._pattern, self.wrappings))

    def _pattern(self, wire_format: WireFormat) -> str:
        prefix, suffix, quote = map(re.escape, wire_format)
        string_pattern = rf"{quote}([\w .:]*){quote}"
        value_patterns = {
            "unix_time": f"(0|[1-9][0-9]{{0,{self.time_digits - 1}}})",
            "category_id": "(0|-?[1-9][0-9]{0,17})",
            "ip": string_pattern,
            "type": string_pattern,
        }
        members = ", ?".join(
            f"{quote}{name}{quote}: ?{value_patterns[name]}" for name in EVENT_FIELDS
        )
        return rf"{prefix}\{{{members}\}}{suffix}"
