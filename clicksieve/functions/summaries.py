"""Format and parse the human-readable summary lines stored as lookup entries and set members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.clock import format_utc_timestamp

# Count columns mapped to their labels, in the order they appear in a summary line.
_LABELS = {
    "events": "event rate",
    "clicks": "clicks",
    "views": "views",
    "categories": "categories",
}

_SUMMARY_PATTERN = (
    r"(?s)\Aip: .*"
    + "".join(f", {label}: [0-9]{{1,18}}" for label in _LABELS.values())
    + r"\z"
)


def _format_counts(category_col: str) -> Column:
    columns = ("events", "clicks", "views", category_col)
    parts = (
        F.concat(F.lit(f", {label}: "), name)
        for label, name in zip(_LABELS.values(), columns)
    )
    return F.concat(*parts)


def format_count_summary() -> Column:
    """Format `ip: <ip>, event rate: <n>, clicks: <n>, views: <n>, categories: <distinct count>`."""
    return F.concat(F.lit("ip: "), "ip", _format_counts("categories"))


def format_event_summary() -> Column:
    """Format one event's summary, with its timestamp and its category ID instead of a count."""
    time = F.concat(F.lit(", unix_time: "), format_utc_timestamp("unix_time"))
    return F.concat(F.lit("ip: "), "ip", time, _format_counts("category_id"))


def parse_count_summary(line: Column) -> dict[str, Column]:
    """Parse a `format_count_summary` line into `parsed`, `ip` and the count columns.

    `ip` and the counts are null unless the entire line matches the format.
    """
    is_valid = line.rlike(_SUMMARY_PATTERN)
    # The IP field may contain arbitrary text, so parse the line from the right.
    counts = F.substring_index(line, ",", -len(_LABELS))
    ip = F.substring(
        line, len("ip: ") + 1, F.length(line) - F.length(counts) - len("ip: ,")
    )
    columns = {"parsed": is_valid, "ip": F.when(is_valid, ip)}
    for position, name in enumerate(_LABELS, start=1):
        digits = F.substring_index(F.substring_index(counts, ",", position), " ", -1)
        columns[name] = F.when(is_valid, digits.cast("long"))
    return columns
