"""Shared CLI argument groups and helpers for parsing their values."""

from __future__ import annotations

import argparse
from argparse import ArgumentParser, Namespace
from dataclasses import asdict
from datetime import timedelta

from clicksieve.settings import (
    DEFAULTS,
    DetectorSettings,
    InvalidSettings,
    RuleLimits,
    WindowShape,
)
from clicksieve.sources.topics import KafkaTopic

_LIMIT_HELP = {
    "event_rate": "most events in a window",
    "click_view_rate": "most whole clicks per view in a window",
    "categories_rate": "most distinct categories in a window",
}
_DURATION_HELP = {
    "allowed_delay": "how long a window waits for late events",
    "max_clock_lead": "quarantine events dated more than this after their arrival",
    "idle_gap": "the silence that closes a bucket total or a visit",
    "receipt_delay": "how far records may be out of arrival order",
    "clock_tolerance": "how far from its arrival an event may be dated and still revise a result",
    "registry_ttl": "lifetime of the set of all summaries",
    "lookup_ttl": "lifetime of a lookup entry and of the flagged set",
}
_OTHER_SETTINGS = (
    "bucket_minutes",
    "registry_name",
    "lookup_name",
    "prefix_keys",
    "preview",
)


class _HelpFormatter(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows defaults and preserves line breaks in descriptions."""


def create_parser(command: str, description: str, epilog: str = "") -> ArgumentParser:
    """Create a parser that accepts `@FILE` arguments and appends `epilog` to its help."""
    hint = "Spans of time are in seconds. @FILE reads further arguments, one per line."
    return ArgumentParser(
        prog=command,
        description=description,
        epilog=f"{epilog}\n\n{hint}".lstrip(),
        fromfile_prefix_chars="@",
        formatter_class=_HelpFormatter,
    )


def get_doc_summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return obj.__doc__.splitlines()[0]


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def add_settings_args(parser: ArgumentParser) -> None:
    """Add an argument for each `DetectorSettings` field."""
    add = parser.add_argument_group("settings").add_argument
    for name, default in asdict(DEFAULTS.limits).items():
        add(_to_cli_flag(name), type=int, default=default, help=_LIMIT_HELP[name])
    add(
        "--window",
        type=seconds,
        default=DEFAULTS.window.length,
        help="length of a window",
    )
    add(
        "--slide",
        type=seconds,
        default=DEFAULTS.window.slide,
        help="time between window starts",
    )
    add(
        "--bucket-minutes",
        type=int,
        default=DEFAULTS.bucket_minutes,
        help="size of a bucket",
    )
    for name, help_text in _DURATION_HELP.items():
        add(
            _to_cli_flag(name),
            type=seconds,
            default=getattr(DEFAULTS, name),
            help=help_text,
        )
    add(
        "--registry-name",
        default=DEFAULTS.registry_name,
        help="the set of all summaries",
    )
    add(
        "--lookup-name",
        default=DEFAULTS.lookup_name,
        help="the flagged set and the key prefix",
    )
    add(
        "--prefix-keys",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="of the lookup",
    )
    add("--query-name", help="the name under which monitoring sees the stream")
    add(
        "--preview",
        action="store_true",
        help="print ten rows of each batch of a stream",
    )


def parse_settings(parser: ArgumentParser, options: Namespace) -> DetectorSettings:
    """Build settings from `options`, exiting with a usage message if they are invalid."""
    values = vars(options)
    try:
        return DetectorSettings(
            limits=RuleLimits(**{name: values[name] for name in _LIMIT_HELP}),
            window=WindowShape(options.window, options.slide),
            query_name=options.query_name,
            topic_name=values.get("topic", DEFAULTS.topic_name),
            **{name: values[name] for name in (*_DURATION_HELP, *_OTHER_SETTINGS)},
        )
    except InvalidSettings as error:
        parser.error(str(error))


def add_trigger_args(parser: ArgumentParser, every: int = 1) -> None:
    """Add arguments for the streaming trigger interval and run-once mode."""
    parser.add_argument(
        "--every", type=seconds, default=str(every), help="time between batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )


def get_trigger_interval(options: Namespace) -> timedelta | None:
    """Return the trigger interval to pass to streaming jobs as `every`, or None for `--once`."""
    return None if options.once else options.every


def add_topic_args(parser: ArgumentParser) -> None:
    """Add arguments that select a Kafka topic or a folder-backed topic."""
    add = parser.add_argument_group("topic").add_argument
    add("--servers", default=KafkaTopic.servers, help="Kafka bootstrap servers")
    add("--topic", default=KafkaTopic.name, help="Kafka topic")
    add(
        "--kafka-option",
        type=key_and_value,
        action="append",
        metavar="KEY=VALUE",
        help="a further option of Spark's Kafka connector; may be repeated",
    )
    add(
        "--topic-folder",
        help="a folder of Parquet records that takes the place of Kafka",
    )


def build_kafka_topic(options: Namespace) -> KafkaTopic:
    """Build a `KafkaTopic` from the arguments defined by `add_topic_args`."""
    return KafkaTopic(
        options.servers, options.topic, options=dict(options.kafka_option or ())
    )


def add_time_unit_arg(parser: ArgumentParser) -> None:
    help_text = "unit of the events' unix_time"
    parser.add_argument(
        "--unit", choices=("s", "ms", "auto"), default="s", help=help_text
    )


def _to_cli_flag(setting: str) -> str:
    return f"--{setting.replace('_', '-')}"
