"""Batch maintenance jobs for a sliding detector's tables. No job overwrites or deletes data.

At most one job may run concurrently with the detector.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from clicksieve import jobs
from clicksieve.cli import options as shared
from clicksieve.models.classifier import BotModel, build_window_features
from clicksieve.operators import wire
from clicksieve.operators.counts import with_category_count
from clicksieve.session import build_session
from clicksieve.settings import DetectorSettings
from clicksieve.sinks.registry import Registry
from clicksieve.sources import logs
from clicksieve.sources.tables import read_events, read_table
from clicksieve.streaming.detectors import DetectorPaths

Task = Callable[[SparkSession, Namespace, DetectorSettings], None]


def backfill(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> None:
    """Evaluate a folder of archived logs and idempotently add its windows to the registry."""
    if options.format == "arrays":
        decoded = wire.decode_array_files(
            logs.read_files(spark, options.log_folder), options.unit
        )
    else:
        decoded = wire.decode_lines(
            logs.read_lines(spark, options.log_folder), options.unit
        )
    jobs.backfill(
        decoded, DetectorPaths.under(options.output), options.delivery, settings
    )


def recover(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> None:
    """Idempotently add records quarantined for millisecond timestamps to the registry."""
    jobs.recover_millisecond_times(spark, DetectorPaths.under(options.output), settings)


def rebuild(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> None:
    """Recompute a date range of the registry from stored events, including late events."""
    events = read_events(spark, options.data_dir)
    _open_registry(spark, options, settings).rebuild(
        events, options.first, options.last
    )


def compact(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> None:
    """Write a compacted copy of the current windows; stop the detector before swapping it in."""
    _open_registry(spark, options, settings).compact_to(options.target)


def train(spark: SparkSession, options: Namespace, settings: DetectorSettings) -> None:
    """Train the model that scores live windows, using the registry and the stored labels."""
    windows = with_category_count(_open_registry(spark, options, settings).current())
    labels = read_table(spark, options.data_dir, "ip_labels")
    BotModel.fit(build_window_features(windows), labels).save(options.target)


def _open_registry(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> Registry:
    return Registry(
        spark, DetectorPaths.under(options.output).registry, settings.window
    )


def build_parser() -> ArgumentParser:
    parser = shared.create_parser("clicksieve-maintain", __doc__)
    subparsers = parser.add_subparsers(title="tasks", required=True)

    def add_task(task: Task) -> ArgumentParser:
        summary = shared.get_doc_summary(task)
        subparser = subparsers.add_parser(
            task.__name__,
            help=summary,
            description=summary,
            formatter_class=parser.formatter_class,
        )
        subparser.set_defaults(task=task)
        subparser.add_argument(
            "--output", required=True, help="the detector's output folder"
        )
        shared.add_settings_args(subparser)
        return subparser

    subparser = add_task(backfill)
    subparser.add_argument("log_folder", help="folder of archived logs")
    subparser.add_argument(
        "--delivery", required=True, help="a name for these logs; each is taken once"
    )
    subparser.add_argument(
        "--format", choices=("lines", "arrays"), default="lines", help="of the files"
    )
    shared.add_time_unit_arg(subparser)

    add_task(recover)

    subparser = add_task(rebuild)
    subparser.add_argument("data_dir", help="folder that holds the table ad_events")
    subparser.add_argument(
        "first", type=date.fromisoformat, help="first UTC date, like 2024-02-29"
    )
    subparser.add_argument("last", type=date.fromisoformat, help="last UTC date")

    add_task(compact).add_argument(
        "target", help="new folder for the compacted registry"
    )

    subparser = add_task(train)
    subparser.add_argument("data_dir", help="folder that holds the table ip_labels")
    subparser.add_argument("target", help="new folder for the model")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    settings = shared.parse_settings(parser, options)
    options.task(build_session(options.task.__name__), options, settings)


if __name__ == "__main__":
    main()
