"""Run a bot detector: `dstream` evaluates idle bucket totals, `sstream` sliding windows."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicksieve.cli import options as shared
from clicksieve.dispatch import InvalidRequestError, Request
from clicksieve.operators.wire import decode_lines, decode_records
from clicksieve.session import build_session
from clicksieve.sinks.key_value import RedisWriter
from clicksieve.sources.logs import watch_lines
from clicksieve.sources.topics import FolderTopic, KafkaTopic
from clicksieve.streaming.detectors import (
    BucketDetector,
    DetectorPaths,
    WallClockBucketDetector,
)


def build_parser() -> ArgumentParser:
    parser = shared.create_parser("clicksieve", __doc__)
    add = parser.add_argument
    add("detector", nargs="*", help="dstream or sstream")
    add("--output", required=True, help="folder for the tables and the checkpoint")
    add(
        "--log-folder", help="watch this folder for JSON-lines logs in place of a topic"
    )
    add(
        "--from-start",
        action="store_true",
        help="also read what the topic already holds",
    )
    add(
        "--group-id",
        default=KafkaTopic.group_id,
        help="prefix of the Kafka consumer groups",
    )
    add(
        "--wall-clock",
        action="store_true",
        help="dstream only: tell idleness by real time",
    )
    add("--redis-url", help="also deliver entries and members to this Redis")
    shared.add_time_unit_arg(parser)
    shared.add_trigger_args(parser)
    shared.add_topic_args(parser)
    shared.add_settings_args(parser)
    return parser


def validate_request(parser: ArgumentParser, options: Namespace) -> Request:
    """Build a request from `options`, exiting with a usage message if it is invalid."""
    try:
        request = Request.parse(
            options.detector, settings=shared.parse_settings(parser, options)
        )
    except InvalidRequestError as error:
        parser.error(str(error))
    if not options.wall_clock:
        return request
    if request.detector is not BucketDetector or options.once:
        parser.error("--wall-clock needs the dstream detector, running without --once")
    return replace(request, detector=WallClockBucketDetector)


def read_input_stream(
    spark: SparkSession, options: Namespace, paths: DetectorPaths
) -> DataFrame:
    """Return the stream of log lines or topic records specified by `options`."""
    if options.log_folder:
        return watch_lines(spark, options.log_folder)
    if options.topic_folder:
        bookmark_path = None if options.from_start else f"{paths.checkpoint}/bookmark"
        return FolderTopic(options.topic_folder, bookmark_path).subscribe(spark)
    topic = shared.build_kafka_topic(options)
    return replace(
        topic, group_id=options.group_id, from_start=options.from_start
    ).subscribe(spark)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    request = validate_request(parser, options)
    paths = DetectorPaths.under(options.output)
    request.run(
        read_input_stream(build_session(parser.prog), options, paths),
        paths,
        every=shared.get_trigger_interval(options),
        decode=partial(
            decode_lines if options.log_folder else decode_records, unit=options.unit
        ),
        store=(
            partial(RedisWriter.from_url, options.redis_url)
            if options.redis_url
            else None
        ),
    )


if __name__ == "__main__":
    main()
