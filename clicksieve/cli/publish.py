"""Publish every line of the log files that arrive in a folder to the event topic."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import functions as F

from clicksieve.cli import options as shared
from clicksieve.functions.clock import add_interval
from clicksieve.session import build_session
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming.follow import LogFollower


def main(argv: Sequence[str] | None = None) -> None:
    parser = shared.create_parser("clicksieve-publish", __doc__)
    parser.add_argument("log_folder", help="folder of JSON-lines logs")
    parser.add_argument(
        "--checkpoint", required=True, help="where published files are noted"
    )
    parser.add_argument(
        "--partitions", type=int, default=3, help="how many the topic has"
    )
    parser.add_argument(
        "--quiet-for",
        type=shared.seconds,
        help="follow files as they grow, and take one for finished when unchanged for this long",
    )
    shared.add_trigger_args(parser)
    shared.add_topic_args(parser)
    options = parser.parse_args(argv)
    if options.partitions < 1:
        parser.error("a topic has at least one partition")

    folder = options.topic_folder
    spark = build_session(parser.prog)
    topic = FolderTopic(folder) if folder else shared.build_kafka_topic(options)
    follower = LogFollower(
        spark, options.log_folder, topic, options.checkpoint, options.partitions
    )
    is_complete = True
    if options.quiet_for is not None:
        is_complete = (
            add_interval("received_at", options.quiet_for) <= F.current_timestamp()
        )
    follower.run(is_complete)
    while not options.once:
        time.sleep(options.every.total_seconds())
        follower.run(is_complete)


if __name__ == "__main__":
    main()
