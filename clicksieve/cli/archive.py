"""Archive the topic's events, from the earliest offset, to a data folder's `ad_events` table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from clicksieve.cli import options as shared
from clicksieve.session import build_session
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming.archive import DEFAULT_PARTITIONS, archive_events


def main(argv: Sequence[str] | None = None) -> None:
    parser = shared.create_parser("clicksieve-archive", __doc__)
    parser.add_argument("data_dir", help="folder that holds the standard tables")
    parser.add_argument(
        "--checkpoint", required=True, help="where the offsets read are noted"
    )
    help_text = (
        "the most partitions that the topic will have; never change it for a table"
    )
    parser.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help=help_text
    )
    shared.add_time_unit_arg(parser)
    shared.add_trigger_args(parser, every=60)
    shared.add_topic_args(parser)
    options = parser.parse_args(argv)
    if options.partitions < 1:
        parser.error("a topic has at least one partition")

    if options.topic_folder:
        topic = FolderTopic(options.topic_folder)
    else:
        topic = replace(shared.build_kafka_topic(options), from_start=True)
    records = topic.subscribe(build_session(parser.prog))
    interval = shared.get_trigger_interval(options)
    archive_events(
        records,
        options.data_dir,
        options.checkpoint,
        options.unit,
        interval,
        options.partitions,
    )


if __name__ == "__main__":
    main()
