"""Incrementally load JSON-array log files from a folder into an events table, once per file."""

from __future__ import annotations

from collections.abc import Sequence

from clicksieve.cli import options as shared
from clicksieve.session import build_session
from clicksieve.sources.logs import watch_files
from clicksieve.streaming.loading import ArrayFolderLoader


def main(argv: Sequence[str] | None = None) -> None:
    parser = shared.create_parser("clicksieve-load", __doc__)
    add = parser.add_argument
    add("log_folder", help="folder into which finished log files are moved")
    add(
        "--output",
        required=True,
        help="folder for events, quarantine, ledger and checkpoint",
    )
    shared.add_trigger_args(parser, every=60)
    options = parser.parse_args(argv)

    spark = build_session(parser.prog)
    loader = ArrayFolderLoader(spark, options.output, f"{options.output}/checkpoint")
    loader.run(
        watch_files(spark, options.log_folder),
        every=shared.get_trigger_interval(options),
    )


if __name__ == "__main__":
    main()
