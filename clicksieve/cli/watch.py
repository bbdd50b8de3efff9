"""Run an auxiliary streaming job on the files that arrive in a data folder.

Results are written to `table` under the output folder. Rerun the same command to resume.
"""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicksieve.cli import options as shared
from clicksieve.session import build_session
from clicksieve.settings import DetectorSettings
from clicksieve.sources.tables import stream_table
from clicksieve.streaming.alerts import FirstAlerts, LiveSuspects
from clicksieve.streaming.blocking import BlockedClicks, LookupCooldown
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.monitors import ClosedVisits, HourlyBotShare, LateEvents
from clicksieve.streaming.scoring import ScoredWindows
from clicksieve.streaming.totals import (
    DeduplicatedBuckets,
    HeavyAddresses,
    LifetimeTotals,
)

JOBS = {
    job.name: job
    for job in (
        LiveSuspects,
        FirstAlerts,
        ScoredWindows,
        LateEvents,
        ClosedVisits,
        HourlyBotShare,
        HeavyAddresses,
        DeduplicatedBuckets,
        LifetimeTotals,
        LookupCooldown,
        BlockedClicks,
    )
}


def build_job(
    spark: SparkSession, options: Namespace, settings: DetectorSettings
) -> StreamJob:
    """Build the selected job, with its table and checkpoint under the output folder."""
    table = f"{options.output}/table"
    checkpoint = f"{options.output}/checkpoint"
    model_kwargs = {"model_path": options.model} if options.model else {}
    return JOBS[options.job](
        spark, table, checkpoint, settings=settings, **model_kwargs
    )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = (
        f"  {name}, on {' and '.join(job.reads)}\n      {shared.get_doc_summary(job)}"
        for name, job in JOBS.items()
    )
    parser = shared.create_parser(
        "clicksieve-watch", __doc__, "\n".join(["jobs:", *jobs])
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="folder that holds the standard tables")
    parser.add_argument(
        "--output", required=True, help="folder for the table and the checkpoint"
    )
    parser.add_argument(
        "--model", help=f"the saved model that {ScoredWindows.name} scores with"
    )
    shared.add_trigger_args(parser, every=60)
    shared.add_settings_args(parser)
    options = parser.parse_args(argv)
    settings = shared.parse_settings(parser, options)
    if (options.job == ScoredWindows.name) != bool(options.model):
        parser.error(f"--model is needed for {ScoredWindows.name}, and only for that")

    spark = build_session(options.job)
    job = build_job(spark, options, settings)
    streams = (stream_table(spark, options.data_dir, table) for table in job.reads)
    job.run(*streams, every=shared.get_trigger_interval(options))


if __name__ == "__main__":
    main()
