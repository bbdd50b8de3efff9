"""Rewrite a store without the rows older than the retention period.

Expired rows for confirmed bots are kept as evidence. Replace the store with the target afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from clicksieve import retention
from clicksieve.cli import options as shared
from clicksieve.session import build_session
from clicksieve.settings import DEFAULTS
from clicksieve.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = shared.create_parser("clicksieve-purge", __doc__)
    add = parser.add_argument
    add("store", choices=retention.STORES, help="the standard table to purge")
    add("data_dir", help="folder that holds it and the table ip_labels")
    add("target", help="new folder for the purged store")
    add(
        "--period",
        type=shared.seconds,
        default=retention.DEFAULT_PERIOD,
        help="how long to keep",
    )
    add("--lookup-name", default=DEFAULTS.lookup_name, help="the prefix of lookup keys")
    options = parser.parse_args(argv)

    spark = build_session(parser.prog)
    df, labels = (
        read_table(spark, options.data_dir, n) for n in (options.store, "ip_labels")
    )
    store = retention.STORES[options.store]
    result = retention.purge(
        df, store, labels, options.target, options.period, options.lookup_name
    )
    result.report.orderBy("row_date").show(result.report.count(), truncate=False)
    if not result.rewritten:
        print("No row has to go, so nothing was written.")


if __name__ == "__main__":
    main()
