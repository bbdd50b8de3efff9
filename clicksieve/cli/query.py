"""Run a predefined query on a data folder and write its result as Parquet.

Pass only the query name to print its documentation.
"""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from functools import partial

from clicksieve.cli import options as shared
from clicksieve.plans.catalog import QUERIES, accepts_settings
from clicksieve.session import build_session
from clicksieve.settings import DEFAULTS


def main(argv: Sequence[str] | None = None) -> None:
    queries = (
        f"  {name}\n      {shared.get_doc_summary(query)}"
        for name, query in QUERIES.items()
    )
    parser = shared.create_parser(
        "clicksieve-query", __doc__, "\n".join(["queries:", *queries])
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", nargs="?", help="folder that holds the standard tables"
    )
    parser.add_argument(
        "output", nargs="?", help="folder for the result; it must not exist yet"
    )
    shared.add_settings_args(parser)
    options = parser.parse_args(argv)
    query, settings = QUERIES[options.query], shared.parse_settings(parser, options)

    if options.data_dir is None:
        print(inspect.getdoc(query))
        return
    if options.output is None:
        parser.error("give a folder for the result")
    if accepts_settings(query):
        query = partial(query, settings=settings)
    elif settings != DEFAULTS:
        parser.error(f"{options.query} takes no settings")
    query(build_session(options.query), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
