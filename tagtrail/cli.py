"""The command line: run a query over stored logs, or a streaming job between topics.

Each command's options come from the keyword parameters of the underlying function, and its help text from that
function's docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tagtrail.options import (
    add_commands,
    add_options,
    assignment,
    get_keyword_parameters,
    values,
)
from tagtrail.plans.index import QUERIES
from tagtrail.session import build_session
from tagtrail.sources import scratch
from tagtrail.streaming import activity, copies, enrichment, products, rescue, routing
from tagtrail.streaming.runner import StreamRun

STREAMS = {
    job.__name__: job
    for job in (
        enrichment.enrich_frames,
        enrichment.enrich_events,
        enrichment.enrich_preloaded,
        routing.route_frames,
        routing.route_events,
        rescue.retry_unmatched,
        products.maintain_product_table,
        products.publish_tag_changes,
        copies.archive_events,
        copies.drop_retries,
        activity.count_tag_windows,
        activity.track_visits,
        activity.match_carts,
        activity.track_recent_products,
    )
}
RUN_PARAMETERS = [
    parameter
    for name, parameter in inspect.signature(
        StreamRun, eval_str=True
    ).parameters.items()
    if name != "stop"
]


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.execute(
        build_session(f"tagtrail {options.name}", dict(options.conf)), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtrail", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True)

    query_parser = subparsers.add_parser("query", help="run a query over stored logs")
    query_parser.set_defaults(execute=_run_query)
    for command in add_commands(query_parser, QUERIES):
        inputs = command.add_mutually_exclusive_group(required=True)
        inputs.add_argument(
            "--data", help="the folder that holds each table as <name>.parquet"
        )
        inputs.add_argument(
            "--table",
            type=assignment,
            action="append",
            metavar="NAME=PATH",
            help="one table's place",
        )
        command.add_argument(
            "--result",
            help="a new folder for the result; without it, its first rows are shown",
        )

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job between topics"
    )
    stream_parser.set_defaults(execute=_run_stream)
    for command in add_commands(stream_parser, STREAMS):
        add_options(
            command.add_argument_group("run", inspect.getdoc(StreamRun)), RUN_PARAMETERS
        )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    with scratch.scope():
        result = query(
            spark,
            options.data or dict(options.table),
            **values(options, get_keyword_parameters(query)),
        )
        if options.result:
            result.write.parquet(options.result)
        else:
            result.show(truncate=60)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAMS[options.name]
    with _stop_on_signal() as stop:
        job(
            spark,
            StreamRun(stop=stop, **values(options, RUN_PARAMETERS)),
            **values(options, get_keyword_parameters(job)),
        )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM instead of terminating the process."""
    stop = threading.Event()
    handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for signum, handler in handlers.items():
            signal.signal(signum, handler)
