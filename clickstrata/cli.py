"""Run an ad-click lake, or run a single job on a folder of input tables."""

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from operator import attrgetter
from threading import Event

from pyspark.sql import DataFrame

from clickstrata.jobs import get_batch_jobs
from clickstrata.plans import browse
from clickstrata.plans.daily_loads import merged_gold
from clickstrata.plans.erasure import erase_users
from clickstrata.plans.expiry import expire_silver
from clickstrata.plans.gold import rebuild_gold
from clickstrata.plans.intake import ingest
from clickstrata.plans.silver import apply_corrections, replay_bronze
from clickstrata.plans.upkeep import compact, find_stale_folders
from clickstrata.session import open_session
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.history import DeletionIncomplete
from clickstrata.sources.lake import Lake
from clickstrata.sources.log import DEFAULT_TOPIC, ClickLog, FileLog, KafkaLog
from clickstrata.streaming import layers, monitoring, screening, totals, users
from clickstrata.streaming.group import StreamGroup

Options = argparse.Namespace

# The streams that need only the log and the lake, under the names of their checkpoints.
STREAMS = {
    "bronze": layers.start_bronze,
    "silver": layers.start_silver,
    "silver_folder": layers.start_silver_folder,
    "first_arrivals": screening.start_first_arrivals,
    "repeat_flags": screening.start_repeat_flags,
    "live_gold": totals.start_live_gold,
    "closed_windows": totals.start_closed_windows,
    "sliding_totals": totals.start_sliding_totals,
    "sessions": users.start_sessions,
    "profiles": users.start_profiles,
    "log_health": monitoring.start_log_health,
}

# What `show` can show: how each is opened, and how its newest rows are picked.
LAYER_VIEWS = {
    "bronze": (attrgetter("bronze"), browse.newest_messages),
    "silver": (attrgetter("silver"), browse.newest_clicks),
    "gold": (attrgetter("gold"), browse.newest_windows),
    "live_gold": (attrgetter("dated_gold"), browse.newest_windows),
    "merged_gold": (merged_gold, browse.newest_windows),
    "closed_windows": (totals.closed_windows, browse.newest_windows),
}

# The exit status when rows are out of their tables but their old files have yet to be deleted.
EXIT_DELETION_INCOMPLETE = 3


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out the command in `arguments`, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    try:
        result = options.command(options)
    except DeletionIncomplete as incomplete:
        print(incomplete, file=sys.stderr)
        sys.exit(EXIT_DELETION_INCOMPLETE)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _ingest(options: Options) -> None:
    """Stamp posted clicks with their arrival time and append them to the log."""
    lake = _open_lake(options)
    if options.json_lines:
        requests = lake.spark.read.text(options.input).toDF("body")
    else:
        requests = lake.spark.read.parquet(options.input)
    ingest(requests, _open_click_log(options, lake))


def _stream(options: Options) -> None:
    """Run streams from the log into the lake, resuming where they stopped."""
    lake = _open_lake(options)
    starters = dict(STREAMS)
    if options.quarantine:
        starters["silver"] = screening.start_silver_with_quarantine
    pace = {"trigger": AVAILABLE_NOW} if options.catch_up else {}
    log = _open_click_log(options, lake)
    chosen = [partial(starters[name], log, lake, **pace) for name in options.streams]
    with _shutdown_event() as stop_requested:
        StreamGroup(*chosen).wait(until=stop_requested)


def _aggregate(options: Options) -> None:
    """Rebuild gold from silver."""
    rebuild_gold(_open_lake(options))


def _show(options: Options) -> DataFrame:
    """Show the newest rows of a layer."""
    open_store, newest = LAYER_VIEWS[options.layer]
    return newest(open_store(_open_lake(options)).read(), options.rows)


def _lag(options: Options) -> DataFrame:
    """Show how far streams are behind the log."""
    lake = _open_lake(options)
    return monitoring.stream_lag(_open_click_log(options, lake), lake, options.streams)


def _replay(options: Options) -> DataFrame:
    """Add the clicks of bronze that silver never had."""
    lake = _open_parquet_lake(options)
    return replay_bronze(lake.bronze.read(), lake.silver)


def _correct(options: Options) -> None:
    """Apply a feed of corrections to silver."""
    lake = _open_parquet_lake(options)
    apply_corrections(lake.spark.read.parquet(options.input), lake.silver)


def _erase(options: Options) -> DataFrame:
    """Take the listed users out of silver and bronze; fails until their old files are deleted."""
    lake = _open_parquet_lake(options)
    return erase_users(lake.spark.read.parquet(options.input), lake)


def _expire(options: Options) -> None:
    """Drop old silver dates, keeping their totals; fails until their files are deleted."""
    expire_silver(_open_parquet_lake(options), options.before)


def _compact(options: Options) -> DataFrame:
    """Merge silver's small files."""
    return compact(_open_parquet_lake(options).silver)


def _leftovers(options: Options) -> DataFrame:
    """List the folders of superseded versions and failed writes, which are safe to delete."""
    return find_stale_folders(_open_lake(options))


def _list(options: Options) -> None:
    """List the jobs that `run` takes."""
    for name, job in get_batch_jobs().items():
        print(f"{name:32}{_get_doc_summary(job)}")


def _run(options: Options) -> DataFrame:
    """Run one job on a folder of input tables."""
    return get_batch_jobs()[options.job](open_session(), options.data_dir)


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Turn SIGTERM and Ctrl-C into an event. Raising instead would cut a call to Spark short."""
    requested = Event()
    signals = (signal.SIGTERM, signal.SIGINT)
    earlier = {
        number: signal.signal(number, lambda *_: requested.set()) for number in signals
    }
    try:
        yield requested
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)


def _open_lake(options: Options) -> Lake:
    return Lake(
        open_session(), options.lake, options.namespace, options.iceberg_namespace
    )


def _open_parquet_lake(options: Options) -> Lake:
    if options.iceberg_namespace:
        sys.exit(
            "this command changes Parquet tables; with Iceberg, use its own statements"
        )
    return _open_lake(options)


def _open_click_log(options: Options, lake: Lake) -> ClickLog:
    if options.kafka:
        return KafkaLog(lake.spark, options.kafka, options.topic)
    return FileLog(lake.spark, options.log or lake.log.path, options.topic)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    lake, log, streams, source, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--namespace", default="lake", help="catalog namespace of its tables"
    )
    lake.add_argument(
        "--iceberg-namespace", help="keep silver and gold as Iceberg tables there"
    )
    log.add_argument("--kafka", metavar="SERVERS", help="use a Kafka topic as the log")
    log.add_argument(
        "--log", help="use these Parquet files as the log, not the lake's own"
    )
    log.add_argument("--topic", default=DEFAULT_TOPIC)
    streams.add_argument(
        "--streams", nargs="+", choices=STREAMS, default=["bronze", "silver"]
    )
    source.add_argument("input", help="file or folder to read")
    result.add_argument(
        "--rows", type=int, default=browse.PAGE_SIZE, help="rows to show"
    )
    result.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="clickstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = _get_doc_summary(command)
        subparser = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_ingest, lake, log, source).add_argument(
        "--json-lines",
        action="store_true",
        help="read one posted body per line, not Parquet",
    )
    stream = add(_stream, lake, log, streams)
    stream.add_argument(
        "--catch-up", action="store_true", help="stop at the end of the log"
    )
    stream.add_argument(
        "--quarantine", action="store_true", help="keep what silver rejects"
    )
    add(_aggregate, lake)
    add(_show, lake, result).add_argument("layer", choices=LAYER_VIEWS)
    add(_lag, lake, log, streams, result)
    add(_replay, lake, result)
    add(_correct, lake, source)
    add(_erase, lake, source, result)
    add(_expire, lake).add_argument(
        "before", type=date.fromisoformat, help="first date to keep"
    )
    add(_compact, lake, result)
    add(_leftovers, lake, result)
    add(_list)
    run = add(_run, result)
    run.add_argument(
        "job", choices=get_batch_jobs(), metavar="job", help="a name from `list`"
    )
    run.add_argument(
        "data_dir", help="folder that holds <table>.parquet for each input table"
    )
    return parser
