"""Run the streaming jobs, the backfill and the ready-made queries."""

import argparse
import dataclasses
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadline.batch.backfill import backfill_leads
from leadline.functions.requests import CHECK_INTERVAL_MS, HOLD_MS
from leadline.functions.times import epoch_ms
from leadline.plans.catalog import queries_by_name
from leadline.session import build_session
from leadline.sources.topics import KafkaTopic, FolderTopic, Topic
from leadline.streaming import (
    contacts,
    fixed_lookup,
    floods,
    leads,
    waiting,
    wall_clock,
    words,
)
from leadline.streaming.application import build_application_jobs
from leadline.streaming.job import StreamJob, drain, request_stop, run
from leadline.streaming.ledger import LedgerReader
from leadline.streaming.matching import STATE_QUERY

BROKER_SCHEME = "kafka://"
DEFAULT_HELP = "default: %(default)s"
OUTPUT_HELP = "a new Parquet folder; default: show the first rows"
TOPIC_HELP = f"a Parquet file or folder, or {BROKER_SCHEME}HOST:PORT/TOPIC"

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "long-words": words.LongWords,
    "word-counts": words.WordCounter,
    "running-word-counts": words.RunningWordCounts,
    "first-seen-words": words.FirstSeenWords,
    "hourly-word-counts": words.HourlyWordCounts,
    "frequent-words": words.FrequentWords,
    "line-archive": words.LineArchive,
    "contact-upserts": contacts.ContactUpserts,
    "contact-changes": contacts.ContactChangeFeed,
    "enriched-leads": leads.EnrichedLeads,
    "deduplicated-leads": leads.DeduplicatedLeads,
    "ledger-updates": leads.LedgerUpdates,
    "delayed-leads": leads.DelayedLeads,
    "expiring-leads": leads.ExpiringLeads,
    "debounced-leads": waiting.DebouncedLeads,
    "missed-quote-recovery": waiting.MissedQuoteRecovery,
    "fixed-lookup-leads": fixed_lookup.FixedLookupLeads,
    "wall-clock-leads": wall_clock.WallClockLeads,
    "flood-alerts": floods.FloodAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(
        options.command, spark_conf
    )
    options.action(spark, options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadline", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_cls in STREAM_JOBS.items():
        _add_job_options(
            commands.add_parser(name, **_get_help_kwargs(job_cls)), job_cls
        )

    application = commands.add_parser(
        "application", help="Run the word and lead jobs together."
    )
    application.add_argument(
        "--id", required=True, help="the same id resumes an earlier run"
    )
    application.add_argument(
        "--topics",
        required=True,
        help=f"{BROKER_SCHEME}HOST:PORT, or a folder of topic folders",
    )
    application.add_argument("--checkpoints", help="default: spark.checkpoint.dir")
    application.add_argument(
        "--wall-clock", action="store_true", help="hold leads in real time"
    )
    application.add_argument("--hold-ms", type=int, default=HOLD_MS, help=DEFAULT_HELP)
    application.add_argument(
        "--due-rule", help="SQL for the due time, in place of the hold"
    )
    application.add_argument("--quarantine", help="a folder for malformed records")
    application.add_argument(
        "--strict", action="store_true", help="fail on a malformed record"
    )
    _add_trigger_options(application)
    application.set_defaults(action=_run_application)

    stop = commands.add_parser(
        "stop", help="Ask a running job to finish its batch and stop."
    )
    stop.add_argument(
        "--checkpoint",
        required=True,
        help="for an application: CHECKPOINTS/ID/long_words",
    )
    stop.set_defaults(
        action=lambda spark, options: request_stop(spark, options.checkpoint)
    )

    state = commands.add_parser("state", help="Read the saved requests of a lead job.")
    state.add_argument("--checkpoint", required=True)
    state.add_argument("--batch", type=int, help="as of this batch; default: the last")
    diff_group = state.add_mutually_exclusive_group()
    diff_group.add_argument(
        "--changed-since", type=int, help="only what differs from this batch"
    )
    diff_group.add_argument(
        "--writes-since", type=int, help="every write after this batch"
    )
    state.add_argument("--output", help=OUTPUT_HELP)
    state.set_defaults(action=_read_state)

    backfill = commands.add_parser(
        "backfill", help="Rebuild released and held leads in one batch."
    )
    backfill.add_argument("--quotes", required=True, help=TOPIC_HELP)
    backfill.add_argument("--contacts", required=True, help=TOPIC_HELP)
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--hold-ms", type=int, default=HOLD_MS)
    backfill.add_argument(
        "--as-of", type=epoch_ms, help="an instant; default: the last quote"
    )
    backfill.add_argument("--strict", action="store_true")
    backfill.set_defaults(action=_run_backfill)

    query = commands.add_parser(
        "query", help="Run a ready-made query on a folder of logs."
    )
    query_commands = query.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in queries_by_name().items():
        _add_query_options(
            query_commands.add_parser(name, **_get_help_kwargs(query_fn)), query_fn
        )
    return parser


def parse_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Parse an address into a topic. ``batch_limit`` caps the files or Kafka records per batch."""
    if not address.startswith(BROKER_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, name = address.removeprefix(BROKER_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {BROKER_SCHEME}HOST:PORT/TOPIC, got {address}")
    return KafkaTopic(servers, name, batch_limit)


def _add_job_options(parser: argparse.ArgumentParser, job_cls: type[StreamJob]) -> None:
    """Add a CLI option for each config field of the job."""
    for field in _get_config_fields(job_cls):
        flag = _to_cli_flag(field.name)
        if field.type is bool:
            parser.add_argument(flag, action="store_true")
        elif field.default is dataclasses.MISSING:
            is_topic = field.type is Topic
            parser.add_argument(
                flag, required=True, help=TOPIC_HELP if is_topic else "a folder"
            )
        else:
            arg_type = int if field.type is int else str
            parser.add_argument(
                flag, type=arg_type, default=field.default, help=DEFAULT_HELP
            )
    if hasattr(job_cls, "restore"):
        parser.add_argument(
            "--restore-from", help=f"a changelog to start from: {TOPIC_HELP}"
        )
    _add_trigger_options(parser)
    parser.set_defaults(action=_run_job, kind=job_cls, restore_from=None)


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each keyword-only parameter of the query."""
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", help=OUTPUT_HELP)
    for name, default in (query.__kwdefaults__ or {}).items():
        parser.add_argument(
            _to_cli_flag(name),
            type=int if isinstance(default, int | tuple) else str,
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help=DEFAULT_HELP,
        )
    parser.set_defaults(action=_run_query, query=query)


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most files or broker records of the main input per batch",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop after the present input"
    )
    parser.add_argument(
        "--interval-ms",
        type=int,
        default=CHECK_INTERVAL_MS,
        help="time between batches",
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    config = {
        field.name: getattr(options, field.name)
        for field in _get_config_fields(options.kind)
    }
    # When a job also reads quotes, never rate-limit contacts: they must not lag behind the quotes.
    main_input = next(
        name for name in ("lines", "quotes", "contacts") if name in config
    )
    for name in (
        field.name for field in _get_config_fields(options.kind) if field.type is Topic
    ):
        limit = options.batch_limit if name == main_input else None
        config[name] = parse_topic(config[name], limit)
    job = options.kind(spark=spark, **config)
    if options.restore_from:
        job.restore(parse_topic(options.restore_from))
    with _stop_on_signal() as stop_event:
        if options.drain:
            job.drain(stop_event)
        else:
            job.run(stop_event, options.interval_ms)


def _run_application(spark: SparkSession, options: argparse.Namespace) -> None:
    def resolve_topic(name: str) -> Topic:
        limit = None if name == "contact_details" else options.batch_limit
        return parse_topic(f"{options.topics}/{name}", limit)

    if options.wall_clock and options.drain:
        raise SystemExit(
            "--wall-clock runs until it is stopped, and cannot be used with --drain"
        )
    config_keys = ("hold_ms", "due_rule", "quarantine", "strict")
    config = {name: getattr(options, name) for name in config_keys}
    jobs = build_application_jobs(
        spark,
        options.id,
        resolve_topic,
        resolve_topic,
        options.checkpoints,
        options.wall_clock,
        **config,
    )
    with _stop_on_signal() as stop_event:
        if options.drain:
            drain(jobs, stop_event)
        else:
            run(jobs, stop_event, options.interval_ms)


def _read_state(spark: SparkSession, options: argparse.Namespace) -> None:
    ledger = LedgerReader(spark, f"{options.checkpoint}/{STATE_QUERY}")
    batch_no = ledger.last_batch() if options.batch is None else options.batch
    if options.changed_since is not None:
        _write_or_show(
            ledger.differences(options.changed_since, batch_no), options.output
        )
    elif options.writes_since is not None:
        _write_or_show(ledger.changes(options.writes_since, batch_no), options.output)
    else:
        _write_or_show(ledger.read(batch_no), options.output)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    logs = (
        parse_topic(address).read(spark)
        for address in (options.quotes, options.contacts)
    )
    backfill_leads(
        *logs, options.output, options.hold_ms, options.as_of, options.strict
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        name: getattr(options, name) for name in options.query.__kwdefaults__ or ()
    }
    _write_or_show(options.query(spark, options.data_dir, **kwargs), options.output)


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


def _get_config_fields(job_cls: type[StreamJob]) -> list[dataclasses.Field]:
    return [field for field in dataclasses.fields(job_cls) if field.name != "spark"]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_help_kwargs(obj: object) -> dict[str, str]:
    return {"help": obj.__doc__.splitlines()[0], "description": obj.__doc__}


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that SIGINT and SIGTERM set instead of terminating the process."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
