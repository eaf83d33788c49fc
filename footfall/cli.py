"""The command line: one command for each job. Run ``python -m footfall --help``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.errors import DataError, IncompleteLoadError
from footfall.etl import (
    cleaning,
    extract,
    landing,
    polling,
    repairs,
    report,
    slices,
    star,
    updates,
)
from footfall.etl.refresh import ApiRefresh, Refresh
from footfall.functions.periods import Period
from footfall.plans import named_queries
from footfall.quality.polling import find_coverage_gaps
from footfall.session import build_session
from footfall.sources import events_api
from footfall.sources.feed_files import read_feed
from footfall.sources.inbox import read_inbox_stream
from footfall.storage import catalog
from footfall.storage.stages import BATCH_GRAINS, STAGES, Landing, StageStore
from footfall.storage.warehouse import Layout, Warehouse
from footfall.streaming.loading import DeduplicateFeed, IngestResponses, LoadStar
from footfall.streaming.slices import CountCountrySlices, WatchLateSlices
from footfall.streaming.visitors import ReportUserTypes, TrackIdentities, TrackSessions

Command = Callable[[SparkSession, Namespace], None]

# Each streaming job with the schema of its inbox and the option that it takes, if any.
_STREAMS = {
    "ingest": (IngestResponses, schemas.RESPONSES, "grain"),
    "dedup": (DeduplicateFeed, schemas.FEED, "grain"),
    "late-slices": (WatchLateSlices, schemas.FEED, None),
    "star": (LoadStar, schemas.EVENTS, "countries"),
    "country-slices": (CountCountrySlices, schemas.EVENTS, "countries"),
    "identities": (TrackIdentities, schemas.EVENTS, None),
    "user-types": (ReportUserTypes, schemas.EVENTS, None),
    "sessions": (TrackSessions, schemas.EVENTS, None),
}

_SHARED_ARGUMENTS = {
    "landing": {"help": "folder of the landing table"},
    "stages": {"help": "folder of the raw and preprocess stages"},
    "warehouse": {"help": "folder of the star schema"},
    "events": {"help": "Parquet table of source events, such as LANDING/raw_events"},
    "root": {"help": "folder for everything that the job stores"},
    "--countries": {
        "required": True,
        "help": "Parquet table of country codes and names",
    },
    "--start": {"metavar": "TIME", "help": "YYYY-MM-DD HH:MM:SS"},
    "--end": {"metavar": "TIME", "help": "YYYY-MM-DD HH:MM:SS"},
    "--grain": {
        "choices": list(BATCH_GRAINS),
        "default": "day",
        "help": "size of a partition",
    },
    "--resume": {"action": "store_true", "help": "skip the steps that finished"},
}


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.names)


def _read_countries(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.countries:
        raise ValueError("this job needs --countries")
    return _read_parquet(spark, args.countries, schemas.COUNTRIES_SCHEMA)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Replace the landing table with a feed of JSON envelopes, or merge one into it."""
    feed = read_feed(spark, args.feed, args.layout)
    target = Landing(spark, args.landing)
    if args.merge:
        landing.merge_feed(feed, target)
    else:
        landing.load_feed(feed, target, strict=args.strict)
    print(
        f"{target.quarantine.read().count()} rejected lines are in {target.quarantine.path}"
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the landing events that pass the filters as JSON Lines."""
    envelopes = landing.export_events(
        Landing(spark, args.landing), args.event, args.timeperiod
    )
    envelopes.select("envelope").write.text(args.out)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch a period from the events API, or read recorded responses, into the raw stage."""
    period = Period.of_job(args.start, args.end)
    store = StageStore(spark, args.stages, args.grain)
    if args.responses:
        responses = _read_parquet(spark, args.responses, schemas.RESPONSES)
    else:
        period = period.in_whole_slices()
        requests = events_api.plan_requests(spark, args.endpoint, period)
        responses = events_api.fetch_responses(requests)
    fetches = extract.stage_responses(responses, store, period)
    n_problems = extract.problem_fetches(fetches).count()
    print(
        f"{n_problems} failed or incomplete fetches are in {store.fetch_problems.path}"
    )
    polling.require_no_gaps(find_coverage_gaps(fetches))


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Fetch the five-minute slices that the raw stage lacks, until caught up or for ever."""
    if args.endpoint:
        source = polling.ApiSource(args.endpoint)
    else:
        source = polling.TableSource(
            lambda: _read_parquet(spark, args.events, schemas.EVENTS)
        )
    poller = polling.Poller(StageStore(spark, args.stages, args.grain), source)
    period = poller.open_period(Period.of_job(args.start, args.end))
    if args.gaps_of:
        fetches = extract.parse_responses(
            _read_parquet(spark, args.gaps_of, schemas.RESPONSES)
        )
        poller.plan(period)
        poller.plan_gaps(find_coverage_gaps(fetches))
    if args.follow:
        poller.follow(period.start)
    else:
        poller.catch_up(period)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw stage from a table of events, in five-minute batches."""
    period = Period.of_job(args.start, args.end)
    store = StageStore(spark, args.stages, args.grain)
    slices.backfill(_read_parquet(spark, args.events, schemas.EVENTS), store, period)


def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Empty one stage."""
    StageStore(spark, args.stages).truncate(args.stage)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the whole raw stage into the preprocess stage."""
    store = StageStore(spark, args.stages)
    countries = _read_countries(spark, args)
    summary = cleaning.clean_store(store, countries, strict=args.strict)
    print(
        f"{summary.n_conflict} rows were in conflict and {summary.n_deleted} were deleted"
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Carry new or refetched days of the raw stage into the preprocess stage and the warehouse."""
    store = StageStore(spark, args.stages)
    countries = _read_countries(spark, args)
    days = {f"{day:%Y%m%d}" for day in args.day or ()}
    days = days or store.batch_days(Period.of_job(args.start, args.end))
    if args.warehouse:
        revised = updates.update_warehouse(
            store, days, countries, Warehouse(spark, args.warehouse)
        )
        print(f"{revised.count()} facts changed")
    else:
        print(
            f"{updates.update_stage(store, days, countries).count()} cleaned rows changed"
        )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the five warehouse tables and create them empty."""
    Warehouse(spark, args.warehouse).reset(
        layout=Layout(args.date_keys, args.time_grain)
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Make the five stored tables known to the catalog under the warehouse's name."""
    catalog.register_tables(Warehouse(spark, args.warehouse), args.name)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the preprocess stage into the warehouse."""
    cleaned = StageStore(spark, args.stages).preprocess.read()
    load = star.append_events if args.append else star.load_star
    load(cleaned, _read_countries(spark, args), Warehouse(spark, args.warehouse))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate dimension members, or give anonymous facts their visitor's first user."""
    repair = (
        repairs.merge_members
        if args.what == "members"
        else repairs.fill_anonymous_facts
    )
    repair(Warehouse(spark, args.warehouse))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the facts with all their attributes as one wide table beside the star."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.wide.overwrite(
        star.wide_facts(warehouse.read_complete(), _read_countries(spark, args))
    )
    print(warehouse.wide.path)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write events per country and events by user type."""
    stored = Warehouse(spark, args.warehouse).read_complete()
    print(report.write_report(stored, args.out, args.format))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the whole pipeline, from a table of events to the report."""
    period = Period.of_job(args.start, args.end)
    source = _read_parquet(spark, args.events, schemas.EVENTS)
    refresh = Refresh(
        spark, args.root, source, _read_countries(spark, args), period, args.grain
    )
    refresh.run(resume=args.resume)
    print(refresh.report_location)


def _refresh_api(spark: SparkSession, args: Namespace) -> None:
    """Run the whole pipeline, from the events API or its recorded responses to the report."""
    period = Period.of_job(args.start, args.end)
    if args.responses:
        source = _read_parquet(spark, args.responses, schemas.RESPONSES)
        transport = None
    else:
        source = events_api.plan_requests(spark, args.endpoint, period)
        transport = events_api.http_get
    inputs = source, _read_countries(spark, args), period, args.grain
    refresh = ApiRefresh(
        spark, args.root, *inputs, strict=args.strict, transport=transport
    )
    refresh.run(resume=args.resume)
    for table in (refresh.stages.fetch_problems, refresh.stages.fetch_gaps):
        print(f"{table.read().count()} rows are in {table.path}")
    print(refresh.report_location)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder into which Parquet files arrive."""
    job_type, schema, option = _STREAMS[args.job]
    options = {}
    if option == "countries":
        options[option] = _read_countries(spark, args)
    elif option and args.grain:
        options[option] = args.grain
    stream = read_inbox_stream(spark, args.inbox, schema, args.max_files)
    job_type(spark, args.root, **options).start(
        stream, drain=args.drain
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset folder."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Command, *shared: str) -> argparse.ArgumentParser:
        title = job.__name__[1:].replace("_", "-")
        command = commands.add_parser(title, help=job.__doc__, description=job.__doc__)
        command.set_defaults(run=job)
        for name in shared:
            command.add_argument(name, **_SHARED_ARGUMENTS[name])
        return command

    command = add(_land, "landing")
    command.add_argument("feed", help="file or folder of the feed")
    command.add_argument(
        "--layout", choices=["lines", "array", "parquet"], default="lines"
    )
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    mode.add_argument(
        "--merge", action="store_true", help="upsert instead of replacing"
    )

    command = add(_export, "landing")
    command.add_argument("out", help="new folder for the envelopes")
    command.add_argument("--event", help="exact event name")
    command.add_argument("--timeperiod", help="START::END, both included")

    def add_source(command: argparse.ArgumentParser, table: str, holding: str) -> None:
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--endpoint", action="append", help="base URL of a server; repeatable"
        )
        source.add_argument(table, help=f"Parquet table of {holding}")

    command = add(_extract, "stages", "--start", "--end", "--grain")
    add_source(command, "--responses", "recorded responses")

    command = add(_poll, "stages", "--start", "--end", "--grain")
    add_source(command, "--events", "source events")
    command.add_argument(
        "--gaps-of", help="also fetch what these recorded responses lack"
    )
    command.add_argument(
        "--follow", action="store_true", help="go on every five minutes"
    )

    add(_backfill, "events", "stages", "--start", "--end", "--grain")
    add(_truncate, "stages").add_argument("stage", type=str.lower, choices=STAGES)

    command = add(_clean, "stages", "--countries")
    command.add_argument(
        "--strict", action="store_true", help="fail on an unknown country"
    )
    command = add(_update, "stages", "--countries", "--start", "--end")
    command.add_argument(
        "--day", type=date.fromisoformat, action="append", help="YYYY-MM-DD"
    )
    command.add_argument("--warehouse", **_SHARED_ARGUMENTS["warehouse"])

    command = add(_reset, "warehouse")
    command.add_argument(
        "--date-keys", type=int, default=Layout.date_keys, help="per partition"
    )
    command.add_argument(
        "--time-grain", choices=["month", "day", "hour"], default="month"
    )
    add(_register, "warehouse").add_argument(
        "name", help="database in which the tables appear"
    )
    command = add(_load, "stages", "warehouse", "--countries")
    command.add_argument(
        "--append", action="store_true", help="keep stored facts and keys"
    )
    add(_repair, "warehouse").add_argument("what", choices=["members", "users"])
    add(_publish, "warehouse", "--countries")

    command = add(_report, "warehouse")
    command.add_argument(
        "out", help="folder under which each part of the report gets its own"
    )
    command.add_argument("--format", choices=["parquet", "csv"], default="csv")

    add(
        _refresh,
        "events",
        "root",
        "--countries",
        "--start",
        "--end",
        "--grain",
        "--resume",
    )
    command = add(
        _refresh_api, "root", "--countries", "--start", "--end", "--grain", "--resume"
    )
    add_source(command, "--responses", "recorded responses")
    command.add_argument(
        "--strict", action="store_true", help="fail on a stretch without a fetch"
    )

    command = add(_stream)
    command.add_argument(
        "--grain", choices=list(BATCH_GRAINS), help="for ingest and dedup"
    )
    command.add_argument("job", choices=list(_STREAMS))
    command.add_argument("inbox", help="folder to watch")
    command.add_argument("root", **_SHARED_ARGUMENTS["root"])
    command.add_argument(
        "--countries", help="country list, for star and country-slices"
    )
    command.add_argument(
        "--max-files", type=int, help="most files to take in one increment"
    )
    command.add_argument(
        "--drain", action="store_true", help="stop once no input is left"
    )

    command = add(_query)
    command.add_argument(
        "name", choices=list(named_queries()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("data_dir", help="folder with one <table>.parquet per input")
    command.add_argument(
        "--out", help="new folder for the whole result; else a few rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad arguments and refused data end it with a message and status 1."""
    args = build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (DataError, IncompleteLoadError, ValueError) as problem:
        raise SystemExit(f"footfall: {problem}") from problem
