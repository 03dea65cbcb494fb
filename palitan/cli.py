"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from palitan import defaults, plans
from palitan.clock import today
from palitan.jobs import export, ingest, load, publish, refresh
from palitan.jobs.serve import Dashboard
from palitan.operators import alerts, quality, reports
from palitan.operators.series import build_daily_series
from palitan.operators.valuation import RateHistory
from palitan.session import build_session
from palitan.sources import inputs, landing
from palitan.sources.tables import APPENDED_TABLES, RATES, RAW_TABLES
from palitan.sources.warehouse import IncompleteWriteError, Warehouse
from palitan.streaming import bookings, monitors, rates

FEEDS = {
    "rates": load.RATE_FEED,
    "cross-rates": load.CROSS_RATE_FEED,
    "cpi": load.CPI_FEED,
}
LAYOUT_READERS = {
    "parquet": landing.read_documents,
    "bundles": landing.read_bundles,
    "responses": landing.read_responses,
}
STREAMS = {
    "ingest": (inputs.DOCUMENTS, rates.stream_ingest),
    "alerts": (inputs.DOCUMENTS, rates.stream_alerts),
    "rates": (inputs.RATE_RECORDS, rates.stream_load),
    "cards": (inputs.RATE_LOADS, rates.stream_cards),
    "bookings": (inputs.CONTRACTS, bookings.stream_bookings),
    "fetch-health": (inputs.DOCUMENTS, monitors.stream_fetch_health),
    "outages": (inputs.DOCUMENTS, monitors.stream_outages),
}

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "documents": {"help": "the landed documents"},
    "feed": {"choices": FEEDS},
    "records": {"help": "a Parquet file or folder of records"},
    "job": {"choices": STREAMS},
    "inbox": {"help": "the folder that Parquet files arrive in"},
    "plan": {
        "choices": plans.discover_plans(),
        "metavar": "plan",
        "help": "see the plans command",
    },
    "data_dir": {"help": "the folder of input tables"},
    "out_dir": {"help": "the folder to write to"},
    "--out": {
        "help": "a new folder to write the result to as Parquet, instead of printing it"
    },
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the stored tables",
    },
    "--layout": {
        "choices": LAYOUT_READERS,
        "default": "parquet",
        "help": "how the documents are stored",
    },
    "--mode": {
        "choices": ingest.MODES,
        "default": "all",
        "help": "the sources to read",
    },
    "--first-year": {"type": int, "default": defaults.FIRST_HISTORY_YEAR},
    "--load-id": {
        "help": "names this batch, so that a second attempt resumes the first"
    },
    "--skip-refresh": {"action": "store_true", "help": "leave the marts as they are"},
    "--after-load": {
        "metavar": "LOAD_ID",
        "help": "update only what this load of rates changed, in marts built for the same day",
    },
    "--start": {**_DATE_ARG_OPTIONS, "required": True},
    "--end": {**_DATE_ARG_OPTIONS, "required": True},
    "--as-of": {
        **_DATE_ARG_OPTIONS,
        "help": "the day to report on (default: today in UTC)",
    },
    "--pairs": {
        "nargs": "+",
        "default": defaults.MAJOR_PAIRS,
        "help": "the pairs to expect",
    },
    "--pair": {"help": "the only pair to show, such as USD/PHP"},
    "--years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "of the chart",
    },
    "--contracts": {"help": "a Parquet file or folder of contracts to value"},
    **{
        f"--{name}": {"help": f"a Parquet file or folder of {name} records"}
        for name in FEEDS
    },
    "--corrections": {
        "help": "for the ingest stream, a second inbox with rate records"
    },
    "--threshold": {
        "type": float,
        "default": defaults.ALERT_THRESHOLD_PCT,
        "help": "in percent",
    },
    "--format": {"choices": export.FORMATS, "default": "parquet"},
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Invalid arguments or paths exit with code 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("palitan").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        IncompleteWriteError,
        ValueError,
    ) as error:
        parser.error(str(error))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="palitan", description="Exchange-rate jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *arguments: str
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        command.set_defaults(run=handler, as_of=today())

    document_args = ("documents", "--warehouse", "--layout")
    ingest_options = (
        "--mode",
        "--first-year",
        "--load-id",
        "--skip-refresh",
        "--as-of",
    )
    add_command("ingest", _ingest, *document_args, *ingest_options)
    add_command("backfill", _backfill, *document_args, "--start", "--end")
    add_command("load", _load, "feed", "records", "--warehouse")
    add_command("refresh", _refresh, "--warehouse", "--as-of", "--after-load")
    add_command("check", _check, "--warehouse", "--as-of", "--pairs")
    add_command("status", _status, "--warehouse", "--as-of", "--rows")
    add_command(
        "alert", _alert, "--warehouse", "--as-of", "--pair", "--threshold", "--rows"
    )
    dashboard_options = ("--pair", "--years", "--threshold", "--contracts", "--rows")
    add_command("dashboard", _dashboard, "--warehouse", *dashboard_options)
    add_command("export", _export, "out_dir", "--warehouse", "--format")
    feed_options = (f"--{name}" for name in FEEDS)
    add_command(
        "publish",
        _publish,
        "out_dir",
        "--warehouse",
        "--format",
        "--as-of",
        *feed_options,
    )
    stream_options = ("--every", "--as-of", "--threshold", "--corrections")
    add_command("stream", _stream, "job", "inbox", "--warehouse", *stream_options)
    add_command("compact", _compact, "--warehouse")
    add_command("plans", _list_plans)
    add_command("run", _run, "plan", "data_dir", "--as-of", "--out", "--rows")
    return parser


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _get_existing_warehouse(args: Namespace) -> Warehouse:
    return Warehouse.existing(build_session(), args.warehouse)


def _read_documents(args: Namespace) -> DataFrame:
    spark = build_session()
    if args.layout == "parquet":
        inputs.DOCUMENTS.require_columns(spark, args.documents)
    return LAYOUT_READERS[args.layout](spark, args.documents)


def _rows(source: inputs.InputTable, path: str) -> DataFrame:
    spark = build_session()
    source.require_columns(spark, path)
    return source.read_path(spark, path)


def _ingest(args: Namespace) -> None:
    """Ingest landed documents, then rebuild the marts."""
    ingest.run_daily_ingest(
        _read_documents(args),
        _get_warehouse(args),
        args.as_of,
        args.mode,
        skip_refresh=args.skip_refresh,
        first_year=args.first_year,
        load_id=args.load_id,
    )


def _backfill(args: Namespace) -> None:
    """Backfill a date range from landed history payloads."""
    ingest.backfill(_read_documents(args), _get_warehouse(args), args.start, args.end)


def _load(args: Namespace) -> None:
    """Validate and upsert a batch of records."""
    feed = FEEDS[args.feed]
    load.load_records(feed, _rows(feed.records, args.records), _get_warehouse(args))


def _refresh(args: Namespace) -> None:
    """Rebuild the three marts, or update them incrementally after a load."""
    warehouse = _get_existing_warehouse(args)
    if args.after_load:
        refresh.update_marts(
            warehouse, warehouse.read_written(RATES, args.after_load), args.as_of
        )
    else:
        refresh.refresh_from_warehouse(warehouse, args.as_of)


def _check(args: Namespace) -> int:
    """Run the data quality checks on the stored marts; exit with code 1 if any check fails."""
    results = publish.run_quality_checks(
        _get_existing_warehouse(args), args.as_of, args.pairs
    )
    for relation, column, check, failures in results:
        print(
            f"{'FAIL' if failures else 'ok':4} {relation}.{column} {check}: {failures}"
        )
    return int(any(result.failures for result in results))


def _status(args: Namespace) -> None:
    """Show the size and freshness of the raw tables, and the latest rates."""
    warehouse = _get_existing_warehouse(args)
    quality.get_raw_table_status(*map(warehouse.read, RAW_TABLES)).show(truncate=False)
    latest_rates = reports.get_latest_rates(warehouse.read(RATES), args.as_of)
    latest_rates.orderBy("currency_pair").show(args.rows, truncate=False)


def _alert(args: Namespace) -> None:
    """Check each pair's day-over-day change, showing triggered alerts first."""
    stored_rates = _get_existing_warehouse(args).read(RATES)
    if args.pair is not None:
        stored_rates = stored_rates.filter(stored_rates.currency_pair == args.pair)
    results = alerts.check_daily_alerts(stored_rates, args.as_of, args.threshold)
    results.orderBy(results.triggered.desc(), "currency_pair").show(
        args.rows, truncate=False
    )


def _dashboard(args: Namespace) -> None:
    """Show the cards, the cross-rate board, the chart and contract values from the stored marts."""
    years = tuple(args.years or (defaults.FIRST_CHART_YEAR, args.as_of.year))
    dashboard = Dashboard(
        _get_existing_warehouse(args), years, args.threshold, args.pair
    )
    panels = [dashboard.cards(), dashboard.board(), dashboard.chart()]
    panels = [
        panel.orderBy(panel.rate_date.desc(), "currency_pair") for panel in panels
    ]
    if args.contracts:
        valuations = dashboard.contract_values(_rows(inputs.CONTRACTS, args.contracts))
        panels.append(valuations.orderBy("contract_id"))
    for panel in panels:
        panel.show(args.rows, truncate=False)


def _export(args: Namespace) -> None:
    """Export the report's four datasets from the stored marts."""
    export.export_from_marts(_get_existing_warehouse(args), args.out_dir, args.format)


def _publish(args: Namespace) -> int:
    """Load records, then refresh, check and export; exit with code 1 if a mart fails a check."""
    paths = {
        feed: getattr(args, name.replace("-", "_")) for name, feed in FEEDS.items()
    }
    records = {feed: _rows(feed.records, path) for feed, path in paths.items() if path}
    warehouse = _get_warehouse(args) if records else _get_existing_warehouse(args)
    manifest = publish.load_and_publish(
        records, warehouse, args.out_dir, args.as_of, args.format
    )
    return int(not manifest.filter("failed_checks > 0").isEmpty())


def _stream(args: Namespace) -> None:
    """Process the files that have arrived since this stream last ran."""
    warehouse = _get_warehouse(args)
    source, start_job = STREAMS[args.job]
    options = {"every": args.every}
    streams = [source.read_stream(warehouse.spark, args.inbox)]
    if args.corrections:
        if args.job != "ingest":
            raise ValueError("only the ingest stream takes --corrections")
        streams.append(
            inputs.RATE_RECORDS.read_stream(warehouse.spark, args.corrections)
        )
        start_job = rates.stream_corrected_rates
    elif args.job == "alerts":
        options["threshold_pct"] = args.threshold
    elif args.job == "cards":
        options["as_of"] = args.as_of
    elif args.job == "bookings":
        options["history"] = RateHistory(
            build_daily_series(warehouse.read(RATES), args.as_of)
        )
    start_job(*streams, warehouse, **options).awaitTermination()


def _compact(args: Namespace) -> None:
    """Compact small files in the reject and log tables. Run only when no job is writing to them."""
    warehouse = _get_existing_warehouse(args)
    for table in APPENDED_TABLES:
        warehouse.compact(table)


def _list_plans(_args: Namespace) -> None:
    """List the built-in plans and their descriptions."""
    for name, plan in plans.discover_plans().items():
        print(f"{name:28} {plan.__doc__}")


def _run(args: Namespace) -> None:
    """Run a built-in plan on a folder of input tables."""
    plan = plans.discover_plans()[args.plan]
    options = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(plan).parameters else {}
    )
    result = plan(build_session(), args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
