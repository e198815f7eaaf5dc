"""The command line: each job as a subcommand, for a person or a scheduler to call.

A job that fails raises, so the process ends with a status other than 0.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tellerlake import catalog
from tellerlake.functions.clock import run_date
from tellerlake.governance.erasure import erase_customers, find_churned_customers
from tellerlake.governance.registration import register_sources
from tellerlake.operators.scd2 import DEFERRED, IMMEDIATE
from tellerlake.plans import backfills, dimensions
from tellerlake.plans.audit import raise_on_failure
from tellerlake.plans.batch_run import LAYERS, BatchRun
from tellerlake.plans.bootstrap import create_missing_tables, replace_config_table
from tellerlake.plans.bronze import BronzeLoader, QualityCheck, get_configured_loads
from tellerlake.plans.capture import ChangeCapture
from tellerlake.plans.gold import run_gold
from tellerlake.plans.silver import run_silver
from tellerlake.quality.health import compute_load_health
from tellerlake.quality.rules import get_active_rules, build_rule_report
from tellerlake.quality.screens import QualityGate, Quarantine
from tellerlake.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    CDC_CONFIG,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    INGESTION_CONFIG,
    MESSAGES,
    QUALITY_RULES,
    SOURCES,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    SourceTable,
)
from tellerlake.session import build_session
from tellerlake.sources.jdbc import JdbcSource
from tellerlake.sources.queue import read_kafka_stream, read_parquet_stream
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming import accounts, ingest, settlement, upserts, windows
from tellerlake.streaming.catch_up import catch_up
from tellerlake.streaming.job import StreamJob

log = logging.getLogger(__name__)

_LIVE_VIEWS = {
    "account-state": accounts.account_state_job,
    "sessions": accounts.sessions_job,
    "alerts": accounts.alerts_job,
    "minute-totals": windows.minute_totals_job,
    "closed-minutes": windows.closed_minutes_job,
    "velocity": windows.velocity_job,
    "lateness": windows.lateness_job,
    "unique-events": upserts.unique_events_job,
    "fact": upserts.fact_upsert_job,
    "settlements": lambda warehouse, events: settlement.settlement_job(
        warehouse, events, _read_landing_stream(warehouse, TRANSACTIONS)
    ),
}
_TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}
_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(Warehouse(spark, args.folder), args)


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables that are missing, with a starting configuration."""
    log.info("created tables: %s", create_missing_tables(warehouse))


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Before init, start a table from Parquet files exported elsewhere. They are never changed."""
    warehouse.table(_TABLES[args.table]).create(adopt=args.path)


def _configure(warehouse: Warehouse, args: Namespace) -> None:
    """Replace a configuration table with the array of rows in a JSON file."""
    replace_config_table(warehouse, _TABLES[args.table], args.path)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run capture, Bronze, Silver and Gold. Repeat the start time to resume a run that stopped."""
    create_missing_tables(warehouse)
    log.info("to resume this run, pass --run-ts %s", args.run_ts.isoformat())
    capture = _build_change_capture(warehouse, args) if args.source else None
    screen = _build_quality_check(warehouse, args)
    run = BatchRun(
        warehouse,
        args.run_ts,
        capture,
        screen=screen,
        policy=args.policy,
        listed_keys=args.listed_keys,
    )
    run.run(args.through)


def _capture(warehouse: Warehouse, args: Namespace) -> None:
    """Land the core database's changes since the stored watermarks, then move those."""
    _build_change_capture(warehouse, args).run(args.run_ts).show(truncate=False)


def _bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load and audit every configured table, and fail afterwards if one of them did."""
    loader = BronzeLoader(
        warehouse,
        args.run_ts,
        _build_quality_check(warehouse, args),
        listed_keys=args.listed_keys,
    )
    loads = get_configured_loads(warehouse)
    raise_on_failure(
        loader.resume_last_run(loads)[1] if args.resume else loader.load_all(loads)
    )


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """Merge Bronze into both dimensions and the fact."""
    log.info(
        "merged: %s",
        run_silver(warehouse, args.run_ts, args.policy, incremental=not args.full),
    )


def _gold(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the four marts for the day of the run."""
    run_gold(warehouse, run_date(args.run_ts))


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream queue messages into Bronze, the late events and the dead letters."""
    _run_stream(
        ingest.ingest_job(warehouse, _read_message_stream(warehouse.spark, args)), args
    )


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest what the queue holds, merge it into the fact, and publish the transaction marts."""
    catch_up(warehouse, _read_message_stream(warehouse.spark, args), args.run_ts)


def _live(warehouse: Warehouse, args: Namespace) -> None:
    """Keep one live view up to date from the queue's valid messages."""
    events = ingest.parse_valid_events(_read_message_stream(warehouse.spark, args))
    _run_stream(_LIVE_VIEWS[args.view](warehouse, events), args)


def _history(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a dimension's full history, dated by when changes happened, up to date as files land."""
    dimension = _DIMENSIONS[args.dimension]
    _run_stream(
        upserts.history_job(
            warehouse, dimension, _read_landing_stream(warehouse, dimension.source)
        ),
        args,
    )


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Move dead letters that only lack a currency or merchant into Bronze."""
    log.info("replayed %d dead letters", ingest.replay_dead_letters(warehouse).count())


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Recreate the daily balances and high-value snapshots of a past span."""
    backfills.backfill_balances(
        warehouse, warehouse.read(ACCOUNTS.landing), args.first, args.last
    )
    backfills.backfill_fraud_indicators(
        warehouse, warehouse.read(FACT_TRANSACTIONS), args.first, args.last
    )


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Remove doubled versions, gaps and overlaps from both dimensions."""
    for dimension in DIMENSIONS:
        dimensions.repair_dimension(warehouse, dimension)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Pack small folders, and list the data and manifests that have expired."""
    for table in catalog.list_stored_tables(warehouse):
        table.compact(args.max_folders)
        for path in table.expired_paths(args.keep_versions):
            print(path)


def _register(warehouse: Warehouse, args: Namespace) -> None:
    """Add a Bronze load for every captured table that has none, and say which could not be added."""
    _write_or_show(register_sources(warehouse, datetime.now(UTC)), args)


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase the personal data of customers who have left, and list the old copies that must be removed."""
    for path in erase_customers(
        warehouse, find_churned_customers(warehouse.read(ACCOUNTS.landing))
    ):
        print(path)


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Count the Bronze rows that break each active data-quality rule."""
    bronze = {name: warehouse.read(source.bronze) for name, source in SOURCES.items()}
    _write_or_show(build_rule_report(warehouse.read(QUALITY_RULES), bronze), args)


def _health(warehouse: Warehouse, args: Namespace) -> None:
    """Report the failures and freshness of every active load."""
    _write_or_show(
        compute_load_health(
            warehouse.read(INGESTION_CONFIG),
            warehouse.read(AUDIT_LOG),
            datetime.now(UTC),
        ),
        args,
    )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL over the stored tables."""
    catalog.create_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named report on a warehouse or an extract, or try a job on an extract."""
    query = catalog.QUERIES[args.name]
    parsers = {date: date.fromisoformat, datetime: _instant}
    parameters = inspect.signature(query).parameters.values()
    dates = {
        p.name: parsers[p.annotation] for p in parameters if p.annotation in parsers
    }
    if set(given := dict(args.date)) != set(dates):
        raise SystemExit(
            f"{args.name} takes the dates {list(dates)}, not {list(given)}"
        )
    _write_or_show(
        query(
            warehouse.spark,
            args.folder,
            **{name: dates[name](text) for name, text in args.date},
        ),
        args,
    )


def _build_change_capture(warehouse: Warehouse, args: Namespace) -> ChangeCapture:
    options = json.loads(args.source.read_text())
    source = JdbcSource(warehouse.spark, options.pop("url"), options, args.connections)
    return ChangeCapture(
        warehouse, source, look_back=timedelta(minutes=args.look_back_minutes)
    )


def _build_quality_check(warehouse: Warehouse, args: Namespace) -> QualityCheck | None:
    if args.quality is None:
        return None
    rules = get_active_rules(warehouse.read(QUALITY_RULES))
    return (
        QualityGate(rules) if args.quality == "gate" else Quarantine(warehouse, rules)
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return read_kafka_stream(spark, *args.kafka, **dict(args.option))
    return read_parquet_stream(spark, args.inbox, MESSAGES, **dict(args.option))


def _read_landing_stream(warehouse: Warehouse, source: SourceTable) -> DataFrame:
    return read_parquet_stream(
        warehouse.spark, warehouse.landing_path(source.name), source.landing
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.drain:
        job.drain()
    else:
        job.start().awaitTermination()


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tellerlake", description="A retail bank's lakehouse on PySpark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable[[Warehouse, Namespace], None], *options: Callable
    ) -> ArgumentParser:
        sub = subcommands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.add_argument("folder", help="the root of the warehouse")
        sub.set_defaults(job=job)
        for add_to in options:
            add_to(sub)
        return sub

    source = {
        "type": Path,
        "help": "a JSON file with the JDBC url and Spark's other JDBC options",
    }
    command(_init)
    settings = [spec.name for spec in (CDC_CONFIG, INGESTION_CONFIG, QUALITY_RULES)]
    for sub, tables in ((command(_adopt), _TABLES), (command(_configure), settings)):
        sub.add_argument("table", choices=tables)
        sub.add_argument("path")
    run = command(
        _run, _time_options, _capture_options, _bronze_options, _silver_options
    )
    run.add_argument("--source", **source)
    run.add_argument(
        "--through", choices=LAYERS, default="gold", help="the last layer to run"
    )
    command(_capture, _time_options, _capture_options).add_argument(
        "--source", required=True, **source
    )
    bronze = command(_bronze, _time_options, _bronze_options)
    bronze.add_argument(
        "--resume", action="store_true", help="only finish the last audited run"
    )
    silver = command(_silver, _time_options, _silver_options)
    silver.add_argument(
        "--full", action="store_true", help="merge all of Bronze, not only what is new"
    )
    command(_gold, _time_options)
    command(_ingest, _queue_options, _stream_options)
    command(_publish, _time_options, _queue_options)
    command(_live, _queue_options, _stream_options).add_argument(
        "view", choices=_LIVE_VIEWS
    )
    command(_history, _stream_options).add_argument("dimension", choices=_DIMENSIONS)
    command(_replay)
    backfill = command(_backfill)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    command(_repair)
    compact = command(_compact)
    compact.add_argument(
        "--max-folders", type=int, default=30, help="to tolerate per partition"
    )
    compact.add_argument(
        "--keep-versions",
        type=int,
        default=2000,
        help="of each table, for incremental runs",
    )
    command(_register, _output_options)
    command(_erase)
    command(_check, _output_options)
    command(_health, _output_options)
    command(_sql, _output_options).add_argument("statement")
    query = command(_query, _output_options)
    query.add_argument(
        "name",
        choices=sorted(catalog.QUERIES),
        metavar="name",
        help="one of those below",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in catalog.QUERIES.items()
    )
    query.add_argument(
        "--date",
        **_key_value_arg_spec(
            "a date or time that the query needs, such as report_date"
        ),
    )
    return parser


def _key_value_arg_spec(meaning: str) -> dict[str, Any]:
    return {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": meaning,
    }


def _time_options(parser: ArgumentParser) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    parser.add_argument(
        "--run-ts",
        type=_instant,
        default=now,
        help="the run's start; UTC unless stated",
    )


def _capture_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connections", type=int, default=8, help="to the database, per table"
    )
    parser.add_argument(
        "--look-back-minutes",
        type=int,
        default=0,
        help="to read again before a watermark",
    )


def _bronze_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quality",
        choices=["gate", "quarantine"],
        help="hold back bad tables, or bad rows",
    )
    parser.add_argument(
        "--listed-keys",
        action="store_true",
        help="read commas in a primary key as a list of columns",
    )


def _silver_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--defer-successors",
        dest="policy",
        action="store_const",
        const=DEFERRED,
        default=IMMEDIATE,
        help="ignore changes to or from null, and open a changed id's new version only in the next run",
    )


def _queue_options(parser: ArgumentParser) -> None:
    queue = parser.add_mutually_exclusive_group(required=True)
    queue.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    queue.add_argument(
        "--inbox", help="a folder in which Parquet files of messages arrive"
    )
    parser.add_argument(
        "--option",
        **_key_value_arg_spec(
            "an option of Spark's reader, such as maxOffsetsPerTrigger"
        ),
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drain", action="store_true", help="stop after what has arrived so far"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for all rows; otherwise the first ones are shown"
    )
