"""The command line. A scheduler calls ``run`` once a day; the other commands are for backfills, repairs and reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epistrata.countries import CountryRules, default_rules
from epistrata.jobs import (
    bronze,
    catalog,
    daily,
    gold,
    maintenance,
    migration,
    revisions,
    silver,
)
from epistrata.operators import marts, quality
from epistrata.operators.conform import Precedence
from epistrata.plans import (
    analysis,
    auditing,
    cleaning,
    ingestion,
    modelling,
    reporting,
    streams,
)
from epistrata.schedule import FULL_SCHEDULE, Schedule
from epistrata.session import build_session
from epistrata.sources.data_folder import EXPORT_NAMES, DataFolder
from epistrata.sources.download import download
from epistrata.sources.landing import Source
from epistrata.sources.schemas import references_layer
from epistrata.sources.store import DEFAULT_PARTITION_DAYS, Store
from epistrata.streaming import boards, layers
from epistrata.streaming.runner import table_stream
from epistrata.tables import CONFORMED, LAYER_TABLES, RAW, Table

PLANS = {
    name: plan
    for module in (
        ingestion,
        cleaning,
        modelling,
        reporting,
        auditing,
        analysis,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
CREATING_COMMANDS = ("init", "migrate", "run", "ingest", "backfill", "stream")
GOLD_LOADS = {
    "catch-up": gold.catch_up,
    "new-dates": gold.load_new_dates,
    "affected": gold.refresh_affected,
    "full": gold.load_all,
}


class Commands:
    """One method per command; its docstring is its help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.failed = False

    @property
    def store(self) -> Store:
        store = Store(self.spark, self.options.store, self.options.partition_days)
        if (
            self.options.command.__name__ not in CREATING_COMMANDS
            and not store.snapshot().version
        ):
            raise SystemExit(f"There is no store at {store.root.path}")
        return store

    @property
    def rules(self) -> CountryRules:
        return (
            DataFolder(self.spark, self.options.rules).rules()
            if self.options.rules
            else default_rules(self.spark)
        )

    @property
    def source(self) -> Source:
        landing = self.options.landing
        if landing.startswith(("http://", "https://")):
            return partial(download, self.spark, landing)
        data = DataFolder(self.spark, landing)
        return data.scratch_landing if data.has_archive() else landing

    def init(self) -> None:
        """Create the store afresh, empty or with a copy of exported tables."""
        data = self.options.copy and DataFolder(self.spark, self.options.copy)
        catalog.create_store(
            self.store, data and {table: data.read(table) for table in LAYER_TABLES}
        )

    def migrate(self) -> None:
        """Move exported tables into an empty store, setting aside the rows that break its constraints."""
        data = DataFolder(self.spark, self.options.data_dir)
        _print_json(
            migration.migrate(
                self.store,
                {
                    table: (name, data.read(table))
                    for table, name in EXPORT_NAMES.items()
                },
            )
        )

    def run(self) -> None:
        """Run the daily chain: landing folder, raw table, conformed table, star."""
        options = self.options
        _print_json(
            asdict(
                daily.run(
                    self.store,
                    self.source,
                    self.rules,
                    options.days,
                    options.precedence,
                )
            )
        )

    def ingest(self) -> None:
        """Load the files of the given days that the raw table lacks."""
        _print_json(
            asdict(bronze.ingest_days(self.store, self.source, self.options.days))
        )

    def backfill(self) -> None:
        """Load the files after the latest stored one, going on past files that fail."""
        _print_json(
            asdict(
                bronze.backfill(
                    self.store,
                    self.source,
                    self.options.days,
                    self.options.files_per_commit,
                )
            )
        )

    def reload(self) -> None:
        """Replace the stored files of the given days by the publisher's present version, up to the conformed table."""
        _print_json(
            asdict(
                revisions.reload_files(
                    self.store, self.source, self.rules, self.options.days
                )
            )
        )

    def release(self) -> None:
        """Carry the held-back files through to the star, with their blank-country rows sent to quarantine."""
        _print_json(
            [
                asdict(report)
                for report in daily.reprocess_blocked_files(self.store, self.rules)
            ]
        )

    def silver(self) -> None:
        """Conform the unprocessed raw files. Fails if validation refuses the batch."""
        if self.options.full:
            report = silver.load_all(self.store, self.rules)
        else:
            report = silver.load_pending(
                self.store, self.rules, self.options.gate, self.options.precedence
            )
        _print_json(asdict(report))
        self.failed = report.refused

    def gold(self) -> None:
        """Load the star from the conformed table."""
        _print_json(asdict(GOLD_LOADS[self.options.mode](self.store)))
        maintenance.run_maintenance(self.store)

    def publish(self) -> None:
        """Keep the schemas bronze, silver and gold in Spark's catalog pointing at this store."""
        catalog.publish_schemas(self.store)

    def repair(self) -> None:
        """Repair what earlier loads left behind."""
        repairs = {
            "reloads": lambda: {"files": maintenance.drop_earlier_loads(self.store)},
            "aliases": lambda: {
                "rows": maintenance.reapply_country_rules(self.store, self.rules)
            },
            "locations": lambda: {
                "facts": maintenance.merge_duplicate_locations(self.store)
            },
            "measures": lambda: {"facts": maintenance.backfill_measures(self.store)},
        }
        _print_json(repairs[self.options.what]())

    def stream(self) -> None:
        """Keep tables current from a landing folder (all, bronze) or from a growing Parquet folder (the others)."""
        store = self.store
        source = self.options.source
        interval = self.options.interval
        starts = {
            "all": lambda: layers.files_to_star(store, source, self.rules, interval),
            "bronze": lambda: layers.files_to_raw(store, source, interval),
            "silver": lambda: layers.raw_to_conformed(
                store, self._arrivals(RAW), self.rules, interval
            ),
            "gold": lambda: layers.conformed_to_star(
                store, self._arrivals(CONFORMED), interval
            ),
            "country-totals": lambda: boards.start_country_totals_stream(
                store, self._arrivals(CONFORMED), interval
            ),
            "load-monitor": lambda: boards.start_load_monitor_stream(
                store, self._arrivals(RAW), interval
            ),
        }
        starts[self.options.what]().awaitTermination()

    def check(self) -> None:
        """Run the eleven acceptance tests. Fails if any of them does."""
        options = self.options
        results = catalog.run_acceptance_tests(
            self.store.snapshot(), self.rules, options.days, options.min_raw_rows
        )
        tests = [test.asDict() for test in results.collect()]
        _print_json(tests)
        self.failed = not all(test["passed"] for test in tests)

    def sql(self) -> None:
        """Run Spark SQL over the store's tables and views, by their own names or as in gold.v_global_daily_cases."""
        if references_layer(self.options.text):
            self.store.define_schemas()
        tables = catalog.read_all_tables(self.store.snapshot())
        self._deliver(
            catalog.run_sql(
                self.spark, tables, self.options.text, self.options.parameters
            )
        )

    def charts(self) -> None:
        """Give the points of the dashboard's three charts."""
        self._deliver(marts.chart_points(catalog.define_views(self.store.snapshot())))

    def report(self) -> None:
        """Run a ready-made plan over exported tables or, if it only reads the layers, over a store."""
        self._deliver(PLANS[self.options.name](self.spark, self.options.data_dir))

    def unused(self) -> None:
        """List the store's folders that have been replaced, for removal while no job is running."""
        _print_json(self.store.unused_folders())

    def _arrivals(self, table: Table) -> DataFrame:
        return table_stream(self.spark, table, self.options.source)

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epistrata").setLevel(logging.INFO)
    commands = Commands(build_session(options.master), options)
    options.command(commands)
    return int(commands.failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epistrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--rules",
        help="folder with country_aliases.parquet and excluded_entities.parquet",
    )
    parser.add_argument(
        "--partition-days",
        type=int,
        default=DEFAULT_PARTITION_DAYS,
        help="for a new store",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(command=method)
        for name in positionals:
            sub.add_argument(name)
        return sub

    command(Commands.init, "store").add_argument(
        "--copy", metavar="DATA_DIR", help="folder of exported tables"
    )

    run = command(Commands.run, "store", "landing")
    _add_enum_argument(run, "--precedence", Precedence.FILE_DATE)
    for sub in (
        run,
        command(Commands.ingest, "store", "landing"),
        command(Commands.reload, "store", "landing"),
    ):
        sub.add_argument(
            "days", type=_days, help="a day such as 2021-03-01, or a range FIRST..LAST"
        )

    backfill = command(Commands.backfill, "store", "landing")
    backfill.add_argument(
        "--files-per-commit",
        type=int,
        default=100,
        help="the most that a stop can undo",
    )

    conform = command(Commands.silver, "store")
    conform.add_argument(
        "--full", action="store_true", help="rebuild the table from all raw rows"
    )
    _add_enum_argument(conform, "--gate", silver.Gate.BATCH)
    _add_enum_argument(conform, "--precedence", Precedence.LOAD_ORDER)

    command(Commands.gold, "store").add_argument(
        "--mode", choices=GOLD_LOADS, default="catch-up"
    )
    command(Commands.repair, "store").add_argument(
        "what", choices=["reloads", "aliases", "locations", "measures"]
    )
    command(Commands.migrate, "store", "data_dir")
    for method in (Commands.release, Commands.publish, Commands.unused):
        command(method, "store")

    stream = command(Commands.stream, "store")
    stream.add_argument(
        "what",
        choices=["all", "bronze", "silver", "gold", "country-totals", "load-monitor"],
    )
    stream.add_argument("source")
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when all that has arrived is done',
    )

    check = command(Commands.check, "store")
    check.add_argument("--min-raw-rows", type=int, default=quality.MIN_RAW_ROWS)
    for sub in (backfill, check):
        sub.add_argument(
            "--days",
            type=_days,
            default=FULL_SCHEDULE,
            help="FIRST..LAST; by default the whole schedule",
        )

    sql = command(Commands.sql, "store", "text")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help='JSON such as {"files": ["03-01-2021.csv"]}',
    )
    report = command(Commands.report, "data_dir")
    report.add_argument("name", choices=PLANS, metavar="name", help=", ".join(PLANS))
    for sub in (sql, report, command(Commands.charts, "store")):
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to show when there is no --output",
        )
    return parser


def _add_enum_argument(
    parser: argparse.ArgumentParser, flag: str, default: Enum
) -> None:
    choices = type(default)
    metavar = "|".join(choice.value for choice in choices)
    parser.add_argument(
        flag, type=choices, default=default, metavar=metavar, help=choices.__doc__
    )


def _days(text: str) -> Schedule:
    first, _, last = text.partition("..")
    try:
        schedule = Schedule(
            date.fromisoformat(first), date.fromisoformat(last or first)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected YYYY-MM-DD or FIRST..LAST: {error}"
        ) from error
    if schedule.last < schedule.first:
        raise argparse.ArgumentTypeError("the last day lies before the first")
    return schedule


def _print_json(report: dict | list) -> None:
    print(json.dumps(report, indent=2))
