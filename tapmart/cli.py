"""The command line. The exit status is 0 on success, 1 if the data failed a check, and 2 for unusable input."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tapmart.models.checks import RAW_VALIDATOR, summarise_checks, profile_raw_taps
from tapmart.models.dimensions import extract_corridors, extract_stops
from tapmart.models.marts import CORRIDOR_MARTS, reconcile_trip_totals
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import with_time_slot
from tapmart.operators.union import union_with_label
from tapmart.plans.build import Build, build_warehouse
from tapmart.plans.gate import run_quality_gate
from tapmart.plans.history import TripHistory
from tapmart.plans.incremental import IncrementalDailyMart
from tapmart.plans.ingest import (
    RAW_LINES,
    CsvLoad,
    bootstrap_warehouse,
    load_csv,
    open_csv_load,
    refresh_seeds,
)
from tapmart.plans.publish import publish_validated
from tapmart.plans.restatement import RestatedMarts
from tapmart.plans.selectors import Selector
from tapmart.plans.serve import PANELS, register_warehouse_views, serve_panel
from tapmart.plans.snapshots import update_name_history
from tapmart.plans.upsert import CurrentTransactions
from tapmart.quality.suite import (
    load_suite,
    run_suite,
    referenced_tables,
    find_violations,
)
from tapmart.queries.listing import discover_queries
from tapmart.queries.row_checks import stored_check_suite
from tapmart.runtime import materialize
from tapmart.session import create_session
from tapmart.sources.inputs import read_as_found, read_files
from tapmart.sources.schemas import CORRIDORS, STOPS, TAPS, TAPS_FEED
from tapmart.sources.seeds import read_seed
from tapmart.sources.tables import Warehouse
from tapmart.streaming.arrivals import read_parquet_stream
from tapmart.streaming.csv_intake import CsvIntake
from tapmart.streaming.feed import start_feed_ingest
from tapmart.streaming.journeys import start_card_journeys
from tapmart.streaming.load_quality import start_load_quality
from tapmart.streaming.ridership import start_daily_ridership

OK, CHECK_FAILED, BAD_INPUT = 0, 1, 2

_STREAMS = {
    "daily-ridership": (start_daily_ridership, TAPS),
    "load-quality": (start_load_quality, TAPS),
    "card-journeys": (start_card_journeys, TAPS),
    "feed-ingest": (start_feed_ingest, TAPS_FEED),
}

_ARGUMENTS = {
    "taps": {
        "help": "Parquet file, folder or glob of raw taps, or a warehouse that holds a CSV load"
    },
    "export": {"help": "Parquet file, folder or glob of raw taps with line numbers"},
    "csv": {"help": "file, folder or glob of headed CSV exports"},
    "feed": {"help": "Parquet file, folder or glob of deliveries"},
    "arrivals": {"help": "folder in which files arrive"},
    "data_dir": {"help": "folder that holds each table as <name>.parquet"},
    "warehouse": {"help": "folder of stored tables"},
    "--stops": {
        "help": "stop list as a seed, CSV or .parquet; derived from the taps if left out"
    },
    "--corridors": {
        "help": "corridor list as a seed, CSV or .parquet; derived from the taps if left out"
    },
    "--strict": {
        "action": "store_true",
        "help": "build nothing on top of a failed check",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--output": {
        "help": "write the whole result to this new folder instead of printing its first rows"
    },
    "--format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "format of the output",
    },
}


def profile(spark: SparkSession, args: Namespace) -> int:
    """Report the size and time span of a raw export."""
    return _print_rows(profile_raw_taps(_read_taps(spark, args.taps)), args)


def verify(spark: SparkSession, args: Namespace) -> int:
    """Gate raw exports on their volume, columns and null rates."""
    raw_gate = replace(RAW_VALIDATOR, min_rows=args.min_rows)

    def audit(path: str) -> DataFrame:
        loaded = _find_csv_load(spark, path)
        return (
            loaded.audit(raw_gate)
            if loaded
            else raw_gate.audit(read_files(spark, path))
        )

    return _report_checks(
        union_with_label("export", {path: audit(path) for path in args.exports}),
        "NOT passed",
        args,
    )


def load(spark: SparkSession, args: Namespace) -> int:
    """Parse CSV exports into the warehouse and count the lines that were set aside."""
    loaded = load_csv(Warehouse(spark, args.warehouse), args.csv)
    _print_rows(profile_raw_taps(loaded.taps), args)
    return _print_rows(
        loaded.quarantine.groupBy("reason").sum("copies").toDF("reason", "lines"), args
    )


def seeds(spark: SparkSession, args: Namespace) -> int:
    """Derive the stop and corridor lists from the taps and write them as CSV."""
    for seed in refresh_seeds(
        Warehouse(spark, args.warehouse), _read_taps(spark, args.taps)
    ):
        print(*sorted(seed.inputFiles()), sep="\n")
    return OK


def build(spark: SparkSession, args: Namespace) -> int:
    """Build and check the warehouse. Failed checks fail the command only if it is strict."""
    result = build_warehouse(
        Warehouse(spark, args.warehouse),
        *_read_build_inputs(spark, args),
        strict=args.strict,
    )
    return _report_build(result, args)


def rebuild(spark: SparkSession, args: Namespace) -> int:
    """Build the warehouse from CSV exports alone."""
    result = bootstrap_warehouse(
        Warehouse(spark, args.warehouse), args.csv, args.strict
    )
    _print_rows(result.gate, args)
    return _report_build(result.build, args) if result.build else CHECK_FAILED


def gate(spark: SparkSession, args: Namespace) -> int:
    """Report every declared check without replacing any model, and fail on errors but not on warnings."""
    checks = run_quality_gate(
        Warehouse(spark, args.warehouse), *_read_build_inputs(spark, args)
    )
    _print_rows(checks.orderBy("model", "column_name"), args)
    return _report_checks(summarise_checks(checks), "failed > 0", args)


def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Verify that the stored marts hold exactly the trips of an export, and list the corridors that differ."""
    marts = (
        Warehouse(spark, args.warehouse).read(mart.name) for mart in CORRIDOR_MARTS
    )
    totals = reconcile_trip_totals(
        stage_transactions(_read_taps(spark, args.taps)), *marts
    )
    return _report_checks(totals.filter("NOT matches"), "true", args)


def check(spark: SparkSession, args: Namespace) -> int:
    """Run a suite of checks, and fail on errors but not on warnings."""
    if args.suite.rstrip("/").endswith(".parquet"):
        if args.details:
            raise ValueError("--details needs a suite file, not a table of checks.")
        report = materialize(
            stored_check_suite(spark, args.data_dir, args.suite)
        ).orderBy("check_name")
        return _report_checks(report, "status IN ('error', 'invalid')", args)
    checks = load_suite(args.suite)
    tables = {
        name: read_as_found(spark, args.data_dir, name)
        for name in referenced_tables(checks)
    }
    report = materialize(run_suite(tables, checks)).orderBy("check_no")
    if args.details:
        for result in report.filter("status <> 'pass'").collect():
            print(result.check_name)
            _print_rows(find_violations(tables, checks[result.check_no - 1]), args)
    return _report_checks(report, "status = 'error'", args)


def increment(spark: SparkSession, args: Namespace) -> int:
    """Add one load of taps to the incremental daily mart."""
    IncrementalDailyMart(Warehouse(spark, args.warehouse)).apply_load(
        _read_taps(spark, args.taps), args.load_no
    )
    return OK


def upsert(spark: SparkSession, args: Namespace) -> int:
    """Merge a feed of corrections into the current transactions."""
    transactions = CurrentTransactions(Warehouse(spark, args.warehouse))
    feed = read_files(spark, args.feed, fields=TAPS_FEED)
    if args.export:
        transactions.initialize(read_files(spark, args.export))
    transactions.merge(feed)
    if args.compact:
        transactions.compact()
    return _print_rows(transactions.read().groupBy("action").count(), args)


def restate(spark: SparkSession, args: Namespace) -> int:
    """Carry a feed of corrections through to the four marts, and log the rows that change."""
    marts = RestatedMarts(Warehouse(spark, args.warehouse))
    feed = read_files(spark, args.feed, fields=TAPS_FEED)
    if args.export:
        marts.initialize(read_files(spark, args.export))
    marts.apply(feed)
    counts = marts.log.read().groupBy("update_no", "mart", "change_type").count()
    return _print_rows(
        counts.orderBy(counts.update_no.desc(), "mart", "change_type"), args
    )


def history(spark: SparkSession, args: Namespace) -> int:
    """Add or replace one source of the trip history, and rebuild the monthly mart."""
    trips = TripHistory(Warehouse(spark, args.warehouse))
    trips.load(args.source, args.path if args.csv else read_files(spark, args.path))
    return _print_rows(trips.refresh_mart().orderBy("month_start", "corridor_id"), args)


def publish(spark: SparkSession, args: Namespace) -> int:
    """Publish the valid taps and quarantine the rest."""
    publication = publish_validated(
        Warehouse(spark, args.warehouse), read_files(spark, args.export)
    )
    return _print_rows(publication.summary(), args)


def snapshot(spark: SparkSession, args: Namespace) -> int:
    """Add an export to the history of corridor names and show the renamings."""
    trips = with_time_slot(stage_transactions(read_files(spark, args.export)))
    history = update_name_history(Warehouse(spark, args.warehouse), trips)
    return _print_rows(
        history.filter("version_no > 1").orderBy("valid_from", "corridor_id"), args
    )


def stream(spark: SparkSession, args: Namespace) -> int:
    """Keep a table current from arriving Parquet files."""
    start, fields = _STREAMS[args.job]
    start(
        read_parquet_stream(spark, args.arrivals, fields),
        Warehouse(spark, args.warehouse),
        args.every,
    ).awaitTermination()
    return OK


def intake(spark: SparkSession, args: Namespace) -> int:
    """Admit arriving CSV files one by one, and list those that were rejected."""
    files = CsvIntake(Warehouse(spark, args.warehouse))
    files.start(args.arrivals, args.every).awaitTermination()
    return _print_rows(
        files.read_ledger().filter("outcome <> 'accepted'").orderBy("file_name"), args
    )


def choices(spark: SparkSession, args: Namespace) -> int:
    """List a column's distinct values in order, for a selector."""
    selector = Selector(
        args.table,
        args.column,
        args.where,
        args.order_by,
        args.descending,
        args.default,
        args.time,
    )
    return _output_rows(selector.choices(spark, args.folder).orderBy("position"), args)


def panel(spark: SparkSession, args: Namespace) -> int:
    """Serve a dashboard panel from the stored marts."""
    return _output_rows(
        serve_panel(
            Warehouse(spark, args.warehouse), args.name, args.corridor, args.count
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run SQL on the warehouse's tables."""
    register_warehouse_views(
        Warehouse(spark, args.warehouse),
        _read_taps(spark, args.taps) if args.taps else None,
    )
    return _output_rows(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a ready-made query on a data folder."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    return _output_rows(
        Warehouse(spark, args.store).store(args.name, rows) if args.store else rows,
        args,
    )


def _find_csv_load(spark: SparkSession, path: str) -> CsvLoad | None:
    warehouse = Warehouse(spark, path)
    return open_csv_load(warehouse) if warehouse.table(RAW_LINES).exists() else None


def _read_taps(spark: SparkSession, path: str) -> DataFrame:
    """A CSV load's taps, or Parquet with the columns that it really has, so that a missing one is noticed."""
    loaded = _find_csv_load(spark, path)
    return loaded.taps if loaded else read_files(spark, path)


def _read_build_inputs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    taps = _read_taps(spark, args.taps)

    def dimension(
        path: str | None, fields: Mapping[str, str], extract: Callable[..., DataFrame]
    ) -> DataFrame:
        if path is None:
            return materialize(extract(taps))
        return (
            read_files(spark, path, fields=fields)
            if path.endswith(".parquet")
            else read_seed(spark, path, fields)
        )

    return [
        taps,
        dimension(args.stops, STOPS, extract_stops),
        dimension(args.corridors, CORRIDORS, extract_corridors),
    ]


def _report_build(result: Build, args: Namespace) -> int:
    _print_rows(result.summary(), args)
    _print_rows(
        result.checks.filter("status <> 'pass'").orderBy("model", "column_name"), args
    )
    if result.skipped:
        print("Skipped:", ", ".join(result.skipped))
    return CHECK_FAILED if args.strict and result.has_errors() else OK


def _print_rows(rows: DataFrame, args: Namespace) -> int:
    rows.show(args.rows, truncate=False)
    return OK


def _output_rows(rows: DataFrame, args: Namespace) -> int:
    if not args.output:
        return _print_rows(rows, args)
    rows.write.save(args.output, args.format, header=True, escape='"')
    return OK


def _report_checks(report: DataFrame, failure: str, args: Namespace) -> int:
    report = materialize(report)
    _print_rows(report, args)
    return OK if report.filter(failure).isEmpty() else CHECK_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapmart", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print of each result"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], int], *shared: str, **own: dict
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, options in (
            own | {name: _ARGUMENTS[name] for name in shared}
        ).items():
            command.add_argument(name, **options)
        return command

    add(profile, "taps")
    command = add(verify, exports={"nargs": "+", **_ARGUMENTS["taps"]})
    command.add_argument("--min-rows", type=int, default=RAW_VALIDATOR.min_rows)
    add(load, "csv", "warehouse")
    add(seeds, "taps", "warehouse")
    add(build, "taps", "warehouse", "--stops", "--corridors", "--strict")
    add(rebuild, "csv", "warehouse", "--strict")
    add(gate, "taps", "warehouse", "--stops", "--corridors")
    add(reconcile, "taps", "warehouse")
    command = add(
        check,
        "data_dir",
        suite={"help": "checks as a .toml, .json or .yaml file, or a .parquet table"},
    )
    command.add_argument(
        "--details", action="store_true", help="also show what each failed check found"
    )
    command = add(increment, "taps", "warehouse")
    command.add_argument(
        "--load-no",
        type=int,
        required=True,
        help="a load's number is applied only once",
    )
    command = add(upsert, "feed", "warehouse")
    command.add_argument("--export", help="first start the table over from this export")
    command.add_argument(
        "--compact",
        action="store_true",
        help="then fold all pending changes into their dates",
    )
    command = add(restate, "feed", "warehouse")
    command.add_argument(
        "--export",
        help="first start the transactions, marts and log over from this export",
    )
    command = add(
        history,
        "warehouse",
        source={"help": "a name such as 2023-04"},
        path={"help": "the source's files"},
    )
    command.add_argument(
        "--csv", action="store_true", help="the files are headed CSV instead of Parquet"
    )
    add(publish, "export", "warehouse")
    add(snapshot, "export", "warehouse")
    add(stream, "arrivals", "warehouse", "--every", job={"choices": _STREAMS})
    add(intake, "arrivals", "warehouse", "--every")
    command = add(
        choices,
        "--output",
        "--format",
        folder={"help": "a warehouse or data folder"},
        table={},
        column={},
    )
    command.add_argument(
        "--where", default="true", help="SQL condition that selects the rows"
    )
    command.add_argument(
        "--order-by",
        help="SQL aggregate such as 'max(tap_in_time)'; by default the value itself",
    )
    command.add_argument("--descending", action="store_true")
    command.add_argument(
        "--default",
        nargs="*",
        help="the values to list if the table is absent or has no such row",
    )
    command.add_argument(
        "--time", help="column that tells when each value was first and last seen"
    )
    command = add(panel, "warehouse", "--output", "--format", name={"choices": PANELS})
    command.add_argument("--corridor", help="show this corridor instead of the network")
    command.add_argument(
        "--count",
        type=int,
        help="how many leaders a top-stops, top-corridors or top-earners shows",
    )
    command = add(sql, "warehouse", "--output", "--format", statement={})
    command.add_argument("--taps", help="also offer the trip views over this export")
    queries = discover_queries()
    command = add(
        query,
        "data_dir",
        "--output",
        "--format",
        name={"choices": queries, "metavar": "name"},
    )
    command.add_argument(
        "--store",
        metavar="WAREHOUSE",
        help="keep the result there as a table of the query's name",
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapmart").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or create_session(), args)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        # Spark follows its message with the whole query plan.
        print("tapmart:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return BAD_INPUT
