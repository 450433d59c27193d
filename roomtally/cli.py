"""The command line: one subcommand for each job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtally import schema
from roomtally.errors import MissingInputError, RoomtallyError
from roomtally.learning.inputs import split_by_year, with_outcome
from roomtally.learning.risk import LOGISTIC, MODEL_KINDS
from roomtally.learning.watchlist import RESALE_DAYS
from roomtally.operators.duplicates import ON_EXCEED_POLICIES, DuplicateGuard
from roomtally.plans import incremental, publishing, refresh, training
from roomtally.plans.etl import run_etl
from roomtally.plans.exploratory import export_for_analysts
from roomtally.plans.ingest import copy_table, ingest_exports
from roomtally.plans.inventory import run_inventory
from roomtally.plans.rate_cost import run_rate_cost
from roomtally.plans.settlement import DEPOSIT_TOTALS, settle_deposits
from roomtally.plans.switchover import switch_clean_table
from roomtally.queries import get_all_queries
from roomtally.session import create_session
from roomtally.sources.database import Database
from roomtally.sources.exports import stream_export_lines
from roomtally.sources.feeds import FILES_PER_BATCH, read_feed
from roomtally.sources.tables import (
    SAVE_MODES,
    Namespace,
    TableStore,
    Warehouse,
    get_table_sizes,
)
from roomtally.streaming import enrichment, intake, landing, status
from roomtally.streaming.sinks import Sink

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_STORE_HELP = "a folder, catalog:NAMESPACE or a JDBC URL"


def open_table_store(
    spark: SparkSession, location: str, slices: int | None = None
) -> TableStore:
    if location.startswith("jdbc:"):
        return Database(spark, location, slices=slices)
    if location.startswith("catalog:"):
        return Namespace(spark, location.removeprefix("catalog:"))
    return Warehouse(spark, location)


def _build_duplicate_guard(args: Arguments) -> DuplicateGuard:
    return DuplicateGuard(args.threshold_pct, args.on_exceed)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into raw_bookings."""
    ingest_exports(args.exports, open_table_store(spark, args.store))


def _etl(spark: SparkSession, args: Arguments) -> None:
    """Turn raw_bookings into clean_bookings."""
    target = open_table_store(spark, args.target or args.store)
    run_etl(
        open_table_store(spark, args.store),
        target,
        _build_duplicate_guard(args),
        args.raw_table,
        args.clean_table,
    )


def _switch(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean table under a new name, verify it, and drop the old one."""
    store = open_table_store(spark, args.store)
    switch_clean_table(
        store,
        args.new_table,
        args.old_table,
        args.raw_table,
        _build_duplicate_guard(args),
    )


def _inventory(spark: SparkSession, args: Arguments) -> None:
    """Store room-nights, daily occupancy and inventory from clean_bookings."""
    run_inventory(open_table_store(spark, args.store))


def _rates(spark: SparkSession, args: Arguments) -> None:
    """Store best rates and room costs from clean_bookings."""
    run_rate_cost(open_table_store(spark, args.store))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all seven tables from CSV exports."""
    refresh.full_refresh(
        args.exports,
        open_table_store(spark, args.store),
        _build_duplicate_guard(args),
        args.start_at,
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Add a delivery to raw_bookings, refresh clean_bookings and show the changed seasons."""
    delivery = Warehouse(spark, args.feeds).read(schema.INCOMING_BOOKINGS)
    months = refresh.append_and_refresh(
        open_table_store(spark, args.store), delivery, _build_duplicate_guard(args)
    )
    months.filter("seasonality IS DISTINCT FROM previous_seasonality").show(args.rows)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge both feeds into current_bookings, and update occupancy and inventory."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = Warehouse(spark, args.feeds)
    incremental.bootstrap_from_history(warehouse, warehouse.read(schema.RAW_BOOKINGS))
    delivery = feeds.read(schema.INCOMING_BOOKINGS)
    changes = feeds.read(schema.STATUS_CHANGES)
    incremental.merge_deliveries(warehouse, delivery, changes)
    incremental.update_occupancy(warehouse)


def _settle(spark: SparkSession, args: Arguments) -> None:
    """Settle deposits against current_bookings, and show the totals with the highest net loss."""
    store = open_table_store(spark, args.store)
    settle_deposits(open_table_store(spark, args.deposits), store, args.bookings_table)
    store.read(DEPOSIT_TOTALS).orderBy("net_loss", ascending=False).show(args.rows)


def _watchlist(spark: SparkSession, args: Arguments) -> None:
    """Rank each hotel's open bookings by the revenue at risk of cancellation."""
    store = open_table_store(spark, args.store)
    publishing.publish_watchlist(
        store, store, args.cutoff, args.resale_days, args.bookings_table
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the raw bookings that break a rule."""
    store = open_table_store(spark, args.store)
    publishing.validate_bookings(store, store)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Replace the extract that the dashboard reads."""
    store = open_table_store(spark, args.store)
    publishing.publish_dashboard(store, store)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the analysts' variant of the clean table as CSV."""
    export_for_analysts(open_table_store(spark, args.store), args.folder)


def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy a table to another store, such as out of or into a SQL database."""
    source, target = (
        open_table_store(spark, place, args.slices)
        for place in (args.store, args.target)
    )
    copy_table(source, target, args.table, args.strategy)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and store the cancellation model."""
    bookings = open_table_store(spark, args.store).read(schema.RAW_BOOKINGS)
    if args.holdout_year is None:
        training.train_and_store(with_outcome(bookings), args.model, args.kind)
    else:
        earlier, later = split_by_year(bookings, args.holdout_year)
        training.judge(
            training.train_and_store(earlier, args.model, args.kind).score(later)
        )


def _tables(spark: SparkSession, args: Arguments) -> None:
    """List the stored tables with their sizes."""
    get_table_sizes(open_table_store(spark, args.store)).show(args.rows, truncate=False)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print some rows of a table."""
    open_table_store(spark, args.store).read(args.table).show(args.rows)


def _drop(spark: SparkSession, args: Arguments) -> None:
    """Drop a table; a missing one is no error."""
    open_table_store(spark, args.store).drop(args.table)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables; print its result or store it."""
    result = get_all_queries()[args.name](spark, args.warehouse)
    if args.target:
        open_table_store(spark, args.target).load(args.name, result)
    else:
        result.show(args.rows)


class _StreamInputs:
    """The inputs of a streaming job, each opened only if the job asks for it."""

    def __init__(self, sink: Sink, args: Arguments):
        self._warehouse, self._args = sink.warehouse, args

    def option(self, name: str) -> str:
        if not getattr(self._args, name):
            raise MissingInputError(f"The job {self._args.job} needs --{name}")
        return getattr(self._args, name)

    def history(self) -> DataFrame:
        return self._warehouse.read(schema.RAW_BOOKINGS)

    def lines(self) -> DataFrame:
        spark = self._warehouse.spark
        size = self._args.files_per_batch
        return stream_export_lines(spark, self.option("exports"), size)

    def bookings(self) -> DataFrame:
        spark = self._warehouse.spark
        size = self._args.files_per_batch
        return read_feed(
            spark, self.option("bookings"), schema.INCOMING_BOOKINGS_SCHEMA, size
        )

    def changes(self) -> DataFrame:
        spark = self._warehouse.spark
        size = self._args.files_per_batch
        return read_feed(
            spark, self.option("changes"), schema.STATUS_CHANGES_SCHEMA, size
        )


_STREAMING_JOBS: dict[str, Callable[[_StreamInputs, Sink], StreamingQuery]] = {
    "exports": lambda i, sink: landing.land_exports(i.lines(), sink),
    "land": lambda i, sink: landing.land_bookings(i.bookings(), sink),
    "enrich": lambda i, sink: enrichment.enrich_bookings(
        i.bookings(), i.history(), sink
    ),
    "score": lambda i, sink: enrichment.score_bookings(
        i.bookings(), i.option("model"), sink
    ),
    "copies": lambda i, sink: intake.watch_for_copies(i.bookings(), sink),
    "pickup": lambda i, sink: intake.track_pickup(i.bookings(), sink),
    "rates": lambda i, sink: intake.track_best_rates(i.bookings(), i.history(), sink),
    "status": lambda i, sink: status.track_status(i.changes(), sink),
    "resale": lambda i, sink: status.match_cancellations(
        i.bookings(), i.changes(), sink
    ),
    "alerts": lambda i, sink: status.watch_inventory(
        i.bookings(), i.changes(), i.history(), sink
    ),
}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on landing folders; it resumes where it last stopped."""
    sink = Sink(Warehouse(spark, args.warehouse), args.interval)
    _STREAMING_JOBS[args.job](_StreamInputs(sink, args), sink).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    store, warehouse, guard, rows = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("store", help=_STORE_HELP)
    warehouse.add_argument("warehouse", help="a folder of tables")
    guard.add_argument(
        "--threshold-pct",
        type=float,
        default=DuplicateGuard.threshold_pct,
        help="the share of rows that may be removed as duplicates without approval",
    )
    guard.add_argument(
        "--on-exceed",
        choices=ON_EXCEED_POLICIES,
        default=DuplicateGuard.on_exceed,
        help="above the threshold: approve the removal, keep all rows, or stop",
    )
    rows.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(
        prog="roomtally", description="Hotel-booking analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting, which wins over the jobs' own choice",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        about = run.__doc__
        added = commands.add_parser(name, parents=shared, help=about, description=about)
        added.set_defaults(run=run)
        return added

    command(_ingest, store).add_argument(
        "exports", help="a CSV file, folder or pattern"
    )

    etl = command(_etl, store, guard)
    etl.add_argument("--target", help=f"if not the same: {_STORE_HELP}")
    etl.add_argument("--raw-table", default=schema.RAW_BOOKINGS)
    etl.add_argument("--clean-table", default=schema.CLEAN_BOOKINGS)

    switch = command(_switch, store, guard)
    switch.add_argument("new_table")
    switch.add_argument("--old-table", default=schema.CLEAN_BOOKINGS)
    switch.add_argument("--raw-table", default=schema.RAW_BOOKINGS)

    command(_inventory, store)
    command(_rates, store)

    rebuild = command(_refresh, store, guard)
    rebuild.add_argument("exports", help="a CSV file, folder or pattern")
    rebuild.add_argument("--start-at", choices=refresh.REFRESH_STEPS, default="ingest")

    command(_append, store, guard, rows).add_argument(
        "feeds", help="the delivery's folder"
    )
    command(_merge, warehouse).add_argument("feeds", help="the delivery's folder")
    command(_validate, store)
    command(_dashboard, store)
    command(_export, store).add_argument("folder", help="where the CSV files go")

    settle = command(_settle, store, rows)
    settle.add_argument("deposits", help=f"where booking_deposits is: {_STORE_HELP}")
    settle.add_argument("--bookings-table", default=incremental.CURRENT_BOOKINGS)

    watchlist = command(_watchlist, store)
    watchlist.add_argument(
        "cutoff", type=date.fromisoformat, help="the first day not yet known"
    )
    watchlist.add_argument("--resale-days", type=int, default=RESALE_DAYS)
    watchlist.add_argument("--bookings-table", default=schema.RAW_BOOKINGS)

    copy = command(_copy, store)
    copy.add_argument("table")
    copy.add_argument("target", help=_STORE_HELP)
    copy.add_argument("--strategy", choices=SAVE_MODES, default="replace")
    copy.add_argument(
        "--slices", type=int, help="how many connections a database gets at once"
    )

    train = command(_train, store)
    train.add_argument("model", help="where the model is stored")
    train.add_argument("--kind", choices=MODEL_KINDS, default=LOGISTIC)
    train.add_argument(
        "--holdout-year", type=int, help="judge on arrivals from this year on"
    )

    stream = command(_stream, warehouse)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--bookings", help="the landing folder of new bookings")
    stream.add_argument("--changes", help="the landing folder of status changes")
    stream.add_argument("--exports", help="the landing folder of CSV exports")
    stream.add_argument("--model", help="a stored cancellation model")
    stream.add_argument(
        "--interval", help="keep running, with a batch every, say, '30 seconds'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    query = command(_query, warehouse, rows)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query.add_argument(
        "--target", help=f"store the result under its name in {_STORE_HELP}"
    )

    command(_tables, store, rows)
    command(_show, store, rows).add_argument("table")
    command(_drop, store).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 for a failure that the job could explain."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(
        args.master, dict(args.conf)
    )
    try:
        args.run(spark, args)
    except RoomtallyError as error:
        log.error("%s", error)
        return 1
    return 0
