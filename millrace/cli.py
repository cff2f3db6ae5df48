"""Run a job from the command line: ``python -m millrace COMMAND ...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import QUERIES
from millrace.jobs import incremental, reports, stores
from millrace.jobs.database import refresh_database_marts
from millrace.jobs.ingest import ingest_labor_export
from millrace.jobs.marts import MARTS, build_mart, publish_marts
from millrace.jobs.refresh import refresh_marts
from millrace.jobs.validation import validate_inputs
from millrace.models.order_hours import order_hours_model
from millrace.models.process_text import text_key_imputation
from millrace.plans.audits import lookup_key_audit
from millrace.scratch import save, scratch_scope
from millrace.session import build_session
from millrace.sources import schemas
from millrace.sources.database import Database
from millrace.sources.extracts import Extracts, RawStore, read_feed, read_snapshot
from millrace.sources.store import Store
from millrace.streaming import bookings, load, orders, purchases

Options = argparse.Namespace

# For each stream: its job, the extracts that it reads as feeds, and its static input if it has one.
STREAMS = {
    "monthly-load": (
        load.track_monthly_load,
        [schemas.LABOR],
        lambda given: given.burden_rates,
    ),
    "sliding-load": (load.track_sliding_load, [schemas.LABOR], None),
    "first-arrivals": (bookings.pass_first_arrivals, [schemas.LABOR], None),
    "order-progress": (orders.track_order_progress, [schemas.LABOR], None),
    "order-sessions": (orders.track_order_sessions, [schemas.LABOR], None),
    "overruns": (
        orders.alert_on_overruns,
        [schemas.LABOR],
        lambda given: save(build_mart(given, "planned_hours")),
    ),
    "price-spikes": (purchases.alert_on_price_spikes, [schemas.PURCHASE_HISTORY], None),
    "price-vendors": (
        purchases.match_prices_with_vendors,
        [schemas.PURCHASE_HISTORY, schemas.VENDOR_HISTORY],
        None,
    ),
}

PATH_OPTIONS = {
    "input": "folder of extracts, each a Parquet table called NAME.parquet",
    "output": "store to write the result tables to",
    "quarantine": "store to write the rejected rows to",
    "raw": "the planning system's own store of tables",
    "snapshot": "Parquet snapshot of the bookings",
    "export": "file or folder of the text export",
    "delivery": "Parquet file or folder with the new rows",
    "periods": "store that keeps one price table per period",
    "model": "new folder to keep the trained model in",
}


def mart(spark: SparkSession, options: Options) -> None:
    """Rebuild the named marts alone."""
    results = Store(spark, options.output)
    quarantine = Store(spark, options.quarantine)
    publish_marts(Extracts(spark, options.input), options.names, results, quarantine)


def refresh(spark: SparkSession, options: Options) -> DataFrame:
    """The daily run: rebuild all nine marts."""
    results = Store(spark, options.output)
    quarantine = Store(spark, options.quarantine)
    return refresh_marts(
        Extracts(spark, options.input), results, quarantine, options.run_id
    )


def validate(spark: SparkSession, options: Options) -> DataFrame:
    """Count the values that the jobs cannot read, and set the malformed ones aside."""
    extracts = Extracts(spark, options.input)
    if options.unique_lookups:
        lookup_key_audit(
            *extracts.open("burden_rates", "routing", "labor"), strict=True
        )
    return validate_inputs(extracts, Store(spark, options.quarantine), options.strict)


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run any analysis or model, and store its result under its name."""
    return (
        Store(spark, options.output)
        .table(options.name)
        .replace(QUERIES[options.name](spark, options.input))
    )


def profit_and_loss(spark: SparkSession, options: Options) -> DataFrame:
    """Profit per customer and quarter. Needs a sales_orders table among the extracts."""
    return reports.publish_profit_and_loss(
        Extracts(spark, options.input), Store(spark, options.output)
    )


def explode_bills(spark: SparkSession, options: Options) -> DataFrame:
    """Explode the bills of materials, and list the assemblies that a loop keeps out."""
    return reports.publish_bom_explosion(
        Extracts(spark, options.input), Store(spark, options.output)
    )


def train_hours(spark: SparkSession, options: Options) -> DataFrame:
    """Train and keep the model of an order's hours, and store its predictions for the newest orders."""
    labor, routing = Extracts(spark, options.input).open("labor", "routing")
    predictions = order_hours_model(labor, routing, Store(spark, options.model))
    return Store(spark, options.output).table("predicted_hours").replace(predictions)


def train_process(spark: SparkSession, options: Options) -> DataFrame:
    """Train and keep the model of a booking's process, and store its predictions for the other bookings."""
    predictions = text_key_imputation(
        Extracts(spark, options.input).labor, options.model
    )
    return Store(spark, options.output).table("predicted_process").replace(predictions)


def purchasing_store(spark: SparkSession, options: Options) -> None:
    """Start the purchasing store anew from the per-period tables."""
    results = Store(spark, options.output)
    quarantine = Store(spark, options.quarantine)
    stores.rebuild_purchasing_store(
        RawStore(spark, options.raw),
        Extracts(spark, options.input),
        results,
        quarantine,
    )


def labor_store(spark: SparkSession, options: Options) -> None:
    """Replace the actual and planned hours in the labor store."""
    stores.update_labor_store(
        options.snapshot, RawStore(spark, options.raw), Store(spark, options.output)
    )


def database(spark: SparkSession, options: Options) -> DataFrame:
    """Read the extracts from a SQL database and replace four marts in it."""
    connection = (
        json.loads(Path(options.connection).read_text(encoding="utf-8"))
        if options.connection
        else {}
    )
    tables, splits = (
        dict(pair.split("=", 1) for pair in pairs)
        for pairs in (options.table, options.split_by)
    )
    quarantine = Store(spark, options.quarantine) if options.quarantine else None
    return refresh_database_marts(
        Database(spark, options.url, connection),
        tables,
        splits,
        quarantine,
        options.strict,
    )


def ingest_labor(spark: SparkSession, options: Options) -> None:
    """Load the labor text export into a typed table."""
    accepted, rejected = (
        Store(spark, root).table(schemas.LABOR.name)
        for root in (options.output, options.quarantine)
    )
    line_end = "\r\n" if options.crlf else "\n"
    ingest_labor_export(
        options.export,
        accepted,
        rejected,
        options.timestamp_format,
        sep=options.sep,
        lineSep=line_end,
    )


def merge_labor(spark: SparkSession, options: Options) -> None:
    """Merge a delivery of bookings into the work-order hours."""
    delivery = read_snapshot(spark, options.delivery, schemas.LABOR)
    rates = Extracts(spark, options.input).burden_rates
    incremental.merge_labor_batch(delivery, rates, Store(spark, options.output))


def merge_prices(spark: SparkSession, options: Options) -> DataFrame:
    """Add a period's prices and merge the new material costs."""
    delivery = read_snapshot(spark, options.delivery, schemas.PERIOD_PRICES)
    periods = Store(spark, options.periods)
    results = Store(spark, options.output)
    lists = Extracts(spark, options.input)
    report = incremental.merge_purchase_period(
        options.period_key, delivery, periods, lists, results
    )
    return report.groupBy("action").count()


def merge_vendors(spark: SparkSession, options: Options) -> None:
    """Merge vendor rows into the history of who supplied what."""
    delivery = read_snapshot(spark, options.delivery, schemas.VENDOR_HISTORY)
    incremental.merge_vendor_periods(delivery, Store(spark, options.output))


def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the extract folders that files keep arriving in."""
    start, layouts, static = STREAMS[options.name]
    raw = RawStore(spark, options.input)
    inputs = [
        read_feed(spark, raw.path(layout.name), layout, options.files_per_batch)
        for layout in layouts
    ]
    if static:
        inputs.append(static(Extracts(spark, options.input)))
    start(*inputs, Store(spark, options.output), options.interval).awaitTermination()


def show(spark: SparkSession, options: Options) -> DataFrame:
    """Print the first rows of a stored table."""
    return Store(spark, options.store).table(options.table).read()


def superseded(spark: SparkSession, options: Options) -> None:
    """Print the folders of a store's earlier generations and table versions, for a retention job to remove."""
    for folder in Store(spark, options.store).superseded_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Manufacturing analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for name in paths:
            sub.add_argument(
                f"--{name}", required=True, metavar="PATH", help=PATH_OPTIONS[name]
            )
        return sub

    command(mart, "input", "output", "quarantine").add_argument(
        "names", nargs="+", choices=MARTS
    )
    sub = command(refresh, "input", "output", "quarantine")
    sub.add_argument("--run-id", help="name of the run; repeat it to resume")
    sub = command(validate, "input", "quarantine")
    sub.add_argument("--strict", action="store_true", help="fail on a malformed number")
    sub.add_argument(
        "--unique-lookups",
        action="store_true",
        help="fail on a repeated rate or routing key",
    )
    command(query, "input", "output").add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command(profit_and_loss, "input", "output")
    command(explode_bills, "input", "output")
    command(train_hours, "input", "model", "output")
    command(train_process, "input", "model", "output")
    command(purchasing_store, "raw", "input", "output", "quarantine")
    command(labor_store, "snapshot", "raw", "output")
    sub = command(database)
    sub.add_argument("--url", required=True, help="JDBC address")
    sub.add_argument(
        "--connection",
        metavar="FILE",
        help="JSON object with the user, password and encryption settings",
    )
    sub.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="EXTRACT=NAME",
        help="an extract's table name",
    )
    sub.add_argument(
        "--split-by",
        action="append",
        default=[],
        metavar="EXTRACT=COLUMN",
        help="read it by this number",
    )
    sub.add_argument("--quarantine", metavar="PATH", help=PATH_OPTIONS["quarantine"])
    sub.add_argument("--strict", action="store_true", help="fail on a malformed number")
    sub = command(ingest_labor, "export", "output", "quarantine")
    sub.add_argument(
        "--timestamp-format", help="pattern of the end dates, if they are not ISO 8601"
    )
    sub.add_argument("--sep", default=",", help="field separator")
    sub.add_argument(
        "--crlf",
        action="store_true",
        help="lines end with a carriage return and a line feed",
    )
    command(merge_labor, "delivery", "input", "output")
    command(merge_prices, "delivery", "periods", "input", "output").add_argument(
        "period_key", help="PPYYYY"
    )
    command(merge_vendors, "delivery", "output")
    sub = command(stream, "input", "output")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval",
        help="such as '10 minutes'; without it the job takes what has arrived and ends",
    )
    sub.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="a backlog is taken so many files at a time",
    )
    sub = command(show)
    sub.add_argument("store")
    sub.add_argument("table")
    command(superseded).add_argument("store")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope():
        result = options.job(spark, options)
        if result is not None:
            result.show(truncate=False)
