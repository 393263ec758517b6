"""Load payment files, build behavioural features and monitor them for money laundering."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.clock import yesterday
from tallyward.operators.asof import lookup_customer_features
from tallyward.operators.models import classifier
from tallyward.operators.monitoring.risk import get_behaviour_history
from tallyward.operators.quality.audits import find_pending_dates
from tallyward.operators.quality.profiling import preview
from tallyward.plans import bronze, gold, medallion, reports, rollback, silver
from tallyward.plans.warehouse import LAYERS, MODEL_LAYERS, Warehouse
from tallyward.queries.catalog import QUERIES
from tallyward.schemas import SILVER_SCHEMA
from tallyward.session import build_session
from tallyward.sources.datasets import create_arrow_dataframe
from tallyward.sources.landing import DAILY_FOLDER, LandingZone
from tallyward.streaming import activity, alerts, ingest
from tallyward.streaming.runner import StreamRunner, await_all

_SILVER_STREAMS = {
    "facts": ingest.upsert_facts,
    "alerts": alerts.maintain_alerts,
    "daily-totals": activity.maintain_daily_totals,
    "bursts": activity.detect_bursts,
}

# Options shared by multiple subcommands.
_OPTIONS = {
    "--landing": {"required": True, "help": "the folder in which files are delivered"},
    "--warehouse": {
        "required": True,
        "help": "the folder that holds the stored tables",
    },
    "--mode": {"required": True, "choices": [mode.value for mode in medallion.RunMode]},
    "--date": {
        "type": date.fromisoformat,
        "help": "the delivery to load; yesterday's by default",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to stamp rows with; now by default",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "replace the table with the history folder",
    },
    "--skip-manifest": {
        "action": "store_true",
        "help": "load a date even if the manifest lists it as done",
    },
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day of the result",
    },
    "--model": {"required": True, "help": "the folder of the saved classifier"},
    "--output": {"help": "a new folder to write the whole result to, as Parquet"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Take the history, or one day's delivery, through every layer and test the result."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    medallion.run(
        landing,
        warehouse,
        args.mode,
        args.date,
        args.run_time,
        not args.skip_manifest,
        args.reload_deliveries,
    )


def _load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load payment files into the bronze table."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    if args.full_refresh:
        bronze.load_history(landing, warehouse)
    else:
        bronze.load_day(landing, warehouse, args.date)


def _clean_silver(spark: SparkSession, args: Namespace) -> None:
    """Clean payment files into the silver table."""
    silver.clean(
        LandingZone(spark, args.landing),
        Warehouse(spark, args.warehouse),
        args.dates,
        full_refresh=args.full_refresh,
        use_manifest=not args.skip_manifest,
        run_time=args.run_time,
    )


def _clean_feeds(spark: SparkSession, args: Namespace) -> None:
    """Clean the files of senders with layouts of their own."""
    _write_or_show(silver.clean_feeds(LandingZone(spark, args.landing)), args)


def _build_models(spark: SparkSession, args: Namespace) -> None:
    """Build the model tables from silver, in full or over a look-back."""
    medallion.build_models(
        Warehouse(spark, args.warehouse),
        args.mode,
        args.run_time,
        args.models,
        args.lookback_days,
    )


def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Recreate the silver table from the bronze table."""
    warehouse = Warehouse(spark, args.warehouse)
    silver.rebuild(warehouse.bronze.read(), warehouse, args.run_time)


def _backfill_times(spark: SparkSession, args: Namespace) -> None:
    """Repair the times of the silver table from the bronze table."""
    warehouse = Warehouse(spark, args.warehouse)
    silver.backfill_times(warehouse.bronze.read(), warehouse)


def _withdraw_load(spark: SparkSession, args: Namespace) -> None:
    """Take the rows ingested on one day out of silver and the model tables, and restore what they overwrote."""
    rollback.withdraw_load(
        Warehouse(spark, args.warehouse), args.ingested_on, args.run_time
    )


def _test(spark: SparkSession, args: Namespace) -> None:
    """Test the four model tables, and fail if any test does."""
    Warehouse(spark, args.warehouse).test(*MODEL_LAYERS)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Produce a monitoring report from the stored tables."""
    _write_or_show(reports.REPORTS[args.name](Warehouse(spark, args.warehouse)), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write all the reports that analysts look at after a run."""
    reports.export(Warehouse(spark, args.warehouse), args.output)


def _pending(spark: SparkSession, args: Namespace) -> None:
    """List the delivery dates that are still to be loaded, with their attempts and waiting files."""
    paths = LandingZone(spark, args.landing).payment_files(DAILY_FOLDER)
    files = create_arrow_dataframe(
        spark, [(path,) for path in paths], "file_path string"
    )
    attempts = Warehouse(spark, args.warehouse).manifest.read()
    _write_or_show(
        find_pending_dates(
            attempts, files, args.since, args.until or yesterday()
        ).orderBy("partition_date"),
        args,
    )


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Answer scoring requests with each customer's last complete day of features."""
    feature_store = Warehouse(spark, args.warehouse).store.read()
    _write_or_show(
        lookup_customer_features(spark.read.parquet(args.requests), feature_store), args
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the laundering classifier on the payments before a date, save it, and score the others."""
    warehouse = Warehouse(spark, args.warehouse)
    scoring_result = classifier.train_and_score(
        warehouse.fact.read(), warehouse.store.read(), args.since, args.model
    )
    _write_or_show(scoring_result.payments, args)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the payments from a date on with a saved classifier."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = classifier.build_model_inputs(
        warehouse.fact.read(col("feature_date") >= args.since), warehouse.store.read()
    )
    _write_or_show(classifier.score_payments(inputs, args.model), args)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Print the newest rows of a stored layer."""
    table = Warehouse(spark, args.warehouse).layers[args.layer]
    preview(table.read(), table.key, args.rows).show(args.rows, truncate=False)


def _customer(spark: SparkSession, args: Namespace) -> None:
    """Show the activity of some customers against their baseline, and their score, over time."""
    history = get_behaviour_history(
        Warehouse(spark, args.warehouse).store.read(), args.customer_ids
    )
    _write_or_show(history.orderBy("customer_id", "feature_date"), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the views bronze, silver, fact, pairs, features and store."""
    Warehouse(spark, args.warehouse).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet extracts."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a landing folder ("files") or over a folder of Parquet silver rows."""
    warehouse = Warehouse(spark, args.warehouse)
    runner = StreamRunner(warehouse.checkpoints_path, args.interval)
    if args.job == "files":
        queries = ingest.ingest_files(
            LandingZone(spark, args.source), warehouse, runner
        )
    else:
        silver_stream = spark.readStream.schema(SILVER_SCHEMA).parquet(args.source)
        queries = _SILVER_STREAMS[args.job](silver_stream, warehouse, runner)
    await_all(queries)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(prog="tallyward", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    path_options = ("--landing", "--warehouse")
    output_options = ("--output", "--rows")
    run = add_command(
        "run", _run, *path_options, "--mode", "--date", "--run-time", "--skip-manifest"
    )
    run.add_argument(
        "--reload-deliveries",
        action="store_true",
        help="keep the daily deliveries through a full refresh",
    )

    load_options = add_command(
        "load-bronze", _load_bronze, *path_options
    ).add_mutually_exclusive_group()
    load_options.add_argument("--full-refresh", **_OPTIONS["--full-refresh"])
    load_options.add_argument("--date", **_OPTIONS["--date"])

    load_options = add_command(
        "clean-silver", _clean_silver, *path_options, "--run-time", "--skip-manifest"
    )
    load_options = load_options.add_mutually_exclusive_group()
    load_options.add_argument("--full-refresh", **_OPTIONS["--full-refresh"])
    load_options.add_argument("--dates", nargs="+", default=[], **_OPTIONS["--date"])

    models = add_command(
        "build-models", _build_models, "--warehouse", "--mode", "--run-time"
    )
    models.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_LAYERS,
        default=MODEL_LAYERS,
        help="all by default",
    )
    models.add_argument(
        "--lookback-days",
        type=int,
        default=gold.LOOKBACK_DAYS,
        help="%(default)s by default",
    )

    pending = add_command(
        "pending", _pending, *path_options, "--since", *output_options
    )
    pending.add_argument(
        "--until",
        type=date.fromisoformat,
        help="the last day of the result; yesterday by default",
    )

    report = add_command("report", _report, "--warehouse", *output_options)
    report.add_argument(
        "name", choices=reports.REPORTS, metavar="NAME", help=", ".join(reports.REPORTS)
    )

    dashboard = add_command("dashboard", _dashboard, "--warehouse")
    dashboard.add_argument(
        "--output",
        required=True,
        help="a new folder that gets one Parquet folder per report",
    )

    lookup = add_command("lookup", _lookup, "--warehouse", *output_options)
    lookup.add_argument(
        "--requests",
        required=True,
        help="Parquet rows of request_id, customer_id and requested_at",
    )

    withdraw_load = add_command(
        "withdraw-load", _withdraw_load, "--warehouse", "--run-time"
    )
    withdraw_load.add_argument(
        "--ingested-on",
        required=True,
        type=date.fromisoformat,
        help="the day on which it ran",
    )

    add_command("clean-feeds", _clean_feeds, "--landing", *output_options)
    add_command("rebuild-silver", _rebuild_silver, "--warehouse", "--run-time")
    add_command("backfill-times", _backfill_times, "--warehouse")
    add_command("test", _test, "--warehouse")
    add_command("train", _train, "--warehouse", "--since", "--model", *output_options)
    add_command("score", _score, "--warehouse", "--since", "--model", *output_options)
    add_command("sql", _sql, "--warehouse", *output_options).add_argument("statement")
    add_command("preview", _preview, "--warehouse", "--rows").add_argument(
        "layer", choices=LAYERS
    )
    add_command("customer", _customer, "--warehouse", *output_options).add_argument(
        "customer_ids", nargs="+"
    )

    query = add_command("query", _query, *output_options)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("--data", required=True, help="the folder of Parquet extracts")

    stream = add_command("stream", _stream, "--warehouse")
    stream.add_argument("job", choices=["files", *_SILVER_STREAMS])
    stream.add_argument("--source", required=True, help="the folder to watch")
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it the job ends once it has caught up',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so that schedulers see a non-zero exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
