"""The command line. Each command is one run of one job; when to run it is up to a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmill.analytics import estimates
from viewmill.catalog import REPORTS, STREAMS
from viewmill.dashboard import views
from viewmill.functions.clock import Period, as_utc
from viewmill.plans import backfill, gold, maintenance, refresh, silver, summaries
from viewmill.plans.silver import WINDOW_DAYS
from viewmill.quality import feed, history, replay
from viewmill.schemas import BATCHED_DOCUMENT
from viewmill.session import build_session
from viewmill.sources.lake import Lake
from viewmill.streaming.gold import publish_streamed_gold
from viewmill.streaming.ingest import SilverStream

Arguments = argparse.Namespace
Command = Callable[[Lake, Arguments], DataFrame | None]

MAX_DISPLAY_ROWS = 50
BACKFILL_DAYS = 14
REPORT_DAYS = 91


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`. A resulting table is shown, or written to `--output`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    lake = Lake(
        spark
        or build_session(f"viewmill {args.command}", args.master, dict(args.conf)),
        args.root,
    )
    result = args.run(lake, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def full_refresh(lake: Lake, args: Arguments) -> None:
    """Rebuild silver and gold from the last days of logs."""
    refresh.refresh_window(lake, args.now.date(), args.days)


def incremental_refresh(lake: Lake, args: Arguments) -> None:
    """Append new events to silver, then rebuild all-history gold if there were any."""
    refresh.refresh_increment(lake, args.now)


def streamed_refresh(lake: Lake, args: Arguments) -> None:
    """Load the files that landed since the last run, then add the new events to all-history gold."""
    SilverStream(lake.streams / "silver", lake.silver).follow(lake).awaitTermination()
    publish_streamed_gold(lake, args.now.date())


def silver_full(lake: Lake, args: Arguments) -> None:
    """Replace silver with the last days of logs."""
    silver.load_window(lake, args.now.date(), args.days)


def silver_incremental(lake: Lake, args: Arguments) -> None:
    """Append the events since the marker to silver."""
    silver.load_increment(lake, args.now)


def silver_sweep(lake: Lake, args: Arguments) -> None:
    """Append the late and untimed events of the last days, which the incremental load passes over."""
    silver.sweep_late_events(lake, args.now, args.days)


def add_player_fields(lake: Lake, args: Arguments) -> None:
    """Give silver the columns firmware and stalls, which all later loads fill."""
    silver.add_player_fields(lake.silver)


def gold_full(lake: Lake, args: Arguments) -> None:
    """Publish the gold of the last days of silver."""
    gold.build_window(lake, args.now.date(), args.days)


def gold_incremental(lake: Lake, args: Arguments) -> None:
    """Publish all-history gold if silver has events after the marker."""
    gold.rebuild_if_new(lake, args.now)


def gold_upsert(lake: Lake, args: Arguments) -> None:
    """Publish all-history gold, recomputing only the customers with newly loaded rows."""
    gold.upsert_changed_customers(lake, args.now.date())


def summarise(lake: Lake, args: Arguments) -> None:
    """Store the last days' customer summaries and reach sketches, which outlive silver."""
    events = lake.silver.read_since(_period_from_args(args).first)
    summaries.store_summaries(lake.summaries, events)
    estimates.write_reach_sketches(lake.reach, events, _period_from_args(args))


def compact(lake: Lake, args: Arguments) -> None:
    """Rewrite silver with each event once, in few files per day."""
    maintenance.compact(lake.silver)


def erase(lake: Lake, args: Arguments) -> DataFrame:
    """Take the contracts listed in a text file, or the dormant ones, out of silver, the summaries and gold."""
    if args.contracts:
        contracts = lake.spark.read.text(args.contracts).toDF("contract")
    else:
        contracts = maintenance.find_dormant_contracts(
            lake.silver.read(), args.now.date(), args.dormant_days
        )
    return maintenance.erase_from_lake(lake, contracts, args.now)


def expired(lake: Lake, args: Arguments) -> None:
    """Print, for deletion, the folders of silver's expired days and of superseded versions."""
    days = maintenance.list_expired_days(lake.silver, args.now.date(), args.days)
    for folder in [
        *map(lake.silver.folder_of, days),
        *maintenance.list_superseded_folders(lake, args.keep_versions),
    ]:
        print(folder.path)


def quarantine(lake: Lake, args: Arguments) -> DataFrame:
    """Set aside the last days' faulty lines, and count all that are held by reason."""
    tables = feed.Quarantine(lake.quarantine)
    tables.screen(lake.bronze.read(_period_from_args(args).first, args.now.date()))
    return tables.faulty.read().groupBy("reason").count()


def quarantine_replay(lake: Lake, args: Arguments) -> DataFrame:
    """Load the quarantined lines that can be repaired into silver, and count all lines by reason and outcome."""
    outcomes = replay.replay_quarantine(
        feed.Quarantine(lake.quarantine), lake.silver, args.now
    )
    return outcomes.groupBy("reason", "outcome").count()


def backlog(lake: Lake, args: Arguments) -> DataFrame:
    """Show how far both incremental jobs lag behind their input."""
    return feed.compute_marker_backlog(
        lake.bronze.read(), lake.silver.read(), lake.markers, args.now
    )


def history_export(lake: Lake, args: Arguments) -> DataFrame | None:
    """Check a Parquet export of nested documents, land it in bronze, or merge it into silver."""
    documents = lake.spark.read.schema(BATCHED_DOCUMENT).parquet(args.path)
    actions = {
        "coverage": lambda: history.compute_batch_coverage(
            documents, _period_from_args(args)
        ),
        "reconcile": lambda: history.reconcile(
            documents, lake.silver.read(), _period_from_args(args)
        ),
        "land": lambda: lake.bronze.land_documents(
            documents, delivery=f"export-{args.now:%Y%m%d}"
        ),
        "merge": lambda: backfill.merge_backfill(lake.silver, documents)
        .groupBy("action")
        .count(),
    }
    return actions[args.action]()


def sql(lake: Lake, args: Arguments) -> DataFrame:
    """Run Spark SQL over customer_rfm and customer_rfm_view."""
    return views.run_sql(lake, args.statement, today=args.now.date())


def register(lake: Lake, args: Arguments) -> None:
    """Serve gold in a catalog database as customer_rfm and customer_rfm_view, which follow every later build."""
    views.register_in_catalog(lake, args.database)


def report(lake: Lake, args: Arguments) -> DataFrame:
    """Run a chart, monitor, analysis or model."""
    return REPORTS[args.name](lake, _period_from_args(args))


def stream(lake: Lake, args: Arguments) -> DataFrame:
    """Resume a streaming job: until it has caught up, then show its table; or with --every, for good."""
    job = STREAMS[args.name](lake, _period_from_args(args))
    job.follow(lake, args.every).awaitTermination()
    return job.result(args.now.date())


def _period_from_args(args: Arguments) -> Period:
    return Period.ending(args.now.date(), args.days)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--root", required=True, help="the lake's folder, such as s3a://bucket/viewing"
    )
    common.add_argument(
        "--now",
        type=_moment,
        default=datetime.now(UTC),
        help="ISO date or time; default: now",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting: KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="viewmill", description="Viewing logs to customer analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Command, days: int | None = None, table: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[common], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if days:
            command.add_argument(
                "--days",
                type=int,
                default=days,
                help="days up to today; default: %(default)s",
            )
        if table:
            command.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return command

    for run in (full_refresh, silver_full, gold_full, silver_sweep, summarise):
        add(run, WINDOW_DAYS)
    for run in (
        incremental_refresh,
        streamed_refresh,
        silver_incremental,
        gold_incremental,
        gold_upsert,
    ):
        add(run)
    for run in (compact, add_player_fields):
        add(run)
    add(expired, WINDOW_DAYS).add_argument(
        "--keep-versions", type=int, default=3, help="of gold"
    )
    add(quarantine, WINDOW_DAYS, table=True)
    add(quarantine_replay, table=True)
    add(backlog, table=True)
    add(sql, table=True).add_argument("statement")
    add(register).add_argument("database")
    add(report, REPORT_DAYS, table=True).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )

    whom = add(erase, table=True).add_mutually_exclusive_group(required=True)
    whom.add_argument("--contracts", help="a text file with one contract per line")
    whom.add_argument(
        "--dormant-days",
        type=int,
        help="all contracts that have been silent for longer",
    )

    command = add(stream, REPORT_DAYS, table=True)
    command.add_argument("name", choices=STREAMS, metavar="NAME", help="%(choices)s")
    command.add_argument(
        "--every", help="the interval between batches, such as '5 minutes'"
    )

    command = add(history_export, BACKFILL_DAYS, table=True)
    command.add_argument("action", choices=["coverage", "reconcile", "land", "merge"])
    command.add_argument("path")
    return parser
