"""Run the warehouse's jobs from a shell or a scheduler."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.times import timestamp, utc_now
from voltlake.jobs.hourly import QUALITY_ALERT_STEP, CHECK, Inputs, run_hourly
from voltlake.jobs.load import REGISTRATIONS_FOLDER
from voltlake.jobs.quality import LAYER_SUITES, SUITES, raise_alerts, run_suites
from voltlake.jobs.quarantine import discard_dead_letters
from voltlake.jobs.refresh import STAR_SCHEMA_TABLES
from voltlake.jobs.run_log import Step
from voltlake.jobs.standalone import Jobs
from voltlake.jobs.views import AnalystViews
from voltlake.operators.audit import table_freshness
from voltlake.operators.dead_letters import get_open_dead_letters
from voltlake.plans import answers
from voltlake.plans.monitoring import failure_streaks
from voltlake.queries.catalog import QUERIES
from voltlake.schemas import STATION_SCHEMA
from voltlake.session import build_session
from voltlake.sources.export import export_edition, export_table
from voltlake.sources.jdbc import read_source_snapshot
from voltlake.sources.tables import read_table, stream_table
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.derived import maintain_all_layers

log = logging.getLogger(__name__)

EXIT_QUALITY_GATE_FAILED = 3
EXIT_TESTS_FAILED = 4

DISCARD_STEP = Step("discard", "UPDATE", "dead_letters", ("dead_letters",))


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.show, truncate=False)


def _create_job_runner(spark: SparkSession, args: Namespace) -> Jobs:
    return Jobs(Warehouse(spark, args.warehouse), args.now, args.actor)


def hourly(spark: SparkSession, args: Namespace) -> int | None:
    """Load new files, merge station changes, refresh silver and gold, check quality and raise alerts."""
    starting_tables = args.start_bronze, args.start_state
    inputs = Inputs(
        args.landing,
        args.station_changes,
        args.station_source,
        *starting_tables,
        args.by_header,
    )
    run = run_hourly(spark, inputs, args.warehouse, args.now, args.gated, args.actor)
    _show(
        run.results.select("check_name", "rows_checked", "rows_failed", "status"), args
    )
    return EXIT_QUALITY_GATE_FAILED if args.gated and run.failed_checks else None


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep all layers current as files and station changes arrive, until one of the streams stops."""
    changes = stream_table(spark, args.station_changes, "station_changes")
    maintain_all_layers(
        Warehouse(spark, args.warehouse), args.landing, changes, interval=args.interval
    )
    spark.streams.awaitAnyTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load one folder of the landing area into bronze."""
    log.info(
        "loaded %d rows",
        _create_job_runner(spark, args).load(
            args.landing, args.folder, args.by_header, args.again
        ),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of station changes into the station state."""
    changes = partial(read_table, spark, args.station_changes, "station_changes")
    log.info(
        "changed %d rows", _create_job_runner(spark, args).merge(changes, args.revive)
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Make the station state follow a snapshot of its source."""
    if args.jdbc_url:
        snapshot = partial(
            read_source_snapshot,
            spark,
            args.jdbc_url,
            args.station_source,
            "station_id",
            STATION_SCHEMA,
        )
    else:
        snapshot = partial(read_table, spark, args.station_source, "station_source")
    log.info(
        "changed %d rows",
        _create_job_runner(spark, args).sync(snapshot, args.feed_position),
    )


def admit(spark: SparkSession, args: Namespace) -> None:
    """Open the requested stations, from the source's constraints to the dimension."""
    jobs = _create_job_runner(spark, args)
    jobs.warehouse.adopt("station_source", args.station_source)
    log.info(
        "opened %d stations",
        jobs.admit(partial(read_table, spark, args.requests, "station_inserts")),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the silver and gold tables whose inputs have changed up to date."""
    jobs = _create_job_runner(spark, args)
    log.info(
        "rows written: %s",
        jobs.build_clean() if args.clean_only else jobs.refresh(args.strict, args.full),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the recent winners into silver registrations."""
    log.info("rewrote %d rows", _create_job_runner(spark, args).compact() or 0)


def test(spark: SparkSession, args: Namespace) -> int | None:
    """Run the model tests on the stored silver stations."""
    jobs = _create_job_runner(spark, args)
    failures = jobs.test()
    _show(jobs.warehouse.read("station_test_results"), args)
    return EXIT_TESTS_FAILED if failures else None


def check(spark: SparkSession, args: Namespace) -> None:
    """Run quality suites, quarantine failing rows and raise alerts."""
    jobs = _create_job_runner(spark, args)

    def sweep() -> int:
        source = (
            read_table(spark, args.station_source, "station_source")
            if args.station_source
            else None
        )
        results = run_suites(
            jobs.warehouse, args.now, args.suite or LAYER_SUITES, source
        )
        _show(
            results.select(
                "check_name", "rows_checked", "rows_failed", "status", "details"
            ),
            args,
        )
        return results.count()

    jobs.run(CHECK, sweep)
    jobs.run(QUALITY_ALERT_STEP, partial(raise_alerts, jobs.warehouse, args.now))


def status(spark: SparkSession, args: Namespace) -> None:
    """Show which tables are stale, which checks are still bad and how many dead letters wait."""
    with Warehouse(spark, args.warehouse).release() as snapshot:
        # Jobs log the clock's time, whatever run time they stamp on their rows.
        _show(
            table_freshness(snapshot.read("run_log"), utc_now()).orderBy(
                "target_table"
            ),
            args,
        )
        ongoing = failure_streaks(snapshot.read("dq_history")).where(
            "recovered_at IS NULL"
        )
        _show(
            ongoing.select(
                "check_name", "worst_status", "started_at", "bad_results"
            ).orderBy("started_at"),
            args,
        )
        _show(
            get_open_dead_letters(snapshot.read("dead_letters"))
            .groupBy("layer", "failed_check")
            .count(),
            args,
        )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Return fixed dead letters of one kind: bronze records, silver and gold records, or stations."""
    jobs = _create_job_runner(spark, args)
    fixes = partial(read_table, spark, args.fixes, "dead_letter_fixes")
    match args.letters:
        case "bronze":
            returned = jobs.repair(fixes)
        case "derived":
            returned = jobs.repair_derived(fixes, args.corrections)
        case _ if args.station_source:
            returned = jobs.repair_stations(
                fixes, partial(read_table, spark, args.station_source, "station_source")
            )
        case _:
            raise ValueError("station letters need --station-source")
    log.info("returned %d records", returned)


def discard(spark: SparkSession, args: Namespace) -> None:
    """Give up on dead letters that have waited too long."""
    jobs = _create_job_runner(spark, args)
    too_old = F.col("quarantined_at") < timestamp(
        args.now - timedelta(days=args.older_than_days)
    )
    count = jobs.run(
        DISCARD_STEP,
        lambda: discard_dead_letters(jobs.warehouse, too_old)
        .where("discarded_now")
        .count(),
    )
    log.info("discarded %d letters", count)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export tables as plain Parquet, by default the fact and the station dimension."""
    write = export_edition if args.editions else export_table
    with Warehouse(spark, args.warehouse).release() as snapshot:
        for name in args.table or STAR_SCHEMA_TABLES:
            log.info(
                "exported %d rows of %s",
                write(snapshot.read(name), f"{args.to}/{name}"),
                name,
            )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the silver and gold tables."""
    with AnalystViews(Warehouse(spark, args.warehouse)) as views:
        _show(views.sql(args.statement), args)


def ask(spark: SparkSession, args: Namespace) -> None:
    """Answer plain-language questions from gold."""
    with Warehouse(spark, args.warehouse).release() as snapshot:
        answered = answers.answer_questions(
            answers.numbered_questions(spark, args.question),
            *map(snapshot.read, STAR_SCHEMA_TABLES),
        )
    _show(
        answered.orderBy("question_id", "rank_no", "subject").select(
            "question", "answer"
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.to:
        log.info("exported %d rows", export_table(result, args.to))
    else:
        _show(result, args)


def _run_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in required:
            sub.add_argument(f"--{option}", required=True)
        sub.add_argument(
            "--now",
            type=_run_time,
            default=utc_now(),
            help="the run time (default: now, in UTC)",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if "actor" not in required:
            sub.add_argument(
                "--actor",
                help="the name in the audit log (default: the session's user)",
            )
        return sub

    by_header = {
        "action": "store_true",
        "help": "find fields by a file's column names instead of by position",
    }

    sub = command(hourly, "warehouse", "landing", "station-changes", "station-source")
    sub.add_argument(
        "--start-bronze", help="existing bronze rows from which a new warehouse starts"
    )
    sub.add_argument(
        "--start-state",
        help="an existing station state from which a new warehouse starts",
    )
    sub.add_argument(
        "--gated",
        action="store_true",
        help=f"hold gold back and exit with {EXIT_QUALITY_GATE_FAILED} on a FAIL",
    )
    sub.add_argument("--by-header", **by_header)

    command(watch, "warehouse", "landing", "station-changes").add_argument(
        "--interval", default="1 minute"
    )

    sub = command(load, "warehouse", "landing")
    sub.add_argument(
        "--folder", default=REGISTRATIONS_FOLDER, help="a source, year or month folder"
    )
    sub.add_argument(
        "--again", action="store_true", help="also load files that were loaded before"
    )
    sub.add_argument("--by-header", **by_header)

    sub = command(merge, "warehouse", "station-changes")
    sub.add_argument(
        "--revive",
        action="store_true",
        help="let a plain insert bring a deleted station back",
    )

    sub = command(sync, "warehouse", "station-source")
    sub.add_argument(
        "--jdbc-url",
        help="read the table that --station-source names from this database",
    )
    sub.add_argument(
        "--feed-position",
        type=int,
        help="the last change_seq that the snapshot reflects",
    )

    sub = command(refresh, "warehouse")
    sub.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad number or an over-long text",
    )
    sub.add_argument(
        "--full",
        action="store_true",
        help="rebuild every table, as is needed after a plan has changed",
    )
    sub.add_argument(
        "--clean-only",
        action="store_true",
        help="hold back the registrations that fail a rule",
    )

    sub = command(check, "warehouse")
    sub.add_argument("--suite", action="append", choices=SUITES)
    sub.add_argument(
        "--station-source", help="the source's snapshot, needed by the station suite"
    )

    sub = command(repair, "warehouse", "fixes", "actor")
    sub.add_argument(
        "--letters", choices=("bronze", "derived", "stations"), default="bronze"
    )
    sub.add_argument(
        "--corrections",
        type=json.loads,
        help="for derived letters without a fix: {check: {field: text}}",
    )
    sub.add_argument(
        "--station-source",
        help="the source's snapshot, for station letters without a fix",
    )

    command(admit, "warehouse", "requests", "station-source")
    command(test, "warehouse")
    command(compact, "warehouse")
    command(status, "warehouse")
    command(discard, "warehouse").add_argument(
        "--older-than-days", type=int, default=180
    )
    sub = command(export, "warehouse", "to")
    sub.add_argument("--table", action="append")
    sub.add_argument(
        "--editions",
        action="store_true",
        help="add a numbered folder instead of swapping the export",
    )

    command(sql, "warehouse").add_argument("statement")
    command(ask, "warehouse").add_argument("question", nargs="+")

    sub = command(query, "data")
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--to", help="export the result to this folder instead of printing it"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltlake").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
