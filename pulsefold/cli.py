"""Command-line interface. Run `python -m pulsefold --help` to list the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from pulsefold.jobs.config import RefreshConfig, settings_from_mapping
from pulsefold.jobs.erasure import SubjectStore, expired_subjects
from pulsefold.jobs.record_store import RecordStore
from pulsefold.jobs.refresh import NoExportsFound, Refresh
from pulsefold.jobs.subject_refresh import SubjectTables
from pulsefold.queries.catalog import all_queries
from pulsefold.queries.inputs import Inputs
from pulsefold.settings import DEFAULTS
from pulsefold.sources.drop_folder import list_drop_folder
from pulsefold.sources.tables import read_table_stream
from pulsefold.streaming import intervals, outputs, records

_STREAM_JOBS = {
    "archive_refresh": outputs.ArchiveRefresh,
    "daily_summary": outputs.DailySummary,
    "workouts_grouped": outputs.WorkoutsGrouped,
    "sleep_boxplots": outputs.SleepBoxplots,
    "normalize_records": records.NormalizeRecords,
    "deduplicated_calories": records.DeduplicatedCalories,
    "latest_readings": records.LatestReadings,
    "ingest_statistics": records.IngestStatistics,
    "sleep_sessions": intervals.SleepSessions,
    "workout_heart_rate": intervals.WorkoutHeartRate,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command using the Spark session configured by the environment."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pulsefold").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pulsefold", description="Wearable health analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    refresh = commands.add_parser(
        "refresh", help="rebuild the five output tables from exports"
    )
    refresh.add_argument(
        "config", type=_json_file_arg(RefreshConfig.from_mapping), help="a JSON file"
    )
    refresh.add_argument(
        "--run-folder", help="the run's own folder; give it again to resume"
    )
    refresh.add_argument(
        "--allow-empty", action="store_true", help="load even without any export"
    )
    refresh.set_defaults(command=_run_refresh)

    update = commands.add_parser(
        "update", help="reload only the subjects with a newer export"
    )
    update.add_argument("drop_folder", help="the folder with a subfolder per subject")
    update.add_argument(
        "--run", type=int, required=True, help="a number to mark this run's rows"
    )
    update.set_defaults(command=_run_update)

    stream = commands.add_parser(
        "stream", help="keep tables current from arriving files"
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("landing", help="the folder with a subfolder per input table")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    stream.set_defaults(command=_run_stream)

    compact = commands.add_parser(
        "compact", help="rewrite a record store as few ordered files"
    )
    compact.add_argument("folder", help="the folder of the record store")
    compact.add_argument(
        "--file-mb", type=int, default=128, help="the size that files should have"
    )
    compact.set_defaults(command=_run_compact)

    erase = commands.add_parser(
        "erase", help="remove people from every table of a subject store"
    )
    subject_args = erase.add_mutually_exclusive_group(required=True)
    subject_args.add_argument(
        "--subjects", help="a Parquet table with the column subject_id"
    )
    subject_args.add_argument(
        "--silent-in", metavar="DATA_DIR", help="whoever stopped syncing rows there"
    )
    erase.add_argument(
        "--retention-days", type=int, default=180, help="how long one may be silent"
    )
    erase.add_argument(
        "--run-folder", required=True, help="for the audit; give it again to resume"
    )
    erase.set_defaults(command=_run_erase)

    for command in (update, stream, erase):
        command.add_argument("folder", help="the folder in which the tables are kept")
        command.add_argument(
            "--settings",
            type=_json_file_arg(settings_from_mapping),
            default=DEFAULTS,
            metavar="JSON",
        )

    query = commands.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data_dir", help="the folder with the input tables")
    query.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _json_file_arg(factory: Callable[[dict], object]) -> Callable[[str], object]:
    def parse_file(path: str) -> object:
        try:
            return factory(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_file


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("pulsefold").getOrCreate()


def _run_refresh(options: argparse.Namespace) -> None:
    try:
        report = Refresh(_get_spark_session(), options.config, options.run_folder).run(
            options.allow_empty
        )
    except NoExportsFound as error:
        raise SystemExit(f"{error}. Pass --allow-empty if that is meant.") from error
    print(json.dumps(asdict(report)))


def _run_update(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    files = list_drop_folder(spark, options.drop_folder)
    SubjectTables(spark, options.folder, options.settings).refresh(files, options.run)


def _run_stream(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = _STREAM_JOBS[options.job](spark, options.folder, options.settings)
    streams = [
        read_table_stream(spark, f"{options.landing}/{name}", name)
        for name in job.inputs
    ]
    job.start(*streams, every=options.every).awaitTermination()


def _run_compact(options: argparse.Namespace) -> None:
    months = RecordStore(_get_spark_session(), options.folder).compact(
        options.file_mb << 20
    )
    print(json.dumps({"months_rewritten": months}))


def _run_erase(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    if options.subjects:
        subjects = spark.read.parquet(options.subjects)
    else:
        inputs = Inputs(spark, options.silent_in)
        subjects = expired_subjects(
            inputs.raw_records, inputs.raw_workouts, options.retention_days
        )
    audit = SubjectStore(spark, options.folder, options.settings).erase(
        subjects, options.run_folder
    )
    audit.filter("erased").groupBy("table_name").sum("rows_before", "rows_after").show()


def _run_query(options: argparse.Namespace) -> None:
    result = all_queries()[options.name](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
