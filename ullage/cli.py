"""Load fuel-sensor readings, maintain the store, and query fuel levels."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics.delivery import MAX_MALFORMED_PER_BLOCK, compute_availability
from ullage.functions.calibration import STANDARD_KNOTS, Knots
from ullage.functions.cells import parse_time
from ullage.functions.clock import to_datetime
from ullage.functions.free_form_times import parse_free_form_time
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.jobs import maintenance
from ullage.plans.catalog import QUERIES, get_query_description
from ullage.schema import READING_COLUMNS
from ullage.service import FuelLevelService
from ullage.session import get_spark_session
from ullage.sources.datasets import read_table
from ullage.sources.staging import REPLACED_DIR
from ullage.sources.tables import Table
from ullage.sources.topics import DEFAULT_GROUP, DEFAULT_TOPIC, FolderTopic, KafkaTopic
from ullage.sources.workbooks import TimeParser
from ullage.streaming.csv_backfill import CsvBackfill

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write its result to ``--output``, or show the first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {get_query_description(name)}" for name in QUERIES))
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(get_spark_session(args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the workbooks that are not loaded yet, and ingest the topic."""
    _create_service(spark, args).start(
        read_table(spark, args.workbook_rows, "workbook_rows")
    )


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new CSV exports from a folder into the store, and report on every file."""
    store = _create_service(spark, args).store
    job = CsvBackfill(
        spark, f"{args.home}/csv", store, args.default_tank, _get_time_parser(args)
    )
    job.load(args.folder)
    return job.files.read()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the store, either until it is drained or on a trigger interval."""
    service = _create_service(spark, args, args.max_broken)
    service.ingest.start(service.topic.stream(), every=args.every).awaitTermination()


def _get_level(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return levels at a datetime for all matching tanks, or one response for a single tank or no match."""
    service = _open_existing_service(spark, args)
    tank_id = args.default_tank if args.tank is None else args.tank
    if tank_id is None and not args.single_sensor:
        levels = service.level_at(args.target)
        if not levels.isEmpty():
            return levels
    return service.respond(args.target, tank_id)


def _answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return one response for each request in a request log."""
    return _open_existing_service(spark, args).answer(
        read_table(spark, args.requests, "level_requests")
    )


def _get_curve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the raw liters and smoothed levels for one day."""
    return _open_existing_service(spark, args).day_curve(args.day)


def _get_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the raw readings from start (inclusive) to end (exclusive)."""
    return (
        _open_existing_service(spark, args)
        .store.read_range(args.start, args.end)
        .select(*READING_COLUMNS)
    )


def _get_availability(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the time range for which the store can be queried."""
    return compute_availability(_open_existing_service(spark, args).store.read())


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace stored readings with the re-exported workbook rows at the same timestamps."""
    workbook_rows = read_table(spark, args.workbook_rows, "workbook_rows")
    return maintenance.apply_corrections(
        _open_existing_service(spark, args).store, workbook_rows
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the given month partitions of the store, and in the ingest tables."""
    service = _open_existing_service(spark, args)
    service.ingest.compact(args.months)
    _print_replaced_files_notice(service.store)


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Replace the store's old month partitions with hourly summaries."""
    service = _open_existing_service(spark, args)
    archive = maintenance.open_archive(spark, f"{args.home}/archive")
    maintenance.retire_months(service.store, archive, args.before, service.model)
    _print_replaced_files_notice(service.store)


def _print_replaced_files_notice(store: Table) -> None:
    if store.folder.exists(REPLACED_DIR):
        print(
            f"Files that are no longer part of the store lie in {store.folder / REPLACED_DIR}"
        )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _create_service(
    spark: SparkSession, args: Namespace, max_malformed: int | None = None
) -> FuelLevelService:
    if args.brokers:
        kafka_options = dict(setting.split("=", 1) for setting in args.kafka)
        topic = KafkaTopic(
            spark,
            args.brokers,
            args.topic,
            args.default_tank,
            args.group,
            kafka_options,
        )
    else:
        topic = FolderTopic(spark, f"{args.home}/topic", args.default_tank)
    model = LevelModel(args.knots, args.time_constant)
    time_parser = _get_time_parser(args)
    return FuelLevelService(
        spark, args.home, topic, model, max_malformed, time_parser, args.group
    )


def _get_time_parser(args: Namespace) -> TimeParser:
    return (
        partial(parse_free_form_time, today=args.today)
        if args.free_form_times
        else parse_time
    )


def _open_existing_service(spark: SparkSession, args: Namespace) -> FuelLevelService:
    """Create the service, exiting if its store is missing so a mistyped path is not mistaken for no data."""
    service = _create_service(spark, args)
    if not service.store.folder.exists():
        raise SystemExit(
            f"there is no store below {args.home}; load or ingest readings first"
        )
    return service


def _parse_knots(text: str) -> Knots:
    pairs = (knot.split(":") for knot in text.split(","))
    return tuple((int(voltage), float(liters)) for voltage, liters in pairs)


def _build_service_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--home",
        required=True,
        help="the folder that holds the store and the jobs' progress",
    )
    add(
        "--brokers",
        help="Kafka bootstrap servers; without them the topic is a folder in HOME",
    )
    add("--topic", default=DEFAULT_TOPIC, help="the name of the Kafka topic")
    add(
        "--group",
        default=DEFAULT_GROUP,
        help="the consumer group; each reads the topic once",
    )
    add(
        "--kafka",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a client setting",
    )
    add(
        "--default-tank",
        type=int,
        help="the tank of files, messages and questions that name none",
    )
    add(
        "--knots",
        type=_parse_knots,
        default=STANDARD_KNOTS,
        help="the curve, as VOLTAGE:LITERS,...",
    )
    add(
        "--time-constant",
        type=float,
        default=STANDARD_MODEL.time_constant_s,
        metavar="SECONDS",
    )
    add(
        "--free-form-times",
        action="store_true",
        help="also load times like 'Jan 7, 2025 1:23 PM'",
    )
    add(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="for times without a year",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ullage", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *, uses_service: bool = True
    ) -> ArgumentParser:
        parents = [_build_service_options()] if uses_service else []
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--output", help="a new folder for the resulting rows, as Parquet"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("backfill", _backfill).add_argument(
        "workbook_rows", help="a Parquet file or folder"
    )
    add_command("load-csv", _load_csv).add_argument("folder")
    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--every", help="keep running, with a batch per interval like '1 minute'"
    )
    ingest_parser.add_argument(
        "--max-broken", type=int, default=MAX_MALFORMED_PER_BLOCK, help="per block"
    )

    level_parser = add_command("level", _get_level)
    level_parser.add_argument("target", type=to_datetime)
    level_parser.add_argument("--tank", type=int)
    level_parser.add_argument(
        "--single-sensor", action="store_true", help="all readings are one series"
    )
    add_command("answer", _answer_requests).add_argument(
        "requests", help="a Parquet file or folder"
    )
    add_command("curve", _get_curve).add_argument("day", type=to_datetime)
    readings_parser = add_command("readings", _get_readings)
    readings_parser.add_argument("start", type=to_datetime)
    readings_parser.add_argument("end", type=to_datetime)
    add_command("ready", _get_availability)

    add_command("correct", _correct).add_argument(
        "workbook_rows", help="a Parquet file or folder"
    )
    add_command("compact", _compact).add_argument(
        "months", type=int, nargs="+", metavar="YYYYMM"
    )
    add_command("retire", _retire).add_argument(
        "before", type=int, metavar="FIRST_KEPT_YYYYMM"
    )

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = add_command("query", _query, uses_service=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir")
    return parser
