"""Build the warehouse, ingest records, or run a job by name."""

import argparse
import inspect
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import PERIOD_COLUMNS
from tillhouse.intake.append import append_form, append_raw, append_typed
from tillhouse.intake.seller_menu import SellerMenu
from tillhouse.jobs import SUBJECTS, get_all_jobs, get_jobs_by_subject
from tillhouse.operators.rows import create_small_dataframe
from tillhouse.plans.releases import Releases
from tillhouse.plans.staging import CleaningRules
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.scratch import cleanup_working_dir
from tillhouse.session import build_session
from tillhouse.sources import files
from tillhouse.sources.csv_files import SplitMode, read_csv
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.raw import describe_exports, stream_table
from tillhouse.sources.schemas import EXPORT_FILES
from tillhouse.sources.typed_load import profile_tables, load_csv
from tillhouse.sources.wide_table import WideTable
from tillhouse.streaming.submissions import start_submission_ingestion

APPENDERS = {"form": append_form, "raw": append_raw, "typed": append_typed}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from the launcher, such as `spark-submit`."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    spark = build_session()
    try:
        arguments.action(spark, arguments)
    finally:
        cleanup_working_dir(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and what each is for")

    build = commands.add_parser(
        "build", help="rebuild the star schema from the nine CSV exports"
    )
    build.add_argument("input_dir")
    build.add_argument("output_dir")
    build.add_argument(
        "--money-type", default="float", help="for instance 'decimal(18,2)'"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail on unreadable times and amounts"
    )
    build.add_argument(
        "--keep-all-customer-ids", action="store_true", help="lose no repeat order"
    )
    build.add_argument(
        "--by-month", action="store_true", help="partition the facts by month"
    )
    build.add_argument(
        "--file",
        action="append",
        default=[],
        type=_parse_table_and_file,
        metavar="TABLE=NAME",
        help="read a raw table from a file of another name",
    )
    build.add_argument(
        "--split",
        action="append",
        default=[],
        type=_parse_table_and_split,
        metavar="TABLE=HOW",
        help="share a huge file between tasks by 'lines', or by 'records' if fields hold breaks",
    )
    build.set_defaults(action=_build)

    describe = commands.add_parser(
        "describe", help="infer the kind of every exported column"
    )
    describe.add_argument("input_dir")
    describe.set_defaults(action=_describe)

    load = commands.add_parser(
        "load", help="load any headed CSV into a typed Parquet table"
    )
    load.add_argument("source", help="a CSV file or folder")
    load.add_argument("target", help="the Parquet table to replace")
    load.add_argument("--split", choices=get_args(SplitMode), default="files")
    load.set_defaults(action=_load)

    releases = commands.add_parser(
        "releases", help="list the warehouse releases, or switch to one"
    )
    releases.add_argument("folder", help="the folder of the releases")
    releases.add_argument("--make-current", type=int, metavar="NUMBER")
    releases.set_defaults(action=_manage_releases)

    intake = commands.add_parser(
        "intake", help="append submissions to the wide CSV table"
    )
    intake.add_argument("mode", choices=APPENDERS)
    intake.add_argument("table", help="the wide table: a CSV file or folder")
    intake.add_argument(
        "submissions", help="CSV, or Parquet if the name ends in .parquet"
    )
    intake.add_argument(
        "--batch", help="a name under which these records are added only once"
    )
    intake.set_defaults(action=_intake)

    enter = commands.add_parser(
        "enter", help="append a single record to the wide CSV table"
    )
    enter.add_argument("mode", choices=APPENDERS)
    enter.add_argument("table", help="the wide table: a CSV file or folder")
    enter.add_argument(
        "fields", nargs="+", type=_parse_field_and_text, metavar="FIELD=TEXT"
    )
    enter.set_defaults(action=_enter)

    sellers = commands.add_parser(
        "sellers", help="number the sellers in the wide CSV table"
    )
    sellers.add_argument("table", help="the wide table: a CSV file or folder")
    sellers.add_argument("--rows", type=int, default=50, help="how many to show")
    sellers.set_defaults(action=_sellers)

    watch = commands.add_parser(
        "watch", help="append submissions as their files arrive"
    )
    watch.add_argument("table", help="the wide table: a CSV file or folder")
    watch.add_argument("data_dir", help="the folder that holds submissions.parquet")
    watch.add_argument("state_dir", help="where the stream notes how far it has come")
    watch.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )
    watch.set_defaults(action=_watch)

    for command in (intake, enter, sellers, watch):
        command.add_argument(
            "--split",
            choices=get_args(SplitMode),
            default="files",
            help="share a huge table between tasks by 'lines', or 'records' if fields hold breaks",
        )

    run = commands.add_parser("run", help="run a job by name")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir", help="where to keep its tables, and its rows under results/"
    )
    run.add_argument("--cutoff", help="for a model, the date before which it learns")
    run.set_defaults(action=_run)
    return parser


def _parse_table_and_file(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if table not in EXPORT_FILES or not name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of {list(EXPORT_FILES)}"
        )
    return table, name


def _parse_table_and_split(text: str) -> tuple[str, str]:
    table, split = _parse_table_and_file(text)
    if split not in get_args(SplitMode):
        raise argparse.ArgumentTypeError(
            f"expected TABLE=HOW with one of {get_args(SplitMode)}"
        )
    return table, split


def _parse_field_and_text(argument: str) -> tuple[str, str]:
    field, separator, text = argument.partition("=")
    if not (field and separator):
        raise argparse.ArgumentTypeError("expected FIELD=TEXT")
    return field, text


def _list_jobs() -> None:
    for subject in SUBJECTS:
        print(f"\n{subject}")
        for name, job in get_jobs_by_subject(subject).items():
            print(f"  {name:<29} {inspect.getdoc(job).splitlines()[0]}")


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    totals = build_warehouse(
        spark,
        arguments.input_dir,
        arguments.output_dir,
        CleaningRules(
            arguments.money_type, arguments.strict, arguments.keep_all_customer_ids
        ),
        dict(arguments.file),
        PERIOD_COLUMNS if arguments.by_month else (),
        dict(arguments.split),
    )
    _show(totals)


def _describe(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _show(
        describe_exports(spark, arguments.input_dir).orderBy("table_name", "position"),
        1000,
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loaded = load_csv(spark, arguments.source, arguments.target, arguments.split)
    _show(
        profile_tables({arguments.target: loaded}).drop("table_name"),
        len(loaded.columns),
    )


def _manage_releases(spark: SparkSession, arguments: argparse.Namespace) -> None:
    releases = Releases(spark, arguments.folder)
    if arguments.make_current is not None:
        releases.make_current(arguments.make_current)
    current = releases.current()
    for name, number in releases.numbers().items():
        print(f"{'*' if number == current else ' '} {number} {name}")


def _intake(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = WideTable(spark, arguments.table, arguments.split)
    path = arguments.submissions
    is_parquet = path.rstrip("/").endswith(".parquet")
    submissions = spark.read.parquet(path) if is_parquet else read_csv(spark, path)
    APPENDERS[arguments.mode](table, submissions, arguments.batch)
    print(f"The table is at {table.location}")


def _enter(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = WideTable(spark, arguments.table, arguments.split)
    APPENDERS[arguments.mode](
        table, create_small_dataframe(spark, [dict(arguments.fields)])
    )
    print(f"The table is at {table.location}")


def _sellers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    menu = SellerMenu(WideTable(spark, arguments.table, arguments.split))
    menu.refresh()
    shortlist = menu.read(arguments.rows).filter("on_shortlist").orderBy("choice_no")
    _show(shortlist.drop("first_position", "on_shortlist"), arguments.rows)


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    submissions = stream_table(spark, arguments.data_dir, "submissions")
    table = WideTable(spark, arguments.table, arguments.split)
    start_submission_ingestion(
        submissions, table, arguments.state_dir, arguments.every
    ).awaitTermination()
    print(f"The table is at {table.location}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.cutoff and "cutoff" not in job_params:
        raise SystemExit(f"{arguments.job} takes no cut-off date")
    cli_options = {"output_dir": arguments.output_dir, "cutoff": arguments.cutoff}
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in job_params
    }
    result = job(spark, arguments.data_dir, **options)
    if arguments.output_dir:
        result = replace_table(
            result, files.join(arguments.output_dir, "results", arguments.job)
        )
    _show(result)


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=40)
