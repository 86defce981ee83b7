"""CLI with one subcommand per workflow. Run ``python -m coverlake --help`` to list them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlake.analytics.modelling import Models
from coverlake.governance import audit, catalog
from coverlake.jobs import JOBS
from coverlake.layers.feeds import clean_feeds
from coverlake.plans.curation import curate_files
from coverlake.plans.rebuild import rebuild_gold
from coverlake.quality import profiling
from coverlake.session import build_session
from coverlake.sources import binary_formats, feeds, formats, intake, landing, loader
from coverlake.sources.inputs import read_input
from coverlake.storage import Warehouse
from coverlake.storage.warehouse import REPORT_LOGGER
from coverlake.streaming.batches import DEFAULT_TRIGGER_INTERVAL, await_any_termination
from coverlake.streaming.to_curated import watch_files_to_curated
from coverlake.streaming.to_gold import watch_files_to_gold

TEXT_FORMATS = {
    "policy-csv": formats.POLICY_CSV_TOLERANT,
    "policy-csv-strict": formats.POLICY_CSV_STRICT,
    "claim-json": formats.CLAIM_JSON_COLUMNS,
    "claim-json-documents": formats.CLAIM_JSON_DOCUMENTS,
    "claim-json-arrays": formats.CLAIM_JSON_ARRAYS,
    "claim-xml": formats.CLAIM_XML,
}
BINARY_FORMATS = {
    "avro": binary_formats.AVRO,
    "orc": binary_formats.ORC,
    "parquet": binary_formats.PARQUET,
}
ROUTES = {"gold": watch_files_to_gold, "curated": watch_files_to_curated}

# Argument definitions shared by all subcommands.
_ARGUMENTS = {
    "landing_dir": {
        "help": "the folder with the landing folders 'policies' and 'claims'"
    },
    "folder": {"help": "a landing folder"},
    "warehouse": {"help": "the folder with the stored tables"},
    "input_dir": {"help": "the folder with the input tables, each as <table>.parquet"},
    "text_format": {"choices": TEXT_FORMATS},
    "binary_format": {"choices": BINARY_FORMATS},
    "route": {"choices": ROUTES},
    "table": {"help": "the name of a table in the warehouse"},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the command 'jobs' lists",
    },
    "statement": {"help": "a Spark SQL query"},
    "--existing-dir": {"help": "a folder with raw tables to start from"},
    "--output-dir": {"help": "the warehouse to write to, instead of a scratch folder"},
    "--mapping-dir": {"help": "the folder with the login and role mappings"},
    "--user-name": {"help": "the login on whose behalf to run"},
    "--role-name": {"help": "the role in which to run"},
    "--as-of": {"type": date.fromisoformat, "help": "the reporting day, as YYYY-MM-DD"},
    "--interval": {
        "default": DEFAULT_TRIGGER_INTERVAL,
        "help": "how often to look for new files",
    },
    "--once": {"action": "store_true", "help": "take what is there now, then stop"},
}
_JOB_OPTIONS = ("output_dir", "user_name", "role_name", "as_of")


def _caller(args: Namespace) -> audit.Caller:
    default = audit.NIGHT_LOADER
    return audit.Caller(
        args.user_name or default.user_name, args.role_name or default.role_name
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Load pending files, then rebuild and verify the silver and gold layers."""
    rebuild_gold(
        spark, args.landing_dir, args.warehouse, args.existing_dir, _caller(args)
    )


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Load pending files, validate and curate the data, and publish the views and KPIs."""
    caller = _caller(args)
    curate_files(
        spark, args.landing_dir, args.warehouse, args.existing_dir, caller, args.as_of
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new landing files into the gold or curated tables."""
    interval = None if args.once else args.interval
    paths = args.landing_dir, args.warehouse, args.existing_dir
    await_any_termination(ROUTES[args.route](spark, *paths, interval, _caller(args)))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new CSV, JSON or XML files from a directory into their raw table."""
    warehouse = audit.AuditedWarehouse(spark, args.warehouse)
    loader.load_files(warehouse, args.folder, TEXT_FORMATS[args.text_format])
    return warehouse.read(loader.HISTORY_TABLE).orderBy("landed_at", ascending=False)


def _load_binary(spark: SparkSession, args: Namespace) -> None:
    """Load new Avro, ORC or Parquet files from a directory into a raw table."""
    file_format = BINARY_FORMATS[args.binary_format].into(args.table)
    loader.load_files(
        audit.AuditedWarehouse(spark, args.warehouse), args.folder, file_format
    )


def _load_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the landing directories for all formats, listing files with errors first."""
    report_df = intake.load_mixed_area(
        audit.AuditedWarehouse(spark, args.warehouse), args.landing_dir
    )
    return report_df.orderBy("error_message", "landed_at", ascending=False)


def _onboard(spark: SparkSession, args: Namespace) -> None:
    """Create raw and cleaned tables for each CSV or JSON subdirectory with an unknown schema."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds.onboard_folder(warehouse, args.folder)
    clean_feeds(warehouse)


def _files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a landing directory, newest first."""
    return landing.list_landings(spark, args.folder).orderBy(
        "landed_at", ascending=False
    )


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count missing and distinct values in every column of a stored table."""
    return profiling.profile_columns(Warehouse(spark, args.warehouse).read(args.table))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the three models on the stored gold tables."""
    Models.of_stored_gold(
        Warehouse(spark, args.warehouse), args.as_of or date.today()
    ).train_all()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the stored gold tables with the stored models."""
    Models.of_stored_gold(
        Warehouse(spark, args.warehouse), args.as_of or date.today()
    ).score_all()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the stored tables, optionally applying the access controls of a login or role."""
    spark = catalog.create_reader_session(spark)
    warehouse = Warehouse(spark, args.warehouse)
    as_of = args.as_of or date.today()
    if args.user_name is None and args.role_name is None:
        tables = catalog.get_all_tables(warehouse, as_of)
    elif args.mapping_dir is None or None not in (args.user_name, args.role_name):
        raise SystemExit("Give --mapping-dir with either --user-name or --role-name.")
    elif args.user_name is not None:
        mapping_df = read_input(spark, args.mapping_dir, "user_role_mapping")
        tables = catalog.get_tables_for_login(warehouse, mapping_df, args.user_name)
    else:
        mapping_df = read_input(spark, args.mapping_dir, "region_role_mapping")
        tables = catalog.get_tables_for_role(
            warehouse, mapping_df, args.role_name, as_of
        )
    return catalog.run_sql(spark, tables, args.statement)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one job on a directory of input tables."""
    job = JOBS[args.job]
    job_kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"The job {args.job} takes no {', '.join(sorted(unsupported))}."
        )
    return job(spark, args.input_dir, **job_kwargs)


_PIPELINE_ARGUMENTS = "landing_dir warehouse --existing-dir --user-name --role-name"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "rebuild": (_rebuild, _PIPELINE_ARGUMENTS),
    "curate": (_curate, f"{_PIPELINE_ARGUMENTS} --as-of"),
    "watch": (_watch, f"route {_PIPELINE_ARGUMENTS} --interval --once"),
    "load": (_load, "text_format folder warehouse"),
    "load-binary": (_load_binary, "binary_format folder warehouse table"),
    "load-all": (_load_all, "landing_dir warehouse"),
    "onboard": (_onboard, "folder warehouse"),
    "files": (_files, "folder"),
    "profile": (_profile, "warehouse table"),
    "train": (_train, "warehouse --as-of"),
    "score": (_score, "warehouse --as-of"),
    "sql": (_sql, "warehouse statement --mapping-dir --user-name --role-name --as-of"),
    "run": (_run, "job input_dir --output-dir --as-of --user-name --role-name"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and show the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    REPORT_LOGGER.setLevel(logging.INFO if args.reports else logging.WARNING)
    command, _ = _COMMANDS[args.command]
    result = command(build_session(args.master), args)
    if result is not None:
        result.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("coverlake", description="Layered insurance data on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--reports", action="store_true", help="also show the stored reports"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("jobs", help="List the jobs that the command 'run' takes.")
    return parser
