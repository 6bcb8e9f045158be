"""Command-line interface: ``python -m billweave <command> ...``. Exits with 1 if a job or build fails."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal, InvalidOperation
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billweave.catalog import jobs
from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.errors import BillweaveError, MissingTableError, SetupError
from billweave.plans.ledger import Ledger
from billweave.quality.suites import summarize_check_results
from billweave.reports.extract import EXTRACT_TABLE, write_extract
from billweave.reports.overview import headline_figures
from billweave.session import build_session
from billweave.sources.csv_exports import read_exports
from billweave.sources.database import SOURCE_SETTINGS, Database
from billweave.sources.store import Store
from billweave.sources.tables import read_raw_tables
from billweave.warehouse.bootstrap import bootstrap
from billweave.warehouse.builds import Warehouse
from billweave.warehouse.lease import LEASE
from billweave.warehouse.names import DEFAULT_PREFIX, prefixed_schemas
from billweave.warehouse.raw_layer import sync_raw_layer
from billweave.warehouse.refresh import SUCCEEDED, refresh
from billweave.warehouse.retention import keep_newest_copies


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("billweave").setLevel(logging.INFO)
    try:
        return 0 if arguments.command(arguments) else 1
    except BillweaveError as error:
        print(f"billweave: {error}", file=sys.stderr)
        return 1


def _bootstrap(arguments: Namespace) -> bool:
    """Load CSV exports, then build, validate, publish and write the report extract."""
    warehouse = _open_warehouse(arguments)
    summary = (
        bootstrap(arguments.csv, warehouse.store, _config(arguments), warehouse.schemas)
        .first()
        .asDict()
    )
    _print_fields(summary)
    return summary["published"]


def _sync(arguments: Namespace) -> bool:
    """Replace the raw layer with a full copy of the source."""
    warehouse = _open_warehouse(arguments)
    _print_fields(
        sync_raw_layer(_read_sources(arguments), warehouse.store, warehouse.schemas)
    )
    return True


def _build(arguments: Namespace, publish: bool = True) -> bool:
    """Build from the raw layer, run quality checks, and publish unless an error-level check fails."""
    warehouse = _open_warehouse(arguments)
    build = warehouse.build(
        Ledger(warehouse.store.read, _config(arguments)), publish=publish
    )
    build.check_results.filter("status <> 'pass'").orderBy("status", "check_name").show(
        1000, truncate=False
    )
    summarize_check_results(build.check_results).orderBy("checks").show()
    return build.passed


def _check(arguments: Namespace) -> bool:
    """Build from the raw layer and run quality checks without publishing."""
    return _build(arguments, publish=False)


def _refresh(arguments: Namespace) -> bool:
    """Sync and build in one logged run; use this command for scheduled runs."""
    retention_policy = (
        None
        if arguments.keep is None
        else partial(keep_newest_copies, keep=arguments.keep)
    )
    outcome = refresh(
        _open_warehouse(arguments),
        _read_sources(arguments),
        _config(arguments),
        arguments.lease,
        retention_policy,
    )
    _print_fields({"outcome": outcome})
    return outcome == SUCCEEDED


def _report(arguments: Namespace) -> bool:
    """Write the report extract from the published build and print its headline metrics."""
    warehouse = _open_warehouse(arguments)
    published = warehouse.published()
    report_store = warehouse.report_store()
    if published is None:
        raise MissingTableError(f"no build has been published in {arguments.warehouse}")
    write_extract(published, report_store)
    (extract_dir,) = report_store.tables[EXTRACT_TABLE].folders
    _print_fields(
        {
            **headline_figures(published).first().asDict(),
            "extract": report_store.folder.path(extract_dir),
        }
    )
    return True


def _list_unused_dirs(arguments: Namespace) -> bool:
    """List unreferenced warehouse directories that are safe to delete."""
    for path in _open_warehouse(arguments).store.unused_folders():
        print(path)
    return True


def _list_jobs(_: Namespace) -> bool:
    """List the built-in jobs and their descriptions."""
    _print_fields(
        {name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()}
    )
    return True


def _run_job(arguments: Namespace) -> bool:
    """Run a built-in job and write its result or show the first rows."""
    job = jobs().get(arguments.job)
    if job is None:
        raise SetupError(
            f"there is no job {arguments.job}; the command jobs lists them"
        )
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    if arguments.cutoff or arguments.rate:
        if "config" not in parameters:
            raise SetupError(f"{arguments.job} depends on neither cutoff nor rates")
        job_kwargs["config"] = _config(arguments, parameters["config"].default)
    if arguments.target:
        if "target" not in parameters:
            raise SetupError(
                f"{arguments.job} keeps no tables; use --output for its result"
            )
        job_kwargs["target"] = arguments.target
    result = job(_get_spark_session(), arguments.parquet, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
    return True


def _build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="folder of the warehouse")
    warehouse_parser.add_argument(
        "--schema-prefix",
        default=DEFAULT_PREFIX,
        help="what the catalog schemas' names begin with",
    )

    config_parser = ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="last day that counts"
    )
    config_parser.add_argument(
        "--rate",
        type=_parse_rate,
        action="append",
        metavar="CODE=EUR",
        help="add or change a rate",
    )

    source_parser = ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", metavar="FOLDER", help="folder of CSV exports")
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="folder of Parquet tables"
    )
    source_group.add_argument(
        "--database", action="store_true", help=f"the database at {SOURCE_SETTINGS}url"
    )

    parser = ArgumentParser(
        prog="billweave", description="Subscription-billing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Namespace], bool], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("bootstrap", _bootstrap, warehouse_parser, config_parser).add_argument(
        "--csv", metavar="FOLDER", required=True, help="folder of CSV exports"
    )
    add_command("sync", _sync, warehouse_parser, source_parser)
    add_command("build", _build, warehouse_parser, config_parser)
    add_command("check", _check, warehouse_parser, config_parser)
    refresh_parser = add_command(
        "refresh", _refresh, warehouse_parser, source_parser, config_parser
    )
    refresh_parser.add_argument(
        "--lease",
        type=_parse_seconds,
        default=LEASE,
        help="seconds of silence that mark a run as dead",
    )
    refresh_parser.add_argument(
        "--keep",
        type=int,
        help="how many raw, published and rejected copies stay in use",
    )
    add_command("report", _report, warehouse_parser)
    add_command("unused", _list_unused_dirs, warehouse_parser)
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job, config_parser)
    run_parser.add_argument("job", help="name of the job")
    run_parser.add_argument(
        "--parquet", metavar="FOLDER", required=True, help="folder of Parquet tables"
    )
    run_parser.add_argument(
        "--target", metavar="FOLDER", help="where the job keeps its tables and progress"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    return parser


def _parse_rate(text: str) -> tuple[str, Decimal]:
    currency, _, rate = text.partition("=")
    try:
        return currency.upper(), Decimal(rate)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not of the form NOK=0.085") from None


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(
        Store(_get_spark_session(), arguments.warehouse),
        prefixed_schemas(arguments.schema_prefix),
    )


def _config(
    arguments: Namespace, default: BillingConfig = DEFAULT_CONFIG
) -> BillingConfig:
    return BillingConfig(
        arguments.cutoff or default.cutoff,
        {**default.eur_rates, **dict(arguments.rate or [])},
    )


def _read_sources(arguments: Namespace) -> dict[str, DataFrame]:
    spark = _get_spark_session()
    if arguments.database:
        return Database.from_session(spark, SOURCE_SETTINGS).read_raw_tables(spark)
    return (
        read_exports(spark, arguments.csv)
        if arguments.csv
        else read_raw_tables(spark, arguments.parquet)
    )


def _print_fields(fields: dict) -> None:
    width = max(map(len, fields))
    for name, value in fields.items():
        print(f"{name:<{width}}  {value}")
