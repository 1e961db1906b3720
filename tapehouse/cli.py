"""Run the full warehouse pipeline from a settings file, stream to a live table, or run one job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tapehouse import catalog
from tapehouse.plans.bronze import extract_to_bronze, manifest
from tapehouse.plans.config import ConfigError, WarehouseConfig
from tapehouse.plans.warehouse import run_warehouse
from tapehouse.session import build_session
from tapehouse.sinks.tables import write_table
from tapehouse.sources.tables import SchemaError
from tapehouse.streaming.runner import FILES_PER_BATCH
from tapehouse.workspace import scratch_space

_PARAMETER_PARSERS = {date: date.fromisoformat, int: int}


def _run_warehouse(arguments: argparse.Namespace) -> None:
    config = WarehouseConfig.from_file(arguments.settings)
    spark = build_session(settings=config.spark_settings)
    with scratch_space(spark):
        run_warehouse(spark, config)


def _extract(arguments: argparse.Namespace) -> None:
    config = WarehouseConfig.from_file(arguments.settings)
    spark = build_session(settings=config.spark_settings)
    bronze = extract_to_bronze(spark, config.sources, config.output_path)
    manifest(bronze).orderBy("source", "month").show(100)


def _follow(arguments: argparse.Namespace) -> None:
    spark = build_session(f"tapehouse {arguments.table}")
    with scratch_space(spark):
        job = catalog.discover_live_jobs()[arguments.table].following(
            spark, arguments.data_dir, arguments.out_dir, arguments.files_per_batch
        )
        job.start(arguments.interval).awaitTermination()


def _get_job_parameters(job: catalog.Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _PARAMETER_PARSERS
    ]


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.job
    spark = build_session(f"tapehouse {arguments.job.__name__}")
    options = {
        param.name: getattr(arguments, param.name) for param in _get_job_parameters(job)
    }
    with scratch_space(spark):
        if catalog.writes_output(job):
            result = job(spark, arguments.data_dir, arguments.out_dir, **options)
        else:
            df = job(spark, arguments.data_dir, **options)
            result = write_table(df, arguments.out_dir, job.__name__)
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, action, help_text in (
        (
            "warehouse",
            _run_warehouse,
            "Run sources to bronze, silver and reports as configured.",
        ),
        ("extract", _extract, "Only copy the configured sources to bronze."),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "settings", help="a TOML file like warehouse.example.toml"
        )
        subparser.set_defaults(action=action)

    dirs_parser = argparse.ArgumentParser(add_help=False)
    dirs_parser.add_argument("data_dir", help="the folder with the raw Parquet tables")
    dirs_parser.add_argument(
        "out_dir", help="the folder for the job's tables and files"
    )

    help_text = "Keep a live table current as files land in the raw tables' folders."
    subparser = subparsers.add_parser("follow", parents=[dirs_parser], help=help_text)
    subparser.add_argument("table", choices=catalog.discover_live_jobs())
    subparser.add_argument(
        "--interval", help='like "1 minute"; without it, catch up and stop'
    )
    subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    subparser.set_defaults(action=_follow)

    for name, job in catalog.discover_jobs().items():
        help_text = catalog.summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[dirs_parser], help=help_text, description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARAMETER_PARSERS[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )
        subparser.set_defaults(action=_run_job, job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except (ConfigError, SchemaError) as error:
        parser.error(str(error))
