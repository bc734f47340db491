"""Train fraud models from CSV files, score new files, or run any single job on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.payments import PRIVATE_EMAIL_DOMAIN
from txnrisk.models.catalog import DEFAULT_FAMILY, Sizes, families
from txnrisk.models.classifiers import SEGMENT_COLUMN
from txnrisk.plans import (
    components,
    encoding,
    evaluation,
    loading,
    preparation,
    previews,
    profiling,
    splitting,
    training,
)
from txnrisk.plans.from_files import score_files, train_from_files
from txnrisk.runtime import session_builder
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.streaming import matching, scoring, statistics
from txnrisk.streaming.files import upsert_payment_files
from txnrisk.streaming.runner import TriggerConfig

_BATCH_MODULES = (
    loading,
    preparation,
    splitting,
    encoding,
    components,
    training,
    previews,
    evaluation,
    profiling,
)
_STREAM_MODULES = (matching, statistics, scoring)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _BATCH_MODULES + _STREAM_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _sizes_from_args(given: argparse.Namespace) -> Sizes:
    return Sizes(**{field.name: getattr(given, field.name) for field in fields(Sizes)})


def _train(spark: SparkSession, given: argparse.Namespace) -> None:
    watch_lists = replace(
        SourceTables(spark, given.lists).watch_lists(),
        private_domain=given.private_domain,
    )
    model_args = given.models, _sizes_from_args(given), given.segment_column
    scores = train_from_files(
        spark, given.payments, given.devices, watch_lists, given.output, *model_args
    )
    scores.groupBy("model", "holdout_auc").count().show(truncate=False)


def _score_command(spark: SparkSession, given: argparse.Namespace) -> None:
    paths = given.scorer, given.payments, given.devices, given.output
    print(
        score_files(spark, *paths, training_ratios=given.training_ratios).count(),
        "payments scored",
    )


def _load_command(spark: SparkSession, given: argparse.Namespace) -> None:
    payments = upsert_payment_files(
        spark,
        given.landing,
        given.output,
        TriggerConfig(every=given.every),
        given.multiline,
    )
    print(payments.count(), "payments in the table")


def _run_command(spark: SparkSession, given: argparse.Namespace) -> None:
    job = discover_jobs()[given.job]
    available_options = {
        "output": given.output,
        "sizes": _sizes_from_args(given),
        "segment_column": given.segment_column,
        "pace": TriggerConfig(every=given.every),
    }
    job_options = {
        name: value
        for name, value in available_options.items()
        if name in inspect.signature(job).parameters
    }
    Outputs(spark, given.output).table(
        "result", job(spark, given.data_dir, **job_options)
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs that 'run' knows")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        command_parser.add_argument(
            "--output", required=True, help="folder for the outputs"
        )
        command_parser.set_defaults(action=handler)
        return command_parser

    train_parser = add_command("train", _train, "train models on labelled CSV files")
    score_parser = add_command(
        "score", _score_command, "score CSV files with a saved scorer"
    )
    for subparser in (train_parser, score_parser):
        subparser.add_argument(
            "--payments", required=True, help="transaction CSV file, folder or pattern"
        )
        subparser.add_argument(
            "--devices", required=True, help="identity CSV file, folder or pattern"
        )
    train_parser.add_argument(
        "--lists", required=True, help="folder with the four watch lists"
    )
    train_parser.add_argument(
        "--private-domain",
        default=PRIVATE_EMAIL_DOMAIN,
        help="the private-mail service to flag",
    )
    train_parser.add_argument(
        "--models", nargs="+", choices=list(families()), default=[DEFAULT_FAMILY]
    )
    score_parser.add_argument(
        "--scorer", required=True, help="the folder MODEL/scorer that training wrote"
    )
    score_parser.add_argument(
        "--training-ratios",
        action="store_true",
        help="take group ratios from the training data",
    )

    load_parser = add_command(
        "load", _load_command, "upsert the payment files that are new in a folder"
    )
    load_parser.add_argument("landing")
    load_parser.add_argument(
        "--multiline", action="store_true", help="quoted cells may hold line breaks"
    )

    run_parser = add_command(
        "run",
        _run_command,
        "run one job and write what it returns to the table 'result'",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    for subparser in (train_parser, run_parser):
        subparser.add_argument(
            "--segment-column",
            default=SEGMENT_COLUMN,
            help="what segmented_boost splits by",
        )
        for field in fields(Sizes):
            option = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(
                option, type=int, default=field.default, help="default: %(default)s"
            )
    for subparser in (load_parser, run_parser):
        subparser.add_argument(
            "--every",
            help="keep a stream running and look for input this often, as in '1 minute'",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    args.action(session_builder().getOrCreate(), args)
