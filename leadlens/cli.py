"""Command-line interface with one subcommand per job. Each job prints a summary."""

from __future__ import annotations

import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadlens.jobs.load import load_or_fail, load_records, load_sound_files
from leadlens.jobs.prepare import prepare_table
from leadlens.jobs.prepare_files import prepare_files
from leadlens.jobs.register import register_files, register_table
from leadlens.jobs.retrain import STAGES, Retraining
from leadlens.jobs.score import score_answers, score_requests
from leadlens.jobs.train import train_model, train_next_run
from leadlens.jobs.train_files import train_files
from leadlens.models.scoring import explain_scores
from leadlens.models.store import load_model
from leadlens.operators.calibration import apply_mappings, fit_mappings
from leadlens.operators.cleaning import (
    require_columns,
    normalize_text,
    trim_headers,
    with_table_names,
)
from leadlens.operators.forms import STANDARD_FORM, Form
from leadlens.plans.catalog import QUERIES
from leadlens.schema import CSV_SPEC, LABEL, TABLE_SPEC, SchemaError, TableSpec
from leadlens.session import build_session
from leadlens.sources.customers import is_csv, read_customers
from leadlens.sources.deliveries import read_deliveries
from leadlens.sources.tables import SCHEMAS, read_table, write_table
from leadlens.streaming import ingest, monitoring, scoring
from leadlens.streaming.job import StreamJob, read_parquet_stream

CommandResult = dict[str, Any] | DataFrame
Command = Callable[[SparkSession, Namespace], CommandResult]


def _get_table_spec(args: Namespace) -> TableSpec:
    return (
        replace(CSV_SPEC, multi_line=args.multi_line)
        if is_csv(args.input)
        else TABLE_SPEC
    )


def _load_form(spark: SparkSession, args: Namespace) -> Form:
    return Form.from_table(read_table(spark, args.form)) if args.form else STANDARD_FORM


def _training_options(args: Namespace) -> dict[str, Any]:
    return {
        "label": args.label,
        "row_id": args.row_id,
        "exclude": args.exclude,
        "multi_line": args.multi_line,
    }


def _parse_answer(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected FIELD=VALUE, not {argument!r}")
    return name, value


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, args.input, SCHEMAS[table_name], args.files_per_batch
    )


def _run_job(job: StreamJob, args: Namespace) -> DataFrame:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    result = job.catch_up()
    return write_table(result, args.save) if args.save else result


def _register(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate, profile and store one customer table."""
    return register_table(spark, args.input, args.output, _get_table_spec(args))


def _register_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate, profile and store every CSV file in a folder."""
    return register_files(spark, args.input, args.output)


def _load_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load every CSV file in a folder into one typed table."""
    return (
        load_records(read_deliveries(spark, args.input), args.output)
        .groupBy("file_id")
        .count()
    )


def _load_strict(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load CSV files in full or not at all; an invalid file fails the job."""
    return (load_sound_files if args.skip_refused else load_or_fail)(
        spark, args.input, args.output
    )


def _prepare(spark: SparkSession, args: Namespace) -> CommandResult:
    """Clean one customer table and split it into train and test sets."""
    return prepare_table(spark, args.input, args.output, _get_table_spec(args))


def _prepare_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Clean and split every CSV file in a folder."""
    return prepare_files(spark, args.input, args.output)


def _train(spark: SparkSession, args: Namespace) -> CommandResult:
    """Tune, evaluate and publish a model from train and test CSV splits."""
    return train_model(
        spark,
        args.train,
        args.test,
        args.output,
        args.models,
        **_training_options(args),
    )


def _train_run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Like train, but write the reports to the model store under the run id."""
    return train_next_run(
        spark, args.train, args.test, args.models, **_training_options(args)
    )


def _train_files(spark: SparkSession, args: Namespace) -> CommandResult:
    """Prepare every CSV file in a folder, then train and publish a model for each."""
    summary = train_files(spark, args.input, args.output)
    return summary.select(
        "file_id", "refusal", "training_rows", "f1_score", "roc_auc", "model_store"
    )


def _retrain(spark: SparkSession, args: Namespace) -> CommandResult:
    """Register, prepare and train, resuming from the first incomplete stage."""
    retraining = Retraining(
        spark, args.input, args.output, args.models, _get_table_spec(args)
    )
    return retraining.run_stage(args.stage) if args.stage else retraining.run()


def _score(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score a table of requests with the published model."""
    scored = score_requests(
        spark,
        args.input,
        args.output,
        args.models,
        _load_form(spark, args),
        args.multi_line,
    )
    return scored.groupBy("valid", "priority").count()


def _predict(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score one customer, using the form's defaults for omitted fields."""
    return score_answers(
        spark, dict(args.answers), args.models, _load_form(spark, args)
    )


def _explain(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compute per-feature contributions to each customer's score with the published model."""
    model = load_model(spark, args.models)
    customers = normalize_text(
        with_table_names(
            trim_headers(read_customers(spark, args.input, args.multi_line))
        )
    )
    require_columns(customers, ["customer_id"])
    explained = write_table(
        explain_scores(customers, model, model.encoder.names), args.output
    )
    return (
        explained.selectExpr("column_name", "abs(contribution) AS effect")
        .groupBy("column_name")
        .avg("effect")
    )


def _calibrate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit a probability calibration mapping for each run from holdout scores."""
    return (
        write_table(fit_mappings(read_table(spark, args.scores)), args.mappings)
        .groupBy("run_id")
        .count()
    )


def _recalibrate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Apply the mappings saved by calibrate to a table of scores."""
    calibrated = apply_mappings(
        read_table(spark, args.scores), read_table(spark, args.mappings)
    )
    return (
        write_table(calibrated, args.output)
        .groupBy("run_id")
        .avg("probability", "calibrated_probability")
    )


def _query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined query over a folder of the standard tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    return write_table(result, args.save) if args.save else result


def _stream_lines(spark: SparkSession, args: Namespace) -> CommandResult:
    """Maintain per-file counts from a stream of CSV lines."""
    lines = _read_input_stream(spark, args, "csv_lines")
    headers = read_table(spark, args.headers)
    return _run_job(ingest.register_counts(lines, headers, args.output), args)


def _stream_clean(spark: SparkSession, args: Namespace) -> CommandResult:
    """Clean incoming customer rows and route them by whether they have a label."""
    job = ingest.clean_prospects(
        _read_input_stream(spark, args, "prospects"), args.output
    )
    return _run_job(job, args).groupBy("destination").count()


def _stream_upsert(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert incoming rows, keeping one current row per customer."""
    return _run_job(
        ingest.upsert_prospects(
            _read_input_stream(spark, args, "prospects"), args.output
        ),
        args,
    )


def _stream_quality(spark: SparkSession, args: Namespace) -> CommandResult:
    """Count rejected, incomplete and late requests per day."""
    requests = _read_input_stream(spark, args, "score_requests")
    return _run_job(
        monitoring.request_quality(requests, args.output, _load_form(spark, args)), args
    )


def _stream_metrics(spark: SparkSession, args: Namespace) -> CommandResult:
    """Maintain per-run metrics from a stream of holdout scores."""
    return _run_job(
        monitoring.run_metrics(
            _read_input_stream(spark, args, "holdout_scores"), args.output
        ),
        args,
    )


def _stream_requests(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate and score typed requests as they arrive."""
    job = scoring.score_requests(
        _read_input_stream(spark, args, "score_requests"),
        args.output,
        args.models,
        _load_form(spark, args),
    )
    return _run_job(job, args).groupBy("valid", "priority").count()


def _stream_posts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Normalize, validate and score form submissions as they arrive."""
    job = scoring.score_posts(
        _read_input_stream(spark, args, "form_posts"),
        args.output,
        args.models,
        _load_form(spark, args),
    )
    return _run_job(job, args).groupBy("valid", "priority").count()


def _stream_priorities(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update each customer's contact priority from their latest request."""
    job = scoring.customer_priority(
        _read_input_stream(spark, args, "score_requests"), args.output, args.models
    )
    return _run_job(job, args).groupBy("priority").count()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leadlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Command, *paths: str, form: bool = False, csv: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path)
        if form:
            subparser.add_argument(
                "--form",
                help="a Parquet table that defines the form (default: the standard form)",
            )
        if csv:
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="CSV values may hold line breaks",
            )
        return subparser

    def add_training_command(name: str, job: Command, *paths: str) -> None:
        subparser = add_command(name, job, "train", "test", *paths, csv=True)
        subparser.add_argument(
            "--label", default=LABEL, help="the label column (default: %(default)s)"
        )
        subparser.add_argument(
            "--row-id", help="a unique column that orders the rows and is no feature"
        )
        subparser.add_argument(
            "--exclude",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="columns not to learn from",
        )

    def add_stream_command(
        name: str, job: Command, *paths: str, form: bool = False
    ) -> None:
        subparser = add_command(name, job, "input", "output", *paths, form=form)
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: a few per core"
        )
        mode_group = subparser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every", help="keep running with a batch per interval, such as '1 minute'"
        )
        mode_group.add_argument(
            "--save",
            help="once caught up, store the whole result as a plain Parquet table here",
        )

    add_command("register", _register, "input", "output", csv=True)
    add_command("register-files", _register_files, "input", "output")
    add_command("load-files", _load_files, "input", "output")
    strict_parser = add_command("load-strict", _load_strict, "input", "output")
    strict_parser.add_argument(
        "--skip-refused",
        action="store_true",
        help="list the faulty files and load the others",
    )
    add_command("prepare", _prepare, "input", "output", csv=True)
    add_command("prepare-files", _prepare_files, "input", "output")
    add_training_command("train", _train, "output", "models")
    add_training_command("train-run", _train_run, "models")
    add_command("train-files", _train_files, "input", "output")
    retrain_parser = add_command(
        "retrain", _retrain, "input", "output", "models", csv=True
    )
    retrain_parser.add_argument("--stage", choices=STAGES, help="run this stage alone")
    add_command("score", _score, "input", "output", "models", form=True, csv=True)
    predict_parser = add_command("predict", _predict, "models", form=True)
    predict_parser.add_argument(
        "answers", nargs="*", type=_parse_answer, metavar="FIELD=VALUE"
    )
    add_command("explain", _explain, "input", "output", "models", csv=True)
    add_command("calibrate", _calibrate, "scores", "mappings")
    add_command("recalibrate", _recalibrate, "scores", "output", "mappings")
    query_parser = add_command("query", _query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:26}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="store the whole result as a Parquet table here"
    )
    add_stream_command("stream-lines", _stream_lines, "headers")
    add_stream_command("stream-clean", _stream_clean)
    add_stream_command("stream-upsert", _stream_upsert)
    add_stream_command("stream-quality", _stream_quality, form=True)
    add_stream_command("stream-metrics", _stream_metrics)
    add_stream_command("stream-requests", _stream_requests, "models", form=True)
    add_stream_command("stream-posts", _stream_posts, "models", form=True)
    add_stream_command("stream-priorities", _stream_priorities, "models")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Path and schema errors exit with a message and status 1."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leadlens").setLevel(logging.INFO)
    try:
        summary = args.job(build_session(), args)
    except (FileNotFoundError, FileExistsError, SchemaError) as error:
        raise SystemExit(f"leadlens: {error}") from error
    if isinstance(summary, DataFrame):
        summary.show(100, truncate=False)
    else:
        print(json.dumps(summary, indent=2))
