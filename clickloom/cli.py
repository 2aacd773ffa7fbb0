"""Profile ad impressions and model their click probability on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import ClickloomError, ConfigurationError
from clickloom.layout import IMPRESSIONS, LINES, Layout
from clickloom.models.base import ClickModel
from clickloom.models.calibration import Calibration
from clickloom.models.network import NetworkModel
from clickloom.models.presets import PRESETS, preset
from clickloom.models.saved import load_model
from clickloom.operators.sampling import Holdout
from clickloom.plans import experiments, monitoring, reports, search, serving, training
from clickloom.plans.ingest import ingest
from clickloom.session import build_session
from clickloom.sources.lines import LineFormat, read_lines
from clickloom.sources.outputs import get_latest_run, publish_table
from clickloom.sources.tables import SCHEMAS, read_parquet
from clickloom.streaming import intake, runner, summaries

QUERY_PACKAGES = (
    "sources",
    "profiling",
    "features",
    "evaluation",
    "models",
    "plans",
    "streaming",
)
STREAM_JOBS = (
    "lines",
    "requests",
    "vocabulary",
    "numeric-profile",
    "hourly-quality",
    "latest-scores",
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    try:
        args.run(build_session(args.cores), args)
    except ClickloomError as error:
        print(f"clickloom: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every area's ``queries`` module."""
    modules = (import_module(f"clickloom.{area}.queries") for area in QUERY_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load raw tab-separated lines into a typed table and a quarantine."""
    line_format = LineFormat(_build_layout(args), labelled=not args.unlabelled)
    ingest(
        spark, args.source, args.output, line_format, args.bad_numbers, args.max_lines
    )
    print(get_latest_run(spark, args.output))


def _feature_report(spark: SparkSession, args: Arguments) -> None:
    """Report which features of the raw training lines help to predict clicks."""
    reports.feature_report(spark, args.source, args.output, _build_layout(args))
    print(get_latest_run(spark, args.output))


def _profile_report(spark: SparkSession, args: Arguments) -> None:
    """Profile every column of the raw training lines."""
    reports.profile_report(spark, args.source, args.output, _build_layout(args))
    print(get_latest_run(spark, args.output))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on raw lines, save it, and score the test lines."""
    trained = training.train_from_lines(
        spark,
        args.train,
        args.test,
        args.output,
        _build_model(args),
        _build_holdout(args),
        args.max_lines,
    )
    print(trained.folder)


def _train_resumable(spark: SparkSession, args: Arguments) -> None:
    """Train a network on a typed table; run it again to go on after a stop."""
    rows = _read_typed_table(spark, args.table, args)
    model = training.train_resumable(
        rows, args.output, _build_model(args), _build_holdout(args), args.stop_after
    )
    model.history_table().show(len(model.history))


def _train_monitored(spark: SparkSession, args: Arguments) -> None:
    """Train a network on raw lines, publishing each epoch before the next; a rerun goes on."""
    log = training.train_monitored(
        spark, args.source, args.output, _build_model(args), _build_holdout(args)
    )
    log.orderBy("epoch_no").show(log.count())


def _search(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate the penalty of the sparse logistic model, and save the best model."""
    rows = _read_typed_table(spark, args.table, args)
    model = _build_model(args)
    trials = search.search_penalty(rows, args.output, model, args.penalties, args.folds)
    trials.show(trials.count())


def _calibrate(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a correction of a saved model's probabilities, and score two tables with it."""
    model = load_model(spark, args.model_folder, _build_layout(args))
    monitoring.calibrate(model, *_read_baseline_and_new(spark, args), args.output)
    print(get_latest_run(spark, args.output))


def _drift(spark: SparkSession, args: Arguments) -> None:
    """Rank the features and a saved model's score by how far new traffic has moved."""
    model = load_model(spark, args.model_folder, _build_layout(args))
    monitoring.drift_report(model, *_read_baseline_and_new(spark, args), args.output)
    print(get_latest_run(spark, args.output))


def _outages(spark: SparkSession, args: Arguments) -> None:
    """Measure how a saved model fares when each feature in turn stops arriving."""
    model = load_model(spark, args.model_folder, _build_layout(args))
    monitoring.outage_report(
        model, _read_typed_table(spark, args.table, args), args.output
    )
    print(get_latest_run(spark, args.output))


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Train several models on one split of a typed table and rank them."""
    models = {name: preset(name, _build_layout(args)) for name in args.models}
    rows = _read_typed_table(spark, args.table, args)
    experiments.compare_models(rows, args.output, models, _build_holdout(args)).show()


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score raw unlabelled lines with a saved model."""
    model = load_model(spark, args.model_folder, _build_layout(args))
    calibration = (
        Calibration.load(spark, args.calibration) if args.calibration else None
    )
    serving.score_lines(model, read_lines(spark, args.source), args.output, calibration)
    print(get_latest_run(spark, args.output))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a saved model as PMML or ONNX, and check the file on raw unlabelled lines."""
    model = load_model(spark, args.model_folder, _build_layout(args))
    rows = LineFormat(model.layout, labelled=False).accepted(
        read_lines(spark, args.source)
    )
    serving.export_models({model.family: model}, rows, args.output).show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table up to date from a folder of arriving files: Parquet or, for lines, text."""
    layout, output = _build_layout(args), args.output
    match args.job:
        case "lines":
            job = intake.LineIntake(
                spark, output, LineFormat(replace(layout, row_id=LINES.row_id))
            )
            schema = None
        case "requests" if args.model_folder:
            job = intake.RequestScoring(
                spark, output, load_model(spark, args.model_folder, layout)
            )
            schema = SCHEMAS["score_requests"]
        case "vocabulary":
            job = summaries.RunningVocabulary(spark, output, layout)
            schema = layout.schema()
        case "numeric-profile":
            job = summaries.RunningNumericProfile(spark, output, layout)
            schema = layout.schema()
        case "hourly-quality" if args.labels:
            job = summaries.HourlyQuality(
                spark, output, _read_typed_table(spark, args.labels, args)
            )
            schema = SCHEMAS["score_log"]
        case "latest-scores":
            job = summaries.LatestScores(spark, output)
            schema = SCHEMAS["score_log"]
        case _:
            raise ConfigurationError(
                "requests needs --model-folder, and hourly-quality needs --labels"
            )
    if schema is None:
        arrivals = runner.read_line_stream(spark, args.source)
    else:
        arrivals = runner.read_stream(spark, args.source, schema)
    runner.await_termination(*job.start(arrivals, args.every))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries over a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    (publish_table(result, args.name, args.output) if args.output else result).show()


def _build_layout(args: Arguments) -> Layout:
    return Layout(tuple(args.numeric), tuple(args.categorical), args.row_id)


def _read_typed_table(spark: SparkSession, path: str, args: Arguments) -> DataFrame:
    return read_parquet(spark, path, _build_layout(args).schema(), spread=True)


def _read_baseline_and_new(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    new = read_parquet(
        spark, args.new_table, _build_layout(args).schema(labelled=False), spread=True
    )
    return _read_typed_table(spark, args.table, args), new


def _build_holdout(args: Arguments) -> Holdout:
    return Holdout(
        args.validation_share, args.split_seed, stratified=not args.unstratified
    )


def _build_model(args: Arguments) -> ClickModel:
    return preset(args.model, _build_layout(args), **dict(args.set))


def _setting(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    parsed = json.loads(value)
    return name, tuple(parsed) if isinstance(parsed, list) else parsed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, row_id: str, **positionals) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for name, meaning in positionals.items():
            sub.add_argument(
                name, **{"help" if isinstance(meaning, str) else "choices": meaning}
            )
        sub.add_argument(
            "--cores", type=int, help="run on this machine, not on a cluster"
        )
        if row_id:
            for kind in ("numeric", "categorical"):
                names = getattr(IMPRESSIONS, kind)
                usual = f"the {kind} features (default: {names[0]} to {names[-1]})"
                sub.add_argument(
                    f"--{kind}", nargs="+", default=names, metavar="NAME", help=usual
                )
            sub.add_argument(
                "--row-id", default=row_id, help=f"the id column (default: {row_id})"
            )
        return sub

    lines = "tab-separated files, or a Parquet table of lines"
    table = "a Parquet table of typed, labelled rows"
    output = "the folder to publish in"
    networks = [
        name for name, model in PRESETS.items() if isinstance(model, NetworkModel)
    ]
    by_line = LINES.row_id
    by_impression = IMPRESSIONS.row_id

    load = command(_ingest, by_line, source=lines, output=output)
    load.add_argument(
        "--unlabelled", action="store_true", help="the lines have no label"
    )
    load.add_argument(
        "--bad-numbers", choices=("null", "quarantine", "fail"), default="null"
    )
    command(_feature_report, by_line, source=lines, output=output)
    command(_profile_report, by_line, source=lines, output=output)
    train = command(
        _train, by_line, model=list(PRESETS), train=lines, test=lines, output=output
    )
    resume = command(
        _train_resumable, by_impression, model=networks, table=table, output=output
    )
    resume.add_argument("--stop-after", type=int, metavar="EPOCH")
    watched = command(
        _train_monitored, by_line, model=networks, source=lines, output=output
    )
    tune = command(_search, by_impression, table=table, output=output)
    tune.add_argument(
        "--penalties", nargs="+", type=float, default=search.PENALTIES, metavar="C"
    )
    tune.add_argument("--folds", type=int, default=search.FOLDS)
    tune.set_defaults(model="sparse_logistic")
    compare = command(_compare, by_impression, table=table, output=output)
    compare.add_argument(
        "--models",
        nargs="+",
        choices=list(PRESETS),
        default=["logistic", "boosted_trees", "mlp"],
    )
    saved = "a saved model, or the output folder of a training job"
    score = command(_score, by_line, model_folder=saved, source=lines, output=output)
    score.add_argument(
        "--calibration", help="the output folder of the calibrate command"
    )
    new = "a Parquet table of typed rows, which need no label"
    for job in (_calibrate, _drift):
        command(
            job,
            by_impression,
            model_folder=saved,
            table=table,
            new_table=new,
            output=output,
        )
    command(_outages, by_impression, model_folder=saved, table=table, output=output)
    command(_export, by_line, model_folder=saved, source=lines, output=output)
    stream = command(
        _stream,
        by_impression,
        job=STREAM_JOBS,
        source="the folder to watch",
        output=output,
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; else stop when caught up"
    )
    stream.add_argument("--model-folder", help=f"for requests: {saved}")
    stream.add_argument("--labels", help=f"for hourly-quality: {table}")
    query = command(_query, "")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="the folder that holds NAME.parquet for each table"
    )
    query.add_argument("--output", help=output)
    query.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in discover_queries().items()
    )

    for sub in (load, train):
        sub.add_argument(
            "--max-lines", type=int, help="for a trial, read only the first lines"
        )
    for sub in (train, resume, watched, tune):
        sub.add_argument(
            "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
    for sub in (train, resume, watched, compare):
        sub.add_argument("--validation-share", type=float, default=Holdout.share)
        sub.add_argument("--split-seed", type=int, default=Holdout.seed)
        sub.add_argument(
            "--unstratified", action="store_true", help="split regardless of label"
        )
    return parser
