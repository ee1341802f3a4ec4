"""Command-line interface to import CSV inputs, run the full pipeline, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.models.trees import Budget
from shelfcast.operators.target_encoding import DEFAULT_SMOOTHING
from shelfcast.plans import (
    cleaning,
    diagnostics,
    encoding,
    end_to_end,
    ensembles,
    features,
    inputs,
    linear_models,
    matrix,
    new_listings,
    tree_models,
)
from shelfcast.session import build_session
from shelfcast.storage.folders import Folder
from shelfcast.streaming import deliveries, predictions, preparation

_JOB_MODULES = (
    *(inputs, cleaning, features, encoding, matrix),
    *(linear_models, tree_models, ensembles, diagnostics, end_to_end, new_listings),
    *(deliveries, preparation, predictions),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public `(spark, data_dir, ...)` functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="list the jobs that `run` knows")
    list_parser.set_defaults(command=_list_jobs)

    import_parser = subparsers.add_parser(
        "import-csv", help="turn three CSV inputs into a data folder"
    )
    import_parser.set_defaults(command=_import_csv)
    for name in inputs.CSV_INPUTS:
        import_parser.add_argument(
            f"--{name}", required=True, help="a CSV file or a folder of them"
        )
    import_parser.add_argument("--data", required=True, help="the new data folder")
    import_parser.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether fields hold line breaks; by default one more pass finds out, file by file",
    )

    train_parser = subparsers.add_parser(
        "train", help="go from a data folder to four submissions"
    )
    train_parser.set_defaults(command=_train)
    _add_common_options(train_parser)
    train_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train_parser.add_argument("--folds", type=int, default=matrix.MODEL_FOLDS)
    train_parser.add_argument("--smoothing", type=float, default=DEFAULT_SMOOTHING)
    train_parser.add_argument(
        "--tune", action="store_true", help="add the best booster of a search"
    )
    train_parser.add_argument("--trials", type=int, default=tree_models.N_TRIALS)
    train_parser.add_argument(
        "--hold-out-labels",
        action="store_true",
        help="take label statistics from other folds",
    )
    train_parser.add_argument(
        "--sketch-accuracy",
        type=int,
        help="sketch medians, deciles and ranks, e.g. with 10000",
    )

    run_parser = subparsers.add_parser("run", help="run one job and store its result")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    _add_common_options(run_parser)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="the output folder; reuse it to continue"
    )
    parser.add_argument(
        "--max-trees", type=int, help="rehearse with this many trees per model"
    )
    parser.add_argument(
        "--rate-factor", type=float, default=1.0, help="multiply learning rates"
    )


def _build_budget(options: argparse.Namespace) -> Budget:
    return Budget(options.max_trees, options.rate_factor)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")


def _import_csv(options: argparse.Namespace) -> None:
    paths = {name: getattr(options, name) for name in inputs.CSV_INPUTS}
    inputs.import_csv_inputs(
        build_session(), paths, options.data, line_breaks=options.line_breaks
    )


def _train(options: argparse.Namespace) -> None:
    spark = build_session()
    end_to_end.train_and_submit(
        spark,
        options.data,
        options.out,
        seed=options.seed,
        n_folds=options.folds,
        smoothing=options.smoothing,
        tune=options.tune,
        n_trials=options.trials,
        hold_out_labels=options.hold_out_labels,
        sketch_accuracy=options.sketch_accuracy,
        budget=_build_budget(options),
    )
    report = Folder(spark, options.out).read_report("submissions")
    if len(report["written"]) < len(end_to_end.SUBMITTED):
        raise SystemExit(f"template and predictions do not match: {report}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    kwargs = {}
    if "out_dir" in parameters:
        kwargs["out_dir"] = options.out
    if "budget" in parameters:
        kwargs["budget"] = _build_budget(options)
    (Folder(spark, options.out) / "result").write(
        job(spark, options.data, **kwargs)
    ).show()
