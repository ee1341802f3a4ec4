"""Write submission files by replacing the template's placeholders with predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.operators.profiling import ALIGNMENT_METRICS, match_keys
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import csv_writer
from shelfcast.storage.folders import Folder
from shelfcast.storage.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Submissions:
    """The template's `row_id`s with one prediction column per model, and the models written."""

    filled: DataFrame
    written: tuple[str, ...]


def write_submissions(
    template_df: DataFrame,
    predictions_df: DataFrame,
    models: Sequence[str],
    output: Folder,
) -> Submissions:
    """Write a new version of `submissions` with CSV output (header row_id,Y) for each valid model.

    A model is valid if the template and predictions have exactly the same `row_id`s and none of
    its predictions is null. Rows are sorted by ascending `row_id` across files in name order.
    Validation and all writes share one join and one sort, and the validation metrics are reported
    as `submissions`. The new version supersedes the entire previous run, so a model that fails
    validation has no current submission.
    """
    joined_df = match_keys(
        template_df.select("row_id"), predictions_df.select("row_id", *models)
    )
    null_count_exprs = {
        f"n_missing_{model}": f"count_if({model} IS NULL)" for model in models
    }
    sorted_df, metrics = checkpoint_with_metrics(
        joined_df.orderBy("row_id"), ALIGNMENT_METRICS | null_count_exprs
    )
    valid_models = [
        name
        for name in models
        if metrics["aligned"] and not metrics[f"n_missing_{name}"]
    ]

    def write_submission(model: str, version: Folder) -> None:
        csv_writer(sorted_df.selectExpr("row_id", f"{model} AS Y")).save(
            (version / model).path
        )

    with (output / "submissions").new_version() as version:
        run_concurrently(
            output.spark,
            [partial(write_submission, model, version) for model in valid_models],
        )
    output.report("submissions", {**metrics, "written": valid_models})
    if skipped_models := [model for model in models if model not in valid_models]:
        log.warning(
            "no submission was written for %s: %s", ", ".join(skipped_models), metrics
        )
    return Submissions(
        sorted_df.filter("in_left").select("row_id", *models), tuple(valid_models)
    )
