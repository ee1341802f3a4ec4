"""End-to-end tests for the pipeline, restart behaviour and the CLI."""

import inspect
import shutil
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.models.ridge import Ridge
from tests.brute_force import (
    mean_absolute_error,
)
from tests.support import read_submission

SUBMITTED = {
    "blend": "blended",
    "stack": "stacked",
    "pseudo_r1": "pseudo_r1",
    "pseudo_r2": "pseudo_r2",
}


@dataclass(frozen=True)
class InterruptingEstimator(Ridge):
    def fit(self, data, held_out=None):
        raise InterruptedError


def assert_valid_submission(result, out):
    for name, column in SUBMITTED.items():
        predictions = result[column]["test"]
        assert np.isfinite(predictions).all()
        assert read_submission(out, name) == list(predictions.items())
    assert result.loc["train"][["pseudo_r1", "pseudo_r2"]].isna().all(axis=None)
    assert mean_absolute_error(result, "blended") <= 1.0001 * mean_absolute_error(
        result, "stacked"
    )


def test_cli_lists_and_runs_jobs(spark, odd_dir, out, capsys):
    cli.main(["list"])
    assert "quarantine_csv_lines" in capsys.readouterr().out
    cli.main(["run", "quarantine_csv_lines", "--data", odd_dir, "--out", out.path])
    assert (out / "result").read().count() == (out / "quarantine").read().count() > 0
