"""Hyperparameter tuning by cross-validation, with a seeded random search for boosted trees."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import Row

from shelfcast.functions.errors import mae
from shelfcast.functions.folds import DEFAULT_SEED
from shelfcast.models.fitted_trees import FoldTrees
from shelfcast.models.mllib import FoldTargets
from shelfcast.models.ridge import Ridge
from shelfcast.models.training import Learner, TrainingData
from shelfcast.models.trees import Booster, depth_for_leaves, fits_folds_together
from shelfcast.models.validation import MODELS_IN_FLIGHT, for_each_learner
from shelfcast.operators.frames import aggregate
from shelfcast.operators.scoring import regression_scores
from shelfcast.session import run_concurrently
from shelfcast.storage.folders import Folder


@dataclass(frozen=True)
class FoldScores:
    """One learner's held-out mean absolute error and row count for each fold."""

    folds: Sequence[int]
    sizes: Sequence[int]
    maes: Sequence[float | None]

    @property
    def cv_mae(self) -> float | None:
        """The unweighted mean MAE across folds, used to compare trials."""
        return fmean(self.maes) if self._is_complete else None

    @property
    def pooled_mae(self) -> float | None:
        return fmean(self.maes, self.sizes) if self._is_complete else None

    @property
    def _is_complete(self) -> bool:
        return bool(self.maes) and None not in self.maes


def score_folds(learners: Sequence[Ridge], data: TrainingData) -> list[FoldScores]:
    """Cross-validate the ridge learners and score them all in a single aggregation."""
    df, mae_exprs = data.labelled, {}
    for i, learner in enumerate(learners):
        df = learner.fit_folds(data).predict(df, f"prediction_{i}")
        mae_exprs[f"mae_{i}"] = mae("target", f"prediction_{i}")
    results = sorted(
        aggregate(df, ["fold"], {"n_rows": "count(*)", **mae_exprs}).collect()
    )
    folds = [row["fold"] for row in results]
    sizes = [row["n_rows"] for row in results]
    return [
        FoldScores(folds, sizes, [row[mae_col] for row in results])
        for mae_col in mae_exprs
    ]


def score_fold_by_fold(
    learner: Learner, data: TrainingData, fold_models: FoldTrees | None = None
) -> FoldScores:
    """Cross-validate any learner, discarding each fold's model once it is scored.

    Pass `fold_models` to reuse models already fitted for this learner.
    """

    def score_fold(fold: int) -> Row:
        held_out_df = data.labelled.filter(f"fold = {fold}")
        return regression_scores(learner.fit(data, fold).predict(held_out_df)).first()

    folds = learner.folds(data)
    if fits_folds_together(learner, len(folds)):
        fold_models = fold_models or learner.fit_folds(data)
        if isinstance(learner, Booster):
            sizes = [data.derived(FoldTargets.of).by_fold[fold][0] for fold in folds]
            return FoldScores(
                folds, sizes, [fold_models.by_fold[fold].kept_error for fold in folds]
            )
        oof_df = fold_models.predict_own(data, with_unlabelled=False).filter(
            "fold IS NOT NULL"
        )
        metric_exprs = {"n_rows": "count(*)", "mae": mae("target", "prediction")}
        by_fold = sorted(aggregate(oof_df, ["fold"], metric_exprs).collect())
        return FoldScores(*map(list, zip(*by_fold, strict=True)))
    results = run_concurrently(
        data.spark, [partial(score_fold, fold) for fold in folds]
    )
    return FoldScores(
        folds, [row["n_rows"] for row in results], [row["mae"] for row in results]
    )


def run_trials(
    learners: Sequence[Learner], data: TrainingData, folder: Folder
) -> list[FoldScores]:
    """Score expensive learners, saving each result so that an interrupted search can resume."""
    trials = {f"trial_{i:03d}": learner for i, learner in enumerate(learners)}

    def run_trial(name: str, fold_models: FoldTrees | None) -> FoldScores:
        trial_folder = folder / name
        learner = trials[name]
        trial_folder.pin_settings(learner.settings())
        scores = (trial_folder / "scores").read_or_write_record(
            lambda: vars(score_fold_by_fold(learner, data, fold_models))
        )
        return FoldScores(**scores)

    pending = [name for name in trials if not (folder / name / "scores").is_written()]
    return for_each_learner(run_trial, trials, pending, data, MODELS_IN_FLIGHT + 1)


def best_trial(scores: Sequence[FoldScores], decimals: int | None = None) -> int:
    """Return the index of the lowest `cv_mae` after optional rounding. Ties go to the first."""
    errors = [math.inf if score.cv_mae is None else score.cv_mae for score in scores]
    if decimals is not None:
        errors = [round(error, decimals) for error in errors]
    return errors.index(min(errors))


@dataclass(frozen=True)
class BoosterTrial:
    """One hyperparameter combination from the search space for boosted trees."""

    learning_rate: float
    max_leaves: int
    max_depth: int
    min_leaf_rows: int
    row_share: float
    feature_share: float

    def booster(self, seed: int = DEFAULT_SEED, max_rounds: int = 3000) -> Booster:
        """Build this trial's learner, using the stricter of `max_depth` and `max_leaves`."""
        return Booster(
            max_rounds=max_rounds,
            learning_rate=self.learning_rate,
            max_depth=min(self.max_depth, depth_for_leaves(self.max_leaves)),
            min_leaf_rows=self.min_leaf_rows,
            row_share=self.row_share,
            feature_share=self.feature_share,
            seed=seed,
        )


def draw_booster_trials(
    n_trials: int = 40, seed: int = DEFAULT_SEED
) -> list[BoosterTrial]:
    """Sample independent random trials (Bergstra and Bengio, 2012), which can run in parallel."""
    rng = random.Random(seed)
    return [
        BoosterTrial(
            learning_rate=math.exp(rng.uniform(math.log(0.005), math.log(0.05))),
            max_leaves=rng.randint(31, 255),
            max_depth=rng.randint(4, 9),
            min_leaf_rows=rng.randint(10, 50),
            row_share=rng.uniform(0.6, 1.0),
            feature_share=rng.uniform(0.4, 0.8),
        )
        for _ in range(n_trials)
    ]
