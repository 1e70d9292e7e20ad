"""In-memory reference implementations of the models, computed on the full dataset."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from downfield.columns import LABEL
from downfield.models.ridge import ALPHAS
from tests.support.compare import run_sql_definition


def model_frame(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    """Return the model frame built from its SQL definition, and its feature column names."""
    frame = run_sql_definition(data_dir, "model_frame").to_pandas()
    return frame, get_feature_columns(frame)


def get_feature_columns(frame: pd.DataFrame) -> list[str]:
    """Return the column names from `is_home` up to, but excluding, the label."""
    return list(frame.loc[:, "is_home":LABEL].columns[:-1])


def standardise(
    train: pd.DataFrame, rows: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Scale the features of `rows` by the mean and population standard deviation of `train`."""
    train_matrix = train[features].to_numpy(float)
    scale = np.where(np.ptp(train_matrix, axis=0) > 0, train_matrix.std(axis=0), 1)
    return (rows[features].to_numpy(float) - train_matrix.mean(axis=0)) / scale


def ridge(train: pd.DataFrame, features: list[str], alpha: float) -> Callable:
    """Fit ridge regression and return its prediction function.

    The fit uses least squares on a design matrix augmented with one penalty row per feature.
    """
    design = np.vstack(
        [standardise(train, train, features), alpha**0.5 * np.eye(len(features))]
    )
    label_mean = train[LABEL].mean()
    targets = np.concatenate([train[LABEL] - label_mean, np.zeros(len(features))])
    coefficients = np.linalg.lstsq(design, targets, rcond=None)[0]
    return lambda rows: standardise(train, rows, features) @ coefficients + label_mean


def compute_error_metrics(rows: pd.DataFrame, predict: Callable) -> dict[str, float]:
    """Return the MAE, RMSE and R2 of `predict` on `rows`."""
    errors = predict(rows) - rows[LABEL].to_numpy()
    mse = np.mean(errors**2)
    return {
        "mae": np.mean(abs(errors)),
        "rmse": mse**0.5,
        "r2": 1 - mse / rows[LABEL].var(ddof=0),
    }


def tune_reference_ridge(
    frame: pd.DataFrame, features: list[str]
) -> tuple[float, Callable]:
    """Return the alpha with the lowest validation RMSE, and its prediction function."""
    train, validation = (
        frame[frame.split == split] for split in ("train", "validation")
    )
    models = {alpha: ridge(train, features, alpha) for alpha in ALPHAS}
    best_alpha = min(
        ALPHAS,
        key=lambda alpha: compute_error_metrics(validation, models[alpha])["rmse"],
    )
    return best_alpha, models[best_alpha]


def compute_roc_auc(labels: pd.Series, scores: np.ndarray) -> float:
    """Return ROC AUC: the probability that a random positive scores above a random negative."""
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    u_statistic = (
        ranks[labels.to_numpy()].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def is_quantile(samples: np.ndarray, estimates, level: float, margin: float) -> bool:
    """Check that `estimates` are the `level` quantile of `samples`, within rank error `margin`."""
    fraction_below = np.mean(samples < estimates - 1e-7)
    fraction_at_most = np.mean(samples <= estimates + 1e-7)
    return fraction_below <= level + margin and fraction_at_most >= level - margin
