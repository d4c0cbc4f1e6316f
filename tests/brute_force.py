"""Brute-force reference implementations of the models, independent of the library's solvers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd

from tests.support import to_sorted_pandas, run_sql
from wickline.operators.features import FEATURES
from wickline.plain_sql import load_statement


@cache
def feature_rows(data_dir: str, source: str = "feature_table") -> pd.DataFrame:
    """Compute the feature rows with the reference SQL."""
    return to_sorted_pandas(
        run_sql(load_statement(source), data_dir), "symbol", "open_time"
    )


def folds(df: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame]]:
    """Yield (fold, train, test) for one symbol, skipping folds whose training set lacks either class."""
    initial_size = max(30, len(df) * 60 // 100)
    step = max(20, len(df) * 8 // 100)
    for fold in range(5 if len(df) >= initial_size + 20 else 0):
        train = df.iloc[: initial_size + fold * step]
        test = df.iloc[initial_size + fold * step :].head(step)
        if len(test) >= 10 and train.target_up.nunique() == 2:
            yield fold, train, test


def standardize_features(df: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    """Standardize features using training set statistics and append an intercept column of ones."""
    std = train[list(FEATURES)].std(ddof=0)
    scaled = (df[list(FEATURES)] - train[list(FEATURES)].mean()) / std.where(
        std >= 1e-12, 1
    )
    return scaled.assign(intercept=1).to_numpy()


def fit_logistic(x: np.ndarray, labels: pd.Series, c_value: float = 0.5) -> np.ndarray:
    """Fit logistic regression by damped iteratively reweighted least squares until the gradient is near zero."""
    sign = 2 * labels.to_numpy() - 1
    sample_weight = (
        c_value * len(labels) / (2 * labels.map(labels.value_counts()).to_numpy())
    )
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    coef = np.zeros(x.shape[1])
    for _ in range(500):
        error_prob = predict_probability(-sign[:, None] * x, coef)
        gradient = penalty @ coef - x.T @ (sample_weight * sign * error_prob)
        if np.abs(gradient).max() < 1e-9:
            return coef
        coef -= 0.8 * np.linalg.solve(
            penalty + (x.T * sample_weight * error_prob * (1 - error_prob)) @ x,
            gradient,
        )
    raise AssertionError("The brute-force fit did not converge.")


def predict_probability(x: np.ndarray, coef: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x @ coef / 2)) / 2


def score(
    train: pd.DataFrame, test: pd.DataFrame, c_value: float = 0.5
) -> pd.DataFrame:
    """Fit a model on `train` and return `test` with the predicted `probability_up`."""
    coef = fit_logistic(standardize_features(train, train), train.target_up, c_value)
    return test.assign(
        probability_up=predict_probability(standardize_features(test, train), coef),
        n_train=len(train),
    )


def walk_forward(features: pd.DataFrame, c_value: float = 0.5) -> pd.DataFrame:
    """Return every test row with its `fold`, `probability_up` and a `hit` flag for correct predictions."""
    scores = pd.concat(
        score(train, test, c_value).assign(fold=fold)
        for _, symbol_df in features.groupby("symbol")
        for fold, train, test in folds(symbol_df)
    )
    return scores.assign(hit=(scores.probability_up > 0.5) == scores.target_up)
