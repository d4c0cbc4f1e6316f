"""Backfill historical predictions using walk-forward daily retraining."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wickline.functions import clock
from wickline.functions.numeric import sigmoid
from wickline.models.bundles import (
    ModelBatch,
    FitResult,
    records_to_columns,
    map_bundles,
)
from wickline.models.logistic import DEFAULT_C, PREDICTED_UP, fit_rows
from wickline.operators.features import FEATURES
from wickline.operators.series import OWNED_COL, Series
from wickline.sources.settings import DEFAULT_TOTAL_CANDLES
from wickline.sources.tables import Schema

DAILY_PREDICTION_SCHEMA: Schema = {
    "symbol": "string",
    "open_time": "timestamp",
    "model_date": "date",
    "n_train": "bigint",
    "target_up": "int",
    "label_known": "boolean",
    "probability_up": "double",
    "predicted_up": "int",
}

_MIN_TRAIN_ROWS = 30


def compute_daily_predictions(
    features: Series,
    date_filter: str = "true",
    history_rows: int = DEFAULT_TOTAL_CANDLES,
) -> DataFrame:
    """Score each UTC day's rows with a logistic model trained on up to `history_rows` rows before that day.

    `date_filter` is a SQL predicate on `model_date` that selects the days to score. Training windows for
    consecutive days mostly overlap, so each task slides a window over one chunk of the series instead of
    duplicating rows for each day.
    """
    dated_features = features.extend(model_date=clock.utc_date("open_time")).extend(
        is_wanted=date_filter
    )
    join_keys = [*features.keys, "model_date"]
    model_schema = {
        "n_train": "bigint",
        "means": "array<double>",
        "slopes": "array<double>",
        "intercept": "double",
    }
    fit_models = partial(
        map_bundles,
        carry=[*join_keys, "is_wanted", OWNED_COL],
        fit=partial(_fit_daily_models, history_rows),
        results=model_schema,
    )
    models_df = (
        dated_features.regrouped()
        .map_pieces(fit_models, before=history_rows)
        .rows(*join_keys, *model_schema)
    )
    margin_expr = " + ".join(
        f"({name} - means[{i}]) * slopes[{i}]" for i, name in enumerate(FEATURES)
    )
    joined_df = dated_features.where("is_wanted").rows().join(models_df, join_keys)
    scored_df = joined_df.selectExpr(
        "*", f"{sigmoid(f'{margin_expr} + intercept')} AS probability_up"
    )
    return scored_df.selectExpr("*", PREDICTED_UP)


def _fit_daily_models(history_rows: int, bundle: ModelBatch) -> FitResult:
    """Fit a model for each selected day whose first row this chunk owns, warm-starting from the previous fit."""
    model_dates = bundle.column("model_date")
    fit_mask = bundle.column("is_wanted") & bundle.column(OWNED_COL)
    models = []
    for row_indices in bundle.models():
        day_starts = row_indices[1:][
            model_dates[row_indices[1:]] != model_dates[row_indices[:-1]]
        ]
        coefficients = None
        for day_start in day_starts[fit_mask[day_starts]]:
            train_indices = np.arange(
                max(day_start - history_rows, row_indices[0]), day_start
            )
            if len(train_indices) >= _MIN_TRAIN_ROWS and bundle.has_both_labels(
                train_indices
            ):
                fitted = fit_rows(
                    bundle.x[train_indices],
                    bundle.y[train_indices],
                    DEFAULT_C,
                    start=coefficients,
                )
                coefficients = fitted.search.point
                models.append(
                    (
                        day_start,
                        len(train_indices),
                        fitted.mean,
                        coefficients[:-1] / fitted.scale,
                        coefficients[-1],
                    )
                )
    return records_to_columns(models)
