"""Persisted per-symbol logistic models for scoring new bars without retraining."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline import runtime
from wickline.functions.columns import extend
from wickline.models import logistic
from wickline.models.bundles import (
    ModelBatch,
    FitResult,
    records_to_columns,
    map_bundles,
)
from wickline.operators import folds
from wickline.operators.features import FEATURES
from wickline.operators.series import Series, union
from wickline.sources.tables import Schema
from wickline.stores.export import Export

MIN_TRAIN_ROWS = 30
SERVED_SCORE_SCHEMA: Schema = {
    "symbol": "string",
    "open_time": "timestamp",
    "n_train": "bigint",
    "trained_until": "timestamp",
    "probability_up": "double",
    "predicted_up": "int",
}

_MODEL_VECTORS_SCHEMA: Schema = dict.fromkeys(
    ("means", "scales", "coefficients"), "array<double>"
)
_FIT_RESULT_SCHEMA: Schema = {"n_train": "bigint", **_MODEL_VECTORS_SCHEMA}
_MODEL_SCHEMA: Schema = {
    "symbol": "string",
    "n_train": "bigint",
    "trained_until": "timestamp",
    "feature_order": "array<string>",
    **_MODEL_VECTORS_SCHEMA,
}
_FEATURE_ORDER = f"array({', '.join(map(repr, FEATURES))})"


def get_model_export(spark: SparkSession, output_dir: str) -> Export:
    """Return the `Export` for the models saved in a job's output directory."""
    return Export(spark, f"{output_dir}/models", _MODEL_SCHEMA)


def fit_models(features: Series, c_value: float = logistic.DEFAULT_C) -> DataFrame:
    """Return `n_train` and a fitted model per symbol with labelled rows; `coefficients` is null if none was fitted.

    Series of up to `LOGISTIC_ROWS` rows are fitted within a single task; longer ones use distributed training.
    """
    labelled = features.where("label_known").recounted(runtime.LOGISTIC_ROWS)
    fit = partial(_fit_model_batch, c_value)
    model_dfs = [
        map_bundles(df, labelled.keys, ["symbol", "open_time"], fit, _FIT_RESULT_SCHEMA)
        for df in labelled.whole
    ]
    if labelled.split is not None:
        model_dfs.append(_fit_distributed(labelled.split_only(), c_value))
    return extend(
        union(model_dfs).withColumnRenamed("open_time", "trained_until"),
        feature_order=_FEATURE_ORDER,
    )


def _fit_model_batch(c_value: float, bundle: ModelBatch) -> FitResult:
    records = []
    for row_indices in bundle.models():
        model_params = (None, None, None)
        if len(row_indices) >= MIN_TRAIN_ROWS and bundle.has_both_labels(row_indices):
            fitted = logistic.fit_rows(
                bundle.x[row_indices], bundle.y[row_indices], c_value
            )
            model_params = (fitted.mean, fitted.scale, fitted.search.point)
        records.append((row_indices[-1], len(row_indices), *model_params))
    return records_to_columns(records)


def _fit_distributed(labelled: Series, c_value: float) -> DataFrame:
    examples = (
        labelled.extend(is_test="false").numbered("row_index", "n_rows").checkpoint()
    )
    eligible = examples.where(f"n_rows >= {MIN_TRAIN_ROWS}")
    fitted_df = logistic.fit_across_cluster(
        folds.build_design_matrix(eligible), ["symbol"], [c_value]
    ).rows
    models_df = fitted_df.select("symbol", "coefficients").join(
        folds.compute_scaling_vectors(eligible), "symbol"
    )
    return examples.summarise(n_train="count(*)", open_time="max(open_time)").join(
        models_df, "symbol", "left"
    )


def score(features: Series, models_df: DataFrame) -> DataFrame:
    """Score the feature rows after each symbol's training cutoff, `trained_until`."""
    validation_expr = f"IF(feature_order = {_FEATURE_ORDER}, coefficients, raise_error('The models have other features.'))"
    unseen = features.join(
        extend(models_df, coefficients=validation_expr), "inner"
    ).where("open_time > trained_until")
    scaled_exprs = ", ".join(
        f"({name} - means[{i}]) / scales[{i}]" for i, name in enumerate(FEATURES)
    )
    probability_expr = logistic.linear_probability("scaled", "coefficients")
    scored = unseen.extend(scaled=f"array({scaled_exprs})").extend(
        probability_up=probability_expr
    )
    return scored.rows(
        *(name for name in SERVED_SCORE_SCHEMA if name != "predicted_up"),
        logistic.PREDICTED_UP,
    )
