"""Pooled models trained across all symbols.

Features are standardised per symbol using that symbol's training statistics, so coins whose prices
differ by many orders of magnitude share the same scale.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline import runtime
from wickline.models import forests, logistic, trees
from wickline.models.boosting import PRIMARY, Boosting
from wickline.operators import folds
from wickline.operators.features import FEATURES
from wickline.operators.series import Series
from wickline.stores.export import Export

_SCORE_COLUMNS = ("symbol", "open_time", "target_up", "probability_up")


def fit_and_score_logistic(
    examples: Series, c_value: float = logistic.DEFAULT_C
) -> DataFrame:
    """Fit one logistic model on the training rows of all trainable series and score their test rows."""
    trainable = (
        folds.build_design_matrix(examples).where("is_trainable").extend(pool="0")
    )
    design = trainable.select(
        "pool", "row_index", "is_test", "target_up", "features"
    ).checkpoint()
    n_train, n_up = (
        design.rows()
        .where("NOT is_test")
        .selectExpr("count(*)", "count_if(target_up = 1)")
        .first()
    )
    weight_expr = f"IF(is_test, NULL, try_divide({n_train}, 2D * IF(target_up = 1, {n_up}, {n_train - n_up})))"
    model = logistic.fit_across_cluster(
        design.extend(weight=weight_expr), ["pool"], [c_value]
    )
    test_df = runtime.size_aware_join(
        design.where("is_test").rows(), model, ["pool"], "inner", ["open_time"]
    )
    scored_df = test_df.selectExpr(
        "*",
        f"{logistic.linear_probability('features', 'coefficients')} AS probability_up",
    )
    return scored_df.selectExpr(*_SCORE_COLUMNS, logistic.PREDICTED_UP)


class TreeModelStore:
    """Versioned storage for a pooled tree model, its feature order and its scaling parameters.

    Each training run writes a new version and then a small manifest that points to it, so scoring never
    mixes trees and scaling parameters from different runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        manifest_schema = {
            "version": "string",
            "features": "array<string>",
            "settings": "string",
        }
        self._card = Export(spark, f"{path}/card", manifest_schema, "json")

    def train(self, examples: Series, settings: Boosting = PRIMARY) -> None:
        """Fit a model on the training rows of all trainable series and save it as the current version."""
        version = uuid.uuid4().hex
        folds.compute_scaling_vectors(examples).write.parquet(
            f"{self._path}/{version}/scaling"
        )
        train_df = self._standardised(examples.where("NOT is_test"), version, FEATURES)
        forests.fit(train_df, ["pool"], settings).rows.write.parquet(
            f"{self._path}/{version}/trees"
        )
        manifest = {
            "version": version,
            "features": list(FEATURES),
            "settings": json.dumps(settings._asdict()),
        }
        self._card.replace(
            self._spark.range(0, 1, 1, 1).withColumns(
                {name: lit(manifest[name]) for name in manifest}
            )
        )

    def score(self, rows: Series) -> DataFrame:
        """Score feature rows using only the saved artifacts. Symbols not seen in training are dropped."""
        if not self._card.version():
            raise FileNotFoundError(f"No model has been trained at {self._path}.")
        manifest = self._card.read().first()
        forest_df = self._spark.read.parquet(f"{self._path}/{manifest.version}/trees")
        scored_df = forests.score(
            self._standardised(rows, manifest.version, manifest.features),
            forest_df,
            ["pool"],
        )
        return scored_df.selectExpr(*_SCORE_COLUMNS, trees.PREDICTED_UP)

    def _standardised(
        self, rows: Series, version: str, features: list[str]
    ) -> DataFrame:
        scaling_df = self._spark.read.parquet(f"{self._path}/{version}/scaling")
        scaled_expr = f"transform(array({', '.join(features)}), (value, i) -> (value - means[i]) / scales[i])"
        pooled_exprs = (
            "0 AS pool",
            "xxhash64(symbol, open_time) AS row",
            f"{scaled_expr} AS features",
        )
        return runtime.checkpoint(
            rows.join(scaling_df, "inner").rows(
                "symbol", "open_time", "target_up", *pooled_exprs
            )
        )
