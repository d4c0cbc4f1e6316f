"""Walk-forward validation with expanding training windows, each tested on the rows that follow it.

*Examples* are feature rows with an `is_test` flag, keyed so that each series is one model's data. The
functions here and the estimators in `wickline.models` all work on examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame

from wickline.functions.columns import extend, alias_expressions, summarise
from wickline.operators.features import FEATURE_NAME, FEATURES, EXPLODE_FEATURES
from wickline.operators.series import UNBOUNDED_FRAME, PRECEDING_FRAME, Series, over

# A feature whose training standard deviation is below this threshold is treated as constant and is not scaled.
MIN_STDDEV = 1e-12

LABEL_COUNT_AGGS = {
    "n_train": "sum(int(NOT is_test))",
    "n_up": "sum(IF(is_test, 0, target_up))",
}
IS_TRAINABLE = "n_up > 0 AND n_up < n_train"
WEIGHT_UP = "try_divide(n_train, 2 * n_up)"
WEIGHT_DOWN = "try_divide(n_train, 2 * (n_train - n_up))"

_MOMENT_AGGS = {
    f"_{statistic}_{name}": f"{statistic}(IF(is_test, NULL, {name}))"
    for statistic in ("avg", "stddev_pop")
    for name in FEATURES
}
_SCALE_EXPRS = {
    f"_scale_{name}": f"IF(_stddev_pop_{name} < {MIN_STDDEV}, 1, _stddev_pop_{name})"
    for name in FEATURES
}


@dataclass(frozen=True)
class WalkForward:
    """Split configuration for a series of `n_rows` rows. The last test set may be as small as half the minimum."""

    folds: int = 5
    train_share: float = 0.6
    test_share: float = 0.08
    min_train_rows: int = 30
    min_test_rows: int = 20

    def __post_init__(self) -> None:
        if min(self.folds, self.min_train_rows, self.min_test_rows) < 1:
            raise ValueError(
                f"There must be at least one fold, training row and test row: {self}."
            )
        if not (0 <= self.train_share <= 1 and 0 <= self.test_share <= 1):
            raise ValueError(f"Shares must be from 0 to 1: {self}.")

    @property
    def first_train_end(self) -> str:
        return f"greatest({self.min_train_rows}, {_row_fraction_sql(self.train_share)})"

    @property
    def test_rows(self) -> str:
        return f"greatest({self.min_test_rows}, {_row_fraction_sql(self.test_share)})"

    @property
    def has_folds(self) -> str:
        return f"n_rows >= {self.first_train_end} + {self.min_test_rows}"

    def train_end(self, fold: str) -> str:
        return f"({self.first_train_end} + {fold} * {self.test_rows})"

    def has_fold(self, fold: str) -> str:
        """Return a SQL predicate that checks whether the series is long enough for the given fold."""
        has_enough_test_rows = (
            f"n_rows - {self.train_end(fold)} >= {max(self.min_test_rows // 2, 1)}"
        )
        return f"{self.has_folds} AND {fold} < {self.folds} AND {has_enough_test_rows}"


def _row_fraction_sql(fraction: float) -> str:
    """Return SQL for `floor(n_rows * fraction)` in integer arithmetic, as floats would floor 0.29 * 100 to 28."""
    ratio = Fraction(fraction).limit_denominator()
    return f"n_rows * {ratio.numerator} div {ratio.denominator}"


def build_fold_examples(
    features: Series, scheme: WalkForward = WalkForward(), with_scaling: bool = False
) -> Series:
    """Explode each row into one example per `fold` that trains or tests on it.

    Fold bounds are derived from the row index and series length, so no join is needed. Use `with_scaling` when the
    result goes directly to `build_design_matrix`: unsplit series then get their scaling statistics before the explode.
    """
    numbered = features.numbered("row_index", "n_rows")
    exploded = numbered.extend(fold=f"explode(sequence(0, {scheme.folds - 1}))")
    if with_scaling:
        exploded = replace(
            exploded,
            whole=_explode_folds_with_scaling(numbered.whole_only(), scheme).whole,
        )
    train_end = scheme.train_end("fold")
    with_bounds = exploded.extend(
        train_end=train_end,
        test_end=f"least({train_end} + {scheme.test_rows}, n_rows)",
        is_test=f"row_index >= {train_end}",
    )
    examples = with_bounds.where(
        f"{scheme.has_fold('fold')} AND row_index < test_end"
    ).arranged([*features.keys, "fold"])
    return replace(examples, size=features.size * scheme.folds)


def _explode_folds_with_scaling(numbered: Series, scheme: WalkForward) -> Series:
    """Explode unsplit series by `fold`, adding each fold's training label counts, means and scales.

    A fold trains on all rows before its first test row, so the running aggregates at that row are its statistics.
    """
    preceding_window, full_window = (
        over(numbered.keys, numbered.order, frame)
        for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    # Features have no nulls. Making them non-nullable removes null checks, so the generated code is faster and
    # small enough to be compiled.
    non_nullable = "coalesce({}, 0D)".format
    running_aggs = {
        "n_up": f"sum(target_up) {preceding_window}",
        **{
            f"_sum_{name}": f"sum({non_nullable(name)}) {preceding_window}"
            for name in FEATURES
        },
        **{
            f"_stddev_pop_{name}": f"stddev_pop({non_nullable(name)}) {preceding_window}"
            for name in FEATURES
        },
    }
    means = {f"_avg_{name}": f"_sum_{name} / row_index" for name in FEATURES}
    moments = {name: non_nullable(sql) for name, sql in (means | _SCALE_EXPRS).items()}
    stats_struct = (
        f"struct(row_index AS n_train, n_up, {', '.join(alias_expressions(moments))})"
    )
    train_ends = ", ".join(scheme.train_end(str(fold)) for fold in range(scheme.folds))
    fold_stats = f"collect_list(IF(row_index IN ({train_ends}), {stats_struct}, NULL)) {full_window}"

    def explode_folds(df: DataFrame) -> DataFrame:
        with_stats = extend(df, **running_aggs).selectExpr(
            *df.columns, f"{fold_stats} AS _folds"
        )
        exploded = with_stats.selectExpr(
            *df.columns, "posexplode(_folds) AS (fold, _totals)"
        )
        return exploded.selectExpr(*df.columns, "fold", "_totals.*")

    return numbered.where(scheme.has_folds).transform(explode_folds)


def with_test_fold(
    features: Series, scheme: WalkForward = WalkForward(), keep_short: bool = False
) -> Series:
    """Add each row's test `fold`, if any, without duplicating rows. A fold trains on all rows before its test set.

    With `keep_short`, the first row of a series too short for any fold is assigned to fold 0. It has no
    training data and gets no score, but it keeps the series in summaries.
    """
    fold = f"int((row_index - {scheme.first_train_end}) div {scheme.test_rows})"
    return features.numbered("row_index", "n_rows").extend(
        fold=f"""CASE
            WHEN row_index >= {scheme.first_train_end} AND {scheme.has_fold(fold)} THEN {fold}
            WHEN {keep_short} AND row_index = 0 AND NOT {scheme.has_folds} THEN 0 END"""
    )


def build_holdout_examples(
    features: Series, scheme: WalkForward = WalkForward()
) -> Series:
    """Split each series once, training on the first fold's training rows and holding out all later rows."""
    numbered = features.numbered("row_index", "n_rows").where(scheme.has_folds)
    return numbered.extend(is_test=f"row_index >= {scheme.first_train_end}")


def compute_fold_bounds(examples: Series) -> DataFrame:
    """Return each fold's training and test boundaries as row indexes and timestamps."""
    return examples.summarise(
        train_end="max(train_end)",
        test_end="max(test_end)",
        last_train_time="max(IF(is_test, NULL, open_time))",
        first_test_time="min(IF(is_test, open_time, NULL))",
        last_test_time="max(open_time)",
    )


def compute_class_weights(examples: Series) -> DataFrame:
    """Compute balanced class weights from the training rows. Weights are null if only one class is present."""
    return examples.summarise(**LABEL_COUNT_AGGS).selectExpr(
        "*",
        "n_train - n_up AS n_down",
        f"{IS_TRAINABLE} AS is_trainable",
        f"IF({IS_TRAINABLE}, {WEIGHT_UP}, NULL) AS weight_up",
        f"IF({IS_TRAINABLE}, {WEIGHT_DOWN}, NULL) AS weight_down",
    )


def compute_scaling_stats(examples: Series) -> Series:
    """Compute the training mean and scale per model and feature, along with the model's label counts."""
    values = examples.where("NOT is_test").select(
        "is_test", "target_up", EXPLODE_FEATURES
    )
    moments = values.transform(
        summarise,
        [*examples.keys, "place"],
        **LABEL_COUNT_AGGS,
        train_mean="avg(value)",
        spread="stddev_pop(value)",
    )
    is_constant = f"spread < {MIN_STDDEV}"
    return moments.extend(
        feature=FEATURE_NAME,
        train_scale=f"IF({is_constant}, 1, spread)",
        is_constant=is_constant,
    )


def compute_scaling_vectors(examples: Series) -> DataFrame:
    """Return `means` and `scales` arrays in feature order for each model whose training rows have both classes."""
    sorted_stats = "sort_array(collect_list(struct(place, train_mean, train_scale)))"
    model_stats = (
        compute_scaling_stats(examples)
        .where(IS_TRAINABLE)
        .summarise(entries=sorted_stats)
    )
    return model_stats.selectExpr(
        *examples.keys, "entries.train_mean AS means", "entries.train_scale AS scales"
    )


def build_design_matrix(examples: Series) -> Series:
    """Assemble a standardised `features` vector, adding `is_trainable` and a `weight` for usable training rows."""
    scaled = ", ".join(f"({name} - _avg_{name}) / _scale_{name}" for name in FEATURES)
    columns = {
        "features": f"array({scaled})",
        "is_trainable": IS_TRAINABLE,
        "weight": f"IF({IS_TRAINABLE} AND NOT is_test, IF(target_up = 1, {WEIGHT_UP}, {WEIGHT_DOWN}), NULL)",
    }
    columns_to_drop = [*FEATURES, *LABEL_COUNT_AGGS, *_MOMENT_AGGS, *_SCALE_EXPRS]
    return (
        _with_scaling(examples)
        .extend(**columns)
        .transform(lambda df: df.drop(*columns_to_drop))
    )


def _with_scaling(examples: Series) -> Series:
    """Add each model's training label counts, means and scales to the examples that do not have them yet."""
    precomputed = tuple(
        df for df in examples.whole if _SCALE_EXPRS.keys() <= set(df.columns)
    )
    without_stats = examples.split_only() if precomputed else examples
    with_stats = without_stats.with_totals(**LABEL_COUNT_AGGS, **_MOMENT_AGGS).extend(
        **_SCALE_EXPRS
    )
    return replace(with_stats, whole=precomputed + with_stats.whole)


def compute_confusion_matrix(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and accuracy per model from test rows. `predicted_up` is null for unfitted models."""
    cells = {
        "true_up": (1, 1),
        "false_up": (1, 0),
        "true_down": (0, 0),
        "false_down": (0, 1),
    }
    return summarise(
        scores,
        keys,
        n_test="count(*)",
        n_test_up="sum(target_up)",
        is_trainable="count(predicted_up) > 0",
        **{
            name: f"sum(int(predicted_up = {predicted}) * int(target_up = {actual}))"
            for name, (predicted, actual) in cells.items()
        },
        accuracy="avg(int(predicted_up = target_up))",
    )


def summarise_accuracy(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' fold accuracies and their unweighted mean, which is 0.5 if no fold is trainable."""
    fold_metrics = compute_confusion_matrix(scores, [*keys, "n_rows", "fold"])
    sorted_folds = (
        "sort_array(collect_list(IF(is_trainable, struct(fold, accuracy), NULL)))"
    )
    return summarise(
        fold_metrics,
        keys,
        rows_used="max(n_rows)",
        n_folds="int(count(accuracy))",
        walk_forward_folds=f"transform({sorted_folds}, entry -> round(entry.accuracy, 4))",
        walk_forward_accuracy="round(coalesce(avg(accuracy), 0.5D), 4)",
    )


def compute_baseline_accuracy(examples: Series) -> DataFrame:
    """Compute per-fold accuracy of the momentum, reversal and majority-class baselines."""
    counts = examples.transform(
        summarise,
        examples.keys,
        **LABEL_COUNT_AGGS,
        n_test="count_if(is_test)",
        n_test_up="count_if(is_test AND target_up = 1)",
        momentum="count_if(is_test AND target_up = int(ret_1 > 0))",
        reversal="count_if(is_test AND target_up = int(ret_1 < 0))",
    )
    majority_hits = "IF(2 * n_up > n_train, n_test_up, n_test - n_test_up)"
    unpivot_sql = f"stack(3, 'momentum', momentum, 'reversal', reversal, 'majority', {majority_hits}) AS (baseline, n_hits)"
    partition_keys = ", ".join(
        [*(key for key in examples.keys if key != "fold"), "baseline"]
    )
    return counts.transform(lambda df: df.selectExpr("*", unpivot_sql)).rows(
        *examples.keys,
        "baseline",
        "n_test",
        "n_hits",
        "n_hits / n_test AS accuracy",
        f"avg(n_hits / n_test) OVER (PARTITION BY {partition_keys}) AS mean_accuracy",
        f"{IS_TRAINABLE} AS is_trainable",
    )
