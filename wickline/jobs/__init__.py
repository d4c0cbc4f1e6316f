"""Batch jobs that write their results to storage.

Each job takes `(spark, data_dir, output_dir)`, writes its tables under `output_dir`, then reads back and returns
the main table. If `output_dir` is omitted, the job uses a new directory under `spark.checkpoint.dir`.
"""

from wickline.jobs.exports import (
    candle_export,
    candle_feature_handoff,
    feature_export,
    point_in_time_training_set,
    tick_feature_table,
)
from wickline.jobs.history import (
    candle_source_failover,
    recent_candles,
    tick_adaptive_history,
)
from wickline.jobs.ingest import (
    candle_csv_load,
    clean_ticks,
    payload_ticks,
    prediction_record_scan,
)
from wickline.jobs.merges import (
    candle_feed_upsert,
    candle_store_merge,
    feature_store_update,
    latest_predictions,
    payload_tick_merge,
)
from wickline.jobs.predictions import (
    direction_report,
    fallback_tree_direction,
    fold_logistic_coefficients,
    pooled_tree_scores,
    prediction_backfill,
    saved_responses_to_report,
    train_serving_models,
)

__all__ = [
    "candle_csv_load",
    "candle_export",
    "candle_feature_handoff",
    "candle_feed_upsert",
    "candle_source_failover",
    "candle_store_merge",
    "clean_ticks",
    "direction_report",
    "fallback_tree_direction",
    "feature_export",
    "feature_store_update",
    "fold_logistic_coefficients",
    "latest_predictions",
    "payload_tick_merge",
    "payload_ticks",
    "point_in_time_training_set",
    "pooled_tree_scores",
    "prediction_backfill",
    "prediction_record_scan",
    "recent_candles",
    "saved_responses_to_report",
    "tick_adaptive_history",
    "tick_feature_table",
    "train_serving_models",
]
