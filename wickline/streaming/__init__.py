"""Structured Streaming jobs.

Each job takes `(spark, data_dir, output_dir, feed=...)`, stores its tables and checkpoints under `output_dir`, and
returns its main table once the feed ends. `Live`, the default, watches the landing directories; `Replay`
processes archived data.
"""

from wickline.streaming.bars import (
    stream_indicators,
    stream_model_serving,
    stream_prediction_refresh,
)
from wickline.streaming.feeds import Live, Replay
from wickline.streaming.monitoring import (
    stream_accuracy_scoreboard,
    stream_latest_quotes,
    stream_prediction_alerts,
)
from wickline.streaming.reports import hourly_report_refresh
from wickline.streaming.ticks import (
    stream_clean_ticks,
    stream_closed_candles,
    stream_live_candles,
)

__all__ = [
    "Live",
    "Replay",
    "hourly_report_refresh",
    "stream_accuracy_scoreboard",
    "stream_clean_ticks",
    "stream_closed_candles",
    "stream_indicators",
    "stream_latest_quotes",
    "stream_live_candles",
    "stream_model_serving",
    "stream_prediction_alerts",
    "stream_prediction_refresh",
]
