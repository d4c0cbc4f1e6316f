"""Point-in-time features, computed as of each bar's arrival and excluding bars and revisions received later.

A bar's snapshot contains every version received by the time its first closed version arrived. Rebuilding the
series for each bar would cost a thousand rows per bar. Instead, each task replays its chunk of a series once in
arrival order and divides it into segments (the `scene` column): append-only runs of bars, each with the fifty
preceding warm-up bars as of that time. The standard formulas run on these segments. Only the EMAs, which need a
longer lookback, are computed during the replay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline import runtime
from wickline.functions.columns import alias_expressions, summarise
from wickline.functions.numeric import finite_or_null
from wickline.operators import indicators
from wickline.operators.bars import build_bar_series
from wickline.operators.candles import PRICE_COLUMNS
from wickline.operators.features import (
    EMA_SPANS,
    FEATURE_INPUTS,
    FEATURE_LOOKBACK,
    FEATURES,
    WARM_UP_BARS,
    compute_features,
)
from wickline.operators.rolling import ema_decay, with_formulas
from wickline.operators.series import OWNED_COL, POSITION_COL, Series, union
from wickline.sources.tables import arrow_schema, to_ddl

_BAR_KEY = ["symbol", "open_time"]
_EMA_GAP_COLUMNS = {span: f"gap_{span}" for span in EMA_SPANS}

# `known_at` is null on a segment's warm-up bars. `is_cut` flags a bar whose history is truncated by the chunk boundary.
_SNAPSHOT_ROW_SCHEMA = {
    "symbol": "string",
    "open_time": "timestamp",
    **dict.fromkeys(FEATURE_INPUTS, "double"),
    "known_at": "timestamp",
    "scene": "bigint",
    "is_cut": "boolean",
    **dict.fromkeys(_EMA_GAP_COLUMNS.values(), "double"),
}


def compute_point_in_time_features(feed: DataFrame) -> DataFrame:
    """Return each bar's `known_at` and its close and features as of that time, with a label from the full feed.

    Bars that never received a closed version, or lack a feature in their snapshot, are dropped. Bars that were
    later retracted have no label.
    """
    input_exprs = ", ".join(
        alias_expressions({name: finite_or_null(name) for name in FEATURE_INPUTS})
    )
    bars = Series.of(feed).transform(
        summarise,
        _BAR_KEY,
        versions=f"collect_set(struct(received_at, candle_id, {input_exprs}))",
        known_at="min(IF(received_at > close_time, received_at, NULL))",
    )
    segment_keys = ["symbol", "scene"]
    segments = Series.of_short(
        union(_iter_snapshots(bars))
        .where("NOT is_cut")
        .repartition(bars.tasks, *segment_keys),
        segment_keys,
        bars.tasks,
    )
    features_df = (
        compute_features(segments, _EMA_GAP_COLUMNS)
        .where("known_at IS NOT NULL")
        .rows(*_BAR_KEY, "known_at", "close", *FEATURES)
    )
    labels_df = with_formulas(
        build_bar_series(feed, ["close"]), indicators.next_bar
    ).rows(*_BAR_KEY, "target_up", "label_known")
    return features_df.join(labels_df, _BAR_KEY, "left").fillna(False, ["label_known"])


def _iter_snapshots(bars: Series) -> Iterator[DataFrame]:
    """Yield snapshot segments, retrying with a longer lookback for bars left short of history by late arrivals."""
    schema = arrow_schema(_SNAPSHOT_ROW_SCHEMA)

    def replay_chunk(chunk: pa.Table) -> pa.Table:
        return _replay_bar_versions(chunk).cast(schema)

    def apply_replay(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*partition_cols).applyInArrow(
            replay_chunk, to_ddl(_SNAPSHOT_ROW_SCHEMA)
        )

    yield from bars.whole_only().map_pieces(apply_replay).whole
    pending = bars.split_only()
    lookback_rows = 2 * FEATURE_LOOKBACK
    while pending.split is not None:
        segments = runtime.checkpoint_with_metrics(
            pending.map_pieces(apply_replay, before=lookback_rows).split,
            n_cut="count_if(is_cut)",
        )
        yield segments.rows
        if not segments.figures["n_cut"]:
            break
        truncated_df = segments.rows.where("is_cut").select(*_BAR_KEY, "known_at")
        with_horizon = pending.select("versions").join(
            summarise(truncated_df, ["symbol"], horizon="max(known_at)"), "inner"
        )
        received_bars = with_horizon.where(
            "array_min(versions.received_at) <= horizon"
        ).select("versions")
        pending = received_bars.transform(
            lambda df, truncated_df=truncated_df: df.join(
                truncated_df, _BAR_KEY, "left"
            )
        )
        lookback_rows = 4 * lookback_rows


def _replay_bar_versions(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("open_time")
    version_to_bar = pc.list_parent_indices(bars["versions"]).to_numpy()
    versions = pa.Table.from_struct_array(bars["versions"].combine_chunks().flatten())
    closes = versions["close"].to_numpy()
    first_position = bars[POSITION_COL][0].as_py()
    decay_weights = np.array([ema_decay(span) for span in _EMA_GAP_COLUMNS])[
        :, None
    ] ** np.arange(FEATURE_LOOKBACK - 1, 0, -1)

    output_versions = []
    segment_starts = []
    target_positions = []
    ema_gaps = []
    truncated_flags = []
    for history in _iter_point_in_time_histories(bars, versions, version_to_bar):
        is_truncated = first_position > 0 and len(history) < FEATURE_LOOKBACK
        recent_versions = history[-1 if is_truncated else -WARM_UP_BARS - 1 :].tolist()
        if len(recent_versions) <= WARM_UP_BARS and not is_truncated:
            continue
        if (
            is_truncated
            or not truncated_flags
            or truncated_flags[-1]
            or output_versions[-WARM_UP_BARS:] != recent_versions[:-1]
        ):
            segment_starts.append(
                (
                    len(output_versions),
                    first_position + version_to_bar[recent_versions[-1]],
                )
            )
            output_versions += recent_versions[:-1]
        target_positions.append(len(output_versions))
        output_versions.append(recent_versions[-1])
        ema_gaps.append(
            decay_weights[:, FEATURE_LOOKBACK - len(history) :]
            @ np.diff(closes[history])
        )
        truncated_flags.append(is_truncated)

    output_versions, (start_offsets, segment_ids) = (
        np.array(output_versions, int),
        np.array(segment_starts, int).reshape(-1, 2).T,
    )
    output_to_target = pc.index_in(
        np.arange(len(output_versions)), pa.array(target_positions, pa.int64())
    )
    columns = [
        *bars.select(_BAR_KEY).take(version_to_bar[output_versions]).columns,
        *versions.select(FEATURE_INPUTS).take(output_versions).columns,
        bars["known_at"]
        .take(version_to_bar[output_versions[target_positions]])
        .take(output_to_target),
        np.repeat(segment_ids, np.diff(start_offsets, append=len(output_versions))),
        pa.array(truncated_flags, pa.bool_()).take(output_to_target).fill_null(False),
        *(
            pa.array(column).take(output_to_target)
            for column in np.reshape(ema_gaps, (-1, len(_EMA_GAP_COLUMNS))).T
        ),
    ]
    return pa.table(columns, list(_SNAPSHOT_ROW_SCHEMA))


def _iter_point_in_time_histories(
    bars: pa.Table, versions: pa.Table, version_to_bar: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the version indices of each owned bar and its preceding priced bars, as of that bar's `known_at`."""
    received_at = versions["received_at"].to_numpy()
    candle_ids = versions["candle_id"].to_numpy()
    known_at = bars["known_at"].to_numpy()
    has_prices = ~np.isnan([versions[name].to_numpy() for name in PRICE_COLUMNS]).any(
        axis=0
    )
    target_indices = np.flatnonzero(bars[OWNED_COL].to_numpy() & ~np.isnat(known_at))
    pending_versions = np.argsort(received_at)[::-1].tolist()
    latest_versions = np.full(len(bars), -1)
    is_present = np.zeros(len(bars), bool)
    for target_idx in target_indices[
        np.argsort(known_at[target_indices], kind="stable")
    ]:
        while (
            pending_versions
            and received_at[pending_versions[-1]] <= known_at[target_idx]
        ):
            bar_idx = version_to_bar[version_idx := pending_versions.pop()]
            if (
                latest_versions[bar_idx] < 0
                or candle_ids[version_idx] > candle_ids[latest_versions[bar_idx]]
            ):
                latest_versions[bar_idx], is_present[bar_idx] = (
                    version_idx,
                    has_prices[version_idx],
                )
        if is_present[target_idx]:
            recent_slice = slice(
                max(target_idx - 2 * FEATURE_LOOKBACK, 0), target_idx + 1
            )
            search_slice = (
                recent_slice
                if np.count_nonzero(is_present[recent_slice]) >= FEATURE_LOOKBACK
                else slice(target_idx + 1)
            )
            yield latest_versions[search_slice][is_present[search_slice]][
                -FEATURE_LOOKBACK:
            ]
