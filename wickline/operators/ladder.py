"""Select the lookback period and bar interval for each symbol.

Fine-grained history covers only a short period; longer history is only available at coarser intervals. Tiers
are tried in order of increasing lookback. The first that gives a symbol its `min_required` candles is selected,
falling back to the one that gives the most.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wickline import runtime
from wickline.functions import clock
from wickline.functions.columns import (
    extend,
    deduplicate_by_rank,
    alias_expressions,
    summarise,
)
from wickline.functions.numeric import floor_div, is_finite
from wickline.operators.candles import OHLCV, resample
from wickline.operators.series import Series
from wickline.operators.ticks import build_tick_series
from wickline.sources.files import chart_payload_files
from wickline.sources.payloads import (
    PARSED_ARRAY_COLUMNS,
    PRICED_TIMES,
    parse_payloads,
    tick_array_sql,
    explode_ticks,
)
from wickline.sources.settings import (
    DEFAULT_MIN_REQUIRED,
    DEFAULT_MINUTES,
    MIN_CANDLES,
    SettingsOverrides,
    default_unlisted,
    create_empty_settings,
    read_settings,
    with_settings,
)
from wickline.sources.tables import CHART_PAYLOADS


class LookbackTier(NamedTuple):
    """A lookback period and its bar interval. If `minutes` is None, the symbol's configured interval is used."""

    days: int
    minutes: int | None = None


# Tiers in fallback order, each at the granularity the history service returns for that lookback.
LOOKBACK_TIERS = (
    LookbackTier(2),
    LookbackTier(7, 60),
    LookbackTier(30, 60),
    LookbackTier(90, 60),
    LookbackTier(180, 1440),
)

RUN_KEY = ("symbol", "run_at")

# A response's buckets are aligned to UTC midnight on the day of its earliest tick.
_BUCKET_ORIGIN = clock.utc_day_start("timestamp_millis(array_min(price_times))")


def _attempt_priority_sql(n_candles: str, attempt: int | str) -> str:
    """Return a sort key, higher being better: the candle count capped at `min_required`, then the earlier attempt."""
    return f"struct(least(coalesce({n_candles}, -1), min_required) AS merit, -{attempt} AS earliness)"


def _explode_tiers_sql(
    tiers: Sequence[LookbackTier], requested_minutes: int | str, extra_fields: str = ""
) -> str:
    """Return SQL that generates one row per tier, replacing `{days}` in `extra_fields` with the tier's lookback."""
    tier_structs = (
        f"""struct({attempt} AS attempt, {tier.days} AS lookback_days,
            {tier.minutes or requested_minutes} AS candle_minutes{extra_fields.format(days=tier.days)})"""
        for attempt, tier in enumerate(tiers, 1)
    )
    return f"inline(array({', '.join(tier_structs)}))"


def group_payloads_by_run(
    payloads: DataFrame,
    target_runs: DataFrame,
    settings: DataFrame,
    tiers: Sequence[LookbackTier] = LOOKBACK_TIERS,
) -> DataFrame:
    """Return one row per run in `target_runs`, with its symbol's settings and latest response for each lookback.

    Response bodies of other runs are not shuffled, and files older than the earliest target run are skipped.
    """
    runs = runtime.checkpoint_with_metrics(
        with_settings(target_runs, settings),
        earliest="coalesce(unix_micros(min(run_at)), 0)",
    )
    recent_payloads = payloads.where(
        f"run_at >= timestamp_micros({runs.figures['earliest']})"
    )
    joined = runtime.size_aware_join(
        recent_payloads, runs, RUN_KEY, "inner", ["payload_id"]
    )
    return _pivot_latest_responses(
        joined, [name for name in settings.columns if name not in RUN_KEY], tiers
    )


def _pivot_latest_responses(
    payloads: DataFrame,
    carry: Sequence[str] = (),
    tiers: Sequence[LookbackTier] = LOOKBACK_TIERS,
) -> DataFrame:
    latest_response = "max_by(struct(payload_id, http_status, body), payload_id)"
    return summarise(
        payloads,
        RUN_KEY,
        **{name: f"max({name})" for name in carry},
        **{
            f"_days_{tier.days}": f"{latest_response} FILTER (WHERE lookback_days = {tier.days})"
            for tier in tiers
        },
    )


def read_latest_runs(
    spark: SparkSession,
    data_dir: str,
    overrides: SettingsOverrides = SettingsOverrides(),
    loose_files: bool = False,
) -> DataFrame:
    """Read each symbol's latest run from the responses in `data_dir`, with its settings.

    With `loose_files`, the directory holds saved JSON responses and no watchlist. They are treated as a single run,
    so no extra scan is needed to find the latest.
    """
    override_columns = overrides.columns(spark)
    if loose_files:
        runs = with_settings(
            _pivot_latest_responses(chart_payload_files(spark, data_dir)),
            create_empty_settings(spark),
        )
    else:
        payloads = CHART_PAYLOADS.read(spark, data_dir)
        settings = read_settings(spark, data_dir)
        runs = group_payloads_by_run(
            payloads, summarise(payloads, ["symbol"], run_at="max(run_at)"), settings
        )
    return extend(runs, **override_columns)


def evaluate_tiers(
    runs: DataFrame, tiers: Sequence[LookbackTier] = LOOKBACK_TIERS
) -> DataFrame:
    """Return one row per run and tier with parsed arrays, sorted candle `starts` and `n_candles` (null on failure)."""
    attempts = runs.selectExpr(
        *(name for name in runs.columns if not name.startswith("_days_")),
        _explode_tiers_sql(tiers, "requested_minutes", ", _days_{days} AS response"),
    ).selectExpr(
        "* EXCEPT (response)",
        "response.payload_id",
        "response.http_status",
        "response.body",
    )
    parsed = parse_payloads(attempts)
    bucket_start = clock.bucket_start(
        "timestamp_millis(ms)", "candle_minutes", "origin"
    )
    distinct_starts = (
        f"sort_array(array_distinct(transform({PRICED_TIMES}, ms -> {bucket_start})))"
    )
    # Bind the origin through a single-element array to avoid recomputing it for every tick.
    starts = f"transform(array({_BUCKET_ORIGIN}), origin -> {distinct_starts})[0]"
    passthrough_columns = [
        *attempts.drop("http_status", "body").columns,
        *PARSED_ARRAY_COLUMNS,
    ]
    bucketed = parsed.selectExpr(
        *passthrough_columns, f"IF(candle_minutes IS NULL, NULL, {starts}) AS starts"
    )
    return bucketed.selectExpr("*", "bigint(array_size(starts)) AS n_candles")


def choose_history(attempts: DataFrame, with_ticks: bool = False) -> DataFrame:
    """Return each run's status, best attempt and retained time range, optionally with `ticks` and `origin`.

    `interval_minutes` is the time between the two oldest retained candles, so a gap there inflates it.
    """
    best_attempts = extend(
        deduplicate_by_rank(
            attempts if with_ticks else attempts.drop(*PARSED_ARRAY_COLUMNS),
            RUN_KEY,
            _attempt_priority_sql("n_candles", "attempt"),
        ),
        status=f"""CASE
            WHEN NOT is_valid THEN 'bad_interval'
            WHEN n_candles IS NULL THEN 'no_data'
            WHEN n_candles < {MIN_CANDLES} THEN 'too_short'
            ELSE 'ok' END""",
        kept="slice(starts, int(greatest(n_candles - total_candles, 0)) + 1, size(starts))",
    )
    attempt_columns = ("attempt", "payload_id", "candle_minutes", "n_candles")
    first_interval = clock.elapsed("get(kept, 0)", "get(kept, 1)", clock.MINUTE)
    history_exprs = {
        "n_kept": "bigint(size(kept))",
        "first_open_time": "get(kept, 0)",
        "last_open_time": "try_element_at(kept, -1)",
        "interval_minutes": f"coalesce({first_interval}, requested_minutes)",
    }
    if with_ticks:
        history_exprs |= {"ticks": tick_array_sql(), "origin": _BUCKET_ORIGIN}
    return best_attempts.selectExpr(
        *RUN_KEY,
        "status",
        *alias_expressions(
            {
                name: f"IF(status IN ('ok', 'too_short'), {name}, NULL)"
                for name in attempt_columns
            }
        ),
        *alias_expressions(
            {
                name: f"IF(status = 'ok', {sql}, NULL)"
                for name, sql in history_exprs.items()
            }
        ),
    )


class RunHistories(NamedTuple):
    """The `choose_history` result for each run, and the retained candles of the accepted runs."""

    choices: DataFrame
    candles: Series


def build_run_histories(
    runs: DataFrame, tiers: Sequence[LookbackTier] = LOOKBACK_TIERS
) -> RunHistories:
    """Select a lookback tier for each run, then resample only that tier's response."""
    selected = choose_history(evaluate_tiers(runs, tiers), with_ticks=True)
    choices = runtime.checkpoint_with_metrics(
        selected, candles="coalesce(sum(n_candles), 0)"
    )
    num_partitions = runtime.get_task_count(
        runs.sparkSession, choices.figures["candles"]
    )
    accepted = choices.rows.where("status = 'ok'").repartition(num_partitions, *RUN_KEY)
    keys = [*RUN_KEY, "candle_minutes", "first_open_time"]
    candles = resample(
        explode_ticks(accepted, *keys, "origin", ticks="ticks"),
        "candle_minutes",
        keys,
        "origin",
    )
    retained_candles = candles.where("open_time >= first_open_time").drop(
        "first_open_time"
    )
    series = Series.of_short(
        retained_candles, RUN_KEY, num_partitions, choices.figures["candles"]
    )
    return RunHistories(choices.rows.drop("ticks", "origin"), series)


def _filter_to_max_lookback(
    feed: DataFrame, as_of: datetime, tiers: Sequence[LookbackTier]
) -> DataFrame:
    """Filter to the longest lookback, using literal bounds to allow predicate pushdown."""
    start_time = as_of - timedelta(days=max(tier.days for tier in tiers))
    return feed.where(
        f"ts >= {clock.timestamp_literal(start_time)} AND ts < {clock.timestamp_literal(as_of)}"
    )


def _explode_ticks_by_tier(ticks: DataFrame, as_of: datetime, rungs: str) -> DataFrame:
    age = clock.micros_between("ts", clock.timestamp_literal(as_of))
    return ticks.selectExpr("*", rungs).where(f"{age} <= lookback_days * {clock.DAY}")


def build_tick_histories(
    feed: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    tiers: Sequence[LookbackTier] = LOOKBACK_TIERS,
) -> Series:
    """Select a lookback tier per symbol from stored ticks and return each accepted symbol's latest candles."""
    ticks = build_tick_series(_filter_to_max_lookback(feed, as_of, tiers)).select(
        "price", "volume"
    )
    configured = ticks.join(settings).transform(default_unlisted).where("is_valid")
    with_first_ts = configured.with_totals(
        **{
            f"_first_{tier.days}": f"min(IF(ts >= {clock.timestamp_literal(as_of - timedelta(days=tier.days))}, ts, NULL))"
            for tier in tiers
        }
    )
    tier_ticks = with_first_ts.transform(
        _explode_ticks_by_tier,
        as_of,
        _explode_tiers_sql(tiers, "requested_minutes", ", _first_{days} AS first_ts"),
    )
    keys = ["symbol", "total_candles", "min_required", "attempt", "candle_minutes"]
    candles = tier_ticks.transform(
        resample, "candle_minutes", keys, clock.utc_day_start("first_ts")
    )
    attempts = range(1, len(tiers) + 1)
    with_counts = (
        candles.arranged(order=["open_time"])
        .recounted()
        .with_totals(
            **{
                f"_count_{attempt}": f"count(IF(attempt = {attempt}, 1, NULL))"
                for attempt in attempts
            }
        )
    )
    max_priority = f"array_max(array({', '.join(_attempt_priority_sql(f'_count_{attempt}', attempt) for attempt in attempts)}))"
    selected = with_counts.where(f"attempt = -{max_priority}.earliness").select(
        *keys, *OHLCV
    )
    return selected.newest("total_candles", "bar_index", "n_candles").where(
        f"n_candles >= {MIN_CANDLES}"
    )


def count_candles(
    feed: DataFrame, as_of: datetime, tiers: Sequence[LookbackTier] = LOOKBACK_TIERS
) -> DataFrame:
    """Count the candles each tier would produce per symbol, without cleaning or shuffling the ticks.

    A lookback has only a few thousand buckets, so they fit in a bitmap. Tasks aggregate their ticks into 64-bit
    words, and the set bits are counted. This is exact and smaller than a cardinality sketch.
    """
    valid_ticks = (
        _filter_to_max_lookback(feed, as_of, tiers)
        .where(is_finite("price"))
        .select("symbol", "ts")
    )
    bucket = floor_div("unix_micros(ts)", f"candle_minutes * {clock.MINUTE}L")
    bucketed = extend(
        _explode_ticks_by_tier(
            valid_ticks, as_of, _explode_tiers_sql(tiers, DEFAULT_MINUTES)
        ),
        word=f"shiftright({bucket}, 6)",
    )
    keys = ["symbol", "lookback_days", "candle_minutes"]
    bitmaps = summarise(
        bucketed,
        [*keys, "word"],
        ticks="count(*)",
        bits=f"bit_or(shiftleft(1L, int({bucket} & 63)))",
    )
    return summarise(
        bitmaps,
        keys,
        n_rows="sum(ticks)",
        estimated_candles="sum(bit_count(bits))",
        likely_enough=f"sum(bit_count(bits)) >= {DEFAULT_MIN_REQUIRED}",
    )
