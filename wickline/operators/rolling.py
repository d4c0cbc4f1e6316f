"""Window terms used to build indicators: lags, rolling statistics and exponential moving averages (EMAs).

An indicator is a function that requests terms from a `WindowTerms` object and returns named SQL formulas.
Spark would re-evaluate a window expression for every reference, so each term becomes one column shared by all
formulas. `WindowTerms` also tracks their lookback and lookahead, which allows a long series to be split into chunks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, quote_identifiers
from wickline.operators.series import (
    PRECEDING_FRAME,
    OWNED_COL,
    POSITION_COL,
    Series,
    over,
)

# A weight this small is lost to double-precision rounding, even on a value 10^16 times as large as the others.
_NEGLIGIBLE_WEIGHT = 1e-32


class WindowTerms:
    """Collects and deduplicates window terms. Each term method returns a SQL expression that references its term.

    `known_gaps` maps EMA spans to columns that hold a precomputed `ema_gap`.
    """

    position = POSITION_COL

    def __init__(self, known_gaps: Mapping[int, str] | None = None) -> None:
        self._known_gaps = known_gaps or {}
        self._lags: dict[tuple[str, int], str] = {}
        self._frames: dict[tuple[str, int], str] = {}
        self._statistics: dict[str, str] = {}
        self._gaps: dict[tuple[str, int], str] = {}
        self._smoothed: dict[tuple[str, int], str] = {}

    def lag(self, column: str, bars: int = 1) -> str:
        """Return the column's value `bars` rows earlier. The offset is in rows, not time."""
        return (
            _get_or_create_alias(self._lags, (column, bars), "_lag") if bars else column
        )

    def lead(self, column: str, bars: int = 1) -> str:
        """Return the column's value `bars` rows later."""
        return self.lag(column, -bars)

    def mean(self, expr: str, bars: int) -> str:
        """Return the rolling mean of a column, or of a SQL expression over columns and lags.

        The result is null unless the window holds `bars` non-null values. A mean within rounding error of the
        current row's value is replaced by that value, so a constant series stays exactly constant.
        """
        mean = f"{self._frame(f'sum({expr})', bars)} / {bars}"
        is_flat = f"abs({mean} - ({expr})) < {bars * sys.float_info.epsilon / 2!r}D * abs({expr})"
        return self._when_full(f"IF({is_flat}, {expr}, {mean})", expr, bars)

    def deviation(self, expr: str, bars: int) -> str:
        """Return the rolling sample standard deviation, or null for an incomplete or single-row window."""
        return self._when_full(
            f"nanvl({self._frame(f'stddev_samp({expr})', bars)}, NULL)", expr, bars
        )

    def total(self, expr: str, bars: int) -> str:
        """Return the rolling sum, or null unless the window holds `bars` non-null values."""
        return self._when_full(self._frame(f"sum({expr})", bars), expr, bars)

    def ema_gap(self, span: int) -> str:
        """Return the close minus its EMA, which is seeded with the first close.

        The gap is an exponentially decayed sum of price changes. Computing it instead of the EMA keeps the
        result at exactly 0 for a constant series, at any price level.
        """
        if span in self._known_gaps:
            return self._known_gaps[span]
        price_change = f"coalesce(close - {self.lag('close')}, 0D)"
        return (
            _get_or_create_alias(self._gaps, (price_change, span), "_ema_gap")
            if ema_decay(span)
            else "0D"
        )

    def ema_of_gaps(self, gap_expr: str, span: int) -> str:
        """Return the EMA of a sum or difference of `ema_gap` terms. This requires a second pass."""
        decay = ema_decay(span)
        return (
            _get_or_create_alias(
                self._smoothed, (f"{1 / decay - 1!r}D * {gap_expr}", span), "_ema_again"
            )
            if decay
            else gap_expr
        )

    @property
    def spans(self) -> list[int]:
        """The spans of the registered EMAs of the close."""
        return sorted(span for _, span in self._gaps)

    @property
    def before(self) -> int:
        """The maximum lookback of the terms, in rows."""
        max_lag, max_frame = (
            max([0, *(bars for _, bars in terms)])
            for terms in (self._lags, self._frames)
        )
        ema_lookback = sum(
            max([0, *(_block_rows(span) for _, span in terms)])
            for terms in (self._gaps, self._smoothed)
        )
        return max_lag + max(max_frame - 1, ema_lookback)

    @property
    def after(self) -> int:
        """The maximum lookahead of the terms, in rows."""
        return max([0, *(-bars for _, bars in self._lags)])

    def evaluate(
        self,
        df: DataFrame,
        formulas: dict[str, str],
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> DataFrame:
        """Add a column for each formula, computing its terms within each window partition.

        Each formula is projected right after the last terms it depends on. Putting them all in one projection
        would generate a method too large for the JVM to compile.
        """
        ema_formulas = _select_dependent_formulas(
            formulas, [*self._gaps.values(), *self._smoothed.values()]
        )
        rolling_formulas = _select_dependent_formulas(
            _exclude_formulas(formulas, ema_formulas), list(self._statistics.values())
        )
        projections = [
            {
                name: f"lag({column}, {bars}) {over(partition_cols, order_cols)}"
                for (column, bars), name in self._lags.items()
            },
            _exclude_formulas(formulas, rolling_formulas | ema_formulas),
            {
                name: f"{aggregate} {over(partition_cols, order_cols, f'ROWS {bars - 1} PRECEDING')}"
                for (aggregate, bars), name in self._frames.items()
            },
            {name: sql for sql, name in self._statistics.items()},
            rolling_formulas,
            *_build_decayed_sum_steps(self._gaps, partition_cols, order_cols),
            *_build_decayed_sum_steps(self._smoothed, partition_cols, order_cols),
            ema_formulas,
        ]
        for projection in filter(None, projections):
            df = df.selectExpr("*", *alias_expressions(projection))
        return df

    def _frame(self, aggregate: str, bars: int) -> str:
        if bars < 1:
            raise ValueError(f"A rolling period must be at least 1, not {bars}.")
        return _get_or_create_alias(self._frames, (aggregate, bars), "_frame")

    def _when_full(self, statistic: str, expr: str, bars: int) -> str:
        # `close` is never null, so for that column the row position alone shows whether the window is full.
        never_null = expr == "close"
        is_full = (
            f"{POSITION_COL} >= {bars - 1}"
            if never_null
            else f"{self._frame(f'count({expr})', bars)} = {bars}"
        )
        return _get_or_create_alias(
            self._statistics, f"IF({is_full}, {statistic}, NULL)", "_rolling"
        )


def _select_dependent_formulas(
    formulas: dict[str, str], term_aliases: Sequence[str]
) -> dict[str, str]:
    return {
        name: sql
        for name, sql in formulas.items()
        if any(alias in sql for alias in term_aliases)
    }


def _exclude_formulas(
    formulas: dict[str, str], excluded: dict[str, str]
) -> dict[str, str]:
    return {name: sql for name, sql in formulas.items() if name not in excluded}


def _build_decayed_sum_steps(
    terms: dict[tuple[str, int], str],
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
) -> list[dict]:
    """Build the projections that compute `sum = decay * (previous sum + addend)` for each addend and span.

    Dividing each addend by the cumulative decay turns the recurrence into a running sum. That scaling would
    overflow on a long series, so it resets for each block of rows, and each block carries over the final
    value of the previous block. The weight of anything older is below `_NEGLIGIBLE_WEIGHT`.
    """
    decay_exprs = {}
    total_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    block_cols = {}
    for (addend, span), name in terms.items():
        block_size = _block_rows(span)
        decay = f"{ema_decay(span)!r}D"
        block_col = block_cols.setdefault(block_size, f"{name}_block")
        offset = f"{POSITION_COL} % {block_size}"
        decay_col = f"{name}_decay"
        total_col = f"{name}_total"
        carry_col = f"{name}_carry"
        block_end_value = (
            f"IF({offset} = {block_size - 1}, {decay_col} * {total_col}, NULL)"
        )
        decay_exprs |= {
            block_col: f"{POSITION_COL} div {block_size}",
            decay_col: f"pow({decay}, {offset} + 1)",
        }
        total_exprs[total_col] = (
            f"sum({addend} * {decay} / {decay_col}) {over([*partition_cols, block_col], order_cols, 'ROWS UNBOUNDED PRECEDING')}"
        )
        # Block IDs follow the row order, so including them in the ordering reuses the sort from the running sums.
        carry_exprs[carry_col] = (
            f"last({block_end_value}, true) {over(partition_cols, [block_col, *order_cols], PRECEDING_FRAME)}"
        )
        result_exprs[name] = f"{decay_col} * ({total_col} + coalesce({carry_col}, 0D))"
    return [decay_exprs, total_exprs, carry_exprs, result_exprs]


def _get_or_create_alias(aliases: dict, term: object, prefix: str) -> str:
    return aliases.setdefault(term, f"{prefix}_{len(aliases)}")


def ema_decay(span: int) -> float:
    """Return the EMA decay factor (1 - alpha), the weight given to the previous value at each bar."""
    if span < 1:
        raise ValueError(f"A span must be at least 1, not {span}.")
    return (span - 1) / (span + 1)


def _block_rows(span: int) -> int:
    """Return the rows until a weight is negligible, rounded up to a power of four so similar spans share a sort."""
    return 4 ** math.ceil(math.log(math.log(_NEGLIGIBLE_WEIGHT, ema_decay(span)), 4))


Formulas = Callable[[WindowTerms], dict[str, str]]


def collect_window_terms(
    *builders: Formulas, known_gaps: Mapping[int, str] | None = None
) -> tuple[WindowTerms, dict[str, str]]:
    """Call the formula builders and return the window terms they need, along with their formulas."""
    terms = WindowTerms(known_gaps)
    return terms, {
        name: sql for builder in builders for name, sql in builder(terms).items()
    }


def with_formulas(
    series: Series, *builders: Formulas, known_gaps: Mapping[int, str] | None = None
) -> Series:
    """Add the columns defined by the formula builders, in one pass over each series."""
    terms, formulas = collect_window_terms(*builders, known_gaps=known_gaps)

    def evaluate_formulas(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        passthrough_cols = [
            name for name in df.columns if name not in (POSITION_COL, OWNED_COL)
        ]
        return (
            terms.evaluate(df, formulas, partition_cols, series.order)
            .where(OWNED_COL)
            .selectExpr(*quote_identifiers([*passthrough_cols, *formulas]))
        )

    return series.map_pieces(evaluate_formulas, terms.before, terms.after)


def get_lookback_rows(*builders: Formulas) -> int:
    """Return the number of trailing rows needed to evaluate the formulas on a series' last row, including that row."""
    return collect_window_terms(*builders)[0].before + 1


def evaluate_at_latest_bar(series: Series, *builders: Formulas) -> DataFrame:
    """Return the last row of each series with `n_bars` and the formulas, evaluated over only their lookback rows."""
    lookback_rows = get_lookback_rows(*builders)
    tail = with_formulas(series.newest(lookback_rows, "_index", "n_bars"), *builders)
    return (
        tail.where(f"_index = least(n_bars, {lookback_rows}) - 1").rows().drop("_index")
    )
