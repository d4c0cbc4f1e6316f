"""Skew-aware ordered operations on many series, a few of which may be far too large for one task.

`Series.of` counts the rows per key, reading only the key column, and classifies each series as whole or split.

* A series that one task can process without becoming a straggler stays **whole**. Its rows are shuffled
  by key once; all later aggregations, windows and model fits run without another shuffle.
* A larger series is **split**. Aggregations partially aggregate its rows before the shuffle. For ordered operations
  it is range-partitioned, so chunks are balanced even when rows cluster in time, and only one summary row
  per chunk (a count or a maximum) is ever sent to a single task. For window functions, each chunk is padded
  with copies of the neighbouring rows that the window needs.

Both paths give the same results, so code built on `Series` never needs to distinguish them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, desc, expr

from wickline import runtime
from wickline.functions.columns import extend, alias_expressions, summarise

POSITION_COL = "_position"
OWNED_COL = "_owned"
_LENGTH_COL = "_length"
_CHUNK_COL = "_piece"
_TASK_COL = "_task"

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# With more skewed keys than this, all series are split instead of listing the keys in an IN filter.
_MAX_LISTED = 4096

# Large enough that the overlap rows copied into a chunk add only a few percent.
_CHUNK_ROWS = 16_384

# Splitting costs two extra shuffles, so it only pays off for a series above this multiple of the mean rows per task.
_MAX_SKEW_FACTOR = 2


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL OVER clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _get_layout_columns(rows: DataFrame) -> list[str]:
    """Return whichever of the chunk and task ID columns are still present in `rows`."""
    return [name for name in (_CHUNK_COL, _TASK_COL) if name in rows.columns]


def _count_series_rows(rows: DataFrame, keys: Sequence[str]) -> tuple[int, list[Row]]:
    """Return the total row count and the keys and `n_rows` of the largest series, in one pass."""
    observation = Observation()
    counts_df = summarise(rows, keys, n_rows="count(*)").observe(
        observation, expr("sum(n_rows) AS n_rows")
    )
    largest_series = counts_df.orderBy(desc("n_rows")).take(_MAX_LISTED + 1)
    # Spark may prune an empty plan together with its observation.
    return observation.get["n_rows"] if largest_series else 0, largest_series


@dataclass(frozen=True)
class Series:
    """Rows grouped into one ordered series per value of `keys`, which must be non-null.

    `order` must be unique within a series by the time an ordered operation runs. `split_names` holds the first key's
    values for the split series, if there are few enough to list. `size` is the approximate row count across all
    series, or 0 if they were never counted.
    """

    whole: tuple[DataFrame, ...]
    split: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    tasks: int
    split_names: frozenset[str] | None = None
    size: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str] = ("open_time",),
        keys: Sequence[str] = ("symbol",),
        limit: runtime.Limit | None = None,
    ) -> Series:
        """Classify each series in `rows` as whole or split. `rows` should be cheap to recompute.

        A series is split if it would cause a straggler task or exceeds `SERIES_ROWS`. A `limit` overrides both rules.
        """
        spark = rows.sparkSession
        total_rows, largest_series = _count_series_rows(rows, keys)
        num_tasks = runtime.get_task_count(spark, total_rows)
        skew_threshold = max(
            _MAX_SKEW_FACTOR * total_rows // num_tasks, 2 * _CHUNK_ROWS
        )
        split_threshold = (
            limit.get(spark)
            if limit
            else min(skew_threshold, runtime.SERIES_ROWS.get(spark))
        )
        skewed_series = [row for row in largest_series if row.n_rows > split_threshold]
        if len(skewed_series) > _MAX_LISTED:
            return cls((), rows, keys, order, num_tasks, size=total_rows)
        if not skewed_series:
            return cls(
                (rows.repartition(num_tasks, *keys),),
                None,
                keys,
                order,
                num_tasks,
                size=total_rows,
            )
        skewed_keys = frozenset(row[keys[0]] for row in skewed_series)
        is_skewed = col(keys[0]).isin(sorted(skewed_keys))
        whole = (
            (rows.where(~is_skewed).repartition(num_tasks, *keys),)
            if total_rows > sum(row.n_rows for row in skewed_series)
            else ()
        )
        return cls(
            whole,
            rows.where(is_skewed),
            keys,
            order,
            num_tasks,
            skewed_keys,
            total_rows,
        )

    @classmethod
    def of_short(
        cls, rows: DataFrame, keys: Sequence[str], num_tasks: int, size: int = 0
    ) -> Series:
        """Wrap bar series that need no skew check because each was exploded from a single row."""
        return cls((rows,), None, keys, ("open_time",), num_tasks, size=size)

    @property
    def parts(self) -> list[DataFrame]:
        return [*self.whole, *([] if self.split is None else [self.split])]

    @property
    def spark(self) -> SparkSession:
        return self.parts[0].sparkSession

    def rows(self, *columns: str) -> DataFrame:
        """Return all series as one DataFrame, selecting the given columns or expressions (default: all columns)."""
        return union(
            df.selectExpr(*columns) if columns else df.drop(_CHUNK_COL, _TASK_COL)
            for df in self.parts
        )

    def sorted_rows(self, *columns: str) -> DataFrame:
        """Like `rows`, but partitioned and sorted so that output files hold each series in order."""
        partitioned = self._with_split(
            lambda rows: rows.repartitionByRange(self.tasks, *self.keys, *self.order)
        )
        return partitioned.transform(
            lambda rows: rows.sortWithinPartitions(*self.keys, *self.order)
        ).rows(*columns)

    def transform(self, step: Callable[..., DataFrame], *args, **kwargs) -> Series:
        """Apply a transformation that is safe for a series of any length: a projection, filter or aggregation."""
        whole = tuple(step(df, *args, **kwargs) for df in self.whole)
        return replace(
            self._with_split(lambda rows: step(rows, *args, **kwargs)), whole=whole
        )

    def where(self, condition: str) -> Series:
        return self.transform(lambda rows: rows.where(condition))

    def extend(self, **expressions: str) -> Series:
        return self.transform(extend, **expressions)

    def select(self, *columns: str) -> Series:
        """Select `keys`, `order` and `columns`. Split series are checkpointed between steps, so prune columns early."""
        selected_cols = list(dict.fromkeys([*self.keys, *self.order, *columns]))
        return self.transform(
            lambda rows: rows.selectExpr(*selected_cols, *_get_layout_columns(rows))
        )

    def summarise(self, **aggregates: str) -> DataFrame:
        """Aggregate each series into one row."""
        return self.transform(summarise, self.keys, **aggregates).rows()

    def arranged(
        self, keys: Sequence[str] | None = None, order: Sequence[str] | None = None
    ) -> Series:
        """Change the key or order columns. New keys must still include those the rows were counted by."""
        unchunked = self._with_split(lambda rows: rows.drop(_CHUNK_COL, _TASK_COL))
        return replace(unchunked, keys=keys or self.keys, order=order or self.order)

    def whole_only(self) -> Series:
        """Return only the series that fit in one task."""
        return replace(self, split=None)

    def split_only(self) -> Series:
        """Return only the series that are too large for one task."""
        return replace(self, whole=())

    def recounted(self, limit: runtime.Limit | None = None) -> Series:
        """Recount the split series and reclassify as whole those that are now small enough, or within `limit`.

        These are few and large, so they are range-partitioned to avoid hash collisions, and scheduled first.
        A `limit` below `SERIES_ROWS` may also split series that were whole.
        """
        if limit and limit.get(self.spark) < runtime.SERIES_ROWS.get(self.spark):
            return Series.of(
                runtime.checkpoint(self.rows()), self.order, self.keys, limit
            )
        if self.split is None:
            return self
        reclassified = Series.of(
            runtime.checkpoint(self.split.drop(_CHUNK_COL, _TASK_COL)),
            self.order,
            self.keys,
            limit,
        )
        range_partitioned = tuple(
            df.repartitionByRange(reclassified.tasks, *self.keys)
            for df in reclassified.whole
        )
        return replace(
            self, whole=range_partitioned + self.whole, split=reclassified.split
        )

    def shorten_split(self, prefilter: Callable[[DataFrame], DataFrame]) -> Series:
        """Drop unneeded rows from only the split series, where the extra pass is worthwhile, then recount."""
        return self._with_split(prefilter).recounted()

    def checkpoint(self) -> Series:
        """Materialise the rows for reuse."""
        return self.transform(runtime.checkpoint)

    def regrouped(self) -> Series:
        """Repartition the whole series by key across all tasks, e.g. after a checkpoint or a change to finer keys."""
        return replace(
            self,
            whole=tuple(df.repartition(self.tasks, *self.keys) for df in self.whole),
        )

    def join(self, table: DataFrame, how: str = "left") -> Series:
        """Join a lookup table that has at most one row per series."""
        join_keys = [key for key in self.keys if key in table.columns]
        split_lookup_df = (
            table.where(col(join_keys[0]).isin(sorted(self.split_names)))
            if self.split_names
            else table
        )
        joined = self._with_split(
            lambda rows: runtime.size_aware_join(
                rows,
                runtime.checkpoint_with_metrics(split_lookup_df),
                join_keys,
                how,
                self.order,
            )
        )
        return replace(
            joined, whole=tuple(df.join(table, join_keys, how) for df in self.whole)
        )

    def with_totals(self, **aggregates: str) -> Series:
        """Add aggregates over the entire series to each of its rows."""

        def join_totals(rows: DataFrame) -> DataFrame:
            totals = runtime.checkpoint_with_metrics(
                summarise(rows, self.keys, **aggregates)
            )
            return runtime.size_aware_join(rows, totals, self.keys, "inner", self.order)

        window_exprs = {
            name: f"{sql} OVER (PARTITION BY {', '.join(self.keys)})"
            for name, sql in aggregates.items()
        }
        return self._with_split(join_totals)._extend_whole(window_exprs)

    def numbered(self, index_col: str, length_col: str) -> Series:
        """Add each row's zero-based index within its series, and the series' row count."""

        def add_row_index(rows: DataFrame) -> DataFrame:
            ranked_df = self._ranked_pieces(rows)
            chunk_stats_df = summarise(
                ranked_df,
                [*self.keys, _CHUNK_COL],
                _rows="count(*)",
                _first="min(_rank)",
            )
            offsets_df = chunk_stats_df.selectExpr(
                *self.keys,
                _CHUNK_COL,
                f"sum(_rows) {over(self.keys, [_CHUNK_COL])} - _rows - _first AS _offset",
                f"sum(_rows) {over(self.keys, [_CHUNK_COL], UNBOUNDED_FRAME)} AS {length_col}",
            )
            joined_df = self._join_pieces(ranked_df, offsets_df)
            return joined_df.selectExpr(
                "* EXCEPT (_rank, _offset)", f"_rank + _offset AS {index_col}"
            )

        return self._with_split(add_row_index)._extend_whole(
            {
                index_col: f"row_number() {over(self.keys, self.order)} - 1L",
                length_col: f"count(*) {over(self.keys, self.order, UNBOUNDED_FRAME)}",
            }
        )

    def newest(self, count: int | str, index_col: str, length_col: str) -> Series:
        """Keep the last `count` rows of each series, indexed by `index_col`. `length_col` is the original row count."""
        tail = self.numbered(index_col, length_col).where(
            f"{index_col} >= {length_col} - {count}"
        )
        return tail.extend(
            **{index_col: f"{index_col} - greatest({length_col} - {count}, 0)"}
        ).recounted()

    def with_earlier_max(self, **expressions: str) -> Series:
        """Add the maximum non-null value of each expression over all preceding rows of the series.

        With a struct whose first field is a timestamp, this acts as an as-of join within one table.
        """

        def add_running_max(rows: DataFrame) -> DataFrame:
            rows = self._ranked_pieces(rows).drop("_rank")
            chunk_max_df = summarise(
                rows,
                [*self.keys, _CHUNK_COL],
                **{name: f"max({sql})" for name, sql in expressions.items()},
            )
            prior_chunks_window = over(self.keys, [_CHUNK_COL], PRECEDING_FRAME)
            prior_max_df = extend(
                chunk_max_df,
                **{name: f"max({name}) {prior_chunks_window}" for name in expressions},
            )
            chunk_window = over(
                [*self.keys, _CHUNK_COL, _TASK_COL], self.order, PRECEDING_FRAME
            )
            joined_df = self._deal(self._join_pieces(rows, prior_max_df))
            return extend(
                joined_df,
                **{
                    name: f"greatest({name}, max({sql}) {chunk_window})"
                    for name, sql in expressions.items()
                },
            )

        preceding_window = over(self.keys, self.order, PRECEDING_FRAME)
        window_exprs = {
            name: f"max({sql}) {preceding_window}" for name, sql in expressions.items()
        }
        return self._with_split(add_running_max)._extend_whole(window_exprs)

    def map_pieces(
        self,
        step: Callable[[DataFrame, Sequence[str]], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Apply `step(rows, partition_cols)`, which may use windows or grouped functions over `partition_cols`.

        Each group is bounded in size. Every row has `OWNED_COL` set in exactly one group, which also contains its
        `before` preceding and `after` following rows. `POSITION_COL` is the row's index within the full series.
        """
        metadata_exprs = {
            POSITION_COL: f"row_number() {over(self.keys, self.order)} - 1L",
            OWNED_COL: "true",
        }
        whole = tuple(
            step(df.selectExpr("*", *alias_expressions(metadata_exprs)), self.keys)
            for df in self.whole
        )
        if self.split is None:
            return replace(self, whole=whole)
        chunk_size = self._piece_rows(before + after)
        first_chunk = f"greatest({POSITION_COL} - {after}, 0) div {chunk_size}"
        last_chunk = (
            f"least({POSITION_COL} + {before}, {_LENGTH_COL} - 1) div {chunk_size}"
        )
        indexed_df = self.split_only().numbered(POSITION_COL, _LENGTH_COL).split
        chunked_df = indexed_df.selectExpr(
            f"* EXCEPT ({_CHUNK_COL}, {_LENGTH_COL})",
            f"explode(sequence({first_chunk}, {last_chunk})) AS {_CHUNK_COL}",
        ).selectExpr(
            "*", f"{POSITION_COL} div {chunk_size} = {_CHUNK_COL} AS {OWNED_COL}"
        )
        return replace(
            self,
            whole=whole,
            split=step(self._deal(chunked_df), [*self.keys, _CHUNK_COL, _TASK_COL]),
        )

    def _piece_rows(self, overlap_rows: int) -> int:
        """Choose a chunk size for the overlap, aiming for at most 25% extra rows and never more than 400%."""
        target_rows = min(
            max(_CHUNK_ROWS, 4 * overlap_rows), runtime.SERIES_ROWS.get(self.spark)
        )
        return max(target_rows, overlap_rows // 4)

    def _deal(self, rows: DataFrame) -> DataFrame:
        """Assign each series' chunks to tasks round-robin. Hash partitioning would distribute them unevenly."""
        task_expr = f"int(pmod(bigint(hash({', '.join(self.keys)})) + {_CHUNK_COL}, {self.tasks})) AS {_TASK_COL}"
        return rows.selectExpr("*", task_expr).repartitionById(self.tasks, _TASK_COL)

    def _ranked_pieces(self, rows: DataFrame) -> DataFrame:
        """Return split rows with a chunk ID that increases along each series and a consecutive `_rank` per chunk.

        Range boundaries are sampled and could differ on a retry, so the result is checkpointed.
        """
        if _CHUNK_COL in rows.columns:
            rank_exprs = [
                f"row_number() {over([*self.keys, *_get_layout_columns(rows)], self.order)} AS _rank"
            ]
        else:
            sort_cols = [*self.keys, *self.order]
            rows = rows.repartitionByRange(self.tasks, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
            rank_exprs = [
                f"spark_partition_id() AS {_CHUNK_COL}",
                "monotonically_increasing_id() AS _rank",
            ]
        return runtime.checkpoint(rows.selectExpr("*", *rank_exprs).drop(_TASK_COL))

    def _join_pieces(self, rows: DataFrame, chunk_stats_df: DataFrame) -> DataFrame:
        return runtime.size_aware_join(
            rows,
            runtime.checkpoint_with_metrics(chunk_stats_df),
            [*self.keys, _CHUNK_COL],
            "inner",
            self.order,
        )

    def _with_split(self, step: Callable[[DataFrame], DataFrame]) -> Series:
        return self if self.split is None else replace(self, split=step(self.split))

    def _extend_whole(self, expressions: dict[str, str]) -> Series:
        return replace(
            self,
            whole=tuple(
                df.selectExpr("*", *alias_expressions(expressions)) for df in self.whole
            ),
        )
