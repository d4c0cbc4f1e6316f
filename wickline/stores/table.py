"""Crash-safe, merge-on-read Parquet tables.

Every write goes to a new numbered directory under the table path and is committed once Spark writes its
`_SUCCESS` marker. A `full` commit supersedes all earlier commits; a `delta` commit appends to them, or
upserts if the table has a key. Readers therefore never see a partial write, the cost of an update is
proportional to its own rows, and files are never deleted. A table supports only one writer at
a time.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import folders
from wickline.functions import clock
from wickline.functions.columns import (
    cast_to_schema,
    extend,
    deduplicate_by_rank,
    alias_expressions,
    quote_identifiers,
)
from wickline.runtime import size_aware_join, checkpoint_with_metrics
from wickline.sources.tables import Schema, to_ddl
from wickline.stores.export import save

DELETED_COL = "_deleted"

logger = logging.getLogger(__name__)

# Parquet skips data by page, so small pages let time filters prune more precisely.
_PAGE_ROWS = 2048
_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-(full|delta)(?:-([\w.-]+))?")


class Commit(NamedTuple):
    """A single write. Its label identifies the source batch or micro-batch."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return "-".join(filter(None, [f"{self.number:08d}", self.kind, self.label]))


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    last_full_number = max(
        (commit.number for commit in commits if commit.kind == "full"), default=0
    )
    return [commit for commit in commits if commit.number >= last_full_number]


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a sequence of commits.

    `key` turns appends into upserts. `sort_by` sorts the rows within each file, so that a time range filter
    skips most of a large table. `compact_after` limits the number of active commits. Compaction rewrites
    the table, so the default is a month of hourly writes; small tables can afford to compact more often.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compact_after: int | None = 720

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return self._parse(
            map(posixpath.dirname, folders.glob(self.spark, f"{self.path}/*/_SUCCESS"))
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(commit.label == label for commit in self.commits())

    def live_folders(self) -> list[str]:
        """Return the commit directories that make up the current snapshot."""
        return [self._folder(commit) for commit in _get_active_commits(self.commits())]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and abandoned commit directories for retention cleanup."""
        active_paths = self.live_folders()
        all_paths = map(self._folder, self._started())
        return [
            path
            for path in all_paths
            if active_paths and path < active_paths[-1] and path not in active_paths
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. The base commit, usually the largest, is only anti-joined against later ones."""
        active_paths = self.live_folders()
        if not self.key or len(active_paths) < 2:
            return self._visible(self._load(active_paths))
        updates_df = self._load(active_paths[1:])
        unchanged_df = self._load(active_paths[:1]).join(
            updates_df.select(*self.key), list(self.key), "left_anti"
        )
        return self._visible(unchanged_df).unionByName(
            self._visible(updates_df, len(active_paths) - 1)
        )

    def read_narrowed(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that pass `key_filter`, which filters by key columns before versions are resolved."""
        active_paths = self.live_folders()
        return (
            self._visible(key_filter(self._load(active_paths)), len(active_paths))
            if active_paths
            else self.read()
        )

    def lookup(self, keys_df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Return the current rows that match `keys_df`, scanning only the days in its `time_col` if given."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if time_col is None:
                # The join may be skewed: a single key can match a high-volume symbol's entire history.
                distribution_cols = [
                    name
                    for name in self.key or self.schema
                    if name not in keys_df.columns
                ]
                return size_aware_join(
                    df,
                    checkpoint_with_metrics(keys_df.distinct()),
                    keys_df.columns,
                    "left_semi",
                    distribution_cols,
                )
            bound_aggs = {
                "since": f"unix_micros(min({time_col}))",
                "until": f"unix_micros(max({time_col}))",
            }
            keys = checkpoint_with_metrics(
                keys_df.distinct(),
                days=f"collect_set({clock.epoch_day(time_col)})",
                **bound_aggs,
            )
            since, until = (
                f"timestamp_micros({keys.figures[bound] or 0})" for bound in bound_aggs
            )
            scan_filter = f"{time_col} BETWEEN {since} AND {until} AND {clock.day_range_predicate(time_col, keys.figures['days'])}"
            return size_aware_join(
                df.where(scan_filter), keys, keys_df.columns, "left_semi"
            )

        return self.read_narrowed(filter_by_keys)

    def changes(self, commit: Commit) -> DataFrame:
        """Return the rows written by `commit`."""
        return self._load([self._folder(commit)]).selectExpr(
            *quote_identifiers(self.schema)
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df`, and return the rows as stored."""
        return self.changes(self._write(df, "full", label))

    def add(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append or upsert `df`, and return the rows as stored. A row with `DELETED_COL` true deletes its key.

        Labelled writes are idempotent: repeating a label writes nothing and returns the rows of the first write.
        """
        commits = self.commits()
        matching_commits = [
            commit
            for commit in commits
            if commit.kind == "delta" and commit.label == label
        ]
        if label and matching_commits:
            return self.changes(matching_commits[0])
        if (
            self.compact_after
            and len(_get_active_commits(commits)) >= self.compact_after
        ):
            self.compact()
        return self.changes(self._write(df, "delta", label))

    def refresh(self, changed_df: DataFrame, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, and delete the keys that are in `changed_df` but not in `df`."""
        updates_df = (
            changed_df.select(*self.key)
            .distinct()
            .join(extend(df, _present="true"), list(self.key), "full")
        )
        self.add(
            updates_df.selectExpr("*", f"_present IS NULL AS {DELETED_COL}"), label
        )

    def compact(self) -> None:
        """Compact the active commits into one, range-partitioned by `sort_by` and keeping the last commit's label."""
        active_commits = _get_active_commits(self.commits())
        if len(active_commits) > 1:
            df = self.read()
            # Salt with a row hash to spread a heavily skewed timestamp across partitions.
            partitioned_df = (
                df.repartitionByRange(*self.sort_by, F.hash(*df.columns))
                if self.sort_by
                else df
            )
            self._write(partitioned_df, "full", active_commits[-1].label)

    def _write(self, df: DataFrame, kind: str, label: str) -> Commit:
        commit = Commit(
            max((existing.number for existing in self._started()), default=0) + 1,
            kind,
            label,
        )
        if not _COMMIT_DIR_PATTERN.fullmatch(commit.name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}."
            )
        metadata_exprs = {
            "_commit": str(commit.number),
            DELETED_COL: DELETED_COL if DELETED_COL in df.columns else "false",
        }
        df = cast_to_schema(
            df.selectExpr(
                *quote_identifiers(self.schema), *alias_expressions(metadata_exprs)
            ),
            self._stored_schema,
        )
        sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
        save(
            sorted_df,
            self._folder(commit),
            **{"parquet.page.row.count.limit": _PAGE_ROWS},
        )
        logger.info("Wrote %s", self._folder(commit))
        return commit

    def _visible(self, df: DataFrame, num_commits: int = 1) -> DataFrame:
        if self.key:
            df = (
                deduplicate_by_rank(df, self.key, "_commit") if num_commits > 1 else df
            ).where(f"NOT {DELETED_COL}")
        return df.selectExpr(*quote_identifiers(self.schema))

    @property
    def _stored_schema(self) -> Schema:
        return (
            {**self.schema, "_commit": "bigint", DELETED_COL: "boolean"}
            if self.key
            else self.schema
        )

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_exprs = alias_expressions(
                {
                    name: f"CAST(NULL AS {dtype})"
                    for name, dtype in self._stored_schema.items()
                }
            )
            return self.spark.range(0).selectExpr(*null_exprs).where("false")
        return self.spark.read.schema(to_ddl(self._stored_schema)).parquet(*paths)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _started(self) -> list[Commit]:
        return self._parse(folders.glob(self.spark, f"{self.path}/*"))

    @staticmethod
    def _parse(paths: Iterable[str]) -> list[Commit]:
        matches = filter(
            None,
            (_COMMIT_DIR_PATTERN.fullmatch(posixpath.basename(path)) for path in paths),
        )
        return sorted(
            Commit(int(match[1]), match[2], match[3] or "") for match in matches
        )


class SymbolTable(Table):
    """A table with one row per symbol, which most batches update."""

    def __init__(self, spark: SparkSession, path: str, columns: Schema) -> None:
        super().__init__(
            spark, path, {"symbol": "string", **columns}, ["symbol"], compact_after=24
        )
