"""Store for hourly run results and the published records derived from them."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import clock
from wickline.functions.columns import extend, quote_identifiers, summarise
from wickline.models.report import (
    PUBLISHED_RECORD_SCHEMA,
    RUN_REPORT_SCHEMA,
    build_latest_run_reports,
)
from wickline.operators import ladder
from wickline.operators.bars import filter_to_spans
from wickline.runtime import checkpoint, size_aware_join, checkpoint_with_metrics
from wickline.sources.tables import CHART_PAYLOADS
from wickline.stores.export import Export
from wickline.stores.table import SymbolTable, Table

_REPORT_STRUCT = f"struct({', '.join(quote_identifiers(name for name in RUN_REPORT_SCHEMA if name not in ('symbol', 'status')))})"


class ReportStore:
    """Stores each run's result and each symbol's current record.

    A run's responses may arrive in different batches, and a late retry can even invalidate a successful run.
    Responses are therefore retained, and a run is re-evaluated whenever it receives a new one. `runs` keeps
    every run's `status`: `ok` or the failure reason. `current` holds each symbol's counts and current record,
    if any, so runs older than those a batch affects are read only when a symbol falls back to an earlier run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.responses = Table(
            spark, f"{path}/responses", CHART_PAYLOADS.schema, sort_by=["run_at"]
        )
        self.runs = Table(
            spark, f"{path}/runs", RUN_REPORT_SCHEMA, ladder.RUN_KEY, sort_by=["run_at"]
        )
        counts_schema = {"n_runs": "bigint", "failed_runs_since": "bigint"}
        self.current = SymbolTable(
            spark,
            f"{path}/current",
            {"run_at": "timestamp", **PUBLISHED_RECORD_SCHEMA, **counts_schema},
        )
        self.published = Export(
            spark, f"{path}/predictions", PUBLISHED_RECORD_SCHEMA, "json"
        )

    def merge(self, payloads_df: DataFrame, settings_df: DataFrame, label: str) -> None:
        """Retrain and republish the symbols that received new responses."""
        added_df = self.responses.add(payloads_df, label).select(*ladder.RUN_KEY)
        if not self.current.has(label):
            self.current.add(
                self._standings(self._touched(added_df), settings_df, label), label
            )
        self.published.refresh(added_df, self.records())

    def records(self) -> DataFrame:
        """Return the `current` rows of symbols that have a successful run."""
        return self.current.read().where("run_at IS NOT NULL")

    def _touched(self, added_df: DataFrame) -> DataFrame:
        """Return the runs affected by the added responses. `is_new` flags runs with no earlier responses."""
        stored_counts_df = summarise(
            self.responses.lookup(added_df, "run_at"),
            ladder.RUN_KEY,
            n_stored="count(*)",
        )
        counts_df = summarise(added_df, ladder.RUN_KEY, n_added="count(*)").join(
            stored_counts_df, list(ladder.RUN_KEY)
        )
        return checkpoint(
            counts_df.selectExpr(*ladder.RUN_KEY, "n_added = n_stored AS is_new")
        )

    def _standings(
        self, affected_runs_df: DataFrame, settings_df: DataFrame, label: str
    ) -> DataFrame:
        """Evaluate the affected runs, and return the updated `current` rows for their symbols.

        One pass is nearly always enough. Another is needed if a symbol falls back to a run that was never trained.
        """
        previous_df = self.current.lookup(affected_runs_df.select("symbol")).selectExpr(
            "symbol",
            f"{_REPORT_STRUCT} AS stood",
            "n_runs AS n_before",
            "failed_runs_since AS failed_before",
        )
        batch_stats_df = summarise(
            affected_runs_df, ["symbol"], since="min(run_at)", n_new="count_if(is_new)"
        )
        symbols_df = checkpoint(batch_stats_df.join(previous_df, "symbol", "left"))
        pending_df = affected_runs_df.select(*ladder.RUN_KEY)
        for pass_label in (f"{label}-pass-{number}" for number in itertools.count(1)):
            if not self.runs.has(pass_label):
                runs = ladder.group_payloads_by_run(
                    self.responses.read(), pending_df, settings_df
                )
                self.runs.add(
                    build_latest_run_reports(ladder.build_run_histories(runs)),
                    pass_label,
                )
            current_df = self._standing(symbols_df)
            invalidated_df = current_df.where("is_spoiled").select("symbol")
            if not invalidated_df.isEmpty():
                fallback_df = self._standing(
                    extend(
                        symbols_df.join(invalidated_df, "symbol"),
                        since=clock.MIN_TIMESTAMP,
                    )
                )
                current_df = current_df.where("NOT is_spoiled").unionByName(fallback_df)
            pending_df = current_df.where(
                "run_at IS NOT NULL AND prediction IS NULL"
            ).select(*ladder.RUN_KEY)
            if pending_df.isEmpty():
                return current_df

    def _standing(self, symbols_df: DataFrame) -> DataFrame:
        """Return each symbol's latest successful run from `since` on, else its previous report if before `since`."""
        latest_df = _get_latest_successful_runs(
            self.runs.read_narrowed(
                lambda df: filter_to_spans(df, symbols_df, "run_at")
            )
        )
        flagged_df = extend(
            symbols_df.join(latest_df, "symbol", "left"),
            is_spoiled="(report IS NULL AND stood.run_at >= since) IS TRUE",
        )
        current_df = extend(
            flagged_df,
            report="IF(is_spoiled, NULL, coalesce(report, stood))",
            n_runs="coalesce(n_before, 0) + n_new",
            failed_runs_since="coalesce(failures, coalesce(failed_before, 0) + n_new)",
        )
        return checkpoint(
            current_df.select(
                "symbol", "report.*", "n_runs", "failed_runs_since", "is_spoiled"
            )
        )

    def failed_runs(self) -> DataFrame:
        """Return the runs that produced no record, with the failure reason."""
        return (
            self.runs.read()
            .where("status != 'ok'")
            .selectExpr(*ladder.RUN_KEY, "status AS reason")
        )


def _get_latest_successful_runs(runs_df: DataFrame) -> DataFrame:
    """For each symbol with a successful run, return the latest one's `report` and the count of later `failures`."""
    latest = checkpoint_with_metrics(
        summarise(
            runs_df.where("status = 'ok'"),
            ["symbol"],
            report=f"max_by({_REPORT_STRUCT}, run_at)",
        )
    )
    failed_df = size_aware_join(
        runs_df.where("status != 'ok'"), latest, ["symbol"], "inner", ["run_at"]
    )
    failure_counts_df = summarise(
        failed_df.where("run_at > report.run_at"), ["symbol"], failures="count(*)"
    )
    return latest.rows.join(failure_counts_df, "symbol", "left").fillna(0, ["failures"])
