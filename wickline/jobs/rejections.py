"""Reporting of symbols rejected by a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.stores.export import publish


class RejectedSymbolsError(RuntimeError):
    """Raised when a job rejects a symbol in strict mode."""


def write_rejected_symbols(
    rejected: DataFrame, output_path: str, strict: bool = False
) -> None:
    """Write each `symbol` and `reason` to `rejected`. Rejections fail the job only if `strict` is set."""
    stored = publish(rejected, f"{output_path}/rejected")
    example = stored.first() if strict else None
    if example:
        raise RejectedSymbolsError(
            f"{example.symbol}: {example.reason}. All are listed in {output_path}/rejected."
        )
