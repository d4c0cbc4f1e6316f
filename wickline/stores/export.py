"""Exports for downstream tools: plain files in a fixed directory that holds only the latest run.

Each run is staged in the sibling `_unpublished` directory and then moved into place. The replaced files move
to `_unpublished` for separate retention cleanup. Readers therefore never see a partial write, a failed run
leaves the previous export intact, and nothing is deleted.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline import folders
from wickline.functions.columns import cast_to_schema, extend, quote_identifiers
from wickline.runtime import session_settings
from wickline.sources.tables import Schema, to_ddl

logger = logging.getLogger(__name__)

_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    # Symbols may contain spaces, commas, quotes and line breaks; these options let them round-trip through CSV.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Spark parses these timestamps without an explicit read format, and is much faster that way.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    },
    "csv": {
        **_READ_OPTIONS["csv"],
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    },
}
# Multiline CSV files are not splittable across tasks, so cap their size.
_CSV_FILE_ROWS = 250_000
_VERSION_MARKER = "_version-"
_BUCKETS = 64


def save(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Write `rows` to a new directory, with a `_SUCCESS` marker on completion."""
    options |= {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        **_WRITE_OPTIONS[file_format],
    }
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    with session_settings(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        rows.write.save(path, file_format, **options)


@dataclass(frozen=True)
class Export:
    """A published output directory. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    schema: Schema
    file_format: str = "parquet"

    def version(self) -> str | None:
        return get_published_version(self.spark, self.path)

    def read(self) -> DataFrame:
        df = self.spark.read.load(
            self.path,
            self.file_format,
            to_ddl(self.schema),
            **_READ_OPTIONS[self.file_format],
        )
        # CSV reads empty strings as null; the only string column in the CSV tables is the symbol, which is never null.
        return (df.fillna("") if self.file_format == "csv" else df).selectExpr(
            *quote_identifiers(self.schema)
        )

    def replace(
        self,
        rows: DataFrame,
        version: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the export with `rows` and return them as stored. Refuses to overwrite unrelated files."""
        if not self.version() and folders.glob(self.spark, f"{self.path}/*"):
            raise FileExistsError(
                f"{self.path} holds files that are not an earlier export. Choose another folder."
            )
        staging_path = self._write(cast_to_schema(rows, self.schema), partition_by)
        folders.touch(
            self.spark, f"{staging_path}/{_VERSION_MARKER}{version or uuid.uuid4().hex}"
        )
        self._swap(staging_path, self.path)
        logger.info("Wrote %s", self.path)
        return self.read()

    def refresh(self, changed_df: DataFrame, rows: DataFrame) -> None:
        """Update the export from `rows`, overwriting only the `bucket` partitions of the symbols in `changed_df`."""
        bucket_expr = f"pmod(xxhash64(symbol), {_BUCKETS})"
        affected_buckets = changed_df.selectExpr(f"collect_set({bucket_expr})").first()[
            0
        ]
        bucketed_df = extend(
            cast_to_schema(rows, self.schema), bucket=bucket_expr
        ).where(col("bucket").isin(affected_buckets))
        staging_path = self._write(bucketed_df.repartition("bucket"), ["bucket"])
        for bucket_id in affected_buckets:
            self._swap(
                f"{staging_path}/bucket={bucket_id}", f"{self.path}/bucket={bucket_id}"
            )
        folders.touch(self.spark, f"{self.path}/_SUCCESS")

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        staging_path = self._aside()
        max_records = _CSV_FILE_ROWS if self.file_format == "csv" else 0
        save(
            rows,
            staging_path,
            self.file_format,
            partitionBy=list(partition_by) or None,
            maxRecordsPerFile=max_records,
        )
        return staging_path

    def _swap(self, staging_path: str, published_path: str) -> None:
        if folders.exists(self.spark, published_path):
            folders.move(self.spark, published_path, self._aside())
        if folders.exists(self.spark, staging_path):
            folders.move(self.spark, staging_path, published_path)

    def _aside(self) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, "_unpublished", f"{name}-{uuid.uuid4().hex}")


def publish(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """Replace the export at `path` with `rows`, and return them as read back from the files."""
    return Export(rows.sparkSession, path, dict(rows.dtypes), file_format).replace(
        rows, version, partition_by
    )


def get_published_version(spark: SparkSession, path: str) -> str | None:
    """Return the version of the export at `path`, or None if no export has completed."""
    markers = folders.glob(spark, f"{path}/{_VERSION_MARKER}*")
    return markers[0].rpartition(_VERSION_MARKER)[2] if markers else None
