"""Column expressions for parsing URLs. Host and path are empty if the URL is null or does not contain `://`."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII letters."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _HOST_AND_PATH, group_index
    )
