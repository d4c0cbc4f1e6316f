"""Corpus preparation for language model training: extraction, filtering, deduplication, scoring and tokenisation.

Operators take a table of documents (`doc_id`, `text`) or of web pages (`page_id`, `url`, `html`). Unless
documented otherwise, each operator

- returns one row per input row, including duplicate rows and rows with a null id,
- treats null text as an empty string and never truncates text,
- returns an empty table for empty input, and
- ignores other columns; if it passes input columns through, its output columns replace any with the same name.
"""

from pyspark import cloudpickle

import wickline

# Pickle task functions and their few dependencies by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(wickline)
