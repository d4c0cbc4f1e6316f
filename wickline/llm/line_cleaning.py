"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Uses only row-wise built-in Spark expressions, so no shuffle is needed. Words are split on ASCII whitespace and
lines are split on line feeds.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.llm.batches import with_struct_fields, text_or_empty

# Phrases that identify a short line as site boilerplate rather than content.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = ("|", " » ", " › ", " > ", " • ", " · ")
_SENTENCE_END = r"""[.!?…]["'’”»)\]]*+(\s|$)|[。！？।؟]"""
_REPEAT_WINDOW = 3
_POSITION_BITS = 31


class CleaningRules(NamedTuple):
    """Line-level thresholds, followed by document-level thresholds."""

    long_line_words: int = 12
    max_notice_chars: int = 300
    max_separators_per_word: float = 0.2
    max_marks_per_word: float = 0.5
    boilerplate: tuple[str, ...] = BOILERPLATE
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_documents(
    docs: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the supporting quality metrics.

    A line is removed if it fails any rule. `removed` lists each such line's first failed rule, in line order:

    - `navigation`: the line is a list of menu entries.
    - `boilerplate`: the line is short and contains a boilerplate phrase.
    - `punctuation`: the line is short with no sentence terminator, or has too many symbols and exclamation marks.

    `lost_share` is the fraction of characters in removed lines. `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated
    trigram) are computed on the original text. `base_failed` flags texts that are too short (including empty) or
    too repetitive. A document is `kept` unless `base_failed` is true or `lost_share` exceeds its threshold.
    """
    df = with_struct_fields(
        docs, _let(regexp_extract_all(text_or_empty(), lit(_WORD), 0), _word_metrics)
    )
    df = with_struct_fields(
        df,
        _let(split(text_or_empty(), "\n"), lambda lines: _line_metrics(lines, rules)),
    )
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _count_occurrences(text: Column, substrings: tuple[str, ...] | str) -> Column:
    """Count occurrences of `substrings` in `text`. Literal replacement is several times faster than a regex."""
    size = octet_length(text)
    counts = (
        (size - octet_length(replace(text, lit(substr)))) / len(substr.encode())
        for substr in substrings
    )
    return reduce(operator.add, counts).cast("bigint")


def _word_metrics(words: Column) -> Column:
    return _let(
        array_join(words, ""),
        lambda joined_words: _named_struct(
            n_words=F.size(words).cast("bigint"),
            word_chars=length(joined_words).cast("bigint"),
            n_symbols=_count_occurrences(joined_words, _SYMBOLS),
            n_repeat_words=_let(_repeated_windows(words), _count_covered_words),
        ),
    )


def _repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of word n-grams that occur more than once.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the low bits. Sorting
    these finds the few candidate duplicates, which are then compared by text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return _named_struct(spelling=concat_ws(" ", *get_ngram(start)), start=start)

    keys = transform(sequence(lit(0), F.size(words) - _REPEAT_WINDOW), encode_key)
    candidates = _filter_to_duplicates(
        keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _filter_to_duplicates(
        transform(candidates, decode_key), lambda entry: entry["spelling"]
    )
    return when(
        F.size(words) > _REPEAT_WINDOW, sort_array(repeated["start"])
    ).otherwise(F.array())


def _filter_to_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose `key_fn` value occurs more than once. That value must be their primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return key_fn(item).isin(
                key_fn(get(sorted_items, idx - 1)), key_fn(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    window_size = lit(_REPEAT_WINDOW)
    new_word_counts = transform(
        starts, lambda start, idx: least(start - get(starts, idx - 1), window_size)
    )
    return aggregate(new_word_counts, lit(0).cast("bigint"), lambda total, n: total + n)


def _line_metrics(lines: Column, rules: CleaningRules) -> Column:
    def build_metrics(checked_lines: Column) -> Column:
        non_blank_lines = F.filter(lines, lambda line: line.rlike(_WORD))
        removed = F.filter(checked_lines, lambda entry: entry["broken"].isNotNull())
        removed_chars, total_chars = (
            length(array_join(array, "")) for array in (removed["line"], lines)
        )
        return _named_struct(
            n_dup_lines=(
                F.size(non_blank_lines) - F.size(array_distinct(non_blank_lines))
            ).cast("bigint"),
            clean_text=array_join(
                F.filter(checked_lines, lambda entry: entry["broken"].isNull())["line"],
                "\n",
            ),
            removed=removed["broken"],
            lost_share=removed_chars / greatest(total_chars, lit(1)),
        )

    return _let(
        transform(
            lines,
            lambda line: _named_struct(
                line=line, broken=_first_failed_rule(line, rules)
            ),
        ),
        build_metrics,
    )


def _first_failed_rule(line: Column, rules: CleaningRules) -> Column:
    """Return the name of the first rule that `line` fails, or null for prose and blank lines."""
    # Counting words is expensive, so each rule does it last and short-circuits on ordinary prose.
    n_words = regexp_count(line, lit(_WORD))

    def exceeds_density(
        substrings: tuple[str, ...] | str, max_per_word: float
    ) -> Column:
        return _let(
            _count_occurrences(line, substrings),
            lambda count: (count > 1) & (count > max_per_word * n_words),
        )

    is_menu = exceeds_density(_MENU_SEPARATORS, rules.max_separators_per_word)
    is_boilerplate = (length(line) <= rules.max_notice_chars) & _let(
        F.lower(line),
        lambda lower: reduce(
            operator.or_, map(lower.contains, rules.boilerplate), lit(False)
        ),
    )
    is_fragment = ~line.rlike(_SENTENCE_END) & (n_words < rules.long_line_words)
    is_noisy = exceeds_density(_SYMBOLS + "!", rules.max_marks_per_word)
    failed_rule = (
        when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )
    return when(line.rlike(_WORD), failed_rule)
