"""Tests for language identification."""

import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_text, read_sample_table, table
from tests.support import to_sorted_pandas, sample
from wickline.llm import language, queries
from wickline.llm.tables import DOCUMENTS

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "open": "ka lo mi su te".split(),
    "shut": "ak ol im us et".split(),
    "wide": "да не ко ми ру".split(),
}


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé ", max_size=9), min_size=1, max_size=5))
def test_extracts_distinct_ngrams_per_text(texts):
    actual = [
        (i, int(ngram))
        for batch in language.extract_ngrams(pa.array(texts))
        for i, ngram in zip(*batch)
    ]
    expected = {
        (i, int.from_bytes(b"\x01" + data[start : start + size]))
        for i, data in enumerate(map(str.encode, texts))
        for size in range(1, language.MAX_NGRAM_LENGTH + 1)
        for start in range(len(data) - size + 1)
    }
    assert sorted(actual) == sorted(expected)


def test_handles_rare_languages_short_texts_and_texts_without_letters(spark):
    langs = ["open"] * 90 + ["shut"] * 6 + ["wide"] * 4
    labelled = [
        (n, make_text(40, n, SYLLABLES[lang]), lang) for n, lang in enumerate(langs)
    ] + [(100, "x", None), (101, None, "open")]
    model = language.fit(table(spark, DOCUMENTS, labelled))
    mixed_text = (
        make_text(2, 1, SYLLABLES["open"])
        + " "
        + make_text(50_000, 1, SYLLABLES["shut"])
    )
    texts = [
        *(make_text(3, 999, syllables).upper() for syllables in SYLLABLES.values()),
        mixed_text,
        None,
        "",
        "12 + 3 = … €",
    ]
    result = to_sorted_pandas(
        language.identify_language(documents(spark, texts), model), "doc_id"
    )
    assert result.lang_pred.tolist() == [*SYLLABLES, "shut", "und", "und", "und"]
    assert result.score[:4].between(0.5, 1).all() and (result.score[4:] == 0).all()


def test_fit_includes_ngrams_at_end_of_long_texts(spark):
    prefix = make_text(600, 0)
    labelled = [
        (n, f"{prefix} {make_text(300, n, SYLLABLES[lang])}", lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    model = language.fit(table(spark, DOCUMENTS, labelled))
    texts = pa.array([text for _, text, _ in labelled])
    assert set(model.grams) == {
        ngram for _, ngrams in language.extract_ngrams(texts) for ngram in ngrams
    }


def test_landmarks_are_untruncated_fit_byte_budget_and_cover_all_languages(spark):
    labelled = [
        (0, "ka" * 99, "open"),
        (1, "lo mi", "open"),
        (2, "ak ol im us et", "shut"),
        (3, "zz" * 99, "shut"),
    ]
    model = language.fit(table(spark, DOCUMENTS, labelled), landmark_bytes=20)
    texts = pa.array(["lo mi", "ak ol im us et"])
    assert set(model.grams) == {
        ngram for _, ngrams in language.extract_ngrams(texts) for ngram in ngrams
    }


def test_held_out_accuracy_on_sample(spark):
    result = to_sorted_pandas(queries.language_id(spark, sample("sf0.01"))).merge(
        read_sample_table(DOCUMENTS)
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
