"""Tests for PII regex patterns and the skip-chain CRF. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import column, documents, make_text, read_sample_table
from tests.support import to_sorted_pandas, sample
from wickline.llm import crf, personal_data, queries
from wickline.llm.pii_examples import generate_examples
from wickline.llm.pii_patterns import find_pattern_spans
from wickline.llm.sampling import SampleSize
from wickline.llm.tables import DOCUMENTS


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_luhn_valid(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.fit_texts(
        pa.array(
            [f"{make_text(9, seed)} {make_text(20, -seed)}" for seed in range(100)]
        ),
        600,
    )


def detect_entities(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in personal_data.tag_texts(tagger, pa.array([text]))[0]
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._- +1é\n“",
                "a@b.c",
                "1.2",
                "0255.",
                "256.",
                "4111 1111",
                "555-0100",
                "Dr. Ab",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(tagger, parts):
    text = "".join(parts)
    expected = reference_spans(text)
    assert (
        find_pattern_spans(text)
        == expected
        == personal_data.tag_texts(tagger, pa.array([text]))[0][: len(expected)]
    )


def test_long_character_runs_take_linear_time(tagger):
    assert detect_entities(
        tagger, f"{'a' * 500_000} @ {'1' * 500_000}.1.1.1 x@y.z"
    ) == [("email", "x@y.z")]


def test_belief_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    graph = crf.Graph(
        np.arange(5)[None],
        np.ones((1, 5)),
        np.array([[0, 1, 1, 3], [1, 2, 3, 4]]),
        np.array([0, 1, 0, 1]),
    )
    potentials = crf.Potentials(rng.normal(size=(3, 5)), np.array([1.5, -0.7]))
    labellings = np.array([*product(range(3), repeat=5)])
    labels_agree = labellings[:, graph.ends[0]] == labellings[:, graph.ends[1]]
    weights = np.exp(
        potentials.node[labellings, np.arange(5)].sum(axis=1)
        + labels_agree @ potentials.agreement[graph.edge_kinds]
    )
    beliefs, agreement_probs = crf.marginals(graph, potentials)
    np.testing.assert_allclose(
        beliefs, [weights @ (labellings == label) / weights.sum() for label in range(3)]
    )
    np.testing.assert_allclose(agreement_probs, weights @ labels_agree / weights.sum())


def test_entity_label_propagates_to_distant_mentions_only_within_document(tagger):
    mentions_text = (
        f"{make_text(5000, 1)} later, Öberg left. " + "we thank ÖBERG and Lisbon. " * 30
    )
    assert detect_entities(
        tagger, f"“We met Dr. Ysolde Öberg” in Lisbon. {mentions_text}"
    ) == [("name", name) for name in ["Ysolde Öberg", "Öberg", *["ÖBERG"] * 30]]
    assert (
        personal_data.tag_texts(
            tagger, pa.array(["ask Dr. Öberg or Dr.", mentions_text])
        )[1]
        == []
    )


@pytest.mark.parametrize(
    ("text", "added"),
    [
        (
            "write to tam.quill@example.org, since Tam Quill knows",
            [("name", "Tam Quill")],
        ),
        ("set password=hunter22 and type hunter22 again", [("secret", "hunter22")] * 2),
        (
            "my account number is 4402 918273, yes 4402 918273",
            [("number", "4402 918273")] * 2,
        ),
        (
            "In 2024 the New York office sold 15000 mp3 players. Contact us. The key is simple.",
            [],
        ),
    ],
)
def test_detects_entities_from_context(tagger, text, added):
    assert detect_entities(tagger, text)[len(reference_spans(text)) :] == added


# These passwords and names are synthetic test data.
@pytest.mark.parametrize("repeats", [1, 30])
@pytest.mark.parametrize(
    ("kind", "lead", "first", "repeat"),
    [
        ("secret", "password:", "swordfish", "swordfish"),
        ("name", "Mr", "Smith", "smith"),
        ("name", "Dr.", "McDonald", "McDonald"),
        ("name", "Dr.", "Ann McDonald", "mcdonald"),
        ("name", "Dr.", "佐藤", "佐藤"),
        ("name", "name:", "فاطمة", "فاطمة"),
    ],
)
def test_detects_entities_and_repeat_mentions_regardless_of_case(
    tagger, kind, lead, first, repeat, repeats
):
    mentions_text = f"{make_text(200, 1)} " + f"then type {repeat} again. " * repeats
    assert detect_entities(tagger, f"{lead} {first} and so on. {mentions_text}") == [
        (kind, first),
        *[(kind, repeat)] * repeats,
    ]
    assert detect_entities(tagger, mentions_text) == []


def test_stop_word_used_as_secret_or_email_local_part_does_not_propagate(tagger):
    word = tagger.common_words[0].as_py()
    assert detect_entities(
        tagger, f"password: {word} and so on. " + f"we saw {word} there. " * 5
    ) == [("secret", word)]
    assert detect_entities(
        tagger, f"{word}@example.org. {word.title()} we saw {word}"
    ) == [("email", f"{word}@example.org")]


def test_common_words_are_counted_over_full_corpus(spark):
    docs_df = documents(
        spark, [*(f"often w{i:02}" for i in range(30)), "twice twice", None]
    )
    model = personal_data.fit(docs_df, sample=SampleSize(rows=2, text_bytes=1000))
    assert model.common_words.to_pylist() == [
        "often",
        "twice",
        *(f"w{i:02}" for i in range(30)),
    ]


def test_training_examples_cover_every_word_of_sampled_text():
    words = [f"w{i}" for i in range(1010)]
    assert {
        word
        for example in generate_examples([" ".join(words)], 2)
        for word in example.text.split()
    } >= set(words)


def test_redaction_preserves_non_pii_text(spark, tagger):
    texts = [
        "é x@y.org, 10.0.0.1 or +1 (555) 010-0000: Mrs. Quill",
        "a1.2.3.4@y.org",
        make_text(50, 1),
        "",
        None,
    ]
    assert column(personal_data.redact(documents(spark, texts), tagger), "text") == [
        "é <EMAIL>, <IP> or <PHONE>: Mrs. <NAME>",
        "<EMAIL>",
        *texts[2:],
    ]


def test_spans_match_reference_on_sample_data(spark):
    result = to_sorted_pandas(
        queries.personal_data_spans(spark, sample("sf0.01"))
    ).merge(read_sample_table(DOCUMENTS))
    for row in result.itertuples():
        expected = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        )
        assert (
            row.spans.startswith(expected)
            and row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        )
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            *map(expected.count, ("email", "ip", "card", "phone"))
        ]
        assert row.spans.count("secret") == row.text.count('token = "')
    assert set(result.spans[~result.text.str.contains("[0-9]")]) == {""}
