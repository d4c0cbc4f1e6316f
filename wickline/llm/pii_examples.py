"""Training examples for a corpus that has no annotations: its own passages with made-up personal data put in."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import batched, cycle, islice
from random import Random
from typing import NamedTuple

from wickline.llm.pii_patterns import Span
from wickline.llm.skip_chain import CUES, LINKING_WORDS

_PASSAGE_WORDS = 40
_FALLBACK_PASSAGE = (
    "The report was filed on time. Nobody objected to it, and the meeting went on."
)
_CASELESS_LETTERS = "ابتجدرسعلمنأבגדהלמנ山川田中本林"

# A mention is a (prefix, PII entity, suffix) tuple.
Mention = tuple[str, str, str]


class AnnotatedText(NamedTuple):
    text: str
    spans: list[Span]


def generate_examples(
    texts: Sequence[str], n_examples: int, function_words: Sequence[str] = ()
) -> list[AnnotatedText]:
    """Split `texts` into passages and inject one entity, repeat mentions without cues, and hard negatives into each.

    The passages cover every word of `texts`. If there are fewer than `n_examples`, they are reused to reach that count.
    """
    random, examples = Random(0), []
    passages = [
        words for text in texts for words in batched(text.split(), _PASSAGE_WORDS)
    ]
    n_examples = max(n_examples, len(passages))
    generators = cycle(
        [
            ("name", _person_mentions),
            ("secret", _secret_mentions),
            ("name", _person_mentions),
            ("number", _number_mentions),
        ]
    )
    for words, (kind, generate_mentions) in islice(
        zip(cycle(passages or [_FALLBACK_PASSAGE.split()]), generators), n_examples
    ):
        parts = [(word, "", "") for word in words]
        mentions = generate_mentions(random)
        function_word = next(
            (word for word in words if word.islower() and word in function_words), ""
        )
        # When a secret or an email's local part is also a function word, ordinary uses of that word are not PII.
        if function_word and kind == "secret" and random.random() < 0.15:
            mentions = [(f"{random.choice(CUES['secret'])}: ", function_word, "")]
        elif function_word and random.random() < 0.1:
            mentions += [
                (f"{function_word}@example.org", "", ""),
                (function_word.title(), "", ""),
            ]
        for prefix, entity, suffix in [
            *mentions,
            *_hard_negative_mentions(random),
            *_hard_negative_mentions(random),
        ]:
            parts.insert(
                random.randint(0, len(parts)),
                (prefix, entity, f"{suffix} {_random_word(random)}"),
            )
        text, spans = "", []
        for prefix, entity, suffix in parts:
            if entity:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += f"{prefix}{entity}{suffix} "
        examples.append(AnnotatedText(text, spans))
    return examples


def _person_mentions(random: Random) -> list[Mention]:
    is_caseless = random.random() < 0.15
    first, last = (
        (
            _random_caseless_word(random)
            if is_caseless
            else _random_capitalized_word(random)
        )
        for _ in range(2)
    )
    name = random.choice(
        [last, f"{first} {last}", f"{first} {last}", f"{first}-{last}"]
    )
    title = random.choice(CUES["title"])
    name_cue = random.choice(CUES["name"])
    linking_word = random.choice(LINKING_WORDS)
    prefix = random.choice(
        [
            f"{title} ",
            f"{title}. ",
            f"{name_cue} ",
            f"{name_cue}: ",
            f"{name_cue} {linking_word} ",
        ]
    )
    repeats = _repeat_mentions(random, name, last, last, last.upper(), last.lower())
    if not is_caseless and random.random() < 0.25:
        return [
            ("", f"{first}.{last}".lower(), "@example.org"),
            ("", name, ""),
            *repeats,
        ]
    return [(prefix, name, ""), *repeats]


def _secret_mentions(random: Random) -> list[Mention]:
    cue = random.choice(CUES["secret"])
    value = _random_alphanumeric(random, random.choice([6, 9, 12, 20, 40]))
    assignments = [(f"{cue}=", ""), (f"{cue}: ", ""), (f'{cue} = "', '"')]
    if random.random() < 0.35:
        prefix, suffix = random.choice(assignments)
        value = random.choice(
            [
                *[_random_word(random)] * 3,
                _random_digits(random, 6),
                _random_mixed_case_word(random),
                _random_caseless_word(random),
            ]
        )
        return [(prefix, value, suffix), *_repeat_mentions(random, value)]
    prefix, suffix = random.choice(
        [*assignments, (f"{cue} ", ""), (f"{cue} {random.choice(LINKING_WORDS)} ", "")]
    )
    omit_cue = len(value) > 16 and random.random() < 0.7
    return [
        ("", value, "") if omit_cue else (prefix, value, suffix),
        *_repeat_mentions(random, value),
    ]


def _number_mentions(random: Random) -> list[Mention]:
    value = random.choice("- ").join(
        _random_digits(random, length)
        for length in random.choice([(9,), (3, 4), (3, 3, 4), (4, 6)])
    )
    cue = random.choice(CUES["number"])
    prefix = random.choice(
        [f"{cue} ", f"{cue}: ", f"{cue} {random.choice(LINKING_WORDS)} ", ""]
    )
    return [
        (prefix, value if prefix else f"+44 {value}", ""),
        *_repeat_mentions(random, value),
    ]


def _hard_negative_mentions(random: Random) -> list[Mention]:
    cue_group = random.choice(list(CUES))
    cue = random.choice(CUES[cue_group])
    proper_noun = _random_word(random).title()
    uncued = [
        proper_noun,
        f"{proper_noun} {_random_word(random).title()}",
        proper_noun.upper(),
        _random_mixed_case_word(random),
    ]
    uncued += [
        _random_alphanumeric(random, 4),
        _random_digits(random, random.randint(1, 7)),
    ]
    mismatched_value = (
        _random_digits(random, 2) if cue_group in ("title", "name") else proper_noun
    )
    cued = [
        cue,
        f"{cue} {mismatched_value}",
        f"{cue} {random.choice(LINKING_WORDS)} {mismatched_value}",
        f"{cue}\n{proper_noun}",
    ]
    if cue_group != "title":
        cued += [
            f"{cue}. {proper_noun}",
            f"{cue}. {_random_digits(random, 4)}",
            f"{cue}. {_random_caseless_word(random)}",
        ]
    if cue_group != "secret":
        cued += [f"{cue}:"]
    return [(random.choice(uncued), "", "")] * random.randint(1, 3) + [
        (random.choice(cued), "", "")
    ]


def _repeat_mentions(random: Random, *surface_forms: str) -> list[Mention]:
    return [
        ("", form, "") for form in random.choices(surface_forms, k=random.randint(0, 3))
    ]


def _random_word(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(4, 8)))


def _random_capitalized_word(random: Random) -> str:
    return (
        _random_mixed_case_word(random)
        if random.random() < 0.2
        else _random_word(random).title()
    )


def _random_mixed_case_word(random: Random) -> str:
    return random.choice(["Mc", "De", "van"]) + _random_word(random).title()


def _random_caseless_word(random: Random) -> str:
    return "".join(random.choices(_CASELESS_LETTERS, k=random.randint(2, 5)))


def _random_digits(random: Random, length: int) -> str:
    return "".join(random.choices(string.digits, k=length))


def _random_alphanumeric(random: Random, length: int) -> str:
    return (
        "x"
        + "".join(random.choices(string.ascii_letters + string.digits, k=length - 2))
        + _random_digits(random, 1)
    )
