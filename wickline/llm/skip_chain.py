"""The skip-chain graph of a batch of texts (Sutton and McCallum, 2004), for finding personal data.

A word is a node wherever it occurs in a document if it has a capital or a digit, or follows a cue, anywhere in
that document. Nothing speaks for the other words, which act only as context. Chain edges join neighbours that
are not in lower case. Skip edges join all occurrences of a word in a document, in any case and at any distance,
to the one that has the best context. Those occurrences also share one set of potentials for the word's shape, so
that frequent mention is not taken for evidence.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.batches import concat_ranges
from wickline.llm.crf import Graph
from wickline.llm.pii_patterns import Span
from wickline.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    concat_bytes,
    index_in,
    split_words,
    replace_unicode_punctuation,
)

LABELS = ("none", "name", "secret", "number")

# Cue words that precede PII in English, German, French and Spanish, and linking words that may appear in between.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ),
    "name": (
        "name",
        "named",
        "dear",
        "signed",
        "sincerely",
        "contact",
        "author",
        "patient",
        "prénom",
        "nombre",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "token",
        "secret",
        "key",
        "apikey",
        "passwort",
        "contraseña",
    ),
    "number": (
        "phone",
        "telephone",
        "mobile",
        "fax",
        "ssn",
        "account",
        "passport",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
LINKING_WORDS = ("is", "was", "number", "no", "ist", "nr", "est", "es")

Shape = IntEnum(
    "Shape",
    "LOWER CASELESS TITLE MIXED_CASE UPPER DIGITS MANY_DIGITS MIXED LONG_MIXED MAILBOX KNOWN_NUMBER",
    start=0,
)
Gap = IntEnum("Gap", "SPACE JOINER OTHER PERIOD LINE_BREAK ASSIGNMENT", start=0)

_GAP_CHARS = {
    Gap.SPACE: " ",
    Gap.JOINER: "-/()_",
    Gap.PERIOD: ".",
    Gap.LINE_BREAK: "\n",
    Gap.ASSIGNMENT: "=:",
}
_BYTE_TO_GAP = np.array(
    [
        next((g for g in _GAP_CHARS if chr(code) in _GAP_CHARS[g]), Gap.OTHER)
        for code in range(256)
    ]
)
_SHAPE_FAMILY = np.array(
    [
        {Shape.MANY_DIGITS: Shape.DIGITS, Shape.MIXED_CASE: Shape.TITLE}.get(
            shape, shape
        )
        for shape in Shape
    ]
)
_N_CUES = len(CUES) + 1

# Cardinalities of the categorical properties that each feature template combines.
_FEATURE_TEMPLATES = (
    (len(Shape), 2),
    (len(Shape), len(Gap)),
    (len(Shape), 2),
    (_N_CUES, len(Shape)),
    (_N_CUES, len(Gap)),
    (_N_CUES, len(Shape), 2),
)
_FEATURE_OFFSETS = np.cumsum([0, *map(np.prod, _FEATURE_TEMPLATES)])
N_FEATURES = int(_FEATURE_OFFSETS[-1])

# Four chain edge kinds (by gap type and shape match), then skip edges for case-insensitive and exact matches.
# Skip edges between function words get their own kind, since "key: the" says little about any other "the".
N_EDGE_KINDS, _FIRST_SKIP_KIND = 7, 4
N_FUNCTION_WORDS = 100


class SkipChain(NamedTuple):
    """A graph in which node `i` covers code points `start[i]:end[i]` of text `text[i]`.

    `continues[i]` is true if only a space or joiner separates node `i` from node `i - 1`.
    """

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    continues: np.ndarray

    def nodes_in(self, text_id: int, span: Span) -> slice:
        """Return the slice of nodes that overlap `span` in the given text."""
        text_nodes = slice(*self.text.searchsorted([text_id, text_id + 1]))
        first = self.end[text_nodes].searchsorted(span.start, "right")
        last = self.start[text_nodes].searchsorted(span.end)
        return slice(text_nodes.start + first, text_nodes.start + last)


def build(
    texts: pa.Array, pattern_spans: list[list[Span]], common_words: pa.Array
) -> SkipChain:
    """Build the graph from `texts`, their pattern matches and the corpus's common words (most frequent first)."""
    words = split_words(
        replace_unicode_punctuation(texts), NOT_ALPHANUMERIC, lower=False
    )
    vocab = words.vocabulary.view(pa.large_string())
    lower_vocab = pc.utf8_lower(vocab)
    text_ids = words.text_numbers
    byte_ends = words.starts + pc.binary_length(vocab).to_numpy()[words.codes]
    start, end = _to_code_point_offsets(texts, text_ids, words.starts, byte_ends)
    shape = _word_shapes(vocab)[words.codes]
    word_keys = (
        text_ids << 32 | lower_vocab.dictionary_encode().indices.to_numpy()[words.codes]
    )
    in_match = _mark_matches(shape, text_ids << 32 | start, texts, pattern_spans)

    cue_words = pa.array([word for group in CUES.values() for word in group])
    cue = np.repeat([*range(1, _N_CUES), 0], [*map(len, CUES.values()), 1])[
        index_in(lower_vocab, cue_words)
    ][words.codes]
    position = np.arange(len(text_ids)) - words.bounds[text_ids]
    cue *= ~in_match
    is_link = (index_in(lower_vocab, pa.array(LINKING_WORDS)) >= 0)[words.codes]
    shape[cue > 0] = Shape.LOWER
    cue_lag1, cue_lag2, cue_lag3 = (
        np.roll(cue > 0, lag) & (position >= lag) for lag in (1, 2, 3)
    )
    is_candidate = (shape > Shape.CASELESS) | (
        cue_lag1 | cue_lag2 | cue_lag3 & np.roll(is_link, 2)
    ) & ~in_match
    matches_candidate = (
        index_in(pa.array(word_keys), pa.array(word_keys[is_candidate])) >= 0
    )
    nodes = np.flatnonzero(is_candidate | matches_candidate & ~in_match)

    prev_cue, *lagged_cues = (
        cue.take(nodes - lag, mode="clip") * (position[nodes] >= lag)
        for lag in (1, 2, 3)
    )
    earlier_cue = np.where(
        is_link.take(nodes - 2, mode="clip"), lagged_cues[1], lagged_cues[0]
    )
    gap = np.where(
        position[nodes] > 0,
        _gaps(words, byte_ends[nodes - 1], words.starts[nodes]),
        Gap.LINE_BREAK,
    )
    continues = (np.diff(nodes, prepend=-2) == 1) & (gap <= Gap.JOINER)
    family = _SHAPE_FAMILY[shape[nodes]]
    prev_family = _SHAPE_FAMILY[shape[nodes - 1]]
    in_chain = continues & (family != Shape.LOWER) & (prev_family != Shape.LOWER)
    same_shape = family == prev_family
    follows_link = is_link[nodes - 1]
    # Propagate a cue across a run of same-shape words, such as the digit groups of an account number.
    in_run = in_chain & same_shape
    run_start = np.maximum.accumulate(np.arange(len(nodes)) * ~in_run)
    earlier_cue = np.where(
        in_run,
        np.where(prev_cue > 0, prev_cue, earlier_cue * follows_link)[run_start],
        earlier_cue,
    )
    is_common = (index_in(lower_vocab, common_words) >= 0)[words.codes[nodes]]
    is_known_word = (
        index_in(
            pa.array(word_keys[nodes]),
            pa.array(word_keys[(shape == Shape.LOWER) & ~in_match]),
        )
        >= 0
    )
    is_known_word |= is_common

    shape = shape[nodes]
    evidence = (
        shape >= Shape.MAILBOX,
        prev_cue > 0,
        (earlier_cue > 0) & (follows_link | in_run),
    )
    # Words of one or two characters are too ambiguous to link, except in scripts where they can be full names.
    group_keys = np.where(
        (end[nodes] - start[nodes] > 2) | (shape == Shape.CASELESS),
        word_keys[nodes],
        -1 - nodes,
    )
    is_lower = shape == Shape.LOWER
    has_evidence = np.any(evidence, axis=0)
    is_informative = ~is_lower | evidence[1] & (gap == Gap.ASSIGNMENT)
    hubs = _find_hub_nodes(group_keys, 2 * is_informative + has_evidence)
    # Plain lowercase repeats get no shape weight if their hub is informative, so they cannot outweigh it.
    contributes = is_informative | ~is_informative[hubs]
    shape_weight = contributes / np.bincount(hubs, contributes)[hubs]
    properties = (
        (shape, is_known_word),
        (shape, gap),
        (shape, is_common),
        (prev_cue, shape),
        (prev_cue, gap),
        (earlier_cue, shape, follows_link),
    )
    features = (
        np.stack([*map(np.ravel_multi_index, properties, _FEATURE_TEMPLATES)])
        + _FEATURE_OFFSETS[:-1, None]
    )

    chain_nodes = np.flatnonzero(in_chain)
    skip_nodes = np.flatnonzero(hubs != np.arange(len(hubs)))
    same_spelling = (
        words.codes[nodes[skip_nodes]] == words.codes[nodes[hubs[skip_nodes]]]
    )
    is_function_word = (index_in(lower_vocab, common_words[:N_FUNCTION_WORDS]) >= 0)[
        words.codes[nodes]
    ] & is_lower
    skip_kinds = _FIRST_SKIP_KIND + np.where(
        is_function_word[skip_nodes], 2, same_spelling
    )
    edge_ends = np.concatenate(
        [[chain_nodes - 1, chain_nodes], [hubs[skip_nodes], skip_nodes]], axis=1
    )
    edge_kinds = np.concatenate(
        [2 * gap[chain_nodes] + same_shape[chain_nodes], skip_kinds]
    )
    graph = Graph(
        features,
        np.stack([shape_weight, shape_weight, evidence[0], evidence[1], *evidence[1:]]),
        edge_ends,
        edge_kinds,
    )
    return SkipChain(graph, text_ids[nodes], start[nodes], end[nodes], continues)


def _word_shapes(vocab: pa.Array) -> np.ndarray:
    n_bytes = pc.binary_length(vocab).to_numpy()
    predicates = (
        pc.ascii_is_decimal,
        pc.ascii_is_alnum,
        pc.ascii_is_alpha,
        pc.utf8_is_title,
        pc.utf8_is_upper,
    )
    is_decimal, is_alnum, is_alpha, is_title, is_upper = (
        predicate(vocab).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    has_upper, has_caseless = (
        pc.match_substring_regex(vocab, pattern).to_numpy(zero_copy_only=False)
        for pattern in (r"\p{Lu}", r"\p{Lo}")
    )
    is_mixed = is_alnum & ~is_alpha
    shape_masks = {
        Shape.MANY_DIGITS: is_decimal & (n_bytes > 4),
        Shape.DIGITS: is_decimal,
        Shape.LONG_MIXED: is_mixed & (n_bytes >= 16),
        Shape.MIXED: is_mixed,
        Shape.TITLE: is_title,
        Shape.UPPER: is_upper,
        Shape.MIXED_CASE: has_upper,
        Shape.CASELESS: has_caseless,
    }
    return np.select(list(shape_masks.values()), list(shape_masks), Shape.LOWER)


def _gaps(words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classify each gap between words by the highest-priority `Gap` type in its first three bytes."""
    return _BYTE_TO_GAP[
        words.data[np.minimum(starts + np.arange(3)[:, None], ends - 1)]
    ].max(axis=0)


def _to_code_point_offsets(
    texts: pa.Array, text_ids: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    data, bounds = concat_bytes(texts, b"\n")
    char_offsets = np.append(0, np.cumsum(data & 0xC0 != 0x80, dtype=np.int32))
    return [
        char_offsets[offsets] - char_offsets[bounds][text_ids]
        for offsets in byte_offsets
    ]


def _mark_matches(
    shape: np.ndarray,
    positions: np.ndarray,
    texts: pa.Array,
    pattern_spans: list[list[Span]],
) -> np.ndarray:
    """Return a mask of words inside pattern matches. Update `shape` in place to tag those that may recur elsewhere."""
    ranges = []
    for text_id, spans in enumerate(pattern_spans):
        text = texts[text_id].as_py() if spans else ""
        for kind, start, end in spans:
            ranges.append(
                (
                    text_id,
                    start,
                    end,
                    Shape.KNOWN_NUMBER if kind in ("card", "phone") else Shape.LOWER,
                )
            )
            if kind == "email":
                ranges.append((text_id, start, text.index("@", start), Shape.MAILBOX))
    text_id, start, end, match_shapes = np.array(ranges, np.int64).reshape(-1, 4).T
    first, last = positions.searchsorted([text_id << 32 | start, text_id << 32 | end])
    matched = concat_ranges(first, last - first)
    match_shapes = np.repeat(match_shapes, last - first)
    shape[matched] = np.where(
        (match_shapes == Shape.MAILBOX) & (shape[matched] > Shape.UPPER),
        Shape.LOWER,
        match_shapes,
    )
    return np.bincount(matched, minlength=len(shape)) > 0


def _find_hub_nodes(group_keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the index of the highest-ranked node in each node's group, breaking ties by first occurrence."""
    order = np.lexsort((-rank, group_keys))
    return order[group_keys[order].searchsorted(group_keys)]
