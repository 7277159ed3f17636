"""All addresses, phone numbers and card numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellflow.llm import pii, queries
from dwellflow.llm.pii_formats import generate_synthetic_examples, with_negative_example
from dwellflow.llm.pii_patterns import Span, find_rule_based_spans, passes_luhn
from dwellflow.llm.segments import FEATURE_BITS, TokenBatch
from dwellflow.llm.span_crf import Lattice, SpanTagger, best_segmentation
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows

CARD_NUMBER = "4111111111111111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é1٣",
    "a@b.c",
    "0.0",
    "255.",
    "256",
    "0007",
    "+1 555",
    "5550123",
    CARD_NUMBER,
]


@pytest.fixture(scope="module")
def tagger(frames) -> SpanTagger:
    return pii.train_tagger(
        frames.of([(1, "write to ann@mail.example today"), (2, None)], DOCS_SCHEMA)
    )


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def path_score(path: list[tuple], transitions: np.ndarray) -> float:
    transition_scores = (
        transitions[prev[2], curr[2]]
        for prev, curr in pairwise(path)
        if curr[1] == prev[0] + 1
    )
    return sum(entity[3] for entity in path) + sum(transition_scores)


def all_path_scores(
    entities: list[tuple], transitions: np.ndarray, max_entities: int
) -> list[float]:
    paths = (
        path
        for count in range(max_entities + 1)
        for path in combinations(sorted(entities), count)
    )
    return [
        path_score(path, transitions)
        for path in paths
        if all(a[0] < b[1] for a, b in pairwise(path))
    ]


def test_luhn_checksum():
    numbers = (CARD_NUMBER, "378282246310005", "4111111111111112")
    assert [passes_luhn(list(map(int, number))) for number in numbers] == [
        True,
        True,
        False,
    ]


@settings(max_examples=800, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    expected = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    assert find_rule_based_spans(text) == sorted(expected, key=lambda span: span[1])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_vectorized_card_validation_matches_scalar_reference(texts):
    tokens = TokenBatch(texts)
    ((first, last, _),) = tokens.candidates(8, np.empty(0, int))
    text_ids = tokens.text_of(first)
    spans = zip(
        text_ids,
        tokens.start[first] - tokens.origins[text_ids],
        tokens.end[last] - tokens.origins[text_ids],
    )
    expected = [
        is_valid("card", texts[text_id][start:end]) for text_id, start, end in spans
    ]
    assert tokens.is_card_number(first, last).tolist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    transitions = np.random.default_rng(seed).normal(0, 2, (2, 2))
    starts = rng.choices(range(8), k=10)
    entities = [
        (start + rng.randrange(3), start, rng.randrange(2), rng.gauss(0, 2))
        for start in starts
    ]
    best_path = best_segmentation(entities, transitions.tolist())
    assert path_score(best_path, transitions) == pytest.approx(
        max(all_path_scores(entities, transitions, 8))
    )


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        "feature": rng.normal(0, 0.3, (1 << FEATURE_BITS, 2)),
        "transition": rng.normal(size=(2, 2)),
    }
    model = SpanTagger(("a", "b"), 3, weights)
    text = "x 1 2."
    ((first, last, features),) = TokenBatch([text]).candidates(3, np.empty(0, int))
    entities = [
        (last[row], first[row], kind, score)
        for (row, kind), score in np.ndenumerate(model.scores(features))
    ]
    log_partition = np.logaddexp.reduce(
        all_path_scores(entities, weights["transition"], 2)
    )
    assert Lattice(model, [(text, [])]).loss_and_gradients()[0] == pytest.approx(
        log_partition
    )

    lattice = Lattice(model, [(text, [Span("b", 0, 3), Span("a", 4, 5)]), ("7", [])])
    loss, gradients = lattice.loss_and_gradients()
    params = [("transition", index) for index in np.ndindex(2, 2)] + [
        ("feature", (row, 1)) for row in features[0]
    ]
    for name, index in params:
        weights[name][index] += 1e-6
        assert (lattice.loss_and_gradients()[0] - loss) / 1e-6 == pytest.approx(
            gradients[name][index], abs=1e-4
        )
        weights[name][index] -= 1e-6


def test_exact_match_accuracy_on_held_out_examples(tagger):
    texts, spans = zip(*generate_synthetic_examples(1500, seed=1))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tagger.tag(texts, [[]] * 1500), spans)
            ]
        )
        >= 0.98
    )


def test_long_number_without_context_cue_is_tagged_only_if_luhn_valid(tagger):
    rng = random.Random(0)
    numbers = [
        str(rng.randrange(10 ** (digits - 1), 10**digits))
        for digits in range(14, 20)
        for _ in range(100)
    ]
    predictions = tagger.tag(
        [f"it was {number} or so" for number in numbers], [[]] * len(numbers)
    )
    assert [bool(spans) for spans in predictions] == [
        is_valid("card", number) for number in numbers
    ]


def test_negative_example_is_added_only_for_numbers_without_context_cue():
    card = Span("card", 5, 21)
    email = Span("email", 5, 10)
    assert with_negative_example(f"then {CARD_NUMBER}.", card) == [
        (f"then {CARD_NUMBER}.", [card]),
        ("then 4111111111111112.", []),
    ]
    assert with_negative_example(f"VISA {CARD_NUMBER}.", card) == [
        (f"VISA {CARD_NUMBER}.", [card])
    ]
    assert with_negative_example("then a@b.c", email) == [("then a@b.c", [email])]


def test_redacts_pii_missed_by_patterns_and_preserves_other_text(frames, tagger):
    redactions = {
        "😀 mail jo.7@post.example, or 10.0.0.1.": "😀 mail [EMAIL], or [IP].",
        "ring (020) 555-0199 or tel 0205550199 now": "ring [PHONE] or tel [PHONE] now",
        "mistyped 4111 1111 1111 1112 here": "mistyped [CARD] here",
        "by card 4111111111111112 today": "by card [CARD] today",
        f"two {CARD_NUMBER} {CARD_NUMBER} cards": "two [CARD] [CARD] cards",
        "both +1 (826) 555-0181 192.0.2.204 together": "both [PHONE] [IP] together",
        f"overlap {CARD_NUMBER}@post.example end": "overlap [EMAIL] end",
        "1 " * 30_000
        + "x" * 100_000
        + " a@b.example": "1 " * 30_000
        + "x" * 100_000
        + " [EMAIL]",
    }
    non_pii_texts = [
        "Licensed under version 2.0. See 3.1.4, pages 12-19 (2021).",
        "On 2024-03-17 at 10:42:07 we sold 1,250,000 for $19.99, up 15%; id 1710672127.",
        "your order 4111111111111112 has left",
        'commit "9f2c4e7a1b0d3856c7e9a2f4b6d8013579ace246" by @someone',
        "",
        None,
    ]
    texts = [*redactions, *redactions, *non_pii_texts]
    docs_df = with_extra_columns(
        frames.of([(None, text, -1) for text in texts], f"{DOCS_SCHEMA}, n_chars long"),
        "new_text",
        "spans",
    )
    expected = [
        (redactions[text], len(redactions[text])) if text in redactions else (text, -1)
        for text in texts
    ]
    redacted_df = pii.redact_pii(docs_df, tagger, "n_chars")
    assert redacted_df.schema == docs_df.schema
    assert rows(redacted_df) == sort_rows(
        (None, *row, *["extra"] * 3) for row in expected
    )


def test_query_counts_rule_based_spans_and_lists_all_spans(
    spark, tmp_path, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "train_tagger", lambda _: tagger)
    docs = [
        (1, f"é😀 {CARD_NUMBER}@b.example or (020) 555-0199 at 1.2.3.4"),
        *EDGE_CASE_DOCS,
    ]
    rule_spans = "email:3:29,card:3:19,ip:51:58"
    all_spans = "email:3:29,card:3:19,phone:33:47,ip:51:58"
    expected = [(1, 1, 1, 1, 0, sha256(rule_spans.encode()).hexdigest(), all_spans)]
    expected += [
        (doc_id, 0, 0, 0, 0, sha256().hexdigest(), "") for doc_id, _ in EDGE_CASE_DOCS
    ]
    assert rows(
        queries.personal_data_spans(spark, write_corpus(tmp_path, {"documents": docs}))
    ) == sort_rows(expected)


def test_empty_table(frames, tagger):
    assert pii.detect_pii(
        with_extra_columns(frames.of([], DOCS_SCHEMA), "spans"), tagger
    ).isEmpty()
