"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm import bilstm, pii
from chartloom.llm.crf import viterbi_decode
from chartloom.llm.pii_rules import rule_spans
from tests.compare import values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    numeric_gradient,
    random_text,
    with_colliding_columns,
)

CARD_NUMBER = "4111111111111111"


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


def generate_pii(rng: random.Random, kind: str) -> str:
    randrange = rng.randrange
    card_prefix = f"4{randrange(10**14):014}"
    return {
        "email": f"{random_text(rng, 1)}.{randrange(99)}@mail{randrange(9)}.example.org",
        "ip": ".".join(str(randrange(256)) for _ in range(4)),
        "card": next(
            card_prefix + digit
            for digit in "0123456789"
            if passes_luhn(card_prefix + digit)
        ),
        "phone": f"+1 ({randrange(200, 999)}) 555-{randrange(10**4):04}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 20)} {generate_pii(rng, kind)} {random_text(rng, 20)}"
        for kind in [*REFERENCE_RULES] * 60
    ]
    return pii.train_span_tagger(
        pii.label_by_rules(make_documents(spark, [*texts, None, "", CARD_NUMBER]))
    )


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(emissions))
    }


def test_linear_time_rules_match_reference_regexes(draw):
    parts = [
        *"@@.. -+(_é٣a1",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "256",
        "0007",
        CARD_NUMBER,
        "+1 555 0100",
    ]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert rule_spans(text) == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
    assert rule_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 20, 3))
    transitions = rng.normal(size=(3, 3))
    for window, path in enumerate(viterbi_decode(emissions, transitions).T):
        scores = path_scores(emissions[:, window], transitions)
        assert tuple(path) == max(scores, key=scores.get)


def test_analytic_gradients_match_numeric_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: v.astype(float) for name, v in bilstm.init_weights(4, 3, 3, rng).items()
    }
    symbols = rng.integers(4, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def loss() -> float:
        emissions = bilstm.compute_emissions(weights, symbols)
        scores = [
            path_scores(emissions[:, window], weights["transitions"])
            for window in (0, 1)
        ]
        return sum(
            np.logaddexp.reduce([*s.values()]) - s[tuple(t)]
            for s, t in zip(scores, tags.T)
        )

    for name, gradient in bilstm.compute_gradients(
        weights, symbols, tags, leak=0
    ).items():
        expected = [
            numeric_gradient(loss, weights[name], idx)
            for idx in np.ndindex(gradient.shape)
        ]
        assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_tagger_alone_finds_unseen_spans_across_window_boundaries(tagger, draw):
    texts, expected = [], []
    for start, kind in zip(range(220, 300), itertools.cycle(REFERENCE_RULES)):
        pii_value = generate_pii(draw, kind)
        texts.append(
            f"{random_text(draw, 99, 'aé語😀')[: start - 1]} {pii_value} {random_text(draw, 60)}"
        )
        expected.append([(kind, start, start + len(pii_value))])
    assert (
        np.mean([a == b for a, b in zip(tagger.find(pa.array(texts)), expected)]) > 0.9
    )


def test_masks_alternate_formats_but_not_non_pii_numbers(spark, tagger):
    non_pii_text = (
        "in 2019 we paid 1,250,000 for version 2.0.1 under order 4111111111111112 today"
    )
    cases = {
        "please call (415) 555-0134 or write to jo[at]mail.example.org today": (
            "please call <PHONE> or write to <EMAIL> today"
        ),
        f"{CARD_NUMBER}@example.org": "<EMAIL>",
        non_pii_text: non_pii_text,
        "": "",
        None: None,
    }
    masked_df = pii.mask_pii(make_documents(spark, list(cases)), tagger)
    assert values(masked_df) == [*enumerate(cases.values())]


def test_detect_pii_handles_edge_case_rows_and_untrained_tagger(spark, tagger):
    texts = [None, "", "😀 " * 600_000 + "10.0.0.1", CARD_NUMBER, CARD_NUMBER]
    docs = with_colliding_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 3], spans=["old"] * 5)
    )
    untrained_tagger = pii.train_span_tagger(pii.label_by_rules(docs.limit(0)))
    for model in (tagger, untrained_tagger):
        rows = pii.detect_pii(docs, model).drop("text").collect()
        expected = [[], [], [("ip", 1_200_000, 1_200_008)], *[[("card", 0, 16)]] * 2]
        assert (
            [row.spans for row in rows] == [row.rule_spans for row in rows] == expected
        )
        assert_colliding_columns_preserved(rows)
    assert pii.detect_pii(docs.limit(0), tagger).isEmpty()
