"""Detect and mask PII with a character-level bidirectional LSTM and a CRF."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm import bilstm
from chartloom.llm.batches import (
    iter_batches,
    map_texts,
    text_or_empty,
    to_utf8_buffers,
    build_sliding_windows,
)
from chartloom.llm.crf import viterbi_decode
from chartloom.llm.learning import Weights, optimize_with_adam
from chartloom.llm.pii_rules import PII_KINDS, Span, is_plausible_span, rule_spans
from chartloom.llm.rows import deterministic_uniform, with_struct_fields

_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_DETECTIONS_ARROW_TYPE = pa.struct(
    {"rule_spans": _SPANS_ARROW_TYPE, "spans": _SPANS_ARROW_TYPE}
)

# Characters are encoded by class, so the model learns formats without memorizing actual PII.
# Padding maps to whitespace, non-ASCII to letters, and any unlisted character to the last class.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_letters,
    string.digits,
    *"@.-+_()[]",
    ",;:!?",
    "",
)
_STRIDE, _MARGIN = 256, 24
_WINDOWS_PER_BATCH = 384
_WINDOWS_PER_DECODING = 6144
_HIDDEN_UNITS = 8
_EXCERPT_CHARS = 120
_LESSON_CHARS = 96
_LESSONS_PER_STEP = 40

# Regex substitutions that rewrite a labelled span into other common formats of its kind.
_AUGMENTATION_RULES = {
    "email": [
        ("@", "[at]"),
        ("@", "(at)"),
        ("@", " [at] "),
        (r"[^A-Za-z@]+(?=.*@)", ""),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [(r"(\d{4})(?=\d)", r"\1 "), (r"(\d{4})(?=\d)", r"\1-")],
    "phone": [
        (r"^\+\d+ ", ""),
        (r"^\+\d+ \((\d+)\) ", r"\1-"),
        (r"[ ()-]+", " "),
        (r"[ ()-]+", "-"),
    ],
}
# Number formats that are not PII, used as negative examples.
_NON_PII_NUMBER_FORMATS = (
    "0",
    "00",
    "000",
    "0000",
    "00000",
    "0000000",
    "0.0",
    "00.00",
    "0.0.0",
    "0.00000",
    "0,000,000",
    "00 000",
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "0000-0000",
    "00:00",
    "(0000)",
    "[00]",
    "+0",
    "00%",
    "000-000",
    "0a00b0000c00d00e000f",
    "a0b0c000000d0e00",
)
_TRAILING_PUNCTUATION = ("", "", "", ".", ",", "!!", ")", '"')


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, len(_CHAR_CLASSES) - 1, np.uint8)
    table[128:] = _CHAR_CLASSES.index(string.ascii_letters)
    for class_id, chars in enumerate(_CHAR_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def _encode_char_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of every code point, and the offsets of each text."""
    data, byte_offsets = to_utf8_buffers(texts)
    is_continuation = data & 0xC0 == 0x80
    continuation_counts = np.searchsorted(np.flatnonzero(is_continuation), byte_offsets)
    return (
        _build_char_class_table()[data[~is_continuation]],
        byte_offsets - continuation_counts,
    )


@dataclass(frozen=True)
class SpanTagger:
    """A trained model that tags each character with one of `PII_KINDS`, or as non-PII."""

    weights: Weights

    def _tags(self, windows: np.ndarray) -> np.ndarray:
        batches = iter_batches(windows, _WINDOWS_PER_BATCH)
        emissions = np.hstack(
            [bilstm.compute_emissions(self.weights, batch.T) for batch in batches]
        )
        return viterbi_decode(emissions, self.weights["transitions"]).T

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans over the full length of each text.

        Overlapping windows are decoded independently, and each character takes its tag from the
        window where it has the most context. Runs of tags are then merged across windows, and a
        run with mixed tags gets its kind by majority vote.
        """
        char_classes, offsets = _encode_char_classes(texts)
        windows, window_offsets = build_sliding_windows(
            char_classes, offsets, _STRIDE, _MARGIN, padding=0
        )
        decoded = np.vstack(
            [
                self._tags(batch)
                for batch in iter_batches(windows, _WINDOWS_PER_DECODING)
            ]
        )
        center_tags = decoded[:, _MARGIN:-_MARGIN]
        spans = [[] for _ in texts]
        for text_idx in np.flatnonzero(
            np.logical_or.reduceat(center_tags.any(axis=1), window_offsets[:-1])
        ):
            tags = center_tags[
                window_offsets[text_idx] : window_offsets[text_idx + 1]
            ].ravel()
            tags = tags[: offsets[text_idx + 1] - offsets[text_idx]]
            boundaries = np.flatnonzero(
                np.diff(tags > 0, prepend=False, append=False)
            ).tolist()
            spans[text_idx] = [
                Span(PII_KINDS[np.bincount(tags[start:end]).argmax() - 1], start, end)
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
        return spans


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Add the `spans` found by the strict rules, as weak training labels for unannotated data."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(rule_spans, texts.to_pylist()), _SPANS_ARROW_TYPE, size=len(texts)
        )

    return with_struct_fields(
        docs, F.struct(map_texts(lambda: label_batch, _SPANS_TYPE).alias("spans"))
    )


def _sample_excerpts(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Sample an excerpt around one random span from each of at most `max_examples` texts."""
    span_idx = (deterministic_uniform(seed, "text") * F.size("spans")).cast("int")
    excerpt_start = F.greatest(F.get("spans", span_idx)["start"] - _MARGIN, F.lit(0))
    rows = (
        labelled_docs.filter(F.size("spans") > 0)
        .select(text_or_empty().alias("text"), "spans", excerpt_start.alias("origin"))
        .selectExpr(
            f"substring(text, origin + 1, {_EXCERPT_CHARS}) AS excerpt",
            f"transform(filter(spans, s -> s.end > origin AND s.start < origin + {_EXCERPT_CHARS}),"
            " s -> struct(s.kind, greatest(s.start - origin, 0) AS start, s.end - origin AS end))"
            " AS spans",
        )
        .distinct()
        .orderBy(deterministic_uniform(seed + 1, "excerpt"), "spans")
        .limit(max_examples)
        .collect()
    )
    excerpts = (
        (text, [Span(*span) for span in spans if span.kind in PII_KINDS])
        for text, spans in rows
    )
    return [
        (text, sorted(spans, key=lambda span: span.start))
        for text, spans in excerpts
        if spans
    ]


def _augment_excerpt(
    text: str, spans: list[Span], rng: Random
) -> Iterator[tuple[str, int]]:
    """Yield tagged segments, randomly cropping context and reformatting or replacing spans."""
    cursor = max(spans[0].start - rng.randrange(_MARGIN), 0)
    for kind, start, end in spans:
        span_text = text[max(start, cursor) : end]
        tag = PII_KINDS.index(kind) + 1
        draw = rng.random()
        if draw < 0.35:
            span_text = rng.choice(_NON_PII_NUMBER_FORMATS)
            tag = 0
        elif draw < 0.7:
            span_text = re.sub(*rng.choice(_AUGMENTATION_RULES[kind]), span_text)
        yield from (
            (text[cursor:start], 0),
            (span_text, tag),
            (rng.choice(_TRAILING_PUNCTUATION), 0),
        )
        cursor = max(cursor, end)
    yield text[cursor : cursor + rng.randrange(2, _MARGIN)] + " ", 0


def _build_training_window(
    excerpts: list[tuple[str, list[Span]]], rng: Random
) -> tuple[str, list[int]]:
    """Build one training window and its tags, concatenating excerpts to keep spans dense."""
    text, tags = "", []
    while len(text) < _LESSON_CHARS:
        for segment, tag in _augment_excerpt(*rng.choice(excerpts), rng):
            text += segment
            tags += [tag] * len(segment)
    return text[:_LESSON_CHARS], tags[:_LESSON_CHARS]


def train_span_tagger(
    labelled_docs: DataFrame, max_examples: int = 4000, steps: int = 600, seed: int = 0
) -> SpanTagger:
    """Train a tagger on the `spans` (kind, start, end) of at most `max_examples` `text` excerpts.

    Spans are used as is, reformatted, or replaced by non-PII numbers, so that the model
    generalizes beyond its labels. Rows without spans and spans of unknown kinds are ignored. With
    no training data, the tagger predicts no spans.
    """
    excerpts = _sample_excerpts(labelled_docs, max_examples, seed)
    rng = Random(seed)
    layer_sizes = len(_CHAR_CLASSES), _HIDDEN_UNITS, len(PII_KINDS) + 1
    weights = bilstm.init_weights(*layer_sizes, np.random.default_rng(seed))

    def compute_batch_gradients() -> Weights:
        texts, tags = zip(
            *(_build_training_window(excerpts, rng) for _ in range(_LESSONS_PER_STEP))
        )
        char_classes = _encode_char_classes(pa.array(texts))[0].reshape(len(texts), -1)
        gradients = bilstm.compute_gradients(
            weights, char_classes.T, np.transpose(tags)
        )
        global_norm = np.sqrt(
            sum((gradient**2).sum() for gradient in gradients.values())
        )
        return {
            name: gradient / max(global_norm, 1) for name, gradient in gradients.items()
        }

    if excerpts:
        optimize_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
    else:
        weights["output"][:], weights["prior"][0] = 0, 1
    return SpanTagger(weights)


def _combine_detections(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    """Return the rule spans, and their union with plausible tagged spans that do not overlap them."""
    rule_matches = rule_spans(text)
    if not tagged:
        return rule_matches, rule_matches
    covered = np.zeros(len(text), bool)
    for span in rule_matches:
        covered[span.start : span.end] = True
    extra_spans = [
        s
        for s in tagged
        if not covered[s.start : s.end].any() and is_plausible_span(s, text)
    ]
    return rule_matches, sorted(
        rule_matches + extra_spans,
        key=lambda span: (PII_KINDS.index(span.kind), span.start),
    )


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `rule_spans` for each full text, and `spans`, which also includes the tagger's spans.

    A tagged span is dropped if it fails validation, such as a card number with a bad check digit.
    Spans are in code points and ordered by kind, then start. Null and empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_combine_detections, texts.to_pylist(), tagger.find(texts))),
            _DETECTIONS_ARROW_TYPE,
        )

    return with_struct_fields(
        docs,
        map_texts(
            lambda: detect_batch, f"rule_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
        ),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(segments) + text[cursor:]


def mask_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace PII that the rules or the tagger detect in `text` with placeholders like `<EMAIL>`.

    Overlapping spans share the placeholder of the first span. A null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        tagged_texts = zip(texts.to_pylist(), tagger.find(texts))
        return pa.array(
            [
                _mask_spans(text, _combine_detections(text, tagged)[1])
                for text, tagged in tagged_texts
            ]
        )

    masked = F.when(F.col("text").isNotNull(), map_texts(lambda: mask_batch, "string"))
    return with_struct_fields(docs, F.struct(masked.alias("text")))
