"""PII detection and masking using validated regex patterns, plus a CRF tagger for other kinds."""

from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import (
    Fields,
    column,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from roomtally.llm.pii_tagger import Span, PiiTagger


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# Regex and validator for each PII kind. (*SKIP) does not change the matches: it only stops the
# engine from retrying a long failed run at every character.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)

_PREFILTER_PATTERN = regex.compile("[0-9@]")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, is_learnt: boolean>>"
)


def detect_pii(
    documents: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start``, exclusive ``end``, ``is_learnt``.

    Offsets are in code points. For each of ``PATTERN_KINDS``, the regex contributes its leftmost
    non-overlapping matches that pass validation. Tagger spans are added unless contained in a
    regex span. Spans are sorted by start, then by kind with regex spans first.

    Null or empty texts have no spans. All rows are preserved, texts are never truncated, and no
    shuffle is required.
    """
    return with_struct_fields(
        documents,
        map_texts(
            text_or_empty(text_column),
            _SPANS_SCHEMA,
            partial(_detect_pii_in_chunk, tagger),
        ),
    )


def mask_pii(
    documents: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without
    PII, including nulls, and all other columns are unchanged.
    """
    masked = map_texts(
        text_or_empty(text_column), "text string", partial(_mask_pii_in_chunk, tagger)
    )["text"]
    return documents.withColumn(text_column, F.coalesce(masked, column(text_column)))


def _find_pattern_spans(text: str) -> list[Span]:
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _combine_spans(matched: list[Span], tagged: list[Span]) -> list[dict]:
    candidates = [(*span, False) for span in matched] + [
        (*span, True) for span in tagged
    ]
    combined, max_pattern_end = [], 0
    for start, end, kind, is_learnt in sorted(candidates, key=lambda span: span[0]):
        if not is_learnt:
            max_pattern_end = max(max_pattern_end, end)
        if not is_learnt or end > max_pattern_end:
            combined.append(
                {"kind": kind, "start": start, "end": end, "is_learnt": is_learnt}
            )
    return combined


def _detect_pii_in_chunk(tagger: PiiTagger, chunk: pa.Array) -> Fields:
    texts = chunk.to_pylist()
    return {
        "spans": list(
            map(_combine_spans, map(_find_pattern_spans, texts), tagger.spans(texts))
        )
    }


def _mask_pii_in_chunk(tagger: PiiTagger, chunk: pa.Array) -> Fields:
    texts_with_spans = zip(chunk, _detect_pii_in_chunk(tagger, chunk)["spans"])
    return {
        "text": [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    }


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
