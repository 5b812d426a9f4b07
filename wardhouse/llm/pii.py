"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Detection runs on both the raw and the deobfuscated text, and spans found in the latter are mapped
back to source offsets. This takes a single pass and needs no shuffle.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardhouse.llm.deobfuscation import Deobfuscated
from wardhouse.llm.tables import limit_text_batches, sanitize_text

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_CANDIDATE = re.compile(r"[0-9+(][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE = re.compile(
    r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
)
_BARE_NUMBER = re.compile("(?<![0-9+])[0-9]{9,15}(?![0-9])")
_SEQUENTIAL_DIGITS = "01234567890 09876543210"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "plain": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match in the source text. ``plain`` is true if a standard pattern matches it as is."""

    kind: str
    start: int
    end: int
    plain: bool


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii``: the ``kind``, ``start``, ``end`` and ``plain`` of each PII match in ``text``.

    Offsets are in code points of the source text, and ``end`` is exclusive. Spans are sorted by
    kind, in ``PII_KINDS`` order, then by offset, and may overlap. Each row is scanned in full and
    independently, so duplicate rows are preserved and empty input produces empty output. Null or
    empty text has no spans. An existing ``pii`` column is overwritten.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_pii_spans(text.as_py()) for text in texts], _SPANS_TYPE)

    limit_text_batches(docs.sparkSession)
    return docs.withColumn("pii", find_spans_udf(sanitize_text()))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the kind of the first span. Surrounding
    text, null and empty values, duplicate rows and other columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (text and _redact_text(text) for text in texts.to_pylist()), pa.string()
        )

    limit_text_batches(docs.sparkSession)
    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text")))


def find_pii_spans(text: str) -> list[Span]:
    """Return the plain PII spans in ``text``, plus any others found after deobfuscation."""
    deobfuscated = Deobfuscated(text)
    spans = [Span(*match, True) for match in _find_identifiers(text)]
    for kind, start, end in (
        *_find_identifiers(deobfuscated.text),
        *_find_local_phones(deobfuscated),
    ):
        spans.append(Span(kind, *deobfuscated.source_span(start, end), False))
    deduplicated = []
    max_end = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, not span.plain)):
        if span.plain or span.end > max_end[span.kind]:
            deduplicated.append(span)
        max_end[span.kind] = max(max_end[span.kind], span.end)
    return sorted(
        deduplicated,
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    yield from _find_emails(text)
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            for match in pattern.finditer(text, *candidate.span()):
                if is_valid(match[0]):
                    yield kind, *match.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield email spans by matching each domain and scanning backwards for the local part.

    A forward scan would take quadratic time on long words.
    """
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        has_local_part = start < domain.start()
        lower_bound = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield "email", start, domain.end()


def _find_local_phones(deobfuscated: Deobfuscated) -> Iterator[tuple[str, int, int]]:
    """Find phone numbers with no country code, either in national format or mostly spelled out."""
    for candidate in _NUMERIC_CANDIDATE.finditer(deobfuscated.text):
        for match in _NATIONAL_PHONE.finditer(
            deobfuscated.text, candidate.start(), candidate.end() + 1
        ):
            yield "phone", *match.span()
        for match in _BARE_NUMBER.finditer(deobfuscated.text, *candidate.span()):
            start, end = deobfuscated.source_span(*match.span())
            if end - start > 2 * len(match[0]) and match[0] not in _SEQUENTIAL_DIGITS:
                yield "phone", *match.span()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
