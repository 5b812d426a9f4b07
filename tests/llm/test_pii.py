"""All addresses and numbers in this file are synthetic test data."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    random_concatenations,
    find_plan_nodes,
)
from wardhouse.llm.deobfuscation import Deobfuscated
from wardhouse.llm.pii import PII_KINDS, find_pii, find_pii_spans, redact_pii
from wardhouse.llm.queries import pii_findings

OBFUSCATED_FRAGMENTS = ["one ", " at ", "[dot]", " dot ", "%40", "ﬃ", "\u200b"]
OBFUSCATED_FRAGMENTS += ["double ", "2O", " a b @ c . d e "]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[d] if i % 2 else d for i, d in enumerate(reversed(digits))) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_unobfuscated_spans_match_regex_reference():
    fragments = [
        "a",
        "b.c",
        "@",
        "@d.e",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "é",
        "😀",
        "one ",
        " at ",
    ]
    fragments += ["1", "25", "0255", "256", "4111", "1111 ", "1.2.", "555"]
    seen_kinds = set()
    for text in random_concatenations(fragments, 20_000, 30):
        plain_spans = [span[:3] for span in find_pii_spans(text) if span.plain]
        assert plain_spans == find_reference_pii_spans(text), text
        seen_kinds.update(span[0] for span in plain_spans)
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] mail [dot] example [dot] org"),
        ("email", "jo(AT)example(DOT)org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo.7 at mail.example.org"),
        ("email", "jo @ example.org"),
        ("email", "jo at example[.]org"),
        ("email", "jo&#64;example&#46;org"),
        ("email", "jо@ехаmрlе.оrg"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "j\u200bo@\u200bexam\u00adple.org"),
        ("email", "ﬁona@oﬃce.org"),
        ("email", "josé@example.org"),
        ("email", "j o @ e x a m p l e . o r g"),
        ("ip", "192.O.2.l7"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏"),
        ("card", "4l11 1111 1I11 111l"),
        ("phone", "+1 2O2 555 O143"),
        ("phone", "+1 202 triple 5 0143"),
        ("phone", "two oh two triple five oh one double four"),
        ("phone", "plus one, two oh two, Five Five Five, 0143"),
        ("phone", "+vier neun drei null fünf fünf fünf null eins zwei"),
        ("phone", "two zero two five five five zero one four three"),
        ("phone", "(202) 555-0143"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"😀 ﬂy… one two three \u200b words: {disguise}; the end"
    assert (kind, disguise) in [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org for more.",
        "We met at the dot com boom, at one point two years ago.",
        "Count: one two three four five six seven eight nine.",
        "Version 1.2.3 of 2024-01-15 costs 1,299.00, and 999.1.1.1 is no address.",
        "Clause 4.1.2.ii allows 10l of oil, a double 6 or a triple one, lol.",
        "Son 4111111 o 41111119, y a b c d e f g cuestan 3 @ 5.",
        "Привет, это обычный текст. Un deux trois, nous irons au bois.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text) == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS) | st.text(max_size=3)))
def test_source_spans_are_ordered_and_in_bounds(fragments):
    source = "".join(fragments)
    deobfuscated = Deobfuscated(source)
    source_spans = [
        deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
    ]
    assert source_spans == sorted(source_spans)
    assert all(0 <= start < end <= len(source) for start, end in source_spans)


@pytest.mark.parametrize(
    "filler",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "one ",
        " at ",
        "[",
        "é",
        "+1",
        "1o",
        "l.1",
        "a @ ",
        "double 1 ",
    ],
)
def test_scans_long_repetitive_text_in_linear_time(filler):
    text = filler * 200_000 + "; jo@example.org"
    start_time = time.process_time()
    assert ("email", len(text) - 14, len(text), True) in find_pii_spans(text)
    assert time.process_time() - start_time < 20


def test_redaction_masks_only_pii(spark):
    texts = [
        "Write to jo [at] example [dot] org or 192.0.2.1!",
        "+1 202 555 0143@a.b",
        "Clean é.",
        "",
        None,
    ]
    redacted = [
        row.text for row in redact_pii(create_documents_df(spark, texts)).collect()
    ]
    assert redacted == ["Write to [EMAIL] or [IP]!", "[PHONE]", "Clean é.", "", None]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None, 1), (1, b"", 1), (2, b"\xff a@b.c", 1), (2, b"\xff a@b.c", 1)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary, pii int")
    docs_df = docs_df.withColumn("text", docs_df.text.cast("string"))
    assert [[span[:3] for span in row.pii] for row in find_pii(docs_df).collect()] == [
        *([], []),
        *([("email", 2, 7)], [("email", 2, 7)]),
    ]
    assert find_pii(docs_df).columns == redact_pii(docs_df).columns == docs_df.columns
    assert (
        find_pii(docs_df.limit(0)).count() == redact_pii(docs_df.limit(0)).count() == 0
    )


def test_pii_findings_hashes_unobfuscated_spans_in_single_pass(spark, sample_dir):
    findings_df = pii_findings(spark, sample_dir)
    assert len(find_plan_nodes(findings_df, "ArrowEvalPython")) == 1
    findings_by_id = {row.doc_id: row for row in findings_df.collect()}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans, row = (
            find_reference_pii_spans(doc["text"]),
            findings_by_id[doc["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
