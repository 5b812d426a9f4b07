"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_concatenations,
    find_plan_nodes,
)
from wardhouse.llm.queries import secret_findings
from wardhouse.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)

RANDOM_KEY = "q7ZxK2mVb9TfR4wLc8NhY3dPs6GjU1aE"
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, texts, **options):
    return [
        row.secrets
        for row in scan_secrets(create_documents_df(spark, texts), **options).collect()
    ]


def test_pattern_findings_match_regex_reference(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
    ]
    fragments += ["AKIA", "Q7ZXK2MVB9TFR4W", "04dbebab91ab", "abc", "é", "😀", ".", "x"]
    texts = random_concatenations(fragments, 1500, 25)
    actual = [
        [span[:3] for span in spans if span.entropy is None]
        for spans in collect_secrets(spark, texts)
    ]
    assert actual == [find_reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_window_entropy_matches_brute_force(spark, character_class):
    def compute_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    window_size = character_class.window
    tokens = [
        "".join(
            rng.choices(
                character_class.alphabet[: rng.randint(1, 64)], k=window_size + extra
            )
        )
        for extra in range(60)
    ]
    entropy_df = create_documents_df(spark, tokens).select(
        max_window_entropy(F.col("text"), character_class)
    )
    expected = [
        max(
            compute_entropy(token[i : i + window_size])
            for i in range(len(token) - window_size + 1)
        )
        for token in tokens
    ]
    assert [row[0] for row in entropy_df.collect()] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_tokens_by_character_class_despite_padding(spark):
    texts = [
        f"😀 key {RANDOM_KEY}.",
        "z" * 200 + RANDOM_KEY + "z" * 200,
        "id 9233A8ECF7C5B09FE5949719B6D8",
        "seed JBSWY3DPEHPK7PXQMZ4TGRLN6VCU",
    ]
    assert [
        [span[:3] for span in spans] for spans in collect_secrets(spark, texts)
    ] == [
        [("entropy_base64", 6, 38)],
        [("entropy_base64", 0, 432)],
        [("entropy_hex", 3, 31)],
        [("entropy_base32", 5, 33)],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "blog/2024/how-vexingly-quick-daft-zebras-jump",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(collect_secrets(spark, false_positives))
    assert all(collect_secrets(spark, false_positives, allow_list=()))
    assert collect_secrets(spark, ["token=EXAMPLE"])[0][0].kind == "assign"


def test_high_entropy_token_inside_pattern_match_is_not_reported_twice(spark):
    assert [
        span[:3] for span in collect_secrets(spark, [f"secret: {RANDOM_KEY}"])[0]
    ] == [("assign", 0, 40)]


def test_scans_long_texts_without_truncation(spark):
    repeated_spans, trailing_spans = collect_secrets(
        spark, ["token=abcdef " * 20_000, "word " * 200_000 + RANDOM_KEY]
    )
    assert (len(repeated_spans), repeated_spans[-1].end) == (20_000, 259_999)
    assert [span[:3] for span in trailing_spans] == [
        ("entropy_base64", 1_000_000, 1_000_032)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, 1, 2),
        (1, "", 1, 2),
        (2, "token=abcdef", 1, 2),
        (2, "token=abcdef", 1, 2),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, secrets int, x int"
    )
    scanned_df = scan_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert not find_plan_nodes(scanned_df, "Python|Arrow|Pandas|Exchange")
    assert [len(row.secrets) for row in scanned_df.collect()] == [0, 0, 1, 1]
    assert scan_secrets(docs_df.limit(0)).count() == 0


def test_secret_findings_hashes_pattern_spans(spark, sample_dir):
    findings_by_id = {
        row.doc_id: row for row in secret_findings(spark, sample_dir).collect()
    }
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans, row = (
            find_reference_secret_spans(doc["text"]),
            findings_by_id[doc["doc_id"]],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS
        )
        assert row.spans == serialized_spans
