"""All WARC records in this file are synthetic test data; some are intentionally corrupt."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from wardhouse.llm.revisits import resolve_revisits
from wardhouse.llm.urls import canonical_url
from wardhouse.llm.warc import parse_records, read_warc_files

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(name, url, second, warc_type, status, headers=(), body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_date = (
        "never"
        if second is None
        else f"2025-01-01T00:{second // 60:02}:{second % 60:02}Z"
    )
    header_lines = [
        "WARC/1.1",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {url}",
    ]
    header_lines += [
        f"WARC-Date: {warc_date}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block


def response(name, url, second, *headers, status=200, fields=()):
    return record(name, url, second, "response", status, headers, name.encode(), fields)


def revisit(name, url, second, *headers, fields=()):
    return record(name, url, second, "revisit", 304, headers, fields=[PROFILE, *fields])


def parse_warc_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_canonical_urls(spark):
    expected = {
        "HTTP://User@Host.Example.:80": "http://host.example/",
        "https://host:443/a/./b/../C?b=2&utm_source=x&a=1&#top": "https://host/a/C?a=1&b=2",
        "https://host:80/%7euser/%2f%zz%?q=%c3%a9": "https://host:80/~user/%2F%zz%?q=%C3%A9",
        "http://host/../a//.b/c/..": "http://host/a//.b/",
        "http://host/?gclid=1": "http://host/",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_payloads_round_trip_including_embedded_warc_records(spark, tmp_path, pack):
    nested_payload = b"\xff\x00\r\n\r\n" + response("inner", "http://a/", 0)
    bodies = [
        b"",
        nested_payload,
        b"long " * 2_000_000,
        random.Random(0).randbytes(5000),
    ]
    records = [
        record(str(n), "http://a/", n, "response", 200, body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(pack(raw + b"\r\n\r\n") for raw in records)[:-2000]
    )
    rows = parse_records(read_warc_files(spark, str(tmp_path))).collect()
    assert [row.payload for row in rows[:3]] == bodies[:3]
    assert [row.is_whole for row in rows] == [True, True, True, False]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    def build_member(name, body, level=9):
        record_bytes = (
            record(name, "http://a/", 0, "response", 200, body=body) + b"\r\n\r\n"
        )
        return gzip.compress(record_bytes, level)

    random_bytes = random.Random(1).randbytes(60_000)
    small_member = build_member("bad", b"some words " * 99)
    large_member = build_member("bad", b"long " * 8_000_000)
    corrupt_members = [
        small_member[:30] + b"\xff" * 20 + small_member[50:],
        build_member("bad", b"true", level=0).replace(b"true", b"lies"),
        large_member[:-8] + bytes(8),
        b"not gzip \x1f\x8b\x08 at all",
        build_member("bad", random_bytes, level=0)[:1000],
    ]
    members = [
        build_member(str(n), b"sound") + suffix
        for n, suffix in enumerate([*corrupt_members, bytes(50)])
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc_files(spark, str(tmp_path))
    valid_rows = (
        parse_records(records_df)
        .filter("is_whole")
        .select("record_id", "payload")
        .collect()
    )
    assert valid_rows == [(str(n), b"sound") for n in range(6)]
    corrupt_rows = records_df.filter(
        ~F.col("record").startswith(F.lit(b"WARC/"))
    ).collect()
    assert [row.record for row in corrupt_rows] == corrupt_members


def test_records_may_span_gzip_members(spark, tmp_path):
    content = b"".join(response(str(n), "http://a/", n) + b"\r\n\r\n" for n in range(9))
    members = (gzip.compress(content[i : i + 70]) for i in range(0, len(content), 70))
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"").join(members))
    rows = parse_records(read_warc_files(spark, str(tmp_path))).collect()
    assert [(row.payload, row.is_whole) for row in rows] == [
        (b"%d" % n, True) for n in range(9)
    ]


def test_parses_http_with_lf_or_crlf_line_endings(spark):
    bodies = [b"", b"\r\n\xff one\n\ntwo\r\n\r\nthree", b"\none\r\n\r\ntwo\n\nthree"]
    blocks = [
        line_end.join([b"HTTP/1.0 200 OK", b"A: 1,", b" 2", b"B: 3", blank_line + body])
        for line_end in (b"\n", b"\r\n")
        for blank_line in (b"\n", b"\r\n")
        for body in bodies
    ]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b" % (len(block), block)
        for block in blocks
    ]
    rows = parse_warc_records(spark, records).select("headers", "payload").collect()
    assert rows == [([("A", "1, 2"), ("B", "3")], body) for body in bodies] * 4


def test_as_of_join_matches_brute_force_with_skewed_url(spark):
    rng, captures = random.Random(7), []
    for i in range(600):
        url = "http://hot/" if i % 3 else f"http://site{rng.randrange(30)}/"
        captures.append(
            (
                rng.randrange(200),
                f"r{i:03}",
                url,
                rng.random() < 0.03 + ("site" in url) / 2,
            )
        )
    records = [
        (response if is_response else revisit)(name, url, second)
        for second, name, url, is_response in captures
    ]
    expected = {}
    for second, name, url, is_response in captures:
        prior_responses = [
            other
            for other in captures
            if other[3] and other[2] == url and other[0] < second
        ]
        if not is_response:
            expected[name] = (
                max(prior_responses)[1].encode() if prior_responses else None
            )
    resolved = (
        resolve_revisits(parse_warc_records(spark, records))
        .select("record_id", "payload")
        .collect()
    )
    assert sorted(resolved) == sorted(expected.items())


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = [
        (['ETag: "1"', monday], ['etag: "1"', tuesday], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        ([monday], ['ETag: "1"', monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        ([monday], ['ETag: "1"'], "unverified"),
        ([monday], [], "resolved"),
    ]
    records = [
        response(
            "old", "http://digest/", 0, monday, fields=["WARC-Payload-Digest: sha1:A"]
        ),
        revisit(
            "8", "http://digest/", 1, monday, fields=["WARC-Payload-Digest: sha1:B"]
        ),
    ]
    for i, (original_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("old", f"http://{i}/", 0, *original_headers),
            revisit(str(i), f"http://{i}", 1, *revisit_headers),
        ]
    rows = (
        resolve_revisits(parse_warc_records(spark, records))
        .orderBy("record_id")
        .collect()
    )
    assert [row.outcome for row in rows] == [
        *(case[2] for case in cases),
        "validator_mismatch",
    ]
    assert all((row.payload == b"old") == (row.outcome == "resolved") for row in rows)


def test_revisit_updates_only_allowed_headers(spark):
    original_headers = [
        "Content-Type: text/html;\r\n charset=x",
        "Cache-Control: a",
        "cache-control: b",
        "Vary: old",
    ]
    revisit_headers = [
        "CACHE-CONTROL: c",
        "Content-Type: x",
        "Set-Cookie: y",
        "Connection: Vary",
        "Vary: new",
        "Age: 1",
    ]
    records = [
        response("old", "http://a/", 0, *original_headers),
        response("new", "http://A/#x", 1, *revisit_headers, status=304),
    ]
    row = resolve_revisits(parse_warc_records(spark, records)).first()
    assert (row.status, row.original_id) == (200, "old")
    assert row.headers == [
        ("Content-Type", "text/html; charset=x"),
        ("Vary", "old"),
        ("CACHE-CONTROL", "c"),
        ("Age", "1"),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    url = "http://a/"
    records = [
        None,
        b"",
        b"\xffjunk",
        response("full", url, 0),
        response("full", url, 0),
    ]
    records += [response("error", url, 1, status=500), response("cut", url, 2)[:-1]]
    records += [
        response("marked", url, 3, fields=["WARC-Truncated: length"]),
        response("same", url, 9),
    ]
    records += [
        revisit("a", url, 9),
        revisit("a", url, 9),
        revisit("b", url, None),
        revisit("c", "", 9),
    ]
    records_df = parse_warc_records(spark, records).withColumns(
        {"row": F.lit(1), "url": F.lit(2)}
    )
    assert sorted(
        resolve_revisits(records_df).select("record_id", "outcome", "payload").collect()
    ) == [
        *[("a", "resolved", b"full")] * 2,
        *[("b", "no_original", None), ("c", "no_original", None)],
    ]
    assert resolve_revisits(records_df.limit(0)).count() == 0
