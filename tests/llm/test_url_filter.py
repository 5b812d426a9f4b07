"""All URLs in this file are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, random_concatenations
from wardhouse.llm.queries import URL_RULES, url_verdicts
from wardhouse.llm.url_filter import SMOOTHING, filter_urls, extract_visible_text
from wardhouse.llm.vocabularies import read_whole_words
from wardhouse.llm.word_segmentation import build_lexicon, viterbi
from wardhouse.scratch import materialize


@pytest.fixture(scope="module")
def lexicon(spark):
    docs_df = create_documents_df(
        spark, ["Zorblax kettles, and more zorblax.", None, ""]
    )
    return materialize(build_lexicon(docs_df, read_whole_words()), "lexicon")


def run_url_filter(spark, lexicon, urls, rules=(), **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return filter_urls(pages_df, rules, lexicon, **options).orderBy("page_id").collect()


def test_viterbi_finds_most_probable_segmentation():
    log_probs = {"a": -3.1, "b": -2.9, "ab": -4.3, "ba": -6.7, "aab": -6.1, "bbb": -9.2}

    def compute_max_log_prob(text):
        scores = [
            p + compute_max_log_prob(text[len(word) :])
            for word, p in log_probs.items()
            if text.startswith(word)
        ]
        return max(scores, default=0)

    for text in random_concatenations("ab", 200, 10):
        words = viterbi(text, log_probs)
        assert "".join(words) == text
        assert sum(log_probs[word] for word in words) == pytest.approx(
            compute_max_log_prob(text)
        )
    assert viterbi("abxyzab", log_probs) == ["ab", "xyz", "ab"]


def test_lexicon_counts_only_visible_words(spark):
    html = '<p class="x">One two&amp;TWO</p><script>var t="</p>"</script> my.host <style>a{}'
    texts_df = create_documents_df(spark, [html]).select(
        extract_visible_text(F.col("text")).alias("text")
    )
    assert dict(build_lexicon(texts_df).collect()) == pytest.approx(
        {"one": math.log(1 / 6), "two": math.log(1 / 3)}
    )


def test_longest_matching_rule_takes_precedence(spark, lexicon):
    expected = {
        "https://Shop.COM/Any?x=/y": ("shop.com", "/Any", "com/", "allow"),
        "http://example.com/en/1#a": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "ftp://a.net/fr/?u=http://b.com/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://É.com?x": ("É.com", "", None, "allow"),
        "http://a.com:80/": ("a.com:80", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, lexicon, list(expected), URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_segments_and_classifies_concatenated_hostnames(spark, lexicon):
    hosts = [
        "bestonlinecasino",
        "buycheappills",
        "zorblaxkettles",
        "roadsandbridges",
        "citylibrary",
    ]
    rows = run_url_filter(spark, lexicon, [f"http://{host}.org/home" for host in hosts])
    assert [(" ".join(row.host_words[:-1]), row.verdict) for row in rows] == [
        ("best online casino", "block"),
        ("buy cheap pills", "block"),
        ("zorblax kettles", "allow"),
        ("roads and bridges", "allow"),
        ("city library", "allow"),
    ]


def test_naive_bayes_generalizes_to_unseen_urls(spark, lexicon):
    examples = [
        ("x://freemoney/money", True),
        ("x://gardennews", False),
        ("x://news", False),
    ]
    labelled_df = spark.createDataFrame(
        [*examples, (None, None)], "url string, blocked boolean"
    )
    rows = run_url_filter(
        spark, lexicon, ["x://daily/moneynews", "x://dailygarden"], labelled=labelled_df
    )

    def smoothed_prob(word_count):
        return (1 - SMOOTHING) * word_count / 3 + SMOOTHING / 4

    odds = (
        2
        / 3
        * smoothed_prob(2)
        * smoothed_prob(0)
        / (smoothed_prob(0) * smoothed_prob(2))
    )
    assert rows[0].path_words == ["money", "news"]
    assert rows[0].block_probability == pytest.approx(odds / (1 + odds))
    assert rows[1].block_probability < 0.1


def test_handles_edge_case_rows_and_column_name_collisions(spark, lexicon):
    urls = ["http://poker.org/1"] * 40 + [
        "",
        "://",
        "http://" + "news" * 3000 + "/" + "a/" * 3000,
    ]
    pages_df = spark.createDataFrame(
        [(url, 1, 2, 3) for url in urls], "url string, host int, shape int, page int"
    )
    rows = filter_urls(pages_df, (), lexicon).collect()
    assert sorted((row.verdict, row.shape, row.page) for row in rows) == (
        [("allow", 2, 3)] * 3 + [("block", 2, 3)] * 40
    )
    assert filter_urls(pages_df.limit(0), URL_RULES, lexicon).count() == 0


def test_url_verdicts_classifies_every_page(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
        assert row.block_probability > 0.5 or "casino" not in row.host
