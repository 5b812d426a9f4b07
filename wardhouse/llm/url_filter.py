"""Allow or block URLs by rule, falling back to a classifier on host and path tokens.

Names are tokenized by ``word_segmentation`` and scored with multinomial naive Bayes. URLs that
differ only in digits, punctuation or query share a *shape*. Segmentation, training and scoring are
deduplicated by shape, so a host's weight depends on its distinct shapes, not its page count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.urls import url_host, url_path
from wardhouse.llm.word_segmentation import segment_names
from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import alias_columns
from wardhouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as gambling, pharma spam, adult content, advertising or piracy.
ABUSE_WORDS = (
    "bets betting casino casinos gambling jackpot poker roulette slots "
    "cialis pills steroids viagra "
    "adult escort escorts porn porno xxx "
    "ads adserver adware backlinks payday spam "
    "keygen torrent torrents warez"
).split()

# Fraction of each class's probability mass that is spread uniformly over the vocabulary.
SMOOTHING = 0.1
# Letter runs exceeding the maximum DNS label length are split into multiple names.
_LETTER_RUN_PATTERN = r"\p{L}{1,63}"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&\w{1,10};"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class NaiveBayes(NamedTuple):
    """A fitted model: the log odds of blocking are ``prior`` plus each ``word``'s ``weight``."""

    prior: float
    weights: DataFrame


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    lexicon: DataFrame,
    labelled: DataFrame | None = None,
    abuse_words: Sequence[str] = ABUSE_WORDS,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Adds or replaces ``host``, ``path``, ``rule`` (the longest match, ties broken by list order;
    null if none), ``verdict`` (from the rule, falling back to the classifier), ``host_words``,
    ``path_words`` and ``block_probability``.

    The classifier is trained on ``labelled`` (``url`` and ``blocked``). Without labels it is
    bootstrapped from ``pages``: hosts containing any of the ``abuse_words`` serve as positive
    examples, from which it learns co-occurring words.

    A URL that is null or has no ``://`` gets an empty host and path. The classifier allows these,
    along with any other URL that has no words or even odds. Duplicate rows are preserved, and
    empty input produces empty output.
    """
    shapes = _segment_shapes(pages, lexicon)
    if labelled is None:
        is_abusive = F.arrays_overlap("host_words", F.lit(list(abuse_words)))
        train_df = shapes.withColumn("blocked", is_abusive)
    else:
        labels = (
            labelled.select(_shape_hash(_url_letter_runs()).alias("shape"), "blocked")
            .dropna()
            .distinct()
        )
        train_df = _segment_shapes(labelled, lexicon).join(labels, "shape")
    scores = _with_log_odds(shapes, _train_naive_bayes(train_df))

    url = F.col("url")
    parsed_df = pages.select(
        F.struct("*").alias("page"),
        _shape_hash(_url_letter_runs()).alias("shape"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    predicted = F.when(
        (F.col("log_odds") > 0) & (F.size(_url_words()) > 0), BLOCK
    ).otherwise(ALLOW)
    new_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], predicted),
        "host_words": F.col("host_words"),
        "path_words": F.col("path_words"),
        "block_probability": 1 / (1 + F.exp(-F.col("log_odds"))),
    }
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_cols
    ]
    return lookup(parsed_df, scores, ["shape"]).select(
        *passthrough_cols, *alias_columns(**new_cols)
    )


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, tags and entities. Approximate, but sufficient for word counts."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def _url_letter_runs() -> Column:
    """Extract the letter runs of the URL's host and path as two arrays."""
    parts = (url_host(F.col("url")), url_path(F.col("url")))
    return F.array(
        *(
            F.regexp_extract_all(F.lower(part), F.lit(_LETTER_RUN_PATTERN), 0)
            for part in parts
        )
    )


def _shape_hash(letter_runs: Column) -> Column:
    return F.unhex(F.md5(F.to_json(letter_runs)))


def _url_words() -> Column:
    return F.concat("host_words", "path_words")


def _segment_shapes(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``host_words`` and ``path_words`` for each distinct ``shape``."""
    names = (
        urls.select(_url_letter_runs().alias("parts"))
        .distinct()
        .select(
            _shape_hash(F.col("parts")).alias("shape"),
            F.posexplode("parts").alias("part", "names"),
        )
        .select("shape", "part", F.posexplode_outer("names").alias("place", "name"))
    )

    def collect_words(part_index: int) -> Column:
        part_words = F.when(
            (F.col("part") == part_index) & F.col("name").isNotNull(),
            F.struct("place", "words"),
        )
        return F.flatten(F.sort_array(F.collect_list(part_words))["words"])

    segmented = lookup(names, segment_names(names.dropna(), lexicon), ["name"])
    shapes = segmented.groupBy("shape").agg(
        *alias_columns(host_words=collect_words(0), path_words=collect_words(1))
    )
    return materialize(shapes, "url-shapes")


def _train_naive_bayes(train_df: DataFrame) -> NaiveBayes:
    class_count_aggs = [
        F.count_if("blocked").alias(BLOCK),
        F.count_if(~F.col("blocked")).alias(ALLOW),
    ]
    num_blocked, num_allowed = train_df.agg(*class_count_aggs).first()
    tokens = train_df.select("blocked", F.explode(_url_words()).alias("word"))
    counts = materialize(
        tokens.groupBy("word").agg(*class_count_aggs), "url-word-counts"
    )
    totals = counts.agg(
        F.count("*"), F.sum(BLOCK).alias(BLOCK), F.sum(ALLOW).alias(ALLOW)
    ).first()

    def log_likelihood(verdict: str) -> Column:
        frequency = F.col(verdict) / (totals[verdict] or 1)
        return F.log((1 - SMOOTHING) * frequency + SMOOTHING / (totals[0] or 1))

    weights = counts.select(
        "word", (log_likelihood(BLOCK) - log_likelihood(ALLOW)).alias("weight")
    )
    return NaiveBayes(math.log((num_blocked + 1) / (num_allowed + 1)), weights)


def _with_log_odds(shapes: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add a ``log_odds`` column, ignoring out-of-vocabulary words."""
    tokens = shapes.select("shape", F.explode(_url_words()).alias("word"))
    weight_sums = (
        lookup(tokens, model.weights, ["word"])
        .groupBy("shape")
        .agg(F.sum("weight").alias("sum"))
    )
    log_odds = model.prior + F.coalesce("sum", F.lit(0.0))
    return shapes.join(weight_sums, "shape", "left").withColumn("log_odds", log_odds)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                alias_columns(
                    rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
                )
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
