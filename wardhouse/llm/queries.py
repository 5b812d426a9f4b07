"""Jobs that run the operators on a directory of Parquet tables with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.approximate_search import build_index, nearest_neighbours
from wardhouse.llm.exact_search import top_inner_products
from wardhouse.llm.jaccard_join import jaccard_components
from wardhouse.llm.language_id import identify_languages, train_language_model
from wardhouse.llm.mixing import Marginal, calibrate_mix, draw_mix
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.pii import PII_KINDS, find_pii
from wardhouse.llm.secret_scan import RULES, scan_secrets
from wardhouse.llm.spans import count_kind, format_spans
from wardhouse.llm.tables import read_table
from wardhouse.llm.topics import with_token_count_and_topic
from wardhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    extract_visible_text,
)
from wardhouse.llm.vocabularies import read_whole_words
from wardhouse.llm.word_segmentation import build_lexicon
from wardhouse.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# The source distribution is flattened the most and the topic distribution the least.
MIX_MARGINALS = (Marginal("source", 0.5), Marginal("lang", 0.7), Marginal("topic", 0.9))
MIX_TOKEN_SHARE = 0.6
VECTORS_PER_QUERY = 100


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of rule-based secret matches, plus all spans, per document."""
    docs = scan_secrets(read_table(spark, data_dir, "documents"))
    rule_matches = F.filter("secrets", lambda span: span.entropy.isNull())
    return _span_report(
        docs, rule_matches, F.col("secrets"), [rule.kind for rule in RULES]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict, segmenting hostnames with a lexicon built from all pages."""
    pages = read_table(spark, data_dir, "pages")
    lexicon = build_lexicon(
        pages.select(extract_visible_text(F.col("html")).alias("text")),
        read_whole_words(),
    )
    return filter_urls(pages.select("page_id", "url"), URL_RULES, lexicon).select(
        *("page_id", "host", "path", "rule", "verdict"),
        F.array_join("host_words", " ").alias("host_words"),
        "block_probability",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in its packed sequence."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, payload=[F.crc32("ids").alias("ids_crc32")])


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantised inner product for every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, _query_vectors(vectors))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    docs = with_token_count_and_topic(read_table(spark, data_dir, "documents"))
    docs = materialize(
        docs.select("doc_id", "source", "lang", "topic", "tokens"), "described"
    )
    return draw_mix(docs, calibrate_mix(docs, MIX_MARGINALS, MIX_TOKEN_SHARE))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the hash index for the 10 approximate nearest neighbours of every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors, queries_per_vector=1 / VECTORS_PER_QUERY)
    return nearest_neighbours(index, _query_vectors(vectors))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of plain PII matches, plus all spans, per document."""
    docs = find_pii(read_table(spark, data_dir, "documents"))
    return _span_report(
        docs, F.filter("pii", lambda span: span.plain), F.col("pii"), PII_KINDS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def _query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % VECTORS_PER_QUERY == 0)


def _span_report(
    docs: DataFrame, base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return docs.select(
        "doc_id", base_spans.alias("base"), all_spans.alias("spans")
    ).select(
        "doc_id",
        *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


# DuckDB reference queries for two of the jobs, written for clarity rather than scale.
TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY 1, 2),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""
