"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet before the next one reads it, so losing an executor recomputes
at most one stage's tasks. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.jaccard_join import drop_near_duplicates
from wardhouse.llm.language_id import filter_by_language_score, train_language_model
from wardhouse.llm.mixing import calibrate_mix, draw_mix
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.pii import redact_pii
from wardhouse.llm.queries import MIX_MARGINALS, MIX_TOKEN_SHARE
from wardhouse.llm.tables import read_table
from wardhouse.llm.topics import with_token_count_and_topic
from wardhouse.scratch import materialize_result, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, and fill in missing labels."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact emails, IP addresses, card numbers and phone numbers, including obfuscated ones."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    nested_df = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "lang", "text"
    )
    enriched_df = with_token_count_and_topic(nested_df)
    mix = calibrate_mix(enriched_df, MIX_MARGINALS, MIX_TOKEN_SHARE)
    return draw_mix(enriched_df, mix).filter("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing intermediate results."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
        if stage_index:
            release(previous_df)
    return docs
