import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import collect_sorted_rows
from wardhouse.scratch import materialize

PLANTED_ID_OFFSET = 1_000_000


@pytest.fixture(scope="module")
def corpus_dir(spark, data_root, tmp_path_factory):
    """Write the sample corpus plus synthetic documents, including an obfuscated email address."""
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    longest_text = docs.filter("lang = 'en'").orderBy(F.desc("n_chars")).first().text
    reversed_text = " ".join(reversed(longest_text.split()))
    texts = [
        None,
        "12345 !!!",
        "散歩しましょう",
        f"{longest_text} more",
        f"{reversed_text} jo [at] example [dot] org",
    ]
    rows = [
        (PLANTED_ID_OFFSET + i, text, None, None, None) for i, text in enumerate(texts)
    ]
    synthetic_df = spark.createDataFrame(
        [*rows, rows[-1], (None, reversed_text, "en", "x", 1)], docs.schema
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    colliding_columns = {
        name: F.lit("x") for name in ("score", "tokens", "topic", "sampled", "document")
    }
    docs.union(synthetic_df).withColumns(colliding_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    results = {"input": spark.read.parquet(f"{corpus_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, [*results.values()][-1], corpus_dir), name
        )
    return results


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_stages_before_packing_preserve_schema(after):
    *document_dfs, _ = after.values()
    assert all(docs.dtypes == after["input"].dtypes for docs in document_dfs)


def test_language_filter_drops_only_unknown_languages(after):
    dropped_ids = (
        collect_texts_by_id(after["input"]).keys()
        - collect_texts_by_id(after["language_id"]).keys()
    )
    assert dropped_ids == {
        PLANTED_ID_OFFSET,
        PLANTED_ID_OFFSET + 1,
        PLANTED_ID_OFFSET + 2,
    }


def test_deduplication_keeps_one_document_per_group(after):
    deduplicated_texts = collect_texts_by_id(after["near_duplicates"])
    assert (
        PLANTED_ID_OFFSET + 3 not in deduplicated_texts
        and PLANTED_ID_OFFSET + 4 in deduplicated_texts
    )
    assert (
        len(set(deduplicated_texts.values())) == after["near_duplicates"].count() > 150
    )


def test_redacts_pii_and_leaves_other_texts_unchanged(after):
    original = collect_texts_by_id(after["near_duplicates"])
    redacted = collect_texts_by_id(after["pii"])
    assert redacted[PLANTED_ID_OFFSET + 4].endswith(" [EMAIL]")
    assert not any("@" in text for text in redacted.values())
    assert all(
        redacted[doc_id] == text or "[" in redacted[doc_id]
        for doc_id, text in original.items()
    )
    assert after["pii"].filter("n_chars != length(text)").count() == 0


def test_packs_exactly_the_sampled_documents(spark, after, corpus_dir):
    sampled_texts = collect_texts_by_id(after["mixing"])
    assert 0.4 < len(sampled_texts) / after["pii"].count() < 0.8
    assert {row.doc_id for row in after["packing"].collect()} == sampled_texts.keys()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(after["packing"])


def test_empty_corpus_produces_no_sequences(spark, after, tmp_path):
    after["input"].limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
