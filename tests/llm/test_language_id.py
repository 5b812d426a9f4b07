import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_concatenations,
    find_plan_nodes,
    collect_sorted_rows,
)
from wardhouse.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from wardhouse.llm.lattice import PieceTrie
from wardhouse.llm.queries import language_predictions

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"caab"]
SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
}
LABELLED_DOCS_SCHEMA = "doc_id long, lang string, text string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(SENTENCES.items())]
    rows += [rows[0], (None, "de", "und dann"), (7, None, "no label"), (8, "fr", None)]
    return train_language_model(spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA))


def test_lattice_matches_brute_force_segmentation():
    trie = PieceTrie(PIECES)
    words = random_concatenations("abc", 200, 9)
    probabilities = np.random.default_rng(0).uniform(0.01, 0.3, (trie.size, 2))
    likelihoods = []
    expected_counts = np.zeros(trie.size)
    for frequency, word in enumerate(words):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(
                expected_counts, path, frequency * path_prob[0] / likelihoods[-1][0]
            )
    assert trie.log_likelihoods(pa.array(words), probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    actual_counts = trie.expected_counts(
        pa.array(words), np.arange(len(words)), probabilities[:, 0]
    )
    assert actual_counts == pytest.approx(expected_counts)


def test_predicts_language_of_unseen_sentences(spark, model):
    texts = [
        "Their garden is NICE!",
        "Die Freunde spielen.",
        "Дети в саду",
        "天気がいいですね、散歩しましょう",
    ]
    rows = identify_languages(create_documents_df(spark, texts), model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows[:3]] == ["en", "de", "ru"]
    assert min(row.score for row in rows[:3]) > 0.9
    assert rows[3].lang_pred in model.languages and rows[3].score < 0.1


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = [
        f"{SENTENCES['en']} " * 5000 + f"{SENTENCES['de']} " * 20_000,
        "погода" * 100_000,
    ]
    rows = identify_languages(create_documents_df(spark, texts), model).collect()
    assert [row.lang_pred for row in rows] == ["de", "ru"]
    assert all(math.isfinite(row.score) for row in rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [None, "", " 12 -- 3.4 \u0301", "the", "the"]
    docs = create_documents_df(spark, texts).withColumn("score", F.lit("x"))
    rows = identify_languages(docs, model).select("lang_pred", "score").collect()
    assert rows[:3] == [("und", 0.0)] * 3
    assert rows[3] == rows[4] and rows[3].lang_pred == "en"
    assert identify_languages(docs.limit(0), model).count() == 0


def test_language_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "zz", "same words"), (2, "aa", "same words")], LABELLED_DOCS_SCHEMA
    )
    rows = identify_languages(docs, train_language_model(docs, iterations=1)).collect()
    assert [(row.lang_pred, round(row.score, 3)) for row in rows] == [("aa", 0.5)] * 2


def test_model_without_labels_predicts_undetermined_and_drops_nothing(spark):
    docs = spark.createDataFrame([(1, None, "some words")], LABELLED_DOCS_SCHEMA)
    empty_model = train_language_model(docs)
    assert identify_languages(docs, empty_model).first()[-2:] == ("und", 0.0)
    assert filter_by_language_score(docs, empty_model).count() == 1


def test_filter_evaluates_udf_once_and_preserves_columns(spark, model):
    rows = [
        (1, None, SENTENCES["de"]),
        (2, "xx", SENTENCES["en"]),
        (3, "en", "1 2"),
        (4, "en", "散歩しましょう"),
    ]
    docs = spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA).withColumns(
        {"score": F.lit(7), "doc": F.lit(8)}
    )
    filtered_df = filter_by_language_score(docs, model)
    assert len(find_plan_nodes(filtered_df, "ArrowEvalPython")) == 1
    assert collect_sorted_rows(filtered_df) == [
        (1, "de", SENTENCES["de"], 7, 8),
        (2, "xx", SENTENCES["en"], 7, 8),
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = (
        language_predictions(spark, sample_dir).join(docs, "doc_id").cache()
    )
    match_counts = Counter(
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    )
    assert match_counts.total() > 200
    assert match_counts[True] / match_counts.total() >= 0.98

    mislabelled_df = predictions_df.withColumn(
        "lang", F.expr("IF(held_out, 'xx', lang)")
    )
    mislabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = language_predictions(spark, str(tmp_path)).select("doc_id", "lang_pred")
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred")
    )
    predictions_df.unpersist()
