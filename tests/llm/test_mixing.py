import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, find_plan_nodes, collect_sorted_rows
from wardhouse.llm.mixing import (
    SMALL_CELL_COUNT_THRESHOLD,
    Marginal,
    calibrate_mix,
    draw_mix,
)
from wardhouse.llm.queries import MIX_TOKEN_SHARE, mixed_sample
from wardhouse.llm.topics import with_token_count_and_topic

MARGINALS = [
    Marginal("source", 0),
    Marginal("lang", shares={"0": 0.3}),
    Marginal("topic", 0.5),
]
SOURCE_DOCS_SCHEMA = "doc_id long, source string, tokens long"


@pytest.mark.parametrize(
    "few_cells", [SMALL_CELL_COUNT_THRESHOLD, 0], ids=["one partition", "joined"]
)
def test_raking_matches_reference_iterative_proportional_fitting(spark, few_cells):
    tokens = np.random.default_rng(0).integers(100, 1000, (4, 2, 3))
    budget = 0.2 * tokens.sum()
    topic_weights = np.sqrt(tokens.sum(axis=(0, 1)))
    shares = [
        np.full((4, 1, 1), 0.25),
        np.array([[[0.3], [0.7]]]),
        topic_weights / topic_weights.sum(),
    ]
    fitted = tokens.astype(float)
    for _ in range(100):
        for other_axes, share in zip([(1, 2), (0, 2), (0, 1)], shares):
            fitted *= budget * share / fitted.sum(axis=other_axes, keepdims=True)
    rows = [(*cell, int(count)) for cell, count in np.ndenumerate(tokens)]
    docs = spark.createDataFrame(rows, "source int, lang int, topic int, tokens long")
    mix = calibrate_mix(docs, MARGINALS, 0.2, few_cells=few_cells)
    assert mix.gap < 1e-4
    assert [row[-1] for row in collect_sorted_rows(mix.cells)] == pytest.approx(
        (fitted / tokens).ravel(), 1e-3
    )


def test_sample_matches_target_marginals_with_skewed_sources(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 0, 1 + id % 7) AS source",
        "IF(id % 5 < 2 OR id % 6 = 0, 0, 1) AS lang",
        "IF(id % 11 = 0, 'rare', 'common') AS topic",
        "1 + id % 97 AS tokens",
    )
    mix = calibrate_mix(docs, MARGINALS, 0.3)
    result_df = draw_mix(docs, mix)
    assert not find_plan_nodes(result_df, "Python|Arrow|Pandas")
    sample = result_df.where("sampled").toPandas()
    total = sample.tokens.sum()
    assert total == pytest.approx(0.3 * 49 * 60_000, rel=0.02)
    source_shares = sample.groupby("source").tokens.sum() / total
    assert list(source_shares) == pytest.approx([1 / 8] * 8, abs=0.01)
    assert list(sample.groupby("lang").tokens.sum() / total) == pytest.approx(
        [0.3, 0.7], abs=0.01
    )
    assert sample[sample.topic == "rare"].tokens.sum() / total == pytest.approx(
        0.24, abs=0.01
    )
    repartitioned_sample = (
        draw_mix(docs.repartition(7), mix).where("sampled").toPandas()
    )
    assert set(repartitioned_sample.doc_id) == set(sample.doc_id)


def test_undersized_stratum_is_fully_sampled_and_gap_is_reported(spark):
    docs = spark.createDataFrame(
        [(1, "small", 10), (2, "large", 890), (3, "unwanted", 100)], SOURCE_DOCS_SCHEMA
    )
    shares = {"small": 0.25, "large": 0.25, "unwanted": 0, "absent": 0.5}
    mix = calibrate_mix(docs, [Marginal("source", shares=shares)], 0.5)
    assert dict(mix.cells.collect()) == pytest.approx(
        {"small": 1, "large": 250 / 890, "unwanted": 0}
    )
    assert mix.gap == pytest.approx(240 / 500)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None, 30), (1, "a", 5), (1, "a", 5), (2, "a", None), (3, "b", -4)]
    colliding_columns = {
        name: F.lit("x") for name in ("weight", "level_0", "draw", "doc", "probability")
    }
    docs = spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA).withColumns(
        colliding_columns
    )
    mix = calibrate_mix(docs, [Marginal("source", 0)], 0.25)
    result_rows = draw_mix(docs, mix).orderBy("doc_id").collect()
    assert [row.probability for row in result_rows] == pytest.approx(
        [1 / 6, 0.5, 0.5, 0.5, 0.25]
    )
    assert (
        result_rows[1] == result_rows[2]
        and result_rows[0].level_0 == result_rows[0].draw == "x"
    )
    empty_mix = calibrate_mix(docs.limit(0), [Marginal("source")], 0.5)
    assert empty_mix.gap == 0
    assert draw_mix(docs, empty_mix).where("sampled").count() == 0


def test_assigns_topic_with_most_distinct_keyword_matches(spark):
    texts = [
        None,
        "",
        "Server, API and price price price.",
        "Price of law",
        "x " * 300_000 + "Disease",
    ]
    enriched_df = with_token_count_and_topic(
        create_documents_df(spark, texts).withColumn("topic", F.lit(1))
    )
    assert [(row.tokens, row.topic) for row in enriched_df.collect()] == [
        *[(1, "general")] * 2,
        *[(7, "software"), (4, "legal"), (300_002, "health")],
    ]


def test_job_meets_token_budget_and_upweights_low_resource_languages(spark, sample_dir):
    docs = mixed_sample(spark, sample_dir).toPandas()
    docs["expected"] = docs.tokens * docs.probability
    by_language = docs.groupby("lang")[["tokens", "expected"]].sum()
    target_shares = by_language.tokens**0.7 / (by_language.tokens**0.7).sum()
    assert len(docs) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    budget = MIX_TOKEN_SHARE * docs.tokens.sum()
    assert list(by_language.expected / budget) == pytest.approx(
        list(target_shares), abs=1e-3
    )
