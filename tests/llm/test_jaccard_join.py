import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_concatenations,
    collect_sorted_rows,
    query_duckdb,
)
from wardhouse.llm import jaccard_join
from wardhouse.llm.incidence import count_overlaps
from wardhouse.llm.jaccard_join import (
    BlockingConfig,
    drop_near_duplicates,
    jaccard_components,
)
from wardhouse.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from wardhouse.llm.shingles import combine_hashes
from wardhouse.operators.skew import get_shuffle_partitions


def brute_force_components(texts, min_percent=80, width=5):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - width + 1)) if words else []
        shingles.append({tuple(words[start : start + width]) for start in starts})
    labels, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, len(shingles[i]), labels[i], degrees[i]) for i in range(len(shingles))]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def tangled_texts():
    """Build a near-duplicate cluster, a chain, a shared passage and many near-threshold pairs."""
    rng = random.Random(5)
    passage = make_numbered_words(5000, 5060)
    texts = [make_numbered_words(start, start + 49) for start in range(1000, 1100, 5)]
    for _ in range(120):
        words = make_numbered_words(0, 120).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    texts += [
        f"{passage} {make_numbered_words(9000 + 100 * n, 9000 + 101 * n)}"
        for n in range(40)
    ]
    # Template variants that are connected directly, only through their template, or not at all.
    for start, suffix_length in ((2000, 1), (3000, 8), (4000, 8)):
        template = make_numbered_words(start, start + 50)
        variants = [
            f"{template} {make_numbered_words(i, i + suffix_length)}"
            for i in range(start + 100, start + 140, 10)
        ]
        texts += [*variants, variants[0]]
    texts.append(make_numbered_words(3000, 3050))
    texts += random_concatenations(["a ", "B\t", "b\n"], 150, 14) + [
        None,
        "",
        " \n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("min_percent", "width", "blocking"),
    [
        (80, 5, BlockingConfig()),
        (80, 5, BlockingConfig(stripe_entries=200, tile_rows=25)),
        (50, 2, BlockingConfig(tile_entries=3000)),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, tangled_texts, min_percent, width, blocking
):
    result_df = jaccard_components(
        create_documents_df(spark, tangled_texts), min_percent, width, blocking
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        tangled_texts, min_percent, width
    )


def test_template_variants_are_collapsed_before_matrix_multiplication(
    spark, monkeypatch
):
    row_counts = []
    original_multiply = jaccard_join._multiply

    def multiply_spy(texts, members, *args):
        row_counts.append(members.count())
        return original_multiply(texts, members, *args)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    text = F.concat_ws(
        " ",
        F.lit(make_numbered_words(0, 60)),
        F.nullif("id", F.lit(7)),
        F.lit(make_numbered_words(60, 99)),
    )
    result_df = jaccard_components(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 29_999, 30_000)
    ]
    assert row_counts[0] < 10


def test_shingle_hash_collision_does_not_create_false_link(spark):
    words = [f"own{number}" for number in range(2_000_000)]
    hashes = combine_hashes(
        [np.array([xxhash.xxh3_64_intdigest(word.encode()) for word in words], "u8")]
    )
    column_ids = (hashes >> 32) % get_shuffle_partitions(
        spark
    ) << 32 | hashes & 0xFFFFFFFF
    order = column_ids.argsort()
    collision_index = np.flatnonzero(np.diff(column_ids[order]) == 0)[0]
    word_a, word_b = (words[i] for i in order[collision_index : collision_index + 2])
    # The texts share 15 of 21 words. Merging the colliding words would give 16 of 20, a false link.
    texts = [
        f"{make_numbered_words(0, 15)} a b {word_a}",
        f"{make_numbered_words(0, 15)} c d {word_b}",
    ]
    result_df = jaccard_components(create_documents_df(spark, texts), width=1)
    assert collect_sorted_rows(result_df) == [(0, 18, 0, 0), (1, 18, 1, 0)]


def test_blocked_matrix_product_matches_set_intersection_sizes():
    rng = random.Random(6)
    sets = [set(rng.sample(range(4000), rng.randint(0, 900))) for _ in range(30)]
    is_left = np.arange(30) % 3 == 0
    counts = count_overlaps(
        pa.chunked_array([[list(values) for values in sets]]), is_left, ~is_left
    )
    right_sets = [values for i, values in enumerate(sets) if i % 3]
    assert counts.tolist() == [
        [len(left & right) for right in right_sets] for left in sets[::3]
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = [make_numbered_words(0, 12), make_numbered_words(0, 14)]
    below_threshold = [make_numbered_words(20, 103), make_numbered_words(20, 123)]
    long_texts = [
        make_numbered_words(1000, 101_000),
        make_numbered_words(1010, 101_000),
        make_numbered_words(1000, 60_000),
    ]
    result_df = jaccard_components(
        create_documents_df(spark, [*at_threshold, *below_threshold, *long_texts])
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        *[(8, 0), (10, 0)],
        *[(79, 2), (99, 3)],
        *[(99_996, 4), (99_986, 4), (58_996, 6)],
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None)]
    rows += [
        (5, "a b"),
        (5, make_numbered_words(0, 20)),
        (6, make_numbered_words(0, 21)),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn(
        "set", F.lit(0)
    )
    assert collect_sorted_rows(jaccard_components(docs)) == [
        *[(1, 1, 1, 1), (2, 1, 1, 1)],
        *[(3, 0, 3, 0), (4, 0, 4, 0)],
        *[(5, 16, 5, 1), (6, 17, 5, 1)],
    ]
    expected = [
        (1, "a b", 0),
        (3, None, 0),
        (4, None, 0),
        (5, make_numbered_words(0, 20), 0),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected
    assert jaccard_components(docs.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir, "documents")
    assert collect_sorted_rows(near_duplicate_components(spark, sample_dir)) == expected
