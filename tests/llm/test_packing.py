import math
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    random_concatenations,
    collect_sorted_rows,
)
from wardhouse.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from wardhouse.llm.packing import assemble_sequences, pack_documents
from wardhouse.llm.queries import packed_pieces
from wardhouse.llm.tokenizing import tokenize_and_split
from wardhouse.llm.vocabularies import WORD_TOKENIZER, read_vocabulary


def optimal_bin_count(sizes, capacity):
    @cache
    def search(item_index, residuals):
        if item_index == len(sizes):
            return len(residuals)
        candidates = [*residuals, capacity]
        return min(
            search(
                item_index + 1,
                tuple(
                    sorted(
                        [
                            *residuals[:i],
                            residual - sizes[item_index],
                            *residuals[i + 1 :],
                        ]
                    )
                ),
            )
            for i, residual in enumerate(candidates)
            if residual >= sizes[item_index]
        )

    return search(0, ())


def token_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def validate_and_count_sequence_tokens(rows, capacity):
    """Check that pieces are contiguous and within capacity, and return each sequence's length."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_search_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, improved_count = random.Random(3), 0
    for _ in range(1500):
        capacity = rng.randint(5, 40)
        min_size, max_size = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = sorted(
            (rng.randint(min_size, max_size) for _ in range(rng.randint(0, 10))),
            reverse=True,
        )
        bins = pack_bins(sizes, capacity, max_steps=10**6)
        assert sorted((size for items in bins for size in items), reverse=True) == sizes
        assert all(sum(items) <= capacity for items in bins)
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert improved_count > 20


@pytest.mark.parametrize("max_steps", [0, 500, 200_000])
def test_search_packs_all_items_when_step_limit_is_reached(max_steps):
    sizes = random.Random(4).choices(range(900, 1900), k=600)
    bins = pack_bins(sizes, 4096, max_steps)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) <= 4096
    assert len(bins) <= len(best_fit_decreasing(sizes, 4096))


def test_search_beats_best_fit_and_reaches_lower_bound_on_large_input():
    sizes = random.Random(4).choices(range(200, 900), k=5000)
    assert len(best_fit_decreasing(sizes, 4096)) == 678
    assert len(pack_bins(sizes, 4096, 500_000)) == math.ceil(sum(sizes) / 4096) == 673


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    parts = [
        "The",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "don't",
        "'s",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "42",
    ]
    texts = [
        None,
        "",
        " ",
        "long text " * 3000,
        *random_concatenations([*parts, "😀", "<|endoftext|>", "!"], 300, 30),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, texts), 32, name, shard_pieces=200
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    reconstructed = [b""] * len(texts)
    packed_df.unpersist()
    for row in rows:
        assert row.start == 32 * row.piece == len(reconstructed[row.doc_id]) // 4
        reconstructed[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    assert reconstructed == [token_bytes(tokenizer, text) for text in texts]
    assert validate_and_count_sequence_tokens(rows, 32).keys() == sequences.keys()


def test_per_word_tokenization_matches_reference_on_random_unicode(spark):
    characters = [
        *map(chr, range(0x600)),
        *"가각한ﬁẞ\u1100\u1161\u2028\u3000",
        *" a'.,s" * 200,
    ]
    texts = random_concatenations(characters, 3000, 60)
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_TOKENIZER))
    pieces = tokenize_and_split(create_documents_df(spark, texts), 4096).collect()
    assert [row.ids for row in pieces] == [
        token_bytes(tokenizer, text) for text in texts
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a b"), (1, "a b c"), (1, "a b c"), (2, None), (3, "a b c d e f g")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn(
        "length", F.lit("x")
    )
    packed_rows = pack_documents(docs, capacity=4).collect()
    assert sorted(row.length for row in packed_rows) == [1, 3, 4, 4, 4, 4]
    assert len(validate_and_count_sequence_tokens(packed_rows, 4)) == 5
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_of_identical_pieces_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, ["a b"] * 50 + ["a"] * 50)
    baseline_df, repartitioned_df = (
        pack_documents(df, 8, shard_pieces=40) for df in (docs, docs.repartition(3))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_job_uses_minimum_number_of_sequences(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_TOKENIZER))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded_docs = {doc["doc_id"]: token_bytes(tokenizer, doc["text"]) for doc in docs}
    rows = packed_pieces(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            encoded_docs[row.doc_id][4 * row.start :][: 4 * 4096]
        )
    token_counts = validate_and_count_sequence_tokens(rows, 4096)
    total_tokens = sum(map(len, encoded_docs.values())) // 4
    assert sum(token_counts.values()) == total_tokens
    assert len(token_counts) == math.ceil(total_tokens / 4096)
