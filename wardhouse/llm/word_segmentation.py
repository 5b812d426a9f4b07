"""Splitting run-together names such as ``bestonlinecasino`` by a unigram model and Viterbi.

The lexicon stays a table however large it grows: each name joins its own substrings to it.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.scratch import materialize

MAX_WORD_LENGTH = 30
# Mixture weight of the ranked word list in the lexicon; the corpus gets the remainder.
PRIOR_WEIGHT = 0.5
# Out-of-vocabulary words score below the rarest known word, with a uniform per-letter penalty.
_UNKNOWN_WORD = -25.0
_UNKNOWN_LETTER = -math.log(26)
# Exclude parts of dotted names so that a site printing its hostname does not add it to the lexicon.
_WORD_PATTERN = r"(?<![\p{L}.])\p{L}++(?!\.\p{L})"


def build_lexicon(corpus: DataFrame, ranked_words: Sequence[str] = ()) -> DataFrame:
    """Estimate ``log_p`` per ``word`` from ``text`` counts and a Zipf prior on ``ranked_words``."""
    word = F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    ).alias("word")
    counts = materialize(corpus.select(word).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    zipf = 1 / (np.arange(len(ranked_words)) + 10)
    prior = pa.table(
        {
            "word": pa.array(ranked_words, pa.string()),
            "p": PRIOR_WEIGHT * zipf / zipf.sum(),
        }
    )
    return (
        counts.select(
            "word", (F.col("count") * ((1 - PRIOR_WEIGHT) / total)).alias("p")
        )
        .union(corpus.sparkSession.createDataFrame(prior))
        .groupBy("word")
        .agg(F.log(F.sum("p")).alias("log_p"))
    )


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most probable ``words``."""

    @F.arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, known_words: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), known_words.to_pylist())
        segmentations = [viterbi(name, dict(entries)) for name, entries in pairs]
        return pa.array(segmentations, pa.list_(pa.string()))

    substring = F.explode(_substrings(F.col("name")))
    candidates = names.select("name").distinct().withColumn("word", substring)
    lexicon_entries = F.collect_list(
        F.when(F.col("log_p").isNotNull(), F.struct("word", "log_p"))
    )
    return (
        lookup(candidates, lexicon, ["word"])
        .groupBy("name")
        .agg(F.map_from_entries(lexicon_entries).alias("known"))
        .select("name", segment_batch("name", "known").alias("words"))
    )


def viterbi(name: str, log_p: Mapping[str, float]) -> list[str]:
    """Return the segmentation of ``name`` that maximises the product of word probabilities."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for length in range(1, end + 1):
            unknown_log_p = _UNKNOWN_WORD + length * _UNKNOWN_LETTER
            word_log_p = log_p.get(name[end - length : end], unknown_log_p)
            candidates.append((best[end - length][0] + word_log_p, length))
        best.append(max(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]


def _substrings(name: Column) -> Column:
    def substrings_from(start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.length(name) - start + 1, F.lit(MAX_WORD_LENGTH))
        )
        return F.transform(lengths, lambda length: F.substring(name, start, length))

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), substrings_from))
    )
