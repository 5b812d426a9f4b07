"""Language identification using unigram models that marginalise over all segmentations.

All languages share one fixed public vocabulary and differ only in their piece probabilities, which
are learned by expectation maximisation (EM). A text's likelihood is the sum over all its
segmentations. No piece spans two words, so that sum is a product over words, and the forward
algorithm runs once per distinct word in a batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    TokenizedTexts,
    segment_sums,
    split_words,
    chunk_by_text_size,
    text_slices,
)
from wardhouse.llm.lattice import PieceTrie
from wardhouse.llm.tables import limit_text_batches, sanitize_text
from wardhouse.llm.vocabularies import read_byte_pieces
from wardhouse.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 1e-3
_CHUNK_BYTES = 8 << 20
_STRATUM_DOCS = 25
_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities[piece, language]``, with label frequencies as priors (``shares``)."""

    trie: PieceTrie
    languages: Sequence[str]
    shares: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            log_joint = self._log_joint(texts)[rows_with_letters]
            label_indices[rows_with_letters] = log_joint[:, :-1].argmax(axis=1)
            relative_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores[rows_with_letters] = relative_probs[:, :-1].max(
                axis=1
            ) / relative_probs.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return log joint probabilities by language, with a uniform unknown language last."""
        words = _tokenize_letters(texts)
        uniform_probs = np.full((self.trie.size, 1), 1 / self.trie.size)
        word_log_probs = self.trie.log_likelihoods(
            words.vocabulary, np.hstack([self.probabilities, uniform_probs])
        )
        text_log_probs = [
            segment_sums(column[words.codes], words.bounds)
            for column in word_log_probs.T.copy()
        ]
        return np.column_stack(text_log_probs) + np.log(
            [*self.shares, self.shares.min()]
        )


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes] | None = None,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Learn the piece probabilities of each ``lang`` from ``text``.

    Trains on at most ``docs_per_language`` documents per language, sampled by a hash of ``doc_id``;
    priors are computed over all labelled documents. Rows with a null language or null or empty text
    are ignored, and if none remain the model has no languages. More than ``MAX_LANGUAGES``
    distinct labels raise ``ValueError``. ``pieces`` defaults to the multilingual byte vocabulary.
    """
    trie = PieceTrie(read_byte_pieces() if pieces is None else pieces)
    labelled_docs = docs.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} distinct labels"
        )
    languages = list(doc_counts)
    probabilities = np.full((trie.size, len(languages)), 1 / trie.size)
    if languages:
        sample = materialize(
            _sample_per_language(labelled_docs, doc_counts, docs_per_language),
            "language-sample",
        )
        for _ in range(iterations):
            probabilities = _run_em_step(sample, trie, probabilities)
    priors = np.array(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    return LanguageModel(trie, languages, priors, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using the full ``text`` as the only input.

    ``score`` is the posterior probability of ``lang_pred`` among the trained languages plus an
    unknown one, so it is low for text that fits none of them. Ties go to the first label. Text that
    is null or has no letters gets ``und`` and 0, as does all text if the model has no languages.
    Rows are scored independently and duplicates are preserved. Empty input returns an empty
    DataFrame.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _CHUNK_BYTES * 8 // max(8, len(model.languages)))
        return pa.concat_arrays([model.predict(texts[rows]) for rows in slices])

    limit_text_batches(docs.sparkSession)
    prediction = predict(sanitize_text())
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep documents identified as a trained language with probability at least ``min_score``.

    A null ``lang`` is filled with the prediction; other columns are unchanged. If the model has no
    languages, the input is returned unfiltered.
    """
    if not model.languages:
        return docs
    scored_docs = identify_languages(
        docs.select(F.struct("*").alias("doc"), "text"), model
    )
    labelled_doc = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    # Avoid filter(): predicate pushdown would evaluate the scoring UDF twice per text.
    return scored_docs.select(F.inline(F.when(is_identified, F.array(labelled_doc))))


def _sample_per_language(
    labelled_docs: DataFrame, doc_counts: dict[str, int], max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` documents per language, shuffling only about twice that many.

    Each language is split into strata that keep their lowest hashes, so no single task has to rank
    an entire language.
    """
    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    n_docs = F.get(F.lit(list(doc_counts.values())), "language")
    n_strata = max(1, max_docs // _STRATUM_DOCS)
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    stratum_window = Window.partitionBy("language", F.col("draw") % n_strata).orderBy(
        "draw", "text"
    )
    return (
        labelled_docs.select(
            language_index.alias("language"),
            sample_hash.alias("draw"),
            sanitize_text().alias("text"),
        )
        .filter(
            F.col("draw") / _SAMPLING_HASH_RANGE
            < 2 * (max_docs + _STRATUM_DOCS) / n_docs
        )
        .withColumn("rank", F.row_number().over(stratum_window))
        .filter((n_docs <= max_docs) | (F.col("rank") <= max_docs // n_strata))
        .select("language", "text")
    )


def _run_em_step(
    sample: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per language and piece to the driver."""
    expected_counts = (
        sample.mapInArrow(
            partial(_expected_counts, trie, probabilities),
            "piece long, language long, uses double",
        )
        .groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros_like(probabilities)
    counts[
        expected_counts["piece"].to_numpy(), expected_counts["language"].to_numpy()
    ] = expected_counts["uses"]
    return (1 - SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + SMOOTHING / trie.size


def _expected_counts(
    trie: PieceTrie, probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        for language in chunk["language"].unique().to_pylist():
            words = _tokenize_letters(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            piece_counts = trie.expected_counts(
                words.vocabulary, word_counts, probabilities[:, language]
            )
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), language),
                    "uses": piece_counts[piece_ids],
                }
            )


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize to lowercase letters, prefixing each run with a space to match the vocabulary."""
    words = split_words(texts)
    letter_runs = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    prefixed = pc.utf8_replace_slice(pc.ascii_ltrim(letter_runs, " "), 0, 0, " ")
    encoded = pc.ascii_rtrim(prefixed, " ").dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
    )
