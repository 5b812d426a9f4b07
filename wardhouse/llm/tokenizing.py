"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wardhouse.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    chunk_by_text_size,
)
from wardhouse.llm.tables import limit_text_batches, sanitize_text
from wardhouse.llm.vocabularies import WORD_TOKENIZER, read_vocabulary

END_OF_DOCUMENT = 1
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_CHUNK_BYTES = 8 << 20
_PIECES_PER_BATCH = 512
# End of the Latin, Greek and Cyrillic blocks. Unicode normalisation never merges their letters.
_ALPHABETS_END = 0x530
_PROBE_TEXT = (
    " The  Émigré's ΟΔΟΣ,\n\twon't cost 1,50€... <|endoftext|>İt's e\u0301te\u0301! "
)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text produces one
    piece containing only ``end_id``. ``tokenizer`` is the name of a ``tokenizers`` library file.
    """
    limit_text_batches(docs.sparkSession)
    tokenize = partial(_tokenize_batches, read_vocabulary(tokenizer), capacity, end_id)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))


def _tokenize_batches(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, pieces = None, []
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        encode = encode or _build_encoder(Tokenizer.from_str(definition))
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])):
            ids = np.append(ids, end_id).astype("<u4")
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
            if len(pieces) >= _PIECES_PER_BATCH:
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)
                pieces = []
    if pieces:
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)


def _build_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Return a per-word encoder if the tokenizer allows it, otherwise a full-text encoder.

    Per-word encoding is several times faster, but must produce the same ids on a probe text.
    """

    def encode_full_text(texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.array(
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.int32
            )

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full_text
    encode_by_word = _WordEncoder(tokenizer).encode
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if np.array_equal(*encode_by_word(probe), *encode_full_text(probe))
        else encode_full_text
    )


class _WordEncoder:
    """Per-word encoder for tokenizers that drop whitespace and split after each run of letters.

    Each distinct word in a batch is tokenized once. Normalisation is more expensive than subword
    merging, so each letter's normalised form is precomputed, and words made up of those letters
    are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
            (word, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if not rest:
                self._spellings[ord(letter)] = word[1:-1]
        self._letters = re.compile(f"[a{''.join(map(chr, self._spellings))}]+")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        punctuation_pattern = f"^({self._letters.pattern})([[:punct:]])"
        parts = split_words(
            pc.replace_substring_regex(words.vocabulary, punctuation_pattern, r"\1 \2")
        )
        ids = array("i")
        lengths = np.empty(len(parts.vocabulary), np.int64)
        for i, part in enumerate(parts.vocabulary.to_numpy(zero_copy_only=False)):
            part_ids = self._part_ids(part)
            ids.extend(part_ids)
            lengths[i] = len(part_ids)
        ids = np.asarray(ids)[
            concat_ranges(
                lengths_to_offsets(lengths)[parts.codes], lengths[parts.codes]
            )
        ]
        offsets = lengths_to_offsets(lengths[parts.codes])[parts.bounds]
        for start, end in pairwise(words.bounds):
            codes = words.codes[start:end]
            yield ids[
                concat_ranges(offsets[codes], offsets[codes + 1] - offsets[codes])
            ]

    def _part_ids(self, part: str) -> list[int]:
        if self._letters.fullmatch(part):
            return [
                token.id
                for token in self._model.tokenize(part.translate(self._spellings))
            ]
        return self._tokenizer.encode(part, add_special_tokens=False).ids
