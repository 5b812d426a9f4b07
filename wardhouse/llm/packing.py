"""Pack tokenized documents into training sequences, splitting only those too long for one sequence.

Pieces are hash-partitioned into shards of bounded size, so every shard has the corpus's length
distribution. Each shard is packed independently by bin completion, which wastes about half a
sequence per shard compared with global packing. The whole job takes one shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.llm.batches import release_memory
from wardhouse.llm.bin_completion import pack_bins
from wardhouse.llm.tokenizing import END_OF_DOCUMENT, tokenize_and_split
from wardhouse.llm.vocabularies import WORD_TOKENIZER

SEQUENCE_TOKENS = 4096
PIECES_PER_SHARD = 8192
STEPS_PER_PIECE = 100
_MIN_STEPS = 100_000


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    payload: Sequence[Column | str] = ("ids",),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` as in ``tokenize_and_split``, plus the
    ``payload`` columns, ``sequence_id`` and ``offset``. The payload is projected before the
    shuffle, so callers that do not need the full ``ids`` shuffle less data.

    Null or empty text becomes a one-token piece. Rows with a null or duplicate ``doc_id`` are
    packed like any other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    # Each token is at least one byte, which bounds the piece count without tokenizing twice.
    n_docs, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    shards = max(1, math.ceil((n_docs + (total_bytes or 0) / capacity) / shard_pieces))
    pieces = tokenize_and_split(docs, capacity, tokenizer, end_id)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", *payload), capacity, shards
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shards: int,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are laid out contiguously from offset 0. Those of equal length are assigned in order of
    ``doc_id`` and ``piece``. ``steps_per_piece`` is the search budget for improving on best fit;
    all pieces are packed regardless of its value.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        release_memory()
        bins, offsets = _assign_bins(shard, capacity, steps_per_piece)
        sequence_ids = pa.array(bins * shards + key[0].as_py())
        return shard.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )

    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))
    return pieces.groupBy(shard_id).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _assign_bins(
    shard: pa.Table, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin."""
    lengths = shard["length"].to_pylist()
    rows_by_length = defaultdict(list)
    descending_rows = pc.sort_indices(
        shard, [("doc_id", "descending"), ("piece", "descending")]
    )
    for row in descending_rows.to_pylist():
        rows_by_length[lengths[row]].append(row)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    max_steps = max(_MIN_STEPS, steps_per_piece * len(lengths))
    for bin_index, piece_lengths in enumerate(pack_bins(lengths, capacity, max_steps)):
        offset = 0
        for length in piece_lengths:
            row = rows_by_length[length].pop()
            bins[row], offsets[row] = bin_index, offset
            offset += length
    return bins, offsets
