"""Readers for public tokenizer files, which are loaded on the driver and shipped with tasks."""

import base64
import json
import os
import re
from pathlib import Path

WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(filename: str) -> str:
    """Read a vocabulary file from an absolute path or relative to ``$TOKENIZER_DIR``."""
    path = (
        Path(filename)
        if os.path.isabs(filename)
        else Path(os.environ["TOKENIZER_DIR"], filename)
    )
    return path.read_text(encoding="utf-8")


def read_byte_pieces(filename: str = MULTILINGUAL_PIECES) -> list[bytes]:
    """Read the byte-level tokens from a ``.tiktoken`` rank file."""
    lines = read_vocabulary(filename).splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


def read_whole_words(filename: str = WORD_TOKENIZER) -> list[str]:
    """Read the alphabetic end-of-word tokens from a BPE vocabulary, most frequent first."""
    model = json.loads(read_vocabulary(filename))["model"]
    word_pattern = re.compile("([a-z]{2,})" + re.escape(model["end_of_word_suffix"]))
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    return [match[1] for match in map(word_pattern.fullmatch, tokens) if match]
