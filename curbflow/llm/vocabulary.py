"""Locate and load the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``$TOKENIZER_DIR`` if no path is given.

    Operators ship the contents to the executors, so the file only needs to exist on the driver.
    """
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()


def parse_rank_file(rank_file: bytes) -> list[bytes]:
    """Parse a ``.tiktoken`` file into a list of tokens indexed by rank."""
    entries = (line.split() for line in rank_file.splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError("ranks must count from 0 without gaps")
    if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
        raise ValueError("every single byte must be a piece")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
