"""Subword ids of whole texts from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Long texts are encoded in pieces of about this many characters.
PIECE = 500_000
_BREAK = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str | None = None) -> str:
    """The vocabulary file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def encoder(ranks: str):
    """An encoder for the ranks; the end-of-text mark has the id after them."""
    import tiktoken
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def pieces(text: str) -> Iterator[str]:
    """Cuts a long text at single spaces, where a new subword always starts."""
    start = 0
    while len(text) - start > PIECE and (cut := _BREAK.search(text, start + PIECE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(vocabulary, text: str) -> np.ndarray:
    """All ids of a text, the same as encoding it in one go."""
    return np.concatenate([vocabulary.encode_to_numpy(p, allowed_special="all") for p in pieces(text)])
