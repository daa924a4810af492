"""Byte-level BPE token ids from the vocabulary files of a public tokenizer."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

#: The tokenizer's split pattern and its one special token, as published with its vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
VOCABULARY = "byte_bpe_50k"


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.cache
def encoder(folder: str, vocabulary: str = VOCABULARY) -> tiktoken.Encoding:
    """The tokenizer, read once in each Python process."""
    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; none for a null text."""
    if not text:
        return np.empty(0, np.uint32)
    return encoder(folder).encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)
