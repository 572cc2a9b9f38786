"""A common interface to pretrained tokenizers: encode space-prefixed text and look up the bytes of each token id.

The tokenizer file's content is held in memory, so only the process that reads it needs access to the path.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from coldshelf.llm.bpe import SPLIT_PATTERN

_SPACE_MARK = "▁"

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN = re.compile(r"(?<!\S)\S{1000}|(?<!\s)\s{1000}")


class Encoder(NamedTuple):
    """A loaded tokenizer.

    ``encode`` expects text with a leading space. If ``wordwise`` is true, no token spans a word and a following space.
    """

    encode: Callable[[str], np.ndarray]
    token_bytes: list[bytes]
    wordwise: bool


def _is_rank_ordered_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with ids assigned in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or not pre_tokenizer.get("use_regex")
        or model.get("type") != "BPE"
        or model["dropout"]
    ):
        return False
    merge_ids = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    return all(token["special"] for token in config["added_tokens"]) and merge_ids == [
        *range(256, 256 + len(merge_ids))
    ]


def _is_tiktoken_safe(text: str) -> bool:
    """Return False for long runs, which are slow in tiktoken, and characters that may vary by Unicode version."""
    is_assigned = text.isascii() or all(
        unicodedata.ucd_3_2_0.category(char) != "Cn" for char in set(text)
    )
    return is_assigned and (len(text) < 10_000 or not _LONG_RUN.search(text))


def _load_byte_level_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]

    # Prefer tiktoken when it produces the same ids: it does not track offsets and is several times faster.
    config, fast_encoder = json.loads(tokenizer.to_str()), None
    if _is_rank_ordered_bpe(config):
        ranks = dict(zip(token_bytes, range(256 + len(config["model"]["merges"]))))
        fast_encoder = tiktoken.Encoding(
            "ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> np.ndarray:
        if fast_encoder and _is_tiktoken_safe(text):
            return np.array(fast_encoder.encode_ordinary(text), np.int32)
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    return Encoder(encode, token_bytes, wordwise=fast_encoder is not None)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    adds_prefix_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return Encoder(
        lambda text: np.array(model.encode(text[adds_prefix_space:]), np.int32),
        [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ],
        wordwise=not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces),
    )


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level Hugging Face tokenizers ``.json`` file, or a SentencePiece ``.model`` file."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        return cls(Path(path).read_bytes(), path.endswith(".json"))

    def load(self) -> Encoder:
        """Build an encoder that treats special token strings as plain text and adds no special tokens."""
        return (
            _load_byte_level_encoder(self.content)
            if self.is_json
            else _load_sentencepiece_encoder(self.content)
        )
