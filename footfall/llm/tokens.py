"""Executor-side tokenization using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenization always splits between a word and whitespace, so long texts can be chunked there.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")
PART_CHARS = 8192


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_text(encoding="utf-8"))


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["rstrip"] or SAFE_SPLIT_PATTERN.search(t["content"])
            for t in special_tokens
        )
    )
    if not is_plain_bpe:
        return None
    # Vocabularies store visible Latin-1 bytes as is and map the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    base_tokens = [token for token in model["vocab"] if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if len(base_tokens) != 256 or merged_ids != sorted(set(merged_ids)):
        return None
    return {
        t.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][t]
        for t in base_tokens + merged_tokens
    }


def _parts(text: str) -> Iterator[str]:
    start = 0
    while boundary := SAFE_SPLIT_PATTERN.search(text, start + PART_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Encoder:
    """Text encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level vocabularies use tiktoken, which produces identical ids four times as fast.
    Other vocabularies, and chunks with a special token or very long word, fall back to
    ``tokenizers``. If ``literal`` is set, special tokens in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, literal: bool = False) -> None:
        config = json.loads(vocabulary)
        ranks = _merge_ranks(config)
        self._vocabulary = vocabulary
        self._literal = literal
        self._library = None
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._quick = ranks and tiktoken.Encoding(
            "vocabulary",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Encode the full text as uint32 token ids. Null input gives an empty array."""
        if not self._quick:
            return self._by_library(text or "")
        return np.concatenate(
            [self._encode_part(chunk) for chunk in _parts(text or "")]
        )

    def _encode_part(self, chunk: str) -> np.ndarray:
        if len(chunk) > 2 * PART_CHARS or any(
            token in chunk for token in self._specials
        ):
            return self._by_library(chunk)
        return self._quick.encode_to_numpy(chunk, disallowed_special=())

    def _by_library(self, text: str) -> np.ndarray:
        if self._library is None:
            self._library = Tokenizer.from_str(self._vocabulary)
            self._library.encode_special_tokens = self._literal
            self._library.no_truncation()
            self._library.no_padding()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )
