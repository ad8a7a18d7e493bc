"""A byte-level BPE tokenizer that is broadcast to executors."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN_THRESHOLD = 4096


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BpeEncoder:
    """Encoder that matches `tokenizers` output for the file at `path`, without special tokens.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    Encoding uses `tiktoken`, which is several times faster but cannot handle very long
    pre-tokens. Text that may contain one falls back to `tokenizers`.
    """

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(config_json)
        self._fast = spark.sparkContext.broadcast(_as_tiktoken(json.loads(config_json)))

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as uint32 token ids, treating special token strings as ordinary text."""
        chunks = (
            text[end - _LONG_RUN_THRESHOLD : end]
            for end in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
        )
        if any(" " not in chunk or chunk.isspace() for chunk in chunks):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.value.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        return tokenizer


def _as_tiktoken(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normaliser or prefix"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin1 = {0x100 + idx: byte for idx, byte in enumerate(unprintable_bytes)}
    special_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
