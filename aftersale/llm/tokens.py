"""Tokenize text on the executors."""

import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

Encode = Callable[[bytes], np.ndarray]

_MAX_CACHED_WORDS = 1_500_000

# Pipeline of a word-level BPE tokenizer: lowercase, then split into pre-tokens that never contain or span whitespace.
_WORD_LEVEL_STEPS = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def default_tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def broadcast_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Encode:
    """Return a function for executors that encodes UTF-8 text as little-endian uint32 ids and appends ``end_id``.

    The tokenizer file is read on the driver and broadcast; its size scales with the vocabulary. Workers cache
    broadcast values across tasks, so each worker builds the tokenizer only once.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = array("I", [end_id]).tobytes()

    def encode(text: bytes) -> np.ndarray:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        return np.frombuffer(
            state["encoder"].encode(text) + eos_bytes, np.uint32
        ).astype("<u4", copy=False)

    return encode


class _CachingEncoder(dict):
    """A tokenizer that caches packed token ids per word if its config guarantees words are encoded independently."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        config = json.loads(definition)
        self.by_word = (
            all(config.get(name) == step for name, step in _WORD_LEVEL_STEPS.items())
            and not config["model"].get("dropout")
            and all(
                token["content"][0] == "<" and len(token["content"].split()) == 1
                for token in config["added_tokens"]
            )
        )

    def encode(self, text: bytes) -> bytes:
        return (
            b"".join(map(self.__getitem__, text.split()))
            if self.by_word
            else self._encode_whole(text)
        )

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            # The normalizer and pre-tokenizer leave lowercase ASCII letters unchanged, so call the model directly.
            lower = word.lower()
            ids = self._encode_piece(word) if word == lower else self[lower]
        elif word[-1] in b".,;:!?" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._encode_whole(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= 32:
            self[word] = ids
        return ids

    def _encode_piece(self, piece: bytes) -> bytes:
        return array(
            "I", [token.id for token in self.model.tokenize(piece.decode())]
        ).tobytes()

    def _encode_whole(self, text: bytes) -> bytes:
        return array(
            "I",
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()
