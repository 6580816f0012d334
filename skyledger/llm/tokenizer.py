"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    sizes_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Piece cache lookups have a fixed cost per slice, so tokenization uses larger slices than other tasks.
ENCODING_SLICE_BYTES = 4 * 2**20
# Per-worker token cache limits: total bytes of distinct text and number of pieces.
MEMORY_BYTES = 12 * 2**20
MAX_CACHED_PIECES = 900_000
PIECES_PER_CALL = 128
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class TokenSpans(NamedTuple):
    """Token spans for a batch, in code points relative to each text, with offsets delimiting each text's tokens."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Encoder for any tokenizer, without truncation, padding or inserted special tokens. Treats null text as empty."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        ids = [
            np.array(self._encode(text).ids, np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
            np.array(list(map(len, ids)), np.int64)
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's character span. A token with part of a multibyte character spans the whole character."""
        spans = [
            np.array(self._encode(text).offsets, np.int64).reshape(-1, 2)
            for text in texts.to_pylist()
        ]
        starts, ends = np.concatenate([np.zeros((0, 2), np.int64), *spans]).T
        return TokenSpans(
            starts, ends, sizes_to_offsets(np.array(list(map(len, spans)), np.int64))
        )

    def _encode(self, text: str | None):
        return self._tokenizer.encode(text or "", add_special_tokens=False)


class ByteLevelEncoder(Encoder):
    """Caching encoder for plain byte-level BPE. Matches the output of ``Encoder`` and is several times faster.

    These tokenizers never merge a word with trailing whitespace, so texts are split into pieces at word ends and only
    pieces missing from the worker's cache are tokenized. Tokens cover every byte exactly once, so spans can be derived
    from token lengths.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.uint32()))
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self._token_bytes[list(sizes)] = list(sizes.values())

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether this is byte-level BPE that never looks across whitespace or adds, changes or drops bytes."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["post_processor"]
            )
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(
                char in model["vocab"] for char in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["content"].split() != [token["content"]]
                for token in config["added_tokens"]
            )
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[bounds] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids, offsets = flatten_lists(
            self._look_up(to_binary_column(data, piece_offsets))
        )
        return ids.to_numpy(), offsets[np.searchsorted(piece_offsets, bounds)]

    def spans(self, texts: pa.Array) -> TokenSpans:
        ids, offsets = self.ids(texts)
        data, bounds = flatten_bytes(texts)
        char_offsets = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, out=char_offsets[1:])
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        base = np.repeat(char_offsets[bounds[:-1]], np.diff(offsets))
        return TokenSpans(
            char_offsets[1:][byte_offsets[:-1]] - 1 - base,
            char_offsets[byte_offsets[1:]] - base,
            offsets,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding any cache misses.

        When the cache is full, the newest quarter is evicted, since frequent pieces tend to be cached early.
        """
        while (
            len(self._pieces) > MAX_CACHED_PIECES
            or self._pieces.total_values_length > MEMORY_BYTES
        ):
            num_retained = len(self._pieces) * 3 // 4
            self._pieces, self._piece_ids = (
                self._pieces[:num_retained],
                self._piece_ids[:num_retained],
            )
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(dict_array.dictionary[num_cached:])]
        )
        self._pieces = dict_array.dictionary
        return self._piece_ids.take(dict_array.indices[num_cached:])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode adjacent pieces together where they meet at a word end, then split the ids by token byte lengths."""
        data, bounds = flatten_bytes(pieces)
        is_boundary = ~_word_end_mask(data)[bounds]
        is_boundary[::PIECES_PER_CALL] = True
        ids, _ = super().ids(
            to_binary_column(data, bounds[is_boundary]).cast(pa.string())
        )
        return to_list_column(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return (ByteLevelEncoder if ByteLevelEncoder.suits(definition) else Encoder)(
        definition
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds that definitely follow non-whitespace. The mask has ``len(data) + 1`` entries."""
    spaces = (
        np.flatnonzero(((data[2:] == 32) | (data[2:] == 10)) & (data[1:-1] > 32)) + 2
    )
    is_ambiguous = (data[spaces - 1] > 127) & np.isin(
        data[spaces - 2], UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[spaces] = ~is_ambiguous
    return is_word_end
